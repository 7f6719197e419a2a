"""Column-level helpers: exact money arithmetic, rounding and calendar keys."""

from marketlens.functions.dates import (
    fractional_days,
    month_label,
    month_start,
    parse_timestamp,
    purchase_date,
    week_start,
)
from marketlens.functions.money import (
    USD_RATE,
    cents_to_amount,
    convert_cents,
    exact_div,
    ratio_round2,
    round2,
    to_cents,
)

__all__ = [
    "USD_RATE",
    "cents_to_amount",
    "convert_cents",
    "exact_div",
    "fractional_days",
    "month_label",
    "month_start",
    "parse_timestamp",
    "purchase_date",
    "ratio_round2",
    "round2",
    "to_cents",
    "week_start",
]
