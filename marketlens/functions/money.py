"""Exact money and ratio arithmetic as Spark column expressions.

Money arrives as doubles holding two decimals. Inside the engine it is carried
as whole cents in a ``long`` so that sums are exact, independent of partition
order, and stay inside whole-stage code generation. Results leave as doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default BRL -> USD conversion rate used by the reports.
USD_RATE = 0.20


def to_cents(col: Column) -> Column:
    """Double amount with two decimals -> exact whole cents (NULL stays NULL)."""
    return F.round(col * F.lit(100)).cast("long")


def cents_to_amount(col: Column) -> Column:
    """Whole cents -> double amount."""
    return (col / F.lit(100)).cast("double")


def convert_cents(cents: Column, rate: float = USD_RATE) -> Column:
    """``cents × rate`` rounded half away from zero to whole cents, computed exactly."""
    factor = F.lit(Decimal(str(rate))).cast("decimal(12,6)")
    return F.round(cents.cast("decimal(24,0)") * factor, 0).cast("long")


def exact_div(a: Column, b: Column) -> Column:
    """Integer quotient ``a div b`` of non-negative integral columns, computed exactly.

    ``a - a % b`` is a multiple of ``b``, so the decimal division has an exact
    integral result whatever the precision rules pick for its scale.
    """
    x = a.cast("decimal(38,0)")
    y = b.cast("decimal(38,0)")
    return ((x - x % y) / y).cast("long")


def ratio_round2(num: Column, den: Column, scale: int = 1) -> Column:
    """``scale × num / den`` rounded half away from zero to two decimals, exactly.

    ``num`` and ``den`` are integral columns (counts, cents, seconds). NULL when
    either is NULL or ``den`` is 0.
    """
    a = num.cast("decimal(38,0)")
    b = den.cast("decimal(38,0)")
    abs_a, abs_b = F.abs(a), F.abs(b)
    hundredths = exact_div(abs_a * F.lit(200 * scale) + abs_b, abs_b * F.lit(2))
    sign = (F.signum(a) * F.signum(b)).cast("long")
    value = ((sign * hundredths) / F.lit(100)).cast("double")
    return F.when(a.isNull() | b.isNull() | (b == 0), F.lit(None).cast("double")).otherwise(value)


def round2(col: Column) -> Column:
    """Round a double half away from zero to two decimals."""
    return F.round(col, 2)
