"""Payments against what was due: which orders were paid too little or too much."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import cents_to_amount, to_cents


def _whole_sum(cents: Column) -> Column:
    """The sum, or NULL if any value is missing."""
    return F.when(F.count(cents) == F.count(F.lit(1)), F.sum(cents))


def payment_reconciliation(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per order: its status, the price and freight due, what was paid, and the difference.

    Items and payments without an order appear too. One missing amount makes its sum
    unknown. Each order, item and payment is a row with its own part of the two sums, so
    one aggregation brings them together and nothing is joined: an order's items never
    multiply its payments, and copies of a large order combine before the shuffle.
    """
    none, nothing = F.lit(None).cast("string"), F.lit(0).cast("long")
    due = to_cents(F.col("price")) + to_cents(F.col("freight_value"))
    parts = [
        staged["shop_orders"].select("order_id", "order_status", nothing.alias("due"), nothing.alias("paid")),
        staged["order_items"].select("order_id", none.alias("order_status"), due.alias("due"), nothing.alias("paid")),
        staged["order_payments"].select(
            "order_id", none.alias("order_status"), nothing.alias("due"), to_cents(F.col("payment_value")).alias("paid")
        ),
    ]
    orders = parts[0].union(parts[1]).union(parts[2]).groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), _whole_sum(F.col("due")).alias("due"), _whole_sum(F.col("paid")).alias("paid")
    )
    return orders.select(
        "order_id",
        "order_status",
        cents_to_amount(F.col("due")).alias("due_brl"),
        cents_to_amount(F.col("paid")).alias("paid_brl"),
        cents_to_amount(F.col("paid") - F.col("due")).alias("difference_brl"),
    )
