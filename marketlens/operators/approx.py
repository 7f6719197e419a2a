"""Approximate distinct order counts for very large fact tables.

``count(DISTINCT order_id)`` per group shuffles every (group, order) pair. A
HyperLogLog sketch is merged map-side instead, so only one sketch per group and
partition moves. It starts as a short list of hashes, which counts small groups
almost exactly in little memory, and grows to at most 16 KB, with a standard error
below 1%. GMV stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import cents_to_amount, to_cents
from marketlens.operators.sales import category_col

LOG_BUCKETS = 14


def _approx_orders():
    return F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", LOG_BUCKETS)), F.lit(1)).cast("long")


def approx_category_order_counts(fact: DataFrame) -> DataFrame:
    """Per category: exact total GMV and an approximate distinct order count."""
    return (
        fact.groupBy(category_col().alias("category"))
        .agg(
            cents_to_amount(F.sum(to_cents(F.col("item_gmv_brl")))).alias("total_gmv_brl"),
            _approx_orders().alias("approx_order_count"),
        )
        .orderBy(F.col("total_gmv_brl").desc_nulls_last(), "category")
    )


def approx_seller_order_counts(fact: DataFrame) -> DataFrame:
    """Per seller (no threshold): exact GMV and an approximate distinct order count."""
    return (
        fact.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            cents_to_amount(F.sum(to_cents(F.col("item_gmv_brl")))).alias("seller_gmv_brl"),
            _approx_orders().alias("approx_orders"),
        )
        .orderBy(F.col("seller_gmv_brl").desc_nulls_last(), "seller_id")
    )
