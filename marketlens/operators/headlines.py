"""The headline findings about the shop, in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import ratio_round2, to_cents


def headline_insights(
    totals: DataFrame, persons: DataFrame, segments: DataFrame, states: DataFrame, months: DataFrame, first: int = 3
) -> DataFrame:
    """Category concentration, one-time buyers, At-Risk share, leading state and fastest-growing category.

    Built from other reports: category totals, RFM base values, segment sizes, top states
    and monthly category sales. A finding is NULL when the rows it rests on are missing.
    """
    gmv = F.sum(to_cents(F.col("total_gmv_brl")))
    leading = totals.orderBy(F.col("total_gmv_brl").desc_nulls_last(), "category").limit(first)
    once = persons.agg(ratio_round2(F.count_if(F.col("frequency") == 1), F.count(F.lit(1)), 100))
    at_risk = F.max(F.when(F.col("segment") == "At-Risk", F.col("pct_of_customers")).otherwise(0.0))
    largest = states.orderBy(F.col("gmv_brl").desc_nulls_last(), "customer_state").limit(1)
    growing = months.where(F.col("mom_growth_pct").isNotNull()).orderBy(F.desc("mom_growth_pct"), "category").limit(1)
    return totals.sparkSession.range(1).select(
        ratio_round2(leading.agg(gmv).scalar(), totals.agg(gmv).scalar(), 100).alias("top3_gmv_share_pct"),
        once.scalar().alias("never_reordered_pct"),
        segments.agg(at_risk).scalar().alias("at_risk_pct"),
        largest.select("customer_state").scalar().alias("top_state"),
        growing.select("category").scalar().alias("fastest_growing_category"),
    )
