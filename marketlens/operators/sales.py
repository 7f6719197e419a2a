"""Category, seller, geography and pricing reports over the item-level fact.

Every report reads the fact as built (canceled orders included). Money is summed
in whole cents so totals are exact, and rates are rounded half away from zero
with integer arithmetic. Top-k reports break ties on the entity key so results
are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions.dates import month_label
from marketlens.functions.money import cents_to_amount, ratio_round2, round2, to_cents


def category_col() -> Column:
    """Report category: the English name, or ``'unknown'`` (items and orders without one)."""
    return F.coalesce(F.col("product_category_name_english"), F.lit("unknown"))


def _gmv_cents(name: str = "item_gmv_brl") -> Column:
    return to_cents(F.col(name))


def _mean_days(seconds: Column) -> Column:
    """Mean of fractional days, rounded to two decimals exactly from whole seconds."""
    return ratio_round2(F.sum(seconds), F.count(seconds) * F.lit(86_400))


def _delivery_seconds() -> Column:
    return F.round(F.col("delivery_days") * F.lit(86_400)).cast("long")


def top_categories_total_gmv(fact: DataFrame) -> DataFrame:
    """Per category: total GMV in BRL and USD and distinct orders, largest GMV first.

    An order with items in two categories counts in both. USD sums the per-item
    rounded values.
    """
    return (
        fact.groupBy(category_col().alias("category"))
        .agg(
            F.sum(_gmv_cents("item_gmv_brl")).alias("_brl"),
            F.sum(_gmv_cents("item_gmv_usd")).alias("_usd"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .select(
            "category",
            cents_to_amount(F.col("_brl")).alias("total_gmv_brl"),
            cents_to_amount(F.col("_usd")).alias("total_gmv_usd"),
            "order_count",
        )
        .orderBy(F.col("total_gmv_brl").desc_nulls_last(), "category")
    )


def monthly_category_cents(fact: DataFrame) -> DataFrame:
    """Per (order_month, category): exact BRL and USD sums in cents (dated rows only)."""
    return (
        fact.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(
            month_label(F.col("order_purchase_timestamp")).alias("order_month"),
            category_col().alias("category"),
        )
        .agg(
            F.sum(_gmv_cents("item_gmv_brl")).alias("brl_cents"),
            F.sum(_gmv_cents("item_gmv_usd")).alias("usd_cents"),
        )
    )


def monthly_growth(monthly_cents: DataFrame) -> DataFrame:
    """Add month-over-month growth against the category's previous month present.

    Empty months are not filled, so "previous" can be several months back. The
    window runs over the aggregated (month, category) rows, a few per category.
    """
    w = Window.partitionBy("category").orderBy("order_month")
    prev = F.lag("brl_cents").over(w)
    growth = ratio_round2(F.col("brl_cents") - prev, prev, scale=100)
    return monthly_cents.select(
        "order_month",
        "category",
        cents_to_amount(F.col("brl_cents")).alias("gmv_brl"),
        cents_to_amount(F.col("usd_cents")).alias("gmv_usd"),
        growth.alias("mom_growth_pct"),
    )


def category_gmv_by_month(fact: DataFrame) -> DataFrame:
    """Monthly GMV per category with growth; by month, then GMV descending."""
    return monthly_growth(monthly_category_cents(fact)).orderBy(
        "order_month", F.col("gmv_brl").desc_nulls_last(), "category"
    )


def monthly_sales_and_payments(fact: DataFrame) -> DataFrame:
    """Per purchase month: item GMV and payments in BRL and USD, canceled orders included.

    The fact repeats an order's payments on each of its items, so rows are rolled up
    per order first. Orders without a purchase time share a row whose month is NULL.
    """
    per_order = fact.groupBy(
        "order_id", month_label(F.col("order_purchase_timestamp")).alias("order_month")
    ).agg(
        F.sum(_gmv_cents("item_gmv_brl")).alias("item_gmv_brl"),
        F.sum(_gmv_cents("item_gmv_usd")).alias("item_gmv_usd"),
        F.max(_gmv_cents("payment_value_brl")).alias("payment_value_brl"),
        F.max(_gmv_cents("payment_value_usd")).alias("payment_value_usd"),
    )
    amounts = per_order.columns[2:]
    return (
        per_order.groupBy("order_month")
        .agg(*[cents_to_amount(F.sum(c)).alias(c) for c in amounts])
        .orderBy("order_month")
    )


def conversion_funnel_by_category(fact: DataFrame, min_orders: int = 50) -> DataFrame:
    """Per category: orders, approved and canceled orders and their rates (≥ ``min_orders``).

    Counts run over distinct (order, category, status, approved, canceled) tuples;
    an order can be both approved and canceled.
    """
    tuples = fact.select(
        "order_id",
        category_col().alias("category"),
        "order_status",
        F.col("order_approved_at").isNotNull().alias("approved"),
        F.coalesce(F.col("order_status") == "canceled", F.lit(False)).alias("canceled"),
    ).distinct()
    counts = tuples.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("approved")).alias("approved_orders"),
        F.count_if(F.col("canceled")).alias("canceled_orders"),
    )
    return (
        counts.where(F.col("orders") >= min_orders)
        .select(
            "category",
            "orders",
            "approved_orders",
            "canceled_orders",
            ratio_round2(F.col("approved_orders"), F.col("orders"), 100).alias(
                "approval_rate_pct"
            ),
            ratio_round2(F.col("canceled_orders"), F.col("orders"), 100).alias(
                "cancellation_rate_pct"
            ),
        )
        .orderBy(F.col("orders").desc(), "category")
    )


def seller_performance(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Per seller with ≥ ``min_orders`` orders: GMV, orders, mean delivery days and score.

    Means are over the seller's fact rows (weighted by items) and skip NULLs per
    column. A seller holding a large share of items is aggregated map-side first.
    """
    return (
        fact.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.sum(_gmv_cents()).alias("_gmv"),
            F.count_distinct("order_id").alias("seller_orders"),
            _mean_days(_delivery_seconds()).alias("avg_delivery_days"),
            round2(F.avg("avg_review_score")).alias("avg_review_score"),
        )
        .where(F.col("seller_orders") >= min_orders)
        .select(
            "seller_id",
            cents_to_amount(F.col("_gmv")).alias("seller_gmv_brl"),
            "seller_orders",
            "avg_delivery_days",
            "avg_review_score",
        )
        .orderBy(F.col("seller_gmv_brl").desc_nulls_last(), "seller_id")
    )


def seller_state_performance(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state: sellers, GMV, orders, mean delivery days and mean review score.

    Items whose seller is missing from ``sellers`` share a row whose state is NULL. The
    means are over items, as in :func:`seller_performance`, but no order threshold applies.
    """
    places = sellers.select("seller_id", "seller_state")
    return (
        fact.where(F.col("seller_id").isNotNull())
        .select("seller_id", "order_id", "item_gmv_brl", "delivery_days", "avg_review_score")
        .join(places, "seller_id", "left")
        .groupBy("seller_state")
        .agg(
            F.count_distinct("seller_id").alias("sellers"),
            cents_to_amount(F.sum(_gmv_cents())).alias("gmv_brl"),
            F.count_distinct("order_id").alias("orders"),
            _mean_days(_delivery_seconds()).alias("avg_delivery_days"),
            round2(F.avg("avg_review_score")).alias("avg_review_score"),
        )
        .orderBy(F.col("gmv_brl").desc_nulls_last(), "seller_state")
    )


def delivery_time_vs_rating(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Per seller: mean delivery days and score over fully known rows (≥ ``min_orders``).

    Rows missing the seller, delivery time or score are dropped entirely, so the
    values can differ from :func:`seller_performance`.
    """
    known = fact.where(
        F.col("seller_id").isNotNull()
        & F.col("delivery_days").isNotNull()
        & F.col("avg_review_score").isNotNull()
    )
    return (
        known.groupBy("seller_id")
        .agg(
            _mean_days(_delivery_seconds()).alias("avg_delivery_days"),
            round2(F.avg("avg_review_score")).alias("avg_review_score"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .where(F.col("order_count") >= min_orders)
        .orderBy(F.col("order_count").desc(), "seller_id")
    )


def geographic_category_demand(fact: DataFrame, min_orders: int = 10) -> DataFrame:
    """Orders and GMV per (state, city, category) cell with ≥ ``min_orders`` orders.

    Texts compare exactly, so city spellings differing in case or blanks are
    separate cells, and a NULL city is its own cell.
    """
    return (
        fact.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state", "customer_city", category_col().alias("category"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(_gmv_cents()).alias("_gmv"),
        )
        .where(F.col("orders") >= min_orders)
        .select(
            "customer_state",
            "customer_city",
            "category",
            "orders",
            cents_to_amount(F.col("_gmv")).alias("gmv_brl"),
        )
        .orderBy(
            F.col("gmv_brl").desc_nulls_last(), "customer_state", "customer_city", "category"
        )
    )


def pricing_distribution_by_category(fact: DataFrame) -> DataFrame:
    """Item-level (category, price, order review score) for priced, reviewed items."""
    return fact.where(
        F.col("item_price_brl").isNotNull() & F.col("avg_review_score").isNotNull()
    ).select(category_col().alias("category"), "item_price_brl", "avg_review_score")


def category_kpis(totals: DataFrame) -> DataFrame:
    """One headline row: categories, total GMV and summed order counts.

    ``orders`` sums per-category counts, so an order in several categories counts
    once per category.
    """
    return totals.agg(
        F.count_distinct("category").alias("categories"),
        cents_to_amount(F.sum(to_cents(F.col("total_gmv_brl")))).alias("total_gmv_brl"),
        F.sum("order_count").cast("long").alias("orders"),
    )


def top_categories(totals: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` categories by total GMV (NULL last), ties by category."""
    return totals.orderBy(F.col("total_gmv_brl").desc_nulls_last(), "category").limit(n)


def top_category_trends(
    monthly: DataFrame,
    totals: DataFrame,
    n: int = 10,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Monthly rows of the top ``n`` categories, or of a chosen list (empty keeps all)."""
    if categories is None:
        top = top_categories(totals, n).select("category")
        chosen = monthly.join(F.broadcast(top), "category", "left_semi")
    elif len(categories) == 0:
        chosen = monthly
    else:
        chosen = monthly.where(F.col("category").isin(list(categories)))
    return chosen.select(*monthly.columns)


def top_funnel_categories(funnel: DataFrame, n: int = 10) -> DataFrame:
    return funnel.orderBy(F.col("orders").desc(), "category").limit(n)


def top_sellers(sellers: DataFrame, n: int = 10) -> DataFrame:
    return sellers.orderBy(F.col("seller_gmv_brl").desc_nulls_last(), "seller_id").limit(n)


def top_states(geo: DataFrame, n: int = 12) -> DataFrame:
    """States by GMV summed over the qualifying city-category cells.

    Only cells that reached the order threshold contribute, so the totals
    understate each state's GMV.
    """
    return (
        geo.groupBy("customer_state")
        .agg(cents_to_amount(F.sum(to_cents(F.col("gmv_brl")))).alias("gmv_brl"))
        .orderBy(F.col("gmv_brl").desc_nulls_last(), "customer_state")
        .limit(n)
    )


def busiest_sellers(delivery: DataFrame, n: int = 30) -> DataFrame:
    return delivery.orderBy(F.col("order_count").desc(), "seller_id").limit(n)
