"""Customer reports: cohorts, retention, churn and RFM segmentation.

A customer here is the *person*, ``customer_unique_id``, whatever customer ids
they ordered under. All reports use fact rows with a person and a purchase time,
canceled orders included. Dates are whole calendar dates, and "today" is the
latest purchase date in the data, not the clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions.dates import month_start, purchase_date
from marketlens.functions.money import cents_to_amount, ratio_round2, to_cents
from marketlens.operators.ranking import approx_ntiles, exact_ntile
from marketlens.operators.sales import category_col
from marketlens.workspace import ensure_checkpoint_dir

PERSON = "customer_unique_id"


def customer_rows(fact: DataFrame) -> DataFrame:
    """Fact rows that belong to a person and have a purchase time."""
    return fact.where(
        F.col(PERSON).isNotNull() & F.col("order_purchase_timestamp").isNotNull()
    )


def latest_purchase_date(rows: DataFrame) -> Column:
    """The data's "today": the latest purchase date, as a scalar subquery."""
    return rows.agg(F.max(purchase_date(F.col("order_purchase_timestamp")))).scalar()


def order_level(fact: DataFrame) -> DataFrame:
    """Per order: person, purchase date and month, and unrounded item GMV (NULL without items)."""
    ts = F.col("order_purchase_timestamp")
    return (
        customer_rows(fact)
        .groupBy(
            "order_id",
            PERSON,
            purchase_date(ts).alias("purchase_date"),
            month_start(ts).alias("purchase_month"),
        )
        .agg(cents_to_amount(F.sum(to_cents(F.col("item_gmv_brl")))).alias("order_gmv_brl"))
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Per person: the first day of the month of their earliest purchase.

    Person-level results are left unsorted: ordering every person would add a
    full shuffle only for presentation.
    """
    return (
        customer_rows(fact)
        .groupBy(PERSON)
        .agg(F.min(month_start(F.col("order_purchase_timestamp"))).alias("cohort_month"))
    )


def _months_since_first() -> Column:
    years = F.year("month") - F.year("cohort_month")
    return (years * 12 + F.month("month") - F.month("cohort_month")).cast("long")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Per (cohort month, month offset): persons active then and their share of the cohort.

    Activity is de-duplicated to (person, month) first, with map-side combining, so a
    person with very many orders costs at most one row per month. Offsets nobody
    was active in have no row; offset 0 is always 100.
    """
    active = (
        customer_rows(fact)
        .select(PERSON, month_start(F.col("order_purchase_timestamp")).alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(PERSON))
    )
    indexed = with_cohort.select("cohort_month", _months_since_first().alias("cohort_index"))
    counts = indexed.groupBy("cohort_month", "cohort_index").agg(
        F.count(F.lit(1)).alias("retained_customers")
    )
    size = F.max(
        F.when(F.col("cohort_index") == 0, F.col("retained_customers"))
    ).over(Window.partitionBy("cohort_month"))
    return (
        counts.withColumn("cohort_size", size)
        .select(
            "cohort_month",
            "cohort_index",
            "cohort_size",
            "retained_customers",
            ratio_round2(F.col("retained_customers"), F.col("cohort_size"), 100).alias(
                "retention_rate_pct"
            ),
        )
        .orderBy("cohort_month", "cohort_index")
    )


def cohort_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per (cohort month, month offset): what the cohort spent then, so far, and so far per customer.

    Rows are those of :func:`cohort_retention`. Persons who never came back count in the
    value per customer. Spending is summed per person and month first; the running sum
    covers cohorts and months only.
    """
    spent = (
        customer_rows(fact)
        .groupBy(PERSON, month_start(F.col("order_purchase_timestamp")).alias("month"))
        .agg(F.sum(to_cents(F.col("item_gmv_brl"))).alias("cents"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON)))
    )
    months = spent.groupBy("cohort_month", _months_since_first().alias("cohort_index")).agg(
        F.count(F.lit(1)).alias("buyers"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents")
    )
    cohort = Window.partitionBy("cohort_month")
    so_far = cohort.orderBy("cohort_index").rowsBetween(Window.unboundedPreceding, 0)
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("buyers"))).over(cohort)
    return (
        months.withColumns({"cohort_size": size, "total": F.sum("cents").over(so_far)})
        .select(
            "cohort_month",
            "cohort_index",
            "cohort_size",
            cents_to_amount(F.col("cents")).alias("gmv_brl"),
            cents_to_amount(F.col("total")).alias("cumulative_gmv_brl"),
            ratio_round2(F.col("total"), F.col("cohort_size") * 100).alias("value_per_customer_brl"),
        )
        .orderBy("cohort_month", "cohort_index")
    )


def retention_matrix(retention: DataFrame, max_index: int = 12) -> DataFrame:
    """Cohort × offset matrix of retention rates; columns ``0``..``max_index`` always exist."""
    offsets = list(range(max_index + 1))
    wide = (
        retention.where(F.col("cohort_index").between(0, max_index))
        .groupBy("cohort_month")
        .pivot("cohort_index", offsets)
        .agg(F.first("retention_rate_pct"))
    )
    return wide.select(
        "cohort_month", *[F.col(str(i)).cast("double").alias(str(i)) for i in offsets]
    ).orderBy("cohort_month")


def _person_activity(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = customer_rows(fact)
    return rows, rows.groupBy(PERSON).agg(
        F.max(purchase_date(F.col("order_purchase_timestamp"))).alias("last_purchase_date"),
        F.count_distinct("order_id").alias("lifetime_orders"),
    )


def churned_customers(fact: DataFrame, inactive_days: int = 90) -> DataFrame:
    """Persons whose last purchase is ``inactive_days`` or more before the data's latest date.

    Unsorted; :func:`longest_churned` gives the longest-inactive persons first.
    """
    rows, activity = _person_activity(fact)
    days = F.datediff(latest_purchase_date(rows), F.col("last_purchase_date")).cast("long")
    return activity.select(
        PERSON,
        "last_purchase_date",
        days.alias("days_since_last_order"),
        "lifetime_orders",
    ).where(F.col("days_since_last_order") >= inactive_days)


def longest_churned(churn: DataFrame, n: int = 50) -> DataFrame:
    return churn.orderBy(F.col("days_since_last_order").desc(), PERSON).limit(n)


def rfm_base(fact: DataFrame, dedupe_item_values: bool = True) -> DataFrame:
    """Per person: recency (days), frequency (orders) and monetary value.

    With ``dedupe_item_values`` monetary sums distinct (order, date, item GMV)
    values, so equal-valued items of one order count once; without it every item
    counts. Both are computed per order first (partitioned by order, which spreads a
    heavy person and serves the distinct values too), then per person.
    """
    rows = customer_rows(fact)
    ts = F.col("order_purchase_timestamp")
    items = rows.select(
        PERSON, "order_id", purchase_date(ts).alias("d"), to_cents(F.col("item_gmv_brl")).alias("_item")
    ).repartition("order_id")
    order_value = F.sum_distinct(F.col("_item")) if dedupe_item_values else F.sum("_item")
    per_order = items.groupBy(PERSON, "order_id", "d").agg(order_value.alias("_cents"))
    per_person = per_order.groupBy(PERSON).agg(
        F.max("d").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_cents").alias("_cents"),
    )
    return per_person.select(
        PERSON,
        F.datediff(latest_purchase_date(rows), F.col("_last")).cast("long").alias("recency"),
        "frequency",
        cents_to_amount(F.col("_cents")).alias("monetary"),
    )


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """Segment rule, first match wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal")
        .when((r <= 2) & (f >= 3), "At-Risk")
        .when((r <= 2) & (f <= 2), "Lost")
        .otherwise("Potential")
    )


def _reverse_recency(scored: DataFrame, tiles: int) -> DataFrame:
    r = (F.lit(tiles + 1) - F.col("_r")).cast("long")
    return scored.withColumn("r_score", r).drop("_r")


def _scored(base: DataFrame, tiles: int) -> DataFrame:
    scored = exact_ntile(base, "recency", PERSON, "_r", tiles)
    scored = exact_ntile(scored, "frequency", PERSON, "f_score", tiles)
    scored = exact_ntile(scored, "monetary", PERSON, "m_score", tiles)
    return _reverse_recency(scored, tiles)


def rfm_metrics(base: DataFrame, tiles: int = 5) -> DataFrame:
    """RFM base plus quintile scores and segment.

    Tiles order each value ascending with NULLs first and ties broken by person,
    and are exact: computed with :func:`exact_ntile`, never in one task.
    ``r_score`` is reversed so recent buyers score highest.
    """
    scored = _scored(base, tiles)
    return scored.select(
        PERSON,
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"),
    )


def approx_rfm_scores(base: DataFrame, tiles: int = 5) -> DataFrame:
    """RFM scores and segment from sketched tile boundaries (no ordering pass).

    The base values are checkpointed once, since the three tiles read them in
    four shared aggregate passes.
    """
    ensure_checkpoint_dir(base.sparkSession)
    columns = [("recency", "_r"), ("frequency", "f_score"), ("monetary", "m_score")]
    scored = _reverse_recency(
        approx_ntiles(base.checkpoint(eager=True), columns, PERSON, tiles), tiles
    )
    return scored.select(
        PERSON,
        "r_score",
        "f_score",
        "m_score",
        rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"),
    )


def rfm_segment_sizes(rfm: DataFrame) -> DataFrame:
    """Persons per segment and their share of all persons, largest first.

    The total is summed over the segment tally (five rows at most) rather than
    counted in a second pass over all persons.
    """
    sizes = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    everyone = F.sum("customers").over(Window.partitionBy())
    return sizes.select(
        "segment",
        "customers",
        ratio_round2(F.col("customers"), everyone, 100).alias("pct_of_customers"),
    ).orderBy(F.col("customers").desc(), "segment")


def rfm_segment_migration(fact: DataFrame, days_back: int = 90) -> DataFrame:
    """Persons per pair of RFM segments: ``days_back`` days before the latest purchase, and now.

    The earlier scoring has its own latest date, persons and quintiles, as if later
    rows did not exist. ``from_segment`` is NULL for persons who first bought later.
    """
    rows = customer_rows(fact)
    until = F.date_sub(latest_purchase_date(rows), days_back)
    earlier = rows.where(purchase_date(F.col("order_purchase_timestamp")) <= until)
    now = rfm_metrics(rfm_base(fact)).select(PERSON, F.col("segment").alias("to_segment"))
    before = rfm_metrics(rfm_base(earlier)).select(PERSON, F.col("segment").alias("from_segment"))
    pairs = (
        now.join(before, PERSON, "left")
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    same_start = F.sum("customers").over(Window.partitionBy("from_segment"))
    share = ratio_round2(F.col("customers"), same_start, 100)
    return pairs.withColumn("pct_of_from", share).orderBy("from_segment", "to_segment")


def favourite_categories(fact: DataFrame) -> DataFrame:
    """Per person: the category they spent most in, over all their dated items.

    Categories without item values come last, ties go to the first name in binary
    order. Sums per (person, category) keep even the heaviest buyer to a few rows.
    """
    per_category = (
        customer_rows(fact)
        .groupBy(PERSON, category_col().alias("category"))
        .agg(F.sum(to_cents(F.col("item_gmv_brl"))).alias("cents"))
    )
    rank = F.struct(F.col("cents").isNull().alias("unknown"), (-F.col("cents")).alias("k"), "category")
    return per_category.groupBy(PERSON).agg(F.min_by("category", rank).alias("favourite_category"))


def reactivation_list(fact: DataFrame, segment: str = "At-Risk") -> DataFrame:
    """Every person of one RFM segment with recency, frequency, monetary value and favourite category."""
    chosen = rfm_metrics(rfm_base(fact)).where(F.col("segment") == segment)
    return chosen.select(PERSON, "recency", "frequency", "monetary").join(
        favourite_categories(fact), PERSON
    )


def customer_kpis(churn: DataFrame, segments: DataFrame) -> DataFrame:
    """One row: churned persons, number of segments and the largest segment ('N/A' if none)."""
    churned = churn.agg(F.count(F.lit(1))).scalar()
    largest = F.min_by(
        F.col("segment"), F.struct((-F.col("customers")).alias("k"), F.col("segment"))
    )
    return segments.agg(
        F.count_distinct("segment").alias("segments"),
        F.coalesce(largest, F.lit("N/A")).alias("largest_segment"),
    ).select(churned.cast("long").alias("churned_customers"), "segments", "largest_segment")
