"""Loading the saved reports that a dashboard shows, each with its fixed schema.

The report runs of :mod:`marketlens.plans.reports` save into one folder per family,
``business``, ``customer`` and ``forecast``. This module knows where each shown report
lies and what its columns are, so a page gets typed tables without running a report.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.reports import read_by_key, read_report

TOP_CATEGORIES_TOTAL_GMV = (
    "category string, total_gmv_brl double, total_gmv_usd double, order_count bigint"
)

# Saved report -> (family folder, columns as saved).
REPORTS: dict[str, tuple[str, str]] = {
    "top_categories_total_gmv": ("business", TOP_CATEGORIES_TOTAL_GMV),
    "category_gmv_by_month": (
        "business",
        "order_month string, category string, gmv_brl double, gmv_usd double, mom_growth_pct double",
    ),
    "conversion_funnel_by_category": (
        "business",
        "category string, orders bigint, approved_orders bigint, canceled_orders bigint, "
        "approval_rate_pct double, cancellation_rate_pct double",
    ),
    "seller_performance": (
        "business",
        "seller_id string, seller_gmv_brl double, seller_orders bigint, "
        "avg_delivery_days double, avg_review_score double",
    ),
    "pricing_distribution_by_category": (
        "business",
        "category string, item_price_brl double, avg_review_score double",
    ),
    "delivery_time_vs_rating": (
        "business",
        "seller_id string, avg_delivery_days double, avg_review_score double, order_count bigint",
    ),
    "cohort_retention": (
        "customer",
        "cohort_month date, cohort_index bigint, cohort_size bigint, retained_customers bigint, "
        "retention_rate_pct double",
    ),
    "rfm_segment_sizes": ("customer", "segment string, customers bigint, pct_of_customers double"),
    "churn_90_plus_days": (
        "customer",
        "customer_unique_id string, last_purchase_date date, days_since_last_order bigint, "
        "lifetime_orders bigint",
    ),
    "forecast_metrics": (
        "forecast",
        "category string, mape_pct double, model string, test_weeks bigint",
    ),
}

# One folder per category; the category comes from the folder's name.
FORECASTS = (
    "week_start date, forecast double, lower_ci double, upper_ci double, "
    "model string, period bigint, status string, category string"
)

# Columns shown, where the saved report has more.
SHOWN = {
    "forecast_metrics": ("category", "mape_pct"),
    "forecasts": ("category", "week_start", "forecast", "lower_ci", "upper_ci"),
}


def load_dashboard(spark: SparkSession, reports_dir: str) -> dict[str, DataFrame]:
    """Every report the dashboard shows, by name; one never saved is an empty table."""
    tables = {
        name: read_report(spark, f"{reports_dir}/{family}/{name}", schema)
        for name, (family, schema) in REPORTS.items()
    }
    tables["forecasts"] = read_by_key(spark, f"{reports_dir}/forecast/forecasts", "category", FORECASTS)
    return {name: df.select(*SHOWN.get(name, df.columns)) for name, df in tables.items()}


def contents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per loaded table: its rows and its fields, each as ``'name type'``."""
    summaries = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"),
            "rows",
            F.array(*[F.lit(f"{f.name} {f.dataType.simpleString()}") for f in df.schema]).alias("fields"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionAll, summaries)
