"""Report runs: compute a family of reports from the stored fact and save them.

Each run reads the stored fact table (an error if it is missing), writes every
report as CSV with a header under its name, writes a one-row summary, and
returns ``(report, rows)`` with the number of rows saved for each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import customers, forecasting, sales, stats
from marketlens.sources.reports import export_by_key, export_report, export_reports


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored fact table; raises an error when it was never built."""
    return spark.read.parquet(fact_path)


def business_insights_reports(spark: SparkSession, fact_path: str, out_dir: str) -> DataFrame:
    """The seven sales reports and a summary holding the price-review correlation."""
    fact = read_fact(spark, fact_path)
    pricing = sales.pricing_distribution_by_category(fact)
    reports = {
        "category_gmv_by_month": sales.category_gmv_by_month(fact),
        "top_categories_total_gmv": sales.top_categories_total_gmv(fact),
        "conversion_funnel_by_category": sales.conversion_funnel_by_category(fact),
        "pricing_distribution_by_category": pricing,
        "seller_performance": sales.seller_performance(fact),
        "delivery_time_vs_rating": sales.delivery_time_vs_rating(fact),
        "geographic_category_demand": sales.geographic_category_demand(fact),
    }
    saved = export_reports(spark, reports, out_dir)
    export_report(stats.price_review_correlation(pricing), f"{out_dir}/summary")
    return saved


def customer_insights_reports(spark: SparkSession, fact_path: str, out_dir: str) -> DataFrame:
    """Order levels, cohorts, retention and its matrix, churn, RFM metrics and segment sizes, and a summary.

    Churned customers are saved as ``churn_90_plus_days``.
    """
    fact = read_fact(spark, fact_path)
    retention = customers.cohort_retention(fact)
    churn = customers.churned_customers(fact)
    rfm = customers.rfm_metrics(customers.rfm_base(fact))
    segments = customers.rfm_segment_sizes(rfm)
    reports = {
        "order_level": customers.order_level(fact),
        "customer_cohorts": customers.customer_cohorts(fact),
        "cohort_retention": retention,
        "churn_90_plus_days": churn,
        "rfm_metrics": rfm,
        "rfm_segment_sizes": segments,
        "retention_matrix": customers.retention_matrix(retention),
    }
    saved = export_reports(spark, reports, out_dir)
    export_report(customers.customer_kpis(churn, segments), f"{out_dir}/summary")
    return saved


def demand_forecast_reports(
    spark: SparkSession, fact_path: str, out_dir: str, top_n: int = 3, test_weeks: int = 12
) -> DataFrame:
    """Weekly GMV of the top categories, a holdout backtest and a forward forecast each.

    Forecasts are saved one folder per category (partition folders keep every
    category name distinct); metrics and summary are saved beside them.
    """
    fact = read_fact(spark, fact_path)
    ranking = forecasting.top_categories_by_gmv(fact)
    weekly = forecasting.weekly_category_gmv(fact)
    series = forecasting.forecast_input_series(fact, top_n)
    metrics = forecasting.forecast_metrics(fact, top_n, test_weeks)
    forecast = forecasting.sarima_forecast(series, test_weeks, test_weeks).where(
        F.col("status") == "ok"
    )
    forecast_rows = export_by_key(forecast, "category", f"{out_dir}/forecasts")
    saved = export_reports(
        spark,
        {
            "weekly_category_gmv": weekly,
            "top_categories_by_gmv": ranking,
            "forecast_metrics": metrics,
            "summary": forecasting.forecast_summary(metrics, ranking),
        },
        out_dir,
    )
    written = spark.createDataFrame([("forecasts", forecast_rows)], "report string, rows bigint")
    return saved.unionByName(written)
