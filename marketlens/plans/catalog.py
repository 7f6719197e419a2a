"""Every report and job of the library as a function of ``(spark, data_dir)``.

``data_dir`` is the folder holding the raw tables (one Parquet file per table).
Reports read the fact table, which is built from the raw tables once per Spark
application, and again when their files change, and stored as Parquet; each report is then a lazy plan over that
table, with only the columns it needs read. Staging-level queries plan directly
from the raw tables. Job functions (staging, the stored fact, saved reports,
full refresh) write their tables under the shared folder named by
``spark.checkpoint.dir`` (see :mod:`marketlens.workspace`) and return what they
saved.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.money import USD_RATE
from marketlens.operators import baskets, customers, forecasting, headlines, lanes, late_risk, model, reconciliation, sales, stats
from marketlens.operators.approx import approx_category_order_counts as _approx_categories
from marketlens.operators.approx import approx_seller_order_counts as _approx_sellers
from marketlens.plans import dashboard, refresh, reports
from marketlens.sources import raw as raw_tables
from marketlens.sources.reports import export_by_key, export_report, read_by_key, read_report
from marketlens.sources.validation import validate_raw_tables
from marketlens.workspace import files_state, workspace


def _staged(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return raw_tables.staged_from_raw(spark, data_dir, names or raw_tables.FACT_INPUTS)


@dataclass(frozen=True)
class _StoredFact:
    """Where a fact is stored and the raw files it was built from."""

    folder: str
    inputs: tuple


_BUILT: dict[tuple[str, str, float], _StoredFact] = {}
_BUILD_LOCK = threading.Lock()


def _current(
    spark: SparkSession, data_dir: str, usd_rate: float = USD_RATE, anew: bool = False
) -> str:
    """Folder of the stored fact; built if this application has none of the raw files as they are now.

    Like the fact table of a warehouse, the fact is materialised once and every
    report reads it, so the staging and the joins are not repeated per report, and
    reports get column pruning and filter pushdown on Parquet. Facts at different
    exchange rates stand side by side; ``anew`` builds even if one is there.
    """
    root = workspace(spark, data_dir, "fact")
    key = (spark.sparkContext.applicationId, root, float(usd_rate))
    with _BUILD_LOCK:
        inputs = files_state(spark, [raw_tables.table_path(data_dir, n) for n in raw_tables.FACT_INPUTS])
        known = _BUILT.get(key)
        if anew or known is None or known.inputs != inputs:
            folder, _ = refresh.rebuild_fact(_staged(spark, data_dir), root, usd_rate)
            _BUILT[key] = _StoredFact(folder, inputs)
        return _BUILT[key].folder


def _stored_fact(spark: SparkSession, data_dir: str) -> str:
    return f"{_current(spark, data_dir)}/fact_orders"


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_stored_fact(spark, data_dir))


# ---- staging and the fact ----


def stage_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and replace all nine staging tables; rows read and staged per table."""
    return raw_tables.write_staging(spark, data_dir, workspace(spark, data_dir, "staging"))


def raw_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty values per checked raw column; the faulty rows are set aside in the shared folder."""
    return validate_raw_tables(spark, data_dir, workspace(spark, data_dir, "faulty_rows"))


def parse_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_tables.parse_order_timestamps(
        raw_tables.read_raw_table(spark, data_dir, "shop_orders")
    )


def build_fact_orders(spark: SparkSession, data_dir: str, usd_rate: float = USD_RATE) -> DataFrame:
    """Stage, build and store the fact table with its audit counts; return it.

    Reports at other exchange rates, the default one included, keep their own fact.
    """
    return spark.read.parquet(f"{_current(spark, data_dir, usd_rate, anew=True)}/fact_orders")


def refresh_at_exchange_rate(
    spark: SparkSession, data_dir: str, usd_rate: float = 0.25
) -> DataFrame:
    """Restage and rebuild at one run's exchange rate; monthly sales and payments at that rate.

    Staging, fact and audit of the run are stored apart from those at other rates.
    """
    work_dir = workspace(spark, data_dir, f"at_rate/{float(usd_rate)}")
    _, folder, _ = refresh.stage_and_rebuild(spark, data_dir, work_dir, usd_rate=usd_rate)
    return sales.monthly_sales_and_payments(spark.read.parquet(f"{folder}/fact_orders"))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _staged(spark, data_dir, "products", "category_names")
    return model.dim_products(st["products"], st["category_names"])


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _staged(spark, data_dir, "order_items", "products", "category_names")
    dim = model.dim_products(st["products"], st["category_names"])
    return model.order_items_enriched(st["order_items"], dim)


def order_payment_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.order_payment_agg(_staged(spark, data_dir, "order_payments")["order_payments"])


def order_review_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.order_review_agg(_staged(spark, data_dir, "order_reviews")["order_reviews"])


def delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.delivery_days(_staged(spark, data_dir, "shop_orders")["shop_orders"])


def etl_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit counts that were recorded when the fact was built."""
    return spark.read.parquet(f"{_current(spark, data_dir)}/etl_quality_checks")


# ---- sales reports ----


def top_categories_total_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_categories_total_gmv(_fact(spark, data_dir))


def category_gmv_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_gmv_by_month(_fact(spark, data_dir))


def conversion_funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.conversion_funnel_by_category(_fact(spark, data_dir))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seller_performance(_fact(spark, data_dir))


def delivery_time_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.delivery_time_vs_rating(_fact(spark, data_dir))


def geographic_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.geographic_category_demand(_fact(spark, data_dir))


def pricing_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.pricing_distribution_by_category(_fact(spark, data_dir))


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_kpis(sales.top_categories_total_gmv(_fact(spark, data_dir)))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_categories(sales.top_categories_total_gmv(_fact(spark, data_dir)))


def top_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    return sales.top_category_trends(
        sales.category_gmv_by_month(fact), sales.top_categories_total_gmv(fact)
    )


def top_funnel_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_funnel_categories(
        sales.conversion_funnel_by_category(_fact(spark, data_dir))
    )


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_sellers(sales.seller_performance(_fact(spark, data_dir)))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_states(sales.geographic_category_demand(_fact(spark, data_dir)))


def busiest_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.busiest_sellers(sales.delivery_time_vs_rating(_fact(spark, data_dir)))


def seller_state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    sellers = _staged(spark, data_dir, "sellers")["sellers"]
    return sales.seller_state_performance(_fact(spark, data_dir), sellers)


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ("shop_orders", "customers", "order_items", "sellers", "geolocation")
    return lanes.delivery_lanes(_staged(spark, data_dir, *tables))


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_risk.late_delivery_risk(_staged(spark, data_dir, "shop_orders", "customers", "order_items", "sellers"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.payment_reconciliation(_staged(spark, data_dir, "shop_orders", "order_items", "order_payments"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(_staged(spark, data_dir, "order_items")["order_items"])


def category_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = _staged(spark, data_dir, "order_reviews")["order_reviews"]
    return baskets.category_review_words(reviews, _fact(spark, data_dir))


def headline_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline findings, from the reports that hold them."""
    fact = _fact(spark, data_dir)
    persons = customers.rfm_base(fact)
    return headlines.headline_insights(
        sales.top_categories_total_gmv(fact),
        persons,
        customers.rfm_segment_sizes(customers.rfm_metrics(persons)),
        sales.top_states(sales.geographic_category_demand(fact)),
        sales.category_gmv_by_month(fact),
    )


def price_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    pricing = sales.pricing_distribution_by_category(_fact(spark, data_dir))
    return stats.price_review_correlation(pricing)


def price_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    pricing = sales.pricing_distribution_by_category(_fact(spark, data_dir))
    return stats.price_review_trend(pricing)


def price_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_review_sample(_fact(spark, data_dir))


def price_review_trend_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_review_trend_on_sample(_fact(spark, data_dir))


def delivery_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.delivery_rating_trend(sales.delivery_time_vs_rating(_fact(spark, data_dir)))


def price_box_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_box_by_category(
        sales.pricing_distribution_by_category(_fact(spark, data_dir))
    )


def delivery_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.delivery_rating_band(sales.delivery_time_vs_rating(_fact(spark, data_dir)))


def approx_category_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx_categories(_fact(spark, data_dir))


def approx_seller_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx_sellers(_fact(spark, data_dir))


# ---- customer reports ----


def order_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.order_level(_fact(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_cohorts(_fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(_fact(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.retention_matrix(customers.cohort_retention(_fact(spark, data_dir)))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_lifetime_value(_fact(spark, data_dir))


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churned_customers(_fact(spark, data_dir))


def longest_churned(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.longest_churned(customers.churned_customers(_fact(spark, data_dir)))


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_base(_fact(spark, data_dir))


def rfm_base_full_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_base(_fact(spark, data_dir), dedupe_item_values=False)


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_metrics(customers.rfm_base(_fact(spark, data_dir)))


def rfm_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = customers.rfm_metrics(customers.rfm_base(_fact(spark, data_dir)))
    return customers.rfm_segment_sizes(rfm)


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_segment_migration(_fact(spark, data_dir))


def reactivation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.reactivation_list(_fact(spark, data_dir))


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    segments = customers.rfm_segment_sizes(customers.rfm_metrics(customers.rfm_base(fact)))
    return customers.customer_kpis(customers.churned_customers(fact), segments)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.approx_rfm_scores(customers.rfm_base(_fact(spark, data_dir)))


# ---- demand series and forecasts ----


def weekly_category_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.weekly_category_gmv(_fact(spark, data_dir))


def top_categories_by_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.top_categories_by_gmv(_fact(spark, data_dir))


def _dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.fill_weekly_gaps(forecasting.weekly_category_gmv(_fact(spark, data_dir)))


def fill_weekly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dense_series(spark, data_dir)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.holdout_split(_dense_series(spark, data_dir))


def seasonal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.seasonal_period(_dense_series(spark, data_dir))


def demand_series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.demand_series_status(_dense_series(spark, data_dir))


def holdout_mape_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    split = forecasting.holdout_split(_dense_series(spark, data_dir))
    return forecasting.holdout_mape_naive(split.where("split != 'short'"))


def forecast_input_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_input_series(_fact(spark, data_dir))


def sarima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of every category's weekly series."""
    return forecasting.sarima_backtest(_dense_series(spark, data_dir))


def forecast_accuracy_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_accuracy_by_period(_dense_series(spark, data_dir))


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward forecast of every category's weekly series."""
    return forecasting.sarima_forecast(_dense_series(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_metrics(_fact(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    return forecasting.forecast_summary(
        forecasting.forecast_metrics(fact), forecasting.top_categories_by_gmv(fact)
    )


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    series = forecasting.forecast_input_series(_fact(spark, data_dir))
    return forecasting.forecast_timeline(series, forecasting.sarima_forecast(series))


def forecast_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_all_categories(_dense_series(spark, data_dir))


SERIES_SCHEMA = "week_start date, weekly_gmv_brl double, category string"


def forecast_export_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each forecast category's table in its own folder plus the metrics; read back."""
    fact = _fact(spark, data_dir)
    out_dir = workspace(spark, data_dir, "forecast_export")
    series = forecasting.forecast_input_series(fact)
    forecast = forecasting.sarima_forecast(series).where("status = 'ok'")
    export_by_key(forecast, "category", f"{out_dir}/forecasts")
    export_report(forecasting.forecast_metrics(fact), f"{out_dir}/metrics")
    saved = read_by_key(spark, f"{out_dir}/forecasts", "category", dashboard.FORECASTS)
    return saved.select(
        "category", "week_start", "forecast", "lower_ci", "upper_ci", "model", "period", "status"
    )


def export_series_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dense series one folder per category and read them back."""
    out_dir = workspace(spark, data_dir, "series_by_category")
    export_by_key(_dense_series(spark, data_dir), "category", out_dir, fmt="parquet")
    saved = read_by_key(spark, out_dir, "category", SERIES_SCHEMA, fmt="parquet")
    return saved.select("category", "week_start", "weekly_gmv_brl")


# ---- saved reports and report runs ----


def saved_report_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the category totals report as CSV and load it back with its schema.

    Loading a report that was never saved gives an empty table with the same columns.
    """
    out_dir = workspace(spark, data_dir, "saved_reports")
    export_report(
        sales.top_categories_total_gmv(_fact(spark, data_dir)),
        f"{out_dir}/top_categories_total_gmv",
    )
    return read_report(
        spark, f"{out_dir}/top_categories_total_gmv", dashboard.TOP_CATEGORIES_TOTAL_GMV
    )


def dashboard_data_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three report families, then load what the dashboard shows; rows and fields of each."""
    reports_dir = workspace(spark, data_dir, "reports")
    fact_path = _stored_fact(spark, data_dir)
    reports.business_insights_reports(spark, fact_path, f"{reports_dir}/business")
    reports.customer_insights_reports(spark, fact_path, f"{reports_dir}/customer")
    reports.demand_forecast_reports(spark, fact_path, f"{reports_dir}/forecast")
    return dashboard.contents(dashboard.load_dashboard(spark, reports_dir))


def business_insights_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    fact_path = _stored_fact(spark, data_dir)
    out_dir = workspace(spark, data_dir, "reports/business")
    return reports.business_insights_reports(spark, fact_path, out_dir)


def customer_insights_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    fact_path = _stored_fact(spark, data_dir)
    out_dir = workspace(spark, data_dir, "reports/customer")
    return reports.customer_insights_reports(spark, fact_path, out_dir)


def demand_forecast_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    fact_path = _stored_fact(spark, data_dir)
    out_dir = workspace(spark, data_dir, "reports/forecast")
    return reports.demand_forecast_reports(spark, fact_path, out_dir)


def full_refresh_run(spark: SparkSession, data_dir: str, usd_rate: float = USD_RATE) -> DataFrame:
    work_dir = workspace(spark, data_dir, "refresh")
    return refresh.full_refresh_run(spark, data_dir, work_dir, usd_rate=usd_rate)
