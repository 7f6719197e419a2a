"""The full refresh: stage raw tables, rebuild and store the fact, record the checks,
then run the business, customer and forecast report families in that order."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import USD_RATE
from marketlens.operators.model import build_fact, dim_products, etl_quality_checks
from marketlens.plans.reports import (
    business_insights_reports,
    customer_insights_reports,
    demand_forecast_reports,
)
from marketlens.sources.raw import read_staged_tables, write_staging, write_table
from marketlens.sources.reports import export_report


BUILD = "folder string, usd_rate double, fact_rows bigint, built_at timestamp"


def latest_build(spark: SparkSession, root: str, usd_rate: float = USD_RATE) -> str | None:
    """Folder of the last complete build under ``root`` at this exchange rate; None before the first."""
    try:
        builds = spark.read.schema(BUILD).parquet(f"{root}/*/build")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return builds.where(F.col("usd_rate") == float(usd_rate)).agg(F.max_by("folder", "built_at")).first()[0]


def rebuild_fact(
    staged: Mapping[str, DataFrame], root: str, usd_rate: float = USD_RATE
) -> tuple[str, int]:
    """Store the product dimension, the fact and its audit counts; return their folder and the fact's rows.

    Each build has a folder of its own and is complete once its ``build`` record is
    written there. So builds at several exchange rates, or from several applications,
    stand side by side, a failed one changes nothing, and a DataFrame of an earlier
    build stays readable. Superseded builds are left for the owner of ``root`` to remove.
    """
    spark = staged["shop_orders"].sparkSession
    folder = f"{root}/{uuid4().hex}"
    write_table(dim_products(staged["products"], staged["category_names"]), f"{folder}/dim_products")
    dim = spark.read.parquet(f"{folder}/dim_products")
    rows = write_table(build_fact(staged, usd_rate, dim), f"{folder}/fact_orders")
    checks = etl_quality_checks(staged["shop_orders"], spark.read.parquet(f"{folder}/fact_orders"))
    write_table(checks, f"{folder}/etl_quality_checks")
    record = spark.range(1).select(
        F.lit(folder).alias("folder"),
        F.lit(float(usd_rate)).alias("usd_rate"),
        F.lit(rows).cast("long").alias("fact_rows"),
        F.current_timestamp().alias("built_at"),
    )
    record.coalesce(1).write.parquet(f"{folder}/build")
    return folder, rows


def stage_and_rebuild(
    spark: SparkSession,
    raw_dir: str,
    work_dir: str,
    fmt: str = "parquet",
    manifest: Mapping[str, str] | None = None,
    usd_rate: float = USD_RATE,
) -> tuple[DataFrame, str, int]:
    """Replace the staging tables and build the fact from them.

    Returns the staged rows per table, the build's folder and the fact's rows.
    """
    staging_dir = f"{work_dir}/staging"
    staged = write_staging(spark, raw_dir, staging_dir, fmt=fmt, manifest=manifest)
    folder, rows = rebuild_fact(read_staged_tables(spark, staging_dir), f"{work_dir}/fact", usd_rate)
    return staged, folder, rows


def full_refresh_run(
    spark: SparkSession,
    raw_dir: str,
    work_dir: str,
    fmt: str = "parquet",
    manifest: Mapping[str, str] | None = None,
    usd_rate: float = USD_RATE,
) -> DataFrame:
    """Run every step in order; return ``(step, output, rows)`` for what each step saved.

    Raw tables are Parquet files, or CSV exports with ``fmt="csv"`` (file names
    from ``manifest``). ``usd_rate`` is the price of one BRL in USD.
    """
    staged, folder, rows = stage_and_rebuild(spark, raw_dir, work_dir, fmt, manifest, usd_rate)
    steps = [("stage", f"stg_{r.table_name}", r.rows_staged) for r in staged.collect()]
    fact_path = f"{folder}/fact_orders"
    steps.append(("fact", "fact_orders", rows))
    checks = export_report(spark.read.parquet(f"{folder}/etl_quality_checks"), f"{work_dir}/etl_quality_checks")
    steps.append(("checks", "etl_quality_checks", checks))

    families = [
        ("business", business_insights_reports, f"{work_dir}/reports/business"),
        ("customer", customer_insights_reports, f"{work_dir}/reports/customer"),
        ("forecast", demand_forecast_reports, f"{work_dir}/reports/forecast"),
    ]
    for step, run, out_dir in families:
        for r in run(spark, fact_path, out_dir).collect():
            steps.append((step, r.report, r.rows))
    return spark.createDataFrame(steps, "step string, output string, rows bigint")
