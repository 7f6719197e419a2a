"""Checks of the raw tables for values that staging loses or that distort reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_timestamp
from marketlens.parallel import run_concurrently
from marketlens.sources.raw import TIMESTAMP_COLUMNS, drop_duplicate_rows, read_raw_table, table_path

#: Columns whose values must occur in the same column of another table.
REFERENCES: dict[str, dict[str, str]] = {
    "shop_orders": {"customer_id": "customers"},
    "order_items": {"order_id": "shop_orders", "product_id": "products", "seller_id": "sellers"},
    "order_payments": {"order_id": "shop_orders"},
    "order_reviews": {"order_id": "shop_orders"},
    "products": {"product_category_name": "category_names"},
}

#: Columns that tell the rows of a table apart; rows that share a value multiply sales.
UNIQUE: dict[str, str] = {"products": "product_id"}


def _marked(rows: DataFrame, column: str, values: DataFrame, mark: str) -> DataFrame:
    """``rows`` with a flag for those whose ``column`` is among the distinct ``values``."""
    known = values.select(F.col(column).alias(f"{mark}_value"), F.lit(True).alias(mark))
    return rows.join(known, F.col(column) == F.col(f"{mark}_value"), "left").drop(f"{mark}_value")


def faulty_columns(spark: SparkSession, raw_dir: str, name: str) -> tuple[DataFrame, dict[str, Column]]:
    """The distinct rows of a raw table with helper flags, and a condition per checked column.

    Unreadable timestamps, references to rows that do not exist, and repeated ids are
    faulty; a missing value is not.
    """
    raw = drop_duplicate_rows(read_raw_table(spark, raw_dir, name))
    rows, faults = raw, {}
    for column in TIMESTAMP_COLUMNS.get(name, ()):
        faults[column] = F.col(column).isNotNull() & parse_timestamp(F.col(column)).isNull()
    for column, other in REFERENCES.get(name, {}).items():
        rows = _marked(rows, column, read_raw_table(spark, raw_dir, other).select(column).distinct(), f"_{column}_found")
        faults[column] = F.col(column).isNotNull() & F.col(f"_{column}_found").isNull()
    if name in UNIQUE:
        column = UNIQUE[name]
        repeated = raw.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rows = _marked(rows, column, repeated, f"_{column}_repeated")
        faults[column] = F.col(column).isNotNull() & F.col(f"_{column}_repeated").isNotNull()
    return rows, faults


def validate_raw_tables(spark: SparkSession, raw_dir: str, faulty_dir: str) -> DataFrame:
    """Count the faulty values of each checked column and set the faulty rows aside.

    Every faulty row is stored once and unchanged in ``faulty_dir``, in the table of its
    name, with its faulty columns listed in ``faulty_columns``. Both counts are gathered
    while the rows are written, so each table is checked in one pass.
    """

    def check(name: str) -> list[tuple[str, str, int, int]]:
        rows, faults = faulty_columns(spark, raw_dir, name)
        own = [c for c in rows.columns if not c.startswith("_")]
        seen = Observation(f"checked_{name}")
        counts = [F.count(column).alias(f"{column}_checked") for column in faults]
        counts += [F.count_if(F.array_contains("faulty_columns", column)).alias(f"{column}_faulty") for column in faults]
        listed = F.array_compact(F.array(*(F.when(fault, F.lit(column)) for column, fault in faults.items())))
        marked = rows.select(*own, listed.alias("faulty_columns")).observe(seen, *counts)
        marked.where(F.size("faulty_columns") > 0).write.mode("overwrite").parquet(table_path(faulty_dir, name))
        found = seen.get
        return [(name, column, int(found[f"{column}_checked"]), int(found[f"{column}_faulty"])) for column in faults]

    results = run_concurrently([lambda n=name: check(n) for name in REFERENCES])
    return spark.createDataFrame(
        [row for rows in results for row in rows],
        "table_name string, column_name string, checked_rows bigint, faulty_rows bigint",
    )
