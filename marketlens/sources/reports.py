"""Saving reports as CSV with a header, and reading them back with fixed schemas.

Text is written and read exactly: Spark's CSV writer trims surrounding blanks by
default, which would merge categories such as ``'home_linen'`` and
``'home_linen '``, so trimming is switched off in both directions. A missing text is
saved as nothing and an empty one as two quotes, and both are told apart on reading.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from marketlens.parallel import run_concurrently

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
}


# Stands for an empty text while a saved report is read; the CSV reader alone would give NULL.
EMPTY_TEXT = "\ue000empty\ue000"


def _read_csv(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """Saved CSV rows with their schema; a path that was never written gives an empty table."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, **options)
    try:
        df = reader.option("emptyValue", EMPTY_TEXT).csv(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    texts = [f.name for f in df.schema if f.dataType == StringType()]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def export_report(df: DataFrame, path: str) -> int:
    """Write one report as CSV with a header, replacing an earlier one; return its rows."""
    seen = Observation("report_rows")
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").options(
        **CSV_OPTIONS
    ).csv(path)
    return int(seen.get["n"])


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    """Write each named report under ``out_dir/<name>``; return ``(report, rows)``."""
    rows = run_concurrently(
        [lambda n=name, d=df: (n, export_report(d, f"{out_dir}/{n}")) for name, df in reports.items()]
    )
    return spark.createDataFrame(rows, "report string, rows bigint")


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a saved report with its schema; a report never saved gives an empty table."""
    return _read_csv(spark, path, schema)


def export_by_key(df: DataFrame, key: str, out_dir: str, fmt: str = "csv") -> int:
    """Write one folder per key value, replacing the earlier set; return rows written.

    Partition folders escape characters such as ``/`` in the value, so every key
    value gets its own folder and is recovered exactly on reading. Spark takes an
    empty folder value for NULL, so a value of underscores only, or of nothing, gets
    one underscore more.
    """
    if df.schema[key].dataType == StringType():
        value = F.col(key)
        df = df.withColumn(key, F.when(value.rlike(r"\A_*\z"), F.concat(value, F.lit("_"))).otherwise(value))
    seen = Observation("keyed_rows")
    writer = df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").partitionBy(key)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(out_dir)
    else:
        writer.format(fmt).save(out_dir)
    return int(seen.get["n"])


def read_by_key(
    spark: SparkSession, in_dir: str, key: str, schema: StructType | str, fmt: str = "csv"
) -> DataFrame:
    """Read all per-key folders back; the column ``key`` comes from the folder names.

    ``schema`` includes the key column, so its type is taken from the schema and
    not inferred from the folder names. CSV folders never saved give an empty table.
    """
    if fmt == "csv":
        df = _read_csv(spark, in_dir, schema, basePath=in_dir)
    else:
        df = spark.read.schema(schema).option("basePath", in_dir).format(fmt).load(in_dir)
    if df.schema[key].dataType != StringType():
        return df
    value = F.col(key)
    return df.withColumn(key, F.when(value.rlike(r"\A_+\z"), F.expr(f"substring(`{key}`, 2)")).otherwise(value))
