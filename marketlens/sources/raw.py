"""Raw marketplace tables: fixed schemas, reading, cleaning and staging.

The loading job receives nine exported tables. Each is read with a fixed schema
(columns bound by name and cast), exact duplicate rows are dropped *before* any
other cleaning, timestamp texts are parsed strictly, and NULL category and review
texts get their defaults. Nothing else changes: ids stay text, nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_timestamp
from marketlens.parallel import run_concurrently

# Fixed schema of every raw table: column name -> Spark type, in file order.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "shop_orders": [
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "string"),
        ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"),
        ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"),
    ],
    "customers": [
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ],
    "order_items": [
        ("order_id", "string"),
        ("order_item_id", "bigint"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "string"),
        ("price", "double"),
        ("freight_value", "double"),
    ],
    "order_payments": [
        ("order_id", "string"),
        ("payment_sequential", "bigint"),
        ("payment_type", "string"),
        ("payment_installments", "bigint"),
        ("payment_value", "double"),
    ],
    "order_reviews": [
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "bigint"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "string"),
        ("review_answer_timestamp", "string"),
    ],
    "products": [
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_lenght", "double"),
        ("product_description_lenght", "double"),
        ("product_photos_qty", "double"),
        ("product_weight_g", "double"),
        ("product_length_cm", "double"),
        ("product_height_cm", "double"),
        ("product_width_cm", "double"),
    ],
    "category_names": [
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ],
    "sellers": [
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "string"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ],
    "geolocation": [
        ("geolocation_zip_code_prefix", "string"),
        ("geolocation_lat", "double"),
        ("geolocation_lng", "double"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ],
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The tables the fact table is built from.
FACT_INPUTS: tuple[str, ...] = (
    "shop_orders",
    "customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "category_names",
)

# Timestamp texts parsed during staging, per table.
TIMESTAMP_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Defaults for NULL text after parsing, per table.
TEXT_DEFAULTS: dict[str, dict[str, str]] = {
    "products": {"product_category_name": "unknown"},
    "category_names": {"product_category_name": "unknown"},
    "order_reviews": {"review_comment_title": "", "review_comment_message": ""},
}


# The column that each table is first joined or grouped by when the fact is built.
JOIN_KEYS: dict[str, str] = {
    "shop_orders": "customer_id",
    "customers": "customer_id",
    "order_items": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
}


# Options of stored Parquet tables. Most of their bytes are ids, text of few different
# characters, which Zstandard stores in about half the space that Snappy needs.
STORED = {"compression": "zstd"}

# Up to so many digests of repeated rows are sent to every task.
MAX_BROADCAST_DIGESTS = 1_000_000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def apply_schema(df: DataFrame, name: str) -> DataFrame:
    """Bind the table's columns by name and cast them to the fixed schema."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in RAW_SCHEMAS[name]])


def read_raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema; a missing table raises an error."""
    return apply_schema(spark.read.parquet(table_path(raw_dir, name)), name)


def read_raw_tables(
    spark: SparkSession, raw_dir: str, names: Iterable[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    return {name: read_raw_table(spark, raw_dir, name) for name in names}


# Texts read as missing values in exported CSV files (the default NA tokens of the
# pandas CSV reader that produced the original staging tables).
CSV_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Tables whose quoted text fields may hold line breaks. Such files are read whole
# (one task per file), so only free-text tables pay for it.
MULTILINE_TABLES = frozenset({"order_reviews"})


def read_raw_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one exported CSV file (with a header) into the table's fixed schema.

    Columns are bound by header name. Every field is read as text, the missing
    tokens become NULL, and values are converted with ``try_cast`` so junk in a
    number column becomes NULL instead of failing the load. Ids stay text, so
    leading zeros survive.
    """
    reader = spark.read.options(
        header="true",
        inferSchema="false",
        escape='"',
        multiLine="true" if name in MULTILINE_TABLES else "false",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )
    text = reader.csv(path)
    missing = list(CSV_MISSING_TOKENS)
    cols = []
    for column, kind in RAW_SCHEMAS[name]:
        value = F.when(F.col(column).isin(missing), F.lit(None)).otherwise(F.col(column))
        cols.append((value if kind == "string" else value.try_cast(kind)).alias(column))
    return text.select(*cols)


def read_raw_csv_tables(
    spark: SparkSession, raw_dir: str, manifest: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Read every table of ``manifest`` (table name -> file name) from ``raw_dir``.

    Without a manifest each table is read from ``<table>.csv``. A missing file is
    an error.
    """
    files = dict(manifest) if manifest else {name: f"{name}.csv" for name in RAW_TABLES}
    return {
        name: read_raw_csv_table(spark, f"{raw_dir.rstrip('/')}/{file}", name)
        for name, file in files.items()
    }


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column.

    Spark de-duplicates within each input partition before the shuffle, so even a
    group of copies holding a large share of the table moves only a few rows.
    """
    return df.dropDuplicates()


def repeated_digests(df: DataFrame) -> DataFrame:
    """Digests that several rows share: copies do, and different rows by rare chance."""
    digests = df.groupBy(F.xxhash64(*df.columns).alias("_digest")).agg(F.count(F.lit(1)).alias("_rows"))
    return digests.where("_rows > 1").select("_digest")


def drop_repeated_rows(df: DataFrame, repeated: DataFrame) -> DataFrame:
    """:func:`drop_duplicate_rows`, given the stored :func:`repeated_digests` of ``df``.

    Only rows with a repeated digest are shuffled and compared in every column; the
    others have no copy. If very many digests repeat, all rows are.
    """
    found = repeated.count()
    if found == 0:
        return df
    if found > MAX_BROADCAST_DIGESTS:
        return drop_duplicate_rows(df)
    same = F.xxhash64(*df.columns) == F.col("_digest")
    single = df.join(F.broadcast(repeated), same, "left_anti")
    return single.unionByName(drop_duplicate_rows(df.join(F.broadcast(repeated), same, "left_semi")))


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse timestamp texts in place; absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_timestamp(F.col(c)) for c in present})


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL texts with defaults over the columns present."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.fillna(present) if present else df


def clean_table(df: DataFrame, name: str) -> DataFrame:
    """De-duplicate, then parse timestamps, then fill text defaults."""
    return convert_table(drop_duplicate_rows(df), name)


def convert_table(df: DataFrame, name: str) -> DataFrame:
    """Parse timestamps, then fill text defaults."""
    df = parse_timestamps(df, TIMESTAMP_COLUMNS.get(name, ()))
    return fill_defaults(df, TEXT_DEFAULTS.get(name, {}))


def stage_tables(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Cleaned (staged) version of each raw table, as lazy DataFrames.

    Rows are first partitioned by the key they are joined or grouped by next. Copies
    share it, so one shuffle serves both dropping them and that next step. A large
    group of copies meets in one task, which holds a single row of it.
    """
    return {
        name: clean_table(df.repartition(JOIN_KEYS[name]) if name in JOIN_KEYS else df, name)
        for name, df in raw.items()
    }


def staged_from_raw(
    spark: SparkSession, raw_dir: str, names: Iterable[str] = FACT_INPUTS
) -> dict[str, DataFrame]:
    """Read and stage the named raw tables in one lazy plan."""
    return stage_tables(read_raw_tables(spark, raw_dir, names))


def parse_order_timestamps(orders_raw: DataFrame) -> DataFrame:
    """Every raw order row (copies included) with its five date texts parsed."""
    cols = TIMESTAMP_COLUMNS["shop_orders"]
    return orders_raw.select(
        "order_id", *[parse_timestamp(F.col(c)).alias(c) for c in cols]
    )


def read_raw(
    spark: SparkSession,
    raw_dir: str,
    name: str,
    fmt: str = "parquet",
    manifest: Mapping[str, str] | None = None,
) -> DataFrame:
    """One raw table from Parquet (``<table>.parquet``) or CSV exports (``manifest``)."""
    if fmt == "csv":
        file = (manifest or {}).get(name, f"{name}.csv")
        return read_raw_csv_table(spark, f"{raw_dir.rstrip('/')}/{file}", name)
    return read_raw_table(spark, raw_dir, name)


def write_staging(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    names: Iterable[str] = RAW_TABLES,
    fmt: str = "parquet",
    manifest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read, clean and replace each staging table; report rows read and staged.

    A first scan gathers digests of the rows, so that only repeated rows are shuffled
    when the table is written. Both counts are gathered with ``observe`` on the way.
    ``fmt="csv"`` reads exported CSV files named by ``manifest`` (table name -> file name).
    """

    def stage(name: str) -> tuple[str, int, int]:
        raw = read_raw(spark, raw_dir, name, fmt, manifest)
        seen, kept = Observation(f"read_{name}"), Observation(f"staged_{name}")
        repeated = repeated_digests(raw.observe(seen, F.count(F.lit(1)).alias("n"))).persist()
        try:
            staged = convert_table(drop_repeated_rows(raw, repeated), name).observe(kept, F.count(F.lit(1)).alias("n"))
            staged.write.mode("overwrite").options(**STORED).parquet(table_path(staging_dir, name))
        finally:
            repeated.unpersist()
        return name, int(seen.get["n"]), int(kept.get["n"])

    summary = run_concurrently([lambda n=name: stage(n) for name in names])
    return spark.createDataFrame(
        summary, "table_name string, rows_read bigint, rows_staged bigint"
    )


def write_table(df: DataFrame, path: str) -> int:
    """Replace the Parquet table at ``path`` with ``df``; return its row count.

    The count is gathered with ``observe`` during the write, not by a second pass.
    """
    seen = Observation("table_rows")
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").options(**STORED).parquet(path)
    return int(seen.get["n"])


def read_staged_tables(
    spark: SparkSession, staging_dir: str, names: Iterable[str] = FACT_INPUTS
) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(table_path(staging_dir, name)) for name in names}
