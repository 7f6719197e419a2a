"""Structured Streaming jobs over raw order tables arriving as files.

Raw tables arrive as Parquet files in a folder per table, possibly late (an item
before its order, an order after later orders) and repeated. Each job reads its
folders with ``readStream`` and handles every micro-batch in ``foreachBatch``:

* :func:`stage_orders_stream` appends each distinct raw order row once to the
  staging table, with its timestamp texts parsed;
* :func:`fact_stream` merges every micro-batch into a
  :class:`~marketlens.plans.incremental.FactStore`, which keeps the fact table and
  its views (weekly and monthly GMV, audit counts) equal to a full rebuild.

The streaming checkpoint records which files each micro-batch read, and the
micro-batch id names the batch in the store's commit log. A micro-batch that is
run again after a restart is therefore either skipped or redone with the same
result: no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.plans.incremental import MONTH, FactStore, View, purchase_month_part
from marketlens.sources.raw import RAW_SCHEMAS, TIMESTAMP_COLUMNS, parse_timestamps

TABLE = "table_name"
ROW_KEY = "row_key"


def raw_struct(name: str) -> StructType:
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS[name]))


def read_raw_stream(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int = 1
) -> DataFrame:
    """A stream of the raw rows of table ``name`` from the Parquet files in ``folder``."""
    return (
        spark.readStream.schema(raw_struct(name))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def envelope(rows: DataFrame, name: str) -> DataFrame:
    """Rows of one table as ``(table_name, <name>)``, a struct, so several tables share one stream."""
    return rows.select(F.lit(name).alias(TABLE), F.struct(*[c for c, _ in RAW_SCHEMAS[name]]).alias(name))


def open_envelope(batch: DataFrame, name: str) -> DataFrame:
    """The rows of table ``name`` in a micro-batch of envelopes."""
    return batch.where(F.col(TABLE) == name).select(f"{name}.*")


def _run(
    stream: DataFrame, handler, checkpoint: str, trigger: Mapping[str, object] | None, wait: bool
):
    """Start the stream; by default process all files present and stop.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments, for example
    ``{"processingTime": "1 minute"}`` for a job that keeps running. With
    ``wait=False`` the running query is returned instead of waited for.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**dict(trigger or {"availableNow": True}))
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def fact_stream(
    spark: SparkSession,
    sources: Mapping[str, str],
    static: Mapping[str, DataFrame],
    store_root: str,
    checkpoint: str,
    views: tuple[View, ...] = (),
    files_per_trigger: int = 1,
    trigger: Mapping[str, object] | None = None,
    wait: bool = True,
) -> FactStore:
    """Keep the fact (and ``views``) current from raw tables read as streams.

    ``sources`` maps streamed tables to their folders; ``static`` holds the tables
    read as a whole (such as products and category names), merged once first.
    By default runs until all files present have been processed (see :func:`_run`).
    """
    store = FactStore(spark, store_root, views=views)
    if static:
        store.merge("static", static)
    streams = [
        envelope(read_raw_stream(spark, folder, name, files_per_trigger), name)
        for name, folder in sources.items()
    ]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store.merge(f"stream-{batch_id}", {name: open_envelope(batch, name) for name in sources})
        finally:
            batch.unpersist()

    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    _run(together, handle, checkpoint, trigger, wait)
    return store


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        # A folder that was never written, or written with no rows, holds no table yet.
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


STAGED_ORDER_COLUMNS = [c for c, _ in RAW_SCHEMAS["shop_orders"]]


def stage_orders_stream(
    spark: SparkSession,
    source: str,
    staging: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    trigger: Mapping[str, object] | None = None,
    wait: bool = True,
) -> DataFrame:
    """Append each distinct raw order row once, timestamps parsed, to ``staging``.

    Micro-batch ``b`` keeps its rows not seen in micro-batches before ``b`` and writes
    them under their purchase month and ``batch_id = b``. Copies share their month, so
    earlier rows are looked up only there, by a digest of the raw row. Writing a
    partition replaces it: a micro-batch repeated after a restart writes the same rows
    again instead of adding them twice. Returns the staging table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        digest = F.sha2(F.to_json(F.struct(*STAGED_ORDER_COLUMNS)), 256)
        rows = parse_timestamps(
            batch.select(*STAGED_ORDER_COLUMNS, digest.alias(ROW_KEY)).dropDuplicates([ROW_KEY]),
            TIMESTAMP_COLUMNS["shop_orders"],
        ).withColumn(MONTH, purchase_month_part())
        earlier = _read_or_none(spark, staging)
        if earlier is not None:
            months = [r[MONTH] for r in rows.select(MONTH).distinct().collect()]
            seen = earlier.where(F.col(MONTH).isin(months) & (F.col("batch_id") < batch_id))
            rows = rows.join(seen.select(ROW_KEY), ROW_KEY, "left_anti")
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(MONTH, "batch_id").parquet(staging)

    _run(
        read_raw_stream(spark, source, "shop_orders", files_per_trigger),
        handle,
        checkpoint,
        trigger,
        wait,
    )
    staged = _read_or_none(spark, staging)
    if staged is None:
        schema = ", ".join(
            f"{c} {'timestamp_ntz' if c in TIMESTAMP_COLUMNS['shop_orders'] else 'string'}"
            for c in STAGED_ORDER_COLUMNS
        )
        return spark.createDataFrame([], schema)
    return staged.select(*STAGED_ORDER_COLUMNS)
