"""Keep the stored fact table (and reports derived from it) current batch by batch.

A :class:`FactStore` holds, under one folder:

* ``raw/<table>``: every distinct raw row seen so far. Order-keyed tables are
  partitioned by the purchase month of their order, with a part for rows whose order
  had not arrived; customers and products by a hash bucket of their key;
* ``fact``: the fact table, partitioned by purchase month and a bucket of ``order_id``;
* ``views/<name>/<turn>``: small additive aggregates of the fact (per month and
  category, per week and category, audit counts); two folders take turns, so the last
  committed version stays while the next is written;
* ``pending``: what the batch being merged will change;
* ``commits``: the log of merged batches.

Merging a batch recomputes the fact rows of every *affected* order (an order
with a row in the batch, or whose customer, products or category names appear
in it) and rewrites only the touched (month, bucket) partitions. The order ids of the
fact tell in which months the affected orders lie, so a batch of new orders reads no
older raw rows. Orders are told apart by a digest of their id, which takes a quarter of
its space. If two ids share one, both orders are recomputed, with the same result.

All that a merge will write is computed and stored under ``pending`` before the first
table changes. A merge that stopped half-way is finished by merging the same batch
again: it takes the stored rows and never reads a half-replaced fact. Raw rows are
appended only if not already stored, and a batch in the commit log is skipped. Views
are updated from the affected rows before and after, which is exact because money is
summed in whole cents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import month_label, parse_timestamp, week_start
from marketlens.functions.money import USD_RATE, cents_to_amount, to_cents
from marketlens.operators.forecasting import demand_rows
from marketlens.operators.model import FACT_COLUMNS, build_fact
from marketlens.operators.sales import category_col, monthly_growth
from marketlens.parallel import run_concurrently
from marketlens.sources.raw import (
    FACT_INPUTS,
    MAX_BROADCAST_DIGESTS,
    RAW_SCHEMAS,
    STORED,
    apply_schema,
    convert_table,
    stage_tables,
)

BUCKET = "order_bucket"
MONTH = "order_month_part"  # purchase month of the order
NO_MONTH = "none"  # an order without a purchase time, or rows whose order has not arrived
AFFECTED = "affected"  # whether the merge replaces a stored fact row
ORDER = "order_digest"
FILES_PER_PARTITION = 8  # of the fact, on average; with more, a merge joins them
ORDER_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")

# Other stored raw tables are looked up by key: their rows are partitioned by a bucket of it.
BUCKETED_KEYS = {"customers": "customer_id", "products": "product_id"}


def key_bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def order_digest() -> Column:
    return F.xxhash64("order_id").alias(ORDER)


def purchase_month_part(bought: Column | None = None) -> Column:
    """The partition month of an order's rows."""
    bought = F.col("order_purchase_timestamp") if bought is None else bought
    return F.coalesce(month_label(bought), F.lit(NO_MONTH))


def matching(rows: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The rows whose ``key`` is among ``keys`` (``left_anti``: is not); NULL equals NULL."""
    wanted = keys.select(F.col(key).alias("_wanted")).distinct()
    return rows.join(wanted, F.col(key).eqNullSafe(F.col("_wanted")), how)


def _not_stored(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The distinct ``rows`` that are not among the ``stored`` ones, compared in every column."""
    both = rows.withColumn("_new", F.lit(True))
    if stored is not None:
        both = both.unionByName(stored.withColumn("_new", F.lit(False)))
    return both.groupBy(*rows.columns).agg(F.bool_and("_new").alias("_new")).where("_new").drop("_new")


def _repeated_digests(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Digests of ``rows`` that another of them or a ``stored`` row shares."""
    digest = F.xxhash64(*rows.columns).alias("_digest")
    seen = rows.select(digest, F.lit(True).alias("_new"))
    if stored is not None:
        seen = seen.unionByName(stored.select(digest, F.lit(False).alias("_new")))
    counts = seen.groupBy("_digest").agg(F.count(F.lit(1)).alias("_rows"), F.bool_or("_new").alias("_new"))
    return counts.where("_new AND _rows > 1").select("_digest")


def _rows_to_add(rows: DataFrame, stored: DataFrame | None, repeated: DataFrame) -> DataFrame:
    """:func:`_not_stored`, given the cached :func:`_repeated_digests`.

    Only rows with a repeated digest are shuffled and compared; the others have no copy.
    """
    found = repeated.count()
    if found == 0:
        return rows
    if found > MAX_BROADCAST_DIGESTS:
        return _not_stored(rows, stored)
    same = F.xxhash64(*rows.columns) == F.col("_digest")
    alike = [
        None if part is None else part.join(F.broadcast(repeated), same, "left_semi") for part in (rows, stored)
    ]
    return rows.join(F.broadcast(repeated), same, "left_anti").unionByName(_not_stored(*alike))


@dataclass(frozen=True)
class View:
    """An additive aggregate of fact rows: contributions summed per key."""

    name: str
    keys: tuple[str, ...]
    contributions: Callable[[DataFrame], DataFrame]


def _monthly_contributions(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("order_purchase_timestamp").isNotNull())
    return _money_contributions(
        rows, month_label(F.col("order_purchase_timestamp")).alias("order_month")
    )


def _weekly_contributions(fact: DataFrame) -> DataFrame:
    rows = demand_rows(fact)
    return _money_contributions(
        rows, week_start(F.col("order_purchase_timestamp")).alias("week_start")
    )


def _money_contributions(rows: DataFrame, period: Column) -> DataFrame:
    brl, usd = to_cents(F.col("item_gmv_brl")), to_cents(F.col("item_gmv_usd"))
    return rows.groupBy(period, category_col().alias("category")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(brl), F.lit(0)).alias("brl_cents"),
        F.count(brl).alias("brl_n"),
        F.coalesce(F.sum(usd), F.lit(0)).alias("usd_cents"),
        F.count(usd).alias("usd_n"),
    )


def _check_contributions(fact: DataFrame) -> DataFrame:
    def flag(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(flag(F.col("order_id").isNull()), F.lit(0)).alias("null_ids"),
        F.coalesce(flag(F.col("product_category_name_english") == "unknown"), F.lit(0)).alias(
            "unknown_rows"
        ),
        F.coalesce(flag(F.col("order_status") == "canceled"), F.lit(0)).alias("canceled_rows"),
    ).withColumn("k", F.lit(0))


MONTHLY = View("monthly_category", ("order_month", "category"), _monthly_contributions)
WEEKLY = View("weekly_category", ("week_start", "category"), _weekly_contributions)
CHECKS = View("checks", ("k",), _check_contributions)


def _schema_text(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS[name])


class FactStore:
    """The stored fact table and its views, updated one batch at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        views: tuple[View, ...] = (),
        buckets: int = 16,
        usd_rate: float = USD_RATE,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.views = views
        self.buckets = buckets
        self.usd_rate = usd_rate

    # ---- paths and reads ----

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, path: str, schema: str | None = None) -> DataFrame | None:
        try:
            reader = self.spark.read
            return reader.schema(schema).parquet(path) if schema else reader.parquet(path)
        except AnalysisException as err:
            # A folder that was never written, or written with no rows, holds no table yet.
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _committed(self, batch_id: str | None = None) -> tuple[int, bool]:
        """Number of the last merged batch, and whether ``batch_id`` was merged."""
        log = self._read(self._path("commits"), "seq bigint, batch_id string")
        if log is None:
            return 0, False
        found = log.agg(F.max("seq"), F.bool_or(F.col("batch_id") == F.lit(batch_id))).first()
        return found[0] or 0, bool(found[1])

    def raw(self, name: str) -> DataFrame | None:
        """All distinct raw rows of ``name`` stored so far."""
        stored = self._read(self._path("raw", name))
        return None if stored is None else stored.select([c for c, _ in RAW_SCHEMAS[name]])

    def fact(self) -> DataFrame:
        """The stored fact table (empty before the first batch)."""
        stored = self._read(self._path("fact"))
        if stored is None:
            empty = {n: self.spark.createDataFrame([], _schema_text(n)) for n in FACT_INPUTS}
            return build_fact(stage_tables(empty), self.usd_rate)
        return stored.select(*FACT_COLUMNS)

    def view(self, view: View) -> DataFrame | None:
        """The latest committed version of ``view``."""
        seq, _ = self._committed()
        return self._read(self._view_path(view, seq)) if seq else None

    def _view_path(self, view: View, seq: int) -> str:
        return self._path("views", view.name, "even" if seq % 2 == 0 else "odd")

    def _stored_rows(
        self, name: str, keys: DataFrame | None = None, months: list[str] | None = None
    ) -> DataFrame | None:
        """Stored raw rows of ``name`` in ``months``, limited to the key values in ``keys``.

        Months and buckets prune whole partitions before the rows are matched.
        """
        stored = self._read(self._path("raw", name))
        if stored is None:
            return None
        if name in ORDER_TABLES and months is not None:
            stored = stored.where(F.col(MONTH).isin([*months, NO_MONTH]))
        if name in BUCKETED_KEYS and keys is not None:
            touched = keys.select(key_bucket(BUCKETED_KEYS[name], self.buckets).alias("b")).distinct().collect()
            stored = stored.where(F.col(BUCKET).isin([row.b for row in touched]))
        return stored.select([c for c, _ in RAW_SCHEMAS[name]])

    def _rows(
        self,
        batch: Mapping[str, DataFrame],
        name: str,
        keys: DataFrame | None = None,
        months: list[str] | None = None,
    ) -> DataFrame:
        """The batch's rows of ``name`` and the stored ones that ``keys`` (if given) may need.

        Every order with a row in the batch is affected, so only stored order rows are
        matched, with the digests in ``keys``. Customers and products are matched by the
        joins that build the fact.
        """
        stored = self._stored_rows(name, keys, months)
        if stored is not None and keys is not None and name in ORDER_TABLES:
            stored = self._of_orders(stored, keys)
        parts = [rows for rows in (stored, batch.get(name)) if rows is not None]
        if not parts:
            return self.spark.createDataFrame([], _schema_text(name))
        return reduce(DataFrame.unionByName, parts)

    # ---- merging ----

    def merge(self, batch_id: str, batch: Mapping[str, DataFrame]) -> bool:
        """Merge one batch of raw rows (any subset of the fact's input tables).

        Returns False when the batch was merged before. A batch whose merge stopped
        half-way must be merged again before any other; another one raises an error.
        """
        last, merged = self._committed(batch_id)
        if merged:
            return False
        # Cached rows are recomputed from the batch's source if an executor is lost.
        batch = {name: apply_schema(df, name).persist() for name, df in batch.items()}
        cached = list(batch.values())
        try:
            prepared = self._is_prepared(batch_id)
            if not prepared:
                self._find_orders(batch)
            added = self._added_rows(batch, cached)
            if not prepared:
                self._prepare(batch_id, added)
            self._append_raw_rows(added)
            self._replace_fact_partitions()
            run_concurrently([lambda v=view: self._update_view(v, last + 1) for view in self.views])
            self._commit(last + 1, batch_id)
        finally:
            for df in cached:
                df.unpersist()
        return True

    def _commit(self, seq: int, batch_id: str) -> None:
        row = self.spark.createDataFrame([(seq, batch_id)], "seq bigint, batch_id string")
        row.coalesce(1).write.mode("append").parquet(self._path("commits"))

    def _pending(self, part: str) -> DataFrame:
        return self.spark.read.parquet(self._path("pending", part))

    def _is_prepared(self, batch_id: str) -> bool:
        """Whether ``pending`` holds everything that this batch changes."""
        prepared = self._read(self._path("pending", "batch"), "batch_id string")
        row = None if prepared is None else prepared.first()
        if row is None or row.batch_id == batch_id:
            return row is not None
        if not self._committed(row.batch_id)[1]:
            raise RuntimeError(f"batch {row.batch_id!r} stopped half-way; merge it again before {batch_id!r}")
        return False

    def _keep(self, rows: DataFrame, part: str) -> DataFrame:
        rows.write.mode("overwrite").options(**STORED).parquet(self._path("pending", part))
        return self._pending(part)

    def _find_orders(self, batch: Mapping[str, DataFrame]) -> None:
        """Store the affected orders and their months, and again those that have stored rows."""
        orders = self._keep(self._affected_orders(batch, self._read(self._path("fact"))), "orders")
        self._keep(orders.where("known").select(ORDER), "known")

    def _months(self) -> list[str]:
        """The months in which the affected orders lie."""
        return [row[0] for row in self._pending("orders").select(F.explode("months")).distinct().collect()]

    def _few_known(self) -> bool:
        """Whether the affected orders with stored rows are few enough to be sent to every task.

        They are unless many rows come in another batch than their order.
        """
        return self._pending("known").count() <= MAX_BROADCAST_DIGESTS

    def _of_orders(self, rows: DataFrame, orders: DataFrame) -> DataFrame:
        return rows.join(orders, order_digest() == orders[ORDER], "left_semi")

    def _added_rows(self, batch: Mapping[str, DataFrame], cached: list[DataFrame]) -> dict[str, DataFrame]:
        """The batch's distinct rows that are not stored yet (exact copies change nothing)."""
        months, few = self._months(), self._few_known()

        def find(name: str, rows: DataFrame) -> DataFrame:
            stored = self._stored_rows(name, rows, months)
            if stored is not None and name in ORDER_TABLES and few:
                stored = self._of_orders(stored, F.broadcast(self._pending("known")))
            repeated = _repeated_digests(rows, stored).persist()
            cached.append(repeated)
            return _rows_to_add(rows, stored, repeated)

        found = run_concurrently([lambda n=name, r=rows: find(n, r) for name, rows in batch.items()])
        return dict(zip(batch, found))

    def _prepare(self, batch_id: str, added: Mapping[str, DataFrame]) -> None:
        """Store under ``pending`` what the merge changes, and last the batch's id.

        ``new`` are the affected orders' fact rows after the merge, ``before`` all rows
        now in the same partitions, those of affected orders marked. Stored and added
        rows are distinct, so only the columns that the fact needs are shuffled.
        """
        months, known = self._months(), self._pending("known")
        if self._few_known():
            known = F.broadcast(known)
        raw = {name: self._rows(added, name, known, months) for name in ORDER_TABLES}
        raw["customers"] = self._rows(added, "customers", raw["shop_orders"])
        raw["products"] = self._rows(added, "products", raw["order_items"])
        raw["category_names"] = self._rows(added, "category_names")
        staged = {name: convert_table(rows, name) for name, rows in raw.items()}
        new = self._keep(
            build_fact(staged, self.usd_rate).withColumns(
                {BUCKET: key_bucket("order_id", self.buckets), MONTH: purchase_month_part()}
            ),
            "new",
        )
        fact = self._read(self._path("fact"))
        if fact is None:
            touched = new.limit(0)
        else:
            # An order keeps its purchase month, so the new rows name every partition to replace.
            cells = new.select(MONTH, BUCKET).distinct()
            touched = fact.where(F.col(MONTH).isin(months)).join(F.broadcast(cells), [MONTH, BUCKET], "left_semi")
        marked = touched.select(*new.columns, order_digest().alias("_order")).join(
            known.withColumnRenamed(ORDER, "_known"), F.col("_order") == F.col("_known"), "left"
        )
        self._keep(marked.select(*new.columns, F.col("_known").isNotNull().alias(AFFECTED)), "before")
        self._keep(self.spark.createDataFrame([(batch_id,)], "batch_id string"), "batch")

    def _affected_orders(self, batch: Mapping[str, DataFrame], fact: DataFrame | None) -> DataFrame:
        """``(order_digest, months, known)``: orders whose fact rows can change, the months they
        lie in, and whether rows of them are stored."""
        seen = []

        def see(rows: DataFrame, affected: bool, known: bool, month: Column | None = None) -> None:
            month = F.lit(None).cast("string") if month is None else month
            seen.append(
                rows.select(
                    order_digest(), month.alias(MONTH), F.lit(affected).alias(AFFECTED), F.lit(known).alias("known")
                )
            )

        for name in ORDER_TABLES:
            if name == "shop_orders" and name in batch:
                see(batch[name], True, False, purchase_month_part(parse_timestamp(F.col("order_purchase_timestamp"))))
            elif name in batch:
                see(batch[name], True, False)
            waiting = self._stored_rows(name, months=[])
            if waiting is not None:
                see(waiting, False, True)
        if fact is not None:
            see(fact, False, True, F.col(MONTH))
            if "customers" in batch:
                see(matching(fact, batch["customers"], "customer_id"), True, True)
            if "products" in batch:
                see(matching(fact, batch["products"], "product_id"), True, True)
            if "category_names" in batch:
                staged = stage_tables({"products": self._rows(batch, "products"), "category_names": batch["category_names"]})
                renamed = matching(staged["products"], staged["category_names"], "product_category_name")
                see(matching(fact, renamed, "product_id"), True, True)
        if not seen:
            return self.spark.createDataFrame([], f"{ORDER} bigint, months array<string>, known boolean")
        orders = reduce(DataFrame.unionByName, seen).groupBy(ORDER).agg(
            F.sort_array(F.collect_set(MONTH)).alias("months"),
            F.bool_or("known").alias("known"),
            F.bool_or(AFFECTED).alias(AFFECTED),
        )
        return orders.where(AFFECTED).drop(AFFECTED)

    def _append_raw_rows(self, added: Mapping[str, DataFrame]) -> None:
        """Append the rows to the stored raw tables.

        Each task writes its own file to a partition; gathering them first would shuffle
        every row once more.
        """
        place = self._pending("orders").select(ORDER, F.get("months", F.lit(0)).alias(MONTH))

        def append(name: str, rows: DataFrame) -> None:
            columns, parts = rows.columns, []
            if name == "shop_orders":
                rows = rows.withColumn(MONTH, purchase_month_part(parse_timestamp(F.col("order_purchase_timestamp"))))
                parts = [MONTH]
            elif name in ORDER_TABLES:
                rows = rows.withColumn(ORDER, order_digest()).join(place, ORDER, "left").fillna(NO_MONTH, [MONTH])
                parts = [MONTH]
            elif name in BUCKETED_KEYS:
                rows = rows.withColumn(BUCKET, key_bucket(BUCKETED_KEYS[name], self.buckets))
                parts = [BUCKET]
            rows.select(*columns, *parts).write.mode("append").options(**STORED).partitionBy(*parts).parquet(
                self._path("raw", name)
            )

        run_concurrently([lambda n=name, r=rows: append(n, r) for name, rows in added.items()])

    def _replace_fact_partitions(self) -> None:
        """Replace the touched (month, bucket) partitions by their kept and their new rows.

        Fresh orders land in the current months, so a batch of new orders rewrites only
        recent partitions; late rows touch a few partitions of older months. Kept rows
        still lie together as they were stored, so they are only shuffled to join the
        files of partitions that have many, or if marking them shuffled them.
        """
        new = self._pending("new")
        kept = self._pending("before").where(~F.col(AFFECTED)).drop(AFFECTED)
        fact = self._read(self._path("fact"))
        files = [] if fact is None else fact.inputFiles()
        partitions = {name.rsplit("/", 1)[0] for name in files}
        if not self._few_known() or len(files) > FILES_PER_PARTITION * len(partitions):
            rows = new.unionByName(kept).hint("rebalance", MONTH, BUCKET)
        else:
            rows = new.hint("rebalance", MONTH, BUCKET).unionByName(kept)
        rows.write.mode("overwrite").options(partitionOverwriteMode="dynamic", **STORED).partitionBy(
            MONTH, BUCKET
        ).parquet(self._path("fact"))

    def _update_view(self, view: View, seq: int) -> None:
        """New view version = previous version + contributions(new) - contributions(old)."""
        keys = list(view.keys)
        old = self._pending("before").where(AFFECTED)
        plus, minus = (view.contributions(rows.select(*FACT_COLUMNS)) for rows in (self._pending("new"), old))
        values = [c for c in plus.columns if c not in keys]
        minus = minus.select(*keys, *[(-F.col(c)).alias(c) for c in values])
        parts = [plus, minus]
        if seq > 1:
            previous = self._read(self._view_path(view, seq - 1))
            if previous is not None:
                parts.append(previous.select(*keys, *values))
        merged = (
            reduce(DataFrame.unionByName, parts)
            .groupBy(*keys)
            .agg(*[F.sum(c).cast("long").alias(c) for c in values])
        )
        if keys != ["k"]:
            merged = merged.where(F.col("rows") > 0)
        merged.write.mode("overwrite").parquet(self._view_path(view, seq))


# ---- reports from views ----


def monthly_report(base: DataFrame) -> DataFrame:
    """The monthly category report (with growth) from the monthly view."""
    cents = base.select(
        "order_month",
        "category",
        F.when(F.col("brl_n") > 0, F.col("brl_cents")).alias("brl_cents"),
        F.when(F.col("usd_n") > 0, F.col("usd_cents")).alias("usd_cents"),
    )
    return monthly_growth(cents)


def weekly_report(base: DataFrame) -> DataFrame:
    """Weekly non-canceled GMV per category from the weekly view."""
    return base.select(
        "week_start",
        "category",
        cents_to_amount(F.when(F.col("brl_n") > 0, F.col("brl_cents"))).alias("weekly_gmv_brl"),
    )


def checks_report(spark: SparkSession, base: DataFrame | None, staged_orders: int) -> DataFrame:
    """The six audit rows from the checks view and the staged order count."""
    if base is None:
        base = spark.createDataFrame(
            [(0, 0, 0, 0, 0, 0)],
            "k int, rows bigint, orders bigint, null_ids bigint, unknown_rows bigint, "
            "canceled_rows bigint",
        )
    empty = F.col("rows") == 0
    values = base.select(
        F.lit(staged_orders).cast("string").alias("stg_orders_row_count"),
        F.col("rows").cast("string").alias("fact_orders_row_count"),
        F.col("orders").cast("string").alias("distinct_orders_in_fact"),
        *[
            F.when(empty, F.lit(None)).otherwise(F.col(c)).cast("string").alias(n)
            for c, n in [
                ("null_ids", "null_order_id_in_fact"),
                ("unknown_rows", "unknown_category_rows"),
                ("canceled_rows", "cancelled_order_rows"),
            ]
        ],
    )
    names = values.columns
    return values.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("check_value")) for n in names]
            )
        ).alias("c")
    ).select("c.*")


def merge_batches(
    spark: SparkSession,
    root: str,
    batches: list[tuple[str, Mapping[str, DataFrame]]],
    views: tuple[View, ...] = (),
    buckets: int = 16,
) -> FactStore:
    """Merge the batches in order into the store at ``root`` (already merged ones are skipped)."""
    store = FactStore(spark, root, views=views, buckets=buckets)
    for batch_id, tables in batches:
        store.merge(batch_id, tables)
    return store
