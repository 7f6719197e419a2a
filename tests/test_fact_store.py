"""Merging batches into a stored fact: stops at any step, late rows, and what a batch reads."""

from __future__ import annotations

import shutil

import pytest

from marketlens.operators.model import build_fact
from marketlens.operators.sales import category_gmv_by_month
from marketlens.plans.incremental import BUCKET, MONTH, MONTHLY, FactStore, monthly_report
from marketlens.sources.raw import stage_tables
from tests.example_tables import ROWS, _schema, example_tables


def _batches(spark):
    """Two batches made up for the tests: items of ``o2`` and ``o6`` come before their orders,
    the customer of ``o1`` and the name of its category come after it, and rows repeat."""
    first = {"shop_orders": [0, 2, 3], "order_items": [0, 1, 2, 6], "order_payments": [0], "order_reviews": [0], "products": [0, 1, 2], "customers": [2, 3]}
    second = {"shop_orders": [1, 2, 4, 5], "order_items": [2, 3, 4, 5], "order_payments": [0, 1, 2], "order_reviews": [1, 2], "customers": [0, 1, 4, 5], "category_names": [0]}
    nameless = (None, "c9", "created", None, None, None, None, None)
    parts = []
    for chosen in (first, second):
        rows = {name: [ROWS[name][k] for k in at] for name, at in chosen.items()}
        rows["shop_orders"].append(nameless)
        parts.append({name: spark.createDataFrame(r, _schema(name)) for name, r in rows.items()})
    whole = example_tables(spark)
    whole["shop_orders"] = whole["shop_orders"].union(spark.createDataFrame([nameless], _schema("shop_orders")))
    return parts, build_fact(stage_tables(whole))


def _rows(df):
    return sorted(map(str, df.collect()))


STEPS = ["_prepare", "_append_raw_rows", "_replace_fact_partitions", "_update_view", "_commit"]


def test_a_merge_stopped_at_any_step_is_finished_by_a_new_store(spark, scratch_dir, monkeypatch):
    (first, second), whole = _batches(spark)
    FactStore(spark, f"{scratch_dir}/start", views=(MONTHLY,), buckets=1).merge("a", first)
    for step in STEPS:
        root = f"{scratch_dir}/{step}"
        shutil.copytree(f"{scratch_dir}/start", root)
        with monkeypatch.context() as broken:
            original = getattr(FactStore, step)

            def stop(self, *args):
                if step == "_replace_fact_partitions":  # one partition has lost rows, the others are as before
                    self._pending("new").limit(1).write.mode("overwrite").option(
                        "partitionOverwriteMode", "dynamic"
                    ).partitionBy(MONTH, BUCKET).parquet(self._path("fact"))
                elif step != "_commit":
                    original(self, *args)
                raise KeyboardInterrupt

            broken.setattr(FactStore, step, stop)
            with pytest.raises(KeyboardInterrupt):
                FactStore(spark, root, views=(MONTHLY,), buckets=1).merge("b", second)
        resumed = FactStore(spark, root, views=(MONTHLY,), buckets=1)
        with pytest.raises(RuntimeError, match="half-way"):
            resumed.merge("c", second)
        assert resumed.merge("b", second)
        assert not resumed.merge("b", second)
        assert _rows(resumed.fact()) == _rows(whole), step
        assert _rows(monthly_report(resumed.view(MONTHLY))) == _rows(category_gmv_by_month(whole)), step


def test_new_orders_read_no_older_raw_rows(spark, scratch_dir):
    (first, _), _ = _batches(spark)
    store = FactStore(spark, scratch_dir, buckets=2)
    store.merge("a", first)
    stored = store._stored_rows("order_items", months=["2018-06"])
    assert {row.order_id for row in stored.collect()} == {"o2", "o6"}  # those that wait for their order


def test_rows_of_the_batch_are_not_matched_with_their_own_orders(spark, scratch_dir):
    (first, _), _ = _batches(spark)
    rows = FactStore(spark, scratch_dir)._rows(first, "order_items", first["shop_orders"])
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.count() == first["order_items"].count()


def test_stored_tables_are_compressed_with_zstandard(spark, scratch_dir):
    (first, _), _ = _batches(spark)
    FactStore(spark, scratch_dir, buckets=1).merge("a", first)
    for table in ("fact", "raw/order_items", "pending/before"):
        files = spark.read.parquet(f"{scratch_dir}/{table}").inputFiles()
        assert files and all(".zstd." in name for name in files), table


def test_only_repeated_rows_are_compared_with_stored_ones(spark, scratch_dir):
    (first, second), _ = _batches(spark)
    store = FactStore(spark, scratch_dir, buckets=1)
    store.merge("a", first)
    store._find_orders(second)
    added = store._added_rows(second, [])
    assert sorted(row.order_id for row in added["shop_orders"].collect()) == ["o2", "o5", "o6"]
    assert added["customers"].count() == 4  # none is repeated: they are taken as they are
    assert "Aggregate" not in added["customers"]._jdf.queryExecution().optimizedPlan().toString()
