"""Faulty raw rows are counted per column and set aside unchanged."""

from __future__ import annotations

from marketlens.operators.reconciliation import payment_reconciliation
from marketlens.plans import catalog
from marketlens.sources.raw import stage_tables, table_path
from marketlens.sources.validation import validate_raw_tables
from tests.example_tables import example_tables, write_tables


def test_faulty_rows_are_set_aside(spark, scratch_dir):
    tables = example_tables(spark)
    # Made up for the test: an item whose product, order and date are all wrong, twice.
    bad = spark.createDataFrame([("o99", 1, "p77", "s1", "", 1.0, 1.0)] * 2, tables["order_items"].schema)
    tables["order_items"] = tables["order_items"].union(bad)
    folder = write_tables(tables, f"{scratch_dir}/raw")
    rows = validate_raw_tables(spark, folder, f"{scratch_dir}/faulty").collect()
    assert len(rows) == 16
    faulty = {(r.table_name, r.column_name): (r.checked_rows, r.faulty_rows) for r in rows if r.faulty_rows}
    assert faulty == {
        ("shop_orders", "order_delivered_customer_date"): (3, 1),
        ("order_items", "shipping_limit_date"): (8, 1),
        ("order_items", "order_id"): (8, 1),
        ("order_items", "product_id"): (8, 2),
        ("products", "product_category_name"): (2, 1),
    }
    items = {r.order_id: r for r in spark.read.parquet(table_path(f"{scratch_dir}/faulty", "order_items")).collect()}
    assert set(items) == {"o6", "o99"} and tuple(items["o99"])[:-1] == tuple(bad.first())
    assert sorted(items["o99"].faulty_columns) == ["order_id", "product_id", "shipping_limit_date"]


def test_empty_tables_have_no_faults(spark, scratch_dir):
    empty = {name: table.where("false") for name, table in example_tables(spark).items()}
    folder = write_tables(empty, f"{scratch_dir}/raw")
    rows = validate_raw_tables(spark, folder, f"{scratch_dir}/faulty").collect()
    assert len(rows) == 16 and not any(r.checked_rows or r.faulty_rows for r in rows)
    assert [tuple(r) for r in catalog.headline_insights(spark, folder).collect()] == [(None,) * 5]


def test_one_missing_amount_leaves_the_sum_unknown(spark):
    tables = example_tables(spark)
    unpaid = spark.createDataFrame([("o2", 2, "voucher", 1, None), ("o98", 1, "voucher", 1, 5.0)], tables["order_payments"].schema)
    tables["order_payments"] = tables["order_payments"].union(unpaid)
    rows = {r.order_id: tuple(r)[1:] for r in payment_reconciliation(stage_tables(tables)).collect()}
    assert rows["o1"] == ("delivered", 24.06, 24.06, 0.0)
    assert rows["o2"] == ("delivered", 41.09, None, None)
    assert rows["o3"] == ("canceled", 0.0, 0.0, 0.0)
    assert rows["o98"] == (None, 0.0, 5.0, 5.0)
