"""Saved reports and per-key folders read back exactly."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from marketlens.sources.raw import read_raw_table
from marketlens.sources.reports import export_by_key, export_report, read_by_key, read_report

SCHEMA = "category string, total_gmv_brl double, total_gmv_usd double, order_count bigint"


def test_report_round_trip_keeps_text_exactly(spark, scratch_dir):
    rows = [
        ("home_linen", 1.0, 0.2, 1),
        ("home_linen ", 2.0, 0.4, 2),
        (" Home/Garden, \"big\"", 1.5e7, 3.0e6, 3),
        ("cama_mesa_banho\nsegunda linha", 12.34, 2.47, 4),
        ("açúcar", 0.01, 0.0, 5),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert export_report(df, f"{scratch_dir}/totals") == 5
    back = read_report(spark, f"{scratch_dir}/totals", SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_missing_and_empty_text_stay_apart(spark, scratch_dir):
    df = spark.createDataFrame([("", 1.0, 0.2, 1), (None, 2.0, None, 2), ('""', 3.0, 0.6, None)], SCHEMA)
    export_report(df, f"{scratch_dir}/texts")
    assert set(read_report(spark, f"{scratch_dir}/texts", SCHEMA).collect()) == set(df.collect())


def test_saving_again_replaces_the_report(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1.0, 0.2, 1)], SCHEMA)
    export_report(df, f"{scratch_dir}/r")
    export_report(df.limit(0), f"{scratch_dir}/r")
    assert read_report(spark, f"{scratch_dir}/r", SCHEMA).count() == 0


def test_missing_report_is_an_empty_table(spark, scratch_dir):
    empty = read_report(spark, f"{scratch_dir}/never_saved", SCHEMA)
    assert empty.count() == 0 and empty.columns == ["category", "total_gmv_brl", "total_gmv_usd", "order_count"]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_every_key_survives_a_keyed_round_trip(spark, scratch_dir, fmt):
    keys = ["a/b", "a b", "metrics", "home_linen", "home_linen ", "Home_Linen", "açaí", "x=y", "50%", "", "_"]
    rows = [(k, dt.date(2018, 1, 1) + dt.timedelta(weeks=i), float(i)) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "category string, week_start date, weekly_gmv_brl double")
    assert export_by_key(df, "category", f"{scratch_dir}/series", fmt=fmt) == len(keys)
    back = read_by_key(spark, f"{scratch_dir}/series", "category", "week_start date, weekly_gmv_brl double, category string", fmt=fmt)
    assert sorted(back.select("category", "week_start", "weekly_gmv_brl").collect()) == sorted(df.collect())


def test_missing_raw_table_is_an_error(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        read_raw_table(spark, scratch_dir, "shop_orders").count()


def test_dirty_csv_export_loads_and_stages(spark, scratch_dir):
    from marketlens.sources.raw import read_raw_csv_tables, stage_tables

    # Made-up export rows: a repeated row, NA tokens, a bad date, junk in a number
    # column and a quoted comment holding a line break and doubled quotes.
    reviews = (
        "review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,NA,"great ""value""\nwould buy again",2018-01-10 00:00:00,2018-01-11 00:00:00\n'
        'r1,o1,5,NA,"great ""value""\nwould buy again",2018-01-10 00:00:00,2018-01-11 00:00:00\n'
        "r2,o2,x,,,31/12/2017 10:00,2018-02-30 00:00:00\n"
    )
    items = (
        "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
        "o1,1,p1,s1,2018-01-08 00:00:00,10.50,N/A\n"
    )
    for name, text in (("order_reviews", reviews), ("order_items", items)):
        with open(f"{scratch_dir}/{name}.csv", "w", encoding="utf-8") as fh:
            fh.write(text)
    raw = read_raw_csv_tables(
        spark, scratch_dir, {"order_reviews": "order_reviews.csv", "order_items": "order_items.csv"}
    )
    staged = stage_tables(raw)
    rows = {r.review_id: r for r in staged["order_reviews"].collect()}
    assert len(rows) == 2
    assert rows["r1"].review_comment_message == 'great "value"\nwould buy again'
    assert rows["r1"].review_comment_title == ""
    assert rows["r2"].review_score is None and rows["r2"].review_creation_date is None
    assert rows["r2"].review_answer_timestamp is None
    item = staged["order_items"].first()
    assert item.price == 10.5 and item.freight_value is None


def test_missing_csv_file_is_an_error(spark, scratch_dir):
    from marketlens.sources.raw import read_raw_csv_tables

    with pytest.raises(AnalysisException):
        read_raw_csv_tables(spark, scratch_dir, {"shop_orders": "absent.csv"})
