"""Rebuilding the stored fact: changed raw files, the exchange rate, failed rebuilds, and its plan."""

from __future__ import annotations

import pytest

from marketlens.operators import model
from marketlens.plans import catalog, refresh
from marketlens.sources.raw import stage_tables
from tests.example_tables import example_tables, write_tables


def test_reports_follow_the_raw_files_and_the_exchange_rate(spark, scratch_dir):
    tables = example_tables(spark)
    write_tables(tables, scratch_dir)
    before = {r.check_name: r.check_value for r in catalog.etl_quality_checks(spark, scratch_dir).collect()}
    assert before["stg_orders_row_count"] == "6"
    write_tables({"shop_orders": tables["shop_orders"].where("order_id <> 'o6'")}, scratch_dir)
    after = {r.check_name: r.check_value for r in catalog.etl_quality_checks(spark, scratch_dir).collect()}
    assert after["stg_orders_row_count"] == "5"
    assert int(after["fact_orders_row_count"]) == int(before["fact_orders_row_count"]) - 1


def test_facts_at_several_exchange_rates_stand_side_by_side(spark, scratch_dir):
    write_tables(example_tables(spark), scratch_dir)
    default = catalog.top_categories_total_gmv(spark, scratch_dir)
    before = default.collect()
    half = catalog.build_fact_orders(spark, scratch_dir, usd_rate=0.5)
    months = {r.order_month: r for r in catalog.refresh_at_exchange_rate(spark, scratch_dir, 0.25).collect()}
    # Two equal items of 12.03, and one order paid with 24.06.
    january = months["2018-01"]
    assert (january.item_gmv_brl, january.item_gmv_usd) == (24.06, 6.02)
    assert (january.payment_value_brl, january.payment_value_usd) == (24.06, 6.02)
    assert months["2018-06"].payment_value_brl is None
    # Neither run touches the default figures, nor results that were read before.
    assert catalog.top_categories_total_gmv(spark, scratch_dir).collect() == before == default.collect()
    assert {r.item_gmv_usd for r in half.where("order_id = 'o1'").collect()} == {6.02}


def test_a_failed_rebuild_leaves_the_fact_before_it(spark, scratch_dir, monkeypatch):
    staged = stage_tables(example_tables(spark))
    assert refresh.latest_build(spark, scratch_dir) is None
    folder, rows = refresh.rebuild_fact(staged, scratch_dir)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "etl_quality_checks", fail)
        with pytest.raises(OSError):
            refresh.rebuild_fact(staged, scratch_dir)
    assert refresh.latest_build(spark, scratch_dir) == folder
    assert refresh.latest_build(spark, scratch_dir, usd_rate=0.5) is None
    assert spark.read.parquet(f"{folder}/fact_orders").count() == rows


def test_each_table_is_scanned_once_and_planning_runs_no_job(spark, scratch_dir):
    write_tables(example_tables(spark), scratch_dir)
    staged = catalog._staged(spark, scratch_dir)
    spark.sparkContext.setJobGroup("planning", "planning the fact")
    fact = model.build_fact(staged)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    assert len(fact.inputFiles()) == len(staged)
    assert fact._jdf.queryExecution().optimizedPlan().toString().count("parquet") == len(staged)
