"""Late-delivery risk: a worked estimate, no view of the future, and its quality on recent orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators.late_risk import late_delivery_risk, slower_than
from marketlens.plans import catalog
from marketlens.sources.raw import staged_from_raw

TABLES = ("shop_orders", "customers", "order_items", "sellers")


def test_young_orders_do_not_hide_slow_deliveries(spark):
    # Deliveries of 2, 2, 4 and 2 days; the last order was 3 days old when observation ended.
    rows = [("r", 2, 3, 0), ("r", 4, 1, 0), ("r", 4, 0, 1), ("r", 99, 0, 3), ("r", 3, 0, 0), ("r", 1, 0, 0)]
    found = slower_than(spark.createDataFrame(rows, "route string, day int, taken int, left int"))
    shares = {r.day: r.share for r in found.where("route = 'r'").collect()}
    assert shares == pytest.approx({1: 1.0, 2: 1 / 3, 3: 1 / 3, 4: 0.0, 99: 0.0})
    assert {r.known for r in found.collect()} == {4}


def test_nothing_known_gives_null_and_later_events_change_nothing(spark, data_root):
    staged = staged_from_raw(spark, f"{data_root}/sf0.001", TABLES)
    orders = staged["shop_orders"]
    until = orders.agg(F.to_date(F.max("order_purchase_timestamp"))).first()[0] - dt.timedelta(90)
    delivered = F.col("order_delivered_customer_date")
    later = orders.withColumn("order_status", F.lit("canceled")).withColumn(
        "order_delivered_customer_date", F.when(F.to_date(delivered) <= F.lit(until), delivered)
    )
    expected = sorted(late_delivery_risk(staged).collect())
    assert expected and all(0 <= r.late_risk <= 1 for r in expected)
    assert sorted(late_delivery_risk(staged | {"shop_orders": later}).collect()) == expected

    undelivered = orders.withColumn("order_delivered_customer_date", F.lit(None).cast("timestamp"))
    unknown = late_delivery_risk(staged | {"shop_orders": undelivered}).collect()
    assert len(unknown) == len(expected) and all(r.late_risk is None for r in unknown)
    assert late_delivery_risk(staged | {"shop_orders": orders.limit(0)}).count() == 0


def test_ranks_and_calibrates_recent_orders(spark, data_root):
    folder = f"{data_root}/sf0.1"
    orders = staged_from_raw(spark, folder, ("shop_orders",))["shop_orders"]
    delivered, promised, bought = (
        F.to_date(f"order_{c}") for c in ("delivered_customer_date", "estimated_delivery_date", "purchase_timestamp")
    )
    last = orders.agg(F.max(bought)).first()[0]
    recent = orders.where((bought > F.lit(last - dt.timedelta(90))) & promised.isNotNull())
    scored = catalog.late_delivery_risk(spark, folder).cache()
    assert scored.count() == scored.select("order_id").distinct().count() == recent.count()
    seen = recent.join(scored, "order_id").where(delivered.isNotNull()).select(
        (delivered > promised).alias("late"), "late_risk", (-F.datediff(promised, bought)).alias("haste")
    ).toPandas()
    late = seen["late"].to_numpy(bool)

    def ranked(scores):
        places = scores.rank().to_numpy()
        return (places[late].sum() - late.sum() * (late.sum() + 1) / 2) / (late.sum() * (~late).sum())

    assert late.sum() >= 100
    assert ranked(seen["late_risk"]) >= ranked(seen["haste"]) - 0.02
    assert seen["late_risk"].mean() == pytest.approx(late.mean(), abs=0.01)
