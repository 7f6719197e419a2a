"""Edge inputs: session time zones, constant columns, long shared id starts, short series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.dates import fractional_days, parse_timestamp
from marketlens.operators import approx, forecasting, ranking, stats


def test_days_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = spark.range(1).select(
            fractional_days(*(parse_timestamp(F.lit(f"2018-11-0{d} 00:30:00")) for d in (3, 4))).alias("before"),
            fractional_days(*(parse_timestamp(F.lit(f"2018-11-0{d} 00:30:00")) for d in (4, 5))).alias("across"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.before, row.across) == (1.0, 1.0)


def test_timestamp_with_a_newline_is_invalid(spark):
    assert spark.range(1).select(parse_timestamp(F.lit("2018-11-04 00:30:00\n"))).first()[0] is None


@pytest.mark.parametrize("parts", [3, 7, 13])
def test_constant_price_has_no_line(spark, parts):
    rows = spark.range(0, 1000, 1, parts).select(F.lit(0.1).alias("item_price_brl"), (F.col("id") % 5 + 0.3).alias("avg_review_score"))
    assert stats.price_review_correlation(rows).first()["price_review_corr"] is None
    assert stats.price_review_trend(rows).first()["slope"] is None


def test_tiles_split_ties_of_ids_with_a_long_shared_start(spark):
    ids = [f"customer-{k:05d}" for k in range(4999)] + ["a"]
    df = spark.createDataFrame([(k, 1.0) for k in ids], "id string, value double")
    sizes = [r["count"] for r in ranking.approx_ntile(df, "value", "id", "tile").groupBy("tile").count().collect()]
    assert len(sizes) == 5
    assert max(abs(size - 1000) for size in sizes) <= 50


def test_short_series_do_not_stop_the_others(spark):
    monday = dt.date(2018, 1, 1)
    rows = [(f"{n} weeks", monday + dt.timedelta(weeks=k), 100.0 + k % 4 * 7) for n in (22, 23, 24, 35) for k in range(n)]
    series = spark.createDataFrame(rows, "category string, week_start date, weekly_gmv_brl double")
    for run in (forecasting.sarima_backtest, forecasting.sarima_forecast):
        status = {r.category: r.status for r in run(series).select("category", "status").distinct().collect()}
        assert status.keys() == {"22 weeks", "23 weeks", "24 weeks", "35 weeks"}
        assert status["22 weeks"] == "short"
        assert "short" not in {status["23 weeks"], status["24 weeks"], status["35 weeks"]}


def test_small_sellers_are_counted_within_five_percent(spark):
    fact = spark.range(200_000).select(
        F.concat(F.lit("s"), F.col("id") % 20_000).alias("seller_id"),
        F.md5(F.col("id").cast("string").cast("binary")).alias("order_id"),
        F.lit(1.0).alias("item_gmv_brl"),
    )
    counts = approx.approx_seller_order_counts(fact).groupBy("approx_orders").count().collect()
    assert [(r.approx_orders, r["count"]) for r in counts] == [(10, 20_000)]
