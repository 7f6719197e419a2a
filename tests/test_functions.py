"""Column helpers: strict timestamp parsing and exact rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions.dates import parse_timestamp, week_start
from marketlens.functions.money import convert_cents, ratio_round2, to_cents


def test_timestamp_parsing_is_strict(spark):
    cases = {
        "2017-02-28 10:00:00": dt.datetime(2017, 2, 28, 10, 0, 0),
        "2017-02-28": dt.datetime(2017, 2, 28),
        "2016-02-29 23:59:59": dt.datetime(2016, 2, 29, 23, 59, 59),
        "2017-02-30 10:00:00": None,
        "0000-00-00 00:00:00": None,
        "31/12/2017 10:00": None,
        "NA": None,
        "N/A": None,
        "null": None,
        "": None,
        "not available": None,
        "2017-2-3 1:2:3": None,
        "2017-02-28T10:00:00": None,
        " 2017-02-28 10:00:00": None,
        "2017-02-28 24:00:00": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_timestamp(F.col("t")).alias("p")).collect()}
    assert got == cases


def test_timestamps_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([("2018-03-11 02:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        value = df.select(parse_timestamp(F.col("t")).alias("p")).first().p
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert value == dt.datetime(2018, 3, 11, 2, 30)


def test_sunday_belongs_to_the_previous_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 7, 12),), (dt.datetime(2018, 1, 8),)], "t timestamp_ntz")
    assert [r.w for r in df.select(week_start(F.col("t")).alias("w")).collect()] == [
        dt.date(2018, 1, 1),
        dt.date(2018, 1, 8),
    ]


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    rows = [(1, 8, 1), (3, 8, 1), (-1, 8, 1), (1, 3, 100), (2, 3, 100), (1, 0, 1), (None, 2, 1), (1005, 1000, 1)]
    df = spark.createDataFrame(rows, "a long, b long, s int")
    got = [
        r.v
        for r in df.select(
            F.when(F.col("s") == 1, ratio_round2(F.col("a"), F.col("b"))).otherwise(
                ratio_round2(F.col("a"), F.col("b"), 100)
            ).alias("v")
        ).collect()
    ]
    assert got == [0.13, 0.38, -0.13, 33.33, 66.67, None, None, 1.01]


def test_cents_and_conversion(spark):
    df = spark.createDataFrame([(12.35,), (0.07,), (1234567.89,), (None,)], "x double")
    cents = [r.c for r in df.select(to_cents(F.col("x")).alias("c")).collect()]
    assert cents == [1235, 7, 123456789, None]
    usd = spark.createDataFrame([(1203,), (3609,), (2406,)], "c long")
    assert [r.u for r in usd.select(convert_cents(F.col("c"), 0.20).alias("u")).collect()] == [241, 722, 481]
