"""Weekly series handling, the seasonal model and its error measure."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import forecasting, sarima


def _series(spark, lengths):
    rows = []
    for key, n in lengths.items():
        start = dt.date(2015, 1, 5)
        for i in range(n):
            rows.append((key, start + dt.timedelta(weeks=i), float(100 + (i % 12) * 5 + i)))
    return spark.createDataFrame(rows, "category string, week_start date, weekly_gmv_brl double")


def test_short_series_are_marked_not_fatal(spark):
    split = forecasting.holdout_split(_series(spark, {"a": 22, "b": 23}))
    kinds = {(r.category, r.split): r["count"] for r in split.groupBy("category", "split").count().collect()}
    assert kinds == {("a", "short"): 22, ("b", "train"): 11, ("b", "test"): 12}
    status = {r.category: r.status for r in forecasting.demand_series_status(_series(spark, {"a": 22, "b": 23})).collect()}
    assert status == {"a": "short", "b": "ok"}


def test_seasonal_periods_by_length(spark):
    periods = forecasting.seasonal_period(_series(spark, {"a": 155, "b": 156, "c": 167, "d": 168}))
    got = {r.category: (r.backtest_period, r.forecast_period) for r in periods.collect()}
    assert got == {"a": (12, 12), "b": (12, 52), "c": (12, 52), "d": (52, 52)}


def test_gap_filling_per_key_span(spark):
    weekly = spark.createDataFrame(
        [("a", dt.date(2018, 1, 1), 1.0), ("a", dt.date(2018, 1, 22), None), ("b", dt.date(2018, 1, 8), 2.0)],
        "category string, week_start date, weekly_gmv_brl double",
    )
    dense = {(r.category, r.week_start): r.weekly_gmv_brl for r in forecasting.fill_weekly_gaps(weekly).collect()}
    assert dense == {
        ("a", dt.date(2018, 1, 1)): 1.0,
        ("a", dt.date(2018, 1, 8)): 0.0,
        ("a", dt.date(2018, 1, 15)): 0.0,
        ("a", dt.date(2018, 1, 22)): 0.0,
        ("b", dt.date(2018, 1, 8)): 2.0,
    }


def test_mape_guard(spark):
    rows = [("a", 100.0, 110.0), ("a", 200.0, 180.0), ("z", 0.0, 1.0)]
    df = spark.createDataFrame(rows, "category string, actual double, predicted double")
    got = {r.category: r.mape_pct for r in forecasting.mape(df).collect()}
    assert got["a"] == pytest.approx(10.0)
    assert got["z"] == pytest.approx(1e8)


def test_naive_holdout(spark):
    split = forecasting.holdout_split(_series(spark, {"b": 30}))
    row = forecasting.holdout_mape_naive(split).first()
    values = [100 + (i % 12) * 5 + i for i in range(30)]
    pred = values[17]
    expected = 100 * np.mean([abs((y - pred) / y) for y in values[18:]])
    assert row.test_weeks == 12 and row.mape_pct == pytest.approx(expected)


def _simulate(n, phi, theta, big_phi, big_theta, s, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(0, 1, n + 200)
    w = np.zeros(n + 200)
    for t in range(n + 200):
        v = e[t]
        for lag, c in ((1, phi), (s, big_phi), (s + 1, -phi * big_phi)):
            if t >= lag:
                v += c * w[t - lag]
        for lag, c in ((1, theta), (s, big_theta), (s + 1, theta * big_theta)):
            if t >= lag:
                v += c * e[t - lag]
        w[t] = v
    w = w[200:]
    y = np.zeros(n + s + 1)
    for t in range(n):
        y[t + s + 1] = w[t] + y[t + s] + y[t + 1] - y[t]
    return y + 1000


def test_known_coefficients_are_recovered():
    y = _simulate(600, 0.5, 0.3, 0.0, 0.0, 12, seed=3)
    fit = sarima.fit(y, 12)
    phi, theta = fit.params[:2]
    assert phi == pytest.approx(0.5, abs=0.15)
    assert theta == pytest.approx(0.3, abs=0.15)
    mean, lo, hi = sarima.forecast(fit, 12)
    assert np.all(lo < mean) and np.all(mean < hi)
    assert np.all(np.diff(hi - lo) >= -1e-9)


def test_trend_and_cycle_continue():
    t = np.arange(100)
    y = 50 + 2.0 * t + 10 * np.sin(2 * np.pi * t / 12)
    mean, _, _ = sarima.forecast(sarima.fit(y, 12), 12)
    future = 50 + 2.0 * np.arange(100, 112) + 10 * np.sin(2 * np.pi * np.arange(100, 112) / 12)
    assert np.max(np.abs(mean - future)) < 2.0


def test_fallback_to_non_seasonal_model(spark):
    rows = [("k", dt.date(2016, 1, 4) + dt.timedelta(weeks=i), float(i % 7)) for i in range(30)]
    series = spark.createDataFrame(rows, "category string, week_start date, weekly_gmv_brl double")
    backtest = forecasting.sarima_backtest(series).collect()
    # 18 training points are too few for a 12-week seasonal fit.
    assert {r.model for r in backtest} == {"ARIMA(1,1,1)"} and len(backtest) == 12


def test_forecast_starts_after_each_key_last_week(spark):
    series = _series(spark, {"a": 40, "b": 10})
    out = forecasting.sarima_forecast(series).collect()
    a = sorted(r.week_start for r in out if r.category == "a")
    assert a[0] == dt.date(2015, 1, 5) + dt.timedelta(weeks=40) and len(a) == 12
    assert [r.status for r in out if r.category == "b"] == ["short"]



def test_periods_are_compared_on_the_same_weeks(spark):
    # A made-up yearly wave of three years, and a series of 40 weeks.
    weeks = [dt.date(2016, 1, 4) + dt.timedelta(weeks=i) for i in range(170)]
    noise = np.random.default_rng(3).normal(0, 2, 170)
    rows = [("yearly", w, float(100 + 50 * np.sin(2 * np.pi * i / 52) + noise[i])) for i, w in enumerate(weeks)]
    rows += [("young", w, float(50 + noise[i])) for i, w in enumerate(weeks[:50])] + [("new", weeks[0], 5.0)]
    series = spark.createDataFrame(rows, "category string, week_start date, weekly_gmv_brl double")
    found = {(r.category, r.period): r for r in forecasting.forecast_accuracy_by_period(series).collect()}
    assert set(found) == {(c, p) for c in ("yearly", "young", "new") for p in (12, 52)}
    assert found["yearly", 52].best and found["yearly", 52].mape_pct < found["yearly", 12].mape_pct
    assert found["young", 12].best and found["young", 52].status == "short"
    assert found["new", 12].status == "short" and not found["new", 12].best
    plain = forecasting.sarima_backtest(series.where("category = 'young'")).toPandas()
    error = 100 * ((plain.actual - plain.predicted) / plain.actual).abs().mean()
    assert found["young", 12].mape_pct == pytest.approx(error)
