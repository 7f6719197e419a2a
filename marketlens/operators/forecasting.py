"""Weekly demand series per category, holdout backtests and forward forecasts.

The series are built with Spark (aggregate, densify with ``sequence``, split with
windows per key). Model fitting runs per series inside ``applyInPandas``: Spark
groups all weeks of one category into one task, and a series is a few hundred
points at most (one per week of history), so every key's fit is small and all
keys fit in parallel.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions.dates import week_start
from marketlens.functions.money import cents_to_amount, to_cents
from marketlens.operators import sarima
from marketlens.operators.sales import category_col

# Python workers receive the per-series functions by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sarima)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = "category"
TEST_WEEKS = 12
MIN_TRAIN = 10  # a series needs more than test_weeks + MIN_TRAIN points to be modelled
LONG_SEASON, SHORT_SEASON, LONG_SERIES = 52, 12, 156


def demand_rows(fact: DataFrame) -> DataFrame:
    """Dated fact rows of orders with a status other than ``'canceled'``."""
    return fact.where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_status").isNotNull()
        & (F.col("order_status") != "canceled")
    )


def weekly_category_gmv(fact: DataFrame) -> DataFrame:
    """Per (Monday week, category): unrounded non-canceled GMV."""
    return (
        demand_rows(fact)
        .groupBy(
            week_start(F.col("order_purchase_timestamp")).alias("week_start"),
            category_col().alias(KEY),
        )
        .agg(cents_to_amount(F.sum(to_cents(F.col("item_gmv_brl")))).alias("weekly_gmv_brl"))
        .orderBy("week_start", KEY)
    )


def top_categories_by_gmv(fact: DataFrame) -> DataFrame:
    """Categories ranked by non-canceled GMV (NULL last, ties by category), rank from 1.

    The ranking window runs over one row per category after aggregation.
    """
    totals = (
        demand_rows(fact)
        .groupBy(category_col().alias(KEY))
        .agg(cents_to_amount(F.sum(to_cents(F.col("item_gmv_brl")))).alias("total_gmv_brl"))
    )
    order = Window.orderBy(F.col("total_gmv_brl").desc_nulls_last(), KEY)
    return totals.withColumn("rank", F.row_number().over(order).cast("long")).orderBy("rank")


def fill_weekly_gaps(weekly: DataFrame) -> DataFrame:
    """Every Monday from each category's own first to last week; missing weeks are 0."""
    spans = weekly.groupBy(KEY).agg(
        F.min("week_start").alias("_lo"), F.max("week_start").alias("_hi")
    )
    dense = spans.select(
        KEY,
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    return (
        dense.join(weekly, [KEY, "week_start"], "left")
        .select(
            KEY,
            "week_start",
            F.coalesce(F.col("weekly_gmv_brl"), F.lit(0.0)).alias("weekly_gmv_brl"),
        )
        .orderBy(KEY, "week_start")
    )


def holdout_split(series: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Mark each week 'train' or 'test' (the last ``test_weeks``); short series are 'short'."""
    if test_weeks < 1:
        raise ValueError("test_weeks must be at least 1")
    by_key = Window.partitionBy(KEY)
    from_end = F.row_number().over(by_key.orderBy(F.col("week_start").desc()))
    weeks = F.count(F.lit(1)).over(by_key)
    split = (
        F.when(F.col("_n") <= test_weeks + MIN_TRAIN, "short")
        .when(F.col("_back") <= test_weeks, "test")
        .otherwise("train")
    )
    return (
        series.select("*", from_end.alias("_back"), weeks.alias("_n"))
        .withColumn("split", split)
        .drop("_back", "_n")
        .orderBy(KEY, "week_start")
    )


def season_for(points):
    """Seasonal period used for a fit on ``points`` weekly values."""
    return F.when(points >= LONG_SERIES, LONG_SEASON).otherwise(SHORT_SEASON).cast("long")


def seasonal_period(series: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Per series: length, the period of the backtest fit and of the forward fit."""
    counts = series.groupBy(KEY).agg(F.count(F.lit(1)).alias("weeks"))
    return counts.select(
        KEY,
        "weeks",
        season_for(F.col("weeks") - test_weeks).alias("backtest_period"),
        season_for(F.col("weeks")).alias("forecast_period"),
    ).orderBy(KEY)


def demand_series_status(series: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Per series: span, points, zero weeks, and whether it can be modelled."""
    return (
        series.groupBy(KEY)
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count(F.lit(1)).alias("weeks"),
            F.count_if(F.col("weekly_gmv_brl") == 0).alias("zero_weeks"),
        )
        .withColumn(
            "status",
            F.when(F.col("weeks") <= test_weeks + MIN_TRAIN, "short").otherwise("ok"),
        )
        .orderBy(KEY)
    )


def ape(actual, predicted):
    """Absolute percentage error with the project's guard: divide by 1e-6 when |y| < 1e-6."""
    denom = F.when(F.abs(actual) < 1e-6, F.lit(1e-6)).otherwise(actual)
    return F.abs((actual - predicted) / denom)


def mape(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per key: 100 × mean absolute percentage error and the number of scored weeks."""
    return df.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("test_weeks"),
        (F.avg(ape(F.col(actual), F.col(predicted))) * 100).alias("mape_pct"),
    )


def holdout_mape_naive(split: DataFrame) -> DataFrame:
    """MAPE of predicting every test week by the series' last training week."""
    last_train = (
        split.where(F.col("split") == "train")
        .groupBy(KEY)
        .agg(F.max_by("weekly_gmv_brl", "week_start").alias("predicted"))
    )
    tests = split.where(F.col("split") == "test").join(last_train, KEY)
    return mape(tests, "weekly_gmv_brl", "predicted").orderBy(KEY)


# ---- model fits, one category per applyInPandas group ----

BACKTEST_SCHEMA = (
    "category string, week_start date, actual double, predicted double, "
    "model string, period bigint, status string"
)
FORECAST_SCHEMA = (
    "category string, week_start date, forecast double, lower_ci double, "
    "upper_ci double, model string, period bigint, status string"
)


def _season(points: int) -> int:
    return LONG_SEASON if points >= LONG_SERIES else SHORT_SEASON


def _fit_with_fallback(y: np.ndarray, period: int):
    """SARIMA with the given period, else ARIMA(1,1,1); returns (fit, model name)."""
    try:
        return sarima.fit(y, period), f"SARIMA(1,1,1)(1,1,1,{period})"
    except (ValueError, FloatingPointError, np.linalg.LinAlgError):
        return sarima.fit(y, 0), "ARIMA(1,1,1)"


FIT_ERRORS = (ValueError, FloatingPointError, np.linalg.LinAlgError)


def _status_row(key, schema: str, status: str) -> pd.DataFrame:
    """One row for a series without a model: its key and the reason."""
    columns = [field.split()[0] for field in schema.split(", ")]
    return pd.DataFrame({c: [{KEY: key, "status": status}.get(c)] for c in columns})


def _backtest_group(test_weeks: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        key = pdf[KEY].iloc[0]
        y = pdf["weekly_gmv_brl"].to_numpy(dtype=float)
        weeks = pdf["week_start"].to_numpy()
        if len(y) <= test_weeks + MIN_TRAIN:
            return _status_row(key, BACKTEST_SCHEMA, "short")
        train, test = y[:-test_weeks], y[-test_weeks:]
        period = _season(len(train))
        try:
            model, name = _fit_with_fallback(train, period)
        except FIT_ERRORS:
            return _status_row(key, BACKTEST_SCHEMA, "failed")
        pred, _, _ = sarima.forecast(model, test_weeks)
        return pd.DataFrame(
            {KEY: key, "week_start": weeks[-test_weeks:], "actual": test, "predicted": pred,
             "model": name, "period": period, "status": "ok"}
        )

    return run


def _backtest_periods_group(periods: Sequence[int], test_weeks: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        key = pdf[KEY].iloc[0]
        y = pdf["weekly_gmv_brl"].to_numpy(dtype=float)
        train, test = y[:-test_weeks], y[-test_weeks:]
        tables = []
        for period in periods:
            if len(y) <= test_weeks + MIN_TRAIN or len(train) < sarima.min_points(period):
                tables.append(_status_row(key, BACKTEST_SCHEMA, "short"))
            else:
                try:
                    predicted, _, _ = sarima.forecast(sarima.fit(train, period), test_weeks)
                    weeks = pdf["week_start"].to_numpy()[-test_weeks:]
                    tables.append(
                        pd.DataFrame(
                            {KEY: key, "week_start": weeks, "actual": test, "predicted": predicted,
                             "model": f"SARIMA(1,1,1)(1,1,1,{period})", "status": "ok"}
                        )
                    )
                except FIT_ERRORS:
                    tables.append(_status_row(key, BACKTEST_SCHEMA, "failed"))
            tables[-1]["period"] = period
        return pd.concat([t.astype(object) for t in tables])

    return run


def _forecast_group(future_weeks: int, test_weeks: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        key = pdf[KEY].iloc[0]
        y = pdf["weekly_gmv_brl"].to_numpy(dtype=float)
        if len(y) <= test_weeks + MIN_TRAIN:
            return _status_row(key, FORECAST_SCHEMA, "short")
        period = _season(len(y))
        try:
            model, name = _fit_with_fallback(y, period)
        except FIT_ERRORS:
            return _status_row(key, FORECAST_SCHEMA, "failed")
        mean, lo, hi = sarima.forecast(model, future_weeks)
        last = pd.Timestamp(pdf["week_start"].iloc[-1])
        future = [(last + pd.Timedelta(weeks=h + 1)).date() for h in range(future_weeks)]
        return pd.DataFrame(
            {KEY: key, "week_start": future, "forecast": mean, "lower_ci": lo, "upper_ci": hi,
             "model": name, "period": period, "status": "ok"}
        )

    return run


def sarima_backtest(series: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Fit each series' training weeks and predict its last ``test_weeks`` from one origin.

    Short series give one row with status 'short' and series without a usable fit one
    with status 'failed', instead of stopping the run.
    """
    if test_weeks < 1:
        raise ValueError("test_weeks must be at least 1")
    return (
        series.select(KEY, "week_start", "weekly_gmv_brl")
        .groupBy(KEY)
        .applyInPandas(_backtest_group(test_weeks), BACKTEST_SCHEMA)
    )


def forecast_accuracy_by_period(
    series: DataFrame,
    periods: Sequence[int] = (SHORT_SEASON, LONG_SEASON),
    test_weeks: int = TEST_WEEKS,
) -> DataFrame:
    """Holdout MAPE of each series under each seasonal period, and which period fits it best.

    One row per category and period. There is no fallback model: a period that the
    training weeks cannot support has status 'short', one whose fit does not converge
    'failed'. ``best`` marks the category's lowest error, the shorter period on ties.
    All periods of a series are fitted in one group, so the weeks are shuffled once.
    """
    if test_weeks < 1:
        raise ValueError("test_weeks must be at least 1")
    backtests = (
        series.select(KEY, "week_start", "weekly_gmv_brl")
        .groupBy(KEY)
        .applyInPandas(_backtest_periods_group(tuple(periods), test_weeks), BACKTEST_SCHEMA)
    )
    scores = backtests.groupBy(KEY, "period").agg(
        F.first("status").alias("status"),
        F.count("actual").alias("test_weeks"),
        (F.avg(ape(F.col("actual"), F.col("predicted"))) * 100).alias("mape_pct"),
    )
    place = F.row_number().over(Window.partitionBy(KEY).orderBy(F.col("mape_pct").asc_nulls_last(), "period"))
    best = F.col("mape_pct").isNotNull() & (place == 1)
    return scores.select("*", best.alias("best")).orderBy(KEY, "period")


def sarima_forecast(
    series: DataFrame, future_weeks: int = TEST_WEEKS, test_weeks: int = TEST_WEEKS
) -> DataFrame:
    """Refit each whole series and forecast the next ``future_weeks`` Mondays with 95% bounds."""
    return (
        series.select(KEY, "week_start", "weekly_gmv_brl")
        .groupBy(KEY)
        .applyInPandas(_forecast_group(future_weeks, test_weeks), FORECAST_SCHEMA)
    )


def forecast_input_series(fact: DataFrame, top_n: int = 3) -> DataFrame:
    """Dense weekly series of the ``top_n`` categories by non-canceled GMV.

    The category filter is a semi join against at most ``top_n`` rows, applied
    before densifying.
    """
    chosen = top_categories_by_gmv(fact).where(F.col("rank") <= top_n).select(KEY)
    weekly = weekly_category_gmv(fact).join(F.broadcast(chosen), KEY, "left_semi")
    return fill_weekly_gaps(weekly)


def forecast_metrics(fact: DataFrame, top_n: int = 3, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Holdout MAPE of the seasonal model for the top categories, to 2 decimals, ascending."""
    backtest = sarima_backtest(forecast_input_series(fact, top_n), test_weeks)
    return (
        backtest.where(F.col("status") == "ok")
        .groupBy(KEY)
        .agg(
            (F.avg(ape(F.col("actual"), F.col("predicted"))) * 100).alias("mape_pct"),
            F.first("model").alias("model"),
            F.count(F.lit(1)).alias("test_weeks"),
        )
        .select(KEY, F.round("mape_pct", 2).alias("mape_pct"), "model", "test_weeks")
        .orderBy("mape_pct", KEY)
    )


def forecast_summary(metrics: DataFrame, ranking: DataFrame) -> DataFrame:
    """One row: modelled categories in GMV order and the plain mean of their rounded MAPEs."""
    ranked = metrics.join(ranking.select(KEY, "rank"), KEY)
    return ranked.agg(
        F.count(F.lit(1)).alias("categories"),
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("rank", KEY))), lambda s: s[KEY]
            ),
            ", ",
        ).alias("modelled_categories"),
        F.avg("mape_pct").alias("mean_mape_pct"),
    )


def forecast_timeline(series: DataFrame, forecast: DataFrame) -> DataFrame:
    """Chart data: each category's actual weeks followed by its forecast weeks with bounds."""
    actual = series.select(
        KEY, "week_start", F.lit("actual").alias("kind"), F.col("weekly_gmv_brl").alias("value")
    )
    future = forecast.where(F.col("status") == "ok").select(
        KEY,
        "week_start",
        F.lit("forecast").alias("kind"),
        F.col("forecast").alias("value"),
        "lower_ci",
        "upper_ci",
    )
    return actual.unionByName(future, allowMissingColumns=True).orderBy(KEY, "week_start")


def forecast_all_categories(series: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Backtest and forecast every category's series in parallel.

    One row per category and forecast week, with the backtest's model, period and
    MAPE; short series give one row with status 'short'.
    """
    backtest = sarima_backtest(series, test_weeks)
    scores = backtest.groupBy(KEY).agg(
        F.first("status").alias("status"),
        F.first("model", ignorenulls=True).alias("backtest_model"),
        F.first("period", ignorenulls=True).alias("backtest_period"),
        (F.avg(ape(F.col("actual"), F.col("predicted"))) * 100).alias("mape_pct"),
    )
    future = sarima_forecast(series, test_weeks, test_weeks).select(
        KEY,
        "week_start",
        "forecast",
        "lower_ci",
        "upper_ci",
        F.col("model").alias("forecast_model"),
        F.col("period").alias("forecast_period"),
    )
    return scores.join(future, KEY, "left").orderBy(KEY, "week_start")
