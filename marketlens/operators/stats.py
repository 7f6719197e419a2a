"""Correlation, least-squares lines and a repeatable fixed-size sample.

All statistics are single-pass aggregate expressions that Spark computes with
partial aggregation, so they never move rows to one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.sales import category_col


def _varies(col: Column) -> Column:
    """Whether a column holds two different values; a rounded variance cannot tell."""
    return F.min(col) < F.max(col)


def price_review_correlation(pricing: DataFrame) -> DataFrame:
    """One row: number of rows and the sample Pearson correlation of price and score.

    NULL with fewer than two rows or a constant column (``try_divide`` instead of
    ``corr``, which fails on a zero deviation).
    """
    x, y = F.col("item_price_brl"), F.col("avg_review_score")
    return pricing.agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(
            _varies(x) & _varies(y),
            F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)),
        ).alias("price_review_corr"),
    )


def least_squares(df: DataFrame, y: str, x: str) -> DataFrame:
    """One row: ``n``, ``slope``, ``intercept`` and ``r_squared`` of ``y = intercept + slope × x``.

    The line is NULL with fewer than two points or a constant ``x``.
    """
    yc, xc = F.col(y), F.col(x)
    pairs = df.where(yc.isNotNull() & xc.isNotNull())
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(_varies(xc), F.regr_slope(yc, xc)).alias("slope"),
        F.when(_varies(xc), F.regr_intercept(yc, xc)).alias("intercept"),
        F.when(_varies(xc), F.regr_r2(yc, xc)).alias("r_squared"),
    )


def price_review_trend(pricing: DataFrame) -> DataFrame:
    """Least-squares line of review score on item price over all priced, reviewed items."""
    return least_squares(pricing, "avg_review_score", "item_price_brl")


def delivery_rating_trend(delivery: DataFrame) -> DataFrame:
    """Unweighted line of seller score on seller mean delivery days (one point per seller)."""
    return least_squares(delivery, "avg_review_score", "avg_delivery_days")


def price_box_by_category(pricing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category, the box-plot figures of item price drawn on the pricing page.

    Quartiles are sketched with ``percentile_approx`` (rank error about 1/accuracy
    of the category's rows), so a category holding most items needs no more memory
    than a small one. Whiskers reach the most extreme prices within 1.5 × IQR of
    the box; prices beyond them are counted as outliers. The quartiles come back
    as one small row per category and are joined to the rows for the second pass.
    """
    price = F.col("item_price_brl")
    rows = pricing.where(price.isNotNull())
    quartiles = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(price).alias("min_price"),
        F.percentile_approx(price, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(price).alias("max_price"),
    ).select(
        "category",
        "n",
        "min_price",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max_price",
    )
    iqr = F.col("q3") - F.col("q1")
    low_fence, high_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    whiskers = (
        rows.join(F.broadcast(quartiles.select("category", "q1", "q3")), "category")
        .groupBy("category")
        .agg(
            F.min(F.when(price >= low_fence, price)).alias("lower_whisker"),
            F.max(F.when(price <= high_fence, price)).alias("upper_whisker"),
            F.count_if((price < low_fence) | (price > high_fence)).alias("outliers"),
        )
    )
    return quartiles.join(whiskers, "category").select(
        "category", "n", "min_price", "lower_whisker", "q1", "median", "q3",
        "upper_whisker", "max_price", "outliers",
    ).orderBy("category")


def _t_mass(t: float, dof: int, steps: int = 2000) -> float:
    """P(0 <= T <= t) for Student's t with ``dof`` degrees of freedom (Simpson's rule)."""
    v = float(dof)
    scale = math.exp(math.lgamma((v + 1) / 2) - math.lgamma(v / 2)) / math.sqrt(v * math.pi)
    h = t / steps
    total = 0.0
    for i in range(steps + 1):
        weight = 1 if i in (0, steps) else (4 if i % 2 else 2)
        u = i * h
        total += weight * (1 + u * u / v) ** (-(v + 1) / 2)
    return scale * total * h / 3


def t_quantile_975(dof: int) -> float:
    """Two-sided 95% Student t quantile (the 0.975 quantile) for ``dof`` degrees of freedom.

    Found by bisection on the distribution function, integrated numerically.
    """
    if dof < 1:
        return math.nan
    lo, hi = 0.0, 1.0
    while _t_mass(hi, dof) < 0.475:
        lo, hi = hi, hi * 2
    for _ in range(60):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if _t_mass(mid, dof) < 0.475 else (lo, mid)
    return (lo + hi) / 2


def delivery_rating_band(delivery: DataFrame) -> DataFrame:
    """Per seller point: the fitted line and its 95% confidence band of the mean.

    The line is the unweighted least-squares fit of :func:`delivery_rating_trend`;
    the band is ``fitted ± t(n-2) · s · sqrt(1/n + (x - mean x)² / Sxx)``. The fit's
    five sums come from one aggregate row. Band columns are NULL with fewer than
    three sellers or constant delivery days.
    """
    x, y = F.col("avg_delivery_days"), F.col("avg_review_score")
    points = delivery.where(x.isNotNull() & y.isNotNull())
    fit = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(_varies(x), F.regr_slope(y, x)).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
    ).first()
    n = int(fit["n"])
    fitted = F.lit(None).cast("double")
    half = F.lit(None).cast("double")
    if fit["slope"] is not None:
        fitted = F.lit(fit["intercept"]) + F.lit(fit["slope"]) * x
        if n > 2 and fit["sxx"]:
            resid_var = max(fit["syy"] - fit["slope"] * fit["sxy"], 0.0) / (n - 2)
            spread = F.sqrt(F.lit(1.0 / n) + (x - F.lit(fit["mean_x"])) ** 2 / F.lit(fit["sxx"]))
            half = F.lit(t_quantile_975(n - 2) * math.sqrt(resid_var)) * spread
    return points.select(
        "seller_id",
        "avg_delivery_days",
        "avg_review_score",
        fitted.alias("fitted_score"),
        (fitted - half).alias("lower_95"),
        (fitted + half).alias("upper_95"),
    )


def _uniform_key(seed: int, cols: list[str]):
    """A deterministic pseudo-random number in [0, 1) per row, from its identity."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.abs(h % F.lit(1 << 53)) / F.lit(float(1 << 53))).cast("double")


def sample_rows(
    df: DataFrame, key: list[str], n: int, seed: int = 42, max_rounds: int = 8
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df`` without replacement, the same for any partitioning.

    Each row gets a hash key of the seed and its ``key`` columns, and the ``n``
    rows with the smallest keys are kept. Rows with equal ``key`` values should be
    identical rows, so that ties among them cannot change the result. To avoid
    ordering the whole input, rows are first filtered by a key threshold sized
    from the row count, widened until at least ``n`` rows pass; only those are
    ordered.
    """
    rows = df.withColumn("_key", _uniform_key(seed, key))
    total = rows.count()
    if total <= n:
        return rows.drop("_key")
    frac = min(1.0, (n + 8.0 * math.sqrt(n) + 64.0) / total)
    for _ in range(max_rounds):
        candidates = rows.where(F.col("_key") < F.lit(frac))
        if frac >= 1.0 or candidates.count() >= n:
            break
        frac = min(1.0, frac * 2.0)
    else:
        # The threshold never reached n rows: order all rows so the size stays exact.
        candidates = rows
    return candidates.orderBy("_key", *key).limit(n).drop("_key")


# Identity of a fact row: its order and item, and the product row it matched.
FACT_ROW_KEY = [
    "order_id",
    "order_item_id",
    "product_id",
    "product_category_name_portuguese",
    "product_category_name_english",
]


def price_review_sample(fact: DataFrame, n: int = 15_000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``min(n, rows)`` priced, reviewed items (category, price, score).

    Sampled on the fact rows' identity before projecting, because the projected
    rows have no key of their own.
    """
    rows = fact.where(
        F.col("item_price_brl").isNotNull() & F.col("avg_review_score").isNotNull()
    ).select(
        *FACT_ROW_KEY,
        category_col().alias("category"),
        "item_price_brl",
        "avg_review_score",
    )
    return sample_rows(rows, FACT_ROW_KEY, n, seed).select(
        "category", "item_price_brl", "avg_review_score"
    )


def price_review_trend_on_sample(fact: DataFrame, n: int = 12_000, seed: int = 42) -> DataFrame:
    """The price-review line fitted to a display sample, as the pricing page draws it."""
    return price_review_trend(price_review_sample(fact, n, seed))
