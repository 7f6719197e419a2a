"""Staging order of steps and the sample's properties."""

from __future__ import annotations

from collections import Counter

from marketlens.operators import customers, model, sales, stats
from marketlens.sources import raw
from marketlens.sources.raw import stage_tables
from tests.example_tables import example_tables, write_tables


def test_copies_are_dropped_before_parsing(spark):
    tables = example_tables(spark)
    extra = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", "2018-01-07 12:00:00", "2018-01-07 12:00:00", None, "2018-01-09 00:00:00", None),
            # Differs from o3's row only in an unreadable text: both parse to NULL and both stay.
            ("o3", "c3", "canceled", "2018-01-22 10:00:00", "NA", None, None, None),
        ],
        tables["shop_orders"].schema,
    )
    tables["shop_orders"] = tables["shop_orders"].unionByName(extra)
    staged = stage_tables(tables)["shop_orders"]
    counts = Counter(r.order_id for r in staged.collect())
    assert counts["o1"] == 1 and counts["o3"] == 2


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_only_repeated_rows_are_shuffled_to_drop_copies(spark, monkeypatch):
    orders = example_tables(spark)["shop_orders"]
    assert _shuffles(raw.drop_repeated_rows(orders, raw.repeated_digests(orders))) == 0
    nameless = spark.createDataFrame([(None,) * 8], orders.schema)
    twice = orders.unionByName(orders.limit(2)).unionByName(nameless).unionByName(nameless)
    whole = sorted(map(str, orders.unionByName(nameless).collect()))
    for most in (raw.MAX_BROADCAST_DIGESTS, 1):
        monkeypatch.setattr(raw, "MAX_BROADCAST_DIGESTS", most)
        kept = raw.drop_repeated_rows(twice, raw.repeated_digests(twice))
        assert sorted(map(str, kept.collect())) == whole


def test_staging_counts_rows_before_and_after_copies_are_dropped(spark, scratch_dir):
    tables = example_tables(spark)
    orders = tables["shop_orders"]
    write_tables({"shop_orders": orders.unionByName(orders.limit(2))}, f"{scratch_dir}/raw")
    found = raw.write_staging(spark, f"{scratch_dir}/raw", f"{scratch_dir}/staging", ["shop_orders"]).first()
    n = orders.count()
    assert (found.rows_read, found.rows_staged) == (n + 2, n)
    stored = spark.read.parquet(raw.table_path(f"{scratch_dir}/staging", "shop_orders"))
    assert stored.count() == n and all(".zstd." in name for name in stored.inputFiles())


def test_order_values_take_one_shuffle_by_order(spark):
    columns = "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, item_gmv_brl double"
    base = customers.rfm_base(spark.createDataFrame([], columns))
    assert _shuffles(base) == 2  # by order, then by person


def test_text_defaults_after_parsing(spark):
    staged = stage_tables(example_tables(spark))
    reviews = staged["order_reviews"].collect()
    assert all(r.review_comment_title == "" and r.review_comment_message == "" for r in reviews)
    assert {r.product_category_name for r in staged["products"].collect()} == {"cat_a", "unknown", "cat_x"}


def _fact_with_copies(spark):
    tables = example_tables(spark)
    # Made-up extra items: many equal-valued items in one order, so identical pricing rows repeat.
    more = [("o1", i, "p1", "s1", "2018-01-08 00:00:00", 10.00, 2.03) for i in range(3, 40)]
    tables["order_items"] = tables["order_items"].unionByName(
        spark.createDataFrame(more, tables["order_items"].schema)
    )
    return model.build_fact(stage_tables(tables))


def test_sample_is_exact_size_sub_multiset_and_repeatable(spark):
    fact = _fact_with_copies(spark)
    population = Counter(tuple(r) for r in sales.pricing_distribution_by_category(fact).collect())
    first = stats.price_review_sample(fact, n=20, seed=7).collect()
    again = stats.price_review_sample(fact.repartition(5), n=20, seed=7).collect()
    assert len(first) == 20
    assert sorted(first) == sorted(again)
    drawn = Counter(tuple(r) for r in first)
    assert all(drawn[k] <= population[k] for k in drawn)
    assert stats.price_review_sample(fact, n=10_000, seed=7).count() == sum(population.values())


def test_correlation_is_null_for_constant_input(spark):
    df = spark.createDataFrame([("a", 1.0, 3.0), ("a", 2.0, 3.0)], "category string, item_price_brl double, avg_review_score double")
    row = stats.price_review_correlation(df).first()
    assert row.rows == 2 and row.price_review_corr is None
    line = stats.price_review_trend(df.select("category", "avg_review_score", "item_price_brl")).first()
    assert line.n == 2 and line.slope == 0.0
    flat = stats.price_review_trend(df.selectExpr("category", "3.0 as item_price_brl", "item_price_brl as avg_review_score")).first()
    assert flat.slope is None and flat.intercept is None


def test_t_quantiles():
    import pytest

    # Published two-sided 95% Student t quantiles.
    table = {1: 12.7062, 2: 4.3027, 3: 3.1824, 5: 2.5706, 10: 2.2281, 30: 2.0423, 120: 1.9799}
    for dof, value in table.items():
        assert stats.t_quantile_975(dof) == pytest.approx(value, abs=2e-3)


def test_delivery_band_against_brute_force(spark):
    import numpy as np
    import pytest

    pts = [("a", 1.0, 4.0), ("b", 2.0, 4.5), ("c", 4.0, 3.0), ("d", 7.0, 2.5), ("e", 9.0, 3.2)]
    df = spark.createDataFrame(pts, "seller_id string, avg_delivery_days double, avg_review_score double")
    got = {r.seller_id: r for r in stats.delivery_rating_band(df).collect()}
    x = np.array([p[1] for p in pts])
    y = np.array([p[2] for p in pts])
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    s = np.sqrt(resid @ resid / (len(x) - 2))
    for sid, xi, _ in pts:
        fitted = intercept + slope * xi
        half = 3.1824 * s * np.sqrt(1 / len(x) + (xi - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
        assert got[sid].fitted_score == pytest.approx(fitted)
        assert got[sid].upper_95 == pytest.approx(fitted + half, rel=1e-3)
        assert got[sid].lower_95 == pytest.approx(fitted - half, rel=1e-3)


def test_price_box_against_brute_force(spark):
    import numpy as np
    import pytest

    rng = np.random.default_rng(5)
    prices = {"big": rng.lognormal(4, 0.6, 3000), "small": np.array([1.0, 2.0, 3.0, 4.0, 100.0])}
    rows = [(k, float(p), 4.0) for k, ps in prices.items() for p in ps]
    df = spark.createDataFrame(rows, "category string, item_price_brl double, avg_review_score double")
    got = {r.category: r for r in stats.price_box_by_category(df).collect()}
    for key, ps in prices.items():
        r = got[key]
        assert r.n == len(ps) and r.min_price == ps.min() and r.max_price == ps.max()
        for name, q in (("q1", 25), ("median", 50), ("q3", 75)):
            # Within one rank of the exact order statistic.
            rank = np.searchsorted(np.sort(ps), getattr(r, name))
            assert abs(rank - q / 100 * len(ps)) <= max(2, len(ps) / 1000)
        iqr = r.q3 - r.q1
        inside = ps[(ps >= r.q1 - 1.5 * iqr) & (ps <= r.q3 + 1.5 * iqr)]
        assert r.lower_whisker == pytest.approx(inside.min()) and r.upper_whisker == pytest.approx(inside.max())
        assert r.outliers == len(ps) - len(inside)
    assert got["small"].outliers == 1


def test_trend_on_sample_uses_all_rows_when_few(spark):
    import pytest

    fact = _fact_with_copies(spark)
    full = stats.price_review_trend(sales.pricing_distribution_by_category(fact)).first()
    sampled = stats.price_review_trend_on_sample(fact, n=12_000).first()
    # Same rows, summed in another order: equal up to rounding.
    assert sampled.n == full.n and sampled.slope == pytest.approx(full.slope, rel=1e-9)


def test_copies_are_dropped_in_the_shuffle_that_groups_by_order(spark):
    payments = stage_tables(example_tables(spark))["order_payments"]
    plan = model.order_payment_agg(payments)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
