"""Repeatable sample: exactly min(n, rows) rows, the n smallest hash keys, for any partitioning."""

from __future__ import annotations

from marketlens.operators.stats import _uniform_key, sample_rows


def _brute_force(df, key, n, seed):
    """Order every row by its hash key and take the first n, with no threshold."""
    ranked = df.withColumn("_key", _uniform_key(seed, key)).orderBy("_key", *key)
    return sorted(tuple(r) for r in ranked.limit(n).drop("_key").collect())


def _rows(spark):
    # Made-up rows: a null key column, a repeated id and a hot group holding a third of the rows.
    data = [(i, "hot" if i % 3 == 0 else f"g{i % 17}", float(i) / 7.0) for i in range(3_000)]
    data += [(3_000, None, None), (3_001, None, 1.5)]
    return spark.createDataFrame(data, "id long, grp string, x double")


def test_sample_equals_brute_force_for_any_partitioning(spark):
    df = _rows(spark)
    want = _brute_force(df, ["id", "grp"], 250, seed=7)
    for parts in (1, 5, 16):
        got = sample_rows(df.repartition(parts), ["id", "grp"], 250, seed=7)
        assert sorted(tuple(r) for r in got.collect()) == want


def test_sample_keeps_all_rows_when_n_exceeds_them(spark):
    df = _rows(spark)
    got = sample_rows(df, ["id", "grp"], 10_000)
    assert got.count() == df.count()
    assert set(got.columns) == set(df.columns)


def test_sample_size_stays_exact_when_threshold_rounds_run_out(spark):
    df = _rows(spark)
    # No widening round at all: the size must still be exact.
    got = sample_rows(df, ["id", "grp"], 1_000, seed=3, max_rounds=0)
    assert got.count() == 1_000
    assert sorted(tuple(r) for r in got.collect()) == _brute_force(df, ["id", "grp"], 1_000, 3)


def test_different_seeds_give_different_samples(spark):
    df = _rows(spark)
    a = {r.id for r in sample_rows(df, ["id"], 200, seed=1).select("id").collect()}
    b = {r.id for r in sample_rows(df, ["id"], 200, seed=2).select("id").collect()}
    assert len(a) == len(b) == 200
    assert a != b
