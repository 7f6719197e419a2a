"""Distributed quintiles equal SQL NTILE, whatever the partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import approx_ntile, approx_ntiles, exact_ntile


def _people(spark, n, partitions):
    # Heavily tied values (eleven distinct) plus NULLs, keyed by hex ids.
    df = spark.range(n, numPartitions=partitions).select(
        F.lpad(F.hex(F.col("id") * 7919 % 1000003), 32, "0").alias("pid"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.col("id") % 11).cast("double").alias("v"),
    )
    return df


@pytest.mark.parametrize("n,partitions", [(1, 1), (3, 2), (7, 3), (23, 4), (59, 5), (1000, 7)])
def test_exact_ntile_matches_builtin(spark, n, partitions):
    df = _people(spark, n, partitions)
    builtin = df.select(
        "pid", F.ntile(5).over(Window.orderBy(F.col("v").asc_nulls_first(), "pid")).alias("t")
    )
    ours = exact_ntile(df, "v", "pid", "t", 5).select("pid", "t")
    assert sorted(ours.collect()) == sorted(builtin.collect())


def test_exact_ntile_does_not_depend_on_partitioning(spark):
    a = exact_ntile(_people(spark, 500, 1), "v", "pid", "t").select("pid", "t").collect()
    b = exact_ntile(_people(spark, 500, 9).repartition(13), "v", "pid", "t").select("pid", "t").collect()
    assert sorted(a) == sorted(b)


def test_tile_sizes_differ_by_at_most_one(spark):
    sizes = [r["count"] for r in exact_ntile(_people(spark, 1003, 4), "v", "pid", "t").groupBy("t").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_approx_ntile_is_close_and_monotone(spark):
    n = 2000
    df = _people(spark, n, 4)
    exact = exact_ntile(df, "v", "pid", "e")
    both = approx_ntile(exact, "v", "pid", "a")
    rows = both.select(
        "e", "a", F.row_number().over(Window.orderBy(F.col("v").asc_nulls_first(), "pid")).alias("pos")
    ).orderBy("pos").collect()
    tiles = [r.a for r in rows]
    assert tiles == sorted(tiles)
    cuts = [k * n // 5 for k in range(1, 5)]
    for r in rows:
        if r.a != r.e:
            assert abs(r.a - r.e) == 1
            assert min(abs(r.pos - c) for c in cuts) <= 0.01 * n


def test_approx_ntiles_scores_several_columns_like_one_at_a_time(spark):
    n = 2000
    df = _people(spark, n, 4).withColumn("w", F.pmod(F.xxhash64("pid"), F.lit(97)).cast("double"))
    fused = approx_ntiles(df, [("v", "a"), ("w", "b")], "pid")
    alone = approx_ntile(approx_ntile(df, "v", "pid", "a"), "w", "pid", "b")
    assert sorted(fused.select("pid", "a", "b").collect()) == sorted(alone.select("pid", "a", "b").collect())
    for value, out in [("v", "a"), ("w", "b")]:
        tiles = [
            r[out]
            for r in fused.orderBy(F.col(value).asc_nulls_first(), "pid").select(out).collect()
        ]
        assert tiles == sorted(tiles) and set(tiles) == {1, 2, 3, 4, 5}


def test_approx_ntiles_on_no_rows(spark):
    empty = _people(spark, 10, 2).where(F.lit(False))
    out = approx_ntiles(empty, [("v", "a"), ("v", "b")], "pid")
    assert out.columns == ["pid", "v", "a", "b"] and out.count() == 0
