"""Near-duplicate vectors by cosine, from int8 tile products with proven error bounds."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.storage import stored

BLOCK_ROWS = 1 << 16
TILE_ROWS = 1024


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    Two vectors link when their cosine in double precision is at least ``threshold``.
    Equal vectors are compared once. The rest are cut into blocks, every pair of
    blocks is one group of work, and no pair of vectors leaves its task: a task
    returns link counts and a spanning forest.

    A vector that is null, empty, zero, or has a null or non-finite component links
    with nothing; so do vectors of different lengths. Rows that repeat an id are
    vectors of their own, and the id stands in each of their rows. An empty table
    gives an empty result.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    usable = (
        F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    keyed = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = stored(
        keyed.where("usable").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
        "vector-classes",
    ).withColumn("class_key", F.xxhash64("vector"))
    linked = stored(_linked_blocks(classes, threshold), "vector-links")
    counts = linked.groupBy("class_key").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select(F.col("first_id").alias("a"), F.col("leader_id").alias("b")))
    judged = (
        classes.join(counts, "class_key", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    alone = keyed.where("NOT usable").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    found = keyed.where("usable").join(judged, "vector").select("vec_id", "n_links", "component_id").union(alone)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _linked_blocks(classes: DataFrame, threshold: float) -> DataFrame:
    """Links of each class with others: how many rows, and the class that leads its group."""
    spark = classes.sparkSession
    rows = classes.count()
    blocks = max(math.ceil(rows / BLOCK_ROWS), math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism)))
    block = F.pmod("class_key", F.lit(blocks))
    partner = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    dealt = classes.withColumn("block", block).withColumn("partner", partner)
    dealt = dealt.select(
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        "block", "class_key", "first_id", "copies", "vector",
    )

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, same in group.groupby(group["vector"].map(len), sort=False):
            parts.append(_compare_blocks(key, same.reset_index(drop=True), threshold))
        return pd.concat(parts)

    return dealt.groupBy("low", "high").applyInPandas(
        compare, "class_key long, first_id long, links long, leader_id long"
    )


def _compare_blocks(key: tuple, group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    matrix = np.stack(group["vector"].to_numpy())
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    copies = group["copies"].to_numpy(np.int64)
    low, high = (np.flatnonzero(group["block"].to_numpy() == k) for k in key)
    links = np.zeros(len(group), np.int64)
    leader = np.arange(len(group))
    for left, right, linked in linked_tiles(matrix, low, high, threshold):
        links[left] += linked @ copies[right]
        if key[0] != key[1]:
            links[right] += copies[left] @ linked
        a, b = np.nonzero(linked)
        merge_groups(leader, left[a], right[b])
    ids = group["first_id"].to_numpy()
    order = np.lexsort((ids, leader))
    smallest = np.zeros(len(group), np.int64)
    smallest[leader[order][::-1]] = ids[order][::-1]
    out = pd.DataFrame(
        {"class_key": group["class_key"], "first_id": ids, "links": links, "leader_id": smallest[leader]}
    )
    return out[links > 0]


def linked_tiles(
    unit: np.ndarray, low: np.ndarray, high: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tiles of rows ``low`` against rows ``high`` that hold links, with the links as a matrix.

    A unit vector x is held as int8 codes times a scale, x' = scale * codes, and
    e = |x - x'| is known. For any y, |x.y - x'.y'| <= e(x) + |x'| e(y). Only where
    this bound leaves the answer open is the cosine computed in double precision.
    The int8 products run as float32, which holds their whole-number sums exactly
    for up to 1,000 dimensions; longer vectors use float64.
    """
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    restored = codes * scale[:, None]
    error = np.linalg.norm(unit - restored, axis=1) + 1e-12
    length = np.linalg.norm(restored, axis=1)
    kind = np.float32 if unit.shape[1] <= 1000 else np.float64
    same = len(low) == len(high) and np.array_equal(low, high)
    for i in range(0, len(low), TILE_ROWS):
        left = low[i : i + TILE_ROWS]
        left_codes = codes[left].astype(kind)
        for j in range(0, len(high), TILE_ROWS):
            right = high[j : j + TILE_ROWS]
            estimate = left_codes @ codes[right].astype(kind).T
            estimate *= scale[left].astype(kind)[:, None]
            estimate *= scale[right].astype(kind)
            bound = error[left].max() + length[left].max() * error[right].max() + 1e-5
            if not (estimate >= threshold - bound).any():
                continue
            a, b = np.nonzero(estimate >= threshold - bound)
            slack = error[left[a]] + length[left[a]] * error[right[b]] + 1e-5
            value = estimate[a, b].astype(np.float64)
            linked = value - slack >= threshold
            open_pairs = np.flatnonzero(~linked & (value + slack >= threshold))
            for k in range(0, len(open_pairs), 1 << 16):
                part = open_pairs[k : k + (1 << 16)]
                exact = np.einsum("ij,ij->i", unit[left[a[part]]], unit[right[b[part]]])
                linked[part] = exact >= threshold
            if same:
                linked &= left[a] != right[b]
            if linked.any():
                tile = np.zeros(estimate.shape, np.int64)
                tile[a[linked], b[linked]] = 1
                yield left, right, tile


def merge_groups(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair of nodes ``(a, b)``; ``leader`` holds each node's smallest node."""
    while True:
        x, y = leader[a], leader[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(leader, np.maximum(x, y), np.minimum(x, y))
        while True:
            jumped = leader[leader]
            if np.array_equal(jumped, leader):
                break
            leader[:] = jumped
