"""Hard negatives: rows of another label that score almost as high as a positive.

Every vector is turned by a fixed random rotation and held as one-bit codes: the signs
of its components, then the signs of what the codes before leave over, each with the
length that the code and the vector have in common. Popcounts of these codes with an
anchor's bit planes estimate a score, and by the Cauchy-Schwarz inequality the lengths of
both remainders bound how far it can be off. Only where that interval leaves the answer
open is the score computed from the whole numbers themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.storage import passing_tables, stored
from marketlens.llm.top_rows import best_rows, first_of_each

SCALE = 256
LARGEST = 1 << 18
CODES = 4
PLANES = 6
ANCHOR_NUMBERS = 1 << 21
TILE_PAIRS = 1 << 20

INDEX = "vec_id long, label long, anchor boolean, vector array<int>, bits array<long>, shares array<double>, left_over double"
FOUND = "anchor int, positive int, vec_id long, score long"


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _packed(flags: np.ndarray) -> np.ndarray:
    """The last axis of ``flags`` as 64-bit words."""
    whole = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    whole[..., : flags.shape[-1]] = flags
    return np.packbits(whole, axis=-1).view(np.uint64)


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row its codes, the share of the vector along each, and the length they leave over."""
    rest = vectors @ rotation(vectors.shape[1])
    bits, shares = [], []
    for _ in range(CODES):
        positive = rest >= 0
        share = np.abs(rest).mean(axis=1)
        rest = rest - np.where(positive, share[:, None], -share[:, None])
        bits.append(_packed(positive))
        shares.append(share)
    return np.stack(bits, 1), np.stack(shares, 1), np.linalg.norm(rest, axis=1)


def _same_lengths(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of a batch by length of their vectors, with the vectors as a matrix."""
    lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        part = batch.take(pa.array(np.flatnonzero(lengths == length)))
        yield part, part.column("vector").flatten().to_numpy().reshape(len(part), length)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    flat = rows.reshape(len(rows), -1)
    offsets = np.arange(len(rows) + 1) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat.ravel(), kind))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, vectors in _same_lengths(batch):
            bits, shares, left_over = one_bit_codes(vectors.astype(float))
            new = [_lists(bits.view(np.int64), pa.int64()), _lists(shares, pa.float64()), pa.array(left_over)]
            names = [*part.schema.names, "bits", "shares", "left_over"]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], names)


class Rows:
    """Coded vectors of one length, from rows of the index."""

    def __init__(self, part: pa.RecordBatch, vectors: np.ndarray):
        self.ids = part.column("vec_id").to_numpy()
        self.labels = part.column("label").to_numpy()
        self.vectors = vectors.astype(np.int64)
        self.bits = part.column("bits").flatten().to_numpy().view(np.uint64).reshape(len(part), CODES, -1)
        self.shares = part.column("shares").flatten().to_numpy().reshape(len(part), CODES)
        self.left_over = part.column("left_over").to_numpy()


class Anchors:
    """Anchors of one length, rotated and rounded to whole steps that are held as bit planes."""

    def __init__(self, numbers: np.ndarray, rows: Rows):
        self.numbers, self.ids, self.labels, self.vectors = numbers, rows.ids, rows.labels, rows.vectors
        turned = self.vectors @ rotation(self.vectors.shape[1])
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / ((1 << PLANES) - 1), 1e-300)
        steps = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = np.stack([_packed((steps >> p) & 1 == 1) for p in range(PLANES)])
        self.steps = steps.sum(axis=1)
        self.length = np.linalg.norm(turned, axis=1)
        self.rounding = np.linalg.norm(turned - self.low[:, None] - steps * self.step[:, None], axis=1)

    def intervals(self, rows: Rows, tile: slice | np.ndarray, mine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated scores of the rows of ``tile`` with the anchors ``mine``, and how far they can be off."""
        size = self.vectors.shape[1]
        estimate = np.zeros((len(rows.ids[tile]), len(mine)))
        for code in range(CODES):
            bits = rows.bits[tile, code]
            common = np.zeros(estimate.shape, np.int64)
            for plane in range(PLANES):
                for word in range(bits.shape[1]):
                    both = bits[:, None, word] & self.planes[plane, mine, word]
                    common += np.bitwise_count(both).astype(np.int64) << plane
            ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
            product = (2 * ones[:, None] - size) * self.low[mine] + (2 * common - self.steps[mine]) * self.step[mine]
            estimate += rows.shares[tile, code, None] * product
        left_over = rows.left_over[tile, None]
        coded = math.sqrt(size) * rows.shares[tile].sum(axis=1)[:, None]
        off = self.rounding[mine] * coded + self.length[mine] * left_over
        return estimate, off + 1 + 1e-9 * self.length[mine] * (coded + left_over)


def _tiles(rows: Rows, anchors: int) -> Iterator[slice]:
    size = max(1, TILE_PAIRS // max(1, anchors))
    for first in range(0, len(rows.ids), size):
        yield slice(first, min(first + size, len(rows.ids)))


class BestRows:
    """The ``k`` highest scores met so far in each group."""

    def __init__(self, groups: int, k: int):
        self.k = k
        self.group, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(groups, -np.inf)

    def add(self, group: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        group, ids, scores = (np.concatenate(c) for c in ((self.group, group), (self.id, ids), (self.score, scores)))
        best = first_of_each(group, scores, ids, self.k)
        self.group, self.id, self.score = group[best], ids[best], scores[best]
        full = np.bincount(self.group, minlength=len(self.least)) == self.k
        lowest = np.full(len(self.least), np.inf)
        np.minimum.at(lowest, self.group, self.score)
        self.least[full] = lowest[full]


def _exact(rows: Rows, anchors: Anchors, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parts = [slice(k, k + (1 << 16)) for k in range(0, len(a), 1 << 16)]
    scores = [np.einsum("ij,ij->i", rows.vectors[a[p]], anchors.vectors[b[p]]) for p in parts]
    return np.concatenate([np.zeros(0, np.int64), *scores])


def find_positives(rows: Rows, anchors: Anchors, best: BestRows) -> None:
    """Add the rows that may be among the best of an anchor's own label."""
    for label in np.intersect1d(rows.labels, anchors.labels):
        mine = np.flatnonzero(anchors.labels == label)
        same = np.flatnonzero(rows.labels == label)
        for tile in _tiles(rows, len(mine)):
            here = same[(same >= tile.start) & (same < tile.stop)]
            if not len(here):
                continue
            estimate, off = anchors.intervals(rows, here, mine)
            other = rows.ids[here, None] != anchors.ids[mine]
            least = best.least[anchors.numbers[mine]]
            if len(here) >= best.k:
                surely = np.where(other, estimate - off, -np.inf)
                least = np.maximum(least, np.partition(surely, -best.k, axis=0)[-best.k])
            a, b = np.nonzero(other & (estimate + off >= least))
            a, b = here[a], mine[b]
            best.add(anchors.numbers[b], rows.ids[a], _exact(rows, anchors, a, b))


def find_negatives(rows: Rows, anchors: Anchors, positives: np.ndarray, margin: tuple[int, int], best: BestRows) -> None:
    """Add the rows of other labels whose scores may lie just below a positive's.

    ``positives`` holds the scores of each anchor's positives, NaN where it has fewer.
    """
    least_percent, most_percent = margin
    wanted = positives.shape[1]
    everyone = np.arange(len(anchors.ids))
    scores = positives[anchors.numbers]
    for tile in _tiles(rows, len(everyone)):
        estimate, off = anchors.intervals(rows, tile, everyone)
        reached = best.least.reshape(-1, wanted)[anchors.numbers]
        floor = np.where(np.isnan(scores), np.inf, np.maximum(reached, scores * least_percent / 100 - 1)).min(axis=1)
        ceiling = np.where(np.isnan(scores), -np.inf, scores * most_percent / 100 + 1).max(axis=1)
        open_pairs = (estimate + off >= floor) & (estimate - off <= ceiling)
        a, b = np.nonzero(open_pairs & (rows.labels[tile, None] != anchors.labels))
        a = a + tile.start
        found = _exact(rows, anchors, a, b)
        for place in range(wanted):
            known = ~np.isnan(scores[b, place])
            positive = np.where(known, scores[b, place], 0).astype(np.int64)
            fits = known & (least_percent * positive <= 100 * found) & (100 * found <= most_percent * positive)
            best.add(anchors.numbers[b[fits]] * wanted + place, rows.ids[a[fits]], found[fits])


def _search(index: DataFrame, block: pa.Table, positives: np.ndarray | None, wanted: int, k: int, margin: tuple[int, int]) -> DataFrame:
    """Each task's best rows for each anchor of ``block`` or, given scores of positives, for each of these."""
    batch = block.combine_chunks().to_batches()[0].append_column("number", pa.array(np.arange(len(block))))
    by_length = {v.shape[1]: Anchors(part.column("number").to_numpy(), Rows(part, v)) for part, v in _same_lengths(batch)}
    shared = index.sparkSession.sparkContext.broadcast((by_length, positives))
    groups = len(block) * (1 if positives is None else wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, scores = shared.value
        best = BestRows(groups, wanted if scores is None else k)
        for batch in batches:
            for part, vectors in _same_lengths(batch):
                mine = anchors.get(vectors.shape[1])
                if mine is not None and scores is None:
                    find_positives(Rows(part, vectors), mine, best)
                elif mine is not None:
                    find_negatives(Rows(part, vectors), mine, scores, margin, best)
        anchor, place = (best.group, best.group * 0) if scores is None else np.divmod(best.group, wanted)
        columns = [pa.array(anchor, pa.int32()), pa.array(place, pa.int32()), pa.array(best.id), pa.array(best.score)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "positive", "vec_id", "score"])

    return index.mapInArrow(search, FOUND)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, margin: tuple[int, int] = (80, 100)
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for all anchors.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks its anchors.
    A score is the inner product of two vectors whose components x are floor(256 x). An
    anchor's positives are the other rows of its label with the highest scores. For each of
    them, its hard negatives are the highest-scoring rows of other labels whose scores lie
    between ``margin`` percent of the positive's. Equal scores rank by smaller ``vec_id``.

    Anchors are worked on in blocks of bounded size, each against all rows. Tasks keep a
    few rows for each anchor, and these alone are shuffled.

    Rows without an id, label or vector take no part, nor do empty vectors and those with a
    component that is null, not finite or beyond 2^18, whose products could overflow.
    Vectors of different lengths are not compared. Rows that repeat an id are rows of their
    own, but none is a positive of an anchor with its id. Other columns are ignored, and an
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)) & (F.size("vector") > 0)
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    whole = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("int")))
    result = spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    with passing_tables(spark) as store:
        index = store(whole.mapInArrow(_encode, INDEX), "vector-codes")
        numbers = index.where("anchor").agg(F.sum(F.size("vector"))).first()[0] or 0
        blocks = math.ceil(numbers / ANCHOR_NUMBERS)
        for number in range(blocks):
            mine = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number
            block = index.where(F.col("anchor") & mine).toArrow()
            if not len(block):
                continue
            near = best_rows(_search(index, block, None, positives, negatives, margin), ["anchor"], "score", "vec_id", positives)
            near = near.toArrow()  # a few rows for each anchor of the block
            scores = np.full((len(block), positives), np.nan)
            anchor, place = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
            scores[anchor, place] = near["score"].to_numpy()
            found = best_rows(
                _search(index, block, scores, positives, negatives, margin), ["anchor", "positive"], "score", "vec_id", negatives
            )
            pairs = pa.table(
                {"anchor": near["anchor"], "positive": pa.array(place, pa.int32()), "anchor_id": block["vec_id"].take(near["anchor"]),
                 "positive_id": near["vec_id"], "positive_score": near["score"]}
            )
            found = found.join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "positive"]).select(
                "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            )
            result = result.unionByName(stored(found, "hard-negatives"))
    return result
