"""Documents whose sets of five-word shingles are nearly the same, found exactly.

The join indexes a few shingles of each set by their position in it. Sets that the
index brings together are first compared with one of them, their base; what other
pairs share then follows from how each differs from the base.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.llm.bloom import build_filter
from marketlens.llm.components import connected_components
from marketlens.llm.storage import checkpointed, passing_tables, stored
from marketlens.llm.text_arrays import mix, shingle_sets

COMMON_DOCUMENTS = 20
COMMON_SHINGLES = 1 << 19
LEADERS = 6
MET_IN_EACH_LIST = 8
COUNTED_TOGETHER = 1 << 22
COMPARED_WITH_A_BASE = 500

RELATION_NAMES = ["doc", "base", "size", "base_size", "missing", "extra"]
RELATION_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]


def near_duplicate_documents(docs: DataFrame, threshold_percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Two documents link when 100 * |A and B| >= ``threshold_percent`` * |A or B| for
    their sets of distinct five-word shingles; a component's id is its smallest
    ``doc_id``. A shorter text has its whole word sequence as its one shingle. A
    null text or one without words has an empty set and links with nothing. Rows
    that repeat a ``doc_id`` are documents of their own with that id. Shingles are
    64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with passing_tables(docs.sparkSession) as store:
        sets = store(_indexed_sets(docs, _common_shingles(docs), threshold_percent), "shingle-sets")
        key = ["n_shingles", "key_1", "key_2"]
        classes = sets.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first_id"))
        lists = store(_index_lists(sets, classes), "shingle-lists")
        groups = connected_components(_links(docs, lists, threshold_percent, store))
        named = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
            *key, F.coalesce("component", "first_id").alias("component_id")
        )
        found = sets.join(named, key, "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
        )
        return stored(found, "near-duplicates")


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles of many documents, rarest first.

    They stand last in every set's order, which keeps the index lists short. The
    order changes the work and never the result, so the table may stop at
    ``COMMON_SHINGLES`` (4 MB) of the most frequent ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in shingle_sets(batch.column(0)):
                held.append(found)
                size += len(found)
                if size >= COUNTED_TOGETHER:
                    yield _repeated(held)
                    held, size = [], 0
        if held:
            yield _repeated(held)

    counts = docs.select("text").mapInArrow(count, "shingle long, documents long").groupBy("shingle")
    most = (
        counts.agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= COMMON_DOCUMENTS)
        .orderBy(F.desc("documents"), "shingle")
        .limit(COMMON_SHINGLES)
        .toArrow()
    )
    return most["shingle"].to_numpy().view(np.uint64)[::-1]


def _repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
    """Shingles that occur in more than one of the sets; one that stands alone here cannot be common."""
    every = np.sort(np.concatenate(sets))
    starts = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(every)))
    keep = sizes > 1
    return pa.RecordBatch.from_arrays(
        [pa.array(every[starts[keep]].view(np.int64)), pa.array(sizes[keep])], ["shingle", "documents"]
    )


def _indexed_sets(docs: DataFrame, common: np.ndarray, threshold_percent: int) -> DataFrame:
    """Each document's set size, a 128-bit key of the set, and the shingles to index.

    In one order that all sets share, two sets that link have a shingle in common
    among the first ``n - ceil(threshold * n) + 1`` of each.
    """
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, ranks = shared.value
        for batch in batches:
            sizes, first_keys, second_keys, indexed = [], [], [], []
            for found in shingle_sets(batch.column("text")):
                n = len(found)
                sizes.append(n)
                first_keys.append(np.bitwise_xor.reduce(mix(found)) if n else np.uint64(0))
                second_keys.append(np.add.reduce(mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5))) if n else np.uint64(0))
                wanted = n - -(-threshold_percent * n // 100) + 1 if n else 0
                if n and len(listed):
                    at = np.minimum(np.searchsorted(listed, found), len(listed) - 1)
                    is_common = listed[at] == found
                    if is_common.any():
                        last = found[is_common][np.argsort(ranks[at[is_common]])]
                        found = np.concatenate((found[~is_common], last))
                indexed.append(found[:wanted].view(np.int64))
            offsets = np.cumsum([0, *map(len, indexed)])
            values = np.concatenate(indexed) if indexed else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(first_keys, np.uint64).view(np.int64)),
                    pa.array(np.array(second_keys, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values)),
                ],
                ["doc_id", "n_shingles", "key_1", "key_2", "indexed"],
            )

    return docs.mapInArrow(index, "doc_id long, n_shingles long, key_1 long, key_2 long, indexed array<long>")


def _index_lists(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """``(shingle, doc, size, rest)``: sets that share an indexed shingle with another.

    ``rest`` is how many shingles follow in the set's order. One document stands for
    all documents of equal sets.
    """
    key = ["n_shingles", "key_1", "key_2"]
    kept = sets.join(classes.withColumnRenamed("first_id", "doc_id"), ["doc_id", *key], "left_semi")
    entries = kept.select(
        F.col("doc_id").alias("doc"),
        F.col("n_shingles").cast("int").alias("size"),
        F.posexplode("indexed").alias("at", "shingle"),
    ).select("shingle", "doc", "size", (F.col("size") - F.col("at") - 1).alias("rest"))
    whole_list = Window.partitionBy("shingle")
    return entries.withColumn("sharers", F.count("*").over(whole_list)).where("sharers > 1").drop("sharers")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and list positions leave room for a link, at the first shingle two sets share."""
    size_a, size_b, rest_a, rest_b = (F.col(f"{x}.{y}") for y in ("size", "rest") for x in (a, b))
    return (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)) & (
        (100 + percent) * (1 + F.least(rest_a, rest_b)) >= percent * (size_a + size_b)
    )


def _enough(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return (100 + percent) * shared >= percent * (size_a + size_b)


def _links(docs: DataFrame, lists: DataFrame, percent: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links ``(a, b)`` that connect all sets which links connect.

    Each list is cut into blocks of like size. First the sets of a block meet a few
    leaders of their block; this settles nearly every group in linear work. Sets still
    in different components then meet a few others of each list, which ties most loose
    ends of a large group to it. Last, only sets that are even then in different
    components all meet, and blocks whose sizes cannot link are never joined.
    """
    entry = F.struct("doc", "size", "rest")
    ratio = 100 / percent
    lists = lists.withColumn("block", F.floor(F.log("size") / F.log(F.lit(ratio))).cast("int"))
    block = Window.partitionBy("shingle", "block")
    leaders = [F.min_by(entry, F.xxhash64("doc", F.lit(k))).over(block) for k in range(LEADERS)]
    met = (
        lists.select(entry.alias("a"), F.array(*leaders).alias("leaders"))
        .select("a", F.explode(F.array_distinct("leaders")).alias("b"))
        .where((F.col("a.doc") != F.col("b.doc")) & _may_link("a", "b", percent))
        .groupBy(F.col("a.doc").alias("a"), F.col("b.doc").alias("b"))
        .agg(F.count("*").alias("times"))
    )
    met = checkpointed(met)
    based = met.groupBy("a").agg(F.max_by("b", F.struct("times", -F.col("b"))).alias("b"))
    relations = store(_linked_with_base(docs, based, percent), "shingle-relations")
    others = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    known = based.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = relations.select(F.col("doc").alias("a"), F.col("base").alias("b")).union(
        _compare(docs, others.join(known, ["a", "b"], "left_anti"), relations, percent)
    )
    groups = checkpointed(connected_components(links))

    few = _apart(_placed(lists, groups), percent, MET_IN_EACH_LIST)
    few = checkpointed(few.join(others, ["a", "b"], "left_anti"))
    grouped = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = checkpointed(connected_components(_compare(docs, few, relations, percent).union(grouped)))

    rest = _apart(_placed(lists, groups), percent).join(others.union(few), ["a", "b"], "left_anti")
    found = _compare(docs, checkpointed(rest), relations, percent)
    return found.union(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))


def _placed(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of the lists as ``a``, each with the component of its set."""
    return lists.join(groups.withColumnRenamed("node", "doc"), "doc", "left").select(
        "shingle", "block", F.struct("doc", "size", "rest").alias("a"), F.coalesce("component", "doc").alias("group_a")
    )


def _apart(placed: DataFrame, percent: int, met: int | None = None) -> DataFrame:
    """Pairs ``(a, b)`` of sets in different components that share a list and may link.

    With ``met``, each set meets only so many others of a block, chosen anew in every
    list, so the pairs grow with the entries of the lists.
    """
    others = placed
    if met:
        anew = Window.partitionBy("shingle", "block").orderBy(F.xxhash64("a.doc", "shingle"), "a.doc")
        others = placed.withColumn("place", F.row_number().over(anew)).where(F.col("place") <= met)
    near = others.select(
        "shingle",
        F.explode(F.array(F.col("block") - 1, "block", F.col("block") + 1)).alias("block"),
        F.col("a").alias("b"),
        F.col("group_a").alias("group_b"),
    )
    once = F.col("a.doc") != F.col("b.doc") if met else F.col("a.doc") < F.col("b.doc")
    return (
        placed.join(near, ["shingle", "block"])
        .where((F.col("group_a") != F.col("group_b")) & once & _may_link("a", "b", percent))
        .select(F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b"))
        .distinct()
    )


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` that may be among ``ids``; a Bloom filter spares the others the shuffle."""
    ids = checkpointed(ids.distinct())
    wanted = build_filter(ids.select(F.xxhash64("doc").alias("key")), ids.count())
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    @F.arrow_udf("boolean")
    def may_be_wanted(keys: pa.Array) -> pa.Array:
        return pa.array(shared.value.might_contain(keys.to_numpy(zero_copy_only=False)))

    return docs.where(may_be_wanted(F.xxhash64("doc_id"))).withColumnRenamed("doc_id", "doc")


def _linked_with_base(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that link, and how the set of ``a`` differs from that of its base ``b``.

    Texts are shuffled, which are a fraction of their shingles in size. A base comes
    before the documents compared with it; one that has many is sent to several tasks.
    """
    texts = _texts_of(docs, pairs.select(F.col("a").alias("doc")).union(pairs.select("b")))
    shares = pairs.groupBy("b").agg(F.ceil(F.count("*") / COMPARED_WITH_A_BASE).alias("shares"))
    members = pairs.join(shares, "b").select("b", F.pmod(F.xxhash64("a"), "shares").alias("share"), F.col("a").alias("doc"))
    bases = shares.select("b", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("b").alias("doc"))
    rows = members.union(bases).join(texts, "doc").select("b", "share", "doc", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, base_set = None, None
        for batch in batches:
            found = []
            for b, doc, shingles in zip(batch["b"].to_pylist(), batch["doc"].to_pylist(), shingle_sets(batch["text"])):
                if doc == b:
                    base, base_set = b, shingles
                    continue
                shared = np.isin(shingles, base_set, assume_unique=True)
                if base == b and (100 + percent) * int(shared.sum()) >= percent * (len(shingles) + len(base_set)):
                    missing = np.setdiff1d(base_set, shingles, assume_unique=True)
                    found.append((doc, b, len(shingles), len(base_set), missing.view(np.int64), shingles[~shared].view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*found), RELATION_TYPES)], RELATION_NAMES
                )

    dealt = rows.repartition("b", "share").sortWithinPartitions("b", "share", F.col("doc") != F.col("b"))
    return dealt.select("b", "doc", "text").mapInArrow(
        compare, "doc long, base long, size int, base_size int, missing array<long>, extra array<long>"
    )


def _compare(docs: DataFrame, pairs: DataFrame, relations: DataFrame, percent: int) -> DataFrame:
    """The pairs that link.

    For two sets A and B with the same base X, |A and B| is |X| less what A or B
    lacks of X, plus what both have beyond X. Only other pairs need their whole sets.
    """
    slim = relations.select("doc", "base")
    pairs = checkpointed(
        pairs.join(slim.toDF("a", "base_a"), "a", "left")
        .join(slim.toDF("b", "base_b"), "b", "left")
        .select("a", "b", F.coalesce(F.col("base_a") == F.col("base_b"), F.lit(False)).alias("derived"))
    )
    left = relations.select(F.col("doc").alias("a"), "base_size", *(F.col(c).alias(f"{c}_a") for c in ("size", "missing", "extra")))
    right = relations.select(F.col("doc").alias("b"), *(F.col(c).alias(f"{c}_b") for c in ("size", "missing", "extra")))
    shared = (
        F.col("base_size") - F.size(F.array_union("missing_a", "missing_b")) + F.size(F.array_intersect("extra_a", "extra_b"))
    )
    derived = (
        pairs.where("derived").join(left, "a").join(right, "b")
        .where(_enough(shared, F.col("size_a"), F.col("size_b"), percent))
    )
    whole = _linked_with_base(docs, pairs.where("NOT derived"), percent)
    return derived.select("a", "b").union(whole.select(F.col("doc").alias("a"), F.col("base").alias("b")))
