"""Ranked lexical search: the best documents for each of a set of queries, scored term by term.

Documents are indexed in blocks. Within a block the terms of a query are taken rarest
first and their scores added to accumulators, one for each document met. Once the terms
that remain cannot lift a new document over the k-th best score, no accumulator is added
any more; those that can still get there are updated until their scores are complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.storage import passing_tables, stored
from marketlens.llm.text_arrays import text_slices, word_hashes
from marketlens.llm.top_rows import best_rows, first_of_each

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])

BLOCK_TERMS = 1 << 20
QUERY_BYTES = 1 << 22
NO_ID = -(1 << 63)

INDEX = (
    "doc_ids array<long>, lengths array<long>, terms array<int>, ends array<int>, postings array<int>, counts array<int>"
)
HITS = "query int, doc_id long, score long"


def query_terms(texts: pa.Array) -> list[np.ndarray]:
    """The distinct term hashes of each query."""
    found = []
    for _, offsets, data in text_slices(texts):
        hashes, bounds = word_hashes(offsets, data, SEPARATORS)
        found += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return found


class BlockBuilder:
    """Gathers documents until a block is full, then gives its inverted lists of the known terms."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self._clear()

    def _clear(self) -> None:
        self.ids, self.lengths, self.keys, self.counts = [], [], [], []
        self.docs = self.size = 0

    def add(self, ids: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> None:
        hashes, bounds = word_hashes(offsets, data, SEPARATORS)
        lengths = np.diff(bounds)
        owner = np.repeat(np.arange(self.docs, self.docs + len(ids)), lengths)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == hashes
        keys, counts = np.unique(place[known] << 32 | owner[known], return_counts=True)
        self.ids.append(ids)
        self.lengths.append(lengths)
        self.keys.append(keys)
        self.counts.append(counts)
        self.docs += len(ids)
        self.size += len(hashes) + len(ids)

    def block(self) -> pa.RecordBatch:
        """One row: the documents' ids and lengths, and for each term its documents and counts there."""
        keys = np.concatenate(self.keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        terms, sizes = np.unique(keys >> 32, return_counts=True)
        columns = [
            (np.concatenate(self.ids), pa.int64()),
            (np.concatenate(self.lengths), pa.int64()),
            (terms, pa.int32()),
            (np.cumsum(sizes), pa.int32()),
            (keys & 0xFFFFFFFF, pa.int32()),
            (np.concatenate(self.counts)[order], pa.int32()),
        ]
        self._clear()
        lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v, kind)) for v, kind in columns]
        return pa.RecordBatch.from_arrays(lists, [field.split()[0] for field in INDEX.split(", ")])


class TermAtATime:
    """Keeps the ``k`` best documents of each query over all blocks that it is given."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, k: int):
        # Rarest first; the rarest terms weigh most.
        self.queries = [terms_of[np.argsort(-weights[terms_of], kind="stable")] for terms_of in queries]
        self.weights, self.documents, self.terms, self.k = weights, documents, terms, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def add(self, ids, lengths, terms, ends, postings, counts) -> None:
        """Search one block, given as the columns of its index row."""
        damping = 10 + (90 * lengths * self.documents) // self.terms
        counts = counts.astype(np.int64)
        parts = (1_000_000_000 * counts) // (1000 * counts + 8 * damping[postings])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        place = np.full(len(self.weights), -1)
        place[terms] = np.arange(len(terms))
        highest = np.maximum.reduceat(parts, starts) if len(terms) else parts[:0]
        for number, wanted in enumerate(self.queries):
            found = wanted[place[wanted] >= 0]
            reached = self.best[number][1]
            least = int(reached[-1]) if len(reached) == self.k else 1
            left = np.cumsum((self.weights[found] * highest[place[found]])[::-1])[::-1]
            if len(found) and left[0] >= least:
                lists = [(postings[starts[i] : ends[i]], parts[starts[i] : ends[i]]) for i in place[found]]
                docs, scores = self._search(len(ids), least, self.weights[found], np.append(left[1:], 0), lists)
                self._keep(number, ids[docs], scores)

    def _search(self, size: int, least: int, weights: np.ndarray, later: np.ndarray, lists: list) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the block that may score ``least`` or more and be among the best, with complete scores.

        ``later`` bounds what the terms after each one can still add.
        """
        totals, docs = np.zeros(size, np.int64), None
        for weight, rest, (postings, parts) in zip(weights, later.tolist(), lists):
            if docs is None:
                totals[postings] += weight * parts
                met = totals[totals > 0]
                if len(met) >= self.k:
                    least = max(least, int(np.partition(met, -self.k)[-self.k]))
                if rest < least:
                    docs = np.flatnonzero(totals + rest >= least)
            elif len(docs):
                where = np.minimum(np.searchsorted(postings, docs), len(postings) - 1)
                there = postings[where] == docs
                totals[docs[there]] += weight * parts[where[there]]
                docs = docs[totals[docs] + rest >= least]
        if docs is None:
            docs = np.flatnonzero(totals >= least)
        return docs, totals[docs]

    def _keep(self, number: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = (np.concatenate(pair) for pair in zip(self.best[number], (ids, scores)))
        order = first_of_each(np.zeros(len(ids), np.int64), scores, ids, self.k)
        self.best[number] = ids[order], scores[order]

    def hits(self) -> pa.RecordBatch:
        numbers = np.repeat(np.arange(len(self.best)), [len(ids) for ids, _ in self.best])
        ids, scores = (np.concatenate(column) for column in zip(*self.best))
        columns = [pa.array(numbers, pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])


def index_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Blocks of ``docs`` with the inverted lists of the sorted term hashes ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = BlockBuilder(shared.value)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, offsets, data in text_slices(batch.column("text")):
                builder.add(ids[first : first + len(offsets) - 1], offsets, data)
                if builder.size >= BLOCK_TERMS:
                    yield builder.block()
        if builder.docs:
            yield builder.block()

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(ids, "text").mapInArrow(index, INDEX)


def _document_frequencies(blocks: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents hold each term of the queries."""
    held = F.transform("ends", lambda end, i: end - F.when(i > 0, F.get("ends", i - 1)).otherwise(0))
    lists = blocks.select(F.explode(F.arrays_zip("terms", held.alias("held"))).alias("list"))
    counts = lists.groupBy("list.terms").agg(F.sum("list.held").alias("documents")).toArrow()
    found = np.zeros(len(vocabulary))
    found[counts["terms"].to_numpy()] = counts["documents"].to_numpy()
    return found


def _search_blocks(blocks: DataFrame, hashes: list[np.ndarray], vocabulary: np.ndarray, k: int) -> DataFrame:
    """Each task's ``k`` best documents for each query, given by its term hashes."""
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    with_terms = F.size(F.filter("lengths", lambda n: n > 0))
    documents, terms = (n or 0 for n in blocks.agg(F.sum(with_terms), F.sum(total)).first())
    weights = [
        math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
        for holding in _document_frequencies(blocks, vocabulary).tolist()
    ]
    queries = [np.searchsorted(vocabulary, found) for found in hashes]
    shared = blocks.sparkSession.sparkContext.broadcast((queries, np.array(weights, np.int64), documents, max(1, terms), k))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = TermAtATime(*shared.value)
        for batch in batches:
            for row in range(len(batch)):
                best.add(*(column[row].values.to_numpy() for column in batch.columns))
        yield best.hits()

    return blocks.mapInArrow(search, HITS)


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of ``docs`` for each row of ``queries``.

    A term weighs the more the fewer documents hold it, and counts the more often it
    occurs in a document and the shorter that is; all sums are whole numbers. Equal scores
    rank by ascending ``doc_id``. Documents without a term of the query are not found.

    Queries are worked on in blocks of ``QUERY_BYTES`` of text, so what is broadcast stays
    small whatever their number; every block searches all documents. Tasks keep ``k``
    documents for each query, which are ranked in two steps, so no task gets them all.

    Null and empty texts hold no term. Rows of ``docs`` that repeat an id are documents of
    their own; a null ``doc_id`` ranks first among equals. Equal rows of ``queries`` are one
    query, rows that share an id but not the text are searched and ranked each. Other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    wanted = queries.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / QUERY_BYTES)
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        items = pa.table({"item_id": part["item_id"], "query": pa.array(range(len(part)), pa.int32())})
        hashes = query_terms(part["text"])
        vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *hashes]))
        with passing_tables(spark) as store:
            index = store(index_documents(docs, vocabulary), "search-index")
            hits = best_rows(_search_blocks(index, hashes, vocabulary, k), ["query"], "score", "doc_id", k)
            found = hits.join(F.broadcast(spark.createDataFrame(items)), "query").select(
                "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
            )
            result = result.unionByName(stored(found, "search-hits"))
    return result
