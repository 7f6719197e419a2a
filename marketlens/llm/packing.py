"""Best-fit packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from marketlens.llm.bpe import MergeList, TextEncoder, read_definition
from marketlens.llm.storage import stored
from marketlens.llm.text_arrays import text_runs
from marketlens.llm.workers import held, release

SEQUENCE_TOKENS = 4096
LEARNING_RATE = 1e-4
PRICED_LENGTHS = 32
FILLING_LENGTHS = (32, 256)
LEFT_TO_FIT = 0.1
RANK_SHARES = 64
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
RESULT = PIECE + ", sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, path: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = 1
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for each piece of each document.

    A document is the token ids of its text and ``end_id``; a null or empty text is
    ``end_id`` alone. Only documents longer than ``capacity`` are cut. Pieces of one
    length are alike to the packing, so the driver plans with the histogram of
    lengths only (at most ``capacity`` numbers), and each piece finds its place by
    its length and its rank among pieces of that length. Repeated rows are packed
    as often as they occur. An empty table gives an empty result.
    """
    pieces = stored(document_pieces(docs, path, capacity, end_id), "token-pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    places = docs.sparkSession.sparkContext.broadcast(places_by_rank(plan_sequences(histogram, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        keys, first_sequences, offsets = places.value
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            wanted = (length << 44) + rank
            at = np.searchsorted(keys, wanted, "right") - 1
            sequence = first_sequences[at] + wanted - keys[at]
            kept = batch.drop_columns(["rank"])
            yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets[at]))

    return _ranked(pieces).mapInArrow(place, RESULT)


def library_encoder(definition: str) -> TextEncoder:
    """An encoder whose words go through the tokenizers library."""
    model = Tokenizer.from_str(definition).model
    return TextEncoder(MergeList(definition), lambda word: [token.id for token in model.tokenize(word)])


def document_pieces(docs: DataFrame, path: str | None, capacity: int, end_id: int) -> DataFrame:
    """Documents as token ids, cut to ``capacity``: where each piece starts, its length, and a CRC-32 of its ids."""
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(library_encoder, shared.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for run, texts in text_runs(batch):
                rows = []
                for doc_id, text in zip(run.column("doc_id").to_pylist(), texts):
                    ids = encoder.packed_ids(text) + end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        part = ids[4 * start : 4 * (start + capacity)]
                        rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                columns[1] = columns[1].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, PIECE
    )


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0.

    A length may hold a large part of all pieces, so each is numbered in
    ``RANK_SHARES`` shares that start where the share before ends.
    """
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_SHARES)))
    sizes = shared.groupBy("length", "share").count()
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank"))
    inside = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32", "start")
    return (
        shared.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), ["length", "share"])
        .select(*pieces.columns, (F.col("place") + F.col("first_rank")).alias("rank"))
    )


@dataclass
class Sequences:
    """``count`` sequences filled alike, with these lengths one after the other."""

    lengths: tuple[int, ...]
    count: int


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[Sequences]:
    """Few sequences that hold ``histogram[n]`` pieces of each length ``n``.

    A fill pattern says how many pieces of each length share a sequence. The linear
    program that covers all pieces with the fewest patterns has one price per length. In
    each round a knapsack finds the pattern worth most at these prices among those that
    the pieces left can fill. It is used as often as they allow, in whole sequences, and
    each length in it gets cheaper by a factor that grows with its share covered by this,
    so lengths that lag behind come next. Prices stay so near each other that no pattern
    leaves a token of room to avoid cheap lengths. The knapsack is offered the dearest
    lengths and some others to fill up with, more of them if those do not fill a sequence.

    No plan needs fewer sequences than its tokens fill, so full patterns are as good as
    any. Rounds end when patterns are no longer full or ``LEFT_TO_FIT`` of the tokens is
    left, which then goes piece by piece to the fullest sequence with room for it.
    """
    left = histogram.astype(np.int64).copy()
    planned = [Sequences((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    demand = np.maximum(left, 1)
    sizes = np.arange(capacity + 1)
    weights = 1 + LEARNING_RATE * sizes / capacity  # long pieces are harder to place
    mixed = np.random.default_rng(0).permutation(sizes)
    least = LEFT_TO_FIT * (left @ sizes)
    while left @ sizes > least:
        waiting = mixed[left[mixed] > 0]
        dearest = waiting[np.argsort(-weights[waiting], kind="stable")[:PRICED_LENGTHS]]
        for others in FILLING_LENGTHS:
            offered = np.union1d(dearest, waiting[:others])
            pattern = best_pattern(offered.tolist(), left, weights, capacity)
            if sum(pattern) == capacity:
                break
        else:
            break
        used, times = np.unique(pattern, return_counts=True)
        count = int((left[used] // times).min())
        left[used] -= count * times
        weights[used] *= np.exp(-LEARNING_RATE * count * times / demand[used])
        planned.append(Sequences(tuple(pattern), count))
    return _best_fit(planned, left, capacity)


def best_pattern(lengths: list[int], left: np.ndarray, weights: np.ndarray, capacity: int) -> list[int]:
    """The pieces of ``lengths``, no more than are ``left`` of each, with the greatest value that fits ``capacity``.

    A piece is worth its length times its weight. Copies of a length are offered in
    lots of 1, 2, 4 and so on, which together give every number of them.
    """
    lots = []
    for length in lengths:
        copies, lot = min(int(left[length]), capacity // length), 1
        while copies:
            lot = min(lot, copies)
            lots.append((length, lot))
            copies -= lot
            lot *= 2
    best = np.zeros(capacity + 1)
    taken = np.zeros((len(lots), capacity + 1), bool)
    for k, (length, lot) in enumerate(lots):
        size = length * lot
        worth = best[:-size] + size * weights[length]
        np.greater(worth, best[size:], out=taken[k, size:])
        np.maximum(worth, best[size:], out=best[size:])
    pattern, room = [], capacity
    for k in range(len(lots) - 1, -1, -1):
        if taken[k, room]:
            length, lot = lots[k]
            pattern += [length] * lot
            room -= length * lot
    return pattern


def _best_fit(planned: list[Sequences], left: np.ndarray, capacity: int) -> list[Sequences]:
    """Put the pieces ``left``, longest first, where the least room remains; equal cases move together."""
    by_room: dict[int, list[Sequences]] = {}
    rooms: list[int] = []

    def put(group: Sequences) -> None:
        room = capacity - sum(group.lengths)
        if room not in by_room:
            by_room[room] = []
            rooms.insert(bisect_left(rooms, room), room)
        by_room[room].append(group)

    for group in planned:
        put(group)
    for length in np.flatnonzero(left)[::-1].tolist():
        waiting = int(left[length])
        while waiting:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, waiting)
                put(Sequences((length,) * each, waiting // each))
                waiting %= each
                continue
            groups = by_room[rooms[at]]
            group = groups.pop()
            if not groups:
                del by_room[rooms.pop(at)]
            filled = min(group.count, waiting)
            put(Sequences((*group.lengths, length), filled))
            if group.count > filled:
                put(Sequences(group.lengths, group.count - filled))
            waiting -= filled
    return [group for groups in by_room.values() for group in groups]


def places_by_rank(planned: list[Sequences]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ranks per length: ``length << 44 | first rank``, the first sequence and the offset in it."""
    used: dict[int, int] = {}
    keys, first_sequences, offsets = [], [], []
    sequence = 0
    for group in planned:
        offset = 0
        for length in group.lengths:
            rank = used.get(length, 0)
            used[length] = rank + group.count
            keys.append((length << 44) + rank)
            first_sequences.append(sequence)
            offsets.append(offset)
            offset += length
        sequence += group.count
    order = np.argsort(np.array(keys, np.int64))
    return tuple(np.array(column, np.int64)[order] for column in (keys, first_sequences, offsets))
