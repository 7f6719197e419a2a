"""Document fingerprints by winnowing, and how alike two fingerprints are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.text_arrays import text_runs

GRAM_CHARACTERS = 10
WINDOW_GRAMS = 24
NEIGHBOUR_RANGES = 1000
RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_32 = np.uint64(0xFFFFFFFF)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Chosen gram hashes (32 bits) of ``text`` and their positions.

    Of every ``WINDOW_GRAMS`` neighbouring grams the one with the smallest hash is
    chosen, the rightmost of equal ones. So two texts that share a passage of at
    least ``WINDOW_GRAMS + GRAM_CHARACTERS - 1`` characters share a chosen gram. A
    text with fewer grams is one window, one shorter than a gram is a gram by
    itself, and an empty text has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(points):
        return points, np.zeros(0, np.int64)
    width = min(GRAM_CHARACTERS, len(points))
    grams = np.zeros(len(points) - width + 1, np.uint64)
    for k in range(width):
        grams = grams * _STEP + points[k : k + len(grams)]
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    smallest = (grams & ~_LOW_32) | (_LOW_32 - np.arange(len(grams), dtype=np.uint64))
    reach, window = 1, min(WINDOW_GRAMS, len(grams))
    while reach < window:
        step = min(reach, window - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    chosen = smallest[np.concatenate(([True], smallest[1:] != smallest[:-1]))]
    return chosen >> np.uint64(32), (_LOW_32 - (chosen & _LOW_32)).astype(np.int64)


def fingerprint(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Ten hexadecimal digits per chosen gram: eight of its hash, two of its distance from the one before."""
    gaps = np.diff(positions, prepend=0).astype(np.uint64)
    return ((hashes << np.uint64(8)) | gaps).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two sets of chosen grams, from 0 to 1; two empty sets are alike."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    every = len(a) + len(b) - shared
    return shared / every if every else 1.0


def with_replaced_end(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``other``."""
    part = len(text) // 3
    return text[: len(text) - part] + other[:part]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how near they are.

    Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next)`` for each row of ``docs``. The edited copy ends with the
    start of the next document by descending ``doc_id``; after the last comes the
    first. ``near_edited`` and ``near_next`` compare the document with its edited copy
    and with the next document.

    A null text is empty. Rows that repeat a ``doc_id`` follow each other by text, and
    rows with a null id come last. A single document is its own next one.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("place"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    shares = [k / NEIGHBOUR_RANGES for k in range(NEIGHBOUR_RANGES)]
    found = rows.agg(F.percentile_approx("place", shares, 10 * NEIGHBOUR_RANGES), F.max("place")).first()
    bounds = np.array(sorted({*(found[0] or []), found[1]} - {None}), np.int64)

    @F.arrow_udf("array<int>")
    def ranges(places: pa.Array) -> pa.Array:
        """The range of each document, and for the one that opens a range also the range before it."""
        places = places.to_numpy()
        own = np.searchsorted(bounds, places)
        opens = bounds[own] == places
        offsets = np.concatenate(([0], np.cumsum(1 + opens)))
        values = np.repeat(own, 1 + opens)
        values[offsets[1:][opens] - 1] = (own[opens] + 1) % len(bounds)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    return (
        rows.select("*", F.posexplode(ranges("place")).alias("visits", "range"))
        .repartition("range")
        .sortWithinPartitions("range", "visits", F.desc("place"), "text")
        .select("range", "visits", "doc_id", "text")
        .mapInArrow(_compare_neighbours, RESULT)
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the row after it; rows that only visit a range are not compared themselves."""
    before = None
    for batch in batches:
        for run, texts in text_runs(batch):
            rows = []
            places = (run.column(name).to_pylist() for name in ("range", "visits", "doc_id"))
            for place, visits, doc_id, text in zip(*places, texts):
                grams = winnow(text)
                if before and before[0] == place and not before[1]:
                    rows.append(_compared(*before[2:], text, grams[0]))
                before = (place, visits, doc_id, text, grams)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _compared(doc_id: int, text: str, grams: tuple[np.ndarray, np.ndarray], following: str, next_hashes: np.ndarray) -> dict:
    edited = with_replaced_end(text, following)
    edited_grams = winnow(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": fingerprint(*grams),
        "edited_fingerprint": fingerprint(*edited_grams),
        "near_edited": likeness(grams[0], edited_grams[0]),
        "near_next": likeness(grams[0], next_hashes),
    }
