"""Whole Arrow columns of text as NumPy arrays, and the word and shingle hashes made from them.

Texts are handled as the UTF-8 bytes that Arrow already holds. Many short texts are
worked on together and a long one alone, so the arrays of one step stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts as ``(first row, offsets, bytes)``; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        part = bounds[first : last + 1]
        yield first, part - part[0], whole[part[0] : part[-1]]
        first = last


def text_runs(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """A batch in runs of rows with little text each, and their texts; a null text is empty."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        run = batch.slice(first, last - first)
        yield run, [text or "" for text in run.column(column).to_pylist()]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < size:
        size = max(size, SLICE_BYTES + 1)
        tables = []
        for factor in (_STEP, _STEP_INVERSE):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers, _inverse_powers = tables
    return _powers, _inverse_powers


def word_hashes(
    offsets: np.ndarray, data: np.ndarray, separators: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and each text's first word as an index into them.

    Words are runs of bytes other than ``separators`` (a flag for each byte value, ASCII
    white space by default), with A-Z lower-cased.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    cut = borders[inside[borders] & inside[borders + 1]]  # a word that runs on into the next text
    starts[cut] = True
    ends[cut] = True
    first, end = np.flatnonzero(starts), np.flatnonzero(ends)
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[first]) * inverse[first]), np.searchsorted(first, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct five-word shingles.

    A text with fewer words has its whole word sequence as one shingle; without
    words it has none.
    """
    for _, offsets, data in text_slices(texts):
        words, bounds = word_hashes(offsets, data)
        rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS if len(rolled) else 0):
            rolled = rolled * np.uint64(_STEP) + words[k : len(words) - SHINGLE_WORDS + 1 + k]
        rolled = mix(rolled)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= SHINGLE_WORDS:
                found = np.sort(rolled[start : end - SHINGLE_WORDS + 1])
                keep = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif end > start:
                whole = np.full(1, end - start, np.uint64)
                for k in range(start, end):
                    whole = mix(whole * np.uint64(_STEP) + words[k : k + 1])
                yield whole
            else:
                yield words[:0]
