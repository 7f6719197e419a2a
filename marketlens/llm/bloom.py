"""A blocked Bloom filter: each key sets bits of one 512-bit block only."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BITS_PER_KEY = 12
PROBES = 6
MAX_BYTES = 32 << 20


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash and the 64 bytes that it sets there, as words with one bit each."""
    hashes = hashes.astype(np.uint64)
    block = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    shifts = np.arange(PROBES, dtype=np.uint64) * np.uint64(9)
    spread = hashes * np.uint64(0x9E3779B97F4A7C15)
    return block.astype(np.int64), ((spread[:, None] >> shifts) & np.uint64(511)).astype(np.int64)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Answers for 64-bit hashes; never says no to a hash that was put in."""

    table: np.ndarray  # (blocks, 512) packed to (blocks, 64) bytes

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        block, bit = _bits(hashes, len(self.table))
        return ((self.table[block[:, None], bit >> 3] >> (bit & 7)) & 1).all(axis=1)


def build_filter(hashes: DataFrame, keys: int, max_bytes: int = MAX_BYTES) -> BlockedBloomFilter:
    """Fill a filter from the one column of ``hashes``.

    Tasks set bits in their own copies of the blocks they meet; Spark combines the
    copies block by block. The size follows ``keys`` up to ``max_bytes``; beyond
    that the filter lets more false hits pass but still misses nothing.
    """
    blocks = int(min(max(1, keys * BITS_PER_KEY // 512 + 1), max_bytes // 64))
    column = hashes.columns[0]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((blocks, 64), np.uint8)
        for batch in batches:
            block, bit = _bits(batch.column(0).drop_null().to_numpy(zero_copy_only=False), blocks)
            np.bitwise_or.at(table, (block[:, None], bit >> 3), (1 << (bit & 7)).astype(np.uint8))
        used = np.flatnonzero(table.any(axis=1))
        words = table[used].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used)] + [pa.array(words[:, k]) for k in range(8)], ["block", *(f"w{k}" for k in range(8))]
        )

    schema = "block long, " + ", ".join(f"w{k} long" for k in range(8))
    merged = (
        hashes.select(column).mapInArrow(fill, schema).groupBy("block").agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(8)))
    ).toArrow()
    table = np.zeros((blocks, 8), np.int64)
    for k in range(8):
        table[merged["block"].to_numpy(), k] = merged[f"w{k}"].to_numpy()
    return BlockedBloomFilter(table.view(np.uint8))

