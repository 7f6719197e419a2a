"""Token counts by merging byte pairs of many words at once, held end to end in one array."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.bpe import byte_symbols
from marketlens.llm.text_arrays import text_runs
from marketlens.llm.workers import held

TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level BPE files of this family cut text into words before merging.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

REMEMBERED_WORDS = 200_000
REMEMBERED_BYTES = 64
WINDOW_BYTES = 4096
_NEVER = np.iinfo(np.int64).max


class PairMerger:
    """The merge list of a tokenizers file as sorted arrays, applied to all sequences in step."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, joined = (
            np.array([vocabulary[token] for token in tokens], np.int64)
            for tokens in (*zip(*merges), [a + b for a, b in merges])
        )
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.joined = pairs[order], order, joined
        self.byte_tokens = np.array([vocabulary[symbol] for symbol in byte_symbols()], np.int64)
        self.special = [token["content"] for token in spec["added_tokens"]]

    def surviving(self, sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each token left after all merges, as its sequence's number and its first byte there.

        In every round each sequence joins its pair of lowest rank wherever it stands, from
        left to right; a sequence without a known pair is finished and leaves the arrays.
        """
        sizes = np.array([len(s) for s in sequences], np.int64)
        tokens = self.byte_tokens[np.frombuffer(b"".join(sequences), np.uint8)]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        first = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        finished = [(owner[:0], first[:0])]
        while len(tokens):
            pairs = tokens[:-1] << 32 | tokens[1:]
            place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            same_owner = owner[1:] == owner[:-1]
            known = np.flatnonzero((self.pairs[place] == pairs) & same_owner)
            rank = np.full(len(tokens), _NEVER)
            rank[known] = self.ranks[place[known]]
            starts = np.concatenate([[0], np.flatnonzero(~same_owner) + 1])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(tokens)))
            done = lowest == _NEVER
            finished.append((owner[done], first[done]))
            hits = np.flatnonzero((rank == lowest) & ~done)
            # Of overlapping pairs, as in "aaa", every other one is joined.
            runs = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            hits = hits[(np.arange(len(hits)) - np.repeat(runs, np.diff(runs, append=len(hits)))) % 2 == 0]
            tokens[hits] = self.joined[rank[hits]]
            left = ~done
            left[hits + 1] = False
            tokens, owner, first = tokens[left], owner[left], first[left]
        owners, firsts = zip(*finished)
        return np.concatenate(owners), np.concatenate(firsts)


class TokenCounter:
    """Counts tokens of whole texts, remembering the counts of short words."""

    def __init__(self, definition: str):
        self.merger = PairMerger(definition)
        self.word = regex.compile(WORD)
        longest_first = sorted(self.merger.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string in a text is that one token."""
        parts = [self.special.split(text) for text in texts]
        words = [[word for part in text_parts for word in self.word.findall(part)] for text_parts in parts]
        long = self._learn({word for found in words for word in found if word not in self.known})
        count = self.known.__getitem__
        totals = [len(text_parts) - 1 + sum(map(count, found)) for text_parts, found in zip(parts, words)]
        for word in long:
            del self.known[word]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        return totals

    def _learn(self, words: set[str]) -> list[str]:
        """Count the tokens of new words; returns those too long to be remembered."""
        new = list(words)
        encoded = [word.encode() for word in new]
        short = [k for k, data in enumerate(encoded) if len(data) <= WINDOW_BYTES]
        owner, _ = self.merger.surviving([encoded[k] for k in short])
        for k, count in zip(short, np.bincount(owner, minlength=len(short)).tolist()):
            self.known[new[k]] = count
        for word, data in zip(new, encoded):
            if len(data) > WINDOW_BYTES:
                self.known[word] = self.count_in_windows(data)
        return [word for word, data in zip(new, encoded) if len(data) > REMEMBERED_BYTES]

    def count_in_windows(self, data: bytes, window: int = WINDOW_BYTES) -> int:
        """Tokens of one very long word, from windows that overlap by half.

        Tokens that stand side by side in any encoding do so wherever they meet. Where two
        windows share a whole token, the first one's tokens before it and the second one's
        from it on are therefore the word's own. Windows that share none are widened.
        """
        step = window // 2
        total, begin, before = 0, 0, None
        for group in range(0, len(data), step * 64):
            offsets = range(group, min(group + step * 64, max(1, len(data) - step)), step)
            owner, first = self.merger.surviving([data[k : k + window] for k in offsets])
            for k, offset in enumerate(offsets):
                borders = np.sort(first[owner == k]) + offset
                borders = np.append(borders, min(offset + window, len(data)))
                if before is not None:
                    shared = np.intersect1d(before, borders)
                    where = np.searchsorted(before, shared[:-1])
                    there = np.searchsorted(borders, shared[:-1])
                    whole = (before[where + 1] == shared[1:]) & (borders[there + 1] == shared[1:])
                    whole &= shared[:-1] >= begin
                    if not whole.any():
                        return self.count_in_windows(data, 2 * window)
                    cut = shared[:-1][whole][0]
                    total += int(np.searchsorted(before, cut) - np.searchsorted(before, begin))
                    begin = cut
                before = borders
        return total + len(before) - 1 - int(np.searchsorted(before, begin))


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for each row of ``docs``, over its whole text.

    ``path`` is a byte-level BPE file of the tokenizers library, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Counts equal the
    library's without added special tokens, truncation or padding. A null or empty
    text has no bytes and no tokens, repeated rows give repeated rows, an empty table
    an empty result, and other columns are ignored.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = held(TokenCounter, shared.value)
        for batch in batches:
            for run, texts in text_runs(batch):
                sizes = pc.fill_null(pc.binary_length(run.column("text")), 0).cast(pa.int64())
                counts = pa.array(counter.counts(texts), pa.int64())
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), sizes, counts], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
