"""Byte-pair encoding and decoding as streaming transducers with bounded lookahead."""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F, types as T

from marketlens.llm.text_arrays import text_runs
from marketlens.llm.workers import Recent, held

TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED_CHUNKS = 150_000
REMEMBERED_WORDS = 50_000
REMEMBERED_PAIRS = 300_000
DECODED_TOGETHER = 1 << 16

_OTHER_SPLITS = regex.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")


@cache
def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    symbols = {byte: chr(byte) for byte in printable} | {byte: chr(256 + k) for k, byte in enumerate(others)}
    return [symbols[byte] for byte in range(256)]


def chunks(text: str) -> list[str]:
    """The text between white space; no token crosses it."""
    if _OTHER_SPLITS.search(text):  # str.split() takes these for white space, the tokenizer does not
        return [chunk for chunk in _WHITE_SPACE.split(text) if chunk]
    return text.split()


class MergeList:
    """A merge list, read from a tokenizers file, and what a streaming encoder needs to know of it.

    ``lookahead`` is the longest token in symbols: whatever follows, the tokens of a
    longer text pass through the end of one of its last ``lookahead`` prefixes.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: rank for rank, pair in enumerate(merges)}
        self.parts: dict[str, tuple[str, str]] = {}
        for left, right in merges:
            self.parts.setdefault(left + right, (left, right))
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {number: token for token, number in (self.ids | self.special).items()}
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # The same pattern for text in ASCII and lower case, which the plainer module matches faster.
        ascii_only = self.split.pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")
        self.split_ascii = re.compile(ascii_only, re.ASCII)
        self.lookahead = max(len(token.removesuffix(self.word_end)) for token in self.parts)
        self.endings = {token[k:] for token in self.ids for k in range(len(token.removesuffix(self.word_end)))}
        self._edges: dict[tuple[str, bool], list[tuple[str, float]]] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    @cached_property
    def special_pattern(self) -> regex.Pattern:
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")

    def edge(self, token: str, right: bool) -> list[tuple[str, float]]:
        """The pieces that stand at one edge of a token while it is built, with the merge that ends each."""
        found = self._edges.get((token, right))
        if found is None:
            found, piece, ends = [], token, float("inf")
            while True:
                found.append((piece, ends))
                pair = self.parts.get(piece)
                if pair is None:
                    break
                piece, ends = pair[right], self.rank[pair]
            self._edges[token, right] = found
        return found

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge ever joins the end of ``left`` to the start of ``right``."""
        answer = self._apart.get((left, right))
        if answer is None:
            if len(self._apart) >= REMEMBERED_PAIRS:
                self._apart.clear()
            answer = self._apart[left, right] = self._no_merge_between(left, right)
        return answer

    def _no_merge_between(self, left: str, right: str) -> bool:
        for piece, piece_ends in self.edge(left, True):
            for other, other_ends in self.edge(right, False):
                rank = self.rank.get((piece, other))
                if rank is not None and rank < piece_ends and rank <= other_ends:
                    return False
        return True


class WordEncoder:
    """Encodes one word symbol by symbol.

    For each prefix it keeps the last token of the prefix's own encoding, which is
    the one token that fits the end and stays apart from the token before it.
    Tokens leave once all open prefixes agree on them, so memory does not grow with
    the word.
    """

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.buffer_symbols = 8 * merges.lookahead

    def tokens(self, symbols: str) -> Iterator[str]:
        merges = self.merges
        ids, endings, apart = merges.ids, merges.endings, merges.stay_apart
        base, ends = 0, [("", 0)]  # for each prefix from `base` on: its last token and where that starts
        size = len(symbols)
        for end in range(1, size + 1):
            if end == size:
                symbols += merges.word_end
            stop = end if end < size else None
            for start in range(end - 1, base - 1, -1):
                token = symbols[start:stop]
                if token in ids:
                    before = ends[start - base][0]
                    if not before or apart(before, token):
                        ends.append((token, start))
                        break
                elif token not in endings:
                    raise ValueError(f"no token ends {symbols[:stop][-40:]!r}")
            if len(ends) > self.buffer_symbols and end < size:
                cut = self._agreed(ends, base)
                if cut > base:
                    yield from self._path(ends, base, cut)
                    ends, base = ends[cut - base :], cut
        yield from self._path(ends, base, size)

    def _agreed(self, ends: list[tuple[str, int]], base: int) -> int:
        """The last token border that the encodings of all open prefixes share."""
        last = base + len(ends) - 1
        borders = set(range(last - self.merges.lookahead + 1, last + 1))
        while len(borders) > 1:
            latest = max(borders)
            borders.remove(latest)
            borders.add(ends[latest - base][1])
        return borders.pop()

    def _path(self, ends: list[tuple[str, int]], base: int, end: int) -> list[str]:
        found = []
        while end > base:
            token, end = ends[end - base]
            found.append(token)
        return found[::-1]


class TextEncoder:
    """Turns whole texts into token ids; the ids of short words met lately are looked up.

    ``encode_word`` gives the ids of one word, written in byte symbols; by default
    the streaming encoder does.
    """

    def __init__(self, merges: MergeList, encode_word: Callable[[str], list[int]] | None = None):
        self.merges = merges
        tokens = WordEncoder(merges).tokens
        self.encode_word = encode_word or (lambda symbols: [merges.ids[token] for token in tokens(symbols)])
        self.symbols = byte_symbols()
        self.words = Recent(self._word, REMEMBERED_WORDS)
        self.chunks = Recent(self._chunk, REMEMBERED_CHUNKS)

    def packed_ids(self, text: str) -> bytes:
        """The ids as unsigned 32-bit numbers in the machine's order."""
        return b"".join(map(self.chunks.__getitem__, chunks(text)))

    def _chunk(self, chunk: str) -> bytes:
        if not any(token in chunk for token in self.merges.special):
            return self._plain(chunk)
        found = []
        for part in self.merges.special_pattern.split(chunk):
            number = self.merges.special.get(part)
            found.append(self._plain(part) if number is None else array("I", [number]).tobytes())
        return b"".join(found)

    def _plain(self, chunk: str) -> bytes:
        if chunk.isascii():
            text, split = chunk.lower(), self.merges.split_ascii
        else:
            text, split = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower(), self.merges.split
        if text.isalpha():
            return self._word(text)  # the chunk itself is remembered
        return b"".join(map(self.words.__getitem__, split.findall(text)))

    def _word(self, word: str) -> bytes:
        symbols = word if word.isascii() and word.isprintable() else "".join(map(self.symbols.__getitem__, word.encode()))
        return array("I", self.encode_word(symbols)).tobytes()


class Decoder:
    """Turns a stream of ids into text, any number of ids at a time.

    Each id adds bytes. Those of an unfinished character wait until the rest arrives, so
    memory does not grow with the stream. As the tokenizers library does for a file
    without a decoder, the bytes are the token's own text, with a blank before all but the
    first. With ``restore`` they are the word's, and a blank ends the word.
    """

    def __init__(self, merges: MergeList, restore: bool = False):
        values = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.added = [b""] * (max(merges.tokens) + 1)
        for number, token in merges.tokens.items():
            if not restore:
                self.added[number] = b" " + token.encode()
            elif token in merges.special:
                self.added[number] = token.encode()
            else:
                word = token.removesuffix(merges.word_end)
                self.added[number] = bytes(values[symbol] for symbol in word) + b" " * (word != token)
        self.unwanted = 0 if restore else 1
        self.restart()

    def restart(self) -> None:
        """Forget the stream so far and begin another."""
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self.skip = self.unwanted

    def feed(self, ids: list[int]) -> str:
        """The characters that these ids complete."""
        added = b"".join(map(self.added.__getitem__, ids))
        if added and self.skip:
            added, self.skip = added[self.skip :], 0
        return self.utf8.decode(added)

    def finish(self) -> str:
        """What is left of a character that never became whole."""
        return self.utf8.decode(b"", final=True)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_definition(path: str | None = None) -> str:
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` for each row of ``docs``: the token ids of its whole text.

    Equal to the tokenizers library without added special tokens, truncation or
    padding. A null or empty text has no ids. Repeated rows give repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(streaming_encoder, shared.value)
        for batch in batches:
            for run, texts in text_runs(batch):
                packed = [encoder.packed_ids(text) for text in texts]
                offsets = np.cumsum([0, *(len(p) // 4 for p in packed)])
                ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def streaming_encoder(definition: str) -> TextEncoder:
    return TextEncoder(MergeList(definition))


def library_decoder(definition: str) -> Decoder:
    return Decoder(MergeList(definition))


def word_decoder(definition: str) -> Decoder:
    return Decoder(MergeList(definition), restore=True)


def decode_documents(encoded: DataFrame, path: str | None = None, restore: bool = False) -> DataFrame:
    """``encoded`` with ``decoded``, the text that the tokenizers library makes of ``ids``, special tokens kept.

    With ``restore`` it is the text that was encoded, in lower case, with a blank after each word.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(path))
    build = word_decoder if restore else library_decoder

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = held(build, shared.value)
        for batch in batches:
            decoded = []
            for ids in batch.column("ids"):
                numbers = ids.values.to_numpy()
                decoder.restart()
                parts = [
                    decoder.feed(numbers[k : k + DECODED_TOGETHER].tolist()) for k in range(0, len(numbers), DECODED_TOGETHER)
                ]
                decoded.append("".join([*parts, decoder.finish()]))
            yield batch.append_column("decoded", pa.array(decoded, pa.string()))

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
