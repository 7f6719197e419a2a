"""Document scores from a network that guesses each word from the words on both sides."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.storage import stored
from marketlens.llm.text_arrays import text_slices, word_hashes

GROUPS = 32  # words are guessed by group first, then within the group
WORDS = GROUPS * GROUPS
FREQUENT_WORDS = 3 * WORDS // 4
REACH = 2
WIDTH = 16
ROUNDS = 2
BATCH_WORDS = 8192
LEARNING_RATE = 0.1
OFFSETS = [k for k in range(-REACH, REACH + 1) if k]


@dataclass
class WindowNetwork:
    """A word's neighbours give ``tanh`` of the sum of their vectors, which then gives the word's probability.

    ``frequent`` holds the sorted hashes of the frequent words and ``numbers`` their
    numbers by rank. Other words share the remaining numbers by hash. All weights
    stand in one matrix: a vector for each number at each of the neighbouring places
    (the last number is the edge of the text), one for each group, one for each word.
    """

    frequent: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, frequent_first: np.ndarray) -> WindowNetwork:
        order = np.argsort(frequent_first)
        rows = len(OFFSETS) * (WORDS + 1) + GROUPS + WORDS
        weights = np.random.default_rng(7).normal(0, 0.1, (rows, WIDTH)).astype(np.float32)
        return cls(frequent_first[order], order, weights)

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Views of the weights: neighbours, groups, and words within their group."""
        near = len(OFFSETS) * (WORDS + 1)
        neighbours = self.weights[:near].reshape(len(OFFSETS), WORDS + 1, WIDTH)
        return neighbours, self.weights[near : near + GROUPS], self.weights[near + GROUPS :].reshape(GROUPS, GROUPS, WIDTH)

    def windows(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words and those of each word's neighbours; ``bounds`` has each text's first word."""
        words = (FREQUENT_WORDS + hashes % np.uint64(WORDS - FREQUENT_WORDS)).astype(np.int64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            words = np.where(self.frequent[at] == hashes, self.numbers[at], words)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        places = np.arange(len(words))
        near = np.full((len(OFFSETS), len(words)), WORDS)
        for row, step in zip(near, OFFSETS):
            other = np.clip(places + step, 0, max(0, len(words) - 1))
            inside = (other == places + step) & (text[other] == text)
            row[inside] = words[other[inside]]
        return words, near

    def hidden(self, near: np.ndarray) -> np.ndarray:
        return np.tanh(sum(table[row] for table, row in zip(self.parts()[0], near)))

    def log_probabilities(self, words: np.ndarray, near: np.ndarray) -> np.ndarray:
        found = np.zeros(len(words))
        for k in range(0, len(words), BATCH_WORDS):
            found[k : k + BATCH_WORDS] = self._guess(words[k : k + BATCH_WORDS], near[:, k : k + BATCH_WORDS])
        return found

    def _guess(self, words: np.ndarray, near: np.ndarray, gradient: np.ndarray | None = None) -> np.ndarray:
        """Log-probability of each word; with ``gradient``, its slope by the weights is written there."""
        _, groups, members = self.parts()
        hidden = self.hidden(near)
        group, member = np.divmod(words, GROUPS)
        found, rest = _log_softmax(hidden @ groups.T, group)
        back = rest @ groups if gradient is not None else None
        slopes = WindowNetwork(self.frequent, self.numbers, gradient).parts() if gradient is not None else None
        if slopes:
            slopes[1][:] = rest.T @ hidden
        order = np.argsort(group.astype(np.uint8), kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=GROUPS))
        for k, part in enumerate(np.split(order, ends[:-1])):
            if len(part):
                inner, rest = _log_softmax(hidden[part] @ members[k].T, member[part])
                found[part] += inner
                if slopes:
                    slopes[2][k] = rest.T @ hidden[part]
                    back[part] += rest @ members[k]
        if slopes:
            back *= 1 - hidden**2
            for slope, row in zip(slopes[0], near):
                order = np.argsort(row.astype(np.uint16), kind="stable")
                ordered = row[order]
                starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
                slope[ordered[starts]] = np.add.reduceat(back[order], starts)
        return found

    def learn(self, words: np.ndarray, near: np.ndarray, squares: np.ndarray) -> None:
        """Steps of AdaGrad over batches of words; ``squares`` sums the squared slopes so far."""
        for k in range(0, len(words), BATCH_WORDS):
            gradient = np.zeros_like(self.weights)
            batch = words[k : k + BATCH_WORDS]
            self._guess(batch, near[:, k : k + BATCH_WORDS], gradient)
            gradient /= len(batch)
            squares += gradient**2
            self.weights += LEARNING_RATE * gradient / np.sqrt(squares + 1e-10)


@dataclass
class WordModel:
    """The network, and how often every word of the corpus occurs.

    The network gives the probability of a word's number. Words that share a number
    divide it by their ``counts`` (``word``, the hash, and ``times``). ``shared`` holds, for
    each shared number, the count of all its words and one more for words never seen.
    """

    network: WindowNetwork
    counts: DataFrame
    shared: np.ndarray


def _log_softmax(values: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each row's chosen column, and its slope by the values."""
    values -= values.max(axis=1, keepdims=True)
    shares = np.exp(values)
    total = shares.sum(axis=1, keepdims=True)
    rows = np.arange(len(values))
    found = values[rows, chosen] - np.log(total[:, 0])
    shares /= -total
    shares[rows, chosen] += 1
    return found, shares


def train_window_network(docs: DataFrame, rounds: int = ROUNDS) -> WordModel:
    """Count the words of all ``docs`` and train on their texts.

    Every document takes part in one round. In a round each task trains a copy of the
    network on its documents, and Spark averages the copies, weighted by their words.
    """
    texts = docs.select("text").where("text IS NOT NULL")
    counts = stored(_word_counts(texts), "word-counts")
    most = counts.orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = most["word"].to_numpy().view(np.uint64)
    network = WindowNetwork.untrained(frequent)
    columns = [f"w{k}" for k in range(WIDTH)]
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(network)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = WindowNetwork(shared.value.frequent, shared.value.numbers, shared.value.weights.copy())
            squares, seen = np.zeros_like(own.weights), 0
            for batch in batches:
                for _, offsets, data in text_slices(batch.column(0)):
                    words, near = own.windows(*word_hashes(offsets, data))
                    own.learn(words, near, squares)
                    seen += len(words)
            if seen:
                rows = [pa.array(np.arange(len(own.weights))), pa.array(np.full(len(own.weights), seen))]
                rows += [pa.array(column * np.float64(seen)) for column in own.weights.T]
                yield pa.RecordBatch.from_arrays(rows, ["row", "words", *columns])

        schema = "row long, words long, " + ", ".join(f"{c} double" for c in columns)
        averaged = (
            texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
            .mapInArrow(train, schema)
            .groupBy("row")
            .agg(*((F.sum(c) / F.sum("words")).alias(c) for c in columns))
            .toArrow()
            .sort_by("row")
        )
        if len(averaged):
            network.weights = np.stack([averaged[c].to_numpy() for c in columns], axis=1).astype(np.float32)
    return WordModel(network, counts, _shared_counts(counts, frequent, most["times"].to_numpy()))


def _shared_counts(counts: DataFrame, frequent: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each shared number, the count of its words and one more."""
    numbers = WORDS - FREQUENT_WORDS
    sums = counts.groupBy(F.pmod("word", F.lit(numbers)).alias("number")).agg(F.sum("times").alias("times")).toArrow()
    shared = np.ones(numbers)
    shared[sums["number"].to_numpy()] += sums["times"].to_numpy()
    np.subtract.at(shared, (frequent % np.uint64(numbers)).astype(np.int64), times)
    return shared


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(word, times)`` for every word of all texts, each word as its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_slices(batch.column(0)):
                words, times = np.unique(word_hashes(offsets, data)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    return texts.mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def score_documents(docs: DataFrame, model: WordModel) -> DataFrame:
    """``(doc_id, n_words, log_likelihood, mean_log_likelihood)`` for each row of ``docs``.

    ``log_likelihood`` sums the log-probability of every word given its neighbours. It
    is 0 for a null text or one without words, and their mean is null.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.network, np.log(model.shared)))

    @F.arrow_udf("n_words long, log_likelihood double, rare array<long>")
    def score(texts: pa.Array) -> pa.Array:
        network, log_shared = shared.value
        sizes, sums, rare_sizes, rare_words = ([np.zeros(0, kind)] for kind in (np.int64, float, np.int64, np.int64))
        for _, offsets, data in text_slices(texts):
            hashes, bounds = word_hashes(offsets, data)
            words, near = network.windows(hashes, bounds)
            found = network.log_probabilities(words, near)
            rare = words >= FREQUENT_WORDS
            found[rare] -= log_shared[words[rare] - FREQUENT_WORDS]
            running = np.concatenate(([0.0], np.cumsum(found)))
            rare_before = np.concatenate(([0], np.cumsum(rare)))
            sizes.append(np.diff(bounds))
            sums.append(running[bounds[1:]] - running[bounds[:-1]])
            rare_sizes.append(np.diff(rare_before[bounds]))
            rare_words.append(hashes[rare].view(np.int64))
        ends = np.concatenate(([0], np.cumsum(np.concatenate(rare_sizes))))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare_words)))
        columns = [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sums)), lists]
        return pa.StructArray.from_arrays(columns, ["n_words", "log_likelihood", "rare"])

    scored = stored(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), score("text").alias("scored")).select(
            "doc_id", "row", "scored.*"
        ),
        "scored-words",
    )
    # A word seen once or never adds log(1) = 0, so only the others are looked up.
    counts = model.counts.where("times > 1").select("word", F.log("times").alias("log_times"))
    added = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum("log_times").alias("log_times"))
    )
    total = F.col("log_likelihood") + F.coalesce("log_times", F.lit(0.0))
    return (
        scored.drop("rare")
        .join(added, "row", "left")
        .select("doc_id", "n_words", total.alias("log_likelihood"))
        .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
    )
