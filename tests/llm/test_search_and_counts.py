"""Token counts, ranked search and hard negatives against the library and brute force, odd rows included."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import ranked_search, token_counts
from marketlens.llm.hard_negatives import LARGEST, mine_hard_negatives, one_bit_codes, rotation
from marketlens.llm.ranked_search import search_documents
from marketlens.llm.token_counts import TokenCounter, count_tokens

DOCUMENTS = "doc_id long, text string, n_bytes string, score string, rank string"


def documents(spark, texts):
    return spark.createDataFrame([(k, text, "x", "x", "x") for k, text in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


def test_token_counts_equal_the_library(spark, tokenizer_file):
    rng = random.Random(5)
    letters = "".join(rng.choice("aeinrst") for _ in range(30_000))  # one word, far longer than a window
    texts = [
        None, "", " ", "\n\n  two\t", "it's  12 o'clock, isn't it?", "it's  12 o'clock, isn't it?", "<|endoftext|>",
        "a<|endoftext|><|endoftext|>'s <|endoftext", "a" * 9_001, "=-" * 5_000, letters, "東京 🙂 Straße \x1c\x85", "long text " * 20_000,
    ]
    texts += ["".join(rng.choice("ab 'sd1\n.<|é") for _ in range(rng.randrange(60))) for _ in range(300)]
    library = Tokenizer.from_file(tokenizer_file)
    for row in count_tokens(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert count_tokens(documents(spark, texts).where("false")).count() == 0


def test_words_of_any_length_are_counted_from_windows(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    rng = random.Random(6)
    for alphabet in ("ab", "etaoin", "o", "abcdefghijklmnopqrstuvwxyz"):
        word = "".join(rng.choice(alphabet) for _ in range(3_000)).encode()
        whole = len(counter.merger.surviving([word])[0])
        assert {counter.count_in_windows(word, window) for window in (16, 64, 1000, 2999, 3000, 4096)} == {whole}


def ranked(texts, query, k=10):
    """Every document scored in full."""
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    found = {doc: Counter(term.findall((text or "").translate(lower))) for doc, text in enumerate(texts)}
    found = {doc: terms for doc, terms in found.items() if terms}
    documents, total = len(found), sum(map(Counter.total, found.values()))
    scores = Counter()
    for wanted in set(term.findall((query or "").translate(lower))):
        holding = [doc for doc, terms in found.items() if wanted in terms]
        weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * len(holding) + 1)))
        for doc in holding:
            count, damping = found[doc][wanted], 10 + 90 * found[doc].total() * documents // total
            scores[doc] += weight * (10**9 * count // (1000 * count + 8 * damping))
    best = sorted((-score, doc) for doc, score in scores.items() if score > 0)
    return [(rank, doc, -score) for rank, (score, doc) in enumerate(best[:k], 1)]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 300)  # many blocks for each task
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 200)  # and several blocks of queries
    rng = random.Random(7)
    words = [f"w{k}" for k in range(200)]
    weights = [1 / (k + 1) for k in range(200)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randrange(1, 60))) for _ in range(400)]
    texts += texts[:30] + [None, "", "?! ,", "W1 w1-W2", "Straße 東京 w5", "w3 " * 5_000]
    queries = [" ".join(rng.choices(words, k=12)) for _ in range(15)] + ["w0", "w0 w1 w0", "STRASSE Straße", "unknown", "", None]
    rows = [(k, text) for k, text in enumerate(queries)] + [(0, queries[0])]
    found = {}
    for row in search_documents(documents(spark, texts), spark.createDataFrame(rows, "item_id long, text string")).collect():
        found.setdefault(row.item_id, []).append((row.rank, row.doc_id, row.score))
    expected = {k: ranked(texts, query) for k, query in enumerate(queries)}
    assert {k: sorted(hits) for k, hits in found.items()} == {k: hits for k, hits in expected.items() if hits}


def test_search_in_empty_tables(spark):
    docs, queries = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.where("false"), queries).count() == 0
    assert search_documents(docs, queries.where("false")).count() == 0
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert [tuple(r)[:3] for r in search_documents(nameless, queries).collect()] == [(1, 1, None)]


def test_codes_bound_what_they_leave_over():
    vectors = np.random.default_rng(8).normal(size=(50, 70))
    bits, shares, left_over = one_bit_codes(vectors)
    signs = np.unpackbits(bits.view(np.uint8), axis=-1)[..., :70] * 2.0 - 1
    coded = (signs * shares[..., None]).sum(axis=1)
    assert np.allclose(np.linalg.norm(vectors @ rotation(70) - coded, axis=1), left_over)
    assert (left_over < 0.3 * np.linalg.norm(vectors, axis=1)).all()


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(600, 20)) + 0.5 * rng.normal(size=(6, 20))[rng.integers(0, 6, 600)]
    vectors[100:140] = vectors[60:100]  # equal rows, so equal scores
    labels = rng.choice(4, 600, p=[0.7, 0.2, 0.095, 0.005])
    rows = [(k, int(label), vector) for k, (label, vector) in enumerate(zip(labels, vectors.tolist()))]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [float(LARGEST)] * 20, [1.0, 2.0]]
    odd_rows = [(620 + 20 * k, 1, vector) for k, vector in enumerate(odd)] + [(1000, None, vectors[0].tolist()), (None, 1, vectors[0].tolist())]
    table = spark.createDataFrame(rows + odd_rows, "vec_id long, label int, embedding array<double>").repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 20 == 0)

    whole = np.floor(256 * vectors).astype(np.int64)
    ids, expected = np.arange(600), []
    for anchor in range(0, 600, 20):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        others = order[labels[order] != labels[anchor]]
        for positive in [k for k in order if labels[k] == labels[anchor] and k != anchor][:5]:
            near = [k for k in others if 80 * scores[positive] <= 100 * scores[k] <= 100 * scores[positive]]
            expected += [(anchor, positive, rank, k, scores[positive], scores[k]) for rank, k in enumerate(near[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0
