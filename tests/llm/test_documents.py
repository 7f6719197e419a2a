"""Document operators against brute force on small tables, odd rows included."""

import hashlib
import math
import os
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import packing, queries
from marketlens.llm.bpe import Decoder, MergeList, TextEncoder, decode_documents, encode_documents, read_definition, tokenizer_path
from marketlens.llm.fingerprints import fingerprint_documents, with_replaced_end
from marketlens.llm.jaccard_join import MET_IN_EACH_LIST, _apart, near_duplicate_documents
from marketlens.llm.line_dedup import deduplicate_lines
from marketlens.llm.packing import pack_documents
from marketlens.llm.pseudo_likelihood import score_documents, train_window_network

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"word{k}" for k in range(60)]


def documents(spark, texts, first_id=0):
    return spark.createDataFrame([(first_id + k, text, "en", "web", 0) for k, text in enumerate(texts)], SCHEMA)


#: Made up for the tests: null, empty and blank texts, one word, repeats, near copies, other scripts and a long text.
TEXTS = [
    None, "", " \n\t ", "Hello", "Hello", " ".join(WORDS), " ".join(WORDS[:-1] + ["other"]), " ".join(WORDS),
    "Straße ΣΑΣ 東京 🙂 it's 12 o'clock\x1cnow", " ".join(WORDS[:30]), "a b c d e\na b c d e", "long text " * 4000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, TEXTS)


def test_near_duplicates_equal_brute_force(spark, docs):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, b in combinations(range(len(TEXTS)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_documents(docs).collect()}
    del sets[8], found[8]  # its separator counts as part of a word here, not for str.split
    assert [found[k] for k in sorted(found)] == [(len(s), c) for s, c in zip(sets, component[:8] + component[9:])]


def test_loose_ends_of_a_large_group_meet_few_others_first(spark):
    # Made up for the test: 200 sets that share one list, half of them in one component.
    rows = [(1, 7, (d, 200, 180), max(0, d - 99)) for d in range(200)]
    placed = spark.createDataFrame(rows, "shingle long, block int, a struct<doc:long,size:int,rest:int>, group_a long")
    few = {tuple(pair) for pair in _apart(placed, 80, MET_IN_EACH_LIST).collect()}
    every = {tuple(pair) for pair in _apart(placed, 80).collect()}
    assert few < every
    assert len(every) == 200 * 199 // 2 - 100 * 99 // 2
    assert len(few) <= 200 * MET_IN_EACH_LIST
    assert {d for pair in few for d in pair} == set(range(200))


def test_tokens_equal_the_library(docs):
    library = Tokenizer.from_file(tokenizer_path())
    library.no_truncation()
    library.no_padding()
    rows = decode_documents(encode_documents(docs)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_decoding_restores_the_words(spark):
    texts = ["Hello  wörld, 東京 🙂!", "naïve Straße\n\nnew line", "x" * 70_000, "", None]
    found = {r.doc_id: r.decoded for r in decode_documents(encode_documents(documents(spark, texts)), restore=True).collect()}
    assert found == {0: "hello wörld , 東京 🙂! ", 1: "naïve straße new line ", 2: "x" * 70_000 + " ", 3: "", 4: ""}


def test_decoder_keeps_unfinished_characters():
    merges = MergeList(read_definition())
    encoder = TextEncoder(merges)
    text = "東京 🙂 ωδή"
    ids = [int.from_bytes(encoder.packed_ids(text)[k : k + 4], "little") for k in range(0, len(encoder.packed_ids(text)), 4)]
    decoder = Decoder(merges, restore=True)
    assert "".join(decoder.feed([number]) for number in ids) + decoder.finish() == text + " "


def test_most_sequences_come_from_priced_patterns(monkeypatch):
    rng = np.random.default_rng(4)
    histogram = np.bincount(np.minimum(rng.lognormal(6, 1, 3_000).astype(int) + 1, 4096), minlength=4097)
    left_over = []
    fit = packing._best_fit
    monkeypatch.setattr(packing, "_best_fit", lambda planned, left, size: left_over.append(left.copy()) or fit(planned, left, size))
    plan = packing.plan_sequences(histogram, 4096)
    sizes = np.arange(4097)
    placed = sum(np.bincount(group.lengths, minlength=4097) * group.count for group in plan)
    assert (placed == histogram).all() and all(sum(group.lengths) <= 4096 for group in plan)
    assert left_over[0] @ sizes < 0.3 * (histogram @ sizes)
    assert sum(group.count for group in plan) <= 1.005 * (histogram @ sizes) / 4096 + 1


def test_packing_places_every_token_once(docs):
    encoded = {r.doc_id: [*r.ids, 1] for r in encode_documents(docs).collect()}
    lengths = {doc_id: len(ids) for doc_id, ids in encoded.items()}
    rows = pack_documents(docs).collect()
    for row in rows:
        piece = encoded[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(b"".join(number.to_bytes(4, "little") for number in piece))
    for doc_id, length in lengths.items():
        pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == doc_id)
        assert [start for _, start, _ in pieces] == list(range(0, length, 4096))
        assert sum(n for *_, n in pieces) == length
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 4096
    assert len(ends) == -(-sum(lengths.values()) // 4096)


def test_fingerprints_compare_with_the_next_document(docs):
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    for doc_id, row in rows.items():
        text, following = TEXTS[doc_id] or "", TEXTS[doc_id - 1] or ""
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(with_replaced_end(text, following).encode()).hexdigest()
    assert rows[5].fingerprint == rows[7].fingerprint != rows[9].fingerprint
    assert rows[7].near_next > 0.8 and rows[9].near_edited > 0.3


def test_repeated_lines_stay_in_their_earliest_place(spark):
    line = "zero one two three four five six seven eight nine ten"
    texts = [
        f"{line}\n\nshort", "short\nnew", line.replace("four", "4"), line + " eleven", line.replace("six ", ""),
        line.replace("one", "1").replace("ten", "10"), None, "", f"  {line}\n{line}",
    ]
    found = {r.doc_id: (r.text, r.removed_lines) for r in deduplicate_lines(documents(spark, texts)).collect()}
    assert found == {
        0: (texts[0], 0), 1: ("new", 1), 2: ("", 1), 3: ("", 1), 4: ("", 1), 5: (texts[5], 0), 6: (None, 0), 7: ("", 0), 8: ("", 2),
    }


def test_columns_and_blank_lines_come_through_line_dedup(spark):
    extra = ["kept", "lines", "text_key", "removed_lines", "row", "line", "words"]
    docs = documents(spark, ["one\n\t\ntwo", "three\n\t\n \none", None]).select("*", *(F.lit(name).alias(name) for name in extra))
    rows = {r.doc_id: r for r in deduplicate_lines(docs).collect()}
    assert {k: r.text for k, r in rows.items()} == {0: "one\n\t\ntwo", 1: "three\n\t\n ", 2: None}
    assert all(rows[k][name] == name for k in rows for name in extra)


def test_pipeline_runs_on_odd_rows(spark, scratch_dir):
    ordinary = [f"the {WORDS[k]} of the {WORDS[k + 1]} is on the table\nand it was {WORDS[k + 2]} again" for k in range(50)]
    texts = [*ordinary, None, "", " \n\t", "12 + 3", ordinary[0]]
    docs = documents(spark, texts).select("*", F.lit("x").alias("found"), F.lit(1).alias("kept"), F.lit(2).alias("row"))
    docs.union(docs.where("doc_id = 3")).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(0, 0), (1, None)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in rows) == list(range(50))
    assert len({r.sequence_id for r in rows}) == 1


def test_words_in_their_place_are_likelier(spark):
    ordered = [" ".join(WORDS[(k + j) % 20] for j in range(200)) for k in range(100)]
    network = train_window_network(documents(spark, ordered))
    mixed = " ".join(WORDS[j * 7 % 20] for j in range(200))
    rows = {r.doc_id: r for r in score_documents(documents(spark, [ordered[3], mixed, None, ""]), network).collect()}
    assert rows[0].log_likelihood > rows[1].log_likelihood
    assert rows[0].n_words == 200
    assert (rows[2].n_words, rows[2].log_likelihood, rows[2].mean_log_likelihood) == (0, 0.0, None)


def test_every_word_has_its_own_probability(spark):
    words = [f"w{k}" for k in range(3000)]
    texts = [" ".join(words[:count]) for count in (3000, 2000, 2000, 2000, 1000, 1000)]
    model = train_window_network(documents(spark, texts))
    rows = score_documents(documents(spark, words), model).collect()
    found = {r.doc_id: math.exp(r.log_likelihood) for r in rows}
    assert 0.8 < sum(found.values()) <= 1.0001
    seldom, once = (sum(found[k] for k in part) for part in (range(1000, 2000), range(2000, 3000)))
    assert seldom > 3 * once


def test_empty_tables_give_empty_results(spark):
    empty = documents(spark, TEXTS).where("false")
    for operator in (near_duplicate_documents, pack_documents, fingerprint_documents, deduplicate_lines, encode_documents):
        assert operator(empty).count() == 0
    assert score_documents(empty, train_window_network(empty)).count() == 0


def test_pipeline_keeps_document_columns(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), "stage")
        assert docs.columns == columns
        assert before / 2 < docs.count() <= before
