"""The operators of this package, each applied to the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlens.llm.bpe import decode_documents, encode_documents
from marketlens.llm.fingerprints import fingerprint_documents
from marketlens.llm.jaccard_join import near_duplicate_documents
from marketlens.llm.line_dedup import deduplicate_lines
from marketlens.llm.packing import pack_documents
from marketlens.llm.pseudo_likelihood import score_documents, train_window_network
from marketlens.llm.ranked_search import search_documents
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.url_rules import judge_urls
from marketlens.llm.vector_links import near_duplicate_vectors

TOXIC_FROM = 0.3
TOKEN_LIMIT = 512
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, components and the kept vector of each component, for every embedding."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the site rules let each crawled page in."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages"), rules)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_duplicate_documents(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4,096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    decoded = decode_documents(encode_documents(_table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document's words fit the words around them, by a network trained on all documents."""
    docs = _table(spark, data_dir, "documents")
    return score_documents(docs, train_window_network(docs))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how near they are."""
    return fingerprint_documents(_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with each repeated line kept in its earliest place only."""
    return deduplicate_lines(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more tokens than a model reads at once."""
    counts = count_tokens(_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where its text may have leaked from."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
