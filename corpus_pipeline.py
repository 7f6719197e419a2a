"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result to the shared folder, so a lost executor repeats one stage at most, and
removes it once the next stage has read it.

Other columns of ``documents`` come through up to the last stage, whatever their names.
Null, empty and wordless texts have no language and are dropped with it. Rows that are
equal, or repeat a ``doc_id``, pass the filters each; of equal rows one is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.jaccard_join import near_duplicate_documents
from marketlens.llm.language_id import UNDETERMINED, language_of, train_language_model
from marketlens.llm.line_dedup import deduplicate_lines
from marketlens.llm.packing import pack_documents
from marketlens.llm.queries import TOXIC_FROM
from marketlens.llm.storage import passing_tables, stored
from marketlens.llm.toxicity import toxicity, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the limit; learns from the ``labels`` table."""
    model = train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(model, F.col("text"), docs) < TOXIC_FROM)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and fill in missing ``lang`` values."""
    language = language_of(train_language_model(docs), F.col("text"), docs)["lang_pred"]
    found = docs.select(F.struct(*docs.columns).alias("row"), language.alias("language")).where(F.col("language") != UNDETERMINED)
    filled = {"lang": F.coalesce("row.lang", "language")}
    return found.select(*(filled.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line in its earliest document; a document left without a word goes."""
    left = deduplicate_lines(docs).where(r"text RLIKE '\\S'")
    return left.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; equal rows stay once."""
    kept = near_duplicate_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi").dropDuplicates()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with passing_tables(spark) as store:
        for name, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        name, stage = STAGES[-1]
        return stored(stage(spark, docs, sf_dir), name)
