"""Allow and block rules for URLs, found with a Bloom filter and an exact join."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.bloom import build_filter


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule covers its host and all
    subdomains, for paths that start with its path; the longest rule decides (by
    host, then by path), and of equal rules the one that blocks. ``rule`` is the
    rule's host and path as one text, null where none fits; ``verdict`` is then
    ``otherwise``.

    Each distinct address is looked up once. It has one candidate key for every
    parent domain and every path length that the rules use. A blocked Bloom filter
    of the listed keys drops nearly all candidates that are not listed, and an exact
    join on host and path removes the rest. A null URL or one without ``://`` has an
    empty host and path and meets no rule. Repeated pages give repeated rows.
    """
    rules = rules.where("host <> '' AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    size = rules.agg(F.count("*").alias("rules"), F.sort_array(F.collect_set(F.length("path"))).alias("lengths")).first()
    listed = build_filter(rules.select(F.xxhash64("host", "path").alias("key")), size["rules"])
    shared = pages.sparkSession.sparkContext.broadcast(listed)

    @F.arrow_udf("boolean")
    def possibly_listed(keys: pa.Array) -> pa.Array:
        return pa.array(shared.value.might_contain(keys.to_numpy(zero_copy_only=False)))

    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    starts = F.transform(
        F.filter(F.lit(size["lengths"]).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    hits = (
        parsed.where("host <> ''")
        .select("host", "path")
        .distinct()
        .withColumn("rule_host", F.explode(parents))
        .withColumn("rule_path", F.explode(starts))
        .where(possibly_listed(F.xxhash64("rule_host", "rule_path")))
    )
    longest = F.struct(F.length("rule_host"), F.length("rule_path"))
    decided = (
        hits.join(rules.toDF("rule_host", "rule_path", "verdict"), ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), longest).alias("found"))
    )
    return parsed.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"),
    )
