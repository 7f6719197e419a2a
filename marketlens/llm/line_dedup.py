"""Removal of lines that repeat across a corpus, word for word or with one word changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.storage import stored

NEAR_LINE_WORDS = 10
WHOLE = -1
WORDS = "length(line) - length(replace(line, ' ', '')) + 1"


def deduplicate_lines(docs: DataFrame, near_line_words: int = NEAR_LINE_WORDS) -> DataFrame:
    """``docs`` with each repeated line kept in its earliest place only, and ``removed_lines``.

    Lines are compared without white space at their ends. A line goes if an earlier one is
    equal, or if both have at least ``near_line_words`` words and one inserted, deleted
    or replaced word turns one into the other. Words stand between single blanks.
    Earlier means a smaller ``doc_id``, then a line further up; a null id comes first.

    Lines without a word stay, and so do null texts. Equal rows are one document and
    all keep the same lines. Other columns are passed on, whatever their names; one that
    is called ``removed_lines`` stays as it is and the count is left out.
    """
    lines = _with_text_key(docs).select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("line", _trimmed(F.col("line"))).where("line <> ''").withColumn("words", F.expr(WORDS))
    first = stored(
        lines.select(
            F.struct("doc_id", "text_key", "at").alias("place"),
            F.xxhash64("line").alias("line_key"),
            F.xxhash64(F.lit(1), "line").alias("line_key_2"),
            _half_keys(near_line_words).alias("half_keys"),
        )
        .groupBy("line_key", "line_key_2")
        .agg(F.min("place").alias("place"), F.first("half_keys").alias("half_keys")),
        "first-lines",
    )
    near = _near_copies(docs, _sharing_a_half(first))
    left = first.join(near, ["line_key", "place"], "left_anti").select("place")
    return _keep_lines(docs, left)


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\f\v"))


def _with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))


def _half_keys(near_line_words: int) -> Column:
    """Hashes of the first and the last half of a line.

    Two lines that differ in one word share a half, cut by the word count of the
    shorter one. So each line is cut by its own count and by one word less.
    """
    keys = []
    for count in ("words", "(words - 1)"):
        half = f"cast({count} div 2 as int)"
        keys.append(f"xxhash64('start', {count}, substring_index(line, ' ', {half}))")
        keys.append(f"xxhash64('end', {count}, substring_index(line, ' ', {half} - {count}))")
    return F.expr(f"if(words >= {near_line_words}, array({', '.join(keys)}), null)")


def _sharing_a_half(first: DataFrame) -> DataFrame:
    """The lines that share a half with another, and whether they share a first and a last half.

    Only they can have a near copy, and only in the other half.
    """
    halves = first.select("line_key", "place", F.posexplode("half_keys").alias("which", "half"))
    shared = halves.groupBy("half").agg(F.min("line_key").alias("a"), F.max("line_key").alias("b")).where("a <> b")
    return halves.join(shared, "half", "left_semi").groupBy("line_key", "place").agg(
        F.bool_or(F.col("which") % 2 == 0).alias("same_start"), F.bool_or(F.col("which") % 2 == 1).alias("same_end")
    )


def _near_copies(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(line_key, place)`` of the candidates that are one word from an earlier one.

    Each line gives its own hash and one for each word left out of a half that may
    differ. Lines that replace one word by another agree with the same word left out; a
    line with a word more agrees, without it, with the whole of the other. Within such
    a group the earliest line stands for all, so the join returns at most one partner
    per hash.
    """
    by_document = candidates.groupBy("place.doc_id", "place.text_key").agg(
        F.collect_list(F.struct(*candidates.columns)).alias("found")
    )
    texts = _with_text_key(docs).select("doc_id", "text_key", "text").join(by_document.drop("doc_id"), "text_key")
    lines = stored(
        texts.select(F.split("text", "\n").alias("lines"), F.explode("found").alias("found"))
        .select("found.*", F.split(_trimmed(F.element_at("lines", F.col("found.place.at") + 1)), " ").alias("words"))
        .dropDuplicates(["line_key", "place"]),
        "near-line-candidates",
    )
    size = F.size("words")
    gaps = F.expr("sequence(if(same_end, 0, (size(words) - 1) div 2), if(same_start, size(words) - 1, size(words) div 2))")
    shortened = F.transform(
        gaps.cast("array<int>"),
        lambda k: F.struct(
            k.alias("gap"), F.xxhash64(F.concat_ws(" ", F.slice("words", 1, k), F.slice("words", k + 2, size))).alias("variant")
        ),
    )
    whole = F.array(F.struct(F.lit(WHOLE).alias("gap"), F.col("line_key").alias("variant")))
    variants = stored(lines.select("line_key", "place", F.inline(F.concat(whole, shortened))), "line-variants")
    earliest = (
        variants.groupBy("variant", "gap")
        .agg(F.min(F.struct("place", "line_key")).alias("line"), F.count("*").alias("lines"))
        .groupBy("variant")
        .agg(F.collect_list(F.struct("gap", "line")).alias("earliest"), F.sum("lines").alias("lines"))
        .where("lines > 1")
    )
    partner = F.array_min(
        F.transform(
            F.filter("earliest", lambda e: (e.gap == F.col("gap")) | (e.gap == WHOLE) | (F.col("gap") == WHOLE)),
            lambda e: e.line,
        )
    )
    pairs = (
        variants.join(earliest, "variant")
        .select("line_key", "place", partner.alias("partner"))
        .where("partner.place < place")
        .distinct()
    )
    partners = lines.select(F.struct("place", "line_key").alias("partner"), F.col("words").alias("partner_words"))
    return (
        pairs.join(lines, ["line_key", "place"])
        .join(partners, "partner")
        .where(_one_word_apart(F.col("words"), F.col("partner_words")))
        .select("line_key", "place")
        .distinct()
    )


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether the edit distance of two different lists of words is 1."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    rest_a, rest_b = (F.slice(words, differs, F.size(words) + 1) for words in (a, b))
    after_a, after_b = (F.slice(words, differs + 1, F.size(words) + 1) for words in (a, b))
    return (differs > 0) & ((after_a == after_b) | (after_a == rest_b) | (rest_a == after_b))


def _keep_lines(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` with the lines at ``places`` and those without a word."""
    kept = places.groupBy("place.doc_id", "place.text_key").agg(F.collect_list("place.at").alias("kept")).drop("doc_id")
    no_lines = F.array().cast("array<int>")
    lines = F.split("row.text", "\n")
    blank = F.filter(F.transform(lines, lambda line, at: F.when(_trimmed(line) == "", at)), lambda at: at.isNotNull())
    marked = (
        docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("text_key"))
        .join(kept, "text_key", "left")
        .select("row", lines.alias("lines"), F.array_sort(F.array_union(F.coalesce("kept", no_lines), blank)).alias("kept"))
    )
    text = F.array_join(F.transform("kept", lambda at: F.get("lines", at)), "\n")
    columns = [
        F.when(F.col("row.text").isNotNull(), text).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns
    ]
    if "removed_lines" not in docs.columns:
        columns.append(F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("removed_lines"))
    return marked.select(columns)
