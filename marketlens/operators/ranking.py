"""Exact and approximate quantile tiles over all rows without a single-task sort.

``ntile(k).over(Window.orderBy(...))`` has no partition key, so Spark moves every
row to one task. :func:`exact_ntile` instead range-partitions the rows on the
ordering, stores that layout reliably (``checkpoint``), and turns each row's
position inside its partition plus the row counts of the partitions before it
into a global rank. :func:`approx_ntile` needs no ordering at all: it places the
tile boundaries with quantile sketches and counts, then scores rows in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.workspace import ensure_checkpoint_dir

_POSITION_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its low 33 bits


def _sort_keys(value: str, key: str) -> list[Column]:
    return [F.col(value).asc_nulls_first(), F.col(key).asc()]


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based rank, matching SQL ``NTILE``.

    With ``total = tiles × b + e`` the first ``e`` tiles hold ``b + 1`` rows and the
    rest ``b``.
    """
    b = F.floor(total / F.lit(tiles)).cast("long")
    e = (total - b * F.lit(tiles)).cast("long")
    cut = e * (b + F.lit(1))
    big = F.floor((rank - F.lit(1)) / (b + F.lit(1))).cast("long") + F.lit(1)
    small = e + F.floor(F.try_divide(rank - F.lit(1) - cut, b)).cast("long") + F.lit(1)
    return F.when(rank <= cut, big).otherwise(small).cast("long")


def exact_ntile(
    df: DataFrame, value: str, key: str, out: str, tiles: int = 5
) -> DataFrame:
    """Add ``out``: the tile of each row ordered by (``value`` NULLs first, ``key``).

    ``key`` must be unique. The ordering is range-partitioned, so heavy ties in
    ``value`` are spread by ``key``. The partitioned rows are checkpointed because
    range bounds are sampled and could differ between evaluations; positions and
    partition counts then come from the same stored layout. Only one row per
    partition (its count) is broadcast back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = _sort_keys(value, key)
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    positioned = laid_out.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS))).alias("_pos"),
    )
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    ranked = positioned.join(F.broadcast(offsets), "_part")
    rank = F.col("_offset") + F.col("_pos") + F.lit(1)
    return ranked.withColumn(out, tile_of_rank(rank, F.col("_total"), tiles)).drop(
        "_part", "_pos", "_offset", "_total"
    )


def _id_number(key: Column, skip: int) -> Column:
    """Order-preserving number from six characters of ``key`` after its first ``skip``.

    Spark compares text by its UTF-8 bytes, so the bytes read as one unsigned
    number (48 bits, exact in a double) order like the text itself.
    """
    digits = F.rpad(F.hex(F.substring(key, skip + 1, 6)), 12, "0")
    return F.conv(digits, 16, 10).cast("decimal(20,0)").cast("double")


def _common_prefix(a: str | None, b: str | None) -> int:
    if a is None or b is None:
        return 0
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def approx_ntile(
    df: DataFrame,
    value: str,
    key: str,
    out: str,
    tiles: int = 5,
    accuracy: int = 20_000,
) -> DataFrame:
    """Add ``out``: a tile from approximate boundaries on (``value`` NULLs first, ``key``).

    One column of :func:`approx_ntiles`.
    """
    return approx_ntiles(df, [(value, out)], key, tiles, accuracy)


def approx_ntiles(
    df: DataFrame,
    columns: list[tuple[str, str]],
    key: str,
    tiles: int = 5,
    accuracy: int = 20_000,
) -> DataFrame:
    """Add one tile column per ``(value, out)`` pair, each ordered by (value NULLs first, ``key``).

    Aggregate passes over the rows, shared by all columns, and no sort: the row
    count; sketched quantiles of each value at the tile cut positions; exact counts
    of rows below and at each boundary value, with the smallest and largest key of
    its tie group. Where a boundary falls inside a tie, a quantile of the key is
    sketched in the same way, six characters at a time after the prefix that the
    tied keys share, until no tie is left. A row's tile is one plus the number of
    boundaries before it, so tiles never decrease along the ordering. With
    ``accuracy`` A each boundary is within about 2/A of the rows of its exact
    position.
    """
    lowest = F.lit(-1.7976931348623157e308)
    sortable = [f"_v{j}" for j in range(len(columns))]
    base = df.select(
        "*",
        *[
            F.coalesce(F.col(v).cast("double"), lowest).alias(c)
            for (v, _), c in zip(columns, sortable)
        ],
    )

    total = base.count()
    if total == 0:
        return df.select("*", *[F.lit(None).cast("long").alias(out) for _, out in columns])
    b, e = divmod(total, tiles)
    cuts = [k * (b + 1) if k <= e else e * (b + 1) + (k - e) * b for k in range(1, tiles)]
    fracs = [min(1.0, max(0.0, c / total)) for c in cuts]
    sketched = base.agg(
        *[F.percentile_approx(c, fracs, accuracy).alias(c) for c in sortable]
    ).first()
    bounds = {c: sketched[c] for c in sortable}

    def in_group(c: str, v: float) -> Column:
        return F.col(c) == F.lit(v)

    groups = [(c, i, v) for c in sortable for i, v in enumerate(bounds[c])]
    tallies = base.agg(
        *[F.count_if(F.col(c) < F.lit(v)).alias(f"lt{c}_{i}") for c, i, v in groups],
        *[F.count_if(in_group(c, v)).alias(f"eq{c}_{i}") for c, i, v in groups],
        *[F.min(F.when(in_group(c, v), F.col(key))).alias(f"lo{c}_{i}") for c, i, v in groups],
        *[F.max(F.when(in_group(c, v), F.col(key))).alias(f"hi{c}_{i}") for c, i, v in groups],
    ).first()
    passed = {(c, i): F.col(c) > F.lit(v) for c, i, v in groups}
    tied = {(c, i): in_group(c, v) for c, i, v in groups}
    before = {(c, i): cuts[i] - tallies[f"lt{c}_{i}"] for c, i, _ in groups}
    while ties := [
        (g, tallies[f"eq{g[0]}_{g[1]}"], _common_prefix(*(tallies[f"{end}{g[0]}_{g[1]}"] for end in ("lo", "hi"))))
        for g in tied
        if 0 < before[g] < tallies[f"eq{g[0]}_{g[1]}"]
        and tallies[f"lo{g[0]}_{g[1]}"] != tallies[f"hi{g[0]}_{g[1]}"]
    ]:
        numbers = {g: _id_number(F.col(key), skip) for g, _, skip in ties}
        found = base.agg(
            *[
                F.percentile_approx(F.when(tied[g], numbers[g]), F.lit(before[g] / size), accuracy).alias(f"id{g[0]}_{g[1]}")
                for g, size, _ in ties
            ]
        ).first()
        here = {}
        for g, _, _ in ties:
            bound = F.lit(found[f"id{g[0]}_{g[1]}"])
            here[g] = (tied[g] & (numbers[g] < bound), tied[g] & (numbers[g] == bound))
            passed[g] = passed[g] | (tied[g] & (numbers[g] > bound))
        tallies = base.agg(
            *[F.count_if(low).alias(f"lt{c}_{i}") for (c, i), (low, _) in here.items()],
            *[F.count_if(same).alias(f"eq{c}_{i}") for (c, i), (_, same) in here.items()],
            *[F.min(F.when(same, F.col(key))).alias(f"lo{c}_{i}") for (c, i), (_, same) in here.items()],
            *[F.max(F.when(same, F.col(key))).alias(f"hi{c}_{i}") for (c, i), (_, same) in here.items()],
        ).first()
        before = {g: before[g] - tallies[f"lt{g[0]}_{g[1]}"] for g in here}
        tied = {g: same for g, (_, same) in here.items()}
    scored = []
    for (_, out), c in zip(columns, sortable):
        boundaries = [F.when(passed[c, i], 1).otherwise(0) for i in range(len(bounds[c]))]
        scored.append(sum(boundaries, F.lit(1)).cast("long").alias(out))
    return base.select("*", *scored).drop(*sortable)
