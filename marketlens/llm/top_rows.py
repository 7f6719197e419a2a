"""The first rows of many groups, as tasks and as a whole cluster find them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

SHARES = 64


def first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, equal scores by smaller id."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    rank = np.arange(len(ordered)) - np.repeat(starts, np.diff(starts, append=len(ordered)))
    return order[rank < k]


def best_rows(rows: DataFrame, groups: list[str], score: str, id_column: str, k: int) -> DataFrame:
    """``rows`` of the ``k`` highest scores of each group with their ``rank``, equal scores by smaller id.

    Each group is first ranked in shares, so one that every task adds to does not come
    to a single task whole.
    """
    order = [F.col(score).desc(), F.col(id_column)]
    share = F.pmod(F.xxhash64(id_column), F.lit(SHARES))
    for keys in ([*groups, share], groups):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn("rank", rank).where(F.col("rank") <= k)
    return rows
