"""Keep-first deduplication with an explicit total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_rank"


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order``.

    ``row_number() = 1`` lets Catalyst insert a partial group limit before the shuffle
    (WindowGroupLimit), so repeated keys are cut down map-side and a hot key never ships all
    of its copies to one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def top_k(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per key under ``order``, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
