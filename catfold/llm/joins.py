"""Joins that stay even when single keys hold a large share of all rows, and names that clash with none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most keys that are ever broadcast.
HOT_KEYS = 10_000


def join_by_weight(rows: DataFrame, keys: DataFrame, on: str, weight: str, hot_keys: int = HOT_KEYS) -> DataFrame:
    """``rows`` inner-joined with ``keys``, which has each value of ``on`` once, and in ``weight``
    (a whole number above 0) about how many rows match it.

    A key with more than its part in ``hot_keys`` of the total weight is broadcast, and its rows stay where they
    are; there can't be more such keys than ``hot_keys``. The others are shuffled. Both inputs
    are read several times, so they should be stored tables.
    """
    total = keys.agg(F.sum(weight)).first()[0] or 0
    hot = F.col(weight) > total / hot_keys
    few = keys.where(hot)
    return (rows.join(F.broadcast(few), on)
            .unionByName(rows.join(F.broadcast(few.select(on)), on, "left_anti").join(keys.where(~hot).hint("merge"), on)))


def free_prefix(rows: DataFrame) -> str:
    """Underscores that no column of ``rows`` begins with."""
    return "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in rows.columns), default=0))
