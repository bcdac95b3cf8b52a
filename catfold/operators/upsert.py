"""Keyed merge of a run's rows into a table, and what happened to every key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTION = "action"
INSERTED, UPDATED, UNCHANGED = "inserted", "updated", "unchanged"


def merge_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """``target`` with the rows of ``updates`` put in by ``key``; both hold one row per key.

    A key in both takes every column from the update, NULLs included. Updates read from
    written files have a known size, so Spark broadcasts their keys if they are small and the
    target is then read once without a shuffle.
    """
    untouched = target.join(updates.select(key), key, "left_anti")
    return untouched.select(*target.columns).unionByName(updates.select(*target.columns))


def merge_actions(target: DataFrame, updates: DataFrame, key: str, earlier: DataFrame | None = None) -> DataFrame:
    """``key`` and ``action`` of every touched key: 'inserted' if ``target`` lacks it, else 'updated'.

    With the actions of ``earlier`` merges of the same sequence, the result tells what happened
    since the start of the sequence.
    """
    known = target.join(updates.select(key), key, "left_semi").select(key, F.lit(UPDATED).alias(ACTION))
    new = updates.select(key).join(known, key, "left").select(key, F.coalesce(ACTION, F.lit(INSERTED)).alias(ACTION))
    if earlier is None:
        return new
    return (earlier.select(key, ACTION).unionByName(new).groupBy(key)
            .agg(F.min(ACTION).alias(ACTION)))  # 'inserted' comes before 'updated'


def with_actions(table: DataFrame, actions: DataFrame | None, key: str) -> DataFrame:
    """The table's rows with their ``action``; untouched rows are 'unchanged'."""
    if actions is None:
        return table.withColumn(ACTION, F.lit(UNCHANGED))
    return table.join(actions, key, "left").withColumn(ACTION, F.coalesce(ACTION, F.lit(UNCHANGED)))
