"""Table access under one root folder holding ``<name>.parquet`` datasets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.sources.schemas import SCHEMAS
from catfold.taxonomy import Taxonomy


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, columns pruned by Catalyst)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_taxonomy(spark: SparkSession, root: str) -> Taxonomy:
    return Taxonomy.from_table(read_table(spark, root, "categories"))


def iso_week(day: dt.date) -> tuple[int, int]:
    """ISO-8601 (year, week) of a date: weeks start on Monday, week 1 holds the first Thursday."""
    y, w, _ = day.isocalendar()
    return int(y), int(w)


def week_monday(year: int, week: int) -> dt.date:
    return dt.date.fromisocalendar(year, week, 1)


def as_date(value: dt.date | dt.datetime | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def week_filter(as_of: dt.date | str) -> Column:
    """Predicate on the (year, week) partition columns; pushed down to the scan."""
    y, w = iso_week(as_date(as_of))
    return (F.col("year") == F.lit(y)) & (F.col("week") == F.lit(w))


def read_week(spark: SparkSession, root: str, name: str, as_of: dt.date | str) -> DataFrame:
    """The rows of a snapshot table filed under the ISO week that contains ``as_of``."""
    return read_table(spark, root, name).where(week_filter(as_of))


def listed_weeks(spark: SparkSession, path: str) -> list[tuple[int, int]] | None:
    """(year, week) partitions of a Hive-partitioned table folder (``year=Y/week=W``), read
    from the folder names alone; None when the table is not laid out that way."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return None
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/year=*/week=*"))
    if not statuses:
        return None
    weeks = set()
    for st in statuses:
        if st.isDirectory():
            week = st.getPath()
            weeks.add((int(week.getParent().getName().split("=", 1)[1]), int(week.getName().split("=", 1)[1])))
    return sorted(weeks)


def snapshot_weeks(spark: SparkSession, root: str, name: str = "ig_media") -> list[tuple[int, int]]:
    """Distinct (year, week) partitions of a snapshot table, oldest first.

    A partitioned table is answered from its folder listing; otherwise only the two
    partition columns are read. Either way the result has one row per week.
    """
    listed = listed_weeks(spark, table_path(root, name))
    if listed is not None:
        return listed
    rows = (read_table(spark, root, name).select("year", "week").distinct()
            .orderBy("year", "week").collect())
    return [(r["year"], r["week"]) for r in rows]


def latest_week_monday(spark: SparkSession, root: str, name: str = "ig_media") -> dt.date:
    """Monday of the newest snapshot week: the default run date of the weekly jobs."""
    listed = listed_weeks(spark, table_path(root, name))
    if listed:
        return week_monday(*listed[-1])
    row = (read_table(spark, root, name)
           .agg(F.max(F.struct("year", "week")).alias("w")).collect()[0]["w"])
    if row is None:
        raise ValueError(f"{name} has no snapshot weeks")
    return week_monday(row["year"], row["week"])


def resolve_as_of(spark: SparkSession, root: str, as_of: dt.date | str | None) -> dt.date:
    return latest_week_monday(spark, root) if as_of is None else as_date(as_of)
