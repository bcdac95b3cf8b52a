"""Lake-wide post jobs: cleaning, length filters, audits, per-week counts and profiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from catfold.functions.text import WHITESPACE, clean_text, has_clean_text
from catfold.operators.accounts import conform
from catfold.plans.inputs import weeks_filter
from catfold.session import run_dir
from catfold.sources.fs import fill_once, write_text
from catfold.sources.schemas import SCHEMAS
from catfold.sources.snapshots import read_snapshots, write_readable
from catfold.sources.tables import read_table, read_week, resolve_as_of, table_path


def _both_sources(spark: SparkSession, root: str) -> DataFrame:
    lake = read_table(spark, root, "ig_media").select(F.lit("lake").alias("source"), "media_id",
                                                      "acnt_id", "media_cn")
    db = read_table(spark, root, "conn_media").select(
        F.lit("db").alias("source"), "media_id", F.col("acnt_id").cast("string"), "media_cn")
    return lake.unionByName(db)


def clean_captions(spark: SparkSession, root: str) -> DataFrame:
    """Every lake and database post with its cleaned caption, repeats kept."""
    return _both_sources(spark, root).select(
        "source", "media_id", clean_text("media_cn").alias("media_cn_cleaned"))


def caption_min_length(spark: SparkSession, root: str, min_chars: int = 7) -> DataFrame:
    """Lake posts whose cleaned caption has at least ``min_chars`` characters."""
    cleaned = read_table(spark, root, "ig_media").select(
        "media_id", "acnt_id", clean_text("media_cn").alias("media_cn_cleaned"))
    return (cleaned.withColumn("n_chars", F.length("media_cn_cleaned").cast("int"))
            .where(F.col("n_chars") >= min_chars))


def leftover_url_audit(spark: SparkSession, root: str, needle: str = "http") -> DataFrame:
    """Distinct posts whose cleaned caption still contains the letters of a link."""
    return (clean_captions(spark, root).where(F.col("media_cn_cleaned").contains(needle))
            .distinct())


def distinct_account_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot week: exact distinct profile accounts, posting accounts and posts."""
    prof = read_table(spark, root, "ig_profiles").groupBy("year", "week").agg(
        F.count_distinct("acnt_id").alias("profile_accounts"))
    posts = read_table(spark, root, "ig_media").groupBy("year", "week").agg(
        F.count_distinct("acnt_id").alias("post_accounts"),
        F.count_distinct("media_id").alias("posts"))
    j = prof.join(posts, ["year", "week"], "full")
    return j.select("year", "week",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("profile_accounts", "post_accounts", "posts")])


def approx_distinct_accounts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per snapshot week: HyperLogLog++ estimates of posting accounts and posts.

    The sketches merge across partitions, so the estimate does not depend on partitioning;
    ``rsd`` 0.01 keeps every estimate well inside 5% of the exact count.
    """
    return read_table(spark, root, "ig_media").groupBy("year", "week").agg(
        F.approx_count_distinct("acnt_id", rsd).alias("post_accounts"),
        F.approx_count_distinct("media_id", rsd).alias("posts"))


def approx_caption_length_quantiles(spark: SparkSession, root: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of non-empty cleaned caption lengths (Greenwald-Khanna
    sketches merged across partitions; relative rank error about 1 / ``accuracy``)."""
    lengths = (read_table(spark, root, "ig_media").where(has_clean_text("media_cn"))
               .select(F.length(clean_text("media_cn")).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return lengths.agg(q.alias("q")).select(
        *[F.col("q")[i].cast("int").alias(c) for i, c in enumerate(("p50", "p90", "p99"))])


def data_profile_report(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Per column of the week's post snapshot: rows, non-null, blank strings, distinct values.

    One aggregate pass computes every column's counts; the wide result row is then turned
    into one row per column with ``stack``.
    """
    df = read_week(spark, root, "ig_media", resolve_as_of(spark, root, as_of))
    fields = SCHEMAS["ig_media"].fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"{f.name}__nn"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c.rlike(f"^[{WHITESPACE}]*$")).alias(f"{f.name}__blank"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"{f.name}__blank"))
        has_null = F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
        aggs.append((F.count_distinct(c) + has_null).alias(f"{f.name}__dv"))
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{f.name}', `{f.name}__nn`, `{f.name}__blank`, `{f.name}__dv`" for f in fields)
    return wide.selectExpr(
        f"stack({len(fields)}, {parts}) AS (column_name, non_null, blank, distinct_values)",
        "_rows AS rows",
    ).select("column_name", "rows", F.col("non_null").cast("bigint"),
             F.col("blank").cast("bigint"), F.col("distinct_values").cast("bigint"))


def snapshot_ingest(spark: SparkSession, root: str | Sequence[str],
                    weeks: Sequence[tuple[int, int]] | None = None, out: str | None = None) -> DataFrame:
    """Copy chosen ISO weeks of the lake snapshots into week-partitioned tables.

    ``root`` may be several folders, whose snapshots are read as one. ``out`` becomes a table
    root (``<out>/<name>.parquet/year=Y/week=W``) that every job can read, with week reads
    pruned to their partition. All weeks of both tables are copied by default; weeks without
    rows are skipped. Damaged files are left out whole and listed in ``<out>/_unreadable.txt``.
    Returns the rows written per source and week, read back from the written tables. ``out`` appears
    once it is complete; a repeated run leaves it as it is.
    """
    out = out or run_dir(spark, "snapshot_ingest")
    roots = [root] if isinstance(root, str) else list(root)
    wanted = F.lit(True) if weeks is None else weeks_filter(weeks)
    names = ("ig_profiles", "ig_media")

    def fill(folder: str) -> None:
        damaged: list[str] = []
        for name in names:
            for source in roots:
                damaged += write_readable(
                    spark, table_path(source, name), SCHEMAS[name],
                    lambda rows, to=table_path(folder, name): rows.where(wanted).write.mode("append").partitionBy("year", "week").parquet(to))
        write_text(spark, f"{folder}/_unreadable.txt", "\n".join(damaged))

    fill_once(spark, out, ["snapshots", roots, weeks], fill)
    counts = spark.createDataFrame([], "source string, year int, week int, rows bigint")
    for name in names:
        written = read_snapshots(spark, table_path(out, name), SCHEMAS[name])
        if written is not None:
            counts = counts.unionByName(written.groupBy("year", "week").agg(F.count("*").alias("rows"))
                                        .withColumn("source", F.lit(name)))
    return counts


def merge_crawl_sources(spark: SparkSession, sources: dict[str, str], out: str | None = None) -> DataFrame:
    """Post snapshots of several crawl sources, given as name and folder, as one table.

    Columns match by name and take the declared types; a source may lack some, hold more, or
    have no file at all. Every row stays, with its ``source``. Damaged files are left out whole
    and listed in ``<out>/_unreadable.txt``. ``out`` appears once it is complete; a repeated run leaves
    it as it is.
    """
    out = out or run_dir(spark, "merged_snapshots")
    schema = SCHEMAS["ig_media"]

    def fill(folder: str) -> None:
        damaged: list[str] = []
        for name, source in sources.items():
            damaged += write_readable(
                spark, source, None,
                lambda rows, name=name: conform(rows, schema).select(F.lit(name).alias("source"), "*")
                .write.mode("append").parquet(f"{folder}/posts"))
        write_text(spark, f"{folder}/_unreadable.txt", "\n".join(damaged))

    fill_once(spark, out, ["crawl sources", sources], fill)
    columns = StructType([StructField("source", StringType()), *schema.fields])
    merged = read_snapshots(spark, f"{out}/posts", columns)
    return spark.createDataFrame([], columns) if merged is None else merged
