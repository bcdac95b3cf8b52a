"""Jobs over the whole history of snapshot weeks: accounts kept from week to week, and rows filed late."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.plans.inputs import weeks_filter
from catfold.session import run_dir
from catfold.sources.fs import fill_once
from catfold.sources.snapshots import read_snapshots
from catfold.sources.tables import read_table, snapshot_weeks, table_path

#: A weekly summary holds up to 2^16 account hashes (half a megabyte). It is exact up to there; beyond,
#: estimates are off by about 0.4 %, and by 1.2 % of the accounts if the other week is ten times larger.
SUMMARY_BITS = 16
SUMMARY = "accounts binary, year int, week int"


def _summarise_new_weeks(spark: SparkSession, root: str, store: str) -> None:
    """Adds a Theta sketch of the posting accounts for every week that ``store`` lacks."""
    stored = read_snapshots(spark, store, SUMMARY)
    done = set() if stored is None else {(r["year"], r["week"]) for r in stored.select("year", "week").collect()}
    missing = [w for w in snapshot_weeks(spark, root) if w not in done]
    if missing:
        # A sketch passes over empty texts, hence the prefix.
        account = F.concat(F.lit("="), "acnt_id")
        (read_table(spark, root, "ig_media").where(weeks_filter(missing)).groupBy("year", "week")
         .agg(F.theta_sketch_agg(account, SUMMARY_BITS).alias("accounts"))
         .write.mode("append").partitionBy("year", "week").parquet(store))


def account_retention(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """For each pair of snapshot weeks, about how many accounts posted in the earlier one and how
    many of them post in the later one as well.

    ``store`` keeps one small summary per week. A week is summarised once, so run the job
    when its snapshot is complete; later runs read the posts of new weeks only.
    """
    store = store or run_dir(spark, "account_summaries")
    _summarise_new_weeks(spark, root, store)
    summaries = read_snapshots(spark, store, SUMMARY)
    columns = "from_year int, from_week int, to_year int, to_week int"
    pairs = spark.createDataFrame([(*a, *b) for a, b in combinations(snapshot_weeks(spark, root), 2)], columns)
    if summaries is None:
        return pairs.selectExpr("*", "0L as accounts", "0L as kept")
    side = lambda name: summaries.select(F.col("year").alias(f"{name}_year"), F.col("week").alias(f"{name}_week"),
                                         F.col("accounts").alias(f"{name}_accounts"))
    return (pairs.join(side("from"), ["from_year", "from_week"]).join(side("to"), ["to_year", "to_week"])
            .select("from_year", "from_week", "to_year", "to_week",
                    F.theta_sketch_estimate("from_accounts").alias("accounts"),
                    F.theta_sketch_estimate(F.theta_intersection("from_accounts", "to_accounts")).alias("kept")))


def _collected_week() -> tuple[Column, Column]:
    """ISO year and week of ``collected_at`` in UTC; rows without it stay where they are filed."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("collected_at") / 86400).cast("int"))
    return (F.coalesce(F.extract(F.lit("YEAROFWEEK"), day), "year").cast("int"),
            F.coalesce(F.weekofyear(day), "week").cast("int"))


def late_snapshot_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes both snapshot tables anew with every row filed under the week it was collected in.

    ``out`` becomes a table root (``<out>/<name>.parquet/year=Y/week=W``) that appears once both
    tables are complete; the old ones stay as they are. Returns per source and week how many
    rows were there, left, came and are there now. A repeated run leaves a finished ``out`` as it is.
    """
    out = out or run_dir(spark, "repaired_snapshots")
    names = ("ig_profiles", "ig_media")
    year, week = _collected_week()

    def fill(folder: str) -> None:
        for name in names:
            rows = read_table(spark, root, name)
            (rows.groupBy("year", "week", year.alias("to_year"), week.alias("to_week")).agg(F.count("*").alias("rows"))
             .write.parquet(f"{folder}/moves/source={name}"))
            late = (F.col("year") != year) | (F.col("week") != week)
            # Rows in their place are copied without a shuffle; only the late ones are gathered by week.
            moved = rows.where(late).withColumns({"year": year, "week": week}).hint("rebalance", "year", "week")
            rows.where(~late).unionByName(moved).write.partitionBy("year", "week").parquet(table_path(folder, name))

    fill_once(spark, out, ["late snapshots", root], fill)
    moves = spark.read.schema("year int, week int, to_year int, to_week int, rows long, source string").parquet(f"{out}/moves")
    stays = (F.col("year") == F.col("to_year")) & (F.col("week") == F.col("to_week"))
    none, n, away = F.lit(0), F.col("rows"), F.when(stays, 0).otherwise(F.col("rows"))
    tally = lambda y, w, *values: moves.select("source", F.col(y).alias("year"), F.col(w).alias("week"),
                                               *[v.alias(c) for v, c in zip(values, COUNTS)])
    counts = tally("year", "week", n, away, none, none).unionByName(tally("to_year", "to_week", none, none, away, none))
    for name in names:
        written = read_snapshots(spark, table_path(out, name), read_table(spark, root, name).schema)
        if written is not None:
            counts = counts.unionByName(written.groupBy("year", "week").agg(F.count("*").alias("rows_after")).select(
                F.lit(name).alias("source"), "year", "week", *[none.alias(c) for c in COUNTS[:3]], "rows_after"))
    return counts.groupBy("source", "year", "week").agg(*[F.sum(c).alias(c) for c in COUNTS])


COUNTS = ("rows_before", "moved_out", "moved_in", "rows_after")
