"""Streaming post deduplication and account roll-up, restartable from a checkpoint.

Each micro-batch of new snapshot files is summed up as a batch query, where adaptive execution
splits large accounts, and written to ``<out>/updates/batch_id=<n>/attempt=<id>``. A batch replayed
after a failure writes another attempt, and readers take one finished attempt of each batch, so
nothing counts twice. At the end of a run all updates are merged into one state table under
``<out>/state/upto=<n>``; later reads start from there. The stream needs no state store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.operators import accounts as acc
from catfold.operators.dedupe import keep_first
from catfold.plans.inputs import three_field_labels
from catfold.session import run_dir
from catfold.sources.schemas import SCHEMAS
from catfold.sources.tables import read_table, table_path

POST_COLUMNS = [f.name for f in SCHEMAS["ig_media"].fields]
# Columns that make the choice between two versions of a post total (after the ordering).
_TIE_COLUMNS = ["acnt_id", "media_type_nm", "reels_feed_type_nm", "media_url_addr",
                "media_unq_url_addr", "tmnl_url_addr", "reg_dt", "acnt_conn_yn", "feed_share_yn",
                "cmnt_actvtn_yn"]


def post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the snapshot files of a post table. A folder is streamed as it is; a single
    file is streamed through its parent folder, filtered to that file name."""
    reader = spark.readStream.schema(SCHEMAS["ig_media"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


Combine = Callable[[DataFrame], DataFrame]


def _finished(spark: SparkSession, folder: str) -> dict[str, str]:
    """Names and paths of the completely written tables in a folder, in order of their names."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(path(folder))] if fs.exists(path(folder)) else []
    return {p.getName(): p.toString() for p in sorted(found, key=lambda p: p.getName())
            if fs.exists(path(p, "_SUCCESS"))}


def _batches(spark: SparkSession, out: str) -> dict[int, str]:
    """One finished attempt of every batch."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{out}/updates")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    attempts = {int(n.split("=")[1]): _finished(spark, f"{out}/updates/{n}") for n in names if n.startswith("batch_id=")}
    return {n: next(iter(found.values())) for n, found in attempts.items() if found}


def _current(spark: SparkSession, out: str, combine: Combine) -> tuple[DataFrame | None, int, int]:
    """The combined result so far, the last batch in the state table, and the last batch of all."""
    states = {int(n.split("=")[1]): p for n, p in _finished(spark, f"{out}/state").items()}
    upto, batches = max(states, default=-1), _batches(spark, out)
    paths = [states[upto]] if states else []
    newer = [p for n, p in sorted(batches.items()) if n > upto]
    if not paths + newer:
        return None, upto, upto
    tables = [spark.read.parquet(p) for p in paths] + ([spark.read.parquet(*newer)] if newer else [])
    rows = tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])
    return combine(rows), upto, max([upto, *batches])


def _run(stream: DataFrame, out: str, checkpoint: str, summarise: Combine, combine: Combine) -> None:
    """Process all new input, then merge the updates into the state table."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.parquet(f"{out}/updates/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    spark = stream.sparkSession
    rows, upto, last = _current(spark, out, combine)
    if last > upto:
        rows.write.parquet(f"{out}/state/upto={last}")


# ------------------------------------------------------------------ latest post versions

def _latest_versions(posts: DataFrame) -> DataFrame:
    """Each post's version with the latest collected_at, then (year, week), then the larger
    caption (NULL lowest), then the larger remaining columns."""
    order = ["collected_at", "year", "week", "media_cn", *_TIE_COLUMNS]
    return keep_first(posts.where("media_id is not null"), ["media_id"], [F.desc_nulls_last(c) for c in order])


def run_post_dedupe(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every new snapshot file under ``source`` and stop (restartable)."""
    _run(post_stream(spark, source, max_files_per_trigger), out, checkpoint, _latest_versions, _latest_versions)


def read_post_dedupe(spark: SparkSession, out: str) -> DataFrame:
    rows = _current(spark, out, _latest_versions)[0]
    return spark.createDataFrame([], SCHEMAS["ig_media"]) if rows is None else rows.select(*POST_COLUMNS)


def streaming_post_dedupe(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest collected version of every post, kept by a checkpointed stream over the post
    snapshot files."""
    out = out or run_dir(spark, "stream_post_dedupe")
    run_post_dedupe(spark, table_path(root, "ig_media"), out, f"{out}/_checkpoint")
    return read_post_dedupe(spark, out)


# ------------------------------------------------------------------ account roll-up

VOTE_SCHEMA = "acnt_id string, acnt_nm string, label string, votes bigint"


def _vote_totals(votes: DataFrame) -> DataFrame:
    return votes.groupBy("acnt_id", "acnt_nm", "label").agg(F.sum("votes").alias("votes"))


def run_account_votes(spark: SparkSession, root: str, source: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Stream post snapshots into per-(acnt_id, acnt_nm, label) vote totals.

    A batch's posts are counted per account, week and label before they meet the account's
    profiles of that week, so an account with most of the posts is down to a few rows by then.
    A row without a label and with no vote tells that the account has posts.
    """
    static = run_dir(spark, "stream_static_tables")
    week = ("year", "week")
    (acc.handle_factor(read_table(spark, root, "ig_profiles").where("acnt_id is not null"), week)
     .write.parquet(f"{static}/handles"))
    three_field_labels(spark, root).write.parquet(f"{static}/labels")

    def votes(batch: DataFrame) -> DataFrame:
        session = batch.sparkSession
        posts = batch.where("acnt_id is not null")
        labels = acc.label_factor(posts, session.read.parquet(f"{static}/labels"), week)
        cast = acc.votes_from_factors(session.read.parquet(f"{static}/handles"), labels, week)
        seen = posts.select("acnt_id").distinct().selectExpr(
            "acnt_id", "cast(null as string) as acnt_nm", "cast(null as string) as label", "0L as votes")
        return _vote_totals(cast.select("acnt_id", "acnt_nm", "label", "votes").unionByName(seen))

    _run(post_stream(spark, source, max_files_per_trigger), out, checkpoint, votes, _vote_totals)


def read_account_rollup(spark: SparkSession, root: str, out: str) -> DataFrame:
    totals = _current(spark, out, _vote_totals)[0]
    if totals is None:
        totals = spark.createDataFrame([], VOTE_SCHEMA)
    smallest = (read_table(spark, root, "ig_profiles").where("acnt_id is not null")
                .groupBy("acnt_id").agg(F.min("acnt_nm").alias("acnt_nm")))
    return acc.rollup_from_votes(totals.where("label is not null"), totals.select("acnt_id").distinct(), smallest)


def streaming_account_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Main and top-three categories per account from a checkpointed stream of post
    snapshots, with profiles and stored predictions as static tables."""
    out = out or run_dir(spark, "stream_account_rollup")
    run_account_votes(spark, root, table_path(root, "ig_media"), out, f"{out}/_checkpoint")
    return read_account_rollup(spark, root, out)
