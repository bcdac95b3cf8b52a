"""Corpus steps: annotator replies, reviews, label repair, deduplication, splits, indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catfold.functions.labels import clean_label, parse_labels, primary_label, remap_label
from catfold.functions.text import WHITESPACE, is_blank, strip_whitespace
from catfold.operators.dedupe import keep_first
from catfold.taxonomy import DEFAULT_CATEGORY, OTHER_LABEL


def fold_other(c: Column) -> Column:
    """'other' folded into 'daily life'."""
    return F.when(c == OTHER_LABEL, F.lit(DEFAULT_CATEGORY)).otherwise(c)


def parsed_replies(replies: DataFrame) -> DataFrame:
    parsed = replies.select("reply_id", "media_id", parse_labels("reply").alias("label_list"))
    return parsed.withColumn("primary_label", primary_label("label_list"))


def _with_repair(df: DataFrame, primary: str = "primary_label") -> DataFrame:
    """Add clean_label and repaired_label. Each step is its own column: the rules read
    their input many times, so they must read a computed column, not re-run the parsing."""
    return (df.withColumn("clean_label", clean_label(primary))
            .withColumn("repaired_label", remap_label("clean_label")))


def repaired_replies(replies: DataFrame) -> DataFrame:
    return _with_repair(parsed_replies(replies)).select(
        "reply_id", "media_id", "primary_label", "clean_label", "repaired_label")


def usable_reply() -> Column:
    """Whether a reply answers its request: no error, and more than white space. 'Unknown' does."""
    return F.col("error").isNull() & (F.coalesce(strip_whitespace("reply"), F.lit("")) != "")


def latest_reply(replies: DataFrame) -> DataFrame:
    """Each post's latest reply (requested_at, then reply_id), parsed and repaired."""
    last = keep_first(replies, ["media_id"], [F.desc("requested_at"), F.desc("reply_id")])
    return _with_repair(parsed_replies(last)).select("media_id", "label_list", "repaired_label")


def reviewed(reviews: DataFrame) -> DataFrame:
    """Per post: the latest review's label (reviewed_at, then review_id), stripped, with
    'other' folded into 'daily life', and the number of reviews."""
    agg = reviews.groupBy("media_id").agg(
        F.max(F.struct("reviewed_at", "review_id", "revised_label")).alias("_last"),
        F.count(F.lit(1)).alias("reviews"))
    return agg.select("media_id", fold_other(strip_whitespace("_last.revised_label")).alias("reviewed_label"),
                      "reviews")


def latest_posts(posts: DataFrame) -> DataFrame:
    """One lake row per media_id: latest collected_at, then largest (year, week); remaining
    ties go to the largest caption, then the smallest account id, so the pick is total."""
    return keep_first(posts, ["media_id"],
                      [F.desc_nulls_last("collected_at"), F.desc("year"), F.desc("week"),
                       F.desc_nulls_last("media_cn"), F.asc_nulls_first("acnt_id")])


def distinct_captions(posts: DataFrame) -> DataFrame:
    """One post per raw caption: the smallest media_id."""
    return keep_first(posts, ["media_cn"], [F.asc("media_id")])


def md5_order(key: str, seed: int = 42) -> Column:
    """Seeded hash order of a key: lower-case hex MD5 of '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2,
                     seed: int = 42, bucket_digits: int = 4) -> DataFrame:
    """Exact per-class split: round-half-up ``test_share * n`` rows with the smallest seeded
    hash of ``key`` (ties to the smallest key) go to 'test', the rest to 'train'.

    No class is ranked in one task. Rows are numbered only within (class, hash bucket),
    where the bucket is the first ``bucket_digits`` hex digits of the hash; a small table of
    per-bucket counts gives each bucket's offset within its class.
    """
    h = md5_order(key, seed)
    rows = df.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, bucket_digits))
    counts = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    cls = Window.partitionBy(label)
    offsets = counts.select(
        label, "_b",
        (F.sum("_cnt").over(cls.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
        F.sum("_cnt").over(cls).alias("_n"))
    offsets = offsets.withColumn("_before", F.coalesce("_before", F.lit(0)))
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = rows.join(offsets, [label, "_b"]).withColumn("_r", F.row_number().over(within))
    n_test = F.floor(F.col("_n") * F.lit(test_share) + F.lit(0.5))
    split = F.when(F.col("_before") + F.col("_r") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_h", "_b", "_cnt", "_before", "_n", "_r")


def row_index(df: DataFrame, order: Sequence[Column], name: str = "row_id") -> DataFrame:
    """Number rows from 0 in a total order without pulling them into one task.

    The frame is range-partitioned by the sort and checkpointed (so both uses below see the
    same partitions). Each partition's row count is one small row; a row's index is its
    partition's offset plus its position inside the partition.
    """
    srt = (df.orderBy(*order)
           .withColumn("_pid", F.spark_partition_id())
           .withColumn("_mid", F.monotonically_increasing_id())
           .checkpoint(eager=True))
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = srt.groupBy("_pid").agg(F.count(F.lit(1)).alias("_sz"))
    offs = sizes.select("_pid", (F.sum("_sz").over(Window.orderBy("_pid")) - F.col("_sz")).alias("_off"))
    # One row per partition: the offsets table is bounded by the partition count.
    return (srt.join(F.broadcast(offs), "_pid")
            .withColumn(name, (F.col("_off") + pos).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def word_pieces(c: Column | str) -> Column:
    """Number of whitespace-separated pieces (Python's str.split() without arguments)."""
    x = strip_whitespace(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")))
    return F.when(x == "", F.lit(0)).otherwise(F.size(F.split(x, f"[{WHITESPACE}]+")))


def explode_generated(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """One row per non-blank line of a generated reply, numbered from 1, with leading '-'
    and spaces removed and the rest trimmed (a line of only dashes gives '')."""
    lines = df.select(id_col, F.posexplode(F.split(F.col(text_col), "\n")).alias("_pos", "_line"))
    return lines.where(~is_blank("_line")).select(
        id_col, (F.col("_pos") + 1).cast("int").alias("line_no"),
        strip_whitespace(F.regexp_replace("_line", "^[- ]+", "")).alias("text"))
