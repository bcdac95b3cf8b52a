"""Shared inputs of the weekly jobs: the week's snapshots stacked with the database tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.operators import accounts as acc
from catfold.operators.predictions import post_labels, post_predictions
from catfold.sources.tables import iso_week, read_table, read_taxonomy, resolve_as_of

Week = tuple[int, int]
BY_WEEK = ("year", "week")


def weeks_filter(weeks: Sequence[Week]) -> Column:
    """Predicate selecting the given (year, week) partitions; pushed down to the scan. No week
    selects nothing."""
    return reduce(lambda a, b: a | b, [(F.col("year") == y) & (F.col("week") == w) for y, w in weeks], F.lit(False))


def week_inputs(spark: SparkSession, root: str, as_of: dt.date | str | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """(profiles, posts) of one ISO week: lake rows of that week stacked with the whole
    database tables, ids as text, NULL ids dropped."""
    day = resolve_as_of(spark, root, as_of)
    wf = weeks_filter([iso_week(day)])
    profiles = acc.unify_profiles(read_table(spark, root, "ig_profiles").where(wf),
                                  read_table(spark, root, "conn_profiles"))
    posts = acc.unify_posts(read_table(spark, root, "ig_media").where(wf),
                            read_table(spark, root, "conn_media"))
    return profiles, posts


def three_field_predictions(spark: SparkSession, root: str, model_nm: str = "three_field",
                            posts: DataFrame | None = None) -> DataFrame:
    """One prediction per post of the chosen stored model. With ``posts``, score rows are
    first cut to those posts (a semi join on media_id); the choice per post is unchanged."""
    scores = read_table(spark, root, "model_scores")
    if posts is not None:
        scores = scores.join(posts.select("media_id"), "media_id", "left_semi")
    return post_predictions(scores, read_taxonomy(spark, root), model_nm)


def three_field_labels(spark: SparkSession, root: str, model_nm: str = "three_field") -> DataFrame:
    """Each post's predicted label, which is all that votes need."""
    return post_labels(read_table(spark, root, "model_scores"), read_taxonomy(spark, root), model_nm)


def _spread(df: DataFrame, weeks: Sequence[Week], keys: list[str], agg: Column) -> DataFrame:
    """Rows with a NULL week (database rows, which join every week) are repeated for each
    requested week, then rows are combined per (year, week, keys). Only pre-aggregated
    factors pass through here, so the repetition is one row per account and week."""
    every = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(w).alias("week")) for y, w in weeks])
    own = F.array(F.struct(F.col("year").alias("year"), F.col("week").alias("week")))
    spread = df.withColumn("_w", F.explode(F.when(F.col("year").isNull(), every).otherwise(own)))
    return (spread.select(F.col("_w.year").alias("year"), F.col("_w.week").alias("week"),
                          *[c for c in df.columns if c not in ("year", "week", "_w")])
            .groupBy(*BY_WEEK, *keys).agg(agg))


def rollup_weeks(spark: SparkSession, root: str, weeks: Sequence[Week]) -> DataFrame:
    """Account roll-up for several ISO weeks in one plan, keyed by (year, week, acnt_id).

    Each week's lake rows combine with the whole database tables. Lake and database rows
    are stacked first (database rows with a NULL week), so the stored predictions are
    joined once; the per-account factors (handle counts, label counts, posting accounts,
    smallest handle) are then spread to every week.
    """
    weeks = list(weeks)
    wf = weeks_filter(weeks)
    no_week = [F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("week")]
    prof_cols = ["acnt_nm", "acnt_sub_nm", "intro_txt"]
    prof = (read_table(spark, root, "ig_profiles").where(wf).select(*BY_WEEK, "acnt_id", *prof_cols)
            .unionByName(read_table(spark, root, "conn_profiles").select(
                *no_week, F.col("acnt_id").cast("string").alias("acnt_id"), *prof_cols))
            .where(F.col("acnt_id").isNotNull()))
    post = (read_table(spark, root, "ig_media").where(wf).select(*BY_WEEK, "acnt_id", "media_id", "media_cn")
            .unionByName(read_table(spark, root, "conn_media").select(
                *no_week, F.col("acnt_id").cast("string").alias("acnt_id"), "media_id", "media_cn"))
            .where(F.col("acnt_id").isNotNull()))
    preds = three_field_labels(spark, root)

    handles = _spread(acc.handle_factor(prof, BY_WEEK), weeks, ["acnt_id", "acnt_nm"],
                      F.sum("profile_rows").alias("profile_rows"))
    labels = _spread(acc.label_factor(post, preds, BY_WEEK), weeks, ["acnt_id", "label"],
                     F.sum("post_rows").alias("post_rows"))
    posting = _spread(post.select(*BY_WEEK, "acnt_id").distinct(), weeks, ["acnt_id"],
                      F.count(F.lit(1)).alias("_n")).drop("_n")
    smallest = _spread(prof.groupBy(*BY_WEEK, "acnt_id").agg(F.min("acnt_nm").alias("acnt_nm")),
                       weeks, ["acnt_id"], F.min("acnt_nm").alias("acnt_nm"))
    return acc.rollup_from_factors(handles, labels, posting, smallest, BY_WEEK)
