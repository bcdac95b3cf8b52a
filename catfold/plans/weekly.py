"""Weekly categorisation jobs: read one ISO week plus the database tables, score, vote,
roll up per account, attach members and upsert the category table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catfold.functions.text import is_blank, model_input, normalize_handle
from catfold.operators import accounts as acc
from catfold.operators.dedupe import keep_first
from catfold.operators.members import attach_directory, lookup_members, member_directory
from catfold.operators.upsert import ACTION, merge_actions, merge_rows, with_actions
from catfold.plans.inputs import (
    rollup_weeks,
    three_field_labels,
    three_field_predictions,
    week_inputs,
)
from catfold.session import run_dir
from catfold.sources.fs import fill_once
from catfold.sources.schemas import CATEGORY_COLUMNS
from catfold.sources.jdbc import merge_into
from catfold.sources.store import VersionedTable, read_or_seed
from catfold.sources.tables import (
    iso_week,
    read_table,
    read_week,
    resolve_as_of,
    snapshot_weeks,
    week_monday,
)

AsOf = dt.date | str | None

DEDUPE_TIE_BREAK = ["acnt_id", "media_type_nm", "reels_feed_type_nm", "media_url_addr",
                    "media_unq_url_addr", "tmnl_url_addr", "acnt_conn_yn", "feed_share_yn",
                    "cmnt_actvtn_yn", "year", "week"]


def week_partition_read(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """The post snapshot rows filed under the ISO week of ``as_of``, unchanged."""
    return read_week(spark, root, "ig_media", resolve_as_of(spark, root, as_of))


def unified_profiles(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """One week of lake profiles stacked with the database profiles, ids as text."""
    return week_inputs(spark, root, as_of)[0]


def unified_posts(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """One week of lake posts stacked with the database posts, ids as text."""
    return week_inputs(spark, root, as_of)[1]


def usable_post_pairs(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Profile/post pairs whose cleaned name, bio and caption are all non-empty."""
    profiles, posts = week_inputs(spark, root, as_of)
    return acc.usable_pairs(profiles, posts)


def model_input_text(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """The classifier's single input string per usable pair: 'name [SEP] bio [SEP] caption'."""
    pairs = usable_post_pairs(spark, root, as_of)
    return pairs.select("acnt_id", "acnt_nm", "media_id",
                        model_input("acnt_sub_nm_cleaned", "intro_txt_cleaned",
                                    "media_cn_cleaned").alias("model_input"))


def trial_batch(spark: SparkSession, root: str, as_of: AsOf = None, n: int = 300) -> DataFrame:
    """The first ``n`` usable pairs in a fixed total order, numbered from 1 (a top-n sample
    for a trial scoring run; Spark keeps only ``n`` rows per task before the final sort)."""
    pairs = usable_post_pairs(spark, root, as_of)
    order = [F.asc("media_id"), F.asc("acnt_id"), F.asc_nulls_first("acnt_nm"),
             F.asc("acnt_sub_nm_cleaned"), F.asc("intro_txt_cleaned"), F.asc("media_cn_cleaned")]
    first = pairs.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                        "acnt_id", "acnt_nm", "media_id", "acnt_sub_nm_cleaned",
                        "intro_txt_cleaned", "media_cn_cleaned")


def join_reconciliation(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Per account: profile rows, post rows, pairs and usable pairs of one week."""
    return acc.join_reconciliation(*week_inputs(spark, root, as_of))


def account_coverage(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Accounts with a profile only, posts only, or both, for one week."""
    return acc.account_coverage(*week_inputs(spark, root, as_of))


def enriched_posts(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Every lake post of the week with its account's profile text of the same week."""
    day = resolve_as_of(spark, root, as_of)
    posts = read_week(spark, root, "ig_media", day).select("media_id", "acnt_id", "media_cn")
    profiles = (read_week(spark, root, "ig_profiles", day)
                .where(F.col("acnt_id").isNotNull())
                .select("acnt_id", "acnt_nm", "acnt_sub_nm", "intro_txt"))
    return posts.join(profiles, "acnt_id", "left").select(
        "media_id", "acnt_id", "acnt_nm", "acnt_sub_nm", "intro_txt", "media_cn")


def drop_blank_examples(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Enriched posts without those whose bio and caption are both blank."""
    return enriched_posts(spark, root, as_of).where(~(is_blank("intro_txt") & is_blank("media_cn")))


def dedupe_posts(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """One row per media_id of the week's stacked posts: lake before database, then latest
    collected_at, largest caption, latest reg_dt (NULLs lowest)."""
    posts = unified_posts(spark, root, as_of).where(F.col("media_id").isNotNull())
    order = [F.asc(F.when(F.col("source") == "lake", 0).otherwise(1)),
             F.desc_nulls_last("collected_at"), F.desc_nulls_last("media_cn"),
             F.desc_nulls_last("reg_dt")]
    # Rows still tied may differ: the remaining columns, smallest first, make the pick total.
    order += [F.asc_nulls_first(c) for c in DEDUPE_TIE_BREAK]
    return keep_first(posts, ["media_id"], order)


def _week_predictions(spark: SparkSession, root: str, as_of: AsOf) -> DataFrame:
    profiles, posts = week_inputs(spark, root, as_of)
    # Predictions join the posts before profiles multiply them, so they are shuffled once per post.
    scored = acc.usable_posts(posts).join(
        three_field_predictions(spark, root, posts=posts).drop("acnt_id", "model_nm"), "media_id")
    return acc.usable_profiles(profiles).join(scored, "acnt_id").select(
        "acnt_id", "acnt_nm", "media_id", "acnt_sub_nm_cleaned", "intro_txt_cleaned",
        "media_cn_cleaned", "probabilities", "top_label_idx", "top_label", "top_prob")


def classify_week_posts(spark: SparkSession, root: str, as_of: AsOf = None,
                        out: str | None = None) -> DataFrame:
    """Usable pairs of the week with the stored three-field model's probabilities and top
    label. The predictions are written as a table (under ``out`` or a fresh run folder)
    and the returned frame reads that table back."""
    out = out or run_dir(spark, "week_predictions")
    _week_predictions(spark, root, as_of).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def account_label_votes(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Votes per (acnt_id, acnt_nm, label) from the week's usable scored pairs."""
    profiles, posts = week_inputs(spark, root, as_of)
    return acc.label_votes(profiles, posts, three_field_labels(spark, root))


def main_category(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Most voted label per (acnt_id, acnt_nm), ties to the smallest label."""
    return acc.top_categories(account_label_votes(spark, root, as_of), k=1).select(
        "acnt_id", "acnt_nm", "main_category")


def top_three_categories(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Top three voted labels per (acnt_id, acnt_nm), '@'-joined, with their number."""
    return acc.top_categories(account_label_votes(spark, root, as_of)).select(
        "acnt_id", "acnt_nm", "top_3_category", "n_labels")


def account_category_rollup(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Main and top-3 categories of every account with a post in the week; '일상' for
    accounts whose posts could not be classified."""
    week = iso_week(resolve_as_of(spark, root, as_of))
    return rollup_weeks(spark, root, [week]).drop("year", "week")


def unlabelled_accounts(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Accounts of the week without a vote and why ('no_post' or 'no_vote')."""
    profiles, posts = week_inputs(spark, root, as_of)
    voted = acc.label_votes(profiles, posts, three_field_labels(spark, root)).select("acnt_id")
    return acc.unlabelled_accounts(profiles, posts, voted.distinct())


def fallback_accounts(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Accounts with posts but no vote, given the default category."""
    profiles, posts = week_inputs(spark, root, as_of)
    voted = acc.label_votes(profiles, posts, three_field_labels(spark, root)).select("acnt_id")
    return acc.fallback_accounts(profiles, posts, voted.distinct())


def predictions_with_members(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """The week's post predictions joined to member directory entries by normalised handle."""
    directory = member_directory(read_table(spark, root, "members"),
                                 read_table(spark, root, "seller_stats"))
    preds = _week_predictions(spark, root, as_of).select("media_id", "acnt_id", "acnt_nm", "top_label")
    return attach_directory(preds, directory).select(
        "media_id", "acnt_id", "acnt_nm", "top_label", "user_id", "member_uid")


# ---------------------------------------------------------------- category table upserts

def member_rows(spark: SparkSession, root: str, rolled: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows of the category table: a roll-up with member fields, stamped with ``run_ts``."""
    return lookup_members(rolled, read_table(spark, root, "members")).select(
        *CATEGORY_COLUMNS[:-1], F.lit(run_ts).cast("timestamp").alias("updated_at"))


def category_rows(spark: SparkSession, root: str, day: dt.date, run_ts: dt.datetime) -> DataFrame:
    """The refresh rows of one week, voted by the stored scores."""
    return member_rows(spark, root, rollup_weeks(spark, root, [iso_week(day)]).drop("year", "week"), run_ts)


def default_run_ts(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _open_table(spark: SparkSession, root: str, table: str | None) -> tuple[VersionedTable, DataFrame]:
    vt = VersionedTable(spark, table or run_dir(spark, "account_categories"))
    current = read_or_seed(vt, lambda: read_table(spark, root, "account_categories"))
    return vt, current


def publish_rows(spark: SparkSession, vt: VersionedTable, current: DataFrame, updates: DataFrame,
                 tag: str | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """Merges ``updates`` into the category table as its next version, all or nothing, and
    returns the new table with each row's action. The published rows have the table's own
    columns only; the actions of touched keys are kept beside them."""
    version = vt.next_version()
    actions = vt.side_path("actions", version)
    merge_actions(current, updates, "acnt_id", earlier).write.parquet(actions)
    vt.write(merge_rows(current.select(*CATEGORY_COLUMNS), updates, "acnt_id"), tag=tag)
    return with_actions(vt.read(version), spark.read.parquet(actions), "acnt_id")


def upsert_categories(spark: SparkSession, root: str, rows: DataFrame, table: str | None = None) -> DataFrame:
    """Upserts refresh rows into the category table (see ``category_upsert``)."""
    vt, current = _open_table(spark, root, table)
    staged = run_dir(spark, "category_updates")
    rows.write.parquet(staged)
    return publish_rows(spark, vt, current, spark.read.parquet(staged))


def category_upsert(spark: SparkSession, root: str, as_of: AsOf = None,
                    run_ts: dt.datetime | None = None, table: str | None = None) -> DataFrame:
    """Merge the week's refresh rows into the category table by acnt_id.

    ``table`` is the versioned category table; when it has no published version yet, the
    input ``account_categories`` is the starting point. The merged table is written as a
    new version (all or nothing) and returned with an ``action`` column per row.
    """
    day = resolve_as_of(spark, root, as_of)
    return upsert_categories(spark, root, category_rows(spark, root, day, run_ts or default_run_ts(day)), table)


def weekly_category_refresh(spark: SparkSession, root: str, as_of: AsOf = None,
                            run_ts: dt.datetime | None = None, table: str | None = None) -> DataFrame:
    """The weekly job: categorise every account with a post in the week, attach member
    fields, upsert the category table, and return the refreshed rows with their action."""
    merged = category_upsert(spark, root, as_of, run_ts, table)
    return merged.where(F.col(ACTION) != "unchanged")


def refresh_database_table(spark: SparkSession, root: str, url: str, target: str,
                           as_of: AsOf = None, run_ts: dt.datetime | None = None,
                           properties: dict[str, str] | None = None) -> DataFrame:
    """The weekly refresh published to a database table instead of a Parquet table: the
    week's rows are merged by acnt_id in one transaction (see ``catfold.sources.jdbc``)."""
    day = resolve_as_of(spark, root, as_of)
    rows = category_rows(spark, root, day, run_ts or default_run_ts(day))
    return merge_into(spark, rows, url, target, "acnt_id", properties)


def connection_category_mix(spark: SparkSession, root: str, as_of: AsOf = None,
                            run_ts: dt.datetime | None = None) -> DataFrame:
    """Refreshed accounts per (is_connected, main_category)."""
    day = resolve_as_of(spark, root, as_of)
    rows = category_rows(spark, root, day, run_ts or default_run_ts(day))
    return rows.groupBy("is_connected", "main_category").agg(F.count(F.lit(1)).alias("accounts"))


def weekly_category_rows(spark: SparkSession, root: str, weeks: list[tuple[int, int]]) -> DataFrame:
    """Refresh rows of several weeks in one plan, keyed by (year, week, acnt_id), each
    stamped with its week's Monday at 00:00 UTC."""
    rolled = rollup_weeks(spark, root, weeks)
    with_members = lookup_members(rolled, read_table(spark, root, "members"))
    stamps = F.create_map(*[v for y, w in weeks for v in (
        F.lit(y * 100 + w), F.lit(default_run_ts(week_monday(y, w))).cast("timestamp"))])
    return with_members.select("year", "week", *CATEGORY_COLUMNS[:-1],
                               F.element_at(stamps, F.col("year") * 100 + F.col("week")).alias("updated_at"))


def category_backfill(spark: SparkSession, root: str, table: str | None = None,
                      stop_after: int | None = None) -> DataFrame:
    """Replay the weekly refresh over every snapshot week, oldest first.

    All pending weeks are computed in one plan and written as one layer per week. Since a later
    week replaces an account's whole row, applying the layers in order leaves each account's
    newest row, so the table itself is rewritten once. The version is tagged with the last
    week it holds; a rerun on the same ``table`` goes on behind it. The layers lie beside the
    table's versions, so a run that ends before the merge leaves them to the next one.
    ``stop_after`` ends the run after that many new weeks (to resume later).
    """
    vt = VersionedTable(spark, table or run_dir(spark, "account_categories_backfill"))
    done = vt.tag() or ""
    pending = [(y, w) for y, w in snapshot_weeks(spark, root) if f"{y:04d}-{w:02d}" > done][:stop_after]
    version = vt.current_version()
    earlier = spark.read.parquet(vt.side_path("actions", version)) if version else None
    current = read_or_seed(vt, lambda: read_table(spark, root, "account_categories"))
    if not pending:
        return with_actions(current, earlier, "acnt_id").select(*CATEGORY_COLUMNS, ACTION)
    tags = [f"{year:04d}-{week:02d}" for year, week in pending]
    layers = f"{vt.path}/_layers/{tags[0]}_{tags[-1]}"
    fill_once(spark, layers, tags, lambda folder: weekly_category_rows(spark, root, pending)
              .write.partitionBy("year", "week").parquet(f"{folder}/weeks"))
    newest = keep_first(spark.read.parquet(f"{layers}/weeks"), ["acnt_id"], [F.desc("year"), F.desc("week")])
    staged = run_dir(spark, "category_updates")
    newest.select(*CATEGORY_COLUMNS).write.parquet(staged)
    return publish_rows(spark, vt, current, spark.read.parquet(staged), tags[-1], earlier)


def _all_week_rollups(spark: SparkSession, root: str) -> DataFrame:
    return rollup_weeks(spark, root, snapshot_weeks(spark, root))


def category_trend_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per main category in each snapshot week, from each week's own roll-up."""
    return (_all_week_rollups(spark, root).groupBy("year", "week", "main_category")
            .agg(F.count(F.lit(1)).alias("accounts")))


def account_category_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose main category differs from their previous roll-up week."""
    w = Window.partitionBy("acnt_id").orderBy("year", "week")
    r = _all_week_rollups(spark, root).select(
        "acnt_id", "year", "week", "main_category",
        F.lag("year").over(w).alias("previous_year"), F.lag("week").over(w).alias("previous_week"),
        F.lag("main_category").over(w).alias("previous_category"))
    return r.where(F.col("previous_year").isNotNull()
                   & (F.col("previous_category") != F.col("main_category"))).select(
        "acnt_id", "year", "week", "previous_year", "previous_week", "previous_category",
        "main_category")


def account_handle_history(spark: SparkSession, root: str) -> DataFrame:
    """Every handle each account used in the profile snapshots: first and last ISO week seen
    and the number of weeks. Explains handle changes between weekly roll-ups."""
    prof = read_table(spark, root, "ig_profiles").where(
        F.col("acnt_id").isNotNull() & F.col("acnt_nm").isNotNull())
    wk = F.struct("year", "week")
    agg = prof.groupBy("acnt_id", "acnt_nm").agg(
        F.min(wk).alias("_first"), F.max(wk).alias("_last"),
        F.count_distinct("year", "week").alias("weeks"))
    return agg.select("acnt_id", "acnt_nm", F.col("_first.year").alias("first_year"),
                      F.col("_first.week").alias("first_week"), F.col("_last.year").alias("last_year"),
                      F.col("_last.week").alias("last_week"), "weeks")


def member_match_rate(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """How many of the week's rolled-up accounts match a member by raw handle (the rule the
    refresh applies), and how many would match once members' profile-URL handles are
    normalised."""
    week = iso_week(resolve_as_of(spark, root, as_of))
    rolled = rollup_weeks(spark, root, [week]).select("acnt_id", "acnt_nm")
    members = read_table(spark, root, "members").where(F.col("add1").isNotNull())
    raw = members.select(F.col("add1").alias("acnt_nm")).distinct().withColumn("_raw", F.lit(True))
    norm = (members.select(normalize_handle("add1").alias("acnt_nm")).distinct()
            .withColumn("_norm", F.lit(True)))
    j = rolled.join(raw, "acnt_nm", "left").join(norm, "acnt_nm", "left")
    return j.agg(F.count(F.lit(1)).alias("accounts"),
                 F.count_if(F.col("_raw").isNotNull()).alias("raw_matches"),
                 F.count_if(F.col("_norm").isNotNull()).alias("normalized_matches"))


def category_stability(spark: SparkSession, root: str) -> DataFrame:
    """Per main category: how often an account that had it in one roll-up week keeps it in
    its next roll-up week (transitions, kept, share)."""
    w = Window.partitionBy("acnt_id").orderBy("year", "week")
    r = _all_week_rollups(spark, root).select(
        "acnt_id", "main_category", F.lag("main_category").over(w).alias("previous_category"))
    t = r.where(F.col("previous_category").isNotNull())
    return (t.groupBy(F.col("previous_category").alias("main_category")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_if(F.col("main_category") == F.col("previous_category")).alias("kept"))
        .withColumn("share", F.col("kept") / F.col("transitions")))
