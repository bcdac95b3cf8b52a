"""Weekly account steps: stack sources, pair profiles with posts, count votes, roll up.

Every account-level step avoids materialising the profile x post pairs unless the pairs
themselves are the result. A pair's vote needs a usable profile row and a usable scored post
of the same account, so an account's votes for a label are

    (usable profile rows with that handle) x (usable scored posts with that label)

and both factors are aggregated before the join. A brand account holding a tenth of all
posts therefore shrinks to at most one row per label before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catfold.functions.text import clean_text, has_clean_text
from catfold.operators.dedupe import keep_first, top_k
from catfold.sources.schemas import POST_COLUMNS, PROFILE_COLUMNS
from catfold.taxonomy import DEFAULT_CATEGORY, LABEL_SEPARATOR

SNAPSHOT = ["collected_at", "year", "week"]


def _stack(lake: DataFrame, db: DataFrame, columns: list[str]) -> DataFrame:
    lake_part = lake.select(*columns, *SNAPSHOT, F.lit("lake").alias("source"))
    db_part = db.select(
        F.col("acnt_id").cast("string").alias("acnt_id"), *columns[1:],
        F.lit(None).cast("timestamp").alias("collected_at"),
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("week"),
        F.lit("db").alias("source"),
    )
    return lake_part.unionByName(db_part).where(F.col("acnt_id").isNotNull())


def unify_profiles(lake: DataFrame, db: DataFrame) -> DataFrame:
    """Lake and database profiles under one schema; ids as decimal text, NULL ids dropped."""
    return _stack(lake, db, [c for c, _ in PROFILE_COLUMNS])


def unify_posts(lake: DataFrame, db: DataFrame) -> DataFrame:
    """Lake and database posts under one schema; ids as decimal text, NULL ids dropped."""
    return _stack(lake, db, [c for c, _ in POST_COLUMNS])


def cleaned_profiles(profiles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return profiles.select(
        *(keep or []), "acnt_id", "acnt_nm",
        clean_text("acnt_sub_nm").alias("acnt_sub_nm_cleaned"),
        clean_text("intro_txt").alias("intro_txt_cleaned"),
    )


def usable_profiles(profiles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Profile rows whose cleaned display name and bio are both non-empty."""
    usable = profiles.where(has_clean_text("acnt_sub_nm") & has_clean_text("intro_txt"))
    return cleaned_profiles(usable, keep)


def usable_posts(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Post rows whose cleaned caption is non-empty."""
    return posts.where(has_clean_text("media_cn")).select(
        *(keep or []), "acnt_id", "media_id", clean_text("media_cn").alias("media_cn_cleaned"))


def usable_pairs(profiles: DataFrame, posts: DataFrame) -> DataFrame:
    """Each usable profile row paired with each usable post row of the same account.

    Both sides are filtered before the join, so rows that cannot pair are never shuffled.
    AQE splits the partitions of very large accounts (skew join) at run time.
    """
    return (usable_profiles(profiles).join(usable_posts(posts), "acnt_id")
            .select("acnt_id", "acnt_nm", "media_id", "acnt_sub_nm_cleaned",
                    "intro_txt_cleaned", "media_cn_cleaned"))


def handle_factor(profiles: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Usable profile rows with a non-NULL handle, counted per (by, acnt_id, acnt_nm)."""
    return (usable_profiles(profiles, keep=list(by)).where(F.col("acnt_nm").isNotNull())
            .groupBy(*by, "acnt_id", "acnt_nm").agg(F.count(F.lit(1)).alias("profile_rows")))


def label_factor(posts: DataFrame, predictions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Usable posts with a prediction, counted per (by, acnt_id, label)."""
    return (usable_posts(posts, keep=list(by))
            .join(predictions.select("media_id", F.col("top_label").alias("label")), "media_id")
            .groupBy(*by, "acnt_id", "label").agg(F.count(F.lit(1)).alias("post_rows")))


def votes_from_factors(handles: DataFrame, labels: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """votes = profile_rows x post_rows for every handle and label of the same account."""
    return (handles.join(labels, [*by, "acnt_id"])
            .select(*by, "acnt_id", "acnt_nm", "label",
                    (F.col("profile_rows") * F.col("post_rows")).alias("votes")))


def label_votes(profiles: DataFrame, posts: DataFrame, predictions: DataFrame,
                by: tuple[str, ...] = ()) -> DataFrame:
    """Votes per (by, acnt_id, acnt_nm, label): usable pairs with a non-NULL handle and a
    prediction, counted without building the pairs (see the module docstring)."""
    return votes_from_factors(handle_factor(profiles, by), label_factor(posts, predictions, by), by)


def ranked_labels(votes: DataFrame, k: int = 3, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (acnt_id, acnt_nm): labels ranked by votes descending, then label; first ``k``."""
    return top_k(votes, [*by, "acnt_id", "acnt_nm"], [F.desc("votes"), F.asc("label")], k)


def top_categories(votes: DataFrame, k: int = 3, sep: str = LABEL_SEPARATOR,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Per (acnt_id, acnt_nm): main_category (rank 1), top_3_category (ranks 1..k joined by
    ``sep``) and n_labels. Ties never widen the result and the string is never padded."""
    ranked = ranked_labels(votes, k, by)
    agg = ranked.groupBy(*by, "acnt_id", "acnt_nm").agg(
        F.array_sort(F.collect_list(F.struct("rank", "label"))).alias("_ranked"))
    labels = F.transform("_ranked", lambda s: s["label"])
    return agg.select(
        *by, "acnt_id", "acnt_nm",
        F.get(labels, 0).alias("main_category"),
        F.array_join(labels, sep).alias("top_3_category"),
        F.size(labels).cast("int").alias("n_labels"),
    )


def fallback_from(posting: DataFrame, handles: DataFrame, voted: DataFrame,
                  by: tuple[str, ...] = (), default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Posting accounts without a vote get the default category, NULL top 3 and the smallest
    non-NULL profile handle. ``posting`` holds distinct (by, acnt_id); ``handles`` holds
    (by, acnt_id, acnt_nm) with the smallest handle per account."""
    unvoted = posting.join(voted.select(*by, "acnt_id"), [*by, "acnt_id"], "left_anti")
    return unvoted.join(handles, [*by, "acnt_id"], "left").select(
        *by, "acnt_id", "acnt_nm", F.lit(default).alias("main_category"),
        F.lit(None).cast("string").alias("top_3_category"))


def fallback_accounts(profiles: DataFrame, posts: DataFrame, voted: DataFrame,
                      default: str = DEFAULT_CATEGORY, by: tuple[str, ...] = ()) -> DataFrame:
    """Accounts with a post and no vote: the default category, NULL top 3 and the smallest
    non-NULL profile handle (NULL when none)."""
    posting = posts.select(*by, "acnt_id").distinct()
    handles = profiles.groupBy(*by, "acnt_id").agg(F.min("acnt_nm").alias("acnt_nm"))
    return fallback_from(posting, handles, voted, by, default)


def rollup_from_votes(votes: DataFrame, posting: DataFrame, smallest: DataFrame,
                      by: tuple[str, ...] = (), default: str = DEFAULT_CATEGORY) -> DataFrame:
    """One row per posting account: the smallest voting handle's categories, else the
    default category with the account's smallest profile handle.

    Voted rows (priority 0) and default rows (priority 1) are stacked and one keep-first
    per account picks the result, so the voting plan is used once and no anti-join is
    needed. ``posting`` holds distinct (by, acnt_id); ``smallest`` (by, acnt_id, acnt_nm).
    """
    per_handle = top_categories(votes, by=by).select(
        *by, "acnt_id", "acnt_nm", "main_category", "top_3_category", F.lit(0).alias("_priority"))
    defaults = posting.join(smallest, [*by, "acnt_id"], "left").select(
        *by, "acnt_id", "acnt_nm", F.lit(default).alias("main_category"),
        F.lit(None).cast("string").alias("top_3_category"), F.lit(1).alias("_priority"))
    both = per_handle.unionByName(defaults)
    return keep_first(both, [*by, "acnt_id"], [F.asc("_priority"), F.asc_nulls_last("acnt_nm")]).select(
        *by, "acnt_id", "acnt_nm", "main_category", "top_3_category")


def rollup_from_factors(handles: DataFrame, labels: DataFrame, posting: DataFrame,
                        smallest: DataFrame, by: tuple[str, ...] = (),
                        default: str = DEFAULT_CATEGORY) -> DataFrame:
    """``rollup_from_votes`` over the votes of handle and label factors."""
    return rollup_from_votes(votes_from_factors(handles, labels, by), posting, smallest, by, default)


def rollup_accounts(profiles: DataFrame, posts: DataFrame, predictions: DataFrame,
                    default: str = DEFAULT_CATEGORY, by: tuple[str, ...] = ()) -> DataFrame:
    """Main and top-3 categories for every account with a post, default for the rest."""
    return rollup_from_factors(
        handle_factor(profiles, by), label_factor(posts, predictions, by),
        posts.select(*by, "acnt_id").distinct(),
        profiles.groupBy(*by, "acnt_id").agg(F.min("acnt_nm").alias("acnt_nm")), by, default)


def unlabelled_accounts(profiles: DataFrame, posts: DataFrame, voted: DataFrame) -> DataFrame:
    """Accounts without a vote: 'no_post' when they have no post row, else 'no_vote'."""
    with_posts = posts.select("acnt_id").distinct().withColumn("_has_post", F.lit(True))
    accounts = profiles.select("acnt_id").unionByName(posts.select("acnt_id")).distinct()
    return (accounts.join(voted.select("acnt_id"), "acnt_id", "left_anti")
            .join(with_posts, "acnt_id", "left")
            .select("acnt_id", F.when(F.col("_has_post"), F.lit("no_vote"))
                    .otherwise(F.lit("no_post")).alias("reason")))


def join_reconciliation(profiles: DataFrame, posts: DataFrame) -> DataFrame:
    """Per account: profile rows, post rows, pairs, usable pairs and presence flags.

    Usable pairs factor as usable profile rows x usable post rows, so nothing is paired.
    """
    p = profiles.groupBy("acnt_id").agg(
        F.count(F.lit(1)).alias("profile_rows"),
        F.count_if(has_clean_text("acnt_sub_nm") & has_clean_text("intro_txt"))
        .alias("usable_profiles"))
    q = posts.groupBy("acnt_id").agg(
        F.count(F.lit(1)).alias("post_rows"),
        F.count_if(has_clean_text("media_cn")).alias("usable_posts"))
    j = p.join(q, "acnt_id", "full")
    pr = F.coalesce(F.col("profile_rows"), F.lit(0))
    po = F.coalesce(F.col("post_rows"), F.lit(0))
    return j.select(
        "acnt_id", pr.alias("profile_rows"), po.alias("post_rows"), (pr * po).alias("pairs"),
        (F.coalesce(F.col("usable_profiles"), F.lit(0))
         * F.coalesce(F.col("usable_posts"), F.lit(0))).alias("usable_pairs"),
        (pr > 0).alias("in_profiles"), (po > 0).alias("in_posts"))


def account_coverage(profiles: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct accounts per status: 'both', 'profile_only', 'post_only'."""
    a = profiles.select("acnt_id").distinct().withColumn("_p", F.lit(True))
    b = posts.select("acnt_id").distinct().withColumn("_q", F.lit(True))
    status = (F.when(F.col("_p") & F.col("_q"), F.lit("both"))
              .when(F.col("_p"), F.lit("profile_only")).otherwise(F.lit("post_only")))
    return (a.join(b, "acnt_id", "full").groupBy(status.alias("status"))
            .agg(F.count(F.lit(1)).alias("accounts")))


def latest_profile(profiles: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """One profile row per account: latest collected_at, then smallest handle, name and bio."""
    order = order or [F.desc_nulls_last("collected_at"), F.asc_nulls_last("acnt_nm"),
                      F.asc_nulls_last("acnt_sub_nm"), F.asc_nulls_last("intro_txt")]
    return keep_first(profiles.where(F.col("acnt_id").isNotNull()), ["acnt_id"], order)


def conform(df: DataFrame, schema, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename columns, then select exactly the columns of ``schema`` in order, cast to its
    types; a column the frame lacks becomes NULL of the declared type."""
    if renames:
        df = df.withColumnsRenamed(renames)
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])
