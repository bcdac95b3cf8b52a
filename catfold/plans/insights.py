"""Reports for the people around the weekly job: growth, sales, annotation quality, reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catfold.functions.text import has_clean_text, strip_whitespace
from catfold.operators import corpus as cp
from catfold.operators.dedupe import keep_first
from catfold.plans.inputs import three_field_predictions
from catfold.session import run_dir
from catfold.sources.tables import read_table, snapshot_weeks


def account_post_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per account and snapshot week, and the share with a usable caption.

    Database posts count in every week, as in the weekly roll-up. Repeats of a post are
    merged before they are spread over the weeks.
    """
    weeks = F.array(*(F.struct(F.lit(y).alias("year"), F.lit(w).alias("week")) for y, w in snapshot_weeks(spark, root))
                    ).cast("array<struct<year: int, week: int>>")
    usable = F.max(has_clean_text("media_cn")).alias("usable")
    database = (read_table(spark, root, "conn_media").groupBy(F.col("acnt_id").cast("string").alias("acnt_id"), "media_id")
                .agg(usable).select(F.explode(weeks).alias("w"), "acnt_id", "media_id", "usable")
                .select("w.year", "w.week", "acnt_id", "media_id", "usable"))
    lake = read_table(spark, root, "ig_media").groupBy("year", "week", "acnt_id", "media_id").agg(usable)
    posts = (lake.unionByName(database).where(F.col("acnt_id").isNotNull())
             .groupBy("year", "week", "acnt_id", "media_id").agg(F.max("usable").alias("usable")))
    return (posts.groupBy("acnt_id", "year", "week")
            .agg(F.count("media_id").alias("posts"), F.count_if("usable").alias("usable_posts"))
            .withColumn("usable_share", F.col("usable_posts") / F.col("posts")))


def annotator_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Requests per annotator model and UTC day, with those that failed or came back blank."""
    failed = F.col("error").isNotNull()
    blank = ~failed & (F.coalesce(strip_whitespace("reply"), F.lit("")) == "")
    return (read_table(spark, root, "label_replies")
            .groupBy("model_nm", F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int")).alias("day"))
            .agg(F.count("*").alias("requests"), F.count_if(failed).alias("failed"), F.count_if(blank).alias("blank"))
            .withColumn("error_rate", (F.col("failed") + F.col("blank")) / F.col("requests")))


def _stored_captions(spark: SparkSession, root: str, posts: DataFrame) -> DataFrame:
    """One stored caption for each of ``posts``: of its latest lake row, else the largest in the database."""
    lake = read_table(spark, root, "ig_media").select("media_id", F.lit(0).alias("_rank"), "collected_at", "media_cn")
    database = read_table(spark, root, "conn_media").select(
        "media_id", F.lit(1).alias("_rank"), F.lit(None).cast("timestamp").alias("collected_at"), "media_cn")
    return keep_first(lake.unionByName(database).join(posts.select("media_id"), "media_id", "left_semi"), ["media_id"],
                      [F.asc("_rank"), F.desc_nulls_last("collected_at"), F.desc_nulls_last("media_cn")]
                      ).select("media_id", "media_cn")


def label_review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Posts without a review whose annotator and classifier disagree, for the reviewers."""
    usable = cp.usable_reply()
    answers = (cp.latest_reply(read_table(spark, root, "label_replies").where(usable))
               .select("media_id", cp.fold_other(F.col("repaired_label")).alias("annotator_label")))
    predictions = three_field_predictions(spark, root).select(
        "media_id", F.col("top_label").alias("model_label"), F.col("top_prob").alias("model_prob"))
    open_posts = (answers.join(read_table(spark, root, "label_reviews"), "media_id", "left_anti")
                  .join(predictions, "media_id").where("annotator_label != model_label"))
    open_posts.write.parquet(path := run_dir(spark, "review_queue"))  # short against all captions
    open_posts = spark.read.parquet(path)
    return open_posts.join(_stored_captions(spark, root, open_posts), "media_id", "left").select(
        "media_id", "media_cn", "annotator_label", "model_label", "model_prob")


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales by the content category of the seller's account; sellers without a
    categorised account count under NULL."""
    members = read_table(spark, root, "members").select(F.col("uid").alias("member_uid"), "user_id")
    accounts = read_table(spark, root, "account_categories").where("member_uid != 0").join(members, "member_uid")
    category = keep_first(accounts, ["user_id"], [F.desc_nulls_last("updated_at"), F.asc("acnt_id")]).select(
        "user_id", "main_category")
    sales = (read_table(spark, root, "seller_stats").distinct()
             .groupBy("stat_month", "user_id").agg(F.sum("sales_cnt").alias("sales_cnt")))
    return (sales.join(category, "user_id", "left").groupBy("stat_month", "main_category")
            .agg(F.count("user_id").alias("sellers"), F.sum("sales_cnt").alias("sales_cnt")))


def follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """Followers per account and snapshot week, and the change since its previous snapshot."""
    latest: Column = F.max(F.struct("collected_at", "follower_cnt"))["follower_cnt"]
    weekly = (read_table(spark, root, "ig_profiles").where("acnt_id is not null and follower_cnt is not null")
              .groupBy("acnt_id", "year", "week").agg(latest.alias("followers")))
    history = Window.partitionBy("acnt_id").orderBy("year", "week")
    return weekly.select("acnt_id", "year", "week", "followers", F.lag("year").over(history).alias("previous_year"),
                         F.lag("week").over(history).alias("previous_week"),
                         (F.col("followers") - F.lag("followers").over(history)).alias("follower_change"))


def answer_store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Requests to outside services that failed in every attempt, with their last error.

    A request is a service and the exact text sent to it. An answer of white space only is a failure.
    """
    answered = F.col("error").isNull() & (F.coalesce(strip_whitespace("answer"), F.lit("")) != "")
    last = F.max(F.when(F.col("error").isNotNull(), F.struct("sent_at", "request_id", "error")))
    return (read_table(spark, root, "service_requests").groupBy("service", "prompt")
            .agg(F.count("*").alias("attempts"), last["error"].alias("last_error"), F.max("sent_at").alias("last_sent_at"),
                 F.bool_or(answered).alias("answered"))
            .where("not answered").drop("answered"))


def creator_report(spark: SparkSession, root: str) -> DataFrame:
    """One line per creator: reach, posts, share of video, categories and platform sales.

    Handle and followers come from the connected profile if it has them, else from the latest snapshot that does.
    """
    text = F.col("acnt_id").cast("string").alias("acnt_id")
    lake = read_table(spark, root, "ig_profiles").select(text, F.lit(0).alias("connected"), "collected_at", "acnt_nm", "follower_cnt")
    database = read_table(spark, root, "conn_profiles").select(text, F.lit(1).alias("connected"), F.lit(None).cast("timestamp").alias("collected_at"),
                                                               "acnt_nm", "follower_cnt")
    best = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("connected", "collected_at", c)))[c]
    creators = (lake.unionByName(database).where("acnt_id is not null").groupBy("acnt_id")
                .agg(best("acnt_nm").alias("acnt_nm"), best("follower_cnt").alias("followers")))
    rows = [read_table(spark, root, name).select(text, "media_id", "reg_dt", F.coalesce(F.col("media_type_nm") == "VIDEO", F.lit(False)).alias("video"))
            for name in ("ig_media", "conn_media")]
    posts = (rows[0].unionByName(rows[1]).groupBy("acnt_id", "media_id").agg(F.max("reg_dt").alias("reg_dt"), F.bool_or("video").alias("video"))
             .groupBy("acnt_id").agg(F.count("media_id").alias("posts"), F.count_if("video").alias("video_posts"), F.max("reg_dt").alias("last_posted_at")))
    sales = read_table(spark, root, "seller_stats").distinct().groupBy("user_id").agg(F.sum("sales_cnt").alias("sales_cnt"))
    members = read_table(spark, root, "members").select(F.col("uid").alias("member_uid"), "user_id").distinct().join(sales, "user_id").where("member_uid != 0")
    categories = (read_table(spark, root, "account_categories").select("acnt_id", "main_category", "top_3_category", "member_uid").distinct()
                  .join(members, "member_uid", "left"))
    return (creators.join(posts, "acnt_id", "left").join(categories, "acnt_id", "left")
            .select("acnt_id", "acnt_nm", "followers", F.coalesce("posts", F.lit(0)).alias("posts"),
                    F.coalesce("video_posts", F.lit(0)).alias("video_posts"), "last_posted_at", "main_category", "top_3_category", "sales_cnt"))
