"""Jobs that call external services: annotation, spell correction, generated examples, and the
training sets built from them. The service is a caller-supplied client ``prompt -> reply``
(raising on failure). Replies stay in a reply store, so a rerun asks only what is missing, and the
corpus jobs read that store together with the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catfold.operators import corpus as cp
from catfold.operators.dedupe import keep_first
from catfold.operators.requests import Client, ReplyStore, latest_replies, run_requests
from catfold.plans.corpus import (
    AUGMENTATION_TEMPLATE,
    annotation_backlog,
    class_deficits,
    corpus_frame,
    corrected_captions,
    examples_per_label,
    label_replies,
    labelling_prompts,
    multilabel_training_set,
    three_field_training_set,
)
from catfold.session import run_dir
from catfold.sources.tables import read_table


def label_annotation(spark: SparkSession, root: str, client: Client, store: str | None = None,
                     **run_options) -> DataFrame:
    """Ask the annotator for up to three categories for every post in the backlog and store
    one reply per request; failed requests carry an error and are asked again next run.
    Returns the stored replies in the layout of ``label_replies``."""
    store = store or run_dir(spark, "label_replies")
    run_requests(spark, labelling_prompts(spark, root, store), "media_id", "prompt", client,
                 ReplyStore(spark, store), **run_options)
    return label_replies(spark, root, store).where("model_nm = 'reply store'")


def spell_correction(spark: SparkSession, root: str, client: Client, store: str | None = None,
                     **run_options) -> DataFrame:
    """Spell-correct every distinct caption once and give each post its corrected text, or
    its original caption when the correction failed or came back blank."""
    reply_store = ReplyStore(spark, store or run_dir(spark, "spell_corrections"))
    posts = read_table(spark, root, "ig_media").where("media_cn is not null").select("media_id", "media_cn").distinct()

    def corrected() -> DataFrame:
        answers = latest_replies(reply_store.read().where(cp.usable_reply())).select(F.col("key").alias("media_id"), "reply")
        return posts.join(answers, "media_id").groupBy("media_cn").agg(F.min("reply").alias("reply"))

    # A caption is asked through its first post, whose id is the one that the corpus keeps.
    asked = keep_first(posts.join(corrected(), "media_cn", "left_anti"), ["media_cn"], [F.asc("media_id")])
    run_requests(spark, asked, "media_id", "media_cn", client, reply_store, **run_options)
    return posts.join(corrected(), "media_cn", "left").select(
        "media_id", "media_cn", F.coalesce("reply", "media_cn").alias("text"), F.col("reply").isNotNull().alias("used_correction"))


def grow_training_set(spark: SparkSession, root: str, annotator: Client, corrector: Client,
                      store: str | None = None, **run_options) -> DataFrame:
    """Label the whole annotation backlog, spell-correct the corpus captions that have no
    correction yet, and rebuild the three-field training set from old and new answers.

    ``store`` keeps the answers; a second run on it asks nothing. The training set is written as
    a table; ``asked`` tells which posts were in the backlog when the run began.
    """
    store = store or run_dir(spark, "grown_training_set")
    labels, corrections, out = f"{store}/labels", f"{store}/corrections", run_dir(spark, "training_set")
    annotation_backlog(spark, root, labels).select("media_id").write.parquet(f"{out}/backlog")
    label_annotation(spark, root, annotator, labels, **run_options)
    corrected = corrected_captions(spark, root, corrections).where("used_correction")
    open_captions = corpus_frame(spark, root, labels).join(corrected, "media_id", "left_anti")
    run_requests(spark, open_captions, "media_id", "media_cn_cleaned", corrector, ReplyStore(spark, corrections), **run_options)
    backlog = spark.read.parquet(f"{out}/backlog").withColumn("asked", F.lit(True))
    (three_field_training_set(spark, root, labels, corrections).join(backlog, "media_id", "left")
     .withColumn("asked", F.coalesce("asked", F.lit(False))).write.parquet(f"{out}/rows"))
    return spark.read.parquet(f"{out}/rows")


# ------------------------------------------------------------------ generated examples

#: Rounds without a new text after which a generator counts as exhausted.
EMPTY_ROUNDS = 3


def topup_requests(missing: DataFrame, examples: DataFrame, attempt: int, per_request: int, per_reply: int) -> DataFrame:
    """Requests for ``missing`` (label, label_id, deficit), each for at most ``per_request``
    texts; there are enough of them for a class if a reply brings ``per_reply``."""
    parts = missing.join(examples, "label", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(1), F.ceil(F.col("deficit") / per_reply).cast("int"))))
    asked = F.least(F.lit(per_request), F.col("deficit") - (F.col("part") - 1) * per_reply).cast("int")
    lines = F.array_join(F.coalesce(F.transform("_examples", lambda s: F.concat(F.lit("- "), s["text"])),
                                    F.array().cast("array<string>")), "\n")
    return parts.select(F.concat_ws(":", "label_id", F.lit(attempt), "part").alias("request_key"),
                        F.format_string(AUGMENTATION_TEMPLATE, asked, F.col("label"), lines).alias("prompt"))


def _generated(store: ReplyStore, classes: DataFrame) -> DataFrame:
    """Non-empty generated texts of the short classes, numbered within their class."""
    replies = latest_replies(store.read()).where(cp.usable_reply())
    rows = cp.explode_generated(replies, "reply", "key").where("text != ''").withColumn(
        "label_id", F.split("key", ":")[0].cast("int"))
    order = Window.partitionBy("label_id").orderBy("key", "line_no")  # a class lacks a few hundred texts
    return rows.join(classes, "label_id").withColumn("n", F.row_number().over(order))


def synthetic_topup(spark: SparkSession, root: str, client: Client, store: str | None = None,
                    per_request: int = 50, max_attempts: int | None = None, **run_options) -> DataFrame:
    """Texts from the generator for every short class, as labelled rows.

    Short or failed replies are made up for by asking again for what is still missing, in as many requests as
    replies have proved to be short. It ends when every class has enough, when several rounds bring nothing, or
    after ``max_attempts`` rounds, if given. Surplus texts are left out. ``topup_shortfall`` tells which classes
    stayed short.
    """
    reply_store = ReplyStore(spark, store or run_dir(spark, "synthetic_replies"))
    folder = run_dir(spark, "class_deficits")
    class_deficits(spark, root).select("label", "label_id", "deficit").write.parquet(f"{folder}/classes")
    (examples_per_label(spark, root).groupBy("label")
     .agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_examples")).write.parquet(f"{folder}/examples"))
    classes, examples = spark.read.parquet(f"{folder}/classes"), spark.read.parquet(f"{folder}/examples")
    attempts, empty, before = 0, 0, None
    while empty < EMPTY_ROUNDS and (max_attempts is None or attempts < max_attempts):
        texts = _generated(reply_store, classes)
        missing = topup_shortfall(classes, texts)
        total = missing.agg(F.coalesce(F.sum("deficit"), F.lit(0))).first()[0]
        if total == 0:
            break
        empty = empty + 1 if total == before else 0
        before, attempts = total, attempts + 1
        replies, useful = reply_store.read().count(), texts.select("key").distinct().count()
        per_reply = max(1, min(per_request, texts.count() // useful)) if useful else per_request
        # Every round adds replies, so their number makes keys that no earlier round used.
        requests = topup_requests(missing, examples, replies, per_request, per_reply)
        run_requests(spark, requests, "request_key", "prompt", client, reply_store, **run_options)
    return _generated(reply_store, classes).where("n <= deficit").select(
        "label", "label_id", F.col("key").alias("request_key"), "line_no", "text")


def topup_shortfall(classes: DataFrame, rows: DataFrame) -> DataFrame:
    """Classes (label, label_id, deficit) that ``rows`` leave short, with what they still lack."""
    have = rows.groupBy("label_id").agg(F.count("*").alias("have"))
    return (classes.join(have, "label_id", "left")
            .select("label", "label_id", (F.col("deficit") - F.coalesce("have", F.lit(0))).alias("deficit"))
            .where("deficit > 0"))


def balance_corpus(spark: SparkSession, root: str, client: Client, store: str | None = None,
                   **options) -> DataFrame:
    """Real one-field training rows stacked with generated rows that fill the short classes up
    to their target: (text, label_id, is_synthetic)."""
    real = multilabel_training_set(spark, root).where("label_id is not null")
    synthetic = synthetic_topup(spark, root, client, store, **options)
    return (real.select("text", "label_id", F.lit(False).alias("is_synthetic"))
            .unionByName(synthetic.select("text", "label_id", F.lit(True).alias("is_synthetic"))))
