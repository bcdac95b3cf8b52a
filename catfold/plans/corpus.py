"""Training-corpus jobs: label repair, the labelled corpus, training sets, splits, prompts
and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.functions.labels import decode_label, encode_label
from catfold.functions.scores import multi_hot
from catfold.functions.text import clean_text
from catfold.operators import corpus as cp
from catfold.operators.account_split import split_by_group
from catfold.operators.accounts import latest_profile
from catfold.operators.dedupe import keep_first, top_k
from catfold.operators.requests import ReplyStore
from catfold.session import run_dir
from catfold.sources.files import read_corpus_csv, write_corpus_csv
from catfold.sources.tables import read_table, read_taxonomy
from catfold.taxonomy import OTHER_LABEL

MIN_CAPTION_CHARS = 7
EXAMPLES_PER_LABEL = 7


def parsed_label_replies(spark: SparkSession, root: str) -> DataFrame:
    """Each reply split on '@' into trimmed non-empty labels, with the first as primary."""
    return cp.parsed_replies(read_table(spark, root, "label_replies"))


def repaired_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each reply's primary label repaired: refusals to 'other', last Hangul run, keyword rules."""
    return cp.repaired_replies(read_table(spark, root, "label_replies"))


def reviewed_labels(spark: SparkSession, root: str) -> DataFrame:
    """The latest human-reviewed label per post, 'other' folded into daily life."""
    return cp.reviewed(read_table(spark, root, "label_reviews"))


def encoded_labels(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed labels encoded to taxonomy ids and decoded back."""
    tax = read_taxonomy(spark, root)
    r = reviewed_labels(spark, root)
    lid = encode_label("reviewed_label", tax.labels)
    return r.select("media_id", "reviewed_label", lid.alias("label_id"),
                    decode_label(lid, tax.labels).alias("decoded"))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed posts per label, largest first, then by label."""
    return (reviewed_labels(spark, root).where(F.col("reviewed_label").isNotNull())
            .groupBy(F.col("reviewed_label").alias("label")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("label")))


def label_source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewed label: posts, posts whose repaired annotator label agrees, and share."""
    rev = reviewed_labels(spark, root).select("media_id", "reviewed_label")
    ann = cp.latest_reply(read_table(spark, root, "label_replies")).select(
        "media_id", cp.fold_other(F.col("repaired_label")).alias("annotator_label"))
    j = rev.join(ann, "media_id")
    return (j.groupBy("reviewed_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("annotator_label") == F.col("reviewed_label")).alias("agree"))
        .withColumn("share", F.col("agree") / F.col("n")))


# ------------------------------------------------------------------ stored answers

def _after(table: DataFrame, column: str) -> F.Column:
    """``requested_at`` of a stored answer, made later than every time in the table."""
    last = table.agg(F.max(column)).first()[0]
    asked = F.col("requested_at")
    return asked if last is None else F.greatest(asked, F.lit(last) + F.expr("interval 1 microsecond"))


def label_replies(spark: SparkSession, root: str, annotations: str | None = None) -> DataFrame:
    """Annotator replies, with those of the reply store ``annotations`` as the latest ones."""
    table = read_table(spark, root, "label_replies")
    if annotations is None:
        return table
    stored = ReplyStore(spark, annotations).read().select(
        F.shiftrightunsigned(F.xxhash64("key", "requested_at"), 1).alias("reply_id"), F.col("key").alias("media_id"),
        F.lit(None).cast("string").alias("acnt_id"), "reply", "error", F.lit("reply store").alias("model_nm"),
        _after(table, "requested_at").alias("requested_at"))
    return table.unionByName(stored)


def spell_corrections(spark: SparkSession, root: str, corrections: str | None = None) -> DataFrame:
    """Spell corrections, with the usable ones of the reply store ``corrections`` as the latest."""
    table = read_table(spark, root, "spell_corrections")
    if corrections is None:
        return table
    stored = ReplyStore(spark, corrections).read().where(cp.usable_reply()).select(
        F.col("key").alias("media_id"), F.col("reply").alias("corrected_text"),
        _after(table, "checked_at").alias("checked_at"))
    return table.unionByName(stored)


# ------------------------------------------------------------------ labelled corpus

def corpus_frame(spark: SparkSession, root: str, annotations: str | None = None) -> DataFrame:
    """The labelled corpus as a plan (see ``build_label_corpus``)."""
    tax = read_taxonomy(spark, root)
    replies = label_replies(spark, root, annotations)
    reviews = read_table(spark, root, "label_reviews")
    asked = replies.select("media_id").unionByName(reviews.select("media_id")).distinct()
    posts = (read_table(spark, root, "ig_media").where(F.col("media_cn").isNotNull())
             .select("media_id", "acnt_id", "media_cn", "collected_at", "year", "week")
             .join(asked, "media_id", "left_semi"))
    posts = cp.distinct_captions(cp.latest_posts(posts))
    prof = latest_profile(read_table(spark, root, "ig_profiles")).select(
        "acnt_id", "acnt_nm", clean_text("acnt_sub_nm").alias("acnt_sub_nm_cleaned"),
        clean_text("intro_txt").alias("intro_txt_cleaned"))
    last = cp.latest_reply(replies)
    rev = cp.reviewed(reviews).select("media_id", "reviewed_label")
    label = cp.fold_other(F.coalesce(F.col("reviewed_label"), F.col("repaired_label")))
    rows = (posts.join(prof, "acnt_id", "left").join(last, "media_id", "left")
            .join(rev, "media_id", "left")
            .select("media_id", "acnt_id", "acnt_nm", "acnt_sub_nm_cleaned", "intro_txt_cleaned",
                    clean_text("media_cn").alias("media_cn_cleaned"),
                    F.coalesce("label_list", F.array().cast("array<string>")).alias("label_list"),
                    label.alias("revised_label")))
    rows = keep_first(rows, ["acnt_id", "acnt_nm", "media_cn_cleaned"], [F.asc("media_id")])
    bio_or_caption = (F.coalesce(F.col("intro_txt_cleaned"), F.lit("")) != "") | (
        F.coalesce(F.col("media_cn_cleaned"), F.lit("")) != "")
    rows = rows.where(bio_or_caption).where(F.length("media_cn_cleaned") >= MIN_CAPTION_CHARS)
    return rows.withColumn("label_id", encode_label("revised_label", tax.labels))


def build_label_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct cleaned captions with profile text, the annotator's label list and the
    reviewed or repaired label with its id. Written as a table for the training jobs;
    the returned frame reads it back."""
    out = out or run_dir(spark, "label_corpus")
    corpus_frame(spark, root).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def label_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct labels numbered from 0, for the single label and the label lists.

    List items come from free-text replies, so their number is not bounded; labels are
    numbered with a range-partitioned sort and per-partition offsets (no single task holds
    a whole kind), then each kind's numbering is shifted to start at 0.
    """
    c = corpus_frame(spark, root)
    single = c.select(F.lit("single").alias("kind"), F.col("revised_label").alias("label"))
    lists = c.select(F.lit("list").alias("kind"), F.explode("label_list").alias("label"))
    d = single.unionByName(lists).where(F.col("label").isNotNull()).distinct()
    indexed = cp.row_index(d, [F.asc("kind"), F.asc("label")], "_i")
    # One row per kind: the table of starting offsets is bounded by the number of kinds.
    starts = indexed.groupBy("kind").agg(F.min("_i").alias("_start"))
    return indexed.join(F.broadcast(starts), "kind").select(
        "kind", "label", (F.col("_i") - F.col("_start")).cast("int").alias("label_id"))


def class_deficits(spark: SparkSession, root: str) -> DataFrame:
    """Rows each top-up class still lacks to reach its target in the corpus."""
    counts = corpus_frame(spark, root).groupBy("label_id").agg(F.count(F.lit(1)).alias("n"))
    targets = read_table(spark, root, "categories").where(F.col("topup_target").isNotNull())
    j = targets.join(counts, "label_id", "left").select(
        "label_id", "label", F.coalesce("n", F.lit(0)).alias("n"),
        (F.col("topup_target") - F.coalesce("n", F.lit(0))).cast("bigint").alias("deficit"))
    return j.where(F.col("deficit") > 0)


def examples_per_label(spark: SparkSession, root: str, k: int = EXAMPLES_PER_LABEL) -> DataFrame:
    """Up to ``k`` example captions per label, chosen by a seeded hash order."""
    c = corpus_frame(spark, root).where(
        F.col("revised_label").isNotNull() & (F.col("media_cn_cleaned") != ""))
    ranked = top_k(c.withColumn("_h", cp.md5_order("media_id")), ["revised_label"],
                   [F.asc("_h"), F.asc("media_id")], k)
    return ranked.select(F.col("revised_label").alias("label"), F.col("rank").cast("int"),
                         "media_id", F.col("media_cn_cleaned").alias("text"))


# ------------------------------------------------------------------ corrections

def post_captions(spark: SparkSession, root: str) -> DataFrame:
    """Per media_id: the cleaned caption of its latest lake row (then largest caption)."""
    posts = keep_first(read_table(spark, root, "ig_media").select("media_id", "media_cn", "collected_at"),
                       ["media_id"], [F.desc_nulls_last("collected_at"), F.desc_nulls_last("media_cn")])
    return posts.select("media_id", clean_text("media_cn").alias("media_cn_cleaned"))


def corrected_captions(spark: SparkSession, root: str, corrections: str | None = None) -> DataFrame:
    """Per corrected post: the correction unless missing or empty, else the cleaned caption."""
    corr = spell_corrections(spark, root, corrections)
    last = keep_first(corr, ["media_id"], [F.desc("checked_at"), F.desc_nulls_last("corrected_text")])
    j = last.join(post_captions(spark, root), "media_id")
    used = F.col("corrected_text").isNotNull() & (F.col("corrected_text") != "")
    return j.select("media_id", F.when(used, F.col("corrected_text"))
                    .otherwise(F.col("media_cn_cleaned")).alias("text"), used.alias("used_correction"))


def corrected_caption_join(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows paired with spell corrections through their cleaned caption, one row per
    caption on each side."""
    left = keep_first(corpus_frame(spark, root).select("media_id", "media_cn_cleaned"),
                      ["media_cn_cleaned"], [F.asc("media_id")])
    corr = read_table(spark, root, "spell_corrections").join(post_captions(spark, root), "media_id")
    right = keep_first(corr, ["media_cn_cleaned"],
                       [F.desc("checked_at"), F.asc("media_id"), F.desc_nulls_last("corrected_text")])
    return left.join(right.select("media_cn_cleaned", "corrected_text"), "media_cn_cleaned").select(
        "media_cn_cleaned", "media_id", "corrected_text")


def training_frame(spark: SparkSession, root: str, materialize: bool = False,
                   annotations: str | None = None, corrections: str | None = None) -> DataFrame:
    """The corpus with each post's preferred text: the non-empty spell correction, else the
    cleaned caption. Every training set is a projection of this frame. With
    ``materialize`` it is checkpointed, so jobs that read it several times compute it once."""
    corr = corrected_captions(spark, root, corrections).where("used_correction").select(
        "media_id", F.col("text").alias("_corrected"))
    frame = corpus_frame(spark, root, annotations).join(corr, "media_id", "left").withColumn(
        "text", F.coalesce("_corrected", "media_cn_cleaned")).drop("_corrected")
    return frame.checkpoint(eager=True) if materialize else frame


def _multilabel(frame: DataFrame, labels) -> DataFrame:
    return frame.select("media_id", "text", decode_label("label_id", labels).alias("single_label"),
                        "label_id", F.col("label_list").alias("multi_label"))


def multilabel_training_set(spark: SparkSession, root: str) -> DataFrame:
    """One-field training rows: preferred caption text, single label from its id, label list."""
    return _multilabel(training_frame(spark, root), read_taxonomy(spark, root).labels)


def three_field_training_set(spark: SparkSession, root: str, annotations: str | None = None,
                             corrections: str | None = None) -> DataFrame:
    """Three-field training rows: cleaned name and bio, preferred caption text, labels. Answers
    in the given reply stores count with those of the tables."""
    return training_frame(spark, root, annotations=annotations, corrections=corrections).select(
        "media_id", "acnt_sub_nm_cleaned", "intro_txt_cleaned", "text",
        F.col("revised_label").alias("single_label"), "label_id", "label_list")


def multi_hot_targets(spark: SparkSession, root: str) -> DataFrame:
    """Each training row's label list as a 0/1 vector over the taxonomy classes."""
    tax = read_taxonomy(spark, root)
    return multilabel_training_set(spark, root).select(
        "media_id", multi_hot("multi_label", tax.labels).alias("target"))


def split_frame(frame: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """The labelled rows of a training frame with their deterministic per-class split."""
    labelled = frame.where(F.col("label_id").isNotNull())
    split = cp.stratified_split(labelled.select("media_id", "label_id"), "label_id", "media_id",
                                test_share, seed)
    return labelled.join(split.select("media_id", "split"), "media_id")


def stratified_split(spark: SparkSession, root: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Deterministic per-class 80/20 split of the three-field training rows."""
    rows = training_frame(spark, root).where(F.col("label_id").isNotNull())
    return cp.stratified_split(rows.select("media_id", "label_id"), "label_id", "media_id",
                               test_share, seed).select("media_id", "label_id", "split")


def account_split(spark: SparkSession, root: str, test_share: float = 0.2) -> DataFrame:
    """The labelled training rows split so that no account is on both sides, which shows how a
    classifier does on creators it has never seen. Every class keeps its share as nearly as its
    largest accounts allow; a row without account counts as one of its own."""
    rows = (training_frame(spark, root).where(F.col("label_id").isNotNull())
            .select("media_id", "acnt_id", "label_id").checkpoint(eager=True))
    return split_by_group(rows, "label_id", "acnt_id", "media_id", test_share)


def token_length_stats(spark: SparkSession, root: str, max_length: int = 128) -> DataFrame:
    """p90, p95, p99 (linear interpolation) and maximum of truncated piece counts with start
    and end markers, over the training split. Lengths are small integers, so the exact
    percentile keeps one counter per distinct length."""
    rows = split_frame(training_frame(spark, root, materialize=True)).where(F.col("split") == "train")
    n = F.least(F.lit(max_length), cp.word_pieces("text") + F.lit(2))
    q = F.percentile(n, F.array(F.lit(0.9), F.lit(0.95), F.lit(0.99)))
    return rows.agg(q.alias("q"), F.max(n).cast("int").alias("max_len")).select(
        F.col("q")[0].alias("p90"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"), "max_len")


def corpus_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the one-field training set as CSV (header, leading row index, arrays as JSON
    text) and return what reads back with the same options."""
    out = out or run_dir(spark, "corpus_csv")
    rows = multilabel_training_set(spark, root).select(
        "media_id", "text", "label_id", F.to_json("multi_label").alias("multi_label"))
    indexed = cp.row_index(rows, [F.asc("media_id")]).select(
        "row_id", "media_id", "text", "label_id", "multi_label")
    write_corpus_csv(indexed, out)
    return read_corpus_csv(
        spark, out, "row_id bigint, media_id string, text string, label_id int, multi_label string")


# ------------------------------------------------------------------ annotation requests

def annotation_backlog(spark: SparkSession, root: str, annotations: str | None = None) -> DataFrame:
    """Distinct-caption posts without a usable annotator reply, with the number of attempts.

    A reply is usable when it has no error and is not blank; 'Unknown' counts as done.
    New replies, in the table or in the reply store ``annotations``, remove exactly the
    answered posts.
    """
    replies = label_replies(spark, root, annotations)
    posts = (read_table(spark, root, "ig_media").where(F.col("media_cn").isNotNull())
             .select("media_id", "acnt_id", "media_cn", "collected_at", "year", "week"))
    cand = cp.distinct_captions(cp.latest_posts(posts))
    done = replies.where(cp.usable_reply()).select("media_id")
    attempts = replies.groupBy("media_id").agg(F.count(F.lit(1)).alias("attempts"))
    return (cand.join(done, "media_id", "left_anti").join(attempts, "media_id", "left")
            .select("media_id", "acnt_id", clean_text("media_cn").alias("media_cn_cleaned"),
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))


LABELLING_TEMPLATE = (
    "Classify this social-media account post into up to three of the categories below, "
    "joined by '@', most fitting first. If unsure, answer '" + OTHER_LABEL + "'.\n"
    "Categories: %s\nDisplay name: %s\nBio: %s\nCaption: %s\nAnswer:"
)

AUGMENTATION_TEMPLATE = (
    "Write %d new, varied social-media captions for the category '%s', one per line, each "
    "starting with '- '. Examples of real captions in this category:\n%s"
)


def labelling_prompts(spark: SparkSession, root: str, annotations: str | None = None) -> DataFrame:
    """One annotation request per backlog post with its cleaned name, bio and caption and the
    allowed categories."""
    tax = read_taxonomy(spark, root)
    prof = latest_profile(read_table(spark, root, "ig_profiles")).select(
        "acnt_id", clean_text("acnt_sub_nm").alias("_name"), clean_text("intro_txt").alias("_bio"))
    b = annotation_backlog(spark, root, annotations).join(prof, "acnt_id", "left")
    prompt = F.format_string(LABELLING_TEMPLATE, F.lit(", ".join(tax.labels)),
                             F.coalesce("_name", F.lit("")), F.coalesce("_bio", F.lit("")),
                             F.col("media_cn_cleaned"))
    return b.select("media_id", prompt.alias("prompt"))


def augmentation_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One generation request per short class: its deficit and example captions as lines."""
    deficits = class_deficits(spark, root)
    ex = examples_per_label(spark, root)
    lines = ex.groupBy("label").agg(
        F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_ex"))
    j = deficits.join(lines, "label", "left")
    texts = F.coalesce(F.transform("_ex", lambda s: F.concat(F.lit("- "), s["text"])),
                       F.array().cast("array<string>"))
    prompt = F.format_string(AUGMENTATION_TEMPLATE, F.col("deficit").cast("int"), F.col("label"),
                             F.array_join(texts, "\n"))
    return j.select("label", F.col("deficit").alias("n_requested"),
                    F.size(texts).cast("bigint").alias("examples"), prompt.alias("prompt"))


def generated_rows_explode(spark: SparkSession, root: str) -> DataFrame:
    """Split multi-line replies into one candidate text per non-blank line."""
    replies = read_table(spark, root, "label_replies").where(F.col("reply").isNotNull())
    return cp.explode_generated(replies, "reply", "reply_id")


