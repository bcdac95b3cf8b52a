"""Training, selection, evaluation and batch scoring jobs for the category classifiers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.functions.labels import decode_label
from catfold.functions.scores import average_logits, multi_hot, softmax, top_index
from catfold.functions.text import model_input
from catfold.operators import corpus as cp
from catfold.operators import models as ml
from catfold.operators import tokens as tk
from catfold.operators.accounts import rollup_from_votes, usable_pairs
from catfold.operators.epochs import EpochTrainer
from catfold.operators.networks import ExternalNetwork
from catfold.plans import weekly
from catfold.plans.corpus import split_frame, training_frame
from catfold.plans.inputs import three_field_labels, week_inputs
from catfold.session import run_dir
from catfold.sources.tables import read_taxonomy, snapshot_weeks, week_monday

THREE_FIELD, CAPTION_ONLY, ENSEMBLE = "three_field", "caption_only", "ensemble"

# Candidate settings compared by model selection, in a fixed order.
CANDIDATES = (
    ml.Learner("naive_bayes_smooth_1", "naive_bayes", smoothing=1.0),
    ml.Learner("naive_bayes_smooth_0.1", "naive_bayes", smoothing=0.1),
    ml.Learner("naive_bayes_unigrams", "naive_bayes", smoothing=1.0, bigrams=False),
)


def three_field_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled training rows with both model inputs and the 80/20 split, checkpointed
    so that every fit and evaluation reads the same materialised rows."""
    rows = split_frame(training_frame(spark, root)).select(
        "media_id", "label_id", "text", "split",
        model_input("acnt_sub_nm_cleaned", "intro_txt_cleaned", "text").alias("model_input"))
    return rows.checkpoint(eager=True)


def caption_rows(spark: SparkSession, root: str) -> DataFrame:
    """One-field rows with a label id and the split, checkpointed."""
    return split_frame(training_frame(spark, root)).select(
        "media_id", "label_id", "text", "split").checkpoint(eager=True)


def fit_and_save(rows: DataFrame, text_col: str, labels: Sequence[str], out: str,
                 learner: ml.Learner = ml.DEFAULT_LEARNER) -> ml.TextClassifier:
    """Fit a classifier on the train rows and save it with the taxonomy under ``out``."""
    model = ml.fit_classifier(rows.where("split = 'train'"), text_col, "label_id", len(labels), learner)
    ml.ClassifierBundle(model, labels, text_col).save(rows.sparkSession, out)
    return model


def train_and_evaluate(spark: SparkSession, root: str, out: str | None = None,
                       learner: ml.Learner = ml.DEFAULT_LEARNER) -> DataFrame:
    """Train the three-field and caption-only classifiers on the train split, save both with
    the taxonomy under ``out``, and report held-out accuracy of each and of the ensemble
    that averages their logits."""
    out = out or run_dir(spark, "models")
    labels = read_taxonomy(spark, root).labels
    rows = three_field_rows(spark, root)
    test = rows.where("split = 'test'")
    m3 = fit_and_save(rows, "model_input", labels, f"{out}/{THREE_FIELD}", learner)
    mc = fit_and_save(rows, "text", labels, f"{out}/{CAPTION_ONLY}", learner)
    scored = ml.logits(mc, ml.logits(m3, test, "_l3"), "_lc").withColumn(
        "_avg", average_logits("_l3", "_lc"))
    per_model = scored.select("label_id", F.explode(F.array(
        F.struct(F.lit(THREE_FIELD).alias("model"), top_index("_l3").alias("idx")),
        F.struct(F.lit(CAPTION_ONLY).alias("model"), top_index("_lc").alias("idx")),
        F.struct(F.lit(ENSEMBLE).alias("model"), top_index("_avg").alias("idx")),
    )).alias("m"))
    return per_model.groupBy(F.col("m.model").alias("model")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("m.idx") == F.col("label_id")).cast("double")).alias("accuracy"))


def train_caption_classifier(spark: SparkSession, root: str, out: str | None = None,
                             learner: ml.Learner = ml.DEFAULT_LEARNER) -> DataFrame:
    """Train a caption classifier on the train split, save it, and compare its held-out
    accuracy with always answering the train split's most frequent label (ties: the smallest)."""
    rows = caption_rows(spark, root)
    model = fit_and_save(rows, "text", read_taxonomy(spark, root).labels, out or run_dir(spark, "caption_model"), learner)
    counts = rows.where("split = 'train'").groupBy("label_id").count().collect()  # a row per class
    most = min(counts, key=lambda r: (-r["count"], r["label_id"]), default={"label_id": None})["label_id"]
    share = lambda hit: F.avg(hit.cast("double"))
    return ml.logits(model, rows.where("split = 'test'"), "_l").agg(
        F.lit(sum(r["count"] for r in counts)).cast("long").alias("n_train"), F.count("*").alias("n_test"),
        share(top_index("_l") == F.col("label_id")).alias("accuracy"),
        share(F.col("label_id") == F.lit(most)).alias("majority_accuracy"))


def model_selection(spark: SparkSession, root: str, out: str | None = None,
                    candidates: tuple[ml.Learner, ...] = CANDIDATES) -> DataFrame:
    """Compare candidate settings on a stratified validation part of the train split (the
    test split is never used) and save the most accurate one (ties: the earliest)."""
    out = out or run_dir(spark, "selected_model")
    tax = read_taxonomy(spark, root)
    train = caption_rows(spark, root).where(F.col("split") == "train").drop("split")
    parts = cp.stratified_split(train, "label_id", "media_id", 0.2, seed=7).checkpoint(eager=True)
    fit_rows, valid = parts.where(F.col("split") == "train"), parts.where(F.col("split") == "test")
    results = []
    models = []
    for learner, m in zip(candidates, ml.fit_candidates(fit_rows, "text", "label_id", len(tax), candidates)):
        acc = (ml.logits(m, valid, "_l").select(
            F.avg((top_index("_l") == F.col("label_id")).cast("double")).alias("a")).collect()[0]["a"])
        results.append((learner.name, float(acc or 0.0)))
        models.append(m)
    best = max(range(len(results)), key=lambda i: (results[i][1], -i))
    ml.ClassifierBundle(models[best], tax.labels, "text").save(spark, out)
    return spark.createDataFrame([(n, a, i == best) for i, (n, a) in enumerate(results)],
                                 "candidate string, accuracy double, chosen boolean")


def best_epoch_training(spark: SparkSession, root: str, out: str | None = None, epochs: int = 3) -> DataFrame:
    """Train the three-field classifier for several epochs, measure it on the test split after
    each, and save the most accurate state (ties: the earliest) with the taxonomy under ``out``.
    The saved classifier serves every job that takes one."""
    labels = read_taxonomy(spark, root).labels
    rows = three_field_rows(spark, root)
    test = rows.where("split = 'test'")
    trainer = EpochTrainer(rows.where("split = 'train'"), "model_input", "label_id", "media_id", len(labels))
    found, best, kept = [], -1.0, None
    for epoch in range(1, epochs + 1):
        model = trainer.run_epoch()
        n, hits = ml.logits(model, test, "_l").agg(
            F.count("*"), F.count_if(top_index("_l") == F.col("label_id"))).first()
        accuracy = hits / n if n else 0.0
        found.append((epoch, n, accuracy))
        if accuracy > best:
            best, kept = accuracy, (epoch, model)
    ml.ClassifierBundle(kept[1], labels, "model_input").save(spark, out or run_dir(spark, "best_epoch"))
    return spark.createDataFrame([(*row, row[0] == kept[0]) for row in found],
                                 "epoch int, n long, accuracy double, chosen boolean")


def train_multilabel_classifier(spark: SparkSession, root: str, threshold: float = 0.5,
                                parallelism: int = 4) -> DataFrame:
    """One yes/no naive Bayes classifier per category on multi-hot targets, trained on the
    train split; exact-match accuracy and top-1 hit rate on the test split.

    Features are computed once and checkpointed; the per-class fits are independent and
    run as concurrent Spark jobs.
    """
    tax = read_taxonomy(spark, root)
    k = len(tax)
    frame = training_frame(spark, root, materialize=True)
    split = split_frame(frame).select("media_id", "split")
    rows = frame.select("media_id", "text", multi_hot("label_list", tax.labels).alias("target"))
    rows = rows.where(F.exists("target", lambda x: x > 0))
    rows = rows.join(split, "media_id", "left").withColumn(
        "split", F.coalesce("split", F.lit("train")))
    learner = ml.DEFAULT_LEARNER
    featurizer = ml.Pipeline(stages=ml.feature_stages("text", learner)).fit(rows)
    feats = featurizer.transform(rows).select("media_id", "target", "split", ml.FEATURES).checkpoint(eager=True)
    train, test = feats.where(F.col("split") == "train"), feats.where(F.col("split") == "test")

    # Positive rows per class in one pass; a class with no positive (or no negative) training
    # row gets a constant score instead of a model.
    totals = train.agg(F.count(F.lit(1)).alias("n"),
                       *[F.sum(F.col("target")[c]).alias(f"p{c}") for c in range(k)]).collect()[0]
    positives = [totals[f"p{c}"] or 0 for c in range(k)]
    trainable = [c for c in range(k) if 0 < positives[c] < totals["n"]]

    def fit(c: int):
        data = ml.with_class_count(train.withColumn("_y", F.col("target")[c]), "_y", 2)
        return ml.NaiveBayes(featuresCol=ml.FEATURES, labelCol="_y", modelType="multinomial",
                             probabilityCol=f"_p{c}", rawPredictionCol=f"_r{c}",
                             predictionCol=f"_d{c}").fit(data)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = dict(zip(trainable, pool.map(fit, trainable)))
    scored = test.select("media_id", "target", ml.FEATURES)
    for c in range(k):
        if c in models:
            scored = models[c].transform(scored).withColumn(
                f"_s{c}", ml.vector_to_array(f"_p{c}")[1]).drop(f"_p{c}", f"_r{c}", f"_d{c}")
        else:
            scored = scored.withColumn(f"_s{c}", F.lit(1.0 if positives[c] > 0 else 0.0))
    probs = F.array(*[F.col(f"_s{c}") for c in range(k)])
    predicted = F.transform(probs, lambda p: F.when(p >= threshold, F.lit(1.0)).otherwise(F.lit(0.0)))
    first = top_index(probs)
    res = scored.select(
        (predicted == F.col("target")).alias("_exact"),
        (F.get(F.col("target"), first) > 0).alias("_hit"))
    return res.agg(F.count(F.lit(1)).alias("n_test"),
                   F.avg(F.col("_exact").cast("double")).alias("exact_match"),
                   F.avg(F.col("_hit").cast("double")).alias("first_choice_hit"))


def model_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the caption classifier with its taxonomy, reload it in a fresh session, and
    compare both copies' scores on the test split."""
    out = out or run_dir(spark, "roundtrip_model")
    tax = read_taxonomy(spark, root)
    rows = caption_rows(spark, root)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    bundle = ml.ClassifierBundle(ml.fit_classifier(train, "text", "label_id", len(tax)),
                                 tax.labels, "text")
    bundle.save(spark, out)
    fresh = spark.newSession()
    loaded = ml.ClassifierBundle.load(fresh, out)
    a = bundle.predict(test.select("media_id", "text")).select(
        "media_id", F.col("probabilities").alias("pa"), F.col("top_label").alias("ta"))
    b = loaded.predict(test.select("media_id", "text")).select(
        "media_id", F.col("probabilities").alias("pb"), F.col("top_label").alias("tb"))
    diff = F.array_max(F.zip_with("pa", "pb", lambda x, y: F.abs(x - y)))
    return a.join(b, "media_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ta") == F.col("tb")).alias("same_top"),
        F.coalesce(F.max(diff), F.lit(0.0)).alias("max_abs_diff"),
    ).withColumn("labels", F.lit(len(loaded.labels)).cast("int"))


def write_week_scores(spark: SparkSession, root: str, bundle: ml.ClassifierBundle, as_of: dt.date | str | None,
                      out: str) -> DataFrame:
    """Score every usable pair of the week and write the scores in the layout of
    ``model_scores``, with the handle of each pair's profile beside it."""
    pairs = usable_pairs(*week_inputs(spark, root, as_of)).select(
        "acnt_id", "acnt_nm", "media_id",
        model_input("acnt_sub_nm_cleaned", "intro_txt_cleaned", "media_cn_cleaned").alias(bundle.text_col))
    ml.logits(bundle.model, pairs).select(
        "media_id", "acnt_id", F.lit(THREE_FIELD).alias("model_nm"), "logits",
        F.current_timestamp().alias("scored_at"), "acnt_nm").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def batch_scoring(spark: SparkSession, root: str, model: str, as_of: dt.date | str | None = None,
                  out: str | None = None) -> DataFrame:
    """Score every usable pair of one week with the three-field classifier saved at ``model``
    and write the scores as a table; returns their probabilities and top label."""
    bundle = ml.ClassifierBundle.load(spark, model)
    scores = write_week_scores(spark, root, bundle, as_of, out or run_dir(spark, "batch_scores"))
    found = scores.select("acnt_id", "media_id", softmax("logits").alias("probabilities"))
    return found.withColumn("top_label_idx", top_index("probabilities")).withColumn(
        "top_label", decode_label("top_label_idx", bundle.labels))


def external_model_scoring(spark: SparkSession, root: str, network: str, as_of: dt.date | str | None = None,
                           out: str | None = None) -> DataFrame:
    """Score every usable pair of one week with the neural network in the ONNX file ``network``, which
    takes the code points of a model input and returns a logit per category.

    The logits are written in the layout of ``model_scores``, as the weekly roll-up reads them;
    returns them with their top label and its probability."""
    labels = read_taxonomy(spark, root).labels
    bundle = ml.ClassifierBundle(ExternalNetwork(network, "model_input"), labels, "model_input")
    scores = write_week_scores(spark, root, bundle, as_of, out or run_dir(spark, "network_scores"))
    return (scores.select("acnt_id", "media_id", "logits", top_index("logits").alias("top_label_idx"))
            .withColumn("top_label", decode_label("top_label_idx", labels))
            .withColumn("top_prob", F.get(softmax("logits"), F.col("top_label_idx"))))


def fresh_score_refresh(spark: SparkSession, root: str, model: str, as_of: dt.date | str | None = None,
                        run_ts: dt.datetime | None = None, table: str | None = None) -> DataFrame:
    """The weekly refresh with fresh scores: every usable pair of the week is scored with the
    classifier saved at ``model`` and votes for its top label, so posts without a stored score count too.
    Ranking, defaults, member fields and the upsert are those of the weekly refresh."""
    day = weekly.resolve_as_of(spark, root, as_of)
    bundle = ml.ClassifierBundle.load(spark, model)
    scores = write_week_scores(spark, root, bundle, day, run_dir(spark, "week_scores"))
    votes = (scores.where("acnt_nm is not null")
             .groupBy("acnt_id", "acnt_nm", decode_label(top_index("logits"), bundle.labels).alias("label"))
             .agg(F.count("*").alias("votes")))
    profiles, posts = week_inputs(spark, root, day)
    rolled = rollup_from_votes(votes, posts.select("acnt_id").distinct(),
                               profiles.groupBy("acnt_id").agg(F.min("acnt_nm").alias("acnt_nm")))
    rows = weekly.member_rows(spark, root, rolled, run_ts or weekly.default_run_ts(day))
    return weekly.upsert_categories(spark, root, rows, table).where("action != 'unchanged'")


def score_drift(spark: SparkSession, root: str, model: str) -> DataFrame:
    """Per snapshot week and stored label, how many posts the classifier saved at ``model`` would
    label differently today, to decide when to train it anew.

    A post's fresh label is the one that most of its usable pairs in the week get, the smallest of
    equals. Inputs that come back in several weeks are scored once.
    """
    bundle, folder = ml.ClassifierBundle.load(spark, model), run_dir(spark, "score_drift")
    stored = three_field_labels(spark, root).select("media_id", F.col("top_label").alias("label"))
    for year, week in snapshot_weeks(spark, root):
        pairs = usable_pairs(*week_inputs(spark, root, week_monday(year, week)))
        (pairs.join(stored, "media_id", "left_semi")
         .groupBy("media_id", model_input("acnt_sub_nm_cleaned", "intro_txt_cleaned", "media_cn_cleaned").alias(bundle.text_col))
         .agg(F.count("*").alias("pairs")).write.parquet(f"{folder}/pairs/year={year}/week={week}"))
    inputs = spark.read.schema(f"media_id string, {bundle.text_col} string, pairs long, year int, week int").parquet(f"{folder}/pairs")
    scored = ml.logits(bundle.model, inputs.select(bundle.text_col).distinct())
    fresh = scored.select(bundle.text_col, decode_label(top_index("logits"), bundle.labels).alias("fresh"))
    votes = inputs.join(fresh, bundle.text_col).groupBy("year", "week", "media_id", "fresh").agg(F.sum("pairs").alias("votes"))
    winner = F.min(F.struct((-F.col("votes")).alias("rank"), "fresh"))["fresh"]
    return (votes.groupBy("year", "week", "media_id").agg(winner.alias("fresh")).join(stored, "media_id")
            .groupBy("year", "week", "label").agg(F.count("*").alias("posts"), F.count_if(F.col("fresh") != F.col("label")).alias("changed"))
            .withColumn("changed_share", F.col("changed") / F.col("posts")))


def tokenize_corpus(spark: SparkSession, root: str, max_length: int = 128) -> DataFrame:
    """Token ids and attention masks of every training text, padded to ``max_length``
    (128 or 512)."""
    if max_length not in (128, 512):
        raise ValueError("max_length must be 128 or 512")
    rows = split_frame(training_frame(spark, root)).select("media_id", "label_id", "split", "text")
    return tk.encode(rows, "text", max_length).drop("text")
