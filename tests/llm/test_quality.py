"""Quality rules against a plain count, and the classifier's accuracy on documents it never saw."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from catfold.llm import measures, quality_classifier, quality_rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "\n", "a", "a\na", "a\n\na\n", "a b c d e", "a b c d e a b c d e", "# * é é\n# * é é\r\n# * é é"]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "é", "|", "a b c d e "]) for _ in range(rng.randrange(80)))
              for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = quality_rules.target_weights(docs, docs.limit(0))
    assert not weights.any()
    for r in quality_rules.apply_rules(docs, weights).collect():
        want = plain_measures(r.text)
        assert tuple(r[m] for m in quality_rules.MEASURES) == want, r.text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and r.kept == (not r.base_failed)


def test_ratio_prefers_trusted_texts(spark):
    good = [(i, f"the river ran past house number {i} and nobody minded the noise it made") for i in range(50)]
    junk = [(100 + i, f"%%% $$$ ### {i} %%% $$$ ### &&& *** {i} &&& *** @@@ ~~~ %%%{i} ^^^ ;;;") for i in range(50)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    weights = quality_rules.target_weights(docs, docs.where("doc_id < 30"))
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(docs, weights).collect()}
    assert all(kept[i] for i, _ in good) and not any(kept[i] for i, _ in junk)


def test_every_trusted_text_counts(spark):
    """More trusted texts than a sample would hold, each with an n-gram of its own kind."""
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 5, "0").alias("text"))
    weights = quality_rules.target_weights(docs, docs)
    assert not weights.any()


def test_gram_counts_cover_every_text(spark):
    docs = spark.createDataFrame([("abcde", True), ("abcd", False), ("abc", True), (None, True), ("", None)], "text string, g boolean")
    marked, every = measures.count_grams(docs.withColumn("all", F.lit(True)), ["g", "all"])
    assert marked.sum() == 2 and every.sum() == 3


def test_odd_documents(spark, odd_docs):
    weights = quality_rules.target_weights(odd_docs, odd_docs.select("doc_id"))
    assert quality_rules.apply_rules(odd_docs, weights).count() == odd_docs.count()
    assert quality_rules.apply_rules(odd_docs.limit(0), weights).count() == 0
    model = quality_classifier.fit_text_model(odd_docs, odd_docs.selectExpr("doc_id", "1 as quality"))
    assert model is None
    judged = quality_classifier.classify(odd_docs, model)
    assert judged.count() == odd_docs.count() and judged.where("not kept").count() == 0
    assert quality_classifier.classify(odd_docs.limit(0), model).count() == 0


def test_columns_with_clashing_names(odd_docs):
    extra = odd_docs.selectExpr("*", "1 as _host", "2 as _path", "3 as _quality", "4 as _measures", "5 as __host", "6 as _host_n")
    judged = quality_classifier.classify(extra, None)
    assert judged.where("_host = 1 and _path = 2 and _quality = 3 and __host = 5 and _host_n = 6").count() == odd_docs.count()
    weights = quality_rules.target_weights(extra, odd_docs.select("doc_id"))
    assert quality_rules.apply_rules(extra, weights).where("_measures = 4").count() == odd_docs.count()


def test_ratio_equals_plain_counts(spark):
    """The mean log ratio of smoothed 4-gram shares, worked out for each bucket by hand."""
    rng = random.Random(9)
    texts = ["".join(rng.choice("abcé ") for _ in range(rng.randrange(40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = quality_rules.target_weights(docs, docs.where("doc_id < 20"))

    def grams(text):
        data = text.encode()
        return [int.from_bytes(data[i:i + 4], "little") * 0x9E3779B1 % 2**32 >> 16 for i in range(len(data) - 3)]

    target, corpus = (Counter(g for t in part for g in grams(t)) for part in (texts[:20], texts))
    share = lambda counts, g: math.log((counts[g] + 1) / (counts.total() + 65536))
    for r in quality_rules.apply_rules(docs, weights).collect():
        found = grams(r.text)
        want = sum(share(target, g) - share(corpus, g) for g in found) / max(1, len(found))
        assert math.isclose(r.ratio, want, abs_tol=1e-9)


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(3)) == 0
    model = quality_classifier.fit_text_model(docs, labels.where(~held_out))
    judged = quality_classifier.classify(docs, model).select("doc_id", "kept")
    right = judged.join(labels.where(held_out), "doc_id").select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")))
    assert right.first()[0] > 0.95


def test_sparse_sites_lean_on_the_level_above(spark):
    """Made-up sites: a large bad one, a large good one, and one with a single document."""
    rows = [("bad", "x", 0.1)] * 300 + [("good", "x", 0.9)] * 300 + [("tiny", "x", 0.1)]
    docs = spark.createDataFrame(rows, "source string, lang string, _quality double")
    sites, overall, host_prior, path_prior = quality_classifier.site_evidence(docs)
    assert abs(overall - 0.5) < 0.01 and sites.count() == 3
    assert quality_classifier.MIN_PRIOR <= min(host_prior, path_prior) <= quality_classifier.MAX_PRIOR
