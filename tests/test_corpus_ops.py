import hashlib

from pyspark.sql import functions as F

from catfold.operators import corpus as cp


def _brute_split(ids_labels, share=0.2, seed=42):
    by = {}
    for i, lab in ids_labels:
        by.setdefault(lab, []).append(i)
    out = {}
    for lab, ids in by.items():
        ids.sort(key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
        t = int(share * len(ids) + 0.5)
        for k, i in enumerate(ids):
            out[i] = "test" if k < t else "train"
    return out


def test_stratified_split_matches_brute_force_and_partitioning(spark):
    # A large class, a small class, singletons and one class of 7 rows.
    rows = [(f"m{i}", 0) for i in range(403)] + [(f"s{i}", 1) for i in range(13)] + \
           [("x", 2), ("y", 3)] + [(f"q{i}", 4) for i in range(7)]
    df = spark.createDataFrame(rows, "media_id string, label_id int")
    expected = _brute_split(rows)
    for frame, digits in ((df, 4), (df.repartition(7), 1), (df.repartition(3, "label_id"), 2)):
        got = {r["media_id"]: r["split"] for r in cp.stratified_split(frame, "label_id", "media_id",
                                                                       bucket_digits=digits).collect()}
        assert got == expected


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(F.format_string("k%04d", (F.col("id") * 7919) % 1000).alias("k"))
    got = cp.row_index(df.repartition(9), [F.asc("k")]).orderBy("row_id").collect()
    assert [r["row_id"] for r in got] == list(range(1000))
    assert [r["k"] for r in got] == sorted(r["k"] for r in got)


def test_explode_generated_lines(spark):
    # Made-up generator replies for the test.
    df = spark.createDataFrame([(1, "- one\n\n two\n---"), (2, "\t- x \r\n   ")], "id int, reply string")
    got = [(r["id"], r["line_no"], r["text"]) for r in
           cp.explode_generated(df, "reply", "id").orderBy("id", "line_no").collect()]
    assert got == [(1, 1, "one"), (1, 3, "two"), (1, 4, ""), (2, 1, "- x")]


def test_word_pieces(spark):
    df = spark.createDataFrame([("a  b\tc",), ("",), ("   ",), (None,), ("한국어　text",)], "t string")
    assert [r["n"] for r in df.select(cp.word_pieces("t").alias("n")).collect()] == [3, 0, 0, 0, 2]


def test_reviewed_and_latest_reply(spark):
    ts = F.to_timestamp
    reviews = spark.createDataFrame(
        [(1, "m", " 기타 ", "2025-01-01"), (2, "m", "패션", "2025-01-01"), (3, "n", "뷰티", "2024-01-01")],
        "review_id long, media_id string, revised_label string, d string").withColumn("reviewed_at", ts("d"))
    got = {r["media_id"]: (r["reviewed_label"], r["reviews"]) for r in cp.reviewed(reviews).collect()}
    assert got == {"m": ("패션", 2), "n": ("뷰티", 1)}
    # Made-up annotator replies for the test.
    replies = spark.createDataFrame(
        [(1, "m", "'골프'", "2025-01-01"), (2, "m", "죄송하지만 모르겠어요", "2025-01-01")],
        "reply_id long, media_id string, reply string, d string").withColumn("requested_at", ts("d"))
    last = cp.latest_reply(replies).collect()[0]
    assert last["repaired_label"] == "기타" and last["label_list"] == ["죄송하지만 모르겠어요"]


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=6),
       st.sampled_from([0.1, 0.2, 0.5]))
def test_stratified_split_property(spark, sizes, share):
    rows = [(f"id{c}_{i}", c) for c, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "media_id string, label_id int").repartition(5)
    got = {r["media_id"]: r["split"] for r in
           cp.stratified_split(df, "label_id", "media_id", share, bucket_digits=1).collect()}
    assert got == _brute_split(rows, share)
