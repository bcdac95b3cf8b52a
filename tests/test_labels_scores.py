import math

from pyspark.sql import functions as F

from catfold.functions.labels import clean_label, decode_label, encode_label, parse_labels, primary_label, remap_label
from catfold.functions.scores import average_logits, multi_hot, softmax, top_index

TAXONOMY = ["IT", "게임", "뷰티", "패션"]


def _rows(spark, values, expr, schema="x string"):
    return [r["y"] for r in spark.createDataFrame([(v,) for v in values], schema).select(expr.alias("y")).collect()]


def test_parse_labels(spark):
    got = _rows(spark, [" 패션 @@뷰티@ ", None, "@", "a\n@ b"], parse_labels("x"))
    assert got == [["패션", "뷰티"], [], [], ["a", "b"]]
    assert _rows(spark, [" 패션 @@뷰티@ ", "@"], primary_label(parse_labels("x"))) == ["패션", None]


def test_clean_label(spark):
    values = ["'일상'", "이 글은 '맛집' 말고 '여행'", "죄송하지만 패션", "IT", None, "  ", "Unknown",
              "`패션`\n", "패션 주세요"]
    assert _rows(spark, values, clean_label("x")) == [
        "일상", "여행", "기타", "기타", "기타", "기타", "기타", "패션", "기타"]
    assert _rows(spark, ["IT"], clean_label("x", known_labels=TAXONOMY)) == ["IT"]


def test_remap_label(spark):
    assert _rows(spark, ["골프웨어", "명품골프", "뷰티", "부동산"], remap_label("x")) == ["스포츠", "스포츠", "뷰티", "기타"]


def test_encode_decode(spark):
    got = spark.createDataFrame([("뷰티",), ("뷰티 ",), (None,)], "x string").select(
        encode_label("x", TAXONOMY).alias("i")).select("i", decode_label("i", TAXONOMY).alias("d")).collect()
    assert [(r["i"], r["d"]) for r in got] == [(2, "뷰티"), (None, None), (None, None)]


def test_softmax_and_top_index(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([1000.0, 0.0, -1000.0],)], "x array<double>")
    rows = df.select(softmax("x").alias("p"), top_index("x").alias("i")).collect()
    assert rows[0]["i"] == 1 and rows[1]["i"] == 0
    for r in rows:
        assert math.isclose(sum(r["p"]), 1.0, abs_tol=1e-12)
    e = [math.exp(v - 3.0) for v in (1.0, 3.0, 3.0)]
    assert all(math.isclose(a, b / sum(e)) for a, b in zip(rows[0]["p"], e))


def test_average_logits_and_multi_hot(spark):
    df = spark.createDataFrame([([2.0, 0.0], [0.0, 4.0], ["게임", "x", "게임"])],
                               "a array<double>, b array<double>, l array<string>")
    r = df.select(average_logits("a", "b").alias("m"), multi_hot("l", TAXONOMY).alias("h")).collect()[0]
    assert r["m"] == [1.0, 2.0]
    assert r["h"] == [0.0, 1.0, 0.0, 0.0]
    empty = spark.createDataFrame([(None,)], "l array<string>").select(multi_hot("l", TAXONOMY).alias("h"))
    assert empty.collect()[0]["h"] == [0.0] * 4


def test_top_index_null(spark):
    df = spark.createDataFrame([(None,)], "x array<double>")
    assert df.select(top_index("x").alias("i")).collect()[0]["i"] is None
    assert F is not None
