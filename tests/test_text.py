import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catfold.functions.text import clean_text, has_clean_text, is_blank, model_input, normalize_handle, strip_whitespace

CLEAN_CASES = [
    (None, ""),
    ("  Hello,  WORLD!! ", "hello world"),
    ("오늘의 #OOTD 😀 코디", "오늘의 ootd 코디"),
    ("1️⃣ 첫째 2번", "첫째 2번"),
    ("a b　c\nd", "a b c d"),
    ("a​b", "ab"),
    ("ㅋㅋㅋ ㅠㅠ", ""),
    ("Café Ünï", "caf n"),
    ("https://a.b/c?d=1", "httpsabcd1"),
    ("#⃣x *️⃣y", "x y"),
    ("\x1c\x85 가 나 ", "가 나"),
]


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).collect()[0]["y"]


@pytest.mark.parametrize("value,expected", CLEAN_CASES)
def test_clean_text_cases(spark, value, expected):
    assert _one(spark, clean_text("x"), value) == expected
    assert _one(spark, has_clean_text("x"), value) == (expected != "")


@pytest.mark.parametrize("value", ["1️⃣", "11⃣", "1️x", "#⃣", "*️⃣ 2️⃣", "é", "ㅋ", "7"])
def test_has_clean_text_keycaps(spark, value):
    assert _one(spark, has_clean_text("x"), value) == (_one(spark, clean_text("x"), value) != "")


def _python_clean(x):
    import re
    if x is None:
        return ""
    x = re.sub("[0-9#*]️?⃣", "", x)
    x = "".join(ch for ch in x if ("가" <= ch <= "힣") or (ch.isascii() and ch.isalnum())
                or ch.isspace())
    x = x.lower()
    return " ".join(x.split())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ9 \t\n 　​가힣ㅋé😀#*️⃣.,")),
                        max_size=30), min_size=20, max_size=40))
def test_clean_text_matches_python_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    rows = df.select("x", clean_text("x").alias("y"), clean_text(clean_text("x")).alias("z"),
                     has_clean_text("x").alias("h")).collect()
    for r in rows:
        assert r["y"] == _python_clean(r["x"])
        assert r["h"] == (r["y"] != "")
        assert r["z"] == r["y"]
        assert r["y"] == r["y"].lower()


def test_blank_and_strip(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t 　",), ("​",), (" a ",)], "x string")
    got = [(r["b"], r["s"]) for r in df.select(is_blank("x").alias("b"), strip_whitespace("x").alias("s")).collect()]
    assert got == [(True, None), (True, ""), (True, ""), (False, "​"), (False, "a")]


def test_normalize_handle(spark):
    assert _one(spark, normalize_handle("x"), "https://www.instagram.com/alice/") == "alice"
    assert _one(spark, normalize_handle("x"), "http://instagram.com/bob") == "http:instagram.combob"
    assert _one(spark, normalize_handle("x"), None) is None
    assert _one(spark, normalize_handle("x"), "") == ""


def test_model_input_keeps_slots(spark):
    df = spark.createDataFrame([("a", None, "c")], "n string, b string, c string")
    assert df.select(model_input("n", "b", "c").alias("m")).collect()[0]["m"] == "a [SEP]  [SEP] c"


def test_no_python_evaluation_in_expressions(spark):
    df = spark.createDataFrame([("x",)], "x string").select(
        clean_text("x"), is_blank("x"), normalize_handle("x"), F.length(clean_text("x")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
