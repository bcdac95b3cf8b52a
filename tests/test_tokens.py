from catfold.operators import tokens as tk


def test_encoding(spark):
    """Short made-up texts."""
    df = spark.createDataFrame([("a", "b A a c"), ("b", None), ("c", "z " * 200)], "k string, t string")
    rows = {r["k"]: r for r in tk.encode(df, "t", 8).collect()}
    start, b, a, again, c, end, *padding = rows["a"]["input_ids"]
    assert (start, end, padding) == (tk.CLS, tk.SEP, [tk.PAD] * 2) and a == again
    assert len({a, b, c}) == 3 and min(a, b, c) >= tk.FIRST_WORD_ID
    assert rows["a"]["attention_mask"] == [1] * 6 + [0] * 2
    assert rows["b"]["input_ids"] == [tk.CLS, tk.SEP] + [tk.PAD] * 6 and rows["b"]["n_tokens"] == 2
    assert rows["c"]["input_ids"][-1] == tk.SEP and sum(rows["c"]["attention_mask"]) == 8


def _keyword_model():
    """A made-up stand-in for an exported model: logits from keyword hits."""
    import numpy as np

    def predict(texts):
        out = np.zeros((len(texts), 3))
        for i, t in enumerate(texts):
            out[i, 0] = t.count("game")
            out[i, 1] = t.count("food")
            out[i, 2] = 0.5
        return out
    return predict


def test_score_external_batches(spark):
    from catfold.operators.models import score_external
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(
        ["game game", "food", "", None, "game food food"] * 7)], "k string, t string")
    rows = score_external(df.repartition(3), "t", _keyword_model, ["게임", "푸드", "일상"], 4).collect()
    got = {r["t"]: r["top_label"] for r in rows}
    assert got == {"game game": "게임", "food": "푸드", "": "일상", None: "일상", "game food food": "푸드"}
    assert all(abs(sum(r["probabilities"]) - 1) < 1e-12 for r in rows)


def test_conform(spark):
    from catfold.operators.accounts import conform
    from catfold.sources.schemas import SCHEMAS
    df = spark.createDataFrame([(7, "x")], "acnt_id bigint, name string")
    out = conform(df, SCHEMAS["account_categories"], {"name": "acnt_nm"})
    assert out.columns == [f.name for f in SCHEMAS["account_categories"].fields]
    r = out.collect()[0]
    assert r["acnt_id"] == "7" and r["acnt_nm"] == "x" and r["member_uid"] is None
