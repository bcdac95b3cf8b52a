"""Jobs that learn from stored answers: exact round trips, brute force and held-out rows."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from catfold.operators import consensus, correction, subwords
from catfold.plans import scores


@pytest.fixture(scope="module")
def middle(data_dir) -> str:
    return f"{data_dir}/sf0.01"


# ------------------------------------------------------------------ subwords


def test_subwords_of_unseen_text(spark, tokenizer_ranks):
    """Made-up texts; the vocabulary knows the first one only."""
    rows = spark.createDataFrame([("좋은 하루",), ("[SEP] Ünï 😀\t\n 漢字  x",), (None,), ("좋은 " * 900,)], "t string")
    vocabulary = subwords.used_vocabulary(rows.limit(1), ["t"], tokenizer_ranks)
    a, b, c, d = subwords.encode_fields(rows, ["t", "t"], vocabulary).collect()
    assert a.decoded_text == "좋은 하루 [SEP] 좋은 하루" and b.decoded_text == "[SEP] Ünï 😀 漢字 x [SEP] [SEP] Ünï 😀 漢字 x"
    assert b.input_ids.count(subwords.SEPARATOR) == 1  # typed separators are ordinary text
    assert c.n_tokens == 1 and c.input_ids[:4] == [subwords.START, subwords.SEPARATOR, subwords.END, subwords.PAD]
    assert d.input_ids[-1] == subwords.END and d.n_tokens > 1000 and sum(d.attention_mask) == 512


# ------------------------------------------------------------------ corrections

def word_distance(a, b):
    a, b = a.split(), b.split()
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_corrector_on_made_up_captions(spark):
    pairs = [("the cat sat edited", "the cat sat"), ("a dog ran edited", "a dog ran"), ("teh cat ran", "the cat ran"), ("the dgo sat", "the dog sat"),
             ("a morning walk", "a morning walk")] * 20
    counts = correction.correction_counts(spark.createDataFrame(pairs, "original string, expected string").repartition(4))
    corrector = correction.load_corrector(counts)
    assert corrector.correct("teh dgo ran edited") == "the dog ran"
    assert corrector.correct("a mornin walk") == "a morning walk"  # no pair has this slip
    assert corrector.correct("quite unknown words") == "quite unknown words"
    assert corrector.correct("edited") == "edited" and corrector.correct("") == ""
    empty = correction.load_corrector(counts.limit(0))
    assert empty.correct("teh cat") == "teh cat"
    assert list(correction.aligned("a b c x".split(), "a d".split())) == [("a", "a"), ("d", "b"), ("", "c"), ("", "x")]


def test_long_words_take_little_memory():
    """Made-up words of 100 letters, which have 200,000 slips together."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgh", k=100)) for _ in range(2000)]
    slip = lambda word: word[:50] + "x" + word[51:]
    corrector = correction.Corrector([(correction.FOLLOWS, "", w, 1000) for w in words] + [(correction.MEANT, words[0], slip(words[0]), 1)])
    tracemalloc.start()
    assert corrector.correct(slip(words[1])) == words[1]
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 4_000_000


# ------------------------------------------------------------------ labels


def test_reliability_of_made_up_sources(spark):
    """Source a is right nine times in ten, b half the time, c always says 0. Every tenth label is known."""
    pick, votes, known, truth = random.Random(4), [], [], {}
    for i in range(3000):
        truth[i] = pick.randrange(3)
        say = lambda right: truth[i] if pick.random() < right else pick.choice([x for x in range(3) if x != truth[i]])
        votes += [(i, "a", say(0.9)), (i, "b", say(0.5)), (i, "c", 0)]
        known += [(i, truth[i])] if i % 10 == 0 else []
    items = consensus.with_votes(spark.createDataFrame(votes, "item long, source string, label_id int"),
                                 spark.createDataFrame(known, "item long, label_id int"), ["a", "b", "c"])
    found = consensus.learn_reliability(items, ["a", "b", "c"], 3)
    right = np.array([np.diag(g) for g in found.given])
    assert np.allclose(right[0], 0.9, atol=0.05) and np.allclose(right[1], 0.5, atol=0.08) and np.allclose(right[2], [1, 0, 0], atol=0.01)
    agreed = {r.item: r.label_id for r in consensus.agreed_labels(items, found).collect()}
    assert sum(agreed[i] == t for i, t in truth.items()) > 0.88 * len(truth)
