"""Copies of benchmark items, exact and edited, and the whole pipeline."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

import corpus_pipeline
from catfold.llm import decontamination

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randrange(2, 8))) for _ in range(2000)]


def text(n, rng=RNG):
    return " ".join(rng.choice(["the", "of", "and", rng.choice(WORDS)]) for _ in range(n))


def plain_score(item, doc):
    row, best = [0] * (len(doc) + 1), 0
    for a in item:
        new = [0]
        for j, b in enumerate(doc):
            new.append(max(0, row[j] + (1 if a == b else -1), row[j + 1] - 1, new[j] - 1))
        row, best = new, max(best, *new)
    return best


def test_alignment_scores():
    rng = np.random.default_rng(2)
    for _ in range(50):
        items = rng.integers(2, 6, (4, 7)).astype(np.uint64)
        docs = rng.integers(2, 6, (4, 11)).astype(np.uint64)
        assert decontamination.local_scores(items, docs).tolist() == [plain_score(*p) for p in zip(items.tolist(), docs.tolist())]


def edited(words, rng):
    """Every tenth word changed, one left out, one added."""
    out = [w if i % 10 != 4 else rng.choice(WORDS) for i, w in enumerate(words.split())]
    del out[len(out) // 2]
    out.insert(len(out) // 3, "added")
    return " ".join(out)


def found(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    pairs = {(r.doc_id, r.item_id) for r in decontamination.benchmark_copies(docs, items, **options).collect()}
    clean = decontamination.without_benchmark_copies(docs, items, **options).collect()
    assert {r.doc_id for r in clean} == {r.doc_id for r in docs.collect()} - {d for d, _ in pairs}
    return pairs


def test_exact_and_edited_copies(spark):
    items = [(i, text(40)) for i in range(12)]
    docs = [(i, text(300)) for i in range(100)]
    planted = set()
    for i, (item, words) in enumerate(items):
        docs[i] = (i, text(90) + ". " + words.upper() + "! " + text(50))
        docs[20 + i] = (20 + i, edited(words, RNG) + " " + text(100))
        planted |= {(i, item), (20 + i, item)}
    docs += [(200 + i, text(20) + " " + items[0][1]) for i in range(60)]  # one item in many documents
    planted |= {(200 + i, 0) for i in range(60)}
    assert found(spark, docs, items) == planted
    assert found(spark, docs, items, portion_bytes=1000) == planted


def test_part_of_a_long_item(spark):
    item = text(120)
    part = " ".join(item.split()[30:55])
    assert found(spark, [(1, text(60) + " " + part), (2, text(200))], [(5, item)]) == {(1, 5)}


def test_densely_edited_copies(spark):
    """Only one short run in five is left of each item, and no other document holds the rest."""
    rng = random.Random(3)
    items = [(i, " ".join(rng.sample(WORDS, 40))) for i in range(20)]
    docs = [(i, text(60, rng) + " " + " ".join("changed" if k % 5 == 4 else w for k, w in enumerate(item.split())) + " " + text(60, rng))
            for i, item in items]
    assert found(spark, docs, items) == {(i, i) for i in range(20)}


def test_short_parts_of_long_items(spark):
    rng = random.Random(4)
    items = [(i, " ".join(rng.sample(WORDS, 50))) for i in range(20)]
    docs = [(i, text(60, rng) + " " + " ".join(item.split()[-22:]) + " changed") for i, item in items]
    assert found(spark, docs, items) == {(i, i) for i in range(20)}


def test_scripts_without_spaces(spark):
    """Exact and edited copies of made-up lines of Chinese, Japanese, Thai and Khmer characters."""
    rng = random.Random(5)
    items, docs = [], []
    for i, (first, last) in enumerate([(0x4E00, 0x9000), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x1780, 0x17A2)]):
        line = lambda n: "".join(chr(rng.randint(first, last)) for _ in range(n))
        a, b = line(20), line(20)
        items.append((i, f"{a}，{b}。"))
        docs += [(i, f"{line(60)}{a}，{b}。{line(60)}"), (10 + i, f"{line(60)}“{a[:9]}{line(1)}{a[10:]}, {b}”"), (20 + i, line(300))]
    assert found(spark, docs, items) == {(i + k, i) for i in range(4) for k in (0, 10)}


def test_punctuation_beyond_ascii(spark):
    words = text(30).split()
    docs = [(1, "\u00a0".join(words)), (2, "—".join(words)), (3, "“" + "”, “".join(words) + "”"), (4, "\u3000".join(words))]
    assert found(spark, docs, [(1, " ".join(words))]) == {(d, 1) for d, _ in docs}


def test_odd_rows(spark):
    words = text(30)
    docs = [(1, None), (2, ""), (None, words), (3, words), (3, words), (4, words + " " + words)]
    assert found(spark, docs, [(1, None), (2, ""), (3, "of the"), (4, words)]) == {(None, 4), (3, 4), (4, 4)}
    assert found(spark, docs, []) == set()
    assert found(spark, [], [(1, words)]) == set()


def test_short_items_as_whole_texts(spark):
    docs = [(1, "Yes."), (2, "yes it is so"), (3, "so, YES"), (4, "yes no")]
    assert found(spark, docs, [(1, "yes"), (2, "so yes")]) == {(1, 1), (3, 2)}


def test_search_equals_brute_force(spark):
    """Every text is aligned with every item; made-up texts with copies of parts, edited in many ways."""
    rng = random.Random(6)
    items = [(i, " ".join(rng.choice(WORDS[:300]) for _ in range(rng.choice([9, 15, 30, 60])))) for i in range(25)]
    docs = []
    for i in range(120):
        words = items[i % 25][1].split()
        rate = rng.choice([0, 0.05, 0.15, 0.3])
        words = [w for w in words if rng.random() > rate / 2]
        words = [rng.choice(WORDS) if rng.random() < rate else w for w in words]
        docs.append((i, " ".join([text(30, rng), *words[:rng.choice([8, 22, 60])], text(30, rng)])))
    want = set()
    for i, item in items:
        for d, doc in docs:
            n, score = len(item.split()), plain_score(item.split(), doc.split())
            if score >= min(max(decontamination.MIN_SIMILARITY * n, min(n, decontamination.MIN_SCORE)), decontamination.PASSAGE_SCORE):
                want.add((d, i))
    assert len(want) > 40 and found(spark, docs, items) == want


def test_copies_anywhere_in_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 64)
    items = [(i, text(30)) for i in range(30)]
    long = " ".join(text(RNG.randrange(10, 90)) + " " + words for _, words in items)
    assert found(spark, [(1, long), (2, text(3000))], items) == {(1, i) for i, _ in items}


def test_repetitive_text_in_bounded_memory(monkeypatch):
    """A made-up text that repeats a phrase of many items."""
    monkeypatch.setattr(decontamination, "MATCHES", 1 << 16)
    portion = decontamination.Portion(list(range(200)), [f"{text(10)} one of the many {text(10)}" for _ in range(200)])
    batch = pa.record_batch([pa.array(["one of the many " * 8_000])], ["text"])
    tracemalloc.start()
    (_, found, _, _), = portion.copies(iter([batch]), 0.5)
    assert not len(found) and tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()


def test_pipeline(spark, small):
    docs = corpus_pipeline.run(spark, small)
    ids = [r.doc_id for r in docs.collect()]
    assert ids and len(set(ids)) == len(ids) < spark.read.parquet(f"{small}/documents.parquet").count()
    assert all(len(r.ids) == len(r.ends) > 0 for r in docs.collect())


def test_pipeline_on_odd_and_empty_tables(spark, odd, scratch):
    """Null and repeated ids, null texts, and no rows at all."""
    kept = corpus_pipeline.run(spark, odd)
    assert kept.columns == ["doc_id", "source", "ids", "ends"] and 0 < kept.count() < spark.read.parquet(f"{odd}/documents.parquet").count()
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
