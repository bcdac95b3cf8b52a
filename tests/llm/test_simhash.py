"""Fingerprints, links and groups against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from catfold.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, near):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if near(a, values[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(values))]


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4, 5])
def test_close_values_meet_at_an_anchor(max_bits):
    rng = np.random.default_rng(max_bits)
    for _ in range(200):
        a = int(rng.integers(0, 1 << 64, dtype=np.uint64))
        b = a
        for bit in rng.choice(64, max_bits, replace=False):
            b ^= 1 << int(bit)
        pair = np.array([a, b], np.uint64).view(np.int64)
        sent = [set(), set()]
        homes = [set(), set()]
        for who, anchor, home in simhash.visits(pair, max_bits):
            for w, x, h in zip(who.tolist(), anchor.tolist(), home.tolist()):
                sent[w].add(x)
                homes[w].update([x] if h else [])
        assert homes[0] & sent[1] and homes[1] & sent[0]


@pytest.mark.parametrize("piece_rows", [simhash.PIECE_ROWS, 40])
def test_groups_equal_brute_force(spark, monkeypatch, piece_rows):
    """Scattered values, chains, and a dense group that crowds its anchors."""
    monkeypatch.setattr(simhash, "PIECE_ROWS", piece_rows)
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(60):
        values.append(values[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    center = rng.getrandbits(64)
    values += {center ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(200)}
    values += values[:20]
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    docs = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    groups = {r.fingerprint: r.component_id for r in simhash.group_of_fingerprint(docs).collect()}
    want = plain_groups(values, lambda a, b: (a ^ b).bit_count() <= 4)
    assert [groups[s] for s in signed] == want


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    pairs = {tuple(sorted(rng.sample(range(300), 2))) for _ in range(170)} | {(i, i + 1) for i in range(400, 460)}
    got = {r.node: r.root for r in simhash.components(spark.createDataFrame(list(pairs), "a long, b long")).collect()}
    nodes = sorted({n for p in pairs for n in p})
    want = plain_groups(nodes, lambda a, b: (min(a, b), max(a, b)) in pairs)
    assert got == {n: nodes[w] for n, w in zip(nodes, want)}


def test_documents(spark, odd_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    assert sorted(r.fingerprint for r in rows) == sorted(f"{plain_fingerprint(r.text):016x}" for r in odd_docs.collect())
    empty = [r.component_id for r in rows if r.fingerprint == "0" * 16]
    assert empty == [1] * len(empty) and len(empty) == 4
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    prints = [int(r.fingerprint, 16) for r in rows]
    assert kept.count() == len(set(plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)))
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_survivors_do_not_depend_on_ids(spark):
    """Texts that have nothing in common stay, whether their ids are missing, repeated or unique."""
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("oak", "river", "lamp", "stone", "cloud", "bread")]
    docs = list(zip([None, None, None, 7, 7, 8], texts)) + [(None, texts[0]), (9, texts[1]), (7, texts[3])]
    kept = simhash.without_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.text: r.doc_id for r in kept} == dict(zip(texts, [None, 9, None, 7, 7, 8]))


def test_small_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    rows = docs.orderBy("doc_id").collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    groups = plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {r.doc_id: (p, rows[g].doc_id) for r, p, g in zip(rows, prints, groups)}
