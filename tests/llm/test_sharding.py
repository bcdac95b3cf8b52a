"""Placement in the hash tree: shares by weight, gapless slots, and growth that moves little."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from catfold.llm.sharding import ShardTree, assign_shards, shard_of


def placed(spark, tree, keys=6000):
    return [r[0] for r in spark.range(keys).select(shard_of(F.col("id").cast("string"), tree)).collect()]


def test_shares_follow_weights(spark):
    tree = ShardTree((("a", "a1", 0, 1.0), ("a", "a1", 1, 3.0), ("b", "b1", 2, 2.0)))
    counts = Counter(placed(spark, tree))
    assert [round(counts[i] / 1000) for i in range(3)] == [1, 3, 2]


def test_new_shard_takes_rows_only_into_itself(spark):
    tree = ShardTree.even(24)
    for _ in range(3):
        before, after = placed(spark, tree), placed(spark, tree.with_shard())
        new = len(tree.weights)
        moved = [b for a, b in zip(before, after) if a != b]
        assert moved and set(moved) == {new}
        tree = tree.with_shard()


def test_changed_weight_moves_rows_only_with_its_branch(spark):
    light = ShardTree((("a", "a1", 0, 1.0), ("b", "b1", 1, 1.0), ("c", "c1", 2, 1.0)))
    heavy = ShardTree((("a", "a1", 0, 2.0), ("b", "b1", 1, 1.0), ("c", "c1", 2, 1.0)))
    assert {b for a, b in zip(placed(spark, light), placed(spark, heavy)) if a != b} == {0}


def test_slots_and_sizes(spark, odd_docs, scratch):
    docs = odd_docs.union(odd_docs).repartition(7)
    rows = assign_shards(docs, ShardTree.even(24), scratch).collect()
    assert len(rows) == 20
    for shard, count in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))
    want = sorted((len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert sorted((r.size, r.text_crc32) for r in rows) == want
    assert len({r.shard for r in rows if r.doc_id == 3}) == 1
    assert assign_shards(odd_docs.limit(0), ShardTree.even(24), scratch + "/none").count() == 0
