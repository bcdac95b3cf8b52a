"""The tree of conversation beginnings against a plain version. All chat turns are made up."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catfold.llm import conversation_tree, radix_tree
from tests.llm.plain_tree import plain_tree

SCHEMA = "conv_id long, turn long, role string, text string"


def found(spark, turns, ids=None):
    conversations = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    rows = conversation_tree.beginning_tree(spark.createDataFrame(turns, SCHEMA).repartition(4), conversations).collect()
    return sorted(map(tuple, rows), key=lambda r: r[:2])


def chats(count, seed=3):
    """Conversations that share beginnings, some of them whole, one much longer than the rest."""
    pick = random.Random(seed)
    out = {i: [(pick.choice(["user", "bot"]), pick.choice(["hi", "é", "", "tell me more"])) for _ in range(pick.randrange(6))]
           for i in range(count)}
    out[count] = [("user", "hi")] * 300
    return out


@pytest.mark.parametrize("tree_bytes", [8 << 20, 200])
def test_equals_plain_version(spark, monkeypatch, tree_bytes):
    monkeypatch.setattr(conversation_tree, "TREE_BYTES", tree_bytes)
    conversations = chats(150)
    turns = [(c, 10 * i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(turns)
    assert found(spark, turns, conversations) == plain_tree(conversations)


def test_odd_rows(spark):
    turns = [(1, None, None, None), (1, 0, "user", "a"), (None, 0, "user", "lost"), (2, 1, "", ""), (2, 2, "user", "a"),
             (3, -5, "", ""), (3, -5, "", ""), (4, 0, "u", "serx"), (5, 0, "us", "erx"), (6, 0, "user", "x" * 100_000)]
    want = {1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a")], 3: [("", "")] * 2, 4: [("u", "serx")],
            5: [("us", "erx")], 6: [("user", "x" * 100_000)]}
    assert found(spark, turns) == plain_tree(want)
    assert found(spark, turns[:1], [7, 7, None]) == plain_tree({1: [("", "")], 7: []})
    assert found(spark, []) == []


def test_clashing_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")], SCHEMA).selectExpr("*", "1 as id", "2 as size", "3 as turns", "4 as prefix")
    assert conversation_tree.beginning_tree(turns).count() == 2


@settings(max_examples=300, deadline=None)
@given(st.lists(st.binary(max_size=6), max_size=40), st.integers(1, 256))
def test_tree_holds_its_keys(keys, spread):
    keys += [bytes([i]) + b"same" * 20 for i in range(spread)]  # reaches every layout
    root = radix_tree.Node(b"", 0)
    for i, key in enumerate(keys):
        radix_tree.insert(root, key, i)
    found, todo = [], [(root, b"")]
    while todo:
        node, path = todo.pop()
        assert keys[node.member].startswith(path + node.edge)
        found += [(i, path + node.edge) for i in node.ends]
        below = list(node.below())
        assert node is root or node.ends or len(below) > 1  # chains are one edge
        todo += [(child, path + node.edge) for child in below]
    assert sorted(found) == list(enumerate(keys))
