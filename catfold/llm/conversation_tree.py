"""The tree of conversation beginnings: which conversations share their first turns, and how much
text is spared if a shared beginning is processed once.

Every turn has an id of 16 bytes, and a conversation is the row of its ids. Tasks put their
conversations into adaptive radix trees of bounded size; wherever whole turns end, a tree gives
a row for the beginning up to there. Rows for one beginning are then added up, so a
beginning that a third of all conversations share costs one row per tree.

A beginning belongs to its smallest conversation. What belongs to a conversation is a chain of
beginnings, from where it leaves smaller ones to its end. Sums over subtrees thus take one
number per chain, added up by the same trees, less the part of the own chain that lies above.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from catfold.llm import radix_tree
from catfold.llm.joins import join_by_weight
from catfold.session import run_dir

TURN_BYTES = 16
#: Bytes of turn ids that one tree takes.
TREE_BYTES = 8 << 20
#: Stands for the beginning without turns.
ROOT = bytes(TURN_BYTES)


def keyed_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its ``turns`` in order: the ``id`` of each, a hash of role and text, and
    the ``size`` of its text in bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long")
    turn_id = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", turn_id.alias("id"), size.alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def _beginnings(keys: list[bytes], sizes: list[list[int]], ids: list, values: list[list[int]]) -> dict[str, list]:
    """Builds a tree and returns a row for each beginning in it: its hash and its parent's, the
    depth, the size of its last turn, the smallest conversation with it, the conversations that end there, and
    the sums of their ``values``."""
    root = radix_tree.Node(b"", 0)
    for i, key in enumerate(keys):
        radix_tree.insert(root, key, i)
    order, at = [(root, 0, 0)], 0  # node, its place in the order's parents, bytes in front of its edge
    while at < len(order):
        node, _, before = order[at]
        order += [(child, at, before + len(node.edge)) for child in node.below()]
        at += 1
    least = [min((ids[i] for i in node.ends), default=None) for node, _, _ in order]
    sums = [[sum(v[i] for i in node.ends) for v in values] for node, _, _ in order]
    for at in range(len(order) - 1, 0, -1):
        parent = order[at][1]
        least[parent] = least[at] if least[parent] is None else min(least[parent], least[at])
        sums[parent] = [a + b for a, b in zip(sums[parent], sums[at])]
    out: dict[str, list] = {name: [] for name in ("prefix", "parent", "depth", "size", "conv_id", "ends")}
    totals: list[list[int]] = [[] for _ in values]

    def add(prefix: bytes, parent: bytes | None, depth: int, size: int, at: int, ends: list) -> None:
        for column, value in zip(out.values(), (prefix, parent, depth, size, least[at], ends)):
            column.append(value)
        for column, value in zip(totals, sums[at]):
            column.append(value)

    add(ROOT, None, 0, 0, 0, [ids[i] for i in root.ends])
    reached = [ROOT]  # the hash of the last whole turn at or above each node
    for at, (node, parent, before) in enumerate(order[1:], 1):
        prefix, key, own, end = reached[parent], keys[node.member], sizes[node.member], before + len(node.edge)
        for depth in range(before // TURN_BYTES + 1, end // TURN_BYTES + 1):
            above = prefix
            prefix = xxhash.xxh3_128_digest(above + key[(depth - 1) * TURN_BYTES:depth * TURN_BYTES])
            add(prefix, above, depth, own[depth - 1], at, [ids[i] for i in node.ends] if depth * TURN_BYTES == end else [])
        reached.append(prefix)
    return out | {f"sum{i}": column for i, column in enumerate(totals)}


def beginnings(conversations: DataFrame, values: list[str]) -> DataFrame:
    """Rows for all beginnings of ``conversations`` (conv_id, turns), with the sums of the columns
    ``values`` (long) over the conversations that begin so. A beginning has a row per tree."""
    kind = conversations.schema["conv_id"].dataType
    sums = [f"sum{i}" for i in range(len(values))]
    schema = (f"prefix binary, parent binary, depth long, size long, conv_id {kind.simpleString()}, "
              f"ends array<{kind.simpleString()}>" + "".join(f", {s} long" for s in sums))
    types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), to_arrow_type(kind), pa.list_(to_arrow_type(kind)), *[pa.int64()] * len(sums)]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = ([], [], [], [[] for _ in values])
        weight = 0

        def rows() -> Iterator[pa.RecordBatch]:
            columns = _beginnings(*held)
            for i in range(0, len(columns["prefix"]), 1 << 16):
                yield pa.record_batch([pa.array(c[i:i + (1 << 16)], t) for c, t in zip(columns.values(), types)], list(columns))

        for batch in batches:
            turns = zip(batch["conv_id"].to_pylist(), batch["turns"], *(batch[v].to_pylist() for v in values))
            for conv_id, turns, *numbers in turns:
                _, ids, sizes = turns.values.flatten()
                held[0].append(b"".join(ids.to_pylist()))
                held[1].append(sizes.to_pylist())
                held[2].append(conv_id)
                for column, number in zip(held[3], numbers):
                    column.append(number)
                weight += len(held[0][-1]) + TURN_BYTES
                if weight > TREE_BYTES:
                    yield from rows()
                    held, weight = ([], [], [], [[] for _ in values]), 0
        if held[0]:
            yield from rows()

    return conversations.select("conv_id", "turns", *values).mapInArrow(build, schema)


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per ``prefix`` the SHA-256 of its ``conv_id`` in ascending order, joined by commas.

    Such a hash can only be made in order. Sorted ids stream through it, so even a conversation with
    endless copies needs no memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for prefix, conv_id in zip(batch["prefix"].to_pylist(), batch["conv_id"].to_pylist()):
                if prefix == last:
                    state.update(b",%s" % str(conv_id).encode())
                else:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = prefix, sha256(str(conv_id).encode())
            yield pa.record_batch([pa.array([p for p, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["prefix", "ends_sha256"])
        if state:
            yield pa.record_batch([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["prefix", "ends_sha256"])

    return (ends.repartition("prefix").sortWithinPartitions("prefix", "conv_id")
            .mapInArrow(digest, "prefix binary, ends_sha256 string"))


def beginning_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, its number of turns;
    ``parent_conv_id``, the same for the beginning one turn shorter (null at depth 0); ``n_convs``;
    ``n_children``, the beginnings one turn longer; ``n_leaves``, those in its subtree that nothing
    continues; ``saved_bytes``, the text that its subtree would process again without sharing; and
    ``ends_sha256``, a hash of the ids of the conversations that end there, in ascending order.

    Turns are in the order of ``turn``, null first, and of their hash where that is equal. A null
    role or text is empty. ``conversations`` names ids (conv_id) that count even without a turn.
    Rows without conv_id belong to no conversation. No conversation, no row.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "conversation_tree")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keyed = stored(keyed_conversations(turns, conversations), "keyed")
    parts = stored(beginnings(keyed.withColumn("one", F.lit(1).cast("long")), ["one"]), "parts")
    nodes = stored(parts.groupBy("prefix").agg(*(F.any_value(c).alias(c) for c in ("parent", "depth", "size")),
                                               F.min("conv_id").alias("conv_id"), F.sum("sum0").alias("n_convs")), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    chain = Window.partitionBy("conv_id").orderBy("depth")
    saved = (F.col("n_convs") - 1) * F.col("size")
    nodes = stored(nodes.join(children, "prefix", "left").fillna(0, ["n_children"])
                   .withColumn("above", F.coalesce(F.sum(saved).over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                   .withColumn("starts", F.row_number().over(chain) == 1), "chains")
    totals = nodes.groupBy("conv_id").agg(F.sum(saved).alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = (beginnings(keyed.join(totals, "conv_id"), ["saved", "leaves"]).groupBy("prefix")
            .agg(F.sum("sum0").alias("saved"), F.sum("sum1").alias("n_leaves")))
    parents = nodes.where("n_children > 0").select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   F.col("n_children").alias("weight"))
    leaves_parent = F.col("starts") & (F.col("depth") > 0)
    linked = join_by_weight(nodes.where(leaves_parent), parents, "parent", "weight").drop("weight").unionByName(
        nodes.where(~leaves_parent).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id"))))
    ends = _end_digests(parts.select("prefix", F.explode("ends").alias("conv_id")))
    return (linked.join(sums, "prefix").join(ends, "prefix", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("saved") - F.col("above")).alias("saved_bytes"),
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
