"""Near-duplicate groups by SimHash fingerprints, linked through anchor points.

Comparing every pair of fingerprints is out of the question, so they meet at anchors. The 64
bits are cut into two blocks of 23 bits and one of 18. The anchors of a 23-bit block are the
words of the perfect binary Golay code: every value lies within 3 bits of exactly one of them.
If two fingerprints differ in at most 4 bits, then they differ in at most 1 bit in one of the
long blocks, or agree in the short one. So a fingerprint goes to every anchor within the
covering radius plus 1 of its long blocks, and to its short block's value. There each anchor
compares the fingerprints it is closest to with all that came.

A dense group of copies would give a square number of pairs. Each comparison therefore returns
only as many links as it takes to connect what belongs together, and the lists of a crowded
anchor are cut into pieces that are compared piece by piece on different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catfold.llm import spans
from catfold.session import run_dir
from catfold.sources.tables import table_path

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42
#: Generator polynomial, length and covering radius of the Golay code.
GOLAY, CODE_BITS, RADIUS = 0b101011100011, 23, 3
#: Rows of an anchor that are compared with as many others in one piece of work.
PIECE_ROWS = 4096
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


# --- fingerprints ----------------------------------------------------------------------------

def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text of a block."""
    starts, ends, word_at = spans.spaced_words(data, offsets)
    out = np.zeros(len(offsets) - 1, np.uint64)
    if not len(starts):
        return out
    lengths = ends - starts + 1
    joined = spans.ragged_take(np.append(_LOWER[data], np.uint8(32)), starts, lengths)
    to = np.cumsum(lengths)
    joined[to - 1] = 32
    begin, end = to - lengths, to - 1
    words = np.diff(word_at)
    shingles = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    first = spans.ragged_take(np.arange(len(begin)), word_at[:-1], shingles)
    last = np.minimum(first + shingle_words, np.repeat(word_at[1:], shingles)) - 1
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(begin[first].tolist(), end[last].tolist())),
                         np.uint64, len(first))
    filled = np.flatnonzero(shingles)
    heads = (np.cumsum(shingles) - shingles)[filled]
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    majority = ones * 2 > shingles[filled, None]
    out[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash (long, the 64 bits as a signed number) of a text's word shingles.

    Words are parted by ASCII white space and A-Z lower-cased. A text with fewer words than a
    shingle is one shingle; null, or a text without words, gives 0.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprints(data, offsets, shingle_words) for data, offsets in spans.blocks(texts)]
        return pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64))

    # Never null, and Spark can tell: else a join on it would run the function once more to check.
    return F.coalesce(simhash(text), F.lit(0).cast("long"))


# --- anchors ---------------------------------------------------------------------------------

def _remainders(values: np.ndarray) -> np.ndarray:
    """Remainder of each value, as a polynomial over two elements, by the generator."""
    values = values.astype(np.int64)
    for bit in range(CODE_BITS - 1, 10, -1):
        values = np.where(values >> bit & 1, values ^ GOLAY << bit - 11, values)
    return values


@cache
def _error_patterns(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All patterns of up to ``reach`` bits in order of their remainder, and where each
    remainder's patterns start; a value minus a pattern of its own remainder is a code word."""
    every = np.arange(1 << CODE_BITS, dtype=np.int64)
    near = every[np.bitwise_count(every) <= reach]
    remainder = _remainders(near)
    order = np.argsort(remainder, kind="stable")
    starts = np.searchsorted(remainder[order], np.arange((1 << 11) + 1))
    return near[order], starts[:-1], np.diff(starts)


def thresholds(max_bits: int) -> tuple[int, int, int]:
    """Largest difference to look for in each block; one of the blocks stays within its own,
    since exceeding all three would take more than ``max_bits``. -1: the block isn't needed."""
    short = (max_bits + 1) % 2
    long = (max_bits + 1 - short) // 2
    return long - 1, long - 1, short - 1


def visits(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: positions of fingerprints, the anchors they go to, and whether it is the
    closest anchor."""
    values = prints.view(np.uint64)
    for block, (shift, within) in enumerate(zip((0, CODE_BITS), thresholds(max_bits))):
        if within < 0:
            continue
        part = (values >> np.uint64(shift) & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)
        patterns, starts, sizes = _error_patterns(RADIUS + within)
        remainder = _remainders(part)
        who = np.repeat(np.arange(len(part)), sizes[remainder])
        error = spans.ragged_take(patterns, starts[remainder], sizes[remainder])
        yield who, part[who] ^ error | block << 32, np.bitwise_count(error) <= RADIUS
    if thresholds(max_bits)[2] >= 0:
        rest = (values >> np.uint64(2 * CODE_BITS)).astype(np.int64)
        yield np.arange(len(values)), rest | 2 << 32, np.ones(len(values), bool)


def _connections(home: np.ndarray, guests: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all guests within ``max_bits`` of a common home fingerprint; at most
    one fewer than there are guests and homes, however many pairs are close."""
    left, right = [], []
    both = np.unique(np.concatenate([home, guests]))
    label = np.arange(len(both))
    place = np.searchsorted(both, guests)
    rows = max(1, (1 << 20) // max(1, len(guests)))
    for at in range(0, len(home), rows):
        some = home[at:at + rows]
        close = np.bitwise_count(some[:, None] ^ guests[None, :]) <= max_bits
        close &= some[:, None] != guests[None, :]
        for i in np.flatnonzero(close.any(1)):
            own = np.searchsorted(both, some[i])
            groups = np.unique(np.append(label[place[close[i]]], label[own]))
            if len(groups) > 1:
                left.append(np.full(len(groups) - 1, both[groups[0]]))
                right.append(both[groups[1:]])
                label[np.isin(label, groups)] = groups[0]
    empty = np.zeros(0, np.uint64)
    return np.concatenate([*left, empty]), np.concatenate([*right, empty])


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints, a < b, that connect exactly those that a chain
    of steps of at most ``max_bits`` differing bits connects. ``prints`` has one column
    ``fingerprint`` without repeats."""
    spark = prints.sparkSession

    def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for who, anchor, closest in visits(values, max_bits):
                yield pa.record_batch([pa.array(anchor), pa.array(values[who]), pa.array(closest)],
                                      ["anchor", "fingerprint", "home"])

    sent = prints.mapInArrow(to_anchors, "anchor long, fingerprint long, home boolean")
    # Anchors with more rows than one piece holds; there are at most 2 * 4096 + 2^18 anchors.
    crowded = (sent.groupBy("anchor").agg(F.count("*").alias("guests"), F.count_if("home").alias("homes"))
               .select("anchor", F.ceil(F.col("homes") / PIECE_ROWS).alias("home_pieces"),
                       F.ceil(F.col("guests") / PIECE_ROWS).alias("guest_pieces"))
               .where("guest_pieces > 1 and home_pieces > 0"))
    path = run_dir(spark, "crowded_anchors")
    crowded.write.parquet(path)
    cut = sent.join(F.broadcast(spark.read.parquet(path)), "anchor", "left").fillna(1, ["home_pieces", "guest_pieces"])
    piece = lambda pieces: F.pmod(F.xxhash64("fingerprint"), F.col(pieces))
    others = lambda pieces: F.explode(F.sequence(F.lit(0).cast("long"), F.col(pieces) - 1))
    homes = cut.where("home").select("anchor", piece("home_pieces").alias("i"), others("guest_pieces").alias("j"),
                                     "fingerprint", F.lit(True).alias("home"))
    guests = cut.select("anchor", others("home_pieces").alias("i"), piece("guest_pieces").alias("j"),
                        "fingerprint", F.lit(False).alias("home"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def matched(rows: np.ndarray) -> pa.RecordBatch:
            left, right = [], []
            cuts = np.flatnonzero(np.any(rows[1:, :3] != rows[:-1, :3], 1)) + 1
            begin, end = np.append(0, cuts), np.append(cuts, len(rows))
            for a, b in zip(*(x[end - begin > 2].tolist() for x in (begin, end))):
                values, home = rows[a:b, 3].view(np.uint64), rows[a:b, 4] == 1
                x, y = _connections(values[home], values[~home], max_bits)
                left.append(x)
                right.append(y)
            x, y = (np.concatenate([*s, np.zeros(0, np.uint64)]).view(np.int64) for s in (left, right))
            return pa.record_batch([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

        for batch in batches:
            if len(batch):
                rows = np.stack([batch[c].cast(pa.int64()).to_numpy() for c in range(5)], 1)
                rows = np.ascontiguousarray(np.concatenate([*held, rows]))
                last = np.flatnonzero(np.any(rows[:, :3] != rows[-1, :3], 1))
                whole = last[-1] + 1 if len(last) else 0  # the last piece may go on in the next batch
                held = [rows[whole:]]
                if whole:
                    yield matched(rows[:whole])
        if held:
            yield matched(held[0])

    return (homes.union(guests).repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j")
            .mapInArrow(compare, "a long, b long").distinct())


# --- groups ----------------------------------------------------------------------------------

def components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (a, b) the smallest node of its connected component.

    Every round links each node's larger neighbours, then its smaller ones, to its smallest
    neighbour, until only stars are left. Each round is written to the shared folder, so a lost
    executor costs no earlier round.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))

    def stored(pairs: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        pairs.write.parquet(f"{folder}/{name}")
        kept = spark.read.parquet(f"{folder}/{name}")
        total = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return kept, tuple(total)

    now, state = stored(edges.select("a", "b"), "0")
    turn = 0
    while True:
        turn += 1
        both = now.union(now.select("b", "a"))
        larger = (both.join(smallest(both), "a").where("b > a")
                  .select(F.greatest("b", "root").alias("a"), F.least("b", "root").alias("b")).where("a != b").distinct())
        roots = smallest(larger)
        pairs = larger.join(roots, "a")
        smaller = pairs.select("b", "root").union(roots.select("a", "root")).toDF("a", "b").where("a != b").distinct()
        now, after = stored(smaller, str(turn))
        if after == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        state = after


def group_of_fingerprint(documents: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Per distinct ``fingerprint`` of ``documents`` (doc_id, fingerprint) the group's ``root``,
    a fingerprint that no other group has, its ``component_id``, the smallest id in it, and
    ``first_id``, the smallest with that fingerprint."""
    distinct = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("fingerprint"), max_bits))
    known = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
             .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    return known.join(known.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its fingerprint (hex) and the smallest id of its group.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and groups are
    what links connect. Texts without words share fingerprint 0. One row per row of ``docs``;
    null ids count for no group's smallest id.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "fingerprints")
    docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).write.parquet(path)
    prints = spark.read.parquet(path)
    groups = group_of_fingerprint(prints, max_bits)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id, columns unchanged.

    Only texts make a group, so ids may be missing or repeated.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "fingerprints")
    mark = fingerprint(F.col("text"), shingle_words)
    docs.select("doc_id", mark.alias("fingerprint")).write.parquet(path)
    groups = group_of_fingerprint(spark.read.parquet(path), max_bits)
    smallest = F.struct(F.isnull("first_id").alias("last"), "first_id", "fingerprint")
    chosen = groups.groupBy("root").agg(F.min(smallest).alias("kept"))
    columns = [F.col(f"row.{name}") for name in docs.columns]
    first = Window.partitionBy("_fingerprint").orderBy(F.col("row.doc_id").asc_nulls_last())
    return (docs.select(F.struct(*docs.columns).alias("row"), mark.alias("_fingerprint"))
            .withColumn("_rank", F.row_number().over(first)).where("_rank = 1")
            .join(chosen.select(F.col("kept.fingerprint").alias("_fingerprint")), "_fingerprint", "left_semi")
            .select(*columns))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, to keep one copy of each text for training."""
    return near_duplicate_groups(spark.read.parquet(table_path(root, "documents")))
