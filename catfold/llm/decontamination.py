"""Finds copies of benchmark items in training documents, edited ones included.

An item is a short text, and a copy may have words changed, added or left out. Runs of three
words of an item serve as seeds. A first pass counts them in all documents, and those that are
common for their item are left out, but in each short stretch of an item the rarest stays. Where
a document has a seed, the words around it are aligned with the item (Smith-Waterman), and the
score decides. In scripts without spaces each character is a word.

The documents are never shuffled. The items go to every task, in portions of bounded size, so a
benchmark of any size is covered by more passes. Long texts are searched in pieces that overlap
by more than a copy's length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from catfold.llm import spans
from catfold.session import run_dir
from catfold.sources.tables import table_path

SEED_WORDS = 3
#: Share of an item's length that the alignment must score, where a word in common gives 1 and
#: a changed, added or missing word costs 1. Short items must score at least ``MIN_SCORE``, and
#: ``PASSAGE_SCORE`` is enough for a part of a long item.
MIN_SIMILARITY, MIN_SCORE, PASSAGE_SCORE = 0.5, 8, 20
#: Bytes of benchmark text handed to the tasks at once.
PORTION_BYTES = 16 << 20
#: Cells that are aligned together.
CELLS = 1 << 20
#: Seeds in common that are looked at together.
MATCHES = 1 << 19
#: Seeds of an item of which the rarest always stays, and how many times as often as the median
#: seed of its item a seed may occur without being common.
STRETCH, COMMON = 5, 2
#: Words of a long text that are searched at once, if its items are not longer.
PIECE_WORDS = 4096
#: Scripts written without spaces: Thai and Lao, Burmese, Khmer, Tai, Chinese and Japanese.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF),
            (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3021, 0x3029), (0x3040, 0x30FF), (0x31F0, 0x31FF),
            (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF),
            (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF)]
#: A character of such a script counts as half a word where a score must reach a number of words.
CHARACTERS_PER_WORD = 2
#: Kinds of code points beyond ASCII: part of a word, between words, or a word of its own.
INSIDE, BETWEEN, ALONE = range(3)
#: Of ASCII, everything but letters and digits parts words.
GAP = np.ones(256, bool)
GAP[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point. Punctuation, symbols, white space and control characters
    part words."""
    kinds = np.full(0x110000, INSIDE, np.uint8)
    for first, last in UNSPACED:
        kinds[first:last + 1] = ALONE
    between = [i for i in range(0x110000) if (c := unicodedata.category(chr(i)))[0] in "PSZ" or c in ("Cc", "Cf")]
    kinds[between] = BETWEEN
    return kinds


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a block, and each text's word offset."""
    raw = data.tobytes()
    lowered = [raw[a:b].decode("utf-8", "replace").lower() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    data, offsets = spans.from_strings(lowered)
    wide, points = spans.wide_points(data)
    kind, size = _kinds()[points], 2 + (points > 0x7FF) + (points > 0xFFFF)
    between, alone = kind == BETWEEN, kind == ALONE
    data = data.copy()
    for i in range(4):  # turned into spaces, so positions stay
        data[wide[between & (size > i)] + i] = 32
    cuts = np.concatenate([offsets, wide[alone], (wide + size)[alone]])
    starts, ends, word_at = spans.spaced_words(data, cuts, GAP)
    return spans.span_hashes(data, starts, ends), word_at[:len(offsets)]


def _seeds(words: np.ndarray, word_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``SEED_WORDS`` words inside a text, their positions and texts. A
    shorter text is a seed as a whole."""
    text = np.repeat(np.arange(len(word_at) - 1), np.diff(word_at))
    begin = np.arange(max(0, len(words) - SEED_WORDS + 1))
    begin = begin[text[begin] == text[begin + SEED_WORDS - 1]] if len(begin) else begin
    short = np.flatnonzero((np.diff(word_at) > 0) & (np.diff(word_at) < SEED_WORDS))
    end = np.concatenate([begin + SEED_WORDS, word_at[short + 1]])
    begin = np.concatenate([begin, word_at[short]])
    return spans.rolling_hashes(words, begin, end), begin, text[begin]


class _Lookup:
    """Finds which hashes are among a fixed, sorted set."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._maybe = np.zeros(1 << 22, bool)
        self._maybe[(keys >> np.uint64(42)).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of those that are, and their places in the set."""
        at = np.flatnonzero(self._maybe[(hashes >> np.uint64(42)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), max(0, len(self.keys) - 1))
        hit = self.keys[place] == hashes[at] if len(self.keys) else np.zeros(0, bool)
        return at[hit], place[hit]


def local_scores(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman score of each item against its stretch of text, pair by pair.

    Rows are padded: with 0 in ``items`` and 1 in ``texts``. One row of the tables is worked out
    for all pairs at once; gaps along the row come from a running maximum.
    """
    along = np.arange(texts.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), texts.shape[1] + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for word in items.T:
        above = row - 1
        above[:, 1:] = np.maximum(above[:, 1:], row[:, :-1] + np.where(texts == word[:, None], 1, -1))
        above = np.maximum(above, 0)
        row = np.maximum.accumulate(above + along, 1) - along
        best = np.maximum(best, row.max(1))
    return best


class Portion:
    """Benchmark items as word hashes, with their seeds."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        self.words, self.at = _words(*spans.from_strings(texts))
        alone = [np.count_nonzero(_kinds()[np.frombuffer(t.encode("utf-32-le", "replace"), np.uint32)] == ALONE) for t in texts]
        share = np.array(alone, np.int64) / np.maximum(np.diff(self.at), 1)
        self.per_word = 1 + (CHARACTERS_PER_WORD - 1) * share
        seed, begin, item = _seeds(self.words, self.at)
        self._take(seed, begin - self.at[item], item)

    def _take(self, seed: np.ndarray, begin: np.ndarray, item: np.ndarray) -> None:
        order = np.lexsort((item, seed))
        self.seed, self.begin, self.item = seed[order], begin[order], item[order]
        self.keys, first = np.unique(self.seed, return_index=True)
        self.first = np.append(first, len(self.seed))

    def count(self, docs: DataFrame) -> np.ndarray:
        """How often each of ``keys`` occurs in all of ``docs``. Tasks add up their own texts."""
        keys = self.keys

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lookup, total = _Lookup(keys), np.zeros(len(keys), np.int64)
            for batch in batches:
                for _, data, offsets in spans.batch_blocks(batch, "text"):
                    _, place = lookup(_seeds(*_words(data, offsets))[0])
                    total += np.bincount(place, minlength=len(keys))
            found = np.flatnonzero(total)
            yield pa.record_batch([pa.array(found), pa.array(total[found])], ["i", "n"])

        rows = docs.select("text").mapInArrow(add, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(len(keys), np.int64)
        counts[rows["i"].to_numpy()] = rows["n"].to_numpy()
        return counts

    def keep_rare(self, counts: np.ndarray) -> None:
        """Leaves out seeds that no document has, and those that are common for their item."""
        n = np.repeat(counts, np.diff(self.first))
        present = np.flatnonzero(n)
        n, item, stretch = n[present], self.item[present], self.begin[present] // STRETCH
        order = np.lexsort((n, item))
        heads = np.flatnonzero(np.diff(item[order], prepend=-1))
        sizes = np.diff(np.append(heads, len(order)))
        median = np.repeat(n[order[heads + (sizes - 1) // 2]], sizes)
        kept = np.zeros(len(order), bool)
        kept[order] = n[order] <= COMMON * median
        order = np.lexsort((n, stretch, item))
        new = (np.diff(item[order], prepend=-1) != 0) | (np.diff(stretch[order], prepend=-1) != 0)
        kept[order[new]] = True
        chosen = present[kept]
        self._take(self.seed[chosen], self.begin[chosen], self.item[chosen])

    def stretches(self, words: np.ndarray, word_at: np.ndarray, lookup: _Lookup):
        """Where to align, some pieces of text at a time: text, item, and the stretch of words
        around seeds in common."""
        hashes, begin, text = _seeds(words, word_at)
        at, place = lookup(hashes)
        begin, text = begin[at], text[at]
        overlap = 2 * int(np.diff(self.at).max(initial=0)) + 8
        step = max(PIECE_WORDS, overlap)
        piece, inside = np.divmod(begin - word_at[text], step)
        again = np.flatnonzero((piece > 0) & (inside < overlap))  # these lie in the piece before, too
        begin, text, place = (np.concatenate([x, x[again]]) for x in (begin, text, place))
        piece = np.concatenate([piece, piece[again] - 1])
        order = np.lexsort((piece, text))
        begin, text, place, piece = begin[order], text[order], place[order], piece[order]
        from_ = word_at[text] + piece * step
        to = np.minimum(from_ + step + overlap, word_at[text + 1])
        heads = np.flatnonzero(np.diff(from_, prepend=-1))
        matches = np.append(0, np.cumsum(np.diff(self.first)[place]))
        heads = np.append(heads, len(place))
        i = 0
        while i < len(heads) - 1:
            j = max(i + 1, int(np.searchsorted(matches[heads], matches[heads[i]] + MATCHES, "right")) - 1)
            some = slice(heads[i], heads[j])
            blocks = -(-int(matches[heads[j]] - matches[heads[i]]) // MATCHES)  # more than one for a single crowded piece
            edges = np.linspace(0, len(self.ids), max(blocks, 1) + 1).astype(np.int64)
            for low, high in zip(edges[:-1], edges[1:]):
                yield self._joined(text[some], begin[some], place[some], from_[some], to[some], low, high)
            i = j

    def _joined(self, text: np.ndarray, begin: np.ndarray, place: np.ndarray, from_: np.ndarray, to: np.ndarray, low: int, high: int):
        """Stretches around the seeds that begin at these words, for items from ``low`` to
        ``high``. Seeds of the same item that lie about as far apart as in the item share a stretch."""
        rank = np.repeat(np.arange(len(self.keys)), np.diff(self.first)) * len(self.ids) + self.item  # ascending
        first, last = (np.searchsorted(rank, place * len(self.ids) + item) for item in (low, high))
        seed, which = spans.ragged_take(np.arange(len(self.seed)), first, last - first), np.repeat(np.arange(len(place)), last - first)
        text, from_, to, item = text[which], from_[which], to[which], self.item[seed]
        length, start = np.diff(self.at)[item], begin[which] - self.begin[seed]
        order = np.lexsort((start, item, from_))
        item, text, length, start, from_, to = (x[order] for x in (item, text, length, start, from_, to))
        slack = length // 4 + 2
        new = np.ones(len(order), bool)
        new[1:] = (from_[1:] != from_[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > slack[1:])
        heads = np.flatnonzero(new)
        last = np.append(heads[1:], len(order)) - 1 if len(heads) else heads
        return (text[heads], item[heads], np.maximum(start[heads] - slack[heads], from_[heads]),
                np.minimum(start[last] + length[last] + slack[last], to[heads]))

    def scores(self, words: np.ndarray, item: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Alignment score of each stretch with its item; pairs of similar size go together."""
        length, width = np.diff(self.at)[item], end - begin
        order = np.lexsort((width, length))
        out = np.zeros(len(item), np.int32)
        at = 0
        while at < len(order):
            to, widest = at, 0
            while to < len(order) and (to == at or (to - at + 1) * max(widest, width[order[to]]) <= CELLS) and to - at < 4096:
                widest = max(widest, width[order[to]])
                to += 1
            some = order[at:to]
            items = np.zeros((len(some), length[some].max()), np.uint64)
            texts = np.ones((len(some), widest), np.uint64)
            items[np.arange(items.shape[1]) < length[some, None]] = spans.ragged_take(self.words, self.at[item[some]], length[some])
            texts[np.arange(widest) < width[some, None]] = spans.ragged_take(words, begin[some], width[some])
            out[some] = local_scores(items, texts)
            at = to
        return out

    def copies(self, batches: Iterator[pa.RecordBatch], min_similarity: float):
        """Per block of rows: which texts hold a copy of which item, and the score of each."""
        lookup = _Lookup(self.keys)
        for batch in batches:
            for rows, data, offsets in spans.batch_blocks(batch, "text"):
                words, word_at = _words(data, offsets)
                found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
                for text, item, begin, end in self.stretches(words, word_at, lookup):
                    score = self.scores(words, item, begin, end)
                    length, per_word = np.diff(self.at)[item], self.per_word[item]
                    enough = np.maximum(min_similarity * length, np.minimum(length, MIN_SCORE * per_word))
                    good = score >= np.minimum(enough, PASSAGE_SCORE * per_word)
                    found.append((text[good], item[good], score[good]))
                yield rows, *(np.concatenate(part) for part in zip(*found))


def _portions(docs: DataFrame, benchmark: DataFrame, portion_bytes: int) -> Iterator[Portion]:
    texts = benchmark.select("item_id", "text").dropna(subset=["text"])
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // portion_bytes)
    for i in range(count):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i).collect()
        portion = Portion([r["item_id"] for r in rows], [r["text"] for r in rows])
        portion.keep_rare(portion.count(docs))
        yield portion


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
                     portion_bytes: int = PORTION_BYTES) -> DataFrame:
    """Each document that holds a copy of a benchmark item, with the item and their best alignment.

    Columns: ``doc_id``, ``item_id``, ``score`` (common words less changes) and ``similarity``
    (the score over the item's words). An item with fewer words than a seed is found where it is
    the whole text. Null texts and texts without words match nothing. Repeated rows are reported once.
    """
    types = [(name, frame.schema[name].dataType.simpleString()) for frame, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = ", ".join(f"{name} {kind}" for name, kind in types) + ", score int, similarity double"

    def search(portion: Portion) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, text, item, score in portion.copies(batches, min_similarity):
                ids = pa.array([portion.ids[i] for i in item], item_type)
                share = score / np.diff(portion.at)[item]
                yield pa.record_batch([rows["doc_id"].take(pa.array(text)), ids, pa.array(score), pa.array(share)],
                                      ["doc_id", "item_id", "score", "similarity"])

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "benchmark_copies")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/part=-1")
    for i, portion in enumerate(_portions(docs, benchmark, portion_bytes)):  # one at a time in memory
        search(portion).write.parquet(f"{folder}/part={i}")
    return (spark.read.schema(schema).parquet(folder).groupBy("doc_id", "item_id")
            .agg(F.max("score").alias("score"), F.max("similarity").alias("similarity")))


def without_benchmark_copies(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
                             portion_bytes: int = PORTION_BYTES) -> DataFrame:
    """``docs`` without the documents that hold a copy of a benchmark item, columns unchanged.

    Rows are judged where they are read, so documents without id are covered too.
    """
    spark = docs.sparkSession
    for i, portion in enumerate(_portions(docs, benchmark, portion_bytes)):
        if i:  # one portion's pass at a time
            docs.write.parquet(path := run_dir(spark, "decontaminated"))
            docs = spark.read.parquet(path)

        def clean(batches: Iterator[pa.RecordBatch], portion: Portion = portion) -> Iterator[pa.RecordBatch]:
            for rows, text, _, _ in portion.copies(batches, min_similarity):
                kept = np.ones(len(rows), bool)
                kept[text] = False
                yield rows.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, so that test results stay honest."""
    return benchmark_copies(spark.read.parquet(table_path(root, "documents")),
                            spark.read.parquet(table_path(root, "benchmark")))
