"""Byte-level byte-pair encoding of whole texts, and decoding.

Word boundaries come from code point classes and a finite-state scan (``lexer``), not from a
regular expression. The words are byte slices of the batch. Distinct words that were not seen
lately go through pair merging together; all others are answered from a bounded cache. Each
token keeps the byte offset where it ends, so a decoder knows the place of every token without
reading those in front of it.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from catfold.llm import lexer, spans
from catfold.sources.tables import table_path

RANKS = "byte_bpe_multi_50k.tiktoken"
NO_RANK = np.iinfo(np.int32).max
#: Longer words are merged one by one with a queue, whose time grows little faster than the word.
LONG_WORD = 48
#: Texts decoded at once.
DECODED_ROWS = 256


class PairRanks:
    """Rank of the token that two neighbouring tokens form, for arrays of pairs."""

    PROBES_LOG2 = 21

    def __init__(self, token_of: dict[bytes, int]):
        pairs = [(token_of[word[:i]] << 32 | token_of[word[i:]], rank) for word, rank in token_of.items()
                 for i in range(1, len(word)) if word[:i] in token_of and word[i:] in token_of]
        self.by_pair = dict(pairs)
        keys = np.fromiter((k for k, _ in pairs), np.uint64, len(pairs))
        ranks = np.fromiter((r for _, r in pairs), np.int32, len(pairs))
        self._keys = np.full(1 << self.PROBES_LOG2, np.iinfo(np.uint64).max, np.uint64)
        self._ranks = np.full(1 << self.PROBES_LOG2, NO_RANK, np.int32)
        self._steps, left = 0, np.arange(len(keys))
        while len(left):  # open addressing: those that find their slot taken try the next one
            slots = self._slots(keys[left]) + self._steps & len(self._keys) - 1
            free = self._ranks[slots] == NO_RANK
            self._keys[slots[free]] = keys[left[free]]
            settled = free & (self._keys[slots] == keys[left])
            self._ranks[slots[settled]] = ranks[left[settled]]
            left = left[~settled]
            self._steps += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (spans.mixed(keys) >> np.uint64(64 - self.PROBES_LOG2)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = self._slots(keys)
        out = np.where(self._keys[slots] == keys, self._ranks[slots], NO_RANK)
        open_ = np.flatnonzero((out == NO_RANK) & (self._ranks[slots] != NO_RANK))
        for step in range(1, self._steps):
            if not len(open_):
                break
            at = slots[open_] + step & len(self._keys) - 1
            hit = self._keys[at] == keys[open_]
            out[open_[hit]] = self._ranks[at[hit]]
            open_ = open_[~hit & (self._ranks[at] != NO_RANK)]
        return out


class ByteEncoder:
    """Encodes and decodes batches of texts by one table of byte-pair ranks."""

    def __init__(self, file: bytes):
        pairs = (line.split() for line in file.splitlines() if line)
        self._token_of = {base64.b64decode(word): int(rank) for word, rank in pairs}
        self._ranks = PairRanks(self._token_of)
        self._bytes = np.array([self._token_of[bytes([b])] for b in range(256)], np.int32)
        size = max(self._token_of.values()) + 1
        words = [b""] * size
        for word, token in self._token_of.items():
            words[token] = word
        self._length = np.array([len(w) for w in words], np.int64)
        self._start = np.cumsum(self._length) - self._length
        self._text = np.frombuffer(b"".join(words), np.uint8)
        self._cache = spans.SpanCache()

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Lowest rank first, leftmost among equals; links replace merged neighbours."""
        rank_of, n = self._ranks.by_pair, len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank, i) for i in range(n - 1)
                 if (rank := rank_of.get(tokens[i] << 32 | tokens[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if tokens[i] < 0 or j >= n or rank_of.get(tokens[i] << 32 | tokens[j]) != rank:
                continue  # one of the two has changed since
            tokens[i], tokens[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (new := rank_of.get(tokens[a] << 32 | tokens[b])) is not None:
                    heapq.heappush(queue, (new, a))
        return [t for t in tokens if t >= 0]

    def _merge(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges all words at once; every step joins the best pair of each word that has one."""
        done_tokens, done_words = [], []
        word = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(tokens), NO_RANK, np.int32)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self._ranks(tokens[inside], tokens[inside + 1])
        while len(tokens):
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(heads, len(word)))
            best = np.minimum.reduceat(rank, heads)
            ended = np.repeat(best == NO_RANK, lengths)
            done_tokens.append(tokens[ended])
            done_words.append(word[ended])
            chosen = np.flatnonzero((rank == np.repeat(best, lengths)) & ~ended)
            chosen = chosen[np.append(True, word[chosen[1:]] != word[chosen[:-1]])[:len(chosen)]]
            tokens[chosen] = rank[chosen]
            kept = ~ended
            kept[chosen + 1] = False
            changed = np.zeros(len(tokens), bool)
            changed[chosen] = True
            changed[np.maximum(chosen - 1, 0)] = True
            tokens, word, rank, changed = tokens[kept], word[kept], rank[kept], changed[kept]
            changed = np.flatnonzero(changed)
            rank[changed] = NO_RANK
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._ranks(tokens[changed], tokens[changed + 1])
        words = np.concatenate([*done_words, np.zeros(0, np.int64)])
        order = np.argsort(words, kind="stable")
        return np.concatenate([*done_tokens, tokens])[order], np.bincount(words, minlength=len(sizes))

    def _tokens_of_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Tokens of distinct words; one that is itself in the table is a single token."""
        raw, lengths = data.tobytes(), ends - starts
        single = [self._token_of.get(raw[a:b], -1) for a, b in zip(starts.tolist(), ends.tolist())]
        single = np.array(single, np.int32)
        lists: list = [None] * len(starts)
        merged = np.flatnonzero((single < 0) & (lengths <= LONG_WORD))
        tokens, sizes = self._merge(self._bytes[spans.ragged_take(data, starts[merged], lengths[merged])],
                                    lengths[merged])
        counts = np.ones(len(starts), np.int64)
        counts[merged] = sizes
        long = np.flatnonzero((single < 0) & (lengths > LONG_WORD)).tolist()
        for i in long:
            lists[i] = self._merge_long(self._bytes[data[starts[i]:ends[i]]].tolist())
            counts[i] = len(lists[i])
        out, heads = np.empty(int(counts.sum()), np.int32), np.cumsum(counts) - counts
        one = np.flatnonzero(single >= 0)
        out[heads[one]] = single[one]
        out[spans.ragged_take(np.arange(len(out)), heads[merged], sizes)] = tokens
        for i in long:
            out[heads[i]:heads[i] + counts[i]] = lists[i]
        return out, counts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of a block of texts, the byte where each ends in its text, and the token
        offset of each text."""
        starts, ends, word_at = lexer.words(data, offsets, lexer.BYTE_LEVEL)
        tokens, sizes = self._cache.lookup(
            spans.span_hashes(data, starts, ends),
            lambda at: self._tokens_of_words(data, starts[at], ends[at]))
        token_at = np.concatenate([[0], np.cumsum(sizes)])[word_at]
        token_ends = np.cumsum(self._length[tokens]) - np.repeat(offsets[:-1], np.diff(token_at))
        return tokens, token_ends, token_at

    def decode(self, tokens: np.ndarray) -> np.ndarray:
        """The bytes of a run of tokens."""
        return spans.ragged_take(self._text, self._start[tokens], self._length[tokens])


    @cache
    def decimals(self) -> list[bytes]:
        """Every token id in decimal digits."""
        return [b"%d" % i for i in range(len(self._length))]


@cache
def _encoder(path: str) -> ByteEncoder:
    with open(path, "rb") as f:
        return ByteEncoder(f.read())


def map_encoded(docs: DataFrame, ranks: str, schema: T.StructType,
                use: Callable[[ByteEncoder, pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]
                ) -> DataFrame:
    """Encodes the texts of ``docs`` block by block and returns what ``use`` makes of each block.

    ``use`` gets the encoder, the block's rows, all token ids, the byte of its text where each
    token ends, and the token offset of every row. It runs where the tokens are, so a consumer
    that needs less than the tokens themselves doesn't send them through Spark. ``ranks`` is
    the path of the rank file on every node. No special tokens are added or read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for rows, data, offsets in spans.batch_blocks(batch, "text"):
                yield use(encoder, rows, *encoder.encode(data, offsets))

    return docs.mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with ``tokens``, a struct of two equally long lists: the token ``ids`` of the
    text, and the byte of the text where each token ``ends``.

    A null or empty text has two empty lists. An older column ``tokens`` is replaced.
    """
    docs = docs.drop("tokens")

    def with_tokens(_, rows, ids, ends, token_at) -> pa.RecordBatch:
        lists = [spans.arrow_lists(values, np.diff(token_at)) for values in (ids, ends)]
        tokens = pa.StructArray.from_arrays(lists, ["ids", "ends"])
        return pa.RecordBatch.from_arrays([*rows.columns, tokens], [*rows.schema.names, "tokens"])

    lists = T.ArrayType(T.IntegerType())
    tokens = T.StructType([T.StructField("ids", lists), T.StructField("ends", lists)])
    return map_encoded(docs, ranks, T.StructType([*docs.schema.fields, T.StructField("tokens", tokens)]), with_tokens)


def decode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with ``decoded``, the text's bytes from its ``tokens`` as encoded above.

    The stored ends tell where each text's bytes lie in the output, and must agree with the
    tokens. Null tokens count as none. An older column ``decoded`` is replaced.
    """
    docs = docs.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                rows = batch.slice(at, DECODED_ROWS)
                ids, ends = (rows["tokens"].field(i).slice(0) for i in range(2))
                sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy().astype(np.int64)
                text = encoder.decode(ids.flatten().to_numpy())
                filled = np.flatnonzero(sizes)
                lengths = np.zeros(len(rows), np.int64)
                lengths[filled] = ends.flatten().to_numpy()[np.cumsum(sizes)[filled] - 1]
                if len(text) != lengths.sum():
                    raise ValueError("the ends do not belong to the tokens")
                offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
                decoded = pa.Array.from_buffers(pa.large_binary(), len(rows),
                                                [None, pa.py_buffer(offsets), pa.py_buffer(text)])
                yield pa.RecordBatch.from_arrays([*rows.columns, decoded.cast(pa.binary())],
                                                 [*rows.schema.names, "decoded"])

    return docs.mapInArrow(decode, T.StructType([*docs.schema.fields, T.StructField("decoded", T.BinaryType())]))


def encode_verified(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the token ``ids`` of each text and the byte where each token ``ends``, in
    place of the text.

    Each block of tokens is decoded where it was encoded, and must give its texts again, so the
    text can go. A difference ends the run. A null text counts as empty; older columns ``ids``
    and ``ends`` are replaced.
    """
    kept = docs.drop("ids", "ends")
    names = [name for name in kept.columns if name != "text"]

    def tokens(encoder, rows, ids, ends, token_at) -> pa.RecordBatch:
        texts, _ = next(spans.blocks(rows["text"], 1 << 62))
        if not np.array_equal(encoder.decode(ids), texts):
            raise ValueError("tokens do not decode to the texts that they were made of")
        lists = [spans.arrow_lists(values, np.diff(token_at)) for values in (ids, ends)]
        return pa.RecordBatch.from_arrays([*(rows[name] for name in names), *lists], [*names, "ids", "ends"])

    lists = T.ArrayType(T.IntegerType())
    fields = [*(kept.schema[name] for name in names), T.StructField("ids", lists), T.StructField("ends", lists)]
    return map_encoded(kept, ranks, T.StructType(fields), tokens)


def encoding_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document, decodes it again, and returns digests of both, to compare an
    encoding run with another one or with the source text."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)

    def digests(encoder, rows, ids, ends, token_at) -> pa.RecordBatch:
        numbers, at = encoder.decimals(), token_at.tolist()
        text, sizes = encoder.decode(ids).tobytes(), np.diff(token_at)
        text_at = np.append(0, np.cumsum(np.where(sizes > 0, np.append(ends, 0)[token_at[1:] - 1], 0))).tolist()
        shown = [b",".join([numbers[i] for i in ids[a:b].tolist()]) for a, b in zip(at, at[1:])]
        return pa.record_batch(
            [rows["doc_id"], pa.array(sizes), pa.array([sha256(s).hexdigest() for s in shown]),
             pa.array([sha256(text[a:b]).hexdigest() for a, b in zip(text_at, text_at[1:])])], schema.names)

    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])
    return map_encoded(docs, ranks, schema, digests)
