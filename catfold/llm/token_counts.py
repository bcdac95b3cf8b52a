"""Token counts of whole texts by a byte-pair vocabulary compiled into a finite-state transducer.

Two transducers work in a row. The first finds word boundaries: its texts are cut into chunks,
each chunk gives a map from entry to exit state, and a parallel prefix scan composes the maps
(``lexer``, ``spans.scanned_states``). The second reads the bytes of every word from its start
state; each transition carries the number of tokens it adds. It is the weighted subset
construction of the vocabulary: a state holds the tokens that are still open, each with the
token in front of it and the tokens counted so far. Two neighbouring tokens are allowed if no
merge rule would have joined their edges earlier, which makes the encoding unique. States are
built when a text first needs them.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.llm import lexer, spans
from catfold.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def byte_symbols() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class CountingTransducer:
    """Token counts of words, for a vocabulary whose last byte of a word is a sign of its own.

    The table of transitions is kept up to ``max_states`` states; beyond that it starts anew,
    so memory stays bounded while every count stays exact.
    """

    WORD_END = 256
    UNKNOWN = -(1 << 31)

    def __init__(self, vocabulary: dict[str, int], merges: list, end_mark: str, max_states: int = 200_000):
        self._joined, self._parts = {}, {}
        for rank, (left, right) in enumerate(merges):
            a, b = vocabulary[left], vocabulary[right]
            self._joined[a, b] = rank
            self._parts[vocabulary[left + right]] = (rank, a, b)
        self._children: list[dict[int, int]] = [{}]
        self._token = [-1]
        symbols = byte_symbols()
        for text, token in vocabulary.items():
            last = text.endswith(end_mark) and len(text) > len(end_mark)
            path = [symbols[c] for c in (text[:-len(end_mark)] if last else text)]
            if last:
                path[-1] += self.WORD_END
            self._insert(path, token)
        self._meets: dict[tuple[int, int], bool] = {}
        self._max_states = max_states
        self._restart()

    def _insert(self, path: list[int], token: int) -> None:
        node = 0
        for symbol in path:
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._token.append(-1)
        self._token[node] = token

    def _restart(self) -> None:
        begin = ((0, -1, 0),)
        self._states, self._ids = [begin], {begin: 0}
        self._next = np.full((1024, 64), self.UNKNOWN, np.int32)
        self._column = np.zeros(2 * self.WORD_END, np.int64)  # by sign; column 0 stays unknown

    def _allowed(self, left: int, right: int) -> bool:
        """Whether two tokens can stand side by side: going back through the merges that made
        them, latest first, the signs at the seam never had an earlier merge of their own."""
        if left < 0:
            return True
        known = self._meets.get((left, right))
        if known is None:
            a, b, before, known = left, right, float("inf"), None
            while known is None:
                rank_a, rank_b = (self._parts.get(t, (-1,))[0] for t in (a, b))
                if self._joined.get((a, b), float("inf")) < before:
                    known = False
                elif rank_a < 0 and rank_b < 0:
                    known = True
                elif rank_a > rank_b:
                    before, a = rank_a, self._parts[a][2]
                else:  # of equal merges the left one comes first
                    before, b = rank_b + 1, self._parts[b][1]
            self._meets[left, right] = known
        return known

    def _build(self, state: int, symbol: int) -> None:
        """One transition: the next state, and the tokens it adds, in one number."""
        still_open, closed = [], None
        for node, before, count in self._states[state]:
            child = self._children[node].get(symbol)
            if child is None:
                continue
            token = self._token[child]
            if closed is None and token >= 0 and self._allowed(before, token):
                closed = token, count + 1
            if self._children[child]:
                still_open.append((child, before, count))
        token, added = closed
        target = 0
        if symbol < self.WORD_END:
            key = (*((node, before, count - added) for node, before, count in still_open), (0, token, 0))
            target = self._ids.setdefault(key, len(self._states))
            if target == len(self._states):
                self._states.append(key)
                if target == len(self._next):
                    more = np.full_like(self._next[:1 << 15], self.UNKNOWN)
                    self._next = np.concatenate([self._next, more])
        if not self._column[symbol]:
            self._column[symbol] = column = self._column.max() + 1
            if column == self._next.shape[1]:
                self._next = np.concatenate([self._next, np.full_like(self._next[:, :32], self.UNKNOWN)], 1)
        self._next[state, self._column[symbol]] = target << 8 | (added + 128)

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each word ``data[start:end]``; all words advance together, byte by byte."""
        if len(self._states) > self._max_states:
            self._restart()
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        begin, length = starts[order], lengths[order]
        longer = np.searchsorted(-length, -np.arange(1, length[0] + 1 if len(length) else 1), "right")
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for i, active in enumerate(longer):
            symbol = data[begin[:active] + i].astype(np.int64)
            symbol[length[:active] == i + 1] += self.WORD_END
            step = self._next[state[:active], self._column[symbol]]
            unknown = np.flatnonzero(step == self.UNKNOWN)
            if len(unknown):
                for key in np.unique(state[unknown] << 9 | symbol[unknown]).tolist():
                    self._build(key >> 9, key & 511)
                step[unknown] = self._next[state[unknown], self._column[symbol[unknown]]]
            state[:active] = step >> 8
            total[:active] += (step & 255) - 128
        out = np.empty_like(total)
        out[order] = total
        return out


class Counter:
    """Counts the tokens of texts for one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        model = spec["model"]
        self._transducer = CountingTransducer(model["vocab"], model["merges"], model["end_of_word_suffix"])
        added = [t["content"] for t in spec["added_tokens"]]
        self._added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None

    @staticmethod
    def _normal(text: str) -> str:
        if text.isascii():
            return text.lower()
        # A capital sigma has one lower-case form here, wherever it stands in the word.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def counts(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0, np.int64)]
        for data, offsets in spans.blocks(texts):
            raw = data.tobytes()
            parts, owner = [], []
            extra = np.zeros(len(offsets) - 1, np.int64)
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                text = raw[a:b].decode("utf-8", "replace")
                pieces = self._added.split(text) if self._added and "<|" in text else [text]
                extra[i] = len(pieces) - 1
                parts += [self._normal(p) for p in pieces]
                owner += [i] * len(pieces)
            coded, where = spans.from_strings(parts)
            starts, ends, word_at = lexer.words(coded, where, lexer.WORD_LEVEL)
            total = np.concatenate([[0], np.cumsum(self._transducer.counts(coded, starts, ends))])
            extra += np.bincount(owner, total[word_at[1:]] - total[word_at[:-1]], len(extra)).astype(np.int64)
            out.append(extra)
        return np.concatenate(out)


@cache
def _counter(path: str) -> Counter:
    with open(path, "rb") as f:
        return Counter(f.read())


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of a text (long) as the ``tokenizers`` library counts them, without added begin or
    end tokens; special tokens written out in a text count as one each. Null or empty: 0.

    ``vocabulary`` is the path of the vocabulary file on every node.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(vocabulary).counts(texts))

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str, max_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether it exceeds ``max_tokens``.

    One row per row of ``docs``, repeated and null ids included; a null text counts as empty.
    """
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col("text"), vocabulary).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, to plan training budgets and spot texts beyond the context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(table_path(root, "documents")), os.path.join(folder, VOCABULARY))
