"""Learns how captions are corrected, and corrects others alike.

The corrector weighs two things it counted in pairs of original and corrected captions: how often a word
was meant where another one is written, and how often a word follows another in corrected captions.
The likeliest sequence of meant words is found word by word (Viterbi). A word that no pair holds may be a slip of a
known one: it is looked up by what is left when a letter is taken out of either.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of counts: ``a`` is followed by ``b``; ``a`` was meant where ``b`` is written. The meaning
#: of a word that has to go is ''. Both ends of a caption are '' among followers.
FOLLOWS, MEANT = "follows", "meant"
#: Most counts that a corrector holds in memory, the largest ones first.
MAX_COUNTS = 1_000_000
#: Weight of a word's own frequency against the frequency of its pair, in occurrences.
BACKOFF = 5.0


def aligned(original: list[str], expected: list[str]) -> Iterator[tuple[str, str]]:
    """(meant, written) for every written word. Words that the original lacks belong to none."""
    for kind, i, j, k, l in SequenceMatcher(None, original, expected, autojunk=False).get_opcodes():
        if kind == "equal" or j - i == l - k:
            yield from zip(expected[k:l], original[i:j])
        elif kind != "insert":
            meant = expected[k:l][:j - i]
            yield from zip(meant + [""] * (j - i - len(meant)), original[i:j])


def correction_counts(pairs: DataFrame) -> DataFrame:
    """Counts (kind, a, b, n) of ``pairs`` (original, expected), both texts with single spaces."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for original, expected in zip(batch["original"].to_pylist(), batch["expected"].to_pylist()):
                words = expected.split()
                found.update((FOLLOWS, a, b) for a, b in zip(["", *words], [*words, ""]))
                found.update((MEANT, a, b) for a, b in aligned(original.split(), words))
            keys = [pa.array(c, pa.string()) for c in zip(*found)] or [pa.array([], pa.string())] * 3
            yield pa.record_batch([*keys, pa.array(list(found.values()), pa.int64())], ["kind", "a", "b", "n"])

    return (pairs.select("original", "expected").mapInArrow(count, "kind string, a string, b string, n long")
            .groupBy("kind", "a", "b").agg(F.sum("n").alias("n")))


def slips(word: str) -> set[str]:
    """The word, and what is left of it without one of its letters."""
    return {word, *(word[:i] + word[i + 1:] for i in range(len(word)))} - {""}


class Corrector:
    """Corrects single captions by counts (kind, a, b, n)."""

    def __init__(self, counts: list[tuple[str, str, str, int]]):
        self._follows: Counter = Counter()
        self._before: Counter = Counter()
        self._known: Counter = Counter()
        self._meant: dict[str, dict[str, int]] = defaultdict(dict)
        self._written: Counter = Counter()
        words: dict[str, str] = {}  # every word is held once, however many counts have it
        for kind, a, b, n in counts:
            a, b = words.setdefault(a, a), words.setdefault(b, b)
            if kind == FOLLOWS:
                self._follows[a, b] = n
                self._before[a] += n
                self._known[b] += n
            else:
                self._meant[b][a] = n
                self._written[a] += n
        self._total = max(1, sum(self._known.values()))
        self._words = max(1, sum(self._written.values()))
        once = sum(n == 1 for n in self._known.values())
        #: Chance that a word is new, shared by all words that could be.
        self._new = (once + 1) / (self._total + 1) / max(1, len(self._known))

    @cached_property
    def _slips(self) -> tuple[list[str], np.ndarray]:
        """The known words, and a sorted number for each slip of each: its hash, then the word's place
        in the list. Long words have many slips, which as texts would take most of the memory."""
        words, found = list(self._known), array("Q")
        for i, word in enumerate(words):
            found.extend(crc32(part.encode()) << 32 | i for part in slips(word))
        numbers = np.array(found, np.uint64)
        numbers.sort()
        return words, numbers

    def _near(self, written: str) -> list[str]:
        """Known words that have a slip in common with ``written``."""
        words, numbers = self._slips
        parts = slips(written)
        hashes, place = np.array([crc32(part.encode()) << 32 for part in parts], np.uint64), np.uint64(0xFFFFFFFF)
        ranges = zip(*np.searchsorted(numbers, [hashes, hashes | place]).tolist())
        places = {i for a, b in ranges if a < b for i in (numbers[a:b] & place).tolist()}
        return sorted(words[i] for i in places if not parts.isdisjoint(slips(words[i])))

    @cached_property
    def _slip_rate(self) -> float:
        """How often a known word is written with one letter changed, as something unknown."""
        found = sum(n for written, meant in self._meant.items() if written not in self._known
                    for word, n in meant.items() if word and slips(word) & slips(written))
        return found / self._words

    def _candidates(self, written: str) -> list[tuple[str, float]]:
        """What the word may stand for, with the log chance that it is then written so."""
        seen = self._meant.get(written)
        if seen:
            options = {word: n / (self._written[word] if word else self._words) for word, n in seen.items()}
            return [(word, math.log(chance)) for word, chance in ({written: 1 / (self._written[written] + 1)} | options).items()]
        near = self._near(written) if self._slip_rate else ()
        return [(written, 0.0), *((word, math.log(self._slip_rate / (30 * len(word)))) for word in near if word != written)]

    def _step(self, before: str, word: str) -> float:
        own = self._known[word] / self._total + self._new
        return math.log((self._follows[before, word] + BACKOFF * own) / (self._before[before] + BACKOFF))

    def correct(self, text: str) -> str:
        """The likeliest corrected caption; a text of which nothing would be left stays as it is."""
        best: dict[str, tuple[float, tuple | None]] = {"": (0.0, None)}  # by last word: score, and the words as links
        for written in text.split():
            after: dict[str, tuple[float, tuple | None]] = {}
            for word, chance in self._candidates(written):
                for before, (score, path) in best.items():
                    now = (score + chance, path) if not word else (score + chance + self._step(before, word), (word, path))
                    last = word or before
                    if last not in after or now[0] > after[last][0]:
                        after[last] = now
            best = after
        _, path = max((score + self._step(last, ""), i, path) for i, (last, (score, path)) in enumerate(best.items()))[::2]
        words = []
        while path:
            word, path = path
            words.append(word)
        return " ".join(reversed(words)) or text


def load_corrector(counts: DataFrame, max_counts: int = MAX_COUNTS) -> Corrector:
    """A corrector from stored counts, of which it takes the ``max_counts`` largest."""
    rows = counts.orderBy(F.desc("n"), "kind", "a", "b").limit(max_counts).collect()
    return Corrector([tuple(r) for r in rows])


def correct(spark: SparkSession, text: Column, corrector: Corrector) -> Column:
    """``text``, which has single spaces, as the corrector would have it."""
    shared = spark.sparkContext.broadcast(corrector)

    @F.arrow_udf("string")
    def corrected(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else shared.value.correct(t) for t in texts.to_pylist()], pa.string())

    return corrected(text)
