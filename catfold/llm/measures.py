"""Measures of whole texts, block by block: words, lines, repetition and hashed byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catfold.llm import spans

#: Length of the byte n-grams, and the number of buckets they are hashed to.
GRAM_BYTES, BUCKETS_LOG2 = 4, 16
BUCKETS = 1 << BUCKETS_LOG2
WINDOW_WORDS = 5
SYMBOLS = np.zeros(256, bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values of each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, word_at: np.ndarray,
                   window: int = WINDOW_WORDS) -> np.ndarray:
    """Words of each text that lie in a run of ``window`` words found twice or more in it."""
    text = np.repeat(np.arange(len(word_at) - 1), np.diff(word_at))
    begin = np.arange(max(0, len(starts) - window + 1))
    begin = begin[text[begin] == text[begin + window - 1]] if len(begin) else begin
    keys = spans.rolling_hashes(spans.span_hashes(data, starts, ends), begin, begin + window)
    keys = spans.mixed(keys + text[begin].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(starts) + 1, np.int64)
    edges[begin[twice]] += 1
    edges[begin[twice] + window] -= 1
    return sums(np.cumsum(edges)[:-1] > 0, word_at)


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    n = len(data)
    begins = spans.first_flags(n, offsets)[:n]
    begins[1:] |= data[:-1] == 10
    start = np.flatnonzero(begins)
    end = np.append(start[1:], n)
    end -= (data[end - 1] == 10) if n else 0
    solid = np.concatenate([[0], np.cumsum(~spans.ASCII_GAP[data])])
    with_word = solid[end] > solid[start]
    start, end = start[with_word], end[with_word]
    text = np.searchsorted(offsets, start, "right") - 1
    keys = spans.mixed(spans.span_hashes(data, start, end) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=len(offsets) - 1) - np.bincount(text[first], minlength=len(offsets) - 1)


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the byte n-gram that starts at each byte, and whether its text holds it whole."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES - 1, np.uint8)]).astype(np.uint32)
    code = padded[:len(data)]
    for i in range(1, GRAM_BYTES):
        code = code | padded[i:len(data) + i] << np.uint32(8 * i)
    bucket = (code * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKETS_LOG2)).astype(np.int32)
    whole = np.ones(len(data), bool)
    for i in range(1, GRAM_BYTES):
        whole[np.maximum(offsets[1:] - i, offsets[:-1])[offsets[1:] > offsets[:-1]]] = False
    return bucket, whole


def gram_weight(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's n-grams; 0 for texts without one."""
    bucket, whole = gram_buckets(data, offsets)
    return sums(np.where(whole, weights[bucket], 0.0), offsets) / np.maximum(sums(whole, offsets), 1)


def count_grams(docs: DataFrame, groups: list[str]) -> np.ndarray:
    """How often each bucket occurs in the texts of each group, over all of ``docs``.

    ``groups`` are boolean columns; a text may belong to several. Each task adds up its own
    texts first, so the shuffle carries a row per bucket and task whatever the texts' length.
    The result has one row per group and a fixed number of buckets.
    """
    names = [f"n{i}" for i in range(len(groups))]
    flags = docs.select("text", *(F.coalesce(F.col(g), F.lit(False)).alias(n) for g, n in zip(groups, names)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(names), BUCKETS), np.int64)
        for batch in batches:
            for rows, data, offsets in spans.batch_blocks(batch, "text"):
                bucket, whole = gram_buckets(data, offsets)
                for i, name in enumerate(names):
                    member = rows[name].to_numpy(zero_copy_only=False)
                    if member.any():
                        chosen = whole if member.all() else whole & np.repeat(member, np.diff(offsets))
                        totals[i] += np.bincount(bucket[chosen], minlength=BUCKETS)
        used = np.flatnonzero(totals.any(0))
        yield pa.record_batch([pa.array(used), *(pa.array(t[used]) for t in totals)], ["bucket", *names])

    rows = (flags.mapInArrow(count, "bucket long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    out = np.zeros((len(names), BUCKETS), np.int64)
    for i, name in enumerate(names):
        out[i, rows["bucket"].to_numpy()] = rows[name].to_numpy()
    return out


def log_ratio(wanted: np.ndarray, other: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of each bucket's share in one group over its share in another, smoothed additively."""
    shares = [np.log((c + smoothing) / (c.sum() + smoothing * len(c))) for c in (wanted, other)]
    return shares[0] - shares[1]
