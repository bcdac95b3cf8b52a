"""Subword token ids that decode to their text again, for language models.

Texts are cut by a published byte-pair vocabulary, whose merge rules stay as they are. A corpus uses only a part of
it, so the pieces that its training rows hold get ids without gaps, most frequent first; any other piece is
spelled out in bytes. A model thus needs no rows for pieces it would never learn, and still reads every text.
"""

from __future__ import annotations

import base64
import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.functions.text import WHITESPACE
from catfold.sources.fs import read_text, write_text

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary cuts a text before it joins bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAD, START, END, SEPARATOR = range(4)
FIRST_BYTE = 4
FIRST_PIECE = FIRST_BYTE + 256
SEPARATOR_TEXT = " [SEP] "


@cache
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("subwords", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


@dataclass(frozen=True)
class Vocabulary:
    """``ranks`` is the content of a rank file, and ``pieces`` the ranks in use, in order of their ids."""

    ranks: bytes
    pieces: tuple[int, ...]

    @property
    def size(self) -> int:
        return FIRST_PIECE + len(self.pieces)

    @cached_property
    def _texts(self) -> list[bytes]:
        """The bytes of each id."""
        piece = _encoding(self.ranks).decode_single_token_bytes
        return [b"", b"", b"", SEPARATOR_TEXT.encode(), *(bytes([b]) for b in range(256)), *map(piece, self.pieces)]

    @cached_property
    def _ids(self) -> dict[int, list[int]]:
        """The ids of each rank."""
        encoding, own = _encoding(self.ranks), {rank: [FIRST_PIECE + i] for i, rank in enumerate(self.pieces)}
        return {rank: own.get(rank) or [FIRST_BYTE + b for b in encoding.decode_single_token_bytes(rank)]
                for rank in range(encoding.n_vocab)}

    def encode(self, fields: list[str]) -> list[int]:
        """Ids of the fields with a separator between them."""
        ids, encoding, out = self._ids, _encoding(self.ranks), []
        for i, field in enumerate(fields):
            out += [SEPARATOR] if i else []
            for rank in encoding.encode_ordinary(field):
                out += ids[rank]
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join([self._texts[i] for i in ids]).decode()

    def save(self, spark: SparkSession, path: str) -> None:
        write_text(spark, f"{path}/ranks.tiktoken", self.ranks.decode())
        write_text(spark, f"{path}/pieces.json", json.dumps(self.pieces))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        return cls(read_text(spark, f"{path}/ranks.tiktoken").encode(), tuple(json.loads(read_text(spark, f"{path}/pieces.json"))))


def prepared(text: Column | str) -> Column:
    """The text with single spaces and none at its ends; NULL gives ''."""
    text = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), f"[{WHITESPACE}]+", " "))


def used_vocabulary(rows: DataFrame, fields: list[str], ranks: bytes, min_count: int = 1) -> Vocabulary:
    """The pieces that occur at least ``min_count`` times in the prepared ``fields`` of ``rows``.

    Each task adds up its own rows, and there are no more pieces than the rank file has lines.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, found = _encoding(ranks), Counter()
        for batch in batches:
            for column in batch.columns:
                for text in column.to_pylist():
                    found.update(encoding.encode_ordinary(text))
        yield pa.record_batch([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())], ["rank", "n"])

    counts = (rows.select(*(prepared(f).alias(f) for f in fields)).mapInArrow(count, "rank int, n long")
              .groupBy("rank").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).collect())
    encoding = _encoding(ranks)
    pieces = [r["rank"] for r in sorted(counts, key=lambda r: (-r["n"], r["rank"]))]
    return Vocabulary(ranks, tuple(r for r in pieces if len(encoding.decode_single_token_bytes(r)) > 1))


def encode_fields(rows: DataFrame, fields: list[str], vocabulary: Vocabulary, max_length: int = 512) -> DataFrame:
    """``rows`` with ``decoded_text``, what all tokens of the prepared ``fields`` decode to;
    ``n_tokens``, their number with separators; ``input_ids``, a start token, as many of them as fit, an end
    token, and padding to ``max_length``; and ``attention_mask``, 1 for each token but padding."""
    @F.arrow_udf("struct<decoded_text: string, n_tokens: int, ids: array<int>>")
    def encode(*columns: pa.Array) -> pa.Array:
        out = []
        for texts in zip(*(c.to_pylist() for c in columns)):
            ids = vocabulary.encode(texts)
            out.append((vocabulary.decode(ids), len(ids), [START, *ids[:max_length - 2], END]))
        names, types = ("decoded_text", "n_tokens", "ids"), (pa.string(), pa.int32(), pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)

    found = rows.withColumn("_found", encode(*(prepared(f) for f in fields)))
    size = F.size("_found.ids")
    return found.select(*rows.columns, "_found.decoded_text", "_found.n_tokens",
                        F.concat("_found.ids", F.array_repeat(F.lit(PAD), F.lit(max_length) - size)).alias("input_ids"),
                        F.concat(F.array_repeat(F.lit(1), size), F.array_repeat(F.lit(0), F.lit(max_length) - size)).alias("attention_mask"))
