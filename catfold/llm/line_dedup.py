"""Drops lines that many documents share: menus, notices, licences and other boilerplate.

Every line that is long enough becomes a row with a hash of its normal form. A line found in
enough different documents stays only in the one with the largest id. Lines travel as hashes and
positions; the texts themselves are shuffled once, to meet the positions that they lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.llm import spans
from catfold.llm.joins import join_by_weight
from catfold.session import run_dir
from catfold.sources.tables import table_path

MIN_CHARS, MIN_DOCUMENTS = 40, 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Lines of a block of texts whose normal form has at least ``min_chars`` code points: their
    text, their position in it, and the hash (16 bytes) of the form.

    The normal form has no ASCII white space at its ends, and A-Z in lower case.
    """
    breaks = np.flatnonzero(data == 10)
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    start = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    first = np.searchsorted(text, np.arange(len(offsets) - 1))
    position = np.arange(len(text)) - first[text]
    end = np.append(start[1:] - 1, len(data))
    end[first[1:] - 1] = offsets[1:-1]  # a text's last line has no break behind it
    solid = np.flatnonzero(~spans.ASCII_GAP[data])
    a, b = np.searchsorted(solid, start), np.searchsorted(solid, end)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    filled = np.flatnonzero(b > a)
    start, end = solid[a[filled]], solid[b[filled] - 1] + 1
    long = points[end] - points[start] >= min_chars
    raw, digest = _LOWER[data].tobytes(), xxhash.xxh3_128_digest
    keys = [digest(raw[i:j]) for i, j in zip(start[long].tolist(), end[long].tolist())]
    return text[filled][long], position[filled][long], keys


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per long line of ``docs`` (doc_id, version, text): ``doc_id``, ``version``, the
    line's ``position`` from 0, and the ``key`` of its normal form."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in spans.batch_blocks(batch, "text"):
                text, position, keys = line_keys(data, offsets, min_chars)
                owner = rows.select(["doc_id", "version"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([*owner.columns, pa.array(position), pa.array(keys, pa.binary())],
                                                 ["doc_id", "version", "position", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "version", "text").mapInArrow(
        explode, f"doc_id {kind}, version long, position long, key binary")


def _without(text: Column, positions: Column) -> Column:
    """The text without the lines at these positions."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        def kept(text: str, dropped: list[int]) -> str:
            dropped = set(dropped)
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped)

        return pa.array([None if t is None else kept(t, p) for t, p in zip(texts.to_pylist(), lists.to_pylist())], pa.string())

    return cut(text, positions)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents share, but for the one
    with the largest ``doc_id``, and with ``n_lines`` (before) and ``n_dropped``.

    Lines are compared in normal form (see ``line_keys``); shorter ones than ``min_chars`` always
    stay. Rows with equal ids are one document: together they count once, and keep or lose a line
    alike. Rows without id count as one document too, smaller than any other. A null text is
    one empty line. One row per row of ``docs``; columns named like the new ones are replaced.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "shared_lines")
    version = F.xxhash64("text").alias("version")  # tells texts with equal ids apart
    hashed_lines(docs.select("doc_id", version, "text"), min_chars).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    (lines.select("key", "doc_id").distinct().groupBy("key")
     .agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id"))
     .where(F.col("documents") >= min_documents).write.parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")
    lost = (join_by_weight(lines, shared, "key", "documents").where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
            .groupBy(F.col("doc_id").alias("_lost_id"), F.col("version").alias("_lost_version"))
            .agg(F.collect_set("position").alias("_lost")))
    names = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*names).alias("_row"), F.col("doc_id").alias("_id"), version.alias("_version"))
    met = rows.join(lost.hint("merge"), F.col("_id").eqNullSafe(F.col("_lost_id")) & (F.col("_version") == F.col("_lost_version")), "left")
    text = F.coalesce("_row.text", F.lit(""))
    cut = _without(F.when(F.col("_lost").isNotNull(), text), F.col("_lost"))
    return met.select(*(F.coalesce(cut, text).alias(n) if n == "text" else F.col(f"_row.`{n}`").alias(n) for n in names),
                      F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"),
                      F.coalesce(F.size("_lost"), F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when shared lines are dropped, with a digest of the text that is
    left, to audit the cleaning and compare runs."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
