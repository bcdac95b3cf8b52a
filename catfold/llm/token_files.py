"""Token ids of a corpus as ORC files, with an index to find any document.

The files are in ascending order of document id. Each row holds a document's ids, which ORC
stores with its integer run-length encoding, and the number of ids in front of it in the file.
Row indexes and Bloom filters on the id let a reader skip all stripes without a wanted
document, and stripes can be read side by side.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catfold.llm import lexer, spans
from catfold.session import run_dir
from catfold.sources.tables import table_path

VOCABULARY = "word_bpe_49k.json"
END_TOKEN = 2
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20)}


class PieceEncoder:
    """Encodes texts with the ``tokenizers`` library, which sees each distinct word once, many
    words to a call. It suits vocabularies that drop white space and mark the last token of a word.

    Pieces between white space are answered from a cache. Those not in it are cut into words as
    the vocabulary does (``lexer``), and the words have a cache of their own.
    """

    #: Words joined for one call.
    JOINED = 500

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._pieces = spans.SpanCache(slots_log2=20, pool_size=1 << 23)
        self._words = spans.SpanCache(slots_log2=19, pool_size=1 << 21)
        mark = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self._special = re.compile("|".join(re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()) or "(?!)")

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lines: np.ndarray) -> str:
        """The spans as one text, with a line break behind those in ``lines`` and else a space."""
        sizes = ends - starts + 1
        out = spans.ragged_take(np.append(data, np.uint8(32)), starts, sizes)
        last = np.cumsum(sizes) - 1
        out[last] = 32
        out[last[lines]] = 10
        return out.tobytes().decode("utf-8", "replace")

    def _of_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        calls = self._joined(data, starts, ends, np.arange(self.JOINED - 1, len(starts), self.JOINED)).split("\n")
        ids = np.concatenate(self._library(calls))
        last = np.flatnonzero(self._ends_word[ids])
        if len(last) == len(starts):
            return ids, np.diff(last, prepend=-1)
        each = self._library(" ".join(calls).split(" "))  # the library parts some word further
        return np.concatenate(each), np.array([len(e) for e in each])

    def _of_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = self._joined(data, starts, ends, np.arange(len(starts)))
        plain = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
        coded = np.frombuffer(plain.lower().encode(), np.uint8)
        word, end, word_at = lexer.words(coded, np.append(0, np.flatnonzero(coded == 10) + 1), lexer.WORD_LEVEL)
        ids, sizes = self._words.lookup(spans.span_hashes(coded, word, end),
                                        lambda at: self._of_words(coded, word[at], end[at]))
        id_at = np.concatenate([[0], np.cumsum(sizes)])[word_at]
        begin, counts = id_at[:-1], np.diff(id_at)
        if self._special.search(text):
            pieces = text.split("\n")
            whole = [i for i, piece in enumerate(pieces) if self._special.search(piece)]
            each = self._library([pieces[i] for i in whole])
            counts[whole] = [len(e) for e in each]
            begin[whole] = len(ids) + np.cumsum(counts[whole]) - counts[whole]
            ids = np.concatenate([ids, *each])
        return spans.ragged_take(ids, begin, counts), counts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts, and the id offset of each text."""
        starts, ends, piece_at = spans.unicode_pieces(data, offsets)
        ids, sizes = self._pieces.lookup(spans.span_hashes(data, starts, ends),
                                         lambda at: self._of_pieces(data, starts[at], ends[at]))
        return ids, np.concatenate([[0], np.cumsum(sizes)])[piece_at]


@cache
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_token: int = END_TOKEN) -> None:
    """Writes ``doc_id``, ``first`` (ids in front of the document in its file), ``n_tokens`` and
    ``ids`` of every document, each closed by ``end_token``.

    Null or empty texts have the end token alone. Documents without id come first. Rows with
    equal ids are ordered by a hash of their text.
    """
    order = docs.select("doc_id", "text").withColumn("_hash", F.xxhash64("text"))
    ordered = order.repartitionByRange("doc_id", "_hash").sortWithinPartitions("doc_id", "_hash").drop("_hash")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = _encoder(vocabulary), 0
        for batch in batches:
            for rows, data, offsets in spans.batch_blocks(batch, "text"):
                ids, id_at = encoder.encode(data, offsets)
                closed = np.insert(ids, id_at[1:], end_token)
                sizes = np.diff(id_at) + 1
                first = written + np.cumsum(sizes) - sizes
                written += len(closed)
                yield pa.record_batch([rows["doc_id"], pa.array(first), pa.array(sizes),
                                       spans.arrow_lists(closed, sizes)], ["doc_id", "first", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (ordered.mapInArrow(encode, f"doc_id {kind}, first long, n_tokens long, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files with ``start``, the number of ids in front of each in the corpus."""
    rows = spark.read.orc(path).withColumn(
        "_part", F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long"))
    parts = rows.groupBy("_part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    parts = parts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return (rows.join(F.broadcast(parts), "_part")
            .select("doc_id", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "ids"))


def ids_checksum(ids: Column) -> Column:
    """CRC-32 (long) of the ids as little-endian 32-bit numbers."""
    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        offsets = np.asarray(lists.offsets).tolist()
        data = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
        return pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])], pa.int64())

    return checksum(ids)


def token_file_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token files of all documents and returns their index, read back from the files."""
    path = run_dir(spark, "token_files")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_token_files(spark.read.parquet(table_path(root, "documents")), path, vocabulary)
    return read_token_files(spark, path).select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"),
                                                ids_checksum(F.col("ids")).alias("ids_crc32"))
