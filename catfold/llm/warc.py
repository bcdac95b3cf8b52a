"""Writes pages to Zstandard-compressed WARC archives and reads such archives back.

An archive starts with a skippable frame that holds a compression dictionary; every record
follows as a frame of its own, so a reader can start at any record. Spark's text writer commits
the archives, with an empty skippable frame as its line separator, which decoders pass over.
That way archives can go to any store Spark can write, and a repeated task leaves no half file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.session import run_dir
from catfold.sources.tables import table_path

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
FRAME_MAGIC = 0xFD2FB528
#: An empty skippable frame; its bytes are all ASCII.
SEPARATOR = struct.pack("<II", SKIPPABLE_MAGIC, 0).decode("ascii")
#: A dictionary is trained on the first payloads of its archive.
DICTIONARY_BYTES, DICTIONARY_SAMPLES, SAMPLE_BYTES = 16_384, 64, 8_192
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:%s>"
FIELDS = [("record_id", "string"), ("record_type", "string"), ("target_uri", "string"),
          ("refers_to", "string"), ("payload_digest", "string"), ("payload_bytes", "bigint"),
          ("payload", "binary"), ("error", "string")]


# --- writing ---------------------------------------------------------------------------------

def _record(page_id, url: str | None, payload: bytes, digest: bytes, size: int, original, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = "response" if original is None else "revisit"
    block = http + payload if original is None else http
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", "WARC-Record-ID: " + RECORD_ID % page_id, f"WARC-Date: {date}"]
    if uri:
        head.append(f"WARC-Target-URI: {uri}")
    if original is not None:
        head += ["WARC-Refers-To: " + RECORD_ID % original, f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["WARC-Payload-Digest: sha1:" + base64.b32encode(digest).decode(),
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """None where the first payloads are too few or too short to train on."""
    samples = [p[:SAMPLE_BYTES] for p in payloads[:DICTIONARY_SAMPLES] if len(p) >= 64]
    if len(samples) < 8:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Writes one archive per partition of ``pages`` (page_id, url, html) under ``path``.

    Among pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest id is stored whole; the others become revisit records that refer to it. A null
    html is an empty payload. A page without id revisits a page that has one, if there is any.
    ``date`` is the crawl time for the headers, as ``YYYY-MM-DDThh:mm:ssZ``.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", payload.alias("payload"),
                        F.unhex(F.sha1(payload)).alias("digest"), F.col("page_id").alias("_id"))
    # The digests that repeat are written first: Spark then knows their size and broadcasts
    # them only if they are small; otherwise it shuffles, and splits a very common digest.
    repeated = run_dir(spark, "repeated_payloads")
    (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
     .agg(F.max("_id").alias("original"), F.count("*").alias("n"))
     .where("n > 1 and original is not null").drop("n").write.parquet(repeated))
    joined = rows.join(spark.read.parquet(repeated), "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("original").eqNullSafe(F.col("_id")), F.col("original").cast("string")).alias("original"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, lead = None, b""
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("page_id", "url", "payload", "digest", "original")]
            if compressor is None and len(batch):
                dictionary = _dictionary(columns[2])
                compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
                if dictionary:
                    data = dictionary.as_bytes()
                    lead = struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data
            frames = []
            for page_id, url, data, digest, original in zip(*columns):
                record = _record(page_id, url, data, digest, len(data), original, date)
                frames.append(lead + compressor.compress(record))
                lead = b""
            yield pa.record_batch([pa.array(frames, pa.binary())], ["frame"])

    (joined.mapInArrow(archive, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).text(path))


# --- reading ---------------------------------------------------------------------------------

def _frame_end(data: memoryview, at: int) -> int:
    """Where the compressed frame at ``at`` ends, from its header and block headers."""
    head = zstandard.get_frame_parameters(data[at:at + 18])
    at += zstandard.frame_header_size(data[at:at + 18])
    last = False
    while not last:
        if at + 3 > len(data):
            raise ValueError("the frame is cut off")
        block = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)  # a run block stores one byte
    at += 4 * head.has_checksum
    if at > len(data):
        raise ValueError("the frame is cut off")
    return at


def frames(archive: bytes) -> Iterator[bytes | ValueError]:
    """The records of an archive, each decompressed from its own frame.

    The dictionary comes from the leading skippable frame, itself compressed or not; other
    skippable frames are passed over. A damaged frame gives an error; reading goes on behind it
    if its end can be told.
    """
    data, at = memoryview(archive), 0
    reader = zstandard.ZstdDecompressor()
    while at < len(data):
        try:
            magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
            if magic & ~15 == SKIPPABLE_MAGIC:
                if magic == DICTIONARY_MAGIC and at == 0:
                    content = bytes(data[8:8 + size])
                    if content[:4] == struct.pack("<I", FRAME_MAGIC):
                        content = reader.decompressobj().decompress(content)
                    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
                at += 8 + size
                continue
            end = _frame_end(data, at)
        except (ValueError, zstandard.ZstdError) as problem:
            yield ValueError(f"byte {at}: {problem}")
            return
        try:
            yield reader.decompressobj().decompress(data[at:end])
        except zstandard.ZstdError as problem:
            yield ValueError(f"byte {at}: {problem}")
        at = end


def parsed(record: bytes, with_payload: bool) -> dict:
    """Fields of one record; raises ValueError if its headers, lengths or digest are wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    missing = [n for n in ("warc-type", "warc-record-id", "warc-date", "content-length") if n not in fields]
    if missing:
        raise ValueError(f"no {missing[0]} header")
    if not fields["content-length"].isdigit() or int(fields["content-length"]) != len(rest) - 4 \
            or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("the block's length differs from its header")
    block = rest[:-4]
    kind, payload, size = fields["warc-type"], block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
        size = int(told[1]) if told else len(payload)
        if kind != "revisit" and size != len(payload):
            raise ValueError("the payload's length differs from its header")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError("the payload differs from its digest")
    return {"record_id": fields["warc-record-id"], "record_type": kind, "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest or None, "payload_bytes": size,
            "payload": payload if with_payload and kind != "revisit" else None}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of all archives under ``path``.

    A revisit record has the size and digest of the payload it stands for, and no payload. A
    record that can't be read gives a row with ``error`` and nulls. ``with_payload`` off checks
    the payloads but doesn't return them.
    """
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in FIELDS])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for record in frames(archive.as_py()):
                    try:
                        if isinstance(record, ValueError):
                            raise record
                        rows.append(parsed(record, with_payload))
                        held += len(rows[-1]["payload"] or b"")
                    except ValueError as problem:
                        rows.append({"error": str(problem)})
                    if held > 1 << 24 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind in FIELDS))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every crawled page and returns the index of the archives, read back from them."""
    path = run_dir(spark, "archived_pages")
    pages = spark.read.parquet(table_path(root, "pages"))
    write_archives(pages, path, date="2024-01-01T00:00:00Z")
    page_of = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = read_archives(spark, path, with_payload=False)
    return records.select(page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page_of("refers_to").alias("refers_to"), "error")
