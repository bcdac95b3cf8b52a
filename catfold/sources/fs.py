"""Small text files, and folders filled once, through the Hadoop FileSystem API (works on any cluster file system)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

#: Tells what a finished folder was filled with.
REQUEST = "_request.json"


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system named, for readers that take a bare path for a local one."""
    p, fs = _fs(spark, path)
    return fs.makeQualified(p).toString()


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    p, fs = _fs(spark, path)
    stream = fs.create(p, overwrite)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        out = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 65536, False)
        return bytes(out.toByteArray()).decode("utf-8")
    finally:
        stream.close()


def fill_once(spark: SparkSession, path: str, request: object, fill: Callable[[str], None]) -> None:
    """Lets ``fill`` write to a new folder and publishes it whole as ``path``.

    A folder that the same ``request`` (anything JSON holds) has filled before stays as it is, so
    a job may be repeated, also after a failure. Any other folder is refused before anything is
    written.
    """
    text = json.dumps(request)
    target, fs = _fs(spark, path)
    if fs.exists(target):
        if not fs.exists(_fs(spark, f"{path}/{REQUEST}")[0]) or read_text(spark, f"{path}/{REQUEST}") != text:
            raise ValueError(f"{path} holds something else already")
        return
    partial = f"{path.rstrip('/')}.{uuid.uuid4().hex}"
    fill(partial)
    write_text(spark, f"{partial}/{REQUEST}", text)
    if not fs.rename(_fs(spark, partial)[0], target):
        raise OSError(f"could not publish {partial} as {path}")
