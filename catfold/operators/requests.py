"""Calling an external service (annotator, corrector, generator) from Spark.

Requests are rows (key, prompt), and a key is asked until it has a usable answer, whatever
its prompt turns into meanwhile. One Spark job sends all open requests. Each reply is written to
the store's journal before the task makes its next call, so a killed run keeps what it has
paid for: a repeated task, or the next run, takes those replies from the journal. A finished job
leaves its replies as one table. Failed calls are kept with their error and asked again next time.
"""

from __future__ import annotations

import datetime as dt
import heapq
import io
import json
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.operators.corpus import usable_reply
from catfold.operators.dedupe import keep_first

REPLY_SCHEMA = "key string, reply string, error string, requested_at timestamp"
_ARROW_SCHEMA = pa.schema([("key", pa.string()), ("reply", pa.string()), ("error", pa.string()),
                           ("requested_at", pa.timestamp("us", "UTC"))])

Client = Callable[[str], str]


def arrow_uri(path: str) -> str:
    """A path as Spark takes it, with the scheme that Arrow has for the same store."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    return f"{ {'s3a': 's3', 's3n': 's3'}.get(scheme, scheme)}:{'//' if not rest.startswith('//') else ''}{rest}"


def _order(key: str | None) -> tuple[bool, str]:
    """Sorts keys as Spark does."""
    return key is not None, key or ""


class _Journal:
    """Replies as lines of JSON, in a folder that any executor can reach.

    Every attempt at a task writes one file. A local or mounted one stays open, and each reply is handed
    to the system at once; others are closed after each reply. In a store whose files can't grow, each reply
    gets a file.
    """

    def __init__(self, folder: str):
        self._fs, self._path = arrow_fs.FileSystem.from_uri(arrow_uri(folder))
        self._own, self._files = f"{self._path}/{uuid.uuid4().hex}", 0
        self._local = None

    def try_out(self) -> None:
        """Fails if the folder can't be written."""
        with self._open() as stream:
            stream.write(b"{}\n")

    def _open(self) -> pa.NativeFile:
        if self._files == 0:
            self._fs.create_dir(self._own)
        else:
            try:
                return self._fs.open_append_stream(f"{self._own}/{self._files:012d}.json")
            except NotImplementedError:
                pass
        self._files += 1
        return self._fs.open_output_stream(f"{self._own}/{self._files:012d}.json")

    def write(self, reply: dict) -> None:
        line = (json.dumps(reply | {"requested_at": reply["requested_at"].isoformat()}) + "\n").encode()
        if not isinstance(self._fs, arrow_fs.LocalFileSystem):
            with self._open() as stream:
                stream.write(line)
            return
        if self._local is None:
            self._fs.create_dir(self._own)
            self._local = open(f"{self._own}/replies.json", "ab")
        self._local.write(line)
        self._local.flush()
        # A network mount sends off what was written when any descriptor of the file is closed.
        os.close(os.dup(self._local.fileno()))

    def close(self) -> None:
        if self._local:
            self._local.close()

    def _attempt(self, folder: str) -> Iterator[dict]:
        for path in sorted(file.path for file in self._fs.get_file_info(arrow_fs.FileSelector(folder))):
            with self._fs.open_input_stream(path) as stream:
                for line in io.BufferedReader(stream):
                    try:
                        reply = json.loads(line)
                    except ValueError:
                        continue
                    yield reply | {"requested_at": dt.datetime.fromisoformat(reply["requested_at"])}

    def read(self) -> Iterator[dict]:
        """Replies of earlier attempts in the order of their keys, if they were written so; a line cut
        off by a crash counts as none."""
        attempts = self._fs.get_file_info(arrow_fs.FileSelector(self._path, allow_not_found=True))
        return heapq.merge(*(self._attempt(a.path) for a in attempts), key=lambda reply: _order(reply["key"]))


class ReplyStore:
    """All replies of a service: a table per finished run, and the journals of broken ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _runs(self, kind: str) -> set[str]:
        folder = self._Path(f"{self.path}/{kind}")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return {n for n in names if kind == "journal" or self._fs.exists(self._Path(f"{self.path}/{kind}/{n}/_SUCCESS"))}

    def read(self) -> DataFrame:
        done = self._runs("runs")
        found = self.spark.createDataFrame([], REPLY_SCHEMA)
        if done:
            found = found.unionByName(self.spark.read.schema(REPLY_SCHEMA).parquet(*(f"{self.path}/runs/{r}" for r in sorted(done))))
        broken = sorted(self._runs("journal") - done)
        if broken:
            journal = (self.spark.read.schema(REPLY_SCHEMA).option("recursiveFileLookup", "true")
                       .json([f"{self.path}/journal/{r}" for r in broken]))
            found = found.unionByName(journal.where("key is not null"))
        return found

    def drop_journal(self, run: str) -> None:
        """Removes the journal of a run that has just finished."""
        self._fs.delete(self._Path(f"{self.path}/journal/{run}"), True)

    def answered(self) -> DataFrame:
        """Keys with a usable reply."""
        return self.read().where(usable_reply()).select("key").distinct()


def run_requests(spark: SparkSession, requests: DataFrame, key: str, prompt: str, client: Client,
                 store: ReplyStore, parallelism: int = 8) -> DataFrame:
    """Send every request whose key has no usable answer yet and return the store's contents.

    ``parallelism`` bounds the number of calls at a time. The first call waits until the journal is known to work,
    and the journal goes once its replies are in the run's table.
    """
    run = uuid.uuid4().hex
    open_requests = f"{store.path}/requests/{run}"
    (requests.select(F.col(key).cast("string").alias("key"), F.col(prompt).alias("prompt"))
     .join(store.answered(), "key", "left_anti").write.parquet(open_requests))
    journal_path = f"{store.path}/journal/{run}"

    def ask(prompt: str) -> dict:
        try:
            return {"reply": client(prompt), "error": None}
        except Exception as problem:
            return {"reply": None, "error": f"{type(problem).__name__}: {problem}"}

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Requests come in the order of their keys, and so do the replies to an earlier attempt at this task.
        with closing(_Journal(f"{journal_path}/{TaskContext.get().partitionId()}")) as journal:
            earlier, last = journal.read(), None
            known = next(earlier, None)
            for batch in batches:
                replies = []
                for key, prompt in zip(batch["key"].to_pylist(), batch["prompt"].to_pylist()):
                    while known and _order(known["key"]) < _order(key):
                        known = next(earlier, None)
                    if known and known["key"] == key:
                        last = known
                    elif last is None or last["key"] != key:
                        last = {"key": key, **ask(prompt), "requested_at": dt.datetime.now(dt.timezone.utc)}
                        journal.write(last)
                    replies.append(last)
                yield pa.RecordBatch.from_pylist(replies, _ARROW_SCHEMA)

    pending = spark.read.parquet(open_requests)
    if not pending.isEmpty():
        _Journal(f"{journal_path}/begun").try_out()
        # Keys are dealt out by hash, so a repeated task gets the same requests as before.
        (pending.repartition(parallelism, "key").sortWithinPartitions("key", "prompt")
         .mapInArrow(call, REPLY_SCHEMA).write.parquet(f"{store.path}/runs/{run}"))
        store.drop_journal(run)
    return store.read()


def latest_replies(replies: DataFrame) -> DataFrame:
    """Per request key, the latest usable reply if any, else the latest attempt."""
    return keep_first(replies.withColumn("_ok", usable_reply()), ["key"],
                      [F.desc("_ok"), F.desc("requested_at"), F.asc("reply")]).drop("_ok")
