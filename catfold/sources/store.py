"""A versioned Parquet table: every write is a new version folder, published atomically.

Plain Parquet has no transactions, so a table is a folder of versions ``v-000001``,
``v-000002``, ... A version counts only once Spark's job commit has written its
``_SUCCESS`` marker, so readers never see a half-written version, a failed write leaves the
published table as it was, and a write never overwrites the version it reads from.
Each published version may carry a small text tag (for example the week it applied),
which lets a stopped sequence of writes resume where it ended.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v-(\d{6})$")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.path).getFileSystem(conf)

    def _versions(self) -> list[tuple[int, bool]]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        out = []
        for st in self._fs.listStatus(root):
            m = _VERSION.match(st.getPath().getName())
            if m and st.isDirectory():
                committed = self._fs.exists(self._Path(st.getPath(), "_SUCCESS"))
                out.append((int(m.group(1)), committed))
        return sorted(out)

    def _dir(self, n: int) -> str:
        return f"{self.path}/v-{n:06d}"

    def current_version(self) -> int | None:
        done = [n for n, ok in self._versions() if ok]
        return done[-1] if done else None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        return None if v is None else self.spark.read.parquet(self._dir(v))

    def side_path(self, name: str, version: int) -> str:
        """Where a table about ``version`` is kept; it is no part of the published rows."""
        return f"{self.path}/_{name}/v-{version:06d}"

    def next_version(self) -> int:
        """Past every existing folder, committed or not, so no failed write is ever reused."""
        return max((n for n, _ in self._versions()), default=0) + 1

    def tag(self, version: int | None = None) -> str | None:
        v = self.current_version() if version is None else version
        if v is None:
            return None
        p = self._Path(f"{self._dir(v)}/_TAG")
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()

    def tags(self) -> list[str]:
        """Tags of all published versions, oldest first."""
        return [t for n, ok in self._versions() if ok and (t := self.tag(n)) is not None]

    def write(self, df: DataFrame, tag: str | None = None,
              partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and return its number.

        The tag is written inside the version folder before the data, so a published version
        always carries it.
        """
        n = self.next_version()
        target = self._dir(n)
        if tag is not None:
            out = self._fs.create(self._Path(f"{target}/_TAG"), False)
            try:
                out.write(tag.encode("utf-8"))
            finally:
                out.close()
        writer = df.write.mode("append" if tag is not None else "errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return n


def read_or_seed(table: VersionedTable, seed: Callable[[], DataFrame]) -> DataFrame:
    """The published table, or ``seed()`` when nothing has been published yet."""
    current = table.read()
    return seed() if current is None else current
