"""Reading snapshot folders whole: partitioned or not, from several places, despite damaged files.

Spark can skip corrupt files, but it then also keeps the rows it read before the damage and
tells nobody. Here a damaged file is left out whole and named.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILE = "_metadata.file_path"


def _parquet_files(spark: SparkSession, path: str) -> list[str]:
    """All data files below ``path``; none if the folder is missing or empty."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith(("_", ".")):
            found.append(file.toString())
    return found


def read_snapshots(spark: SparkSession, path: str, schema: StructType | None = None,
                   skip: list[str] | None = None) -> DataFrame | None:
    """The rows of all Parquet files below ``path`` but those in ``skip``; None without a file.

    ``year=/week=`` folders give their columns and are pruned by week filters; any other
    subfolders are only places. Without ``schema`` the files' own columns are merged.
    """
    files = _parquet_files(spark, path)
    if not files:
        return None
    reader = spark.read
    if not any("/year=" in f for f in files):
        reader = reader.option("recursiveFileLookup", "true")
    if schema is None:
        columns = reader.option("mergeSchema", "true").option("ignoreCorruptFiles", "true").parquet(path).schema
        reader = reader.option("mergeSchema", "false").option("ignoreCorruptFiles", "false")
        schema = columns
    rows = reader.schema(schema).parquet(path)
    return rows.where(~F.col(FILE).isin(skip)) if skip else rows


def damaged_files(spark: SparkSession, path: str, schema: StructType | None = None) -> list[str]:
    """Files below ``path`` that can't be read to their end.

    The executors read every file twice, once for the number of rows that its footer promises
    and once with all columns, and a file is damaged where the two differ.
    """
    every = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(F.col(FILE).alias("file"))
    reader = spark.read.option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true")
    rows = (reader.schema(schema) if schema else reader.option("mergeSchema", "true")).parquet(path)
    promised = rows.groupBy(F.col(FILE).alias("file")).agg(F.count("*").alias("promised"))
    found = rows.groupBy(F.col(FILE).alias("file")).agg(F.count("*").alias("found"), F.max(F.xxhash64(*rows.columns)).alias("all"))
    counts = every.join(promised, "file", "left").join(found, "file", "left").where("all is null or found != promised")
    return sorted(r["file"] for r in counts.collect() if r["promised"] or not _opens(spark, r["file"]))


def _opens(spark: SparkSession, file: str) -> bool:
    """Whether a file without rows has a sound footer."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile
    try:
        jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            source.fromPath(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)), conf)).close()
        return True
    except Exception:
        return False


def write_readable(spark: SparkSession, path: str, schema: StructType | None,
                   write: Callable[[DataFrame], None]) -> list[str]:
    """Calls ``write`` with the rows below ``path`` and returns the damaged files left out.

    Sound folders are read once. Only if that fails are the damaged files looked for, and the
    rest is written again; the failed attempt has committed nothing.
    """
    rows = read_snapshots(spark, path, schema)
    if rows is None:
        return []
    try:
        write(rows)
        return []
    except Exception:
        damaged = damaged_files(spark, path, schema)
        if not damaged:
            raise
        write(read_snapshots(spark, path, schema, damaged))
        return damaged
