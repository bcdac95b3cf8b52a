"""Database tables over JDBC: partitioned reads and an all-or-nothing keyed merge.

Spark's JDBC writer commits each partition on its own, so it cannot make a keyed upsert
atomic. ``merge_into`` therefore writes the rows to a fresh staging table in parallel and
then runs one merge statement in one database transaction, so the target changes entirely
or not at all; the staging table is dropped afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catfold.session import run_dir


def read_database(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int | None = None,
                  properties: dict[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a table or a query result. With a numeric ``partition_column`` and bounds, the
    read is split into ``num_partitions`` range queries that run in parallel."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    source = table if table is not None else f"({query}) catfold_src"
    reader = reader.option("dbtable", source)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def _connection(spark: SparkSession, url: str, properties: dict[str, str] | None):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        if k != "driver":
            props.setProperty(k, v)
    if properties and "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def execute(spark: SparkSession, url: str, statements: Sequence[str],
            properties: dict[str, str] | None = None) -> None:
    """Run statements on the database in one transaction (committed together or rolled back)."""
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def _is_mysql(url: str) -> bool:
    return url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))


def _staged(url: str, column: str, lengths: dict[str, int]) -> str:
    """A column of the staging table, text with the length it has in the target."""
    if _is_mysql(url):
        return f"s.`{column}`"
    length = lengths.get(column.lower())
    return f'CAST(s."{column}" AS VARCHAR({length}))' if length else f's."{column}"'


def merge_statement(url: str, target: str, staging: str, key: str, columns: Sequence[str],
                    text_types: dict[str, int] | None = None) -> str:
    """One statement that puts the rows of ``staging`` into ``target`` by ``key``: rows in both
    take every column from staging (NULLs included), new keys are inserted.

    MySQL and MariaDB have no MERGE and quote names with backticks; ``key`` must be a unique
    key there. Other databases get the standard MERGE, with the staging columns quoted as
    Spark's writer created them, and text cast to the length it has in the target
    (``text_types``, by lower-case name).
    """
    if _is_mysql(url):
        name = lambda table: ".".join(f"`{part}`" for part in table.split("."))
        sets = ", ".join(f"{name(target)}.`{c}` = s.`{c}`" for c in columns if c != key)
        return (f"INSERT INTO {name(target)} ({', '.join(f'`{c}`' for c in columns)}) "
                f"SELECT {', '.join(f's.`{c}`' for c in columns)} FROM {name(staging)} s ON DUPLICATE KEY UPDATE {sets}")
    values = {c: _staged(url, c, text_types or {}) for c in columns}
    sets = ", ".join(f"{c} = {v}" for c, v in values.items() if c != key)
    return (f"MERGE INTO {target} t USING {staging} s ON t.{key} = {values[key]} "
            f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) "
            f"VALUES ({', '.join(values.values())})")


def _text_types(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None) -> dict[str, int]:
    """Lengths of the table's bounded text columns, by lower-case name."""
    conn = _connection(spark, url, properties)
    try:
        about = conn.createStatement().executeQuery(f"SELECT * FROM {table} WHERE 1 = 0").getMetaData()
        types = spark.sparkContext._jvm.java.sql.Types
        return {about.getColumnName(i).lower(): about.getPrecision(i)
                for i in range(1, about.getColumnCount() + 1)
                if about.getColumnType(i) in (types.CHAR, types.VARCHAR, types.NVARCHAR)}
    finally:
        conn.close()


def merge_into(spark: SparkSession, df: DataFrame, url: str, target: str, key: str,
               properties: dict[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Upsert ``df`` into the database table ``target`` by ``key``, all or nothing.

    Returns ``df`` with an ``action`` column ('inserted' or 'updated'). ``df`` must hold one row
    per key. A text longer than its column in the target fails the run instead of being cut.
    The database itself finds the keys that exist already.
    """
    work = run_dir(spark, "database_merge")
    df.write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    staging = f"{target}_stage_{uuid.uuid4().hex[:12]}"
    lengths = _text_types(spark, url, target, properties)
    too_long = [F.char_length(f.name) > lengths[f.name.lower()] for f in df.schema.fields
                if f.dataType.simpleString() == "string" and f.name.lower() in lengths]
    if too_long and not rows.where(reduce(Column.__or__, too_long)).isEmpty():
        raise ValueError(f"a text is too long for its column in {target}")
    writer = rows.coalesce(num_partitions).write.format("jdbc").option("url", url).option("dbtable", staging)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("errorifexists").save()
    try:
        column = _staged(url, key, lengths)
        known = read_database(spark, url, properties=properties,
                              query=f"SELECT {column} AS known FROM {staging} s JOIN {target} t ON t.{key} = {column}")
        known.toDF("_known").write.parquet(f"{work}/known")
        execute(spark, url, [merge_statement(url, target, staging, key, df.columns, lengths)], properties)
    finally:
        execute(spark, url, [f"DROP TABLE {staging}"], properties)
    known = spark.read.parquet(f"{work}/known")
    return rows.join(known, rows[key] == known["_known"], "left").select(
        *df.columns, F.when(F.col("_known").isNull(), "inserted").otherwise("updated").alias("action"))
