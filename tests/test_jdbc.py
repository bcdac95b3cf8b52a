"""JDBC read and merge against an embedded in-memory Derby database (no server)."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from catfold.sources.jdbc import execute, merge_into, merge_statement, read_database

DDL = ("CREATE TABLE {t} (acnt_id VARCHAR(64) PRIMARY KEY, acnt_nm VARCHAR(200), "
       "main_category VARCHAR(100), top_3_category VARCHAR(400), member_uid BIGINT, "
       "is_connected VARCHAR(8), updated_at TIMESTAMP)")


def test_partitioned_read_and_atomic_merge(spark):
    url = f"jdbc:derby:memory:catfold{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    start = dt.datetime(2025, 1, 1)
    # The category rows are made up for the test.
    execute(spark, url, [DDL.format(t="cats"),
                         "INSERT INTO cats VALUES ('3', 'carol', '패션', '패션', 13, NULL, TIMESTAMP('2025-01-01 00:00:00'))",
                         "INSERT INTO cats VALUES ('99', 'old', '푸드', '푸드', 0, 'n', TIMESTAMP('2025-01-01 00:00:00'))"],
            props)
    run_ts = dt.datetime(2026, 1, 5)
    updates = spark.createDataFrame(
        [("3", "carol", "일상", None, 13, None, run_ts), ("1", "alice", "패션", "패션@뷰티", 10, "y", run_ts)],
        "acnt_id string, acnt_nm string, main_category string, top_3_category string, "
        "member_uid bigint, is_connected string, updated_at timestamp")
    actions = {r["acnt_id"]: r["action"] for r in merge_into(spark, updates, url, "cats", "acnt_id", props).collect()}
    assert actions == {"3": "updated", "1": "inserted"}
    got = {r["ACNT_ID"]: r for r in read_database(spark, url, table="cats", properties=props).collect()}
    assert set(got) == {"1", "3", "99"}
    assert got["3"]["TOP_3_CATEGORY"] is None and got["3"]["MAIN_CATEGORY"] == "일상"
    assert got["99"]["UPDATED_AT"] == start
    part = read_database(spark, url, query="SELECT member_uid, acnt_id FROM cats",
                         partition_column="member_uid", lower_bound=0, upper_bound=20,
                         num_partitions=3, properties=props)
    assert part.rdd.getNumPartitions() == 3 and part.count() == 3
    # A merge that fails (a NULL key violates the primary key) leaves the table as it was.
    bad = updates.withColumn("acnt_id", F.when(F.col("acnt_id") == "1", None).otherwise(F.col("acnt_id")))
    try:
        merge_into(spark, bad, url, "cats", "acnt_id", props)
    except Exception:
        pass
    after = {r["ACNT_ID"]: tuple(r) for r in read_database(spark, url, table="cats", properties=props).collect()}
    assert after == {k: tuple(v) for k, v in got.items()}


def test_text_too_long_for_the_table_fails(spark):
    url = f"jdbc:derby:memory:catfold{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    execute(spark, url, ["CREATE TABLE t (k VARCHAR(8) PRIMARY KEY, v VARCHAR(5000))"], props)
    rows = lambda n: spark.createDataFrame([("a", "x" * n)], "k string, v string")
    merge_into(spark, rows(4500), url, "t", "k", props)
    with pytest.raises(Exception):
        merge_into(spark, rows(5001), url, "t", "k", props)
    assert len(read_database(spark, url, table="t", properties=props).first()["V"]) == 4500


def test_mysql_statement():
    assert merge_statement("jdbc:mysql://host/db", "db.cats", "db.stage", "id", ["id", "name", "n"]) == (
        "INSERT INTO `db`.`cats` (`id`, `name`, `n`) SELECT s.`id`, s.`name`, s.`n` FROM `db`.`stage` s "
        "ON DUPLICATE KEY UPDATE `db`.`cats`.`name` = s.`name`, `db`.`cats`.`n` = s.`n`")
    assert merge_statement("jdbc:postgresql://host/db", "cats", "stage", "id", ["id", "n"]).startswith("MERGE INTO cats t")


def test_weekly_refresh_into_database(spark, small):
    from catfold.plans import weekly
    url = f"jdbc:derby:memory:catfold{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    execute(spark, url, [DDL.format(t="account_categories")], props)
    first = weekly.refresh_database_table(spark, small, url, "account_categories", properties=props)
    n = weekly.account_category_rollup(spark, small).count()
    assert first.count() == n and {r["action"] for r in first.collect()} == {"inserted"}
    again = weekly.refresh_database_table(spark, small, url, "account_categories", properties=props)
    assert {r["action"] for r in again.collect()} == {"updated"}
    assert read_database(spark, url, table="account_categories", properties=props).count() == n
