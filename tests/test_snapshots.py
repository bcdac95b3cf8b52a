"""Snapshot folders: partitioned, several, odd in columns, and with files damaged on purpose."""

import glob

import pytest

from catfold.plans import posts
from catfold.sources.fs import read_text
from catfold.sources.schemas import SCHEMAS
from catfold.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def counts(df):
    return {(r["source"], r["year"], r["week"]): r["rows"] for r in df.collect()}


@pytest.fixture()
def lake(spark, small, scratch):
    """The small tables as a partitioned lake."""
    posts.snapshot_ingest(spark, small, out=f"{scratch}/lake").collect()
    return f"{scratch}/lake"


def test_partitioned_lake_is_copied_whole(spark, small, lake, scratch):
    again = posts.snapshot_ingest(spark, lake, out=f"{scratch}/again")
    assert counts(again) == counts(posts.snapshot_ingest(spark, small))
    for name in ("ig_profiles", "ig_media"):
        assert rows(read_table(spark, f"{scratch}/again", name)) == rows(read_table(spark, small, name))
    assert read_text(spark, f"{scratch}/again/_unreadable.txt") == ""


def test_no_weeks_and_two_folders(spark, small, lake, scratch):
    assert posts.snapshot_ingest(spark, small, weeks=[]).count() == 0
    both = counts(posts.snapshot_ingest(spark, [small, lake], weeks=[(2026, 1), (2030, 1)]))
    once = counts(posts.snapshot_ingest(spark, small, weeks=[(2026, 1)]))
    assert both == {k: 2 * n for k, n in once.items()} and once


@pytest.mark.parametrize("damage", ["data", "footer"])
def test_damaged_file_is_left_out_whole_and_listed(spark, small, lake, scratch, damage):
    week = f"{lake}/ig_media.parquet/year=2026/week=1".removeprefix("file:")
    content = bytearray(open(glob.glob(f"{week}/*.parquet")[0], "rb").read())
    at = range(len(content) // 2, len(content) // 2 + 400) if damage == "data" else range(len(content) - 12, len(content))
    for i in at:
        content[i] ^= 255
    with open(f"{week}/damaged.parquet", "wb") as file:
        file.write(content)
    got = posts.snapshot_ingest(spark, lake, out=f"{scratch}/out")
    assert counts(got) == counts(posts.snapshot_ingest(spark, small))
    assert read_text(spark, f"{scratch}/out/_unreadable.txt").endswith("/week=1/damaged.parquet")


def test_sources_with_differing_columns(spark, scratch):
    """Made-up posts."""
    frame = lambda data, columns: spark.createDataFrame(data, columns)
    frame([("1", "a", 2026, 1), (None, "b", 2026, 1)], "acnt_id string, media_id string, year int, week int") \
        .write.partitionBy("year", "week").parquet(f"{scratch}/lake")
    frame([(7, "c", "x"), (7, "c", "x")], "acnt_id bigint, media_id string, other string").write.parquet(f"{scratch}/db/2026-01-05")
    merged = posts.merge_crawl_sources(spark, {"lake": f"{scratch}/lake", "db": f"{scratch}/db", "none": f"{scratch}/none"})
    assert merged.columns == ["source", *SCHEMAS["ig_media"].names]
    assert rows(merged.select("source", "acnt_id", "media_id", "year", "week")) == [
        ("db", "7", "c", None, None), ("db", "7", "c", None, None), ("lake", "1", "a", 2026, 1), ("lake", None, "b", 2026, 1)]
    assert posts.merge_crawl_sources(spark, {"none": f"{scratch}/none"}).count() == 0
