"""Snapshot history: accounts kept between weeks, and rows moved to the week they were collected in."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from catfold.operators.account_split import choose_buckets
from catfold.plans import corpus, history
from catfold.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_equals_exact_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    weeks = {}
    for r in read_table(spark, root, "ig_media").select("year", "week", "acnt_id").distinct().collect():
        weeks.setdefault((r["year"], r["week"]), set()).update([r["acnt_id"]] if r["acnt_id"] is not None else [])
    expected = [(*a, *b, len(weeks[a]), len(weeks[a] & weeks[b])) for a, b in combinations(sorted(weeks), 2)]
    assert expected and rows(history.account_retention(spark, root)) == sorted(expected, key=repr)


def test_retention_reads_new_weeks_only(spark, tables, scratch):
    """Made-up posts; those of the old week are changed to show that nobody reads them again."""
    post = lambda week, *ids: [{"acnt_id": i, "media_id": "m", "year": 2026, "week": week} for i in ids]
    store = f"{scratch}/store"
    root = tables(ig_media=post(1, "a", "b", "", None, "a") + post(2, None))
    assert rows(history.account_retention(spark, root, store)) == [(2026, 1, 2026, 2, 3, 0)]
    later = spark.createDataFrame([("b", 2026, 3), ("", 2026, 3), ("z", 2026, 1), ("b", 2026, 2)], "acnt_id string, year int, week int")
    later.write.parquet(f"{scratch}/later/ig_media.parquet")
    assert rows(history.account_retention(spark, f"{scratch}/later", store)) == [
        (2026, 1, 2026, 2, 3, 0), (2026, 1, 2026, 3, 3, 2), (2026, 2, 2026, 3, 0, 0)]


def test_retention_of_large_weeks(spark, scratch):
    """Made-up accounts, more than a summary holds, the later week five times the earlier one."""
    week = lambda start, end, week: spark.range(start, end).selectExpr("cast(id as string) acnt_id", "2026 year", f"{week} week")
    week(0, 200_000, 1).unionByName(week(100_000, 1_100_000, 2)).write.parquet(f"{scratch}/ig_media.parquet")
    (_, _, _, _, accounts, kept), = rows(history.account_retention(spark, scratch))
    assert abs(accounts - 200_000) < 10_000 and abs(kept - 100_000) < 10_000


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul"])
def test_late_rows_move_to_their_week(spark, tables, scratch, zone):
    """Made-up rows around the turn of the ISO year: 28 December 2025 is a Sunday of week 52."""
    at = lambda *t: dt.datetime(*t, tzinfo=dt.timezone.utc)
    post = lambda when, year, week, id="a": {"acnt_id": id, "media_id": "m", "collected_at": when, "year": year, "week": week}
    right, late = post(at(2025, 12, 28, 23), 2025, 52), post(at(2025, 12, 28, 23, 59), 2026, 1, None)
    root = tables(ig_media=[right, late, late, post(at(2025, 12, 29), 2026, 1), post(None, 2026, 2)], ig_profiles=[])
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = rows(history.late_snapshot_repair(spark, root, f"{scratch}/out"))
        assert found == [("ig_media", 2025, 52, 1, 0, 2, 3), ("ig_media", 2026, 1, 3, 2, 0, 1), ("ig_media", 2026, 2, 1, 0, 0, 1)]
        assert rows(history.late_snapshot_repair(spark, root, f"{scratch}/out")) == found
        again = history.late_snapshot_repair(spark, f"{scratch}/out", f"{scratch}/again")
        assert {(r["moved_out"], r["moved_in"]) for r in again.collect()} == {(0, 0)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_changes_nothing_but_the_week(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    history.late_snapshot_repair(spark, root, scratch)
    for name in ("ig_profiles", "ig_media"):
        before, after = (read_table(spark, r, name).drop("year", "week") for r in (root, scratch))
        assert rows(before) == rows(after)
        for r in read_table(spark, scratch, name).select("collected_at", "year", "week").distinct().collect():
            assert r["collected_at"].isocalendar()[:2] == (r["year"], r["week"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accounts_stay_on_one_side(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = corpus.account_split(spark, root).toPandas()
    assert len(found) == corpus.three_field_training_set(spark, root).where("label_id is not null").count()
    assert (found.dropna().groupby("acnt_id").split.nunique() == 1).all()
    for part in [found, *(p for _, p in found.groupby("label_id") if len(p) >= 100)]:
        largest = part.acnt_id.value_counts().max() / len(part)
        assert abs((part.split == "test").mean() - 0.2) <= 0.02 + largest / 2
    assert rows(corpus.account_split(spark, root)) == rows(spark.createDataFrame(found[["media_id", "acnt_id", "label_id", "split"]].astype(object).where(found.notna(), None)))


@pytest.mark.parametrize("accounts, rows_each", [(600, 5), (3000, 3), (200_000, 8)])
def test_classes_keep_their_share(accounts, rows_each):
    """Made-up accounts with classes of very uneven size; one account holds a third of all rows."""
    random = np.random.default_rng(accounts)
    chance = 0.8 ** np.arange(26)
    counts = random.multinomial(rows_each, chance / chance.sum(), accounts)
    counts[0] = counts[1:].sum(axis=0) // 2
    buckets = np.zeros((4096, 26))
    np.add.at(buckets, random.integers(0, 4096, accounts), counts)
    tested = buckets[choose_buckets(buckets, 0.2)].sum(axis=0)
    for c in np.flatnonzero(counts.sum(axis=0) >= 100):
        assert abs(tested[c] / counts[:, c].sum() - 0.2) <= 0.02
    assert choose_buckets(np.zeros((4096, 0)), 0.2) == []
