import datetime as dt

from pyspark.sql import functions as F

from catfold.operators import accounts as acc
from catfold.operators.members import lookup_members
from catfold.plans.weekly import publish_rows
from catfold.sources.schemas import CATEGORY_COLUMNS
from catfold.sources.store import VersionedTable

# Accounts, posts and members below are made up for the test.
PROFILES = [
    ("1", "alice", "Alice", "hello"),
    ("2", "bob", "Bob", "hi there"),
    ("3", "carol", "Carol", "  "),
    ("4", "dave", "Dave", "bio"),
    ("5", "erin", "Erin", "bio"),
    ("7", "zed", "Zed", "bio"),
    ("7", "amy", "Amy", "bio"),
    ("8", None, "Nobody", "bio"),
]

POSTS = (
    [("1", f"1{i}", "패션 look", "패션") for i in range(3)]
    + [("1", f"1{i}", "뷰티 tip", "뷰티") for i in range(3, 5)]
    + [("1", "15", "food", "푸드"), ("1", "16", "trip", "여행/관광")]
    + [("2", "20", "food", "푸드"), ("2", "21", "game", "게임")]
    + [("3", "30", "outfit", "패션")]
    + [("4", "40", "😀🔥", "뷰티"), ("4", "41", None, "뷰티")]
    + [("6", "60", "food", "푸드")]
    + [("7", "70", "makeup", "뷰티")]
    + [("8", "80", "game", "게임")]
)


def _inputs(spark):
    profiles = spark.createDataFrame(PROFILES, "acnt_id string, acnt_nm string, acnt_sub_nm string, intro_txt string")
    posts = spark.createDataFrame([p[:3] for p in POSTS], "acnt_id string, media_id string, media_cn string")
    preds = spark.createDataFrame([(p[1], p[3]) for p in POSTS], "media_id string, top_label string")
    return profiles, posts, preds


EXPECTED = {
    "1": ("alice", "패션", "패션@뷰티@여행/관광"),
    "2": ("bob", "게임", "게임@푸드"),
    "3": ("carol", "일상", None),
    "4": ("dave", "일상", None),
    "6": (None, "일상", None),
    "7": ("amy", "뷰티", "뷰티"),
    "8": (None, "일상", None),
}


def test_rollup_literal_accounts(spark):
    profiles, posts, preds = _inputs(spark)
    got = {r["acnt_id"]: (r["acnt_nm"], r["main_category"], r["top_3_category"])
           for r in acc.rollup_accounts(profiles, posts, preds).collect()}
    assert got == EXPECTED


def test_rollup_does_not_depend_on_partitioning(spark):
    profiles, posts, preds = _inputs(spark)
    a = sorted(acc.rollup_accounts(profiles, posts, preds).collect())
    b = sorted(acc.rollup_accounts(profiles.repartition(5), posts.repartition(3, "media_id"),
                                   preds.repartition(7)).collect())
    assert a == b


def test_votes_equal_pair_count(spark):
    profiles, posts, preds = _inputs(spark)
    pairs = acc.usable_pairs(profiles, posts).where(F.col("acnt_nm").isNotNull()).join(preds, "media_id")
    brute = pairs.groupBy("acnt_id", "acnt_nm", F.col("top_label").alias("label")).count()
    votes = acc.label_votes(profiles, posts, preds)
    assert sorted(brute.collect()) == sorted(votes.collect())


def test_main_category_is_first_of_top3(spark):
    profiles, posts, preds = _inputs(spark)
    for r in acc.top_categories(acc.label_votes(profiles, posts, preds)).collect():
        assert r["top_3_category"].split("@")[0] == r["main_category"]
        assert 1 <= r["n_labels"] <= 3


MEMBERS = [(10, "alice", "y"), (11, "alice", "n"), (12, "https://www.instagram.com/bob/", "y"), (13, "carol", None)]


def test_member_lookup_literal(spark):
    members = spark.createDataFrame(MEMBERS, "uid bigint, add1 string, add1_connected string")
    accounts = spark.createDataFrame([(k, v[0]) for k, v in EXPECTED.items()], "acnt_id string, acnt_nm string")
    got = {r["acnt_nm"]: (r["member_uid"], r["is_connected"]) for r in lookup_members(accounts, members).collect()}
    assert got["alice"] == (10, "y")
    assert got["bob"] == (0, "n")
    assert got["carol"] == (13, None)
    assert got[None] == (0, "n")


def _updates(spark, run_ts):
    profiles, posts, preds = _inputs(spark)
    members = spark.createDataFrame(MEMBERS, "uid bigint, add1 string, add1_connected string")
    rows = lookup_members(acc.rollup_accounts(profiles, posts, preds), members)
    return rows.select(*CATEGORY_COLUMNS[:-1], F.lit(run_ts).cast("timestamp").alias("updated_at"))


def test_upsert_literal_and_idempotent(spark, scratch):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    run_ts = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame(
        [("3", "carol", "패션", "패션", 13, None, start), ("99", "old", "푸드", "푸드", 0, "n", start)],
        "acnt_id string, acnt_nm string, main_category string, top_3_category string, member_uid bigint, "
        "is_connected string, updated_at timestamp")
    table = VersionedTable(spark, scratch)
    publish = lambda current: {r["acnt_id"]: r for r in publish_rows(
        spark, table, current, _updates(spark, run_ts)).collect()}
    got = publish(target)
    assert got["3"]["action"] == "updated" and got["3"]["top_3_category"] is None
    assert got["99"]["action"] == "unchanged" and got["99"]["updated_at"].year == 2025
    assert sorted(k for k, r in got.items() if r["action"] == "inserted") == ["1", "2", "4", "6", "7", "8"]
    again = publish(table.read())
    assert {k: r.asDict() | {"action": ""} for k, r in again.items()} == {k: r.asDict() | {"action": ""} for k, r in got.items()}
    assert {r["action"] for k, r in again.items() if k != "99"} == {"updated"}


def test_unpublished_version_is_ignored(spark, scratch):
    table = VersionedTable(spark, scratch)
    table.write(spark.range(3))
    spark.range(5).write.parquet(f"{scratch}/v-000002")
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{scratch}/v-000002/_SUCCESS")
    fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(fs_path, False)
    assert table.current_version() == 1 and table.read().count() == 3
    assert table.write(spark.range(4)) == 3 and table.read().count() == 4
