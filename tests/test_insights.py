"""Reports on small tables made up for the test, with results worked out by hand."""

import datetime as dt

from catfold.plans import insights, posts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def day(n, hour=0):
    return dt.datetime(2026, 1, n, hour)


def test_follower_growth(spark, tables):
    snap = lambda a, y, w, n, d=1: {"acnt_id": a, "year": y, "week": w, "follower_cnt": n, "collected_at": day(d)}
    root = tables(ig_profiles=[snap("a", 2025, 52, 10), snap("a", 2026, 2, 7), snap("a", 2026, 2, 30, 2), snap("a", 2026, 2, 20, 2),
                               snap("a", 2026, 3, None), snap(None, 2026, 2, 5), snap("b", 2026, 2, 5), snap("b", 2026, 2, 5)])
    assert rows(insights.follower_growth(spark, root)) == [
        ("a", 2025, 52, 10, None, None, None), ("a", 2026, 2, 30, 2025, 52, 20), ("b", 2026, 2, 5, None, None, None)]


def test_annotator_error_rate(spark, tables):
    ask = lambda i, reply, error=None, d=1: {"reply_id": i, "media_id": "m", "acnt_id": "a", "reply": reply, "error": error,
                                             "model_nm": "x", "requested_at": day(d, 23)}
    root = tables(label_replies=[ask(1, "푸드"), ask(2, " 　"), ask(3, None), ask(4, "푸드", ""), ask(5, "Unknown", None, 2)])
    assert rows(insights.annotator_error_rate(spark, root)) == [
        ("x", dt.date(2026, 1, 1), 4, 1, 2, 0.75), ("x", dt.date(2026, 1, 2), 1, 0, 0, 0.0)]


def test_sales_by_category(spark, tables):
    root = tables(
        seller_stats=[{"user_id": "u", "stat_month": "2026-01", "sales_cnt": 5}] * 2
        + [{"user_id": "u", "stat_month": "2026-01", "sales_cnt": 3, "member_uid": 9},
           {"user_id": "v", "stat_month": "2026-01", "sales_cnt": 4}, {"user_id": "w", "stat_month": "2026-02", "sales_cnt": 1}],
        members=[{"uid": 1, "user_id": "u"}, {"uid": 2, "user_id": "u"}, {"uid": 3, "user_id": "w"}],
        account_categories=[{"acnt_id": "a", "main_category": "푸드", "member_uid": 1, "updated_at": day(1)},
                            {"acnt_id": "c", "main_category": "게임", "member_uid": 2, "updated_at": day(2)},
                            {"acnt_id": "b", "main_category": "일상", "member_uid": 1, "updated_at": day(2)},
                            {"acnt_id": "d", "main_category": "게임", "member_uid": 0, "updated_at": day(3)}])
    assert rows(insights.sales_by_category(spark, root)) == [
        ("2026-01", "일상", 1, 8), ("2026-01", None, 1, 4), ("2026-02", None, 1, 1)]


def test_account_post_activity(spark, tables):
    lake = lambda a, m, text, w: {"acnt_id": a, "media_id": m, "media_cn": text, "year": 2026, "week": w, "collected_at": day(w)}
    root = tables(ig_media=[lake("1", "p", "!!", 1), lake("1", "p", "text", 1), lake("1", "q", None, 1), lake("1", "p", "!!", 2),
                            lake(None, "r", "text", 2)],
                  conn_media=[{"acnt_id": 1, "media_id": "p", "media_cn": "?"}, {"acnt_id": 7, "media_id": "s", "media_cn": "ok"}])
    assert rows(insights.account_post_activity(spark, root)) == [
        ("1", 2026, 1, 2, 1, 0.5), ("1", 2026, 2, 1, 0, 0.0), ("7", 2026, 1, 1, 1, 1.0), ("7", 2026, 2, 1, 1, 1.0)]


def test_profile_report_of_an_empty_week(spark, tables):
    root = tables(ig_media=[{"media_id": "p", "year": 2026, "week": 1, "collected_at": day(1)}])
    report = {r["column_name"]: tuple(r)[1:] for r in posts.data_profile_report(spark, root, "2026-01-20").collect()}
    assert report["media_id"] == (0, 0, 0, 0) and report["year"] == (0, 0, None, 0)


def test_error_rate_counts_utc_days(spark, tables):
    """A made-up reply late on 1 January, seen from Seoul."""
    at = dt.datetime(2026, 1, 1, 23, tzinfo=dt.timezone.utc)
    root = tables(label_replies=[{"reply_id": 1, "media_id": "a", "acnt_id": "1", "model_nm": "m", "reply": "x", "requested_at": at}])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        assert insights.annotator_error_rate(spark, root).first()["day"] == dt.date(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_post_activity_without_snapshots(spark, tables):
    assert insights.account_post_activity(spark, tables(ig_media=[], conn_media=[{"acnt_id": 1, "media_id": "a"}])).count() == 0
