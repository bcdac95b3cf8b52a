"""Corpus and category jobs on a few rows made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from catfold.plans import corpus, weekly

LABELS = ["패션", "푸드", "일상"]
CATEGORIES = [{"label_id": i, "label": label, "label_en": label} for i, label in enumerate(LABELS)]


def day(n):
    return dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)


def post(media, account, text, week=1, at=1, **more):
    return {"media_id": media, "acnt_id": account, "media_cn": text, "year": 2026, "week": week,
            "collected_at": day(at), "media_type_nm": "IMAGE", **more}


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_dedupe_posts(spark, tables):
    root = tables(
        ig_profiles=[], conn_profiles=[],
        ig_media=[post("a", "1", "old"), post("a", "1", "new", at=2), post("b", "1", None), post("b", "1", "text"),
                  post("c", "9", "same"), post("c", "2", "same"), post("c", "2", "same", media_type_nm=None),
                  post("d", None, "no account"), post("a", "1", "next week", week=2, at=9)],
        conn_media=[{"media_id": "a", "acnt_id": 1, "media_cn": "zzz"}, {"media_id": "e", "acnt_id": 5, "media_cn": "a"},
                    {"media_id": "e", "acnt_id": 5, "media_cn": "b"}])
    got = weekly.dedupe_posts(spark, root, "2026-01-01")
    assert rows(got, "media_id", "acnt_id", "media_cn", "media_type_nm", "source") == [
        ("a", "1", "new", "IMAGE", "lake"), ("b", "1", "text", "IMAGE", "lake"), ("c", "2", "same", None, "lake"),
        ("e", "5", "b", None, "db")]


@pytest.fixture()
def labelled(tables):
    reply = lambda i, media, text, at=1: {"reply_id": i, "media_id": media, "acnt_id": "1", "reply": text, "model_nm": "x", "requested_at": day(at)}
    review = lambda i, media, label, at=1: {"review_id": i, "media_id": media, "revised_label": label, "reviewer": "r", "reviewed_at": day(at)}
    return tables(
        categories=CATEGORIES,
        ig_media=[post("a", "1", "Long caption A"), post("b", "1", "Long caption A"), post("c", "1", "long caption a!"),
                  post("d", "1", "short"), post("e", "2", "Another caption"), post("f", "2", "never asked"), post("g", "2", "third caption")],
        ig_profiles=[{"acnt_id": "1", "acnt_nm": "one", "acnt_sub_nm": "One!", "intro_txt": "Bio", "year": 2026, "week": 1, "collected_at": day(1)},
                     {"acnt_id": "1", "acnt_nm": "uno", "acnt_sub_nm": "Uno", "intro_txt": None, "year": 2026, "week": 1, "collected_at": day(2)}],
        label_replies=[reply(1, "a", "푸드"), reply(2, "a", "패션@푸드", 2), reply(3, "b", "푸드"), reply(4, "c", "푸드"), reply(5, "d", "푸드"),
                       reply(6, "e", "기타")],
        label_reviews=[review(1, "g", "푸드"), review(2, "g", " 패션 ", 2), review(3, "e", "없음")],
        spell_corrections=[{"media_id": "c", "corrected_text": "Fixed A", "checked_at": day(1)},
                           {"media_id": "b", "corrected_text": "Fixed B", "checked_at": day(1)},
                           {"media_id": "e", "corrected_text": "", "checked_at": day(1)}, {"media_id": "lost", "corrected_text": "x", "checked_at": day(1)}])


def test_build_label_corpus(spark, labelled):
    assert rows(corpus.build_label_corpus(spark, labelled), "media_id", "acnt_nm", "acnt_sub_nm_cleaned", "media_cn_cleaned",
                "label_list", "revised_label", "label_id") == [
        ("a", "uno", "uno", "long caption a", ["패션", "푸드"], "패션", 0),
        ("e", None, None, "another caption", ["기타"], "없음", None),
        ("g", None, None, "third caption", [], "패션", 0)]


def test_corrected_caption_join(spark, labelled):
    assert rows(corpus.corrected_caption_join(spark, labelled), "media_cn_cleaned", "media_id", "corrected_text") == [
        ("another caption", "e", ""), ("long caption a", "a", "Fixed B")]


def test_category_changes_and_backfill(spark, tables):
    """Account 1 moves from fashion to food, account 2 can't be classified, account 9 is of old."""
    profile = lambda account, week: {"acnt_id": account, "acnt_nm": f"n{account}", "acnt_sub_nm": "name", "intro_txt": "bio",
                                     "year": 2026, "week": week, "collected_at": day(week)}
    score = lambda media, label: {"media_id": media, "acnt_id": "1", "model_nm": "three_field", "scored_at": day(1),
                                  "logits": [float(x == label) for x in LABELS]}
    old = lambda account: {"acnt_id": account, "acnt_nm": "old", "main_category": "푸드", "top_3_category": "푸드", "member_uid": 4,
                           "is_connected": "y", "updated_at": dt.datetime(2020, 1, 1)}
    root = tables(
        categories=CATEGORIES, conn_profiles=[], conn_media=[], account_categories=[old("2"), old("9")],
        members=[{"uid": 8, "user_id": "u", "add1": "n1", "add1_connected": "n", "joined_at": day(1)}],
        ig_profiles=[profile("1", 1), profile("1", 2), profile("2", 2)],
        ig_media=[post("a", "1", "text"), post("b", "1", "text", week=2), post("c", "1", "text", week=2), post("d", "2", "!", week=2)],
        model_scores=[score("a", "패션"), score("b", "푸드"), score("c", "푸드"), score("d", "패션")])
    assert rows(weekly.account_category_changes(spark, root), "acnt_id", "year", "week", "previous_week", "previous_category",
                "main_category") == [("1", 2026, 2, 1, "패션", "푸드")]
    result = weekly.category_backfill(spark, root)
    assert rows(result, "acnt_id", "main_category", "top_3_category", "member_uid", "is_connected", "action") == [
        ("1", "푸드", "푸드", 8, "n", "inserted"), ("2", "일상", None, 0, "n", "updated"), ("9", "푸드", "푸드", 4, "y", "unchanged")]
    assert {r["acnt_id"]: r["updated_at"].date() for r in result.collect()} == {
        "1": dt.date(2026, 1, 5), "2": dt.date(2026, 1, 5), "9": dt.date(2020, 1, 1)}
