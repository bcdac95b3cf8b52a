"""Declared schemas of the input tables, so reads never infer types from the data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampType()

PROFILE_COLUMNS = [
    ("acnt_id", S), ("acnt_nm", S), ("web_addr", S), ("acnt_sub_nm", S), ("intro_txt", S),
    ("profile_photo_url_addr", S), ("acnt_conn_yn", S), ("category_nm", S),
    ("follower_cnt", L), ("follow_cnt", L), ("media_cnt", L),
]
POST_COLUMNS = [
    ("acnt_id", S), ("media_id", S), ("media_type_nm", S), ("reels_feed_type_nm", S),
    ("media_url_addr", S), ("media_unq_url_addr", S), ("tmnl_url_addr", S), ("reg_dt", TS),
    ("media_cn", S), ("acnt_conn_yn", S), ("feed_share_yn", S), ("cmnt_actvtn_yn", S),
]
SNAPSHOT_COLUMNS = [("collected_at", TS), ("year", I), ("week", I)]

SCHEMAS: dict[str, StructType] = {
    "ig_profiles": _schema(*PROFILE_COLUMNS, *SNAPSHOT_COLUMNS),
    "ig_media": _schema(*POST_COLUMNS, *SNAPSHOT_COLUMNS),
    "conn_profiles": _schema(("acnt_id", L), *PROFILE_COLUMNS[1:]),
    "conn_media": _schema(("acnt_id", L), *POST_COLUMNS[1:]),
    "members": _schema(("uid", L), ("user_id", S), ("add1", S), ("add1_connected", S),
                       ("joined_at", TS)),
    "seller_stats": _schema(("user_id", S), ("member_uid", L), ("stat_month", S), ("sales_cnt", L)),
    "label_replies": _schema(("reply_id", L), ("media_id", S), ("acnt_id", S), ("reply", S),
                             ("error", S), ("model_nm", S), ("requested_at", TS)),
    "label_reviews": _schema(("review_id", L), ("media_id", S), ("revised_label", S),
                             ("reviewer", S), ("reviewed_at", TS)),
    "spell_corrections": _schema(("media_id", S), ("corrected_text", S), ("checked_at", TS)),
    "model_scores": _schema(("media_id", S), ("acnt_id", S), ("model_nm", S),
                            ("logits", ArrayType(DoubleType(), True)), ("scored_at", TS)),
    "account_categories": _schema(("acnt_id", S), ("acnt_nm", S), ("main_category", S),
                                  ("top_3_category", S), ("member_uid", L), ("is_connected", S),
                                  ("updated_at", TS)),
    "service_requests": _schema(("request_id", L), ("service", S), ("prompt", S), ("answer", S), ("error", S),
                                ("sent_at", TS)),
    "categories": _schema(("label_id", I), ("label", S), ("label_en", S), ("topup_target", I)),
}

# Columns of the category table, in order (the upsert target).
CATEGORY_COLUMNS = [f.name for f in SCHEMAS["account_categories"].fields]
