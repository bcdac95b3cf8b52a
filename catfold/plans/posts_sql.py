"""Reference SQL (DuckDB) of the lake-wide post jobs."""

from __future__ import annotations

from catfold.plans.sqltext import LATEST_WEEK, WS, clean
from catfold.sources.schemas import SCHEMAS

CLEAN_CAPTIONS = f"""
SELECT 'lake' AS source, media_id, {clean('media_cn')} AS media_cn_cleaned FROM ig_media
UNION ALL
SELECT 'db', media_id, {clean('media_cn')} FROM conn_media
"""

CAPTION_MIN_LENGTH = f"""
SELECT media_id, acnt_id, c AS media_cn_cleaned, CAST(length(c) AS INTEGER) AS n_chars
FROM (SELECT media_id, acnt_id, {clean('media_cn')} AS c FROM ig_media)
WHERE length(c) >= 7
"""

LEFTOVER_URL_AUDIT = f"""
SELECT DISTINCT source, media_id, media_cn_cleaned FROM ({CLEAN_CAPTIONS})
WHERE contains(media_cn_cleaned, 'http')
"""

DISTINCT_ACCOUNT_COUNTS = """
WITH p AS (SELECT year, week, count(DISTINCT acnt_id) AS n FROM ig_profiles GROUP BY 1, 2),
q AS (SELECT year, week, count(DISTINCT acnt_id) AS a, count(DISTINCT media_id) AS m
      FROM ig_media GROUP BY 1, 2)
SELECT coalesce(p.year, q.year) AS year, coalesce(p.week, q.week) AS week,
       coalesce(p.n, 0) AS profile_accounts, coalesce(q.a, 0) AS post_accounts,
       coalesce(q.m, 0) AS posts
FROM p FULL JOIN q ON p.year = q.year AND p.week = q.week
"""


def _profile_part(name: str, is_string: bool) -> str:
    blank = (f"count(*) FILTER (WHERE regexp_full_match(\"{name}\", '[{WS}]*'))"
             if is_string else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{name}' AS column_name, count(*) AS rows, count(\"{name}\") AS non_null, "
            f"{blank} AS blank, count(DISTINCT \"{name}\") + coalesce(max(CASE WHEN \"{name}\" IS NULL "
            f"THEN 1 ELSE 0 END), 0) AS distinct_values FROM w")


DATA_PROFILE_REPORT = (
    f"WITH w AS (SELECT * FROM ig_media WHERE year * 100 + week = {LATEST_WEEK})\n"
    + "\nUNION ALL\n".join(_profile_part(f.name, f.dataType.simpleString() == "string")
                           for f in SCHEMAS["ig_media"].fields)
)

SNAPSHOT_INGEST = """
SELECT 'ig_profiles' AS source, year, week, count(*) AS rows FROM ig_profiles GROUP BY 1, 2, 3
UNION ALL
SELECT 'ig_media', year, week, count(*) FROM ig_media GROUP BY 1, 2, 3
"""

SQL = {
    "clean_captions": CLEAN_CAPTIONS,
    "caption_min_length": CAPTION_MIN_LENGTH,
    "leftover_url_audit": LEFTOVER_URL_AUDIT,
    "distinct_account_counts": DISTINCT_ACCOUNT_COUNTS,
    "data_profile_report": DATA_PROFILE_REPORT,
    "snapshot_ingest": SNAPSHOT_INGEST,
}
