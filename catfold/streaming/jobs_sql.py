"""Reference SQL (DuckDB) of the final results of the streaming jobs."""

from __future__ import annotations

from catfold.plans.sqltext import PREDICTIONS, clean

STREAMING_POST_DEDUPE = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY collected_at DESC, year DESC,
         week DESC, media_cn DESC NULLS LAST, acnt_id DESC NULLS LAST,
         media_type_nm DESC NULLS LAST, reels_feed_type_nm DESC NULLS LAST,
         media_url_addr DESC NULLS LAST, media_unq_url_addr DESC NULLS LAST,
         tmnl_url_addr DESC NULLS LAST, reg_dt DESC NULLS LAST, acnt_conn_yn DESC NULLS LAST,
         feed_share_yn DESC NULLS LAST, cmnt_actvtn_yn DESC NULLS LAST) AS rn
  FROM ig_media WHERE media_id IS NOT NULL)
WHERE rn = 1
"""

STREAMING_ACCOUNT_ROLLUP = f"""
WITH votes AS (
  SELECT p.acnt_id, p.acnt_nm, pr.top_label AS label, count(*) AS votes
  FROM ig_profiles p
  JOIN ig_media q ON q.acnt_id = p.acnt_id AND q.year = p.year AND q.week = p.week
  JOIN ({PREDICTIONS}) pr ON pr.media_id = q.media_id AND pr.model_nm = 'three_field'
  WHERE p.acnt_nm IS NOT NULL AND {clean('p.acnt_sub_nm')} <> '' AND {clean('p.intro_txt')} <> ''
    AND {clean('q.media_cn')} <> ''
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY acnt_id, acnt_nm ORDER BY votes DESC, label) AS rnk
  FROM votes),
top AS (
  SELECT acnt_id, acnt_nm, max(CASE WHEN rnk = 1 THEN label END) AS main_category,
         string_agg(label, '@' ORDER BY rnk) AS top_3_category
  FROM ranked WHERE rnk <= 3 GROUP BY 1, 2),
voted AS (
  SELECT acnt_id, acnt_nm, main_category, top_3_category FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY acnt_nm) AS rn FROM top)
  WHERE rn = 1),
posting AS (SELECT DISTINCT acnt_id FROM ig_media WHERE acnt_id IS NOT NULL),
handles AS (SELECT acnt_id, min(acnt_nm) AS acnt_nm FROM ig_profiles GROUP BY 1)
SELECT * FROM voted
UNION ALL
SELECT p.acnt_id, h.acnt_nm, '일상', CAST(NULL AS VARCHAR)
FROM posting p LEFT JOIN handles h ON h.acnt_id = p.acnt_id
WHERE p.acnt_id NOT IN (SELECT acnt_id FROM voted)
"""

SQL = {
    "streaming_post_dedupe": STREAMING_POST_DEDUPE,
    "streaming_account_rollup": STREAMING_ACCOUNT_ROLLUP,
}
