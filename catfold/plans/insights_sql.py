"""Reference SQL (DuckDB) of the reports."""

from __future__ import annotations

from catfold.plans.sqltext import PREDICTIONS, blank, clean, fold, parse_labels, repair

ACCOUNT_POST_ACTIVITY = f"""
WITH weeks AS (SELECT DISTINCT year, week FROM ig_media),
posts AS (
  SELECT year, week, acnt_id, media_id, media_cn FROM ig_media
  UNION ALL
  SELECT w.year, w.week, CAST(c.acnt_id AS VARCHAR), c.media_id, c.media_cn FROM conn_media c, weeks w)
SELECT acnt_id, year, week, count(DISTINCT media_id) AS posts,
       count(DISTINCT media_id) FILTER (WHERE {clean('media_cn')} <> '') AS usable_posts,
       count(DISTINCT media_id) FILTER (WHERE {clean('media_cn')} <> '') / count(DISTINCT media_id) AS usable_share
FROM posts WHERE acnt_id IS NOT NULL GROUP BY 1, 2, 3
"""

ANNOTATOR_ERROR_RATE = f"""
SELECT *, (failed + blank) / requests AS error_rate FROM (
  SELECT model_nm, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS requests, count(error) AS failed,
         count(*) FILTER (WHERE error IS NULL AND {blank('reply')}) AS blank
  FROM label_replies GROUP BY 1, 2)
"""

_CLEAN, _REPAIRED = repair("primary_label")

LABEL_REVIEW_QUEUE = f"""
WITH last AS (
  SELECT media_id, {parse_labels('reply')}[1] AS primary_label FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY requested_at DESC, reply_id DESC) AS rn
    FROM label_replies WHERE error IS NULL AND NOT {blank('reply')})
  WHERE rn = 1),
answers AS (
  SELECT media_id, {fold('rl')} AS annotator_label FROM (
    SELECT media_id, {_REPAIRED} AS rl FROM (SELECT media_id, {_CLEAN} AS cl FROM last))),
captions AS (
  SELECT media_id, media_cn, row_number() OVER (PARTITION BY media_id
         ORDER BY r, collected_at DESC NULLS LAST, media_cn DESC NULLS LAST) AS rn
  FROM (SELECT media_id, media_cn, collected_at, 0 AS r FROM ig_media
        UNION ALL SELECT media_id, media_cn, NULL, 1 FROM conn_media))
SELECT a.media_id, c.media_cn, a.annotator_label, p.top_label AS model_label, p.top_prob AS model_prob
FROM answers a
JOIN ({PREDICTIONS}) p ON p.media_id = a.media_id AND p.model_nm = 'three_field'
LEFT JOIN captions c ON c.media_id = a.media_id AND c.rn = 1
WHERE a.annotator_label <> p.top_label AND a.media_id NOT IN (SELECT media_id FROM label_reviews)
"""

SALES_BY_CATEGORY = """
WITH category AS (
  SELECT user_id, main_category, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, acnt_id) AS rn
  FROM account_categories a JOIN members m ON m.uid = a.member_uid WHERE a.member_uid <> 0)
SELECT s.stat_month, c.main_category, count(DISTINCT s.user_id) AS sellers, CAST(sum(s.sales_cnt) AS BIGINT) AS sales_cnt
FROM (SELECT DISTINCT * FROM seller_stats) s LEFT JOIN category c ON c.user_id = s.user_id AND c.rn = 1
GROUP BY 1, 2
"""

FOLLOWER_GROWTH = """
WITH weekly AS (
  SELECT acnt_id, year, week, follower_cnt AS followers FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id, year, week ORDER BY collected_at DESC, follower_cnt DESC) AS rn
    FROM ig_profiles WHERE acnt_id IS NOT NULL AND follower_cnt IS NOT NULL)
  WHERE rn = 1)
SELECT acnt_id, year, week, followers, lag(year) OVER h AS previous_year, lag(week) OVER h AS previous_week,
       followers - lag(followers) OVER h AS follower_change
FROM weekly WINDOW h AS (PARTITION BY acnt_id ORDER BY year, week)
"""

ANSWER_STORE_AUDIT = f"""
SELECT service, prompt, count(*) AS attempts,
       arg_max(error, (sent_at, request_id)) FILTER (WHERE error IS NOT NULL) AS last_error, max(sent_at) AS last_sent_at
FROM service_requests GROUP BY service, prompt
HAVING count(*) FILTER (WHERE error IS NULL AND NOT {blank('answer')}) = 0
"""

CREATOR_REPORT = """
WITH ids AS (SELECT acnt_id FROM ig_profiles UNION SELECT CAST(acnt_id AS VARCHAR) FROM conn_profiles),
lake AS (
  SELECT acnt_id, arg_max(acnt_nm, (collected_at, acnt_nm)) FILTER (WHERE acnt_nm IS NOT NULL) AS acnt_nm,
         arg_max(follower_cnt, (collected_at, follower_cnt)) FILTER (WHERE follower_cnt IS NOT NULL) AS followers
  FROM ig_profiles GROUP BY 1),
database AS (
  SELECT CAST(acnt_id AS VARCHAR) AS acnt_id, max(acnt_nm) AS acnt_nm, max(follower_cnt) AS followers FROM conn_profiles GROUP BY 1),
posts AS (
  SELECT acnt_id, count(DISTINCT media_id) AS posts, count(DISTINCT media_id) FILTER (WHERE media_type_nm = 'VIDEO') AS video_posts,
         max(reg_dt) AS last_posted_at
  FROM (SELECT acnt_id, media_id, media_type_nm, reg_dt FROM ig_media
        UNION ALL SELECT CAST(acnt_id AS VARCHAR), media_id, media_type_nm, reg_dt FROM conn_media) GROUP BY 1),
sales AS (SELECT user_id, sum(sales_cnt) AS sales_cnt FROM (SELECT DISTINCT * FROM seller_stats) GROUP BY 1)
SELECT i.acnt_id, coalesce(d.acnt_nm, l.acnt_nm) AS acnt_nm, coalesce(d.followers, l.followers) AS followers,
       coalesce(p.posts, 0) AS posts, coalesce(p.video_posts, 0) AS video_posts, p.last_posted_at, c.main_category, c.top_3_category, s.sales_cnt
FROM ids i LEFT JOIN lake l USING (acnt_id) LEFT JOIN database d USING (acnt_id) LEFT JOIN posts p USING (acnt_id)
LEFT JOIN (SELECT DISTINCT acnt_id, main_category, top_3_category, member_uid FROM account_categories) c USING (acnt_id)
LEFT JOIN (SELECT DISTINCT uid, user_id FROM members WHERE uid <> 0) m ON m.uid = c.member_uid LEFT JOIN sales s ON s.user_id = m.user_id
WHERE i.acnt_id IS NOT NULL
"""

SQL = {
    "answer_store_audit": ANSWER_STORE_AUDIT,
    "creator_report": CREATOR_REPORT,
    "account_post_activity": ACCOUNT_POST_ACTIVITY,
    "annotator_error_rate": ANNOTATOR_ERROR_RATE,
    "label_review_queue": LABEL_REVIEW_QUEUE,
    "sales_by_category": SALES_BY_CATEGORY,
    "follower_growth": FOLLOWER_GROWTH,
}
