"""Reference SQL (DuckDB) of the weekly jobs, for the newest snapshot week.

Unlike the jobs, these statements build every profile x post pair and repeat the database
rows for each week with a join, which states the result plainly.
"""

from __future__ import annotations

from catfold.plans.sqltext import (
    LATEST_WEEK,
    PREDICTIONS,
    ROLLUP,
    TOP3,
    USABLE_PAIRS,
    VOTES,
    WEEK_POSTS,
    WEEK_PROFILES,
    blank,
    clean,
    monday,
    normalize_handle,
    utc_midnight,
)

PROFILE_COLS = ("acnt_nm, web_addr, acnt_sub_nm, intro_txt, profile_photo_url_addr, acnt_conn_yn, "
                "category_nm, follower_cnt, follow_cnt, media_cnt")
POST_COLS = ("media_id, media_type_nm, reels_feed_type_nm, media_url_addr, media_unq_url_addr, "
             "tmnl_url_addr, reg_dt, media_cn, acnt_conn_yn, feed_share_yn, cmnt_actvtn_yn")

WEEK_PARTITION_READ = f"SELECT * FROM ig_media WHERE year * 100 + week = {LATEST_WEEK}"

UNIFIED_PROFILES = f"""
SELECT acnt_id, {PROFILE_COLS}, collected_at, year, week, 'lake' AS source FROM ig_profiles
WHERE year * 100 + week = {LATEST_WEEK} AND acnt_id IS NOT NULL
UNION ALL
SELECT CAST(acnt_id AS VARCHAR), {PROFILE_COLS}, NULL, NULL, NULL, 'db' FROM conn_profiles
WHERE acnt_id IS NOT NULL
"""

UNIFIED_POSTS = f"""
SELECT acnt_id, {POST_COLS}, collected_at, year, week, 'lake' AS source FROM ig_media
WHERE year * 100 + week = {LATEST_WEEK} AND acnt_id IS NOT NULL
UNION ALL
SELECT CAST(acnt_id AS VARCHAR), {POST_COLS}, NULL, NULL, NULL, 'db' FROM conn_media
WHERE acnt_id IS NOT NULL
"""

USABLE_POST_PAIRS = USABLE_PAIRS

MODEL_INPUT_TEXT = f"""
SELECT acnt_id, acnt_nm, media_id,
       acnt_sub_nm_cleaned || ' [SEP] ' || intro_txt_cleaned || ' [SEP] ' || media_cn_cleaned AS model_input
FROM ({USABLE_PAIRS})
"""

TRIAL_BATCH = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY media_id, acnt_id, acnt_nm NULLS FIRST,
         acnt_sub_nm_cleaned, intro_txt_cleaned, media_cn_cleaned) AS INTEGER) AS position,
         acnt_id, acnt_nm, media_id, acnt_sub_nm_cleaned, intro_txt_cleaned, media_cn_cleaned
  FROM ({USABLE_PAIRS}))
WHERE position <= 300
"""

JOIN_RECONCILIATION = f"""
WITH p AS (SELECT acnt_id, count(*) AS n FROM ({WEEK_PROFILES}) GROUP BY 1),
q AS (SELECT acnt_id, count(*) AS n FROM ({WEEK_POSTS}) GROUP BY 1),
u AS (SELECT acnt_id, count(*) AS n FROM ({USABLE_PAIRS}) GROUP BY 1),
ids AS (SELECT acnt_id FROM p UNION SELECT acnt_id FROM q)
SELECT ids.acnt_id, coalesce(p.n, 0) AS profile_rows, coalesce(q.n, 0) AS post_rows,
       coalesce(p.n, 0) * coalesce(q.n, 0) AS pairs, coalesce(u.n, 0) AS usable_pairs,
       coalesce(p.n, 0) > 0 AS in_profiles, coalesce(q.n, 0) > 0 AS in_posts
FROM ids LEFT JOIN p ON p.acnt_id = ids.acnt_id LEFT JOIN q ON q.acnt_id = ids.acnt_id
LEFT JOIN u ON u.acnt_id = ids.acnt_id
"""

ACCOUNT_COVERAGE = f"""
WITH a AS (SELECT DISTINCT acnt_id FROM ({WEEK_PROFILES})),
b AS (SELECT DISTINCT acnt_id FROM ({WEEK_POSTS}))
SELECT CASE WHEN a.acnt_id IS NOT NULL AND b.acnt_id IS NOT NULL THEN 'both'
            WHEN a.acnt_id IS NOT NULL THEN 'profile_only' ELSE 'post_only' END AS status,
       count(*) AS accounts
FROM a FULL JOIN b ON a.acnt_id = b.acnt_id GROUP BY 1
"""

ENRICHED_POSTS = f"""
SELECT m.media_id, m.acnt_id, p.acnt_nm, p.acnt_sub_nm, p.intro_txt, m.media_cn
FROM (SELECT * FROM ig_media WHERE year * 100 + week = {LATEST_WEEK}) m
LEFT JOIN (SELECT * FROM ig_profiles WHERE year * 100 + week = {LATEST_WEEK}) p
  ON p.acnt_id = m.acnt_id
"""

DROP_BLANK_EXAMPLES = f"""
SELECT * FROM ({ENRICHED_POSTS}) WHERE NOT ({blank('intro_txt')} AND {blank('media_cn')})
"""

DEDUPE_POSTS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY
         CASE WHEN source = 'lake' THEN 0 ELSE 1 END, collected_at DESC NULLS LAST,
         media_cn DESC NULLS LAST, reg_dt DESC NULLS LAST, acnt_id NULLS FIRST,
         media_type_nm NULLS FIRST, reels_feed_type_nm NULLS FIRST, media_url_addr NULLS FIRST,
         media_unq_url_addr NULLS FIRST, tmnl_url_addr NULLS FIRST, acnt_conn_yn NULLS FIRST,
         feed_share_yn NULLS FIRST, cmnt_actvtn_yn NULLS FIRST, year NULLS FIRST, week NULLS FIRST) AS rn
  FROM ({UNIFIED_POSTS}) WHERE media_id IS NOT NULL)
WHERE rn = 1
"""

CLASSIFY_WEEK_POSTS = f"""
SELECT u.acnt_id, u.acnt_nm, u.media_id, u.acnt_sub_nm_cleaned, u.intro_txt_cleaned,
       u.media_cn_cleaned, pr.probabilities, pr.top_label_idx, pr.top_label, pr.top_prob
FROM ({USABLE_PAIRS}) u
JOIN ({PREDICTIONS}) pr ON pr.media_id = u.media_id AND pr.model_nm = 'three_field'
"""

ACCOUNT_LABEL_VOTES = VOTES

MAIN_CATEGORY = f"SELECT acnt_id, acnt_nm, main_category FROM ({TOP3})"

TOP_THREE_CATEGORIES = f"SELECT acnt_id, acnt_nm, top_3_category, n_labels FROM ({TOP3})"

ACCOUNT_CATEGORY_ROLLUP = ROLLUP

UNLABELLED_ACCOUNTS = f"""
WITH accts AS (SELECT acnt_id FROM ({WEEK_PROFILES}) UNION SELECT acnt_id FROM ({WEEK_POSTS})),
voted AS (SELECT DISTINCT acnt_id FROM ({VOTES})),
posting AS (SELECT DISTINCT acnt_id FROM ({WEEK_POSTS}))
SELECT acnt_id, CASE WHEN acnt_id IN (SELECT acnt_id FROM posting) THEN 'no_vote'
                     ELSE 'no_post' END AS reason
FROM accts WHERE acnt_id NOT IN (SELECT acnt_id FROM voted)
"""

FALLBACK_ACCOUNTS = f"""
SELECT * FROM ({ROLLUP}) r
WHERE r.acnt_id NOT IN (SELECT acnt_id FROM ({VOTES}))
"""

PREDICTIONS_WITH_MEMBERS = f"""
WITH d AS (SELECT DISTINCT m.user_id, s.member_uid, m.add1 FROM members m
           LEFT JOIN seller_stats s ON s.user_id = m.user_id
           WHERE m.add1 IS NOT NULL AND m.add1 <> '')
SELECT c.media_id, c.acnt_id, c.acnt_nm, c.top_label, d.user_id, d.member_uid
FROM ({CLASSIFY_WEEK_POSTS}) c LEFT JOIN d ON c.acnt_nm = {normalize_handle('d.add1')}
"""

# The member with the smallest uid for each raw handle.
FIRST_MEMBER = """
SELECT add1, uid, add1_connected FROM (
  SELECT *, row_number() OVER (PARTITION BY add1 ORDER BY uid) AS rn FROM members
  WHERE add1 IS NOT NULL)
WHERE rn = 1
"""

RUN_TS = utc_midnight(monday(f"{LATEST_WEEK} // 100", f"{LATEST_WEEK} % 100"))

REFRESH_ROWS = f"""
SELECT r.acnt_id, r.acnt_nm, r.main_category, r.top_3_category,
       coalesce(m.uid, 0) AS member_uid,
       CASE WHEN m.uid IS NULL THEN 'n' ELSE m.add1_connected END AS is_connected,
       {RUN_TS} AS updated_at
FROM ({ROLLUP}) r LEFT JOIN ({FIRST_MEMBER}) m ON m.add1 = r.acnt_nm
"""

WEEKLY_CATEGORY_REFRESH = f"""
SELECT *, CASE WHEN acnt_id IN (SELECT acnt_id FROM account_categories) THEN 'updated'
               ELSE 'inserted' END AS action
FROM ({REFRESH_ROWS})
"""

CATEGORY_UPSERT = f"""
SELECT coalesce(u.acnt_id, t.acnt_id) AS acnt_id,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.acnt_nm ELSE t.acnt_nm END AS acnt_nm,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.main_category ELSE t.main_category END AS main_category,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.top_3_category ELSE t.top_3_category END AS top_3_category,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.member_uid ELSE t.member_uid END AS member_uid,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.is_connected ELSE t.is_connected END AS is_connected,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.updated_at ELSE t.updated_at END AS updated_at,
       CASE WHEN t.acnt_id IS NULL THEN 'inserted' WHEN u.acnt_id IS NULL THEN 'unchanged'
            ELSE 'updated' END AS action
FROM account_categories t FULL JOIN ({REFRESH_ROWS}) u ON u.acnt_id = t.acnt_id
"""

CONNECTION_CATEGORY_MIX = f"""
SELECT is_connected, main_category, count(*) AS accounts FROM ({REFRESH_ROWS}) GROUP BY 1, 2
"""

# Roll-up of every snapshot week; the database rows take part in each week.
ALL_WEEK_ROLLUPS = f"""
WITH weeks AS (SELECT DISTINCT year, week FROM ig_media),
prof AS (
  SELECT p.year, p.week, p.acnt_id, p.acnt_nm, p.acnt_sub_nm, p.intro_txt
  FROM ig_profiles p JOIN weeks w ON w.year = p.year AND w.week = p.week
  WHERE p.acnt_id IS NOT NULL
  UNION ALL
  SELECT w.year, w.week, CAST(c.acnt_id AS VARCHAR), c.acnt_nm, c.acnt_sub_nm, c.intro_txt
  FROM conn_profiles c JOIN weeks w ON TRUE WHERE c.acnt_id IS NOT NULL),
post AS (
  SELECT m.year, m.week, m.acnt_id, m.media_id, m.media_cn
  FROM ig_media m WHERE m.acnt_id IS NOT NULL
  UNION ALL
  SELECT w.year, w.week, CAST(c.acnt_id AS VARCHAR), c.media_id, c.media_cn
  FROM conn_media c JOIN weeks w ON TRUE WHERE c.acnt_id IS NOT NULL),
votes AS (
  SELECT p.year, p.week, p.acnt_id, p.acnt_nm, pr.top_label AS label, count(*) AS votes
  FROM prof p JOIN post q ON q.year = p.year AND q.week = p.week AND q.acnt_id = p.acnt_id
  JOIN ({PREDICTIONS}) pr ON pr.media_id = q.media_id AND pr.model_nm = 'three_field'
  WHERE p.acnt_nm IS NOT NULL AND {clean('p.acnt_sub_nm')} <> '' AND {clean('p.intro_txt')} <> ''
    AND {clean('q.media_cn')} <> ''
  GROUP BY 1, 2, 3, 4, 5),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, week, acnt_id, acnt_nm
                               ORDER BY votes DESC, label) AS rnk FROM votes),
top AS (
  SELECT year, week, acnt_id, acnt_nm, max(CASE WHEN rnk = 1 THEN label END) AS main_category,
         string_agg(label, '@' ORDER BY rnk) AS top_3_category
  FROM ranked WHERE rnk <= 3 GROUP BY 1, 2, 3, 4),
voted AS (
  SELECT year, week, acnt_id, acnt_nm, main_category, top_3_category FROM (
    SELECT *, row_number() OVER (PARTITION BY year, week, acnt_id ORDER BY acnt_nm) AS rn FROM top)
  WHERE rn = 1),
posting AS (SELECT DISTINCT year, week, acnt_id FROM post),
handles AS (SELECT year, week, acnt_id, min(acnt_nm) AS acnt_nm FROM prof GROUP BY 1, 2, 3)
SELECT * FROM voted
UNION ALL
SELECT p.year, p.week, p.acnt_id, h.acnt_nm, '일상', CAST(NULL AS VARCHAR)
FROM posting p LEFT JOIN handles h ON h.year = p.year AND h.week = p.week AND h.acnt_id = p.acnt_id
WHERE NOT EXISTS (SELECT 1 FROM voted v WHERE v.year = p.year AND v.week = p.week
                  AND v.acnt_id = p.acnt_id)
"""

CATEGORY_TREND_BY_WEEK = f"""
SELECT year, week, main_category, count(*) AS accounts FROM ({ALL_WEEK_ROLLUPS}) GROUP BY 1, 2, 3
"""

ACCOUNT_CATEGORY_CHANGES = f"""
SELECT acnt_id, year, week, previous_year, previous_week, previous_category, main_category FROM (
  SELECT acnt_id, year, week, main_category,
         lag(year) OVER w AS previous_year, lag(week) OVER w AS previous_week,
         lag(main_category) OVER w AS previous_category
  FROM ({ALL_WEEK_ROLLUPS}) WINDOW w AS (PARTITION BY acnt_id ORDER BY year, week))
WHERE previous_year IS NOT NULL AND previous_category <> main_category
"""

CATEGORY_BACKFILL = f"""
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY year DESC, week DESC) AS rn
    FROM ({ALL_WEEK_ROLLUPS}))
  WHERE rn = 1),
u AS (
  SELECT l.acnt_id, l.acnt_nm, l.main_category, l.top_3_category,
         coalesce(m.uid, 0) AS member_uid,
         CASE WHEN m.uid IS NULL THEN 'n' ELSE m.add1_connected END AS is_connected,
         {utc_midnight(monday('l.year', 'l.week'))} AS updated_at
  FROM last l LEFT JOIN ({FIRST_MEMBER}) m ON m.add1 = l.acnt_nm)
SELECT coalesce(u.acnt_id, t.acnt_id) AS acnt_id,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.acnt_nm ELSE t.acnt_nm END AS acnt_nm,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.main_category ELSE t.main_category END AS main_category,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.top_3_category ELSE t.top_3_category END AS top_3_category,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.member_uid ELSE t.member_uid END AS member_uid,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.is_connected ELSE t.is_connected END AS is_connected,
       CASE WHEN u.acnt_id IS NOT NULL THEN u.updated_at ELSE t.updated_at END AS updated_at,
       CASE WHEN t.acnt_id IS NULL THEN 'inserted' WHEN u.acnt_id IS NULL THEN 'unchanged'
            ELSE 'updated' END AS action
FROM account_categories t FULL JOIN u ON u.acnt_id = t.acnt_id
"""

ACCOUNT_HANDLE_HISTORY = """
SELECT acnt_id, acnt_nm, arg_min(year, year * 100 + week) AS first_year,
       arg_min(week, year * 100 + week) AS first_week, arg_max(year, year * 100 + week) AS last_year,
       arg_max(week, year * 100 + week) AS last_week, count(DISTINCT year * 100 + week) AS weeks
FROM ig_profiles WHERE acnt_id IS NOT NULL AND acnt_nm IS NOT NULL
GROUP BY 1, 2
"""

MEMBER_MATCH_RATE = f"""
SELECT count(*) AS accounts,
       count(*) FILTER (WHERE acnt_nm IN (SELECT add1 FROM members WHERE add1 IS NOT NULL)) AS raw_matches,
       count(*) FILTER (WHERE acnt_nm IN (SELECT {normalize_handle('add1')} FROM members
                                          WHERE add1 IS NOT NULL)) AS normalized_matches
FROM ({ROLLUP})
"""

CATEGORY_STABILITY = f"""
SELECT previous_category AS main_category, count(*) AS transitions,
       count(*) FILTER (WHERE main_category = previous_category) AS kept,
       CAST(count(*) FILTER (WHERE main_category = previous_category) AS DOUBLE) / count(*) AS share
FROM (
  SELECT main_category, lag(main_category) OVER (PARTITION BY acnt_id ORDER BY year, week)
         AS previous_category
  FROM ({ALL_WEEK_ROLLUPS}))
WHERE previous_category IS NOT NULL
GROUP BY 1
"""

SQL = {
    "week_partition_read": WEEK_PARTITION_READ,
    "unified_profiles": UNIFIED_PROFILES,
    "unified_posts": UNIFIED_POSTS,
    "usable_post_pairs": USABLE_POST_PAIRS,
    "model_input_text": MODEL_INPUT_TEXT,
    "trial_batch": TRIAL_BATCH,
    "join_reconciliation": JOIN_RECONCILIATION,
    "account_coverage": ACCOUNT_COVERAGE,
    "enriched_posts": ENRICHED_POSTS,
    "drop_blank_examples": DROP_BLANK_EXAMPLES,
    "dedupe_posts": DEDUPE_POSTS,
    "classify_week_posts": CLASSIFY_WEEK_POSTS,
    "account_label_votes": ACCOUNT_LABEL_VOTES,
    "main_category": MAIN_CATEGORY,
    "top_three_categories": TOP_THREE_CATEGORIES,
    "account_category_rollup": ACCOUNT_CATEGORY_ROLLUP,
    "unlabelled_accounts": UNLABELLED_ACCOUNTS,
    "fallback_accounts": FALLBACK_ACCOUNTS,
    "predictions_with_members": PREDICTIONS_WITH_MEMBERS,
    "weekly_category_refresh": WEEKLY_CATEGORY_REFRESH,
    "category_upsert": CATEGORY_UPSERT,
    "connection_category_mix": CONNECTION_CATEGORY_MIX,
    "category_trend_by_week": CATEGORY_TREND_BY_WEEK,
    "account_category_changes": ACCOUNT_CATEGORY_CHANGES,
    "category_backfill": CATEGORY_BACKFILL,
    "account_handle_history": ACCOUNT_HANDLE_HISTORY,
    "member_match_rate": MEMBER_MATCH_RATE,
    "category_stability": CATEGORY_STABILITY,
}
