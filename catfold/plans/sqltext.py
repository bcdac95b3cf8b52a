"""SQL building blocks shared by the reference SQL of the jobs (DuckDB dialect).

These SQL texts state what a job returns over the same input tables registered as views;
the tests compare each job with its SQL.
"""

from __future__ import annotations

from catfold.taxonomy import KEYWORD_RULES, REFUSAL_PHRASES

# Python's whitespace set as an RE2 class body (the same 29 code points the jobs use).
WS = (r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")


def clean(x: str) -> str:
    """SQL expression equal to catfold.functions.text.clean_text."""
    s = f"coalesce({x}, '')"
    s = rf"regexp_replace({s}, '[0-9#*]\x{{FE0F}}?\x{{20E3}}', '', 'g')"
    s = rf"regexp_replace({s}, '[^\x{{AC00}}-\x{{D7A3}}A-Za-z0-9{WS}]', '', 'g')"
    s = f"lower({s})"
    s = f"regexp_replace({s}, '[{WS}]+', ' ', 'g')"
    return f"trim({s}, ' ')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR regexp_full_match({x}, '[{WS}]*'))"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def parse_labels(x: str) -> str:
    """SQL equal to catfold.functions.labels.parse_labels."""
    return (f"list_filter(list_transform(string_split(coalesce({x}, ''), '@'), "
            f"lambda v: {strip('v')}), lambda v: v <> '')")


def repair(primary: str) -> str:
    """SQL of (clean_label, repaired_label) for a primary label expression."""
    refused = " OR ".join(f"contains({primary}, '{p}')" for p in REFUSAL_PHRASES)
    cl = (f"CASE WHEN {blank(primary)} OR {refused} THEN '기타' ELSE "
          rf"coalesce(regexp_extract_all({primary}, '[\x{{AC00}}-\x{{D7A3}}/]+')[-1], '기타') END")
    rules = " ".join(f"WHEN contains(cl, '{k}') THEN '{v}'" for k, v in KEYWORD_RULES)
    return cl, f"CASE {rules} ELSE cl END"


def fold(x: str) -> str:
    return f"CASE WHEN {x} = '기타' THEN '일상' ELSE {x} END"


def monday(y: str, w: str) -> str:
    """Monday of ISO week (y, w) as a DATE."""
    jan4 = f"make_date(CAST({y} AS INTEGER), 1, 4)"
    return f"({jan4} - CAST(isodow({jan4}) - 1 AS INTEGER) + CAST(7 * ({w} - 1) AS INTEGER))"


def utc_midnight(day: str) -> str:
    return f"timezone('UTC', CAST({day} AS TIMESTAMP))"


def normalize_handle(x: str) -> str:
    return f"replace(replace({x}, 'https://www.instagram.com/', ''), '/', '')"


# The newest snapshot week, the default run week of the weekly jobs.
LATEST_WEEK = "(SELECT max(year * 100 + week) FROM ig_media)"

WEEK_PROFILES = f"""
SELECT acnt_id, acnt_nm, acnt_sub_nm, intro_txt, 'lake' AS source FROM ig_profiles
WHERE year * 100 + week = {LATEST_WEEK} AND acnt_id IS NOT NULL
UNION ALL
SELECT CAST(acnt_id AS VARCHAR), acnt_nm, acnt_sub_nm, intro_txt, 'db' FROM conn_profiles
WHERE acnt_id IS NOT NULL
"""

WEEK_POSTS = f"""
SELECT acnt_id, media_id, media_cn, 'lake' AS source FROM ig_media
WHERE year * 100 + week = {LATEST_WEEK} AND acnt_id IS NOT NULL
UNION ALL
SELECT CAST(acnt_id AS VARCHAR), media_id, media_cn, 'db' FROM conn_media
WHERE acnt_id IS NOT NULL
"""

# One chosen score row per (media_id, model_nm), with its top index.
CHOSEN_SCORES = """
SELECT media_id, model_nm, acnt_id, logits, top_idx FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id, model_nm
                               ORDER BY scored_at DESC, top_idx, logits) AS rn
  FROM (SELECT *, list_position(logits, list_max(logits)) - 1 AS top_idx
        FROM model_scores WHERE logits IS NOT NULL))
WHERE rn = 1
"""

PREDICTIONS = f"""
SELECT media_id, model_nm, acnt_id, probabilities, top_label_idx, top_label,
       probabilities[top_label_idx + 1] AS top_prob, logits
FROM (
  SELECT s.media_id, s.model_nm, s.acnt_id, s.logits,
         list_transform(e, lambda x: x / list_sum(e)) AS probabilities,
         CAST(s.top_idx AS INTEGER) AS top_label_idx, c.label AS top_label
  FROM (SELECT *, list_transform(logits, lambda x: exp(x - list_max(logits))) AS e
        FROM ({CHOSEN_SCORES})) s
  JOIN categories c ON c.label_id = s.top_idx)
"""

USABLE_PAIRS = f"""
SELECT p.acnt_id, p.acnt_nm, q.media_id,
       {clean('p.acnt_sub_nm')} AS acnt_sub_nm_cleaned,
       {clean('p.intro_txt')} AS intro_txt_cleaned,
       {clean('q.media_cn')} AS media_cn_cleaned
FROM ({WEEK_PROFILES}) p JOIN ({WEEK_POSTS}) q ON p.acnt_id = q.acnt_id
WHERE {clean('p.acnt_sub_nm')} <> '' AND {clean('p.intro_txt')} <> ''
  AND {clean('q.media_cn')} <> ''
"""

VOTES = f"""
SELECT u.acnt_id, u.acnt_nm, pr.top_label AS label, count(*) AS votes
FROM ({USABLE_PAIRS}) u
JOIN ({PREDICTIONS}) pr ON pr.media_id = u.media_id AND pr.model_nm = 'three_field'
WHERE u.acnt_nm IS NOT NULL
GROUP BY 1, 2, 3
"""

RANKED = f"""
SELECT *, row_number() OVER (PARTITION BY acnt_id, acnt_nm ORDER BY votes DESC, label) AS rnk
FROM ({VOTES})
"""

TOP3 = f"""
SELECT acnt_id, acnt_nm,
       max(CASE WHEN rnk = 1 THEN label END) AS main_category,
       string_agg(label, '@' ORDER BY rnk) AS top_3_category,
       CAST(count(*) AS INTEGER) AS n_labels
FROM ({RANKED}) WHERE rnk <= 3 GROUP BY 1, 2
"""

ROLLUP = f"""
WITH t AS ({TOP3}),
voted AS (
  SELECT acnt_id, acnt_nm, main_category, top_3_category FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY acnt_nm) AS rn FROM t)
  WHERE rn = 1),
posting AS (SELECT DISTINCT acnt_id FROM ({WEEK_POSTS})),
handles AS (SELECT acnt_id, min(acnt_nm) AS acnt_nm FROM ({WEEK_PROFILES}) GROUP BY 1)
SELECT * FROM voted
UNION ALL
SELECT p.acnt_id, h.acnt_nm, '일상', CAST(NULL AS VARCHAR)
FROM posting p LEFT JOIN handles h ON h.acnt_id = p.acnt_id
WHERE p.acnt_id NOT IN (SELECT acnt_id FROM voted)
"""
