"""Reference SQL (DuckDB) of the corpus jobs."""

from __future__ import annotations

from catfold.plans.corpus import AUGMENTATION_TEMPLATE, LABELLING_TEMPLATE
from catfold.plans.sqltext import WS, blank, clean, fold, parse_labels, repair, strip

REVIEWED = f"""
SELECT media_id, {fold('s')} AS reviewed_label, reviews FROM (
  SELECT media_id, {strip('revised_label')} AS s,
         count(*) OVER (PARTITION BY media_id) AS reviews,
         row_number() OVER (PARTITION BY media_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
  FROM label_reviews)
WHERE rn = 1
"""

_CL, _RL = repair("primary_label")

PARSED = f"""
SELECT reply_id, media_id, l AS label_list, l[1] AS primary_label
FROM (SELECT *, {parse_labels('reply')} AS l FROM label_replies)
"""

REPAIRED = f"""
SELECT reply_id, media_id, primary_label, cl AS clean_label, {_RL} AS repaired_label
FROM (SELECT *, {_CL} AS cl FROM ({PARSED}))
"""

LATEST_REPLY = f"""
SELECT r.media_id, p.label_list, r2.repaired_label FROM (
  SELECT reply_id, media_id FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY requested_at DESC, reply_id DESC) AS rn
    FROM label_replies)
  WHERE rn = 1) r
JOIN ({PARSED}) p ON p.reply_id = r.reply_id
JOIN ({REPAIRED}) r2 ON r2.reply_id = r.reply_id
"""

CORPUS = f"""
WITH asked AS (SELECT media_id FROM label_replies UNION SELECT media_id FROM label_reviews),
p1 AS (SELECT * FROM (
  SELECT m.*, row_number() OVER (PARTITION BY media_id ORDER BY collected_at DESC, year DESC,
         week DESC, media_cn DESC NULLS LAST, acnt_id NULLS FIRST) AS rn
  FROM ig_media m WHERE media_cn IS NOT NULL AND media_id IN (SELECT media_id FROM asked))
  WHERE rn = 1),
p2 AS (SELECT * FROM (
  SELECT media_id, acnt_id, media_cn,
         row_number() OVER (PARTITION BY media_cn ORDER BY media_id) AS rn FROM p1)
  WHERE rn = 1),
prof AS (SELECT acnt_id, acnt_nm, {clean('acnt_sub_nm')} AS n, {clean('intro_txt')} AS b FROM (
  SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY collected_at DESC, acnt_nm NULLS LAST,
         acnt_sub_nm NULLS LAST, intro_txt NULLS LAST) AS rn
  FROM ig_profiles WHERE acnt_id IS NOT NULL)
  WHERE rn = 1),
rv AS ({REVIEWED}),
lr AS ({LATEST_REPLY}),
rows AS (
  SELECT p2.media_id, p2.acnt_id, prof.acnt_nm, prof.n AS acnt_sub_nm_cleaned,
         prof.b AS intro_txt_cleaned, {clean('p2.media_cn')} AS media_cn_cleaned,
         coalesce(lr.label_list, CAST([] AS VARCHAR[])) AS label_list,
         {fold('coalesce(rv.reviewed_label, lr.repaired_label)')} AS revised_label
  FROM p2 LEFT JOIN prof ON prof.acnt_id = p2.acnt_id
  LEFT JOIN lr ON lr.media_id = p2.media_id LEFT JOIN rv ON rv.media_id = p2.media_id),
d AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY acnt_id, acnt_nm, media_cn_cleaned ORDER BY media_id) AS rn
  FROM rows)
  WHERE rn = 1)
SELECT d.*, c.label_id FROM d LEFT JOIN categories c ON c.label = d.revised_label
WHERE (coalesce(intro_txt_cleaned, '') <> '' OR coalesce(media_cn_cleaned, '') <> '')
  AND length(media_cn_cleaned) >= 7
"""

PARSED_LABEL_REPLIES = PARSED
REPAIRED_LABELS = REPAIRED
REVIEWED_LABELS = REVIEWED

ENCODED_LABELS = f"""
SELECT r.media_id, r.reviewed_label, c.label_id, c.label AS decoded
FROM ({REVIEWED}) r LEFT JOIN categories c ON c.label = r.reviewed_label
"""

LABEL_DISTRIBUTION = f"""
SELECT reviewed_label AS label, count(*) AS n FROM ({REVIEWED})
WHERE reviewed_label IS NOT NULL GROUP BY 1 ORDER BY n DESC, label
"""

LABEL_SOURCE_AGREEMENT = f"""
SELECT reviewed_label, count(*) AS n,
       count(*) FILTER (WHERE {fold('l.repaired_label')} = r.reviewed_label) AS agree,
       CAST(count(*) FILTER (WHERE {fold('l.repaired_label')} = r.reviewed_label) AS DOUBLE)
         / count(*) AS share
FROM ({REVIEWED}) r JOIN ({LATEST_REPLY}) l ON l.media_id = r.media_id
GROUP BY 1
"""

BUILD_LABEL_CORPUS = f"""
SELECT media_id, acnt_id, acnt_nm, acnt_sub_nm_cleaned, intro_txt_cleaned, media_cn_cleaned,
       label_list, revised_label, label_id FROM ({CORPUS})
"""

LABEL_VOCABULARY = f"""
WITH c AS ({CORPUS}),
v AS (SELECT DISTINCT 'single' AS kind, revised_label AS label FROM c WHERE revised_label IS NOT NULL
      UNION
      SELECT DISTINCT 'list', unnest(label_list) FROM c)
SELECT kind, label, CAST(row_number() OVER (PARTITION BY kind ORDER BY label) - 1 AS INTEGER) AS label_id
FROM v
"""

CLASS_DEFICITS = f"""
SELECT c.label_id, c.label, coalesce(k.n, 0) AS n,
       CAST(c.topup_target - coalesce(k.n, 0) AS BIGINT) AS deficit
FROM categories c LEFT JOIN (SELECT label_id, count(*) AS n FROM ({CORPUS}) GROUP BY 1) k
  ON k.label_id = c.label_id
WHERE c.topup_target IS NOT NULL AND c.topup_target - coalesce(k.n, 0) > 0
"""

EXAMPLES_PER_LABEL = f"""
SELECT label, rank, media_id, text FROM (
  SELECT revised_label AS label, media_id, media_cn_cleaned AS text,
         CAST(row_number() OVER (PARTITION BY revised_label
              ORDER BY md5('42:' || media_id), media_id) AS INTEGER) AS rank
  FROM ({CORPUS}) WHERE revised_label IS NOT NULL AND media_cn_cleaned <> '')
WHERE rank <= 7
"""

POST_CAPTION = f"""
SELECT media_id, {clean('media_cn')} AS media_cn_cleaned FROM (
  SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY collected_at DESC,
         media_cn DESC NULLS LAST) AS rn FROM ig_media)
WHERE rn = 1
"""

CORRECTED_CAPTIONS = f"""
SELECT s.media_id,
       CASE WHEN corrected_text IS NOT NULL AND corrected_text <> '' THEN corrected_text
            ELSE p.media_cn_cleaned END AS text,
       coalesce(corrected_text IS NOT NULL AND corrected_text <> '', FALSE) AS used_correction
FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY checked_at DESC,
               corrected_text DESC NULLS LAST) AS rn FROM spell_corrections)
      WHERE rn = 1) s
JOIN ({POST_CAPTION}) p ON p.media_id = s.media_id
"""

CORRECTED_CAPTION_JOIN = f"""
WITH l AS (SELECT media_cn_cleaned, min(media_id) AS media_id FROM ({CORPUS}) GROUP BY 1),
r AS (SELECT * FROM (
  SELECT p.media_cn_cleaned, s.corrected_text,
         row_number() OVER (PARTITION BY p.media_cn_cleaned ORDER BY s.checked_at DESC,
                            s.media_id, s.corrected_text DESC NULLS LAST) AS rn
  FROM spell_corrections s JOIN ({POST_CAPTION}) p ON p.media_id = s.media_id)
  WHERE rn = 1)
SELECT l.media_cn_cleaned, l.media_id, r.corrected_text FROM l JOIN r ON r.media_cn_cleaned = l.media_cn_cleaned
"""

_WITH_TEXT = f"""
SELECT c.*, coalesce(k.text, c.media_cn_cleaned) AS text
FROM ({CORPUS}) c
LEFT JOIN (SELECT media_id, text FROM ({CORRECTED_CAPTIONS}) WHERE used_correction) k
  ON k.media_id = c.media_id
"""

MULTILABEL_TRAINING_SET = f"""
SELECT t.media_id, t.text, c.label AS single_label, t.label_id, t.label_list AS multi_label
FROM ({_WITH_TEXT}) t LEFT JOIN categories c ON c.label_id = t.label_id
"""

THREE_FIELD_TRAINING_SET = f"""
SELECT media_id, acnt_sub_nm_cleaned, intro_txt_cleaned, text, revised_label AS single_label,
       label_id, label_list
FROM ({_WITH_TEXT})
"""

MULTI_HOT_TARGETS = f"""
SELECT media_id,
       list_transform((SELECT list(label ORDER BY label_id) FROM categories),
                      lambda l: CASE WHEN list_contains(multi_label, l) THEN 1.0 ELSE 0.0 END
                      )::DOUBLE[] AS target
FROM ({MULTILABEL_TRAINING_SET})
"""

STRATIFIED_SPLIT = f"""
SELECT media_id, label_id, CASE WHEN rn <= floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS split
FROM (
  SELECT media_id, label_id,
         row_number() OVER (PARTITION BY label_id ORDER BY md5('42:' || media_id), media_id) AS rn,
         count(*) OVER (PARTITION BY label_id) AS n
  FROM ({THREE_FIELD_TRAINING_SET}) WHERE label_id IS NOT NULL)
"""

TOKEN_LENGTH_STATS = f"""
WITH m AS (
  SELECT t.text FROM ({MULTILABEL_TRAINING_SET}) t
  JOIN ({STRATIFIED_SPLIT}) s ON s.media_id = t.media_id WHERE s.split = 'train'),
l AS (
  SELECT least(128, CASE WHEN {strip('text')} = '' THEN 0
                         ELSE len(regexp_split_to_array({strip('text')}, '[{WS}]+')) END + 2) AS n
  FROM m)
SELECT quantile_cont(n, 0.9) AS p90, quantile_cont(n, 0.95) AS p95, quantile_cont(n, 0.99) AS p99,
       CAST(max(n) AS INTEGER) AS max_len
FROM l
"""

CORPUS_CSV_EXPORT = f"""
SELECT row_number() OVER (ORDER BY media_id) - 1 AS row_id, media_id,
       CASE WHEN text = '' THEN NULL ELSE text END AS text, label_id,
       CAST(to_json(multi_label) AS VARCHAR) AS multi_label
FROM ({MULTILABEL_TRAINING_SET})
"""

ANNOTATION_BACKLOG = f"""
WITH p1 AS (SELECT * FROM (
  SELECT m.*, row_number() OVER (PARTITION BY media_id ORDER BY collected_at DESC, year DESC,
         week DESC, media_cn DESC NULLS LAST, acnt_id NULLS FIRST) AS rn
  FROM ig_media m WHERE media_cn IS NOT NULL)
  WHERE rn = 1),
p2 AS (SELECT * FROM (
  SELECT media_id, acnt_id, media_cn,
         row_number() OVER (PARTITION BY media_cn ORDER BY media_id) AS rn FROM p1)
  WHERE rn = 1),
done AS (SELECT DISTINCT media_id FROM label_replies
         WHERE error IS NULL AND reply IS NOT NULL AND {strip('reply')} <> ''),
att AS (SELECT media_id, count(*) AS n FROM label_replies GROUP BY 1)
SELECT p2.media_id, p2.acnt_id, {clean('p2.media_cn')} AS media_cn_cleaned,
       coalesce(att.n, 0) AS attempts
FROM p2 LEFT JOIN att ON att.media_id = p2.media_id
WHERE p2.media_id NOT IN (SELECT media_id FROM done)
"""

GENERATED_ROWS_EXPLODE = f"""
SELECT reply_id, CAST(line_no AS INTEGER) AS line_no,
       {strip("regexp_replace(piece, '^[- ]+', '')")} AS text
FROM (
  SELECT reply_id, unnest(string_split(reply, chr(10))) AS piece,
         generate_subscripts(string_split(reply, chr(10)), 1) AS line_no
  FROM label_replies WHERE reply IS NOT NULL)
WHERE NOT {blank('piece')}
"""

def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


LABELLING_PROMPTS = f"""
WITH prof AS (
  SELECT acnt_id, {clean('acnt_sub_nm')} AS n, {clean('intro_txt')} AS b FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY collected_at DESC, acnt_nm NULLS LAST,
         acnt_sub_nm NULLS LAST, intro_txt NULLS LAST) AS rn
    FROM ig_profiles WHERE acnt_id IS NOT NULL)
  WHERE rn = 1),
cats AS (SELECT string_agg(label, ', ' ORDER BY label_id) AS c FROM categories)
SELECT q.media_id,
       printf({{template}}, cats.c, coalesce(prof.n, ''), coalesce(prof.b, ''), q.media_cn_cleaned) AS prompt
FROM ({ANNOTATION_BACKLOG}) q LEFT JOIN prof ON prof.acnt_id = q.acnt_id CROSS JOIN cats
"""

LABELLING_PROMPTS = LABELLING_PROMPTS.replace("{template}", _sql_text(LABELLING_TEMPLATE))

AUGMENTATION_PROMPTS = f"""
WITH ex AS (
  SELECT label, count(*) AS k, string_agg('- ' || text, chr(10) ORDER BY rank) AS lines
  FROM ({EXAMPLES_PER_LABEL}) GROUP BY 1)
SELECT d.label, d.deficit AS n_requested, coalesce(ex.k, 0) AS examples,
       printf({{template}}, CAST(d.deficit AS INTEGER), d.label, coalesce(ex.lines, '')) AS prompt
FROM ({CLASS_DEFICITS}) d LEFT JOIN ex ON ex.label = d.label
"""

AUGMENTATION_PROMPTS = AUGMENTATION_PROMPTS.replace("{template}", _sql_text(AUGMENTATION_TEMPLATE))

SQL = {
    "parsed_label_replies": PARSED_LABEL_REPLIES,
    "repaired_labels": REPAIRED_LABELS,
    "reviewed_labels": REVIEWED_LABELS,
    "encoded_labels": ENCODED_LABELS,
    "label_distribution": LABEL_DISTRIBUTION,
    "label_source_agreement": LABEL_SOURCE_AGREEMENT,
    "build_label_corpus": BUILD_LABEL_CORPUS,
    "label_vocabulary": LABEL_VOCABULARY,
    "class_deficits": CLASS_DEFICITS,
    "examples_per_label": EXAMPLES_PER_LABEL,
    "corrected_captions": CORRECTED_CAPTIONS,
    "corrected_caption_join": CORRECTED_CAPTION_JOIN,
    "multilabel_training_set": MULTILABEL_TRAINING_SET,
    "three_field_training_set": THREE_FIELD_TRAINING_SET,
    "multi_hot_targets": MULTI_HOT_TARGETS,
    "stratified_split": STRATIFIED_SPLIT,
    "token_length_stats": TOKEN_LENGTH_STATS,
    "corpus_csv_export": CORPUS_CSV_EXPORT,
    "annotation_backlog": ANNOTATION_BACKLOG,
    "generated_rows_explode": GENERATED_ROWS_EXPLODE,
    "labelling_prompts": LABELLING_PROMPTS,
    "augmentation_prompts": AUGMENTATION_PROMPTS,
}
