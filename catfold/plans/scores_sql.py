"""Reference SQL (DuckDB) of the stored-score jobs."""

from __future__ import annotations

from catfold.plans.corpus_sql import REVIEWED
from catfold.plans.sqltext import CHOSEN_SCORES, PREDICTIONS

POST_PREDICTIONS = f"""
SELECT media_id, model_nm, acnt_id, probabilities, top_label_idx, top_label, top_prob
FROM ({PREDICTIONS})
"""

ENSEMBLE_PREDICTIONS = f"""
WITH c AS ({CHOSEN_SCORES}),
a AS (SELECT media_id, logits FROM c WHERE model_nm = 'three_field'),
b AS (SELECT media_id, logits FROM c WHERE model_nm = 'caption_only'),
v AS (SELECT a.media_id,
             list_transform(range(1, len(a.logits) + 1),
                            lambda i: (a.logits[i] + b.logits[i]) / 2.0) AS avg_logits
      FROM a JOIN b ON a.media_id = b.media_id),
t AS (SELECT *, list_position(avg_logits, list_max(avg_logits)) - 1 AS idx FROM v)
SELECT t.media_id, t.avg_logits, CAST(t.idx AS INTEGER) AS top_label_idx, cat.label AS top_label,
       1.0 / list_sum(list_transform(avg_logits, lambda x: exp(x - list_max(avg_logits)))) AS top_prob
FROM t JOIN categories cat ON cat.label_id = t.idx
"""

PROBABILITY_WIDE = (
    "SELECT media_id, "
    + ", ".join(f"probabilities[{i + 1}] AS prob_{i}" for i in range(26))
    + f" FROM ({PREDICTIONS}) WHERE model_nm = 'three_field'"
)

REVIEWED_IN_TAXONOMY = f"""
SELECT media_id, reviewed_label FROM ({REVIEWED})
WHERE reviewed_label IN (SELECT label FROM categories)
"""

HELD_OUT_ACCURACY = f"""
SELECT p.model_nm, count(*) AS n, count(*) FILTER (WHERE p.top_label = r.reviewed_label) AS correct,
       CAST(count(*) FILTER (WHERE p.top_label = r.reviewed_label) AS DOUBLE) / count(*) AS accuracy
FROM ({REVIEWED_IN_TAXONOMY}) r JOIN ({PREDICTIONS}) p ON p.media_id = r.media_id
GROUP BY 1
"""

ENSEMBLE_COMPARISON = f"""
WITH r AS ({REVIEWED_IN_TAXONOMY}),
p AS ({PREDICTIONS}),
e AS ({ENSEMBLE_PREDICTIONS}),
x AS (
  SELECT r.reviewed_label, a.top_label AS tf, b.top_label AS co, e.top_label AS en
  FROM r JOIN p a ON a.media_id = r.media_id AND a.model_nm = 'three_field'
  JOIN p b ON b.media_id = r.media_id AND b.model_nm = 'caption_only'
  JOIN e ON e.media_id = r.media_id),
y AS (
  SELECT 'three_field' AS model, reviewed_label, tf AS label FROM x
  UNION ALL SELECT 'caption_only', reviewed_label, co FROM x
  UNION ALL SELECT 'ensemble', reviewed_label, en FROM x)
SELECT model, count(*) AS n, count(*) FILTER (WHERE label = reviewed_label) AS correct,
       CAST(count(*) FILTER (WHERE label = reviewed_label) AS DOUBLE) / count(*) AS accuracy
FROM y GROUP BY 1
"""

_THREE_FIELD_PAIRS = f"""
SELECT r.reviewed_label, p.top_label AS predicted_label
FROM ({REVIEWED_IN_TAXONOMY}) r
JOIN ({PREDICTIONS}) p ON p.media_id = r.media_id AND p.model_nm = 'three_field'
"""

LABEL_CONFUSION_MATRIX = f"""
SELECT reviewed_label, predicted_label, count(*) AS n FROM ({_THREE_FIELD_PAIRS}) GROUP BY 1, 2
"""

PER_CLASS_ACCURACY = f"""
WITH x AS ({_THREE_FIELD_PAIRS}),
l AS (SELECT reviewed_label AS label FROM x UNION SELECT predicted_label FROM x),
k AS (
  SELECT l.label,
         (SELECT count(*) FROM x WHERE x.reviewed_label = l.label) AS support,
         (SELECT count(*) FROM x WHERE x.predicted_label = l.label) AS predicted,
         (SELECT count(*) FROM x WHERE x.reviewed_label = l.label
                                   AND x.predicted_label = l.label) AS hits
  FROM l)
SELECT label, support, predicted, hits,
       CASE WHEN support > 0 THEN CAST(hits AS DOUBLE) / support END AS recall,
       CASE WHEN predicted > 0 THEN CAST(hits AS DOUBLE) / predicted END AS precision
FROM k
"""

SQL = {
    "post_predictions": POST_PREDICTIONS,
    "ensemble_predictions": ENSEMBLE_PREDICTIONS,
    "probability_wide": PROBABILITY_WIDE,
    "held_out_accuracy": HELD_OUT_ACCURACY,
    "ensemble_comparison": ENSEMBLE_COMPARISON,
    "label_confusion_matrix": LABEL_CONFUSION_MATRIX,
    "per_class_accuracy": PER_CLASS_ACCURACY,
}
