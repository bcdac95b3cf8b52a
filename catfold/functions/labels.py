"""Label expressions: parse annotator replies, repair them, encode and decode class ids."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from catfold.functions.text import is_blank, strip_whitespace
from catfold.taxonomy import KEYWORD_RULES, LABEL_SEPARATOR, OTHER_LABEL, REFUSAL_PHRASES

# A run of Hangul syllables and '/', the shape of every Korean category name.
HANGUL_LABEL_RUN = r"[\x{AC00}-\x{D7A3}/]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_labels(c: Column | str, sep: str = LABEL_SEPARATOR) -> Column:
    """Split on the separator, strip each item, drop empty items; NULL gives []."""
    items = F.split(F.coalesce(_col(c), F.lit("")), sep)
    stripped = F.transform(items, strip_whitespace)
    return F.filter(stripped, lambda x: x != F.lit(""))


def primary_label(labels: Column | str) -> Column:
    """First item of a label list, NULL for an empty list."""
    return F.get(_col(labels), 0)


def clean_label(c: Column | str, phrases: Iterable[str] = REFUSAL_PHRASES,
                default: str = OTHER_LABEL, known_labels: Sequence[str] | None = None) -> Column:
    """Reduce a reply label to a category-shaped word.

    NULL, blank, or containing a refusal phrase gives ``default``; otherwise the last run of
    Hangul syllables and '/'; no such run gives ``default``. With ``known_labels``, a value
    equal to one of them is kept as it is (so 'IT' survives).
    """
    x = _col(c)
    refused = is_blank(x)
    for p in phrases:
        refused = refused | x.contains(p)
    last_run = F.try_element_at(F.regexp_extract_all(x, F.lit(HANGUL_LABEL_RUN), F.lit(0)), F.lit(-1))
    repaired = F.when(refused, F.lit(default)).otherwise(F.coalesce(last_run, F.lit(default)))
    if known_labels:
        repaired = F.when(x.isin(list(known_labels)), x).otherwise(repaired)
    return repaired


def remap_label(c: Column | str, rules: Sequence[tuple[str, str]] = KEYWORD_RULES) -> Column:
    """Apply ordered substring rules: the first keyword found in the label decides it."""
    x = _col(c)
    if not rules:
        return x
    expr = None
    for keyword, target in rules:
        cond = x.contains(keyword)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(x)


def encode_label(c: Column | str, labels: Sequence[str]) -> Column:
    """Label to its 0-based id by exact match; unknown or NULL gives NULL."""
    mapping = F.create_map(*[v for i, lab in enumerate(labels) for v in (F.lit(lab), F.lit(i))])
    x = _col(c)
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(
        F.try_element_at(mapping, x).cast("int"))


def decode_label(c: Column | str, labels: Sequence[str]) -> Column:
    """Label id to label; NULL or out of range gives NULL."""
    arr = F.array(*[F.lit(lab) for lab in labels])
    return F.get(arr, _col(c))
