"""Column expressions. Everything here runs inside the JVM; none is a Python UDF."""

from catfold.functions.labels import (
    clean_label,
    decode_label,
    encode_label,
    parse_labels,
    primary_label,
    remap_label,
)
from catfold.functions.scores import average_logits, multi_hot, softmax, top_index
from catfold.functions.text import (
    clean_text,
    has_clean_text,
    is_blank,
    model_input,
    normalize_handle,
    strip_whitespace,
)

__all__ = [
    "average_logits",
    "clean_label",
    "clean_text",
    "has_clean_text",
    "decode_label",
    "encode_label",
    "is_blank",
    "model_input",
    "multi_hot",
    "normalize_handle",
    "parse_labels",
    "primary_label",
    "remap_label",
    "softmax",
    "strip_whitespace",
    "top_index",
]
