"""Fixed vocabularies of the categorisation domain.

The 26-class taxonomy itself is data (the ``categories`` table); the values here are the
rules around it that the label-repair and roll-up steps must apply exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Category given to an account whose posts could not be classified ("daily life").
DEFAULT_CATEGORY = "일상"

# Label given to an annotator reply that carries no usable category ("other").
OTHER_LABEL = "기타"

# Separator between labels in a top-3 string and in annotator replies.
LABEL_SEPARATOR = "@"

# Phrases that mark an annotator reply as a refusal or a request for more input.
REFUSAL_PHRASES = (
    "사용자 정보가 제공되지 않았습니다",
    "죄송하지만",
    "정보가 부족하여",
    "입력해 주시면",
    "제공해주시면",
    "추천해 드리겠습니다",
    "분류할 수 없습니다",
    "주세요",
)

# Ordered keyword rules mapping near-labels to taxonomy categories; the first keyword that
# is a substring of the label wins, and a label matching none is kept as it is.
KEYWORD_RULES = (
    ("프리다이빙", "스포츠"),
    ("골린이", "스포츠"),
    ("골프", "스포츠"),
    ("러닝용품", "스포츠"),
    ("낚시", "취미"),
    ("타투", "미술/디자인"),
    ("문예", "미술/디자인"),
    ("환경/지속가능성", "시사"),
    ("환경보호", "시사"),
    ("퍼스널브랜딩", "브랜드공식계정"),
    ("음악", "엔터테인먼트"),
    ("육아/키즈", "베이비/키즈"),
    ("명품", "패션"),
    ("문학/책", "시사"),
    ("국립현대미술관", "여행/관광"),
    ("먹방유튜버", "푸드"),
    ("부동산", "기타"),
    ("경제", "교육"),
)


@dataclass(frozen=True)
class Taxonomy:
    """The ordered class labels (position = label id) and the per-class top-up targets."""

    labels: tuple[str, ...]
    topup_targets: tuple[int | None, ...]

    @classmethod
    def from_table(cls, categories: DataFrame, max_classes: int = 1000) -> "Taxonomy":
        """Collect the category table, which holds one small row per class.

        The table is bounded by the number of classes, so collecting it is safe; the guard
        stops a wrong table from being pulled to the driver.
        """
        rows = categories.select("label_id", "label", "topup_target").limit(max_classes + 1).collect()
        if len(rows) > max_classes:
            raise ValueError(f"category table has more than {max_classes} rows")
        rows = sorted(rows, key=lambda r: r["label_id"])
        if [r["label_id"] for r in rows] != list(range(len(rows))):
            raise ValueError("label ids must run from 0 without gaps")
        return cls(tuple(r["label"] for r in rows), tuple(r["topup_target"] for r in rows))

    def __len__(self) -> int:
        return len(self.labels)
