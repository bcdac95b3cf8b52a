"""All reference SQL statements by job name (DuckDB dialect, input tables as views)."""

from __future__ import annotations

from catfold.plans import corpus_sql, insights_sql, members_sql, posts_sql, scores_sql, weekly_sql
from catfold.streaming import jobs_sql as streaming_sql

ALL: dict[str, str] = {
    **weekly_sql.SQL,
    **posts_sql.SQL,
    **scores_sql.SQL,
    **members_sql.SQL,
    **corpus_sql.SQL,
    **insights_sql.SQL,
    **streaming_sql.SQL,
}
