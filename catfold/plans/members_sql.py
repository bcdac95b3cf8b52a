"""Reference SQL (DuckDB) of the member jobs."""

from __future__ import annotations

from catfold.plans.sqltext import normalize_handle
from catfold.plans.weekly_sql import FIRST_MEMBER

MEMBER_DIRECTORY = """
SELECT DISTINCT m.user_id, s.member_uid, m.add1 FROM members m
LEFT JOIN seller_stats s ON s.user_id = m.user_id
WHERE m.add1 IS NOT NULL AND m.add1 <> ''
"""

NORMALIZED_MEMBER_HANDLES = f"SELECT uid, add1, {normalize_handle('add1')} AS handle FROM members"

MEMBER_LOOKUP = f"""
SELECT a.acnt_id, a.acnt_nm, coalesce(m.uid, 0) AS member_uid,
       CASE WHEN m.uid IS NULL THEN 'n' ELSE m.add1_connected END AS is_connected
FROM account_categories a LEFT JOIN ({FIRST_MEMBER}) m ON m.add1 = a.acnt_nm
"""

SQL = {
    "member_directory": MEMBER_DIRECTORY,
    "normalized_member_handles": NORMALIZED_MEMBER_HANDLES,
    "member_lookup": MEMBER_LOOKUP,
}
