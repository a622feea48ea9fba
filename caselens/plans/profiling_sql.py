"""Reference SQL (DuckDB dialect) for the cleaning loads and table profiles."""

from caselens.plans.states_sql import CHANGES
from caselens.sources.schemas import SCHEMAS

INGEST_CASE_COMMENTS_SQL = """
SELECT DISTINCT c.* FROM case_comments c WHERE c.parent_id IN (SELECT id FROM support_cases)
"""

INGEST_CASE_HISTORY_SQL = """
SELECT DISTINCT h.* FROM case_history h WHERE h.case_id IN (SELECT id FROM support_cases)
"""

INGEST_CASE_DEFECTS_SQL = """
SELECT d.* FROM case_defects d WHERE d.case_c IN (SELECT id FROM support_cases) AND d.created_at IS NOT NULL
"""

INGEST_SUPPORT_CASES_SQL = """
SELECT c.*, c.account_id IN (SELECT id FROM accounts) IS TRUE AS account_known,
  coalesce((c.is_closed AND c.closed_at IS NULL) OR (NOT c.is_closed AND c.closed_at IS NOT NULL)
    OR c.closed_at < c.created_at, false) AS close_conflict
FROM support_cases c
"""


def _per_column(template: str) -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        for field in schema.fieldNames():
            parts.append(template.format(table=table, column=field))
    return "\nUNION ALL\n".join(parts)


TABLE_ROW_COUNTS_SQL = _per_column(
    "SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
    'count("{column}") AS n_non_null FROM {table}'
)

COLUMN_FILL_RATES_SQL = _per_column(
    "SELECT '{table}' AS table_name, '{column}' AS column_name, "
    'CAST(count("{column}") AS DOUBLE) / count(*) AS fill_rate FROM {table}'
)

KEY_COLUMNS = [
    ("accounts", "id"), ("support_cases", "id"), ("support_cases", "account_id"), ("case_comments", "id"),
    ("case_comments", "parent_id"), ("case_defects", "id"), ("case_defects", "case_c"), ("case_history", "id"),
    ("case_history", "case_id"),
]

DISTINCT_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM {t}"
    for t, c in KEY_COLUMNS
)

KEY_FANOUT_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_ids,
  count(*) FILTER (WHERE n > 1) AS n_repeated_ids, count(*) FILTER (WHERE v > 1) AS n_conflicting_ids
FROM (SELECT id, sum(k) AS n, count(*) AS v FROM (SELECT *, count(*) AS k FROM {t} GROUP BY ALL) g GROUP BY id) i"""
    for t in SCHEMAS
)

ORPHANS = [
    ("case_comments", "parent_id", "support_cases"), ("case_defects", "case_c", "support_cases"),
    ("case_history", "case_id", "support_cases"), ("support_cases", "account_id", "accounts"),
]

ORPHAN_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, 'null_parent' AS reason, count(*) AS n_rows FROM (SELECT DISTINCT * FROM {t}) x
  WHERE {c} IS NULL
UNION ALL
SELECT '{t}', 'unknown_parent', count(*) FROM (SELECT DISTINCT * FROM {t}) x
  WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p})"""
    for t, c, p in ORPHANS
)

KEY_COVERAGE_SQL = f"""
WITH a AS (SELECT DISTINCT parent_id AS k FROM case_comments WHERE is_published AND parent_id IS NOT NULL),
b AS (SELECT DISTINCT case_id AS k FROM {CHANGES} c)
SELECT (SELECT count(*) FROM a) AS n_cases_with_comments, (SELECT count(*) FROM b) AS n_cases_with_changes,
  (SELECT count(*) FROM a JOIN b USING (k)) AS n_cases_in_both
"""

_REFERENCES = {
    "support_cases": "account_id", "case_comments": "parent_id", "case_defects": "case_c", "case_history": "case_id", "case_escalations": "case_id",
}
HOT_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value, count(*) AS n_rows, "
    f"count(*) / (SELECT count(*) FROM {table}) AS share FROM {table} GROUP BY {column} HAVING share >= 0.01"
    for table, column in _REFERENCES.items()
)
