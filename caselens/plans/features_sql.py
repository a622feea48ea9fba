"""Reference SQL (DuckDB dialect) for the feature tables.

The feature tables are written as the join of their blocks, each block as
plain range joins over the raw tables, so the reference shares no technique
with the Spark jobs.
"""

from caselens.plans.accounts_sql import (
    ACCOUNT_HISTORY_AT_COMMENT_INTENDED_SQL,
    ACCOUNT_HISTORY_AT_COMMENT_SQL,
    CASE_PROFILE_SQL,
    FOCUS_LIST,
)
from caselens.plans.comments_sql import COMMENT_ACTIVITY_SQL, COMMENT_SPINE_SQL
from caselens.plans.defects_sql import DEFECT_FEATURES_LITERAL_SQL, DEFECT_FEATURES_SQL, DEFECTS
from caselens.plans.states_sql import (
    STATE_FEATURES_LITERAL_SQL,
    STATE_FEATURES_SQL,
    TIMELINE_FEATURES_LITERAL_SQL,
    TIMELINE_FEATURES_SQL,
)

CLOSE_START_LITERAL = "TIMESTAMP '2023-06-01 00:00:00'"
CLOSE_END_LITERAL = "TIMESTAMP '2023-07-31 00:00:00'"

STATE = """t.serverity_priority_aggregate_created_at, t.severity_max_up_to_comment, t.severity_avg_up_to_comment,
  t.severity_count_up_to_comment, t.severity_latest_up_to_comment, t.priority_max_up_to_comment,
  t.priority_avg_up_to_comment, t.priority_count_up_to_comment, t.priority_latest_up_to_comment"""
DEFECT = """d.associated_jira_aggregate_created_at, d.n_jira_tickets_up_to_comment,
  d.bug_weight_max_up_to_comment, d.bug_weight_avg_up_to_comment"""


def with_close_range(sql: str, start: str, end: str) -> str:
    """The same query for another close-time range (timestamps as ``YYYY-MM-DD HH:MM:SS``)."""
    return sql.replace(CLOSE_START_LITERAL, f"TIMESTAMP '{start}'").replace(CLOSE_END_LITERAL, f"TIMESTAMP '{end}'")


def _spine_defects(spine: str, literal: bool) -> str:
    """Defect features evaluated at every row of ``spine`` (comment_id, case_id, created_at)."""
    if literal:
        return f"""
SELECT comment_id, created_at AS associated_jira_aggregate_created_at,
  count(defect_id) FILTER (WHERE dt = newest) AS n_jira_tickets_up_to_comment,
  max(bug_weight_c) FILTER (WHERE dt = newest) AS bug_weight_max_up_to_comment,
  avg(bug_weight_c) FILTER (WHERE dt = newest) AS bug_weight_avg_up_to_comment
FROM (
  SELECT s.comment_id, s.created_at, e.id AS defect_id, e.created_at AS dt, e.bug_weight_c,
    max(e.created_at) OVER (PARTITION BY s.comment_id) AS newest
  FROM ({spine}) s LEFT JOIN {DEFECTS} e ON e.case_c = s.case_id AND e.created_at <= s.created_at
) m GROUP BY comment_id, created_at
"""
    return f"""
SELECT s.comment_id, max(e.created_at) AS associated_jira_aggregate_created_at,
  count(e.id) AS n_jira_tickets_up_to_comment, max(e.bug_weight_c) AS bug_weight_max_up_to_comment,
  avg(e.bug_weight_c) AS bug_weight_avg_up_to_comment
FROM ({spine}) s LEFT JOIN {DEFECTS} e ON e.case_c = s.case_id AND e.created_at <= s.created_at
GROUP BY s.comment_id
"""


def _close_date(literal: bool, where: str = "") -> str:
    spine = COMMENT_SPINE_SQL
    state = TIMELINE_FEATURES_LITERAL_SQL if literal else TIMELINE_FEATURES_SQL
    return f"""
WITH s AS ({spine}), p AS ({CASE_PROFILE_SQL}),
d AS ({_spine_defects("SELECT comment_id, case_id, created_at FROM s", literal)}),
t AS ({state})
SELECT s.comment_id, s.case_id, s.created_at, s.comment_body, s.customer_comment_boo, s.n_comment,
  s.n_customer_comment, s.n_support_comment, s.case_closed_at, s.case_created_at, p.has_escalated_val,
  p.account_id, p.case_number, p.subject, p.product_category, p.account_name, p.account_country,
  p.account_country_code, {DEFECT}, {STATE}
FROM s JOIN p ON p.case_id = s.case_id
LEFT JOIN d ON d.comment_id = s.comment_id
LEFT JOIN t ON t.comment_id = s.comment_id
{where}
"""


FEATURES_BY_CLOSE_DATE_SQL = _close_date(False)
FEATURES_BY_CLOSE_DATE_LITERAL_SQL = _close_date(True)
FEATURES_IN_FOCUS_COUNTRIES_SQL = _close_date(False, f"WHERE p.account_country IN {FOCUS_LIST}")

# The backfill covers two years of close months; every row depends only on
# its own case, so it equals the table over the whole range.
FEATURES_BACKFILL_BY_MONTH_SQL = f"""
SELECT *, CAST(date_trunc('month', case_closed_at) AS DATE) AS close_month
FROM ({with_close_range(FEATURES_BY_CLOSE_DATE_SQL, '2022-01-01 00:00:00', '2024-01-01 00:00:00')}) f
"""

LABEL_BALANCE_BY_CLOSE_MONTH_SQL = f"""
SELECT close_month, count(*) AS n_rows, CAST(sum(has_escalated_val) AS BIGINT) AS n_escalated_rows,
  sum(has_escalated_val) / count(*) AS prop_escalated_rows,
  count(DISTINCT case_id) AS n_case,
  count(DISTINCT case_id) FILTER (WHERE has_escalated_val = 1) AS n_escalated_case,
  (count(DISTINCT case_id) FILTER (WHERE has_escalated_val = 1)) / count(DISTINCT case_id) AS prop_escalated_case
FROM (
  SELECT *, CAST(date_trunc('month', case_closed_at) AS DATE) AS close_month
  FROM ({with_close_range(FEATURES_BY_CLOSE_DATE_SQL, "0001-01-01 00:00:00", "9999-12-31 00:00:00")}) r
) b GROUP BY close_month
"""


def _comment_date(literal: bool) -> str:
    history = ACCOUNT_HISTORY_AT_COMMENT_SQL if literal else ACCOUNT_HISTORY_AT_COMMENT_INTENDED_SQL
    defects = DEFECT_FEATURES_LITERAL_SQL if literal else DEFECT_FEATURES_SQL
    state = STATE_FEATURES_LITERAL_SQL if literal else STATE_FEATURES_SQL
    return f"""
WITH a AS ({COMMENT_ACTIVITY_SQL}), h AS ({history}), d AS ({defects}), t AS ({state})
SELECT a.id, a.parent_id, a.created_at, a.created_date, a.comment_body, a.is_published,
  a.customer_comment_boo, a.n_comment, a.n_customer_comment, a.n_support_comment,
  h.case_analyze_close_at, h.has_escalated_val, h.n_escalated, h.n_case, h.prop_escalated, h.avg_priority,
  h.avg_severity, h.account_id, {DEFECT}, {STATE}
FROM a JOIN h ON h.id = a.id
LEFT JOIN d ON d.comment_id = a.id
LEFT JOIN t ON t.comment_id = a.id
WHERE h.has_escalated_val IS NOT NULL
"""


FEATURES_BY_COMMENT_DATE_SQL = _comment_date(False)
FEATURES_BY_COMMENT_DATE_LITERAL_SQL = _comment_date(True)

FEATURE_BLOCK_CHECKS_SQL = f"""
WITH s AS ({COMMENT_SPINE_SQL}), p AS ({CASE_PROFILE_SQL})
SELECT 'spine' AS block, count(*) AS n_rows, count(DISTINCT comment_id) AS n_ids FROM s
UNION ALL
SELECT 'profile', count(*), count(DISTINCT s.comment_id) FROM s LEFT JOIN p ON p.case_id = s.case_id
UNION ALL
SELECT 'defects', count(*), count(DISTINCT comment_id)
FROM ({_spine_defects("SELECT comment_id, case_id, created_at FROM s", False)}) d
UNION ALL
SELECT 'state', count(*), count(DISTINCT comment_id) FROM ({TIMELINE_FEATURES_SQL}) t
UNION ALL
SELECT 'result', count(*), count(DISTINCT comment_id) FROM ({FEATURES_BY_CLOSE_DATE_SQL}) f
"""
