"""Reference SQL (DuckDB dialect) for the account and profile jobs."""

from caselens.plans.comments_sql import COMMENT_ACTIVITY_SQL, COMMENT_SPINE_SQL


def severity_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN TRY_CAST(trim({col}) AS INTEGER) END"


def wide_sql(col: str) -> str:
    return (f"CASE {col} WHEN 'Not Filled' THEN 0 WHEN 'Low/Medium' THEN 1 WHEN 'Medium/Low' THEN 2 "
            f"WHEN 'Standard' THEN 3 WHEN 'P3 - Medium' THEN 4 WHEN 'High' THEN 5 WHEN 'Urgent' THEN 6 END")


def narrow_sql(col: str) -> str:
    return (f"CASE {col} WHEN 'Not Filled' THEN 0 WHEN 'Low/Medium' THEN 1 WHEN 'Medium/Low' THEN 1 "
            f"WHEN 'Standard' THEN 1 WHEN 'P3 - Medium' THEN 1 WHEN 'High' THEN 2 WHEN 'Urgent' THEN 3 END")


def history_scale_sql(col: str) -> str:
    return f"CASE {col} WHEN 'Low/Medium' THEN 1 WHEN 'High' THEN 2 WHEN 'Urgent' THEN 3 END"


ESC = "CASE WHEN has_escalated = 'Y' THEN 1 ELSE 0 END"


def closed_sql(scale) -> str:
    return f"""(SELECT id, account_id, created_at, closed_at, {ESC} AS esc, {scale('priority')} AS p,
  {severity_sql('severity_c')} AS s FROM support_cases WHERE is_closed)"""


ACCOUNT_RUNNING_HISTORY_SQL = f"""
SELECT id AS case_id, account_id, created_at AS case_created_at, esc AS has_escalated_val,
  count(*) OVER w AS n_case, CAST(sum(esc) OVER w AS BIGINT) AS n_escalated,
  CAST(sum(esc) OVER w AS DOUBLE) / count(*) OVER w AS prop_escalated,
  avg(p) OVER w AS avg_priority, avg(s) OVER w AS avg_severity
FROM {closed_sql(wide_sql)} c WINDOW w AS (PARTITION BY account_id ORDER BY created_at)
"""


def prior_sql(scale) -> str:
    closed = closed_sql(scale)
    return f"""
SELECT x.id AS case_id, x.account_id, x.created_at, x.closed_at, x.esc,
  count(y.id) AS n_case,
  CASE WHEN count(y.id) > 0 THEN CAST(sum(y.esc) AS BIGINT) END AS n_escalated,
  CASE WHEN count(y.id) > 0 THEN CAST(sum(y.esc) AS DOUBLE) / count(y.id) END AS prop_escalated,
  avg(y.p) AS avg_priority, avg(y.s) AS avg_severity
FROM {closed} x LEFT JOIN {closed} y
  ON y.account_id = x.account_id AND y.id <> x.id AND y.closed_at IS NOT NULL AND y.closed_at <= x.created_at
GROUP BY x.id, x.account_id, x.created_at, x.closed_at, x.esc
"""


ACCOUNT_PRIOR_HISTORY_SQL = f"""
SELECT case_id, n_case, n_escalated, prop_escalated, avg_priority AS account_avg_priority_up_to_case,
  avg_severity AS account_avg_severity_up_to_case
FROM ({prior_sql(narrow_sql)}) h
"""

ACCOUNT_PRIOR_HISTORY_LITERAL_SQL = f"""
SELECT id AS case_id, CAST(CASE WHEN hit THEN 1 ELSE 0 END AS BIGINT) AS n_case,
  CAST(CASE WHEN hit THEN esc END AS BIGINT) AS n_escalated,
  CASE WHEN hit THEN CAST(esc AS DOUBLE) END AS prop_escalated,
  CASE WHEN hit THEN CAST(p AS DOUBLE) END AS account_avg_priority_up_to_case,
  CASE WHEN hit THEN CAST(s AS DOUBLE) END AS account_avg_severity_up_to_case
FROM (SELECT *, coalesce(closed_at <= created_at, false) AS hit FROM {closed_sql(narrow_sql)} c) t
"""

ACCOUNT_CASE_STATS_SQL = f"""
SELECT account_id, count(*) AS n_case, CAST(sum(esc) AS BIGINT) AS n_escalated,
  CAST(sum(esc) AS DOUBLE) / count(*) AS prop_escalated, avg(p) AS avg_priority, avg(s) AS avg_severity
FROM {closed_sql(narrow_sql)} c GROUP BY account_id
"""

CASE_PROFILE_SQL = f"""
SELECT c.id AS case_id, {ESC} AS has_escalated_val, c.created_at AS case_created_at,
  c.closed_at AS case_closed_at, c.subject, c.case_number, c.product_c AS product_category, c.priority,
  {narrow_sql('c.priority')} AS priority_val, c.severity_c AS severity, a.name AS account_name,
  a.billing_country AS account_country, a.billing_country_code AS account_country_code, c.account_id
FROM support_cases c LEFT JOIN accounts a ON a.id = c.account_id
WHERE c.is_closed
"""

PROFILE_AT_COMMENT_SQL = f"""
SELECT s.comment_id, s.case_id, s.created_at, p.has_escalated_val, p.subject, p.case_number,
  p.product_category, p.account_id, p.account_name, p.account_country, p.account_country_code
FROM ({COMMENT_SPINE_SQL}) s LEFT JOIN ({CASE_PROFILE_SQL}) p ON p.case_id = s.case_id
"""

CASES_BY_COUNTRY_SQL = f"""
SELECT account_country, count(*) AS n_case FROM ({CASE_PROFILE_SQL}) p GROUP BY account_country
"""

FOCUS_LIST = """('United States of America (the)', 'Germany', 'Brazil',
  'United Kingdom of Great Britain and Northern Ireland (the)', 'Netherlands (the)', 'Sweden', 'India',
  'Australia', 'Canada', 'South Africa', 'Denmark')"""

CASES_IN_FOCUS_COUNTRIES_SQL = f"""
SELECT * FROM ({CASE_PROFILE_SQL}) p WHERE account_country IN {FOCUS_LIST}
"""


def _history_at_comment(history: str) -> str:
    return f"""
SELECT a.id, a.parent_id, a.created_at, h.esc AS has_escalated_val, h.n_escalated, h.n_case,
  h.prop_escalated, h.avg_priority, h.avg_severity, h.account_id, h.closed_at AS case_analyze_close_at
FROM ({COMMENT_ACTIVITY_SQL}) a LEFT JOIN ({history}) h
  ON h.case_id = a.parent_id AND a.created_at >= h.created_at
"""


ACCOUNT_HISTORY_AT_COMMENT_SQL = _history_at_comment(f"""
SELECT r.*, c.closed_at, r.has_escalated_val AS esc, r.case_created_at AS created_at
FROM ({ACCOUNT_RUNNING_HISTORY_SQL}) r JOIN support_cases c ON c.id = r.case_id
""")

ACCOUNT_HISTORY_AT_COMMENT_INTENDED_SQL = _history_at_comment(prior_sql(wide_sql))

ESCALATION_RATE_BY_PRODUCT_SQL = f"""
SELECT product_c AS product_category, CAST(date_trunc('month', closed_at) AS DATE) AS close_month,
  count(*) AS n_case, CAST(sum({ESC}) AS BIGINT) AS n_escalated,
  CAST(sum({ESC}) AS DOUBLE) / count(*) AS prop_escalated
FROM support_cases WHERE is_closed GROUP BY ALL
"""
