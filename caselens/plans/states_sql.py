"""Reference SQL (DuckDB dialect) for the severity/priority timeline jobs."""

from caselens.plans.accounts_sql import history_scale_sql, narrow_sql, severity_sql
from caselens.plans.comments_sql import COMMENT_SPINE_SQL
from caselens.plans.defects_sql import SPINE

CHANGES = f"""(
  SELECT * FROM (
    SELECT id, case_id, created_at, created_date,
      CASE WHEN field = 'Severity__c' THEN {severity_sql('new_value')} END AS severity,
      CASE WHEN field = 'Priority' THEN {history_scale_sql('new_value')} END AS priority,
      CASE WHEN field = 'Severity__c' THEN {severity_sql('old_value')} END AS old_severity,
      CASE WHEN field = 'Priority' THEN {history_scale_sql('old_value')} END AS old_priority
    FROM (SELECT DISTINCT * FROM case_history) h WHERE field IN ('Severity__c', 'Priority')
  ) WHERE severity IS NOT NULL OR priority IS NOT NULL
)"""

STATE_CHANGES_SQL = f"SELECT id, case_id, created_at, created_date, severity, priority FROM {CHANGES} c"

STATE_TRANSITIONS_SQL = f"""
SELECT id, case_id, created_at, severity, old_severity, priority, old_priority,
  CASE WHEN old_severity IS NOT NULL AND severity IS NOT NULL AND old_severity <> severity THEN 1 ELSE 0 END
    AS severity_diff,
  CASE WHEN old_priority IS NOT NULL AND priority IS NOT NULL AND old_priority <> priority THEN 1 ELSE 0 END
    AS priority_diff
FROM {CHANGES} c
"""

SNAPSHOT_STATE_SQL = f"""
SELECT id AS case_id, {severity_sql('severity_c')} AS severity, {narrow_sql('priority')} AS priority, created_at
FROM support_cases WHERE is_closed
"""

EARLIEST_LOGGED_STATE_SQL = f"""
SELECT case_id,
  arg_min(old_severity, (created_at, old_severity)) FILTER (WHERE old_severity IS NOT NULL) AS severity,
  arg_min(old_priority, (created_at, old_priority)) FILTER (WHERE old_priority IS NOT NULL) AS priority,
  min(created_at) AS first_change_at
FROM {CHANGES} c GROUP BY case_id
"""

NTH_OLD_SEVERITY_SQL = f"""
WITH o AS (
  SELECT case_id, old_severity,
    row_number() OVER (PARTITION BY case_id ORDER BY created_at, old_severity) AS pos
  FROM {CHANGES} c WHERE old_severity IS NOT NULL
)
SELECT k.case_id, o.old_severity AS nth_old_severity, k.n AS n_old_severity
FROM (SELECT case_id, count(old_severity) AS n FROM {CHANGES} c GROUP BY case_id) k
LEFT JOIN o ON o.case_id = k.case_id AND o.pos = 1
"""

INITIAL_STATE_SQL = f"""
SELECT s.case_id, coalesce(h.severity, s.severity) AS severity, coalesce(h.priority, s.priority) AS priority,
  s.severity AS wrong_severity, s.priority AS wrong_priority,
  CASE WHEN h.severity IS NOT NULL AND s.severity IS NOT NULL AND h.severity <> s.severity THEN 1 ELSE 0 END
    AS severity_diff,
  s.created_at
FROM ({SNAPSHOT_STATE_SQL}) s LEFT JOIN ({EARLIEST_LOGGED_STATE_SQL}) h ON h.case_id = s.case_id
"""


def _timeline(initial: str) -> str:
    return f"""
SELECT case_id, created_at, priority, severity, min(src) AS src FROM (
  SELECT case_id, created_at, priority, severity, 0 AS src FROM ({initial}) i
  UNION ALL
  SELECT case_id, created_at, priority, severity, 1 AS src FROM {CHANGES} c
) GROUP BY case_id, created_at, priority, severity
"""


STATE_TIMELINE_SQL = _timeline(INITIAL_STATE_SQL)
STATE_TIMELINE_LITERAL_SQL = _timeline(SNAPSHOT_STATE_SQL)


def _filled(timeline: str, partition: str, order: str) -> str:
    return f"""
SELECT case_id, created_at, src, priority AS raw_priority, severity AS raw_severity,
  last_value(priority IGNORE NULLS) OVER w AS priority, last_value(severity IGNORE NULLS) OVER w AS severity
FROM ({timeline}) t
WINDOW w AS ({partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


FILL_ORDER = ("created_at ASC NULLS FIRST, src ASC NULLS FIRST, priority ASC NULLS FIRST, "
              "severity ASC NULLS FIRST")
GLOBAL_ORDER = ("created_at ASC NULLS FIRST, case_id ASC NULLS FIRST, src ASC NULLS FIRST, "
                "priority ASC NULLS FIRST, severity ASC NULLS FIRST")

FILLED_TIMELINE_SQL = _filled(STATE_TIMELINE_SQL, "PARTITION BY case_id", FILL_ORDER)
FILLED_TIMELINE_GLOBAL_SQL = _filled(STATE_TIMELINE_SQL, "", GLOBAL_ORDER)
FILLED_TIMELINE_GLOBAL_LITERAL = _filled(STATE_TIMELINE_LITERAL_SQL, "", GLOBAL_ORDER)


def _state_features(spine: str, events: str, order: str) -> str:
    """All events at or before each spine row; latest = last non-NULL in ``order``."""
    return f"""
WITH m AS (
  SELECT s.comment_id, s.case_id, s.created_at, e.created_at AS et, e.severity, e.priority,
    last_value(e.severity IGNORE NULLS) OVER w AS ls, last_value(e.priority IGNORE NULLS) OVER w AS lp,
    row_number() OVER w AS rn, count(*) OVER (PARTITION BY s.comment_id) AS n
  FROM ({spine}) s LEFT JOIN ({events}) e ON e.case_id = s.case_id AND e.created_at <= s.created_at
  WINDOW w AS (PARTITION BY s.comment_id ORDER BY {order}
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT comment_id, case_id, created_at, max(et) AS serverity_priority_aggregate_created_at,
  max(severity) AS severity_max_up_to_comment, avg(severity) AS severity_avg_up_to_comment,
  count(severity) AS severity_count_up_to_comment, any_value(ls) AS severity_latest_up_to_comment,
  max(priority) AS priority_max_up_to_comment, avg(priority) AS priority_avg_up_to_comment,
  count(priority) AS priority_count_up_to_comment, any_value(lp) AS priority_latest_up_to_comment
FROM m GROUP BY comment_id, case_id, created_at
"""


def _newest_only(spine: str, events: str, within: str) -> str:
    """Only events at the newest matching time; latest = last row of that time in ``within``."""
    return f"""
WITH m AS (
  SELECT s.comment_id, s.case_id, s.created_at, e.created_at AS et, e.severity, e.priority,
    max(e.created_at) OVER (PARTITION BY s.comment_id) AS newest
  FROM ({spine}) s LEFT JOIN ({events}) e ON e.case_id = s.case_id AND e.created_at <= s.created_at
), k AS (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY {within}) AS rn,
    count(*) OVER (PARTITION BY comment_id) AS n
  FROM m WHERE et IS NULL OR et = newest
)
SELECT comment_id, case_id, created_at, created_at AS serverity_priority_aggregate_created_at,
  max(severity) AS severity_max_up_to_comment, avg(severity) AS severity_avg_up_to_comment,
  count(severity) AS severity_count_up_to_comment,
  any_value(severity) FILTER (WHERE rn = n AND et IS NOT NULL) AS severity_latest_up_to_comment,
  max(priority) AS priority_max_up_to_comment, avg(priority) AS priority_avg_up_to_comment,
  count(priority) AS priority_count_up_to_comment,
  any_value(priority) FILTER (WHERE rn = n AND et IS NOT NULL) AS priority_latest_up_to_comment
FROM k GROUP BY comment_id, case_id, created_at
"""


STATE_FEATURES_SQL = _state_features(
    f"SELECT * FROM {SPINE} s0", STATE_CHANGES_SQL,
    "e.created_at ASC NULLS FIRST, e.priority ASC NULLS FIRST, e.severity ASC NULLS FIRST",
)

STATE_FEATURES_LITERAL_SQL = _newest_only(
    f"SELECT * FROM {SPINE} s0", STATE_CHANGES_SQL, "priority ASC NULLS FIRST, severity ASC NULLS FIRST"
)

CLOSE_SPINE = f"SELECT comment_id, case_id, created_at FROM ({COMMENT_SPINE_SQL}) s1"

TIMELINE_FEATURES_SQL = _state_features(
    CLOSE_SPINE, FILLED_TIMELINE_SQL,
    "e.created_at ASC NULLS FIRST, e.src ASC NULLS FIRST, e.raw_priority ASC NULLS FIRST, "
    "e.raw_severity ASC NULLS FIRST",
)


def _newest_only_filled(spine: str, events: str) -> str:
    return f"""
WITH m AS (
  SELECT s.comment_id, s.case_id, s.created_at, e.created_at AS et, e.severity, e.priority, e.src,
    e.raw_priority, e.raw_severity, max(e.created_at) OVER (PARTITION BY s.comment_id) AS newest
  FROM ({spine}) s LEFT JOIN ({events}) e ON e.case_id = s.case_id AND e.created_at <= s.created_at
), k AS (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY src ASC NULLS FIRST,
    raw_priority ASC NULLS FIRST, raw_severity ASC NULLS FIRST) AS rn,
    count(*) OVER (PARTITION BY comment_id) AS n
  FROM m WHERE et IS NULL OR et = newest
)
SELECT comment_id, case_id, created_at, created_at AS serverity_priority_aggregate_created_at,
  max(severity) AS severity_max_up_to_comment, avg(severity) AS severity_avg_up_to_comment,
  count(severity) AS severity_count_up_to_comment,
  any_value(severity) FILTER (WHERE rn = n AND et IS NOT NULL) AS severity_latest_up_to_comment,
  max(priority) AS priority_max_up_to_comment, avg(priority) AS priority_avg_up_to_comment,
  count(priority) AS priority_count_up_to_comment,
  any_value(priority) FILTER (WHERE rn = n AND et IS NOT NULL) AS priority_latest_up_to_comment
FROM k GROUP BY comment_id, case_id, created_at
"""


TIMELINE_FEATURES_LITERAL_SQL = _newest_only_filled(CLOSE_SPINE, FILLED_TIMELINE_GLOBAL_LITERAL)

PREVIOUS_SEVERITY_SQL = f"""
SELECT id, case_id, created_at, severity,
  last_value(severity IGNORE NULLS) OVER (PARTITION BY case_id ORDER BY created_at ASC NULLS FIRST,
    priority ASC NULLS FIRST, severity ASC NULLS FIRST, id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_severity
FROM {CHANGES} c
"""

CASES_WITHOUT_HISTORY_SQL = f"""
SELECT id AS case_id, created_at AS case_created_at FROM support_cases
WHERE is_closed AND id NOT IN (SELECT case_id FROM {CHANGES} c)
"""

PRIORITY_SCALE_CODES_SQL = f"""
SELECT id AS case_id, priority,
  CASE priority WHEN 'Not Filled' THEN 0 WHEN 'Low/Medium' THEN 1 WHEN 'Medium/Low' THEN 2 WHEN 'Standard' THEN 3
    WHEN 'P3 - Medium' THEN 4 WHEN 'High' THEN 5 WHEN 'Urgent' THEN 6 END AS priority_wide,
  {narrow_sql('priority')} AS priority_narrow, {history_scale_sql('priority')} AS priority_history
FROM support_cases
"""

GLOBAL_LATEST_CHANGE_SQL = f"""
WITH s AS (SELECT * FROM {SPINE} s0),
l AS (SELECT s.*, (SELECT max(c.created_at) FROM {CHANGES} c WHERE c.created_at <= s.created_at) AS latest_change_at
      FROM s)
SELECT l.comment_id, l.case_id, l.created_at, l.latest_change_at,
  (SELECT count(*) FROM {CHANGES} c WHERE c.case_id = l.case_id AND c.created_at = l.latest_change_at)
    AS n_own_changes_at_latest
FROM l
"""

FIRST_CHANGE_TIME_SQL = f"""
SELECT case_id, min(created_at) AS first_change_at, count(*) AS n_changes FROM {CHANGES} c GROUP BY case_id
"""

MOST_CHANGED_CASE = f"""(SELECT case_id FROM {CHANGES} c GROUP BY case_id ORDER BY count(*) DESC, case_id LIMIT 1)"""

CASE_STATE_LOOKUP_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY created_at ASC NULLS FIRST, src ASC NULLS FIRST,
  raw_priority ASC NULLS FIRST, raw_severity ASC NULLS FIRST) AS INTEGER) AS seq
FROM ({FILLED_TIMELINE_SQL}) f WHERE case_id = {MOST_CHANGED_CASE}
"""
