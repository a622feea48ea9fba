"""Reference SQL (DuckDB dialect) for the defect jobs, written as range joins."""

SPINE = """(SELECT DISTINCT id AS comment_id, parent_id AS case_id, created_at
  FROM case_comments WHERE is_published AND parent_id IS NOT NULL)"""
DEFECTS = "(SELECT * FROM case_defects WHERE case_c IS NOT NULL AND created_at IS NOT NULL)"

DEFECT_FEATURES_SQL = f"""
SELECT c.comment_id, c.case_id, c.created_at,
  max(d.created_at) AS associated_jira_aggregate_created_at,
  count(d.id) AS n_jira_tickets_up_to_comment,
  max(d.bug_weight_c) AS bug_weight_max_up_to_comment,
  avg(d.bug_weight_c) AS bug_weight_avg_up_to_comment
FROM {SPINE} c LEFT JOIN {DEFECTS} d ON d.case_c = c.case_id AND d.created_at <= c.created_at
GROUP BY c.comment_id, c.case_id, c.created_at
"""

DEFECT_FEATURES_LITERAL_SQL = f"""
WITH m AS (
  SELECT c.comment_id, c.case_id, c.created_at, d.id AS defect_id, d.created_at AS dt, d.bug_weight_c,
    max(d.created_at) OVER (PARTITION BY c.comment_id) AS newest
  FROM {SPINE} c LEFT JOIN {DEFECTS} d ON d.case_c = c.case_id AND d.created_at <= c.created_at
)
SELECT comment_id, case_id, created_at, created_at AS associated_jira_aggregate_created_at,
  count(defect_id) FILTER (WHERE dt = newest) AS n_jira_tickets_up_to_comment,
  max(bug_weight_c) FILTER (WHERE dt = newest) AS bug_weight_max_up_to_comment,
  avg(bug_weight_c) FILTER (WHERE dt = newest) AS bug_weight_avg_up_to_comment
FROM m GROUP BY comment_id, case_id, created_at
"""

LATEST_DEFECT_PER_COMMENT_SQL = f"""
SELECT comment_id, case_id, created_at, defect_id, defect_created_at, bug_weight_c FROM (
  SELECT c.comment_id, c.case_id, c.created_at, d.id AS defect_id, d.created_at AS defect_created_at,
    d.bug_weight_c,
    row_number() OVER (PARTITION BY c.comment_id ORDER BY d.created_at DESC NULLS LAST, d.id DESC) AS rn
  FROM {SPINE} c LEFT JOIN {DEFECTS} d ON d.case_c = c.case_id AND d.created_at <= c.created_at
) WHERE rn = 1
"""

RUNNING_MAX_DEFECT_WEIGHT_SQL = f"""
SELECT id AS defect_id, case_c AS case_id, created_at, bug_weight_c,
  max(bug_weight_c) OVER (PARTITION BY case_c ORDER BY created_at) AS running_max_weight
FROM {DEFECTS} d
"""
