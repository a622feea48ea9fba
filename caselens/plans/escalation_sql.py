"""Reference SQL (DuckDB dialect) for the escalation jobs."""

from caselens.plans.escalation import NUMBERS, OPEN_CASE_COLUMNS
from caselens.plans.features_sql import FEATURES_BY_CLOSE_DATE_SQL, with_close_range
from caselens.plans.states_sql import FILLED_TIMELINE_SQL

FIRST_ESCALATIONS = "SELECT case_id, min(escalated_at) AS first_escalated_at FROM case_escalations GROUP BY case_id"

FEATURES_UNTIL_ESCALATION_SQL = f"""
SELECT f.*, e.first_escalated_at, date_diff('microsecond', f.created_at, e.first_escalated_at) / 3600000000.0 AS hours_to_escalation
FROM ({FEATURES_BY_CLOSE_DATE_SQL}) f LEFT JOIN ({FIRST_ESCALATIONS}) e ON e.case_id = f.case_id
WHERE e.first_escalated_at IS NULL OR f.created_at < e.first_escalated_at
"""

OPEN_CASE_FEATURES_SQL = f"""
WITH support_cases AS (
  SELECT * REPLACE (true AS is_closed, TIMESTAMP '2023-06-15 00:00:00' AS closed_at) FROM main.support_cases WHERE NOT is_closed
)
SELECT {", ".join(OPEN_CASE_COLUMNS)} FROM ({FEATURES_BY_CLOSE_DATE_SQL}) f WHERE comment_id <> case_id
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY created_at DESC, comment_id DESC) = 1
"""

ESCALATION_TERMS_SQL = f"""
WITH written AS (
  SELECT c.parent_id AS case_id, s.has_escalated IS NOT DISTINCT FROM 'Y' AS escalated,
    translate(c.comment_body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM case_comments c JOIN support_cases s ON s.id = c.parent_id AND s.is_closed
  LEFT JOIN ({FIRST_ESCALATIONS}) e ON e.case_id = s.id
  WHERE c.is_published AND (e.first_escalated_at IS NULL OR c.created_at < e.first_escalated_at)
), used AS (SELECT DISTINCT case_id, escalated, unnest(regexp_extract_all(body, '[a-z0-9]+')) AS term FROM written),
overall AS (SELECT avg(CAST(escalated AS INT)) AS rate FROM (SELECT DISTINCT case_id, escalated FROM written) w)
SELECT term, count(*) AS n_cases, count(*) FILTER (WHERE escalated) AS n_escalated,
  count(*) FILTER (WHERE escalated) / count(*) AS escalation_rate,
  count(*) FILTER (WHERE escalated) / count(*) / nullif(any_value(rate), 0) AS lift
FROM used, overall GROUP BY term
"""

_FIGURES = " UNION ALL ".join(
    f"SELECT close_month, '{c}' AS column_name, count(*) AS n_rows, count({c}) / count(*) AS fill_rate, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, min({c}) < max({c}) AS varies FROM f GROUP BY close_month"
    for c in NUMBERS
)
FEATURE_DRIFT_BY_MONTH_SQL = f"""
WITH f AS MATERIALIZED (
  SELECT *, CAST(date_trunc('month', case_closed_at) AS DATE) AS close_month
  FROM ({with_close_range(FEATURES_BY_CLOSE_DATE_SQL, "0001-01-01 00:00:00", "9999-12-31 00:00:00")}) r
), figures AS ({_FIGURES})
SELECT close_month, column_name, n_rows, fill_rate, mean, stddev,
  CASE WHEN lag(varies) OVER w THEN (mean - lag(mean) OVER w) / lag(stddev) OVER w END AS mean_shift
FROM figures WINDOW w AS (PARTITION BY column_name ORDER BY close_month)
"""

ACCOUNT_OPEN_CASE_LOAD_SQL = f"""
WITH c AS (
  SELECT id, coalesce(account_id, 'alone ' || id) AS account, account_id, created_at, first_escalated_at,
    CASE WHEN is_closed THEN coalesce(closed_at, created_at) ELSE TIMESTAMP '9999-01-01' END AS until
  FROM support_cases LEFT JOIN ({FIRST_ESCALATIONS}) e ON e.case_id = id
), at_opening AS (
  SELECT x.id, count(*) FILTER (WHERE y.id <> x.id) AS n_open, count(*) AS n_all,
    count(*) FILTER (WHERE y.id <> x.id AND y.first_escalated_at <= x.created_at) AS n_open_escalated
  FROM c x JOIN c y ON y.account = x.account AND y.created_at <= x.created_at AND y.until > x.created_at GROUP BY 1
)
SELECT c.id AS case_id, account_id, created_at, coalesce(n_open, 0) AS n_open, coalesce(n_open_escalated, 0) AS n_open_escalated,
  coalesce(max(n_all) OVER (PARTITION BY account ORDER BY created_at), 0) AS n_open_peak
FROM c LEFT JOIN at_opening USING (id)
"""

_CLOSED_ALWAYS = with_close_range(FEATURES_BY_CLOSE_DATE_SQL, "0001-01-01 00:00:00", "9999-12-31 00:00:00")
_NEWEST = "t.created_at DESC, t.src DESC, t.raw_priority DESC NULLS LAST, t.raw_severity DESC NULLS LAST"
RECENT_STATE_VALUES_SQL = f"""
WITH t AS ({FILLED_TIMELINE_SQL})
SELECT f.comment_id, f.case_id, f.created_at,
  coalesce((list(t.raw_severity ORDER BY {_NEWEST}) FILTER (WHERE t.raw_severity IS NOT NULL))[1:5], []) AS recent_severities,
  coalesce((list(t.raw_priority ORDER BY {_NEWEST}) FILTER (WHERE t.raw_priority IS NOT NULL))[1:5], []) AS recent_priorities
FROM ({_CLOSED_ALWAYS}) f LEFT JOIN t ON t.case_id = f.case_id AND t.created_at <= f.created_at
GROUP BY 1, 2, 3
"""

ESCALATION_PATHS_SQL = f"""
WITH t AS (
  SELECT f.*, coalesce(CAST(f.severity AS VARCHAR), '-') || '/' || coalesce(CAST(f.priority AS VARCHAR), '-') AS state, s.has_escalated
  FROM ({FILLED_TIMELINE_SQL}) f JOIN support_cases s ON s.id = f.case_id AND s.is_closed
  LEFT JOIN ({FIRST_ESCALATIONS}) e ON e.case_id = f.case_id
  WHERE e.first_escalated_at IS NULL OR f.created_at < e.first_escalated_at
), last AS (
  SELECT * FROM t QUALIFY row_number() OVER (
    PARTITION BY case_id, created_at ORDER BY src DESC, raw_priority DESC NULLS LAST, raw_severity DESC NULLS LAST) = 1
), changed AS (
  SELECT * FROM last QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY case_id ORDER BY created_at)
), paths AS (
  SELECT case_id, has_escalated, lag(state) OVER w || ' > ' || state AS two,
    lag(state, 2) OVER w || ' > ' || lag(state) OVER w || ' > ' || state AS three
  FROM changed WINDOW w AS (PARTITION BY case_id ORDER BY created_at)
), had AS (
  SELECT case_id, has_escalated, two AS path FROM paths UNION SELECT case_id, has_escalated, three FROM paths
), overall AS (
  SELECT count(DISTINCT case_id) FILTER (WHERE has_escalated = 'Y') / count(DISTINCT case_id) AS share FROM paths
)
SELECT path, count(*) AS n_cases, count(*) FILTER (WHERE has_escalated = 'Y') AS n_escalated,
  count(*) FILTER (WHERE has_escalated = 'Y') / count(*) AS escalation_rate,
  count(*) FILTER (WHERE has_escalated = 'Y') / count(*) / nullif(any_value(share), 0) AS lift
FROM had, overall WHERE path IS NOT NULL GROUP BY 1
"""

ESCALATION_CURVE_BY_PRODUCT_SQL = f"""
WITH c AS (
  SELECT product_c AS product_category, created_at, first_escalated_at,
    CASE WHEN is_closed AND closed_at IS NULL THEN NULL
      ELSE least(CASE WHEN is_closed THEN closed_at ELSE TIMESTAMP '2024-01-01' END, TIMESTAMP '2024-01-01') END AS until
  FROM support_cases LEFT JOIN ({FIRST_ESCALATIONS}) e ON e.case_id = id
), f AS (
  SELECT product_category, coalesce(first_escalated_at <= until, false) AS escalates,
    CAST(floor(date_diff('microsecond', created_at, CASE WHEN first_escalated_at <= until THEN first_escalated_at ELSE until END) / 86400000000) AS INT) AS day
  FROM c WHERE until > created_at AND (first_escalated_at IS NULL OR first_escalated_at > created_at)
), days AS (
  SELECT a.product_category, a.day, (
    SELECT count(*) FROM f WHERE f.product_category IS NOT DISTINCT FROM a.product_category AND f.day >= a.day) AS n_at_risk, count(*) AS n_escalated
  FROM f a WHERE a.escalates GROUP BY ALL
)
SELECT product_category, day, n_at_risk, n_escalated,
  product(1 - n_escalated / n_at_risk) OVER (PARTITION BY product_category ORDER BY day) AS share_not_escalated
FROM days
"""

SIMILAR_CLOSED_CASES_SQL = """
WITH words AS (
  SELECT id, is_closed, lower(unnest(regexp_extract_all(coalesce(subject, '') || ' ' || coalesce(description, ''), '[A-Za-z0-9]+'))) AS term
  FROM support_cases
), tf AS (SELECT id, is_closed, term, count(*) AS n FROM words GROUP BY ALL),
rarity AS (SELECT term, ln((SELECT count(DISTINCT id) FROM tf) / count(*)) AS rarity FROM tf GROUP BY term),
weights AS (SELECT id, is_closed, term, n * rarity AS weight FROM tf JOIN rarity USING (term)),
unit AS (SELECT id, is_closed, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS weight FROM weights),
pairs AS (
  SELECT o.id AS case_id, c.id AS similar_case_id, round(sum(o.weight * c.weight), 12) AS similarity
  FROM unit o JOIN unit c USING (term) WHERE NOT o.is_closed AND c.is_closed GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY case_id ORDER BY similarity DESC, similar_case_id) AS INT) AS rank
  FROM pairs WHERE similarity > 0
)
SELECT case_id, rank, similar_case_id, similarity, CASE WHEN has_escalated = 'Y' THEN 1 ELSE 0 END AS has_escalated_val
FROM ranked JOIN support_cases ON id = similar_case_id WHERE rank <= 5
"""
