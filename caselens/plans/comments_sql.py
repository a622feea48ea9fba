"""Reference SQL (DuckDB dialect) for the conversation jobs.

Each constant states, as a plain query over the raw tables, what the job of
the same name returns; the test suite compares the two.  They share no
technique with the Spark code: windows run unsplit and as-of lookups are
range joins.
"""

FLAG = "CASE WHEN lower(comment_body) LIKE '%community author%' THEN 1 ELSE 0 END"
CLOSE_RANGE = "closed_at >= TIMESTAMP '2023-06-01 00:00:00' AND closed_at < TIMESTAMP '2023-07-31 00:00:00'"
DATE_RANGE = "created_date >= DATE '2023-01-01' AND created_date < DATE '2023-05-31'"

COMMENT_ACTIVITY_SQL = f"""
WITH c AS (
  SELECT DISTINCT id, parent_id, created_at, created_date, comment_body, is_published
  FROM case_comments WHERE is_published AND {DATE_RANGE}
), f AS (SELECT *, {FLAG} AS customer_comment_boo FROM c)
SELECT id, parent_id, created_at, created_date, comment_body, is_published, customer_comment_boo,
  count(*) OVER w AS n_comment,
  CAST(sum(customer_comment_boo) OVER w AS BIGINT) AS n_customer_comment,
  count(*) OVER w - CAST(sum(customer_comment_boo) OVER w AS BIGINT) AS n_support_comment
FROM f WINDOW w AS (PARTITION BY parent_id ORDER BY created_at)
"""

CLOSED_CASE_ACTIVITY_SQL = f"""
WITH s AS (
  SELECT id AS case_id, created_at AS case_created_at, closed_at AS case_closed_at
  FROM support_cases WHERE {CLOSE_RANGE}
), c AS (SELECT DISTINCT id, parent_id, created_at, comment_body FROM case_comments WHERE is_published),
j AS (SELECT c.*, s.*, {FLAG} AS customer_comment_boo FROM c JOIN s ON c.parent_id = s.case_id)
SELECT id AS comment_id, case_id, created_at, case_created_at, case_closed_at, comment_body,
  customer_comment_boo, count(*) OVER w AS n_comment,
  CAST(sum(customer_comment_boo) OVER w AS BIGINT) AS n_customer_comment,
  count(*) OVER w - CAST(sum(customer_comment_boo) OVER w AS BIGINT) AS n_support_comment
FROM j WINDOW w AS (PARTITION BY case_id ORDER BY created_at)
"""

OPENING_COMMENTS_SQL = f"""
SELECT id AS comment_id, id AS case_id, created_at, created_at AS case_created_at,
  closed_at AS case_closed_at, description AS comment_body, 1 AS customer_comment_boo,
  CAST(0 AS BIGINT) AS n_comment, CAST(0 AS BIGINT) AS n_customer_comment,
  CAST(0 AS BIGINT) AS n_support_comment
FROM support_cases
WHERE {CLOSE_RANGE}
  AND id IN (SELECT parent_id FROM case_comments WHERE is_published AND parent_id IS NOT NULL)
"""

COMMENT_SPINE_SQL = f"""
SELECT * FROM ({CLOSED_CASE_ACTIVITY_SQL}) a
UNION ALL
SELECT * FROM ({OPENING_COMMENTS_SQL}) o
"""

CUSTOMER_COMMENTS_SQL = f"""
SELECT a.id, a.parent_id, a.created_at, a.created_date, a.comment_body, a.customer_comment_boo,
  a.n_comment, a.n_customer_comment, a.n_support_comment
FROM ({COMMENT_ACTIVITY_SQL}) a JOIN support_cases s ON a.parent_id = s.id
WHERE a.customer_comment_boo = 1 AND s.is_closed AND a.created_at >= s.created_at
"""

LAST_CUSTOMER_COMMENT_SQL = f"""
SELECT parent_id, id, created_at, n_customer_comment, 1 AS n_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY created_at DESC, id DESC) AS rn
  FROM ({CUSTOMER_COMMENTS_SQL}) c
) WHERE rn = 1
"""

BUSIEST_CASE = """(SELECT parent_id FROM case_comments WHERE parent_id IS NOT NULL
  GROUP BY parent_id ORDER BY count(*) DESC, parent_id LIMIT 1)"""

CASE_THREAD_SQL = f"""
SELECT id, created_at, comment_body, is_published,
  CAST(row_number() OVER (ORDER BY created_at, id) AS INTEGER) AS seq
FROM (SELECT DISTINCT * FROM case_comments WHERE parent_id = {BUSIEST_CASE}) c
"""

PUBLISHED = "(SELECT DISTINCT * FROM case_comments WHERE is_published AND parent_id IS NOT NULL)"

LATEST_COMMENT_PER_CASE_SQL = f"""
SELECT parent_id AS case_id, id AS comment_id, created_at, comment_body FROM (
  SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY created_at DESC, id DESC) AS rn
  FROM {PUBLISHED} c
) WHERE rn = 1
"""

COMMENT_RECENCY_RANK_SQL = f"""
SELECT id AS comment_id, parent_id AS case_id, created_at,
  CAST(row_number() OVER (PARTITION BY parent_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS recency_rank
FROM {PUBLISHED} c
"""

TOP_NEWEST_COMMENTS_SQL = """
SELECT id AS comment_id, parent_id AS case_id, created_at,
  CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT id, parent_id, created_at FROM case_comments WHERE is_published
      ORDER BY created_at DESC, id DESC LIMIT 10) t
"""

SUPPORT_REPLY_DELTA_SQL = f"""
WITH c AS (
  SELECT id, parent_id, created_at, {FLAG} AS f FROM {PUBLISHED} p
), n AS (
  SELECT *, count(*) OVER w - CAST(sum(f) OVER w AS BIGINT) AS n_support_comment
  FROM c WINDOW w AS (PARTITION BY parent_id ORDER BY created_at)
)
SELECT id AS comment_id, parent_id AS case_id, created_at, n_support_comment,
  n_support_comment - lag(n_support_comment) OVER (PARTITION BY parent_id ORDER BY created_at, id)
    AS n_support_delta
FROM n
"""

COMMENTS_PER_DAY_SQL = f"""
SELECT created_date, count(*) AS n_comment, CAST(sum({FLAG}) AS BIGINT) AS n_customer_comment,
  count(*) - CAST(sum({FLAG}) AS BIGINT) AS n_support_comment
FROM (SELECT DISTINCT * FROM case_comments WHERE is_published) c GROUP BY created_date
"""

LONGEST_THREAD_SQL = f"""
WITH n AS (SELECT parent_id AS case_id, count(*) AS n_comment FROM {PUBLISHED} c GROUP BY parent_id)
SELECT case_id, n_comment FROM n WHERE n_comment = (SELECT max(n_comment) FROM n)
"""

COMMENT_COUNTERS_SQL = f"""
SELECT id AS comment_id, parent_id AS case_id, created_at, {FLAG} AS customer_comment_boo,
  count(*) OVER w AS n_comment,
  CAST(sum({FLAG}) OVER w AS BIGINT) AS n_customer_comment,
  count(*) OVER w - CAST(sum({FLAG}) OVER w AS BIGINT) AS n_support_comment
FROM {PUBLISHED} c WINDOW w AS (PARTITION BY parent_id ORDER BY created_at)
"""

FIRST_SUPPORT_RESPONSE_SQL = f"""
WITH r AS (
  SELECT c.parent_id AS case_id, c.created_at, c.id FROM case_comments c JOIN support_cases s ON s.id = c.parent_id
  WHERE c.is_published AND {FLAG} = 0 AND c.created_at >= s.created_at
), f AS (SELECT case_id, arg_min(id, (created_at, id)) AS first_reply_id, min(created_at) AS first_reply_at
         FROM r GROUP BY case_id)
SELECT s.id AS case_id, s.created_at AS case_created_at, f.first_reply_id, f.first_reply_at,
  epoch_us(f.first_reply_at - s.created_at) / 3600000000.0 AS response_hours
FROM support_cases s LEFT JOIN f ON f.case_id = s.id
"""

CASE_RESOLUTION_HOURS_SQL = """
SELECT s.id AS case_id, s.account_id, s.created_at AS case_created_at, s.closed_at AS case_closed_at,
  epoch_us(s.closed_at - s.created_at) / 3600000000.0 AS resolution_hours,
  CASE WHEN s.closed_at IS NOT NULL THEN (
    SELECT count(DISTINCT c.id) FROM case_comments c
    WHERE c.parent_id = s.id AND c.is_published AND c.created_at <= s.closed_at
  ) END AS n_comment_by_close,
  CASE WHEN s.has_escalated = 'Y' THEN 1 ELSE 0 END AS has_escalated_val
FROM support_cases s WHERE s.is_closed
"""

RECENT_ACTIVITY_FEATURES_SQL = """
WITH spine AS (
  SELECT DISTINCT id AS comment_id, parent_id AS case_id, created_at,
    coalesce(contains(lower(comment_body), 'community author'), false) AS customer
  FROM case_comments WHERE is_published AND parent_id IS NOT NULL
), written AS (
  SELECT a.comment_id, count(*) AS n, count(*) FILTER (WHERE b.customer) AS n_customer
  FROM spine a JOIN spine b ON b.case_id = a.case_id AND b.created_at BETWEEN a.created_at - INTERVAL 30 DAY AND a.created_at
  GROUP BY 1
), linked AS (
  SELECT a.comment_id, count(*) AS n, max(bug_weight_c) AS highest, avg(bug_weight_c) AS average
  FROM spine a JOIN case_defects d ON d.case_c = a.case_id AND d.created_at BETWEEN a.created_at - INTERVAL 30 DAY AND a.created_at
  GROUP BY 1
)
SELECT s.comment_id, s.case_id, s.created_at, w.n AS n_comment_30d, w.n_customer AS n_customer_comment_30d,
  coalesce(l.n, 0) AS n_defect_30d, l.highest AS bug_weight_max_30d, l.average AS bug_weight_avg_30d
FROM spine s JOIN written w USING (comment_id) LEFT JOIN linked l USING (comment_id)
"""

CUSTOMER_REPLY_TIMES_SQL = """
WITH w AS (
  SELECT DISTINCT id, parent_id, created_at, coalesce(contains(lower(comment_body), 'community author'), false) AS customer
  FROM case_comments WHERE is_published AND parent_id IS NOT NULL
)
SELECT c.id AS comment_id, c.parent_id AS case_id, c.created_at, r.id AS reply_id, r.created_at AS replied_at,
  date_diff('microsecond', c.created_at, r.created_at) / 3600000000.0 AS hours_to_reply
FROM w c LEFT JOIN w r ON r.parent_id = c.parent_id AND NOT r.customer AND r.created_at > c.created_at
WHERE c.customer QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY r.created_at, r.id) = 1
"""
