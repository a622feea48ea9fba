"""Declared schemas of the support-system extracts.

Reading with a declared schema keeps the job independent of whatever a
writer happened to infer, and lets Spark prune columns before it opens a
file.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("billing_country", T.StringType()),
        T.StructField("billing_country_code", T.StringType()),
    ]
)

SUPPORT_CASES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("closed_at", T.TimestampNTZType()),
        T.StructField("is_closed", T.BooleanType()),
        T.StructField("has_escalated", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("severity_c", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("product_c", T.StringType()),
    ]
)

CASE_COMMENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("comment_body", T.StringType()),
        T.StructField("is_published", T.BooleanType()),
        T.StructField("created_date", T.DateType()),
    ]
)

CASE_DEFECTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("case_c", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("bug_weight_c", T.DoubleType()),
    ]
)

CASE_HISTORY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("case_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("field", T.StringType()),
        T.StructField("old_value", T.StringType()),
        T.StructField("new_value", T.StringType()),
        T.StructField("created_date", T.DateType()),
    ]
)

CASE_ESCALATIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("case_id", T.StringType()),
        T.StructField("escalated_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "support_cases": SUPPORT_CASES,
    "case_comments": CASE_COMMENTS,
    "case_defects": CASE_DEFECTS,
    "case_history": CASE_HISTORY,
}

#: Extracts that only some jobs read.
FURTHER_SCHEMAS: dict[str, T.StructType] = {"case_escalations": CASE_ESCALATIONS}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
