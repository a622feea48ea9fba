"""Hot keys split across tasks give exactly the unsplit answers.

A tiny rows-per-bucket setting forces every busy case, the NULL-account
group and the whole-table fill to be cut into many buckets.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caselens import jobs
from caselens.operators.running import KeySplit, Tuning
from caselens.plans import accounts_sql as A
from caselens.plans import comments_sql as C
from caselens.plans import defects_sql as D
from caselens.plans import escalation_sql as E
from caselens.plans import features_sql as FS
from caselens.plans import states_sql as S
from caselens.sources.tables import load_tables
from compare import assert_same_rows
from conftest import duck_for


@pytest.fixture()
def tiny_buckets(spark):
    spark.conf.set("caselens.skew.rowsPerBucket", "25")
    yield
    spark.conf.unset("caselens.skew.rowsPerBucket")


def test_busy_cases_are_split(spark, sf001, tiny_buckets):
    comments = load_tables(spark, sf001).comments
    split = KeySplit.detect(comments.select(F.col("parent_id").alias("case_id"), "created_at"), ["case_id"],
                            "created_at")
    assert split.is_split
    assert split.n_buckets > 10


CASES = {
    "features_by_close_date": (jobs.features_by_close_date, FS.FEATURES_BY_CLOSE_DATE_SQL),
    "features_by_comment_date_literal": (jobs.features_by_comment_date_literal,
                                         FS.FEATURES_BY_COMMENT_DATE_LITERAL_SQL),
    "comment_activity": (jobs.comment_activity, C.COMMENT_ACTIVITY_SQL),
    "support_reply_delta": (jobs.support_reply_delta, C.SUPPORT_REPLY_DELTA_SQL),
    "comment_recency_rank": (jobs.comment_recency_rank, C.COMMENT_RECENCY_RANK_SQL),
    "account_running_history": (jobs.account_running_history, A.ACCOUNT_RUNNING_HISTORY_SQL),
    "account_prior_history": (jobs.account_prior_history, A.ACCOUNT_PRIOR_HISTORY_SQL),
    "defect_features": (jobs.defect_features, D.DEFECT_FEATURES_SQL),
    "latest_defect_per_comment": (jobs.latest_defect_per_comment, D.LATEST_DEFECT_PER_COMMENT_SQL),
    "filled_timeline_global": (jobs.filled_timeline_global, S.FILLED_TIMELINE_GLOBAL_SQL),
    "previous_severity": (jobs.previous_severity, S.PREVIOUS_SEVERITY_SQL),
    "state_features": (jobs.state_features, S.STATE_FEATURES_SQL),
    "global_latest_change": (jobs.global_latest_change, S.GLOBAL_LATEST_CHANGE_SQL),
    "first_support_response": (jobs.first_support_response, C.FIRST_SUPPORT_RESPONSE_SQL),
    "case_resolution_hours": (jobs.case_resolution_hours, C.CASE_RESOLUTION_HOURS_SQL),
    "account_open_case_load": (jobs.account_open_case_load, E.ACCOUNT_OPEN_CASE_LOAD_SQL),
    "recent_state_values": (jobs.recent_state_values, E.RECENT_STATE_VALUES_SQL),
    "escalation_paths": (jobs.escalation_paths, E.ESCALATION_PATHS_SQL),
    "last_customer_comment": (jobs.last_customer_comment, C.LAST_CUSTOMER_COMMENT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_split_matches_reference(spark, sf001, tiny_buckets, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck_for(sf001).execute(sql).df())


def test_buckets_follow_the_rows_without_a_cap(spark, sf001):
    """Two rows a bucket over the whole table: thousands of buckets, the same answers."""
    from caselens.plans.comments import counters_per_comment

    comments = load_tables(spark, sf001).comments
    whole = KeySplit.detect(comments.select("created_at"), [], "created_at", Tuning(rows_per_bucket=2))
    assert whole.n_buckets > 1024
    numbered = whole.assign(comments.select("created_at").distinct(), "created_at")
    assert numbered.select("_b").distinct().count() > 1024
    per_case = KeySplit.detect(comments.select(F.col("parent_id").alias("case_id"), "created_at"), ["case_id"],
                               "created_at", Tuning(rows_per_bucket=2))
    assert_same_rows(counters_per_comment(comments, per_case), counters_per_comment(comments).toPandas())
