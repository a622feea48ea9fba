"""Plan shape of the feature tables and spines: bodies are read once, copies combine before shuffling."""

from __future__ import annotations

import re

import pytest

from caselens import jobs
from caselens.plans import escalation
from caselens.sources.sinks import write_table


def _executed_plan(spark, df) -> str:
    """The physical plan Spark runs, with shuffle reuse applied up front (no adaptive re-planning)."""
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def _until_shuffled(plan: str, table: str) -> list[str]:
    """The steps from each scan of ``table`` to its first shuffle."""
    lines = plan.splitlines()
    scans = [at for at, line in enumerate(lines) if "FileScan" in line and table in line]
    shuffles = [at for at, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    return ["\n".join(lines[max(x for x in shuffles if x < at):at]) for at in scans]


def _body_scans(plan: str) -> int:
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*case_comments", plan)
    return sum("comment_body" in cols for cols in scans)


@pytest.mark.parametrize("job", [jobs.features_by_close_date, jobs.features_by_close_date_literal,
                                 jobs.comment_spine, jobs.closed_case_activity, jobs.features_by_comment_date,
                                 jobs.features_by_comment_date_literal, jobs.comment_activity,
                                 jobs.customer_comments])
def test_comment_bodies_are_scanned_once(spark, tiny, job):
    plan = _executed_plan(spark, job(spark, tiny))
    assert _body_scans(plan) == 1, plan
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("job", [jobs.features_by_close_date, jobs.features_by_comment_date, jobs.comment_activity,
                                 jobs.closed_case_activity])
def test_comment_copies_combine_before_the_shuffle(spark, tiny, job):
    plan = _executed_plan(spark, job(spark, tiny))
    # A partial aggregate of the comment record sits below the shuffle that collapses copies.
    assert re.search(r"Exchange hashpartitioning\((comment_id|id)#\d+, created_at#\d+, \d+\)", plan), plan
    assert "partial_first(_rec" in plan, plan


@pytest.mark.parametrize("job", [
    jobs.account_history_at_comment, jobs.account_history_at_comment_intended, jobs.profile_at_comment, jobs.timeline_features,
    jobs.timeline_features_literal, jobs.label_balance_by_close_month, jobs.recent_state_values,
])
def test_results_without_bodies_never_read_them(spark, tiny, job):
    assert _body_scans(_executed_plan(spark, job(spark, tiny))) == 0


@pytest.mark.parametrize("job", [jobs.features_by_close_date, jobs.features_in_focus_countries])
def test_a_busy_case_does_not_gather_its_change_log(spark, tiny, job):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many cases to send to every task
    try:
        steps = _until_shuffled(_executed_plan(spark, job(spark, tiny)), "case_history")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # Rows are combined first, or dealt by more than their case.
    assert steps and all("Aggregate(" in x for x in steps), steps


@pytest.mark.parametrize("job", [jobs.feature_drift_by_month, jobs.escalation_risk_scores])
def test_tables_of_numbers_do_not_carry_bodies(spark, tiny, job, monkeypatch):
    """A body is looked at where it is read, and is not kept with the rows that are sorted and shuffled."""
    kept = "comment_body, comment_body#"  # as a field of a record
    assert kept in _executed_plan(spark, jobs.features_by_close_date(spark, tiny))
    seen = []
    monkeypatch.setattr(escalation, "write_table", lambda rows, path: (seen.append(_executed_plan(spark, rows)), write_table(rows, path)))
    plans = [_executed_plan(spark, job(spark, tiny)), *seen]
    assert any(_body_scans(plan) for plan in plans)
    for plan in plans:
        assert kept not in plan, plan


def test_split_cases_share_the_scan_of_bodies(spark, tiny):
    spark.conf.set("caselens.skew.rowsPerBucket", "25")
    try:
        plan = _executed_plan(spark, jobs.features_by_close_date(spark, tiny))
    finally:
        spark.conf.unset("caselens.skew.rowsPerBucket")
    assert _body_scans(plan) == 1, plan
