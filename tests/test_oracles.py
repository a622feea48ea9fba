"""Every job against its reference SQL, on the regular and on the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from caselens import jobs
from caselens.plans import accounts_sql as A
from caselens.plans import comments_sql as C
from caselens.plans import defects_sql as D
from caselens.plans import escalation_sql as E
from caselens.plans import features_sql as FS
from caselens.plans import profiling_sql as P
from caselens.plans import states_sql as S
from compare import assert_same_rows
from conftest import duck_for

CASES = {
    "features_by_close_date": (jobs.features_by_close_date, FS.FEATURES_BY_CLOSE_DATE_SQL),
    "features_by_close_date_literal": (jobs.features_by_close_date_literal, FS.FEATURES_BY_CLOSE_DATE_LITERAL_SQL),
    "features_in_focus_countries": (jobs.features_in_focus_countries, FS.FEATURES_IN_FOCUS_COUNTRIES_SQL),
    "features_by_comment_date": (jobs.features_by_comment_date, FS.FEATURES_BY_COMMENT_DATE_SQL),
    "features_by_comment_date_literal": (jobs.features_by_comment_date_literal,
                                         FS.FEATURES_BY_COMMENT_DATE_LITERAL_SQL),
    "feature_block_checks": (jobs.feature_block_checks, FS.FEATURE_BLOCK_CHECKS_SQL),
    "comment_activity": (jobs.comment_activity, C.COMMENT_ACTIVITY_SQL),
    "closed_case_activity": (jobs.closed_case_activity, C.CLOSED_CASE_ACTIVITY_SQL),
    "opening_comments": (jobs.opening_comments, C.OPENING_COMMENTS_SQL),
    "comment_spine": (jobs.comment_spine, C.COMMENT_SPINE_SQL),
    "customer_comments": (jobs.customer_comments, C.CUSTOMER_COMMENTS_SQL),
    "last_customer_comment": (jobs.last_customer_comment, C.LAST_CUSTOMER_COMMENT_SQL),
    "case_thread": (jobs.case_thread, C.CASE_THREAD_SQL),
    "latest_comment_per_case": (jobs.latest_comment_per_case, C.LATEST_COMMENT_PER_CASE_SQL),
    "comment_recency_rank": (jobs.comment_recency_rank, C.COMMENT_RECENCY_RANK_SQL),
    "top_newest_comments": (jobs.top_newest_comments, C.TOP_NEWEST_COMMENTS_SQL),
    "support_reply_delta": (jobs.support_reply_delta, C.SUPPORT_REPLY_DELTA_SQL),
    "comments_per_day": (jobs.comments_per_day, C.COMMENTS_PER_DAY_SQL),
    "longest_thread": (jobs.longest_thread, C.LONGEST_THREAD_SQL),
    "account_running_history": (jobs.account_running_history, A.ACCOUNT_RUNNING_HISTORY_SQL),
    "account_history_at_comment": (jobs.account_history_at_comment, A.ACCOUNT_HISTORY_AT_COMMENT_SQL),
    "account_history_at_comment_intended": (jobs.account_history_at_comment_intended,
                                            A.ACCOUNT_HISTORY_AT_COMMENT_INTENDED_SQL),
    "account_prior_history": (jobs.account_prior_history, A.ACCOUNT_PRIOR_HISTORY_SQL),
    "account_prior_history_literal": (jobs.account_prior_history_literal, A.ACCOUNT_PRIOR_HISTORY_LITERAL_SQL),
    "account_case_stats": (jobs.account_case_stats, A.ACCOUNT_CASE_STATS_SQL),
    "case_profile": (jobs.case_profile, A.CASE_PROFILE_SQL),
    "profile_at_comment": (jobs.profile_at_comment, A.PROFILE_AT_COMMENT_SQL),
    "cases_by_country": (jobs.cases_by_country, A.CASES_BY_COUNTRY_SQL),
    "cases_in_focus_countries": (jobs.cases_in_focus_countries, A.CASES_IN_FOCUS_COUNTRIES_SQL),
    "escalation_rate_by_product": (jobs.escalation_rate_by_product, A.ESCALATION_RATE_BY_PRODUCT_SQL),
    "first_support_response": (jobs.first_support_response, C.FIRST_SUPPORT_RESPONSE_SQL),
    "case_resolution_hours": (jobs.case_resolution_hours, C.CASE_RESOLUTION_HOURS_SQL),
    "label_balance_by_close_month": (jobs.label_balance_by_close_month, FS.LABEL_BALANCE_BY_CLOSE_MONTH_SQL),
    "defect_features": (jobs.defect_features, D.DEFECT_FEATURES_SQL),
    "defect_features_literal": (jobs.defect_features_literal, D.DEFECT_FEATURES_LITERAL_SQL),
    "latest_defect_per_comment": (jobs.latest_defect_per_comment, D.LATEST_DEFECT_PER_COMMENT_SQL),
    "running_max_defect_weight": (jobs.running_max_defect_weight, D.RUNNING_MAX_DEFECT_WEIGHT_SQL),
    "state_changes": (jobs.state_changes, S.STATE_CHANGES_SQL),
    "state_transitions": (jobs.state_transitions, S.STATE_TRANSITIONS_SQL),
    "snapshot_state": (jobs.snapshot_state, S.SNAPSHOT_STATE_SQL),
    "earliest_logged_state": (jobs.earliest_logged_state, S.EARLIEST_LOGGED_STATE_SQL),
    "nth_old_severity": (jobs.nth_old_severity, S.NTH_OLD_SEVERITY_SQL),
    "initial_state": (jobs.initial_state, S.INITIAL_STATE_SQL),
    "state_timeline": (jobs.state_timeline, S.STATE_TIMELINE_SQL),
    "state_timeline_literal": (jobs.state_timeline_literal, S.STATE_TIMELINE_LITERAL_SQL),
    "filled_timeline": (jobs.filled_timeline, S.FILLED_TIMELINE_SQL),
    "filled_timeline_global": (jobs.filled_timeline_global, S.FILLED_TIMELINE_GLOBAL_SQL),
    "state_features": (jobs.state_features, S.STATE_FEATURES_SQL),
    "state_features_literal": (jobs.state_features_literal, S.STATE_FEATURES_LITERAL_SQL),
    "timeline_features": (jobs.timeline_features, S.TIMELINE_FEATURES_SQL),
    "timeline_features_literal": (jobs.timeline_features_literal, S.TIMELINE_FEATURES_LITERAL_SQL),
    "previous_severity": (jobs.previous_severity, S.PREVIOUS_SEVERITY_SQL),
    "cases_without_history": (jobs.cases_without_history, S.CASES_WITHOUT_HISTORY_SQL),
    "priority_scale_codes": (jobs.priority_scale_codes, S.PRIORITY_SCALE_CODES_SQL),
    "global_latest_change": (jobs.global_latest_change, S.GLOBAL_LATEST_CHANGE_SQL),
    "first_change_time": (jobs.first_change_time, S.FIRST_CHANGE_TIME_SQL),
    "case_state_lookup": (jobs.case_state_lookup, S.CASE_STATE_LOOKUP_SQL),
    "ingest_case_comments": (jobs.ingest_case_comments, P.INGEST_CASE_COMMENTS_SQL),
    "ingest_case_history": (jobs.ingest_case_history, P.INGEST_CASE_HISTORY_SQL),
    "ingest_case_defects": (jobs.ingest_case_defects, P.INGEST_CASE_DEFECTS_SQL),
    "ingest_support_cases": (jobs.ingest_support_cases, P.INGEST_SUPPORT_CASES_SQL),
    "table_row_counts": (jobs.table_row_counts, P.TABLE_ROW_COUNTS_SQL),
    "column_fill_rates": (jobs.column_fill_rates, P.COLUMN_FILL_RATES_SQL),
    "distinct_key_counts": (jobs.distinct_key_counts, P.DISTINCT_KEY_COUNTS_SQL),
    "key_fanout_check": (jobs.key_fanout_check, P.KEY_FANOUT_CHECK_SQL),
    "orphan_rows_report": (jobs.orphan_rows_report, P.ORPHAN_ROWS_REPORT_SQL),
    "features_until_escalation": (jobs.features_until_escalation, E.FEATURES_UNTIL_ESCALATION_SQL),
    "open_case_features": (jobs.open_case_features, E.OPEN_CASE_FEATURES_SQL),
    "escalation_terms": (jobs.escalation_terms, E.ESCALATION_TERMS_SQL),
    "feature_drift_by_month": (jobs.feature_drift_by_month, E.FEATURE_DRIFT_BY_MONTH_SQL),
    "recent_activity_features": (jobs.recent_activity_features, C.RECENT_ACTIVITY_FEATURES_SQL),
    "account_open_case_load": (jobs.account_open_case_load, E.ACCOUNT_OPEN_CASE_LOAD_SQL),
    "recent_state_values": (jobs.recent_state_values, E.RECENT_STATE_VALUES_SQL),
    "escalation_paths": (jobs.escalation_paths, E.ESCALATION_PATHS_SQL),
    "escalation_curve_by_product": (jobs.escalation_curve_by_product, E.ESCALATION_CURVE_BY_PRODUCT_SQL),
    "similar_closed_cases": (jobs.similar_closed_cases, E.SIMILAR_CLOSED_CASES_SQL),
    "hot_keys": (jobs.hot_keys, P.HOT_KEYS_SQL),
    "key_coverage": (jobs.key_coverage, P.KEY_COVERAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck_for(sf001).execute(sql).df())


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck_for(odd).execute(sql).df())
