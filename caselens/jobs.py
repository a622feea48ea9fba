"""Runnable jobs: each takes a session and the folder holding the input tables.

``root`` holds ``accounts.parquet``, ``support_cases.parquet``,
``case_comments.parquet``, ``case_defects.parquet`` and
``case_history.parquet``; the escalation jobs also read
``case_escalations.parquet``.  Every job returns a DataFrame that is
computed when it is written or collected (``python -m caselens`` writes them);
jobs that follow busy cases first count rows per case to split the hot ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.operators import profiling as prof
from caselens.operators.heavy import heavy_values
from caselens.plans import accounts as acc
from caselens.plans import comments as cm
from caselens.plans import defects as dfx
from caselens.plans import escalation as esc
from caselens.plans import features as ft
from caselens.plans import ingest as ing
from caselens.plans import monthly_profile, similar_cases
from caselens.plans import states as st
from caselens.sources.releases import publish, read_release
from caselens.sources.sinks import new_work_path
from caselens.sources.tables import CaseTables, load_tables, scan_table

# ---------------------------------------------------------------- helpers


def _t(spark: SparkSession, root: str) -> CaseTables:
    return load_tables(spark, root)


def _labelled_rows(t: CaseTables, start, end) -> DataFrame:
    """``comment_id, case_id, created_at`` of the close-date table's rows."""
    closed = cm.closed_case_view(t.cases).select(F.col("parent_id").alias("case_id"))
    return cm.close_date_rows(t.comments, t.cases, start, end).join(closed, "case_id", "left_semi").select("comment_id", "case_id", "created_at")


REFERENCE_COLUMNS = {
    "accounts": ["id"],
    "support_cases": ["id", "account_id"],
    "case_comments": ["id", "parent_id"],
    "case_defects": ["id", "case_c"],
    "case_history": ["id", "case_id"],
}

# ---------------------------------------------------------------- feature tables


def features_by_close_date(spark: SparkSession, root: str, start=cm.CLOSE_START, end=cm.CLOSE_END) -> DataFrame:
    return ft.features_by_close_date(_t(spark, root), start, end, "intended")


def features_by_close_date_literal(spark: SparkSession, root: str, start=cm.CLOSE_START,
                                   end=cm.CLOSE_END) -> DataFrame:
    return ft.features_by_close_date(_t(spark, root), start, end, "literal")


def features_in_focus_countries(spark: SparkSession, root: str, start=cm.CLOSE_START,
                                end=cm.CLOSE_END) -> DataFrame:
    return ft.features_by_close_date(_t(spark, root), start, end, "intended", countries=acc.FOCUS_COUNTRIES)


def features_by_comment_date(spark: SparkSession, root: str, start=cm.COMMENT_DATE_START,
                             end=cm.COMMENT_DATE_END) -> DataFrame:
    return ft.features_by_comment_date(_t(spark, root), start, end, "intended")


def features_by_comment_date_literal(spark: SparkSession, root: str, start=cm.COMMENT_DATE_START,
                                     end=cm.COMMENT_DATE_END) -> DataFrame:
    return ft.features_by_comment_date(_t(spark, root), start, end, "literal")


def publish_feature_release(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish both training tables and the table for scoring as one checked release; figures read back from it.

    Releases stay under ``output``, by default a fresh folder under the session's
    shared checkpoint folder.
    """
    target = output or new_work_path(spark, "releases")
    t = _t(spark, root)
    tables = {"features_by_close_date": ft.features_by_close_date(t), "features_by_comment_date": ft.features_by_comment_date(t),
              "open_case_features": esc.open_case_features(t)}
    publish(spark, target, tables, ft.broken_rules)
    return ft.release_figures(read_release(spark, target, list(tables)))


def case_feature_rows(spark: SparkSession, root: str, case_id: str = "5C000000000000B000") -> DataFrame:
    """One case's rows of the close-date table in time order, whenever it closed; ``seq`` numbers them."""
    t = _t(spark, root)
    own = replace(
        t, cases=t.cases.where(F.col("id") == case_id), comments=t.comments.where(F.col("parent_id") == case_id),
        defects=t.defects.where(F.col("case_c") == case_id), history=t.history.where(F.col("case_id") == case_id),
    )
    rows = ft.features_by_close_date(own, dt.datetime.min, dt.datetime.max, "intended")
    # one case's rows: the window has a single group by purpose
    return rows.withColumn("seq", F.row_number().over(Window.partitionBy("case_id").orderBy("created_at", "comment_id")))


def feature_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """How complete the training tables and the change log are, and how many cases they cover per row."""
    return prof.relation_profile({
        "features_by_close_date": (features_by_close_date(spark, root), "case_id"),
        "features_by_comment_date": (features_by_comment_date(spark, root), "parent_id"),
        "state_changes": (state_changes(spark, root), "case_id"),
    })


def feature_mode_differences(spark: SparkSession, root: str) -> DataFrame:
    """How many training rows differ between the original computation and the intended one, column by column."""
    return prof.column_differences({
        "features_by_close_date": (
            features_by_close_date(spark, root), features_by_close_date_literal(spark, root), "comment_id"),
        "features_by_comment_date": (
            features_by_comment_date(spark, root), features_by_comment_date_literal(spark, root), "id"),
    })


def feature_block_checks(spark: SparkSession, root: str) -> DataFrame:
    return ft.feature_block_checks(_t(spark, root))


def label_balance_by_close_month(spark: SparkSession, root: str, start=dt.datetime.min, end=dt.datetime.max) -> DataFrame:
    """Class balance per close month of the close-date table, by default over every close time.

    Reads ids, times and labels only; to check a stored table instead, pass
    ``caselens.plans.backfill.read_backfill(spark, output)`` to
    ``features.label_balance_by_close_month``.
    """
    t = _t(spark, root)
    labels = acc.closed_cases(t.cases).select("case_id", "has_escalated_val")
    return ft.label_balance_by_close_month(cm.close_date_rows(t.comments, t.cases, start, end).join(labels, "case_id"))


def features_backfill_by_month(spark: SparkSession, root: str, output: str | None = None,
                               months_per_job: int = 6) -> DataFrame:
    """Build (or resume) the monthly close-date table; six months share one job."""
    from caselens.plans.backfill import backfill_by_month

    return backfill_by_month(spark, _t(spark, root), output, months_per_job=months_per_job)


# ---------------------------------------------------------------- escalations


def features_until_escalation(spark: SparkSession, root: str, start=cm.CLOSE_START, end=cm.CLOSE_END) -> DataFrame:
    """The close-date table without comments written once the case had escalated."""
    return esc.features_until_escalation(_t(spark, root), scan_table(spark, root, "case_escalations"), start, end)


def open_case_features(spark: SparkSession, root: str) -> DataFrame:
    return esc.open_case_features(_t(spark, root))


def escalation_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return esc.escalation_risk_scores(_t(spark, root), scan_table(spark, root, "case_escalations"))


def escalation_risk_backtest(spark: SparkSession, root: str) -> DataFrame:
    return esc.escalation_risk_backtest(_t(spark, root), scan_table(spark, root, "case_escalations"))


def escalation_terms(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return esc.escalation_terms(t.comments, t.cases, scan_table(spark, root, "case_escalations"))


def feature_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    return esc.feature_drift_by_month(_t(spark, root))


def escalation_paths(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    split = cm.case_split(t)
    filled = st.filled_timeline(st.timeline_of(t.cases, t.history), split)
    return esc.escalation_paths(t.cases, filled, scan_table(spark, root, "case_escalations"), split)


def escalation_curve_by_product(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    return esc.escalation_curve_by_product(_t(spark, root).cases, scan_table(spark, root, "case_escalations"), as_of)


def similar_closed_cases(spark: SparkSession, root: str) -> DataFrame:
    return similar_cases.similar_closed_cases(_t(spark, root).cases)


# ---------------------------------------------------------------- conversations


def recent_activity_features(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cm.recent_activity_features(t.comments, t.defects)


def comment_activity(spark: SparkSession, root: str, start=cm.COMMENT_DATE_START,
                     end=cm.COMMENT_DATE_END) -> DataFrame:
    t = _t(spark, root)
    return cm.comment_activity(t.comments, start, end, split=cm.case_split(t))


def closed_case_activity(spark: SparkSession, root: str, start=cm.CLOSE_START, end=cm.CLOSE_END) -> DataFrame:
    t = _t(spark, root)
    return cm.closed_case_activity(t.comments, t.cases, start, end, split=cm.case_split(t))


def opening_comments(spark: SparkSession, root: str, start=cm.CLOSE_START, end=cm.CLOSE_END) -> DataFrame:
    t = _t(spark, root)
    return cm.opening_comments(t.cases, t.comments, start, end)


def comment_spine(spark: SparkSession, root: str, start=cm.CLOSE_START, end=cm.CLOSE_END) -> DataFrame:
    t = _t(spark, root)
    return cm.comment_spine(t.comments, t.cases, start, end, split=cm.case_split(t))


def customer_comments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cm.customer_comments(t.comments, t.cases, split=cm.case_split(t))


def last_customer_comment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cm.last_customer_comment(t.comments, t.cases, split=cm.case_split(t))


def _busiest_case(comments: DataFrame) -> str | None:
    """The case with the most comments (ties: smallest id); one scalar to the driver."""
    row = (comments.where(F.col("parent_id").isNotNull()).groupBy("parent_id").count()
           .orderBy(F.desc("count"), "parent_id").select("parent_id").first())
    return None if row is None else row[0]


def case_thread(spark: SparkSession, root: str, case_id: str | None = None) -> DataFrame:
    """One case's thread; without ``case_id``, the busiest case's."""
    t = _t(spark, root)
    return cm.case_thread(t.comments, case_id if case_id is not None else _busiest_case(t.comments) or "")


def latest_comment_per_case(spark: SparkSession, root: str) -> DataFrame:
    return cm.latest_comment_per_case(_t(spark, root).comments)


def comment_recency_rank(spark: SparkSession, root: str) -> DataFrame:
    return cm.comment_recency_rank(_t(spark, root).comments)


def top_newest_comments(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return cm.top_newest_comments(_t(spark, root).comments, k)


def support_reply_delta(spark: SparkSession, root: str) -> DataFrame:
    return cm.support_reply_delta(_t(spark, root).comments)


def comments_per_day(spark: SparkSession, root: str) -> DataFrame:
    return cm.comments_per_day(_t(spark, root).comments)


def longest_thread(spark: SparkSession, root: str) -> DataFrame:
    return cm.longest_thread(_t(spark, root).comments)


def approx_thread_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return cm.approx_thread_length_quantiles(_t(spark, root).comments)


# ---------------------------------------------------------------- accounts and profiles


def account_running_history(spark: SparkSession, root: str) -> DataFrame:
    return acc.account_running_history(_t(spark, root).cases).drop("case_closed_at")


def account_history_at_comment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return acc.account_history_at_comment(t.comments, t.cases)


def account_history_at_comment_intended(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return acc.account_history_at_comment_intended(t.comments, t.cases)


def account_prior_history(spark: SparkSession, root: str) -> DataFrame:
    return acc.account_prior_history(_t(spark, root).cases)


def account_prior_history_literal(spark: SparkSession, root: str) -> DataFrame:
    return acc.account_prior_history_literal(_t(spark, root).cases)


def account_open_case_load(spark: SparkSession, root: str) -> DataFrame:
    return acc.account_open_case_load(_t(spark, root).cases, esc.first_escalations(scan_table(spark, root, "case_escalations")))


def account_case_stats(spark: SparkSession, root: str) -> DataFrame:
    return acc.account_case_stats(_t(spark, root).cases)


def case_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return acc.case_profile(t.cases, t.accounts)


def profile_at_comment(spark: SparkSession, root: str, start=cm.CLOSE_START, end=cm.CLOSE_END) -> DataFrame:
    t = _t(spark, root)
    spine = cm.close_date_rows(t.comments, t.cases, start, end)
    out = acc.add_profile(spine.select("comment_id", "case_id", "created_at"), acc.case_profile(t.cases, t.accounts))
    return out.select("comment_id", "case_id", "created_at", *acc.PROFILE_AT_COMMENT)


def cases_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return acc.cases_by_country(t.cases, t.accounts)


def cases_in_focus_countries(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return acc.cases_in_focus_countries(t.cases, t.accounts)


def escalation_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    return acc.escalation_rate_by_product(_t(spark, root).cases)


def first_support_response(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cm.first_support_response(t.comments, t.cases, cm.case_split(t))


def first_response_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cm.first_response_by_product_month(t.comments, t.cases, cm.case_split(t))


def thread_length_at_close_by_label(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cm.thread_length_at_close_by_label(t.comments, t.cases, cm.case_split(t))


def case_resolution_hours(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cm.case_resolution_hours(t.comments, t.cases, cm.case_split(t))


# ---------------------------------------------------------------- defects


def defect_features(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dfx.defect_features(t.comments, t.defects, split=cm.case_split(t))


def defect_features_literal(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dfx.defect_features_literal(t.comments, t.defects, split=cm.case_split(t))


def latest_defect_per_comment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dfx.latest_defect_per_comment(t.comments, t.defects)


def running_max_defect_weight(spark: SparkSession, root: str) -> DataFrame:
    return dfx.running_max_defect_weight(_t(spark, root).defects)


# ---------------------------------------------------------------- severity and priority state


def state_changes(spark: SparkSession, root: str) -> DataFrame:
    return st.state_changes(_t(spark, root).history)


def state_transitions(spark: SparkSession, root: str) -> DataFrame:
    return st.state_transitions(_t(spark, root).history)


def snapshot_state(spark: SparkSession, root: str) -> DataFrame:
    return st.snapshot_state(_t(spark, root).cases)


def earliest_logged_state(spark: SparkSession, root: str) -> DataFrame:
    return st.earliest_logged_state(st.state_transitions(_t(spark, root).history))


def nth_old_severity(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    return st.nth_old_severity(st.state_transitions(_t(spark, root).history), n)


def initial_state(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return st.initial_state(st.snapshot_state(t.cases), st.earliest_logged_state(st.state_transitions(t.history)))


def state_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return st.timeline_of(t.cases, t.history).select("case_id", "created_at", "priority", "severity", "src")


def state_timeline_literal(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return st.timeline_of(t.cases, t.history, literal=True).select(
        "case_id", "created_at", "priority", "severity", "src"
    )


def filled_timeline(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return st.filled_timeline(st.timeline_of(t.cases, t.history))


def filled_timeline_global(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return st.filled_timeline_global(st.timeline_of(t.cases, t.history))


def state_features(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    out = st.add_state_features(dfx.comment_spine_rows(t.comments), st.state_changes(t.history),
                                split=cm.case_split(t), spine_distinct_on=dfx.SPINE_ID)
    return out.select("comment_id", "case_id", "created_at", *st.STATE_COLUMNS)


def state_features_literal(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    out = st.add_state_features_literal(dfx.comment_spine_rows(t.comments), st.state_changes(t.history),
                                        split=cm.case_split(t), spine_distinct_on=dfx.SPINE_ID)
    return out.select("comment_id", "case_id", "created_at", *st.STATE_COLUMNS)


def timeline_features(spark: SparkSession, root: str, start=cm.CLOSE_START, end=cm.CLOSE_END) -> DataFrame:
    t = _t(spark, root)
    split = cm.case_split(t)
    spine = cm.close_date_rows(t.comments, t.cases, start, end).select("comment_id", "case_id", "created_at")
    filled = st.filled_timeline(st.timeline_of(t.cases, t.history), split)
    return st.add_timeline_features(spine, filled, split).select("comment_id", "case_id", "created_at", *st.STATE_COLUMNS)


def timeline_features_literal(spark: SparkSession, root: str, start=cm.CLOSE_START,
                              end=cm.CLOSE_END) -> DataFrame:
    t = _t(spark, root)
    split = cm.case_split(t)
    spine = cm.close_date_rows(t.comments, t.cases, start, end).select("comment_id", "case_id", "created_at")
    filled = st.filled_timeline_global(st.timeline_of(t.cases, t.history, literal=True))
    out = st.add_timeline_features_literal(spine, filled, split)
    return out.select("comment_id", "case_id", "created_at", *st.STATE_COLUMNS)


def recent_state_values(spark: SparkSession, root: str, start=dt.datetime.min, end=dt.datetime.max) -> DataFrame:
    """For every row of the close-date table, the case's last five recorded severities and priorities."""
    t = _t(spark, root)
    split = cm.case_split(t)
    rows = _labelled_rows(t, start, end)
    return st.recent_state_values(rows, st.filled_timeline(st.timeline_of(t.cases, t.history), split), split=split)


def previous_severity(spark: SparkSession, root: str) -> DataFrame:
    return st.previous_severity(st.state_changes(_t(spark, root).history))


def cases_without_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return st.cases_without_history(t.cases, st.state_changes(t.history))


def priority_scale_codes(spark: SparkSession, root: str) -> DataFrame:
    return st.priority_scale_codes(_t(spark, root).cases)


def global_latest_change(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return st.global_latest_change(dfx.comment_spine_rows(t.comments), st.state_changes(t.history),
                                   spine_distinct_on=dfx.SPINE_ID)


def first_change_time(spark: SparkSession, root: str) -> DataFrame:
    return st.first_change_time(st.state_changes(_t(spark, root).history))


def _most_changed_case(history: DataFrame) -> str | None:
    row = (st.state_changes(history).groupBy("case_id").count()
           .orderBy(F.desc("count"), "case_id").select("case_id").first())
    return None if row is None else row[0]


def case_state_lookup(spark: SparkSession, root: str, case_id: str | None = None) -> DataFrame:
    """One case's filled timeline; without ``case_id``, the most-changed case's."""
    t = _t(spark, root)
    cid = case_id if case_id is not None else _most_changed_case(t.history) or ""
    return st.case_state_lookup(t.cases, t.history, cid)


# ---------------------------------------------------------------- loads


def ingest_case_comments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ing.ingest_case_comments(t.comments, t.cases).kept


def ingest_case_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ing.ingest_case_history(t.history, t.cases).kept


def ingest_case_defects(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ing.ingest_case_defects(t.defects, t.cases).kept


def ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All comments, defects and changes that the cleaning loads set aside, with the reason."""
    found = None
    for name, (loaded, ref) in cleaning_loads(_t(spark, root)).items():
        rows = loaded.quarantine.select(
            F.lit(name).alias("table_name"), "id", F.col(ref).alias("case_ref"), "created_at", "reason")
        found = rows if found is None else found.unionByName(rows)
    return found


def cleaning_loads(t: CaseTables) -> dict[str, tuple[ing.Loaded, str]]:
    """Each event table's kept and rejected rows, and the name of its case id column."""
    return {
        "case_comments": (ing.ingest_case_comments(t.comments, t.cases), "parent_id"),
        "case_defects": (ing.ingest_case_defects(t.defects, t.cases), "case_c"),
        "case_history": (ing.ingest_case_history(t.history, t.cases), "case_id"),
    }


def ingest_support_cases(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ing.ingest_support_cases(t.cases, t.accounts)


# ---------------------------------------------------------------- profiles


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return prof.row_counts(_t(spark, root).by_name())


def column_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    return prof.fill_rates(_t(spark, root).by_name())


def _reference_columns(t: CaseTables):
    tables = t.by_name()
    return {name: (tables[name], cols) for name, cols in REFERENCE_COLUMNS.items()}


def distinct_key_counts(spark: SparkSession, root: str) -> DataFrame:
    return prof.distinct_counts(_reference_columns(_t(spark, root)), exact=True)


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    return prof.distinct_counts(_reference_columns(_t(spark, root)), exact=False)


def key_fanout_check(spark: SparkSession, root: str) -> DataFrame:
    return prof.key_fanout(_t(spark, root).by_name())


def column_profile_by_month(spark: SparkSession, root: str, store: str | None = None, again=()) -> DataFrame:
    """Fill and distinct counts of every column per month and so far; stored months are not read again unless in ``again``."""
    times = {"support_cases": "created_at", "case_comments": "created_at", "case_defects": "created_at",
             "case_history": "created_at", "case_escalations": "escalated_at"}
    tables = {name: (scan_table(spark, root, name), time) for name, time in times.items()}
    return monthly_profile.column_profile_by_month(spark, tables, store or new_work_path(spark, "column-profiles"), again)


def hot_keys(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Cases and accounts that stand on at least ``share`` of a table's rows, where work grouped by them piles up."""
    columns = {"support_cases": "account_id", "case_comments": "parent_id", "case_defects": "case_c",
               "case_history": "case_id", "case_escalations": "case_id"}
    return heavy_values({(table, c): scan_table(spark, root, table).select(c) for table, c in columns.items()}, share)


def orphan_rows_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    children = {
        # Copies share their id, so collapsing on the two columns needed is enough.
        "case_comments": (t.comments.select("id", "parent_id").dropDuplicates(["id"]), "parent_id"),
        "case_defects": (t.defects, "case_c"),
        "case_history": (t.history.select("id", "case_id").dropDuplicates(["id"]), "case_id"),
        "support_cases": (t.cases, "account_id"),
    }
    parents = {"case_comments": t.cases, "case_defects": t.cases, "case_history": t.cases,
               "support_cases": t.accounts}
    return prof.orphan_counts(children, parents)


def key_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    with_comments = (cm.published(t.comments).where(F.col("parent_id").isNotNull())
                     .select(F.col("parent_id").alias("case_id")).distinct().withColumn("c", F.lit(1)))
    with_changes = st.state_changes(t.history).select("case_id").distinct().withColumn("h", F.lit(1))
    both = with_comments.join(with_changes, "case_id", "full")
    return both.agg(
        F.count("c").alias("n_cases_with_comments"),
        F.count("h").alias("n_cases_with_changes"),
        F.count(F.when(F.col("c").isNotNull() & F.col("h").isNotNull(), 1)).alias("n_cases_in_both"),
    )


# ---------------------------------------------------------------- streams


def comment_counters_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    from caselens.streaming.incremental import comment_counters_stream as run

    return run(spark, root, work_dir)


def customer_reply_times_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    from caselens.streaming.incremental import customer_reply_times_stream as run

    return run(spark, root, work_dir)


def defect_features_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    from caselens.streaming.incremental import defect_features_stream as run

    return run(spark, root, work_dir)


def features_by_close_date_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    from caselens.streaming.incremental import features_by_close_date_stream as run

    return run(spark, root, work_dir)
