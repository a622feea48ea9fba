"""Point-in-time feature tables: one row per comment, labelled by escalation.

Two jobs answer "when this comment was written, what was known about its
case, and did the case escalate?":

* ``features_by_close_date``: every published comment, plus the opening
  description, of the cases closed in a range;
* ``features_by_comment_date``: every published comment written in a range,
  with the account's escalation history.

Each has a ``literal`` mode that reproduces the original SQL with its quirks
(newest-time-only aggregates, a table-wide forward fill, label leakage) and
an ``intended`` mode (the default) that computes what the column names say.

The spine is narrow (no bodies) and flows through the blocks one after the
other, so no block is joined back on comment id; the bodies join once at the
end.  Every as-of block is a single union-and-scan per case.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.functions.expressions import safe_ratio
from caselens.functions.scales import PRIORITY_WIDE
from caselens.operators.running import KeySplit
from caselens.plans import accounts as acc
from caselens.plans import comments as cm
from caselens.plans import defects as dfx
from caselens.plans import states as st
from caselens.sources.tables import CaseTables

MODES = ("intended", "literal")

CLOSE_DATE_COLUMNS = [
    "comment_id", "case_id", "created_at", "comment_body", "customer_comment_boo", "n_comment",
    "n_customer_comment", "n_support_comment", "case_closed_at", "case_created_at", "has_escalated_val",
    "account_id", "case_number", "subject", "product_category", "account_name", "account_country",
    "account_country_code", *dfx.DEFECT_COLUMNS, *st.STATE_COLUMNS,
]

_TYPES = {
    "string": T.StringType(), "timestamp": T.TimestampNTZType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "double": T.DoubleType(),
}
# Stored types of the close-date table, for reading it back from Parquet.
CLOSE_DATE_SCHEMA = T.StructType([
    T.StructField(name, _TYPES[kind]) for name, kind in zip(CLOSE_DATE_COLUMNS, (
        "string string timestamp string int bigint bigint bigint timestamp timestamp int string string string "
        "string string string string timestamp bigint double double timestamp int double bigint int int double "
        "bigint int").split())
])

COMMENT_DATE_COLUMNS = [
    "id", "parent_id", "created_at", "created_date", "comment_body", "is_published", "customer_comment_boo",
    "n_comment", "n_customer_comment", "n_support_comment", "case_analyze_close_at", "has_escalated_val",
    "n_escalated", "n_case", "prop_escalated", "avg_priority", "avg_severity", "account_id",
    *dfx.DEFECT_COLUMNS, *st.STATE_COLUMNS,
]


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")


def close_date_state_events(t: CaseTables, mode: str, cases_in_scope: DataFrame | None = None,
                            split: KeySplit | None = None) -> DataFrame:
    """The filled severity/priority timeline the close-date job reads.

    Intended: per-case fill of the logged timeline, restricted to the cases in
    scope (no other case can reach them).  Literal: the table-wide fill over
    every case, which is why it cannot be restricted.
    """
    if mode == "literal":
        return st.filled_timeline_global(st.timeline_of(t.cases, t.history, literal=True))
    cases = t.cases
    if cases_in_scope is not None:
        # Only the cases are restricted: a join of the change log by case would
        # put a busy case's whole log into one task.
        cases = cases.join(cases_in_scope.withColumnRenamed("case_id", "id"), "id", "left_semi")
    return st.filled_timeline(st.timeline_of(cases, t.history), split)


def labelled_spine(t: CaseTables, start=cm.CLOSE_START, end=cm.CLOSE_END, countries=None,
                   split: KeySplit | None = None, bodies: bool = True):
    """The close-date spine, and its rows joined to their case's label and profile.

    These are exactly the rows of the close-date table: the feature blocks
    that follow add columns, never rows.
    """
    profile = acc.case_profile(t.cases, t.accounts).select("case_id", *acc.PROFILE_AT_COMMENT)
    if countries is not None:
        profile = acc.in_focus_countries(profile, countries)
    spine = cm.close_date_spine(t.comments, t.cases, start, end, split, bodies)
    # The spine is narrow here; attaching the profile later would carry
    # wider rows through every as-of shuffle.
    return spine, (split or KeySplit(("case_id",))).join(spine.rows, profile, "created_at")


def close_date_blocks(t: CaseTables, start=cm.CLOSE_START, end=cm.CLOSE_END, mode: str = "intended",
                      countries=None, split: KeySplit | None = None,
                      choose: Callable[[DataFrame], DataFrame] | None = None, bodies: bool = True):
    """The spine, and the spine with profile, defect and state columns (no bodies).

    ``choose`` may drop labelled rows or add columns before the feature blocks,
    whose values do not depend on other rows. Pass ``bodies=False`` where no
    bodies will be joined to the rows.
    """
    _check_mode(mode)
    if split is None:
        split = cm.case_split(t)
    spine, rows = labelled_spine(t, start, end, countries, split, bodies)
    if choose is not None:
        rows = choose(rows)
    if mode == "literal":
        rows = dfx.add_defect_features_literal(rows, t.defects, split)
        filled = close_date_state_events(t, mode)
        rows = st.add_timeline_features_literal(rows, filled, split)
    else:
        rows = dfx.add_defect_features(rows, t.defects, split)
        in_scope = cm.cases_closed_in(t.cases, start, end).select("case_id")
        filled = close_date_state_events(t, mode, in_scope, split)
        rows = st.add_timeline_features(rows, filled, split)
    return spine, rows


def features_by_close_date(t: CaseTables, start=cm.CLOSE_START, end=cm.CLOSE_END, mode: str = "intended",
                           countries=None, split: KeySplit | None = None) -> DataFrame:
    """One labelled row per published comment and opening row of cases closed in range.

    Only closed cases are kept (the label exists only for them).  ``countries``
    restricts the rows to accounts billed in those countries, applied before
    the as-of blocks.
    """
    spine, rows = close_date_blocks(t, start, end, mode, countries, split)
    return spine.with_bodies(rows).select(*CLOSE_DATE_COLUMNS)


def features_by_comment_date(t: CaseTables, start=cm.COMMENT_DATE_START, end=cm.COMMENT_DATE_END,
                             mode: str = "intended", split: KeySplit | None = None) -> DataFrame:
    """One labelled row per published comment written in range, with account history.

    Rows whose case is not closed, or that predate their case, are dropped.
    Intended mode counts only the account's other cases closed before this
    case opened; literal mode uses the running history, which includes the
    case's own label.
    """
    _check_mode(mode)
    if split is None:
        split = cm.case_split(t)
    counted, bodies = cm.comment_activity_parts(t.comments, start, end, split.renamed(["parent_id"]))
    if mode == "literal":
        history = acc.account_running_history(t.cases)
    else:
        history = acc.prior_history(t.cases, PRIORITY_WIDE)
    h = history.select(
        F.col("case_id").alias("parent_id"), F.col("case_created_at").alias("_copen"),
        F.col("case_closed_at").alias("case_analyze_close_at"), "has_escalated_val", "n_escalated",
        "n_case", "prop_escalated", "avg_priority", "avg_severity", "account_id",
    )
    rows = split.renamed(["parent_id"]).join(counted, h, "created_at").where(F.col("created_at") >= F.col("_copen")).drop("_copen")
    rows = rows.withColumn("case_id", F.col("parent_id"))
    changes = st.state_changes(t.history)
    if mode == "literal":
        rows = dfx.add_defect_features_literal(rows, t.defects, split)
        rows = st.add_state_features_literal(rows, changes, split)
    else:
        rows = dfx.add_defect_features(rows, t.defects, split)
        rows = st.add_state_features(rows, changes, split)
    return cm.attach_activity_bodies(rows, bodies).select(*COMMENT_DATE_COLUMNS)


def feature_block_checks(t: CaseTables, start=cm.CLOSE_START, end=cm.CLOSE_END,
                         split: KeySplit | None = None) -> DataFrame:
    """Row and distinct-id counts per block of the close-date job.

    Fails the job (``raise_error``) when a block lost or duplicated rows.
    """
    if split is None:
        split = cm.case_split(t)
    spine = cm.close_date_spine(t.comments, t.cases, start, end, split).rows
    profile = acc.case_profile(t.cases, t.accounts)
    blocks = {
        "spine": spine,
        "profile": acc.add_profile(spine, profile),
        "defects": dfx.add_defect_features(spine, t.defects, split),
        "state": st.add_timeline_features(
            spine, close_date_state_events(t, "intended", cm.cases_closed_in(t.cases, start, end).select("case_id"),
                                           split), split),
        "result": features_by_close_date(t, start, end, split=split),
    }
    counts = None
    for name, df in blocks.items():
        c = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("comment_id").alias("n_ids")).select(
            F.lit(name).alias("block"), "n_rows", "n_ids"
        )
        counts = c if counts is None else counts.unionByName(c)
    # Five rows in total, so one unpartitioned window is fine here.
    w = Window.partitionBy(F.lit(0))
    spine_rows = F.max(F.when(F.col("block") == "spine", F.col("n_rows"))).over(w)
    broken = (F.col("n_rows") != F.col("n_ids")) | F.when(
        F.col("block") == "result", F.col("n_rows") > spine_rows
    ).otherwise(F.col("n_rows") != spine_rows)
    return counts.select(
        F.when(broken, F.raise_error(F.concat(F.lit("block lost or duplicated rows: "), F.col("block"))))
        .otherwise(F.col("block")).alias("block"),
        "n_rows", "n_ids",
    )


def label_balance_by_close_month(rows: DataFrame) -> DataFrame:
    """Per close month of close-date feature rows: rows and cases, and how many are escalated.

    Checks the training table's class balance month by month; a long thread
    weighs more in the row share than in the case share.  ``rows`` needs
    ``case_id``, ``case_closed_at`` and ``has_escalated_val`` (the stored
    backfill table has them).  Rows are first reduced per ``(month, case)``,
    combined map-side, so a long thread reaches the shuffle as one row per
    task.
    """
    per_case = rows.groupBy(F.trunc("case_closed_at", "month").alias("close_month"), "case_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("has_escalated_val").alias("_esc"),
    )
    esc = F.coalesce(F.col("_esc"), F.lit(0)).cast("long")
    per_month = per_case.groupBy("close_month").agg(
        F.sum("_rows").alias("n_rows"), F.sum(F.col("_rows") * esc).alias("n_escalated_rows"),
        F.count(F.lit(1)).alias("n_case"), F.sum(esc).alias("n_escalated_case"),
    )
    return per_month.select(
        "close_month", "n_rows", "n_escalated_rows",
        safe_ratio("n_escalated_rows", "n_rows").alias("prop_escalated_rows"),
        "n_case", "n_escalated_case",
        safe_ratio("n_escalated_case", "n_case").alias("prop_escalated_case"),
    )


def _ids(table: DataFrame) -> tuple[str, str]:
    """Names of the comment id and case id columns of a feature table."""
    return ("comment_id", "case_id") if "comment_id" in table.columns else ("id", "parent_id")


def broken_rules(name: str, table: DataFrame) -> DataFrame:
    """What is wrong with a feature table: repeated or missing comment ids, or counters that do not add up."""
    comment, _ = _ids(table)
    adds_up = F.col("n_comment").eqNullSafe(F.col("n_customer_comment") + F.col("n_support_comment"))
    per_id = table.groupBy(comment).agg(F.count("*").alias("n"), F.count_if(~adds_up).alias("wrong"))
    counts = per_id.agg(
        F.count_if(F.col(comment).isNull()).alias("without a comment id"), F.count_if(F.col("n") > 1).alias("repeated comment ids"),
        F.sum("wrong").alias("rows whose counters do not add up"),
    )
    messages = [F.when(F.col(c) > 0, F.concat_ws(" ", F.col(c).cast("string"), F.lit(c))) for c in counts.columns]
    return counts.select(F.explode(F.array_compact(F.array(*messages))).alias("message"))


def release_figures(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, cases and the time they span, for each feature table."""
    figures = None
    for name, table in tables.items():
        row = table.agg(
            F.count("*").alias("n_rows"), F.count_distinct(_ids(table)[1]).alias("n_cases"),
            F.min("created_at").alias("first_comment_at"), F.max("created_at").alias("last_comment_at"),
        ).select(F.lit(name).alias("table_name"), "*")
        figures = row if figures is None else figures.unionByName(row)
    return figures
