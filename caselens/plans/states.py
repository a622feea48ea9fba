"""Severity and priority timelines rebuilt from the field-change log.

The log is entity-attribute-value: one row per changed field.  Severity and
priority changes are widened into sparse columns, a starting state is put in
front of each case's changes, the gaps are filled forward and the result is
read as of each comment's time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions.expressions import change_flag, is_true, safe_ratio, whole_number
from caselens.functions.scales import PRIORITY_HISTORY, PRIORITY_NARROW, encode
from caselens.operators.recent import recent_values
from caselens.operators.running import (
    KeySplit,
    Measure,
    asof_aggregates,
    count_of,
    last_of,
    max_of,
    running_aggregates,
    sum_of,
)

SEVERITY_FIELD = "Severity__c"
PRIORITY_FIELD = "Priority"

STATE_COLUMNS = [
    "serverity_priority_aggregate_created_at",
    "severity_max_up_to_comment", "severity_avg_up_to_comment", "severity_count_up_to_comment",
    "severity_latest_up_to_comment",
    "priority_max_up_to_comment", "priority_avg_up_to_comment", "priority_count_up_to_comment",
    "priority_latest_up_to_comment",
]


def _changes(history: DataFrame) -> DataFrame:
    # Copies are equal in every column, so the field filter goes first and
    # reaches the scan, and a whole-row distinct collapses them with a hash
    # aggregation; only severity and priority rows are shuffled.
    h = history.where(F.col("field").isin(SEVERITY_FIELD, PRIORITY_FIELD)).dropDuplicates()
    sev = F.col("field") == SEVERITY_FIELD
    pri = F.col("field") == PRIORITY_FIELD
    return h.withColumns(
        {
            "severity": F.when(sev, whole_number("new_value")),
            "priority": F.when(pri, encode("new_value", PRIORITY_HISTORY)),
            "old_severity": F.when(sev, whole_number("old_value")),
            "old_priority": F.when(pri, encode("old_value", PRIORITY_HISTORY)),
        }
    ).where(F.col("severity").isNotNull() | F.col("priority").isNotNull())


def state_changes(history: DataFrame) -> DataFrame:
    """Severity and priority changes, one sparse column per field."""
    return _changes(history).select("id", "case_id", "created_at", "created_date", "severity", "priority")


def state_transitions(history: DataFrame) -> DataFrame:
    """Changes with old and new values and whether each really changed."""
    return _changes(history).select(
        "id", "case_id", "created_at", "severity", "old_severity", "priority", "old_priority",
        change_flag("old_severity", "severity").alias("severity_diff"),
        change_flag("old_priority", "priority").alias("priority_diff"),
    )


def snapshot_state(cases: DataFrame) -> DataFrame:
    """Current severity and narrow-scale priority of closed cases, dated at creation."""
    return cases.where(is_true("is_closed")).select(
        F.col("id").alias("case_id"),
        whole_number("severity_c").alias("severity"),
        encode("priority", PRIORITY_NARROW).alias("priority"),
        "created_at",
    )


def earliest_logged_state(transitions: DataFrame) -> DataFrame:
    """First non-NULL old severity and priority of each case, and its first change time."""
    def first(col: str):
        return F.min(F.when(F.col(col).isNotNull(), F.struct("created_at", F.col(col).alias("v"))))

    g = transitions.groupBy("case_id").agg(
        first("old_severity").alias("s"), first("old_priority").alias("p"),
        F.min("created_at").alias("first_change_at"),
    )
    return g.select("case_id", F.col("s.v").alias("severity"), F.col("p.v").alias("priority"), "first_change_at")


def nth_old_severity(transitions: DataFrame, n: int = 1, split: KeySplit | None = None) -> DataFrame:
    """The n-th non-NULL old severity per case in time order (ties by value).

    Positions come from a running count, so no case's list is ever gathered.
    """
    if n < 1:
        raise ValueError("n counts from 1")
    olds = transitions.where(F.col("old_severity").isNotNull()).select("case_id", "created_at", "old_severity", "id")
    seq = running_aggregates(olds, ["case_id"], ["created_at", "old_severity", "id"], [count_of("_pos")], split=split)
    nth = seq.where(F.col("_pos") == n).select("case_id", F.col("old_severity").alias("nth_old_severity"))
    counts = transitions.groupBy("case_id").agg(F.count("old_severity").alias("n_old_severity"))
    return counts.join(nth, "case_id", "left").select("case_id", "nth_old_severity", "n_old_severity")


def initial_state(snapshot: DataFrame, earliest: DataFrame) -> DataFrame:
    """Logged original severity/priority when known, else the case's current value."""
    h = earliest.select("case_id", F.col("severity").alias("_hs"), F.col("priority").alias("_hp"))
    j = snapshot.join(h, "case_id", "left")
    return j.select(
        "case_id",
        F.coalesce("_hs", "severity").alias("severity"),
        F.coalesce("_hp", "priority").alias("priority"),
        F.col("severity").alias("wrong_severity"), F.col("priority").alias("wrong_priority"),
        change_flag("_hs", "severity").alias("severity_diff"),
        "created_at",
    )


def state_timeline(initial: DataFrame, changes: DataFrame) -> DataFrame:
    """Initial rows (src 0) and changes (src 1), repeats collapsed to the smallest src."""
    a = initial.select("case_id", "created_at", "priority", "severity", F.lit(0).alias("src"))
    b = changes.select("case_id", "created_at", "priority", "severity", F.lit(1).alias("src"))
    return a.unionByName(b).groupBy("case_id", "created_at", "priority", "severity").agg(
        F.min("src").alias("src")
    )


FILL_ORDER = ["created_at", "src", "raw_priority", "raw_severity"]


def _fill(timeline: DataFrame, keys: list[str], order: list[str], split: KeySplit | None) -> DataFrame:
    t = timeline.select(
        "case_id", "created_at", "src",
        F.col("priority").alias("raw_priority"), F.col("severity").alias("raw_severity"),
    )
    out = running_aggregates(
        t, keys, order,
        [last_of("_p", order, "raw_priority"), last_of("_s", order, "raw_severity")],
        split=split,
    )
    return out.select(
        "case_id", "created_at", "src", "raw_priority", "raw_severity",
        F.col("_p.value").alias("priority"), F.col("_s.value").alias("severity"),
    )


def filled_timeline(timeline: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Carry severity and priority forward within each case."""
    return _fill(timeline, ["case_id"], FILL_ORDER, split)


def filled_timeline_global(timeline: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Carry values forward over the whole table in time order, across cases.

    There is no partition key, so the table is cut into time buckets at
    quantiles of ``created_at``; each bucket fills itself and the last values
    of earlier buckets are carried in.
    """
    order = ["created_at", "case_id", "src", "raw_priority", "raw_severity"]
    return _fill(timeline, [], order, split)


def _state_measures(order: list[str]):
    return [
        max_of("serverity_priority_aggregate_created_at", F.col("created_at")),
        max_of("severity_max_up_to_comment", "severity"),
        sum_of("_ss", F.col("severity").cast("long")),
        count_of("severity_count_up_to_comment", "severity"),
        last_of("_sl", order, "severity"),
        max_of("priority_max_up_to_comment", "priority"),
        sum_of("_ps", F.col("priority").cast("long")),
        count_of("priority_count_up_to_comment", "priority"),
        last_of("_pl", order, "priority"),
    ]


def _finish_state(df: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    return df.withColumns(
        {
            "severity_avg_up_to_comment": safe_ratio("_ss", "severity_count_up_to_comment"),
            "priority_avg_up_to_comment": safe_ratio("_ps", "priority_count_up_to_comment"),
            "severity_count_up_to_comment": F.coalesce("severity_count_up_to_comment", zero),
            "priority_count_up_to_comment": F.coalesce("priority_count_up_to_comment", zero),
            "severity_latest_up_to_comment": F.col("_sl.value"),
            "priority_latest_up_to_comment": F.col("_pl.value"),
        }
    ).drop("_ss", "_ps", "_sl", "_pl")


def add_state_features(spine: DataFrame, changes: DataFrame, split: KeySplit | None = None,
                       spine_distinct_on=()) -> DataFrame:
    """Statistics of all severity/priority changes at or before each spine row."""
    order = ["created_at", "priority", "severity"]
    out = asof_aggregates(spine, changes, ["case_id"], "created_at", _state_measures(order), split=split,
                          spine_distinct_on=spine_distinct_on)
    return _finish_state(out)


def add_timeline_features(spine: DataFrame, filled: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Statistics of the case's filled timeline up to each spine row."""
    ev = filled.select(
        "case_id", "created_at", "src", "raw_priority", "raw_severity", "priority", "severity"
    )
    out = asof_aggregates(spine, ev, ["case_id"], "created_at", _state_measures(FILL_ORDER), split=split)
    return _finish_state(out)


def _newest_group(df: DataFrame, within: list[str]) -> DataFrame:
    """Per ``(case_id, created_at)``: statistics and the last row in ``within`` order."""
    return df.groupBy("case_id", "created_at").agg(
        F.count("severity").alias("sn"), F.max("severity").alias("sx"),
        F.sum(F.col("severity").cast("long")).alias("ss"),
        F.count("priority").alias("pn"), F.max("priority").alias("px"),
        F.sum(F.col("priority").cast("long")).alias("ps"),
        F.max(F.struct(*within, F.col("severity").alias("ls"), F.col("priority").alias("lp"))).alias("last"),
    )


def _add_newest_only(spine: DataFrame, groups: DataFrame, split: KeySplit | None,
                     spine_distinct_on=()) -> DataFrame:
    latest = Measure("_g", "max", F.struct("created_at", "sn", "sx", "ss", "pn", "px", "ps", "last"))
    out = asof_aggregates(spine, groups, ["case_id"], "created_at", [latest], split=split,
                          spine_distinct_on=spine_distinct_on)
    zero = F.lit(0).cast("long")
    return out.withColumns(
        {
            "serverity_priority_aggregate_created_at": F.col("created_at"),
            "severity_max_up_to_comment": F.col("_g.sx"),
            "severity_avg_up_to_comment": safe_ratio("_g.ss", "_g.sn"),
            "severity_count_up_to_comment": F.coalesce(F.col("_g.sn"), zero),
            "severity_latest_up_to_comment": F.col("_g.last.ls"),
            "priority_max_up_to_comment": F.col("_g.px"),
            "priority_avg_up_to_comment": safe_ratio("_g.ps", "_g.pn"),
            "priority_count_up_to_comment": F.coalesce(F.col("_g.pn"), zero),
            "priority_latest_up_to_comment": F.col("_g.last.lp"),
        }
    ).drop("_g")


def add_state_features_literal(spine: DataFrame, changes: DataFrame, split: KeySplit | None = None,
                               spine_distinct_on=()) -> DataFrame:
    """Only the changes at the newest matching time; latest is that time's last row."""
    groups = _newest_group(changes, ["priority", "severity"])
    return _add_newest_only(spine, groups, split, spine_distinct_on)


def add_timeline_features_literal(spine: DataFrame, filled_global: DataFrame,
                                  split: KeySplit | None = None) -> DataFrame:
    """Newest-time-only statistics over the table-wide filled timeline."""
    groups = _newest_group(filled_global, ["src", "raw_priority", "raw_severity"])
    return _add_newest_only(spine, groups, split)


def previous_severity(changes: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """The case's last non-NULL severity strictly before each change."""
    order = ["created_at", "priority", "severity", "id"]
    out = running_aggregates(changes, ["case_id"], order, [last_of("_prev", order, "severity")],
                             include_current=False, split=split)
    return out.select("id", "case_id", "created_at", "severity", F.col("_prev.value").alias("previous_severity"))


def cases_without_history(cases: DataFrame, changes: DataFrame) -> DataFrame:
    closed = cases.where(is_true("is_closed")).select(
        F.col("id").alias("case_id"), F.col("created_at").alias("case_created_at")
    )
    return closed.join(changes.select("case_id").distinct(), "case_id", "left_anti")


def priority_scale_codes(cases: DataFrame) -> DataFrame:
    from caselens.functions.scales import PRIORITY_WIDE

    return cases.select(
        F.col("id").alias("case_id"), "priority",
        encode("priority", PRIORITY_WIDE).alias("priority_wide"),
        encode("priority", PRIORITY_NARROW).alias("priority_narrow"),
        encode("priority", PRIORITY_HISTORY).alias("priority_history"),
    )


def first_change_time(changes: DataFrame) -> DataFrame:
    return changes.groupBy("case_id").agg(
        F.min("created_at").alias("first_change_at"), F.count(F.lit(1)).alias("n_changes")
    )


def global_latest_change(spine: DataFrame, changes: DataFrame, split: KeySplit | None = None,
                         spine_distinct_on=()) -> DataFrame:
    """Newest change time of any case at each spine row, and the own case's changes at it."""
    times = changes.select("created_at").distinct()
    found = asof_aggregates(
        spine, times, [], "created_at", [max_of("latest_change_at", F.col("created_at"))], split=split,
        spine_distinct_on=spine_distinct_on,
    )
    per_time = changes.groupBy("case_id", F.col("created_at").alias("latest_change_at")).agg(
        F.count(F.lit(1)).alias("n_own_changes_at_latest")
    )
    out = found.join(per_time, ["case_id", "latest_change_at"], "left")
    return out.select(
        "comment_id", "case_id", "created_at", "latest_change_at",
        F.coalesce("n_own_changes_at_latest", F.lit(0).cast("long")).alias("n_own_changes_at_latest"),
    )


def timeline_of(cases: DataFrame, history: DataFrame, literal: bool = False) -> DataFrame:
    """The severity/priority timeline, with logged (or, literally, current) initial values."""
    changes = state_changes(history)
    snapshot = snapshot_state(cases)
    if literal:
        return state_timeline(snapshot, changes)
    return state_timeline(initial_state(snapshot, earliest_logged_state(state_transitions(history))), changes)


def recent_state_values(spine: DataFrame, filled: DataFrame, k: int = 5, split: KeySplit | None = None) -> DataFrame:
    """Add the last ``k`` recorded severities and priorities of the case at each spine row, newest first.

    Severities and priorities are listed apart; each list then follows its newest
    value to the rows after it. Lists never grow beyond ``k``.
    """
    logged = filled.select("case_id", *FILL_ORDER, F.explode(F.array(F.lit("severity"), F.lit("priority"))).alias("_of"))
    value = F.when(F.col("_of") == "severity", F.col("raw_severity")).otherwise(F.col("raw_priority"))
    valued = logged.withColumn("_value", value).where(F.col("_value").isNotNull())
    lists = recent_values(valued, ["case_id", "_of"], FILL_ORDER, "_value", "_values", k, split)
    of = lambda kind: F.when(F.col("_of") == kind, F.col("_values"))
    found = asof_aggregates(
        spine, lists, ["case_id"], "created_at",
        [last_of("_severities", FILL_ORDER, of("severity")), last_of("_priorities", FILL_ORDER, of("priority"))], split=split,
    )
    or_empty = lambda c: F.coalesce(F.col(f"{c}.value"), F.array().cast("array<int>"))
    return found.withColumns({
        "recent_severities": or_empty("_severities"), "recent_priorities": or_empty("_priorities")
    }).drop("_severities", "_priorities")


def case_state_lookup(cases: DataFrame, history: DataFrame, case_id: str) -> DataFrame:
    """The filled timeline of one case, numbered in order."""
    one_cases = cases.where(F.col("id") == F.lit(case_id))
    one_history = history.where(F.col("case_id") == F.lit(case_id))
    filled = filled_timeline(timeline_of(one_cases, one_history))
    seq = running_aggregates(filled, [], FILL_ORDER, [count_of("seq")])
    return seq.withColumn("seq", F.col("seq").cast("int")).select(
        "case_id", "created_at", "src", "raw_priority", "raw_severity", "priority", "severity", "seq"
    )
