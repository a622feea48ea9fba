"""Engineering-defect features of comments, as of each comment's time.

A defect counts for a comment when it is linked to the comment's case at or
before the comment's time.  All features come from one union-and-scan per
case (``asof_aggregates``) instead of a range join, so the cost is linear in
comments plus defects even for a case with thousands of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions.expressions import safe_ratio
from caselens.operators.running import KeySplit, Measure, asof_aggregates, count_of, max_of, sum_of
from caselens.plans.comments import published_rows

DEFECT_COLUMNS = [
    "associated_jira_aggregate_created_at", "n_jira_tickets_up_to_comment",
    "bug_weight_max_up_to_comment", "bug_weight_avg_up_to_comment",
]


def defect_events(defects: DataFrame) -> DataFrame:
    """``case_id, created_at, defect_id, bug_weight_c`` of linked, dated defects."""
    return defects.where(F.col("case_c").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("case_c").alias("case_id"), "created_at", F.col("id").alias("defect_id"), "bug_weight_c"
    )


SPINE_ID = ("comment_id",)


def comment_spine_rows(comments: DataFrame) -> DataFrame:
    """Published comments with a case: ``comment_id, case_id, created_at``.

    Identical copies are still present; the as-of scans collapse them on
    ``SPINE_ID`` inside their own partitioning.
    """
    return published_rows(comments).where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("comment_id"), F.col("parent_id").alias("case_id"), "created_at"
    )


def add_defect_features(spine: DataFrame, defects: DataFrame, split: KeySplit | None = None,
                        spine_distinct_on=()) -> DataFrame:
    """Count, max and mean weight of all defects at or before each spine row."""
    ev = defect_events(defects)
    w = F.col("bug_weight_c")
    out = asof_aggregates(
        spine, ev, ["case_id"], "created_at",
        [
            count_of("_n"),
            max_of("bug_weight_max_up_to_comment", w),
            sum_of("_wsum", w),
            count_of("_wn", w),
            max_of("associated_jira_aggregate_created_at", F.col("created_at")),
        ],
        split=split,
        spine_distinct_on=spine_distinct_on,
    )
    return out.withColumns(
        {
            "n_jira_tickets_up_to_comment": F.coalesce(F.col("_n"), F.lit(0).cast("long")),
            "bug_weight_avg_up_to_comment": safe_ratio("_wsum", "_wn"),
        }
    ).drop("_n", "_wsum", "_wn")


def add_defect_features_literal(spine: DataFrame, defects: DataFrame, split: KeySplit | None = None,
                                spine_distinct_on=()) -> DataFrame:
    """Defect features over only the defects at the newest matching time.

    The time column repeats the row's own time.
    """
    ev = defect_events(defects)
    groups = ev.groupBy("case_id", "created_at").agg(
        F.count(F.lit(1)).alias("n"), F.max("bug_weight_c").alias("mx"),
        F.sum("bug_weight_c").alias("s"), F.count("bug_weight_c").alias("c"),
    )
    latest = Measure("_g", "max", F.struct("created_at", "n", "mx", "s", "c"))
    out = asof_aggregates(spine, groups, ["case_id"], "created_at", [latest], split=split,
                          spine_distinct_on=spine_distinct_on)
    return out.withColumns(
        {
            "associated_jira_aggregate_created_at": F.col("created_at"),
            "n_jira_tickets_up_to_comment": F.coalesce(F.col("_g.n"), F.lit(0).cast("long")),
            "bug_weight_max_up_to_comment": F.col("_g.mx"),
            "bug_weight_avg_up_to_comment": safe_ratio("_g.s", "_g.c"),
        }
    ).drop("_g")


def defect_features(comments: DataFrame, defects: DataFrame, split: KeySplit | None = None) -> DataFrame:
    out = add_defect_features(comment_spine_rows(comments), defects, split, spine_distinct_on=SPINE_ID)
    return out.select("comment_id", "case_id", "created_at", *DEFECT_COLUMNS)


def defect_features_literal(comments: DataFrame, defects: DataFrame, split: KeySplit | None = None) -> DataFrame:
    out = add_defect_features_literal(comment_spine_rows(comments), defects, split, spine_distinct_on=SPINE_ID)
    return out.select("comment_id", "case_id", "created_at", *DEFECT_COLUMNS)


def latest_defect_per_comment(comments: DataFrame, defects: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """The newest defect (ties: greatest id) of the case at each comment, as a whole row."""
    ev = defect_events(defects)
    latest = Measure("_d", "max", F.struct("created_at", "defect_id", "bug_weight_c"))
    out = asof_aggregates(comment_spine_rows(comments), ev, ["case_id"], "created_at", [latest], split=split,
                          spine_distinct_on=SPINE_ID)
    return out.select(
        "comment_id", "case_id", "created_at",
        F.col("_d.defect_id").alias("defect_id"), F.col("_d.created_at").alias("defect_created_at"),
        F.col("_d.bug_weight_c").alias("bug_weight_c"),
    )


def running_max_defect_weight(defects: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Highest weight each case had reached by each defect link (ties share)."""
    from caselens.operators.running import running_aggregates

    ev = defect_events(defects)
    out = running_aggregates(ev, ["case_id"], ["created_at"], [max_of("running_max_weight", "bug_weight_c")],
                             frame="range", split=split)
    return out.select("defect_id", "case_id", "created_at", "bug_weight_c", "running_max_weight")
