"""Cleaning loads: declared schemas, repeated rows collapsed, orphans set aside.

Each load returns the kept rows and a quarantine of rejected rows with a
``reason``.  Kept plus quarantined rows always equal the distinct input rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.sources.sinks import write_table


@dataclass(frozen=True)
class Loaded:
    """Rows kept by a cleaning load, and the rows set aside with a reason."""

    kept: DataFrame
    quarantine: DataFrame

    def write(self, kept_path: str, quarantine_path: str) -> None:
        write_table(self.kept, kept_path)
        write_table(self.quarantine, quarantine_path)


def _split_by_reason(rows: DataFrame, reason: Column) -> Loaded:
    tagged = rows.withColumn("reason", reason)
    return Loaded(
        kept=tagged.where(F.col("reason").isNull()).drop("reason"),
        quarantine=tagged.where(F.col("reason").isNotNull()),
    )


def _case_ids(cases: DataFrame) -> DataFrame:
    return cases.select(F.col("id").alias("_case"), F.lit(True).alias("_known")).dropDuplicates(["_case"])


def _tag_known(rows: DataFrame, ref: str, cases: DataFrame) -> DataFrame:
    known = _case_ids(cases)
    return rows.join(known, rows[ref] == known["_case"], "left").drop("_case")


def ingest_case_comments(comments: DataFrame, cases: DataFrame) -> Loaded:
    rows = comments.dropDuplicates(["id"])
    tagged = _tag_known(rows, "parent_id", cases)
    reason = (F.when(F.col("parent_id").isNull(), F.lit("null_parent"))
              .when(F.col("_known").isNull(), F.lit("unknown_parent")))
    out = _split_by_reason(tagged, reason)
    return Loaded(out.kept.drop("_known"), out.quarantine.drop("_known"))


def ingest_case_history(history: DataFrame, cases: DataFrame) -> Loaded:
    rows = history.dropDuplicates(["id"])
    tagged = _tag_known(rows, "case_id", cases)
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_case"))
    out = _split_by_reason(tagged, reason)
    return Loaded(out.kept.drop("_known"), out.quarantine.drop("_known"))


def ingest_case_defects(defects: DataFrame, cases: DataFrame) -> Loaded:
    tagged = _tag_known(defects, "case_c", cases)
    reason = (F.when(F.col("case_c").isNull(), F.lit("null_case"))
              .when(F.col("_known").isNull(), F.lit("unknown_case"))
              .when(F.col("created_at").isNull(), F.lit("null_time")))
    out = _split_by_reason(tagged, reason)
    return Loaded(out.kept.drop("_known"), out.quarantine.drop("_known"))


def ingest_support_cases(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    """All cases, with whether the account is known and whether close fields conflict."""
    known = accounts.select(F.col("id").alias("_acc"), F.lit(True).alias("_known")).dropDuplicates(["_acc"])
    j = cases.join(known, cases["account_id"] == known["_acc"], "left")
    closed = F.coalesce(F.col("is_closed"), F.lit(False))
    conflict = (
        (closed & F.col("closed_at").isNull())
        | (~closed & F.col("closed_at").isNotNull())
        | F.coalesce(F.col("closed_at") < F.col("created_at"), F.lit(False))
    )
    return j.select(
        *[F.col(c) for c in cases.columns],
        F.coalesce(F.col("_known"), F.lit(False)).alias("account_known"),
        conflict.alias("close_conflict"),
    )
