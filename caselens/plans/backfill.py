"""Month-by-month backfill of the close-date feature table.

Each calendar month of close times is built as its own Spark job and written
as one partition ``close_month=YYYY-MM-01`` of a Parquet table.  Months are
written with dynamic partition overwrite, so Spark stages a month's files and
swaps the partition in only when the job commits: a month that fails midway
leaves no partial partition behind, and rerunning a month replaces that
month only.  A finished month is then recorded in a small Parquet log under
``_finished`` (ignored by readers of the table, as are all ``_`` folders);
a restarted run skips the recorded months and rewrites any other month
whole.

Every row depends only on its own case, so the union of the months equals
the feature table over the whole range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.operators.running import KeySplit
from caselens.plans import features as ft
from caselens.plans.comments import case_split
from caselens.sources.sinks import is_missing, new_work_path, replace_partitions
from caselens.sources.tables import CaseTables

BACKFILL_START = dt.date(2022, 1, 1)
BACKFILL_END = dt.date(2024, 1, 1)

_LOG_SCHEMA = T.StructType([T.StructField("close_month", T.DateType()),
                            T.StructField("finished_at", T.TimestampNTZType())])


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of the months in ``[start, end)``; both must be first days of months."""
    if start.day != 1 or end.day != 1:
        raise ValueError("start and end must be first days of months")
    out, m = [], start
    while m < end:
        out.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def _next_month(m: dt.date) -> dt.date:
    return dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)


def finished_months(spark: SparkSession, output: str) -> set[dt.date]:
    """Months recorded as finished under ``output`` (one small row per month)."""
    try:
        rows = spark.read.schema(_LOG_SCHEMA).parquet(f"{output}/_finished").select("close_month").distinct()
        return {r[0] for r in rows.collect()}
    except Exception as exc:  # a missing log means nothing is finished yet
        if is_missing(exc):
            return set()
        raise


def month_bounds(first: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Close-time bounds ``[first, end)`` as timestamps at midnight."""
    return dt.datetime(first.year, first.month, first.day), dt.datetime(end.year, end.month, end.day)


def build_months(t: CaseTables, first: dt.date, last: dt.date, split: KeySplit | None = None) -> DataFrame:
    """Close-date feature rows of the consecutive months ``first`` to ``last``, with ``close_month``."""
    rows = ft.features_by_close_date(t, *month_bounds(first, _next_month(last)), split=split)
    return rows.withColumn("close_month", F.trunc("case_closed_at", "month"))


def write_months(spark: SparkSession, t: CaseTables, output: str, months: list[dt.date],
                 split: KeySplit | None = None) -> None:
    """Build consecutive months in one job, replace their partitions, then record them.

    A month without rows is recorded as well, and keeps none of its earlier rows.
    """
    rows = build_months(t, months[0], months[-1], split)
    replace_partitions(rows, output, "close_month", months)
    log = spark.createDataFrame([(m, dt.datetime.now()) for m in months], _LOG_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{output}/_finished")


def _runs(months: list[dt.date], size: int) -> list[list[dt.date]]:
    """Cut ascending months into runs of consecutive months, at most ``size`` long."""
    runs: list[list[dt.date]] = []
    for m in months:
        if runs and len(runs[-1]) < size and _next_month(runs[-1][-1]) == m:
            runs[-1].append(m)
        else:
            runs.append([m])
    return runs


def run_backfill(spark: SparkSession, t: CaseTables, output: str, start: dt.date = BACKFILL_START,
                 end: dt.date = BACKFILL_END, rerun: Iterable[dt.date] = (),
                 months_per_job: int = 1) -> list[dt.date]:
    """Write every month of ``[start, end)`` not yet finished, plus the months in ``rerun``.

    ``months_per_job`` consecutive months share one job (one scan of the
    inputs); a stop loses at most the months of the job that was running.
    Returns the months written by this call.
    """
    done = finished_months(spark, output)
    again = set(rerun)
    todo = [m for m in month_starts(start, end) if m not in done or m in again]
    if not todo:
        return todo
    # Hot cases are measured once for all months.
    split = case_split(t)
    for run in _runs(todo, max(1, months_per_job)):
        write_months(spark, t, output, run, split)
    return todo


def read_backfill(spark: SparkSession, output: str) -> DataFrame:
    """The stored table with its ``close_month`` partition column."""
    schema = T.StructType(list(ft.CLOSE_DATE_SCHEMA.fields) + [T.StructField("close_month", T.DateType())])
    return spark.read.schema(schema).parquet(output).select(*ft.CLOSE_DATE_COLUMNS, "close_month")


def backfill_by_month(spark: SparkSession, t: CaseTables, output: str | None = None,
                      start: dt.date = BACKFILL_START, end: dt.date = BACKFILL_END,
                      months_per_job: int = 1) -> DataFrame:
    """Run (or resume) the backfill into ``output`` and return the stored table.

    Without ``output`` the table goes to a fresh folder under the session's
    shared checkpoint folder.
    """
    target = output or new_work_path(spark, "features_by_month")
    run_backfill(spark, t, target, start, end, months_per_job=months_per_job)
    return read_backfill(spark, target)
