"""Month-by-month backfill: resume after a stop, rewrite unfinished months, rerun one month."""

from __future__ import annotations

import datetime as dt
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from caselens.plans import features as ft
from caselens.plans.backfill import finished_months, read_backfill, run_backfill
from caselens.sources.tables import load_tables
from compare import assert_same_rows

START, END = dt.date(2023, 5, 1), dt.date(2023, 9, 1)


def _expected(t):
    rows = ft.features_by_close_date(t, dt.datetime(2023, 5, 1), dt.datetime(2023, 9, 1))
    return rows.withColumn("close_month", F.trunc("case_closed_at", "month"))


def test_resume_after_stop_equals_whole_range(spark, tiny):
    t = load_tables(spark, tiny)
    out = tempfile.mkdtemp(prefix="caselens-backfill-") + "/table"
    first = run_backfill(spark, t, out, START, dt.date(2023, 7, 1))
    assert first == [dt.date(2023, 5, 1), dt.date(2023, 6, 1)]
    # A month that was being written when the run stopped: a partial partition, not recorded.
    partial = _expected(t).where(F.col("close_month") == F.lit(dt.date(2023, 8, 1))).limit(1)
    partial.withColumn("n_comment", F.lit(-1).cast("long")).write.mode("append").partitionBy(
        "close_month").parquet(out)
    second = run_backfill(spark, t, out, START, END, months_per_job=2)
    assert second == [dt.date(2023, 7, 1), dt.date(2023, 8, 1)]
    assert finished_months(spark, out) == {dt.date(2023, 5, 1), dt.date(2023, 6, 1), dt.date(2023, 7, 1),
                                           dt.date(2023, 8, 1)}
    stored = read_backfill(spark, out)
    assert_same_rows(stored, _expected(t).toPandas())
    assert stored.where(F.col("n_comment") < 0).count() == 0


def test_rerun_replaces_only_that_month(spark, tiny):
    t = load_tables(spark, tiny)
    out = tempfile.mkdtemp(prefix="caselens-backfill-") + "/table"
    run_backfill(spark, t, out, START, END, months_per_job=4)
    before = read_backfill(spark, out).toPandas()
    assert run_backfill(spark, t, out, START, END) == []
    again = run_backfill(spark, t, out, START, END, rerun=[dt.date(2023, 6, 1)])
    assert again == [dt.date(2023, 6, 1)]
    assert_same_rows(read_backfill(spark, out), before)


def test_label_balance_of_stored_table_matches_the_job(spark, tiny):
    from caselens import jobs

    t = load_tables(spark, tiny)
    out = tempfile.mkdtemp(prefix="caselens-backfill-") + "/table"
    run_backfill(spark, t, out, START, END, months_per_job=4)
    stored = ft.label_balance_by_close_month(read_backfill(spark, out))
    assert_same_rows(stored, jobs.label_balance_by_close_month(spark, tiny, START, END).toPandas())
    assert stored.count() > 0


def test_rerun_of_a_month_that_lost_its_rows_leaves_none(spark, tiny):
    t = load_tables(spark, tiny)
    out = tempfile.mkdtemp(prefix="caselens-backfill-") + "/table"
    run_backfill(spark, t, out, START, END, months_per_job=4)
    june = (F.col("close_month") == F.lit(dt.date(2023, 6, 1)))
    others = read_backfill(spark, out).where(~june).toPandas()
    assert read_backfill(spark, out).where(june).count() > 0
    later = replace(t, cases=t.cases.where(F.coalesce(F.date_trunc("month", "closed_at") != dt.datetime(2023, 6, 1), F.lit(True))))
    run_backfill(spark, later, out, START, END, rerun=[dt.date(2023, 6, 1)])
    assert read_backfill(spark, out).where(june).count() == 0
    assert_same_rows(read_backfill(spark, out), others)
