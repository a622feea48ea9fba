"""Releases and stored monthly profiles: what readers see before, during and after a run."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from caselens import jobs
from caselens.plans import features as ft
from caselens.plans import features_sql as FS
from caselens.plans.escalation_sql import OPEN_CASE_FEATURES_SQL
from caselens.plans.monthly_profile import column_profile_by_month
from caselens.sources.releases import CheckFailed, publish, read_release, releases
from compare import assert_same_rows
from conftest import duck_for

FIGURES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT {case}) AS n_cases, "
    f"min(created_at) AS first_comment_at, max(created_at) AS last_comment_at FROM ({sql}) q"
    for name, case, sql in (
        ("features_by_close_date", "case_id", FS.FEATURES_BY_CLOSE_DATE_SQL),
        ("features_by_comment_date", "parent_id", FS.FEATURES_BY_COMMENT_DATE_SQL),
        ("open_case_features", "case_id", OPEN_CASE_FEATURES_SQL),
    )
)


def test_release_figures_match_reference(spark, tiny):
    output = tempfile.mkdtemp(prefix="releases-")
    want = duck_for(tiny).execute(FIGURES_SQL).df()
    assert_same_rows(jobs.publish_feature_release(spark, tiny, output), want)
    assert_same_rows(jobs.publish_feature_release(spark, tiny, output), want)
    assert len(releases(spark, output)) == 2


def test_a_failed_run_leaves_the_former_release_current(spark):
    output = tempfile.mkdtemp(prefix="releases-")
    table = lambda n: spark.range(n).select(
        F.col("id").cast("string").alias("comment_id"), F.lit("c").alias("case_id"), F.lit(2).alias("n_comment"),
        F.lit(1).alias("n_customer_comment"), F.lit(1).alias("n_support_comment"))
    first = publish(spark, output, {"a": table(3), "b": table(4)}, ft.broken_rules)
    wrong = {"repeated": table(2).unionByName(table(1)), "sums": table(2).withColumn("n_comment", F.lit(3)), "no id": table(2).withColumn("comment_id", F.lit(None).cast("string"))}
    for bad in wrong.values():
        with pytest.raises(CheckFailed):
            publish(spark, output, {"a": table(5), "b": bad}, ft.broken_rules)
        now = read_release(spark, output, ["a", "b"])
        assert (now["a"].count(), now["b"].count()) == (3, 4)
    publish(spark, output, {"a": table(6), "b": table(7)}, ft.broken_rules)
    assert read_release(spark, output, ["a"])["a"].count() == 6
    assert read_release(spark, output, ["a"], first)["a"].count() == 3


@pytest.mark.parametrize("root", ["sf001", "odd"])
def test_monthly_profiles_match_exact_counts(spark, request, root):
    folder = request.getfixturevalue(root)
    got = jobs.column_profile_by_month(spark, folder).toPandas()
    con = duck_for(folder)
    for name, time in (("case_comments", "created_at"), ("case_escalations", "escalated_at"), ("support_cases", "created_at")):
        rows = got[got.table_name == name]
        for column in rows.column_name.unique():
            want = con.execute(f"""
                WITH m AS (SELECT DISTINCT CAST(date_trunc('month', {time}) AS DATE) AS month FROM {name})
                SELECT m.month, count(*) FILTER (WHERE t.month IS NOT DISTINCT FROM m.month), count(v) FILTER (WHERE t.month IS NOT DISTINCT FROM m.month),
                  count(DISTINCT v) FILTER (WHERE t.month IS NOT DISTINCT FROM m.month), count(DISTINCT v)
                FROM m JOIN (SELECT CAST(date_trunc('month', {time}) AS DATE) AS month, {column} AS v FROM {name}) t ON t.month IS NULL OR t.month <= m.month
                GROUP BY m.month ORDER BY m.month NULLS FIRST""").fetchall()
            mine = rows[rows.column_name == column].sort_values("month", na_position="first")
            assert len(mine) == len(want)
            for a, b in zip(mine.itertuples(), want):
                assert (a.n_rows, a.n_non_null) == b[1:3]
                assert abs(a.approx_distinct - b[3]) <= 0.05 * b[3] and abs(a.approx_distinct_so_far - b[4]) <= 0.05 * b[4]


def test_stored_months_are_read_again_only_on_request(spark):
    store = f"{tempfile.mkdtemp(prefix='profiles-')}/store"
    rows = lambda *values: {"t": (spark.createDataFrame([(v, m) for v, m in values], "v string, at timestamp_ntz"), "at")}
    may, june, july = (dt.datetime(2023, m, 3) for m in (5, 6, 7))
    counts = lambda df: {r["month"] and r["month"].month: r["approx_distinct"] for r in df.where("column_name = 'v'").collect()}
    assert counts(column_profile_by_month(spark, rows(("a", may), ("", may), ("b", july), ("c", None)), store)) == {None: 1, 5: 2, 7: 1}
    changed = rows(("a", may), ("b", june), ("c", june), ("d", july), ("e", july), ("f", None), ("g", None))
    assert counts(column_profile_by_month(spark, changed, store)) == {None: 1, 5: 2, 6: 2, 7: 1}
    assert counts(column_profile_by_month(spark, changed, store, again=[dt.date(2023, 7, 1), None])) == {None: 2, 5: 2, 6: 2, 7: 2}
