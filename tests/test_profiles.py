"""Approximate profiles against exact answers, and the block checks' failure path."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caselens import jobs
from caselens.plans.comments_sql import CASE_RESOLUTION_HOURS_SQL, FIRST_SUPPORT_RESPONSE_SQL
from caselens.plans.profiling_sql import DISTINCT_KEY_COUNTS_SQL
from conftest import duck_for


def test_thread_length_quantiles_within_one_percent_rank(spark, sf001):
    lengths = sorted(
        r[0] for r in duck_for(sf001).execute(
            "SELECT count(*) FROM (SELECT DISTINCT * FROM case_comments WHERE is_published AND parent_id IS NOT NULL)"
            " GROUP BY parent_id"
        ).fetchall()
    )
    n = len(lengths)
    got = {r["p"]: r["thread_length"] for r in jobs.approx_thread_length_quantiles(spark, sf001).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, value in got.items():
        ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
        assert ranks, (p, value)
        target = p * n
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (p, value)


@pytest.mark.parametrize("root", ["sf001", "odd"])
def test_first_response_by_product_month_against_exact(spark, request, root):
    folder = request.getfixturevalue(root)
    per_case = duck_for(folder).execute(
        f"SELECT s.product_c, CAST(date_trunc('month', s.created_at) AS DATE) AS m, f.response_hours"
        f" FROM support_cases s JOIN ({FIRST_SUPPORT_RESPONSE_SQL}) f ON f.case_id = s.id"
    ).fetchall()
    groups: dict = {}
    for product, month, hours in per_case:
        groups.setdefault((product, month), []).append(hours)
    got = jobs.first_response_by_product_month(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["product_category"], r["open_month"])]
        replied = sorted(v for v in values if v is not None)
        assert (r["n_case"], r["n_replied"]) == (len(values), len(replied))
        assert r["prop_replied"] == pytest.approx(len(replied) / len(values))
        for p, col in ((0.5, "p50_response_hours"), (0.9, "p90_response_hours")):
            if not replied:
                assert r[col] is None
                continue
            # The sketch returns a value of the group whose rank is within 1/accuracy of p.
            ranks = [i + 1 for i, v in enumerate(replied) if v == pytest.approx(r[col])]
            assert ranks, (r, col)
            assert min(abs(k - p * len(replied)) for k in ranks) <= 1 + len(replied) / 10_000, (r, col)


@pytest.mark.parametrize("root", ["sf001", "odd"])
def test_thread_length_at_close_by_label_against_exact(spark, request, root):
    folder = request.getfixturevalue(root)
    per_case = duck_for(folder).execute(
        f"SELECT has_escalated_val, CAST(date_trunc('month', case_closed_at) AS DATE), n_comment_by_close"
        f" FROM ({CASE_RESOLUTION_HOURS_SQL}) r WHERE case_closed_at IS NOT NULL"
    ).fetchall()
    groups: dict = {}
    for label, month, n in per_case:
        groups.setdefault((label, month), []).append(n)
    got = jobs.thread_length_at_close_by_label(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["has_escalated_val"], r["close_month"])])
        assert r["n_case"] == len(values)
        assert r["mean_comments"] == pytest.approx(sum(values) / len(values))
        for p, col in ((0.5, "p50_comments"), (0.9, "p90_comments"), (0.99, "p99_comments")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, (r, col)
            assert min(abs(k - p * len(values)) for k in ranks) <= 1 + len(values) / 10_000, (r, col)


@pytest.mark.parametrize("root", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, root):
    folder = request.getfixturevalue(root)
    exact = {(t, c): n for t, c, n in duck_for(folder).execute(DISTINCT_KEY_COUNTS_SQL).fetchall()}
    got = jobs.approx_distinct_profile(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r["table_name"], r["column_name"])]
        assert abs(r["approx_distinct"] - n) <= 0.05 * n, (r, n)


def test_block_checks_fail_on_fan_out(spark, tiny):
    from caselens.plans import features as ft
    from caselens.sources.tables import CaseTables, load_tables

    t = load_tables(spark, tiny)
    # Doubling the case table makes every profile lookup match twice.
    doubled = t.cases.unionByName(t.cases)
    broken = CaseTables(t.accounts, doubled, t.comments, t.defects, t.history)
    with pytest.raises(PySparkException):
        ft.feature_block_checks(broken).collect()
    assert ft.feature_block_checks(t).where(F.col("n_rows") != F.col("n_ids")).count() == 0
