"""Escalation risks against a plain Newton solution of the same regression."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caselens import jobs
from caselens.plans import escalation as esc
from caselens.sources.tables import load_tables, scan_table


def _newton_risks(training, scored):
    y, x = training[esc.LABEL].to_numpy(float), training[esc.INPUTS].astype(float)
    if len(set(y)) == 1:
        return np.full(len(scored), y[0])
    mean, x = x.mean(), x.fillna(x.mean())
    varies = [c for c in esc.INPUTS if x[c].nunique() > 1]
    centre, spread = x[varies].mean(), x[varies].std()
    with_one = lambda t: np.column_stack([np.ones(len(t)), (t[varies] - centre) / spread])
    x, weights = with_one(x), np.zeros(len(varies) + 1)
    penalty = np.diag([0.0] + [2 * esc.PENALTY] * len(varies))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + penalty, x.T @ (p - y) / len(y) + penalty @ weights)
    return 1 / (1 + np.exp(-with_one(scored[esc.INPUTS].astype(float).fillna(mean)) @ weights))


def _rows(spark, folder):
    tables, escalations = load_tables(spark, folder), scan_table(spark, folder, "case_escalations")
    return esc.features_until_escalation(tables, escalations, *esc.ALWAYS).select(
        "case_id", "comment_id", "created_at", F.trunc("case_closed_at", "month").alias("month"), esc.LABEL, *esc.INPUTS).toPandas()


@pytest.mark.parametrize("root", ["sf001", "odd"])
def test_risks_minimise_the_penalised_log_loss(spark, request, root):
    folder = request.getfixturevalue(root)
    scored = esc.open_case_features(load_tables(spark, folder)).select("case_id", *esc.INPUTS).toPandas().set_index("case_id")
    got = jobs.escalation_risk_scores(spark, folder).toPandas().set_index("case_id")["risk"]
    assert len(got) == len(scored) and np.allclose(got[scored.index], _newton_risks(_rows(spark, folder), scored), rtol=0.01)


def test_backtest_matches_one_fit_for_each_month(spark, tiny):
    rows, want = _rows(spark, tiny), []
    for month in sorted(rows["month"].unique())[1:]:
        earlier = rows[rows["month"] < month]
        cases = rows[rows["month"] == month].sort_values(["created_at", "comment_id"]).groupby("case_id").tail(1)
        risk, label = _newton_risks(earlier, cases), cases[esc.LABEL].to_numpy(float)
        pairs = np.sign(risk[label == 1][:, None] - risk[label == 0][None, :]) / 2 + 0.5
        want.append((month, len(earlier), len(cases), int(label.sum()), risk.mean(), ((risk - label) ** 2).mean(), pairs.mean() if pairs.size else np.nan))
    got = jobs.escalation_risk_backtest(spark, tiny).toPandas().sort_values("close_month")
    want = pd.DataFrame(want, columns=got.columns)
    assert got.iloc[:, :4].values.tolist() == want.iloc[:, :4].values.tolist()
    assert np.allclose(got.iloc[:, 4:].astype(float), want.iloc[:, 4:].astype(float), rtol=0.02, atol=1e-3, equal_nan=True)


def test_models_of_all_months_share_their_passes(spark, tiny):
    context = spark.sparkContext
    context.setJobGroup("backtest", "models of all months")
    try:
        assert jobs.escalation_risk_backtest(spark, tiny).count() > 10
        assert len(context.statusTracker().getJobIdsForGroup("backtest")) < 150
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("labels", [(), (0.0, 0.0), (1.0, 1.0)])
def test_training_labels_that_do_not_differ(spark, labels):
    columns = ", ".join(f"{c} double" for c in ("label", *esc.INPUTS))
    training = spark.createDataFrame([(y, *map(float, range(i, i + len(esc.INPUTS)))) for i, y in enumerate(labels)], columns)
    asked = spark.createDataFrame([(0.0, *[1.0] * len(esc.INPUTS))], columns)
    assert esc._risk_model(training)(asked).first()["risk"] == (labels[0] if labels else None)
