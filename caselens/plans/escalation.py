"""What precedes an escalation: training rows, scores for open cases, early words and drift.

All build on the close-date feature table. Rows are chosen on the narrow spine,
before the feature blocks run and bodies join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.functions.expressions import escalated_flag, is_true, safe_ratio
from caselens.operators.recent import recent_values
from caselens.operators.running import KeySplit, last_of, running_aggregates, sum_of
from caselens.plans import comments as cm
from caselens.plans import features as ft
from caselens.plans import states as st
from caselens.sources.sinks import new_work_path, write_table
from caselens.sources.tables import CaseTables

#: A range that holds every close time.
ALWAYS = (dt.datetime.min, dt.datetime.max)
LABEL = "has_escalated_val"
NUMBERS = [f.name for f in ft.CLOSE_DATE_SCHEMA if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))]
INPUTS = [name for name in NUMBERS if name != LABEL]
OPEN_CASE_COLUMNS = [c for c in ft.CLOSE_DATE_COLUMNS if c not in (LABEL, "case_closed_at")]
BACKTEST = "close_month date, n_train_rows long, n_cases long, n_escalated long, mean_risk double, brier double, auc double"
#: Comments whose words a task gathers at a time, so that its memory does not grow with the table.
COMMENTS_PER_TASK = 25_000
#: Weight of the squared model weights beside the mean log loss.
PENALTY = 0.005
#: Most passes over the training rows; a fit takes about ten.
PASSES = 100


def first_escalations(escalations: DataFrame) -> DataFrame:
    """``case_id`` and ``first_escalated_at`` of every case with a known escalation time."""
    known = escalations.where(F.col("escalated_at").isNotNull() & F.col("case_id").isNotNull())
    return known.groupBy("case_id").agg(F.min("escalated_at").alias("first_escalated_at"))


def _before_escalation(rows: DataFrame, escalations: DataFrame, split: KeySplit | None = None) -> DataFrame:
    first = first_escalations(escalations)
    timed = split.join(rows, first, "created_at", "left") if split else rows.join(first, "case_id", "left")
    return timed.where(F.col("first_escalated_at").isNull() | (F.col("created_at") < F.col("first_escalated_at")))


def _rows_until_escalation(t: CaseTables, escalations: DataFrame, start, end, bodies: bool = True):
    split = cm.case_split(t)
    return ft.close_date_blocks(t, start, end, split=split, choose=lambda rows: _before_escalation(rows, escalations, split), bodies=bodies)


def features_until_escalation(t: CaseTables, escalations: DataFrame, start=cm.CLOSE_START, end=cm.CLOSE_END) -> DataFrame:
    """Close-date rows written before their case first escalated, with the hours left until then."""
    spine, rows = _rows_until_escalation(t, escalations, start, end)
    return spine.with_bodies(rows).select(
        *ft.CLOSE_DATE_COLUMNS, "first_escalated_at", cm.hours_between("created_at", "first_escalated_at").alias("hours_to_escalation")
    )


def _newest_comment_of_open_cases(t: CaseTables, bodies: bool = True):
    """Spine and feature rows as if every open case closed now: its newest published comment."""
    as_closed = t.cases.where(~F.col("is_closed")).withColumns({"is_closed": F.lit(True), "closed_at": F.lit(cm.CLOSE_START).cast("timestamp_ntz")})

    def newest(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in ("created_at", "comment_id")]
        written = rows.where(F.col("comment_id") != F.col("case_id"))  # the opening row carries the case's id
        last = written.groupBy("case_id").agg(F.max(F.struct("created_at", "comment_id", *rest)).alias("last"))
        return last.select("last.*")

    return ft.close_date_blocks(replace(t, cases=as_closed), *ALWAYS, choose=newest, bodies=bodies)


def open_case_features(t: CaseTables) -> DataFrame:
    """The newest published comment of every open case, with the close-date table's columns but label and close time."""
    spine, rows = _newest_comment_of_open_cases(t)
    return spine.with_bodies(rows).select(*OPEN_CASE_COLUMNS)


def escalation_terms(comments: DataFrame, cases: DataFrame, escalations: DataFrame) -> DataFrame:
    """For every word, the closed cases that used it before escalating or closing, and how many escalated.

    Words are runs of ASCII letters and digits in lower case. Each case counts
    once for a word; copies combine before the shuffle.
    """
    closed = cases.where(is_true("is_closed")).select(F.col("id").alias("case_id"), escalated_flag().alias("escalated")).distinct()
    public = cm.published(comments)
    tasks = -(-public.count() // COMMENTS_PER_TASK) or 1
    dealt = public.withColumn("_row", F.monotonically_increasing_id()).repartition(tasks, "_row")
    written = dealt.select(F.col("parent_id").alias("case_id"), "created_at", "comment_body").join(closed, "case_id")
    lower = F.translate("comment_body", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # the empty word stands for the case itself, so one pass also counts all cases
    words = F.array_union(F.array(F.lit("")), F.coalesce(F.split(lower, "[^a-z0-9]+"), F.array(F.lit(""))))
    used = _before_escalation(written, escalations).select("case_id", "escalated", F.explode(words).alias("term")).distinct()
    counts = used.groupBy("term").agg(F.count("*").alias("n_cases"), F.sum(F.col("escalated").cast("long")).alias("n_escalated"))
    rate = safe_ratio("n_escalated", "n_cases")
    overall = counts.where(F.col("term") == "").select(rate).scalar()
    return counts.where(F.col("term") != "").select(
        "term", "n_cases", "n_escalated", rate.alias("escalation_rate"), safe_ratio(rate, overall).alias("lift")
    )


def feature_drift_by_month(t: CaseTables) -> DataFrame:
    """Fill rate, mean and spread of each numeric column by close month, and the mean's shift in earlier spreads."""
    _, rows = ft.close_date_blocks(t, *ALWAYS, bodies=False)
    figures = lambda c: F.struct(
        F.lit(c).alias("column_name"), F.count("*").alias("n_rows"), (F.count(c) / F.count("*")).alias("fill_rate"),
        F.avg(c).alias("mean"), F.when(F.count(c) > 1, F.stddev_samp(c)).alias("stddev"), (F.min(c) < F.max(c)).alias("varies"),
    )
    by_month = rows.groupBy(F.trunc("case_closed_at", "month").alias("close_month")).agg(F.array(*map(figures, NUMBERS)).alias("figures"))
    months = Window.partitionBy("column_name").orderBy("close_month")  # one row a month
    before = lambda c: F.lag(c).over(months)
    shift = F.when(before("varies"), (F.col("mean") - before("mean")) / before("stddev"))
    return by_month.select("close_month", F.inline("figures")).withColumn("mean_shift", shift).drop("varies")


def _stored_training_rows(t: CaseTables, escalations: DataFrame) -> DataFrame:
    """The numbers and labels of all closed cases' rows up to their escalation, written once for all passes over them."""
    _, rows = _rows_until_escalation(t, escalations, *ALWAYS, bodies=False)
    narrow = rows.select(
        "case_id", "comment_id", "created_at", F.trunc("case_closed_at", "month").alias("close_month"),
        F.col(LABEL).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in INPUTS],
    )
    path = new_work_path(narrow.sparkSession, "risk-training")
    write_table(narrow, path)
    return narrow.sparkSession.read.schema(narrow.schema).parquet(path)


def _known(name: str) -> Column:
    return F.nanvl(F.col(name), F.lit(None).cast("double"))


def _fit_sums(rows: DataFrame, until: np.ndarray, means: np.ndarray, spreads: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each model, the log loss over its rows and that loss's first and second derivatives, in one pass."""
    width = weights.shape[1]

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(until), 1 + width + width * width))
        for batch in batches:
            data = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            data = data[np.argsort(data[:, 0])]
            for k, n in enumerate(np.searchsorted(data[:, 0], until)):
                label = data[:n, 1]
                x = np.column_stack([np.ones(n), np.nan_to_num((data[:n, 2:] - means[k]) / spreads[k])])  # missing: the mean
                odds = x @ weights[k]
                risk = np.exp(-np.logaddexp(0, -odds))
                curve = (x.T * (risk * (1 - risk))) @ x
                totals[k] += np.concatenate([[(np.logaddexp(0, odds) - label * odds).sum()], x.T @ (risk - label), curve.ravel()])
        yield pa.RecordBatch.from_pydict({"place": np.arange(totals.size), "total": totals.ravel()})

    sums = rows.mapInArrow(per_task, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(len(until) * (1 + width + width * width))
    for place, total in sums:
        found[place] = total
    return found.reshape(len(until), -1)


def _risk_models(training: DataFrame, day: Column, until: list[float]) -> list[tuple]:
    """Logistic regressions, one for each of ``until`` (ascending), on the rows with an earlier ``day``.

    Each is ``(rows, bias, weights, means)``. Missing inputs take the column's
    mean; inputs are standardised, and those that never vary have no weight. If
    all labels are equal, so are all risks; without rows the bias is None. All
    models share each pass over the rows, and Newton's method needs few.
    """
    rows = training.select(day.cast("double").alias("_day"), "label", *[_known(c).alias(c) for c in INPUTS])
    figures = [f(c) for f in (F.count, F.avg, F.var_pop, F.min, F.max) for c in INPUTS]
    groups = rows.groupBy("_day").agg(F.count("*"), F.sum("label"), *figures).collect()
    groups = np.array([tuple(g) for g in groups], float).reshape(-1, 3 + len(figures))
    models: list[tuple] = []
    means, spreads = np.zeros((len(until), len(INPUTS))), np.full((len(until), len(INPUTS)), np.inf)
    weights, open_ones = np.zeros((len(until), 1 + len(INPUTS))), []
    for k, end in enumerate(until):
        own = groups[groups[:, 0] < end]
        n, escalated = own[:, 1].sum(), own[:, 2].sum()
        count, mean, variance, least, most = np.split(own[:, 3:], 5, axis=1)
        filled = count.sum(0)
        means[k] = np.nansum(count * mean, 0) / np.maximum(filled, 1)
        squares = np.nansum(count * (variance + (mean - means[k]) ** 2), 0)
        varies = np.fmin.reduce(least, initial=np.inf) < np.fmax.reduce(most, initial=-np.inf)
        spreads[k, varies] = np.sqrt(squares[varies] / (n - 1))
        if 0 < escalated < n:
            weights[k, 0] = np.log(escalated / (n - escalated))
            open_ones.append(k)
        elif n:
            weights[k, 0] = np.inf if escalated else -np.inf
        models.append((int(n),))
    rows_of = np.array([m[0] for m in models], float)
    penalty = np.diag([0.0] + [2 * PENALTY] * len(INPUTS))
    steps, best = np.zeros_like(weights), np.full(len(until), np.inf)
    for _ in range(PASSES):
        if not open_ones:
            break
        sums = _fit_sums(rows, *(np.asarray(v)[open_ones] for v in (until, means, spreads, weights)))
        for k, found in zip(list(open_ones), sums):
            loss, slope, curve = np.split(found / rows_of[k], [1, 1 + len(weights[k])])
            loss = loss[0] + weights[k] @ penalty @ weights[k] / 2
            if loss > best[k] + 1e-9:  # too far: go back half of the step
                steps[k] /= 2
                weights[k] -= steps[k]
                continue
            best[k] = loss
            steps[k] = -np.linalg.solve(curve.reshape(penalty.shape) + penalty, slope + penalty @ weights[k])
            weights[k] += steps[k]
            if np.abs(steps[k]).max() < 1e-4:  # the next step would be about its square
                open_ones.remove(k)
    return [
        (n, float(w[0]) if n else None, (w[1:] / spread).tolist(), mean.tolist())
        for (n,), w, spread, mean in zip(models, weights, spreads, means)
    ]


def _risk(bias: Column, weights: Column, means: Column) -> Column:
    """The risk of a row with the columns ``INPUTS``."""
    odds = bias
    for i, c in enumerate(INPUTS):
        odds = odds + F.get(weights, F.lit(i)) * F.coalesce(_known(c) - F.get(means, F.lit(i)), F.lit(0.0))
    return 1 / (1 + F.exp(-odds))


def _risk_model(training: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit one model on all rows; the result adds ``risk`` to rows with the same inputs, NULL without training rows."""
    _, bias, weights, means = _risk_models(training, F.lit(0), [np.inf])[0]
    return lambda rows: rows.withColumn("risk", _risk(F.lit(bias).cast("double"), F.lit(weights), F.lit(means)))


def escalation_risk_scores(t: CaseTables, escalations: DataFrame) -> DataFrame:
    """The risk that each open case escalates, by logistic regression on closed cases."""
    _, scored = _newest_comment_of_open_cases(t, bodies=False)
    numbers = scored.select("case_id", "comment_id", *[F.col(c).cast("double").alias(c) for c in INPUTS])
    return _risk_model(_stored_training_rows(t, escalations))(numbers).select("case_id", "comment_id", "risk")


def escalation_risk_backtest(t: CaseTables, escalations: DataFrame) -> DataFrame:
    """For each close month, how well a model of all earlier months foretells which of its cases escalate.

    Each case is scored on its newest row. ``auc`` is the share of pairs of an
    escalated and another case that the risks put in order, taken from running
    counts over the risks, so no pairs are formed.
    """
    rows = _stored_training_rows(t, escalations)
    months = [r[0] for r in rows.select("close_month").distinct().orderBy("close_month").collect()]
    rest = [c for c in rows.columns if c not in ("case_id", "created_at", "comment_id")]
    newest = rows.groupBy("case_id").agg(F.max(F.struct("created_at", "comment_id", *rest)).alias("_last")).select("case_id", "_last.*")
    if len(months) < 2:
        return rows.sparkSession.createDataFrame([], BACKTEST)
    day = F.unix_date("close_month")
    models = _risk_models(rows, day, [float((m - dt.date(1970, 1, 1)).days) for m in months[1:]])
    models = rows.sparkSession.createDataFrame(
        [(month, *model) for month, model in zip(months[1:], models)],
        "close_month date, n_train_rows long, _bias double, _weights array<double>, _means array<double>")
    scored = newest.join(F.broadcast(models), "close_month").select(
        "close_month", "label", "n_train_rows", _risk(F.col("_bias"), F.col("_weights"), F.col("_means")).alias("risk"))
    counts = scored.groupBy("close_month", "n_train_rows", "risk").agg(F.count("*").alias("n"), F.sum("label").alias("n_escalated"))
    counts = counts.withColumn("n_other", F.col("n") - F.col("n_escalated"))
    path = new_work_path(rows.sparkSession, "risk-backtest")
    write_table(counts, path)
    counts = rows.sparkSession.read.schema(counts.schema).parquet(path)
    below = running_aggregates(counts, ["close_month"], ["risk"], [sum_of("_upto", "n_other")])
    ordered = F.sum(F.col("n_escalated") * (F.col("_upto") - F.col("n_other") / 2))
    # the error is the same for all cases of one risk and label
    errors = F.col("n_escalated") * F.pow(1 - F.col("risk"), 2) + F.col("n_other") * F.pow("risk", 2)
    return below.groupBy("close_month", "n_train_rows").agg(
        F.sum("n").alias("n_cases"), F.sum("n_escalated").cast("long").alias("n_escalated"),
        (F.sum(F.col("risk") * F.col("n")) / F.sum("n")).alias("mean_risk"), (F.sum(errors) / F.sum("n")).alias("brier"),
        F.try_divide(ordered, F.sum("n_escalated") * F.sum("n_other")).alias("auc"),
    )


def escalation_paths(cases: DataFrame, filled: DataFrame, escalations: DataFrame, split=None) -> DataFrame:
    """For every two or three successive states of closed cases before they escalate: how many had them, and how many escalated.

    A state is severity and priority together. Each case keeps its last three
    states at a time, so no log is ever gathered.
    """
    closed = cases.where(is_true("is_closed")).select(F.col("id").alias("case_id"), escalated_flag().alias("escalated"))
    before = _before_escalation(filled, escalations).join(closed.select("case_id"), "case_id", "left_semi")
    label = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ("severity", "priority")])
    last = F.max(F.struct(*st.FILL_ORDER[1:], label.alias("state")))  # of rows at the same time
    states = before.groupBy("case_id", "created_at").agg(last["state"].alias("state"))
    if split is None:
        split = KeySplit.detect(states.select("case_id", "created_at"), ["case_id"], "created_at")
    earlier = running_aggregates(states, ["case_id"], ["created_at"], [last_of("_before", ["created_at"], "state")], include_current=False, split=split)
    changed = earlier.where(~F.col("state").eqNullSafe(F.col("_before.value"))).drop("_before")
    recent = recent_values(changed, ["case_id"], ["created_at"], "state", "states", 3, split)
    path = lambda n: F.when(F.size("states") >= n, F.array_join(F.reverse(F.slice("states", 1, n)), " > "))
    # the path of a single state stands for the case itself
    paths = recent.select("case_id", F.explode(F.array_compact(F.array(F.lit(""), path(2), path(3)))).alias("path")).distinct()
    counts = paths.join(closed, "case_id").groupBy("path").agg(F.count("*").alias("n_cases"), F.sum(F.col("escalated").cast("long")).alias("n_escalated"))
    overall = counts.where(F.col("path") == "").select(safe_ratio("n_escalated", "n_cases").alias("_overall"))
    rate = safe_ratio("n_escalated", "n_cases")
    return counts.where(F.col("path") != "").join(F.broadcast(overall), how="left").select(
        "path", "n_cases", "n_escalated", rate.alias("escalation_rate"), safe_ratio(rate, "_overall").alias("lift")
    )


def escalation_curve_by_product(cases: DataFrame, escalations: DataFrame, as_of: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Per product category and day since opening: cases still followed, those that escalate, and the share that has not.

    The Kaplan-Meier estimate: cases that close, or are still open at ``as_of``,
    leave the count without having escalated.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    end = F.least(F.when(F.col("is_closed"), F.col("closed_at")).otherwise(now), now)
    followed = cases.select(
        F.col("id").alias("case_id"), F.col("product_c").alias("product_category"), "created_at",
        F.when(F.col("is_closed") & F.col("closed_at").isNull(), None).otherwise(end).alias("_end"),
    ).join(first_escalations(escalations), "case_id", "left").where(
        (F.col("_end") > F.col("created_at")) & (F.col("first_escalated_at").isNull() | (F.col("first_escalated_at") > F.col("created_at")))
    )
    escalates = F.coalesce(F.col("first_escalated_at") <= F.col("_end"), F.lit(False))
    last = F.when(escalates, F.col("first_escalated_at")).otherwise(F.col("_end"))
    day = F.floor(F.timestamp_diff("MICROSECOND", F.col("created_at"), last) / 86_400_000_000).cast("int")
    by_day = followed.groupBy("product_category", day.alias("day")).agg(F.count("*").alias("n"), F.count_if(escalates).alias("n_escalated"))
    days = Window.partitionBy("product_category")  # one row a day
    risk = by_day.withColumn("n_at_risk", F.sum("n").over(days.orderBy(F.desc("day")))).where(F.col("n_escalated") > 0)
    upto = days.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stays = 1 - F.col("n_escalated") / F.col("n_at_risk")
    # a product over rows: zero once nobody is left, else by logarithms
    left = F.when(F.min(stays).over(upto) <= 0, 0.0).otherwise(F.exp(F.sum(F.when(stays > 0, F.log(stays))).over(upto)))
    return risk.select("product_category", "day", "n_at_risk", "n_escalated", left.alias("share_not_escalated"))
