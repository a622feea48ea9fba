"""Running aggregates and as-of lookups against brute force on small made-up frames."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.operators.running import (
    KeySplit,
    Tuning,
    asof_aggregates,
    count_of,
    last_of,
    max_of,
    min_of,
    running_aggregates,
    sum_of,
)

SCHEMA = T.StructType([
    T.StructField("k", T.StringType()), T.StructField("ts", T.IntegerType()),
    T.StructField("id", T.IntegerType()), T.StructField("v", T.IntegerType()),
])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 6), st.integers(-3, 3) | st.none()),
    min_size=1, max_size=40,
)


def _frame(spark, rows):
    return spark.createDataFrame([(k, ts, i, v) for i, (k, ts, v) in enumerate(rows)], SCHEMA)


def _brute_running(rows):
    out = {}
    for i, (k, ts, v) in enumerate(rows):
        peers = [(t2, j, v2) for j, (k2, t2, v2) in enumerate(rows) if k2 == k and t2 <= ts]
        vals = [p[2] for p in peers if p[2] is not None]
        before = sorted((t2, j, v2) for t2, j, v2 in peers if (t2, j) < (ts, i) and v2 is not None)
        out[i] = (len(peers), sum(vals) if vals else None, max(vals) if vals else None,
                  before[-1][2] if before else None)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, width=st.sampled_from([1, 2, 1000]))
def test_running_aggregates_match_brute_force(spark, rows, width):
    df = _frame(spark, rows)
    tuning = Tuning(rows_per_bucket=width)
    rng = running_aggregates(df, ["k"], ["ts"], [count_of("n"), sum_of("s", "v"), max_of("m", "v")],
                             frame="range", tuning=tuning)
    prev = running_aggregates(df, ["k"], ["ts", "id"], [last_of("p", ["ts", "id"], "v")],
                              include_current=False, tuning=tuning)
    got = {r["id"]: (r["n"], r["s"], r["m"]) for r in rng.collect()}
    got_prev = {r["id"]: r["p"]["value"] if r["p"] else None for r in prev.collect()}
    expected = _brute_running(rows)
    for i, (n, s, m, p) in expected.items():
        assert got[i] == (n, s, m), (i, got[i], (n, s, m))
        assert got_prev[i] == p, (i, got_prev[i], p)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, spine=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-1, 7)),
                                          min_size=1, max_size=10),
       width=st.sampled_from([1, 3, 1000]))
def test_asof_matches_range_join(spark, rows, spine, width):
    events = _frame(spark, rows)
    sp = spark.createDataFrame([(f"s{i}", k, ts) for i, (k, ts) in enumerate(spine)], "sid string, k string, ts int")
    split = KeySplit.detect(events.select("k", "ts"), ["k"], "ts", Tuning(rows_per_bucket=width))
    out = asof_aggregates(sp, events, ["k"], "ts", [count_of("n"), sum_of("s", "v")], split=split)
    got = {r["sid"]: (r["n"], r["s"]) for r in out.collect()}
    for i, (k, ts) in enumerate(spine):
        hits = [v for (k2, t2, v) in rows if k2 == k and t2 <= ts]
        vals = [v for v in hits if v is not None]
        exp = (len(hits) or None, sum(vals) if vals else None)
        assert got[f"s{i}"] == exp, (i, got[f"s{i}"], exp)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, spine=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-1, 7)),
                                          min_size=1, max_size=10),
       width=st.sampled_from([1, 3, 1000]))
def test_asof_after_matches_range_join(spark, rows, spine, width):
    events = _frame(spark, rows)
    sp = spark.createDataFrame([(f"s{i}", k, ts) for i, (k, ts) in enumerate(spine)], "sid string, k string, ts int")
    split = KeySplit.detect(events.select("k", "ts"), ["k"], "ts", Tuning(rows_per_bucket=width))
    out = asof_aggregates(sp, events, ["k"], "ts", [count_of("n"), min_of("lo", "v")], split=split, after=True)
    got = {r["sid"]: (r["n"], r["lo"]) for r in out.collect()}
    for i, (k, ts) in enumerate(spine):
        hits = [v for (k2, t2, v) in rows if k2 == k and t2 >= ts]
        vals = [v for v in hits if v is not None]
        exp = (len(hits) or None, min(vals) if vals else None)
        assert got[f"s{i}"] == exp, (i, got[f"s{i}"], exp)


def test_later_events_never_change_earlier_rows(spark):
    events = spark.createDataFrame(
        [("c", dt.datetime(2023, 1, d), float(d)) for d in range(1, 20)], "case_id string, created_at timestamp_ntz, w double"
    )
    spine = spark.createDataFrame([("x", "c", dt.datetime(2023, 1, 10))],
                                  "comment_id string, case_id string, created_at timestamp_ntz")
    full = asof_aggregates(spine, events, ["case_id"], "created_at", [count_of("n"), max_of("m", "w")]).first()
    early = asof_aggregates(spine, events.where(F.col("created_at") <= dt.datetime(2023, 1, 10)), ["case_id"],
                            "created_at", [count_of("n"), max_of("m", "w")]).first()
    assert (full["n"], full["m"]) == (early["n"], early["m"]) == (10, 10.0)


def test_a_busy_key_is_cut_before_it_fills_a_task(spark):
    rows = spark.range(600_000).select(F.lit("busy").alias("k"), F.col("id").alias("ts"))
    assert KeySplit.detect(rows, ["k"], "ts").most_bounds == 2


def test_tasks_follow_the_rows(spark):
    """40,000 rows at 200 a task: no window task holds a large share, whatever their bytes; one key has a fifth of them."""
    n, tuning = 40_000, Tuning(rows_per_bucket=200, rows_per_task=200)
    key = F.when(F.col("id") % 5 == 0, F.lit(0)).otherwise(F.col("id") % 1000)
    rows = spark.range(n).select("id", key.alias("key"))
    for part in (rows, rows.where("key > 0")):  # with and without a busy key
        out = running_aggregates(part, ["key"], ["id"], [count_of("n")], tuning=tuning)
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < n / 20
        last = out.groupBy("key").agg(F.max("n").alias("last"), F.count("*").alias("all"), F.count_distinct("n").alias("each"))
        assert last.where("last <> all or each <> all").isEmpty()


def test_a_busy_key_is_joined_in_many_tasks(spark):
    """40,000 rows, half of them of one key: no task of the join holds a large share, and no row is lost or doubled."""
    n = 40_000
    rows = spark.range(n).select(F.col("id").alias("ts"), F.when(F.col("id") % 2 == 0, F.lit(0)).when(F.col("id") % 3 > 0, F.col("id") % 1000).alias("key"))
    names = spark.range(500).select(F.col("id").alias("key"), F.concat(F.lit("n"), "id").alias("name"))
    split = KeySplit.detect(rows, ["key"], "ts", Tuning(rows_per_bucket=200, rows_per_task=200))
    for how in ("inner", "left"):
        out, plain = split.join(rows, names, "ts", how), rows.join(names, "key", how)
        assert out.exceptAll(plain.select(*out.columns)).isEmpty() and out.count() == plain.count()
        previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many names to send to every task
        try:
            sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        assert max(sizes) < n / 20
