"""Streaming jobs: input split into files that arrive in shuffled order, with a stop in between."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from caselens import jobs
from caselens.plans.comments_sql import CUSTOMER_REPLY_TIMES_SQL
from caselens.streaming import incremental as inc
from compare import assert_same_rows
from conftest import duck_for

STREAMED = ("case_comments", "case_defects", "case_history")


def _split_tables(src: str, dst: str, parts: int, seed: int) -> dict[str, list[str]]:
    """Copy the static tables; cut each streamed table into shuffled part files (not yet placed)."""
    os.makedirs(dst, exist_ok=True)
    for name in ("support_cases", "accounts"):
        shutil.copyfile(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    staged = {}
    for name in STREAMED:
        table = pq.read_table(f"{src}/{name}.parquet")
        order = list(range(table.num_rows))
        random.Random(seed).shuffle(order)
        table = table.take(order)
        os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
        files = []
        step = -(-table.num_rows // parts)
        for i in range(parts):
            path = f"{dst}/_staged_{name}_{i}.parquet"
            pq.write_table(table.slice(i * step, step), path)
            files.append(path)
        staged[name] = files
    return staged


def _arrive(dst: str, staged: dict[str, list[str]], parts: range) -> None:
    for name, files in staged.items():
        for i in parts:
            os.replace(files[i], f"{dst}/{name}.parquet/part-{i:03d}.parquet")


@pytest.fixture()
def arrival(tiny):
    base = tempfile.mkdtemp(prefix="caselens-stream-")
    dst = f"{base}/tables"
    staged = _split_tables(tiny, dst, parts=4, seed=7)
    return base, dst, staged


def _run_in_two_stops(run, arrival, **kw):
    base, dst, staged = arrival
    work = f"{base}/work"
    _arrive(dst, staged, range(0, 2))
    run(dst, work, **kw)
    _arrive(dst, staged, range(2, 4))
    return run(dst, work, **kw)


def test_comment_counters_stream_equals_batch(spark, tiny, arrival):
    out = _run_in_two_stops(
        lambda root, work: inc.comment_counters_stream(spark, root, work, n_buckets=8, max_files_per_trigger=1),
        arrival,
    )
    from caselens.plans.comments import counters_per_comment
    from caselens.sources.tables import load_tables

    expected = counters_per_comment(load_tables(spark, tiny).comments)
    assert_same_rows(out, expected.toPandas())


def test_reply_times_stream_matches_reference(spark, tiny, arrival):
    out = _run_in_two_stops(
        lambda root, work: inc.customer_reply_times_stream(spark, root, work, n_buckets=8, max_files_per_trigger=1),
        arrival,
    )
    assert_same_rows(out, duck_for(tiny).execute(CUSTOMER_REPLY_TIMES_SQL).df())


def test_defect_features_stream_equals_batch(spark, tiny, arrival):
    out = _run_in_two_stops(
        lambda root, work: inc.defect_features_stream(spark, root, work, n_buckets=8, max_files_per_trigger=1),
        arrival,
    )
    assert_same_rows(out, jobs.defect_features(spark, tiny).toPandas())


def test_close_date_stream_equals_batch(spark, tiny, arrival):
    out = _run_in_two_stops(
        lambda root, work: inc.features_by_close_date_stream(spark, root, work, n_buckets=8,
                                                             max_files_per_trigger=2),
        arrival,
    )
    assert_same_rows(out, jobs.features_by_close_date(spark, tiny).toPandas())


def test_replayed_run_adds_nothing(spark, tiny, arrival):
    base, dst, staged = arrival
    _arrive(dst, staged, range(0, 4))
    work = f"{base}/work"
    first = inc.comment_counters_stream(spark, dst, work, n_buckets=8).toPandas()
    again = inc.comment_counters_stream(spark, dst, work, n_buckets=8)
    assert_same_rows(again, first)


def test_cases_that_arrive_or_change_after_their_comments(spark, tiny, arrival):
    """The first run only knows half of the cases, some of them still open."""
    base, dst, staged = arrival
    whole = pq.read_table(f"{tiny}/support_cases.parquet")
    ids = whole.column("id").to_pylist()
    early = whole.filter([i % 2 == 0 for i in range(len(ids))])
    closed = early.column("is_closed").to_pylist()
    still_open = [c and i % 3 > 0 for i, c in enumerate(closed)]
    early = early.set_column(early.column_names.index("is_closed"), "is_closed", [still_open])
    pq.write_table(early, f"{dst}/support_cases.parquet")
    _arrive(dst, staged, range(0, 4))
    run = lambda: inc.features_by_close_date_stream(spark, dst, f"{base}/work", n_buckets=8)
    before = run().count()
    pq.write_table(whole, f"{dst}/support_cases.parquet")
    spark.catalog.refreshByPath(dst)
    after = run()
    expected = jobs.features_by_close_date(spark, tiny).toPandas()
    assert before < len(expected)
    assert_same_rows(after, expected)
