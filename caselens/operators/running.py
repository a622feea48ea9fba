"""Running aggregates over ordered rows, without one task per hot key.

A running aggregate is a window ``partitionBy(key).orderBy(ts)`` with an
open start.  Spark gives each key partition to a single task, so one case
that holds a large share of all rows would be sorted and scanned by one
task.  This module splits such hot keys:

1. Count rows per key.  Keys above ``rows_per_bucket`` are hot.  For each
   hot key, the running count of its rows over the leading order column cuts
   them into buckets.  The cut points form a small table of at most
   ``total rows / rows_per_bucket`` entries, which is broadcast.
2. Every row gets a bucket number from its own order value.  Rows that tie
   on that value always share a bucket, so RANGE frames stay exact.
3. A window partitioned by ``(key, bucket)`` computes the running values
   inside each bucket.
4. Per-bucket totals of the hot keys (a table of bucket rows, not data rows)
   are carried forward over the strictly earlier buckets of the same key and
   merged back in.

Large inputs are dealt over as many tasks as their rows need.  Adaptive
execution would merge them into tasks of a given number of compressed bytes,
and narrow rows can take a hundred times that when they are sorted.

Only mergeable aggregates are supported: ``sum``, ``max`` and ``min``.
Counts are sums of 0/1, means are sums over counts, and "latest value" is
the maximum of a struct whose leading fields are the order columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MERGE = {"sum": F.sum, "max": F.max, "min": F.min}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


@dataclass(frozen=True)
class Measure:
    """One mergeable running aggregate: ``how`` is sum, max or min of ``value``."""

    name: str
    how: str
    value: Column

    def __post_init__(self) -> None:
        if self.how not in _MERGE:
            raise ValueError(f"unsupported merge {self.how!r}")


def count_of(name: str, col: Column | str | None = None) -> Measure:
    """Number of rows, or of rows where ``col`` is not NULL."""
    if col is None:
        return Measure(name, "sum", F.lit(1).cast("long"))
    return Measure(name, "sum", F.when(_c(col).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"))


def sum_of(name: str, col: Column | str) -> Measure:
    return Measure(name, "sum", _c(col))


def max_of(name: str, col: Column | str) -> Measure:
    return Measure(name, "max", _c(col))


def min_of(name: str, col: Column | str) -> Measure:
    return Measure(name, "min", _c(col))


def last_of(name: str, order: Sequence[Column | str], value: Column | str) -> Measure:
    """The last non-NULL ``value`` in ``order``; read it back as ``name.value``."""
    v = _c(value)
    fields = [_c(o).alias(f"o{i}") for i, o in enumerate(order)]
    return Measure(name, "max", F.when(v.isNotNull(), F.struct(*fields, v.alias("value"))))


def merge_pair(how: str, a: Column, b: Column) -> Column:
    """Merge two partial results of the same aggregate; NULL means empty."""
    if how == "sum":
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
    if how == "max":
        return F.greatest(a, b)
    return F.least(a, b)


@dataclass(frozen=True)
class Tuning:
    """``rows_per_bucket`` is about the most rows of one key that a window task should sort.

    A task keeps several sorted copies of them, one per window of its stage.
    ``rows_per_task`` is about how many rows of all keys a task gets.
    """

    rows_per_bucket: int = 250_000
    rows_per_task: int = 250_000

    @classmethod
    def from_session(cls, spark) -> Tuning:
        return cls(int(spark.conf.get("caselens.skew.rowsPerBucket", str(cls.rows_per_bucket))),
                   int(spark.conf.get("caselens.skew.rowsPerTask", str(cls.rows_per_task))))


@dataclass(frozen=True)
class KeySplit:
    """Cut points that divide the rows of hot keys into ordered buckets.

    ``bounds`` has the key columns renamed ``_k0, _k1, ...`` and an array
    ``_bounds`` of ascending cut values: a row's bucket is the number of cut
    values below its own, so equal values share a bucket.  Without key columns
    it has one row, for the whole table.  Rows of keys without cut points form
    bucket 0.  Only keys above ``rows_per_bucket`` rows are cut, about once per
    that many rows, so all cut points together number at most the table's rows
    divided by ``rows_per_bucket``: a few megabytes for a hundred billion rows.
    ``n_tasks`` is the number of tasks that all rows need, or 0 where one has
    room for them.
    """

    keys: tuple[str, ...]
    bounds: DataFrame | None = None
    n_buckets: int = 0
    most_bounds: int = 0
    n_tasks: int = 0

    @property
    def is_split(self) -> bool:
        return self.bounds is not None

    @classmethod
    def detect(cls, df: DataFrame, keys: Sequence[str], ts: str, tuning: Tuning | None = None) -> KeySplit:
        """Find hot keys of ``df`` and cut them by the running count of their rows over ``ts``.

        Rows are counted per key, then per minute (or value) of the hot keys:
        both combine map-side, and the running count only walks minutes.
        """
        keys = tuple(keys)
        tuning = tuning or Tuning.from_session(df.sparkSession)
        limit = tuning.rows_per_bucket
        spark, names = df.sparkSession, [f"_k{i}" for i in range(len(keys))]
        kinds = [T.StructField(n, df.schema[k].dataType) for n, k in zip(names, keys)]
        rows = df.select(*[F.col(k).alias(n) for n, k in zip(names, keys)], F.col(ts).alias("_ts"))
        counted = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
        busy = F.collect_list(F.when(F.col("_n") > limit, F.struct(*names, "_n"))).alias("busy")
        totals = counted.agg(F.sum("_n").alias("n"), busy).first()
        hot = [tuple(r)[:-1] for r in totals["busy"]]
        n_tasks = -(-(totals["n"] or 0) // tuning.rows_per_task)
        n_tasks = max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else 0
        if not hot:
            return cls(keys, n_tasks=n_tasks)
        if keys:
            hot_keys = spark.createDataFrame(hot, T.StructType(kinds)).select(*[F.col(n).alias(f"_h{n}") for n in names])
            same = [F.col(n).eqNullSafe(F.col(f"_h{n}")) for n in names]
            rows = rows.join(F.broadcast(hot_keys), same, "left_semi")
        timed = isinstance(df.schema[ts].dataType, (T.TimestampType, T.TimestampNTZType))
        slot = F.date_trunc("minute", "_ts") if timed else F.col("_ts")
        counts = rows.groupBy(*names, slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_n"), F.max("_ts").alias("_last"))
        in_order = Window.partitionBy(*(names or [F.lit(0)])).orderBy(F.col("_slot").asc_nulls_first())
        upto = F.sum("_n").over(in_order)
        cuts = counts.withColumn("_upto", upto).where(
            F.col("_last").isNotNull()
            & (F.floor(F.col("_upto") / limit) > F.floor((F.col("_upto") - F.col("_n")) / limit))
        )
        found = cuts.groupBy(*names).agg(F.array_sort(F.collect_list("_last")).alias("_bounds")).collect()
        if not found:
            return cls(keys, n_tasks=n_tasks)
        bounds = spark.createDataFrame(found, T.StructType([*kinds, T.StructField("_bounds", T.ArrayType(df.schema[ts].dataType))]))
        sizes = [len(r["_bounds"]) for r in found]
        return cls(keys, bounds, sum(sizes) + len(sizes), max(sizes), n_tasks)

    def renamed(self, keys: Sequence[str]) -> KeySplit:
        """The same cut points for a frame that names its key columns ``keys``."""
        return replace(self, keys=tuple(keys))

    def spread(self, df: DataFrame, parts: Sequence[str]) -> DataFrame:
        """Deal ``df`` by the columns ``parts`` over ``n_tasks`` tasks, for a window partitioned by them."""
        return df.repartition(self.n_tasks, *parts) if self.n_tasks and parts else df

    def assign(self, df: DataFrame, ts: str) -> DataFrame:
        """Add ``_b`` (bucket number) and ``_hot`` (key is split) to ``df``."""
        if self.bounds is None:
            return df.withColumns({"_b": F.lit(0), "_hot": F.lit(False)})
        b = self.bounds
        cond = [df[k].eqNullSafe(b[f"_k{i}"]) for i, k in enumerate(self.keys)]
        joined = df.join(F.broadcast(b), cond, "left") if cond else df.crossJoin(F.broadcast(b))
        # binary search: take each step that stays below the row's value
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(self.most_bounds.bit_length()))])
        bucket = F.aggregate(
            steps, F.lit(0),
            lambda at, step: F.when(F.get("_bounds", at + step - 1) < F.col(ts), at + step).otherwise(at),
        )
        return joined.withColumns({"_b": bucket, "_hot": F.col("_bounds").isNotNull()}).drop(
            "_bounds", *[f"_k{i}" for i in range(len(self.keys))]
        )

    def join(self, df: DataFrame, per_key: DataFrame, ts: str, how: str = "inner", *, spread: bool = True) -> DataFrame:
        """Join ``per_key``, which has few rows for each key, to the rows of ``df`` by the key columns.

        A plain join gathers all rows of a key in one task. Here each bucket of a
        hot key gets its own copy of the ``per_key`` rows. ``how`` is ``inner`` or
        ``left``. ``spread`` deals ``df`` over ``n_tasks`` tasks first: right for
        narrow rows, while wide ones are better left in place where ``per_key`` is
        small enough to be sent to them.
        """
        keys = list(self.keys)
        if self.bounds is None:
            return (self.spread(df, keys) if spread else df).join(per_key, keys, how)
        rows, parts = self.assign(df, ts).drop("_hot"), [*keys, "_b"]
        same = [per_key[k] == self.bounds[f"_k{i}"] for i, k in enumerate(keys)]
        buckets = F.sequence(F.lit(0), F.greatest(F.size("_bounds"), F.lit(0)))  # keys that are not hot have bucket 0 alone
        copies = per_key.join(F.broadcast(self.bounds), same, "left").select(
            *per_key.columns, F.explode(buckets).alias("_b"))
        return (self.spread(rows, parts) if spread else rows).join(copies, parts, how).drop("_b")


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Sequence[Measure],
    *,
    frame: str = "rows",
    include_current: bool = True,
    descending: bool = False,
    split: KeySplit | None = None,
    tuning: Tuning | None = None,
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Add one column per measure: its merge over earlier rows of the same key.

    ``frame="rows"`` follows ``order`` row by row (make it total for
    deterministic picks); ``frame="range"`` lets rows that tie on the whole
    ``order`` share one value.  With ``include_current=False`` a row sees only
    strictly earlier rows (rows frame only).  ``descending=True`` walks every
    order column from the largest value down (NULLs last).  ``order[0]``
    drives the split.

    ``distinct_on`` collapses rows that repeat those columns (identical
    copies of one record, which also share their key and order values)
    before aggregating.  Copies combine map-side before the collapse's own
    shuffle, so even a record copied into a large share of all rows never
    lands whole in one task; inputs that are already collapsed pass no
    ``distinct_on`` and skip that shuffle.
    """
    keys = list(keys)
    ts = order[0]
    if frame == "range" and not include_current:
        raise ValueError("a range frame always includes the current row's peers")
    if split is None:
        split = KeySplit.detect(df.select(*keys, ts), keys, ts, tuning)
    elif len(split.keys) != len(keys):
        raise ValueError("the split was made for other key columns")
    else:
        split = split.renamed(keys)
    values = df.withColumns({f"_v{i}": m.value for i, m in enumerate(measures)})
    end = Window.currentRow if include_current else -1

    def window(parts: list) -> Window:
        cols = [F.col(o).desc_nulls_last() if descending else F.col(o).asc_nulls_first() for o in order]
        w = Window.partitionBy(*parts).orderBy(*cols)
        if frame == "range":
            return w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return w.rowsBetween(Window.unboundedPreceding, end)

    def collapse(rows: DataFrame, parts: list[str]) -> DataFrame:
        if not distinct_on:
            return rows
        # Copies combine map-side before their shuffle, so a record repeated
        # many times reaches it once per task; the window then repartitions
        # the collapsed rows.
        return rows.dropDuplicates([*parts, *distinct_on])

    tmp = [f"_v{i}" for i in range(len(measures))]
    if not split.is_split:
        values = split.spread(collapse(values, keys), keys)
        w = window(keys) if keys else window([F.lit(0)])
        out = values.withColumns({m.name: _MERGE[m.how](f"_v{i}").over(w) for i, m in enumerate(measures)})
        return out.drop(*tmp)

    bucketed = collapse(split.assign(values, ts), keys + ["_b"])
    w = window(keys + ["_b"])
    inner = split.spread(bucketed, keys + ["_b"]).withColumns({f"_r{i}": _MERGE[m.how](f"_v{i}").over(w) for i, m in enumerate(measures)})
    totals = (
        bucketed.where(F.col("_hot"))
        .groupBy(*keys, "_b")
        .agg(*[_MERGE[m.how](f"_v{i}").alias(f"_t{i}") for i, m in enumerate(measures)])
    )
    bucket_order = F.col("_b").desc() if descending else F.col("_b").asc()
    wc = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(
        *[F.col(k).alias(f"_ck{j}") for j, k in enumerate(keys)],
        F.col("_b").alias("_cb"),
        *[_MERGE[m.how](f"_t{i}").over(wc).alias(f"_c{i}") for i, m in enumerate(measures)],
    )
    cond = [inner[k].eqNullSafe(carry[f"_ck{j}"]) for j, k in enumerate(keys)] + [inner["_b"] == carry["_cb"]]
    # The carry table has one row per bucket of a split key: its size is
    # bounded by the number of cut points, so it is safe to broadcast.
    joined = inner.join(F.broadcast(carry), cond, "left")
    out = joined.withColumns(
        {m.name: merge_pair(m.how, F.col(f"_r{i}"), F.col(f"_c{i}")) for i, m in enumerate(measures)}
    )
    drop = tmp + [f"_r{i}" for i in range(len(measures))] + [f"_c{i}" for i in range(len(measures))]
    drop += [f"_ck{j}" for j in range(len(keys))] + ["_cb", "_b", "_hot"]
    return out.drop(*drop)


def asof_aggregates(
    spine: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    measures: Sequence[Measure],
    *,
    split: KeySplit | None = None,
    tuning: Tuning | None = None,
    spine_distinct_on: Sequence[str] = (),
    after: bool = False,
) -> DataFrame:
    """For each spine row, merge ``measures`` over events of its key at or before it.

    With ``after=True`` the events at or after the spine row are merged
    instead (the same scan, walking each key from its newest time down).

    Both inputs name their key and time columns ``keys`` and ``ts``.  The
    measure expressions are evaluated on ``events``.  Events with a NULL key or
    time never match.  Events are first pre-aggregated per ``(key, ts)`` (a
    map-side combine), then unioned with the spine and scanned once: events
    sort before spine rows of the same time, which makes the bound inclusive.
    This replaces a range join, whose output grows with comments x events.
    The spine keeps all its columns and gains one column per measure, with
    NULL where nothing matched.  ``spine_distinct_on`` names spine columns
    whose repeats are identical copies to collapse, map-side first.
    """
    keys = list(keys)
    ok = F.col(ts).isNotNull()
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    ev = events.where(ok).select(*keys, ts, *[m.value.alias(f"_e{i}") for i, m in enumerate(measures)])
    ev = ev.groupBy(*keys, ts).agg(*[_MERGE[m.how](f"_e{i}").alias(f"_e{i}") for i, m in enumerate(measures)])
    clash = set(spine.columns) & {m.name for m in measures}
    if clash:
        raise ValueError(f"spine already has columns {sorted(clash)}")
    if spine_distinct_on:
        # Only spine rows can repeat (events are unique per key and time), so
        # the copies collapse, map-side first, before the union.
        spine = spine.dropDuplicates([*keys, ts, *spine_distinct_on])
    # Events sort before spine rows of the same time in the walking direction.
    spine_side, event_side = (0, 1) if after else (1, 0)
    u = spine.withColumn("_side", F.lit(spine_side)).unionByName(
        ev.withColumn("_side", F.lit(event_side)), allowMissingColumns=True
    )
    run = running_aggregates(
        u,
        keys,
        [ts, "_side"],
        [Measure(m.name, m.how, F.col(f"_e{i}")) for i, m in enumerate(measures)],
        descending=after,
        split=split,
        tuning=tuning,
    )
    return run.where(F.col("_side") == spine_side).drop("_side", *[f"_e{i}" for i in range(len(measures))])
