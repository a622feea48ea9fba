"""Aggregates over the recent past: a span of time before each row, or its last few values.

``recent_aggregates`` answers "what happened in the last 30 days" for a window
that is closed at both ends. Time is cut into slots. A window covers the end of
one slot, whole slots, and the start of another, so each part is a plain merge
and nothing is ever subtracted: maxima work like sums, and events outside the
window cannot leave a trace. One task sorts the rows of one key in one slot, so a
key that holds a large share of all rows is spread over its slots.

``recent_values`` keeps the last few values of each key as a list. Hot keys are
split as in ``running``; the lists of the buckets before are merged in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.operators.running import _MERGE, KeySplit, Measure

HOUR = 3_600_000_000
EPOCH = "1970-01-01 00:00:00"


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(time))


def recent_aggregates(
    spine: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    measures: Sequence[Measure],
    *,
    slots: int = 30 * 24,
    slot: int = HOUR,
) -> DataFrame:
    """For each spine row, merge ``measures`` over its key's events from ``slots`` times ``slot`` before it up to its own time.

    Both ends count. Both inputs name their key and time columns alike; measures
    are evaluated on ``events``. Spine rows must differ from each other. Events
    without key or time never match; measures without a match are NULL.
    """
    keys, values = list(keys), [f"_e{i}" for i in range(len(measures))]
    merged = lambda prefix, source="_e": [_MERGE[m.how](f"{source}{i}").alias(f"{prefix}{i}") for i, m in enumerate(measures)]
    known = F.col(ts).isNotNull()
    for key in keys:
        known = known & F.col(key).isNotNull()
    slot_of = F.floor(F.col("_at") / slot).alias("_slot")
    # events of one key and time merge before any window, map-side first
    happened = events.where(known).select(*keys, _micros(ts).alias("_at"), *[m.value.alias(v) for m, v in zip(measures, values)])
    happened = happened.groupBy(*keys, "_at").agg(*merged("_e")).select("*", slot_of)

    asked = spine.select(*keys, _micros(ts).alias("_at"), F.struct("*").alias("_row"))
    ends = asked.select("*", F.lit(True).alias("_end"))
    starts = asked.select(*keys, (F.col("_at") - slots * slot).alias("_at"), "_row", F.lit(False).alias("_end"))
    lookups = ends.unionByName(starts).select("*", slot_of)
    within = Window.partitionBy(*keys, "_slot")
    upto = within.orderBy(F.col("_at").asc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = within.orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = lambda i, m: F.when(F.col("_end"), _MERGE[m.how](f"_e{i}").over(upto)).otherwise(_MERGE[m.how](f"_e{i}").over(since))
    rows = lookups.unionByName(happened, allowMissingColumns=True)
    edges = rows.withColumns({f"_p{i}": edge(i, m) for i, m in enumerate(measures)}).where(F.col("_end").isNotNull())
    parts = edges.select("_row", *[f"_p{i}" for i in range(len(measures))])

    # whole slots between the two: a key has one row for each slot that holds anything
    held = happened.select(*keys, "_slot", *values).unionByName(
        ends.select(*keys, slot_of), allowMissingColumns=True
    ).groupBy(*keys, "_slot").agg(*merged("_e"), F.count("*").alias("_n"))
    between = Window.partitionBy(*keys).orderBy("_slot").rangeBetween(1 - slots, -1)
    whole = held.select(*keys, "_slot", *[_MERGE[m.how](f"_e{i}").over(between).alias(f"_p{i}") for i, m in enumerate(measures)])
    middle = ends.select(*keys, "_row", slot_of).join(whole, [*keys, "_slot"]).select("_row", *[f"_p{i}" for i in range(len(measures))])
    found = parts.unionByName(middle).groupBy("_row").agg(*merged("_m", "_p"))
    return found.select("_row.*", *[F.col(f"_m{i}").alias(m.name) for i, m in enumerate(measures)])


def recent_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str, k: int, split: KeySplit | None = None
) -> DataFrame:
    """Add ``name``: the last ``k`` values of the key up to and with each row, newest first.

    ``order`` must be total within a key and its first column a time. ``value``
    is never NULL. ``split`` has cut points for the first of ``keys``.
    """
    keys = list(keys)
    split = split.renamed(keys[:1]) if split is not None else KeySplit.detect(df.select(keys[0], order[0]), keys[:1], order[0])
    rows = split.assign(df, order[0])
    walk = Window.partitionBy(*keys, "_b").orderBy(*[F.col(o).asc_nulls_first() for o in order])
    own = rows.withColumn("_own", F.collect_list(value).over(walk.rowsBetween(1 - k, Window.currentRow)))
    if not split.is_split:
        return own.withColumn(name, F.reverse("_own")).drop("_own", "_b", "_hot")
    place = F.struct(*[F.col(o) for o in order], F.col(value).alias("_value"))
    ranked = rows.where("_hot").withColumn("_late", F.row_number().over(
        Window.partitionBy(*keys, "_b").orderBy(*[F.col(o).desc_nulls_last() for o in order])
    )).where(F.col("_late") <= k)
    ends = ranked.groupBy(*keys, "_b").agg(F.array_sort(F.collect_list(place)).alias("_last"))
    # every bucket has a value, so k buckets hold enough of them
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(-k, -1)
    carried = ends.select(
        *[F.col(key).alias(f"_c{i}") for i, key in enumerate(keys)], F.col("_b").alias("_cb"),
        F.transform(F.flatten(F.collect_list("_last").over(before)), lambda p: p["_value"]).alias("_before"),
    )
    same = [own[key].eqNullSafe(carried[f"_c{i}"]) for i, key in enumerate(keys)] + [own["_b"] == carried["_cb"]]
    out = own.join(F.broadcast(carried), same, "left")  # one row for each bucket of a hot key
    both = F.concat(F.coalesce("_before", F.array().cast(own.schema["_own"].dataType)), "_own")
    return out.withColumn(name, F.slice(F.reverse(both), 1, k)).drop(
        "_own", "_b", "_hot", "_cb", "_before", *[f"_c{i}" for i in range(len(keys))]
    )
