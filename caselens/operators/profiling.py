"""Data-quality profiles of input tables: counts, fill rates, keys, orphans.

Every profile is a single aggregation pass per table (partial aggregation
on the executors, one small result row), never a loop over rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _long_format(table: str, wide: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    """Turn one row of per-column values into ``table_name, column_name, value`` rows."""
    pairs = ", ".join(f"'{c}', `_{i}`" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"'{table}' AS table_name", f"stack({len(columns)}, {pairs}) AS (column_name, {value})"
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, n_rows, n_non_null`` for every column."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_{i}") for i, c in enumerate(cols)])
        triples = ", ".join(f"'{c}', `_n`, `_{i}`" for i, c in enumerate(cols))
        frames.append(wide.selectExpr(
            f"'{name}' AS table_name", f"stack({len(cols)}, {triples}) AS (column_name, n_rows, n_non_null)"
        ))
    return _union(frames).select("table_name", "column_name", "n_rows", "n_non_null")


def relation_profile(relations: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per relation and column: rows, non-NULL rows and their share, and the distinct cases per row.

    Each relation comes with the name of its case id column.
    """
    frames = []
    for name, (df, case) in relations.items():
        filled = [F.count(F.col(c)).alias(f"_{i}") for i, c in enumerate(df.columns)]
        wide = df.agg(F.count(F.lit(1)).alias("_n"), F.count_distinct(F.col(case)).alias("_cases"), *filled)
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("n_non_null")) for i, c in enumerate(df.columns)])
        frames.append(wide.select(F.lit(name).alias("relation"), F.col("_n").alias("n_rows"), F.col("_cases").alias("n_cases"), F.inline(rows)))
    share = lambda part: F.try_divide(F.col(part).cast("double"), F.col("n_rows").cast("double"))
    return _union(frames).select(
        "relation", "column_name", "n_rows", "n_non_null", share("n_non_null").alias("fill_rate"),
        "n_cases", share("n_cases").alias("cases_per_row"),
    )


def column_differences(pairs: Mapping[str, tuple[DataFrame, DataFrame, str]]) -> DataFrame:
    """Per pair of tables with the same columns and ids: rows whose values differ, column by column.

    NULL only equals NULL; doubles are equal within one part in a billion.
    """
    frames = []
    for name, (a, b, key) in pairs.items():
        columns = [c for c in a.columns if c != key]
        kinds = dict(a.dtypes)
        left, right = (t.select(F.col(key).alias("_id"), F.struct(*columns).alias(side)) for t, side in ((a, "_a"), (b, "_b")))

        def same(c: str) -> F.Column:
            x, y = F.col(f"_a.{c}"), F.col(f"_b.{c}")
            if kinds[c] != "double":
                return x.eqNullSafe(y)
            return x.eqNullSafe(y) | F.coalesce(F.abs(x - y) <= 1e-9 * F.greatest(F.abs(x), F.abs(y)), F.lit(False))

        wide = left.join(right, "_id").agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(~same(c)).alias(f"_{i}") for i, c in enumerate(columns)])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("n_differ")) for i, c in enumerate(columns)])
        frames.append(wide.select(F.lit(name).alias("feature_table"), F.col("_n").alias("n_rows"), F.inline(rows)))
    share = F.try_divide(F.col("n_differ").cast("double"), F.col("n_rows").cast("double"))
    return _union(frames).select("feature_table", "column_name", "n_rows", "n_differ", share.alias("share_differ"))


def fill_rates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, fill_rate``: non-NULL share of each column."""
    counts = row_counts(tables)
    return counts.select(
        "table_name", "column_name",
        F.try_divide(F.col("n_non_null").cast("double"), F.col("n_rows").cast("double")).alias("fill_rate"),
    )


def distinct_counts(columns: Mapping[str, tuple[DataFrame, Sequence[str]]], exact: bool = True,
                    lg_k: int = 14) -> DataFrame:
    """Distinct non-NULL values per column: exact, or a HyperLogLog sketch estimate."""
    frames = []
    for name, (df, cols) in columns.items():
        if exact:
            # One distinct count per column keeps each aggregation a plain group-by.
            for c in cols:
                frames.append(
                    df.select(c).where(F.col(c).isNotNull()).distinct().agg(F.count(F.lit(1)).alias("v"))
                    .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "v")
                )
        else:
            # Mergeable HyperLogLog sketches (2^lg_k buckets, about 0.8% relative
            # error at lg_k=14); the partial sketches are combined map-side.
            wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).alias(f"_{i}")
                            for i, c in enumerate(cols)])
            frames.append(_long_format(name, wide, cols, "v"))
    out = _union(frames)
    value = F.col("v").cast("long").alias("n_distinct") if exact else F.col("v").cast("double").alias("approx_distinct")
    return out.select("table_name", "column_name", value)


#: Write times in full: by default JSON drops what is below a millisecond.
_WHOLE_TIMES = {k: "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" for k in ("timestampFormat", "timestampNTZFormat")}


def key_fanout(tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """Rows, distinct ids, repeated ids and ids whose rows disagree, per table.

    Each row is reduced to a SHA-256 digest of all its columns (NULL kept
    apart from any value), so only ``(id, digest)`` pairs are shuffled, never
    long text; an id whose rows have more than one digest has rows that
    differ somewhere.
    """
    frames = []
    for name, df in tables.items():
        digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), _WHOLE_TIMES), 256)
        per_key = df.select(F.col(key), digest.alias("_h")).groupBy(key).agg(
            F.count(F.lit(1)).alias("n"), F.min("_h").alias("_lo"), F.max("_h").alias("_hi")
        )
        frames.append(
            per_key.agg(
                F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_ids"),
                F.count(F.when(F.col("n") > 1, 1)).alias("n_repeated_ids"),
                F.count(F.when(F.col("_lo") != F.col("_hi"), 1)).alias("n_conflicting_ids"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(frames).select(
        "table_name", F.col("n_rows").cast("long"), F.col("n_ids").cast("long"),
        F.col("n_repeated_ids").cast("long"), F.col("n_conflicting_ids").cast("long"),
    )


def orphan_counts(children: Mapping[str, tuple[DataFrame, str]], parents: Mapping[str, DataFrame]) -> DataFrame:
    """Per child table: rows whose reference is NULL, and rows it points nowhere."""
    frames = []
    for name, (df, ref) in children.items():
        ids = parents[name].select(F.col("id").alias("_pid")).distinct()
        j = df.select(ref).join(ids, F.col(ref) == F.col("_pid"), "left")
        agg = j.agg(
            F.count(F.when(F.col(ref).isNull(), 1)).alias("null_parent"),
            F.count(F.when(F.col(ref).isNotNull() & F.col("_pid").isNull(), 1)).alias("unknown_parent"),
        )
        frames.append(agg.selectExpr(
            f"'{name}' AS table_name",
            "stack(2, 'null_parent', null_parent, 'unknown_parent', unknown_parent) AS (reason, n_rows)",
        ))
    return _union(frames).select("table_name", "reason", F.col("n_rows").cast("long"))
