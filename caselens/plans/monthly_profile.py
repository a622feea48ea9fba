"""Column profiles by month, kept so that a new run reads only months that are not stored.

Each table, month and column has one stored row: exact counts and a sketch of
the distinct values. Sketches merge, so the distinct values "so far" come from
the stored rows alone. Months are partitions; computing one again replaces it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.sources.sinks import is_missing

STORED = "column_name string, n_rows long, n_non_null long, sketch binary, table_name string, month date"
#: Size of a sketch, as a power of two; counts are off by 0.8% on average.
SKETCH = 14


def _not_stored(time: Column, months: Collection[dt.date | None]) -> Column:
    """Rows of other months, as plain comparisons that reach the Parquet reader."""
    wanted = F.lit(True)
    following = lambda m: dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)
    runs: list[list[dt.date]] = []
    for month in sorted(m for m in months if m):
        if runs and runs[-1][1] == month:
            runs[-1][1] = following(month)
        else:
            runs.append([month, following(month)])
    at = lambda day: F.lit(dt.datetime(day.year, day.month, 1)).cast("timestamp_ntz")
    for first, end in runs:
        wanted = wanted & ((time < at(first)) | (time >= at(end)))
    return time.isNotNull() & wanted if None in months else time.isNull() | wanted


def month_profile(name: str, table: DataFrame, time: str) -> DataFrame:
    """One row for each month and column of ``table``, in the stored form."""
    columns = table.columns
    # an empty text counts as a value, but sketches skip it, so all values get a letter in front
    sketch = lambda c: F.hll_sketch_agg(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit(SKETCH))
    wide = table.groupBy(F.trunc(time, "month").alias("month")).agg(
        F.count("*").alias("_n"), *[F.struct(F.count(c).alias("n"), sketch(c).alias("sketch")).alias(f"_{i}") for i, c in enumerate(columns)]
    )
    rows = [F.struct(
        F.lit(c).alias("column_name"), F.col("_n").alias("n_rows"), F.col(f"_{i}.n").alias("n_non_null"), F.col(f"_{i}.sketch").alias("sketch")
    ) for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)), F.lit(name).alias("table_name"), "month")


def _stored(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(STORED).parquet(store)
    except Exception as exc:  # the first run
        if is_missing(exc):
            return spark.createDataFrame([], STORED)
        raise


def column_profile_by_month(
    spark: SparkSession, tables: Mapping[str, tuple[DataFrame, str]], store: str, again: Collection[dt.date | None] = ()
) -> DataFrame:
    """Bring the profiles under ``store`` up to date and return them.

    ``tables`` gives each table with its time column. Months in ``again`` are
    computed anew, for example the month that was still running.
    """
    months: dict[str, set] = {name: set() for name in tables}
    for row in _stored(spark, store).select("table_name", "month").distinct().collect():
        months.setdefault(row["table_name"], set()).add(row["month"])
    fresh = None
    for name, (table, time) in tables.items():
        rows = month_profile(name, table.where(_not_stored(F.col(time), months[name] - set(again))), time)
        fresh = rows if fresh is None else fresh.unionByName(rows)
    writer = fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("table_name", "month").parquet(store)
    upto = Window.partitionBy("table_name", "column_name").orderBy(F.col("month").asc_nulls_first())  # one row a month
    count = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")
    return _stored(spark, store).select(
        "table_name", "month", "column_name", "n_rows", "n_non_null", count(F.col("sketch")).alias("approx_distinct"),
        count(F.hll_union_agg("sketch").over(upto)).alias("approx_distinct_so_far"),
    )
