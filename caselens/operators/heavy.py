"""Values that hold a large share of a table's rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that values are hashed into for the first count.
GROUPS = 1 << 16


def heavy_values(columns: Mapping[tuple[str, str], DataFrame], share: float) -> DataFrame:
    """``table_name, column_name, key_value, n_rows, share`` of every value on at least ``share`` of its table's rows.

    ``columns`` has a one-column frame of text for each table and column. Rows are
    first counted by hash group, a small table however many values there are. A
    frequent value lies in a frequent group, and there are at most ``1 / share`` of
    those; only their values are then counted one by one. NULL is a value too.
    """
    rows = None
    for (table, column), frame in columns.items():
        part = frame.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(frame.columns[0]).alias("key_value"))
        rows = part if rows is None else rows.unionAll(part)
    names = ("table_name", "column_name")
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("key_value"), F.lit(GROUPS)))
    groups = rows.groupBy(*names, "_group").agg(F.count("*").alias("_n"))
    totals = groups.groupBy(*names).agg(F.sum("_n").alias("_rows"))
    large = groups.join(F.broadcast(totals), list(names)).where(F.col("_n") >= share * F.col("_rows")).select(*names, "_group", "_rows")
    counted = rows.join(F.broadcast(large), [*names, "_group"]).groupBy(*names, "key_value").agg(
        F.count("*").alias("n_rows"), F.first("_rows").alias("_rows")
    )
    return counted.where(F.col("n_rows") >= share * F.col("_rows")).select(
        *names, "key_value", "n_rows", (F.col("n_rows") / F.col("_rows")).alias("share")
    )
