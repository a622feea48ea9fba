"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.sources.sinks import new_work_path

#: A word: a run of characters other than blanks, tabs and line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda such as that of ``transform`` a plain column expression is
    evaluated again for every element; a lambda variable is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def map_rows(rows: DataFrame, key: str, over: Callable, rest: str) -> DataFrame:
    """``mapInPandas`` for functions that pass ``key`` on; ``rest`` names the other columns they return.

    The key travels as text, because pandas turns integers beside NULLs into
    floats and so would change large ones.
    """
    kind = rows.schema[key].dataType
    texts = rows.withColumn(key, F.col(key).cast("string"))
    return texts.mapInPandas(over, f"{key} string, {rest}").withColumn(key, F.col(key).cast(kind))


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: tasks that are lost later read the files again
    instead of repeating the work. The folder belongs to the run and can be
    removed once the application has ended.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark, root: str, *columns: str) -> DataFrame:
    """The document table under ``root``."""
    table = spark.read.parquet(f"{root}/documents.parquet")
    return table.select(*columns) if columns else table
