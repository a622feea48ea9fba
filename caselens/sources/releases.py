"""Releases: tables that are published together, so that readers never see a part or a mixture.

A release is a fresh folder with one Parquet table for each name. Once all are
written and checked, one row is appended to a small log; the newest row names the
release that readers get. The row is a single file, which a store shows whole or
not at all. A run that stops earlier leaves only a folder that no reader is sent
to, and former releases stay as they are.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.sources.sinks import is_missing, write_features

_LOG = "number long, release string, published_at timestamp_ntz"


class CheckFailed(Exception):
    """A table of a release broke a rule, so nothing was published."""


def releases(spark: SparkSession, root: str) -> list[str]:
    """The published releases under ``root``, oldest first."""
    try:
        rows = spark.read.schema(_LOG).parquet(f"{root}/_releases").collect()
    except Exception as exc:
        if is_missing(exc):
            return []
        raise
    return [r["release"] for r in sorted(rows, key=lambda r: (r["number"], r["release"]))]


def publish(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame], broken: Callable[[str, DataFrame], DataFrame]
) -> str:
    """Write ``tables`` as a new release under ``root`` and make it the current one; returns its name.

    ``broken(name, table)`` lists what is wrong with a written table, one message
    in the first column of each row. Any message stops the run before it publishes.
    """
    release = uuid.uuid4().hex
    for name, table in tables.items():
        write_features(table, f"{root}/{release}/{name}")
        found = broken(name, spark.read.schema(table.schema).parquet(f"{root}/{release}/{name}")).limit(10).collect()
        if found:
            raise CheckFailed(f"{name}: {'; '.join(str(r[0]) for r in found)}")
    row = [(len(releases(spark, root)), release, dt.datetime.now())]
    spark.createDataFrame(row, _LOG).coalesce(1).write.mode("append").parquet(f"{root}/_releases")
    return release


def read_release(spark: SparkSession, root: str, names: list[str], release: str | None = None) -> dict[str, DataFrame]:
    """The named tables, all from the current release or from a former one."""
    chosen = release or releases(spark, root)[-1]
    return {name: spark.read.parquet(f"{root}/{chosen}/{name}") for name in names}
