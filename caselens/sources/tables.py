"""Scans of the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a root
folder (local path or any Hadoop URI).  Scans are lazy, so filters and
column selections written later reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caselens.sources.schemas import FURTHER_SCHEMAS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema((SCHEMAS | FURTHER_SCHEMAS)[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class CaseTables:
    """The five support-system tables, as lazy DataFrames."""

    accounts: DataFrame
    cases: DataFrame
    comments: DataFrame
    defects: DataFrame
    history: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "accounts": self.accounts,
            "support_cases": self.cases,
            "case_comments": self.comments,
            "case_defects": self.defects,
            "case_history": self.history,
        }


def load_tables(spark: SparkSession, root: str) -> CaseTables:
    return CaseTables(
        accounts=scan_table(spark, root, "accounts"),
        cases=scan_table(spark, root, "support_cases"),
        comments=scan_table(spark, root, "case_comments"),
        defects=scan_table(spark, root, "case_defects"),
        history=scan_table(spark, root, "case_history"),
    )


def stream_path(root: str, name: str) -> str:
    """Path pattern for reading one table as a stream of files.

    A file stream source needs a folder or a glob pattern; the pattern below
    matches the table whether it is a single Parquet file or a folder of
    part files that grows as new files land.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"
