"""Writers and the shared work folder.

Jobs write Parquet.  Intermediate state (streaming checkpoints, event
stores, staged months) lives under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``; only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from ``spark.checkpoint.dir``.

    Where the setting is absent, the context's own checkpoint folder is used.
    Only a local session without either gets a fresh temporary folder, which
    becomes its checkpoint folder; on a cluster one of them is required,
    because executors cannot see a machine-local folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir")
    root = root or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="caselens-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared work folder."""
    return f"{shared_work_dir(spark)}/caselens/{name}/{uuid.uuid4().hex}"


def is_missing(exc: Exception) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(rows: DataFrame, path: str, column: str, values: list) -> None:
    """Replace the partitions ``values`` of the Parquet table at ``path`` by ``rows``, in one job.

    ``rows`` only holds rows of these partitions. Spark leaves a partition that
    gets no rows as it was, so rows are counted while they are written and
    partitions without any are then overwritten with an empty file.
    """
    counts = Observation()
    counted = rows.observe(counts, *[
        F.coalesce(F.count_if(F.col(column) == F.lit(v)), F.lit(0)).alias(f"n{i}") for i, v in enumerate(values)
    ])
    writer = counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)
    found = counts.get
    stored = {f.name: f for f in rows.schema}
    nothing = rows.sparkSession.createDataFrame([], T.StructType([f for n, f in stored.items() if n != column]))
    for i, value in enumerate(values):
        if not found.get(f"n{i}"):
            nothing.coalesce(1).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_features(df: DataFrame, path: str) -> None:
    """Deliver a feature table."""
    write_table(df, path)
