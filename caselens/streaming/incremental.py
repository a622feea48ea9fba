"""Feature tables kept current while event tables arrive as append-only streams.

The features of a comment depend on every event of its case, including
events that arrive later but are dated earlier (a late defect raises the
counts of comments written after it).  So instead of per-key streaming
state, which would hold a whole thread of a hot case in one task, each
micro-batch:

1. appends its rows to an event store, a Parquet table partitioned by
   ``batch_id`` and by a hash bucket of the case id.  A batch replayed after a
   failure overwrites its own ``batch_id`` folder, so no row is stored twice;
2. collects the (at most ``n_buckets``) bucket numbers the batch touched;
3. recomputes those buckets from the store with the same batch job that
   builds the table from scratch, and swaps their partitions of the result
   table in with dynamic partition overwrite.  Untouched buckets are kept.

Progress is kept by Structured Streaming in the checkpoint folder, so a
stopped run resumes at the first unfinished batch.  All folders live under
one work folder, by default a fresh one under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.sources.schemas import SCHEMAS
from caselens.sources.sinks import is_missing, new_work_path, replace_partitions
from caselens.sources.tables import stream_path

DEFAULT_BUCKETS = 64


def bucket_of(col: str, n_buckets: int) -> F.Column:
    """Stable hash bucket of a case id; NULL ids share a bucket."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n_buckets)).cast("int")


@dataclass(frozen=True)
class StreamInput:
    """An append-only input table: its name and the column holding the case id."""

    name: str
    case_column: str


@dataclass(frozen=True)
class IncrementalTable:
    """Folders of one incrementally maintained table."""

    work_dir: str

    @property
    def checkpoint(self) -> str:
        return f"{self.work_dir}/checkpoint"

    @property
    def store(self) -> str:
        return f"{self.work_dir}/events"

    @property
    def side_state(self) -> str:
        return f"{self.work_dir}/side_state"

    @property
    def result(self) -> str:
        return f"{self.work_dir}/result"


def _store_schema(inputs: list[StreamInput]) -> T.StructType:
    fields: dict[str, T.StructField] = {}
    for inp in inputs:
        for f in SCHEMAS[inp.name].fields:
            fields.setdefault(f.name, f)
    return T.StructType([T.StructField("_src", T.StringType()), *fields.values()])


def read_stored(spark: SparkSession, table: IncrementalTable, inputs: list[StreamInput],
                buckets: list[int] | None) -> dict[str, DataFrame]:
    """The stored rows of each input, restricted to ``buckets`` (partition pruning)."""
    schema = T.StructType([*_store_schema(inputs).fields, T.StructField("batch_id", T.LongType()),
                           T.StructField("bucket", T.IntegerType())])
    rows = spark.read.schema(schema).parquet(table.store)
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(buckets))
    return {
        inp.name: rows.where(F.col("_src") == inp.name).select(*SCHEMAS[inp.name].fieldNames())
        for inp in inputs
    }


def run_incremental(
    spark: SparkSession,
    root: str,
    inputs: list[StreamInput],
    build: Callable[[Mapping[str, DataFrame], list[int] | None], DataFrame],
    case_column_out: str,
    work_dir: str | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    side_state: Callable[[], dict[int, int]] | None = None,
) -> IncrementalTable:
    """Stream ``inputs`` under ``root`` into a result table kept current by ``build``.

    ``build(stored, buckets)`` gets the stored rows of every input for the
    touched buckets and must return the result rows of exactly the cases in
    those buckets; ``case_column_out`` names its case-id column.  With
    ``available_now`` the call processes everything present and returns;
    calling again with the same ``work_dir`` picks up files added since.

    ``side_state`` gives a digest per bucket of other tables that ``build``
    reads. Buckets whose digest has changed since they were last built are
    built again once the new events are in, so rows that appear or change there
    after their events count too.
    """
    table = IncrementalTable(work_dir or new_work_path(spark, "incremental"))
    schema = _store_schema(inputs)
    streams = []
    for inp in inputs:
        reader = spark.readStream.schema(SCHEMAS[inp.name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        s = reader.parquet(stream_path(root, inp.name))
        s = s.select(F.lit(inp.name).alias("_src"), *s.columns, bucket_of(inp.case_column, n_buckets).alias("bucket"))
        streams.append(s)
    events = streams[0]
    for s in streams[1:]:
        events = events.unionByName(s, allowMissingColumns=True)
    events = events.select(*schema.fieldNames(), "bucket")

    built: dict[int, int] = {}  # the side state that each bucket was last built with
    if side_state:
        built = _read_side_state(spark, table)
        started_with = side_state()

    def rebuild(buckets: list[int]) -> None:
        out = build(read_stored(spark, table, inputs, buckets), buckets)
        replace_partitions(out.withColumn("bucket", bucket_of(case_column_out, n_buckets)), table.result, "bucket", buckets)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("bucket").parquet(f"{table.store}/batch_id={batch_id}")
        stored_batch = spark.read.parquet(f"{table.store}/batch_id={batch_id}")
        # At most n_buckets small rows reach the driver.
        touched = sorted(r[0] for r in stored_batch.select("bucket").distinct().collect())
        if not touched:
            return
        rebuild(touched)
        if side_state:
            built.update({b: started_with.get(b, 0) for b in touched})

    writer = events.writeStream.foreachBatch(apply_batch).option("checkpointLocation", table.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if side_state:
            now = side_state()
            with_events = _stored_buckets(spark, table)
            stale = sorted(b for b in with_events if built.get(b) != now.get(b, 0))
            if stale:
                rebuild(stale)
            rows = [(b, now.get(b, 0)) for b in with_events]
            if rows:
                spark.createDataFrame(rows, _SIDE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(table.side_state)
    return table


_SIDE_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("digest", T.LongType())])


def _read_side_state(spark: SparkSession, table: IncrementalTable) -> dict[int, int]:
    """Digests stored by the last run, at most one for each bucket."""
    try:
        return {r["bucket"]: r["digest"] for r in spark.read.schema(_SIDE_SCHEMA).parquet(table.side_state).collect()}
    except Exception as exc:  # the first run
        if is_missing(exc):
            return {}
        raise


def _stored_buckets(spark: SparkSession, table: IncrementalTable) -> list[int]:
    """Buckets that have events; only folder names are read."""
    try:
        stored = spark.read.schema("_src string, batch_id long, bucket int").parquet(table.store)
        return [r[0] for r in stored.select("bucket").distinct().collect()]
    except Exception as exc:  # nothing arrived yet
        if is_missing(exc):
            return []
        raise


def read_result(spark: SparkSession, table: IncrementalTable, schema: T.StructType) -> DataFrame:
    """The current result table (without its bucket column)."""
    full = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    try:
        return spark.read.schema(full).parquet(table.result).select(*schema.fieldNames())
    except Exception as exc:  # nothing arrived yet
        if is_missing(exc):
            return spark.createDataFrame([], schema)
        raise


COUNTER_SCHEMA = T.StructType([
    T.StructField("comment_id", T.StringType()), T.StructField("case_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("customer_comment_boo", T.IntegerType()),
    T.StructField("n_comment", T.LongType()), T.StructField("n_customer_comment", T.LongType()),
    T.StructField("n_support_comment", T.LongType()),
])

REPLY_SCHEMA = T.StructType([
    T.StructField("comment_id", T.StringType()), T.StructField("case_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("reply_id", T.StringType()),
    T.StructField("replied_at", T.TimestampNTZType()), T.StructField("hours_to_reply", T.DoubleType()),
])

DEFECT_FEATURE_SCHEMA = T.StructType([
    T.StructField("comment_id", T.StringType()), T.StructField("case_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("associated_jira_aggregate_created_at", T.TimestampNTZType()),
    T.StructField("n_jira_tickets_up_to_comment", T.LongType()),
    T.StructField("bug_weight_max_up_to_comment", T.DoubleType()),
    T.StructField("bug_weight_avg_up_to_comment", T.DoubleType()),
])


def comment_counters_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                            n_buckets: int = DEFAULT_BUCKETS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running conversation counters per published comment, kept current from a comment stream."""
    from caselens.plans.comments import counters_per_comment

    def build(stored: Mapping[str, DataFrame], buckets: list[int] | None) -> DataFrame:
        return counters_per_comment(stored["case_comments"])

    table = run_incremental(spark, root, [StreamInput("case_comments", "parent_id")], build, "case_id",
                            work_dir, n_buckets, max_files_per_trigger)
    return read_result(spark, table, COUNTER_SCHEMA)


def customer_reply_times_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                                n_buckets: int = DEFAULT_BUCKETS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Support's first reply to every customer comment, kept current from a comment stream."""
    from caselens.plans.comments import customer_reply_times

    def build(stored: Mapping[str, DataFrame], buckets: list[int] | None) -> DataFrame:
        return customer_reply_times(stored["case_comments"])

    table = run_incremental(spark, root, [StreamInput("case_comments", "parent_id")], build, "case_id",
                            work_dir, n_buckets, max_files_per_trigger)
    return read_result(spark, table, REPLY_SCHEMA)


def defect_features_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                           n_buckets: int = DEFAULT_BUCKETS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Defect features per published comment, kept current from comment and defect streams."""
    from caselens.plans.defects import defect_features

    def build(stored: Mapping[str, DataFrame], buckets: list[int] | None) -> DataFrame:
        return defect_features(stored["case_comments"], stored["case_defects"])

    inputs = [StreamInput("case_comments", "parent_id"), StreamInput("case_defects", "case_c")]
    table = run_incremental(spark, root, inputs, build, "case_id", work_dir, n_buckets, max_files_per_trigger)
    return read_result(spark, table, DEFECT_FEATURE_SCHEMA)


def features_by_close_date_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                                  n_buckets: int = DEFAULT_BUCKETS,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The close-date feature table, kept current from comment, defect and change streams.

    Cases and accounts are read again as tables for every batch. Buckets whose
    cases or accounts have changed since are rebuilt at the end of the run.
    """
    from caselens.plans import features as ft
    from caselens.sources.tables import CaseTables, scan_table

    def build(stored: Mapping[str, DataFrame], buckets: list[int] | None) -> DataFrame:
        cases = scan_table(spark, root, "support_cases")
        if buckets is not None:
            cases = cases.where(bucket_of("id", n_buckets).isin(buckets))
        t = CaseTables(
            accounts=scan_table(spark, root, "accounts"), cases=cases, comments=stored["case_comments"],
            defects=stored["case_defects"], history=stored["case_history"],
        )
        return ft.features_by_close_date(t)

    def case_digests() -> dict[int, int]:
        """One number per bucket that changes with any case in it or its account."""
        cases, accounts = scan_table(spark, root, "support_cases"), scan_table(spark, root, "accounts")
        known = accounts.select(F.col("id").alias("_account"), F.xxhash64(*accounts.columns).alias("_digest"))
        rows = cases.join(known, cases["account_id"] == known["_account"], "left")
        one = F.xxhash64(*[cases[c] for c in cases.columns], "_digest")
        sums = rows.groupBy(bucket_of("id", n_buckets).alias("bucket")).agg(F.bit_xor(one).alias("digest"))
        return {r["bucket"]: r["digest"] for r in sums.collect()}

    inputs = [StreamInput("case_comments", "parent_id"), StreamInput("case_defects", "case_c"),
              StreamInput("case_history", "case_id")]
    table = run_incremental(spark, root, inputs, build, "case_id", work_dir, n_buckets, max_files_per_trigger,
                            side_state=case_digests)
    from caselens.plans.features import CLOSE_DATE_SCHEMA

    return read_result(spark, table, CLOSE_DATE_SCHEMA)
