"""Run one job and write its result as Parquet.

    python -m caselens JOB INPUT_ROOT OUTPUT_PATH

``JOB`` is any function name in ``caselens.jobs`` (for example
``features_by_close_date``); ``INPUT_ROOT`` holds the five input tables.
Stream, backfill, release and monthly profile jobs keep their own tables under ``OUTPUT_PATH``; the
cleaning loads of comments, defects and changes write ``kept`` and
``quarantine`` there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from caselens import jobs
from caselens.sources.sinks import write_table
from caselens.sources.tables import load_tables

SELF_WRITING = {"features_backfill_by_month": "output", "comment_counters_stream": "work_dir",
                "defect_features_stream": "work_dir", "features_by_close_date_stream": "work_dir",
                "customer_reply_times_stream": "work_dir", "publish_feature_release": "output",
                "column_profile_by_month": "store"}


#: Cleaning loads write two tables: ``kept`` and ``quarantine``, with a reason for each rejected row.
CLEANING = {"ingest_case_comments": "case_comments", "ingest_case_history": "case_history",
            "ingest_case_defects": "case_defects"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="caselens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("input_root")
    parser.add_argument("output_path")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    # Batch runs need no web page; stage timings go to the event log if one is configured.
    spark = SparkSession.builder.appName(f"caselens {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    if args.job in SELF_WRITING:
        job(spark, args.input_root, **{SELF_WRITING[args.job]: args.output_path})
    elif args.job in CLEANING:
        loaded, _ = jobs.cleaning_loads(load_tables(spark, args.input_root))[CLEANING[args.job]]
        loaded.write(f"{args.output_path}/kept", f"{args.output_path}/quarantine")
    else:
        write_table(job(spark, args.input_root), args.output_path)


if __name__ == "__main__":
    main()
