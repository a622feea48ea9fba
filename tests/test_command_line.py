"""The command line writes what the jobs return, and single-case rows are those of the whole table."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from caselens import jobs
from caselens.__main__ import main
from caselens.plans.features_sql import FEATURES_BY_CLOSE_DATE_SQL, with_close_range
from compare import assert_same_rows
from conftest import duck_for


def test_a_feature_table_is_written_and_replaced(spark, tiny):
    output = f"{tempfile.mkdtemp(prefix='command-')}/table"
    for _ in range(2):
        main(["features_by_close_date", tiny, output])
    assert_same_rows(spark.read.parquet(output), duck_for(tiny).execute(FEATURES_BY_CLOSE_DATE_SQL).df())


def test_a_cleaning_load_writes_kept_and_rejected_rows(spark, odd):
    output = tempfile.mkdtemp(prefix="command-")
    main(["ingest_case_defects", odd, output])
    kept, rejected = spark.read.parquet(f"{output}/kept"), spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(kept, jobs.ingest_case_defects(spark, odd).toPandas())
    listed = jobs.ingest_quarantine(spark, odd).where("table_name = 'case_defects'")
    assert_same_rows(rejected.select("id", "reason"), listed.select("id", "reason").toPandas())
    known = duck_for(odd).execute("SELECT id FROM case_defects WHERE case_c IN (SELECT id FROM support_cases) AND created_at IS NOT NULL").df()
    assert set(kept.toPandas()["id"]) == set(known["id"]) and rejected.count() > 0
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_rows_of_one_case_are_those_of_the_whole_table(spark, tiny):
    whole = with_close_range(FEATURES_BY_CLOSE_DATE_SQL, "0001-01-01 00:00:00", "9999-12-31 00:00:00")
    con = duck_for(tiny)
    case = con.execute(f"SELECT case_id FROM ({whole}) f GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1").fetchone()[0]
    want = con.execute(f"SELECT *, CAST(row_number() OVER (ORDER BY created_at, comment_id) AS INT) AS seq FROM ({whole}) f WHERE case_id = '{case}'").df()
    assert len(want) > 1
    assert_same_rows(jobs.case_feature_rows(spark, tiny, case), want)
