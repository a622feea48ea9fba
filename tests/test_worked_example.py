"""A small made-up account whose feature values are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from caselens.operators import profiling
from caselens.plans import features, ingest
from caselens.sources.schemas import SCHEMAS
from caselens.sources.tables import CaseTables


def day(d: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2023, 6, d, hour)


def _table(spark, name: str, rows: list[dict]):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])


@pytest.fixture(scope="module")
def example(spark) -> CaseTables:
    case = lambda id, opened, closed, label, priority, severity: {
        "id": id, "account_id": "A1", "created_at": day(opened), "closed_at": closed and day(closed), "is_closed": bool(closed),
        "has_escalated": label, "priority": priority, "severity_c": severity, "case_number": id,
    }
    comment = lambda id, case, at, body, published=True: {
        "id": id, "parent_id": case, "created_at": day(at), "created_date": day(at).date(), "comment_body": body,
        "is_published": published,
    }
    defect = lambda id, at, weight: {"id": id, "case_c": "C1", "created_at": day(at), "bug_weight_c": float(weight)}
    change = lambda id, case, at, field, old, new: {
        "id": id, "case_id": case, "created_at": at, "created_date": at.date(), "field": field, "old_value": old, "new_value": new,
    }
    return CaseTables(
        accounts=_table(spark, "accounts", [{"id": "A1", "name": "One"}]),
        cases=_table(spark, "support_cases", [
            case("C1", 1, 10, "Y", "Urgent", "1"), case("C2", 2, 12, "N", "Standard", "2"),
            case("C3", 11, 20, None, "Not Filled", None), case("C4", 2, None, "N", "High", "3"),
        ]),
        comments=_table(spark, "case_comments", [
            comment("M1", "C1", 2, "Community Author: help"), comment("M2", "C1", 5, "Looking into it"),
            comment("M3", "C1", 5, "COMMUNITY AUTHOR again"), comment("M4", "C1", 6, "Draft", False),
            comment("M5", "C2", 1, None), comment("M6", "C3", 12, "Fixed"), comment("M7", "C4", 3, "Hello"),
        ]),
        defects=_table(spark, "case_defects", [defect("X1", 2, 10), defect("X2", 4, 2), defect("X3", 4, 4), defect("X4", 9, 99)]),
        history=_table(spark, "case_history", [
            change("H1", "C1", day(3), "Severity__c", "3", "1"), change("H2", "C2", day(3, 12), "Severity__c", "3", "2"),
            change("H3", "C1", day(4), "Priority", "Low/Medium", "Urgent"), change("H4", "C2", day(5), "Priority", "High", "Standard"),
        ]),
    )


DEFECTS = ("n_jira_tickets_up_to_comment", "bug_weight_max_up_to_comment", "bug_weight_avg_up_to_comment")
SEVERITY = tuple(f"severity_{x}_up_to_comment" for x in ("count", "max", "avg", "latest"))
PRIORITY = tuple(f"priority_{x}_up_to_comment" for x in ("count", "max", "avg", "latest"))
COUNTERS = ("n_comment", "n_customer_comment", "n_support_comment")


def _values(rows: dict, row: str, columns: tuple) -> tuple:
    return tuple(v if v is None else pytest.approx(v) for v in (rows[row][c] for c in columns))


@pytest.mark.parametrize("mode", ["literal", "intended"])
def test_close_date_table(example, mode):
    got = features.features_by_close_date(example, day(1), dt.datetime(2023, 7, 31), mode)
    rows = {r["comment_id"]: r for r in got.collect()}
    assert set(rows) == {"M1", "M2", "M3", "M5", "M6", "C1", "C2", "C3"}
    literal = mode == "literal"
    assert {r: _values(rows, r, COUNTERS) for r in rows} == {
        "M1": (1, 1, 0), "M2": (3, 2, 1), "M3": (3, 2, 1), "M5": (1, 0, 1), "M6": (1, 0, 1),
        "C1": (0, 0, 0), "C2": (0, 0, 0), "C3": (0, 0, 0),
    }
    assert _values(rows, "M1", DEFECTS) == (1, 10, 10)
    assert _values(rows, "M2", DEFECTS) == ((2, 4, 3) if literal else (3, 10, 16 / 3))
    assert _values(rows, "M6", DEFECTS) == (0, None, None)
    assert rows["M2"]["associated_jira_aggregate_created_at"] == day(5 if literal else 4)
    assert _values(rows, "M1", SEVERITY) == ((1, 1, 1, 1) if literal else (1, 3, 3, 3))
    assert _values(rows, "M2", SEVERITY) == ((1, 2, 2, 2) if literal else (3, 3, 5 / 3, 1))
    assert _values(rows, "M2", PRIORITY) == ((1, 3, 3, 3) if literal else (3, 3, 5 / 3, 3))


@pytest.mark.parametrize("mode", ["literal", "intended"])
def test_comment_date_table(example, mode):
    got = features.features_by_comment_date(example, day(1).date(), dt.date(2023, 7, 31), mode)
    rows = {r["id"]: r for r in got.collect()}
    assert set(rows) == {"M1", "M2", "M3", "M6"}
    assert _values(rows, "M2", SEVERITY) == ((0, None, None, None) if mode == "literal" else (1, 1, 1, 1))
    assert _values(rows, "M2", DEFECTS) == ((2, 4, 3) if mode == "literal" else (3, 10, 16 / 3))
    account = ("n_case", "n_escalated", "prop_escalated", "avg_priority", "avg_severity")
    assert _values(rows, "M1", account) == ((1, 1, 1, 6, 1) if mode == "literal" else (0, None, None, None, None))
    assert _values(rows, "M6", account) == ((3, 1, 1 / 3, 3, 3 / 2) if mode == "literal" else (1, 1, 1, 6, 1))


def test_kept_and_rejected_rows_are_the_distinct_input(spark, example):
    extra = _table(spark, "case_comments", [
        {"id": "Q1", "created_at": day(1)}, {"id": "Q2", "parent_id": "c1", "created_at": day(1)}, {"id": "M1", "parent_id": "C1"}])
    loaded = ingest.ingest_case_comments(example.comments.union(extra).union(extra), example.cases)
    assert {r["id"]: r["reason"] for r in loaded.quarantine.collect()} == {"Q1": "null_parent", "Q2": "unknown_parent"}
    assert loaded.kept.count() == example.comments.count()
    bad = _table(spark, "case_defects", [
        {"id": "Y1", "created_at": day(1)}, {"id": "Y2", "case_c": "no", "created_at": day(1)}, {"id": "Y3", "case_c": "C1"}])
    loaded = ingest.ingest_case_defects(example.defects.union(bad), example.cases)
    assert {r["id"]: r["reason"] for r in loaded.quarantine.collect()} == {"Y1": "null_case", "Y2": "unknown_case", "Y3": "null_time"}


def test_rows_a_microsecond_apart_conflict(spark):
    rows = [("a", day(1)), ("a", day(1) + dt.timedelta(microseconds=1)), ("b", day(1)), ("b", day(1))]
    got = profiling.key_fanout({"t": spark.createDataFrame(rows, "id string, at timestamp_ntz")}).first()
    assert (got["n_repeated_ids"], got["n_conflicting_ids"]) == (2, 1)


def test_profile_and_differences(spark):
    a = spark.createDataFrame([("1", "c", 1.0, None), ("2", "c", None, "x")], "id string, case_id string, v double, w string")
    b = spark.createDataFrame([("1", "c", 1.0 + 1e-12, "y"), ("2", "c", 2.0, "x")], a.schema)
    got = {r["column_name"]: (r["n_rows"], r["n_differ"]) for r in profiling.column_differences({"t": (a, b, "id")}).collect()}
    assert got == {"case_id": (2, 0), "v": (2, 1), "w": (2, 1)}
    rows = {r["column_name"]: r for r in profiling.relation_profile({"t": (a, "case_id")}).collect()}
    assert (rows["v"]["n_non_null"], rows["v"]["fill_rate"], rows["v"]["n_cases"], rows["v"]["cases_per_row"]) == (1, 0.5, 1, 0.5)
    empty = profiling.relation_profile({"t": (a.limit(0), "case_id")}).collect()
    assert len(empty) == 4 and empty[0]["fill_rate"] is None
