"""Scalar expressions on small made-up rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from caselens.functions.expressions import change_flag, customer_flag, escalated_flag, whole_number
from caselens.functions.scales import PRIORITY_HISTORY, PRIORITY_NARROW, PRIORITY_WIDE, encode


def test_customer_flag_needs_the_exact_phrase(spark):
    # Made-up comment bodies: one true match in other letter case, and near misses.
    bodies = [
        ("COMMUNITY AUTHOR: hello", 1), ("x community author", 1), ("community  author", 0),
        ("community-author", 0), ("community author", 0), ("commünity author", 0), ("community auth0r", 0),
        ("", 0), (None, 0),
    ]
    df = spark.createDataFrame(bodies, "comment_body string, want int")
    got = df.select(customer_flag("comment_body").alias("f"), "want").collect()
    assert [r["f"] for r in got] == [r["want"] for r in got]


def test_escalated_only_for_exact_y(spark):
    df = spark.createDataFrame([("Y",), ("y",), ("Yes",), (None,), ("N",)], "has_escalated string")
    assert [r[0] for r in df.select(escalated_flag()).collect()] == [1, 0, 0, 0, 0]


def test_whole_number_allows_blanks_only(spark):
    df = spark.createDataFrame([("1",), (" 2",), ("3 ",), ("Sev 3",), ("10",), ("",), (None,), ("-1",), ("2.0",)],
                               "v string")
    assert [r[0] for r in df.select(whole_number("v")).collect()] == [1, 2, 3, None, 10, None, None, -1, None]


def test_priority_scales_are_exact(spark):
    labels = ["Not Filled", "Low/Medium", "Medium/Low", "Standard", "P3 - Medium", "High", "Urgent", "Urgent ",
              "high", "urgent", "Other", None]
    df = spark.createDataFrame([(x,) for x in labels], "p string")
    rows = df.select(encode("p", PRIORITY_WIDE), encode("p", PRIORITY_NARROW), encode("p", PRIORITY_HISTORY)).collect()
    assert [tuple(r) for r in rows] == [
        (0, 0, None), (1, 1, 1), (2, 1, None), (3, 1, None), (4, 1, None), (5, 2, 2), (6, 3, 3),
        (None, None, None), (None, None, None), (None, None, None), (None, None, None), (None, None, None),
    ]


def test_change_flag_needs_both_values(spark):
    df = spark.createDataFrame([(1, 2), (2, 2), (None, 2), (1, None), (None, None)], "a int, b int")
    assert [r[0] for r in df.select(change_flag("a", "b")).collect()] == [1, 0, 0, 0, 0]
    assert df.select(F.count(F.lit(1))).first()[0] == 5
