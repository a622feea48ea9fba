"""Scalar Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CUSTOMER_PHRASE = "community author"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_flag(col: Column | str, phrase: str = CUSTOMER_PHRASE) -> Column:
    """1 when the lower-cased text contains ``phrase``, else 0 (also for NULL)."""
    return F.when(F.lower(_c(col)).contains(phrase), F.lit(1)).otherwise(F.lit(0))


def customer_flag(col: Column | str = "comment_body") -> Column:
    """Marks comments written by the customer rather than by support."""
    return text_flag(col, CUSTOMER_PHRASE)


def equals_flag(col: Column | str, value: str) -> Column:
    """1 when the text equals ``value`` exactly, else 0 (also for NULL)."""
    return F.when(_c(col) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def escalated_flag(col: Column | str = "has_escalated") -> Column:
    """The escalation label: only an exact ``'Y'`` counts."""
    return equals_flag(col, "Y")


def whole_number(col: Column | str) -> Column:
    """Text read as a whole number, surrounding blanks allowed; else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def is_true(col: Column | str) -> Column:
    """True only for a true flag; NULL and false are both not true."""
    return _c(col) & _c(col).isNotNull()  # unlike coalesce, this reaches the Parquet reader


def change_flag(old: Column | str, new: Column | str) -> Column:
    """1 when both values are present and differ, else 0."""
    o, n = _c(old), _c(new)
    return F.when(o.isNotNull() & n.isNotNull() & (o != n), F.lit(1)).otherwise(F.lit(0))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Fractional division that yields NULL instead of failing on zero."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def in_range(col: Column | str, start, end) -> Column:
    """Half-open range ``start <= col < end``."""
    c = _c(col)
    return (c >= F.lit(start)) & (c < F.lit(end))
