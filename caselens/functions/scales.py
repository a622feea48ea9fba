"""Ordinal codes for the priority labels.

Three scales are in use.  Matching is exact: other letter case, extra blanks
and NULL all map to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide scale used by the running account history of the comment-date job.
PRIORITY_WIDE: dict[str, int] = {
    "Not Filled": 0,
    "Low/Medium": 1,
    "Medium/Low": 2,
    "Standard": 3,
    "P3 - Medium": 4,
    "High": 5,
    "Urgent": 6,
}

# Narrow scale used by case profiles and the initial case state.
PRIORITY_NARROW: dict[str, int] = {
    "Not Filled": 0,
    "Low/Medium": 1,
    "Medium/Low": 1,
    "Standard": 1,
    "P3 - Medium": 1,
    "High": 2,
    "Urgent": 3,
}

# Scale of priority values written to the field-change log.
PRIORITY_HISTORY: dict[str, int] = {
    "Low/Medium": 1,
    "High": 2,
    "Urgent": 3,
}


def encode(col: Column | str, scale: dict[str, int]) -> Column:
    """Map a label to its code on ``scale``; anything else becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, code in scale.items():
        expr = (F.when(c == F.lit(label), F.lit(code)) if expr is None
                else expr.when(c == F.lit(label), F.lit(code)))
    return expr.cast("int")
