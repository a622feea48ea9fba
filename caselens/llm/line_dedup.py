"""Remove runs of lines that an earlier document, or the same one, already has.

The unit is a run of consecutive lines with at least ``min_words`` words. Runs
are found by winnowing over line hashes:

1. Around every line lie two shortest runs that reach ``min_words``: one that
   starts and one that ends with it. Each selects its smallest line hash, so
   equal runs select the same fingerprint wherever they stand.
2. Fingerprints are joined over all positions. Only runs whose fingerprint was
   selected at more than one position go on.
3. Matches are extended both ways: a run's context, a hash over all its lines,
   must agree as well. Overlapping and adjoining matches together make up the
   longest repeated run, whichever documents they match.
4. Of equal runs the first by document and position stays; the lines of the
   later ones go.

Every line of a repeated run is in one of the two shortest runs around it, so
no repeated run of ``min_words`` words is missed, and of every text one copy
stays. Nothing pairs up occurrences: a run that a third of all documents share
is counted with a map-side combine, and joins only meet one row for each run.

Defined results for odd rows: a NULL text stays NULL, a text whose lines all go
becomes empty. Blank lines do not count, and go with the run around them. Lines
are compared without their outer blanks. Rows that repeat an id and its text
are the same document and keep the same lines; a NULL id sorts first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.common import WORD, let, work_table

#: The shortest repeated run that is removed, in words.
MIN_WORDS = 50


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """Lines with a word: position, two hashes, and their words' place in the document."""
    line = F.btrim("line", F.lit(" \t\x0b\f\r"))
    rows = (
        docs.select("doc_id", F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
        .select(
            "doc_id", "version", "pos",
            F.xxhash64(line).alias("hash"),
            F.xxhash64(F.lit(1), line).alias("check"),
            F.regexp_count("line", F.lit(WORD)).alias("words"),
        )
        .where(F.col("words") > 0)
    )
    # rows that repeat a document would put their lines between each other
    rows = rows.repartition("doc_id", "version").dropDuplicates(["doc_id", "version", "pos"])
    before = Window.partitionBy("doc_id", "version").orderBy("pos", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))).withColumn(
        "end", F.col("start") + F.col("words")
    )


def _run(frame: Window) -> Column:
    """The run of lines in a window frame, with its fingerprint and context."""
    return F.struct(
        F.min("pos").over(frame).alias("first"),
        F.max("pos").over(frame).alias("last"),
        F.min(F.struct("hash", "pos")).over(frame).alias("selected"),
        F.xxhash64(F.collect_list("check").over(frame)).alias("context"),
        F.sum("words").over(frame).alias("words"),
    )


def fingerprinted_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The shortest runs of ``min_words`` words that start or end with each line."""
    document = Window.partitionBy("doc_id", "version")
    onwards = document.orderBy("start").rangeBetween(0, min_words - 1)
    backwards = document.orderBy("end").rangeBetween(1 - min_words, 0)
    runs = _lines(docs, text).select("doc_id", "version", F.array_distinct(F.array(_run(onwards), _run(backwards))).alias("runs"))
    return (
        runs.select("doc_id", "version", F.inline("runs"))
        .where(F.col("words") >= min_words)
        .select("doc_id", "version", "first", "last", F.col("selected.hash").alias("fingerprint"),
                F.xxhash64("doc_id", "version", "selected.pos").alias("position"), "context")
    )


def repeated_lines(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """For each document that repeats earlier text, the positions of those lines."""
    runs = work_table(fingerprinted_runs(docs, text, min_words), "line-runs")
    # each step is stored, so that every join has a shuffle of its own on either side:
    # a fingerprint that many documents share is then split over tasks
    joined = work_table(
        runs.groupBy("fingerprint")
        .agg(F.min("position").alias("one"), F.max("position").alias("other"))
        .where(F.col("one") != F.col("other")).select("fingerprint"),
        "repeated-fingerprints",
    )
    matched = work_table(runs.join(joined, "fingerprint", "left_semi"), "matched-runs")
    place = F.struct("doc_id", "version", "first", "last")
    earliest = work_table(matched.groupBy("fingerprint", "context").agg(F.min(place).alias("kept")), "earliest-runs")
    later = matched.join(earliest, ["fingerprint", "context"]).where(
        (place > F.col("kept"))
        & ~(
            F.col("doc_id").eqNullSafe(F.col("kept.doc_id"))
            & (F.col("version") == F.col("kept.version"))
            & (F.col("first") <= F.col("kept.last"))
        )
    )
    spans = F.collect_set(F.struct("first", "last"))
    return later.groupBy("doc_id", "version").agg(spans.alias("spans")).select(
        "doc_id", "version",
        F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))).alias("removed"),
    )


def _without(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the positions in ``removed``."""
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return let(F.split(text, "\n"), rest)


def drop_repeated_lines(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated runs of lines cut from ``text``, and ``removed_lines``, their number."""
    edits = repeated_lines(docs, text, min_words).select(
        F.col("doc_id").alias("edited_id"), F.col("version").alias("edited_version"), "removed"
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("version"))
    same = F.col("row.doc_id").eqNullSafe(F.col("edited_id")) & (F.col("version") == F.col("edited_version"))
    cut = F.when(F.col("removed").isNull(), F.col(f"row.{text}")).otherwise(_without(F.col(f"row.{text}"), F.col("removed")))
    return rows.join(edits, same, "left").select(
        *[cut.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "removed_lines"],
        F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"),
    )
