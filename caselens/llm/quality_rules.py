"""Quality rules whose cutoffs carry a guarantee against rejecting good text.

Each rule compares one share of a document (symbols, shouting, repeated lines,
repeated phrases) with a cutoff. The cutoffs of all rules tighten together
along one fixed sequence. How far a language may go is not guessed: labelled
documents are held out, and a set of cutoffs is admissible only if an exact
binomial test shows that its rules together reject at most a given share of the
language's good documents. Along the sequence each set rejects all that looser
ones do, which needs no correction for many tests: testing stops at the first
set that fails. With four languages, 222 good labels are enough to start.

Where good text breaks one rule early, the other rules would stay loose with it.
So every smaller choice of rules is tested along the same sequence as well, with
a small part of the error level; it then needs about twice as many labels.

Everything is built from DataFrame expressions. The text is read once; all
later steps move a few numbers per document.

Defined results for odd rows: a NULL text counts as an empty one, and an empty
text fails the base rule. A NULL language is a stratum of its own. Rows that
repeat are judged one by one. A language with too few labels to prove anything
has no cutoffs, so only the base rule applies to it.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.common import WORD, let, work_table

#: Rules by name: a share that is higher in worse text.
RULES = {
    "symbols": lambda: _ratio("n_symbols", "word_chars"),
    "shouting": lambda: _ratio("n_shouts", "word_chars"),
    "repeated_lines": lambda: _ratio("n_dup_lines", "n_lines"),
    "repeated_phrases": lambda: _ratio("n_repeat_words", "n_words"),
}
#: Sets of cutoffs in the sequence.
STEPS = 24
#: Each rule's cutoffs along the sequence, from strict to loose. The ends are shares that
#: ordinary prose may reach and shares that no prose has; they do not depend on the labels.
CUTOFFS = {
    name: tuple(round(strict * (loose / strict) ** (i / (STEPS - 1)), 4) for i in range(STEPS))
    for name, strict, loose in (
        ("symbols", 0.005, 0.7), ("shouting", 0.1, 0.9), ("repeated_lines", 0.2, 0.9), ("repeated_phrases", 0.15, 0.5),
    )
}
#: Every choice of rules, all of them last.
CHOICES = [names for n in range(1, len(RULES) + 1) for names in combinations(RULES, n)]
#: The part of the error level for all rules together; the smaller choices share the rest.
ALL_RULES_PART = 0.9


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def _repeated_words(words: Column) -> Column:
    """Words lying in three-word windows that the text holds twice or more.

    Sorting the windows by hash and then position brings equal ones together.
    Neighbours are compared word by word, so a collision of hashes counts for
    nothing. The work is linear in the text, but for the sort.
    """
    def window(i: Column) -> Column:
        digest = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.struct(digest.alias("hash"), i.alias("at"))

    def same(a: Column, b: Column) -> Column:
        equal = a["hash"] == b["hash"]
        for k in range(3):
            equal = equal & (F.get(words, a["at"] + k) == F.get(words, b["at"] + k))
        return F.coalesce(equal, F.lit(False))

    def covered(starts: Column) -> Column:
        step = lambda total, i: total + F.least(
            F.lit(3), F.coalesce(F.get(starts, i + 1) - F.get(starts, i), F.lit(3))
        ).cast("long")
        return F.when(F.size(starts) == 0, F.lit(0).cast("long")).otherwise(
            F.aggregate(F.sequence(F.lit(0), F.size(starts) - 1), F.lit(0).cast("long"), step)
        )

    def repeated(found: Column) -> Column:
        twice = F.filter(found, lambda w, i: same(F.get(found, i - 1), w) | same(w, F.get(found, i + 1)))
        return let(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(F.sort_array(windows), repeated))


def text_statistics(text: Column) -> Column:
    """One struct of counts over the whole text; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    words = let(
        F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")),
    )
    lines = let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        ),
    )
    return F.struct(
        words.alias("words"),
        lines.alias("lines"),
        without(r"[\x20\x09-\x0D]+").alias("word_chars"),
        (F.length(text) - without(r"[#*$%&|<>]+")).cast("long").alias("n_symbols"),
        without(r"[^\p{Lu}!]+").alias("n_shouts"),
    )


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The table's ``doc_id`` and ``lang`` with the counts of ``text_statistics``."""
    s = docs.select("doc_id", "lang", text_statistics(F.col(text)).alias("s"))
    return s.select(
        "doc_id", "lang", "s.words.n_words", "s.word_chars", "s.n_symbols", "s.lines.n_dup_lines",
        "s.words.n_repeat_words", "s.lines.n_lines", "s.n_shouts",
    )


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def allowed_rejections(n: Column, share: float, error: float) -> Column:
    """The most rejections among ``n`` good documents that still prove the limit.

    If the true share of rejections were ``share`` or more, seeing that few
    would have a probability of at most ``error`` (the exact binomial tail).
    -1 if even none would prove nothing. The steps grow with ``n * share``.
    """
    odds = math.log(share) - math.log1p(-share)
    first = n * math.log1p(-share)
    start = F.struct(
        first.alias("log_term"),
        F.exp(first).alias("tail"),
        F.when(F.exp(first) <= error, F.lit(0)).otherwise(F.lit(-1)).cast("long").alias("most"),
    )

    def step(state: Column, i: Column) -> Column:
        term = state["log_term"] + F.log((n - i + 1) / i) + odds
        tail = state["tail"] + F.exp(term)
        return F.struct(
            term.alias("log_term"),
            tail.alias("tail"),
            F.when(tail <= error, i.cast("long")).otherwise(state["most"]).alias("most"),
        )

    steps = F.filter(F.sequence(F.lit(0).cast("long"), F.floor(n * share).cast("long")), lambda i: i > 0)
    return F.aggregate(steps, start, step, lambda state: state["most"])


def calibrate(
    statistics: DataFrame, labels: DataFrame, false_rejection: float = 0.02, error: float = 0.05
) -> DataFrame:
    """One row per language with the cutoff of each rule (NULL: the rule is off).

    ``false_rejection`` limits the good documents of a language that all its
    rules together reject. ``error`` is the probability that any language's
    limit does not hold. Among the admissible sets a language takes the one that
    best separates bad from good documents; of equals, one with the fewest rules
    and then the loosest. The holdout is every labelled document that passes the
    base rule.
    """
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cutoffs = {name: F.array(*map(F.lit, CUTOFFS[name])) for name in RULES}
    below = lambda values, share: F.size(F.filter(values, lambda c: c < share))
    levels = [below(cutoffs[name], share()).alias(name) for name, share in RULES.items()]
    # level L is rejected at the L strictest steps; rules together reject at the highest of their levels
    choices = F.array(*[
        F.struct(F.array(*map(F.lit, names)).alias("rules"), F.array_max(F.array(*names)).alias("level")) for names in CHOICES
    ])
    held = (
        statistics.where(~base_failed()).join(known, "doc_id").groupBy("lang", *levels)
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
        .select("lang", "good", "bad", F.inline(choices))
        .groupBy("lang", "rules", "level").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    rejected = lambda n: F.sum(F.when(F.col("level") > F.col("step"), F.col(n)).otherwise(0))
    tried = (
        held.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1)))).groupBy("lang", "rules", "step")
        .agg(
            F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"),
            rejected("good").alias("good_rejected"), rejected("bad").alias("bad_rejected"),
        )
    )
    # the error level depends on a count of the data: the tail is tested against a part of error / strata
    strata = held.agg(F.count_distinct(F.coalesce("lang", F.lit(""))).alias("n_strata"))
    sizes = tried.groupBy("lang").agg(F.max("n_good").alias("n")).crossJoin(F.broadcast(strata))
    most = lambda part: allowed_rejections(F.col("n"), false_rejection, F.lit(error * part) / F.col("n_strata"))
    limits = sizes.select(
        F.col("lang").alias("stratum"), most(ALL_RULES_PART).alias("most"),
        most((1 - ALL_RULES_PART) / (len(CHOICES) - 1)).alias("most_of_choice"),
    )
    # what holds for all rules at a step holds for any of them, as these reject less
    passed = (F.size("rules") == len(RULES)) & (F.col("good_rejected") <= F.col("most"))
    strictest = F.min(F.when(passed, F.col("step"))).over(Window.partitionBy("stratum"))
    gain = F.col("bad_rejected") / F.col("n_bad") - F.col("good_rejected") / F.col("n_good")
    best = (
        tried.join(limits, F.col("lang").eqNullSafe(F.col("stratum"))).withColumn("strictest", strictest)
        .where((F.col("step") >= F.col("strictest")) | (F.col("good_rejected") <= F.col("most_of_choice")))
        .where((F.col("n_bad") > 0) & (F.col("n_good") > 0))
        .withColumn("gain", F.round(gain, 3)).where(F.col("gain") > 0)
        .groupBy("stratum").agg(F.max(F.struct("gain", -F.size("rules"), "step", "rules")).alias("best"))
    )
    return best.select("stratum", *[
        F.when(F.array_contains("best.rules", name), F.get(cutoffs[name], F.col("best.step"))).alias(f"cutoff_{name}") for name in RULES
    ])


def judge(statistics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed``, the broken rules and ``kept``.

    ``cutoffs`` has one row for each language with enough labels to prove a
    limit (hundreds at least), so it is small enough to broadcast.
    """
    broken = F.filter(
        F.array(*[F.when(rule() > F.col(f"cutoff_{name}"), F.lit(name)) for name, rule in RULES.items()]),
        lambda name: name.isNotNull(),
    )
    return (
        statistics.join(F.broadcast(cutoffs), F.col("lang").eqNullSafe(F.col("stratum")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("broken_rules", broken)
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document with its counts and verdict."""
    statistics = work_table(add_statistics(docs), "text-statistics")
    return judge(statistics, calibrate(statistics, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    Rows are stored with their counts, so each text is analysed once.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("lang"), text_statistics(F.col("text")).alias("s"))
    counted = work_table(
        rows.select("row", "lang", "s.words.*", "s.lines.*", "s.word_chars", "s.n_symbols", "s.n_shouts"), "counted-documents"
    )
    statistics = counted.withColumn("doc_id", F.col("row.doc_id")).drop("row")
    return judge(counted, calibrate(statistics, labels)).where("kept").select("row.*")
