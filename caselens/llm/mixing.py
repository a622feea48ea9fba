"""Sample documents so that sources, languages and topics reach target shares.

Tokens are summed by source, language and topic. Iterative proportional fitting
then rakes these cells: in turn, each source, language and topic is scaled to its
target. The result is the part of every cell to keep, never over one, and each
document stays with its cell's probability, decided by a hash of its id. So the
same documents stay on every run, and no sort or window is needed.

Topics are clusters of documents whose words, hashed into a short sketch, point
the same way. They are fitted on all documents.

The driver holds the cells: one number for each source, language and topic that
occur together, whatever the number of documents.

Defined results for odd rows: NULL sources and languages are groups with the
empty name. A text without words has no tokens, the topic of an empty sketch, and
its cell's probability. Rows that repeat an id stay or go together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm import features
from caselens.llm.common import map_rows, work_table

TOPICS = 8
SKETCH = 32
#: The parts of all tokens that may stay, tried from the largest on.
PARTS = tuple(n / 20 for n in range(20, 9, -1))
#: How far the groups' shares may be from their targets: the part of the tokens that lies in the wrong groups.
DISTANCE = 0.03
#: Without a given target, a group's share of the tokens is raised to this power: large groups give way to small ones.
EVENNESS = 0.85
#: The smallest part of a cell that stays, so that targets which cannot all be met empty no cell.
LEAST = 0.1
MARGINS = ("source", "lang", "topic")


def _sketches(docs: DataFrame) -> DataFrame:
    """Tokens and a unit-length sketch of the words of every document."""
    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens, sketch = [], []
            for text in batch["text"]:
                words = features.words_of(text)
                at, times = features.hashed(words, SKETCH * 2048)
                # a word adds to one place of the sketch, with a sign, so that unlike words cancel out
                sum_ = np.bincount(at % SKETCH, np.where(at // SKETCH % 2, 1.0, -1.0) * np.log1p(times), SKETCH)
                tokens.append(len(words))
                sketch.append(sum_ / max(np.sqrt(sum_ @ sum_), 1e-9))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "source": batch["source"], "lang": batch["lang"], "tokens": tokens, "sketch": sketch})

    rows = docs.select("doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")], "text")
    return map_rows(rows, "doc_id", over, "source string, lang string, tokens long, sketch array<double>")


def with_topics(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``topic`` and ``tokens`` of every document."""
    found = work_table(_sketches(docs), "word-sketches").withColumn("features", array_to_vector("sketch"))
    columns = ("doc_id", "source", "lang", "topic", "tokens")
    if found.isEmpty():
        return found.withColumn("topic", F.lit("0")).select(*columns)
    model = KMeans(k=topics, seed=7, maxIter=8, predictionCol="cluster").fit(found.select("features"))
    return model.transform(found).withColumn("topic", F.col("cluster").cast("string")).select(*columns)


def _fitted(tokens: np.ndarray, part: np.ndarray, wanted: list, turns: int) -> np.ndarray:
    """Scale the cells to each margin's goals in turn until nothing moves, between ``LEAST`` and 1."""
    for _ in range(turns):
        before = part
        for group, goal in wanted:
            now = np.bincount(group, tokens * part, len(goal))
            part = np.clip(part * np.where(now > 0, goal / np.maximum(now, 1e-300), 1)[group], LEAST, 1)
        if np.abs(part - before).max(initial=0) < 1e-6:
            break
    return part


def rake(cells: pd.DataFrame, targets: Mapping[str, Mapping[str, float]], kept: float | None = None, turns: int = 100) -> np.ndarray:
    """The part of each cell to keep, between ``LEAST`` and 1.

    ``cells`` has ``tokens`` and a column for each margin; ``targets`` gives the
    wanted shares of a margin's groups. Groups that are not named share what is
    left by ``EVENNESS``. Where a group has too few tokens for its target, all
    of them stay. ``kept`` is the part of all tokens that stays. By default it is
    the largest of ``PARTS`` with which every margin comes within ``DISTANCE`` of
    its targets, so nothing goes where they are met; targets that even the
    smallest cannot meet are met as far as that allows.
    """
    tokens, wanted = cells["tokens"].to_numpy(dtype=float), []
    for margin in MARGINS:
        group, names = pd.factorize(cells[margin])
        held = np.bincount(group, tokens, len(names))
        given = np.array([targets.get(margin, {}).get(name, np.nan) for name in names])
        free = np.where(np.isnan(given), held**EVENNESS * (held > 0), 0)
        share = np.where(np.isnan(given), free * max(0.0, 1 - np.nansum(given)) / max(free.sum(), 1e-300), given)
        wanted.append((group, share * tokens.sum()))
    part = np.ones(len(cells))
    for whole in PARTS if kept is None else (kept,):
        part = _fitted(tokens, np.full(len(cells), whole), [(group, goal * whole) for group, goal in wanted], turns)
        stays = tokens * part
        shares_of = lambda held: held / max(held.sum(), 1e-300)
        apart = lambda group, goal: np.abs(shares_of(np.bincount(group, stays, len(goal))) - shares_of(goal)).sum() / 2
        if all(apart(group, goal) <= DISTANCE for group, goal in wanted):
            break
    return part


def mixed(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, kept: float | None = None) -> DataFrame:
    """Every document with its groups, tokens, ``probability`` to stay and whether it is ``kept``."""
    found = work_table(with_topics(docs), "topics")
    cells = found.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).toPandas().sort_values(list(MARGINS), ignore_index=True)
    chances = cells[list(MARGINS)].assign(probability=rake(cells, targets or {}, kept))
    table = found.sparkSession.createDataFrame(
        list(chances.itertuples(index=False, name=None)), "source string, lang string, topic string, probability double"
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 11) / float(1 << 53)
    return found.join(table, list(MARGINS)).select(
        "doc_id", *MARGINS, "tokens", "probability", (draw < F.col("probability")).alias("kept")
    )


def shares(found: DataFrame) -> DataFrame:
    """How large each group was and is to be: ``margin, name, before, after``, to set against the targets."""
    part = lambda weight: F.try_divide(F.sum(weight), F.sum(F.sum(weight)).over(Window.partitionBy("margin")))  # one row a group
    groups = F.inline(F.array(*[F.struct(F.lit(m).alias("margin"), F.col(m).alias("name")) for m in MARGINS]))
    rows = found.select("tokens", (F.col("tokens") * F.col("probability")).alias("_stays"), groups)
    return rows.groupBy("margin", "name").agg(part("tokens").alias("before"), part("_stays").alias("after"))


def keep_mixed(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, kept: float | None = None) -> DataFrame:
    """The rows of ``docs`` that stay."""
    stay = mixed(docs, targets, kept).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["kept_id"]), "left_semi")
