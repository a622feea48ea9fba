"""Score documents for quality with a factorisation machine.

Inputs are hashed words, structure statistics and the record's length. Besides a
weight each input has a short factor vector, and the product of two inputs'
factors weighs their occurring together. The sum over all pairs takes time
linear in the inputs, as it is half of the squared sum less the sum of squares,
factor by factor.

The model is fitted on a bounded sample of labelled documents on the driver and
is a few megabytes; scoring is one pass over the text without a shuffle.

Defined results for odd rows: a NULL or empty text has no hashed words and is
scored by its structure. Labels that are NULL are not used. Rows that repeat are
scored one by one. Without any labels to learn from, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.llm import features
from caselens.llm.common import map_rows

BUCKETS = 1 << 15
FACTORS = 8
#: Labelled documents that the model is fitted on.
TRAINING_ROWS = 20_000
SIZE = BUCKETS + len(features.STRUCTURE)


def _inputs(text: str | None, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values: word counts, damped and scaled to unit length, then the raw structure statistics."""
    words = features.words_of(text)
    at, times = features.hashed(words, BUCKETS)
    value = np.log1p(times)
    value /= max(np.sqrt(value @ value), 1e-9)
    return (
        np.concatenate([at.astype(np.int32), np.arange(BUCKETS, SIZE, dtype=np.int32)]),
        np.concatenate([value, features.structure(text, words, n_chars)]).astype(np.float32),
    )


@dataclass
class Rows:
    """Sparse rows, one after the other; ``ends[i]`` is where row i ends."""

    at: np.ndarray
    value: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, found: list[tuple[np.ndarray, np.ndarray]]) -> Rows:
        at, value = (np.concatenate(x) for x in zip(*found))
        return cls(at, value, np.cumsum([len(a) for a, _ in found]))

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]])

    def take(self, rows: np.ndarray) -> Rows:
        parts = [slice(a, b) for a, b in zip(self.starts[rows], self.ends[rows])]
        return Rows.of([(self.at[p], self.value[p]) for p in parts])


@dataclass
class Model:
    """A fitted machine. Structure statistics are standardised by ``mean`` and ``spread``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def standardised(self, rows: Rows) -> Rows:
        """Structure statistics in units of their spread, within three of the mean."""
        value, own = rows.value.copy(), rows.at >= BUCKETS
        k = rows.at[own] - BUCKETS
        value[own] = np.clip((value[own] - self.mean[k]) / self.spread[k], -3, 3) / 3
        return Rows(rows.at, value, rows.ends)

    def margins(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of label 1 for standardised rows, and the factor sums they rest on."""
        scaled = self.factors[rows.at] * rows.value[:, None]
        sums = np.add.reduceat(scaled, rows.starts)
        squares = np.add.reduceat(scaled**2, rows.starts)
        linear = np.add.reduceat(self.weights[rows.at] * rows.value, rows.starts)
        return self.bias + linear + 0.5 * (sums**2 - squares).sum(axis=1), sums

    def scores(self, rows: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(self.standardised(rows))[0], -30, 30)))


def fit(rows: Rows, labels: np.ndarray, passes: int = 8, batch: int = 256, least_steps: int = 400, rate: float = 0.05, decay: float = 1e-5) -> Model:
    """Fit by mini-batches with step sizes that adapt to each parameter (AdaGrad).

    Both labels weigh the same in all, so that the rarer one is learned as well.
    """
    ones = labels.sum()
    weight = np.where(labels > 0, len(labels) / max(2 * ones, 1), len(labels) / max(2 * (len(labels) - ones), 1))
    random = np.random.default_rng(7)
    stated = rows.value[rows.at >= BUCKETS].reshape(-1, SIZE - BUCKETS)
    model = Model(
        0.0, np.zeros(SIZE), random.normal(0, 0.01, (SIZE, FACTORS)), stated.mean(axis=0), np.maximum(stated.std(axis=0), 1e-6)
    )
    rows = model.standardised(rows)
    seen_w, seen_v, seen_b = np.full(SIZE, 1e-6), np.full((SIZE, FACTORS), 1e-6), 1e-6
    for _ in range(max(passes, -(-least_steps * batch // len(labels)))):  # small samples are gone through more often
        order = random.permutation(len(labels))
        for i in range(0, len(order), batch):
            own = order[i : i + batch]
            part = rows.take(own)
            margin, sums = model.margins(part)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[own]) * weight[own] / len(own)
            of = np.repeat(np.arange(len(own)), part.ends - part.starts)
            used, place = np.unique(part.at, return_inverse=True)
            step = error[of] * part.value
            by_weight = np.bincount(place, step, len(used)) + decay * model.weights[used]
            by_factor = np.stack([
                np.bincount(place, step * (sums[of, f] - model.factors[part.at, f] * part.value), len(used)) for f in range(FACTORS)
            ], axis=1) + decay * model.factors[used]
            seen_b += error.sum() ** 2
            seen_w[used] += by_weight**2
            seen_v[used] += by_factor**2
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
            model.weights[used] -= rate * by_weight / np.sqrt(seen_w[used])
            model.factors[used] -= rate * by_factor / np.sqrt(seen_v[used])
    return model


def _read(batch: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    return [_inputs(t, n) for t, n in zip(batch["text"], batch["n_chars"])]


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, training_rows: int = TRAINING_ROWS) -> Model | None:
    """Fit on up to ``training_rows`` labelled documents for which ``may_learn`` holds, chosen by a hash of their id."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & may_learn)
    chosen = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _read(batch)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype(str), "quality": batch["quality"],
                "at": [a.astype("<i4").tobytes() for a, _ in found], "value": [v.astype("<f4").tobytes() for _, v in found],
            })

    rows = docs.select("doc_id", "text", F.col("n_chars").cast("double").alias("n_chars")).join(F.broadcast(chosen), "doc_id")
    sample = rows.mapInPandas(over, "doc_id string, quality int, at binary, value binary").toPandas().sort_values("doc_id")
    if not len(sample):
        return None
    found = [(np.frombuffer(a, "<i4"), np.frombuffer(v, "<f4")) for a, v in zip(sample["at"], sample["value"])]
    return fit(Rows.of(found), (sample["quality"] > 0).to_numpy(dtype=float))


def scored(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every row."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fitted, score = shipped.value, np.full(len(batch), 0.5)
            if fitted is not None and len(batch):
                score = np.concatenate([fitted.scores(Rows.of(_read(batch.iloc[i : i + 500]))) for i in range(0, len(batch), 500)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score})

    rows = docs.select("doc_id", "text", F.col("n_chars").cast("double").alias("n_chars"))
    return map_rows(rows, "doc_id", over, "score double")
