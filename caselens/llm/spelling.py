"""Group spelling variants: words that one edit turns into a far more frequent word.

Words are runs of letters with at least ``MIN_LETTERS`` of them that occur twice
or more. Two words are near if one inserted, deleted or replaced letter tells
them apart. A word's form is its most frequent near word, if that is at least
``TIMES`` times as frequent; following forms to the end gives the word's root.

Near words are found with k-d trees over letter counts. One edit adds one letter
at most and takes away one at most, so their counts lie within an L1 distance of
two, and a search visits only boxes that near. A word searches the words of its
own length and those one letter shorter and longer. A first tree for each
length, fitted on at most ``SAMPLE`` words, deals all words out into cells of
about ``CELL``; each task then builds the tree of one cell and checks the order
of letters in the boxes that a search reaches. Only counts and the best near word
leave a task, never pairs.

Defined results for odd rows: NULL texts have no words. Repeated rows count each
time. Of equally frequent near words the first in code-point order is the form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.common import work_table

MIN_LETTERS = 7
MIN_TIMES = 2
#: How much more frequent a word's form must be.
TIMES = 10
#: Words that the first trees are fitted on, and words in a cell.
SAMPLE, CELL = 200_000, 20_000
#: Words in the last boxes of a cell's own tree.
BOX = 32
#: Pairs of words compared at a time.
AT_ONCE = 1 << 20

LETTERS = re.compile("[a-z\u00c0-\u00ff]+")
#: The dimension of each letter by its Latin-1 code; accented letters share some, which only brings words closer.
_DIMENSION = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)])
DIMENSIONS = 32


def lower_case(text: str | None) -> str:
    """``text`` with A-Z in lower case and all else as it is; empty for NULL."""
    return (text or "").encode().lower().decode()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that are long and frequent enough."""
    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch["text"]:
                counts.update(LETTERS.findall(lower_case(text)))
            words = [(word, n) for word, n in counts.items() if len(word) >= MIN_LETTERS]
            yield pd.DataFrame(words, columns=["word", "n"])

    counts = docs.select("text").mapInPandas(over, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= MIN_TIMES)


def _letters(words: list[str]) -> np.ndarray:
    """One row of Latin-1 codes for each word; all have the same length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    n = len(letters)
    at = _DIMENSION[letters] + DIMENSIONS * np.arange(n)[:, None]
    # more than 100 of a letter count as 100: that too only brings words closer
    return np.minimum(np.bincount(at.ravel(), minlength=n * DIMENSIONS), 100).astype(np.int8).reshape(n, DIMENSIONS)


@dataclass(frozen=True)
class Split:
    """Words with at most ``cut`` letters of one dimension are ``low``, the others ``high``."""

    dimension: int
    cut: int
    low: object
    high: object


def _tree(counts: np.ndarray, rows: np.ndarray, size: int, leaf) -> object:
    """A k-d tree whose boxes hold ``size`` rows at most, unless their counts are all equal."""
    if len(rows) > size:
        here = counts[rows]
        dimension = int(here.var(axis=0).argmax())
        column = here[:, dimension]
        if column.min() < column.max():
            cut = int(column.mean())
            return Split(dimension, cut, _tree(counts, rows[column <= cut], size, leaf), _tree(counts, rows[column > cut], size, leaf))
    return leaf(rows)


def _reached(tree: object, counts: np.ndarray, rows: np.ndarray, more: np.ndarray, less: np.ndarray) -> Iterator[tuple]:
    """Each box with the rows that come into it by adding ``more`` letters and taking ``less`` away at most."""
    if not len(rows):
        return
    if not isinstance(tree, Split):
        yield tree, rows
        return
    column = counts[:, tree.dimension]
    for side, gap, left in ((tree.low, column - tree.cut, less), (tree.high, tree.cut + 1 - column, more)):
        gap = np.maximum(gap, 0)
        near = gap <= left
        moved = counts[near]  # from now on these rows stand at the border they crossed
        if side is tree.low:
            np.minimum(moved[:, tree.dimension], tree.cut, out=moved[:, tree.dimension])
            yield from _reached(side, moved, rows[near], more[near], (less - gap)[near])
        else:
            np.maximum(moved[:, tree.dimension], tree.cut + 1, out=moved[:, tree.dimension])
            yield from _reached(side, moved, rows[near], (more - gap)[near], less[near])


def _one_edit(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ``others`` (columns) one edit makes of ``words`` (rows), compared letter by letter."""
    a, b = words.T[:, :, None], others.T[:, None, :]
    total = np.zeros((len(words), len(others)), np.uint8 if len(a) < 120 else np.int32)
    if len(a) == len(b):
        for x, y in zip(a, b):
            total += x != y
        return total == 1
    short, long = (a, b) if len(a) < len(b) else (b, a)
    # the same letters from the start, and from the end, must make up the shorter word
    for pairs in (zip(short, long), zip(short[::-1], long[::-1])):
        same = np.ones(total.shape, bool)
        for x, y in pairs:
            same &= x == y
            total += same
    return total >= len(short)


def _trees(words: DataFrame, total: int) -> dict[int, object]:
    """For each length of word a tree whose leaves are the numbers of cells."""
    share = min(1.0, SAMPLE / max(total, 1))
    sample = words.where(F.rand(5) < share).select("word").limit(SAMPLE).toPandas()["word"]
    trees = {}
    for length, some in sample.groupby(sample.str.len()):
        number = iter(range(len(some)))
        trees[int(length)] = _tree(_letter_counts(_letters(list(some))), np.arange(len(some)), max(BOX, int(CELL * share)), lambda _: next(number))
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """``word``, its number of near words ``n_near``, and the most frequent of them with its count ``near_n``."""
    total = words.count()
    trees = words.sparkSession.sparkContext.broadcast(_trees(words, total))
    tasks = total // CELL + 1  # the rows are small but take long, so Spark must not merge partitions by size

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, some in batch.groupby(batch["word"].str.len()):
                counts, rows = _letter_counts(_letters(list(some["word"]))), np.arange(len(some))
                # (length searched, letters to add, letters to take away); the word itself lies in the cell it reaches with neither
                for there, more, less, searches in ((length, 0, 0, False), (length, 1, 1, True), (length + 1, 1, 0, True), (length - 1, 0, 1, True)):
                    budget = lambda n: np.full(len(some), n, np.int8)
                    for cell, found in _reached(trees.value.get(there, 0), counts, rows, budget(more), budget(less)):
                        yield some.iloc[found].assign(length=there, cell=cell, searches=searches)

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        held = cell[~cell["searches"]].sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
        out = []
        if len(held):
            others = _letters(list(held["word"]))
            tree = _tree(_letter_counts(others), np.arange(len(held)), BOX, lambda rows: rows)
            asking = cell[cell["searches"]]
            for length, some in asking.groupby(asking["word"].str.len()):
                words, longer = _letters(list(some["word"])), others.shape[1] - length
                best, near = np.full(len(some), len(held)), np.zeros(len(some), np.int64)
                budget = lambda n: np.full(len(some), n, np.int8)
                for box, rows in _reached(tree, _letter_counts(words), np.arange(len(some)), budget(int(longer >= 0)), budget(int(longer <= 0))):
                    step = max(1, AT_ONCE // len(box))
                    for part in np.split(rows, range(step, len(rows), step)):
                        hit = _one_edit(words[part], others[box])
                        near[part] += hit.sum(axis=1)
                        best[part] = np.minimum(best[part], np.where(hit, box, len(held)).min(axis=1))
                found = held.iloc[best[near > 0]]
                out.append(pd.DataFrame({"word": some["word"].to_numpy()[near > 0], "n_near": near[near > 0], "near": found["word"].to_numpy(), "near_n": found["n"].to_numpy()}))
        return pd.concat(out) if out else pd.DataFrame(columns=["word", "n_near", "near", "near_n"])

    dealt = words.select("word", "n").repartition(tasks).mapInPandas(deal, "word string, n long, length int, cell int, searches boolean")
    found = dealt.repartition(tasks, "length", "cell").groupBy("length", "cell").applyInPandas(search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n")
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word with its ``form`` and ``root``, and the counts ``n``, ``n_near`` and ``form_n``."""
    words = work_table(word_counts(docs), "letter-words")
    frequent = F.col("near_n") >= TIMES * F.col("n")
    forms = work_table(words.join(near_words(words), "word", "left").select(
        "word", F.when(frequent, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("near_n")).alias("form_n"),
    ), "word-forms")
    # every step multiplies the count, so a chain is no longer than the digits of the largest; each turn doubles the steps taken
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(len(str(words.agg(F.max("n")).first()[0] or 0)).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = work_table(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
