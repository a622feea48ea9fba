"""Collocations: for each language, the phrases whose words attract each other most.

A phrase of two to five words that stands ``least`` times or more is cut in two
at every place. With ``a`` its own count, ``l`` and ``r`` the parts' counts and
``n`` all words of the language, a cut scores ``1000 * a * n / (l * r)``, rounded
down, and the phrase scores as its weakest cut. A phrase that never stands
outside one longer phrase gives way to it.

The search is best-first with bounds. A phrase is never more frequent than the
part behind its first word, so it scores at most ``1000 * n / f`` for a first (or
last) word of count ``f``: rare words promise most. Each wave takes the words up
to some count and grows phrases from them one word at a time, each step counting
only those whose shorter parts were frequent enough. Once ``top`` phrases survive,
their last score says which words can still reach it, ties included; one more
wave takes these, and no other word is ever grown.

Phrases are counted in parts of the text, then over all parts, so a phrase that
every document has reaches the shuffle once per part. Tasks get word sets as
bitmaps of a fixed size: a wrong hit costs a useless count, never a result.
Phrases are told apart by 64-bit hashes.

Defined results for odd rows: a NULL text is empty, a NULL language is ``und``.
Repeated rows count each time. Ties are ordered by count, then by the phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.common import work_table

LONGEST = 5
LEAST = 100
TOP = 2000
#: The first wave takes words of up to ``FIRST * least`` occurrences; while too few phrases survive, the next takes ``WIDER`` times as many.
FIRST, WIDER = 16, 256
#: Bytes of text and number of words that a task works on at a time, and the rows that it hands over at once.
CHUNK, HELD, SENT = 1 << 19, 1 << 19, 1 << 16
#: Bits of a word set, as a power of two; 4 MB whatever the number of words.
SET_BITS = 25
WORD, BLANK, BREAK = 0, 1, 2

_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
_CODES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    rise = lambda b: np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, b, np.uint64)]))
    return rise(_BASE), rise(pow(_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in portions of about eight chunks of text, so that only so much is copied at a time."""
    for batch in batches:
        rows = max(1, len(batch) * 8 * CHUNK // max(1, batch.nbytes))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _word_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Words of the batches' texts: hash, piece, language, and place in ``text`` (bytes)."""
    piece = 0
    for batch in _portions(batches):
        texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
        joined = pc.binary_join_element_wise(texts, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
        _, offsets, data = joined.buffers()
        offsets = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
        raw = np.frombuffer(data, np.uint8)[: offsets[-1]] if len(joined) else np.zeros(0, np.uint8)
        langs = pc.fill_null(batch.column("lang"), "und").dictionary_encode()
        names, lang = langs.dictionary.to_pylist(), langs.indices.to_numpy()
        salts = np.array([xxhash.xxh64_intdigest(name) for name in names], np.uint64)
        at, size = 0, CHUNK
        while at < len(raw):
            text = raw[at : at + size]
            kind = _KIND[text]
            gaps = np.flatnonzero(kind)
            if not len(gaps):  # one word fills it; every text ends with a break
                size *= 2
                continue
            text, kind = text[: gaps[-1] + 1], kind[: gaps[-1] + 1]
            edges = np.flatnonzero(np.diff(kind == WORD, prepend=False))
            start, end = edges[::2], edges[1::2]
            rise, fall = _powers(max(CHUNK, 1 << (len(text) - 1).bit_length()))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[text] * rise[: len(text)])])
            per_text = np.diff(np.searchsorted(start + at, offsets))
            spoken = np.repeat(lang, per_text)
            hashes = _mixed(_mixed((sums[end] - sums[start]) * fall[start]) + salts[spoken]) if len(start) else start.astype(np.uint64)
            breaks = np.cumsum(kind == BREAK)
            yield hashes, breaks[start] + piece, [names, spoken], (text, start, end)
            piece += int(breaks[-1])
            at, size = at + len(text), CHUNK


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hashes, _, (names, spoken), (text, start, end) in _word_stream(batches):
        found, first, times = np.unique(hashes, return_index=True, return_counts=True)
        raw = text.tobytes()
        yield pa.RecordBatch.from_pydict({
            "lang": [names[i] for i in spoken[first]],
            "word": [raw[a:b].lower().decode() for a, b in zip(start[first].tolist(), end[first].tolist())],
            "hash": found.view(np.int64), "n": times.astype(np.int64),
        })


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - SET_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bitmap(rows: DataFrame) -> np.ndarray:
    """The set of ``hash`` in ``rows`` as a bitmap of ``2**SET_BITS`` bits, built in parts of 4 KB."""
    place = F.shiftrightunsigned("hash", 64 - SET_BITS)
    parts = rows.groupBy((place / 32768).cast("int").alias("part")).agg(F.bitmap_construct_agg(place % 32768).alias("bits"))
    bits = np.zeros(1 << (SET_BITS - 3), np.uint8)
    for part, found in parts.toLocalIterator():
        bits[part * 4096 : (part + 1) * 4096] = np.frombuffer(found, np.uint8)
    return bits


def _grown(docs: DataFrame, length: int, frontier, frequent, shorter) -> DataFrame:
    """Counts of the phrases of ``length`` words that start or end with a word of the frontier.

    A phrase is counted if its last word and its part before that are frequent,
    or its first word and the part behind it.
    """
    def phrases(hashes: np.ndarray, pieces: np.ndarray) -> Iterator[pa.RecordBatch]:
        last = length - 1
        near, known = _holds(frontier.value, hashes), _holds(frequent.value, hashes)
        n = max(len(hashes) - last, 0)
        picked = (near[:n] & known[last:]) | (known[:n] & near[last:])
        at = np.flatnonzero(picked & (pieces[:n] == pieces[last:]))
        before, behind = hashes[at], hashes[at + 1]
        for i in range(1, last):
            before = _mixed(before * np.uint64(_BASE) + hashes[at + i])
            behind = _mixed(behind * np.uint64(_BASE) + hashes[at + i + 1])
        keep = (near[at] & _holds(shorter.value, before)) | (near[at + last] & _holds(shorter.value, behind))
        at, before, behind = at[keep], before[keep], behind[keep]
        whole, first, times = np.unique(_mixed(before * np.uint64(_BASE) + hashes[at + last]), return_index=True, return_counts=True)
        for i in range(0, len(whole), SENT):
            one = first[i : i + SENT]
            found = {"hash": whole[i : i + SENT], "before": before[one], "behind": behind[one], "last": hashes[at[one] + last]}
            yield pa.RecordBatch.from_pydict({k: v.view(np.int64) for k, v in found.items()} | {"n": times[i : i + SENT].astype(np.int64)})

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, pieces = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for found, piece, *_ in _word_stream(batches):
            hashes.append(found)
            pieces.append(piece)
            if sum(map(len, hashes)) >= HELD:
                hashes, pieces = [np.concatenate(hashes)], [np.concatenate(pieces)]
                yield from phrases(hashes[0], pieces[0])
                # phrases that cross into the next part start with these words
                hashes, pieces = [hashes[0][1 - length :]], [pieces[0][1 - length :]]
        yield from phrases(np.concatenate(hashes), np.concatenate(pieces))

    return docs.mapInArrow(over, "hash long, before long, behind long, last long, n long").groupBy("hash").agg(
        F.sum("n").alias("n"), *[F.first(c).alias(c) for c in ("before", "behind", "last")]
    )


def _weakest_cut(length: int) -> Column:
    """The lowest-scoring cut with its parts' counts; of equal ones the first. Products have up to 38 digits."""
    wide = lambda c: c.cast("decimal(19,0)")

    def cut(k: int) -> Column:
        left, right = F.get("lefts", F.lit(k - 1)), F.get("rights", F.lit(length - k - 1))
        score = F.call_function("div", wide(F.col("n") * 1000) * wide(F.col("words")), wide(left) * wide(right))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.array(*[cut(k) for k in range(1, length)]))


def _wave(docs: DataFrame, words: DataFrame, limits: DataFrame, frequent, least: int) -> DataFrame:
    """All surviving phrases whose first and last word have at most their language's ``upto`` occurrences."""
    share = docs.sparkSession.sparkContext.broadcast
    frontier = share(_bitmap(words.join(limits, "lang").where(F.col("n") <= F.col("upto"))))
    below = words.select("hash", F.col("word").alias("phrase"), F.array("n").alias("lefts"), F.array("n").alias("rights"))
    ends, shorter, levels = words.select(F.col("hash").alias("last"), "lang", "word"), frequent, []
    for length in range(2, LONGEST + 1):
        found = _grown(docs, length, frontier, frequent, shorter).where(F.col("n") >= least)
        left = below.select(F.col("hash").alias("before"), "phrase", "lefts")
        right = below.select(F.col("hash").alias("behind"), "rights")
        joined = found.join(left, "before", "left").join(right, "behind", "left").join(ends, "last")
        below = work_table(joined.select(
            "hash", "before", "behind", "lang", "n", F.concat_ws(" ", "phrase", "word").alias("phrase"),
            F.concat("lefts", F.array("n")).alias("lefts"), F.concat("rights", F.array("n")).alias("rights"),
        ), f"phrases-{length}")
        levels.append(below)
        shorter = share(_bitmap(below))
    scored = None
    for length, (level, longer) in enumerate(zip(levels, [*levels[1:], None]), 2):
        inner = level.join(limits, "lang").where((F.get("lefts", F.lit(0)) <= F.col("upto")) & (F.get("rights", F.lit(0)) <= F.col("upto")))
        if longer is not None:
            parts = longer.select(F.explode(F.array("before", "behind")).alias("hash"), F.col("n").alias("within"))
            inner = inner.join(parts.groupBy("hash").agg(F.max("within").alias("within")), "hash", "left").where(
                F.col("within").isNull() | (F.col("within") < F.col("n"))
            )
        rows = inner.withColumn("cut", _weakest_cut(length)).select("lang", "phrase", "hash", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
        scored = rows if scored is None else scored.unionByName(rows)
    return scored


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language; shares of a language are ranked first, so that no task sorts all of it."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    best = scored.withColumn("share", F.pmod("hash", F.lit(64))).withColumn("rank", place("lang", "share")).where(F.col("rank") <= top)
    return best.drop("share", "hash").withColumn("rank", place("lang")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's best phrases."""
    docs = docs.select("text", F.col("lang").cast("string").alias("lang"))
    counted = docs.mapInArrow(_counted_words, "lang string, word string, hash long, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n"), F.first("hash").alias("hash")
    )
    counted = work_table(counted, "words")
    words = counted.where(F.col("n") >= least)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("words"), F.max("n").alias("most"))
    frequent = docs.sparkSession.sparkContext.broadcast(_bitmap(words))
    limits, done = work_table(totals.withColumn("upto", F.lit(FIRST * least).cast("long")), "frontier"), None
    while not limits.isEmpty():
        found = work_table(_ranked(_wave(docs, words, limits, frequent, least), top), "best-phrases")
        last = found.where(F.col("rank") == top).select("lang", F.col("score").alias("reached"))
        # what a phrase with a word beyond the frontier can score at most
        promise = F.floor(F.col("words") * 1000 / (F.col("upto") + 1))
        settled = (F.col("upto") >= F.col("most")) | F.coalesce(promise < F.col("reached"), F.lit(False))
        state = work_table(limits.join(last, "lang", "left").withColumn("settled", settled), "frontier")
        result = found.join(state.where("settled").select("lang", F.col("words").alias("n")), "lang")
        done = result if done is None else done.unionByName(result)
        wider = F.coalesce(F.floor(F.col("words") * 1000 / F.col("reached")), F.col("upto") * WIDER)
        limits = state.where("not settled").select("lang", "words", "most", wider.cast("long").alias("upto"))
    columns = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    if done is None:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    return done.withColumn("rank", F.col("rank").cast("long")).select(*columns)
