"""Near-duplicate documents by SimHash, with pigeonring filtering.

Documents whose 64-bit fingerprints differ in at most three bits are linked,
and links are followed to components.

Candidates come from the pigeonring principle. Lay the 64 bits out as a ring of
eight segments. If two fingerprints differ in at most three bits in all, some
segment starts a chain in which the first n segments together hold at most
3n/8 differences, for every n. So the first two segments are equal, and so are
two of the next three. That leaves 24 choices of four segments, 32 bits, one of
which a linked pair must share: fingerprints are dealt out by these keys, the
chain's budgets are checked at every length, and only pairs that pass get the
full comparison.

Copies never multiply the work. Equal fingerprints count once. Within a key the
fingerprints are linked to a spanning forest of their true links, so no pairs
are emitted. A key with more fingerprints than a task should compare is dealt
out further by the other 32 bits with up to three of them blanked: two
fingerprints are linked exactly if they agree in one such form, and each form
only needs its smallest member.

Defined results for odd rows: a text without words, or NULL, has fingerprint
zero and is linked like any other. Rows that repeat an id are judged one by
one. A NULL id is never the smallest of a component unless all its ids are NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.common import map_rows, work_table
from caselens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
SEED = 42
#: Fingerprints of one key that a task compares; larger keys are dealt out further.
MAX_RUN = 20_000

#: Which segments, counted from the chain's start, are equal (see the module's text).
_CHAIN_STARTS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4))


def _segment_mask(segments: tuple[int, ...]) -> int:
    return sum(((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * s) for s in segments)


#: For each key: its chain's first segment and the mask of its 32 bits.
KEYS = [(first, _segment_mask(tuple((first + s) % SEGMENTS for s in chain))) for first in range(SEGMENTS) for chain in _CHAIN_STARTS]
_MASKS = np.array([mask for _, mask in KEYS], dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the whole text's word shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest, total, n = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64), len(words) - size + 1
    for at in range(0, n, 50_000):  # long texts in pieces
        spans = zip(starts[at : min(at + 50_000, n)].tolist(), ends[size - 1 :][at : min(at + 50_000, n)].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the 64 bits) of every row."""

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle_words) for x in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found})

    return map_rows(docs.select("doc_id", F.col(text).alias("text")), "doc_id", over, "fingerprint long")


def _chain_holds(differences: np.ndarray, first: int) -> np.ndarray:
    """Whether the chain from segment ``first`` keeps to its budget at every length."""
    total, holds = np.zeros(len(differences), dtype=np.uint8), np.ones(len(differences), dtype=bool)
    for n in range(1, SEGMENTS + 1):
        segment = np.uint64(_segment_mask(((first + n - 1) % SEGMENTS,)))
        total = total + np.bitwise_count(differences & segment)
        holds &= total <= n * MAX_BITS // SEGMENTS
    return holds


def _linked(differences: np.ndarray, first: int) -> np.ndarray:
    """Pairs within ``MAX_BITS``; the full comparison only follows where the chain holds.

    A linked pair may break this chain, but then it shares another key whose
    chain holds for it.
    """
    near = _chain_holds(differences, first)
    near[near] = np.bitwise_count(differences[near]) <= MAX_BITS
    return near


def _forest(prints: np.ndarray, first: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``prints`` which true links connect, at most one for each."""
    left, out = prints, []
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            near = _linked(left ^ front[0], first)
            reached, left = left[near], left[~near]
            out.append((np.full(len(reached), front[0]), reached))
            front = np.concatenate([front[1:], reached])
    return out


def _blanked_masks(first_mask: int) -> np.ndarray:
    """Masks that blank three bits outside a key's segments."""
    free = [b for b in range(64) if not first_mask >> b & 1]
    return np.array([~sum(1 << b for b in three) & (1 << 64) - 1 for three in combinations(free, MAX_BITS)], dtype=np.uint64)


def _links(max_run: int):
    """For rows sorted by key: links within each key, and the members of keys that are too large."""

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = lambda kind, a, b: pd.DataFrame({"kind": np.full(len(a), kind, np.int32), "a": a, "b": b})

        def settle(rows: pd.DataFrame) -> pd.DataFrame | None:
            keys, table, prints = rows["key"].to_numpy(), rows["table"].to_numpy(), rows["print"].to_numpy().view(np.uint64)
            edge = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (table[1:] != table[:-1]), [True]]))
            found = []
            for at, size in zip(edge[:-1], np.diff(edge)):
                if size > 1:
                    found += _forest(prints[at : at + size], KEYS[table[at]][0])
            if found:
                return frame(0, *(np.concatenate(x).view(np.int64) for x in zip(*found)))
            return None

        held, large = None, None
        for batch in batches:
            if held is not None:
                batch = pd.concat([held, batch], ignore_index=True)
            if not len(batch):
                continue
            last = (batch["table"].iloc[-1], batch["key"].iloc[-1])
            if large is not None:  # the rest of a large key
                rest = ((batch["table"] == large[0]) & (batch["key"] == large[1])).to_numpy()
                if rest.any():
                    yield frame(1, batch["table"][rest].to_numpy(np.int64), batch["print"][rest].to_numpy())
                    batch = batch[~rest]
            open_run = ((batch["table"] == last[0]) & (batch["key"] == last[1])).to_numpy()
            done, held = batch[~open_run], batch[open_run]
            if len(done) and (links := settle(done)) is not None:
                yield links
            if len(held) > max_run:
                large = last
                yield frame(1, held["table"].to_numpy(np.int64), held["print"].to_numpy())
                held = None
        if held is not None and len(held) and (links := settle(held)) is not None:
            yield links

    return over


def _links_of_large_keys(members: DataFrame) -> DataFrame:
    """Link members of large keys that agree once up to three free bits are blanked."""

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        masks = {}
        for batch in batches:
            for table, prints in batch.groupby("a")["b"]:
                own = masks.setdefault(table, _blanked_masks(KEYS[table][1]))
                values = prints.to_numpy().view(np.uint64)
                for at in range(0, len(values), 200):
                    part = values[at : at + 200]
                    yield pd.DataFrame({
                        "table": np.full(len(part) * len(own), table, np.int32),
                        "blank": np.tile(np.arange(len(own), dtype=np.int32), len(part)),
                        "form": (part[:, None] & own).ravel().view(np.int64),
                        "print": np.repeat(part, len(own)).view(np.int64),
                    })

    forms = members.select("a", "b").mapInPandas(over, "table int, blank int, form long, print long")
    form = ["table", "blank", "form"]
    smallest = forms.groupBy(form).agg(F.min("print").alias("a"), F.max("print").alias("last")).where("a < last").drop("last")
    return forms.join(smallest, form).where("a < print").select("a", F.col("print").alias("b")).distinct()


def links_between(prints: DataFrame, max_run: int = MAX_RUN) -> DataFrame:
    """Links that connect every two distinct fingerprints within ``MAX_BITS``, directly or by way of others."""
    dealt = prints.select(
        "print",
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(int(m.view(np.int64)))) for m in _MASKS])).alias("table", "key"),
    )
    found = work_table(
        dealt.repartition("table", "key").sortWithinPartitions("table", "key")
        .mapInPandas(_links(max_run), "kind int, a long, b long"),
        "fingerprint-links",
    )
    links = found.where("kind = 0").select("a", "b")
    members = found.where("kind = 1")
    return links if members.isEmpty() else links.unionByName(_links_of_large_keys(members))


def near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, max_run: int = MAX_RUN) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hex digits and ``component_id``, the smallest id of the component."""
    found = work_table(fingerprints(docs, text, shingle_words), "fingerprints")
    distinct = work_table(
        found.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints"
    )
    roots = connected_components(links_between(distinct.select("print"), max_run))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "smallest", F.coalesce("root", "print").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    components = rooted.join(names, "root").select("print", "component_id")
    return found.join(components, F.col("fingerprint") == F.col("print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_each(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` for each component: the one with the smallest id.

    Rows that repeat this id are copies of one document, and one of them stays.
    Rows without an id cannot be told apart and stay.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    kept = near_duplicates(known, text, shingle_words).select(F.col("component_id").alias("kept_id")).distinct()
    once = known.join(kept, known["doc_id"] == kept["kept_id"], "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(docs.where(F.col("doc_id").isNull()))
