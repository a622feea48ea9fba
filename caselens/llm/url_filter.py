"""Judge URLs by a list of rules held as a sorted array of digests.

The list is one file: 64-bit xxhash keys in order, and the entries' strings.
Workers map it into memory, so its pages are shared by all of an executor's
workers and only those that are probed are read. A batch of URLs is looked up at
once by binary search, and a hit only counts if the stored string agrees, so
collisions of digests change nothing.

An entry is a host and the start of a path (``example.org/en/``), which fits the
host and all its subdomains; or a word (``~casino``), which fits hosts that have
it between dots and hyphens. Of fitting host entries the longest decides; only
without one do words count. Other URLs are allowed.

Defined results for odd rows: a URL that is NULL or has no ``://`` has an empty
host and path and is allowed. Rows that repeat are judged one by one.
"""

from __future__ import annotations

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import map_rows

#: Words in the names of hosts that sell or spam rather than inform.
BLOCKED_WORDS = (
    "adult", "bet", "bets", "betting", "casino", "escort", "pills", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx",
)


def write_digests(entries: Iterable[tuple[str, str]], path: str) -> None:
    """Write ``(entry, verdict)`` pairs, ``allow`` or ``block``, as a sorted digest array.

    Layout, little-endian: the number of entries, the keys, the strings' ends and
    the verdicts (1: block), then the strings. The list must fit the memory of
    the process that writes it.
    """
    rows = sorted({e.encode(): v for e, v in entries}.items(), key=lambda r: xxhash.xxh64_intdigest(r[0]))
    with open(path, "wb") as out:
        out.write(np.array([len(rows)], dtype="<u8").tobytes())
        out.write(np.array([xxhash.xxh64_intdigest(e) for e, _ in rows], dtype="<u8").tobytes())
        out.write(np.cumsum([0] + [len(e) for e, _ in rows], dtype="<u8").tobytes())
        out.write(np.array([v == "block" for _, v in rows], dtype="u1").tobytes())
        out.write(b"".join(e for e, _ in rows))


class Digests:
    """A mapped digest array."""

    def __init__(self, path: str):
        n = int(np.fromfile(path, dtype="<u8", count=1)[0])
        part = lambda kind, at, size: np.memmap(path, dtype=kind, mode="r", offset=at, shape=(size,)) if size else np.empty(0, kind)
        self.keys, self.ends, self.blocks = part("<u8", 8, n), part("<u8", 8 + 8 * n, n + 1), part("u1", 16 + 16 * n, n)
        self.strings = part("u1", 16 + 17 * n, int(self.ends[-1]))

    def entry(self, i: int) -> bytes:
        return self.strings[int(self.ends[i]) : int(self.ends[i + 1])].tobytes()

    def find(self, probes: list[bytes]) -> np.ndarray:
        """The place of each probe's entry, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, probes), dtype=np.uint64, count=len(probes))
        at = np.searchsorted(self.keys, digests)
        found = np.full(len(probes), -1)
        near = np.minimum(at, max(len(self.keys) - 1, 0))
        for i in np.flatnonzero(self.keys[near] == digests) if len(self.keys) else ():
            j = int(at[i])
            while j < len(self.keys) and self.keys[j] == digests[i]:  # entries whose digests collide are neighbours
                if self.entry(j) == probes[i]:
                    found[i] = j
                    break
                j += 1
        return found


@functools.lru_cache(maxsize=4)
def _mapped(name: str) -> Digests:
    return Digests(SparkFiles.get(name))


def ship_digests(spark: SparkSession, entries: Iterable[tuple[str, str]]) -> str:
    """Hand the list to all executors, present and future; returns the file's name there.

    Spark serves the file from the driver to every executor that needs it, so
    no other machine reads the driver's folder. It goes when the driver ends.
    """
    folder = tempfile.mkdtemp(prefix="url-digests-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"url-digests-{uuid.uuid4().hex}"
    write_digests(entries, f"{folder}/{name}")
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def judged_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], blocked_words: Iterable[str] = BLOCKED_WORDS) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` and the ``verdict`` for each row's ``url``."""
    rules = list(rules)
    name = ship_digests(pages.sparkSession, [*rules, *((f"~{w}", "block") for w in blocked_words)])
    # only these forms of a URL can be in the list
    labels = {rule.partition("/")[0].count(".") + 1 for rule, _ in rules}
    lengths = {len(rule.encode()) - len(rule.partition("/")[0].encode()) for rule, _ in rules}

    def forms(host: bytes, path: bytes) -> list[bytes]:
        parts = host.split(b".")
        ends = [b".".join(parts[-n:]) for n in labels if n <= len(parts)]
        return [e + path[:n] for e in ends for n in lengths if n <= len(path)] + [b"~" + w for w in set(re.split(rb"[.-]", host)) if w]

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digests = _mapped(name)
        for batch in batches:
            probes = [forms(h.encode(), p.encode()) for h, p in zip(batch["host"], batch["path"])]
            found = digests.find([x for own in probes for x in own])
            owner = np.repeat(np.arange(len(probes)), [len(own) for own in probes])
            rule, verdict = [None] * len(probes), ["allow"] * len(probes)
            for row, i in zip(owner[found >= 0], found[found >= 0]):
                entry = digests.entry(i).decode()
                says = "block" if digests.blocks[i] else "allow"
                if entry.startswith("~"):
                    if rule[row] is None:
                        verdict[row] = says
                elif rule[row] is None or len(entry) > len(rule[row]):
                    rule[row], verdict[row] = entry, says
            yield batch.assign(rule=pd.Series(rule, index=batch.index, dtype=object), verdict=verdict)

    url = F.coalesce(F.col("url"), F.lit(""))
    part = lambda i: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    lower = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = pages.select("page_id", lower.alias("host"), part(2).alias("path"))
    return map_rows(rows, "page_id", over, "host string, path string, rule string, verdict string")
