"""Collocations against counting every phrase of every length."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from caselens.llm import collocations as co


def _slow(rows, top, least):
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            found = [w for w in re.split(r"[ \t]", piece) if w]
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        words = sum(n for p, n in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        within[p[i:j]] = max(within[p[i:j]], a)
        rows = []
        for p, a in frequent.items():
            if within[p] < a:
                score, k = min((1000 * a * words // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def _made_up(seed, docs):
    """Invented texts with repeated phrases, marks inside sentences and letters beyond ASCII."""
    rng = np.random.default_rng(seed)
    vocabulary = np.array([*(f"w{i}" for i in range(40)), "Über", "ÉTÉ", "été", "a\x00b"])
    share = 1 / np.arange(1, len(vocabulary) + 1)
    fixed = ["new York City", "in vitro", "w1 w2 w3 w4 w5 w6"]
    for i in range(docs):
        parts = []
        for _ in range(int(rng.integers(0, 30))):
            parts.append(str(rng.choice(fixed)) if rng.random() < 0.15 else str(rng.choice(vocabulary, p=share / share.sum())))
            parts.append(str(rng.choice([" ", "  ", "\t", ", ", ".", "\n"], p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05])))
        yield i, "".join(parts), ["en", "de", None][i % 3], "a"


def test_collocations_match_full_counts(table, monkeypatch):
    rows = list(_made_up(1, 300)) + [(None, None, None, None), (1, "", "fr", "a"), (2, "?! ,", "fr", "a")]
    for top, held in ((5, 1 << 20), (40, 200), (5000, 1 << 20)):  # in parts of 200 words, phrases cross them
        monkeypatch.setattr(co, "HELD", held)
        got = [tuple(r) for r in co.collocations(table(rows), top, 4).collect()]
        assert sorted(got) == _slow(rows, top, 4)


def test_words_longer_than_a_chunk(monkeypatch):
    monkeypatch.setattr(co, "CHUNK", 64)
    texts = [f"{'X' * 500} yes no. yes no", None, "yes " * 100, "no"]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en", "en", None, "de"]})
    counts = Counter()
    for part in co._counted_words(iter([batch])):
        for row in part.to_pylist():
            counts[row["lang"], row["word"]] += row["n"]
    assert counts == {("en", "x" * 500): 1, ("en", "yes"): 2, ("en", "no"): 2, ("und", "yes"): 100, ("de", "no"): 1}


def test_no_words(table):
    assert co.collocations(table([]), 10, 3).count() == 0
    assert co.collocations(table([(1, "...", "en", "a")]), 10, 3).count() == 0


def test_only_portions_of_a_batch_are_copied():
    """A batch of 64 MB is worked on in portions; what a task holds besides it does not follow its size."""
    texts = pa.array(["far away " * 7_000] * 1_000)
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": pa.array(["en"] * 1_000)})
    before, held, words = pa.total_allocated_bytes(), 0, 0
    for hashes, *_ in co._word_stream(iter([batch])):
        held, words = max(held, pa.total_allocated_bytes() - before), words + len(hashes)
    assert words == 14_000_000
    assert held < 16 << 20
