"""Spelling variants against comparing every pair of words."""

import re
from collections import Counter

import numpy as np
import pytest

from caselens.llm import spelling


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _slow(texts):
    n = Counter()
    for text in texts:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        n.update(w for w in re.findall("[a-zÀ-ÿ]+", low) if len(w) >= 7)
    words = [w for w in n if n[w] >= 2]
    form, near = {}, {w: [v for v in words if _one_edit(w, v)] for w in words}
    for w in words:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    out = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return sorted(out)


def _made_up(seed, roots):
    """Invented words with all kinds of edits, each as often as its place in a chain says."""
    rng, letters = np.random.default_rng(seed), list("abcdeéß")
    texts = []
    for _ in range(roots):
        word, times = "".join(rng.choice(letters, int(rng.integers(7, 11)))), int(rng.choice([2, 30, 400]))
        while times > 1 and len(word) > 5:
            texts.append(f"{word.capitalize()} " * times)
            at, kind = int(rng.integers(len(word))), rng.integers(3)
            word = word[:at] + ("" if kind == 0 else str(rng.choice(letters))) + word[at + (kind < 2) :]
            times //= int(rng.choice([9, 10, 12]))
    return texts


@pytest.mark.parametrize("cell", [20, 20_000])
def test_variants_match_all_pairs(table, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)  # with 20, words lie in many cells
    texts = [*_made_up(4, 120), None, "", "abcdefg abcdefgh", "x" * 5000, "y" + "x" * 4999, "x" * 5000 + "-" + "y" + "x" * 4999]
    texts += ["aabbccd " * 20, "bbaaccd " * 2, "aabbcdc " * 2]  # same letters in another order
    rows = [(i % 7 or None, text, "en", "a") for i, text in enumerate(texts)]
    got = [tuple(r) for r in spelling.spelling_variants(table(rows)).collect()]
    assert sorted(got) == _slow(texts)


def test_no_words(table):
    assert spelling.spelling_variants(table([])).count() == 0
    assert spelling.spelling_variants(table([(1, "short words only", "en", "a")])).count() == 0
