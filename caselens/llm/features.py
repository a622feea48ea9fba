"""Numbers that describe a text, for the classifier and the topics."""

from __future__ import annotations

import zlib

import numpy as np

#: Names of the structure statistics, in the order of ``structure``.
STRUCTURE = (
    "words", "word_bytes", "lines", "words_per_line", "symbols", "bars", "digits", "capitals", "exclamations",
    "sentence_ends", "distinct_words", "distinct_lines", "not_ascii", "known_chars",
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def hashed(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of the words and how often each occurs."""
    found = np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words)) % np.uint32(buckets)
    return np.unique(found, return_counts=True)


def structure(text: str | None, words: list[bytes], n_chars: float | None) -> list[float]:
    """Sizes as logarithms and shares of the whole text; all finite, also without words.

    ``n_chars`` is the length that the document's record states, if it does.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    seen = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, size, rows = max(len(words), 1), max(len(raw), 1), max(len(lines), 1)
    count = lambda chars: float(seen[list(chars)].sum())
    known = n_chars is not None and n_chars == n_chars and n_chars >= 0
    return [
        np.log1p(len(words)), (size - count(b" \t\n")) / n, np.log1p(len(lines)), np.log1p(n / rows),
        count(b"#*$%&<>@^~=+_{}[]\\") / n, count(b"|") / n, count(b"0123456789") / size,
        float(seen[65:91].sum()) / size, count(b"!") / n, count(b".?") / n,
        len(set(words)) / n, len(set(lines)) / rows, float(seen[128:].sum()) / size,
        np.log1p(n_chars if known else len(text or "")),
    ]

