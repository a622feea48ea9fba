"""Find licence notices in texts with a positional index of rare words.

A licence is a template: the words of its usual notice, and key phrases that a
notice must have. The index lists each template under its ``ANCHORS`` rarest
words, with their positions; rarity is measured over all texts. A text looks up
its own licence words, rarest first. Two words of a template that stand as far
apart as in the template, give or take ``SLACK`` words, give the place where a
notice may start. It counts if all key phrases of the template follow there.

Known ``PHRASES`` name a licence wherever they stand, without a template.

Texts compare by words in lower case (A-Z): runs of letters, digits and all
characters beyond ASCII, so comment signs and line breaks do not matter.

Defined results for odd rows: a NULL text is empty and has no licence, with a
score of 0. Rows that repeat an id have results of their own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.common import map_rows

ANCHORS = 4
SLACK = 3
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return WORDS.findall((text or "").encode().lower())


@dataclass(frozen=True)
class Template:
    """A licence's label, its notice, and the phrases without which it does not count."""

    label: str
    notice: str
    keys: tuple[str, ...]


#: Phrases that name a licence, with its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."
#: Notices that authors put into their works, as the licences recommend them.
TEMPLATES = (
    Template("mit", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ), ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Template("apache-2", (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at"
    ), ("licensed under the apache license version 2 0",)),
    Template("gpl-3", "This work is licensed under the GNU General Public License, version 3.", ("gnu general public license version 3",)),
    Template("gpl-2", "This work is licensed under the GNU General Public License, version 2.", ("gnu general public license version 2",)),
    Template("gpl-3", _GPL.format("", 3), ("gnu general public license as published", "version 3 of the license")),
    Template("gpl-2", _GPL.format("", 2), ("gnu general public license as published", "version 2 of the license")),
    Template("lgpl-3", _GPL.format("Lesser ", 3), ("gnu lesser general public license", "version 3 of the license")),
    Template("agpl-3", _GPL.format("Affero ", 3), ("gnu affero general public license", "version 3 of the license")),
    Template("bsd", (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice"
    ), ("redistribution and use in source and binary forms", "redistributions of source code must retain")),
    Template("isc", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ), ("for any purpose with or without fee is hereby granted",)),
    Template("mpl-2", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"
    ), ("mozilla public license v 2 0",)),
    Template("unlicense", (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software"
    ), ("free and unencumbered software released into the public domain",)),
    Template("cc-by", _CC.format("Attribution"), ("creative commons attribution 4 0",)),
    Template("cc-by-sa", _CC.format("Attribution-ShareAlike"), ("creative commons attribution sharealike 4 0",)),
    Template("cc-by-nc", _CC.format("Attribution-NonCommercial"), ("creative commons attribution noncommercial 4 0",)),
)


def document_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many texts each of ``words`` stands; the driver gets one number for each."""
    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch["text"]:
                counts.update(words.intersection(words_of(text)))
            yield pd.DataFrame([(word.decode(), n) for word, n in counts.items()], columns=["word", "n"])

    found = docs.select("text").mapInPandas(over, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"].encode(): row["n"] for row in found.collect()}


def _places(words: bytes, phrase: bytes) -> list[int]:
    """The word numbers where ``phrase`` starts; ``words`` and ``phrase`` have a blank around every word."""
    found, number, last = [], 0, 0
    at = words.find(phrase)
    while at >= 0:
        number += words.count(b" ", last, at)
        found.append(number)
        last, at = at, words.find(phrase, at + 1)
    return found


def _spaced(words: list[bytes]) -> bytes:
    return b" %s " % b" ".join(words)


class Index:
    """Templates by their rarest words."""

    def __init__(self, templates: Sequence[Template], frequencies: Mapping[bytes, int]):
        self.labels = [t.label for t in templates]
        self.notices = [words_of(t.notice) for t in templates]
        self.keys = [[_spaced(words_of(k)) for k in t.keys] for t in templates]
        self.frequencies = frequencies
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, notice in enumerate(self.notices):
            for word in sorted(set(notice), key=lambda w: (frequencies.get(w, 0), w))[:ANCHORS]:
                self.postings[word] += [(number, at) for at, other in enumerate(notice) if other == word]

    def _starts(self, words: list[bytes]) -> dict[int, list[int]]:
        """For each template the places where two of its rare words agree that its notice starts."""
        own = sorted(self.postings.keys() & set(words), key=lambda w: (self.frequencies.get(w, 0), w))
        if len(own) < 2:
            return {}
        places = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.postings:
                places[word].append(at)
        seen, agreed = defaultdict(list), defaultdict(set)
        for word in own:
            fresh = defaultdict(set)
            for template, offset in self.postings[word]:
                fresh[template].update(at - offset for at in places[word])
            for template, starts in fresh.items():
                earlier = seen[template]
                for start in starts:
                    near = bisect_left(earlier, start - SLACK)
                    if near < len(earlier) and earlier[near] <= start + SLACK:
                        agreed[template].add(earlier[near])
                seen[template] = sorted({*earlier, *starts})
        return {template: sorted(starts) for template, starts in agreed.items()}

    def notices_in(self, words: list[bytes], spaced: bytes) -> list[tuple[str, int, float]]:
        """Label, start and share of the notice's words found there, for each place that has all key phrases."""
        found = []
        for template, starts in self._starts(words).items():
            notice = self.notices[template]
            keys = [_places(spaced, key) for key in self.keys[template]]
            for start in starts if all(keys) else ():
                low, high = start - SLACK, start + len(notice) + SLACK
                if all((i := bisect_left(places, low)) < len(places) and places[i] < high for places in keys):
                    here = Counter(words[max(start, 0) : max(start, 0) + len(notice)])
                    found.append((self.labels[template], max(start, 0), (here & Counter(notice)).total() / len(notice)))
        return found


def licensed(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """For every document its licence ``labels``, a ``score`` and where the known phrases stand.

    The score is 1 where a known phrase stands, else the largest share of a
    template's words that a notice has, and 0 without any licence.
    """
    vocabulary = {word for t in templates for word in words_of(t.notice)}
    index = Index(templates, document_frequencies(docs, vocabulary))
    known = [(_spaced(words_of(phrase)), label) for phrase, label in phrases.items()]

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                spaced = _spaced(words)
                places = [(at, label) for phrase, label in known for at in _places(spaced, phrase)]
                notices = index.notices_in(words, spaced)
                base, ats = {label for _, label in places}, [at for at, _ in places]
                rows.append((
                    len(words), len(places), min(ats, default=None), max(ats, default=None), ",".join(sorted(base)),
                    ",".join(sorted(base | {label for label, *_ in notices})),
                    1.0 if base else max((share for *_, share in notices), default=0.0),
                ))
            out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            out[["first_word", "last_word"]] = out[["first_word", "last_word"]].astype("Int64")
            yield out.assign(doc_id=batch["doc_id"].to_numpy())

    return map_rows(
        docs.select("doc_id", "text"), "doc_id", over,
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
