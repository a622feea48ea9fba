"""Licence notices: known phrases, templates with changes, and texts without any."""

import re

from caselens.llm import licences as li


def _phrases(text):
    """Places of the known phrases, word by word."""
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = [(i, label) for phrase, label in li.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), len(found), min((i for i, _ in found), default=None), max((i for i, _ in found), default=None), ",".join(sorted({label for _, label in found}))


def _labels(df):
    return {r["doc_id"]: r["labels"] for r in df.collect()}


def test_known_phrases_are_all_counted(table, odd_rows):
    texts = [
        "Released under the MIT License.", "cc-by-nc cc by nc CC BY NC-SA, apache license, version 2.0", "under the MIT\n * License",
        "under the mit licenses; ccby nc; é cc by ncé", "x " * 3000 + "under the mit license", "cc by nc " * 500,
    ]
    rows = [*odd_rows, *((100 + i, t, "en", "a") for i, t in enumerate(texts))]
    got = sorted((str(r["doc_id"]), *r[1:6]) for r in li.licensed(table(rows)).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect())
    want = sorted((str(i), *_phrases(text)) for i, text, *_ in rows)
    assert [tuple(str(v) for v in r) for r in got] == [tuple(str(v) for v in r) for r in want]


def test_every_template_is_found_anywhere(table):
    rows = []
    for i, template in enumerate(li.TEMPLATES):
        as_comment = "\n".join(f" * {part}" for part in template.notice.split(", "))
        rows.append((i, f"{'Some other text. ' * i} {as_comment} And the rest of the file.", "en", "a"))
    both = f"{li.TEMPLATES[0].notice}. {'Long text between. ' * 50} {li.TEMPLATES[8].notice}"
    rows += [(100, both, "en", "a"), (101, li.TEMPLATES[0].notice.replace("free of charge, ", ""), "en", "a")]
    rows += [(102, " ".join(reversed(li.TEMPLATES[2].notice.split())), "en", "a"), (103, "The license of the general public, a version of GNU.", "en", "a")]
    found = li.licensed(table(rows))
    labels = _labels(found)
    assert [labels[i] for i in range(len(li.TEMPLATES))] == [t.label for t in li.TEMPLATES]
    assert labels[100] == "bsd,mit" and not (labels[101] or labels[102] or labels[103])
    scores = {r["doc_id"]: r["score"] for r in found.collect()}
    assert all(0.9 < scores[i] <= 1 for i in range(len(li.TEMPLATES))) and scores[103] == 0


def test_inserted_words_do_not_hide_a_notice(table):
    notice = li.TEMPLATES[2].notice.replace("licensed under", "licensed (since 2019) under")
    assert _labels(li.licensed(table([(1, notice, "en", "a")])))[1] == "gpl-3"


def test_no_documents(table):
    assert li.licensed(table([])).count() == 0
