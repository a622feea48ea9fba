"""Repeated lines, repeated passages and near-duplicates."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from caselens.llm import line_dedup, simhash, substring_dedup
from caselens.llm.components import connected_components

from .conftest import words


def _texts(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_repeated_runs_of_lines_go_and_their_first_copy_stays(table):
    run = "\n".join(words(10 + i, 13) for i in range(4))  # 52 words
    short = words(20, 49)
    docs = table([
        (1, f"own 1\n{run}\nend 1", "en", "a"), (2, f"own 2\n\n{run}\nend 2", "en", "a"), (3, f"{run}\n{run}", "en", "a"),
        (4, f"own 4\n{short}", "en", "a"), (5, f"own 5\n{short}", "en", "a"),
    ])
    got = _texts(line_dedup.drop_repeated_lines(docs))
    assert got[1] == f"own 1\n{run}\nend 1"
    assert got[2] == "own 2\n\nend 2"
    assert got[3] == ""
    assert got[5] == f"own 5\n{short}"


def test_a_repeated_row_does_not_hide_what_it_shares(table):
    run = "\n".join(words(15 + i, 13) for i in range(4))
    rows = [(1, f"own 1\n{run}", "en", "a"), (1, f"own 1\n{run}", "en", "a"), (2, f"own 2\n{run}", "en", "a")]
    got = sorted((r["doc_id"], r["removed_lines"]) for r in line_dedup.drop_repeated_lines(table(rows)).collect())
    assert got == [(1, 0), (1, 0), (2, 4)]


def test_lines_match_a_brute_force_search(table):
    rng = np.random.default_rng(3)
    pool = [words(100 + i, int(rng.integers(1, 30))) for i in range(12)]
    rows = [(i, "\n".join(rng.choice(pool, int(rng.integers(1, 14)))), "en", "a") for i in range(40)]
    seen, want = {}, {}
    runs = []
    for doc, text, *_ in rows:
        lines = [(line, len(line.split())) for line in text.split("\n")]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                n = sum(k for _, k in lines[a : b + 1])
                if n >= 50:
                    shortest = n - lines[a][1] < 50 or n - lines[b][1] < 50
                    if shortest:
                        runs.append((doc, a, b, tuple(line for line, _ in lines[a : b + 1])))
    for doc, a, b, run in sorted(runs):
        first = seen.setdefault(run, (doc, a, b))
        if first != (doc, a, b) and not (first[0] == doc and a <= first[2]):
            want.setdefault(doc, set()).update(range(a, b + 1))
    got = {r["doc_id"]: set(r["removed"]) for r in line_dedup.repeated_lines(table(rows)).collect()}
    assert got == want


def test_repeated_passages_go_and_other_text_is_untouched(table):
    passage = " ".join(f"{words(30 + i, 8)}." for i in range(8))
    docs = table([
        (1, f"First here. {passage} Tail one.", "en", "a"), (2, f"Second here. {passage} Tail two.", "en", "a"),
        (3, "A clean text. It stays. As it is,  with   blanks.\n\nYes.", "en", "a"),
    ])
    got = _texts(substring_dedup.drop_repeated_sentences(docs))
    assert got[1] == f"First here. {passage} Tail one."
    assert got[2] == "Second here. Tail two."
    assert got[3] == "A clean text. It stays. As it is,  with   blanks.\n\nYes."


def test_short_phrases_that_texts_share_stay(table):
    phrases = " ".join(f"{words(50 + i, 4)}." for i in range(4))
    docs = table([(i, f"{words(60 + i, 9)}. {phrases} {words(70 + i, 9)}.", "en", "a") for i in range(3)])
    got = {r["doc_id"]: r for r in substring_dedup.drop_repeated_sentences(docs).collect()}
    assert all(r["removed_sentences"] == 0 and r["text"] == t for r, t in zip(map(got.get, range(3)), [r["text"] for r in docs.collect()]))


def test_passages_match_a_brute_force_search(table):
    """Sentences of under ten words are never cut, so every one is a unit."""
    rng = np.random.default_rng(11)
    pool = [f"{words(200 + i, int(rng.integers(4, 9)))}. " for i in range(14)]
    rows = [(i, "".join(rng.choice(pool, int(rng.integers(1, 25)))), "en", "a") for i in range(40)]
    seen, want = {}, {}
    for doc, text, *_ in rows:
        parts = [f"{s}. " for s in text.split(". ") if s]
        gone = set()
        for i in range(len(parts) - 2):
            if seen.setdefault(tuple(parts[i : i + 3]), (doc, i)) != (doc, i):
                gone |= {i, i + 1, i + 2}
        stretches = []
        for i in sorted(gone):
            if i - 1 in gone:
                stretches[-1].append(i)
            else:
                stretches.append([i])
        for stretch in stretches:
            if sum(len(parts[i]) for i in stretch) < substring_dedup.MIN_PASSAGE:
                gone -= set(stretch)
        want[doc] = ("".join(p for i, p in enumerate(parts) if i not in gone), len(gone))
    got = {r["doc_id"]: (r["text"], r["removed_sentences"]) for r in substring_dedup.drop_repeated_sentences(table(rows)).collect()}
    assert got == want


def test_passages_are_found_wherever_they_begin(table):
    passage = words(40, 60)  # no marks at all
    chinese = "".join("".join(chr(0x4E00 + 40 * i + k) for k in range(25)) + "。" for i in range(6))  # made up, without blanks
    docs = table([
        (1, f"{words(41, 3)} {passage}", "en", "a"), (2, f"{words(42, 10)} {passage} {words(43, 5)}", "en", "a"),
        (3, f"春天{chinese}", "zh", "a"), (4, f"秋天来了{chinese}冬天", "zh", "a"),
    ])
    got = _texts(substring_dedup.drop_repeated_sentences(docs))
    assert got[1] == f"{words(41, 3)} {passage}" and got[3] == f"春天{chinese}"
    assert got[2].startswith(words(42, 10)) and got[2].endswith(words(43, 5)) and got[2].count("w40x") < 30
    assert got[4] == f"秋天来了{chinese[:26]}冬天"


def test_deduplication_keeps_odd_rows(table, odd_rows):
    for drop in (line_dedup.drop_repeated_lines, substring_dedup.drop_repeated_sentences):
        got = drop(table(odd_rows)).collect()
        assert sorted((str(r["doc_id"]), str(r["text"])) for r in got) == sorted((str(i), str(t)) for i, t, *_ in odd_rows)
        assert drop(table([])).count() == 0


def _slow_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    found = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in low).split(" ") if w]
    n = min(3, len(found))
    shingles = [" ".join(found[i : i + n]) for i in range(len(found) - n + 1)] if n else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition():
    for text in ("", "One", "One two", "A b C É ß x\ty\nz a b c", words(1, 300), "a a a a a"):
        assert simhash.fingerprint(text) == _slow_fingerprint(text)


def _groups(prints, bits=3):
    left, groups = list(prints), []
    while left:
        group, front = set(), [left.pop()]
        while front:
            at = front.pop()
            group.add(at)
            near = [p for p in left if (p ^ at).bit_count() <= bits]
            left = [p for p in left if p not in near]
            front += near
        groups.append(frozenset(group))
    return set(groups)


def test_links_connect_all_fingerprints_within_three_bits(spark):
    rng = np.random.default_rng(5)
    prints = {0, (1 << 64) - 1}
    for centre in rng.integers(0, 1 << 63, 6).tolist():
        for _ in range(60):
            flips = rng.choice(64, int(rng.integers(0, 6)), replace=False).tolist()
            prints.add(centre ^ sum(1 << b for b in flips))
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    table = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    for max_run in (simhash.MAX_RUN, 8):  # with 8, keys are dealt out further
        roots = {r["node"]: r["root"] for r in connected_components(simhash.links_between(table, max_run)).collect()}
        got = {}
        for p in prints:
            got.setdefault(roots.get(signed(p), signed(p)), set()).add(p)
        assert {frozenset(g) for g in got.values()} == _groups(prints)


def test_near_duplicates_of_odd_rows(table, odd_rows):
    got = simhash.near_duplicates(table(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    empty = {r["doc_id"]: r for r in got if r["doc_id"] in (1, 2, 3)}
    assert {r["component_id"] for r in empty.values()} == {1} and {r["fingerprint"] for r in empty.values()} == {"0" * 16}
    kept = simhash.keep_first_of_each(table(odd_rows))
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(["1", "4", "5", str(2**60 + 1), "None"])
    assert kept.columns == table([]).columns
    assert simhash.near_duplicates(table([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in connected_components(links).collect()} == {0}
