"""Quality rules, the quality classifier, URL rules and top-k search."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselens.llm import quality_classifier, quality_rules, top_k, url_filter

from .conftest import words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    found = WORD.findall(text or "")
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_match_their_definition(table):
    rng = random.Random(4)
    texts = ["", None, " \n ", "a", "a b c a b c", "a a a a a", "x\nx\n x\nx\n\n", "# a|b <c> é 😀"]
    texts += [" ".join(rng.choices("abcd", k=n)) + "\n" + "\n".join(rng.choices(["l m", "n", " "], k=6)) for n in range(0, 60, 3)]
    got = quality_rules.add_statistics(table([(i, t, "en", "a") for i, t in enumerate(texts)])).collect()
    for r in got:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == _counts(texts[r["doc_id"]])


def test_allowed_rejections_are_the_exact_binomial_bound(spark):
    tail = lambda k, n, p: sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    rows = spark.createDataFrame([(n,) for n in (0, 10, 90, 400, 1000)], "n long")
    for r in rows.select("n", quality_rules.allowed_rejections(F.col("n"), 0.05, 0.01).alias("most")).collect():
        assert r["most"] == max((k for k in range(r["n"] + 1) if tail(k, r["n"], 0.05) <= 0.01), default=-1)


def _labelled(n):
    """Made-up documents: every fifth is full of symbols and labelled bad."""
    good = lambda i: words(i, 60)
    bad = lambda i: " ".join(f"{w}$$$$" for w in words(i, 60).split())
    return [(i, bad(i) if i % 5 == 0 else good(i), "en", "a") for i in range(n)]


def test_rules_reject_bad_text_and_keep_good_text(spark, table, odd_rows):
    rows = _labelled(2000)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i, *_ in rows] + [(1, None), (None, 1)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_rules.judged_documents(table(rows), labels).collect()}
    assert all(got[i]["kept"] == (i % 5 > 0) for i in range(2000))
    kept = quality_rules.keep_good(table(rows), labels)
    assert kept.count() == 1600 and kept.columns == table([]).columns
    few = quality_rules.judged_documents(table(odd_rows), labels.limit(5))  # too few labels to prove anything
    assert few.count() == len(odd_rows) and few.where("kept = base_failed").count() == 0
    assert quality_rules.judged_documents(table([]), labels.limit(0)).count() == 0


def test_a_few_hundred_labels_of_a_language_are_enough(spark, table):
    rows = [(i, t, ("en", "de", "es", "fr")[i % 4], s) for i, t, _, s in _labelled(1200)]  # 240 good ones each
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i, *_ in rows], "doc_id long, quality int")
    got = quality_rules.judged_documents(table(rows), labels).collect()
    assert all(r["kept"] == (r["doc_id"] % 5 > 0) for r in got)


def test_good_text_that_breaks_one_rule_leaves_the_others_on(spark, table):
    rows = _labelled(1000)
    chorus = lambda i: "\n".join([words(i, 55), *["la"] * 60])  # made-up songs: good text with repeated lines
    rows = [(i, chorus(i) if i % 5 == 1 else t, lang, s) for i, t, lang, s in rows]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i, *_ in rows], "doc_id long, quality int")
    got = quality_rules.calibrate(quality_rules.add_statistics(table(rows)).withColumn("n_repeat_words", F.lit(0)), labels).collect()
    assert [r["cutoff_repeated_lines"] for r in got] == [None] and got[0]["cutoff_symbols"] > 0


def test_classifier_tells_held_out_documents_apart(spark, table, odd_rows):
    rows = _labelled(600)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i, *_ in rows], "doc_id long, quality int")
    docs = table(rows + [(10_000 + (i or 0), t, lang, s) for i, t, lang, s in odd_rows])
    model = quality_classifier.train(docs, labels, F.col("doc_id") % 3 != 0)
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.scored(docs, model).collect()}
    held = [i for i in range(0, 600, 3)]
    assert np.mean([(scores[i] >= 0.3) == (i % 5 > 0) for i in held]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())
    assert quality_classifier.train(docs, labels.limit(0), F.lit(True)) is None
    assert {r["score"] for r in quality_classifier.scored(docs, None).collect()} == {0.5}


def test_factor_sums_equal_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    model = quality_classifier.Model(
        0.1, rng.normal(size=quality_classifier.SIZE), rng.normal(size=(quality_classifier.SIZE, 3)), np.zeros(14), np.ones(14)
    )
    at, x = np.array([1, 5, 9], np.int32), np.array([0.5, 2.0, -1.0])
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(3) for j in range(i + 1, 3))
    got = model.margins(quality_classifier.Rows.of([(at, x)]))[0][0]
    assert got == pytest.approx(0.1 + model.weights[at] @ x + pairs)


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block")]


def test_url_verdicts(spark):
    cases = {
        "https://www.Example.org/en/12?q": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#x": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/x": ("a.com", "/de/x", "com/de/", "block"),
        "http://best-casino.net/": ("best-casino.net", "/", None, "block"),
        "http://x.org": ("x.org", "", None, "allow"),
        "no url": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judged_urls(pages, RULES).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.judged_urls(pages.limit(0), []).count() == 0


def test_digests_survive_collisions(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda x: len(x))
    url_filter.write_digests([("aa/", "allow"), ("bb/", "block"), ("c/", "block")], str(tmp_path / "d"))
    digests = url_filter.Digests(str(tmp_path / "d"))
    found = digests.find([b"bb/", b"aa/", b"cc/", b"c/", b"longer/"])
    assert [digests.entry(i) if i >= 0 else None for i in found] == [b"bb/", b"aa/", None, b"c/", None]


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(8)
    vectors = [(rng.normal(size=12) * rng.uniform(0.1, 3)).tolist() for _ in range(300)]
    vectors[50:80] = [vectors[50]] * 30  # ties
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [float("inf")]), (304, []), (305, [2.0, 3.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.pad(v, (0, 12 - len(v)))) for i, v in rows + [odd[4], odd[5]]}
    want = [
        (q, rank + 1, i, int(whole[q] @ whole[i]))
        for q in whole if q % 20 == 0
        for rank, i in enumerate(sorted((i for i in whole if i != q), key=lambda i: (-(whole[q] @ whole[i]), i))[:20])
    ]
    for blocks in (dict(), dict(block_vectors=40, block_queries=5)):
        got = top_k.top_k(table, F.col("vec_id") % 20 == 0, **blocks)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert top_k.top_k(table.limit(0), F.lit(True)).count() == 0


def test_rising_scores_leave_fewer_blocks_to_visit(spark):
    queries = spark.createDataFrame([(i, bytearray(8), 10.0, 0) for i in range(4)], "vec_id long, vector binary, norm double, part int")
    longest = spark.createDataFrame([(b, 10.0 - b) for b in range(1, 8)], "block int, longest double")
    visits = []
    for rise in (0, 20, 40):  # the second-best scores so far; the last query has only found one vector
        best = [(q, 7, 90.0, 1) for q in range(4)] + [(q, 8, 30.0 + rise, 2) for q in range(3)]
        asked = top_k.still_asked(queries, spark.createDataFrame(best, "query_id long, vec_id long, score double, rank int"), longest, 2)
        visits.append(dict(asked.groupBy("vec_id").count().collect()))
    assert visits == [{0: 7, 1: 7, 2: 7, 3: 7}, {0: 5, 1: 5, 2: 5, 3: 7}, {0: 3, 1: 3, 2: 3, 3: 7}]
