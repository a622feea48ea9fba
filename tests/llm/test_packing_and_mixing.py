"""Packing, source mixing and sharding."""

import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caselens.llm import mixing, packing, sharding
from caselens.llm.common import work_table

from .conftest import words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


def test_pieces_hold_every_id_once_without_gaps(table, odd_rows, tokenizer):
    rows = [(i, words(i, 40 * i), "en", "ab"[i % 2]) for i in range(1, 30)] + [(-1, None, "en", None), (-2, "", "en", "a"), (-3, " \n\t ", "en", None), (-4, "one", None, "a")]
    pieces = packing.packed(table(rows), TOKENIZER, sequence_tokens=256).toPandas()
    for doc, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        text = next(t for i, t, *_ in rows if i == doc)
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert [zlib.crc32(x) for x in own["ids"]] == own["ids_crc32"].tolist()
    filled = pieces.sort_values("offset").groupby("sequence_id")
    assert all(p["offset"].tolist() == [0, *p["length"].cumsum()[:-1]] for _, p in filled)
    lengths = filled["length"].sum()
    assert (lengths.iloc[:-1] == 256).all() and lengths.index.tolist() == list(range(len(lengths)))


def test_words_keep_their_ids_when_encoded_apart(tokenizer):
    with open(TOKENIZER, encoding="utf-8") as f:
        encode, size = packing._encoder(f.read())
    texts = ["It's, the dogs' x..' A1, É,, don't!!  a　b ΣΑΣ, ,,a", "<|endoftext|>, a", "\x1ca \x85b, ¿qué? …ok…", "", "End. end, END!"]
    want = [e.ids + [packing.END_ID] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, f"<u{size}").tolist() for x in encode([t.encode() for t in texts])] == want


def test_odd_words_have_the_ids_of_the_whole_text(tokenizer):
    texts = [  # made up: other scripts, letters that change with case or form, marks inside and after words
        "É ÉÈ é éa Σας ΑΣ. İstanbul ß. don't. they're!! 漢字。 \"abc\". 3. ab3. foo_bar. ﬁ ǅ. ªb. ²,a a­.",
        "a\u0300. q\u0323\u0307, \u212a ŉ. ѐ, й. и\u0306. a...b*** |a| a$ (a) $$$", "x<|endoftext|>. <|endoftext|> abc", "", "...",
    ]
    with open(TOKENIZER, encoding="utf-8") as f:
        encode, size = packing._encoder(f.read())
    for text, ids in zip(texts, encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, f"<u{size}").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]


def test_sources_keep_their_share_in_every_stretch(spark):
    rng = np.random.default_rng(1)
    rows = [(("hot" if i % 3 else "rare"), i % 5, i, int(n)) for i, n in enumerate(rng.integers(1, 50, 3000))]
    rows += [("rare", 2, 3000, 20_000), ("tiny", 1, 3001, 30)]  # a document of many sequences, and less than a token in each
    table = work_table(spark.createDataFrame(rows, "source string, block int, row long, n long"), "test-rows")
    at = packing.stream_pieces(table, sequence_tokens=500, min_piece=1).join(table, ["block", "row"]).orderBy("at").toPandas()
    assert at["at"].tolist() == [0, *at["length"].cumsum()[:-1]]
    for _, own in at.sort_values("start").groupby("row"):
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == own["n"].iloc[0]
    sources = np.repeat(at["source"].to_numpy(), at["length"])
    for source in ("hot", "rare", "tiny"):
        own = sources == source
        held = own[: len(own) // 500 * 500].reshape(-1, 500).sum(axis=1)
        assert np.abs(held - 500 * own.mean()).max() <= 4  # fractions of a token for each source


def _served_in_rounds(rows, sequence_tokens, min_piece, late):
    """The same stream by a plain scheduler that serves every source's queue, round by round."""
    queues, total = defaultdict(list), sum(n for *_, n in rows)
    for source, block, row, n in sorted(rows):
        queues[source].append([block, row, 0, n])
    credit = {s: sum(n for *_, n in q) / total * sequence_tokens for s, q in queues.items()}
    wait = {s: max(1, math.ceil(min_piece / c)) for s, c in credit.items()}
    sent, stream, turn = defaultdict(int), [], 0
    while any(queues.values()):
        turn += 1
        for source in sorted(queues):
            if (turn + late[source] % wait[source]) % wait[source]:
                continue
            upto = math.floor((turn + late[source] % wait[source]) // wait[source] * max(min_piece, credit[source] * wait[source]))
            while queues[source] and sent[source] < upto:
                block, row, start, left = document = queues[source][0]
                length = min(left, upto - sent[source])
                if length < left and start + length < min_piece:
                    break
                stream.append((block, row, start, length))
                sent[source] += length
                document[2:] = start + length, left - length
                if length == left:
                    queues[source].pop(0)
    return stream


def test_the_stream_is_that_of_a_round_by_round_scheduler(spark):
    rng = np.random.default_rng(3)
    sources = [f"host{i}" for i in range(60)]  # rare ones, with about two tokens in each sequence
    rows = [("hot" if i % 2 else sources[i % 60], i % 4, i, int(n)) for i, n in enumerate(rng.integers(1, 400, 900))]
    rows += [("hot", 1, 900, 9000), (sources[0], 3, 901, 5000)]
    table = work_table(spark.createDataFrame(rows, "source string, block int, row long, n long"), "test-rows")
    got = [tuple(r) for r in packing.stream_pieces(table, 256, min_piece=40).orderBy("at").select("block", "row", "start", "length").collect()]
    late = {r[0]: r[1] for r in table.select("source", F.xxhash64("source")).distinct().collect()}
    assert got == _served_in_rounds(rows, 256, 40, late)
    sizes = {(block, row): n for _, block, row, n in rows}
    assert all(length >= 40 or start + length == sizes[block, row] for block, row, start, length in got)


def test_packing_odd_rows(table, odd_rows):
    pieces = packing.packed(table(odd_rows), TOKENIZER, with_ids=False)
    assert pieces.where("doc_tokens = 1").groupBy("doc_id").count().count() == 3
    assert pieces.where("start = 0").count() == len(odd_rows)
    assert packing.packed(table([]), TOKENIZER).count() == 0


def test_raking_meets_targets():
    rng = np.random.default_rng(2)
    groups = [(s, g, t) for s in "abc" for g in ("en", "de") for t in "01"]
    cells = pd.DataFrame(groups, columns=["source", "lang", "topic"]).assign(tokens=rng.integers(800, 1200, len(groups)))
    part = mixing.rake(cells, {"source": {"a": 0.5, "b": 0.25, "c": 0.25}, "lang": {"en": 0.6, "de": 0.4}}, kept=0.5)
    kept = cells.assign(kept=cells["tokens"] * part)
    assert ((part > 0) & (part <= 1)).all()
    assert np.allclose(kept.groupby("source")["kept"].sum() / kept["kept"].sum(), [0.5, 0.25, 0.25], atol=1e-3)
    assert np.allclose(kept.groupby("lang")["kept"].sum() / kept["kept"].sum(), [0.4, 0.6], atol=1e-3)


def test_nothing_goes_where_targets_are_met():
    cells = pd.DataFrame({"source": ["a", "b", "b"], "lang": ["en", "en", "de"], "topic": ["0", "0", "1"], "tokens": [600, 300, 100]})
    met = {"source": {"a": 0.6, "b": 0.4}, "lang": {"en": 0.9, "de": 0.1}, "topic": {"0": 0.9, "1": 0.1}}
    assert np.allclose(mixing.rake(cells, met), 1)
    part = mixing.rake(cells, met | {"source": {"a": 0.5, "b": 0.5}})
    assert part.max() > 0.999 and part[0] < 0.9  # the larger source gives way, and no more than it must


def test_mixing_odd_rows(table, odd_rows):
    rows = odd_rows + [(100 + i, words(i, 30), "en", "a") for i in range(40)]
    assert mixing.mixed(table(rows)).count() == len(rows)
    kept = mixing.keep_mixed(table(rows))
    assert kept.columns == table([]).columns and 0 < kept.count() <= len(rows)
    assert mixing.mixed(table([])).count() == 0


def test_shards_differ_by_one_row_and_slots_have_no_gaps(table, odd_rows):
    rows = odd_rows + [(100 + i, words(i, 3), "en", "a") for i in range(300)]
    got = defaultdict(list)
    for r in sharding.sharded_documents(table(rows), 7).collect():
        got[r["shard"]].append(r["slot"])
    assert sum(map(len, got.values())) == len(rows)
    assert max(map(len, got.values())) - min(map(len, got.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in got.values())
    assert sharding.sharded_documents(table([]), 7).count() == 0


def test_one_more_shard_moves_few_rows():
    counts = {cell: 2 for cell in range(1 << 12)}
    owner = lambda n: {(c, i): s for c, a, b, s, _ in sharding.place_cells(counts, n) for i in range(a, b)}
    before, after = owner(20), owner(21)
    assert sum(before[k] != after[k] for k in before) / len(before) < 0.15


def test_sizes_and_checksums(table):
    row = sharding.sharded_documents(table([(1, "é", "en", "a")]), 3).first()
    assert (row["size"], row["text_crc32"]) == (18, zlib.crc32("é".encode()))
