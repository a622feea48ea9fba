"""Pack documents into token sequences that hold their sources in target proportions.

Sources are queues that are served in rounds, one for each sequence to fill. In
every round a source's credit grows by its share of the sequence. Once it covers
``min_piece`` tokens, the source sends as many as it has whole ones and carries
the fraction on; a rare source waits several rounds for its turn. Sources that
wait start at different points, so that their turns do not fall together.
Documents are cut where the credit ends, or are left for the next turn if fewer
than ``min_piece`` of their tokens would go. So every stretch of sequences holds
the sources in proportion, however long their documents are, and no text is cut
into crumbs. After ``t`` turns a source has sent ``t`` times its credit per turn,
but for such a rest. So no scheduler has to run: every task can cut its own
documents once the queues' running totals are known. In the order of rounds the
pieces form one stream, which is cut into full sequences; only the last one needs
padding.

Running totals are taken in two steps, within blocks of bounded size and then
over the blocks' sums, so neither a source with a third of all rows nor the
whole stream is ever in one task. Each text is tokenized once.

Defined results for odd rows: a NULL or empty text is one piece with the closing
id alone. A NULL source counts as the source with the empty name. Rows that
repeat an id are packed one by one.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.common import map_rows, work_table

SEQUENCE_TOKENS = 4096
END_ID = 2
#: The fewest tokens that a document is cut after, but for the edges of sequences.
MIN_PIECE = 128
#: Blocks that the stream's running total is taken over.
BLOCKS = 4096
#: Marks that often close a word. No apostrophe: it may belong to a clitic.
MARKS = ".,;:!?$%&*#|)"
#: Small letters that no normal form changes; words of other letters are encoded one at a time.
LETTERS = "a-zß-öø-ÿα-ωа-џ"
#: Text that is split into words at a time.
GROUP_BYTES = 4 << 20
#: Words whose ids each half of a worker's vocabulary holds.
REMEMBERED_WORDS = 400_000


def _for_letters(definition: dict) -> dict | None:
    """The part of a tokenizer that words of small letters need, or None if letters and marks are not told apart.

    Changing case, white space and composed letters leaves such words as they
    are, and no mark has to be found in them, so these steps can go.
    """
    ways = [definition.get("normalizer") or {}, definition.get("pre_tokenizer") or {}]
    changes, cuts = (way.get("normalizers") or way.get("pretokenizers") or [way] for way in ways)
    harmless = all(c.get("type") in (None, "NFC", "Lowercase") or c.get("pattern") == {"Regex": r"\s+"} for c in changes)
    pieces = (cuts[0].get("pattern") or {}).get("Regex", "").split("|")
    apart = r"[\p{L}]+" in pieces and r"[^\s\p{L}\p{N}]+" in pieces and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
    if not (harmless and apart and definition["model"].get("end_of_word_suffix")):
        return None
    by_blanks = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, cuts[1]]}
    return definition | {"normalizer": None, "pre_tokenizer": by_blanks, "added_tokens": []}


@functools.lru_cache(maxsize=2)
def _encoder(definition: str, end_id: int = END_ID):
    """Encodes texts word by word, remembering each word's ids.

    Exact for tokenizers that drop white space and never join words, such as
    BPE with word ends. Words are split at ASCII blanks only, and A-Z lowered
    beforehand where the tokenizer lowers all letters. Rare words make up most
    of a vocabulary, so it is kept in two halves: once the new one is full, the
    old one goes, and words still in use have moved on by then.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    from tokenizers import Tokenizer

    tokenizer, parsed, known, old = Tokenizer.from_str(definition), json.loads(definition), {}, {}
    vocabulary = tokenizer.get_vocab()
    kind = np.dtype("<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4")
    end = np.array([end_id], dtype=kind).tobytes()
    lowers = '"Lowercase"' in json.dumps(parsed.get("normalizer"))
    is_simple = re.compile(f"[{LETTERS}]+").fullmatch
    if reduced := _for_letters(parsed):
        letters, closing = Tokenizer.from_str(json.dumps(reduced)), np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        closing[[i for token, i in vocabulary.items() if token.endswith(parsed["model"]["end_of_word_suffix"])]] = True

    def learn(words: list[str]) -> None:
        """Simple words are encoded many at a time, as each ends with an id that closes a word."""
        simple = list(filter(is_simple, words)) if reduced else []
        for at in range(0, len(simple), 1000):
            part = simple[at : at + 1000]
            ids = np.array(letters.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype=kind)
            cuts, held = (kind.itemsize * (np.flatnonzero(closing[ids]) + 1)).tolist(), ids.tobytes()
            known.update((w, held[a:b]) for w, a, b in zip(part, [0, *cuts[:-1]], cuts, strict=True))
        others = [w for w in words if not is_simple(w)] if reduced else words
        found = tokenizer.encode_batch_fast(others, add_special_tokens=False)
        known.update((w, np.array(encoding.ids, dtype=kind).tobytes()) for w, encoding in zip(others, found))

    def ids_of(words: list[str]) -> list[bytes]:
        missing = [w for w in words if w not in known]
        known.update((w, old[w]) for w in missing if w in old)
        learn([w for w in missing if w not in old])
        return [known[w] for w in words]

    def encode(texts: list[bytes]) -> list[bytes]:
        """Each text's ids and the closing one, as little-endian numbers of 16 bits if all ids fit, else 32."""
        nonlocal known, old
        split = pc.ascii_split_whitespace(pa.array([t.lower() if lowers else t for t in texts], pa.binary()).view(pa.string()))
        coded = split.flatten().dictionary_encode()
        words, marks = coded.dictionary, pa.nulls(len(coded.dictionary), pa.string())
        if reduced:  # marks after letters have ids of their own, so both are looked up apart
            parts = pc.extract_regex(words, f"^(?P<letters>[{LETTERS}]+)(?P<marks>[{MARKS}]*)$")
            words, marks = pc.coalesce(pc.struct_field(parts, "letters"), words), pc.struct_field(parts, "marks")
        words, marks = words.dictionary_encode(), pc.fill_null(marks, "").dictionary_encode()
        found = ids_of([w.decode("utf-8", "replace") for part in (words, marks) for w in part.dictionary.cast(pa.binary()).to_pylist()])

        # every word of the texts is a pair of entries in ``found``
        pairs = np.stack([words.indices.to_numpy(), marks.indices.to_numpy() + np.int32(len(words.dictionary))], axis=1)
        entries = pairs[coded.indices.to_numpy()].ravel()
        sizes = np.array([len(x) // kind.itemsize for x in found], dtype=np.int32)
        starts, lengths = (np.cumsum(sizes, dtype=np.int32) - sizes)[entries], sizes[entries]
        ends = np.cumsum(np.append(np.int32(0), lengths), dtype=np.int32)
        ids = np.frombuffer(b"".join(found), dtype=kind)[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1], dtype=np.int32)]
        cuts = ends[2 * split.offsets.to_numpy()]
        if len(known) > REMEMBERED_WORDS:
            known, old = {}, known
        return [ids[a:b].tobytes() + end for a, b in zip(cuts, cuts[1:])]

    return encode, kind.itemsize


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``source``, ``ids`` with the closing id, their number, and the row's place (block, row)."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (encode, size), block, n = _encoder(definition.value, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t or b"" for t in batch["text"]]
            group = np.cumsum([len(t) for t in texts]) // GROUP_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                ids = encode(texts[a:b])
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[a:b], "source": batch["source"].to_numpy()[a:b], "block": block,
                    "row": np.arange(n, n + b - a), "ids": ids, "n": [len(x) // size for x in ids],
                })
                n += b - a

    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("text").cast("binary").alias("text"))
    return map_rows(rows, "doc_id", over, "source string, block int, row long, ids binary, n long")


def stream_pieces(
    rows: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, shares: Mapping[str, float] | None = None, min_piece: int = MIN_PIECE
) -> DataFrame:
    """The pieces that each row (block, row, source, n) is cut into, and where they start in the stream of all tokens.

    ``shares`` gives each source's part of a sequence; by default it is the
    source's part of all tokens, so that all queues end together. A source that
    is not named gets the part it has by default.
    """
    total = rows.agg(F.sum("n")).first()[0] or 1
    queue = Window.partitionBy("source")
    sums = rows.groupBy("source", "block").agg(F.sum("n").alias("held")).select(
        "source", "block",
        F.sum("held").over(queue).alias("in_queue"),
        (F.sum("held").over(queue.orderBy("block")) - F.col("held")).alias("before"),
    )
    share = F.col("in_queue") / total
    if shares:
        given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
        share = F.coalesce(F.try_element_at(given, F.col("source")), share)
    ends = F.sum("n").over(Window.partitionBy("source", "block").orderBy("row"))
    end, credit, wait = F.col("end"), F.col("credit"), F.col("wait")
    begin = end - F.col("n")

    def sent_after(turn: Column) -> Column:
        """The tokens of the queue that are out after a turn, as far as this document goes."""
        cut = F.floor(turn * credit)
        return F.when(cut >= end, end).when(cut < begin + min_piece, begin).otherwise(cut)

    def in_turn(turn: Column) -> Column:
        first, last = sent_after(turn - 1), sent_after(turn)
        late = F.pmod(F.xxhash64("source"), wait)
        return F.struct((turn * wait - late).alias("round"), (first - begin).alias("start"), (last - first).alias("length"))

    turns_of = F.sequence(F.floor(begin / credit), F.ceil(end / credit) + 1)
    pieces = F.filter(F.transform(turns_of, in_turn), lambda piece: piece["length"] > 0)
    per_round = share * sequence_tokens
    rounds_a_turn = F.greatest(F.lit(1), F.ceil(min_piece / per_round)).cast("long")
    queued = rows.withColumn("within", ends).join(sums, ["source", "block"]).select(
        "source", "block", "row", "n", (F.col("before") + F.col("within")).alias("end"),
        rounds_a_turn.alias("wait"), F.greatest(F.lit(float(min_piece)), per_round * rounds_a_turn).alias("credit"),
    )
    turns = queued.select("source", "block", "row", F.inline(pieces))
    turns = work_table(turns, "packing-rounds")
    last = turns.agg(F.max("round")).first()[0] or 1
    turns = turns.withColumn("part", F.floor(F.col("round") * BLOCKS / (last + 1)))
    parts = turns.groupBy("part").agg(F.sum("length").alias("held")).select(
        "part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before")
    )
    within = F.sum("length").over(Window.partitionBy("part").orderBy("round", "source", "block", "row")) - F.col("length")
    return turns.withColumn("within", within).join(parts, "part").select(
        "block", "row", "start", "length", (F.col("before") + F.col("within")).alias("at")
    )


def packed(
    docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
    shares: Mapping[str, float] | None = None, with_ids: bool = True,
) -> DataFrame:
    """The pieces that make up the sequences, one row each.

    ``start`` and ``length`` locate a piece in its document's ids, ``sequence_id``
    and ``offset`` in the output. ``ids`` holds the piece's ids as little-endian
    unsigned 32-bit numbers (left out without ``with_ids``), ``ids_crc32`` their
    checksum.
    """
    tokens = work_table(tokenized(docs, tokenizer_file, end_id), "tokens")
    pieces = stream_pieces(tokens.select("source", "block", "row", "n"), sequence_tokens, shares)
    cuts = pieces.groupBy("block", "row").agg(F.collect_list(F.struct("start", "length", "at")).alias("cuts"))

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, source, ids, n, *cuts in zip(*(batch[c] for c in ("doc_id", "source", "ids", "n", "start", "length", "at"))):
                size = len(ids) // n
                for start, left, at in zip(*(c.tolist() for c in cuts)):
                    while left:
                        sequence, offset = divmod(at, sequence_tokens)
                        length = min(left, sequence_tokens - offset)
                        piece = np.frombuffer(ids, f"<u{size}", length, size * start).astype("<u4").tobytes()
                        out.append((doc_id, start, length, zlib.crc32(piece), n, sequence, offset, source, piece)[: 9 if with_ids else 8])
                        start, at, left = start + length, at + length, left - length
            yield pd.DataFrame(out, columns=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"] + ["ids"] * with_ids
    schema = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
    # both sides grow with the corpus, so neither is ever broadcast
    placed = tokens.join(cuts.hint("merge"), ["block", "row"]).select("doc_id", "source", "ids", "n", "cuts.start", "cuts.length", "cuts.at")
    return map_rows(placed, "doc_id", over, schema + ", ids binary" * with_ids)
