"""Remove passages that earlier text already has, by sliding spans of sentences.

Every run of ``SPAN`` consecutive sentences is hashed and joined over the whole
corpus. The first span with a given text stays; sentences that a later one
covers are removed. Sentences end at a full stop, exclamation or question mark
before white space, at a line break, or right after the marks of Chinese and
Japanese, which no blank follows. Long sentences are cut where their own words
decide: between two words whose common hash is the smallest among their
``NEAR_WORDS`` neighbours on either side. So a passage is cut at the same places
wherever it begins, but for a few words at its ends.

Counting spans combines on the map side, and only one row for each repeated span
is joined back, so a passage in a third of all documents costs no more than
others. The spans are stored once, as two numbers and a position.

Defined results for odd rows: a NULL text stays NULL; a text that is removed
whole becomes empty. Rows that repeat an id and its text are one document and
keep the same sentences. Documents without an id come last. Where ``SPAN``
sentences hold fewer than ``MIN_CHARS`` characters, ``LONG_SPAN`` are taken
instead, as short phrases repeat by chance; if these are still too short, they
are left alone. So are removed stretches of fewer than ``MIN_PASSAGE`` bytes,
such as three short sentences that many texts have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.common import let, work_table

SPAN = 3
LONG_SPAN = 12
NEAR_WORDS = 5
MIN_CHARS = 60
#: The least UTF-8 bytes of text that goes in one piece: half of a passage of 50 words, whose ends may
#: lie within sentences that differ. Bytes, as a Chinese character says more than a letter.
MIN_PASSAGE = 150

#: Marks that end a sentence by themselves, with the quotes and brackets they close.
_WIDE_END = "[。！？]++[」』”’）]*+"
#: A run of other characters; most are ASCII, which takes one comparison each.
_WORD = r"(?>[!-~]+[^\s。！？]*|[^\s。！？]+)"
#: One sentence with the white space after it; together the matches are the text.
_SENTENCE = (
    rf"(?s)\s*+(?:{_WORD}(?<![.!?])[^\S\n]++(?=\S))*+"
    rf"(?:{_WORD}(?:{_WIDE_END})?+|{_WIDE_END})\s*+|\s++"
)


def _parts(sentence: Column) -> Column:
    """The sentence as an array, cut between words if it is long."""
    def cut(words: Column) -> Column:
        def last_words(pairs: Column) -> Column:
            # two quick comparisons rule out most places
            below = lambda i, k: F.get(pairs, i) <= F.get(pairs, i + k)
            smallest = lambda i: below(i, -1) & below(i, 1) & (
                F.get(pairs, i) == F.array_min(F.slice(pairs, i - NEAR_WORDS + 2, 2 * NEAR_WORDS - 1))
            )
            inner = F.sequence(F.lit(NEAR_WORDS - 1), F.size(words) - NEAR_WORDS - 1)
            return F.concat(F.filter(inner, smallest), F.array(F.size(words) - 1))

        def joined(ends: Column) -> Column:
            start = lambda k: F.when(k == 0, F.lit(0)).otherwise(F.get(ends, k - 1) + 1)
            return F.transform(ends, lambda end, k: F.array_join(F.slice(words, start(k) + 1, end - start(k) + 1), ""))

        pair = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1))
        pairs = F.transform(F.sequence(F.lit(0), F.size(words) - 2), pair)
        return F.when(F.size(words) < 2 * NEAR_WORDS, F.array(sentence)).otherwise(let(let(pairs, last_words), joined))

    words = F.regexp_extract_all(sentence, F.lit(r"\s*\S+\s*"), F.lit(0))
    return F.when(F.length(sentence) < 4 * NEAR_WORDS - 1, F.array(sentence)).otherwise(let(words, cut))


def _sentences(text: Column) -> Column:
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_SENTENCE), F.lit(0)), _parts))


def spans(docs: DataFrame, text: str = "text", span: int = SPAN) -> DataFrame:
    """Each document's spans: the position of the first sentence and a hash of the text."""
    def hashed(parts: Column) -> Column:
        one = lambda s: F.struct(F.xxhash64(F.btrim(s, F.lit(" \t\n\x0b\f\r"))).alias("hash"), F.length(s).alias("chars"))
        return let(F.transform(parts, one), runs)

    def runs(parts: Column) -> Column:
        def run(i: Column) -> Column:
            near = [F.get(parts, i + k) for k in range(span)]
            far = F.slice(parts, i + 1, LONG_SPAN)
            chars = F.aggregate(far, F.lit(0), lambda total, x: total + x["chars"])
            return F.when(sum((x["chars"] for x in near[1:]), near[0]["chars"]) >= MIN_CHARS, F.struct(
                i.alias("pos"), F.lit(span).alias("sentences"), F.xxhash64(*[x["hash"] for x in near]).alias("span")
            )).when((F.size(far) == LONG_SPAN) & (chars >= MIN_CHARS), F.struct(
                i.alias("pos"), F.lit(LONG_SPAN).alias("sentences"), F.xxhash64(far["hash"]).alias("span")
            ))

        starts = F.when(F.size(parts) >= span, F.sequence(F.lit(0), F.size(parts) - span))
        return F.filter(F.transform(starts, run), lambda found: found.isNotNull())

    return docs.select("doc_id", F.xxhash64(text).alias("version"), F.inline(let(_sentences(F.col(text)), hashed)))


def repeated_sentences(docs: DataFrame, text: str = "text", span: int = SPAN) -> DataFrame:
    """For each document that repeats earlier text, the positions of those sentences."""
    all_spans = work_table(spans(docs, text, span), "sentence-spans")
    # stored, so that the join has a shuffle of its own on either side: a span that
    # many documents share is then split over tasks
    repeated = work_table(
        all_spans.groupBy("span").agg(F.count("*").alias("found"), F.min("doc_id").alias("first_doc"))
        .where("found > 1").drop("found"),
        "repeated-spans",
    )
    matched = all_spans.join(repeated, "span").repartition("doc_id", "version")
    first_here = F.min("pos").over(Window.partitionBy("doc_id", "version", "span"))
    earlier_document = ~F.col("doc_id").eqNullSafe(F.col("first_doc"))
    later = matched.withColumn("first_here", first_here).where(earlier_document | (F.col("pos") > F.col("first_here")))
    runs = F.collect_set(F.struct("pos", "sentences"))
    covered = F.flatten(F.transform(runs, lambda r: F.sequence(r["pos"], r["pos"] + r["sentences"] - 1)))
    return later.groupBy("doc_id", "version").agg(F.array_distinct(covered).alias("removed"))


def _without(parts: Column, removed: Column, least: int) -> Column:
    """The joined ``parts`` but for the removed stretches of ``least`` bytes or more, and how many parts went."""
    def edited(at: Column) -> Column:
        firsts = F.filter(at, lambda p, i: ~F.get(at, i - 1).eqNullSafe(p - 1))
        lasts = F.filter(at, lambda p, i: ~F.get(at, i + 1).eqNullSafe(p + 1))
        stretches = F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))
        size = lambda s: F.octet_length(F.array_join(F.slice(parts, s["first"] + 1, s["last"] - s["first"] + 1), ""))
        long = F.filter(stretches, lambda s: size(s) >= least)
        return let(F.flatten(F.transform(long, lambda s: F.sequence(s["first"], s["last"]))), rest)

    def rest(gone: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), gone)
        return F.struct(F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "").alias("text"), F.size(gone).alias("removed"))

    return let(F.sort_array(removed), edited)


def drop_repeated_sentences(docs: DataFrame, text: str = "text", span: int = SPAN, least: int = MIN_PASSAGE) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_sentences``, their number."""
    edits = repeated_sentences(docs, text, span).select(
        F.col("doc_id").alias("edited_id"), F.col("version").alias("edited_version"), "removed"
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("version"))
    same = F.col("row.doc_id").eqNullSafe(F.col("edited_id")) & (F.col("version") == F.col("edited_version"))
    cut = F.when(F.col("removed").isNotNull(), let(_sentences(F.col(f"row.{text}")), lambda parts: _without(parts, F.col("removed"), least)))
    return rows.join(edits, same, "left").select("row", cut.alias("cut")).select(
        *[F.coalesce("cut.text", f"row.{text}").alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
          for c in docs.columns if c != "removed_sentences"],
        F.coalesce("cut.removed", F.lit(0)).alias("removed_sentences"),
    )
