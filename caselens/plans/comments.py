"""Conversation jobs: comment spines, running counters and thread views.

Comment bodies can be many kilobytes, so the counting runs on a narrow
projection (ids, times and the customer flag computed at the scan) and the
bodies are joined back once at the end, keyed by comment id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.functions.expressions import customer_flag, escalated_flag, in_range, is_true, safe_ratio
from caselens.operators.recent import recent_aggregates
from caselens.operators.running import (
    KeySplit,
    asof_aggregates,
    count_of,
    last_of,
    max_of,
    min_of,
    running_aggregates,
    sum_of,
)
from caselens.sources.tables import CaseTables

# Comment-date range of the conversation-level feature table (dates).
COMMENT_DATE_START = dt.date(2023, 1, 1)
COMMENT_DATE_END = dt.date(2023, 5, 31)
# Close-time range of the case-level feature table.
CLOSE_START = dt.datetime(2023, 6, 1)
CLOSE_END = dt.datetime(2023, 7, 31)

SPINE_COLUMNS = [
    "comment_id", "case_id", "created_at", "case_created_at", "case_closed_at", "comment_body",
    "customer_comment_boo", "n_comment", "n_customer_comment", "n_support_comment",
]


def distinct_comments(comments: DataFrame) -> DataFrame:
    """Collapse identical repeated comment rows (copies share their id)."""
    return comments.dropDuplicates(["id"])


def published(comments: DataFrame) -> DataFrame:
    return comments.where(is_true("is_published"))


def published_rows(comments: DataFrame) -> DataFrame:
    """Published comments without their bodies, flag precomputed; copies not yet collapsed."""
    return published(comments).select(
        "id", "parent_id", "created_at", "created_date",
        customer_flag("comment_body").alias("customer_comment_boo"),
    )


def narrow_published(comments: DataFrame) -> DataFrame:
    """Distinct published comments without their bodies, flag precomputed.

    Copies are equal in every column, so a whole-row distinct over these
    narrow columns collapses them with a hash aggregation (nothing to sort).
    """
    return published_rows(comments).dropDuplicates()


def published_ids(comments: DataFrame) -> DataFrame:
    """Distinct published comments for counting: the body is not even scanned."""
    return published(comments).select("id", "parent_id", "created_at").dropDuplicates()


def add_conversation_counters(df: DataFrame, key: str, split: KeySplit | None = None,
                              collapsed: bool = False) -> DataFrame:
    """Running total, customer and support comment counts per ``key``.

    Ties on ``created_at`` share their values (a RANGE frame).  Identical
    copies of a comment (same ``id``) count once; pass ``collapsed=True``
    when ``df`` holds each comment once already.
    """
    out = running_aggregates(
        df,
        [key],
        ["created_at"],
        [count_of("n_comment"), sum_of("n_customer_comment", F.col("customer_comment_boo").cast("long"))],
        frame="range",
        split=split,
        distinct_on=() if collapsed else ["id"],
    )
    return out.withColumn("n_support_comment", F.col("n_comment") - F.col("n_customer_comment"))


def counters_per_comment(comments: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Every published comment with a case, with counters over the case's whole thread."""
    pub = published_rows(comments).where(F.col("parent_id").isNotNull())
    counted = add_conversation_counters(pub, "parent_id", split)
    return counted.select(
        F.col("id").alias("comment_id"), F.col("parent_id").alias("case_id"), "created_at",
        "customer_comment_boo", "n_comment", "n_customer_comment", "n_support_comment",
    )


def comment_activity(comments: DataFrame, start=COMMENT_DATE_START, end=COMMENT_DATE_END,
                     split: KeySplit | None = None) -> DataFrame:
    """Published comments written in ``[start, end)`` with counters per case.

    Counters see only the kept comments, so they restart at ``start``.
    Comments without a case form one group.
    """
    counted, bodies = comment_activity_parts(comments, start, end, split)
    return attach_activity_bodies(counted, bodies).select(*ACTIVITY_COLUMNS)


ACTIVITY_COLUMNS = [
    "id", "parent_id", "created_at", "created_date", "comment_body", "is_published",
    "customer_comment_boo", "n_comment", "n_customer_comment", "n_support_comment",
]


def _same_plan_for_both_readers(comments: DataFrame) -> DataFrame:
    """Add an always-true condition on the comment id.

    The as-of blocks union spine rows with events that have no comment id;
    Spark derives ``id IS NOT NULL OR id IS NULL`` from that union and pushes
    it across the final body join into one reader of the shared shuffle
    only.  Stating it up front keeps both readers' plans equal, so the
    shuffle (and the scan of the bodies) is shared.
    """
    return comments.where(F.col("id").isNotNull() | F.col("id").isNull())


# Columns that identify a comment of the comment-date spine: never NULL,
# and shared by copies.
ACTIVITY_KEYS = ["id", "created_at"]


def comment_activity_parts(comments: DataFrame, start=COMMENT_DATE_START, end=COMMENT_DATE_END,
                           split: KeySplit | None = None) -> tuple[DataFrame, DataFrame]:
    """Counted narrow rows, and the comments with bodies to join back (``attach_activity_bodies``).

    The kept comments are collapsed by ``ACTIVITY_KEYS`` (map-side first, then
    one shuffle); the counters and the final body join both read that, so
    Spark writes it once and the comment table is scanned once.  The NULL
    checks repeat what the tables guarantee; they keep this plan identical
    for both readers.
    """
    kept = published(comments).where(in_range("created_date", start, end))
    kept = _same_plan_for_both_readers(kept.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()))
    # Copies collapse map-side first, so a comment repeated many times reaches
    # the shuffle once per task.  Everything but the keys sits in one struct,
    # so the collapse keeps one value per comment for both readers.
    record = F.struct("parent_id", "created_date", "comment_body").alias("_rec")
    shuffled = kept.select(*ACTIVITY_KEYS, record).dropDuplicates(ACTIVITY_KEYS)
    narrow = shuffled.select("id", F.col("_rec.parent_id").alias("parent_id"), "created_at",
                             customer_flag("_rec.comment_body").alias("customer_comment_boo"))
    counted = add_conversation_counters(narrow, "parent_id", split, collapsed=True)
    return counted, shuffled


def attach_activity_bodies(rows: DataFrame, bodies: DataFrame) -> DataFrame:
    """Join the body, ``parent_id``, ``created_date`` and ``is_published`` to rows keyed by ``ACTIVITY_KEYS``.

    The bodies are already partitioned by those keys, so only ``rows`` move.
    Every kept comment is published, so ``is_published`` is true.
    """
    keep = [c for c in rows.columns if c not in ("parent_id", "created_date")]
    return rows.select(*keep).join(bodies, ACTIVITY_KEYS).select(
        *keep, F.col("_rec.parent_id").alias("parent_id"), F.col("_rec.created_date").alias("created_date"),
        F.col("_rec.comment_body").alias("comment_body"), F.lit(True).alias("is_published"),
    )


def case_split(t: CaseTables) -> KeySplit:
    """Cut points for hot cases, measured on all their comments, defects and logged changes.

    Only ids and times are read, so a case that is busy in any of the tables is
    found without running the query that needs the split.
    """
    rows = t.comments.select(F.col("parent_id").alias("case_id"), "created_at")
    rows = rows.unionAll(t.defects.select("case_c", "created_at")).unionAll(t.history.select("case_id", "created_at"))
    return KeySplit.detect(rows, ["case_id"], "created_at")


def cases_closed_in(cases: DataFrame, start=CLOSE_START, end=CLOSE_END) -> DataFrame:
    """``case_id, case_created_at, case_closed_at, description`` of cases closed in range."""
    return cases.where(in_range("closed_at", start, end)).select(
        F.col("id").alias("case_id"),
        F.col("created_at").alias("case_created_at"),
        F.col("closed_at").alias("case_closed_at"),
        "description",
    )


# Columns that identify a comment of the close-date spine: never NULL, and
# shared by copies.  A comment belongs to one case, so the case columns
# follow from them.
COMMENT_KEYS = ["comment_id", "created_at"]
_CASE_COLUMNS = ["case_id", "case_created_at", "case_closed_at"]


@dataclass(frozen=True)
class CloseDateSpine:
    """The close-date spine without bodies, and the collapsed comments to join back.

    ``comments`` holds the selected comments, one row per ``COMMENT_KEYS``,
    with the body and case columns in one struct ``_rec``; ``openings`` the
    case descriptions of the opening rows, also keyed by ``COMMENT_KEYS``.
    A spine made with ``bodies=False`` has no bodies to join back.
    """

    rows: DataFrame
    comments: DataFrame
    openings: DataFrame | None = None

    def with_bodies(self, df: DataFrame | None = None) -> DataFrame:
        """Attach ``comment_body`` to spine rows (which keep their comment and case columns).

        The collapsed comments are already hash-partitioned by
        ``COMMENT_KEYS``, so this join moves only the spine rows and reads the
        shuffle the counters read from: the comment table is scanned once and
        its bodies are shuffled once.  A comment row takes its case columns
        from the comment record, an opening row keeps its own.
        """
        base = self.rows if df is None else df
        joined = base.join(self.comments, COMMENT_KEYS, "left")
        out = joined.select(
            *[F.col(n) for n in base.columns if n not in _CASE_COLUMNS],
            *[F.coalesce(F.col(f"_rec.{n}"), base[n]).alias(n) for n in _CASE_COLUMNS],
            F.col("_rec.comment_body").alias("_body"),
        )
        if self.openings is None:
            return out.withColumnRenamed("_body", "comment_body")
        # Same keys as the body join, so the rows are not shuffled again.
        out = out.join(self.openings, COMMENT_KEYS, "left")
        return out.withColumn("comment_body", F.coalesce(F.col("_body"), F.col("_description"))).drop(
            "_body", "_description"
        )


def _selected_comments(comments: DataFrame, selected: DataFrame, split: KeySplit | None = None,
                       bodies: bool = True) -> DataFrame:
    """Published comments of the selected cases with bodies and case times, copies collapsed.

    ``bodies=False`` keeps only the customer flag of each body, which takes far
    less memory while copies are combined.

    Copies collapse map-side first and then in one shuffle keyed by
    ``COMMENT_KEYS``.  Both the counters and the final body join read this
    one shuffle, so Spark writes it once and the comment table is scanned
    once.  The NULL checks repeat what the tables guarantee; they keep this
    plan identical for both readers.
    """
    present = published(comments).where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
    pub = _same_plan_for_both_readers(present).select(
        F.col("id").alias("comment_id"), F.col("parent_id").alias("case_id"), "created_at", "comment_body"
    )
    times = selected.where(F.col("case_created_at").isNotNull()).select("case_id", "case_created_at",
                                                                      "case_closed_at")
    text = "comment_body"
    if not bodies:
        text = "customer_comment_boo"
        pub = pub.withColumn(text, customer_flag("comment_body")).drop("comment_body")
    joined = (split or KeySplit(("case_id",))).renamed(["case_id"]).join(pub, times, "created_at", spread=not bodies)
    # One struct for everything but the keys: the collapse then keeps a
    # single value per comment, the same for both readers whichever of its
    # fields each one reads first.
    record = F.struct("case_id", text, "case_created_at", "case_closed_at").alias("_rec")
    return joined.select(*COMMENT_KEYS, record).dropDuplicates(COMMENT_KEYS)


def _closed_activity_rows(joined: DataFrame, split: KeySplit | None, bodies: bool = True) -> DataFrame:
    """Counters over the selected cases' published comments (copies already collapsed)."""
    flag = customer_flag("_rec.comment_body") if bodies else F.col("_rec.customer_comment_boo")
    narrow = joined.select(
        F.col("comment_id").alias("id"), F.col("_rec.case_id").alias("case_id"), "created_at",
        F.col("_rec.case_created_at").alias("case_created_at"), F.col("_rec.case_closed_at").alias("case_closed_at"),
        flag.alias("customer_comment_boo"),
    )
    counted = add_conversation_counters(narrow, "case_id", split, collapsed=True)
    return counted.select(
        F.col("id").alias("comment_id"), "case_id", "created_at", "case_created_at", "case_closed_at",
        "customer_comment_boo", "n_comment", "n_customer_comment", "n_support_comment",
    )


def _opening_rows(selected: DataFrame, cases_with_comments: DataFrame) -> DataFrame:
    chosen = selected.join(cases_with_comments, "case_id", "left_semi")
    return chosen.select(
        F.col("case_id").alias("comment_id"), "case_id",
        F.col("case_created_at").alias("created_at"), "case_created_at", "case_closed_at",
        F.col("description").alias("comment_body"),
        F.lit(1).alias("customer_comment_boo"),
        F.lit(0).cast("long").alias("n_comment"),
        F.lit(0).cast("long").alias("n_customer_comment"),
        F.lit(0).cast("long").alias("n_support_comment"),
    )


def close_date_spine(comments: DataFrame, cases: DataFrame, start=CLOSE_START, end=CLOSE_END,
                     split: KeySplit | None = None, bodies: bool = True) -> CloseDateSpine:
    """Published comments of cases closed in range, plus one opening row per case.

    A case gets an opening row when it has a published comment; that set is
    reduced to distinct case ids before it meets the selected cases.  Case
    and comment ids never coincide, so the union needs no de-duplication.
    """
    selected = cases_closed_in(cases, start, end)
    joined = _selected_comments(comments, selected, split, bodies)
    activity = _closed_activity_rows(joined, split, bodies)
    opening = _opening_rows(selected, cases_with_published(comments))
    rows = activity.unionByName(opening.drop("comment_body"))
    openings = opening.select(*COMMENT_KEYS, F.col("comment_body").alias("_description"))
    return CloseDateSpine(rows=rows, comments=joined, openings=openings)


def close_date_rows(comments: DataFrame, cases: DataFrame, start=CLOSE_START, end=CLOSE_END) -> DataFrame:
    """The rows of the close-date spine by ids and times alone, for results without bodies or counters."""
    selected = cases_closed_in(cases, start, end).drop("description")
    written = published_ids(comments).where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("comment_id"), F.col("parent_id").alias("case_id"), "created_at"
    )
    opened = selected.join(cases_with_published(comments), "case_id", "left_semi").select(
        F.col("case_id").alias("comment_id"), "case_id", F.col("case_created_at").alias("created_at"), "case_created_at", "case_closed_at"
    )
    known = selected.where(F.col("case_created_at").isNotNull())
    return written.join(known, "case_id").select(*opened.columns).unionByName(opened)


def closed_case_activity(comments: DataFrame, cases: DataFrame, start=CLOSE_START, end=CLOSE_END,
                         split: KeySplit | None = None) -> DataFrame:
    """Published comments of cases closed in range, counters over the whole thread."""
    selected = cases_closed_in(cases, start, end)
    joined = _selected_comments(comments, selected, split)
    spine = CloseDateSpine(rows=_closed_activity_rows(joined, split), comments=joined)
    return spine.with_bodies().select(*SPINE_COLUMNS)


def opening_comments(cases: DataFrame, comments: DataFrame, start=CLOSE_START, end=CLOSE_END) -> DataFrame:
    """Each selected case's description as a synthetic opening comment.

    Only cases with at least one published comment get one.
    """
    selected = cases_closed_in(cases, start, end)
    return _opening_rows(selected, cases_with_published(comments)).select(*SPINE_COLUMNS)


def cases_with_published(comments: DataFrame) -> DataFrame:
    """``case_id`` of every case with a published comment.

    Reduced to distinct ids before any join, combined map-side, so a long
    thread reaches the shuffle as one row per task.
    """
    return published(comments).where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("case_id")
    ).distinct()


def comment_spine(comments: DataFrame, cases: DataFrame, start=CLOSE_START, end=CLOSE_END,
                  split: KeySplit | None = None) -> DataFrame:
    spine = close_date_spine(comments, cases, start, end, split)
    return spine.with_bodies().select(*SPINE_COLUMNS)


def closed_case_view(cases: DataFrame) -> DataFrame:
    """``parent_id, case_created_at`` of closed cases, for joining comments."""
    return cases.where(is_true("is_closed")).select(
        F.col("id").alias("parent_id"), F.col("created_at").alias("case_created_at")
    )


def _customer_rows(comments: DataFrame, cases: DataFrame, start, end,
                   split: KeySplit | None) -> tuple[DataFrame, DataFrame]:
    """Counted customer rows on closed cases at or after opening, and the bodies to join back.

    "Its case is closed and was opened by then" is an as-of lookup of the
    case's opening among the case's own rows, so comments are never joined
    to their case by key; a long thread is split like any hot key.
    """
    if split is None:
        rows = comments.select(F.col("parent_id").alias("case_id"), "created_at")
        split = KeySplit.detect(rows, ["case_id"], "created_at")
    split = split.renamed(["parent_id"])
    counted, bodies = comment_activity_parts(comments, start, end, split)
    customer = counted.where(F.col("customer_comment_boo") == 1)
    openings = closed_case_view(cases).select("parent_id", F.col("case_created_at").alias("created_at"))
    seen = asof_aggregates(customer, openings, ["parent_id"], "created_at", [count_of("_opened")], split=split)
    return seen.where(F.col("_opened") > 0).drop("_opened"), bodies


def customer_comments(comments: DataFrame, cases: DataFrame, start=COMMENT_DATE_START,
                      end=COMMENT_DATE_END, split: KeySplit | None = None) -> DataFrame:
    """Customer-written rows of the comment-date spine on closed cases, not before opening."""
    rows, bodies = _customer_rows(comments, cases, start, end, split)
    return attach_activity_bodies(rows, bodies).select(
        "id", "parent_id", "created_at", "created_date", "comment_body", "customer_comment_boo",
        "n_comment", "n_customer_comment", "n_support_comment",
    )


def last_customer_comment(comments: DataFrame, cases: DataFrame, start=COMMENT_DATE_START,
                          end=COMMENT_DATE_END, split: KeySplit | None = None) -> DataFrame:
    """Newest customer comment per case; ties go to the greatest id.

    A grouped ``max`` of a struct combines map-side, so a huge thread never
    lands whole in one task.
    """
    cc, _ = _customer_rows(comments, cases, start, end, split)
    best = cc.groupBy("parent_id").agg(F.max(F.struct("created_at", "id", "n_customer_comment")).alias("m"))
    return best.select(
        "parent_id", F.col("m.id").alias("id"), F.col("m.created_at").alias("created_at"),
        F.col("m.n_customer_comment").alias("n_customer_comment"), F.lit(1).alias("n_seq"),
    )


def case_thread(comments: DataFrame, case_id: str) -> DataFrame:
    """All comments of one case, published or not, numbered in time order."""
    rows = distinct_comments(comments.where(F.col("parent_id") == F.lit(case_id))).select(
        "id", "created_at", "comment_body", "is_published"
    )
    numbered = running_aggregates(rows, [], ["created_at", "id"], [count_of("seq")])
    return numbered.withColumn("seq", F.col("seq").cast("int")).select(
        "id", "created_at", "comment_body", "is_published", "seq"
    )


def latest_comment_per_case(comments: DataFrame) -> DataFrame:
    """Newest published comment per case; ties go to the greatest id."""
    pub = published(comments).where(F.col("parent_id").isNotNull())  # copies do not change a maximum
    best = pub.groupBy("parent_id").agg(F.max(F.struct("created_at", "id", "comment_body")).alias("m"))
    return best.select(
        F.col("parent_id").alias("case_id"), F.col("m.id").alias("comment_id"),
        F.col("m.created_at").alias("created_at"), F.col("m.comment_body").alias("comment_body"),
    )


def comment_recency_rank(comments: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Number each case's published comments newest first (ties by id, descending)."""
    pub = published_rows(comments).where(F.col("parent_id").isNotNull())
    ranked = running_aggregates(pub, ["parent_id"], ["created_at", "id"], [count_of("recency_rank")],
                                descending=True, split=split, distinct_on=["id"])
    return ranked.select(
        F.col("id").alias("comment_id"), F.col("parent_id").alias("case_id"), "created_at",
        F.col("recency_rank").cast("int").alias("recency_rank"),
    )


def top_newest_comments(comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest published comments of all cases (ties by id, descending)."""
    pub = published_ids(comments)
    top = pub.orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(k)
    w = Window.orderBy(F.col("created_at").desc(), F.col("id").desc())
    return top.select(
        F.col("id").alias("comment_id"), F.col("parent_id").alias("case_id"), "created_at",
        F.row_number().over(w).alias("position"),
    )


def support_reply_delta(comments: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Support comments added since the case's previous comment."""
    pub = published_rows(comments).where(F.col("parent_id").isNotNull())
    counted = add_conversation_counters(pub, "parent_id", split)
    prev = running_aggregates(
        counted, ["parent_id"], ["created_at", "id"],
        [last_of("_prev", ["created_at", "id"], "n_support_comment")],
        include_current=False, split=split,
    )
    return prev.select(
        F.col("id").alias("comment_id"), F.col("parent_id").alias("case_id"), "created_at",
        "n_support_comment",
        (F.col("n_support_comment") - F.col("_prev.value")).alias("n_support_delta"),
    )


def comments_per_day(comments: DataFrame) -> DataFrame:
    """Daily published comments, split into customer and support comments."""
    pub = narrow_published(comments)
    return pub.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("n_comment"),
        F.sum(F.col("customer_comment_boo").cast("long")).alias("n_customer_comment"),
    ).withColumn("n_support_comment", F.col("n_comment") - F.col("n_customer_comment"))


def thread_lengths(comments: DataFrame) -> DataFrame:
    """``case_id, n_comment``: published comments per case."""
    pub = published_ids(comments).where(F.col("parent_id").isNotNull())
    return pub.groupBy(F.col("parent_id").alias("case_id")).agg(F.count(F.lit(1)).alias("n_comment"))


def longest_thread(comments: DataFrame) -> DataFrame:
    """Every case whose published-comment count equals the maximum."""
    lengths = thread_lengths(comments)
    top = lengths.agg(F.max("n_comment").alias("n_comment"))
    # One row: the broadcast is bounded.
    return lengths.join(F.broadcast(top), "n_comment", "left_semi").select("case_id", "n_comment")


THREAD_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_thread_length_quantiles(comments: DataFrame, probs=THREAD_QUANTILES,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of thread length (a mergeable sketch, rank error 1/accuracy)."""
    lengths = thread_lengths(comments)
    q = lengths.agg(F.percentile_approx(F.col("n_comment").cast("double"), list(probs), accuracy).alias("q"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("t")))
        .alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.t").cast("double").alias("thread_length"))


def first_support_response(comments: DataFrame, cases: DataFrame, split: KeySplit | None = None,
                           case_columns: tuple[Column, ...] = ()) -> DataFrame:
    """Per case: the first published support-written comment at or after opening, and the delay.

    A point-in-time feature that exists from the moment that reply is
    written.  Every case appears; without such a reply the reply columns are
    NULL.  Replies are first reduced to the earliest ``(time, id)`` per
    ``(case, time)``, combined map-side; a scan per case from its newest time
    down then carries the earliest reply back to the opening time.  No
    comment is joined to its case, and a long thread is split like any hot
    key.  ``case_columns`` (expressions over ``cases``) ride along on each
    case's row, so callers need not join the cases again.
    """
    case_open = cases.select(
        F.col("id").alias("case_id"), F.col("created_at").alias("case_created_at"),
        F.col("created_at").alias("_t"), *case_columns,
    )
    support = published_rows(comments).where(F.col("customer_comment_boo") == 0).select(
        F.col("parent_id").alias("case_id"), F.col("created_at").alias("_t"), "id"
    )
    first = asof_aggregates(case_open, support, ["case_id"], "_t",
                            [min_of("_f", F.struct(F.col("_t").alias("created_at"), "id"))],
                            split=split, after=True)
    extra = [c for c in case_open.columns if c not in ("case_id", "case_created_at", "_t")]
    return first.select(
        "case_id", "case_created_at", F.col("_f.id").alias("first_reply_id"),
        F.col("_f.created_at").alias("first_reply_at"),
        hours_between("case_created_at", "_f.created_at").alias("response_hours"), *extra,
    )


RESPONSE_QUANTILES = (0.5, 0.9)
THREAD_AT_CLOSE_QUANTILES = (0.5, 0.9, 0.99)


def thread_length_at_close_by_label(comments: DataFrame, cases: DataFrame, split: KeySplit | None = None,
                                    probs=THREAD_AT_CLOSE_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Per escalation label and close month: closed cases and approximate percentiles of thread length.

    Thread length is the number of published comments written by the close
    (``case_resolution_hours``), so the report shows whether long threads go
    with escalation before any feature table is trained.  Percentiles are a
    mergeable sketch per group (rank error at most ``1 / accuracy``); cases
    without a close time are left out.
    """
    closed = case_resolution_hours(comments, cases, split).where(F.col("case_closed_at").isNotNull())
    q = F.percentile_approx(F.col("n_comment_by_close").cast("double"), list(probs), accuracy)
    grouped = closed.groupBy("has_escalated_val", F.trunc("case_closed_at", "month").alias("close_month")).agg(
        F.count(F.lit(1)).alias("n_case"), F.avg("n_comment_by_close").alias("mean_comments"), q.alias("_q"),
    )
    return grouped.select(
        "has_escalated_val", "close_month", "n_case", "mean_comments",
        *[F.col("_q")[i].alias(f"p{round(p * 100)}_comments") for i, p in enumerate(probs)],
    )


def first_response_by_product_month(comments: DataFrame, cases: DataFrame, split: KeySplit | None = None,
                                    probs=RESPONSE_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Per product category and month of opening: cases, cases with a support reply, reply delays.

    Watches responsiveness next to the escalation rate.  The delays are
    approximate percentiles (a mergeable sketch per group, rank error at most
    ``1 / accuracy``), so a large product-month never gathers its values in
    one task.  Product and month ride along with each case's reply scan.
    """
    rows = first_support_response(comments, cases, split, (
        F.col("product_c").alias("product_category"), F.trunc("created_at", "month").alias("open_month"),
    ))
    q = F.percentile_approx("response_hours", list(probs), accuracy)
    grouped = rows.groupBy("product_category", "open_month").agg(
        F.count(F.lit(1)).alias("n_case"), F.count("response_hours").alias("n_replied"), q.alias("_q"),
    )
    return grouped.select(
        "product_category", "open_month", "n_case", "n_replied",
        F.try_divide(F.col("n_replied").cast("double"), F.col("n_case").cast("double")).alias("prop_replied"),
        *[F.col("_q")[i].alias(f"p{round(p * 100)}_response_hours") for i, p in enumerate(probs)],
    )


def hours_between(start: str, end: str) -> Column:
    """Hours from ``start`` to ``end``; wall-clock times, so no time zone applies."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(3_600_000_000.0)


def case_resolution_hours(comments: DataFrame, cases: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Per closed case: hours from opening to close, and published comments written by the close.

    Relates conversation length to escalation.  Comments are first counted
    per ``(case, time)``: copies share their id, case and time, so collapsing
    them there is exact, and the shuffle spreads a long thread over its
    times.  An as-of scan per case then sums those counts up to the close
    time, so no comment is joined to its case.  Without a close time both
    measures are NULL; a case without comments by then has 0.
    """
    closed = cases.where(is_true("is_closed")).select(
        F.col("id").alias("case_id"), "account_id",
        F.col("created_at").alias("case_created_at"), F.col("closed_at").alias("case_closed_at"),
        escalated_flag("has_escalated").alias("has_escalated_val"),
        F.col("closed_at").alias("_t"),
    )
    rows = published(comments).where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("case_id"), F.col("created_at").alias("_t"), "id"
    )
    # Copies collapse map-side before any shuffle; the count per (case, time)
    # then also serves the as-of step's own pre-aggregation.
    per_time = (rows.dropDuplicates(["case_id", "_t", "id"])
                .groupBy("case_id", "_t").agg(F.count(F.lit(1)).alias("_n")))
    counted = asof_aggregates(closed, per_time, ["case_id"], "_t", [sum_of("_by_close", "_n")], split=split)
    by_close = F.when(F.col("case_closed_at").isNotNull(), F.coalesce(F.col("_by_close"), F.lit(0).cast("long")))
    return counted.select(
        "case_id", "account_id", "case_created_at", "case_closed_at",
        hours_between("case_created_at", "case_closed_at").alias("resolution_hours"),
        by_close.alias("n_comment_by_close"), "has_escalated_val",
    )


def recent_activity_features(comments: DataFrame, defects: DataFrame) -> DataFrame:
    """For every published comment, what its case gained in the 30 days up to it, both ends included."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    written = narrow_published(comments).where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("comment_id"), F.col("parent_id").alias("case_id"), "created_at", "customer_comment_boo"
    )
    events = written.select(
        "case_id", "created_at", one.alias("_comment"), F.col("customer_comment_boo").cast("long").alias("_customer"), none.alias("_defect")
    ).unionByName(
        defects.select(F.col("case_c").alias("case_id"), "created_at", none.alias("_comment"), none.alias("_customer"), one.alias("_defect"), "bug_weight_c"),
        allowMissingColumns=True,
    )
    found = recent_aggregates(written.drop("customer_comment_boo"), events, ["case_id"], "created_at", [
        sum_of("n_comment_30d", "_comment"), sum_of("n_customer_comment_30d", "_customer"), sum_of("n_defect_30d", "_defect"),
        max_of("bug_weight_max_30d", "bug_weight_c"), sum_of("_weight", "bug_weight_c"), count_of("_weighed", "bug_weight_c"),
    ])
    return found.withColumn("bug_weight_avg_30d", safe_ratio("_weight", "_weighed")).drop("_weight", "_weighed")


def customer_reply_times(comments: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Per customer comment: support's first later comment on the case, and the hours until then."""
    written = narrow_published(comments).where(F.col("parent_id").isNotNull())
    rows = lambda customer, at: written.where(F.col("customer_comment_boo") == customer).select(
        F.col("id").alias("comment_id"), F.col("parent_id").alias("case_id"), "created_at", at.alias("_t")
    )
    # looked up one microsecond later: a comment at the very same time is no reply
    asked = rows(1, F.col("created_at") + F.expr("INTERVAL '0.000001' SECOND"))
    reply = min_of("_reply", F.struct("created_at", "comment_id"))
    found = asof_aggregates(asked, rows(0, F.col("created_at")), ["case_id"], "_t", [reply], split=split, after=True)
    return found.select(
        "comment_id", "case_id", "created_at", F.col("_reply.comment_id").alias("reply_id"),
        F.col("_reply.created_at").alias("replied_at"), hours_between("created_at", "_reply.created_at").alias("hours_to_reply"),
    )
