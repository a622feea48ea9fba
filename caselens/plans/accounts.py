"""Account escalation history and descriptive case profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions.expressions import escalated_flag, in_range, is_true, safe_ratio, whole_number
from caselens.functions.scales import PRIORITY_NARROW, PRIORITY_WIDE, encode
from caselens.operators.running import KeySplit, asof_aggregates, count_of, max_of, running_aggregates, sum_of
from caselens.plans.comments import COMMENT_DATE_END, COMMENT_DATE_START, published_ids

# Billing countries of the focus markets, spelled exactly as stored.
FOCUS_COUNTRIES = (
    "United States of America (the)",
    "Germany",
    "Brazil",
    "United Kingdom of Great Britain and Northern Ireland (the)",
    "Netherlands (the)",
    "Sweden",
    "India",
    "Australia",
    "Canada",
    "South Africa",
    "Denmark",
)


def closed_cases(cases: DataFrame, scale: dict[str, int] = PRIORITY_NARROW) -> DataFrame:
    """Closed cases with their label and numeric priority and severity."""
    return cases.where(is_true("is_closed")).select(
        F.col("id").alias("case_id"), "account_id",
        F.col("created_at").alias("case_created_at"), F.col("closed_at").alias("case_closed_at"),
        escalated_flag("has_escalated").alias("has_escalated_val"),
        encode("priority", scale).alias("priority_val"),
        whole_number("severity_c").alias("severity_val"),
    )


def _history_measures():
    return [
        count_of("n_case"),
        sum_of("n_escalated", F.col("has_escalated_val").cast("long")),
        sum_of("_ps", F.col("priority_val").cast("long")),
        count_of("_pn", "priority_val"),
        sum_of("_ss", F.col("severity_val").cast("long")),
        count_of("_sn", "severity_val"),
    ]


def account_running_history(cases: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Per closed case, its account's closed cases created at or before it.

    The case itself and its creation-time peers are included, so this leaks
    the case's own label; ``account_prior_history`` is the leak-free form.
    Cases without an account form one group.
    """
    closed = closed_cases(cases, PRIORITY_WIDE)
    run = running_aggregates(closed, ["account_id"], ["case_created_at"], _history_measures(),
                             frame="range", split=split)
    return run.select(
        "case_id", "account_id", "case_created_at", "has_escalated_val", "n_case", "n_escalated",
        safe_ratio("n_escalated", "n_case").alias("prop_escalated"),
        safe_ratio("_ps", "_pn").alias("avg_priority"),
        safe_ratio("_ss", "_sn").alias("avg_severity"),
        "case_closed_at",
    )


def prior_history(cases: DataFrame, scale: dict[str, int] = PRIORITY_NARROW,
                  split: KeySplit | None = None) -> DataFrame:
    """Per closed case x, the account's other closed cases with close time <= x's creation.

    Runs as one as-of scan per account: other cases enter at their close
    time, x looks up at its creation time.  A case that closed no later than
    it opened would see itself, so its own share is subtracted again.
    Returns ``case_id, account_id, case_created_at, case_closed_at,
    has_escalated_val`` and the measures ``n_case, n_escalated,
    prop_escalated, avg_priority, avg_severity``.
    """
    closed = closed_cases(cases, scale)
    events = closed.where(F.col("account_id").isNotNull() & F.col("case_closed_at").isNotNull()).select(
        "account_id", F.col("case_closed_at").alias("_t"), "has_escalated_val", "priority_val", "severity_val"
    )
    spine = closed.select(
        "case_id", "account_id", F.col("case_created_at").alias("_t"), "case_created_at", "case_closed_at",
        F.col("has_escalated_val").alias("_own_esc"), F.col("priority_val").alias("_own_p"),
        F.col("severity_val").alias("_own_s"),
    )
    found = asof_aggregates(spine, events, ["account_id"], "_t", _history_measures(), split=split)
    own = (F.col("account_id").isNotNull() & F.col("case_closed_at").isNotNull()
           & (F.col("case_closed_at") <= F.col("case_created_at")))

    def minus(total: str, mine) -> F.Column:
        return F.coalesce(F.col(total), F.lit(0)) - F.when(own, mine).otherwise(F.lit(0))

    n_case = minus("n_case", F.lit(1))
    n_esc = minus("n_escalated", F.col("_own_esc"))
    p_sum = minus("_ps", F.coalesce(F.col("_own_p"), F.lit(0)))
    p_n = minus("_pn", F.when(F.col("_own_p").isNotNull(), 1).otherwise(0))
    s_sum = minus("_ss", F.coalesce(F.col("_own_s"), F.lit(0)))
    s_n = minus("_sn", F.when(F.col("_own_s").isNotNull(), 1).otherwise(0))
    any_prior = n_case > 0
    return found.select(
        "case_id", "account_id", "case_created_at", "case_closed_at",
        F.col("_own_esc").alias("has_escalated_val"),
        n_case.cast("long").alias("n_case"),
        F.when(any_prior, n_esc).cast("long").alias("n_escalated"),
        F.when(any_prior, safe_ratio(n_esc, n_case)).alias("prop_escalated"),
        F.when(any_prior, safe_ratio(p_sum, p_n)).alias("avg_priority"),
        F.when(any_prior, safe_ratio(s_sum, s_n)).alias("avg_severity"),
    )


def account_prior_history(cases: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Leak-free account history per closed case, narrow priority scale."""
    h = prior_history(cases, PRIORITY_NARROW, split)
    return h.select(
        "case_id", "n_case", "n_escalated", "prop_escalated",
        F.col("avg_priority").alias("account_avg_priority_up_to_case"),
        F.col("avg_severity").alias("account_avg_severity_up_to_case"),
    )


def account_prior_history_literal(cases: DataFrame) -> DataFrame:
    """Each closed case matched only to itself when it closed no later than it opened."""
    closed = closed_cases(cases, PRIORITY_NARROW)
    hit = F.col("case_closed_at").isNotNull() & (F.col("case_closed_at") <= F.col("case_created_at"))
    return closed.select(
        "case_id",
        F.when(hit, 1).otherwise(0).cast("long").alias("n_case"),
        F.when(hit, F.col("has_escalated_val")).cast("long").alias("n_escalated"),
        F.when(hit, F.col("has_escalated_val").cast("double")).alias("prop_escalated"),
        F.when(hit, F.col("priority_val").cast("double")).alias("account_avg_priority_up_to_case"),
        F.when(hit, F.col("severity_val").cast("double")).alias("account_avg_severity_up_to_case"),
    )


def account_open_case_load(cases: DataFrame, escalations: DataFrame, split: KeySplit | None = None) -> DataFrame:
    """Per case, the account's other open cases when it was opened, those of them escalated, and the account's peak so far.

    ``escalations`` has ``case_id`` and ``first_escalated_at``. Each case counts
    one more from its opening and one less from its close. Changes are summed per
    account and time, so a running sum gives the open cases at every moment and a
    running maximum over it the peak: no pair of cases is ever formed. A case
    without an account stands alone.
    """
    timed = cases.join(escalations, cases["id"] == escalations["case_id"], "left").select(
        F.col("id").alias("case_id"), "account_id", "created_at", F.when(F.col("is_closed"), F.col("closed_at")).alias("_end"),
        (~F.col("is_closed") | F.coalesce(F.col("closed_at") > F.col("created_at"), F.lit(False))).alias("_ever"), "first_escalated_at",
    )
    escalated = F.greatest("created_at", "first_escalated_at")  # when it was first both open and escalated
    met = F.col("_ever") & F.col("first_escalated_at").isNotNull() & (F.col("_end").isNull() | (escalated < F.col("_end")))
    change = lambda when, time, n, n_escalated: F.when(when, F.struct(
        time.alias("_t"), F.lit(n).cast("long").alias("_n"), F.lit(n_escalated).cast("long").alias("_n_escalated")))
    changes = timed.where(F.col("account_id").isNotNull()).select("account_id", F.inline(F.array_compact(F.array(
        change(F.lit(True), F.col("created_at"), 0, 0),  # so that every opening has a row
        change(F.col("_ever"), F.col("created_at"), 1, 0), change(F.col("_ever") & F.col("_end").isNotNull(), F.col("_end"), -1, 0),
        change(met, escalated, 0, 1), change(met & F.col("_end").isNotNull(), F.col("_end"), 0, -1),
    ))))
    if split is None:
        split = KeySplit.detect(changes.select("account_id", "_t"), ["account_id"], "_t")
    moments = changes.groupBy("account_id", "_t").agg(F.sum("_n").alias("_n"), F.sum("_n_escalated").alias("_n_escalated"))
    held = running_aggregates(moments, ["account_id"], ["_t"], [sum_of("_open", "_n"), sum_of("_open_escalated", "_n_escalated")], split=split)
    peaks = running_aggregates(held, ["account_id"], ["_t"], [max_of("_peak", "_open")], split=split).select(
        "account_id", F.col("_t").alias("created_at"), "_open", "_open_escalated", "_peak"
    )
    own = F.col("_ever").cast("long")
    own_escalated = (F.col("_ever") & F.coalesce(F.col("first_escalated_at") <= F.col("created_at"), F.lit(False))).cast("long")
    return timed.join(peaks, ["account_id", "created_at"], "left").select(
        "case_id", "account_id", "created_at", (F.coalesce("_open", own) - own).alias("n_open"),
        (F.coalesce("_open_escalated", own_escalated) - own_escalated).alias("n_open_escalated"),
        F.coalesce("_peak", own).alias("n_open_peak"),
    )


def account_case_stats(cases: DataFrame) -> DataFrame:
    """Closed-case count, escalations, rate and mean priority/severity per account."""
    closed = closed_cases(cases, PRIORITY_NARROW)
    return closed.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_case"),
        F.sum(F.col("has_escalated_val").cast("long")).alias("n_escalated"),
        F.avg("priority_val").alias("avg_priority"),
        F.avg("severity_val").alias("avg_severity"),
    ).select(
        "account_id", "n_case", "n_escalated", safe_ratio("n_escalated", "n_case").alias("prop_escalated"),
        "avg_priority", "avg_severity",
    )


PROFILE_COLUMNS = [
    "case_id", "has_escalated_val", "case_created_at", "case_closed_at", "subject", "case_number",
    "product_category", "priority", "priority_val", "severity", "account_name", "account_country",
    "account_country_code", "account_id",
]


def case_profile(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    """One descriptive row per closed case, with its account's name and country."""
    closed = cases.where(is_true("is_closed")).select(
        F.col("id").alias("case_id"),
        escalated_flag("has_escalated").alias("has_escalated_val"),
        F.col("created_at").alias("case_created_at"), F.col("closed_at").alias("case_closed_at"),
        "subject", "case_number", F.col("product_c").alias("product_category"), "priority",
        encode("priority", PRIORITY_NARROW).alias("priority_val"),
        F.col("severity_c").alias("severity"), "account_id",
    )
    acc = accounts.select(
        F.col("id").alias("account_id"), F.col("name").alias("account_name"),
        F.col("billing_country").alias("account_country"),
        F.col("billing_country_code").alias("account_country_code"),
    )
    return closed.join(acc, "account_id", "left").select(*PROFILE_COLUMNS)


PROFILE_AT_COMMENT = [
    "has_escalated_val", "subject", "case_number", "product_category", "account_id", "account_name",
    "account_country", "account_country_code",
]


def add_profile(spine: DataFrame, profile: DataFrame) -> DataFrame:
    """Attach label and descriptive columns of the spine row's case (no time condition)."""
    return spine.join(profile.select("case_id", *PROFILE_AT_COMMENT), "case_id", "left")


def cases_by_country(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    return case_profile(cases, accounts).groupBy("account_country").agg(F.count(F.lit(1)).alias("n_case"))


def in_focus_countries(df: DataFrame, countries=FOCUS_COUNTRIES) -> DataFrame:
    return df.where(F.col("account_country").isin(list(countries)))


def cases_in_focus_countries(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    return in_focus_countries(case_profile(cases, accounts))


HISTORY_AT_COMMENT = [
    "id", "parent_id", "created_at", "has_escalated_val", "n_escalated", "n_case", "prop_escalated",
    "avg_priority", "avg_severity", "account_id", "case_analyze_close_at",
]


def attach_case_history(activity: DataFrame, history: DataFrame) -> DataFrame:
    """Join per-case account history to comments, only from the case's creation on."""
    h = history.select(
        F.col("case_id").alias("_cid"), F.col("case_created_at").alias("_copen"),
        "has_escalated_val", "n_escalated", "n_case", "prop_escalated", "avg_priority", "avg_severity",
        "account_id", F.col("case_closed_at").alias("case_analyze_close_at"),
    )
    cond = (activity["parent_id"] == h["_cid"]) & (activity["created_at"] >= h["_copen"])
    return activity.join(h, cond, "left").drop("_cid", "_copen")


def account_history_at_comment(comments: DataFrame, cases: DataFrame, start=COMMENT_DATE_START,
                               end=COMMENT_DATE_END) -> DataFrame:
    act = published_ids(comments.where(in_range("created_date", start, end)))
    return attach_case_history(act, account_running_history(cases)).select(*HISTORY_AT_COMMENT)


def account_history_at_comment_intended(comments: DataFrame, cases: DataFrame, start=COMMENT_DATE_START,
                                        end=COMMENT_DATE_END) -> DataFrame:
    act = published_ids(comments.where(in_range("created_date", start, end)))
    return attach_case_history(act, prior_history(cases, PRIORITY_WIDE)).select(*HISTORY_AT_COMMENT)


def escalation_rate_by_product(cases: DataFrame) -> DataFrame:
    """Per product category and close month: closed cases, escalations and their rate.

    Watches the label's drift across products and months.  Closed cases
    without a close time form the NULL month; NULL categories form one group.
    """
    closed = cases.where(is_true("is_closed")).select(
        F.col("product_c").alias("product_category"),
        F.trunc("closed_at", "month").alias("close_month"),
        escalated_flag("has_escalated").cast("long").alias("_esc"),
    )
    return closed.groupBy("product_category", "close_month").agg(
        F.count(F.lit(1)).alias("n_case"), F.sum("_esc").alias("n_escalated"),
    ).select("product_category", "close_month", "n_case", "n_escalated",
             safe_ratio("n_escalated", "n_case").alias("prop_escalated"))
