"""Payer responses (277 status messages and 835 remittances) and the payments posted against them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.codes import claim_class, remittance_fields
from claimyard.functions.documents import parse_document
from claimyard.functions.expressions import nested_literal, to_yn_flag
from claimyard.functions.money import MONEY_TYPE, format_dollars, round_to_dollars
from claimyard.functions.text import ReplacementRules, contains_any, concat_ordered
from claimyard.operators.joins import having, lookup
from claimyard.operators.key_sets import build_key_bitmap, with_membership_flag
from claimyard.operators.ranking import get_max_per_group, get_latest_per_group
from claimyard.partitioning import repartition_if_needed
from claimyard.session import materialize
from claimyard.sources.lists import LookupLists
from claimyard.sources.warehouse import ACCOUNT_KEY

ACCOUNT_INSURER_KEY = (*ACCOUNT_KEY, "insurance_name")

# Remittance code indicating that the payer has already paid the claim.
ALREADY_PAID_CODE = "835-B13"

WIDE_SEPARATOR = ";  "
NARROW_SEPARATOR = "; "

REPORT_COLUMNS = (
    "cust_id",
    "pat_acct",
    "charges",
    "x12_response",
    "claim_adj_seg",
    "remit_check_num",
    "remit_payment",
    "tot_trans_amt",
    "trans_meet_payment",
    "latest_response",
    "latest_cust_trans",
    "trans_after_response",
    "remit_carrier",
    "trans_carrier",
)

# A theta sketch with 2^14 entries is exact up to that many accounts and has a 0.8% standard error above that.
_HLL_LG_CONFIG_K = 14

_IDS_PER_CHUNK = 50_000


@dataclass(frozen=True)
class ResponseRules:
    """Rules that identify actionable responses. Responses from ``ignored_channel`` never match.

    ``notes`` holds (code, exact note) pairs; ``phrases`` holds (code, case-insensitive substring) pairs.
    """

    notes: ReplacementRules
    phrases: ReplacementRules
    ignored_channel: str

    @classmethod
    def from_lists(cls, lists: LookupLists, ignored_channel: str) -> ResponseRules:
        """Load the rules from the 'response_equals' and 'response_contains' lookup lists."""
        return cls(
            lists.rules("response_equals"),
            lists.rules("response_contains"),
            ignored_channel,
        )

    @property
    def codes(self) -> list[str]:
        """The sorted, distinct codes that have a rule."""
        return sorted({code for code, _ in [*self.notes, *self.phrases]})


def filter_actionable(responses: DataFrame, rules: ResponseRules) -> DataFrame:
    """Return the responses that match a rule. A plain filter allows predicate pushdown and works on streams."""
    code, note = F.col("code"), F.col("note")

    def get_texts_for_code(pairs: ReplacementRules) -> Column:
        texts_by_code = {rule_code: [] for rule_code in rules.codes}
        for rule_code, text in pairs:
            texts_by_code[rule_code].append(text)
        return nested_literal(texts_by_code, "map<string,array<string>>")[code]

    phrases = get_texts_for_code(
        [(rule_code, phrase.lower()) for rule_code, phrase in rules.phrases]
    )
    matches_rule = F.array_contains(
        get_texts_for_code(rules.notes), note
    ) | contains_any(note, phrases)
    is_allowed_channel = ~F.col("response_from").eqNullSafe(rules.ignored_channel)
    return responses.filter(
        is_allowed_channel & code.isin(rules.codes) & matches_rule
    ).drop("response_from")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest responses for each account and insurer, keeping ties and duplicates."""
    return get_latest_per_group(responses, ACCOUNT_INSURER_KEY, "created_at")


def match_any_latest_timestamp(responses: DataFrame) -> DataFrame:
    """Return responses whose timestamp equals the latest in any account and insurer group of the same customer.

    ``stale`` flags the responses that are older than the latest in their own group.
    """
    max_timestamps = get_max_per_group(responses, ACCOUNT_INSURER_KEY, "created_at")
    join_keys = ["cust_id", "created_at"]
    matched = having(
        responses.filter("created_at IS NOT NULL"),
        max_timestamps.select(join_keys).distinct(),
        join_keys,
        nulls_match=True,
    )
    with_group_max = lookup(
        matched,
        max_timestamps.withColumnRenamed("created_at", "own_latest"),
        ACCOUNT_INSURER_KEY,
        nulls_match=True,
    )
    return with_group_max.withColumn(
        "stale", F.col("created_at") < F.col("own_latest")
    ).drop("own_latest")


def _concat_distinct(values: Column | str, separator: str) -> Column:
    """Aggregate the sorted distinct values into a string, or null if none. Deduplicates before the shuffle."""
    return F.when(
        F.count(values) > 0,
        F.array_join(F.sort_array(F.collect_set(values)), separator),
    )


def summarize_latest_responses(
    latest_responses: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per account and insurer with the date, charge, codes and notes of its latest responses."""
    return latest_responses.groupBy(*ACCOUNT_INSURER_KEY).agg(
        F.max("created_at").cast("date").alias("response_date"),
        *extra_aggs,
        round_to_dollars(F.max("charges")).alias("claim_charge"),
        _concat_distinct("code", WIDE_SEPARATOR).alias("x12_response"),
        _concat_distinct("note", WIDE_SEPARATOR).alias("user_note"),
    )


def with_claim_class(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Add the billing record's party (``fp_tp``) and claim class (``inst_prof``); both are null if no record matches.

    Only records whose key shares its last seven digits with a response's key are parsed. This prefilter uses a small
    bitmap, so unlike a semi-join it never shuffles documents.
    """
    responses = materialize(responses, "responses")
    key_suffix = F.lpad(F.pmod("pm_sk", F.lit(10**7)).cast("string"), 7, "0")
    suffix_bitmap = build_key_bitmap(
        responses.filter("pm_sk IS NOT NULL").select(key_suffix.alias("ending")),
        "ending",
    )
    candidates = with_membership_flag(
        repartition_if_needed(records).withColumn("ending", key_suffix),
        "ending",
        suffix_bitmap,
        "needed",
    ).filter("needed")
    inst_prof = claim_class(parse_document(F.col("content"))["claim_type"]).alias(
        "inst_prof"
    )
    claim_classes = candidates.select(
        "pm_sk", "cust_id", F.col("claim_type").alias("fp_tp"), inst_prof
    )
    return responses.join(claim_classes, ["pm_sk", "cust_id"], "left")


def action_list(
    latest_responses: DataFrame, records: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the staff action list: one row per account and insurer with its claims, claim class and customer."""
    claim_aggs = [
        _concat_distinct("claim_num", WIDE_SEPARATOR).alias("claim_num"),
        _concat_distinct(F.col("pm_sk").cast("string"), NARROW_SEPARATOR).alias(
            "pm_sk"
        ),
        _concat_distinct("inst_prof", NARROW_SEPARATOR).alias("inst_prof"),
        _concat_distinct("fp_tp", NARROW_SEPARATOR).alias("fp_tp"),
    ]
    summary = summarize_latest_responses(
        with_claim_class(latest_responses, records), claim_aggs
    )
    leading_cols = [*ACCOUNT_INSURER_KEY, "response_date", "master_id", "cust_name"]
    return summary.join(customers, "cust_id", "left").select(
        *leading_cols, *summary.drop(*leading_cols).columns
    )


def exclude_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Keep payments whose ``duplicate_payment`` flag is false; rows with a null flag are dropped too."""
    return payments.filter("duplicate_payment = false")


def aggregate_payments_by_insurer(payments: DataFrame) -> DataFrame:
    """Roll up non-duplicate payments per account and insurer, with the latest date and a ``postings`` count.

    Summarizing the result gives the same totals and latest dates, but keeps payment lists short for large accounts.
    """
    return (
        exclude_duplicate_payments(payments)
        .groupBy(*ACCOUNT_INSURER_KEY, "duplicate_payment")
        .agg(
            F.count("*").alias("postings"),
            F.max("trans_id").alias("trans_id"),
            F.max("charges").alias("charges"),
            F.sum("trans_amt").cast(MONEY_TYPE).alias("trans_amt"),
            F.max("trans_date").alias("trans_date"),
        )
    )


def compute_payment_totals(payments: DataFrame) -> DataFrame:
    """Compute each account's charge, total paid, and first and last payment dates, in constant memory per account."""
    return (
        exclude_duplicate_payments(payments)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            round_to_dollars(F.max("charges")).alias("charges"),
            round_to_dollars(F.sum("trans_amt")).alias("tot_trans_amt"),
            F.min("trans_date").alias("earliest_cust_trans"),
            F.max("trans_date").alias("latest_cust_trans"),
        )
    )


def build_payment_lists(payments: DataFrame) -> DataFrame:
    """Build each account's ``trans_carrier``, a list of 'insurer -- $amount' entries ordered by date and id.

    Uses a two-stage aggregation to handle skew. Payments are first sorted and concatenated per day and id range, which
    spreads a large account across many tasks; the final stage only concatenates those chunks into a single value.
    """
    entry = F.concat_ws(
        "", "insurance_name", F.lit(" -- "), format_dollars(F.col("trans_amt"))
    )
    chunks = (
        exclude_duplicate_payments(payments)
        .groupBy(
            *ACCOUNT_KEY,
            "trans_date",
            F.expr(f"trans_id div {_IDS_PER_CHUNK} AS piece"),
        )
        .agg(concat_ordered(entry, WIDE_SEPARATOR, "trans_id").alias("items"))
    )
    payment_list = concat_ordered(
        F.col("items"), WIDE_SEPARATOR, F.isnull("trans_date"), "trans_date", "piece"
    )
    return chunks.groupBy(*ACCOUNT_KEY).agg(payment_list.alias("trans_carrier"))


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Join each account's payment totals with its payment list."""
    return lookup(
        compute_payment_totals(payments),
        build_payment_lists(payments),
        ACCOUNT_KEY,
        nulls_match=True,
    )


def filter_already_paid(summaries: DataFrame) -> DataFrame:
    """Return the summaries in which the insurer reports the claim as already paid."""
    return summaries.filter(F.col("x12_response").contains(ALREADY_PAID_CODE))


def compare_with_payments(summaries: DataFrame, account_totals: DataFrame) -> DataFrame:
    """Compare each 'already paid' summary with the account-level ``tot_trans_amt`` and ``latest_cust_trans``."""
    already_paid = (
        filter_already_paid(summaries)
        .withColumns(remittance_fields(F.col("user_note")))
        .drop("user_note")
    )
    renames = {
        "claim_charge": "charges",
        "response_date": "latest_response",
        "insurance_name": "remit_carrier",
    }
    return lookup(
        already_paid.withColumnsRenamed(renames), account_totals, ACCOUNT_KEY
    ).withColumns(
        {
            "trans_meet_payment": to_yn_flag(
                F.col("remit_payment") <= F.col("tot_trans_amt")
            ),
            "trans_after_response": to_yn_flag(
                F.col("latest_cust_trans") > F.col("latest_response")
            ),
        }
    )


def reconcile(summaries: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the remittance report. Payment lists are built separately from totals, and only for reported accounts."""
    report_payments = having(
        payments,
        filter_already_paid(summaries).select(*ACCOUNT_KEY).distinct(),
        ACCOUNT_KEY,
    )
    comparison = compare_with_payments(
        summaries, compute_payment_totals(payments).drop("charges")
    )
    return lookup(comparison, build_payment_lists(report_payments), ACCOUNT_KEY).select(
        *REPORT_COLUMNS
    )


def estimate_distinct_accounts(responses: DataFrame) -> DataFrame:
    """Count responses and estimate distinct accounts per code and month, with an 'all' rollup per code.

    The rollup merges the monthly theta sketches, which are unaffected by row order and duplicates.
    """
    account_key = F.concat_ws("|", F.col("cust_id").cast("string"), "pat_acct")
    monthly_sketches = (
        responses.filter(
            "cust_id IS NOT NULL AND pat_acct IS NOT NULL AND created_at IS NOT NULL"
        )
        .groupBy("code", F.date_format("created_at", "yyyy-MM").alias("month"))
        .agg(
            F.count("*").alias("responses"),
            F.theta_sketch_agg(account_key, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    estimates = monthly_sketches.groupingSets(
        [["code", "month"], ["code"]], "code", "month"
    ).agg(
        F.sum("responses").alias("responses"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _HLL_LG_CONFIG_K)).alias(
            "accounts"
        ),
    )
    return estimates.selectExpr(
        "code", "coalesce(month, 'all') AS period", "responses", "accounts"
    )
