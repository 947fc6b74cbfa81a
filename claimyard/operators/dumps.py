"""Parse and validate outgoing claim dumps: one JSON document per line, mixed with banners and other text.

``parse_dumps`` assigns every line an ``outcome``. Each check applies only to lines whose outcome is still 'claim' and
rejects a line by setting its own outcome, so checks can be chained in one pass without dropping any lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.documents import parse_document, service_line_total
from claimyard.functions.expressions import nested_literal, alias_columns
from claimyard.functions.text import null_to_empty
from claimyard.operators.documents import with_column_evaluated_once, with_fields
from claimyard.operators.joins import lookup
from claimyard.operators.key_sets import with_membership_flag
from claimyard.operators.ranking import add_row_numbers
from claimyard.partitioning import repartition_if_needed

LINE_KEY = ("file_name", "line_no")

# Keys that must be present before a claim can be sent; their values may be null.
REQUIRED_KEYS = (
    "billing_provider_taxid",
    "claim_type",
    "cust_id",
    "pat_acct",
    "patient_city",
    "total_charges",
)

# Maps each audit summary column to its source document key, or to None if the column is computed.
DIGEST_FIELDS = {
    "pending_info": None,
    "tax_id": "billing_provider_taxid",
    "inst_prof": "claim_type",
    "cust_id": "cust_id",
    "pat_acct": "pat_acct",
    "claim_num": "vx_carrier_claim_number",
    "pm_sk": "vx_pm_sk",
    "insurance_name": "vx_carrier_name",
    "pat_city": "patient_city",
    "facility": "facility",
    "total_charges": "total_charges",
    "sum_svc_lines": None,
    "holding_flag": "holding_flag",
    "reject_flag": "reject_flag",
    "carrier_lob": "vx_carrier_lob",
}


def parse_dumps(lines: DataFrame) -> DataFrame:
    """Add each line's parsed ``document``, its identifier fields and its ``outcome``.

    The outcome is 'claim', 'malformed', or 'skipped' if the line does not start with an opening brace after at most
    six whitespace characters.
    """
    line = F.col("line")
    looks_like_json = line.substr(1, 7).rlike(r"\A\s*\{")
    outcome = (
        F.when(F.isnotnull("document"), "claim")
        .when(looks_like_json, "malformed")
        .otherwise("skipped")
    )
    parsed_df = with_column_evaluated_once(
        repartition_if_needed(lines),
        "document",
        F.when(looks_like_json, parse_document(line)),
    )
    return with_fields(parsed_df, "vx_pm_sk", "cust_id", "pat_acct").withColumn(
        "outcome", outcome
    )


def filter_passed(checked: DataFrame) -> DataFrame:
    """Return the claims that passed every check."""
    return checked.filter("outcome = 'claim'")


def filter_rejected(checked: DataFrame) -> DataFrame:
    """Return the raw lines of rejected and malformed claims, with their outcome and ``missing_keys`` if present."""
    reason_cols = [
        name for name in ("outcome", "missing_keys") if name in checked.columns
    ]
    return checked.filter("outcome NOT IN ('claim', 'skipped')").select(
        *LINE_KEY, *reason_cols, "line"
    )


def _mark_rejected(checked: DataFrame, reason: Column) -> DataFrame:
    outcome = F.col("outcome")
    return checked.withColumn(
        "outcome", F.ifnull(F.when(outcome == "claim", reason), outcome)
    )


def check_unresolved(checked: DataFrame, flagged_keys: DataFrame) -> DataFrame:
    """Reject claims that have no ``vx_pm_sk`` ('no_key') or are flagged in the work logs ('unresolved')."""
    with_flag_df = with_membership_flag(checked, "vx_pm_sk", flagged_keys, "flagged")
    return _mark_rejected(
        with_flag_df,
        F.when(F.isnull("vx_pm_sk"), "no_key").when(F.col("flagged"), "unresolved"),
    ).drop("flagged")


def check_loss_dates(checked: DataFrame) -> DataFrame:
    """Reject claims whose first service date precedes the loss date ('violation') or that lack either ('incomplete').

    Adds ``loss_date`` and ``first_service_date``, which are compared as strings.
    """
    document = F.col("document")
    loss_date = document["vx_date_of_loss"]
    service_date = F.ifnull(
        document["LX01_service_date"], document["LX001_service_date"]
    )
    with_dates_df = checked.withColumns(
        {"loss_date": loss_date, "first_service_date": service_date}
    )
    return _mark_rejected(
        with_dates_df,
        F.when(loss_date.isNull() | service_date.isNull(), "incomplete").when(
            loss_date > service_date, "violation"
        ),
    )


def check_required_keys(checked: DataFrame) -> DataFrame:
    """Reject claims that lack any of ``REQUIRED_KEYS`` ('missing_field'), and list those keys in ``missing_keys``."""
    missing_keys = F.filter(
        nested_literal(REQUIRED_KEYS, "array<string>"),
        lambda key: ~F.map_contains_key("document", key),
    )
    with_missing_df = checked.withColumn("missing_keys", missing_keys)
    return _mark_rejected(
        with_missing_df, F.when(F.size("missing_keys") > 0, "missing_field")
    )


def with_audit_summary(checked: DataFrame) -> DataFrame:
    """Add ``digest``, a struct of the fields that staff review before a claim is sent, with '' for missing values."""
    document = F.col("document")
    hold_reason = document["holding_info"]
    computed_columns = {
        "pending_info": null_to_empty(
            F.when(hold_reason == "", document["reject_info"]).otherwise(hold_reason)
        ),
        "sum_svc_lines": service_line_total(document),
    }
    columns = {
        name: (
            F.expr(f"ifnull(document['{key}'], '')") if key else computed_columns[name]
        )
        for name, key in DIGEST_FIELDS.items()
    }
    return checked.withColumn("digest", F.struct(*alias_columns(columns)))


def select_audit_summaries(checked: DataFrame) -> DataFrame:
    """Return the flattened audit summaries of the claims that passed."""
    return filter_passed(checked).select(*LINE_KEY, "digest.*")


def screen_loss_dates(lines: DataFrame) -> DataFrame:
    """Run only the loss-date check, returning every line with its outcome and the violation report's fields."""
    return with_fields(check_loss_dates(parse_dumps(lines)), "service_date").drop(
        "document"
    )


def select_validated_claims(validated_lines: DataFrame) -> DataFrame:
    """Return the claims among the validated lines, with outcome 'kept', 'violation' or 'incomplete'."""
    claims = validated_lines.filter("outcome NOT IN ('skipped', 'malformed')")
    return claims.replace("claim", "kept", "outcome")


def build_violation_report(claims: DataFrame) -> DataFrame:
    """Build one report line per violation in the validated claims, numbered lexicographically within each dump file."""
    report_fields = (
        null_to_empty(F.col("cust_id")),
        null_to_empty(F.col("pat_acct")),
        "loss_date",
        "first_service_date",
    )
    customer_date = null_to_empty(F.concat(F.lit("cust dos "), "service_date"))
    report_line = F.format_string(
        "%s|%s|vx dol %s -> %s LX01 dos|%s", *report_fields, customer_date
    )
    violations_df = claims.filter("outcome = 'violation'").select(
        *LINE_KEY, report_line.alias("report_line")
    )
    numbered_df = add_row_numbers(
        violations_df, ["file_name"], ["report_line", "line_no"], "report_no"
    )
    claim_counts = claims.groupBy("file_name").agg(F.count("*").alias("file_claims"))
    return lookup(numbered_df, claim_counts, ["file_name"]).select(
        *LINE_KEY, "report_no", "report_line", "file_claims"
    )
