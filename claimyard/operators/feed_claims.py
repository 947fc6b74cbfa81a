"""Transform feed records into claim documents.

The expressions in this module read a record's ``cells`` array. Repeating columns are accessed through index arrays,
which keeps the query plan small even though a record has about 300 of them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions import dates
from claimyard.functions.codes import split_bill_type
from claimyard.functions.documents import serialize_document
from claimyard.functions.expressions import (
    nested_literal,
    let,
    build_map,
    alias_columns,
)
from claimyard.functions.money import (
    MONEY_TYPE,
    amount,
    normalize_money,
    strip_minus_sign,
)
from claimyard.functions.text import blank_if, contains_any, remove_literal, strip
from claimyard.operators.documents import with_column_evaluated_once
from claimyard.operators.feeds import CLAIM_KEY, RECORD_KEY, Feed
from claimyard.operators.joins import lookup

DATE_FIELDS = (
    "accident_date",
    "admission_date",
    "patient_dob",
    "statement_from",
    "statement_through",
)
PLACEHOLDER_PHONE = "999999"

# Default field values for every ingested claim, and the keys that are serialized as JSON numbers.
NEW_CLAIM_DEFAULTS = {
    "claim_type": "837I",
    "holding_flag": "N",
    "holding_info": "",
    "output_id": "1",
    "historical": "N",
    "due_to_accident": "Y",
}
NUMERIC_KEYS = ("cust_id", "output_id")

# Mapping from payer document keys to source feed columns, which are suffixed with the slot number.
PAYER_SLOTS = 5
PAYER_FIELDS = {
    "payer_name": "PAYOR_NAME",
    "insurance_plan_id": "HEALTH_PLAN_ID",
    "payment": "PRIOR_PAYMENTS",
    "balance": "ESTIMATED_AMT_DUE",
    "sub_lastname": "INSURED_LAST_NAME",
    "sub_firstname": "INSURED_FIRST_NAME",
    "pat_relation": "PAT_REL_TO_INSURED",
    "group_name": "GROUP_NAME",
    "insurance_group_number": "INS_GROUP_NUMBER",
    "REF_F8_info": "TREAT_AUTH_NUMBER",
    "claim_number": "DOC_CONTROL_NUMBER",
    "guarantor_employer": "EMPLOYER_NAME",
}
_PAYER_FIELD_INDEX = {key: index for index, key in enumerate(PAYER_FIELDS)}

# An account with bills in several queues is routed to the first matching queue in this order.
QUEUE_PRECEDENCE = ("accepted", "rejected", "pending")


class _CodeGroup(NamedTuple):
    """A repeating group of code and detail columns. ``item`` formats the cleaned code and the raw details."""

    columns: Sequence[str]
    slots: int
    clean: Callable[[Column], Column]
    item: Callable[..., Column]


def _identity(code: Column) -> Column:
    return code


def _remove_dots(code: Column) -> Column:
    return remove_literal(code, ".")


def _normalize_diagnosis_code(code: Column) -> Column:
    return strip(_remove_dots(code))


def _format_occurrence(code: Column, date: Column) -> Column:
    return F.concat_ws(":", code, dates.compact_date(strip(date)))


def _format_occurrence_span(code: Column, start: Column, end: Column) -> Column:
    return F.concat_ws(":", code, F.concat_ws("-", start, end))


def _format_value_code(code: Column, value: Column) -> Column:
    return F.concat_ws(":", code, F.ltrim(strip(value), F.lit("0")))


def _format_procedure(code: Column, date: Column) -> Column:
    return F.concat_ws(":", code, strip(date))


_CODE_GROUPS = {
    "condition_information": _CodeGroup(["CONDITION_CODE"], 12, _identity, _identity),
    "occurrences": _CodeGroup(
        ["OCC_CD_AND_DT_CODE", "OCC_CD_AND_DT_DATE"], 12, strip, _format_occurrence
    ),
    "occur_spans": _CodeGroup(
        ["OCC_SP_CODE", "OCC_SP_START_DATE", "OCC_SP_END_DATE"],
        12,
        _identity,
        _format_occurrence_span,
    ),
    "value_information": _CodeGroup(
        ["VAL_CD_AND_AMT_CODE", "VAL_CD_AND_AMT_VALUE"], 12, strip, _format_value_code
    ),
    "other_diagnoses": _CodeGroup(
        ["OTHER_DIAG_CD"], 24, _normalize_diagnosis_code, _identity
    ),
    "patient_reasons": _CodeGroup(["PAT_RSN_FOR_VISIT"], 3, strip, _remove_dots),
    "external_causes": _CodeGroup(
        ["EXT_CAUSE_OF_INJ_CD"], 12, _normalize_diagnosis_code, _identity
    ),
    "principal_procedure": _CodeGroup(
        ["PRNCPL_PROC_CD_AND_DT_CODE", "PRNCPL_PROC_CD_AND_DT_DATE"],
        1,
        strip,
        _format_procedure,
    ),
    "other_procedures": _CodeGroup(
        ["OTH_PROC_CDS_CODE", "OTH_PROC_CDS_DATE"], 12, strip, _format_procedure
    ),
}


def _get_slot_indices(feed: Feed, columns: Sequence[str], num_slots: int) -> Column:
    indices = [
        [feed.position(f"{column}_{slot}") for column in columns]
        for slot in range(1, num_slots + 1)
    ]
    return nested_literal(indices, "array<array<int>>")


def build_field_map(feed: Feed, keys: Sequence[str]) -> Column:
    """Build a map from the given document keys to the stripped values of their feed columns."""
    indices = nested_literal(
        [feed.position(feed.spec.claim_fields.get(key, "")) for key in keys],
        "array<int>",
    )
    return F.map_from_arrays(
        nested_literal(keys, "array<string>"),
        F.transform(indices, lambda index: strip(feed.cell(index))),
    )


def build_date_fields(feed: Feed) -> dict[str, Column]:
    """Return a claim's date and time fields in billing format."""
    compact_dates = {key: dates.compact_date(feed.field(key)) for key in DATE_FIELDS}
    start = compact_dates["statement_from"]
    end = compact_dates["statement_through"]
    return compact_dates | {
        "statement_through": dates.period_end(start, end),
        "statement_period": dates.statement_period(start, end),
        "discharge_hour_minute": dates.hour_minute(feed.field("discharge_hour_minute")),
        "admission_date_time": dates.format_admission_timestamp(
            compact_dates["admission_date"], feed.field("admission_hour")
        ),
    }


def build_amount_and_code_fields(feed: Feed) -> dict[str, Column]:
    """Return the normalized total, bill type components, main diagnoses and phone number (blank if a placeholder)."""
    return {
        "total_charges": normalize_money(feed.field("total_charges")),
        **split_bill_type(feed.field("bill_type")),
        "principal_diagnosis": _remove_dots(feed.field("principal_diagnosis")),
        "admission_diagnosis": _remove_dots(feed.field("admission_diagnosis")),
        "patient_phone": blank_if(feed.field("patient_phone"), PLACEHOLDER_PHONE, ""),
    }


def build_code_lists(feed: Feed) -> dict[str, Column]:
    """Return each of the nine repeating code groups as a comma-separated list of its non-empty slots."""

    def build_code_list(group: _CodeGroup) -> Column:
        def format_slot(indices: Column) -> Column:
            raw_code, *details = (
                feed.cell(indices[i]) for i in range(len(group.columns))
            )
            code = group.clean(raw_code)
            return F.when(code != "", group.item(code, *details))

        return F.array_join(
            F.transform(
                _get_slot_indices(feed, group.columns, group.slots), format_slot
            ),
            ",",
        )

    return {key: build_code_list(group) for key, group in _CODE_GROUPS.items()}


def with_payers(claims: DataFrame, feed: Feed) -> DataFrame:
    """Add ``payers``, an array indexed by payer number whose entries hold values in ``PAYER_FIELDS`` order.

    Payer 0 is the last slot matching the spec's ``own_payer``, or null. Non-empty external payer slots follow in order.
    """

    def is_own_payer(slot: Column) -> Column:
        names = F.concat(
            slot[_PAYER_FIELD_INDEX["payer_name"]],
            slot[_PAYER_FIELD_INDEX["group_name"]],
        )
        return contains_any(names, [feed.spec.own_payer])

    def normalize_field(value: Column, index: Column) -> Column:
        is_money = index.isin(
            _PAYER_FIELD_INDEX["payment"], _PAYER_FIELD_INDEX["balance"]
        )
        return F.when(is_money, strip_minus_sign(value)).otherwise(value)

    def order_payers(non_empty_slots: Column) -> Column:
        own_payer = F.try_element_at(F.filter(non_empty_slots, is_own_payer), F.lit(-1))
        ordered = F.concat(
            F.array(own_payer),
            F.filter(non_empty_slots, lambda slot: ~is_own_payer(slot)),
        )
        return F.transform(ordered, lambda slot: F.transform(slot, normalize_field))

    slots = F.transform(
        _get_slot_indices(feed, list(PAYER_FIELDS.values()), PAYER_SLOTS),
        lambda indices: F.transform(indices, lambda index: strip(feed.cell(index))),
    )
    payers = let(F.filter(slots, lambda slot: F.array_max(slot) != ""), order_payers)
    return with_column_evaluated_once(claims, "payers", payers)


def explode_payers(feed: Feed) -> DataFrame:
    """Return one row per claim and payer number."""
    payers = with_payers(feed.claims(), feed).select(
        *RECORD_KEY, F.posexplode("payers").alias("payer_no", "payer")
    )
    field_exprs = [
        f"payer[{index}] AS {key.lower()}" for key, index in _PAYER_FIELD_INDEX.items()
    ]
    return payers.filter("payer IS NOT NULL").selectExpr(
        *RECORD_KEY, "payer_no", *field_exprs
    )


def build_payment_fields(feed: Feed) -> dict[str, Column]:
    """Return the claim-level payment, the sum paid by external ``payers``, and the greater of the two."""
    zero = F.lit(0).cast(MONEY_TYPE)

    def add_payment(acc: Column, payer: Column) -> Column:
        return (
            acc + F.ifnull(amount(payer[_PAYER_FIELD_INDEX["payment"]]), zero)
        ).cast(MONEY_TYPE)

    header_payment = amount(feed.cell("AMT_PAID"))
    payer_total = F.aggregate(F.slice("payers", 2, PAYER_SLOTS), zero, add_payment)
    return {
        "header_payment": header_payment,
        "payer_payments": payer_total,
        "payment": F.greatest(header_payment, payer_total),
    }


def _build_payer_entries() -> Column:
    """Flatten ``payers`` into a map with keys such as OP0_payer_name and OP1_payer_name."""
    keys = [
        [f"OP{payer_no}_{key}" for key in PAYER_FIELDS]
        for payer_no in range(PAYER_SLOTS + 1)
    ]
    entries = F.zip_with(
        nested_literal(keys, "array<array<string>>"),
        "payers",
        lambda payer_keys, payer: F.arrays_zip(payer_keys, payer),
    )
    return F.map_from_entries(F.flatten(F.array_compact(entries)))


def select_claim_columns(claims: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select each claim's record key (file_name, line_no) and the given columns."""
    return claims.select(*RECORD_KEY, *alias_columns(columns))


def build_claim_documents(feed: Feed, claims: DataFrame | None = None) -> DataFrame:
    """Return (file_name, line_no, document) for each claim in the feed. Pass ``claims`` to avoid recomputing them."""
    normalized_fields = build_amount_and_code_fields(feed)
    derived_fields = {
        **build_date_fields(feed),
        **normalized_fields,
        **build_code_lists(feed),
        "payment": build_payment_fields(feed)["payment"].cast("string"),
        "balance": normalized_fields["total_charges"],
        "data_file": F.col("file_name"),
        "cust_id": str(feed.spec.cust_id),
        **NEW_CLAIM_DEFAULTS,
    }
    passthrough_fields = build_field_map(
        feed, [key for key in feed.spec.claim_fields if key not in derived_fields]
    )
    document = F.map_concat(
        passthrough_fields, build_map(**derived_fields), _build_payer_entries()
    )
    return select_claim_columns(
        with_payers(feed.claims() if claims is None else claims, feed),
        {"document": document},
    )


def serialize_documents(claims: DataFrame) -> DataFrame:
    """Replace ``document`` with ``content``, its JSON string, which is much cheaper to shuffle and store."""
    return claims.withColumn(
        "content", serialize_document(F.col("document"), NUMERIC_KEYS)
    ).drop("document")


def profile_date_formats(feed: Feed) -> DataFrame:
    """Return the distinct raw values of each date field, with their digits and record counts."""
    raw_values = feed.well_formed().select(
        F.explode(build_field_map(feed, DATE_FIELDS)).alias("field_name", "raw_value")
    )
    value_counts = raw_values.groupBy("field_name", "raw_value").agg(
        F.count("*").alias("records")
    )
    return value_counts.select(
        "field_name",
        "raw_value",
        dates.date_digits(F.col("raw_value")).alias("digits"),
        "records",
    )


def route_accounts(claims: DataFrame, bills: DataFrame, cust_id: int) -> DataFrame:
    """Add ``known_bills``, the number of existing bills for each claim's ``pat_acct``, and a ``route``.

    The route is those bills' highest-precedence queue, 'new' if there are none, or 'no_account' for a blank account.
    """
    queues = nested_literal(QUEUE_PRECEDENCE, "array<string>")
    precedence = F.nullifzero(F.array_position(queues, F.col("queue"))).cast("int")
    accounts = (
        bills.filter((F.col("cust_id") == cust_id) & (F.col("pat_acct") != ""))
        .groupBy("pat_acct")
        .agg(
            F.count("*").alias("known_bills"),
            F.element_at(queues, F.min(precedence)).alias("route"),
        )
    )
    joined = lookup(claims, accounts, ["pat_acct"])
    default_route = F.when(F.col("pat_acct") == "", "no_account").otherwise("new")
    return joined.withColumns(
        {
            "known_bills": F.zeroifnull("known_bills"),
            "route": F.ifnull("route", default_route),
        }
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate (claim key, file_name, line_no, content, versions) rows, keeping each claim's latest file.

    File names start with the delivery date. The output has the input's schema, so files can be merged in any order.
    """
    recency = F.struct("file_name", -F.col("line_no"))
    return (
        versions.groupBy(*CLAIM_KEY)
        .agg(
            F.max_by(F.struct(*RECORD_KEY, "content"), recency).alias("current"),
            F.sum("versions").alias("versions"),
        )
        .select(*CLAIM_KEY, "current.*", "versions")
    )
