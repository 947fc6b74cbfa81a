"""Backfill diagnosis descriptions, normalize employer names and apply corrections to unsent billing records."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.codes import normalize_codes
from claimyard.functions.documents import merge_patches, parse_document, patch_document
from claimyard.functions.expressions import is_true, build_map
from claimyard.functions.names import (
    AbbreviationRules,
    abbreviate_name,
    clean_company_name,
)
from claimyard.functions.text import concat_ordered, null_to_empty, remove_literal
from claimyard.operators.documents import (
    with_column_evaluated_once,
    with_document,
    with_fields,
)
from claimyard.operators.joins import having, lookup
from claimyard.operators.ranking import keep_first
from claimyard.partitioning import repartition_if_needed

OPEN_STATUSES = ("PB", "W")


@dataclass(frozen=True)
class BackfillScope:
    """Optional backfill filters: an exclusive lower bound on the key and customers to exclude. Defaults to neither."""

    after_key: int | None = None
    excluded_customers: Collection[int] = ()


def _is_open() -> Column:
    return F.col("status").isin(*OPEN_STATUSES)


def filter_missing_descriptions(
    records: DataFrame, scope: BackfillScope = BackfillScope()
) -> DataFrame:
    """Return (pm_sk, cust_id, codes) for open professional records whose document has no ``dx_code_desc`` key."""
    records = records.filter(
        _is_open() & ~is_true(F.col("cust_id").isin(list(scope.excluded_customers)))
    )
    if scope.after_key is not None:
        records = records.filter(F.col("pm_sk") > scope.after_key)
    document = F.col("document")
    needs_description = (document["claim_type"] == "837P") & ~F.map_contains_key(
        document, "dx_code_desc"
    )
    codes = normalize_codes(document["diagnoses"])
    return (
        with_document(records)
        .filter(needs_description)
        .select("pm_sk", "cust_id", codes.alias("codes"))
    )


def _explode_codes(pending_records: DataFrame) -> DataFrame:
    return pending_records.withColumn(
        "code", F.explode_outer(F.array_distinct(F.split("codes", ",")))
    )


def add_diagnosis_descriptions(
    pending_records: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return each pending record's ``dx_code_desc`` ('CODE|TEXT' items joined by '@') and its ``outcome``.

    The outcome is 'updated' if any code is in the dictionary. Otherwise it is 'unknown' and the description is null.
    """
    item = F.upper(remove_literal(F.concat_ws("|", "term", "value"), "'"))
    entries = dictionary.select(
        F.col("term").alias("code"), "entry_id", item.alias("items")
    )
    descriptions = entries.groupBy("code").agg(
        concat_ordered(F.col("items"), "@", "entry_id").alias("items")
    )
    has_known_code = F.count("items") > 0
    return (
        lookup(_explode_codes(pending_records), descriptions, ["code"])
        .groupBy("pm_sk", "codes")
        .agg(
            F.when(has_known_code, concat_ordered(F.col("items"), "@", "code")).alias(
                "dx_code_desc"
            ),
            F.when(has_known_code, "updated").otherwise("unknown").alias("outcome"),
        )
    )


def build_description_patches(descriptions: DataFrame) -> DataFrame:
    """Return (pm_sk, outcome, patch), with a null patch for records that have no description to add."""
    description = F.col("dx_code_desc")
    patch = F.when(description.isNotNull(), build_map(dx_code_desc=description))
    return descriptions.select("pm_sk", "outcome", patch.alias("patch"))


def build_unknown_code_notifications(descriptions: DataFrame) -> DataFrame:
    """Build a 'pm_sk: codes' ``message`` for each record that has no code in the dictionary."""
    message = F.format_string("%d: %s", "pm_sk", null_to_empty(F.col("codes")))
    return descriptions.filter("outcome = 'unknown'").select(message.alias("message"))


def count_unknown_codes(pending_records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """For each code missing from the dictionary, count the ``records`` containing it and those with no known code."""
    known_codes = dictionary.selectExpr("term AS code", "true AS known").distinct()
    code = F.col("code")
    is_known = F.isnotnull("known")
    unknown_by_record = (
        lookup(
            _explode_codes(pending_records).filter(code != ""), known_codes, ["code"]
        )
        .groupBy("pm_sk")
        .agg(
            F.collect_list(F.when(~is_known, code)).alias("unknown"),
            F.every(~is_known).alias("blocked"),
        )
    )
    return (
        unknown_by_record.withColumn("code", F.explode("unknown"))
        .groupBy("code")
        .agg(
            F.count("*").alias("records"),
            F.count_if("blocked").alias("blocked_records"),
            F.min("pm_sk").alias("first_pm_sk"),
        )
    )


def match_codes(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each record's distinct diagnosis codes, with their first position and first dictionary description."""
    code_array = F.split(normalize_codes(F.col("document")["diagnoses"]), ",")
    codes = (
        with_document(records)
        .withColumn("pieces", code_array)
        .selectExpr(
            "pm_sk",
            "pieces",
            "explode(array_distinct(array_remove(pieces, ''))) AS code",
        )
        .selectExpr(
            "pm_sk", "code", "int(array_position(pieces, code)) AS code_position"
        )
    )
    entries = dictionary.selectExpr("term AS code", "entry_id", "value AS description")
    return lookup(
        codes, keep_first(entries, ["code"], "entry_id").drop("entry_id"), ["code"]
    )


def _with_employer(records: DataFrame) -> DataFrame:
    return with_fields(with_document(records), "employer").filter(
        "employer IS NOT NULL"
    )


def clean_employers(records: DataFrame) -> DataFrame:
    """Clean each distinct employer name once, and return it with its ``records`` count."""
    employer_counts = (
        _with_employer(records).groupBy("employer").agg(F.count("*").alias("records"))
    )
    return employer_counts.select(
        "employer", clean_company_name(F.col("employer")).alias("clean_name"), "records"
    )


def abbreviate_employers(records: DataFrame, rules: AbbreviationRules) -> DataFrame:
    """Return each record's employer with its ``short_name`` and the rule ``tier`` required. Does not shuffle."""
    abbreviated = with_column_evaluated_once(
        _with_employer(records), "short", abbreviate_name(F.col("employer"), rules)
    )
    return abbreviated.select("pm_sk", "employer", "short.*")


def apply_corrections(records: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply (pm_sk, patch) rows to open, parseable records. Return all records with a ``fields_patched`` count."""
    content, patch = F.col("content"), F.col("patch")
    should_patch = patch.isNotNull() & _is_open() & parse_document(content).isNotNull()
    joined = (
        repartition_if_needed(records)
        .join(patches, "pm_sk", "left")
        .withColumn("patch", F.when(should_patch, patch))
    )
    patched_columns = {
        "content": patch_document(content, patch),
        "fields_patched": F.zeroifnull(F.array_size(F.map_keys(patch))),
    }
    return joined.withColumns(patched_columns).drop("patch")


def find_unapplied_corrections(corrections: DataFrame, records: DataFrame) -> DataFrame:
    """Return the corrections that match no open, parseable record, with the record's ``status`` and a ``reason``."""
    matched_records = having(records, corrections.select("pm_sk").distinct(), ["pm_sk"])
    is_unreadable = parse_document(F.col("content")).isNull()
    reason = (
        F.when(~is_true(_is_open()), "not_open")
        .when(is_unreadable, "unreadable")
        .otherwise("applied")
    )
    classified = lookup(
        corrections,
        matched_records.select("pm_sk", "status", reason.alias("reason")),
        ["pm_sk"],
    )
    return classified.fillna({"reason": "no_record"}).filter("reason != 'applied'")


def review_open_records(
    records: DataFrame,
    patches: DataFrame,
    descriptions: DataFrame,
    flagged_keys: DataFrame,
) -> DataFrame:
    """Return the open records with corrections and descriptions applied, plus a ``changed`` flag and an ``outcome``.

    The outcome is 'unreadable', 'unresolved' (pm_sk is in ``flagged_keys``), 'no_description' (no known code) or
    'ready'. Fields that already have their target value are skipped, so the operation is idempotent.
    """
    description_patches = build_description_patches(descriptions).toDF(
        "pm_sk", "backfill", "description"
    )
    joined = (
        records.filter(_is_open())
        .join(patches, "pm_sk", "left")
        .join(description_patches, "pm_sk", "left")
        .join(
            flagged_keys.distinct().withColumn("flagged", F.lit(True)), "pm_sk", "left"
        )
    )
    document = F.col("document")
    merged_patch = F.when(
        document.isNotNull(), merge_patches(F.col("patch"), F.col("description"))
    )
    changed_fields = F.map_filter(
        merged_patch, lambda key, value: ~value.eqNullSafe(document[key])
    )
    outcome = (
        F.when(document.isNull(), "unreadable")
        .when(F.col("flagged"), "unresolved")
        .when(F.col("backfill") == "unknown", "no_description")
        .otherwise("ready")
    )
    parsed = with_column_evaluated_once(
        joined, "document", parse_document(F.col("content"))
    )
    columns = {
        "content": patch_document(F.col("content"), F.col("effect")),
        "changed": is_true(F.size("effect") > 0),
        "outcome": outcome,
    }
    return (
        with_column_evaluated_once(parsed, "effect", changed_fields)
        .withColumns(columns)
        .select(*records.columns, "changed", "outcome")
    )
