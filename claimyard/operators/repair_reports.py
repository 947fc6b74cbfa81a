"""What the repair run did: its audit trail, its counts and the map of doubtful facility names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.functions.expressions import build_map
from claimyard.functions.text import empty_to_null, null_to_empty
from claimyard.operators.joins import reindex_by_labels, lookup
from claimyard.operators.repairs import (
    REPAIRS,
    build_original_field_map,
    apply_field_patch,
)


def build_change_log(repair_results: DataFrame) -> DataFrame:
    """Return (id, repair, field, old_value, new_value) for every field set by a repair."""
    patches = F.explode(
        build_map(**{repair: F.col(f"{repair}_patch") for repair in REPAIRS})
    )
    return (
        repair_results.select(
            "id",
            build_original_field_map().alias("originals"),
            patches.alias("repair", "fields"),
        )
        .selectExpr(
            "id", "repair", "originals", "explode(fields) AS (field, new_value)"
        )
        .selectExpr(
            "id", "repair", "field", "originals[field] AS old_value", "new_value"
        )
    )


def hold_counts(repair_results: DataFrame) -> DataFrame:
    """Count bills and distinct account numbers per hold flag after applying the repairs."""
    return (
        apply_field_patch(repair_results)
        .groupBy("holding_flag")
        .agg(
            F.count_distinct("pat_acct").alias("pat_accts"),
            F.count("*").alias("records"),
        )
    )


def repair_counts(repair_results: DataFrame) -> DataFrame:
    """Count attempted, changed, rejected and remaining bills per repair. The 'all' row excludes ZIP truncation."""
    has_patch = F.coalesce(
        "facility_patch", "city_state_patch", "charges_patch"
    ).isNotNull()
    overall_outcome = F.when(F.col("charges_outcome") == "rejected", "rejected").when(
        has_patch, "fixed"
    )
    outcomes = build_map(
        **{name: F.col(f"{name}_outcome") for name in REPAIRS},
        all=overall_outcome.otherwise("unresolved"),
    )
    outcome = F.col("outcome")
    counts = (
        repair_results.select(F.explode(outcomes).alias("repair", "outcome"))
        .groupBy("repair")
        .agg(
            F.count(outcome).alias("attempted"),
            F.count_if(outcome.isin("fixed", "allowed")).alias("changed"),
            F.count_if(outcome == "rejected").alias("rejected"),
            F.count_if(outcome == "unresolved").alias("remaining"),
        )
    )
    return reindex_by_labels("repair", [*REPAIRS, "all"], counts).fillna(0)


def find_suspect_facilities(bills: DataFrame) -> DataFrame:
    """Build the initial facility map: each customer's suspect names, with per-name bill counts across customers."""
    counts = (
        bills.filter(F.lower("reason").contains("facility name"))
        .groupBy("cust_id", F.col("facility").alias("incoming_name"), "facility_npi")
        .count()
    )
    name_counts = counts.groupBy("incoming_name").agg(
        F.sum("count").alias("name_count")
    )
    unmapped_entries = counts.drop("count").withColumn("canonical_name", F.lit(""))
    return lookup(unmapped_entries, name_counts, ["incoming_name"], nulls_match=True)


def fill_facility_map(entries: DataFrame, repair_results: DataFrame) -> DataFrame:
    """Fill blank canonical names in a facility map from the repair results, matching on incoming name and NPI."""
    join_keys = ["incoming_name", "facility_npi"]
    resolved_names = repair_results.filter("facility_outcome = 'fixed'").selectExpr(
        "facility AS incoming_name",
        "facility_npi",
        "facility_patch['facility'] AS found_name",
    )
    canonical_name = null_to_empty(
        F.ifnull(empty_to_null(F.col("canonical_name")), "found_name")
    )
    return (
        lookup(entries, resolved_names.distinct(), join_keys)
        .withColumn("canonical_name", canonical_name)
        .drop("found_name")
    )


def facility_map(repair_results: DataFrame) -> DataFrame:
    """The doubtful facility names of a run, with the canonical names that it found."""
    return fill_facility_map(find_suspect_facilities(repair_results), repair_results)
