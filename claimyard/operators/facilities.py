"""Resolve canonical facility names from manual overrides or the provider registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.expressions import nested_literal, alias_columns
from claimyard.functions.names import (
    choose_facility_name,
    facility_base,
    incoming_facility,
)
from claimyard.functions.text import ReplacementRules, null_to_empty
from claimyard.partitioning import repartition_if_needed


def normalize_registry_names(registry: DataFrame) -> DataFrame:
    """Normalize each provider's legal name and first alternate name, keeping only their distinctive words."""
    return repartition_if_needed(registry).select(
        "npi",
        facility_base(F.col("legal_name")).alias("legal_base"),
        facility_base(null_to_empty(F.get("other_names", 0))).alias("other_base"),
    )


def resolve_facilities(
    df: DataFrame, name: Column, registry: DataFrame, overrides: ReplacementRules
) -> DataFrame:
    """Add ``source``, ``new_name`` and ``new_npi`` for an incoming ``name`` and the row's ``facility_npi``.

    Each override maps a name substring to 'NAME|NPI'; the last matching override takes precedence over the registry.
    The source is 'override', 'registry', or 'unresolved' if neither matches or the name is null.
    """
    rules = nested_literal(overrides, "array<array<string>>")
    last_matching_rule = F.try_element_at(
        F.filter(rules, lambda rule: name.contains(rule[0])), F.lit(-1)
    )
    providers_df = normalize_registry_names(
        registry.filter("legal_name IS NOT NULL")
    ).withColumnRenamed("npi", "facility_npi")

    override = F.col("_override")
    legal_base = F.col("legal_base")
    has_override = override.isNotNull()
    in_registry = name.isNotNull() & legal_base.isNotNull()
    registry_name = choose_facility_name(
        legal_base, F.col("other_base"), incoming_facility(name)
    )
    resolved_columns = {
        "source": F.when(has_override, "override")
        .when(in_registry, "registry")
        .otherwise("unresolved"),
        "new_name": F.when(has_override, F.substring_index(override, "|", 1)).when(
            in_registry, registry_name
        ),
        "new_npi": F.when(has_override, F.substring_index(override, "|", -1)).when(
            in_registry, F.col("facility_npi")
        ),
    }
    joined_df = df.join(providers_df, "facility_npi", "left").withColumn(
        "_override", last_matching_rule[1]
    )
    return joined_df.select(*df.columns, *alias_columns(resolved_columns))
