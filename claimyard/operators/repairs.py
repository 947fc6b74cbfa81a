"""Automatic repairs of held bills.

Each repair evaluates a bill's original fields and adds two columns: ``<repair>_outcome``, which is null when the repair
does not apply to the hold reason, and ``<repair>_patch``, the fields to update. Each lookup reads only the bills that
need its repair, and only their id and lookup columns; patches are applied to the full documents at the end.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions import holds
from claimyard.functions.addresses import zip5
from claimyard.functions.documents import merge_patches, service_line_total
from claimyard.functions.expressions import any_of, let, build_map, alias_columns
from claimyard.functions.money import REPAIR_TOLERANCE, amount, classify_charge_balance
from claimyard.operators import bills as queues
from claimyard.operators.addresses import (
    PATIENT_ADDRESS_FIELDS,
    PostalIndex,
    patient_address,
    resolve_addresses,
)
from claimyard.operators.documents import with_column_evaluated_once, with_fields
from claimyard.operators.facilities import resolve_facilities
from claimyard.operators.joins import lookup
from claimyard.session import materialize
from claimyard.sources.lists import LookupLists

# Listed in the order their patches are applied.
REPAIRS = ("facility", "city_state", "charges", "zip")

REPAIRED_FIELDS = (
    "facility",
    "patient_city",
    "patient_state",
    "patient_zip",
    "total_charges",
    "balance",
    "holding_flag",
    "holding_info",
    "reject_flag",
    "reject_info",
)

# Valid (city, state) pairs that are missing from the postal directory: overseas diplomatic post offices.
UNLISTED_PLACES = (("DPO", "AE"),)

_REPAIR_PREDICATES = {
    "facility": holds.has_facility_issue,
    "city_state": holds.has_city_issue,
    "charges": holds.has_charge_issue,
}


@dataclass(frozen=True)
class ReferenceData:
    """Reference datasets used by the repair lookups."""

    postal: PostalIndex
    providers: DataFrame
    lists: LookupLists

    def stored(self) -> ReferenceData:
        """Return a copy with the postal index materialized, for jobs that query it repeatedly."""
        return ReferenceData(self.postal.stored(), self.providers, self.lists)


@dataclass(frozen=True)
class RepairPolicy:
    """Repair settings: the charge tolerance, as a fraction of the line sum, and an allowlist of (city, state) pairs."""

    tolerance: Decimal = REPAIR_TOLERANCE
    allowed_places: Sequence[tuple[str, str]] = UNLISTED_PLACES


def needs_repair(repair: str) -> Column:
    """Return whether a bill's ``holding_info`` requires the given repair: 'facility', 'city_state' or 'charges'."""
    return _REPAIR_PREDICATES[repair](F.col("holding_info"))


def get_staged_repair_inputs(
    bills: DataFrame,
    run_date: datetime.date,
    lists: LookupLists | None = None,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Apply ``select_repair_inputs`` to the staged bills, keeping only domestic bills if ``lists`` is given.

    Accounts in ``settled`` are excluded; it defaults to the settled accounts in ``bills``.
    """
    recent_bills = queues.parse_recent_bills(bills, run_date)
    inputs = select_repair_inputs(
        recent_bills
        if lists is None
        else recent_bills.filter(queues.is_domestic(lists))
    )
    return queues.exclude_settled(
        inputs, queues.get_settled_accounts(bills) if settled is None else settled
    )


def select_repair_inputs(staged_bills: DataFrame) -> DataFrame:
    """Select the fields that repairs read or update from bills with a parsed ``document``."""
    document = F.col("document")
    derived_cols = {
        "reason": holds.pending_reason(F.col("notes"), document),
        "line_sum": F.when(needs_repair("charges"), service_line_total(document)),
    }
    fields = (*REPAIRED_FIELDS, "patient_addr1", "facility_npi", "claim_type")
    return with_fields(staged_bills, *fields).select(
        "id", "cust_id", "pat_acct", *fields, *alias_columns(derived_cols)
    )


def _build_resolved_patch(**fields: Column) -> Column:
    """Build the patch for a resolved issue. Bills with other issues stay held; the hold reason is kept for auditing."""
    return build_map(
        **fields,
        holding_flag=holds.hold_after_fix(F.col("holding_info")),
        reject_flag="N",
    )


def repair_facility(bills: DataFrame, reference_data: ReferenceData) -> DataFrame:
    """Replace a doubtful facility name: 'fixed' or 'unresolved'. The provider id found is reported, never stored."""
    bills = materialize(bills, "repair-inputs")
    return bills.join(_resolve_facility_repairs(bills, reference_data), "id", "left")


def _resolve_facility_repairs(
    bills: DataFrame, reference_data: ReferenceData
) -> DataFrame:
    """Resolve each distinct (facility name, NPI) pair only once, since a few providers account for most bills."""
    join_keys = ["facility", "facility_npi"]
    overrides = reference_data.lists.rules("facility_override")
    candidates = bills.filter(needs_repair("facility")).select(
        "id", "holding_info", *join_keys
    )
    resolved_names = resolve_facilities(
        candidates.select(join_keys).distinct(),
        F.col("facility"),
        reference_data.providers,
        overrides,
    )
    is_resolved = F.col("source") != "unresolved"
    return lookup(candidates, resolved_names, join_keys, nulls_match=True).select(
        "id",
        F.when(is_resolved, "fixed").otherwise("unresolved").alias("facility_outcome"),
        F.when(is_resolved, _build_resolved_patch(facility=F.col("new_name"))).alias(
            "facility_patch"
        ),
        F.col("new_npi").alias("reported_npi"),
    )


def repair_city_state(
    bills: DataFrame,
    reference_data: ReferenceData,
    allowed_places: Sequence[tuple[str, str]] = UNLISTED_PLACES,
) -> DataFrame:
    """Repair a suspect city and state using the postal directory.

    The outcome is 'fixed', 'allowed' for a pair in ``allowed_places``, or 'unresolved'.
    """
    bills = materialize(bills, "repair-inputs")
    return bills.join(
        _resolve_city_repairs(bills, reference_data, allowed_places), "id", "left"
    )


def _resolve_city_repairs(
    bills: DataFrame,
    reference_data: ReferenceData,
    allowed_places: Sequence[tuple[str, str]],
) -> DataFrame:
    address = patient_address()
    postal = F.col("postal")
    candidates = bills.filter(needs_repair("city_state")).select(
        "id", "holding_info", *PATIENT_ADDRESS_FIELDS
    )
    is_allowed = any_of(
        (address.city == city) & (address.state == state)
        for city, state in allowed_places
    )
    is_resolved = postal.isNotNull()
    fixed_patch = _build_resolved_patch(
        patient_city=postal["city"], patient_state=postal["state"]
    )
    return resolve_addresses(
        candidates,
        address,
        reference_data.postal,
        reference_data.lists.terms("street_suffix"),
    ).select(
        "id",
        F.when(is_allowed, "allowed")
        .when(is_resolved, "fixed")
        .otherwise("unresolved")
        .alias("city_state_outcome"),
        F.when(is_allowed, _build_resolved_patch())
        .when(is_resolved, fixed_patch)
        .alias("city_state_patch"),
    )


def repair_charges(
    bills: DataFrame, tolerance: Decimal = REPAIR_TOLERANCE
) -> DataFrame:
    """Repair a mismatched total by setting it to the sum of the service lines.

    The outcome is 'fixed', 'rejected' if the discrepancy exceeds ``tolerance``, or 'unresolved'.
    """
    reason = F.col("holding_info")
    line_sum = F.col("line_sum")
    outcome = F.col("charges_outcome")
    outcome_by_status = build_map(
        balanced="fixed", repairable="fixed", too_far="rejected", unusable="unresolved"
    )
    charge_status = classify_charge_balance(
        amount(F.col("total_charges")), line_sum, tolerance
    )
    fixed_patch = _build_resolved_patch(
        total_charges=line_sum.cast("string"), balance=line_sum.cast("string")
    )
    rejected_patch = build_map(
        holding_flag="N", holding_info="", reject_flag="Y", reject_info=reason
    )
    with_outcome = bills.withColumn(
        "charges_outcome",
        F.when(needs_repair("charges"), outcome_by_status[charge_status]),
    )
    return with_outcome.withColumn(
        "charges_patch",
        F.when(outcome == "fixed", fixed_patch).when(
            outcome == "rejected", rejected_patch
        ),
    )


def truncate_zips(bills: DataFrame) -> DataFrame:
    """Truncate ZIP codes to five characters, regardless of hold reason. This never releases a hold."""
    zip_code = F.col("patient_zip")
    too_long = F.length(zip_code) > 5
    return bills.withColumns(
        {
            "zip_outcome": F.when(too_long, "fixed"),
            "zip_patch": F.when(too_long, build_map(patient_zip=zip5(zip_code))),
        }
    )


def repair_all(
    bills: DataFrame,
    reference_data: ReferenceData,
    policy: RepairPolicy = RepairPolicy(),
) -> DataFrame:
    """Evaluate all four repairs and add ``patch``, the merged patch containing only the fields that changed."""
    bills = materialize(bills, "repair-inputs")
    facility_repairs = _resolve_facility_repairs(bills, reference_data)
    city_repairs = _resolve_city_repairs(bills, reference_data, policy.allowed_places)
    joined = bills.join(facility_repairs, "id", "left").join(city_repairs, "id", "left")
    repair_results = truncate_zips(repair_charges(joined, policy.tolerance))
    merged_patch = merge_patches(*[F.col(f"{repair}_patch") for repair in REPAIRS])
    original_fields = build_original_field_map()
    changed_fields = let(
        original_fields,
        lambda old: F.map_filter(
            merged_patch, lambda key, value: ~value.eqNullSafe(old[key])
        ),
    )
    return with_column_evaluated_once(repair_results, "patch", changed_fields)


def build_original_field_map() -> Column:
    """Return a bill's ``REPAIRED_FIELDS`` as a map column."""
    return build_map(**{name: F.col(name) for name in REPAIRED_FIELDS})


def apply_field_patch(bills: DataFrame, patch_col: str = "patch") -> DataFrame:
    """Apply the patch in ``patch_col`` to each bill's ``REPAIRED_FIELDS``."""
    return bills.selectExpr(
        *[
            (
                f"ifnull({patch_col}['{name}'], {name}) AS {name}"
                if name in REPAIRED_FIELDS
                else name
            )
            for name in bills.columns
        ]
    )


def apply_single_repair(repair_results: DataFrame, repair: str) -> DataFrame:
    """Apply only the given repair's patch and rename its outcome column to ``outcome``."""
    return apply_field_patch(repair_results, f"{repair}_patch").withColumnRenamed(
        f"{repair}_outcome", "outcome"
    )
