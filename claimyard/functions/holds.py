"""Column expressions for bill hold reasons: free text with issues separated by ';'. Matching is case-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimyard.functions.text import empty_to_null, null_to_empty


def has_city_issue(reason: Column) -> Column:
    """Check whether the reason flags the patient's city or state."""
    return reason.contains("city name") | reason.contains("state")


def has_bad_city_issue(reason: Column) -> Column:
    """Check whether the reason marks the patient's city as invalid."""
    return reason.contains("bad city name")


def has_bad_city_name(reason: Column) -> Column:
    """The reason quotes the wrong city, as in 'bad city name: SPRINGFEILD'."""
    return reason.contains("bad city name:")


def has_charge_issue(reason: Column) -> Column:
    """Check whether the reason reports a mismatch between the total and the service-line sum."""
    return reason.contains("<>") & reason.contains("sum of charges")


def has_facility_issue(reason: Column) -> Column:
    """Check whether the reason flags the facility name."""
    return reason.contains("facility name")


def count_issues(reason: Column) -> Column:
    """Count the non-blank issues in the reason."""
    return F.regexp_count(null_to_empty(reason), F.lit(r"[^;\s][^;]*"))


def hold_after_fix(reason: Column) -> Column:
    """Return the hold flag after one repair: 'N' if the repaired issue was the only one, otherwise 'Y'."""
    return F.when(count_issues(reason) == 1, "N").otherwise("Y")


def pending_reason(notes: Column, document: Column) -> Column:
    """Return the reason shown to staff: their notes, else the document's reason, including a common misspelt key."""
    return F.coalesce(
        empty_to_null(notes),
        empty_to_null(document["holding_info"]),
        document["reject_info"],
        document["hodling_info"],
    )
