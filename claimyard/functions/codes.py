"""Column expressions for billing codes, remittance notes and county FIPS codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimyard.functions.money import DOLLARS_TYPE
from claimyard.functions.text import remove_literal


def normalize_codes(codes: Column) -> Column:
    """Remove dots and spaces from a list of diagnosis codes to match the lookup table's format."""
    return remove_literal(remove_literal(codes, "."), " ")


def split_bill_type(bill_type: Column) -> dict[str, Column]:
    """Extract the facility code and claim frequency from a bill type."""
    return {
        "facility_code": bill_type.substr(1, 2),
        "claim_frequency": bill_type.substr(-1, 1),
    }


def claim_class(claim_type: Column) -> Column:
    """Return 'Inst' for institutional claims such as 837I and 'Prof' for all others, including unknown types."""
    return F.when(claim_type.contains("I"), "Inst").otherwise("Prof")


def remittance_fields(note: Column) -> dict[str, Column]:
    """Extract the adjustment, check number and whole-dollar payment from a remittance note.

    Notes look like 'payment of $1,250.60, check # 12 (CO-45)'. Only the first dollar sign is considered. Each field is
    null if it is missing or overflows its type.
    """
    payment_text = F.regexp_extract(note, r"\A[^$]*\$(\d+(?:,\d{3})*+(?:\.\d+)?)", 1)
    return {
        "claim_adj_seg": F.regexp_substr(note, F.lit(r"(?s)(?<=\().*[^)]")),
        "remit_check_num": F.regexp_extract(note, r"# (\d{1,30})", 1).try_cast(
            "decimal(30,0)"
        ),
        "remit_payment": remove_literal(payment_text, ",").try_cast(DOLLARS_TYPE),
    }


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad an integer with zeros to ``width``; longer numbers are never truncated."""
    return F.when(number.isNotNull(), F.format_string(f"%0{width}d", number))


def county_fips(state_code: Column, county_code: Column) -> Column:
    """Build the five-digit county FIPS code from the state and county codes."""
    return F.concat(zero_pad(state_code, 2), zero_pad(county_code, 3))
