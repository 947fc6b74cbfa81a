"""Column expressions for monetary amounts. Arithmetic is decimal, with HALF_UP rounding (ties away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
DOLLARS_TYPE = "decimal(18,0)"

# Maximum repairable difference between a total and its service-line sum, as a fraction of that sum.
REPAIR_TOLERANCE = Decimal(1)

# A plain decimal number below a trillion: no currency symbol, thousands separator or exponent.
_AMOUNT_PATTERN = r"\A\s*-?(?=\.?\d)0*+\d{0,12}(?:\.\d*)?\s*\z"


def amount(text: Column) -> Column:
    """Parse text as an amount rounded to cents; null for values such as '', 'N/A' or '$1,200.00'."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY_TYPE))


def sum_money(money: Column) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are no non-null values."""
    return F.ifnull(F.sum(money), F.lit(0)).cast(MONEY_TYPE)


def round_to_dollars(money: Column) -> Column:
    """Round an amount to whole dollars."""
    return money.cast(DOLLARS_TYPE)


def normalize_money(text: Column) -> Column:
    """Normalise an amount string, preserving sign and scale: '00012.50' becomes '12.50' and '-.5' becomes '-0.5'."""
    unpadded = F.regexp_replace(text, r"\A(-?)0+(?=[1-9.])", "$1")
    return F.regexp_replace(unpadded, r"\A(?<sign>-?)\.", "${sign}0.")


def strip_minus_sign(text: Column) -> Column:
    """Normalise an amount string and remove its minus sign."""
    return F.ltrim(normalize_money(text), F.lit("-"))


def format_dollars(money: Column) -> Column:
    """Format as '$' plus comma-separated whole dollars, left-padded to at least eight characters; null stays null."""
    return F.when(
        money.isNotNull(),
        F.format_string("$%8s", F.format_number(round_to_dollars(money), 0)),
    )


def discrepancy(stated_total: Column, line_sum: Column) -> Column:
    """Return the stated total's relative difference from the service-line sum, or null unless the sum is positive."""
    return F.when(
        line_sum > 0,
        F.abs(stated_total - line_sum).cast("double") / line_sum.cast("double"),
    )


def classify_charge_balance(
    stated_total: Column, line_sum: Column, tolerance: Decimal = REPAIR_TOLERANCE
) -> Column:
    """Classify a total as 'balanced', 'repairable' or 'too_far'; 'unusable' if either is null or ``line_sum`` <= 0."""
    abs_diff = F.abs(stated_total - line_sum)
    return (
        F.when(abs_diff.isNull() | (line_sum <= 0), "unusable")
        .when(abs_diff == 0, "balanced")
        .when(abs_diff <= line_sum * F.lit(tolerance), "repairable")
        .otherwise("too_far")
    )
