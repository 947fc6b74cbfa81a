"""Correct invalid city names and determine which customer batches can then be released."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.functions import holds
from claimyard.functions.expressions import build_map
from claimyard.operators.addresses import (
    PATIENT_ADDRESS_FIELDS,
    PostalIndex,
    patient_address,
    resolve_addresses,
)
from claimyard.session import materialize


def fix_bad_cities(bills: DataFrame, postal_index: PostalIndex) -> DataFrame:
    """Apply the stricter variant of city correction, adding ``city_fixed`` and ``patch``.

    The hold reason shown to staff must cite an invalid city, and the street must match in full. A corrected bill is
    released regardless of any other hold reasons.
    """
    bills = materialize(bills, "repair-inputs")
    postal = F.col("postal")
    is_fixed = F.isnotnull("postal")
    candidates = bills.filter(holds.has_bad_city_name(F.col("reason"))).select(
        "id", *PATIENT_ADDRESS_FIELDS
    )
    resolved = resolve_addresses(candidates, patient_address(), postal_index).select(
        "id", "postal"
    )
    patch = build_map(
        patient_city=postal["city"],
        patient_state=postal["state"],
        holding_flag="N",
        reject_flag="N",
    )
    return bills.join(resolved, "id", "left").select(
        *bills.columns,
        is_fixed.alias("city_fixed"),
        F.when(is_fixed, patch).alias("patch"),
    )


def release_batches(fix_results: DataFrame) -> DataFrame:
    """Count each customer's fixed, professional and total bills. A batch is ``released`` only if all three match."""
    batches = fix_results.groupBy("cust_id").agg(
        F.count_if("city_fixed").alias("fixed"),
        F.count_if(F.col("claim_type") == "837P").alias("professional"),
        F.count("*").alias("bills"),
    )
    return batches.withColumn(
        "released", F.expr("fixed = bills AND professional = bills")
    )


def build_release_notifications(
    batches: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Return (notice_date, message) for each released batch."""
    customer = F.ifnull(F.col("cust_id").cast("string"), F.lit("unknown"))
    message = F.format_string(
        "corrected bills of customer %s are ready to load", customer
    )
    return batches.filter("released").select(
        F.lit(run_date).alias("notice_date"), message.alias("message")
    )
