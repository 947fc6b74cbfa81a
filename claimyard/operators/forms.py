"""Validate the OCR text of scanned tax forms, given as (file_name, line_no, line)."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.expressions import is_true, alias_columns
from claimyard.functions.text import digits
from claimyard.operators.joins import lookup
from claimyard.operators.ranking import get_top_n_per_group

PAGE_BREAK = "\f"
ROUTED_STATUSES = ("verified", "verified_addr")


@dataclass(frozen=True)
class RemitAddress:
    """The PO box that a form must list as its remittance address."""

    box: str
    city: str
    state: str
    zip5: str
    zip4: str


def _blank_preceding_pages(lines: DataFrame, page: int) -> DataFrame:
    """Blank out all lines before ``page``, so it is treated as the first page of each form."""
    line = F.col("line")
    line_no = F.col("line_no")
    page_start = F.col("page_start")
    page_breaks = get_top_n_per_group(
        lines.filter(line.startswith(PAGE_BREAK)),
        ["file_name"],
        "line_no",
        page - 1,
        "break_no",
    )
    page_starts = page_breaks.filter(F.col("break_no") == page - 1).select(
        "file_name", line_no.alias("page_start")
    )
    text = (
        F.when(line_no == page_start, F.substr(line, F.lit(2)))
        .when(line_no > page_start, line)
        .otherwise("")
    )
    return lookup(lines, page_starts, ["file_name"]).withColumn("line", text)


def verify_forms(lines: DataFrame, remit_to: RemitAddress, page: int = 1) -> DataFrame:
    """Classify one page of each form as 'verified', 'verified_addr' (only the address matches) or 'unverified'.

    The tax ID comes from the first line with exactly nine digits that appear in the file name and are not the ZIP+4.
    One aggregation finds each field's first match and the first page break, so a form's lines are never collected.
    """
    if page > 1:
        lines = _blank_preceding_pages(lines, page)
    line, line_no = F.col("line"), F.col("line_no")
    line_digits = digits(line)
    is_tax_id = (
        (F.length(line_digits) == 9)
        & (line_digits != remit_to.zip5 + remit_to.zip4)
        & digits(F.col("file_name")).contains(line_digits)
    )
    city_pattern = (
        rf"(?s){re.escape(remit_to.city)}.*{re.escape(remit_to.state)}.\d{{5}}.\d{{4}}"
    )
    extracted_fields = {
        "box_text": F.when(
            line.contains("BOX"), F.regexp_substr(line, F.lit("(?s)PO.*BOX.*"))
        ),
        "city_text": F.when(
            line.contains(remit_to.city), F.regexp_substr(line, F.lit(city_pattern))
        ),
        "tax_id": F.when(is_tax_id, line_digits),
    }

    def get_first_match(col_name: str) -> Column:
        """Return the first match on the first page. A page break acts as a null match, masking any later ones."""
        text = F.col(col_name)
        is_page_break = F.col("breaks_page")
        candidate = F.struct(line_no, F.when(~is_page_break, text).alias("text"))
        return F.min(F.when(is_page_break | text.isNotNull(), candidate))["text"].alias(
            col_name
        )

    forms = (
        lines.select(
            "file_name",
            line_no,
            line.startswith(PAGE_BREAK).alias("breaks_page"),
            *alias_columns(extracted_fields),
        )
        .groupBy("file_name")
        .agg(*map(get_first_match, extracted_fields))
    )
    address_ok = is_true(
        F.col("box_text").contains(f"PO BOX {remit_to.box}")
        & F.col("city_text").contains(
            f"{remit_to.city}, {remit_to.state} {remit_to.zip5}-{remit_to.zip4}"
        )
    )
    status = (
        F.when(~address_ok, "unverified")
        .when(F.isnull("tax_id"), "verified_addr")
        .otherwise("verified")
    )
    return forms.select(
        "file_name",
        "box_text",
        "city_text",
        address_ok.alias("address_ok"),
        "tax_id",
        status.alias("status"),
    )


def count_verified_forms(forms: DataFrame) -> DataFrame:
    """Return a single row with the counts of verified addresses, verified tax IDs and all forms."""
    return forms.selectExpr(
        "count_if(address_ok) AS verified_addresses",
        "count(tax_id) AS verified_ids",
        "count(*) AS forms",
    )


def count_forms_by_status(forms: DataFrame) -> DataFrame:
    """Count the forms in each status, and how many of them have a tax ID."""
    return forms.groupBy("status").agg(
        F.count("*").alias("forms"), F.count("tax_id").alias("with_tax_id")
    )
