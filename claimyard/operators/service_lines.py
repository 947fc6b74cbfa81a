"""Service lines, which a document keeps in keys such as ``LX001_charge``, and the totals that they must add up to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from claimyard.functions.codes import zero_pad
from claimyard.functions.dates import compact_date, parse_compact_date
from claimyard.functions.documents import service_line_entries, service_line_total
from claimyard.functions.expressions import nested_literal, let, alias_columns
from claimyard.functions.money import (
    amount,
    classify_charge_balance,
    discrepancy,
    sum_money,
)
from claimyard.functions.text import concat_ordered, strip
from claimyard.operators.documents import with_column_evaluated_once, with_document
from claimyard.operators.feeds import FILE_CLAIM_KEY, RECORD_KEY, Feed
from claimyard.session import materialize

# A claim's records are numbered in runs of this many lines of its file, so that a huge claim is shared among tasks.
_LINES_PER_BLOCK = 10_000

# Quantiles are off by at most one rank in this many.
_PERCENTILE_ACCURACY = 1_000


def extract_feed_service_lines(feed: Feed) -> DataFrame:
    """One row per service line of each claim: the claim's file and line, ``line_number`` and ``service_fields``.

    A claim's lines are all its records in file order, repeats included. The keys of the fields carry the number.
    """

    def value(key: str, column: str) -> Column:
        return (
            compact_date(strip(feed.cell(column)))
            if key == "service_date"
            else feed.cell(column)
        )

    values = F.array(
        *[value(key, column) for key, column in feed.spec.service_fields.items()]
    ).cast("array<string>")
    block_keys = [*FILE_CLAIM_KEY, "block"]
    blocked = feed.well_formed().withColumn(
        "block", F.floor(F.col("line_no") / _LINES_PER_BLOCK)
    )
    records = materialize(
        blocked.select(*block_keys, "line_no", "has_physician", values.alias("values")),
        "services",
    )

    first_record = F.min(F.struct("line_no", "has_physician"))
    blocks = records.groupBy(block_keys).agg(
        F.count("*").alias("size"), first_record.alias("first_record")
    )
    so_far = Window.partitionBy(*FILE_CLAIM_KEY).orderBy("block")
    places = blocks.select(
        *block_keys,
        (F.sum("size").over(so_far) - F.col("size")).alias("earlier"),
        F.first("first_record").over(so_far).alias("claim"),
    )
    number = F.col("earlier") + F.row_number().over(
        Window.partitionBy(block_keys).orderBy("line_no")
    )
    numbered = records.join(
        places.filter("claim.has_physician"), block_keys
    ).withColumn("line_number", number)

    names = nested_literal(list(feed.spec.service_fields), "array<string>")
    prefix = F.concat(F.lit("LX"), zero_pad(F.col("line_number"), 3), F.lit("_"))
    keys = let(
        prefix, lambda prefix: F.transform(names, lambda name: F.concat(prefix, name))
    )
    fields = F.map_from_arrays(keys, "values").alias("service_fields")
    return numbered.select("file_name", "claim.line_no", "line_number", fields)


def aggregate_service_lines(lines: DataFrame) -> DataFrame:
    """Each claim's ``line_count`` and all its ``service_fields`` in one map.

    Lines are sorted and joined in blocks, so that the last step only strings a long claim's blocks together.
    """

    def joined(order: str) -> Column:
        return F.flatten(
            F.sort_array(F.collect_list(F.struct(order, "entries")))["entries"]
        )

    entries = lines.withColumn("entries", F.map_entries("service_fields"))
    blocks = _group_by_block(entries).agg(
        F.count("*").alias("lines"), joined("line_number").alias("entries")
    )
    return blocks.groupBy(*RECORD_KEY).agg(
        F.sum("lines").cast("int").alias("line_count"),
        F.map_from_entries(joined("block")).alias("service_fields"),
    )


def append_service_lines_json(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """The claims with all their service lines added to their JSON ``content``.

    Each line is rendered on its own, and only finished text is joined, first in blocks and then per claim.
    """
    text = F.to_json("service_fields")
    members = F.when(
        F.size("service_fields") > 0,
        F.concat(F.lit(","), F.substring(text, 2, F.length(text) - 2)),
    )
    rendered = lines.withColumn("members", members)
    blocks = _group_by_block(rendered).agg(
        concat_ordered(F.col("members"), "", "line_number").alias("members")
    )
    whole = blocks.groupBy(*RECORD_KEY).agg(
        concat_ordered(F.col("members"), "", "block").alias("members")
    )
    content = F.concat(
        F.left("content", F.length("content") - 1), "members", F.lit("}")
    )
    # Stored maps compress so well that either side could be mistaken for small enough to broadcast.
    return (
        claims.join(whole.hint("merge"), list(RECORD_KEY))
        .withColumn("content", content)
        .drop("members")
    )


def _group_by_block(lines: DataFrame) -> GroupedData:
    return lines.groupBy(
        *RECORD_KEY, F.floor(F.col("line_number") / _LINES_PER_BLOCK).alias("block")
    )


def explode_service_lines(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A typed row for each line number in each record's document. LX01 and LX001 are one line; the shorter key wins."""
    lines = with_document(records).select(
        *keys, F.explode(service_line_entries(F.col("document"))).alias("entries")
    )

    def field(name: str) -> Column:
        return F.expr(
            f"get(entries.value, int(array_position(entries.name, '{name}')) - 1)"
        )

    quantity = field("unit_quantity")
    typed = {
        "line_number": F.expr("entries[0].number"),
        "service_date": parse_compact_date(field("service_date")),
        **{name: field(name) for name in ("revenue_code", "cpt_code", "modifier1")},
        **{name: amount(field(name)) for name in ("charge", "non_covered_charge")},
        "unit_quantity": F.when(
            quantity.rlike(r"\A\d{1,9}\z"), quantity.try_cast("int")
        ),
    }
    return lines.select(*keys, *alias_columns(typed))


def with_charge_status(totals: DataFrame) -> DataFrame:
    """Add the ``discrepancy`` between ``total_charges`` and ``line_sum``, and the ``verdict`` on it."""
    stated = F.col("total_charges")
    line_sum = F.col("line_sum")
    return totals.withColumns(
        {
            "discrepancy": discrepancy(stated, line_sum),
            "verdict": classify_charge_balance(stated, line_sum),
        }
    )


def validate_totals(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare the total that each record's document states with the sum of its service lines."""
    document = F.col("document")
    amounts = {
        "total_charges": amount(document["total_charges"]),
        "line_sum": service_line_total(document),
    }
    measured = with_column_evaluated_once(
        with_document(records), "amounts", F.struct(*alias_columns(amounts))
    )
    return with_charge_status(measured.select(*keys, "amounts.*"))


def validate_feed_totals(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """The same comparison for freshly ingested claims and their rows of service lines, with their ``line_count``."""
    sums = (
        with_column_evaluated_once(
            lines, "charge", service_line_total(F.col("service_fields"))
        )
        .groupBy(*RECORD_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.when(F.count("charge") == F.count("*"), sum_money(F.col("charge"))).alias(
                "line_sum"
            ),
        )
    )
    stated = claims.select(
        *RECORD_KEY, amount(F.col("document")["total_charges"]).alias("total_charges")
    )
    return with_charge_status(stated.join(sums, list(RECORD_KEY)))


def summarize_charge_statuses(checked: DataFrame) -> DataFrame:
    """Claims, service lines and both kinds of total per file and verdict."""
    return checked.groupBy("file_name", "verdict").agg(
        F.count("*").alias("claims"),
        F.sum("line_count").alias("service_lines"),
        sum_money(F.col("total_charges")).alias("stated_charges"),
        sum_money(F.col("line_sum")).alias("line_charges"),
    )


def compute_discrepancy_quantiles(
    checked: DataFrame, key: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """How far wrong totals are off per ``key``, from mergeable sketches whose size does not depend on the group's."""
    quantiles = F.percentile_approx(
        "discrepancy", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    groups = (
        checked.filter("verdict IN ('repairable', 'too_far')")
        .groupBy(key)
        .agg(
            F.count("*").alias("records"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("quantiles"),
        )
    )
    rows = groups.select(
        key, "records", F.explode("quantiles").alias("percent", "discrepancy")
    )
    return rows.select(key, "percent", "records", "discrepancy")
