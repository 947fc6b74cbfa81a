"""Header validation, record parsing and deduplication for a customer's wide, delimited account feed.

A feed has one record per service line, each repeating its claim's fields. All operators take the lines of any number
of files as (file_name, line_no, line).
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.dates import compact_date
from claimyard.functions.expressions import nested_literal, let
from claimyard.functions.text import WORD_CHARACTERS, split_record, strip
from claimyard.operators.documents import with_column_evaluated_once
from claimyard.operators.joins import lacking, lookup
from claimyard.operators.ranking import keep_first
from claimyard.partitioning import repartition_if_needed
from claimyard.session import materialize
from claimyard.sources.lists import LookupLists

RECORD_KEY = ("file_name", "line_no")
CLAIM_KEY = ("patient_account", "statement_from", "statement_through")
FILE_CLAIM_KEY = ("file_name", *CLAIM_KEY)
DEFAULT_DELIMITER = "|"


@dataclass(frozen=True)
class FeedSpec:
    """The data contract for a customer's feed.

    ``claim_fields`` and ``service_fields`` map document keys to feed columns. ``own_payer`` is the name that identifies
    the billing office's own organisation among a claim's payers.
    """

    cust_id: int
    own_payer: str
    claim_fields: Mapping[str, str]
    service_fields: Mapping[str, str]
    header_digests: Collection[str]
    header_lengths: Collection[str]
    header_marker: str = "PATIENT_FIRST-NAME"

    @classmethod
    def from_lists(cls, lists: LookupLists, cust_id: int, own_payer: str) -> FeedSpec:
        """Build a spec from the 'feed_field', 'service_field' and 'feed_header' lookup lists."""
        return cls(
            cust_id,
            own_payer,
            claim_fields={key: column for column, key in lists.rules("feed_field")},
            service_fields={
                key: column for column, key in lists.rules("service_field")
            },
            header_digests=lists.terms("feed_header"),
            header_lengths=[length for _, length in lists.rules("feed_header")],
        )


def extract_normalized_headers(
    lines: DataFrame, skipped: DataFrame | None = None
) -> DataFrame:
    """Return the first line of each file not listed in ``skipped``, uppercased and with spaces and quotes removed.

    The header line numbers are materialized first, so the line text is never sorted or shuffled.
    """
    files = lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"), (F.count("*") - 1).alias("data_lines")
    )
    if skipped is not None:
        files = lacking(files, skipped, ["file_name"])
    header = F.upper(F.regexp_replace(strip(F.col("line")), "[ '\"]", ""))
    return lines.join(materialize(files, "first-lines"), list(RECORD_KEY)).select(
        "file_name",
        F.col("line_no").alias("header_line_no"),
        header.alias("header"),
        "data_lines",
    )


def validate_headers(headers: DataFrame, spec: FeedSpec) -> DataFrame:
    """Validate each header's length, marker column and digest, so a file with a changed layout is never loaded."""
    header = F.col("header")
    header_metrics = headers.withColumns(
        {
            "header_length": F.length(header),
            "has_marker": header.contains(spec.header_marker),
            "sha256": F.sha2(header, 256),
        }
    )
    verdict = (
        F.when(
            ~F.col("header_length").cast("string").isin(*spec.header_lengths),
            "bad_length",
        )
        .when(~F.col("has_marker"), "no_marker")
        .when(~F.col("sha256").isin(*spec.header_digests), "bad_digest")
        .otherwise("accepted")
    )
    return header_metrics.withColumn("verdict", verdict)


def detect_delimiter(headers: DataFrame) -> DataFrame:
    """Add each header's most frequent non-word character and its ``occurrences``, breaking ties by first appearance."""
    non_word_chars = F.col("_marks")

    def score_candidate(char: Column, index: Column) -> Column:
        count = F.length(non_word_chars) - F.length(F.replace(non_word_chars, char))
        return F.struct(
            count.alias("occurrences"),
            (-index).alias("earliness"),
            char.alias("delimiter"),
        )

    best = F.array_max(
        F.transform(
            F.array_distinct(F.regexp_extract_all(non_word_chars, F.lit("(?s)(.)"))),
            score_candidate,
        )
    )
    return (
        headers.withColumn(
            "_marks", F.regexp_replace("header", f"[{WORD_CHARACTERS}]+", "")
        )
        .withColumn("delimiter", F.ifnull(best["delimiter"], F.lit(DEFAULT_DELIMITER)))
        .withColumn("occurrences", F.ifnull(best["occurrences"], F.lit(0)))
        .drop("_marks")
    )


def build_header_report(validated_headers: DataFrame) -> DataFrame:
    """Return one row per file with its header validation result and the underlying metrics."""
    return validated_headers.select(
        "file_name", "header_length", "has_marker", "sha256", "verdict", "data_lines"
    )


@dataclass(frozen=True)
class _Layout:
    sha256: str
    delimiter: str
    columns: Sequence[str]


class Feed:
    """A batch of feed files with validated headers, excluding the files listed in ``skipped``.

    Each record holds its fields in one array, ``cells``, in the same column order regardless of its file's layout.
    Layouts are few, since each must match an allowed digest, so column indices are inlined into the expressions.
    """

    def __init__(
        self, lines: DataFrame, spec: FeedSpec, skipped: DataFrame | None = None
    ) -> None:
        self.spec = spec
        self.headers = materialize(
            detect_delimiter(
                validate_headers(extract_normalized_headers(lines, skipped), spec)
            ),
            "feed-headers",
        )
        accepted = self.headers.filter("verdict = 'accepted'")
        layout_rows = (
            accepted.select("sha256", "delimiter", "header").distinct().collect()
        )
        self._layouts = [
            _Layout(row.sha256, row.delimiter, row.header.split(row.delimiter))
            for row in sorted(layout_rows)
        ]
        self._columns = list(
            dict.fromkeys(
                column for layout in self._layouts for column in layout.columns
            )
        )

        digests = nested_literal(
            [layout.sha256 for layout in self._layouts], "array<string>"
        )
        layout_number = F.array_position(digests, F.col("sha256")).alias("layout")
        files = accepted.select("file_name", "header_line_no", layout_number)
        self._data = lookup(repartition_if_needed(lines), files, ["file_name"]).filter(
            "line_no > header_line_no"
        )

    def position(self, column: str) -> int:
        """Return a feed column's index in ``cells``. Columns absent from every file map to a trailing empty cell."""
        return (
            self._columns.index(column)
            if column in self._columns
            else len(self._columns)
        )

    def cell(self, column: str | Column) -> Column:
        """Return the raw value of a feed column by name or index, or '' if the column is missing."""
        return (
            F.expr(f"cells[{self.position(column)}]")
            if isinstance(column, str)
            else F.get("cells", column)
        )

    def field(self, key: str) -> Column:
        """Return the stripped value of the feed column mapped to a document key."""
        return strip(self.cell(self.spec.claim_fields.get(key, "")))

    def records(self) -> DataFrame:
        """Return every line after an accepted header, with its ``cells``, claim key and ``has_physician``.

        These columns are all null if the line is malformed, meaning it has invalid quoting or the wrong field count.
        """
        return with_column_evaluated_once(self._data, "cells", self._cells).withColumns(
            self._claim_columns
        )

    def well_formed(self) -> DataFrame:
        """Return the records that parsed successfully."""
        return self.records().filter("cells IS NOT NULL")

    def claims(self) -> DataFrame:
        """Return the first record of each claim in each file, with its ``cells``, provided it has a physician."""
        return self._as_claims(self._first_records())

    def claims_and_malformed(self) -> tuple[DataFrame, DataFrame]:
        """Return ``claims`` and the raw malformed lines, computed in a single pass over the feed."""
        first_records = materialize(self._first_records(), "first-records")
        malformed = first_records.filter("has_physician IS NULL").select(
            *RECORD_KEY, "line"
        )
        return self._as_claims(repartition_if_needed(first_records)), malformed

    def outcomes(self) -> DataFrame:
        """Return every record with its claim key and outcome: 'kept', 'duplicate', 'no_physician' or 'malformed'."""
        records = materialize(
            self.records().select(*RECORD_KEY, *self._claim_columns), "feed-keys"
        )
        first_lines = records.groupBy(*FILE_CLAIM_KEY).agg(
            F.min("line_no").alias("first_line_no")
        )
        outcome = (
            F.when(F.isnull("first_line_no"), "malformed")
            .when(F.col("line_no") > F.col("first_line_no"), "duplicate")
            .when(F.col("has_physician"), "kept")
            .otherwise("no_physician")
        )
        return lookup(records, first_lines, FILE_CLAIM_KEY).select(
            *RECORD_KEY, *CLAIM_KEY, outcome.alias("outcome")
        )

    def _first_records(self) -> DataFrame:
        """Deduplicate by file and claim, keeping all malformed lines. Shuffles raw lines, as cells are 5x larger."""
        malformed_key = F.when(F.isnull("cells"), F.col("line_no")).alias("alone")
        records = self.records().select(
            *FILE_CLAIM_KEY, malformed_key, "line_no", "has_physician", "layout", "line"
        )
        return keep_first(records, [*FILE_CLAIM_KEY, "alone"], "line_no").drop(
            *CLAIM_KEY, "alone"
        )

    def _as_claims(self, first_records: DataFrame) -> DataFrame:
        return with_column_evaluated_once(
            first_records.filter("has_physician"), "cells", self._cells
        ).select(*RECORD_KEY, "cells")

    @cached_property
    def _claim_columns(self) -> dict[str, Column]:
        columns = {
            "patient_account": strip(self.cell("PATIENT_ACCOUNT_NUMBER")),
            "statement_from": compact_date(strip(self.cell("STATEMENT_FROM"))),
            "statement_through": compact_date(strip(self.cell("STATEMENT_THROUGH"))),
            "has_physician": strip(self.cell("ATT_PRV_NM_ID_LAST_NAME")) != "",
        }
        return {
            name: F.when(F.isnotnull("cells"), value) for name, value in columns.items()
        }

    @cached_property
    def _cells(self) -> Column:
        cells = F.lit(None).cast("array<string>")
        for layout_number, layout in enumerate(self._layouts, 1):
            cells = F.when(
                F.col("layout") == layout_number, self._cells_in(layout)
            ).otherwise(cells)
        return cells

    def _cells_in(self, layout: _Layout) -> Column:
        num_columns = len(layout.columns)

        def align_fields(fields: Column) -> Column:
            has_expected_size = F.size(fields) == num_columns + 1
            if layout.columns == self._columns:
                return F.when(has_expected_size, fields)
            column_indices = {
                column: index for index, column in enumerate(layout.columns)
            }
            source_indices = nested_literal(
                [
                    *(
                        column_indices.get(column, num_columns)
                        for column in self._columns
                    ),
                    num_columns,
                ],
                "array<int>",
            )
            return F.when(
                has_expected_size,
                F.transform(source_indices, lambda index: fields[index]),
            )

        padded_line = F.concat("line", F.lit(layout.delimiter))
        return let(split_record(padded_line, layout.delimiter), align_fields)
