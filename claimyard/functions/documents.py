"""Column expressions for claim documents: flat JSON objects with no fixed schema.

Documents are parsed as ``map<string,string>``, which keeps a missing key, null and '' distinct. Updates are applied to
the raw JSON text so that untouched members keep their JSON type and formatting. A patch is a map of the fields to set.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimyard.functions.expressions import let, alias_columns
from claimyard.functions.money import MONEY_TYPE, amount
from claimyard.functions.text import strip

DOCUMENT_TYPE = "map<string,string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?"
_INEXACT_NUMBER_PATTERN = r':(?! ?")\s*(?:-0|-?\d+[.eE])'
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^":]+|:(?!\s*-?\d))*+:\s*)({_NUMBER_PATTERN})'
)
_NEXT_MEMBER_PATTERN = (
    rf"\G\s*[{{,]\s*({_STRING_PATTERN}\s*:\s*(?:{_STRING_PATTERN}|[\w.+-]+))"
)


def parse_document(text: Column) -> Column:
    """Parse text into a map of fields, or return null unless it is exactly one valid JSON object.

    ``from_json`` alone ignores trailing content and normalises 1.50 to 1.5. Cheap checks detect the few rows where
    either can happen, and only those take the slow path.
    """
    ends_at_first_brace = F.octet_length(
        F.substring_index(text, "}", 1)
    ) + 1 == F.octet_length(text)
    no_trailing_content = ends_at_first_brace | _is_single_json_value(text)
    with_quoted_numbers = F.when(
        text.rlike(_INEXACT_NUMBER_PATTERN),
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    )
    return F.from_json(
        F.when(no_trailing_content, with_quoted_numbers.otherwise(text)),
        DOCUMENT_TYPE,
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_value(text: Column) -> Column:
    """Check that the text wrapped in a JSON array parses as one element, and as two with a sentinel appended."""
    length, length_with_sentinel = (
        F.json_array_length(F.format_string(template, text))
        for template in ("[%s]", "[%s,0]")
    )
    return (length == 1) & (length_with_sentinel == 2)


def serialize_document(document: Column, numeric_keys: Sequence[str]) -> Column:
    """Serialise a document as single-line JSON, with integers under ``numeric_keys`` as numbers and the rest as strings.

    Quotes inside values are escaped, so matching members by regex is safe, and much faster than rebuilding the map.
    """
    text = F.to_json(document)
    for key in numeric_keys:
        text = F.regexp_replace(
            text, rf'"{re.escape(key)}":"(0|-?[1-9]\d*)"', f'"{key}":$1'
        )
    return text


def to_single_line(content: Column) -> Column:
    """Collapse a valid document to one line for a dump. Line breaks only occur between members, never inside values."""
    return strip(F.regexp_replace(content, r"[\r\n]", " "))


def merge_patches(*patches: Column) -> Column:
    """Merge patches in order, keeping the last value for each key and skipping null patches."""

    def merge(acc: Column, patch: Column) -> Column:
        return F.map_concat(_drop_patched_keys(acc, patch), patch)

    return F.aggregate(
        F.array_compact(F.array(*patches)), F.create_map().cast(DOCUMENT_TYPE), merge
    )


def patch_document(content: Column, patch: Column) -> Column:
    """Upsert the patch's fields into the JSON text of a valid document; an empty patch is a no-op."""
    members = F.zip_with(
        F.json_object_keys(content),
        F.regexp_extract_all(content, F.lit(_NEXT_MEMBER_PATTERN)),
        lambda key, text: F.struct(key.alias("key"), text.alias("text")),
    )

    def apply_patch(members: Column) -> Column:
        unchanged_members = F.filter(
            members, lambda member: ~F.array_contains(F.map_keys(patch), member["key"])
        )["text"]
        flat_json = F.concat(
            F.lit("{"),
            F.concat_ws(", ", unchanged_members, F.substr(F.to_json(patch), F.lit(2))),
        )
        return F.when(F.forall(members["text"], F.isnotnull), flat_json).otherwise(
            _patch_nested(content, patch)
        )

    return F.when(F.size(patch) > 0, let(members, apply_patch)).otherwise(content)


def _patch_nested(content: Column, patch: Column) -> Column:
    """Patch a nested document, whose members a regex cannot extract, using variants to preserve types and values."""
    variant_map_type = "map<string,variant>"
    return F.to_json(
        F.map_concat(
            _drop_patched_keys(F.from_json(content, variant_map_type), patch),
            patch.cast(variant_map_type),
        )
    )


def _drop_patched_keys(fields: Column, patch: Column) -> Column:
    return F.map_filter(
        fields, lambda key, _: ~F.array_contains(F.map_keys(patch), key)
    )


def service_line_total(document: Column) -> Column:
    """Sum the covered service-line charges exactly: 0 if there are none, null if a non-empty charge is invalid."""

    def is_covered_charge(key: Column, value: Column) -> Column:
        return (
            key.contains("charge")
            & key.contains("LX")
            & ~key.contains("non_covered")
            & (value != "")
        )

    accumulator_type = "decimal(38,2)"
    charges = F.ifnull(
        F.map_values(F.map_filter(document, is_covered_charge)), F.array()
    )
    return F.aggregate(
        charges,
        F.lit(0).cast(accumulator_type),
        lambda acc, charge: acc + amount(charge),
    ).try_cast(MONEY_TYPE)


def service_line_entries(document: Column) -> Column:
    """Group service-line fields by line number into arrays of (number, width, name, value), shortest key prefix first.

    Entries are sorted once and split where the line number changes, so long claims cost no more per line than short ones.
    """

    def parse_entry(field: Column) -> Column:
        key = field["key"]
        width = F.instr(key, "_")
        parts = {
            "number": F.substring(key, 3, width - 3).cast("int"),
            "width": width,
            "name": F.substr(key, width + 1),
            "value": field["value"],
        }
        return F.struct(*alias_columns(parts))

    def group_by_line_number(entries: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~F.get(entries, index - 1)["number"].eqNullSafe(
                F.get(entries, index)["number"]
            )

        def split_at(boundaries: Column) -> Column:
            return F.transform(
                boundaries,
                lambda start, index: F.slice(
                    entries, start + 1, F.get(boundaries, index + 1) - start
                ),
            )

        return F.array_compact(
            let(F.filter(F.sequence(F.lit(0), F.size(entries)), is_boundary), split_at)
        )

    line_fields = F.filter(
        F.map_entries(document), lambda field: field["key"].rlike(r"(?s)\ALX\d{2,3}_.")
    )
    return let(
        F.sort_array(F.transform(line_fields, parse_entry)), group_by_line_number
    )
