"""General text cleaning. Whitespace and digits are ASCII only; letters include all Unicode letters."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimyard.functions.expressions import nested_literal, let

WHITESPACE = " \t\n\x0b\f\r"
WORD_CHARACTERS = r"\p{L}0-9_"

ReplacementRules = Sequence[tuple[str, str]]


def whole_word_pattern(term: str) -> str:
    """Return a regex that matches the literal ``term`` with no word character directly before or after it."""
    return f"(?<![{WORD_CHARACTERS}]){re.escape(term)}(?![{WORD_CHARACTERS}])"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def collapse(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def digits(text: Column) -> Column:
    """Remove all non-digit characters."""
    return F.regexp_replace(text, r"\D+", "")


def remove_literal(text: Column, literal: str) -> Column:
    """Remove every occurrence of a literal substring."""
    return F.replace(text, F.lit(literal))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.ifnull(text, F.lit(""))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def blank_if(text: Column, placeholder: str, replacement: str | None) -> Column:
    """Replace the whole value with ``replacement`` if it contains ``placeholder``, ignoring case."""
    return F.when(F.lower(text).contains(placeholder.lower()), replacement).otherwise(
        text
    )


def contains_any(text: Column, terms: Iterable[str] | Column) -> Column:
    """Check whether the text contains any literal term, ignoring case. Terms passed as a column must be lowercase."""
    if not isinstance(terms, Column):
        terms = nested_literal([term.lower() for term in terms], "array<string>")
    return let(
        F.lower(text),
        lambda lowered: F.exists(terms, lambda term: lowered.contains(term)),
    )


def concat_ordered(text: Column, separator: str, *order_by: Column | str) -> Column:
    """Aggregate function that joins the non-null values with ``separator``, sorted by ``order_by``."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text.alias("_text"))))["_text"],
        separator,
    )


def strip_punctuation(text: Column) -> Column:
    """Replace ASCII punctuation except '&' with spaces and collapse whitespace."""
    return F.trim(F.regexp_replace(text, r"[[\p{Punct}\s]&&[^&]]+", " "))


def dedupe_words(text: Column) -> Column:
    """Keep the first occurrence of each space-separated word."""
    return F.array_join(F.array_distinct(F.array_remove(F.split(text, " "), "")), " ")


def truncate_at_markers(text: Column, markers: Sequence[str]) -> Column:
    """For each marker present as a space-delimited word, truncate the text before its first whole-word occurrence."""
    rules = [
        {"word": f" {marker} ", "tail": f"(?s){whole_word_pattern(marker)}.*"}
        for marker in markers
    ]
    space = F.lit(" ")

    def truncate(acc: Column, rule: Column) -> Column:
        has_marker = F.concat(space, acc, space).contains(rule["word"])
        return F.when(has_marker, F.regexp_replace(acc, rule["tail"], "")).otherwise(
            acc
        )

    return F.aggregate(
        nested_literal(rules, "array<struct<word:string,tail:string>>"), text, truncate
    )


def replace_substrings(text: Column, rules: ReplacementRules) -> Column:
    """Apply (term, replacement) rules in order to whitespace-collapsed text, including matches inside words."""
    return _apply_replacements(
        text, [(term, re.escape(term), value) for term, value in rules]
    )


def replace_words(text: Column, rules: ReplacementRules) -> Column:
    """Apply (term, replacement) rules in order to whitespace-collapsed text, matching whole words only."""
    return _apply_replacements(
        text, [(term, whole_word_pattern(term), value) for term, value in rules]
    )


def _apply_replacements(text: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Apply each rule to the previous rule's output. A substring check skips the regex for rules that cannot match."""
    escaped_rules = [
        {"term": term, "pattern": pattern, "value": re.sub(r"[\\$]", r"\\\g<0>", value)}
        for term, pattern, value in rules
    ]

    def apply_rule(acc: Column, rule: Column) -> Column:
        replaced = collapse(F.regexp_replace(acc, rule["pattern"], rule["value"]))
        return F.when(acc.contains(rule["term"]), replaced).otherwise(acc)

    return F.aggregate(
        nested_literal(
            escaped_rules, "array<struct<term:string,pattern:string,value:string>>"
        ),
        text,
        apply_rule,
    )


def split_record(line: Column, delimiter: str) -> Column:
    """Split a delimited record into fields, or return null if its quoting is malformed.

    A quoted field must close immediately before a delimiter or the end of the line. A quote is only special at the
    start of a field; inside a quoted field, a doubled quote is an escaped quote. Spark's CSV reader parses malformed
    quoting leniently, which would let misaligned columns into claims.
    """
    sep = re.escape(delimiter)
    quoted_field = rf'{sep}"[^"]*(?:""[^"]*)*+"(?={sep}|\z)'
    plain_fields = rf'(?:{sep}(?!")[^{sep}]*)++'
    prefixed_line = F.concat(F.lit(delimiter), line)

    def parse_segment(segment: Column) -> Column:
        unquoted = F.replace(
            F.substring(segment, 3, F.length(segment) - 3), F.lit('""'), F.lit('"')
        )
        plain = F.split(F.substr(segment, F.lit(2)), sep)
        return F.when(segment.startswith(f'{delimiter}"'), F.array(unquoted)).otherwise(
            plain
        )

    def parse_if_valid(segments: Column) -> Column:
        return F.when(
            F.array_join(segments, "") == prefixed_line,
            F.flatten(F.transform(segments, parse_segment)),
        )

    segments = F.regexp_extract_all(
        prefixed_line, F.lit(rf"\G(?:{quoted_field}|{plain_fields})"), 0
    )
    return F.when(line.contains('"'), let(segments, parse_if_valid)).otherwise(
        F.split(line, sep)
    )
