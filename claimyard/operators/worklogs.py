"""Process the daily work logs, where the billing run lists records it could not send and staff note their fixes.

Each line starts with the seven-digit key of a billing record::

    1000001 | A COMPANY NAME THAT IS TOO LONG FOR A CLAIM (changed to A SHORTER NAME)
    I1000002|100 MAIN ST,SPRINGFIELD,IL (to add zip 62701)
    1000003 : no dx_code_desc
    1000004: some other issue

All operators accept lines from any number of logs, with the schema (file_name, line_no, line).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.addresses import split_address
from claimyard.functions.expressions import alias_columns
from claimyard.functions.names import (
    MAX_NAME_LENGTH,
    AbbreviationRules,
    abbreviate_name,
)
from claimyard.functions.text import strip
from claimyard.operators.addresses import PostalIndex, resolve_addresses
from claimyard.operators.joins import lookup
from claimyard.operators.key_sets import build_key_bitmap
from claimyard.operators.ranking import keep_last
from claimyard.sources.lists import LookupLists

# Minimum line length for a name request: the key, the separator and a name at the claim's length limit.
_NAME_LINE_LENGTH = 39

_RESOLUTION_COLUMNS = (
    "file_name",
    "line_no",
    "kind",
    "pm_sk",
    "proposal",
    "change_line",
    "first_asked",
)
_COUNT_COLUMNS = ("names_changed", "names_remaining", "zips_changed", "zips_remaining")

# Maps each correctable document field to the regex that captures its new value from a note.
_CORRECTION_PATTERNS = {
    "employer": r"(?s)\A\d{7}\s\|\s.*\(changed to (.*)\)\z",
    "patient_zip": r"(?s)\AI\d{7}.*\(to add zip (\d{5})\)\z",
}


def load_abbreviations(lists: LookupLists) -> AbbreviationRules:
    """Load the abbreviation rules from the 'name_substring' and 'name_word' lookup lists."""
    return AbbreviationRules(lists.rules("name_substring"), lists.rules("name_word"))


def _extract_record_key(line: Column) -> Column:
    return F.regexp_extract(line, r"\d{7}", 0)


def _is_zip_request(line: Column) -> Column:
    return line.rlike(r"\AI\d{7}") & line.contains("|") & ~line.contains("to add zip")


def propose_names(logs: DataFrame, rules: AbbreviationRules) -> DataFrame:
    """Propose an abbreviation for each overlong company name that has not been corrected yet."""
    line = F.col("line")
    is_name_request = (
        line.rlike(r"\A\d{7}\s\|\s")
        & (F.length(line) >= _NAME_LINE_LENGTH)
        & ~line.contains("changed to")
    )
    name = F.split_part(strip(line), F.lit(" | "), F.lit(2))
    proposals = logs.filter(is_name_request).withColumn(
        "proposal", abbreviate_name(name, rules)["short_name"]
    )
    change_line = F.concat(strip(line), F.lit(" (changed to "), "proposal", F.lit(")"))
    columns = {
        "kind": F.lit("name"),
        "pm_sk": _extract_record_key(line),
        "change_line": change_line,
    }
    return proposals.withColumns({**columns, "first_asked": F.col("line_no")}).select(
        *_RESOLUTION_COLUMNS
    )


def propose_zips(
    logs: DataFrame,
    postal_index: PostalIndex,
    street_suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """Look up ``zip5`` for the last open request per log and key. Unmatched requests get no note in ``change_line``.

    ``first_asked`` is the line number of the key's first request. If ``street_suffixes`` is given, unmatched addresses
    are retried with any text after the street suffix removed.
    """
    key, address = (
        strip(F.split_part(F.col("line"), F.lit("|"), F.lit(position)))
        for position in (1, 2)
    )
    requests = logs.filter(_is_zip_request(F.col("line"))).select(
        "file_name", key.alias("request_key"), "line_no", address.alias("address")
    )
    last_requests = requests.groupBy("file_name", "request_key").agg(
        F.max("line_no").alias("line_no"),
        F.max_by("address", "line_no").alias("address"),
        F.min("line_no").alias("first_asked"),
    )
    resolved = resolve_addresses(
        last_requests, split_address(F.col("address")), postal_index, street_suffixes
    )
    note = F.concat(F.lit("(to add zip "), "postal.zip5", F.lit(")"))
    change_line = F.concat_ws(
        "", "request_key", F.lit("|"), "address", F.lit(" "), note
    )
    return resolved.select(
        *requests.columns,
        "postal.zip5",
        change_line.alias("change_line"),
        "first_asked",
    )


def resolve_requests(
    logs: DataFrame, postal_index: PostalIndex, lists: LookupLists
) -> DataFrame:
    """Resolve the 'name' and 'zip' requests, returning a ``proposal`` and ``change_line`` for each."""
    zip_proposals = propose_zips(
        logs, postal_index, lists.terms("street_suffix")
    ).withColumns(
        {
            "kind": F.lit("zip"),
            "pm_sk": _extract_record_key(F.col("request_key")),
            "proposal": F.col("zip5"),
        }
    )
    return propose_names(logs, load_abbreviations(lists)).unionByName(
        zip_proposals.select(*_RESOLUTION_COLUMNS)
    )


def count_requests(logs: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Count changed and remaining requests per log. A change log is ``released`` if it contains any request."""
    is_name = F.col("kind") == "name"
    is_within_limit = F.length("proposal") <= MAX_NAME_LENGTH
    has_proposal = F.isnotnull("proposal")
    conditions = (
        is_name & is_within_limit,
        is_name & ~is_within_limit,
        ~is_name & has_proposal,
        ~is_name & ~has_proposal,
    )
    counts = _count_per_log(logs, resolutions, dict(zip(_COUNT_COLUMNS, conditions)))
    return counts.withColumn("released", F.greatest(*_COUNT_COLUMNS) > 0)


def count_zip_requests(logs: DataFrame, zip_proposals: DataFrame) -> DataFrame:
    """Count ``changed`` and ``remaining`` ZIP requests per log."""
    return _count_per_log(
        logs,
        zip_proposals,
        {"changed": F.isnotnull("zip5"), "remaining": F.isnull("zip5")},
    )


def _count_per_log(
    logs: DataFrame, resolutions: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    counts = resolutions.groupBy("file_name").agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return (
        logs.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)
    )


def change_logs(resolutions: DataFrame, counts: DataFrame) -> DataFrame:
    """Build each log's change log lines by ``section``: names and ZIPs in first-request order, then the counts."""
    section = F.when(F.col("kind") == "name", 1).otherwise(2)
    columns = {
        "section": section,
        "line_no": F.col("first_asked"),
        "line": F.col("change_line"),
    }
    return resolutions.select("file_name", *alias_columns(columns)).unionByName(
        format_count_lines(counts)
    )


def format_count_lines(counts: DataFrame) -> DataFrame:
    """Format each change log's footer: a blank line followed by the counts for each request type."""
    count_lines = [
        F.format_string(
            f"{kind} changed %d, {kind} remaining %d",
            f"{kind}s_changed",
            f"{kind}s_remaining",
        )
        for kind in ("name", "zip")
    ]
    footer_lines = F.posexplode(F.array(F.lit(""), *count_lines)).alias(
        "line_no", "line"
    )
    return counts.select("file_name", F.lit(3).alias("section"), footer_lines)


def merge_change_logs(logs: DataFrame, change_log_lines: DataFrame) -> DataFrame:
    """Drop each log's open ZIP requests and append its change log. ``line_no`` becomes a (part, line_no) sort key."""

    def with_sort_key(lines: DataFrame, part: int) -> DataFrame:
        return lines.withColumn(
            "line_no", F.struct(F.lit(part).alias("part"), "line_no")
        )

    return with_sort_key(logs.filter(~_is_zip_request(F.col("line"))), 1).unionByName(
        with_sort_key(change_log_lines, 2)
    )


def annotate_zips(
    logs: DataFrame, postal_index: PostalIndex, street_suffixes: Sequence[str]
) -> DataFrame:
    """Replace the open ZIP requests in each log with the change lines from ``propose_zips``."""
    change_lines = propose_zips(logs, postal_index, street_suffixes).selectExpr(
        "file_name", "line_no", "change_line AS line"
    )
    return logs.filter(~_is_zip_request(F.col("line"))).unionByName(change_lines)


def _classify_open_issue(line: Column) -> Column:
    is_unresolved = ~line.contains("to change") & ~line.contains("to add")
    return (
        F.when(line.rlike(r"\AI\d{7}\|") & is_unresolved, "no found insured zip")
        .when(line.rlike(r"\A\d{7}\s:\sno\sdx_code_desc"), "no dx_code_desc (full)")
        .when(line.rlike(r"\A\d{7}:\s[\p{L}0-9_]"), "other issues")
    )


def _has_correction_note(line: Column) -> Column:
    return line.contains("(changed to ") | line.contains("(to add zip ")


def filter_relevant_lines(logs: DataFrame) -> DataFrame:
    """Keep the lines that may flag or correct a record."""
    return logs.filter(
        _has_correction_note(F.col("line"))
        | _classify_open_issue(F.col("line")).isNotNull()
    )


def extract_open_issues(logs: DataFrame) -> DataFrame:
    """Return (reason, vx_pm_sk) for each line that reports an unresolved issue."""
    issue_cols = {
        "reason": _classify_open_issue(F.col("line")),
        "vx_pm_sk": _extract_record_key(F.col("line")),
    }
    return logs.select(*alias_columns(issue_cols)).filter("reason IS NOT NULL")


def build_flagged_key_bitmap(logs: DataFrame) -> DataFrame:
    """Build a key bitmap of the records whose claims must not be sent."""
    return build_key_bitmap(extract_open_issues(logs), "vx_pm_sk")


def removal_counts(logs: DataFrame, claims: DataFrame) -> DataFrame:
    """Count log lines, flagged keys and removed claims per reason. Both sides are pre-aggregated before the join."""
    lines_per_key = (
        extract_open_issues(logs)
        .groupBy("reason", "vx_pm_sk")
        .agg(F.count("*").alias("lines"))
    )
    claims_per_key = claims.groupBy("vx_pm_sk").agg(F.count("*").alias("claims"))
    return (
        lookup(lines_per_key, claims_per_key, ["vx_pm_sk"])
        .groupBy("reason")
        .agg(
            F.sum("lines").alias("log_lines"),
            F.count("*").alias("flagged_keys"),
            F.zeroifnull(F.sum("claims")).alias("removed_claims"),
        )
    )


def extract_corrections(logs: DataFrame) -> DataFrame:
    """Return (file_name, line_no, pm_sk, field, new_value) for each line with a correction note."""
    line = F.col("line")

    def parse_correction(field: str, pattern: str) -> Column:
        struct_fields = {
            "field": F.lit(field),
            "new_value": F.regexp_extract(line, pattern, 1),
        }
        return F.when(line.rlike(pattern), F.struct(*alias_columns(struct_fields)))

    corrections = [
        parse_correction(field, pattern)
        for field, pattern in _CORRECTION_PATTERNS.items()
    ]
    correction_lines = logs.filter(_has_correction_note(line)).withColumn(
        "line", strip(line)
    )
    key = _extract_record_key(line).try_cast("bigint").alias("pm_sk")
    return correction_lines.select(
        "file_name", "line_no", key, F.inline(F.array_compact(F.array(*corrections)))
    )


def exclude_overlong_names(corrections: DataFrame) -> DataFrame:
    """Exclude names in square brackets, which could not be shortened enough and need manual review."""
    new_value = F.col("new_value")
    return corrections.filter(~(new_value.startswith("[") & new_value.endswith("]")))


def build_latest_patches(corrections: DataFrame) -> DataFrame:
    """Return (pm_sk, patch) for each corrected record, using each field's last correction in the latest log."""
    latest_corrections = keep_last(
        corrections, ["pm_sk", "field"], F.struct("file_name", "line_no")
    )
    entries = F.sort_array(F.collect_list(F.struct("field", "new_value")))
    return latest_corrections.groupBy("pm_sk").agg(
        F.map_from_entries(entries).alias("patch")
    )
