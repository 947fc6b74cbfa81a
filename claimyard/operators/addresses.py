"""Match input addresses against a postal directory of (street, city, state, zip5, zip4)."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.addresses import (
    Address,
    cut_after_suffix,
    normalize_place,
    zip5,
)
from claimyard.functions.expressions import nested_literal, is_true, alias_columns
from claimyard.operators.joins import having, lookup
from claimyard.partitioning import repartition_if_needed
from claimyard.session import materialize

DIRECTORY_COLUMNS = ("street", "city", "state", "zip5", "zip4")
PATIENT_ADDRESS_FIELDS = (
    "patient_addr1",
    "patient_city",
    "patient_state",
    "patient_zip",
)

# Maximum Levenshtein distance between an input street and a suggested street.
MAX_EDIT_DISTANCE = 2

# Blocks (same ZIP and house number) of up to this many streets are compared pairwise; larger ones join on signatures.
MAX_DIRECT_COMPARE_STREETS = 16

# Longer streets have too many deletion variants to enumerate, so they are matched on segment hashes instead.
LONG_STREET_LENGTH = 64

_HOUSE_KEY = ("_zip", "_house")
_LOOKUP_KEY = ("_street", "_zip", "_city", "_state")


def patient_address() -> Address:
    """Return an ``Address`` built from the ``PATIENT_ADDRESS_FIELDS`` columns."""
    return Address(*map(F.col, PATIENT_ADDRESS_FIELDS))


@dataclass(frozen=True)
class PostalIndex:
    """A lookup table of postal directory entries, keyed by (street, ZIP) and by (street, city, state).

    Keys with more than one distinct entry are excluded, so a lookup never fans out or matches an ambiguous address.
    """

    entries: DataFrame

    @classmethod
    def of(cls, directory: DataFrame) -> PostalIndex:
        """Build the index from a postal directory, using one scan and one aggregation for both key types."""
        normalized_df = repartition_if_needed(directory).select(
            *alias_columns(
                _normalize_address(Address(*map(F.col, ("street", "city", "state"))))
            ),
            F.col("zip5").alias("_zip"),
            F.struct(*DIRECTORY_COLUMNS).alias("entry"),
        )
        keyed_df = normalized_df.select(
            F.inline(
                F.array(_build_lookup_key(by_zip=True), _build_lookup_key(by_zip=False))
            ),
            "entry",
        )
        complete_df = keyed_df.filter(
            "_street != '' AND (_zip != '' OR (_city != '' AND _state != ''))"
        )
        unique_entry = F.expr("if(min(entry) = max(entry), min(entry), NULL) AS entry")
        return cls(
            complete_df.groupBy(*_LOOKUP_KEY)
            .agg(unique_entry)
            .filter("entry IS NOT NULL")
        )

    def stored(self) -> PostalIndex:
        """Return a materialized copy of the index, for jobs that query it repeatedly."""
        return PostalIndex(materialize(self.entries, "postal-index"))


def resolve_addresses(
    df: DataFrame,
    address: Address,
    postal_index: PostalIndex,
    suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """Add the matching directory entry (``postal``) and ``match_try`` to each distinct row; both are null if unmatched.

    Attempt 1 matches on street and ZIP, if the address has one. Attempt 2 matches on street, city and state. If
    ``suffixes`` is given, attempt 3 repeats that with the street truncated after its suffix. All attempts share one join.
    """
    input_df = df.withColumns(_normalize_address(address))
    entries = postal_index.entries
    keys_by_attempt = {2: _build_lookup_key(by_zip=False)}
    if address.zip_code is None:
        entries = entries.filter("_zip IS NULL")
    else:
        input_df, keys_by_attempt[1] = input_df.withColumn(
            "_zip", zip5(address.zip_code)
        ), _build_lookup_key(by_zip=True)
    if suffixes is not None:
        input_df = input_df.withColumn(
            "_cut", cut_after_suffix(F.col("_street"), suffixes)
        )
        keys_by_attempt[3] = F.when(
            F.col("_cut") != F.col("_street"),
            _build_lookup_key(by_zip=False, street="_cut"),
        )

    key_map = F.map_from_arrays(
        F.lit(list(keys_by_attempt)), F.array(*keys_by_attempt.values())
    )
    attempts_df = input_df.select(
        *df.columns, F.explode(key_map).alias("match_try", "_key")
    ).filter("_key IS NOT NULL")
    joined_df = lookup(
        attempts_df.select(*df.columns, "match_try", "_key.*"),
        entries,
        _LOOKUP_KEY,
        nulls_match=True,
    )
    hit = F.when(
        F.isnotnull("entry"), F.struct("match_try", F.col("entry").alias("postal"))
    )
    return (
        joined_df.groupBy(*df.columns)
        .agg(F.min(hit).alias("_hit"))
        .select(*df.columns, "_hit.*")
    )


def _normalize_address(address: Address) -> dict[str, Column]:
    return {
        name: normalize_place(part)
        for name, part in zip(("_street", "_city", "_state"), address)
    }


def _build_lookup_key(by_zip: bool, street: str = "_street") -> Column:
    """Build the index's join key struct, with nulls in the fields that this key type does not compare."""
    location_sql = (
        "_zip, string(NULL) AS _city, string(NULL) AS _state"
        if by_zip
        else "string(NULL) AS _zip, _city, _state"
    )
    return F.expr(f"struct({street} AS _street, {location_sql})")


def find_nearest_streets(
    df: DataFrame, address: Address, directory: DataFrame
) -> DataFrame:
    """Return the rows that fuzzy-match a directory street with the same ZIP and house number.

    Adds ``typed_street``, the nearest ``suggested_street`` (ties are broken lexicographically), its edit ``distance``
    and the number of ``candidates``. Each distinct spelling is searched once. In large (ZIP, house number) blocks, two
    spellings are compared only if deleting up to ``MAX_EDIT_DISTANCE`` characters from each can make them equal or, for
    long streets, if a segment of one occurs at nearly the same offset in the other. Every pair within that distance
    passes this filter, so the result is exact without an all-pairs comparison.
    """
    spelling_key = ["_zip", "typed_street"]
    input_df = df.withColumns(
        {
            "_zip": zip5(address.zip_code),
            "typed_street": normalize_place(address.street),
        }
    )
    input_df = _with_house_number(input_df, "typed_street").filter(
        "_zip != '' AND typed_street != ''"
    )
    input_df = materialize(input_df, "typed-streets")
    candidates_df = materialize(
        _get_candidate_streets(input_df.select(*_HOUSE_KEY).distinct(), directory),
        "listed-streets",
    )
    large_blocks = (
        candidates_df.groupBy(*_HOUSE_KEY)
        .agg((F.count("*") > MAX_DIRECT_COMPARE_STREETS).alias("_crowded"))
        .filter("_crowded")
    )

    input_signatures = _with_signatures(
        input_df.select(*_HOUSE_KEY, "typed_street").distinct(),
        "typed_street",
        large_blocks,
        MAX_EDIT_DISTANCE,
    )
    # Force a sort-merge join: Spark underestimates sizes after an explode, so neither side is safe to broadcast.
    candidate_signatures = _with_signatures(
        candidates_df, "suggested_street", large_blocks, 0
    ).hint("merge")
    pairs_df = input_signatures.join(candidate_signatures, [*_HOUSE_KEY, "_signature"])
    distance = F.levenshtein("typed_street", "suggested_street", MAX_EDIT_DISTANCE)
    matches_df = (
        pairs_df.select(*spelling_key, distance.alias("distance"), "suggested_street")
        .filter("distance > 0")
        .distinct()
    )
    nearest_df = matches_df.groupBy(spelling_key).agg(
        F.min(F.struct("distance", "suggested_street")).alias("best"),
        F.count("*").alias("candidates"),
    )
    suggestions_df = lookup(input_df, nearest_df, spelling_key).filter(
        "candidates IS NOT NULL"
    )
    return suggestions_df.select(
        *df.columns,
        "typed_street",
        "best.suggested_street",
        "best.distance",
        "candidates",
    )


def _with_house_number(streets: DataFrame, street_col: str) -> DataFrame:
    return streets.withColumn("_house", F.substring_index(street_col, " ", 1))


def _get_candidate_streets(house_keys: DataFrame, directory: DataFrame) -> DataFrame:
    street = normalize_place(F.col("street")).alias("suggested_street")
    streets = _with_house_number(
        repartition_if_needed(directory).select(F.col("zip5").alias("_zip"), street),
        "suggested_street",
    )
    return having(streets, house_keys, _HOUSE_KEY).distinct()


def _with_signatures(
    streets: DataFrame, street_col: str, large_blocks: DataFrame, max_edits: int
) -> DataFrame:
    """Explode each street into one row per signature; only streets that share a signature are compared.

    Streets in small blocks all get signature 0, so they are compared pairwise.
    """
    street = F.col(street_col)
    in_large_block = is_true(F.col("_crowded"))
    signature_arrays = (
        F.when(~in_large_block, F.expr("array(0L)")),
        F.when(
            in_large_block & (F.length(street) <= LONG_STREET_LENGTH),
            _deletion_hashes(street, MAX_EDIT_DISTANCE),
        ),
        F.when(
            in_large_block
            & (F.length(street) > LONG_STREET_LENGTH - MAX_EDIT_DISTANCE),
            _segment_hashes(street, max_edits),
        ),
    )
    signatures = F.flatten(F.array_compact(F.array(*signature_arrays)))
    return lookup(streets, large_blocks, _HOUSE_KEY).select(
        *_HOUSE_KEY, street, F.explode(signatures).alias("_signature")
    )


def _segment_hashes(text: Column, max_edits: int) -> Column:
    """Hash the substrings of ``text`` that could be a segment of a street at most ``max_edits`` edits away.

    There are ``MAX_EDIT_DISTANCE + 1`` segments, so by the pigeonhole principle at least one is unedited, though it
    may have shifted.
    """
    num_segments = MAX_EDIT_DISTANCE + 1
    offsets = range(-max_edits, max_edits + 1)
    alignments = [
        (segment, length_delta, shift)
        for segment, length_delta, shift in itertools.product(
            range(num_segments), offsets, offsets
        )
        if abs(shift) + abs(length_delta - shift) <= max_edits
    ]

    def hash_segment(alignment: Column) -> Column:
        segment = alignment[0]
        length = F.length(text) - alignment[1]
        shift = alignment[2]
        width = (length / num_segments).cast("int")
        return F.xxhash64(
            segment, length, F.substring(text, segment * width + shift + 1, width)
        )

    return F.transform(nested_literal(alignments, "array<array<int>>"), hash_segment)


def _deletion_hashes(text: Column, max_deletions: int) -> Column:
    """Hash every variant of ``text`` with up to ``max_deletions`` characters deleted."""

    def generate_single_deletions(variant: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(variant) + 1),
            lambda pos: F.overlay(variant, F.lit(""), pos, 1),
        )

    variants = F.array(text)
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_single_deletions))
        )
    return F.transform(variants, lambda variant: F.xxhash64(variant))
