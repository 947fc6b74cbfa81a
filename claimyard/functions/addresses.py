"""Column expressions for parsing, normalising and formatting postal addresses."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimyard.functions.text import null_to_empty, strip_punctuation


class Address(NamedTuple):
    """The columns of a raw, unnormalised address."""

    street: Column
    city: Column
    state: Column
    zip_code: Column | None = None


def normalize_place(text: Column) -> Column:
    """Uppercase a street, city or state and strip its punctuation for matching."""
    return strip_punctuation(F.upper(text))


def zip5(zip_code: Column) -> Column:
    """Return the first five characters of a ZIP code, without validating them."""
    return zip_code.substr(1, 5)


def cut_after_suffix(street: Column, suffixes: Sequence[str]) -> Column:
    """Truncate a normalised street after its first street suffix: '5 OAK AVE APT 2' becomes '5 OAK AVE'."""
    suffix_pattern = "|".join(
        re.escape(suffix) for suffix in suffixes if " " not in suffix
    )
    return (
        F.regexp_replace(street, f"(?s)(?<![^ ])({suffix_pattern}) .*", "$1")
        if suffix_pattern
        else street
    )


def split_address(address: Column) -> Address:
    """Split 'street,city,state' into an ``Address``; missing parts are ''."""
    return Address(
        *[F.split_part(address, F.lit(","), F.lit(position)) for position in (1, 2, 3)]
    )


def format_canonical_address(entry: Column) -> Column:
    """Format a directory entry as 'street,city,ST zip5zip4', replacing hyphens in the street with spaces."""
    street = F.regexp_replace(entry["street"], r"\s*-+\s*", " ")
    parts = (
        street,
        entry["city"],
        entry["state"],
        entry["zip5"],
        null_to_empty(entry["zip4"]),
    )
    return F.when(entry.isNotNull(), F.format_string("%s,%s,%s %s%s", *parts))


def format_display_address(document: Column, party: str) -> Column:
    """Format the 'patient' or 'facility' address as 'addr1, addr2, city, state zip', always keeping the separators."""
    parts = [
        null_to_empty(document[f"{party}_{part}"])
        for part in ("addr1", "addr2", "city", "state", "zip")
    ]
    return F.format_string("%s, %s, %s, %s %s", *parts)
