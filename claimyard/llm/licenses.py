"""Licence scanning by canonical digests, in native expressions only.

A text is reduced to a canonical form, in the spirit of the SPDX matching guidelines, and the digest of that form is
joined with the digests of known licences. The whole text is looked up, which finds licence files, and so is each of its
lines, which finds the notices within other documents. A match is always of an entire text or line, never of a part.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.session import materialize

# A catalogue of up to so many digests, about 10 MB, is broadcast. A larger one is joined by a shuffle of digests.
_MAX_BROADCAST_DIGESTS = 100_000

# Spellings that mean the same in a licence, and the one that stands for them.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# A line that names who holds the rights. A line of a licence may begin with "copyright" or "(c)" too, so a year, a
# placeholder or a second sign must follow. "All rights reserved" on the next line belongs to the statement.
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE_PATTERN = (
    rf"(?md)^{_LINE_PREFIX_PATTERN}(?:©|copyright[ \t:]*+(?:\(c\)|©|\d{{4}}|[<\[{{])|\(c\)[ \t]*+(?:\d{{4}}|copyright\b)).*+"
    rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved{_LINE_PREFIX_PATTERN}$)?"
)
# Any run of separators within a line, except for a single space, which needs no replacing.
_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{N}\n]{2,}+|[^a-z \p{L}\p{N}\n]"


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(doc_id, canonical_sha256, text_license, licenses) of each document, given known (license, text) rows.

    text_license is the licence whose text the whole document is, or null. licenses lists, sorted, that one and those
    whose notice is a line of the document. A null text counts as empty and matches nothing. Rows with the same doc_id,
    null or not, and the same canonical text give one row. Catalogue rows without a name or without words are ignored,
    and a text listed under several names counts for the first in the alphabet.
    """
    units = docs.select(
        "doc_id", canonicalize_lines(F.col("text")).alias("lines")
    ).select(
        "doc_id",
        F.transform(
            F.array_prepend("lines", F.array_join("lines", " ")), _canonical_digest
        ).alias("digests"),
    )
    lookups = units.select(
        "doc_id",
        F.col("digests")[0].alias("canonical_sha256"),
        F.posexplode_outer("digests").alias("unit", "digest"),
    )
    whole = F.col("unit") == 0
    found = lookups.join(_catalogue_digests(catalogue), "digest", "left").filter(
        whole | F.col("license").isNotNull()
    )
    return found.groupBy("doc_id", "canonical_sha256").agg(
        F.min(F.when(whole, F.col("license"))).alias("text_license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    )


def canonicalize_lines(text: Column) -> Column:
    """The lines of a text as lower-case words between single spaces, without copyright statements and empty lines."""
    lowered = F.replace(
        F.lower(F.coalesce(text, F.lit(""))), F.lit("&"), F.lit(" and ")
    )
    lines = F.split(
        F.regexp_replace(
            F.regexp_replace(lowered, _COPYRIGHT_LINE_PATTERN, ""),
            _SEPARATOR_PATTERN,
            " ",
        ),
        "\n",
    )
    return F.array_remove(F.transform(lines, lambda line: F.trim(line)), "")


def _canonical_digest(words: Column) -> Column:
    """The SHA-256 of words with their spellings made uniform. One search spares most texts the replacements.

    Spaces are doubled meanwhile, as a replacement takes up the space on both sides and the next word may need it too.
    """
    padded = F.concat(F.lit(" "), words, F.lit(" "))
    spellings = [
        [f" {spelling.replace(' ', '  ')} " for spelling in pair]
        for pair in EQUIVALENT_SPELLINGS.items()
    ]
    steps = [(" ", "  "), *spellings, ("  ", " ")]
    uniform = functools.reduce(
        lambda text, step: F.replace(text, *map(F.lit, step)), steps, padded
    )
    has_variant = padded.rlike(f" (?:{'|'.join(EQUIVALENT_SPELLINGS)}) ")
    return F.sha2(F.when(has_variant, F.trim(uniform)).otherwise(words), 256)


def _catalogue_digests(catalogue: DataFrame) -> DataFrame:
    words = F.array_remove(
        F.array(F.array_join(canonicalize_lines(F.col("text")), " ")), ""
    )
    digests = catalogue.select(
        "license", F.explode(F.transform(words, _canonical_digest)).alias("digest")
    ).dropna()
    known = materialize(
        digests.groupBy("digest").agg(F.min("license").alias("license")), "licenses"
    )
    return F.broadcast(known) if known.count() <= _MAX_BROADCAST_DIGESTS else known
