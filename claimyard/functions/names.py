"""Company and facility names. Matching is case-sensitive, and case is never changed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimyard.functions.expressions import nested_literal, let
from claimyard.functions.text import (
    ReplacementRules,
    collapse,
    truncate_at_markers,
    dedupe_words,
    replace_substrings,
    replace_words,
    strip_punctuation,
    whole_word_pattern,
)

# Maximum length of a company name on a claim.
MAX_NAME_LENGTH = 30

# Legal suffixes and alias markers at which a company name is truncated, in the order they are tried.
COMPANY_MARKERS = (
    "DBA",
    "LLC",
    "INC",
    "COMPANY",
    "CO",
    "CORP",
    "CORPORATION",
    "ATTN",
    "PC",
    "FKA",
)

# Truncation markers for registered provider names, and the phrases that introduce a provider's owner.
PROVIDER_MARKERS = ("DBA", "INC", "LLC", "CO", "CORP", "CORPORATION")
OWNER_PHRASES = ("A CAMPUS OF", "A COMPANY OF")

# Terms that describe a facility's type rather than identify it, in the order they are removed.
GENERIC_FACILITY_TERMS = (
    "COMMUNITY HOSPITAL",
    "CENTER",
    "CTR",
    "MEDICAL",
    "MEDICAL CENTER",
    "REGIONAL CENTER",
    "HOSPITAL COMPANY",
    "HOSPITAL CENTER",
    "COMMUNITY",
    "HSP",
    "HEALTH CENTER",
    "HEALTH CTR",
)


@dataclass(frozen=True)
class AbbreviationRules:
    """Ordered replacement rules: ``substrings`` always apply, ``words`` only if the name is still too long."""

    substrings: ReplacementRules
    words: ReplacementRules


def clean_company_name(name: Column) -> Column:
    """Remove punctuation, the legal suffix, any alias and duplicate words from a company name."""
    care_of_normalized = F.regexp_replace(
        strip_punctuation(name), whole_word_pattern("C O"), "CO"
    )
    return dedupe_words(truncate_at_markers(care_of_normalized, COMPANY_MARKERS))


def abbreviate_name(
    name: Column, rules: AbbreviationRules, max_length: int = MAX_NAME_LENGTH
) -> Column:
    """Abbreviate a company name, returning a struct of ``short_name`` and ``tier``.

    Tier 1 fits ``max_length`` after the substring rules and tier 2 after the word rules. Tier 3 is still too long and
    is wrapped in square brackets for manual shortening, never truncated.
    """

    def build_result(short_name: Column, tier: int) -> Column:
        return F.struct(short_name.alias("short_name"), F.lit(tier).alias("tier"))

    def resolve_after_word_rules(text: Column) -> Column:
        bracketed = F.concat(F.lit("["), text, F.lit("]"))
        return F.when(F.length(text) <= max_length, build_result(text, 2)).otherwise(
            build_result(bracketed, 3)
        )

    def resolve_after_substring_rules(text: Column) -> Column:
        shortened = let(replace_words(text, rules.words), resolve_after_word_rules)
        return F.when(F.length(text) <= max_length, build_result(text, 1)).when(
            text.isNotNull(), shortened
        )

    return let(
        replace_substrings(clean_company_name(name), rules.substrings),
        resolve_after_substring_rules,
    )


def facility_base(name: Column) -> Column:
    """Reduce a registered name to its distinctive words. Generic terms are removed even inside words, plurals first."""
    owner_pattern = "|".join(whole_word_pattern(phrase) for phrase in OWNER_PHRASES)
    core_name = F.regexp_replace(
        truncate_at_markers(strip_punctuation(name), PROVIDER_MARKERS),
        f"(?s)(?:{owner_pattern}).*",
        "",
    )
    term_variants = [
        variant for term in GENERIC_FACILITY_TERMS for variant in (f"{term}S", term)
    ]
    return collapse(
        F.aggregate(
            nested_literal(term_variants, "array<string>"),
            core_name,
            lambda acc, term: F.replace(acc, term),
        )
    )


def incoming_facility(name: Column) -> Column:
    """Uppercase a customer's facility label and drop short site codes, such as 'OP_2_' in 'OP_2_Lakeside'."""
    return F.upper(
        F.array_join(
            F.filter(F.split(name, "_"), lambda token: F.length(token) > 3), " "
        )
    )


def choose_facility_name(
    legal_base: Column, other_base: Column, incoming_name: Column
) -> Column:
    """Pick the registered base name with more words in ``incoming_name`` and append the longest matching generic term.

    Ties resolve to the legal name and to the term listed first.
    """
    terms_longest_first = nested_literal(
        sorted(GENERIC_FACILITY_TERMS, key=len, reverse=True), "array<string>"
    )

    def build_name(text: Column) -> Column:
        def find_matches(terms: Column) -> Column:
            return F.filter(terms, lambda term: text.contains(term))

        legal_score, other_score = (
            F.size(find_matches(F.split(base, " ")))
            for base in (legal_base, other_base)
        )
        base = F.when(
            (other_base != "") & (other_score > legal_score), other_base
        ).otherwise(legal_base)
        return F.trim(
            F.concat_ws(" ", base, F.get(find_matches(terms_longest_first), 0))
        )

    return let(incoming_name, build_name)
