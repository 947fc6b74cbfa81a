"""Test column functions against hand-computed results and, for generated text, pure-Python reference implementations."""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimyard.functions import (
    addresses,
    codes,
    dates,
    documents,
    holds,
    money,
    names,
    text,
)
from claimyard.functions.expressions import build_map
from tests.builders import evaluate_column_function, create_df

ABBREVIATION_RULES = names.AbbreviationRules(
    substrings=[
        ("VIRGINIA", "VA"),
        ("WEST VIRGINIA", "WV"),
        ("GROUP", "GRP"),
        ("INSURANCE", "INS"),
        ("DOLLAR", "$1\\"),
    ],
    words=[
        ("GRP", ""),
        ("COMMUNITY", "CMTY"),
        ("MEDICAL", "MED"),
        ("NORTHEAST", "NE"),
        ("EAST", "E"),
    ],
)

CASES = {
    "strip": (text.strip, {" \t\x0b\fa b\r\n": "a b", "\xa0a": "\xa0a", None: None}),
    "collapse": (text.collapse, {" a \t\n b ": "a b"}),
    "digits": (text.digits, {"12-3 x٣4": "1234"}),
    "strip_punctuation": (
        text.strip_punctuation,
        {" A&B, C/O_D’s ": "A&B C O D’s", "...": ""},
    ),
    "dedupe_words": (text.dedupe_words, {"WALLA WALLA  SCH WALLA": "WALLA SCH"}),
    "blank_if": (
        lambda value: text.blank_if(value, "AUTO", None),
        {"by autoload": None, "by hand": "by hand"},
    ),
    "compact_date": (
        dates.compact_date,
        {
            "01/18/2016 10:30": "20160118",
            "1/8/2016": "1/8/2016",
            "13/45/2016": "20161345",
            "N/A": "",
            "": "",
        },
    ),
    "date_digits": (dates.date_digits, {"01/18/2024 10:30": "01182024", "N/A": ""}),
    "parse_compact_date": (
        dates.parse_compact_date,
        {
            "20240229": date(2024, 2, 29),
            "20230229": None,
            "2024011": None,
            "20240101\n": None,
            "00000101": None,
        },
    ),
    "hour_minute": (
        dates.hour_minute,
        {"14:30:59": "1430", "20160118143059": "1430", "14:30": "1430", "9:30": "9:30"},
    ),
    "statement_period": (
        lambda end: dates.statement_period(F.lit("1"), end),
        {"": "1-1", "2": "1-2"},
    ),
    "normalize_money": (
        money.normalize_money,
        {
            "00012.50": "12.50",
            "-000.5": "-0.5",
            ".75": "0.75",
            "000": "000",
            "N/A": "N/A",
            "": "",
        },
    ),
    "amount": (
        money.amount,
        {
            " 1.005\t": Decimal("1.01"),
            "-.005": Decimal("-0.01"),
            "7.": Decimal(7),
            "0" * 50 + "1": Decimal(1),
        }
        | {"0." + "4" * 60: Decimal("0.44"), "\x0b2\f": Decimal(2)}
        | dict.fromkeys(
            ["", ".", "-", "N/A", "$1,200.00", "1e3", "+1", "1000000000000", None]
        ),
    ),
    "clean_company_name": (
        names.clean_company_name,
        {
            "ACME C/O JONES": "ACME",
            "LLC PARTNERS": "",
            "Acme Inc.": "Acme Inc",
            "A&CO X CO": "A&",
            "A&CO X": "A&CO X",
        },
    ),
    "abbreviate_name": (
        lambda name: names.abbreviate_name(name, ABBREVIATION_RULES),
        {
            "ACME INSURANCE COMPANY, INC.": ("ACME INS", 1),
            "WEST VIRGINIA DOLLAR GROUP": ("WEST VA $1\\ GRP", 1),
            "NORTHEAST COMMUNITY GROUP MEDICAL CENTER YEAST": (
                "NE CMTY MED CENTER YEAST",
                2,
            ),
            "EXTRAORDINARY REFRIGERATION SPECIALISTS": (
                "[EXTRAORDINARY REFRIGERATION SPECIALISTS]",
                3,
            ),
            "": ("", 1),
            None: None,
        },
    ),
    "facility_base": (
        names.facility_base,
        {
            "RIVERTON MEDICAL CENTERS, LLC": "RIVERTON",
            "ELECTRA - A CAMPUS OF X": "ELEA",
            "CENTER": "",
            None: None,
        },
    ),
    "incoming_facility": (
        names.incoming_facility,
        {"AB_Lakeside_12_West": "LAKESIDE WEST", "ABC": ""},
    ),
    "choose_facility_name": (
        lambda incoming: names.choose_facility_name(
            F.lit("RIVERTON HEALTH"), F.lit("LAKESIDE"), incoming
        ),
        {
            "LAKESIDE MEDICAL CENTER": "LAKESIDE MEDICAL CENTER",
            "LAKESIDE HEALTH": "RIVERTON HEALTH",
            "HSP CTR": "RIVERTON HEALTH CTR",
        },
    ),
    "cut_after_suffix": (
        lambda street: addresses.cut_after_suffix(
            street, ["ST", "AVE", "PARK", "STREET"]
        ),
        {
            "1 MAIN STREET APT 4": "1 MAIN STREET",
            "1 PARK AVE STE 5": "1 PARK",
            "1 FIRST STE 5": "1 FIRST STE 5",
            "ST X": "ST",
        },
    ),
    "hold_after_fix": (
        holds.hold_after_fix,
        {"bad state; ;": "N", "bad state; bad zip": "Y", "": "Y", None: "Y"},
    ),
    "claim_class": (codes.claim_class, {"837I": "Inst", "837P": "Prof", None: "Prof"}),
    "split_bill_type": (
        lambda value: F.struct(*codes.split_bill_type(value).values()),
        {"131": ("13", "1"), "0131": ("01", "1"), "7": ("7", "7"), "": ("", "")},
    ),
    "remittance_fields": (
        lambda note: F.struct(*codes.remittance_fields(note).values()),
        {
            "payment of $250.60, check # 12345 (CO-45)": ("CO-45", 12345, 251),
            "$1,234.56 (PR-1) see letter": ("PR-1) see letter", None, 1235),
            "$ 5 or $6 ()": (None, None, None),
            None: (None, None, None),
        },
    ),
    "service_line_total": (
        lambda content: documents.service_line_total(documents.parse_document(content)),
        {
            '{"LX01_charge": "100.10", "LX02_charge": 50, "LX02_non_covered_charge": 20}': Decimal(
                "150.10"
            ),
            '{"LX01_charge": "", "LX02_charge": null}': 0,
            '{"LX01_charge": "1", "LX02_charge": "N/A"}': None,
            '{"LX01_charge": 1e2}': None,
            '{"LX01_charge": 12345678.90}': Decimal("12345678.90"),
            None: 0,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, expected = CASES[name]
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, expected)))
        == expected
    )


def test_format_dollars_pads_groups_thousands_and_avoids_negative_zero(spark):
    amounts = [Decimal("-1234.50"), Decimal("-0.49"), Decimal("123456789.50"), None]
    assert evaluate_column_function(
        spark, money.format_dollars, amounts, money.MONEY_TYPE
    ) == [
        "$  -1,235",
        "$       0",
        "$123,456,790",
        None,
    ]


def test_totals_are_repairable_up_to_twice_the_line_sum(spark):
    cases = [
        ("100", "100", "balanced"),
        ("0", "100", "repairable"),
        ("200", "100", "repairable"),
        ("200.01", "100", "too_far"),
        ("0", "0", "unusable"),
        ("-5", "-5", "unusable"),
    ]
    totals_df = create_df(
        spark,
        "a decimal(18,2), b decimal(18,2)",
        [(Decimal(a), Decimal(b)) for a, b, _ in cases],
    )
    verdicts = totals_df.select(
        money.classify_charge_balance(F.col("a"), F.col("b"))
    ).collect()
    assert [verdict for (verdict,) in verdicts] == [verdict for *_, verdict in cases]


def test_age_counts_calendar_days(spark):
    timestamps = [datetime(2024, 6, 29, 23, 59), datetime(2024, 7, 1)]
    ages = evaluate_column_function(
        spark,
        lambda timestamp: dates.age_days(timestamp, date(2024, 6, 30)),
        timestamps,
        "timestamp_ntz",
    )
    assert ages == [1, -1]


def _reference_split(line, delimiter):
    fields, state = [""], "start"
    for character in line:
        if character == delimiter and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


@pytest.mark.parametrize("delimiter", ["|", ",", "\t", "^", "¦"])
def test_split_record_matches_reference_implementation(spark, delimiter):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices(f'""{delimiter}{delimiter}a🚚 \\', k=rng.randrange(9)))
        for _ in range(3_000)
    ]
    lines.append(delimiter.join(['"a""b"', "c"] * 20_000))
    fields = evaluate_column_function(
        spark, lambda line: text.split_record(line, delimiter), lines
    )
    assert fields == [_reference_split(line, delimiter) for line in lines]


def _reference_parse_json(content):
    try:
        document = json.loads(content, parse_int=str, parse_float=str)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def test_parse_document_rejects_malformed_json_and_preserves_number_format(spark):
    # Mutate a valid document by splicing each fragment in at every position.
    valid_json = '{"a": 1.50, "b":-0,"c" : "x}\\": 2.0", "d": 1E+2, "e": null}'
    fragments = ["", " ", "}", "]", ",", '"', "'", "0", ".", "\t", "{}", "},{}]"]
    contents = [
        valid_json[:position] + fragment + valid_json[position + delete_count :]
        for position in range(len(valid_json) + 1)
        for fragment in fragments
        for delete_count in (0, 1, 99)
    ]
    assert evaluate_column_function(spark, documents.parse_document, contents) == [
        _reference_parse_json(content) for content in contents
    ]


_TEXT_STRATEGY = st.text('ab"\\{}[],: é🚚\n', max_size=6)
_SCALAR_STRATEGY = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**63), 2**63 - 1), _TEXT_STRATEGY
)
_DOCUMENT_STRATEGY = st.dictionaries(
    _TEXT_STRATEGY,
    st.one_of(
        _SCALAR_STRATEGY,
        st.lists(_SCALAR_STRATEGY, max_size=2),
        st.dictionaries(_TEXT_STRATEGY, _SCALAR_STRATEGY, max_size=2),
    ),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(_DOCUMENT_STRATEGY, min_size=10, max_size=20))
def test_patch_updates_only_specified_keys(spark, originals):
    patch = {"a": 'new "\\', "é": ""}
    json_options = (
        {},
        {"indent": 1, "ensure_ascii": False},
        {"separators": (",", ":")},
    )
    contents = [
        json.dumps(original, **options)
        for original in originals
        for options in json_options
    ]
    patched = evaluate_column_function(
        spark,
        lambda content: documents.patch_document(content, build_map(**patch)),
        contents,
    )
    assert [json.loads(content) for content in patched] == [
        json.loads(content) | patch for content in contents
    ]


def test_patch_preserves_number_format_and_is_idempotent(spark):
    def apply_patch(content):
        return documents.patch_document(content, build_map(flag="N"))

    patched = evaluate_column_function(
        spark, apply_patch, ['{"flag": "Y", "total": 12.50, "big": 1e400}', "{}"]
    )
    assert patched == ['{"total": 12.50, "big": 1e400, "flag":"N"}', '{"flag":"N"}']
    assert evaluate_column_function(spark, apply_patch, patched) == patched


def test_large_documents_are_parsed_and_patched_without_truncation(spark):
    content = json.dumps(
        {f"LX{number:03d}_charge": 0.5 for number in range(5_000)}
        | {"note": '\\"' * 100_000}
    )

    def compute_patched_total(original):
        patched = documents.patch_document(original, build_map(LX000_charge="1.5"))
        return documents.service_line_total(documents.parse_document(patched))

    assert evaluate_column_function(spark, compute_patched_total, [content]) == [2501]


def test_later_patches_take_precedence(spark):
    def build_merged_patch(value):
        return documents.merge_patches(
            build_map(a="1", b="1"), F.when(value != "", build_map(b=value))
        )

    assert evaluate_column_function(spark, build_merged_patch, ["2", ""]) == [
        {"a": "1", "b": "2"},
        {"a": "1", "b": "1"},
    ]


def test_serialize_document_writes_specified_fields_as_numbers(spark):
    originals = [{"id": "7", "{name}": "{Ñ},"}, {"id": "7"}]
    lines = evaluate_column_function(
        spark,
        lambda document: documents.serialize_document(document, ["id"]),
        originals,
        documents.DOCUMENT_TYPE,
    )
    assert [json.loads(line) for line in lines] == [
        original | {"id": 7} for original in originals
    ]
