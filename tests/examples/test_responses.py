"""Example tests for the payer response and payment queries. All accounts, insurers and notes are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests.builders import build_lookup_list_rows

MONDAY = datetime(2024, 6, 3, 9)
TUESDAY = datetime(2024, 6, 4, 9)
RESPONSE_COLUMNS = (
    "cust_id",
    "pat_acct",
    "insurance_name",
    "claim_num",
    "pm_sk",
    "charges",
    "code",
    "note",
    "created_at",
)
ACTIONABLE_RESPONSES = [
    (1, "A", "ACME", "C0", 9, Decimal("900.00"), "277-F4", "Denied", MONDAY),
    (1, "A", "ACME", "C2", 9, Decimal("10.50"), "277-F4", "Denied", TUESDAY),
    (1, "A", "ACME", "C2", 9, Decimal("10.50"), "277-F4", "Denied", TUESDAY),
    (1, "A", "ACME", "C1", 10, None, "835-B13", "was PAID (a.b)", TUESDAY),
    (2, "A", None, None, 9, None, "835-B13", "paid (A.B)", MONDAY),
    (2, "B", None, None, None, None, "277-F4", "Denied", None),
]
PAYMENT_COLUMNS = (
    "trans_id",
    "cust_id",
    "pat_acct",
    "insurance_name",
    "trans_amt",
    "trans_date",
    "duplicate_payment",
)

TABLES = {
    "claim_responses": [
        *[dict(zip(RESPONSE_COLUMNS, row)) for row in ACTIONABLE_RESPONSES],
        {"code": "277-F4", "note": "Denied", "response_from": "OUTBOUND_CALL"},
        {"code": "277-F4", "note": "denied"},
        {"code": "277-F4", "note": "paid (a.b)"},
        {"code": "835-B13", "note": "paid (aXb)"},
        {"code": "835-B13"},
    ],
    "lookup_lists": build_lookup_list_rows(
        response_equals={"277-F4": "Denied"}, response_contains={"835-B13": "Paid (a.b"}
    ),
    "pre_billing": [
        {
            "pm_sk": 9,
            "cust_id": 1,
            "claim_type": "TP",
            "content": '{"claim_type": "837I"}',
        },
        {
            "pm_sk": 10,
            "cust_id": 1,
            "claim_type": "FP",
            "content": '{"claim_type": "837I", cut off',
        },
    ],
    "customers": [{"cust_id": 1, "master_id": 7, "cust_name": "ONE"}],
    "payments": [
        dict(zip(PAYMENT_COLUMNS, row))
        for row in [
            (1, 1, "A", "ACME", Decimal("10.25"), date(2024, 6, 2), False),
            (2, 1, "A", "ACME", Decimal("-0.50"), date(2024, 6, 1), False),
            (3, 1, "A", "ACME", Decimal("99.00"), date(2024, 6, 9), True),
            (4, 1, "A", "ACME", Decimal("99.00"), date(2024, 6, 9), None),
            (5, 1, "A", None, None, None, False),
        ]
    ],
}


def test_actionable_responses(expect):
    expect("actionable_responses", ACTIONABLE_RESPONSES)


def test_response_action_list(expect):
    claim_aggregates = ("C1;  C2", "10; 9", "Inst; Prof", "FP; TP", Decimal(11))
    expect(
        "response_action_list",
        [
            (
                1,
                "A",
                "ACME",
                date(2024, 6, 4),
                7,
                "ONE",
                *claim_aggregates,
                "277-F4;  835-B13",
                "Denied;  was PAID (a.b)",
            ),
            (
                2,
                "A",
                None,
                date(2024, 6, 3),
                None,
                None,
                None,
                "9",
                None,
                None,
                None,
                "835-B13",
                "paid (A.B)",
            ),
        ],
    )


def test_summarize_insurer_payments(expect):
    expected_rows = [
        (1, "A", "ACME", 2, Decimal("9.75"), date(2024, 6, 2)),
        (1, "A", None, 1, None, None),
    ]
    expect("summarize_insurer_payments", expected_rows)
