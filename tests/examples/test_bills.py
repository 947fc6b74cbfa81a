"""Example tests for the held-bill queries. All names, addresses and IDs are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from tests.builders import build_lookup_list_rows

BASE_ADDRESS = {
    "patient_addr1": "5 Oak Ave",
    "patient_city": "ELMTWON",
    "patient_state": "ZZ",
    "patient_zip": "99901",
}
WRONG_CITY = "bad city name: ELMTWON"
WRONG_TOTAL = "total <> sum of charges"
EARLY = datetime(2024, 6, 10, 23)
LATE = datetime(2024, 7, 2)


def build_bill_row(bill_id: int, content_fields: dict, **overrides: object) -> dict:
    content = json.dumps(
        {**BASE_ADDRESS, "claim_type": "837P", "holding_flag": "Y", **content_fields}
    )
    defaults = {
        "queue": "pending",
        "processed": False,
        "created_at": EARLY,
        "cust_id": 1,
        "pat_acct": "A",
    }
    return {"id": bill_id, "content": content, **defaults, **overrides}


TABLES = {
    "raw_bills": [
        build_bill_row(
            1,
            {"holding_info": f"{WRONG_CITY}; ;facility name", "facility": "NOWHERE"},
            cust_id=2,
            notes=" ",
        ),
        build_bill_row(
            2,
            {"holding_info": WRONG_TOTAL, "total_charges": "10.5", "LX01_charge": 8},
            notes="by Autoload",
        ),
        build_bill_row(
            3,
            {"holding_info": WRONG_TOTAL, "total_charges": "17", "LX01_charge": 8},
            gross_charges=Decimal("1.25"),
        ),
        build_bill_row(
            4,
            {"patient_zip": "99901-0001", "holding_info": "", "hodling_info": "typo"},
            created_at=LATE,
        ),
        build_bill_row(
            5, {"patient_addr1": "1 calle Sol", "holding_info": "statement"}
        ),
        build_bill_row(6, {"patient_city": "LONDON"}),
        build_bill_row(7, {"patient_state": "PR"}),
        build_bill_row(8, {"patient_zip": "9990-10"}),
        build_bill_row(9, {"patient_city": None}),
        build_bill_row(
            10, {"holding_info": WRONG_CITY}, queue="accepted", pat_acct="B"
        ),
    ],
    "customers": [{"cust_id": 1, "cust_name": "ONE"}],
    "address_directory": [
        {"street": "5 OAK AVE", "city": "ELMTOWN", "state": "ZZ", "zip5": "99901"}
    ],
    "lookup_lists": build_lookup_list_rows(
        foreign_street={"CALLE": ""}, foreign_city={"LONDON": "", "elmtwon": ""}
    ),
}


def test_stage_pending_bills(expect):
    domestic_rows = [
        (1, EARLY, 2, None, "A", None, " ", True),
        (2, EARLY, 1, "ONE", "A", None, None, True),
        (3, EARLY, 1, "ONE", "A", Decimal("1.25"), None, True),
        (4, LATE, 1, "ONE", "A", None, None, True),
    ]
    expect(
        "stage_pending_bills",
        domestic_rows
        + [
            (bill_id, EARLY, 1, "ONE", "A", None, None, False)
            for bill_id in range(5, 10)
        ],
    )


def test_pending_worklist(expect):
    def expected_row(
        bill_id: int,
        created_at: datetime,
        cust_id: int,
        total: str | None,
        reason: str,
        zip4: str,
        age_days: int,
    ) -> tuple:
        location_fields = (
            f"5 Oak Ave, , ELMTWON, ZZ 99901{zip4}",
            "NOWHERE" if bill_id == 1 else None,
            None,
            ", , ,  ",
        )
        return (
            bill_id,
            created_at.date(),
            "837P",
            cust_id,
            "A",
            total and Decimal(total),
            reason,
            None,
            *location_fields,
            "Y",
            None,
            age_days,
        )

    expect(
        "pending_worklist",
        [
            expected_row(1, EARLY, 2, None, " ", "", 20),
            expected_row(2, EARLY, 1, "11.00", WRONG_TOTAL, "", 20),
            expected_row(3, EARLY, 1, "1.25", WRONG_TOTAL, "", 20),
            expected_row(4, LATE, 1, None, "typo", "-0001", -2),
        ],
    )


def test_classify_hold_issues(expect):
    expect(
        "classify_hold_issues",
        [
            (1, 2, True, False, True, True, "Y"),
            *[(bill_id, 1, False, True, False, False, "N") for bill_id in (2, 3)],
            (5, 1, True, False, False, False, "N"),
            *[
                (bill_id, 0, False, False, False, False, "Y")
                for bill_id in (4, 6, 7, 8, 9)
            ],
        ],
    )


def test_summarize_holds(expect):
    expect("summarize_holds", [("Y", 1, 2), ("N", 1, 2)])


def test_summarize_repair_run(expect):
    repair_counts = [
        ("facility", 1, 0, 0, 1),
        ("city_state", 1, 1, 0, 0),
        ("charges", 2, 1, 1, 0),
        ("zip", 1, 1, 0, 0),
    ]
    expect("summarize_repair_run", [*repair_counts, ("all", 4, 2, 1, 1)])


def test_list_repair_changes(expect):
    expect(
        "list_repair_changes",
        [
            (1, "city_state", "patient_city", "ELMTWON", "ELMTOWN"),
            (1, "city_state", "patient_state", "ZZ", "ZZ"),
            (1, "city_state", "holding_flag", "Y", "Y"),
            (1, "city_state", "reject_flag", None, "N"),
            (2, "charges", "total_charges", "10.5", "8.00"),
            (2, "charges", "balance", None, "8.00"),
            (2, "charges", "holding_flag", "Y", "N"),
            (2, "charges", "reject_flag", None, "N"),
            (3, "charges", "holding_flag", "Y", "N"),
            (3, "charges", "holding_info", WRONG_TOTAL, ""),
            (3, "charges", "reject_flag", None, "Y"),
            (3, "charges", "reject_info", None, WRONG_TOTAL),
            (4, "zip", "patient_zip", "99901-0001", "99901"),
        ],
    )
