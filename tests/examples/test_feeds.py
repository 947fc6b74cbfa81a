"""Example tests for the account feed queries. All accounts and codes are synthetic."""

from __future__ import annotations

from tests.builders import build_file_lines_rows, build_lookup_list_rows, sha256

CODES = {
    "CONDITION_CODE_1": " 02",
    "CONDITION_CODE_3": " 02",
    "OCC_CD_AND_DT_CODE_1": " ",
    "OCC_CD_AND_DT_DATE_1": "01/01/2024",
    "OCC_CD_AND_DT_CODE_2": " 11 ",
    "OCC_CD_AND_DT_DATE_2": "03/04/2024 10:00",
    "OCC_SP_CODE_12": "70",
    "OCC_SP_START_DATE_12": "01/02/2024 ",
    "VAL_CD_AND_AMT_CODE_1": "A1",
    "VAL_CD_AND_AMT_VALUE_1": " 00.50",
    "VAL_CD_AND_AMT_CODE_10": "80",
    "OTHER_DIAG_CD_2": " S72.0 ",
    "OTHER_DIAG_CD_3": ".",
    "OTHER_DIAG_CD_24": "I10",
    "PAT_RSN_FOR_VISIT_1": ".",
    "PAT_RSN_FOR_VISIT_2": "R51.9",
    "EXT_CAUSE_OF_INJ_CD_1": "V43.5",
    "PRNCPL_PROC_CD_AND_DT_CODE_1": "0QS",
    "PRNCPL_PROC_CD_AND_DT_DATE_1": " 03/05/2024",
}
HEADER = "|".join(
    [
        "PATIENT_ACCOUNT_NUMBER",
        "PATIENT_FIRST-NAME",
        "ATT_PRV_NM_ID_LAST_NAME",
        "AMT_PAID",
        *CODES,
    ]
)
REORDERED = "|".join(reversed(HEADER.split("|")))
UNMARKED = HEADER.replace("FIRST-NAME", "FIRST_NAME")


def build_feed_record(account: str, amount_paid: str = "", coded: bool = False) -> str:
    return "|".join(
        [
            account,
            "ANN",
            "DOC",
            amount_paid,
            *(value if coded else "" for value in CODES.values()),
        ]
    )


TABLES = {
    "file_lines": build_file_lines_rows(
        "feed",
        {
            "day1": [
                HEADER,
                build_feed_record("A", "1", coded=True),
                build_feed_record("B"),
                build_feed_record(""),
            ],
            "day2": [
                f' "{HEADER.lower()}" ',
                build_feed_record("A", "2"),
                "",
                build_feed_record("C"),
                build_feed_record("A", "3"),
            ],
            "reordered": [REORDERED, build_feed_record("D")],
            "short": ["A|B"],
            "unmarked": [UNMARKED],
        },
    ),
    "lookup_lists": build_lookup_list_rows(
        feed_header={sha256(HEADER.encode()): str(len(HEADER))},
        feed_field={"PATIENT_ACCOUNT_NUMBER": "patient_account", "AMT_PAID": "payment"},
    ),
    "raw_bills": [
        {"id": 1, "queue": "pending", "cust_id": 1001, "pat_acct": "A"},
        {"id": 2, "queue": "rejected", "cust_id": 1001, "pat_acct": "A"},
        {"id": 3, "queue": "accepted", "cust_id": 1002, "pat_acct": "B"},
        {"id": 4, "queue": "accepted", "cust_id": 1001, "pat_acct": "C"},
        {"id": 5, "queue": "accepted", "cust_id": 1001, "pat_acct": ""},
    ],
}


def test_check_feed_headers(expect):
    def expected_row(file_name: str, header: str, *check_results: object) -> tuple:
        return (
            file_name,
            len(header),
            check_results[0],
            sha256(header.encode()),
            *check_results[1:],
        )

    expect(
        "check_feed_headers",
        [
            expected_row("day1", HEADER, True, "accepted", 3),
            expected_row("day2", HEADER, True, "accepted", 4),
            expected_row("reordered", REORDERED, True, "bad_digest", 1),
            expected_row("short", "A|B", False, "bad_length", 0),
            expected_row("unmarked", UNMARKED, False, "no_marker", 0),
        ],
    )


def test_pack_feed_code_groups(expect):
    packed_codes = (
        " 02, 02",
        "11:20240304",
        "70:01/02/2024 -",
        "A1:.50,80:",
        "S720,I10",
        ",R519",
        "V435",
        "0QS:03/05/2024",
    )
    rows_without_codes = [
        (*line_key, *[""] * 9)
        for line_key in (("day1", 3), ("day1", 4), ("day2", 2), ("day2", 4))
    ]
    expect(
        "pack_feed_code_groups", [("day1", 2, *packed_codes, ""), *rows_without_codes]
    )


def test_route_ingested_accounts(expect):
    expect(
        "route_ingested_accounts",
        [
            ("day1", 2, "A", "-", 2, "rejected"),
            ("day1", 3, "B", "-", 0, "new"),
            ("day1", 4, "", "-", 0, "no_account"),
            ("day2", 2, "A", "-", 2, "rejected"),
            ("day2", 4, "C", "-", 1, "accepted"),
        ],
    )


def test_upsert_feed_claims(expect):
    expect(
        "upsert_feed_claims",
        [
            ("A", "", "", "day2", 2, "", "2.00", "", 2),
            ("B", "", "", "day1", 3, "", "0.00", "", 1),
            ("", "", "", "day1", 4, "", "0.00", "", 1),
            ("C", "", "", "day2", 4, "", "0.00", "", 1),
        ],
    )
