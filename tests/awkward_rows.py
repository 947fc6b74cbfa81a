"""Edge-case rows for every rule. All names, addresses and IDs are synthetic, and malformed text is intentional."""

from __future__ import annotations

import itertools
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from tests.builders import read_archived_files, read_table, build_workbook

JUNE_TIMESTAMP = datetime(2024, 6, 15, 8, 30, 0, 123456)
BASE_ADDRESS = {
    "patient_addr1": "12 ELM-TREE ST",
    "patient_city": "TESTVILL",
    "patient_state": "ZZ",
    "patient_zip": "99901",
}
ALL_ISSUES = "bad city name: TESTVILL; total <> sum of charges; facility name unknown"
CLEAN_CUSTOMER = 8001

MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    '{"claim_type": "837P"',
    '{"claim_type": "837P"} x',
    '{"a": 1}{"b": 2}',
    "{'a': 1}",
]

DOCUMENTS = [
    {},
    {
        **BASE_ADDRESS,
        "holding_info": "bad city name: TESTVILL",
        "facility": None,
        "total_charges": 12.5,
        "cust_id": 7,
    },
    {
        **BASE_ADDRESS,
        "holding_info": ALL_ISSUES,
        "facility": "AB_Lakeside Medical Center",
        "facility_npi": "T1",
    }
    | {"total_charges": "200", "LX01_charge": 100, "patient_zip": "99901-0001"},
    {
        **BASE_ADDRESS,
        "holding_info": ALL_ISSUES,
        "facility": "Orvale Point Urgent",
        "total_charges": "200.01",
        "LX01_charge": "100",
    },
    {
        **BASE_ADDRESS,
        "holding_info": ALL_ISSUES,
        "facility": "",
        "facility_npi": "T2",
        "total_charges": "0",
        "LX01_charge": " 99.995\t",
    },
    {
        **BASE_ADDRESS,
        "holding_info": ALL_ISSUES,
        "facility": "x",
        "facility_npi": "T3",
        "total_charges": "5",
        "LX01_charge": "-5",
    },
    {
        **BASE_ADDRESS,
        "holding_info": "<> sum of charges;\t;",
        "total_charges": ".5",
        "LX01_charge": "1.",
        "LX02_charge": None,
    },
    {
        **BASE_ADDRESS,
        "holding_info": "sum of charges <>",
        "total_charges": "1000000000000",
        "LX01_charge": "999999999999.995",
    },
    {
        **BASE_ADDRESS,
        "holding_info": "sum of charges <>",
        "total_charges": "3",
        "LX01_charge": " ",
        "chargeLX": "1",
        "LX03_charge": "",
    },
    {
        **BASE_ADDRESS,
        "holding_info": "statement",
        "patient_city": "DPO",
        "patient_state": "AE",
        "patient_zip": " 99901",
    },
    {
        **BASE_ADDRESS,
        "holding_info": "state",
        "patient_addr1": "12 elm tree st., apt 4",
        "patient_city": " testville ",
    },
    {
        **BASE_ADDRESS,
        "holding_info": "state",
        "patient_addr1": "7 TWIN RD",
        "patient_city": "TESTVILLE",
    },
    {
        **BASE_ADDRESS,
        "holding_info": "state",
        "patient_addr1": "...",
        "patient_city": "TESTVILLE",
    },
    {
        **BASE_ADDRESS,
        "holding_info": "",
        "reject_info": None,
        "hodling_info": "Facility Name? bad city name: X",
        "patient_addr1": "12 ELM TRE ST",
    },
    {"claim_type": "837P", "diagnoses": "T.1, T1,,t1,T10", "employer": "A&CO X CO"},
    {"claim_type": "837P", "diagnoses": None, "employer": "LLC PARTNERS"},
    {"claim_type": "837P", "diagnoses": "", "employer": "\xa0ÉCO C/O C O"},
    {"claim_type": "837P", "diagnoses": "T1", "dx_code_desc": None, "employer": ""},
    {
        "employer": "THE NORTH–WEST NORTHÉ OF\tSOUTH AND 🚚 UNLIMITED HEAVY HAULAGE BROTHERS",
        "note": 'a "}" \\ : 1.50',
    },
    {
        "LX01_charge": None,
        "LX001_charge": "5",
        "LX001_cpt_code": "007",
        "LX1_charge": "1",
        "LX1000_charge": "1",
        "LX05_": "x",
    },
    {
        "LX00_service_date": "20240230",
        "LX100_service_date": "20240229",
        "LX100_unit_quantity": "1234567890",
        "LX07_other": None,
    },
]

NOTES = [
    'a|b "c" \\',
    "one\r\ntwo\nthree\rfour",
    " ",
    "",
    "None",
    "autoLoad 7",
    "bad city name: X",
    '"',
    "#é ",
]

LOG = [
    "9000001 | THE NORTHEAST REGIONAL AGRICULTURAL WHOLESALE BROTHERS | EXTRA  ",
    "9000002\t|\tEXTRAORDINARY REFRIGERATION SPECIALISTS",
    "9000003 | " + "X" * 28,
    "9000004 | " + "X" * 29,
    "9000005 | " + "X" * 31,
    "9000001 | OLD (changed to FIRST) (changed to SECOND (2))",
    ' 9000002 | OLD (changed to "Q" \\ $1)',
    "9000003 | OLD (changed to )",
    "9000025 | OLD (changed to UNREADABLE)",
    "9999999 | OLD (changed to NOBODY)",
    "I9000001|12 ELM TREE ST,TESTVILLE,ZZ (to add zip 99901)",
    "I9000002|nowhere",
    "I9000002 | 12 elm-tree st , testville , zz | extra",
    "I9000003|12 ELM TREE ST APT 4,TESTVILLE,ZZ",
    "I9000004|7 TWIN RD,TESTVILLE,ZZ",
    "I9000005 |,,",
    "I9000006|12 ELM TREE ST (to change later)",
    "I90000071|12 ELM TREE ST,TESTVILLE",
    "9000008: élan",
    "9000009: (nothing)",
    "9000010\t: no dx_code_desc",
    "",
]

W9_FORMS = {
    "w9_12-3456789_a.pdf": [
        "EIN 12-3456789",
        "x PO BOX 550123 y",
        "VELMORA, GA 00714-0123 GA 11111 2222 z",
    ],
    "w9_007140123_b.pdf": ["PO BOX 550123", "VELMORA, GA 00714-0123"],
    "w9_12-3456789_c.pdf": ["\fPO BOX 550123", "VELMORA, GA 00714-0123", "123456789"],
    "w9_12-3456789_d.pdf": [
        "POST BOX 1",
        "PO BOX 550123",
        "VELMORA, GA 00714-0123",
        "987654321",
        "12 34 56 78 9",
    ],
    "w9 blank+.pdf": [""],
}


def feed_columns(base_dir: Path) -> list[str]:
    """Return the columns of the most common feed header, which is one the feed spec accepts."""
    headers = [lines[0] for lines in read_archived_files(base_dir, "feed").values()]
    return max(headers, key=headers.count).split("|")


def build_feed_record(columns: list[str], delimiter: str = "|", **cells: str) -> str:
    defaults = {
        "PATIENT_ACCOUNT_NUMBER": "T1",
        "STATEMENT_FROM": "01/02/2024",
        "ATT_PRV_NM_ID_LAST_NAME": "DOC",
    }
    return delimiter.join((defaults | cells).get(column, "") for column in columns)


def _build_feed_files(base_dir: Path) -> dict[str, list[str]]:
    columns = feed_columns(base_dir)
    format_edge_cases = {
        "PATIENT_LAST_NAME": '" Ñ|, ""X"" "',
        "PATIENT_MIDDLE_NAME": 'a""b\\',
        "ACCIDENT_DATE": "13/45/20245/9 x",
        "ADMISSION_DATE": "x 1",
        "DISHARGE_HOUR": "9:30",
        "TOTAL_CLAIM_CHARGE_AMT": "-000.5",
        "FAC_CODE_PLACE_OF_SRVC": "7",
        "AMT_PAID": "-3",
        "CONDITION_CODE_12": " ",
        "OCC_SP_CODE_2": " 1",
        "OCC_CD_AND_DT_DATE_1": "01/02/2024",
        "VAL_CD_AND_AMT_CODE_3": "A",
        "VAL_CD_AND_AMT_VALUE_3": " 000",
        "OTHER_DIAG_CD_24": ". A.1 .",
        "PAT_RSN_FOR_VISIT_1": ".",
        "PAT_RSN_FOR_VISIT_3": "B.2 .",
        "SVC_TOTAL_CHARGE": " 1 ",
    }
    payer_fields = {
        "PAYOR_NAME_1": "quill",
        "GROUP_NAME_1": "brook",
        "PRIOR_PAYMENTS_1": "99",
        "PRIOR_PAYMENTS_3": "-",
        "PAYOR_NAME_4": "QUILLBROOK 2",
        "PRIOR_PAYMENTS_5": "--030",
    }
    records = [
        format_edge_cases,
        {"SVC_TOTAL_CHARGE": "2", "SVC_DATE": " 01/02/2024 "},
        {"STATEMENT_THROUGH": "01/02/2024", "SVC_TOTAL_CHARGE": "N/A", **payer_fields},
        {"PATIENT_ACCOUNT_NUMBER": "T2", "ATT_PRV_NM_ID_LAST_NAME": "\t"},
        {"PATIENT_ACCOUNT_NUMBER": "T2"},
        {
            "PATIENT_ACCOUNT_NUMBER": '""',
            "STATEMENT_FROM": "N/A",
            columns[-1]: '"last"',
        },
        {"PATIENT_ACCOUNT_NUMBER": '"T3"x'},
        {"PATIENT_ACCOUNT_NUMBER": "T4", columns[-1]: '"open'},
        {"PATIENT_ACCOUNT_NUMBER": "T5", "PATIENT_SEX": '"a""'},
        {"PATIENT_ACCOUNT_NUMBER": "T6", "PATIENT_SEX": ' "a"'},
    ]
    return {
        "accounts_20240630_pipes.txt": [
            "|".join(columns),
            *[build_feed_record(columns, **cells) for cells in records],
            "",
        ],
        "accounts_20240101_commas.txt": [
            "\t" + " ,".join(f"'{column.lower()}'" for column in columns),
            *[build_feed_record(columns, ",", **cells) for cells in records],
        ],
        "accounts_header_only.txt": ["|".join(columns)],
        "accounts_empty.txt": [""],
        "accounts_tie.txt": ["É;B¦C¦D;E"],
        "accounts_tabs.txt": ["\tA\tB\tC-D\t"],
    }


def _build_claim_dump_lines() -> list[str]:
    required_fields = dict.fromkeys(
        (
            "billing_provider_taxid",
            "claim_type",
            "pat_acct",
            "patient_city",
            "total_charges",
        )
    )
    date_cases = [
        {
            "vx_date_of_loss": "UNKNOWN",
            "LX01_service_date": None,
            "LX001_service_date": "20240101",
            "service_date": "",
        },
        {"vx_date_of_loss": "", "LX01_service_date": ""},
        {"vx_date_of_loss": "20240102", "LX01_service_date": "20240101"},
        {"LX02_service_date": "20240101"},
    ]
    claims = [
        json.dumps(
            {
                **required_fields,
                "cust_id": 8 + index % 4,
                "vx_pm_sk": 9000000 + index,
                **date_cases[index % 4],
                **document,
            }
        )
        for index, document in enumerate(DOCUMENTS)
    ]
    edge_case_lines = [
        " " * 6 + claims[1] + " \t",
        " " * 7 + claims[1],
        "\f" + claims[1],
        claims[2],
        "{}",
        '{"a": 1,}',
        '{"a": 1}]',
    ]
    return [
        *claims,
        *edge_case_lines,
        *[text for text in MALFORMED_JSON if text is not None],
    ]


def _build_response_rows() -> list[dict]:
    notes = [
        "payment of $1,234.50, check # 7 (PR-1) see letter",
        "PAYMENT OF $ 5 then $9 #1 # x # " + "9" * 40 + " (()))",
        "payment of $" + "9" * 19 + " ()",
        "payment of $12,34.5\n(a\nb)",
        "payment of $0.49",
    ]
    cases = itertools.product(
        (None, 8001),
        (None, "T1"),
        (None, "A", "a"),
        (None, JUNE_TIMESTAMP, datetime(2024, 6, 1)),
    )
    return [
        {
            "cust_id": cust_id,
            "pat_acct": account,
            "insurance_name": insurer,
            "created_at": created_at,
        }
        | {
            "code": "835-B13",
            "note": note,
            "pm_sk": 9000000 + index % 30,
            "charges": Decimal("-0.50") if index % 2 else None,
        }
        for index, (cust_id, account, insurer, created_at) in enumerate(cases)
        for note in notes[index % 5 : index % 5 + 2]
    ]


def _build_payment_rows() -> list[dict]:
    amounts = (None, Decimal("-0.49"), Decimal("-1234.50"), Decimal("123456789.50"))
    cases = itertools.product(
        (None, 8001),
        (None, "T1"),
        amounts,
        (date(2024, 6, 16), None, date(2024, 1, 1)),
        (False, None),
    )
    return [
        {
            "trans_id": 9_900_000_000 - index,
            "cust_id": cust_id,
            "pat_acct": account,
            "trans_amt": amount,
        }
        | {
            "trans_date": trans_date,
            "duplicate_payment": is_duplicate,
            "insurance_name": "A" if index % 3 else None,
        }
        for index, (cust_id, account, amount, trans_date, is_duplicate) in enumerate(
            cases
        )
    ]


def _build_bill_rows(contents: list[str | None]) -> list[dict]:
    pending_bill = {
        "queue": "pending",
        "processed": False,
        "created_at": JUNE_TIMESTAMP,
    }
    repairable_json = json.dumps(
        {
            **BASE_ADDRESS,
            "holding_info": "bad city name: TESTVILL",
            "claim_type": "837P",
            "cust_id": 1,
        },
        indent=1,
    )
    bills = [
        *[
            {**pending_bill, "cust_id": 8002, "pat_acct": f"T{index}", "content": text}
            for index, text in enumerate(contents)
        ],
        *[
            {
                **pending_bill,
                "cust_id": 8003,
                "notes": notes,
                "content": repairable_json,
            }
            for notes in NOTES
        ],
        *[
            {
                **pending_bill,
                "queue": "accepted",
                "pat_acct": notes,
                "notes": notes,
                "content": notes,
            }
            for notes in NOTES
        ],
        {
            **pending_bill,
            "cust_id": CLEAN_CUSTOMER,
            "pat_acct": "T1",
            "content": repairable_json,
            "created_at": datetime(2024, 6, 1),
        },
        {
            **pending_bill,
            "cust_id": CLEAN_CUSTOMER,
            "content": repairable_json,
            "gross_charges": Decimal("1.25"),
            "created_at": datetime(2025, 1, 1),
        },
        {
            **pending_bill,
            "cust_id": CLEAN_CUSTOMER,
            "content": "{}",
            "created_at": datetime(2024, 5, 31, 23, 59, 59, 999999),
        },
        {**pending_bill, "cust_id": CLEAN_CUSTOMER, "queue": "rejected"},
        {**pending_bill, "cust_id": 1001, "pat_acct": "T1", "queue": "parked"},
        {**pending_bill, "cust_id": 1001, "pat_acct": "", "queue": "accepted"},
    ]
    return [{"id": 9_000_000_000 + index, **bill} for index, bill in enumerate(bills)]


def _build_county_tables() -> dict[str, list[dict]]:
    vote_cases = itertools.product(
        (2016, 2020, 2024),
        (99001.9, 99002.0, 99003.0, 991234.0, float("nan")),
        ("DEMOCRAT", "REPUBLICAN"),
    )
    votes = [
        {
            "year": year,
            "state_po": "ZZ",
            "county_name": party,
            "county_fips": fips,
            "party": party,
        }
        | {
            "candidatevotes": 5 if year == 2016 else index,
            "totalvotes": 0 if fips == 99003 else 50 + index,
        }
        for index, (year, fips, party) in enumerate(vote_cases)
    ]
    mandates = [
        {
            "state": "ZZ",
            "county": county,
            "statefips": 99,
            "countyfips": county_fips,
            "maskdays": 0,
            "maskcoverage": coverage,
        }
        for county, county_fips, coverage in (
            (' t"e,st\t', 1, 0.5),
            ("", 2, float("nan")),
            (None, 3, 0.1),
            ("a\nb", 1234, 0.5),
        )
    ]
    return {"county_votes": votes, "county_mandates": mandates}


def build_edge_case_rows(base_dir: Path) -> dict[str, list[dict]]:
    """Return edge-case rows to append to each table of the warehouse in ``base_dir``."""
    contents = [
        *[json.dumps(document, ensure_ascii=False) for document in DOCUMENTS],
        *MALFORMED_JSON,
    ]
    files_by_folder = {
        "feed": _build_feed_files(base_dir),
        "dump": {"claims_awkward.json": _build_claim_dump_lines()},
        "log": {"20240629_awkward.txt": LOG, "20240629_quiet.txt": ["nothing to do"]},
        "form": W9_FORMS,
    }
    lookup_entries = [
        ("diagnosis", "T1", "it's é"),
        ("diagnosis", "T10", ""),
        ("diagnosis", "T1", "again"),
        ("gazetteer", 'T"E,ST, zz', ""),
    ]
    max_entry_id = max(read_table(base_dir, "lookup_lists")["entry_id"].to_pylist())
    streets = [
        ("12 ELM - TREE ST", None),
        ("12 ELM - TREE ST", None),
        ("7 TWIN RD", "0001"),
        ("7 TWIN RD", None),
        ("-", "0001"),
    ]
    providers = [
        ("T1", "RIVERTON HEALTH, LLC", ["LAKESIDE CENTERS A CAMPUS OF X"]),
        ("T2", "MEDICAL CENTER", [None, "X"]),
        ("T3", None, ["X"]),
    ]
    return {
        "claim_responses": _build_response_rows(),
        "payments": _build_payment_rows(),
        "raw_bills": _build_bill_rows(contents),
        "pre_billing": [
            {"pm_sk": 9000000 + index, "cust_id": 8001, "status": "W", "content": text}
            for index, text in enumerate(contents)
        ],
        "file_lines": [
            {"folder": folder, "file_name": file_name, "line_no": line_no, "line": line}
            for folder, files in files_by_folder.items()
            for file_name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ],
        "lookup_lists": [
            {
                "entry_id": max_entry_id + offset,
                "list_name": list_name,
                "term": term,
                "value": value,
                "lat": 1.5,
                "lon": -2.5,
            }
            for offset, (list_name, term, value) in enumerate(lookup_entries, 1)
        ],
        "address_directory": [
            {
                "street": street,
                "city": "TESTVILLE",
                "state": "ZZ",
                "zip5": "99901",
                "zip4": zip4,
            }
            for street, zip4 in streets
        ],
        "provider_registry": [
            dict(zip(("npi", "legal_name", "other_names"), provider))
            for provider in providers
        ],
        "workbooks": [
            {"file_name": "config_empty.xlsx", "content": b""},
            {"file_name": "config_cut.xlsx", "content": build_workbook("")[:100]},
            {
                "file_name": "config_bare.xlsx",
                "content": build_workbook('<row r="2"><c r="A2"><v>8001</v></c></row>'),
            },
        ],
        "customers": [
            {"cust_id": 8001, "return_config": [{}, {}]},
            {"cust_id": 8002, "return_config": [{"state": " "}]},
        ],
        **_build_county_tables(),
    }
