"""Unit tests for the billing business rules, using minimal inputs. All names, addresses and IDs are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimyard.functions.addresses import Address, format_canonical_address
from claimyard.office import REMIT_TO
from claimyard.operators import (
    bills,
    dumps,
    feed_claims,
    forms,
    records,
    releases,
    remittances,
    repairs,
    worklogs,
)
from claimyard.operators.addresses import PostalIndex, resolve_addresses
from claimyard.operators.documents import with_document
from claimyard.operators.feeds import Feed
from claimyard.sources.lists import LookupLists
from tests.builders import build_feed_spec, create_df, table, create_file_lines_df
from tests.comparison import assert_same_rows

BASE_ADDRESS = {
    "patient_addr1": "5 Oak Ave.",
    "patient_city": "ELMTWON",
    "patient_state": "ZZ",
    "patient_zip": "99901-0001",
}


@pytest.fixture(scope="module")
def directories(spark):
    streets = [
        ("5 OAK AVE", "99901"),
        ("7 TWIN-LAKE RD", "99901"),
        ("7 TWIN-LAKE RD", "99902"),
    ]
    addresses = [
        {"street": street, "city": "ELMTOWN", "state": "ZZ", "zip5": zip5}
        for street, zip5 in streets
    ]
    override = {
        "entry_id": 1,
        "list_name": "facility_override",
        "term": "Urgent",
        "value": "URGENT CARE|9",
    }
    return repairs.ReferenceData(
        PostalIndex.of(table(spark, "address_directory", addresses)),
        table(
            spark,
            "provider_registry",
            [{"npi": "1", "legal_name": "RIVERTON, LLC", "other_names": ["LAKESIDE"]}],
        ),
        LookupLists(table(spark, "lookup_lists", [override])),
    )


def _build_repair_inputs(spark, documents, customer_ids=None):
    rows = [
        {
            "id": i,
            "cust_id": customer_ids[i] if customer_ids else 1,
            "content": json.dumps(BASE_ADDRESS | document),
        }
        for i, document in enumerate(documents)
    ]
    return repairs.select_repair_inputs(with_document(table(spark, "raw_bills", rows)))


def test_claim_is_dropped_when_first_record_has_no_physician(spark):
    header = "PATIENT_ACCOUNT_NUMBER|ATT_PRV_NM_ID_LAST_NAME"
    feed = Feed(
        create_file_lines_df(
            spark, {"a": [header, "1| ", "1|DOC", "", "2|DOC"], "b": [header, "1|DOC"]}
        ),
        build_feed_spec(header),
    )
    outcomes = [
        row.outcome for row in feed.outcomes().orderBy("file_name", "line_no").collect()
    ]
    assert outcomes == ["no_physician", "duplicate", "malformed", "kept", "kept"]


def test_own_payer_gets_index_zero_and_is_excluded_from_payment_total(spark):
    payer_columns = [
        f"{name}_{slot}"
        for slot in (1, 2, 3)
        for name in ("PAYOR_NAME", "PRIOR_PAYMENTS", "EMPLOYER_NAME")
    ]
    header = "|".join(
        [
            "PATIENT_ACCOUNT_NUMBER",
            "ATT_PRV_NM_ID_LAST_NAME",
            "AMT_PAID",
            *payer_columns,
        ]
    )
    lines_df = create_file_lines_df(
        spark, {"a": [header, "1|DOC|20|Our own|99|MILL||||ACME|-030|FARM"]}
    )
    document = (
        feed_claims.build_claim_documents(Feed(lines_df, build_feed_spec(header)))
        .first()
        .document
    )
    assert {
        key: value for key, value in document.items() if key.startswith("OP") and value
    } == {
        "OP0_payer_name": "Our own",
        "OP0_payment": "99",
        "OP0_guarantor_employer": "MILL",
        "OP1_payer_name": "ACME",
        "OP1_payment": "30",
        "OP1_guarantor_employer": "FARM",
    }
    assert document["payment"] == "30.00"


def test_stages_bills_under_thirty_days_old_for_unsettled_accounts(spark, directories):
    pending_bill = {
        "queue": "pending",
        "processed": False,
        "cust_id": 1,
        "created_at": datetime(2024, 6, 1),
    }
    rows = [
        pending_bill | {"id": 1, "pat_acct": "A"},
        pending_bill
        | {"id": 2, "pat_acct": "A", "created_at": datetime(2024, 5, 31, 23, 59)},
        pending_bill | {"id": 3, "pat_acct": "B"},
        pending_bill | {"id": 4, "pat_acct": "B", "cust_id": 2},
        pending_bill | {"id": 5, "pat_acct": None},
        *[
            {"id": bill_id, "queue": "rejected", "cust_id": 1, "pat_acct": account}
            for bill_id, account in ((6, "B"), (7, None))
        ],
    ]
    staged_df = bills.stage(
        table(spark, "raw_bills", rows), directories.lists, date(2024, 6, 30)
    )
    assert sorted(bill.id for bill in staged_df.collect()) == [1, 4, 5]


def test_resolves_addresses_by_zip_city_or_truncated_street_unless_ambiguous(
    spark, directories
):
    cases = [
        ("7 twin lake rd", "WRONG", "99902-1", 1, "7 TWIN LAKE RD,ELMTOWN,ZZ 99902"),
        ("5 OAK AVE", "elmtown", "00000", 2, "5 OAK AVE,ELMTOWN,ZZ 99901"),
        ("5 OAK AVE #2", "ELMTOWN", "99901", 3, "5 OAK AVE,ELMTOWN,ZZ 99901"),
        ("7 TWIN LAKE RD", "ELMTOWN", None, None, None),
    ]
    input_df = create_df(
        spark, "street string, city string, zip string", [case[:3] for case in cases]
    )
    address = Address(F.col("street"), F.col("city"), F.lit("ZZ"), F.col("zip"))
    resolved_df = resolve_addresses(input_df, address, directories.postal, ["AVE"])
    assert_same_rows(
        resolved_df.withColumn(
            "postal", format_canonical_address(F.col("postal"))
        ).collect(),
        cases,
    )


def test_bill_is_released_after_one_repair_but_held_after_two(spark, directories):
    total_mismatch = {"holding_info": "total <> sum of charges", "LX01_charge": 100}
    documents = [
        {"holding_info": "bad city name: ELMTWON;"},
        {
            "holding_info": "bad state; facility name",
            "facility": "AB_Lakeside Medical Center",
            "facility_npi": "1",
        },
        {"holding_info": "facility name", "facility": "Urgent 2", "facility_npi": "1"},
        {
            "holding_info": "facility name",
            "facility": "Unknown",
            "facility_npi": "2",
            "holding_flag": "Y",
        },
        total_mismatch | {"total_charges": "200"},
        total_mismatch | {"total_charges": "200.01"},
    ]
    repaired_df = repairs.apply_field_patch(
        repairs.repair_all(_build_repair_inputs(spark, documents), directories)
    ).orderBy("id")
    assert repaired_df.select(
        "holding_flag", "reject_flag", "patient_city", "facility", "total_charges"
    ).collect() == [
        ("N", "N", "ELMTOWN", None, None),
        ("Y", "N", "ELMTOWN", "LAKESIDE MEDICAL CENTER", None),
        ("N", "N", "ELMTWON", "URGENT CARE", None),
        ("Y", None, "ELMTWON", "Unknown", None),
        ("N", "N", "ELMTWON", None, "100.00"),
        ("N", "Y", "ELMTWON", None, "200.01"),
    ]


def test_unfixed_or_institutional_bill_blocks_customer_batch_release(
    spark, directories
):
    fixable_bill = {"holding_info": "bad city name: ELMTWON", "claim_type": "837P"}
    documents = [
        fixable_bill,
        fixable_bill,
        fixable_bill | {"claim_type": "837I"},
        fixable_bill,
        fixable_bill | {"patient_addr1": "5 OAK AVE #2"},
    ]
    fixes_df = releases.fix_bad_cities(
        _build_repair_inputs(spark, documents, [None, 1, 1, 2, 2]), directories.postal
    )
    expected = [(None, 1, 1, 1, True), (1, 2, 1, 2, False), (2, 1, 2, 2, False)]
    assert_same_rows(releases.release_batches(fixes_df).collect(), expected)


def test_matching_any_latest_timestamp_includes_stale_responses(spark):
    account_days = [("A", 1), ("A", 2), ("B", 1)]
    rows = [
        {"pat_acct": account, "created_at": datetime(2024, 1, day)}
        for account, day in account_days
    ]
    responses_df = table(spark, "claim_responses", rows)
    columns = ("pat_acct", F.day("created_at"))
    assert_same_rows(
        remittances.get_latest_responses(responses_df).select(*columns).collect(),
        account_days[1:],
    )
    matched_df = remittances.match_any_latest_timestamp(responses_df).select(
        *columns, "stale"
    )
    assert_same_rows(
        matched_df.collect(), [("A", 1, True), ("A", 2, False), ("B", 1, False)]
    )


def test_reconciles_each_insurer_against_all_account_payments(spark):
    account = {"cust_id": 1, "pat_acct": "A"}
    paid_response = account | {"code": "835-B13", "created_at": datetime(2024, 1, 2)}
    responses = [
        paid_response | {"insurance_name": "X", "note": "payment of $1,200.49"},
        paid_response
        | {
            "insurance_name": "Y",
            "note": "payment of $1,200.50",
            "created_at": datetime(2024, 1, 3),
        },
        paid_response
        | {"insurance_name": "Z", "note": "payment of $1", "pat_acct": "B"},
    ]
    transactions = [
        (1, "X", 1_300, 3, False),
        (2, None, -100, 1, False),
        (3, "X", 1_300, 9, True),
    ]
    payments = [
        {
            **account,
            "trans_id": trans_id,
            "insurance_name": insurer,
            "trans_amt": Decimal(dollars),
        }
        | {"trans_date": date(2024, 1, day), "duplicate_payment": is_duplicate}
        for trans_id, insurer, dollars, day, is_duplicate in transactions
    ]
    summaries_df = remittances.summarize_latest_responses(
        table(spark, "claim_responses", responses)
    )
    report_df = remittances.reconcile(summaries_df, table(spark, "payments", payments))
    expected_trans_carrier = " -- $    -100;  X -- $   1,300"
    assert_same_rows(
        report_df.select(
            "remit_carrier",
            "trans_meet_payment",
            "trans_after_response",
            "trans_carrier",
        ).collect(),
        [
            ("X", "Y", "Y", expected_trans_carrier),
            ("Y", "N", "N", expected_trans_carrier),
            ("Z", "N", "N", None),
        ],
    )


def test_diagnosis_backfill_needs_one_known_code_and_skips_explicit_nulls(spark):
    documents = [
        {"diagnoses": "M54.2, M54.2, ZZZ"},
        {"diagnoses": "m542"},
        {"diagnoses": "M542", "dx_code_desc": None},
    ]
    rows = [
        {
            "pm_sk": key,
            "status": "PB",
            "content": json.dumps({"claim_type": "837P"} | document),
        }
        for key, document in enumerate(documents)
    ]
    lookup_df = table(
        spark, "lookup_lists", [{"entry_id": 1, "term": "M542", "value": "Neck's ache"}]
    )
    result_df = records.add_diagnosis_descriptions(
        records.filter_missing_descriptions(table(spark, "pre_billing", rows)),
        lookup_df,
    )
    expected = [
        (0, "M542,M542,ZZZ", "M542|NECKS ACHE", "updated"),
        (1, "m542", None, "unknown"),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_dump_line_outcome_is_first_failed_check(spark):
    log_lines = [
        "I1000002|1 MAIN ST,X,ZZ",
        "I1000003|5 OAK AVE,X,ZZ (to add zip 99901)",
        "1000004 : no dx_code_desc",
    ]
    valid_dates_claim = {
        "vx_pm_sk": "1000003",
        "vx_date_of_loss": "20240102",
        "LX01_service_date": "20240102",
    }
    lines_by_outcome = {
        "skipped": " " * 7 + "{}",
        "malformed": "{",
        "no_key": "{}",
        "unresolved": '{"vx_pm_sk": 1000002}',
        "incomplete": '{"vx_pm_sk": 1000003}',
        "violation": json.dumps(valid_dates_claim | {"LX01_service_date": "20240101"}),
        "missing_field": json.dumps(valid_dates_claim),
        "claim": json.dumps(valid_dates_claim | dict.fromkeys(dumps.REQUIRED_KEYS)),
    }
    checked_df = (
        dumps.parse_dumps(
            create_file_lines_df(spark, {"dump": list(lines_by_outcome.values())})
        )
        .transform(
            dumps.check_unresolved,
            worklogs.build_flagged_key_bitmap(
                create_file_lines_df(spark, {"log": log_lines})
            ),
        )
        .transform(dumps.check_loss_dates)
        .transform(dumps.check_required_keys)
    )
    assert dict(checked_df.select("outcome", "line").collect()) == lines_by_outcome


def test_form_verification_requires_matching_po_box_and_city(spark):
    city = "VELMORA, GA 00714-0123"
    files = {
        "a_123456789.pdf": ["PO BOX 550123", city, "EIN 12-3456789"],
        "b_123456789.pdf": ["PO BOX 550123", city, "\fEIN 12-3456789"],
        "c_123456789.pdf": ["PO BOX 1", city, "EIN 12-3456789"],
    }
    result_df = forms.verify_forms(
        create_file_lines_df(spark, files), REMIT_TO
    ).orderBy("file_name")
    assert [form.status for form in result_df.collect()] == [
        "verified",
        "verified_addr",
        "unverified",
    ]
