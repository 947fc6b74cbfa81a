"""Test DataFrame operators against brute-force results on small generated data with nulls, duplicates and a hot key."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claimyard.functions.addresses import Address
from claimyard.office import REMIT_TO
from claimyard.operators import (
    addresses,
    counties,
    exchange,
    feed_claims,
    forms,
    joins,
    key_sets,
    ranking,
    remittances,
    repair_reports,
)
from claimyard.operators.feeds import Feed, detect_delimiter
from claimyard.operators.records import BackfillScope, filter_missing_descriptions
from claimyard.operators.service_lines import (
    compute_discrepancy_quantiles,
    extract_feed_service_lines,
    aggregate_service_lines,
)
from tests.builders import build_feed_spec, create_df, sha256, create_file_lines_df
from tests.comparison import assert_same_rows

_rng = random.Random(7)
ROWS = [
    (_rng.choice(["hot"] * 3 + ["a", "b", "", None]), _rng.choice([None, *range(6)]), n)
    for n in range(300)
]


@pytest.fixture
def rows(spark):
    return create_df(spark, "key string, time int, id int", ROWS).repartition(5)


def _group_rows_by_key():
    groups = defaultdict(list)
    for row in ROWS:
        groups[row[0]].append(row)
    return groups.values()


@pytest.mark.parametrize("nulls_match", [False, True])
def test_left_semi_and_anti_joins_neither_duplicate_nor_lose_rows(
    spark, rows, nulls_match
):
    lookup_df = create_df(
        spark, "key string, label string", [("hot", "H"), (None, "N"), ("absent", "X")]
    )
    labels = {"hot": "H"} | ({None: "N"} if nulls_match else {})
    enriched_df, matched_df, unmatched_df = (
        join(rows, lookup_df, ["key"], nulls_match=nulls_match)
        for join in (joins.lookup, joins.having, joins.lacking)
    )
    assert_same_rows(
        enriched_df.collect(), [(*row, labels.get(row[0])) for row in ROWS]
    )
    assert_same_rows(matched_df.collect(), [row for row in ROWS if row[0] in labels])
    assert_same_rows(
        unmatched_df.collect(), [row for row in ROWS if row[0] not in labels]
    )


def test_symmetric_difference_ignores_duplicates(spark, rows):
    left_df, right_df = (
        create_df(spark, "x string", [(x,) for x in values])
        for values in (["a", "a", "b", None], ["b", "b", "c", None])
    )
    assert_same_rows(
        joins.symmetric_difference(left_df, right_df, ("l", "r")).collect(),
        [("l", "a"), ("r", "c")],
    )
    assert joins.symmetric_difference(rows, rows, ("l", "r")).isEmpty()


def test_key_bitmap_compares_keys_as_strings(spark):
    members = [
        "0000000",
        "0000063",
        "0000064",
        "9999999",
        *[f"{number:07d}" for number in range(1_000, 1_300, 3)],
    ]
    probes = [
        *members,
        *[f"{number:07d}" for number in range(1_400)],
        "63",
        " 0000063",
        "00000063",
        "0000063\n",
        "",
        None,
    ]
    bitmap_df = key_sets.build_key_bitmap(
        create_df(spark, "key string", zip([*members, *members, None])), "key"
    )
    flagged_df = key_sets.with_membership_flag(
        create_df(spark, "key string", zip(probes)), "key", bitmap_df, "member"
    )
    assert_same_rows(
        flagged_df.collect(), [(probe, probe in members) for probe in probes]
    )


def test_bitmap_of_full_key_range_is_compact(spark):
    all_keys_df = spark.range(10_000_000).select(
        F.lpad(F.col("id").cast("string"), 7, "0").alias("key")
    )
    assert key_sets.build_key_bitmap(all_keys_df, "key").groupBy(
        "bits"
    ).count().collect() == [(-1, 156_250)]


def test_selects_first_last_and_latest_rows_per_group(rows):
    assert_same_rows(
        ranking.keep_first(rows, ["key"], "id").collect(),
        [group[0] for group in _group_rows_by_key()],
    )
    assert_same_rows(
        ranking.keep_last(rows, ["key"], "id").collect(),
        [group[-1] for group in _group_rows_by_key()],
    )
    latest = [
        row
        for group in _group_rows_by_key()
        for row in group
        if row[1] == max(time or 0 for _, time, _ in group)
    ]
    assert_same_rows(
        ranking.get_latest_per_group(rows, ["key"], "time").collect(), latest
    )


def test_top_n_ranks_in_ascending_order(rows):
    first_three = [
        (*row, row_number)
        for group in _group_rows_by_key()
        for row_number, row in enumerate(group[:3], 1)
    ]
    assert_same_rows(
        ranking.get_top_n_per_group(rows, ["key"], "id", 3, "n").collect(), first_three
    )
    assert_same_rows(
        ranking.get_top_n(rows, "id", 7, "n").collect(),
        [(*row, row[2] + 1) for row in ROWS[:7]],
    )


def test_row_numbers_are_consecutive_across_partitions(rows, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sorted_groups = [
        sorted(group, key=lambda row: (row[1] is not None, row[1] or 0, row[2]))
        for group in _group_rows_by_key()
    ]
    expected = [
        (*row, row_number)
        for group in sorted_groups
        for row_number, row in enumerate(group, 1)
    ]
    assert_same_rows(
        ranking.add_row_numbers(rows, ["key"], ["time", "id"], "n").collect(), expected
    )


def _edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for row, x in enumerate(a, 1):
        previous_costs, costs = costs, [row]
        for column, y in enumerate(b):
            costs.append(
                min(
                    previous_costs[column] + (x != y),
                    previous_costs[column + 1] + 1,
                    costs[column] + 1,
                )
            )
    return costs[-1]


def test_nearest_streets_match_brute_force_in_large_and_small_blocks(spark):
    rng = random.Random(3)

    def generate_streets(zip_code, prefix, count):
        suffixes = (
            "".join(rng.choices("ABCÉ", k=rng.randrange(7))) for _ in range(count)
        )
        return [(zip_code, f"{prefix} {suffix}".strip()) for suffix in suffixes]

    near_threshold_prefix = "7 " + "X" * (addresses.LONG_STREET_LENGTH - 6)
    directory_rows = (
        generate_streets("1", "7", 20 * addresses.MAX_DIRECT_COMPARE_STREETS)
        + generate_streets("1", "8", 5)
        + generate_streets("2", "7", 5)
    )
    input_rows = (
        generate_streets("1", "7", 80)
        + generate_streets("1", "8", 40)
        + generate_streets("3", "7", 5)
        + [("1", ""), (None, "7 A")]
    )
    directory_rows += [
        *generate_streets("1", near_threshold_prefix, 25),
        ("1", "7 " + "A" * 500),
    ]
    input_rows += [
        *generate_streets("1", near_threshold_prefix, 25),
        ("1", "7 " + "A" * 499 + "B"),
    ]
    expected = []
    for zip_code, street in input_rows:
        candidates = {
            candidate
            for candidate_zip, candidate in directory_rows
            if candidate_zip == zip_code and candidate[:1] == street[:1]
        }
        matches = sorted(
            (distance, candidate)
            for candidate in candidates
            if (distance := _edit_distance(street, candidate)) in (1, 2)
        )
        if matches:
            expected.append(
                (zip_code, street, street, matches[0][1], matches[0][0], len(matches))
            )

    address = Address(F.col("road"), F.lit(""), F.lit(""), F.col("zip"))
    directory_df = create_df(spark, "zip5 string, street string", directory_rows)
    assert_same_rows(
        addresses.find_nearest_streets(
            create_df(spark, "zip string, road string", input_rows),
            address,
            directory_df,
        ).collect(),
        expected,
    )


def test_signatures_limit_candidate_pairs_for_long_streets_in_a_large_block(spark):
    rng = random.Random(4)

    def add_typos(street):
        for _ in range(2):
            position = rng.randrange(2, len(street))
            street = (
                street[:position]
                + rng.choice(["0", "0" + street[position], ""])
                + street[position + 1 :]
            )
        return street

    def build_signatures(streets, max_edits):
        streets_df = create_df(
            spark,
            "_zip string, _house string, street string",
            [("1", "7", street) for street in streets],
        )
        return addresses._with_signatures(
            streets_df,
            "street",
            streets_df.selectExpr(*large_block_exprs).distinct(),
            max_edits,
        )

    directory_streets = [
        "7 " + "".join(rng.choices("ABCÉ", k=rng.randrange(70, 76))) for _ in range(300)
    ]
    input_streets = list(map(add_typos, directory_streets))
    large_block_exprs = ("_zip", "_house", "true AS _crowded")
    address = Address(F.col("road"), F.lit(""), F.lit(""), F.lit("1"))
    directory_df = create_df(
        spark,
        "zip5 string, street string",
        [("1", street) for street in directory_streets],
    )
    matches_df = addresses.find_nearest_streets(
        create_df(spark, "road string", zip(input_streets)), address, directory_df
    )
    expected = [
        pair for pair in zip(input_streets, directory_streets) if pair[0] != pair[1]
    ]
    assert_same_rows(matches_df.select("road", "suggested_street").collect(), expected)
    assert build_signatures(input_streets, 2).join(
        build_signatures(directory_streets, 0), "_signature"
    ).count() < 4 * len(input_streets)


def test_detect_delimiter_supports_any_character(spark):
    assert detect_delimiter(
        create_df(spark, "header string", [("A🚚B🚚C\tD",)])
    ).first()[1:] == ("🚚", 2)


def test_feed_supports_multiple_configured_header_layouts(spark):
    old_header = "PATIENT_ACCOUNT_NUMBER|ATT_PRV_NM_ID_LAST_NAME"
    new_header = "EXTRA;ATT_PRV_NM_ID_LAST_NAME;PATIENT_ACCOUNT_NUMBER"
    files = {
        "old": [old_header, "A|DOC", "B|DOC|surplus"],
        "new": [new_header, '"x;y";DOC;B'],
        "changed": [new_header[::-1], "C;DOC;z"],
    }
    claims = feed_claims.build_claim_documents(
        Feed(
            create_file_lines_df(spark, files), build_feed_spec(old_header, new_header)
        )
    ).collect()
    fields = [
        [
            claim.document[key]
            for key in ("data_file", "patient_account", "extra", "never_sent")
        ]
        for claim in claims
    ]
    assert_same_rows(fields, [("old", "A", "", ""), ("new", "B", "x;y", "")])


def test_service_lines_are_numbered_across_blocks_and_gaps(spark):
    header = "PATIENT_ACCOUNT_NUMBER|ATT_PRV_NM_ID_LAST_NAME|EXTRA"
    rows = [
        ("f", 5, header),
        *[("f", 100 * number, f"A|DOC|{number}") for number in range(1_200, 0, -1)],
    ]
    service_lines_df = extract_feed_service_lines(
        Feed(
            create_df(spark, "file_name string, line_no bigint, line string", rows),
            build_feed_spec(header),
        )
    )
    expected_fields = {
        f"LX{number:03d}_charge": str(number) for number in range(1, 1_201)
    }
    assert aggregate_service_lines(service_lines_df).collect() == [
        ("f", 100, 1_200, expected_fields)
    ]


def test_manifest_hashes_files_that_span_many_blocks_and_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    files = {"long": [f"é {number}\t" for number in range(7_500)], "blank": ["", ""]}
    contents = {
        name: "".join(f"{line}\r\n" for line in lines).encode()
        for name, lines in files.items()
    }
    manifest_df = exchange.build_file_manifest(
        create_file_lines_df(spark, files).repartition(5), ["file_name"]
    )
    assert_same_rows(
        manifest_df.collect(),
        [
            (name, len(files[name]), len(data), sha256(data))
            for name, data in contents.items()
        ],
    )


def test_distinct_account_estimate_of_a_large_group_ignores_duplicates(spark):
    responses_df = spark.range(200_000).selectExpr(
        "id % 7 AS cust_id", "string(id) AS pat_acct", "'X' AS code"
    )
    responses_df = responses_df.withColumn("created_at", F.lit(datetime(2024, 1, 5)))
    baseline_estimates, estimates_with_duplicates = (
        remittances.estimate_distinct_accounts(df).collect()
        for df in (responses_df, responses_df.union(responses_df).repartition(3))
    )
    (estimate,) = {
        row.accounts for row in baseline_estimates + estimates_with_duplicates
    }
    assert estimate == pytest.approx(200_000, rel=0.05)


def test_quantiles_of_a_large_group_are_within_one_percent(spark):
    discrepancies_df = spark.range(1, 100_001).selectExpr(
        "1 AS key", "double(id) AS discrepancy", "'too_far' AS verdict"
    )
    for row in compute_discrepancy_quantiles(
        discrepancies_df.repartition(7), "key"
    ).collect():
        assert row.discrepancy == pytest.approx(row.percent * 1_000, abs=1_001)


def test_linear_regression_requires_two_distinct_margins(spark):
    points = [
        (2016, 0.0, 1.0),
        (2016, 1.0, 3.0),
        (2016, 2.0, 5.0),
        *[(2024, 0.1, float(y)) for y in range(7)],
    ]
    points_df = create_df(
        spark, "year int, margin_pct double, coverage_pct double", points
    )
    assert_same_rows(
        counties.fit_linear_regressions(points_df, ["year"]).collect(),
        [(2016, 3, 2.0, 1.0), (2024, 7, None, None)],
    )
    assert_same_rows(
        counties.fit_trend_lines(points_df.filter("year = 2016")).collect(),
        [("all", 3, 2.0, 1.0), ("2016", 3, 2.0, 1.0), ("2020", 0, None, None)],
    )


def test_verify_forms_checks_the_specified_page(spark):
    # Synthetic form with a cover sheet.
    files = {
        "w9_123456789.pdf": [
            "cover",
            "\fPO BOX 550123",
            "VELMORA, GA 00714-0123",
            "\f123456789",
        ],
        "short.pdf": ["cover"],
    }
    statuses_df = forms.verify_forms(
        create_file_lines_df(spark, files), REMIT_TO, page=2
    ).select("file_name", "status")
    assert dict(statuses_df.collect()) == {
        "w9_123456789.pdf": "verified_addr",
        "short.pdf": "unverified",
    }


def test_backfill_scope_filters_by_key_and_customer(spark):
    rows = [
        (key, customer, "PB", '{"claim_type": "837P"}')
        for key, customer in enumerate([1, 1, 2, None])
    ]
    records_df = create_df(
        spark, "pm_sk bigint, cust_id bigint, status string, content string", rows
    )
    pending_df = filter_missing_descriptions(
        records_df, BackfillScope(after_key=0, excluded_customers=[2])
    )
    assert Counter(row.pm_sk for row in pending_df.collect()) == {1: 1, 3: 1}


def test_facility_map_is_filled_only_where_blank(spark):
    entries = [("x", "1", ""), ("x", "1", "BY HAND"), ("x", None, ""), ("y", "1", None)]
    facility_map_df = create_df(
        spark,
        "incoming_name string, facility_npi string, canonical_name string",
        entries,
    )
    repairs_df = create_df(
        spark,
        "facility string, facility_npi string, facility_outcome string, facility_patch map<string,string>",
        [("x", npi, "fixed", {"facility": "FOUND"}) for npi in ("1", "1", None)],
    )
    expected = [
        ("x", "1", "FOUND"),
        ("x", "1", "BY HAND"),
        ("x", None, ""),
        ("y", "1", ""),
    ]
    assert_same_rows(
        repair_reports.fill_facility_map(facility_map_df, repairs_df).collect(),
        expected,
    )
