"""Test the physical plan properties that keep jobs efficient on large and skewed data."""

from __future__ import annotations

import re
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from claimyard import office, partitioning
from claimyard.operators import dumps, feed_claims, joins, ranking, worklogs
from claimyard.operators.feeds import Feed
from claimyard.session import materialize
from tests.builders import (
    build_feed_spec,
    build_lookup_list_rows,
    read_table,
    create_warehouse,
)
from tests.examples.test_bills import build_bill_row
from tests.named_queries import QUERIES


def _get_physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def steps(spark, small, monkeypatch):
    """Provide a query runner that returns each materialized intermediate DataFrame, followed by the result."""
    materialized_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        materialized_dfs.append(writer._df)
        original_write(writer, path)

    def run_query(name):
        result_df = QUERIES[name](spark, small.root)
        return [*materialized_dfs, result_df]

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return run_query


def _count_shuffles(plan):
    return len(re.findall(r"\bExchange (?:hash|range|Single|RoundRobin)", plan))


@pytest.fixture(autouse=True)
def whole_plans(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 100_000)
    set_conf("spark.sql.debug.maxToStringFields", 1_000)


@pytest.mark.parametrize(
    "name",
    [
        "response_action_list",
        "summarize_repair_run",
        "summarize_log_runs",
        "suggest_nearest_addresses",
        "margin_heat_layers",
    ],
)
def test_no_python_udfs_cross_joins_or_non_bitmap_broadcast_hints(
    steps, set_conf, name
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = "".join(map(_get_physical_plan, steps(name)))
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop", plans)
    assert all("[word#" in join for join in re.findall("BroadcastHashJoin.*", plans))


@pytest.mark.parametrize(
    "name",
    [
        "abbreviate_company_names",
        "check_charge_totals",
        "classify_hold_issues",
        "explode_service_lines",
    ],
)
def test_per_document_queries_parse_once_without_shuffle(spark, small, name):
    plan = _get_physical_plan(QUERIES[name](spark, small.root))
    assert (plan.count("from_json"), _count_shuffles(plan)) == (1, 0)


def test_repairs_parse_once_and_push_down_filters(steps):
    plan = "".join(map(_get_physical_plan, steps("summarize_holds")))
    assert plan.count("from_json") == 1
    assert all(
        predicate in plan
        for predicate in ("EqualTo(queue,pending)", "GreaterThanOrEqual(created_at,")
    )
    assert "ReadSchema: struct<queue:string,cust_id:bigint,pat_acct:string>" in plan


@pytest.mark.parametrize(
    ("name", "table", "issue"),
    [
        ("summarize_repair_run", "provider_registry", "facility name"),
        ("summarize_repair_run", "address_directory", "city name"),
        ("summarize_release_batches", "address_directory", "bad city name:"),
    ],
)
def test_reference_table_is_scanned_once_and_joined_to_bills_filtered_by_issue(
    steps, name, table, issue
):
    dfs = steps(name)
    assert "".join(map(_get_physical_plan, dfs)).count(f"{table}.parquet") == 1
    node, other_side_plan = dfs[-1]._jdf.queryExecution().sparkPlan(), None
    while children := [
        node.children().apply(index) for index in range(node.children().size())
    ]:
        node, *siblings = sorted(
            children, key=lambda child: table not in child.toString()
        )
        other_side_plan = siblings[0].toString() if siblings else other_side_plan
    assert re.search(f"Filter.*{issue}", other_side_plan)


def test_reconciliation_scans_responses_once_and_filters_records_before_parsing(steps):
    plans = [_get_physical_plan(df) for df in steps("reconcile_remittances")]
    assert "".join(plans).count("claim_responses.parquet") == 1
    assert any(
        re.search(r"from_json[\s\S]*Filter.*bit_get[\s\S]*pre_billing.parquet", plan)
        for plan in plans
    )
    sum_aggregates = re.findall(r".*sum\(trans_amt.*", "".join(plans))
    assert sum_aggregates and "collect_list" not in "".join(sum_aggregates)


def test_large_rule_lists_compile_to_one_literal_each(spark, tmp_path):
    terms = {f"<{number}>": f"PHRASE {number}." for number in range(5_000)}
    bills = [
        build_bill_row(1, {"patient_addr1": "1 <4999> ST"}),
        build_bill_row(2, {"patient_city": "<7>"}),
        build_bill_row(3, {}),
    ]
    lookup_rows = build_lookup_list_rows(
        foreign_street=terms,
        foreign_city=terms,
        response_contains=[("A", text) for text in terms.values()],
    )
    responses = [
        {"code": "A", "note": f"a phrase {number}."} for number in (4_999, 5_000)
    ]
    root = create_warehouse(
        spark,
        tmp_path,
        raw_bills=bills,
        lookup_lists=lookup_rows * 2,
        claim_responses=responses,
    ).root
    start_time = time.monotonic()
    assert [
        row.id
        for row in QUERIES["stage_pending_bills"](spark, root)
        .filter("domestic")
        .collect()
    ] == [3]
    actionable_df = QUERIES["actionable_responses"](spark, root)
    assert (
        actionable_df.count() == 1
        and _get_physical_plan(actionable_df).count("Contains(") <= 2
    )
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize(
    "name",
    [
        "summarize_holds",
        "summarize_release_batches",
        "standardize_patient_addresses",
        "response_action_list",
    ],
)
def test_lookups_do_not_shuffle_full_documents(steps, set_conf, capsys, name):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    for df in steps(name):
        df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not re.search("content|document", "".join(shuffle_inputs))


def test_checking_dumps_against_logs_does_not_shuffle_dumps(small, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    flagged_bitmap_df = worklogs.build_flagged_key_bitmap(small.lines("log"))
    dumps.check_unresolved(
        dumps.parse_dumps(small.lines("dump")), flagged_bitmap_df
    ).explain("formatted")
    (shuffle_input,) = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert "line" not in shuffle_input


def test_response_code_filter_is_pushed_down(spark, small):
    plan = _get_physical_plan(QUERIES["actionable_responses"](spark, small.root))
    assert re.search(r"PushedFilters: .*In\(code, \[[^]]*835-B13", plan)


def test_feed_lines_are_shuffled_once(spark, small):
    assert (
        _count_shuffles(
            _get_physical_plan(QUERIES["check_feed_headers"](spark, small.root))
        )
        == 0
    )
    assert (
        _count_shuffles(
            _get_physical_plan(
                feed_claims.build_claim_documents(
                    Feed(small.lines("feed"), office.load_feed_spec(small))
                )
            )
        )
        == 1
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(small):
    plan = _get_physical_plan(
        ranking.get_top_n_per_group(
            small.table("raw_bills"), ["cust_id"], "id", 10, "sample_no"
        )
    )
    assert re.search(r"Exchange[\s\S]*WindowGroupLimit.*Partial", plan)


@pytest.fixture
def scaled_down(set_conf):
    """Disable auto-broadcast and lower the AQE thresholds so that kilobyte-sized partitions count as skewed."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")


@pytest.mark.usefixtures("scaled_down")
def test_skew_join_splits_large_feed_file_across_tasks(spark):
    header = "PATIENT_ACCOUNT_NUMBER|ATT_PRV_NM_ID_LAST_NAME"
    line = F.when(F.col("id") == 0, header).otherwise(
        F.format_string("%d|%s", F.col("id") % 9, F.xxhash64("id"))
    )
    lines_df = (
        spark.range(0, 20_000, 1, 6)
        .select(F.lit("f"), "id", line)
        .toDF("file_name", "line_no", "line")
    )
    claims_df = Feed(
        materialize(lines_df, "huge-file"), build_feed_spec(header)
    ).claims()
    assert len(claims_df.collect()) == 9
    assert "skew=true" in _get_physical_plan(claims_df)


@pytest.mark.usefixtures("scaled_down")
@pytest.mark.parametrize("join", [joins.lookup, joins.having, joins.lacking])
def test_skew_join_splits_hot_key_when_joining_an_aggregate(spark, join):
    skewed_df = spark.range(0, 30_000, 1, 6).select(
        F.expr("if(id % 3 = 0, id, -1)").alias("key"), F.xxhash64("id").alias("load")
    )
    joined_df = join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_df.collect()
    assert "skew=true" in _get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("row_groups", "least_split", "shuffles"),
    [(1, "1k", 1), (200, "1k", 0), (200, "1g", 1)],
)
def test_repartitions_only_inputs_with_low_scan_parallelism(
    spark, data_root, tmp_path, set_conf, row_groups, least_split, shuffles
):
    set_conf("spark.sql.files.openCostInBytes", least_split)
    table = read_table(data_root / "sf0.1", "raw_bills")
    path = tmp_path / "all bills.parquet"
    pq.write_table(table, path, row_group_size=len(table) // row_groups)
    plan = _get_physical_plan(
        partitioning.repartition_if_needed(spark.read.parquet(str(path)))
    )
    assert _count_shuffles(plan) == (
        shuffles if spark.sparkContext.defaultParallelism > 1 else 0
    )
