"""Jobs that export customer extracts and validate the configuration workbooks that customers send."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.operators import exchange, return_rules
from claimyard.operators.exchange import RETURN_RULE_COLUMNS
from claimyard.operators.ranking import get_top_n_per_group
from claimyard.partitioning import range_partition_and_sort
from claimyard.sources.delimited import PIPE_DELIMITED, PIPE_DELIMITED_CRLF
from claimyard.sources.keyed import KeyedTable
from claimyard.sources.store import AtomicOutput, Store
from claimyard.sources.textfiles import CRLF, write_files

SAMPLE_SIZE = 10


def select_accepted_bills(bills: DataFrame, cust_id: int | None = None) -> DataFrame:
    """Return the accepted bills with the extract's columns, optionally filtered to one customer."""
    accepted = bills.filter("queue = 'accepted'").drop("queue")
    return accepted if cust_id is None else accepted.filter(F.col("cust_id") == cust_id)


def export_accepted(
    bills: DataFrame, output_dir: str, cust_id: int | None = None
) -> AtomicOutput:
    """Publish the accepted bills as ``extract/customer=<cust_id>``, pipe-delimited with CRLF line endings."""
    with Store(bills.sparkSession, output_dir).next() as output:
        output.add(
            "extract", select_accepted_bills(bills, cust_id), _write_per_customer
        )
    return output


def _write_per_customer(bills: DataFrame, path: str) -> None:
    """Write the bills partitioned by customer.

    Range partitioning on (customer, id) gives a small customer one file and spreads a large one over many tasks.
    """
    with_customer = bills.withColumn(
        "customer", F.ifnull(F.col("cust_id").cast("string"), F.lit("unknown"))
    )
    PIPE_DELIMITED_CRLF.write(
        range_partition_and_sort(with_customer, ["customer", "id"]),
        path,
        folder_by="customer",
    )


def export_samples(
    bills: DataFrame, output_dir: str, sample_size: int = SAMPLE_SIZE
) -> AtomicOutput:
    """Publish each customer's first accepted bills as numbered ``samples`` and as an ``extract`` with CRLF endings."""
    customer_bills = select_accepted_bills(bills).filter("cust_id IS NOT NULL")
    first_bills = get_top_n_per_group(
        customer_bills.drop("notes", "content"),
        ["cust_id"],
        "id",
        sample_size,
        "sample_no",
    )
    with Store(bills.sparkSession, output_dir).next() as output:
        samples = output.save("samples", first_bills)
        output.add(
            "extract",
            customer_bills.join(samples, "id", "left_semi"),
            PIPE_DELIMITED_CRLF.write,
        )
    return output


def convert_line_endings(lines: DataFrame, output_dir: str) -> AtomicOutput:
    """Publish rows of (folder, file_name, line_no, line) as ``files`` with CRLF endings, plus a ``manifest``."""
    path_cols = ("folder", "file_name")
    with Store(lines.sparkSession, output_dir).next() as output:
        output.add(
            "files", lines, functools.partial(write_files, names=path_cols, ending=CRLF)
        )
        output.add("manifest", exchange.build_file_manifest(lines, path_cols, CRLF))
    return output


def _add_sheets(output: AtomicOutput, workbooks: DataFrame) -> DataFrame:
    sheets = output.save("sheets", exchange.extract_workbook_rules(workbooks))
    output.add("unreadable", exchange.get_unreadable_files(sheets))
    return exchange.filter_readable_rows(sheets)


def convert_workbooks(workbooks: DataFrame, output_dir: str) -> AtomicOutput:
    """Publish all ``sheets``, a pipe-delimited ``text/file_name=<name>`` for each, and the ``unreadable`` files."""
    with Store(workbooks.sparkSession, output_dir).next() as output:
        sorted_rows = range_partition_and_sort(
            _add_sheets(output, workbooks), ["file_name"], then=["row_no"]
        ).drop("row_no")
        output.add(
            "text",
            sorted_rows,
            functools.partial(PIPE_DELIMITED.write, folder_by="file_name"),
        )
    return output


def find_config_drift(
    workbooks: DataFrame, customers: DataFrame, output_dir: str
) -> AtomicOutput:
    """Convert the workbooks to a pipe-delimited ``text`` dataset and publish ``differences`` from the stored rules."""
    with Store(workbooks.sparkSession, output_dir).next() as output:
        rules = _add_sheets(output, workbooks).select(*RETURN_RULE_COLUMNS)
        PIPE_DELIMITED.write(rules, output.path("text"))
        converted_rules = PIPE_DELIMITED.read(
            output.spark, output.path("text"), rules.schema
        )
        output.add(
            "differences", exchange.detect_rule_drift(converted_rules, customers)
        )
    return output


def get_customers_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the customers table updated by ``load_workbooks``, including the ``source_file`` of their rules."""
    return KeyedTable(Store(spark, table_dir), "customers", ["cust_id"])


def load_workbooks(
    workbooks: DataFrame, customers: DataFrame, table: KeyedTable
) -> AtomicOutput:
    """Replace each customer's stored rules with the valid rows of its latest readable workbook.

    Late-arriving older workbooks are ignored. Also publishes the ``unreadable`` files, ``quarantine`` (invalid rows)
    and ``rule_changes`` (the number of rules added and removed per customer).
    """
    source = customers.withColumn("source_file", F.lit(None).cast("string"))
    with table.store.next() as output:
        sheet_rows = _add_sheets(output, workbooks)
        current_customers = table.including(source)
        readable_workbooks = workbooks.join(
            exchange.get_unreadable_files(output.read("sheets")),
            "file_name",
            "left_anti",
        )
        latest_workbooks = output.save(
            "newest",
            return_rules.get_latest_workbooks(readable_workbooks, current_customers),
        )
        rules = sheet_rows.join(latest_workbooks, "file_name", "left_semi")
        is_valid = return_rules.is_valid_rule()
        output.add("quarantine", rules.filter(~is_valid))
        updated_customers = output.save(
            "loaded",
            return_rules.with_loaded_rules(
                current_customers, latest_workbooks, rules.filter(is_valid)
            ),
        )
        table.take_in(output, source, updated_customers.select(*source.columns))
        output.add(
            "rule_changes",
            updated_customers.select("cust_id", "source_file", "added", "removed"),
        )
    return output
