"""The billing office's warehouse tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.sources.lists import LookupLists

# Account numbers are not unique across customers, so the key is composite.
ACCOUNT_KEY = ("cust_id", "pat_acct")

SCHEMAS = {
    "address_directory": "street string, city string, state string, zip5 string, zip4 string",
    "claim_responses": (
        "cust_id bigint, pat_acct string, insurance_name string, claim_num string, pm_sk bigint, "
        "charges decimal(18,2), code string, note string, response_from string, created_at timestamp_ntz"
    ),
    "county_mandates": (
        "state string, county string, statefips int, countyfips int, maskdays int, days int, maskcoverage double"
    ),
    "county_votes": (
        "year int, state_po string, county_name string, county_fips double, precinct string, party string, "
        "candidatevotes bigint, totalvotes bigint"
    ),
    "customers": (
        "cust_id bigint, master_id bigint, cust_name string, return_config array<struct<state: string, "
        "cust_payer_id: string, cust_payer_name: string, cust_financial_class: string, return_days_edos: int, "
        "return_days_placement: int, priority_order: int, return_all_accounts_ind: string>>"
    ),
    "file_lines": "file_name string, line_no bigint, folder string, line string",
    "lookup_lists": "entry_id bigint, list_name string, term string, value string, lat double, lon double",
    "payments": (
        "trans_id bigint, cust_id bigint, pat_acct string, charges decimal(18,2), trans_amt decimal(18,2), "
        "trans_date date, insurance_name string, duplicate_payment boolean, created_at timestamp_ntz"
    ),
    "pre_billing": "pm_sk bigint, cust_id bigint, claim_type string, status string, content string",
    "provider_registry": "npi string, legal_name string, other_names array<string>",
    "raw_bills": (
        "id bigint, queue string, is_exception_corrected boolean, created_at timestamp_ntz, cust_id bigint, "
        "pat_acct string, gross_charges decimal(18,2), notes string, processed boolean, processed_at timestamp_ntz, "
        "content string"
    ),
    "workbooks": "file_name string, content binary",
}


class Warehouse:
    """Batch and streaming reader for the tables under ``root``, using their declared schemas."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.root}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's Parquet files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source requires a directory or a glob, and a glob also matches single-file tables.
        return reader.parquet(f"{self.root}/{{{name}.parquet}}")

    def lines(self, folder: str) -> DataFrame:
        """Read one folder of archived text files ('feed', 'dump', 'log' or 'form') as (file_name, line_no, line)."""
        return _filter_lines_by_folder(self.table("file_lines"), folder)

    def line_stream(self, folder: str) -> DataFrame:
        """Like ``lines``, but streaming. Each micro-batch reads all available data, so no text file spans batches."""
        return _filter_lines_by_folder(self.stream("file_lines"), folder)

    @cached_property
    def lists(self) -> LookupLists:
        """The rule lists and lookup dictionaries."""
        return LookupLists(self.table("lookup_lists"))


def _filter_lines_by_folder(file_lines_df: DataFrame, folder: str) -> DataFrame:
    return file_lines_df.filter(F.col("folder") == folder).drop("folder")
