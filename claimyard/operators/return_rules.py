"""Replace each customer's account-return rules with those from their latest configuration workbook."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.text import empty_to_null
from claimyard.operators.exchange import RETURN_RULE_COLUMNS

_WORKBOOK_NAME_PATTERN = r"\Aconfig_(0|-?[1-9]\d*)_v(\d{1,9})\.xlsx\z"
_NUMERIC_COLUMNS = ("return_days_edos", "return_days_placement", "priority_order")


def _extract_customer_id(file_name_col: str) -> Column:
    return F.regexp_extract(file_name_col, _WORKBOOK_NAME_PATTERN, 1)


def _version_sort_key(file_name_col: str) -> Column:
    """Return a sort key that orders a customer's workbooks by numeric version, then by file name."""
    version = F.regexp_extract(file_name_col, _WORKBOOK_NAME_PATTERN, 2).try_cast("int")
    return F.struct(version.alias("version"), F.col(file_name_col).alias("name"))


def get_latest_workbooks(
    readable_workbooks: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return (cust_id, file_name) of each known customer's latest workbook, unless their ``source_file`` is newer."""
    by_customer = readable_workbooks.groupBy(
        _extract_customer_id("file_name").try_cast("bigint").alias("cust_id")
    )
    latest_workbooks = by_customer.agg(
        F.max(_version_sort_key("file_name"))["name"].alias("file_name")
    )
    is_current = F.isnull("source_file") | (
        _version_sort_key("file_name") >= _version_sort_key("source_file")
    )
    return (
        latest_workbooks.join(customers, "cust_id")
        .filter(is_current)
        .select("cust_id", "file_name")
    )


def is_valid_rule() -> Column:
    """Return whether a sheet row matches the workbook's customer and its numeric fields are blank or digits only."""
    numeric_values = F.array(*_NUMERIC_COLUMNS)
    return (F.col("cust_id") == _extract_customer_id("file_name")) & F.forall(
        numeric_values, lambda value: value.rlike(r"\A\d{0,9}\z")
    )


def with_loaded_rules(
    customers: DataFrame, workbooks: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the customers in ``workbooks`` updated with the validated ``rules``, plus added and removed counts."""
    fields = [
        empty_to_null(F.col(name))
        .try_cast("int" if name in _NUMERIC_COLUMNS else "string")
        .alias(name)
        for name in RETURN_RULE_COLUMNS[1:]
    ]
    sorted_rules = F.sort_array(
        F.collect_list(F.struct("row_no", F.struct(*fields).alias("rule")))
    )["rule"]
    workbook_rules = workbooks.join(
        rules.groupBy("file_name").agg(sorted_rules.alias("rules")), "file_name", "left"
    )
    old_rules, new_rules = (
        F.coalesce(name, F.array()) for name in ("return_config", "rules")
    )
    columns = {
        "return_config": new_rules,
        "source_file": F.col("file_name"),
        "added": F.size(F.array_except(new_rules, old_rules)),
        "removed": F.size(F.array_except(old_rules, new_rules)),
    }
    return (
        customers.join(workbook_rules, "cust_id")
        .withColumns(columns)
        .drop("file_name", "rules")
    )
