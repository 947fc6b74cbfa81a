"""Queries on the OCR text of tax forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.office import REMIT_TO
from claimyard.plans.forms import route_forms
from claimyard.session import new_scratch_path
from claimyard.sources.named_files import read_named_files
from claimyard.sources.warehouse import Warehouse
from claimyard.streaming import files as file_streams


def verify_tax_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each form's first page contains the office's remittance address and the tax ID in its file name."""
    lines = Warehouse(spark, data_dir).lines("form")
    return route_forms(lines, REMIT_TO, new_scratch_path(spark, "forms")).read(
        "verdicts"
    )


def deliver_routed_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forms that pass validation to one directory per result and read the text files back."""
    output = route_forms(
        Warehouse(spark, data_dir).lines("form"),
        REMIT_TO,
        new_scratch_path(spark, "forms"),
    )
    return read_named_files(spark, output.path("forms"))


def stream_form_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the forms as a stream and return the running counts per status."""
    lines = Warehouse(spark, data_dir).line_stream("form")
    store = file_streams.route_forms(
        lines, REMIT_TO, new_scratch_path(spark, "form-stream")
    )
    return store.current().read("running_counts")
