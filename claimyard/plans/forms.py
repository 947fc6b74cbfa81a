"""Jobs that verify the OCR text of tax forms and route each form by its verification status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.operators import forms
from claimyard.operators.forms import ROUTED_STATUSES, RemitAddress
from claimyard.sources.named_files import write_named_files
from claimyard.sources.store import AtomicOutput, Store


def route_forms(
    lines: DataFrame, remit_to: RemitAddress, output_dir: str
) -> AtomicOutput:
    """Publish the ``add_routed_forms`` datasets and their ``counts``."""
    with Store(lines.sparkSession, output_dir).next() as output:
        output.add(
            "counts",
            forms.count_verified_forms(add_routed_forms(output, lines, remit_to)),
        )
    return output


def add_routed_forms(
    output: AtomicOutput, lines: DataFrame, remit_to: RemitAddress
) -> DataFrame:
    """Add and return the ``verdicts`` dataset, and write each passing form as a text file in ``forms/<status>``."""
    results = output.save("verdicts", forms.verify_forms(lines, remit_to))
    routes = results.filter(F.col("status").isin(*ROUTED_STATUSES)).selectExpr(
        "file_name", "status AS folder"
    )
    output.add("forms", lines.join(routes, "file_name"), write_named_files)
    return results
