"""Validation of outgoing claims, as individual jobs and as one combined daily job.

Each job parses the dumps once into ``ledger``, which records every line with its outcome. Two datasets are derived
from it: ``claims`` (passing lines, verbatim) and ``quarantine`` (rejected and malformed lines). Use ``read_lines`` and
``read_logs`` to load directories of files as the ``lines`` and ``logs`` inputs.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.functions.money import amount, sum_money
from claimyard.operators import dumps, worklogs
from claimyard.operators.addresses import PostalIndex
from claimyard.operators.key_sets import with_membership_flag
from claimyard.sources.delimited import PIPE_DELIMITED
from claimyard.sources.store import AtomicOutput, Store
from claimyard.sources.textfiles import read_written_lines, write_files, write_lines


def _add_claims(output: AtomicOutput, ledger: DataFrame) -> None:
    output.add("claims", dumps.filter_passed(ledger), write_lines)
    output.add("quarantine", dumps.filter_rejected(ledger))


def _add_ledger(output: AtomicOutput, validated: DataFrame) -> DataFrame:
    ledger = output.save("ledger", validated.drop("document"))
    _add_claims(output, ledger)
    return ledger


def add_audit(output: AtomicOutput, validated: DataFrame) -> None:
    """Check the remaining claims for required keys and add ``digest``, a pipe-delimited summary report."""
    ledger = _add_ledger(
        output, dumps.with_audit_summary(dumps.check_required_keys(validated))
    )
    output.add("digest", dumps.select_audit_summaries(ledger), PIPE_DELIMITED.write)


def audit_claims(lines: DataFrame, output_dir: str) -> AtomicOutput:
    """Publish complete claims unchanged, with a summary of each in ``digest``."""
    with Store(lines.sparkSession, output_dir).next() as output:
        add_audit(output, dumps.parse_dumps(lines))
    return output


def parse_claims(lines: DataFrame, output_dir: str) -> AtomicOutput:
    """Publish every line's outcome and document as ``parsed``, and the malformed lines as ``quarantine``."""
    malformed_line = F.when(F.col("outcome") == "malformed", F.col("line"))
    with Store(lines.sparkSession, output_dir).next() as output:
        parsed = output.save(
            "parsed", dumps.parse_dumps(lines).withColumn("line", malformed_line)
        )
        output.add("quarantine", dumps.filter_rejected(parsed))
    return output


def screen_loss_dates(lines: DataFrame, output_dir: str) -> AtomicOutput:
    """Reject claims whose service date precedes their loss date.

    Also publishes ``counts`` and a sorted ``report`` of the violations in each dump.
    """
    with Store(lines.sparkSession, output_dir).next() as output:
        claims = dumps.select_validated_claims(
            _add_ledger(output, dumps.screen_loss_dates(lines))
        )
        count_exprs = (
            "count_if(outcome = 'kept') AS kept",
            "count_if(outcome = 'violation') AS violations",
            "count(*) AS claims",
        )
        output.add("counts", claims.selectExpr(*count_exprs))
        report = dumps.build_violation_report(claims).selectExpr(
            "file_name", "report_no AS line_no", "report_line AS line"
        )
        output.add("report", report, write_files)
    return output


def drop_unresolved(lines: DataFrame, logs: DataFrame, output_dir: str) -> AtomicOutput:
    """Remove claims that are still flagged in the work logs. Also publishes ``removal_counts`` per reason."""
    with Store(lines.sparkSession, output_dir).next() as output:
        ledger = _add_ledger(
            output,
            dumps.check_unresolved(
                dumps.parse_dumps(lines), worklogs.build_flagged_key_bitmap(logs)
            ),
        )
        output.add("removal_counts", worklogs.removal_counts(logs, ledger))
    return output


def resolve_zips_and_drop_unresolved(
    lines: DataFrame,
    logs: DataFrame,
    postal_index: PostalIndex,
    suffixes: Sequence[str],
    output_dir: str,
) -> AtomicOutput:
    """Resolve ZIP requests into ``annotated_logs``, then remove only the claims that are still flagged there.

    The ledger's ``flagged_before`` column marks the claims that were flagged in the original logs.
    """
    spark = lines.sparkSession
    with Store(spark, output_dir).next() as output:
        annotated_path = output.path("annotated_logs")
        write_files(
            worklogs.annotate_zips(logs, postal_index, suffixes), annotated_path
        )
        flagged_keys = worklogs.build_flagged_key_bitmap(
            read_written_lines(spark, annotated_path)
        )
        validated = dumps.check_unresolved(dumps.parse_dumps(lines), flagged_keys)
        _add_ledger(
            output,
            with_membership_flag(
                validated,
                "vx_pm_sk",
                worklogs.build_flagged_key_bitmap(logs),
                "flagged_before",
            ),
        )
    return output


def run_daily_outbound(
    spark: SparkSession,
    read_dumps: Callable[[], DataFrame],
    read_logs: Callable[[], DataFrame],
    run_date: datetime.date,
    output_dir: str,
) -> AtomicOutput:
    """Run the unresolved-claim, loss-date and audit checks on the day's dumps, resuming after the last completed stage.

    Each stage is a directory under ``<output_dir>/<run_date>``: ``flags`` reads the logs, ``checks`` validates every
    line in one pass, and ``outgoing``, which is returned, holds ``claims``, ``digest``, ``quarantine`` and
    ``accounting``. An input is read only if its stage has not completed yet.
    """
    flags_stage, checks_stage, outgoing_stage = (
        AtomicOutput(spark, f"{output_dir}/{run_date}/{stage}")
        for stage in ("flags", "checks", "outgoing")
    )
    if not flags_stage.published:
        with flags_stage:
            flags_stage.add(
                "flagged_keys", worklogs.build_flagged_key_bitmap(read_logs())
            )
    if not checks_stage.published:
        with checks_stage:
            checks_stage.add(
                "ledger",
                _run_all_checks(read_dumps(), flags_stage.read("flagged_keys")),
            )
    if not outgoing_stage.published:
        with outgoing_stage:
            ledger = checks_stage.read("ledger")
            _add_claims(outgoing_stage, ledger)
            outgoing_stage.add(
                "digest", dumps.select_audit_summaries(ledger), PIPE_DELIMITED.write
            )
            outgoing_stage.add("accounting", _summarize_ledger(ledger))
    return outgoing_stage


def _run_all_checks(lines: DataFrame, flagged_keys: DataFrame) -> DataFrame:
    flag_checked = dumps.check_unresolved(dumps.parse_dumps(lines), flagged_keys)
    validated = dumps.with_audit_summary(
        dumps.check_required_keys(dumps.check_loss_dates(flag_checked))
    )
    return validated.withColumn(
        "charges", amount(F.col("document")["total_charges"])
    ).drop("document")


def _summarize_ledger(ledger: DataFrame) -> DataFrame:
    return (
        ledger.replace("claim", "sent", "outcome")
        .groupBy("file_name", "outcome")
        .agg(
            F.count("*").alias("line_count"),
            sum_money(F.col("charges")).alias("charges"),
        )
    )
