"""Command-line interface. Each public function in ``commands`` becomes a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from claimyard import commands
from claimyard.operators.forms import RemitAddress
from claimyard.session import build_session, scratch_scope
from claimyard.sources.store import Store
from claimyard.sources.warehouse import Warehouse


def _place(text: str) -> tuple[str, str]:
    city, state = text.rsplit(",", 1)
    return city, state


def _remit_address(text: str) -> RemitAddress:
    return RemitAddress(*text.split(","))


_OPTIONS = {
    "warehouse": {"help": "folder with the Parquet tables"},
    "source": {"help": "folder with the input"},
    "logs": {"help": "folder with the work logs"},
    "output": {"help": "folder in which this job's runs are published"},
    "run_date": {
        "help": "the day of the run, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "day": {
        "help": "read only the logs of this day, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "customer": {"help": "only this customer id", "type": int},
    "by_insurer": {
        "help": "list one sum per insurer instead of every payment",
        "action": "store_true",
    },
    "votes": {"help": "CSV file or folder with the precinct returns"},
    "mandates": {"help": "CSV file or folder with the mask mandates"},
    "url": {"help": "JDBC address of the database"},
    "after_key": {"help": "only the records with a higher key", "type": int},
    "skip_customers": {
        "help": "leave out these customer ids",
        "type": int,
        "nargs": "+",
    },
    "feed_customer": {"help": "id of the customer who sends the feeds", "type": int},
    "own_payer": {
        "help": "the name under which the office itself appears among a claim's payers"
    },
    "own_channel": {
        "help": "the response channel that records the office's own calls, and needs no action"
    },
    "remit_to": {
        "help": "the address that forms must show, as BOX,CITY,ST,ZIP5,ZIP4",
        "type": _remit_address,
    },
    "tolerance": {
        "help": "how far a total may be off to be repaired, as a share of its lines' sum",
        "type": Decimal,
    },
    "allowed_places": {
        "help": "valid places that no directory lists, each as CITY,ST",
        "type": _place,
        "nargs": "*",
    },
    "buckets": {
        "help": "into how many parts a new table is divided; a batch reads only those it touches",
        "type": int,
    },
    "batch_files": {
        "help": "the most files per batch, so that a large backlog is published in steps",
        "type": int,
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of ending once caught up"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="claimyard", description="Medical-billing data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in vars(commands).items():
        if (
            not inspect.isfunction(job)
            or job.__module__ != commands.__name__
            or name.startswith("_")
        ):
            continue
        job_parser = subparsers.add_parser(
            name.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                job_parser.add_argument(
                    flag,
                    required=required,
                    default=argparse.SUPPRESS,
                    **_OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then print its counts and output location."""
    arguments = vars(build_parser().parse_args(argv))
    job, spark = arguments.pop("job"), build_session()
    if "warehouse" in arguments:
        arguments["warehouse"] = Warehouse(spark, arguments["warehouse"])
    else:
        arguments["spark"] = spark
    with scratch_scope(spark):
        result = job(**arguments)
    if isinstance(result, Store):
        print(f"{len(result.versions())} batches published in {result.root}")
        return
    for name in result.names():
        if name.endswith("counts"):
            result.read(name).show(truncate=False)
    print(f"published {', '.join(result.names())} in {result.folder}")
