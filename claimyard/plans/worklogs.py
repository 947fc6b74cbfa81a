"""Jobs that resolve the requests in the daily work logs, given all logs or one day's as returned by ``read_logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.operators import worklogs
from claimyard.operators.addresses import PostalIndex
from claimyard.sources.lists import LookupLists
from claimyard.sources.store import AtomicOutput, Store
from claimyard.sources.textfiles import write_files


def resolve_logs(
    logs: DataFrame,
    postal_index: PostalIndex,
    lookup_lists: LookupLists,
    output_dir: str,
) -> AtomicOutput:
    """Propose abbreviated company names and missing ZIP codes. See ``add_resolutions`` for the output datasets."""
    with Store(logs.sparkSession, output_dir).next() as output:
        add_resolutions(output, logs, postal_index, lookup_lists)
    return output


def add_resolutions(
    output: AtomicOutput,
    logs: DataFrame,
    postal_index: PostalIndex,
    lookup_lists: LookupLists,
) -> None:
    """Add the ``resolutions`` and ``counts`` tables to the output, plus one change log per work log.

    Change logs that contain a request are written to ``outgoing``; those with only counts are written to ``withheld``.
    ``read_logs`` can read either directory back under the original log names.
    """
    resolutions = output.save(
        "resolutions", worklogs.resolve_requests(logs, postal_index, lookup_lists)
    )
    counts = output.save("counts", worklogs.count_requests(logs, resolutions))
    output.add(
        "withheld",
        worklogs.format_count_lines(counts.filter("NOT released")),
        _write_change_logs,
    )
    output.write(
        "outgoing",
        worklogs.change_logs(resolutions, counts.filter("released")),
        _write_change_logs,
    )


def _write_change_logs(lines: DataFrame, path: str) -> None:
    write_files(lines, path, section=F.col("section"))


def fill_zips(
    logs: DataFrame, postal_index: PostalIndex, output_dir: str
) -> AtomicOutput:
    """Resolve only the ZIP requests, with no fallback match. Publishes ``zips``, ``change_logs`` and ``counts``."""
    with Store(logs.sparkSession, output_dir).next() as output:
        zips = output.save(
            "zips", worklogs.propose_zips(logs, postal_index).drop("first_asked")
        )
        output.add(
            "change_logs", zips.withColumnRenamed("change_line", "line"), write_files
        )
        output.add("counts", worklogs.count_zip_requests(logs, zips))
    return output
