"""Streaming jobs that process feeds, dumps, logs and forms as the files arrive.

``lines_df`` is a stream from ``stream_lines`` or ``Warehouse.line_stream``. Every job returns its store; use the
store's ``appended`` method to read a dataset across all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.operators import dumps, forms, worklogs
from claimyard.operators.addresses import PostalIndex
from claimyard.operators.feeds import FeedSpec
from claimyard.operators.forms import RemitAddress
from claimyard.plans.forms import add_routed_forms
from claimyard.plans.ingest import add_ingested
from claimyard.plans.outbound import add_audit
from claimyard.plans.worklogs import add_resolutions
from claimyard.session import materialize
from claimyard.sources.lists import LookupLists
from claimyard.sources.store import AtomicOutput, Store
from claimyard.sources.textfiles import with_line_numbers
from claimyard.streaming.batches import run_batches


def ingest_feeds(
    lines_df: DataFrame,
    spec: FeedSpec,
    output_dir: str,
    trigger_interval: str | None = None,
) -> Store:
    """Ingest each feed file once. A file with a changed header is recorded as rejected without failing the stream."""
    store = Store(lines_df.sparkSession, output_dir)
    run_batches(
        lines_df,
        store,
        lambda output, batch_df: add_ingested(
            output, with_line_numbers(batch_df), spec
        ),
        trigger_interval,
    )
    return store


def digest_claims(
    lines_df: DataFrame,
    logs_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> Store:
    """Forward and summarize the outbound claims not flagged in ``logs_df``, which is snapshotted at startup."""
    store = Store(lines_df.sparkSession, output_dir)
    flagged_keys_df = materialize(
        worklogs.build_flagged_key_bitmap(logs_df), "flagged-keys"
    )

    def process_batch(output: AtomicOutput, batch_df: DataFrame) -> None:
        add_audit(
            output,
            dumps.check_unresolved(
                dumps.parse_dumps(with_line_numbers(batch_df)), flagged_keys_df
            ),
        )

    run_batches(lines_df, store, process_batch, trigger_interval)
    return store


def resolve_logs(
    lines_df: DataFrame,
    postal_index: PostalIndex,
    lookup_lists: LookupLists,
    output_dir: str,
    trigger_interval: str | None = None,
) -> Store:
    """Write the resolutions for each work log once."""
    store = Store(lines_df.sparkSession, output_dir)
    materialized_index = postal_index.stored()
    run_batches(
        lines_df,
        store,
        lambda output, batch_df: add_resolutions(
            output, with_line_numbers(batch_df), materialized_index, lookup_lists
        ),
        trigger_interval,
    )
    return store


def route_forms(
    lines_df: DataFrame,
    remit_to: RemitAddress,
    output_dir: str,
    trigger_interval: str | None = None,
) -> Store:
    """Validate and route each form once. ``running_counts`` in the latest output holds the cumulative totals."""
    store = Store(lines_df.sparkSession, output_dir)

    def process_batch(output: AtomicOutput, batch_df: DataFrame) -> None:
        counts_df = forms.count_forms_by_status(
            add_routed_forms(output, with_line_numbers(batch_df), remit_to)
        )
        if store.versions():
            combined_df = counts_df.unionByName(store.current().read("running_counts"))
            counts_df = combined_df.groupBy("status").agg(
                *[F.sum(name).alias(name) for name in ("forms", "with_tax_id")]
            )
        output.add("running_counts", counts_df)

    run_batches(lines_df, store, process_batch, trigger_interval)
    return store
