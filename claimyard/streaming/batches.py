"""Run a streaming query that publishes one atomic output per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from claimyard.session import scratch_scope
from claimyard.sources.store import AtomicOutput, Store


def run_batches(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[AtomicOutput, DataFrame], object],
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_batch`` to write one store version per micro-batch, and block until the query terminates.

    Without ``trigger_interval`` the query stops after processing all available data; with an interval such as
    '1 minute' it keeps running. Outputs are versioned by batch ID, so a batch replayed after a restart is either
    skipped or rewritten from scratch.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        output = store.version(batch_id)
        if output.published:
            # Spark only commits streaming state when the batch is computed, so a replayed batch must still be run.
            batch_df.select().write.format("noop").mode("append").save()
        else:
            with scratch_scope(store.spark), output:
                process_batch(output, batch_df)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(publish_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    writer.start(checkpointLocation=store.stream_checkpoint()).awaitTermination()
