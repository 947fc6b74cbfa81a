"""Sum a fixed-size array, such as a gradient or a histogram, over all rows of a DataFrame."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimyard.llm.arrays import compress, decompress

_STRIPE_SIZE = 1 << 14
_STRIPE_SCHEMA = "start bigint, numbers binary"


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: int | tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``partition_fn`` to each non-empty partition and return the element-wise sum of the results.

    The arrays are split into stripes that are summed by separate tasks, so only the total is collected to the driver.
    """

    def emit_partial_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            partial_sum = np.asarray(
                partition_fn(itertools.chain([first_batch], batches)), dtype
            ).ravel()
            yield _stripes_to_batch(
                {
                    start: partial_sum[start : start + _STRIPE_SIZE]
                    for start in range(0, len(partial_sum), _STRIPE_SIZE)
                }
            )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripe_sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, payload in zip(batch["start"].to_pylist(), batch["numbers"]):
                stripe_sums[start] = stripe_sums.get(start, 0) + decompress(
                    payload.as_py(), dtype
                )
        yield _stripes_to_batch(stripe_sums)

    total = np.zeros(shape, dtype)
    for start, payload in (
        df.mapInArrow(emit_partial_stripes, _STRIPE_SCHEMA)
        .repartition("start")
        .mapInArrow(sum_stripes, _STRIPE_SCHEMA)
        .collect()
    ):
        total.reshape(-1)[start : start + _STRIPE_SIZE] = decompress(
            bytes(payload), dtype
        )
    return total


def _stripes_to_batch(stripes: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    starts = [start for start, values in stripes.items() if values.any()]
    payloads = [compress(stripes[start]) for start in starts]
    return pa.record_batch(
        {
            "start": pa.array(starts, pa.int64()),
            "numbers": pa.array(payloads, pa.binary()),
        }
    )
