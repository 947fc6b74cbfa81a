"""An inverted file (IVF) index of randomly rotated unit vectors, stored in dimension blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.session import materialize

BATCH_ROWS = 1024

_KMEANS_ITERATIONS = 10
_TUNING_QUERIES = 256
_TUNING_NEIGHBOURS = 5


@dataclass(frozen=True)
class IndexLayout:
    """Index parameters: the rotation matrix, list centroids, block width and number of lists to probe per query."""

    rotation: np.ndarray
    centroids: np.ndarray
    block_dimensions: int
    probes: int

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return len(self.rotation)

    @property
    def block_starts(self) -> range:
        """The first dimension of each block."""
        return range(0, self.dimensions, self.block_dimensions)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """L2-normalize the vectors and apply the rotation matrix."""
        return (l2_normalize(vectors) @ self.rotation).astype(np.float32)

    def blocks(self, rotated: np.ndarray) -> list[np.ndarray]:
        """Split rotated vectors into contiguous dimension blocks."""
        return [
            np.ascontiguousarray(block)
            for block in np.split(rotated, self.block_starts[1:], axis=1)
        ]


@dataclass(frozen=True)
class VectorIndex:
    """The stored entries (list_id, vec_id, vector, block_0, block_16, ...) and the number of vectors in each list."""

    layout: IndexLayout
    entries: DataFrame
    list_sizes: np.ndarray


def build_index(
    embeddings: DataFrame,
    *,
    sample_rows: int = 20_000,
    target_recall: float = 0.98,
    block_dimensions: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Build an IVF index over the (vec_id, embedding) rows that pass ``filter_valid_vectors``.

    Only vectors with the most common dimensionality are indexed. About sqrt(row count) centroids are fitted on at most
    ``sample_rows`` vectors, sampled by a hash of their id. The same sample is used to estimate how many lists a query
    must probe to reach ``target_recall``.
    """
    vectors = filter_valid_vectors(embeddings)
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, row_count = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    vectors = vectors.filter(F.size("vector") == dimensions)

    id_hash = F.xxhash64("vec_id", F.lit(seed))
    sample_df = (
        vectors.filter(id_hash / 2.0**64 + 0.5 <= sample_rows / max(row_count, 1))
        .orderBy(id_hash)
        .limit(sample_rows)
    )
    sample = to_matrix(sample_df.select("vector").toArrow()["vector"], dimensions)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )[0]
    rotated = (
        l2_normalize(sample if len(sample) else np.ones((1, dimensions))) @ rotation
    ).astype(np.float32)
    holdout, train = np.split(rotated, [min(_TUNING_QUERIES, len(rotated) // 4)])
    centroids = _spherical_kmeans(
        train, max(1, min(math.isqrt(row_count), len(train) // 16))
    )
    layout = IndexLayout(
        rotation,
        centroids,
        block_dimensions,
        _estimate_probe_count(holdout, train, centroids, target_recall),
    )

    entries = materialize(_build_index_entries(vectors, layout), "index")
    list_sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in (
        entries.groupBy("list_id").agg(F.count_distinct("vec_id")).collect()
    ):
        list_sizes[list_id] = size
    return VectorIndex(layout, entries, list_sizes)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, vector) for rows with a non-null id and a nonzero vector whose components are all finite."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists(vector, lambda component: component != 0)
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(BATCH_ROWS, len(points), BATCH_ROWS))
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _spherical_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit centroids on deduplicated points, so that a very frequent vector does not occupy several centroids."""
    points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids), points)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = l2_normalize(sums[non_empty])
    return centroids


def _estimate_probe_count(
    queries: np.ndarray, points: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """Estimate how many lists to probe to reach ``recall``; use all lists if there are too few queries to measure it."""
    if len(queries) * _TUNING_NEIGHBOURS * (1 - recall) < 1:
        return len(centroids)
    neighbours = np.argsort(queries @ points.T, axis=1)[:, -_TUNING_NEIGHBOURS:]
    list_ranks = np.argsort(np.argsort(-(queries @ centroids.T), axis=1), axis=1)
    neighbour_list_ranks = np.take_along_axis(
        list_ranks, _nearest_centroids(points, centroids)[neighbours], axis=1
    )
    return 1 + int(np.quantile(neighbour_list_ranks, recall, method="higher"))


def _build_index_entries(vectors: DataFrame, layout: IndexLayout) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = layout.rotate(to_matrix(batch["vector"], layout.dimensions))
            entries = batch.append_column(
                "list_id",
                pa.array(_nearest_centroids(rotated, layout.centroids), pa.int32()),
            )
            for start, block in zip(layout.block_starts, layout.blocks(rotated)):
                block_array = pa.FixedSizeListArray.from_arrays(
                    block.ravel(), block.shape[1]
                )
                entries = entries.append_column(
                    f"block_{start}", block_array.cast(pa.list_(pa.float32()))
                )
            yield entries

    block_schema = ", ".join(
        f"block_{start} array<float>" for start in layout.block_starts
    )
    return vectors.mapInArrow(
        encode_batches,
        f"vec_id bigint, vector array<double>, list_id int, {block_schema}",
    )
