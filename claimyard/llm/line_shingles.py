"""Character shingling and MinHash banding, the per-character work of line deduplication.

Shingles are sliced from UTF-16, which allows constant-time indexing, so characters beyond U+FFFF count as two. A line
shorter than the shingle width forms a single shingle.

Signatures use one-permutation hashing (Li, Owen and Zhang). A single hash per shingle determines its band, its bin
within the band and its rank within the bin. Each bin yields one minimum, and empty bins are densified with the minimum
of their nearest neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.expressions import let

_CODE_UNIT_BYTES = 2
_HASH_BITS = 31
# For long lines, the fast pass only considers ranks below a cutoff that leaves this many shingles per bin on average.
_LOW_RANKS_PER_BIN = 6
_BITMAP_WORDS = 32


@dataclass(frozen=True)
class LineShingler:
    """Computes shingles of ``width`` characters and MinHash signatures of ``bands`` times ``band_hashes`` values."""

    width: int = 8
    bands: int = 8
    band_hashes: int = 4

    def recall(self, similarity: float) -> float:
        """Return the probability that two long lines with this Jaccard similarity match in at least one band.

        Short lines match more often.
        """
        return 1 - (1 - similarity**self.band_hashes) ** self.bands

    def of(self, line: Column) -> Column:
        """Return the 64-bit hashes of a line's shingles, including duplicates."""

        def hash_shingles(code_units: Column) -> Column:
            return F.transform(
                self._places(code_units),
                lambda position: F.xxhash64(self._shingle(code_units, position)),
            )

        return let(_encode_utf16(line), hash_shingles)

    def quick_buckets(self, lines: DataFrame) -> DataFrame:
        """Return (node, band, bucket) for (node, line) rows. Each bucket is exact, or null if it needs ``full_buckets``.

        Every shingle is hashed, but for long lines only low-rank shingles reach the expensive aggregation step. If a
        bin contains any of them, its minimum is among them. A band is unresolved if any of its bins contains none.
        """
        expected_count = (
            _LOW_RANKS_PER_BIN * self.bands * ((1 << _HASH_BITS) // self._ranks)
        )
        shingle_count = self._count(F.col("units"))
        # A band's slot is its index, minus ``bands`` for long lines. This saves one grouping key lookup per shingle.
        per_line_columns = {
            "shift": F.when(shingle_count > expected_count, self.bands).otherwise(0),
            "low_ranks": (expected_count * self._ranks / shingle_count).cast("bigint"),
        }
        # Negative positions have no shingle. They give every band of a long line a row, even if it has no low-rank
        # shingle, using a sentinel hash that passes the low-rank filter but is larger than any real hash.
        position = F.col("place")
        sentinel_hash = F.lit(self.bands << _HASH_BITS) + F.shiftright(-position, 1)
        hash_col = F.when(position > 0, self._hash()).otherwise(sentinel_hash)
        hashes = self._hashes(
            _with_code_units(lines).withColumns(per_line_columns),
            hash_col,
            before=F.col("shift"),
        )
        low_rank_hashes = hashes.filter(
            F.col("hash").bitwiseAND(self._ranks - 1) < F.col("low_ranks")
        )

        slots = low_rank_hashes.groupBy(
            "node", (self._band(F.col("hash")) - F.col("shift")).alias("slot")
        ).agg(*self._minima())
        is_resolved = (F.col("slot") >= 0) | (
            F.greatest(F.lit(0), *self._bins) < self._ranks
        )
        bands = slots.withColumn("band", self._band(F.col("slot")))
        return bands.select(
            "node", "band", F.when(is_resolved, self._bucket()).alias("bucket")
        )

    def full_buckets(self, lines: DataFrame) -> DataFrame:
        """Return (node, band, bucket) for (node, bands, line) rows, using all ranks. Empty bands are omitted."""
        hashes = self._hashes(_with_code_units(lines), self._hash()).withColumn(
            "band", self._band(F.col("hash"))
        )
        bands = (
            hashes.filter(F.array_contains("bands", F.col("band")))
            .groupBy("node", "band")
            .agg(*self._minima())
        )
        return bands.select("node", "band", self._bucket().alias("bucket"))

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        """Return (node, count, bitmap) for distinct (node, line) rows.

        Each shingle, including duplicates, increments the count and sets the bit it hashes to.
        """
        hashes = self._hashes(_with_code_units(lines.repartition("node")), self._hash())
        words = hashes.groupBy(
            "node", (F.shiftright("hash", 6) % _BITMAP_WORDS).alias("word")
        ).agg(
            F.count("*").alias("count"),
            F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"),
        )
        bitmap = (
            F.bit_or(F.when(F.col("word") == word, F.col("bits")).otherwise(0))
            for word in range(_BITMAP_WORDS)
        )
        return words.groupBy("node").agg(
            F.sum("count").alias("count"), F.array(*bitmap).alias("bitmap")
        )

    @property
    def _ranks(self) -> int:
        """Number of ranks per bin. The hash bits above the rank identify the bin."""
        return 1 << (_HASH_BITS - (self.band_hashes - 1).bit_length())

    @property
    def _bins(self) -> list[str]:
        return [f"bin_{bin_index}" for bin_index in range(self.band_hashes)]

    def _hashes(
        self, lines: DataFrame, hash_col: Column, before: Column | int = 0
    ) -> DataFrame:
        """Explode lines into one row per shingle hash, since aggregates use codegen and higher-order functions do not."""
        positions = lines.withColumn(
            "place", F.explode(self._places(F.col("units"), before))
        )
        # Spark recomputes a deterministic column for each filter on it. OR-ing in a nondeterministic zero prevents that.
        return positions.withColumn(
            "hash", hash_col.bitwiseOR(F.spark_partition_id().bitwiseAND(0))
        )

    def _hash(self) -> Column:
        hash_col = F.hash(self._shingle(F.col("units"), F.col("place")))
        return F.shiftrightunsigned(hash_col, 32 - _HASH_BITS).cast("bigint")

    def _band(self, hash_col: Column) -> Column:
        return F.pmod(hash_col, F.lit(self.bands)).cast("int")

    def _minima(self) -> list[Column]:
        """Return a min aggregate per bin. XOR on the bin bits orders its own shingles first, then its nearest neighbour's."""
        hash_col = F.col("hash")
        return [
            F.min(hash_col.bitwiseXOR(bin_index * self._ranks)).alias(name)
            for bin_index, name in enumerate(self._bins)
        ]

    def _bucket(self) -> Column:
        return F.xxhash64("band", *self._bins)

    def _count(self, code_units: Column) -> Column:
        return F.greatest(
            F.lit(1), F.shiftright(F.length(code_units), 1) - (self.width - 1)
        )

    def _places(self, code_units: Column, before: Column | int = 0) -> Column:
        """Return the 1-based byte position of each shingle, preceded by ``before`` negative positions."""
        start = F.lit(1) - _CODE_UNIT_BYTES * before
        return F.sequence(
            start,
            _CODE_UNIT_BYTES * self._count(code_units) - 1,
            F.lit(_CODE_UNIT_BYTES),
        )

    def _shingle(self, code_units: Column, position: Column) -> Column:
        return F.substring(code_units, position, _CODE_UNIT_BYTES * self.width)


def min_symmetric_difference(left: Column, right: Column) -> Column:
    """Return the Hamming distance of two bitmaps, a lower bound on the symmetric difference of their shingle sets."""
    return sum(
        F.bit_count(left[word].bitwiseXOR(right[word])) for word in range(_BITMAP_WORDS)
    )


def _with_code_units(lines: DataFrame) -> DataFrame:
    return lines.withColumn("units", _encode_utf16(F.col("line")))


def _encode_utf16(line: Column) -> Column:
    return F.encode(line, "UTF-16BE")
