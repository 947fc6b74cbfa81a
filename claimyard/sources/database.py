"""JDBC reader for the live relational database."""

from __future__ import annotations

import datetime
import itertools
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Bound = TypeVar("Bound", int, Decimal, datetime.date, datetime.datetime)

# Without a fetch size, some databases return the entire result set at once. Timestamps without a time zone are read
# as TIMESTAMP_NTZ to preserve their wall-clock values.
_DEFAULT_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


@dataclass(frozen=True)
class Database:
    """A JDBC URL, extra Spark JDBC options such as ``user``, and the maximum number of connections per table."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self.table(spark, f"({statement}) answer")

    def table(
        self, spark: SparkSession, name: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel ranges of a numeric, date or timestamp ``partition_column`` if one is given."""
        predicates = None
        if partition_column:
            low, high = self.query(
                spark,
                f"SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {name}",
            ).first()
            predicates = build_range_predicates(
                partition_column, low, high, self.connections
            )
        return spark.read.jdbc(
            self.url,
            name,
            predicates=predicates,
            properties={**_DEFAULT_OPTIONS, **self.options},
        )


def build_range_predicates(
    column: str, low: Bound | None, high: Bound | None, num_partitions: int
) -> list[str]:
    """Build up to ``num_partitions`` disjoint SQL predicates covering all values, even null or out-of-range ones."""
    if low == high or num_partitions < 2:
        return ["1 = 1"]
    boundaries = sorted(
        {low + (high - low) * i // num_partitions for i in range(1, num_partitions)}
    )
    literals = [
        f"'{value}'" if isinstance(value, datetime.date) else str(value)
        for value in boundaries
    ]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in itertools.pairwise(literals)
    ]
    return [
        f"{column} IS NULL OR {column} < {literals[0]}",
        *inner_predicates,
        f"{column} >= {literals[-1]}",
    ]
