"""Helpers for building compact expression trees."""

from __future__ import annotations

import functools
import json
import operator
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal, such as a rule table, from one JSON string that Spark constant-folds at planning time."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def build_map(**entries: Column | str) -> Column:
    """Build a map column from keyword arguments; plain strings are treated as literals."""
    return F.create_map(*[F.lit(part) for entry in entries.items() for part in entry])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine a small number of conditions with OR; false if there are none."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def to_yn_flag(condition: Column) -> Column:
    """Return 'Y' if the condition is true and 'N' if it is false or null."""
    return F.when(condition, "Y").otherwise("N")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]
