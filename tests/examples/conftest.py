"""Fixture for running a named query against a test module's tables."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from tests.builders import create_warehouse
from tests.comparison import assert_same_rows
from tests.named_queries import QUERIES


@pytest.fixture(scope="module")
def expect(spark, request, tmp_path_factory) -> Callable[[str, list[tuple]], None]:
    """Return a function asserting that a named query returns exactly the expected rows on the module's ``TABLES``."""
    warehouse = create_warehouse(
        spark, tmp_path_factory.mktemp("example"), **request.module.TABLES
    )
    return lambda query_name, expected_rows: assert_same_rows(
        QUERIES[query_name](spark, warehouse.root).collect(), expected_rows
    )
