"""Shared Spark session and warehouse fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimyard.session import CHECKPOINT_DIR_KEY, build_session
from claimyard.sources.warehouse import Warehouse
from tests.awkward_rows import build_edge_case_rows
from tests.builders import write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        # Tests run many short plans once each, so the optimising JIT compiler (C2) costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value, and restore the originals after the test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(spark: SparkSession, data_root: Path) -> Warehouse:
    """Return a warehouse over the unmodified sf0.001 tables."""
    return Warehouse(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="session")
def warehouse(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> Warehouse:
    """Return a warehouse over the sf0.01 tables with edge-case rows added."""
    base_dir = data_root / "sf0.01"
    return Warehouse(
        spark,
        write_warehouse(
            tmp_path_factory.mktemp("warehouse"),
            base_dir,
            build_edge_case_rows(base_dir),
        ),
    )
