"""Fixtures for loading the test corpus, capturing physical plans and disabling broadcast joins."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import read_table


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def texts(corpus_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in read_table(corpus_dir, "documents").to_pylist()
    }


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def without_broadcasts(monkeypatch: pytest.MonkeyPatch, set_conf) -> None:
    """Disable broadcast joins so that every join uses the strategy it would use for large tables."""
    monkeypatch.setattr("claimyard.llm.joins.BROADCAST_NUMBERS", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
