"""Tests for each stage of the corpus pipeline, using the sample corpus plus injected documents."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from claimyard.session import materialize
from tests.builders import read_table
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.llm.test_exact_dedup import brute_force_exact_dedup
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters
from tests.llm.test_packing import validate_and_group_sequences


def test_each_stage_filters_expected_documents(spark, corpus_dir, texts, tmp_path):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table(corpus_dir, "labels").to_pylist()
    }
    high_quality_ids, low_quality_ids = (
        {doc_id for doc_id in labels if labels[doc_id] == quality} for quality in (1, 0)
    )
    original_text = max((texts[doc_id] for doc_id in high_quality_ids), key=len)
    reversed_text = "\n".join(
        " ".join(reversed(line.split(" "))) for line in original_text.split("\n")
    )
    injected_rows = [
        (5001, None),
        (5002, "1 2 3"),
        (5003, original_text),
        (5004, original_text + " more"),
        *[(5005, reversed_text)] * 2,
    ]
    source_table = read_table(corpus_dir, "documents")
    injected_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_rows],
        source_table.schema,
    )
    pq.write_table(
        pa.concat_tables([source_table, injected_table]), tmp_path / "documents.parquet"
    )

    stage_dfs = [
        spark.read.parquet(str(tmp_path)).selectExpr(
            "*", *[f"1 AS `{name}`" for name in CONFLICTING_COLUMNS]
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    stage_rows = [df.select("doc_id", "text").collect() for df in stage_dfs[1:-1]]
    quality_filtered_ids, language_filtered_ids, exact_dedup_ids, near_dedup_ids = (
        {row.doc_id for row in rows} for rows in stage_rows
    )

    assert len(high_quality_ids & quality_filtered_ids) >= 0.99 * len(
        high_quality_ids
    ) and len(low_quality_ids & quality_filtered_ids) <= 0.1 * len(low_quality_ids)
    assert (
        len(language_filtered_ids) >= 0.99 * len(quality_filtered_ids)
        and not {5001, 5002} & language_filtered_ids
    )
    assert exact_dedup_ids == {
        keep_id for _, keep_id, *_ in brute_force_exact_dedup(stage_rows[1])
    } and len(stage_rows[2]) == len(exact_dedup_ids)
    assert near_dedup_ids == {
        component
        for *_, component in brute_force_jaccard_clusters(stage_rows[2], 5, 80)
    }
    assert ({5003, 5004, 5005} & exact_dedup_ids, {5004, 5005} & near_dedup_ids) == (
        {5004, 5005},
        {5005},
    )
    assert {
        piece.doc_id
        for pieces in validate_and_group_sequences(stage_dfs[-1].collect(), 2048)
        for piece in pieces
    } == near_dedup_ids


def test_empty_tables_produce_no_sequences(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            read_table(corpus_dir, name).slice(0, 0), tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
