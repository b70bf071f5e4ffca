"""Test the corpus pipeline end to end, checking the output of each stage."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

import corpus_pipeline
from tests.llm.corpus import stored
from tests.llm.test_exact_dedup import expected_dedup_results
from tests.llm.test_near_dedup import groups
from tests.llm.test_packing import assert_contiguous_packing


def write_source_tables(source_dir: Path, docs: pa.Table, labels: pa.Table) -> str:
    pq.write_table(docs, source_dir / "documents.parquet")
    pq.write_table(labels, source_dir / "labels.parquet")
    return str(source_dir)


def test_each_stage_processes_previous_stage_output(
    spark: SparkSession, sample_tables: Path, tmp_path: Path
) -> None:
    docs, labels = (
        pq.read_table(sample_tables / f"{n}.parquet") for n in ("documents", "labels")
    )
    edge_cases = [{"doc_id": -1}, {"doc_id": -2, "text": ""}, {"text": "without an id"}]
    docs = pa.concat_tables(
        [docs, docs.slice(0, 30), pa.Table.from_pylist(edge_cases, docs.schema)]
    )
    docs = docs.append_column("kept", docs["lang"]).append_column("score", docs["lang"])
    pieces = corpus_pipeline.run(
        spark, write_source_tables(tmp_path, docs, labels), tmp_path / "out"
    )

    stage_names = [name for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]]
    for name in stage_names:
        assert (
            pq.read_table(tmp_path / "out" / f"{name}.parquet").column_names
            == docs.column_names
        )
    outputs = [stored(tmp_path / "out", name, "doc_id", "text") for name in stage_names]
    quality_ids, non_toxic_ids, exact_dedup_ids, near_dedup_ids = (
        [n for n, _ in rows if n is not None] for rows in outputs
    )
    label_rows = stored(tmp_path, "labels", "doc_id", "quality", "toxic")

    def retention_rate(retained_ids: list[int], *label: int) -> float:
        labelled_ids = {
            doc_id for doc_id, *doc_label in label_rows if tuple(doc_label) == label
        }
        return len(labelled_ids.intersection(retained_ids)) / len(labelled_ids)

    assert (
        retention_rate(quality_ids, 0, 0) < 0.1
        and retention_rate(quality_ids, 1, 1) > 0.9
    )
    assert (
        retention_rate(non_toxic_ids, 1, 1) < 0.1
        and retention_rate(non_toxic_ids, 1, 0) > 0.95
    )
    assert sorted(exact_dedup_ids) == sorted(
        {row[0] for row in expected_dedup_results(outputs[1]) if row[3]}
    )
    assert sorted(near_dedup_ids) == sorted(
        row[0] for row in groups(outputs[2]) if row[3]
    )
    assert (
        len(quality_ids)
        > len(non_toxic_ids)
        > len(exact_dedup_ids)
        > len(near_dedup_ids)
    )
    assert {piece.doc_id for piece in pieces.collect()} == {n for n, _ in outputs[3]}
    assert_contiguous_packing(pieces.collect(), 2048)


def test_handles_empty_input(
    spark: SparkSession, tiny_tables: Path, tmp_path: Path
) -> None:
    tables = (
        pq.read_table(tiny_tables / f"{n}.parquet")[:0] for n in ("documents", "labels")
    )
    assert (
        corpus_pipeline.run(spark, write_source_tables(tmp_path, *tables)).collect()
        == []
    )
