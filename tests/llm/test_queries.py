"""Test production queries on sample tables against SQL, brute force or held-out labels."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, stored
from tests.llm.test_bpe import coders, reference_token_ids
from tests.llm.test_language_models import expected_unigram_scores
from tests.llm.test_packing import assert_contiguous_packing
from tests.support import assert_matches_sql, assert_same_rows, reference_sql
from tillhouse.llm import queries


def is_held_out(doc_id: int | None, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 1


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.exact_copies, queries.near_copies]
)
def test_query_matches_reference_sql(
    spark: SparkSession, sample_tables: Path, query: Callable
) -> None:
    sql = reference_sql("llm", query.__name__)
    assert assert_matches_sql(query(spark, sample_tables), sql, sample_tables)


def test_token_digests_match_reference_tokenizer(
    spark: SparkSession, tiny_tables: Path
) -> None:
    expected = []
    for doc_id, text in stored(tiny_tables, "documents", "doc_id", "text"):
        ids = reference_token_ids(text)
        decoded = coders()[1].decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(queries.token_digests(spark, tiny_tables).collect(), expected)


def test_packing_is_lossless_and_near_optimal(
    spark: SparkSession, tiny_tables: Path
) -> None:
    expected = []
    for doc_id, text in stored(tiny_tables, "documents", "doc_id", "text"):
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    chunks = queries.packed_documents(spark, tiny_tables).collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert (
        assert_contiguous_packing(chunks, 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )


def test_language_model_beats_unigram_baseline_on_held_out_text(
    spark: SparkSession, sample_tables: Path
) -> None:
    docs = stored(sample_tables, "documents", "doc_id", "text")
    splits = (
        [row for row in docs if is_held_out(row[0], 5) == held_out]
        for held_out in (False, True)
    )
    actual = queries.language_model_scores(spark, sample_tables).collect()
    expected = [
        (n, is_held_out(n, 5), *metrics)
        for n, *metrics in expected_unigram_scores(*splits)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_rows_with_duplicate_or_null_ids_are_scored_separately(
    spark: SparkSession, tmp_path: Path
) -> None:
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (6, generate_text(20)),
        (6, generate_text(21, 5)),
        (None, generate_text(22, 7)),
        (None, None),
    ]
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    splits = (
        [row for row in docs if is_held_out(row[0], 5) == held_out]
        for held_out in (False, True)
    )
    actual = queries.language_model_scores(spark, tmp_path).collect()
    expected = [
        (n, is_held_out(n, 5), *metrics)
        for n, *metrics in expected_unigram_scores(*splits)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in actual
    )


def test_detects_toxicity_in_held_out_documents(
    spark: SparkSession, sample_tables: Path
) -> None:
    labels = dict(stored(sample_tables, "labels", "doc_id", "toxic"))
    actual = queries.toxicity_scores(spark, sample_tables).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id, 3) and 0 <= row.score <= 1
        for row in actual
    )
    eval_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    clean, toxic = (
        [row.predicted for row in eval_rows if labels[row.doc_id] == n] for n in (0, 1)
    )
    assert np.mean(clean) < 0.05 and np.mean(toxic) > 0.8


def test_resampling_keeps_high_quality_documents(
    spark: SparkSession, sample_tables: Path
) -> None:
    kept_by_id = dict(
        queries.quality_sample(spark, sample_tables).select("doc_id", "kept").collect()
    )
    labels = stored(sample_tables, "labels", "doc_id", "quality")
    low_quality, high_quality = (
        [kept_by_id[doc_id] for doc_id, label in labels if label == n] for n in (0, 1)
    )
    assert np.mean(low_quality) < 0.05 and np.mean(high_quality) > 0.98


def test_detected_language_matches_declared_language(
    spark: SparkSession, sample_tables: Path
) -> None:
    actual = queries.page_languages(spark, sample_tables).collect()
    assert len(actual) == len(stored(sample_tables, "pages", "page_id"))
    assert (
        np.mean([row.text_language == row.declared_language for row in actual]) > 0.97
    )
    assert np.mean([row.language == row.declared_language for row in actual]) > 0.97


def test_every_url_is_classified(spark: SparkSession, sample_tables: Path) -> None:
    actual = queries.url_filter_results(spark, sample_tables).collect()
    pages = stored(sample_tables, "pages", "page_id", "url")
    expected = [
        (n, *re.search("://([^/?#]*)([^?#]*)", url).groups()) for n, url in pages
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert {row.verdict for row in actual} == {"allow", "block"}
