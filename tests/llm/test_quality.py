"""Test importance weights and Gumbel top-k sampling. The low-quality texts are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    generate_text,
)
from tillhouse.llm.quality import (
    drop_unselected,
    fit_log_ratios,
    importance_weights,
    resample,
)

WEIGHTS_SCHEMA = "doc_id long, log_weight double"


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed).split()
    all_caps = [f"{word.upper()}!!" for word in words]
    nav_menu = [f"{word} |" for word in words]
    return " ".join((all_caps, nav_menu, sorted(words * 9))[seed % 3])


def test_selects_unlabelled_prose_and_drops_low_quality_text(
    spark: SparkSession,
) -> None:
    raw_docs = documents(
        spark,
        [
            (n, generate_low_quality_text(n) if n % 5 == 0 else generate_text(n))
            for n in range(600)
        ],
    )
    target_docs = documents(spark, [(n, generate_text(n)) for n in range(1000, 1300)])
    selection = resample(
        importance_weights(raw_docs, fit_log_ratios(target_docs, raw_docs))
    )
    selected_docs = drop_unselected(raw_docs, selection)
    assert selected_docs.columns == raw_docs.columns
    assert {row.doc_id for row in selected_docs.collect()} == {
        n for n in range(600) if n % 5
    }


def test_samples_exactly_k_rows_proportional_to_weight(spark: SparkSession) -> None:
    weights = create_test_df(
        spark, WEIGHTS_SCHEMA, [(n, math.log(3) * (n % 2)) for n in range(30_000)]
    )
    sampled_ids, repartitioned_ids, reseeded_ids = (
        {row.doc_id for row in resample(df, 800, seed=seed).where("kept").collect()}
        for df, seed in ((weights, 0), (weights.repartition(3), 0), (weights, 1))
    )
    assert len(sampled_ids) == 800
    assert sum(n % 2 for n in sampled_ids) / 800 == pytest.approx(0.75, abs=0.05)
    assert sampled_ids == repartitioned_ids != reseeded_ids


def test_returns_result_for_every_edge_case_document(spark: SparkSession) -> None:
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    result = resample(
        importance_weights(docs, fit_log_ratios(docs, docs)), k=99
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert {row.doc_id for row in result if not row.kept} == {1, 2, 3}
    assert all((row.log_weight is None) == (row.n_words == 0) for row in result)


def test_handles_empty_input(spark: SparkSession) -> None:
    empty_df = documents(spark)
    log_ratios = fit_log_ratios(empty_df, documents(spark, [(1, generate_text(1))]))
    assert np.allclose(log_ratios, 0)
    assert (
        resample(
            importance_weights(empty_df, fit_log_ratios(empty_df, empty_df))
        ).collect()
        == []
    )
