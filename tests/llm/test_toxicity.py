"""Test the subword toxicity classifier on unseen text. All texts and insults are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    generate_text,
)
from tests.support import assert_same_rows, physical_plan
from tillhouse.llm import toxicity
from tillhouse.llm.subwords import SubwordModel, TrainingConfig, train

INSULTS = ("grubwhuzzle", "fopjaxxing", "vexqwart")
LABELS_SCHEMA = "doc_id long, toxic int"
EXAMPLES = [
    (
        n,
        f"{generate_text(n, 20)} {INSULTS[n % 3] if n % 4 == 0 else ''} {generate_text(-n, 20)}",
        int(n % 4 == 0),
    )
    for n in range(100, 400)
]


def train_model(config: TrainingConfig) -> SubwordModel:
    _, texts, labels = zip(*EXAMPLES)
    return train(pa.array(texts), np.array(labels), config)


@pytest.fixture(scope="module")
def model() -> SubwordModel:
    return train_model(TrainingConfig())


def test_model_generalizes_to_unseen_spellings(model: SubwordModel) -> None:
    spellings = [
        "GRUBWHUZZLE!",
        "grubwhuzzles",
        "grubwhuzzzle",
        "foopjaxxing",
        "vexqwarts",
    ]
    scores = model.probabilities(
        pa.array([f"{generate_text(1)} {word}" for word in spellings])
    )
    assert scores.min() >= toxicity.THRESHOLD
    assert (
        model.probabilities(pa.array([generate_text(n) for n in range(500, 700)])).max()
        < 0.3
    )


def test_detects_single_insult_at_end_of_long_document(model: SubwordModel) -> None:
    long_text = generate_text(0, 100_000)
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, f"{long_text} {INSULTS[0]}"])
    )
    assert clean_score < 0.3 < toxicity.THRESHOLD < toxic_score


def test_training_updates_embeddings_and_softmax_weights(model: SubwordModel) -> None:
    untrained = train_model(TrainingConfig(steps=0))
    assert not np.allclose(model.embeddings, untrained.embeddings)
    assert not np.allclose(model.weights, untrained.weights)


def test_edge_case_documents_are_scored_and_retained(
    spark: SparkSession, model: SubwordModel
) -> None:
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, (9, INSULTS[1]), (None, INSULTS[2])])
    scores = toxicity.score_toxicity(docs, model)
    expected = [(doc_id, 0) for doc_id, _ in EDGE_CASE_DOCUMENTS] + [(9, 1), (None, 1)]
    assert_same_rows(
        [(row.doc_id, row.predicted) for row in scores.collect()], expected
    )
    assert "Exchange" not in physical_plan(scores)
    filtered_docs = toxicity.drop_toxic(docs, model)
    assert filtered_docs.columns == docs.columns
    assert_same_rows([row[:2] for row in filtered_docs.collect()], EDGE_CASE_DOCUMENTS)


def test_training_sample_is_bounded_and_has_distinct_untruncated_texts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    monkeypatch.setattr(
        toxicity, "train", lambda texts, labels, _: (texts.to_pylist(), labels)
    )
    docs = documents(spark, [row[:2] for row in EXAMPLES] * 2 + EDGE_CASE_DOCUMENTS)
    labels = create_test_df(
        spark,
        LABELS_SCHEMA,
        [(n, label) for n, _, label in EXAMPLES] + [(4, None), (None, 1)],
    )
    texts, sampled_labels = toxicity.fit_toxicity(docs, labels, bytes_per_class=5000)
    assert len(set(texts)) == len(texts)
    assert set(zip(texts, sampled_labels)) <= {row[1:] for row in EXAMPLES}
    class_sizes = np.bincount(sampled_labels, [len(text) for text in texts])
    assert class_sizes.min() > 4500 and class_sizes.max() <= 5000


def test_empty_training_set_yields_neutral_scores(spark: SparkSession) -> None:
    untrained = toxicity.fit_toxicity(
        documents(spark), create_test_df(spark, LABELS_SCHEMA, [])
    )
    assert untrained.probabilities(pa.array(["", INSULTS[0]])).tolist() == [0.5, 0.5]
    assert untrained.probabilities(pa.array([""])).tolist() == [0.5]
    assert toxicity.score_toxicity(documents(spark), untrained).collect() == []
