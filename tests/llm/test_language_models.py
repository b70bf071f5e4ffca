"""Test the log-frequency Bloom filter, the n-gram model it backs and the exact unigram baseline."""

from __future__ import annotations

import math
import random
import time
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words
from tests.support import assert_same_rows, shuffle_files
from tillhouse.llm.bloom import LogFrequencyFilter
from tillhouse.llm.ngram_counts import NgramCounts
from tillhouse.llm.ngram_model import NgramModel
from tillhouse.llm.unigram_model import unigram_scores


def generate_phrase_text(seed: int) -> str:
    """Generate text from a fixed set of phrases, so each word strongly predicts the next."""
    return " ".join(
        generate_text(phrase_seed, 6)
        for phrase_seed in random.Random(seed).choices(range(40), k=8)
    )


TRAINING_DOCUMENTS = [(n, generate_phrase_text(n)) for n in range(100, 300)]


def expected_unigram_scores(
    train_rows: list[tuple], held_out_rows: list[tuple]
) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = []
    for doc_id, text in train_rows + held_out_rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        scores.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )
    return scores


@pytest.fixture(scope="module")
def model(spark: SparkSession) -> NgramModel:
    return NgramModel.fit(documents(spark, TRAINING_DOCUMENTS))


def test_bloom_filter_never_underestimates_and_rarely_overestimates() -> None:
    keys = np.arange(40_000, dtype=np.uint64) | np.uint64(7 << 32)
    counts = np.where(keys % 2, 0, np.random.default_rng(0).zipf(1.5, len(keys)))
    errors = LogFrequencyFilter.holding(7, keys, counts).levels(keys) - np.array(
        [count.bit_length() for count in counts.tolist()]
    )
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.01


def test_bloom_filter_stores_quantized_ngram_counts(model: NgramModel) -> None:
    padded = [["", *split_words(text), ""] for _, text in TRAINING_DOCUMENTS]
    texts = pa.array([text for _, text in TRAINING_DOCUMENTS])
    levels, _ = model.counts.ngrams.levels(texts, model.counts.shared.value.levels)
    for order in range(3):
        positions = (
            (tokens, end) for tokens in padded for end in range(1, len(tokens))
        )
        ngrams = [
            end >= order and tuple(tokens[end - order : end + 1])
            for tokens, end in positions
        ]
        counts = Counter(ngrams)
        expected = [counts[ngram].bit_length() if ngram else 0 for ngram in ngrams]
        assert (levels[order] >= expected).all()
        assert (levels[order] == expected).mean() > 0.99
    assert model.counts.tokens == levels.shape[1]


@pytest.mark.parametrize("uses", [1, 2, 3, 4])
def test_singleton_trigram_scores_higher_than_unseen_in_rare_context(
    spark: SparkSession, uses: int
) -> None:
    # Duplicates increase the fitted weight of rare contexts. "z" is as frequent as "end0" but never follows a word.
    duplicates = [f"a{n} b{n} c{n} d{n}" for n in range(40) for _ in range(2 + n % 4)]
    train_texts = [*duplicates, *(f"x y end{n}" for n in range(uses)), "z"]
    fitted_model = NgramModel.fit(documents(spark, enumerate(train_texts)))
    seen, unseen = sorted(
        fitted_model.score(documents(spark, [(1, "x y end0"), (2, "x y z")])).collect()
    )
    assert seen.score > unseen.score + 1


def test_unseen_fluent_text_scores_higher_than_shuffled_text(
    spark: SparkSession, model: NgramModel
) -> None:
    words = generate_phrase_text(1).split()
    rows = [
        (1, generate_phrase_text(1)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    fluent, shuffled = sorted(model.score(documents(spark, rows)).collect())
    assert (
        fluent.score
        > 0.5 * expected_unigram_scores(TRAINING_DOCUMENTS, rows)[-1][4]
        > shuffled.score
    )
    assert fluent.perplexity == pytest.approx(10 ** (-fluent.score / (len(words) + 1)))


def test_sharded_lookup_matches_broadcast_scores(
    spark: SparkSession, model: NgramModel
) -> None:
    sharded_model = NgramModel.fit(
        documents(spark, TRAINING_DOCUMENTS), broadcast_bytes=0
    )
    assert sharded_model.counts.shared is None
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *TRAINING_DOCUMENTS[:9]])
    expected = model.score(docs).collect()
    assert_same_rows(sharded_model.score(docs).collect(), expected)
    assert len(expected) == len(EDGE_CASE_DOCUMENTS) + 9
    assert all(-math.inf < row.score < 0 for row in expected)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_held_out_documents_do_not_affect_fit_or_repeat_lookups(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, order: int
) -> None:
    held_out_rows = [
        *EDGE_CASE_DOCUMENTS,
        (10, generate_phrase_text(10)),
        TRAINING_DOCUMENTS[0],
    ]
    train_docs = documents(spark, TRAINING_DOCUMENTS)
    docs = documents(spark, [*held_out_rows, *TRAINING_DOCUMENTS])
    baseline_model = NgramModel.fit(train_docs, order)
    expected = baseline_model.score(docs).collect()
    monkeypatch.setattr(
        NgramCounts, "look_up", lambda *_: pytest.fail("looked up again")
    )
    fitted_model = NgramModel.fit(
        train_docs, order, broadcast_bytes=0, held_out=documents(spark, held_out_rows)
    )
    assert fitted_model.smoothing == baseline_model.smoothing
    assert Counter(fitted_model.score(docs).collect()) == Counter(expected)


def test_scores_documents_not_seen_during_fit(
    spark: SparkSession, model: NgramModel
) -> None:
    held_out = documents(spark, [(1, generate_phrase_text(1))])
    fitted_model = NgramModel.fit(
        documents(spark, TRAINING_DOCUMENTS), broadcast_bytes=0, held_out=held_out
    )
    docs = documents(
        spark,
        [
            (1, generate_phrase_text(1)),
            (1, generate_phrase_text(2)),
            TRAINING_DOCUMENTS[0],
        ],
    )
    assert_same_rows(fitted_model.score(docs).collect(), model.score(docs).collect())


def test_cleans_up_shuffle_files_eagerly(spark: SparkSession) -> None:
    existing_files = shuffle_files(spark)
    docs = documents(spark, TRAINING_DOCUMENTS)
    scores = NgramModel.fit(docs, broadcast_bytes=0).score(docs)
    assert len(scores.collect()) == len(
        unigram_scores(docs, documents(spark)).collect()
    )
    deadline = time.monotonic() + 10
    while shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - existing_files


def test_scoring_preserves_composite_ids(
    spark: SparkSession, model: NgramModel
) -> None:
    sharded_model = replace(model, counts=replace(model.counts, shared=None))
    docs = documents(spark, [(1, "a b"), (None, "c")]).selectExpr(
        "array(doc_id, 7) AS key", "text"
    )
    for scorer in (model, sharded_model):
        result = {
            tuple(row.doc_id): row.n_tokens
            for row in scorer.score(docs, "key").collect()
        }
        assert result == {(1, 7): 3, (None, 7): 2}


def test_handles_empty_training_set(spark: SparkSession) -> None:
    empty_model = NgramModel.fit(documents(spark))
    assert empty_model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0.0, 1.0)
    ]
    assert empty_model.score(documents(spark)).collect() == []
    assert unigram_scores(documents(spark), documents(spark)).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 10**7])
def test_unigram_scores_are_exact_for_any_broadcast_limit(
    spark: SparkSession, broadcast_bytes: int
) -> None:
    train_rows = [*EDGE_CASE_DOCUMENTS[:7], *TRAINING_DOCUMENTS]
    held_out_rows = [*EDGE_CASE_DOCUMENTS[7:], (9, "new " * 900)]
    input_dfs = documents(spark, train_rows), documents(spark, held_out_rows)
    result = unigram_scores(*input_dfs, broadcast_bytes=broadcast_bytes)
    assert_same_rows(
        result.collect(), expected_unigram_scores(train_rows, held_out_rows)
    )
