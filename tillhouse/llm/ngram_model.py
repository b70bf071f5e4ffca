"""Score texts with an interpolated n-gram model backed by Bloom filter counts.

A token's probability interpolates an add-half unigram estimate with the relative frequencies of the
higher-order n-grams (Jelinek-Mercer smoothing). The weights depend on context frequency and are
fitted on all training tokens using leave-one-out counts.

Texts are never truncated. Null is treated as an empty text, which holds only the boundary token.
Every row is counted and scored, including duplicates and rows with a null id. A model fitted on no
documents assigns probability 1 to every token. Empty input produces no scores.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, sha2, unhex

from tillhouse.llm import arrays
from tillhouse.llm.bloom import TYPICAL_COUNTS, quantise_counts
from tillhouse.llm.frames import select_keyed_texts
from tillhouse.llm.ngram_counts import BROADCAST_BYTES, NgramCounts
from tillhouse.llm.tasks import map_column
from tillhouse.storage import checkpoint, discarding_shuffles, workspace

_LEVEL_BITS = 6
_MAX_ORDER = 5
_FITTING_STEPS = 40
_LEVEL_SLICE_BYTES = 1 << 20
_TOTALS_SCHEMA = "n_tokens long, score double"


@dataclass(frozen=True)
class Smoothing:
    """Computes a token's probability from its evidence: its n-gram and context levels.

    `weights` maps each combination of context levels to its mixture weights. Unseen combinations
    fall back to the unigram estimate.
    """

    order: int
    tokens: int
    types: int
    weights: Mapping[int, list[float]]

    def evidence(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pack each token's n-gram and context levels into one integer."""
        context_levels = np.roll(levels[:-1], 1, axis=1)
        context_levels[1:, offsets[:-1]] = 0
        return _pack_levels(np.concatenate([levels, context_levels]))

    def estimates(
        self, evidence: np.ndarray, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-order estimates and mixture keys, subtracting `left_out` from every count."""
        shifts = _LEVEL_BITS * np.arange(2 * self.order - 1)[:, None]
        counts = np.maximum(
            TYPICAL_COUNTS[(evidence >> shifts) % 2**_LEVEL_BITS] - left_out, 0
        )
        context_counts = counts[self.order :]
        unigram = (counts[0] + 0.5) / (self.tokens + 0.5 * (self.types + 1))
        higher_orders = counts[1 : self.order] / np.maximum(context_counts, 1)
        # Leave-one-out maps level 2 to 1 and never yields level 2, so the two share a mixture.
        levels = quantise_counts(context_counts)
        levels[levels == 2] = 1
        return np.minimum(np.vstack([unigram, higher_orders]), 1).T, _pack_levels(
            levels
        )

    def log_probabilities(self, evidence: np.ndarray) -> np.ndarray:
        codes, distinct = pd.factorize(evidence)
        estimates, mixture_keys = self.estimates(distinct)
        unigram_only = [1.0] + [0.0] * (self.order - 1)
        mixture_codes, distinct_keys = pd.factorize(mixture_keys)
        weights = np.array(
            [self.weights.get(key, unigram_only) for key in distinct_keys.tolist()]
        )
        return np.log10((estimates * weights[mixture_codes]).sum(axis=1)).take(codes)

    def totals(self, levels: np.ndarray, offsets: np.ndarray) -> dict:
        """Return the token count and log10 probability of each text."""
        log_probs = self.log_probabilities(self.evidence(levels, offsets))
        return {
            "n_tokens": np.diff(offsets),
            "score": np.add.reduceat(log_probs, offsets[:-1]),
        }

    def fit_mixture(self, evidence_counts: pa.Table) -> pa.Table:
        """Fit one `mixture` by expectation maximisation over `evidence` values with counts `n`."""
        estimates, _ = self.estimates(
            evidence_counts["evidence"].to_numpy(), left_out=1
        )
        weights = np.full(self.order, 1 / self.order)
        for _ in range(_FITTING_STEPS):
            weighted = estimates * weights
            expected_counts = evidence_counts["n"].to_numpy() @ (
                weighted / weighted.sum(axis=1, keepdims=True)
            )
            expected_counts[0] += 1
            weights = expected_counts / expected_counts.sum()
        return pa.table(
            {"mixture": evidence_counts["mixture"][:1], "weights": [weights]}
        )


@dataclass(frozen=True)
class NgramModel:
    """An interpolated n-gram language model.

    `known` caches `n_tokens` and `score` by `digest` for the texts seen during fitting.
    """

    counts: NgramCounts
    smoothing: Smoothing
    known: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        id_col: str = "doc_id",
        text_col: str = "text",
        broadcast_bytes: int = BROADCAST_BYTES,
        held_out: DataFrame | None = None,
    ) -> NgramModel:
        """Fit a model on `docs`. Pass `held_out` if both sets of documents will be scored.

        Held-out documents do not affect training. They are looked up while the filter is built,
        and the scores of both sets are cached, so scoring them needs no second shard lookup.
        """
        if not 1 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be from 1 to {_MAX_ORDER}")

        def label_split(df: DataFrame, is_training: bool) -> DataFrame:
            texts = select_keyed_texts(df, id_col, text_col)
            return texts.select(
                _text_digest(), lit(is_training).alias("learnt"), "text"
            )

        train_df = label_split(docs, True)
        held_out_df = None if held_out is None else label_split(held_out, False)
        with discarding_shuffles(docs.sparkSession), workspace(
            docs.sparkSession
        ) as work:
            counts, look_up = NgramCounts.of(
                train_df, held_out_df, order, work, broadcast_bytes
            )
            levels_df = work.stage(
                look_up(_with_levels, "digest binary, learnt boolean, levels binary")
            )
            smoothing = _fit_smoothing(
                Smoothing(order, counts.tokens, counts.types, {}), levels_df
            )
            cached_scores = (
                None
                if held_out is None
                else checkpoint(_score_texts(smoothing, levels_df))
            )
        return cls(counts, smoothing, cached_scores)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return `doc_id, n_tokens, score, perplexity`, where `score` is the log10 probability."""
        texts = select_keyed_texts(docs, id_col, text_col)
        cached_scores = self._recalled(texts)
        scores = self._probed(texts) if cached_scores is None else cached_scores
        return scores.withColumn("perplexity", expr("power(10, -score / n_tokens)"))

    def _recalled(self, texts: DataFrame) -> DataFrame | None:
        """Return the cached scores, or None if any text is missing from the cache."""
        if self.known is None:
            return None
        digests = texts.select("doc_id", _text_digest())
        scores = checkpoint(digests.join(self.known, "digest", "left").drop("digest"))
        return scores if scores.where("score IS NULL").isEmpty() else None

    def _probed(self, texts: DataFrame) -> DataFrame:
        smoothing = self.smoothing

        def score_batch(
            batch: pa.RecordBatch, levels: np.ndarray, offsets: np.ndarray
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {"doc_id": batch["doc_id"]} | smoothing.totals(levels, offsets)
            )

        schema = f"{texts.select('doc_id').schema.toDDL()}, {_TOTALS_SCHEMA}"
        return self.counts.look_up(texts, score_batch, schema)


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _with_levels(
    batch: pa.RecordBatch, levels: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    """Replace `text` with its `levels`, encoded in token-major order; see `_decode_levels`."""
    encoded = arrays.to_binaries(levels.T.ravel(), offsets * len(levels))
    return batch.drop_columns("text").append_column("levels", encoded)


def _decode_levels(encoded: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    levels, offsets = arrays.from_binaries(encoded)
    return np.ascontiguousarray(levels.reshape(-1, order).T), offsets // order


def _fit_smoothing(smoothing: Smoothing, texts: DataFrame) -> Smoothing:
    """Return a copy of `smoothing` with weights fitted to the `levels` of the training texts."""

    def count_evidence(encoded: pa.Array) -> dict:
        token_evidence = smoothing.evidence(*_decode_levels(encoded, smoothing.order))
        evidence, counts = np.unique(token_evidence, return_counts=True)
        mixture_keys = smoothing.estimates(evidence, left_out=1)[1]
        return {"mixture": mixture_keys, "evidence": evidence, "n": counts}

    def fit_mixture(evidence_counts: pa.Table) -> pa.Table:
        return smoothing.fit_mixture(evidence_counts.sort_by("evidence"))

    train_df = texts.where("learnt").select("levels")
    counts_schema = "mixture long, evidence long, n long"
    weights = (
        map_column(
            train_df, "levels", count_evidence, counts_schema, _LEVEL_SLICE_BYTES
        )
        .groupBy("mixture", "evidence")
        .agg(F.sum("n").alias("n"))
        .groupBy("mixture")
        .applyInArrow(fit_mixture, "mixture long, weights array<double>")
    )
    return replace(smoothing, weights=dict(weights.collect()))


def _score_texts(smoothing: Smoothing, texts: DataFrame) -> DataFrame:
    """Score texts from their `levels` and deduplicate by `digest`."""

    def score_batch(encoded: pa.Array) -> dict:
        return smoothing.totals(*_decode_levels(encoded, smoothing.order))

    scores = map_column(
        texts.drop("learnt"), "levels", score_batch, _TOTALS_SCHEMA, _LEVEL_SLICE_BYTES
    )
    return scores.dropDuplicates(["digest"])


def _pack_levels(levels: np.ndarray) -> np.ndarray:
    packed = np.zeros(levels.shape[1], np.int64)
    for row in levels[::-1]:
        packed <<= _LEVEL_BITS
        packed |= row
    return packed
