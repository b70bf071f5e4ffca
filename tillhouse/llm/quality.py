"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

Two bag-of-hashed-n-grams models are fitted, one on the target corpus and one on the raw corpus. A
document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log
weights and taking the top k gives a weighted sample of k documents without replacement.

Texts are not truncated. Null or empty texts get a null weight and are never selected. Every input
row produces an output row, including duplicates and rows with a null id; tied rows are kept or
dropped together. Empty input yields empty output, and an empty target gives uniform weights.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log, shiftrightunsigned, xxhash64

from tillhouse.llm.arrays import (
    EncodedWords,
    extend_hashes,
    from_binaries,
    reduce_lists,
    scale,
    slice_batches,
)
from tillhouse.llm.frames import select_texts, sanitise_text, exclude_ids
from tillhouse.llm.tasks import Batches, map_batches, map_column
from tillhouse.operators.numbering import number_slices, sorted_slices
from tillhouse.storage import checkpoint

BUCKETS = 1 << 16
# Pseudocount applied to both corpora, which shrinks each bucket's ratio towards 1.
_SMOOTHING = 100.0
_REPEAT_MARKER = np.uint64(0)

_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_CHAR_CLASS_BITS = np.array(
    [
        sum(1 << n for n, members in enumerate(_CHAR_CLASSES) if chr(b) in members)
        for b in range(256)
    ],
    np.uint64,
)


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, text_col: str = "text"
) -> np.ndarray:
    """Return the log probability ratio of `target` to `raw` for each hash bucket."""

    def count_buckets(batches: Batches) -> Batches:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                _extract_features(batch["text"])[0].reshape(-1), minlength=BUCKETS
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    def count_per_partition(docs: DataFrame, side: int) -> DataFrame:
        counts = map_batches(
            docs.select(sanitise_text(text_col)), count_buckets, "bucket long, n long"
        )
        return counts.withColumn("side", lit(side))

    totals = (
        count_per_partition(target, 0)
        .union(count_per_partition(raw, 1))
        .groupBy("side", "bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((2, BUCKETS))
    counts[totals["side"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "sum(n)"
    ].to_numpy()
    raw_model = (counts[1] + 0.01) / (counts[1] + 0.01).sum()
    target_model = (
        raw_model
        * (counts[0] + _SMOOTHING)
        / (counts[0].sum() * raw_model + _SMOOTHING)
    )
    return np.log(target_model / target_model.sum() / raw_model)


def importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute each document's log importance weight, returning `doc_id, n_words, log_weight`."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(texts: pa.Array) -> dict:
        features, offsets = _extract_features(texts)
        log_weights = reduce_lists(
            np.add, broadcast_ratios.value[features].sum(axis=0), offsets
        )
        word_counts = np.diff(offsets)
        return {
            "n_words": word_counts,
            "log_weight": pa.array(log_weights, mask=word_counts == 0),
        }

    added_schema = "n_words long, log_weight double"
    return map_column(
        select_texts(docs, id_col, text_col), "text", compute_weights, added_schema
    )


def resample(
    weights: DataFrame, k: int | None = None, min_share: float = 0.0, seed: int = 0
) -> DataFrame:
    """Add `key` (log weight plus Gumbel noise) and `kept` (true for the top `k` keys).

    By default, k is the expected number of rows accepted by rejection sampling with weights capped
    at 1, which estimates how many documents fit the target distribution, but at least `min_share`
    of the weighted rows. The noise is a hash of the id and seed, so task retries are deterministic.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    keyed = checkpoint(
        weights.withColumn("key", col("log_weight") - log(-log(uniform)))
    )
    candidates = keyed.where("key IS NOT NULL")
    num_candidates, expected_accepted = candidates.selectExpr(
        "count(*)", "sum(exp(least(log_weight, 0)))"
    ).first()
    k = min(
        num_candidates,
        (
            math.ceil(max(expected_accepted or 0, min_share * num_candidates))
            if k is None
            else k
        ),
    )
    if k < 1:
        return keyed.withColumn("kept", lit(False))
    # k grows with the corpus, so find the k-th key with a distributed sort rather than a limit.
    sorted_keys = sorted_slices(
        candidates.selectExpr("0 AS draw", "-key AS lag"), ["lag"]
    )
    negated_cutoff = (
        number_slices(sorted_keys, ["draw"]).where(col("position") == k).first()["lag"]
    )
    return keyed.withColumn("kept", coalesce(col("key") >= -negated_cutoff, lit(False)))


def drop_unselected(
    docs: DataFrame, selection: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop the documents rejected by `resample`. Rows with a null id are always kept."""
    return exclude_ids(docs, selection.where("NOT kept").select("doc_id"), id_col)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return three hash buckets per word (unigram, bigram and word-shape bigram) and the text
    offsets. A word's shape is the set of character classes it contains.

    Consecutive repeats of a word are replaced by a marker, so all repetition shares buckets.
    """
    words = EncodedWords.of(texts)
    data, word_offsets = from_binaries(words.vocabulary)
    shapes = reduce_lists(np.bitwise_or, _CHAR_CLASS_BITS[data], word_offsets)[
        words.codes
    ]
    starts = words.offsets[:-1][np.diff(words.offsets) > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[starts] = np.iinfo(np.uint64).max
        return shifted

    tokens = words.hashes()
    tokens[tokens == lag(tokens)] = _REPEAT_MARKER
    bigrams = (extend_hashes(lag(values), values) for values in (tokens, shapes))
    return scale(np.stack([tokens, *bigrams]), BUCKETS), words.offsets
