"""A unigram model with exact counts and add-half smoothing, used as a baseline for n-gram scores.

Tokens are the words of the whole text, with A-Z lower-cased, followed by one end-of-text token. The
vocabulary grows with the corpus, so only its most frequent words are broadcast. They cover most
tokens and all hot keys; each document's remaining words are looked up by a join.

Null text is treated as empty. Every row is counted and scored, including duplicates and rows with
a null id. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from tillhouse.llm.arrays import (
    EncodedWords,
    hash_strings,
    reduce_lists,
    slice_batches,
    to_lists,
)
from tillhouse.llm.frames import select_keyed_texts
from tillhouse.llm.tasks import Batches, map_batches, map_column
from tillhouse.storage import checkpoint, discarding_shuffles, workspace

BROADCAST_BYTES = 16 << 20
# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_WORDS_PER_FLUSH = 400_000


@dataclass(frozen=True)
class _FrequentWords:
    """The most frequent words with their training counts, plus totals for the training corpus."""

    words: pa.Array
    hashes: pd.Index
    counts: np.ndarray
    ends: int
    tokens: int
    mass: float

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or -1. Strings are compared to rule out hash collisions."""
        indices = self.hashes.get_indexer(hash_strings(words))
        is_match = pc.equal(self.words.take(pa.array(indices, mask=indices < 0)), words)
        return np.where(
            is_match.fill_null(False).to_numpy(zero_copy_only=False), indices, -1
        )

    def score(self, text: pa.Array) -> dict:
        words = EncodedWords.of(pc.ascii_lower(text))
        indices = self.find(words.vocabulary)
        counts = np.append(self.counts, 0)[indices]
        scores = np.where(indices < 0, 0, np.log10((counts + 0.5) / self.mass))[
            words.codes
        ]
        is_known = (counts > 0).astype(np.int64)[words.codes]
        rare_pos = np.flatnonzero((indices < 0)[words.codes])
        end_score = np.log10((self.ends + 0.5) / self.mass)
        return {
            "n_tokens": np.diff(words.offsets) + 1,
            "n_known": reduce_lists(np.add, is_known, words.offsets) + (self.ends > 0),
            "score": reduce_lists(np.add, scores, words.offsets) + end_score,
            "rare": to_lists(
                words.vocabulary.take(words.codes[rare_pos]),
                np.searchsorted(rare_pos, words.offsets),
            ),
        }


def unigram_scores(
    train_df: DataFrame,
    eval_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id, n_tokens, n_known, train_tokens, score` for the documents in both inputs.

    The score sums log10((c + 0.5) / (N + 0.5 * (V + 1))) over the tokens, where c is a token's
    count, N the total token count and V the vocabulary size in `train_df`. Known means c > 0.
    """
    train_df, eval_df = (
        select_keyed_texts(df, id_col, text_col) for df in (train_df, eval_df)
    )
    train_counts, eval_counts = (
        map_batches(df.select("text"), _count_words, "word string, uses long")
        for df in (train_df, eval_df)
    )
    # Rank words by frequency in both inputs, so an out-of-vocabulary word cannot skew the join.
    counts = train_counts.selectExpr("*", "uses AS count").union(
        eval_counts.selectExpr("*", "0L")
    )
    with discarding_shuffles(train_df.sparkSession), workspace(
        train_df.sparkSession
    ) as staging:
        sums = (F.sum(name).alias(name) for name in ("uses", "count"))
        vocabulary = staging.stage(counts.groupBy("word").agg(*sums))
        frequent = _collect_frequent_words(vocabulary, broadcast_bytes)
        frequent_broadcast = train_df.sparkSession.sparkContext.broadcast(frequent)
        # Materialize a row id so that rare-word scores can be joined back to their documents.
        partial_scores = staging.stage(
            map_column(
                train_df.union(eval_df),
                "text",
                lambda text: frequent_broadcast.value.score(text),
                "n_tokens long, n_known long, score double, rare array<string>",
            ).withColumn("row", monotonically_increasing_id())
        )
        frequent_broadcast.destroy()
        rare_scores = (
            partial_scores.selectExpr("row", "explode(rare) AS word")
            .join(vocabulary.where("count > 0"), "word", "left")
            .groupBy("row")
            .agg(
                count("count").alias("rare_known"),
                F.sum(log10((zeroifnull("count") + 0.5) / frequent.mass)).alias(
                    "rare_score"
                ),
            )
        )
        return checkpoint(
            partial_scores.join(rare_scores, "row", "left").selectExpr(
                "doc_id",
                "n_tokens",
                "n_known + nvl(rare_known, 0) AS n_known",
                f"{frequent.tokens}L AS train_tokens",
                "score + nvl(rare_score, 0) AS score",
            )
        )


def _count_words(batches: Batches) -> Batches:
    """Pre-aggregate word counts within a task, flushing whenever the vocabulary grows too large."""
    vocabulary = pa.array([_END_TOKEN])
    counts = np.zeros(1, np.int64)
    for batch in slice_batches(batches):
        if len(vocabulary) > _WORDS_PER_FLUSH:
            yield pa.record_batch({"word": vocabulary, "uses": counts})
            vocabulary = pa.array([_END_TOKEN])
            counts = np.zeros(1, np.int64)
        words = EncodedWords.of(pc.ascii_lower(batch["text"]))
        merged = pa.concat_arrays([vocabulary, words.vocabulary]).dictionary_encode()
        summed = np.bincount(
            merged.indices, np.concatenate([counts, np.bincount(words.codes)])
        )
        vocabulary = merged.dictionary
        counts = summed.astype(np.int64)
        counts[0] += len(batch)
    if counts[0]:
        yield pa.record_batch({"word": vocabulary, "uses": counts})


def _collect_frequent_words(vocabulary: DataFrame, limit: int) -> _FrequentWords:
    """Collect the words in the highest power-of-two frequency buckets that fit in `limit` bytes."""
    totals = (
        "sum(octet_length(word) + 12L) AS bytes",
        "sum(count) AS tokens",
        "count_if(count > 0) AS types",
        f"sum(if(word = '{_END_TOKEN}', count, 0)) AS ends",
    )
    bucket = expr("shiftleft(1L, length(bin(uses)) - 1) AS power")
    buckets = sorted(
        vocabulary.groupBy(bucket).agg(*map(expr, totals)).collect(), reverse=True
    )
    cumulative_bytes = np.cumsum([row["bytes"] for row in buckets])
    thresholds = [
        row["power"] for row, size in zip(buckets, cumulative_bytes) if size <= limit
    ]
    min_frequency = min(thresholds, default=2**62)
    tokens, types, ends = (
        sum(row[n] for row in buckets) for n in ("tokens", "types", "ends")
    )
    frequent = (
        vocabulary.where(col("uses") >= min_frequency).select("word", "count").toArrow()
    )
    # On a hash collision, keep only one word; the join handles the others.
    hashes, first = np.unique(
        hash_strings(frequent["word"].combine_chunks()), return_index=True
    )
    words = frequent["word"].take(first).combine_chunks()
    counts = frequent["count"].to_numpy()
    return _FrequentWords(
        words, pd.Index(hashes), counts[first], ends, tokens, tokens + 0.5 * (types + 1)
    )
