"""Test SuperMinHash against a naive implementation and clustering against all-pairs comparison."""

from __future__ import annotations

import random
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words
from tests.support import assert_same_rows
from tillhouse.llm import near_dedup
from tillhouse.llm.arrays import mix_hashes, lengths_to_offsets, scale
from tillhouse.llm.crowds import unite_crowds
from tillhouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillhouse.llm.superminhash import band_keys, compute_signatures


def groups(rows: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, words in ((n, split_words(text)) for n, text in rows if n is not None):
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if (
            set_a
            and 175 * len(set_a & set_b) >= 75 * (len(set_a) + len(set_b))
            and roots[a] != roots[b]
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                n: min_root if root == max_root else root for n, root in roots.items()
            }
    return [
        (n, len(shingles[n]), roots[n], n == roots[n]) for n, _ in rows if n is not None
    ]


def generate_near_duplicates() -> list[tuple[int, str]]:
    """Generate duplicates, near-threshold edits, sliding windows and texts sharing a passage."""
    rng = random.Random(0)
    base_words = generate_text(1, 120).split()
    long_doc = generate_text(2, 400).split()
    texts = [" ".join(base_words).upper()] * 250
    for variant in range(300):
        edited = base_words.copy()
        for position in rng.sample(
            range(120), 1 if variant < 240 else rng.randint(3, 5)
        ):
            edited[position] = f"edit{variant}"
        texts.append(" ".join(edited))
    texts += [" ".join(long_doc[start : start + 80]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text(3, 70)} {generate_text(100 + n, 8 + n // 2)}"
        for n in range(60)
    ]
    texts += [" ".join(generate_text(4, 12).split()[:size]) for size in (12, 10, 6)]
    return list(zip(rng.sample(range(100, 9000), len(texts)), texts))


@pytest.mark.parametrize("count", [1, 3, 40, 900])
def test_early_termination_matches_full_signature(count: int) -> None:
    elements = mix_hashes(np.arange(count, dtype=np.uint64))
    size = 16
    permutations = [list(range(size)) for _ in elements]
    expected = [2**64] * size
    for rank in range(size):
        hashes = mix_hashes(elements, rank)
        for perm, swap_idx, value in zip(
            permutations, rank + scale(hashes, size - rank), hashes.tolist()
        ):
            perm[rank], perm[swap_idx] = perm[swap_idx], perm[rank]
            expected[perm[rank]] = min(
                expected[perm[rank]], (rank << 32) + value % 2**32
            )
    assert (
        compute_signatures(elements, np.array([0, 0, count]), size)[1].tolist()
        == expected
    )


def test_variance_is_below_minhash_and_lsh_finds_pairs_at_threshold() -> None:
    elements = np.random.default_rng(0).integers(0, 2**63, (2000, 80), np.uint64)
    offsets = lengths_to_offsets(np.full(2000, 70))
    a, b = (
        compute_signatures(elements[:, n : n + 70].reshape(-1), offsets, 160)
        for n in (0, 10)
    )
    estimates = (a == b).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.6 * 0.75 * 0.25 / 160
    assert (band_keys(a, 40) == band_keys(b, 40)).any(axis=1).all()


def test_clusters_match_all_pairs_reference(shuffling_spark: SparkSession) -> None:
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (9, "one"),
        (10, EDGE_CASE_DOCUMENTS[7][1] + " end"),
        *generate_near_duplicates(),
    ]
    assert_same_rows(
        find_near_duplicates(documents(shuffling_spark, rows)).collect(), groups(rows)
    )


def test_finds_duplicates_when_bucket_representative_is_unrelated(
    spark: SparkSession,
) -> None:
    class SingleBucketConfig(SimilarityConfig):
        """Assign all documents to one bucket, the worst case for LSH banding."""

        def sketch(self, text: pa.Array) -> dict:
            return SimilarityConfig.sketch(self, text) | {"buckets": [[0]] * len(text)}

    rows = [(0, "short"), *generate_near_duplicates()]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), SingleBucketConfig()).collect(),
        groups(rows),
    )


def test_clusters_large_near_threshold_buckets_without_enumerating_pairs(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    rng = random.Random(0)
    rows = []
    pair_counts = []
    original_verify = near_dedup._verified
    for doc_id in range(700):
        words = generate_text(doc_id % 2, 200).split()
        for position in rng.sample(range(200), 4 + doc_id % 2):
            words[position] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))

    def count_and_verify(pairs: DataFrame, *args: object) -> DataFrame:
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    monkeypatch.setattr(
        near_dedup, "unite_crowds", partial(unite_crowds, sets_per_block=150)
    )
    expected = groups(rows)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 690
    assert_same_rows(find_near_duplicates(documents(spark, rows)).collect(), expected)
    assert sum(pair_counts) < 20 * len(rows)


def test_dedup_keeps_smallest_id_and_preserves_columns(spark: SparkSession) -> None:
    docs = documents(
        spark,
        [
            (2, generate_text(1)),
            (1, generate_text(1) + " more"),
            (None, generate_text(1)),
            (3, None),
        ],
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(deduped.select("doc_id").collect(), [(1,), (3,), (None,)])


def test_handles_empty_input(spark: SparkSession) -> None:
    assert find_near_duplicates(documents(spark)).collect() == []
