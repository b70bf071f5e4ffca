"""Test the array helpers, salted join and connected components."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from tests.llm.corpus import create_test_df, split_words
from tillhouse.llm.arrays import EncodedWords, slice_batches, to_lists
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import salted_join
from tillhouse.storage import workspace


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0\x00"), min_size=1))
def test_splits_words_only_on_ascii_whitespace(texts: list[str]) -> None:
    words = EncodedWords.of(pa.array(["sliced off", *texts]).slice(1))
    result = to_lists(words.vocabulary.take(words.codes), words.offsets)
    assert result.to_pylist() == [split_words(text) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("ab é"), min_size=1), min_size=1))
def test_chunked_word_encoding_matches_single_pass(chunks: list[list[str]]) -> None:
    merged = EncodedWords.joined(EncodedWords.of(pa.array(chunk)) for chunk in chunks)
    expected = EncodedWords.of(pa.array([text for chunk in chunks for text in chunk]))
    assert merged.vocabulary == expected.vocabulary
    assert merged.codes.tolist() == expected.codes.tolist()
    assert merged.offsets.tolist() == expected.offsets.tolist()


def test_slice_batches_does_not_split_rows() -> None:
    texts = ["a" * size for size in (0, 10, 9000, 0, 700, 700, 700, 1)]
    batch = pa.record_batch({"text": texts})
    chunks = [chunk["text"].to_pylist() for chunk in slice_batches([batch], limit=2000)]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(len("".join(chunk[1:])) <= 2000 for chunk in chunks)


def test_salted_join_spreads_hot_key_across_partitions(
    shuffling_spark: SparkSession,
) -> None:
    skewed_df = shuffling_spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )
    lookup_df = shuffling_spark.range(0, 9000, 2).selectExpr("id AS k", "-id AS v")
    joined_df = salted_join(skewed_df, lookup_df, ["k"], "left").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    result = joined_df.collect()
    assert sorted(row.id for row in result) == list(range(9000))
    assert all(row.v == (None if row.k % 2 else -row.k) for row in result)
    assert max(Counter(row.task for row in result if row.k == 0).values()) < 2000


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_on_path_and_star_graphs(
    spark: SparkSession, links_per_task: int
) -> None:
    rng = random.Random(1)
    ids = rng.sample(range(-500, 500), 330)
    path = ids[:28]
    star = ids[28:328]
    pair = ids[328:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        pair,
        pair[::-1],
    ]
    rng.shuffle(edges)
    expected = {
        n: min(nodes) for nodes in (path, star, pair) for n in nodes if n != min(nodes)
    }
    with workspace(spark) as tmp_workspace:
        edges_df = create_test_df(spark, "a long, b long", edges).select("a", "b")
        result = connected_components(edges_df, tmp_workspace, links_per_task).collect()
    assert sorted(result) == sorted(expected.items())
