"""Test the cuckoo filter, and check its deduplication index against a dict-based reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from pathlib import Path

from pyspark.sql import SparkSession

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows
from tillhouse.llm.cuckoo import CuckooFilter
from tillhouse.llm.exact_dedup import (
    CuckooIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)

WHITESPACE_DOCUMENTS = [
    (10, "a b"),
    (11, "a \t\n b"),
    (12, "a\x0bb"),
    (13, " a b"),
    (14, "A b"),
    (15, "a\xa0b"),
]


def expected_dedup_results(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            n,
            min(ids),
            len(ids),
            n == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for n in ids
    ]


def test_cuckoo_filter_resizes_and_supports_deletion() -> None:
    rng = random.Random(0)
    cuckoo_filter = CuckooFilter()
    keys = [rng.getrandbits(60) for _ in range(20_000)]
    assert all(map(cuckoo_filter.add, keys))
    assert len(keys) <= len(cuckoo_filter.table) <= 4 * len(keys)
    assert not any(map(cuckoo_filter.add, keys[:100]))
    restored = CuckooFilter(cuckoo_filter.table.tobytes(), cuckoo_filter.keys)
    for key in [*keys[10_000:], *(rng.getrandbits(60) for _ in range(50_000))]:
        restored.discard(key)
    assert all(map(restored.may_hold, keys[:10_000]))
    assert sum(map(restored.may_hold, keys[10_000:])) < 10


def test_handles_edge_cases_and_large_duplicate_group(any_spark: SparkSession) -> None:
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *WHITESPACE_DOCUMENTS,
        (16, EDGE_CASE_DOCUMENTS[7][1] + "!"),
    ]
    rows += [(n, generate_text(n if n % 3 else 0, 5)) for n in range(100, 1000)]
    assert_same_rows(
        find_exact_duplicates(documents(any_spark, rows)).collect(),
        expected_dedup_results(rows),
    )


def test_resolves_hash_collisions_by_content(spark: SparkSession) -> None:
    rows = [(n, generate_text(n % 70, 3)) for n in range(100)]
    _, result = CuckooIndex.empty(spark, 100, digest_digits=1).insert(
        documents(spark, rows)
    )
    assert_same_rows(result.collect(), expected_dedup_results(rows))


def test_reloaded_index_supports_insert_and_delete(
    spark: SparkSession, tmp_path: Path
) -> None:
    initial_docs = documents(spark, [(5, "kept"), (6, "withdrawn"), (7, "kept")])
    CuckooIndex.empty(spark, 2).insert(initial_docs)[0].save(tmp_path / "index")
    index = CuckooIndex.load(spark, tmp_path / "index").delete(
        initial_docs.where("doc_id > 5")
    )
    assert sum(len(shard["keys"]) for shard in index.shards.collect()) == 1
    index, result = index.insert(
        documents(spark, [(1, "kept"), (8, "withdrawn"), (9, "new")])
    )
    assert_same_rows(
        result.select("doc_id", "keep_id").collect(), [(1, 5), (8, 8), (9, 9)]
    )
    assert sorted(row.doc_id for row in index.content.collect()) == [5, 8, 9]


def test_dedup_keeps_one_row_per_text_and_preserves_columns(
    spark: SparkSession,
) -> None:
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, *WHITESPACE_DOCUMENTS])
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [
        row
        for row in dict([*EDGE_CASE_DOCUMENTS, *WHITESPACE_DOCUMENTS]).items()
        if row[0] not in (2, 11, 12)
    ]
    assert_same_rows([row[:2] for row in deduped.collect()], expected)


def test_handles_empty_input(spark: SparkSession) -> None:
    assert drop_exact_duplicates(documents(spark)).collect() == []
