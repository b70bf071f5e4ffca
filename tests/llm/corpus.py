"""Synthetic text and edge-case rows that every corpus operator must handle."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count",
    "digest",
    "kept",
    "key",
    "length",
    "node",
    "offset",
    "score",
    "size",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate text from random pseudo-words; texts with different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "Ünï 日本語 😀 no\u00a0break"),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(7, 150_000)),
    (-8, "x" * 20_000),
    (None, generate_text(9)),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def create_test_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame in up to two partitions, with extra columns to test name collisions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))
    extra_cols = {
        name: lit("clash") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return df.withColumns(extra_cols).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    return create_test_df(spark, "doc_id long, text string", rows)


def stored(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
