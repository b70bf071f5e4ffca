"""Projections and skew-resistant joins shared by the corpus operators."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, make_valid_utf8

from tillhouse.functions import satisfies
from tillhouse.operators.broadcasting import broadcast_if_small

MAX_HOT_KEYS = 1024
ROWS_PER_SALT = 200


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitise_text(name: str) -> Column:
    """Convert a column to valid UTF-8, aliased as `text`, replacing null with an empty string."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit(""))).alias("text")


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's columns."""
    return docs.select(
        named(id_col).cast("long").alias("doc_id"), sanitise_text(text_col)
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Like `select_texts`, but preserve the id type, for operators that only pass it through."""
    return docs.select(named(id_col).alias("doc_id"), sanitise_text(text_col))


def filter_by_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Keep documents whose id is in the single-column `ids`, which should be materialised."""
    return _join_on_ids(docs, ids, id_col, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Keep documents whose id is null or not in the single-column `ids`."""
    return _join_on_ids(docs, ids, id_col, "left_anti")


def _join_on_ids(docs: DataFrame, ids: DataFrame, id_col: str, how: str) -> DataFrame:
    joined = docs.join(broadcast_if_small(ids.toDF(id_col)), id_col, how)
    return joined.select(*map(named, docs.columns))


def bottom_k_sample(df: DataFrame, k: int) -> DataFrame:
    """Sample up to `k` rows with the lowest `draw`, a 64-bit hash.

    Rows are prefiltered at about twice the expected cutoff quantile, so only about `2 * k` reach
    the final sort. Computing the cutoff triggers a count of `df`.
    """
    fraction = (2 * k + 100) / max(df.count(), 1)
    candidates = (
        df.where(col("draw") <= (fraction - 0.5) * 2.0**64) if fraction < 1 else df
    )
    return candidates.orderBy("draw").limit(k)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join two DataFrames, salting hot join keys to spread their rows across tasks.

    Up to `MAX_HOT_KEYS` of the most frequent keys are salted, so any key beyond that limit has
    less than `1 / MAX_HOT_KEYS` of the rows. Keys are collected to the driver only as hashes.
    `sizes` has the `on` columns and a `count`; if omitted, it is computed from `left`, which
    should then be materialised. `how` must not preserve unmatched rows from the right side.
    """
    hash_expr = f"xxhash64({', '.join(on)})"
    sizes = left.groupBy(*on).count() if sizes is None else sizes
    hot_keys = sizes.where(col("count") > ROWS_PER_SALT).selectExpr(
        f"{hash_expr} AS key", "count"
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_by_salt_count = defaultdict(list)
    for key_hash, count in (
        hot_keys.orderBy(desc("count"), "key").limit(MAX_HOT_KEYS).collect()
    ):
        keys_by_salt_count[
            min(2 ** (count // ROWS_PER_SALT).bit_length(), 4 * num_partitions)
        ].append(key_hash)
    if not keys_by_salt_count:
        return left.join(right, list(on), how)
    cases = (
        f"WHEN {satisfies('_key', keys)} THEN {n}"
        for n, keys in keys_by_salt_count.items()
    )
    salt_count = expr(f"CASE {' '.join(cases)} ELSE 1L END")

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        annotated = df.withColumn("_key", expr(hash_expr)).withColumn(
            "_salts", salt_count
        )
        return annotated.selectExpr("* EXCEPT (_key, _salts)", f"{salt_expr} AS _salt")

    salted_left = add_salt(left, "pmod(xxhash64(*), _salts)")
    replicated_right = add_salt(right, "explode(sequence(0L, _salts - 1))")
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")
