"""Prefilter one side of a join with a Bloom filter of the other, before either is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get

from tillhouse.operators.broadcasting import prefilter

# Maximum Bloom filter size in 64-bit words (32 MiB), regardless of data volume.
MAX_FILTER_WORDS = 1 << 22

_KEYS_PER_WORD = 4
# Above this load, the false positive rate is so high that most rows pass.
_MAX_KEYS_PER_WORD = 32
_PAGE_BITS = 12


def thin(df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Drop unmatched rows with a broadcast semi join, or with `sift` if the keys are too large."""
    filtered_df = prefilter(df, other_df, join_keys)
    return sift(df, other_df, join_keys) if filtered_df is df else filtered_df


def sift(df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Drop most unmatched rows with a Bloom filter; a downstream join is still required."""
    might_match = build_bloom_filter(df, other_df, join_keys)
    return df if might_match is None else df.where(might_match)


def build_bloom_filter(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> Column | None:
    """Return a Bloom filter predicate on `df`, or None if `other_df` has too many rows.

    All matching rows pass, plus a few false positives. At two bytes per key, this scales well past
    a broadcast of the keys, up to about 130 million rows in `other_df`, which is scanned twice.
    """
    num_keys = other_df.count()
    if num_keys > MAX_FILTER_WORDS * _MAX_KEYS_PER_WORD:
        return None
    num_words = min(num_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index, mask = _address(other_df, join_keys, num_words)
    entries_df = other_df.selectExpr(f"{word_index} AS word", f"{mask} AS bits")
    zeros_df = df.sparkSession.range(num_words).selectExpr("int(id)", "0L")
    bitmap_df = (
        entries_df.union(zeros_df)
        .groupBy("word")
        .agg(expr("bit_or(bits) AS bits"))
        .groupBy(expr(f"shiftright(word, {_PAGE_BITS}) AS page"))
        .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS bits"))
        .selectExpr("flatten(sort_array(collect_list(struct(page, bits))).bits)")
    )
    word_index, mask = map(expr, _address(df, join_keys, num_words))
    return get(bitmap_df.scalar(), word_index).bitwiseAND(mask) == mask


def _address(
    df: DataFrame, join_keys: Sequence[str], num_words: int
) -> tuple[str, str]:
    """Return SQL for a key's word index and mask of four bits, independent of integer width."""
    dtypes = dict(df.dtypes)
    key = ", ".join(
        f"bigint({name})" if dtypes[name].endswith("int") else name
        for name in join_keys
    )
    # `shiftleft` uses only the lowest six bits of the shift distance.
    bits = (f"shiftleft(1L, shiftright(hash({key}), {6 * i}))" for i in range(4))
    return f"int(pmod(xxhash64({key}), {num_words}))", " | ".join(bits)
