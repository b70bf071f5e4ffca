"""Size checks that guard every broadcast in this package."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillhouse.session import overridden

# Broadcast size limit in uncompressed bytes, divided among the jobs of a run.
BROADCAST_BUDGET_BYTES = 1 << 30

_DECOMPRESSION_FACTOR = 8
_SINGLE_TASK_BYTES = 16 * 1024 * 1024


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; it speaks of compressed files."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def share_broadcast_budget(
    spark: SparkSession, num_jobs: int
) -> AbstractContextManager[None]:
    """Return a context manager that caps each broadcast at `BROADCAST_BUDGET_BYTES / num_jobs`.

    A broadcast table is collected on the driver once for each job that uses it, so a limit that
    suits one job adds up to gigabytes over a hundred. The cap also applies to Spark's automatic
    broadcast joins, and never raises the session's existing threshold.
    """
    bytes_per_job = BROADCAST_BUDGET_BYTES // max(num_jobs, 1) // _DECOMPRESSION_FACTOR
    threshold = min(get_broadcast_threshold(spark), bytes_per_job)
    return overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)})


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether `df` fits the broadcast threshold, scaled by a typical compression ratio.

    The size is measured because Spark's estimate ignores filters and compression, and one scan of
    a dimension is cheap compared with shuffling the facts. For a table that does not grow with the
    data, `max_bytes` overrides the limit, and measuring is skipped if its files are small.
    """
    limit = (
        max_bytes or get_broadcast_threshold(df.sparkSession) * _DECOMPRESSION_FACTOR
    )
    if limit <= 0:
        return False
    estimate_fits = estimate_size_bytes(df) * _DECOMPRESSION_FACTOR <= limit
    if max_bytes and estimate_fits:
        return True
    # Measure small inputs in a single task to avoid a second aggregation stage.
    use_single_task = estimate_fits and scanned_bytes(df) <= _SINGLE_TASK_BYTES
    return measured_bytes(df.coalesce(1) if use_single_task else df) <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else prevent_broadcast(df)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a join side that failed the size check.

    Spark estimates from file sizes, which can be far below the in-memory size. Only underestimated
    inputs get a hint, since it also stops adaptive execution from broadcasting a small other side.
    """
    is_underestimated = estimate_size_bytes(df) <= get_broadcast_threshold(
        df.sparkSession
    )
    return df.hint("shuffle_hash") if is_underestimated else df


def prefilter(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop unmatched rows before a shuffle with a semi join, if the join keys can be broadcast.

    Otherwise `df` is returned unchanged, so a downstream join is still required. `other_df` is
    scanned again here and should be materialized.
    """
    keys_df = other_df.select(*join_keys)
    if not fits_broadcast(keys_df):
        return df
    return df.join(broadcast(keys_df.distinct()), list(join_keys), "left_semi")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: file sizes scaled to the columns read, or huge if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`, based on Spark's file listing."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def measured_bytes(df: DataFrame) -> int:
    """Measure uncompressed size: 8 bytes per row and per field, plus variable-length values."""
    fixed_bytes = f"{8 * (1 + len(df.columns))}L"
    var_length_cols = (
        name for name, dtype in df.dtypes if re.search("string|char|binary|<", dtype)
    )
    lengths = (
        f"nvl(octet_length(string(`{name.replace('`', '``')}`)), 0)"
        for name in var_length_cols
    )
    return df.selectExpr(
        f"nvl(sum({' + '.join([fixed_bytes, *lengths])}), 0)"
    ).collect()[0][0]
