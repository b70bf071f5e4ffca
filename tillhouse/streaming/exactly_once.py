"""Load a stream into a table with exactly-once semantics, handling late and duplicate rows.

Lateness is unbounded, so a watermark could never evict keys from Spark's state store. The target
table already holds those keys, so each micro-batch is deduplicated against it and committed as one
load. This makes writes idempotent: a batch replayed after a restart adds no duplicates.

Each batch scans only the table blocks that its rows belong to, and small loads are compacted as
they accumulate, so the cost per batch does not grow with the table's history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import Between, filled, satisfies
from tillhouse.loading.target import TargetTable
from tillhouse.operators import stack, thin

FILES_PER_BATCH = 2000
MAX_LISTED_BLOCKS = 10_000


def start_loading(
    stream_df: DataFrame,
    target: TargetTable,
    load_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `load_batch` on each non-empty micro-batch.

    `every` is the trigger interval; if None, the query stops after processing all available data.
    The checkpoint is stored alongside the table, so a restarted query resumes from it.
    """

    def load_if_not_empty(batch_df: DataFrame, _batch_id: int) -> None:
        if not batch_df.isEmpty():
            load_batch(batch_df)

    target.create_if_absent()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(load_if_not_empty)
        .option("checkpointLocation", target.folder("progress"))
        .trigger(**trigger)
        .start()
    )


def prune_to_batch_blocks(
    seen_df: DataFrame, batch_df: DataFrame, blocks: Sequence[str]
) -> DataFrame:
    """Filter `seen_df` to rows whose value in each `blocks` column also appears in the batch.

    Only these rows can have duplicates in the batch. Filtering on an explicit value list lets
    Parquet dictionary filtering skip all other row groups, even when a late row is far outside the
    range of the rest. Above `MAX_LISTED_BLOCKS` distinct values, a min/max filter is used instead,
    since such a batch is comparable in size to the range it scans.
    """
    for column in blocks:
        distinct_rows = (
            batch_df.select(column).distinct().limit(MAX_LISTED_BLOCKS + 1).collect()
        )
        block_filter = sorted(value for (value,) in distinct_rows if value is not None)
        if len(distinct_rows) > MAX_LISTED_BLOCKS:
            block_filter = Between(
                *batch_df.selectExpr(f"min({column})", f"max({column})").first()
            )
        seen_df = seen_df.where(satisfies(column, block_filter))
    return seen_df


def get_seen_keys(
    seen_df: DataFrame,
    batch_df: DataFrame,
    key_columns: list[str],
    blocks: Sequence[str],
) -> DataFrame:
    """Return all stored keys that appear in the batch, possibly with a few false positives."""
    if seen_df.isEmpty():
        return seen_df.select(*key_columns)
    # Rows stored with a null block column could belong to any block, so they cannot be pruned.
    candidates_df = stack(
        [
            prune_to_batch_blocks(seen_df, batch_df, blocks),
            seen_df.where(f"NOT {filled(*blocks)}"),
        ]
    )
    return thin(candidates_df.select(*key_columns), batch_df, key_columns)


def get_new_records(df: DataFrame, seen_keys_df: DataFrame) -> DataFrame:
    """Deduplicate `df` by key and drop rows whose key is in `seen_keys_df`.

    Rows with the same key are assumed to be identical.
    """
    return df.dropDuplicates(seen_keys_df.columns).join(
        seen_keys_df, seen_keys_df.columns, "left_anti"
    )
