"""Row numbering and ranking within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import literal
from tillhouse.operators.broadcasting import broadcast_if_small
from tillhouse.operators.frames import extend
from tillhouse.operators.groups import with_group_totals
from tillhouse.storage import checkpoint

_NUM_BUCKETS = 64


def sorted_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition, sort and checkpoint rows, adding `slice` and `serial` for `number_slices`.

    `order_by` must uniquely identify each row, so numbering is deterministic across task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced_df = extend(
        sorted_df, slice="spark_partition_id()", serial="monotonically_increasing_id()"
    )
    return checkpoint(sliced_df)


def number_slices(sliced_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert per-slice row numbers into a 1-based `position` within each group.

    Unlike `row_number`, this keeps a group distributed across tasks. `sliced_df` must be
    materialized and have non-null `group_cols`. `slice` must order the slices of each group, and
    `serial` must be consecutive within each of them.
    """
    preceding_count = (
        f"sum(size) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY slice) - size"
    )
    offsets_df = (
        sliced_df.groupBy(*group_cols, "slice")
        .agg(expr("count(*) AS size"), expr("min(serial) AS first_serial"))
        .selectExpr(
            *group_cols, "slice", f"{preceding_count} + 1 - first_serial AS shift"
        )
    )
    joined_df = sliced_df.join(
        broadcast_if_small(checkpoint(offsets_df)), [*group_cols, "slice"]
    )
    return extend(joined_df, position="serial + shift").drop("slice", "serial", "shift")


def rank_rows(
    df: DataFrame, group_cols: Sequence[str], value: str, row_key: str
) -> DataFrame:
    """Append `rank` by ascending `value` within each group; ties share a rank and leave gaps.

    `row_key` is unique within a group, which distributes even a large tie across many tasks.
    """
    numbered_df = number_slices(
        sorted_slices(df, [*group_cols, value, row_key]), group_cols
    )
    return with_group_totals(
        numbered_df, [*group_cols, value], "min", rank="position"
    ).drop("position")


def top_ranked(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Append `rank` within each group and keep rows with `rank <= limit`, including ties.

    Each group is salted into buckets, and only the top rows of each bucket are ranked together in
    one task. Spark applies the same limit within every task before both shuffles.
    """

    def filter_by_rank(candidates_df: DataFrame, *keys: str) -> DataFrame:
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
        return extend(candidates_df, rank=rank_expr).where(f"rank <= {literal(limit)}")

    salted_df = extend(df, _heat=f"pmod(xxhash64(*), {_NUM_BUCKETS})")
    return filter_by_rank(
        filter_by_rank(salted_df, *group_cols, "_heat").drop("_heat", "rank"),
        *group_cols,
    )
