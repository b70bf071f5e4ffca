"""Compare rows with their group or a whole table, without shuffling a group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tillhouse.functions import compare, literal
from tillhouse.operators.broadcasting import (
    broadcast_if_small,
    fits_broadcast,
    prevent_broadcast,
)
from tillhouse.operators.frames import extend, project, stack
from tillhouse.storage import checkpoint

NUM_SALT_BUCKETS = 2048

_SALT_EXPR = f"pmod(xxhash64(*), {NUM_SALT_BUCKETS})"


def with_group_totals(
    df: DataFrame, keys: Sequence[str], agg_func: str = "sum", **exprs: str
) -> DataFrame:
    """Append the group sum (or `min`, `max`) of each expression; null keys are grouped too.

    A window would process a whole group in one task. Instead, each group is salted by row hash
    into up to `NUM_SALT_BUCKETS` buckets, whose partial aggregates are combined and joined back
    per bucket. Rows should be distinct, since duplicates hash to the same bucket.
    """
    salted_keys = ["_group", "_salt"]
    salted_df = extend(df, _group=f"struct({', '.join(keys)})", _salt=_SALT_EXPR)
    totals_df = (
        salted_df.groupBy(*salted_keys)
        .agg(
            *(F.expr(f"{agg_func}({expr}) AS _{name}") for name, expr in exprs.items())
        )
        .selectExpr(
            *salted_keys,
            *(
                f"{agg_func}(_{name}) OVER (PARTITION BY _group) AS {name}"
                for name in exprs
            ),
        )
    )
    return salted_df.join(totals_df, salted_keys).drop(*salted_keys)


def against_group_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    operator: str,
    factor: float,
    weight: str = "1",
) -> DataFrame:
    """Keep rows where `value <operator> factor * group mean`, using an exact comparison."""
    non_null_df = df.where(f"{value} IS NOT NULL")
    return (
        with_group_totals(
            non_null_df, keys, group_total=f"{value} * {weight}", group_size=weight
        )
        .where(compare(f"{value} * group_size", operator, factor, "group_total"))
        .drop("group_total", "group_size")
    )


def in_groups_of(df: DataFrame, members_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose non-null `key` appears in `members_df` (a semi join).

    The key may be skewed on both sides. If the keys are too large to broadcast, membership is
    checked once per salt bucket of each group, as in `with_group_totals`.
    """
    keys_df = members_df.select(key)
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), key, "left_semi")
    salted_df = extend(df, _salt=_SALT_EXPR)
    buckets_df = (
        salted_df.select(key, "_salt")
        .distinct()
        .join(prevent_broadcast(keys_df.distinct()), key)
    )
    return salted_df.join(buckets_df, [key, "_salt"]).drop("_salt")


def match_within_groups(
    left: DataFrame, right: DataFrame, keys: list[str], rows_per_task: int = 1_000_000
) -> DataFrame:
    """Join two materialized aggregates many-to-many, for reports that list every matching pair.

    Adaptive execution detects skew from input size, which can be tiny compared with the join
    output. Keys that produce more than `rows_per_task` rows are therefore salted: left rows are
    hashed into buckets, and right rows are replicated to every bucket.
    """
    union_df = stack(
        [project(left, *keys, is_left="TRUE"), project(right, *keys, is_left="FALSE")]
    )
    match_count = "double(count_if(is_left)) * count_if(NOT is_left)"
    num_buckets = F.expr(
        f"least(ceil({match_count} / {literal(rows_per_task)}), {NUM_SALT_BUCKETS}) AS _slices"
    )
    skewed_keys_df = checkpoint(
        union_df.groupBy(*keys).agg(num_buckets).where("_slices > 1")
    )
    if skewed_keys_df.isEmpty():
        return left.join(right, keys)
    bucket_counts_df = broadcast_if_small(skewed_keys_df)
    salted_keys = [*keys, "_slice"]
    salted_df, replicated_df = (
        extend(
            df.join(bucket_counts_df, keys, "left").fillna({"_slices": 1}),
            _slice=salt_expr,
        ).drop("_slices")
        for df, salt_expr in (
            (left, "pmod(xxhash64(*), _slices)"),
            (right, "explode(sequence(0, _slices - 1))"),
        )
    )
    # A broadcast join or partition coalescing would undo the salting.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted_df.repartition(num_partitions, *salted_keys)
        .hint("merge")
        .join(replicated_df, salted_keys)
        .drop("_slice")
    )


def with_overall(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Append the columns of the single-row `summary_df` to every row using a scalar subquery."""
    subquery = summary_df.selectExpr("struct(*)").scalar()
    return df.withColumn("_overall", subquery).selectExpr(
        "* EXCEPT (_overall)", "_overall.*"
    )
