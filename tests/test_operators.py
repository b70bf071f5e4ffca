"""Test operators against brute force on data with nulls, duplicates and a hot key (1/3 of rows)."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, physical_plan
from tillhouse import operators as op
from tillhouse.functions import count, highest, mean, total
from tillhouse.operators.broadcasting import (
    get_broadcast_threshold,
    estimate_size_bytes,
)
from tillhouse.sources import Mart

_random = random.Random(3)
ROWS = [
    (
        n,
        0 if n % 3 == 0 else _random.choice([1, 2, 3, 4, None]),
        _random.choice([*range(9), None]),
    )
    for n in range(240)
]
COLORS = {0: "red", 1: "red", 2: "blue", 3: None}


def facts(spark: SparkSession) -> DataFrame:
    return op.literal_rows(
        spark, {"n": "int", "k": "int", "v": "int"}, ROWS
    ).repartition(4)


def colors(spark: SparkSession) -> op.Dimension:
    df = op.literal_rows(spark, {"k": "int", "color": "string"}, COLORS.items())
    return op.Dimension.of(df, "k")


def non_null_values(rows: list[tuple]) -> list[int]:
    return [value for _, _, value in rows if value is not None]


def test_summarize_is_the_same_with_and_without_broadcast(
    any_spark: SparkSession,
) -> None:
    expected = []
    for color in set(COLORS.values()):
        rows = [row for row in ROWS if row[1] in COLORS and COLORS[row[1]] == color]
        values = non_null_values(rows)
        expected.append((color, len(rows), sum(values) / len(values), max(values)))
    measures = {"size": count(), "mean": mean("v"), "top": highest("v")}
    summary_df = op.summarize(
        facts(any_spark), colors(any_spark), by=["color"], **measures
    )
    assert_same_rows(summary_df.collect(), expected)


def test_facts_are_preaggregated_before_shuffle_join(
    shuffling_spark: SparkSession,
) -> None:
    spark = shuffling_spark
    plan = physical_plan(
        op.summarize(facts(spark), colors(spark), by=["color"], v=total("v"))
    )
    assert "HashAggregate(keys=[k#" in plan.partition("SortMergeJoin")[2]


def test_skew_join_splits_hot_key_with_two_large_dimensions(
    spark: SparkSession,
) -> None:
    session = spark.newSession()
    for setting, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }.items():
        session.conf.set(setting, value)
    skewed_df = op.project(
        session.range(90_000, numPartitions=8),
        a="if(id % 3 = 0, 0, id)",
        b="id",
        v="double(xxhash64(id))",
    )
    dimensions = (op.Dimension.of(session.range(90_000).toDF(key), key) for key in "ab")
    summary_df = op.summarize(skewed_df, *dimensions, size=count(), v=total("v"))
    assert summary_df.collect()[0].size == 90_000
    assert "skew=true" in physical_plan(summary_df)


CHECKED_JOINS = {
    "lookup": lambda left, right: op.lookup(left, op.Dimension.of(right, "k")),
    "optional": lambda left, right: op.lookup(
        left, op.Dimension.of(right, "k").optional()
    ),
    "if_small": lambda left, right: left.join(op.broadcast_if_small(right), "k"),
    "groups": lambda left, right: op.in_groups_of(left, right, "k"),
    "returns": lambda left, right: op.pair_with_returns(left, right, on=["k"]),
}


@pytest.mark.parametrize(
    ("name", "join"), CHECKED_JOINS.items(), ids=list(CHECKED_JOINS)
)
def test_large_rows_in_small_files_are_not_broadcast(
    spark: SparkSession, tmp_path: Path, name: str, join: Callable[..., DataFrame]
) -> None:
    session = spark.newSession()
    path = str(tmp_path / "keys")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    df = op.project(session.range(20_000), "id", k="lpad(id, 400, '0')")
    df.where("id < 5000").select("k").coalesce(1).write.parquet(
        path, compression="zstd"
    )
    keys_df = session.read.parquet(path)
    assert estimate_size_bytes(keys_df) < get_broadcast_threshold(session)
    assert not op.fits_broadcast(keys_df)
    joined_df = join(df, keys_df)
    assert "BroadcastExchange" not in physical_plan(joined_df)
    expected_count = 20_000 if name == "optional" else 5000
    assert sorted(int(row.k) for row in joined_df.collect()) == list(
        range(expected_count)
    )


def test_roll_up_distinguishes_null_keys_from_subtotals(
    any_spark: SparkSession,
) -> None:
    optional_dim = colors(any_spark).optional()
    rollup_df = op.roll_up(
        facts(any_spark), optional_dim, by=["color", "k"], size=count()
    )
    sizes = Counter(
        group
        for _, k, _ in ROWS
        for group in ((0, COLORS.get(k), k), (1, COLORS.get(k), None), (2, None, None))
    )
    assert_same_rows(
        rollup_df.collect(), [(*group, size) for group, size in sizes.items()]
    )


def test_group_totals_include_the_null_group(any_spark: SparkSession) -> None:
    totals_df = op.with_group_totals(facts(any_spark), ["k"], whole="v")
    expected = [
        (*row, sum(non_null_values([r for r in ROWS if r[1] == row[1]])))
        for row in ROWS
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_group_totals_distribute_hot_key_across_partitions(
    shuffling_spark: SparkSession,
) -> None:
    skewed_df = shuffling_spark.range(9000).selectExpr("id", "0 AS k")
    totals_df = op.with_group_totals(skewed_df, ["k"], whole="id")
    partition_sizes_df = op.summarize(
        op.extend(totals_df, task="spark_partition_id()"), by=["task"], n=count()
    )
    assert max(row.n for row in partition_sizes_df.collect()) < 3600


def test_in_groups_of_matches_non_null_keys_without_fanout(
    any_spark: SparkSession,
) -> None:
    df = facts(any_spark)
    matched_df = op.in_groups_of(df, df.where("k IS NULL OR k < 2"), "k").select(
        *df.columns
    )
    assert_same_rows(matched_df.collect(), [row for row in ROWS if row[1] in (0, 1)])


def test_match_within_groups_splits_hot_key_across_partitions(
    any_spark: SparkSession,
) -> None:
    left = facts(any_spark).select("k", "n")
    right = facts(any_spark).select("k", "v")
    matched_df = op.match_within_groups(left, right, ["k"], rows_per_task=500)
    actual = op.extend(matched_df, task="spark_partition_id()").collect()
    expected = [
        (k, n, v) for n, k, _ in ROWS for _, right_key, v in ROWS if k == right_key
    ]
    assert_same_rows(
        [row[:3] for row in actual], [row for row in expected if row[0] is not None]
    )
    assert len({row.task for row in actual if row.k == 0}) >= 3


def test_with_overall_adds_global_aggregates_to_every_row(spark: SparkSession) -> None:
    df = facts(spark)
    result_df = op.with_overall(df, op.summarize(df, size=count(), top=highest("v")))
    assert_same_rows(result_df.collect(), [(*row, len(ROWS), 8) for row in ROWS])


def expected_rank(row: tuple, rows: list[tuple]) -> int:
    return 1 + sum(other[1] == row[1] and other[2] < row[2] for other in rows)


def test_rank_rows_leaves_gaps_after_ties(any_spark: SparkSession) -> None:
    rows = [row for row in ROWS if None not in row]
    ranked_df = op.rank_rows(facts(any_spark).dropna(), ["k"], "v", "n").select(
        "n", "k", "v", "rank"
    )
    assert_same_rows(
        ranked_df.collect(), [(*row, expected_rank(row, rows)) for row in rows]
    )


def test_top_ranked_includes_all_tied_rows(any_spark: SparkSession) -> None:
    rows = [row for row in ROWS if row[2] is not None]
    top_df = op.top_ranked(facts(any_spark).where("v IS NOT NULL"), ["k"], "v", 5)
    expected = [
        (*row, expected_rank(row, rows))
        for row in rows
        if expected_rank(row, rows) <= 5
    ]
    assert_same_rows(top_df.collect(), expected)
    assert "WindowGroupLimit" in physical_plan(top_df)


def test_row_numbers_are_consecutive_across_slices(any_spark: SparkSession) -> None:
    rows = [row for row in ROWS if row[1] is not None]
    sliced_df = op.sorted_slices(facts(any_spark).where("k IS NOT NULL"), ["k", "n"])
    numbered_df = op.number_slices(sliced_df, ["k"]).select("n", "position")
    expected = [
        (n, sum(other[1] == k and other[0] <= n for other in rows)) for n, k, _ in rows
    ]
    assert_same_rows(numbered_df.collect(), expected)


@pytest.mark.parametrize("keep_unreturned", [False, True])
def test_pair_with_returns_weights_duplicates(
    any_spark: SparkSession, keep_unreturned: bool
) -> None:
    key_schema = {"item_sk": "int", "order_number": "int"}
    sales_df = op.literal_rows(
        any_spark, key_schema | {"paid": "int"}, [(1, 1, 5)] * 3 + [(2, 1, None)] * 2
    )
    returns_df = op.literal_rows(
        any_spark, key_schema | {"fee": "int"}, [(1, 1, 7)] * 4 + [(1, 2, 9)]
    )
    paired_df = op.pair_with_returns(
        sales_df,
        returns_df,
        sold=["paid"],
        returned=["fee"],
        keep_unreturned=keep_unreturned,
    )
    weights_df = op.summarize(
        paired_df, by=["item_sk", "paid", "fee", "was_returned"], n=total("pairs")
    )
    expected = [(1, 5, 7, True, 12)] + [(2, None, None, False, 2)] * keep_unreturned
    assert_same_rows(weights_df.collect(), expected)


def test_near_orders_keeps_every_match_and_drops_distant_orders(
    frugal_spark: SparkSession,
) -> None:
    orders_df = op.project(
        frugal_spark.range(2000),
        order_number="id DIV 2 * 1000",
        channel="if(id % 2 = 0, 'a', 'b')",
    )
    keys_df = orders_df.where(
        "channel = 'a' AND order_number BETWEEN 100000 AND 120000"
    )
    filtered_rows = (
        op.near_orders(orders_df, keys_df).select(*orders_df.columns).collect()
    )
    assert set(keys_df.collect()) < set(filtered_rows)
    assert len(filtered_rows) < 70


def test_fits_broadcast_measures_size_when_estimate_is_unreliable(
    spark: SparkSession,
) -> None:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    large_df = session.range(100_000)
    small_df = large_df.where("id < 100")
    assert op.fits_broadcast(small_df)
    assert not op.fits_broadcast(large_df)
    assert not op.fits_broadcast(
        small_df.selectExpr("repeat('x', int(id) * 10) AS text")
    )


def test_small_file_with_large_decoded_size_is_not_broadcast(
    spark: SparkSession, tiny_tables: Path, tmp_path: Path
) -> None:
    descriptions = pa.DictionaryArray.from_arrays(
        pa.repeat(0, 1_100_000), ["word " * 400]
    )
    items = pa.table(
        {"i_item_sk": range(len(descriptions)), "i_item_desc": descriptions}
    )
    pq.write_table(items, tmp_path / "item.parquet", store_schema=False)
    assert (tmp_path / "item.parquet").stat().st_size < 10**7
    assert not Mart(spark, tmp_path).items("i_item_desc").small
    assert Mart(spark, tmp_path).items().small
    assert Mart(spark, tiny_tables).stores("s_store_name").small


def test_sift_keeps_all_matches_with_few_false_positives(
    shuffling_spark: SparkSession,
) -> None:
    df = op.project(shuffling_spark.range(200_000), a="id DIV 7", b="string(id % 7)")
    keys_df = op.project(df.where("a % 5 = 0"), "b", a="int(a)")
    filtered_df = op.sift(df, keys_df, ["a", "b"])
    row_count, match_count = filtered_df.selectExpr(
        "count(*)", "count_if(a % 5 = 0)"
    ).first()
    assert keys_df.count() == match_count > 0.95 * row_count
    assert op.sift(df, keys_df.limit(0), ["a", "b"]).isEmpty()


def test_prefilter_applies_only_within_broadcast_threshold(
    spark: SparkSession, shuffling_spark: SparkSession
) -> None:
    def count_remaining_rows(session: SparkSession) -> int:
        return op.prefilter(session.range(10), session.range(3), ["id"]).count()

    assert (count_remaining_rows(spark), count_remaining_rows(shuffling_spark)) == (
        3,
        10,
    )


@pytest.mark.parametrize(
    ("days", "joins"),
    [
        ("id % 70 = 0", False),
        ("id < 0", False),
        ("id > 5", False),
        ("id % 2 = 0", True),
    ],
)
def test_period_uses_join_only_when_not_expressible_as_filter(
    spark: SparkSession, days: str, joins: bool
) -> None:
    calendar_df = spark.range(2000)
    result_df = op.lookup(
        spark.range(-5, 2020), op.Period.of(calendar_df.where(days), "id")
    )
    assert ("Join" in physical_plan(result_df)) == joins
    assert_same_rows(result_df.collect(), calendar_df.where(days).collect())
