"""Test SQL expressions against exact arithmetic in Python."""

from __future__ import annotations

import math
import statistics
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import SparkSession

from tillhouse import functions as fn
from tillhouse.operators import literal_rows, project, summarize

DECIMAL_PAIR_SCHEMA = {"a": "decimal(38,2)", "b": "decimal(38,2)"}


def test_literals_round_trip(spark: SparkSession) -> None:
    # Synthetic strings that exercise escaping and SQL injection handling.
    strings = [
        "",
        "it's",
        "' OR 1=1 --",
        "back\\slash\\",
        "${spark.app.name}",
        "a\nb",
        "軽 %_",
    ]
    values = [*strings, True, -5, 2**62, Decimal("0.10"), date(1, 1, 1), None]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(fn.literal, values))}").first())
        == values
    )


def test_literal_rejects_unsupported_types() -> None:
    with pytest.raises(TypeError):
        fn.literal(object())


def test_conditions_accept_scalars_lists_and_ranges(spark: SparkSession) -> None:
    conditions = [
        fn.matching(id=3),
        fn.matching(id=[1, 8]),
        fn.matching(id=fn.Between(2, 5)),
        fn.matching(id=[]),
        fn.all_of(),
        fn.all_of(fn.any_of("id = 1", "id = 2"), "id > 1 OR id < 0"),
    ]
    counts = (
        spark.range(10)
        .selectExpr(*(f"count_if({cond})" for cond in conditions))
        .first()
    )
    assert list(counts) == [1, 2, 4, 0, 10, 1]


def test_rounded_ratio_rounds_exact_quotient_half_away_from_zero(
    spark: SparkSession,
) -> None:
    pairs = [
        (1, 8),
        (-1, 8),
        (1, -200),
        (4999999999, 10**12),
        (2, 3),
        (0, 5),
        (1, 0),
        (None, 1),
    ]
    ratios_df = literal_rows(spark, DECIMAL_PAIR_SCHEMA, pairs).selectExpr(
        fn.rounded_ratio("a", "b")
    )
    expected = [*map(Decimal, ["0.13", "-0.13", "-0.01", "0", "0.67", "0"]), None, None]
    assert [ratio for (ratio,) in ratios_df.collect()] == expected


def test_quotient_key_sorts_beyond_double_precision(spark: SparkSession) -> None:
    big = 10**17
    pairs = [
        (big, big + 1),
        (big + 1, big + 2),
        (1, 3),
        (2, 6),
        (-1, 3),
        (1, -4),
        (0, 9),
        (7, 2),
    ]
    pairs += [(big, 1), (big - 1, 1), (-big, 3), (1, 2 * 10**12), (-1, 2 * 10**12)]
    pairs += [
        (50_000 + delta_a, big + delta_b)
        for delta_a in (-1, 0, 1)
        for delta_b in (-1, 0, 1)
    ]
    keys = (
        literal_rows(spark, DECIMAL_PAIR_SCHEMA, pairs)
        .selectExpr(fn.quotient_key("a", "b"))
        .collect()
    )
    keyed_quotients = [
        (key, Fraction(*pair)) for (key,), pair in zip(keys, pairs, strict=True)
    ]
    for key, quotient in keyed_quotients:
        for other_key, other_quotient in keyed_quotients:
            assert (key < other_key) == (quotient < other_quotient)


def test_quotient_key_is_null_for_zero_divisor_or_null_operand(
    spark: SparkSession,
) -> None:
    df = literal_rows(spark, DECIMAL_PAIR_SCHEMA, [(1, 0), (None, 1), (1, None)])
    assert df.where(fn.filled(fn.quotient_key("a", "b"))).isEmpty()


def test_compare_is_exact_at_the_boundary(spark: SparkSession) -> None:
    df = literal_rows(spark, DECIMAL_PAIR_SCHEMA, [(Decimal("0.33"), Decimal("0.30"))])
    conditions = (
        fn.compare("a", operator, 1.1, "b") for operator in ("<", "<=", ">=", ">")
    )
    assert list(df.selectExpr(*conditions).first()) == [False, True, True, False]


@pytest.mark.parametrize(
    "values", [[1, 5, 9, 2], [2**31 - 1, 2**31 - 2, 2**31 - 1], [-4, 9]]
)
def test_moments_yield_mean_and_sample_stddev(
    spark: SparkSession, values: list[int]
) -> None:
    df = literal_rows(spark, {"x": "int"}, [(value,) for value in [*values, None]])
    moments_df = summarize(df, m=fn.moments("x"))
    mean, stddev = project(moments_df, fn.average("m"), fn.stddev("m")).first()
    assert math.isclose(mean, statistics.mean(values))
    assert math.isclose(stddev, statistics.stdev(values))


def test_delay_buckets_have_inclusive_upper_bounds(spark: SparkSession) -> None:
    delays = [(delay,) for delay in (-3, 30, 31, 60, 61, 90, 91, 120, 121, None)]
    buckets_df = summarize(
        literal_rows(spark, {"d": "int"}, delays), **fn.delay_buckets("d")
    )
    assert list(buckets_df.first()) == [2, 2, 2, 2, 1]


def test_calendar_months_spans_year_boundary(spark: SparkSession) -> None:
    months_df = spark.range(24).selectExpr(
        "1999 + id DIV 12 AS d_year", "id % 12 + 1 AS d_moy"
    )
    actual = months_df.where(fn.calendar_months(1999, 11, 3)).collect()
    assert sorted(actual) == [(1999, 11), (1999, 12), (2000, 1)]


def test_minutes_from_excludes_end_time() -> None:
    assert fn.minutes_from("08:30", 30) == (30600, 32399)
