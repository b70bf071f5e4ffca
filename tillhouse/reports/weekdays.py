"""Sales reports by day of the week, including year-over-year comparisons."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    Measure,
    literal,
    matching,
    money,
    months_from,
    ratio,
    rounded_ratio,
    same_week_as,
)
from tillhouse.model import CATALOG, STORE, WEB
from tillhouse.operators import lookup, project, summarize
from tillhouse.sources import Mart, Source

_WEEKDAYS = {
    name[:3].lower(): name
    for name in (
        "Sunday",
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
    )
}
# Computing the weekday index in the date dimension avoids seven string comparisons per fact row.
_WEEKDAY = (
    f"array_position(array({', '.join(map(literal, _WEEKDAYS.values()))}), d_day_name)"
)


def store_weekday_sales(
    spark: SparkSession, source: Source, *, year: int = 1998, gmt_offset: float = -5
) -> DataFrame:
    """Pivot annual sales by weekday for each store in a time zone."""
    mart = Mart(spark, source)
    store_cols = ("s_store_name", "s_store_id")
    return summarize(
        lookup(mart.sales(STORE), mart.days(f"{_WEEKDAY} AS weekday", d_year=year)),
        mart.stores(*store_cols, s_gmt_offset=gmt_offset),
        by=store_cols,
        **_weekday_measures("sales_price", "sales"),
    )


def weekday_sales_year_ratio(
    spark: SparkSession, source: Source, *, year: int = 2001, weeks_apart: int = 53
) -> DataFrame:
    """Divide a year's web and catalog sales by the next year's, per week and weekday."""
    mart = Mart(spark, source)

    def sum_by_week(suffix: str, sales_year: int, offset: int) -> DataFrame:
        lines = _filter_sales_by_weeks(
            mart, mart.sales(WEB, CATALOG), matching(d_year=sales_year), offset
        )
        return summarize(
            lines, by=["week"], **_weekday_measures("ext_sales_price", suffix)
        )

    joined = sum_by_week("earlier", year, 0).join(
        sum_by_week("later", year + 1, weeks_apart), "week"
    )
    return project(joined, "week AS d_week_seq", **_weekday_ratios(rounded_ratio))


def store_weekday_year_ratio(
    spark: SparkSession, source: Source, *, month_seq: int = 1185, weeks_apart: int = 52
) -> DataFrame:
    """Divide twelve months of sales by the next year's, per store, week and weekday.

    Each store is compared with every version of its dimension record with sales in the later week.
    """
    mart = Mart(spark, source)

    def sum_by_week(
        suffix: str, first_month: int, offset: int, *columns: str
    ) -> DataFrame:
        lines = _filter_sales_by_weeks(
            mart, mart.sales(STORE), months_from(first_month), offset
        )
        sums = summarize(
            lines, by=["store_sk", "week"], **_weekday_measures("sales_price", suffix)
        )
        return lookup(sums, mart.stores("s_store_id", *columns))

    base_year = sum_by_week("earlier", month_seq, 0, "s_store_name")
    next_year = sum_by_week("later", month_seq + 12, weeks_apart)
    next_year_renamed = next_year.withColumnRenamed("store_sk", "later_store_sk")
    joined = base_year.join(next_year_renamed, ["s_store_id", "week"])
    keys = ("store_sk", "later_store_sk", "week AS d_week_seq")
    return project(
        joined, *keys, "s_store_id", "s_store_name", **_weekday_ratios(ratio)
    )


def _filter_sales_by_weeks(
    mart: Mart, sales: DataFrame, period: str, offset: int
) -> DataFrame:
    """Filter sales to weeks overlapping `period`, adding `weekday` and `week` (minus `offset`)."""
    week = f"d_week_seq - {literal(offset)} AS week"
    return lookup(
        sales, mart.days(week, f"{_WEEKDAY} AS weekday", where=same_week_as(period))
    )


def _weekday_measures(amount_col: str, suffix: str) -> dict[str, Measure]:
    return {
        f"{day}_{suffix}": money(amount_col).where(matching(weekday=day_num))
        for day_num, day in enumerate(_WEEKDAYS, 1)
    }


def _weekday_ratios(ratio_fn: Callable[[str, str], str]) -> dict[str, str]:
    return {
        f"{day}_ratio": ratio_fn(f"{day}_earlier", f"{day}_later") for day in _WEEKDAYS
    }
