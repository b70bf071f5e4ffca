"""Sales traffic reports by time of day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    Between,
    any_of,
    count,
    literal,
    matching,
    minutes_from,
    money,
    ratio,
)
from tillhouse.model import CHANNELS, STORE, WEB
from tillhouse.operators import extend, summarize
from tillhouse.sources import Mart, Source

BREAKFAST = minutes_from("06:00", 180)
DINNER = minutes_from("17:00", 240)

_HALF_HOUR_SECONDS = 1800


def half_hour_traffic(
    spark: SparkSession,
    source: Source,
    *,
    store_name: str = "ese",
    start: str = "08:30",
    half_hours: int = 8,
    dependents: Sequence[int] = (0, 1, 3),
    spare_vehicles: int = 2,
) -> DataFrame:
    """Count store line items in consecutive half-hour buckets, as one row with a column for each.

    Only households with at most `spare_vehicles` more vehicles than dependents are included.
    """
    mart = Mart(spark, source)
    time_range = minutes_from(start, 30 * half_hours)
    buckets = {}
    for lower in range(time_range.low, time_range.high, _HALF_HOUR_SECONDS):
        upper = lower + _HALF_HOUR_SECONDS
        in_bucket = matching(time_sk=Between(lower, upper - 1))
        buckets[f"h{_format_time_label(lower)}_to_{_format_time_label(upper)}"] = (
            count().where(in_bucket)
        )
    vehicle_filter = f"hd_vehicle_count <= hd_dep_count + {literal(spare_vehicles)}"
    return summarize(
        mart.sales(STORE).where(matching(time_sk=time_range)),
        mart.stores(s_store_name=store_name),
        mart.households(hd_dep_count=dependents, where=vehicle_filter),
        **buckets,
    )


def half_hour_count(
    spark: SparkSession,
    source: Source,
    *,
    store_name: str = "ese",
    start: str = "08:30",
    dependents: int = 5,
) -> DataFrame:
    """Count a store's line items in one half-hour bucket for households of a given size."""
    mart = Mart(spark, source)
    return summarize(
        mart.sales(STORE).where(matching(time_sk=minutes_from(start, 30))),
        mart.stores(s_store_name=store_name),
        mart.households(hd_dep_count=dependents),
        line_count=count(),
    )


def web_morning_afternoon_ratio(
    spark: SparkSession,
    source: Source,
    *,
    morning: str = "06:00",
    afternoon: str = "14:00",
    minutes: int = 120,
    dependents: int = 8,
    page_lengths: tuple[int, int] = (5000, 5200),
) -> DataFrame:
    """Compute the AM/PM ratio of web line items, filtered by ship-to household and page length."""
    mart = Mart(spark, source)
    is_am, is_pm = (
        matching(time_sk=minutes_from(time, minutes)) for time in (morning, afternoon)
    )
    counts = summarize(
        mart.sales(WEB).where(any_of(is_am, is_pm)),
        mart.households(hd_dep_count=dependents).via("ship_hdemo_sk"),
        mart.web_pages(wp_char_count=Between(*page_lengths)),
        am_count=count().where(is_am),
        pm_count=count().where(is_pm),
    )
    return extend(counts, am_pm_ratio=ratio("am_count", "pm_count"))


def meal_time_brand_revenue(
    spark: SparkSession,
    source: Source,
    *,
    manager: int = 1,
    year: int = 2000,
    month: int = 12,
) -> DataFrame:
    """Sum a manager's revenue across channels by brand and minute during breakfast and dinner."""
    mart = Mart(spark, source)
    is_meal_time = any_of(matching(time_sk=BREAKFAST), matching(time_sk=DINNER))
    lines = mart.sales(*CHANNELS).where(is_meal_time)
    return summarize(
        extend(
            lines, t_hour="int(time_sk DIV 3600)", t_minute="int(time_sk DIV 60 % 60)"
        ),
        mart.days(d_year=year, d_moy=month),
        mart.items("i_brand_id", "i_brand", i_manager_id=manager),
        by=["i_brand_id", "i_brand", "t_hour", "t_minute"],
        revenue=money("ext_sales_price"),
    )


def _format_time_label(seconds: int) -> str:
    hour, minute = divmod(seconds // 60, 60)
    return f"{hour}_{minute:02}" if minute else str(hour)
