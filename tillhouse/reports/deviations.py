"""Reports on monthly and quarterly sales that deviate from their mean.

Window functions run over period totals, so each window partition has at most one row per month or
quarter, regardless of the number of underlying line items.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    all_of,
    any_of,
    compare,
    filled,
    matching,
    money,
    months_from,
    quotient_key,
    ratio,
)
from tillhouse.model import CATALOG, STORE
from tillhouse.operators import Dimension, extend, project, summarize, top
from tillhouse.sources import Mart, Source

ItemFilter = Mapping[str, Sequence[str]]

# Default item filters for the reports. An item matches a filter if it has one of the listed
# values in each column.
BRAND_FILTERS = (
    {
        "i_category": ("Books", "Children", "Electronics"),
        "i_class": ("personal", "portable", "reference", "self-help"),
        "i_brand": (
            "scholaramalgamalg #14",
            "scholaramalgamalg #7",
            "scholaramalgamalg #9",
            "exportiunivamalg #9",
        ),
    },
    {
        "i_category": ("Women", "Music", "Men"),
        "i_class": ("accessories", "classical", "fragrances", "pants"),
        "i_brand": (
            "amalgimporto #1",
            "edu packscholar #1",
            "exportiimporto #1",
            "importoamalg #1",
        ),
    },
)
CLASS_FILTERS = (
    {
        "i_category": ("Home", "Books", "Electronics"),
        "i_class": ("wallpaper", "parenting", "musical"),
    },
    {
        "i_category": ("Shoes", "Jewelry", "Men"),
        "i_class": ("womens", "birdal", "pants"),
    },
)

_MEAN = ratio("series_total", "periods")
_SCALED_DEVIATION = "sum_sales * periods - series_total"


def store_brand_month_dips(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2000,
    tolerance: float = 0.1,
    limit: int = 100,
) -> DataFrame:
    """Return brands' worst months at a store vs. their yearly mean, with adjacent months."""
    mart = Mart(spark, source)
    stores = mart.stores("s_store_name", "s_company_name")
    return _monthly_brand_outliers(mart, STORE, stores, year, tolerance, limit)


def call_center_brand_month_dips(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2000,
    tolerance: float = 0.1,
    limit: int = 100,
) -> DataFrame:
    """Return brands' worst months at a call center vs. their yearly mean, with adjacent months."""
    mart = Mart(spark, source)
    return _monthly_brand_outliers(
        mart, CATALOG, mart.call_centers("cc_name"), year, tolerance, limit
    )


def class_month_dips(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2000,
    ranges: Sequence[ItemFilter] = CLASS_FILTERS,
    tolerance: float = 0.1,
    limit: int = 100,
) -> DataFrame:
    """Return the months in which a class's sales fell furthest below the brand and store mean."""
    mart = Mart(spark, source)
    item_cols = ("i_category", "i_class", "i_brand")
    store_cols = ("s_store_name", "s_company_name")
    monthly_sales = summarize(
        mart.sales(STORE),
        mart.days("d_moy", d_year=year),
        mart.stores(*store_cols),
        mart.items(*item_cols, where=_build_item_predicate(ranges)),
        by=[*item_cols, *store_cols, "d_moy"],
        sum_sales=money("sales_price"),
    )
    outliers = _filter_deviations(
        monthly_sales, ["i_category", "i_brand", *store_cols], tolerance
    )
    sort_cols = ("by_gap", "s_store_name", *item_cols, "s_company_name", "d_moy")
    return project(
        top(outliers, limit, *sort_cols),
        *monthly_sales.columns,
        avg_monthly_sales=_MEAN,
    )


def maker_quarter_deviation(
    spark: SparkSession,
    source: Source,
    *,
    month_seq: int = 1212,
    ranges: Sequence[ItemFilter] = BRAND_FILTERS,
    tolerance: float = 0.1,
    limit: int = 100,
) -> DataFrame:
    """Return quarterly store sales outliers per manufacturer, lowest mean sales first."""
    quarterly_sales = _period_sales(
        Mart(spark, source), "i_manufact_id", "d_qoy", month_seq, ranges
    )
    outliers = _filter_deviations(quarterly_sales, ["i_manufact_id"], tolerance)
    sort_cols = ("by_mean", "sum_sales", "i_manufact_id", "d_qoy")
    return project(
        top(outliers, limit, *sort_cols),
        *quarterly_sales.columns,
        avg_quarterly_sales=_MEAN,
    )


def manager_month_deviation(
    spark: SparkSession,
    source: Source,
    *,
    month_seq: int = 1212,
    ranges: Sequence[ItemFilter] = BRAND_FILTERS,
    tolerance: float = 0.1,
) -> DataFrame:
    """Return the months in which store sales of a manager's items deviate from their mean."""
    monthly_sales = _period_sales(
        Mart(spark, source), "i_manager_id", "d_moy", month_seq, ranges
    )
    outliers = _filter_deviations(monthly_sales, ["i_manager_id"], tolerance)
    return project(outliers, *monthly_sales.columns, avg_monthly_sales=_MEAN)


def _build_item_predicate(ranges: Sequence[ItemFilter]) -> str:
    return any_of(*(matching(**item_filter) for item_filter in ranges))


def _period_sales(
    mart: Mart,
    item_col: str,
    period_col: str,
    month_seq: int,
    ranges: Sequence[ItemFilter],
) -> DataFrame:
    return summarize(
        mart.sales(STORE),
        mart.days(period_col, where=months_from(month_seq)),
        mart.stores(),
        mart.items(item_col, where=_build_item_predicate(ranges)),
        by=[item_col, period_col],
        sum_sales=money("sales_price"),
    )


def _filter_deviations(
    period_totals: DataFrame, partition_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Keep totals whose relative deviation from their group's positive mean exceeds `tolerance`.

    Adds two exact sort keys: `by_mean` for the mean and `by_gap` for the total minus the mean.
    """
    window = f"OVER (PARTITION BY {', '.join(partition_cols)})"
    with_group_totals = extend(
        period_totals,
        series_total=f"sum(sum_sales) {window}",
        periods=f"count(sum_sales) {window}",
    )
    exceeds_tolerance = compare(
        f"abs({_SCALED_DEVIATION})", ">", tolerance, "series_total"
    )
    return extend(
        with_group_totals.where(all_of("series_total > 0", exceeds_tolerance)),
        by_mean=quotient_key("series_total", "periods"),
        by_gap=quotient_key(_SCALED_DEVIATION, "periods"),
    )


def _monthly_brand_outliers(
    mart: Mart,
    channel: str,
    outlets: Dimension,
    year: int,
    tolerance: float,
    limit: int,
) -> DataFrame:
    partition_cols = ["i_category", "i_brand", *outlets.attributes]
    date_filter = any_of(
        matching(d_year=year - 1, d_moy=12),
        matching(d_year=year),
        matching(d_year=year + 1, d_moy=1),
    )
    monthly_sales = summarize(
        mart.sales(channel),
        mart.days("d_year", "d_moy", where=date_filter),
        outlets,
        mart.items("i_category", "i_brand"),
        by=[*partition_cols, "d_year", "d_moy"],
        sum_sales=money("sales_price"),
    ).where(filled(*partition_cols))
    window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY d_year, d_moy)"
    with_adjacent = extend(
        monthly_sales,
        prev_sales=f"lag(sum_sales) {window}",
        next_sales=f"lead(sum_sales) {window}",
        flanked=filled(f"lag(d_year) {window}", f"lead(d_year) {window}"),
    )
    outliers = _filter_deviations(
        with_adjacent.where(matching(d_year=year)), partition_cols, tolerance
    ).where("flanked")
    return top(
        outliers, limit, "by_gap", "next_sales", *partition_cols, "d_moy"
    ).selectExpr(
        *partition_cols,
        "d_moy",
        "d_year",
        f"{_MEAN} AS avg_monthly_sales",
        "sum_sales",
        "prev_sales",
        "next_sales",
    )
