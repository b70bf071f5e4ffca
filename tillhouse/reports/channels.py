"""Cross-channel reports: overlap and comparisons of store, catalog and web sales."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tillhouse.functions import (
    Between,
    all_of,
    any_of,
    as_date,
    as_money,
    compare,
    count,
    filled,
    literal,
    matching,
    money,
    months_from,
    occurs,
    presence,
    ratio,
    rounded_ratio,
    same_week_as,
    total,
    worth,
)
from tillhouse.model import CATALOG, CHANNELS, STORE, WEB
from tillhouse.operators import (
    CHANNEL_LINE_KEY,
    extend,
    lookup,
    near_orders,
    pair_with_returns,
    project,
    roll_up,
    stack,
    summarize,
    with_overall,
)
from tillhouse.sources import Mart, Source
from tillhouse.sources.mart import neutral_name
from tillhouse.storage import checkpoint

_BRAND_IDS = ("i_brand_id", "i_class_id", "i_category_id")


def channel_category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return line count and revenue by channel, year and category."""
    mart = Mart(spark, source)
    sales = stack(
        lookup(mart.sales(channel), mart.calendar("d_year")) for channel in CHANNELS
    )
    return summarize(
        sales,
        mart.items("i_category"),
        by=["channel", "d_year", "i_category"],
        line_count=count(),
        revenue=money("ext_sales_price"),
    )


def all_channel_customer_days(
    spark: SparkSession, source: Source, *, month_seq: int = 1212
) -> DataFrame:
    """Count (customer name, date) pairs with purchases in all three channels over 12 months."""
    pairs = _customer_purchase_dates(Mart(spark, source), month_seq)
    return summarize(
        pairs, customer_days=count().where("in_store AND in_catalog AND in_web")
    )


def store_only_customer_days(
    spark: SparkSession, source: Source, *, month_seq: int = 1212
) -> DataFrame:
    """Count (customer name, date) pairs with only store purchases over 12 months."""
    pairs = _customer_purchase_dates(Mart(spark, source), month_seq)
    return summarize(
        pairs, customer_days=count().where("NOT in_catalog AND NOT in_web")
    )


def store_catalog_overlap(
    spark: SparkSession, source: Source, *, month_seq: int = 1212
) -> DataFrame:
    """Count (customer, item) pairs over 12 months that are store-only, catalog-only or in both."""
    mart = Mart(spark, source)
    pairs = summarize(
        mart.sales(STORE, CATALOG).where("customer_sk IS NOT NULL"),
        mart.days(where=months_from(month_seq)),
        by=["customer_sk", "item_sk"],
        **presence(STORE, CATALOG),
    )
    return summarize(
        pairs,
        store_only=count().where("NOT in_catalog"),
        catalog_only=count().where("NOT in_store"),
        store_and_catalog=count().where("in_store AND in_catalog"),
    )


def store_loyalty_ratio(
    spark: SparkSession, source: Source, *, year: int = 2000
) -> DataFrame:
    """Compare store and other-channel purchases per customer and item, excluding returned lines."""
    mart = Mart(spark, source)
    measures = {
        "quantity": total("quantity"),
        "wholesale_cost": money("wholesale_cost"),
        "sales_price": money("sales_price"),
    }
    sales = lookup(mart.sales(*CHANNELS), mart.days(d_year=year))
    sales_with_returns = pair_with_returns(
        sales.where("customer_sk IS NOT NULL"),
        near_orders(mart.returns(*CHANNELS), sales),
        on=CHANNEL_LINE_KEY,
        sold=["customer_sk", *measures],
        keep_unreturned=True,
    )
    in_store = matching(channel=STORE)
    aggregates = {
        f"store_{name}": measure.where(in_store) for name, measure in measures.items()
    }
    for name, measure in measures.items():
        aggregates[f"other_{name}"] = measure.where(f"NOT {in_store}").or_zero()
    unreturned_totals = summarize(
        sales_with_returns.where("NOT was_returned"),
        by=["item_sk", "customer_sk"],
        weight="pairs",
        in_store=occurs(in_store),
        web_quantity=total("quantity").where(matching(channel=WEB)).or_zero(),
        **aggregates,
    )
    in_other_channel = "web_quantity > 0 OR other_quantity - web_quantity > 0"
    return unreturned_totals.where(all_of("in_store", in_other_channel)).selectExpr(
        "item_sk AS ss_item_sk",
        "customer_sk AS ss_customer_sk",
        f"{literal(year)} AS d_year",
        f"{rounded_ratio('store_quantity', 'other_quantity')} AS ratio",
        *aggregates,
    )


def web_overtakes_store(
    spark: SparkSession, source: Source, *, month_seq: int = 1212
) -> DataFrame:
    """Return the dates on which an item's cumulative web sales exceed its cumulative store sales.

    Sales are pre-aggregated by day, so each window partition holds at most a year of daily rows,
    even for high-volume items.
    """
    mart = Mart(spark, source)
    channels = (WEB, STORE)
    daily = summarize(
        mart.sales(*channels),
        mart.days("d_date", where=all_of(months_from(month_seq), "d_date IS NOT NULL")),
        by=["item_sk", "d_date"],
        **{
            name: total("sales_price").where(matching(channel=name))
            for name in channels
        },
        **presence(*channels),
    )
    window = "OVER (PARTITION BY item_sk ORDER BY d_date ROWS UNBOUNDED PRECEDING)"
    sums = {
        f"{name}_running": f"if(in_{name}, sum({name}) {window}, NULL)"
        for name in channels
    }
    maxima = {
        f"{name}_cumulative": f"max({name}_running) {window}" for name in channels
    }
    result = extend(extend(daily, **sums), **maxima).where(
        "web_cumulative > store_cumulative"
    )
    return project(
        result, "item_sk", "d_date", **{name: as_money(name) for name in sums | maxima}
    )


def evenly_selling_items(
    spark: SparkSession,
    source: Source,
    *,
    day: str = "1998-02-19",
    tolerance: float = 0.1,
) -> DataFrame:
    """Return items whose channel revenues for the week of `day` all agree within `tolerance`."""
    mart = Mart(spark, source)
    revenues = {
        f"{channel}_revenue": money("ext_sales_price").where(matching(channel=channel))
        for channel in CHANNELS
    }
    items = summarize(
        mart.sales(*CHANNELS),
        mart.days(where=same_week_as(matching(d_date=as_date(day)))),
        mart.items("i_item_id"),
        by=["i_item_id"],
        **revenues,
    )
    rel_tol = Fraction(str(tolerance))
    bounds = (
        all_of(
            compare(left, ">=", 1 - rel_tol, right),
            compare(left, "<=", 1 + rel_tol, right),
        )
        for left, right in permutations(revenues, 2)
    )
    sum_expr, columns = " + ".join(revenues), {}
    for channel, revenue in zip(CHANNELS, revenues, strict=True):
        columns |= {
            revenue: revenue,
            f"{channel}_pct": ratio(f"{revenue} * 100 * 3", sum_expr),
        }
    return project(
        items.where(all_of(*bounds)),
        "i_item_id",
        **columns,
        average=ratio(sum_expr, "3"),
    )


def sales_missing_keys(
    spark: SparkSession,
    source: Source,
    *,
    store_column: str = "ss_addr_sk",
    catalog_column: str = "cs_warehouse_sk",
    web_column: str = "ws_web_page_sk",
) -> DataFrame:
    """Return line count and revenue for sales where the channel's given key column is null."""
    mart = Mart(spark, source)
    key_cols = {STORE: store_column, CATALOG: catalog_column, WEB: web_column}
    null_key_sales = stack(
        extend(mart.sales(channel), column_name=literal(column)).where(
            isnull(neutral_name(column))
        )
        for channel, column in key_cols.items()
    )
    return summarize(
        null_key_sales,
        mart.days("d_year", "d_qoy"),
        mart.items("i_category"),
        by=["channel", "d_year", "d_qoy", "i_category", "column_name"],
        line_count=count(),
        sales=money("ext_sales_price"),
    )


def cross_channel_brand_rollup(
    spark: SparkSession,
    source: Source,
    *,
    years: tuple[int, int] = (1998, 2000),
    month: int = 11,
) -> DataFrame:
    """Roll up one month's sales, with subtotals, for brands sold in every channel.

    `month` refers to the last year of `years`. A brand qualifies in a channel if its sales there
    exceed the average line amount over `years`.
    """
    month_filter = matching(d_year=years[1], d_moy=month)
    brands = _cross_channel_brands(
        Mart(spark, source), years, CHANNELS, month=month_filter
    )
    return roll_up(
        brands,
        by=["channel", *_BRAND_IDS],
        sales=money("month_sales"),
        line_count=total("month_lines"),
    )


def cross_channel_brand_weeks(
    spark: SparkSession,
    source: Source,
    *,
    years: tuple[int, int] = (1998, 2000),
    day: str = "1999-12-16",
) -> DataFrame:
    """Compare store sales for the week of `day` year over year, for brands sold in every channel.

    A brand qualifies if its sales in both weeks exceed the average line amount over `years`.
    """
    anchor_date = as_date(day)
    this_year, last_year = (
        same_week_as(
            matching(d_year=year, d_moy=anchor_date.month, d_dom=anchor_date.day)
        )
        for year in (anchor_date.year, anchor_date.year - 1)
    )
    brands = _cross_channel_brands(
        Mart(spark, source), years, [STORE], ty=this_year, ly=last_year
    )
    return brands.select(*_BRAND_IDS, "ty_sales", "ty_lines", "ly_sales", "ly_lines")


def _customer_purchase_dates(mart: Mart, month_seq: int) -> DataFrame:
    return summarize(
        mart.sales(*CHANNELS),
        mart.days("d_date", where=months_from(month_seq)),
        mart.customers("c_last_name", "c_first_name"),
        by=["c_last_name", "c_first_name", "d_date"],
        **presence(*CHANNELS),
    )


def _cross_channel_brands(
    mart: Mart, years: tuple[int, int], channels: Sequence[str], **periods: str
) -> DataFrame:
    """Return per-channel totals for brands sold in all channels.

    A row qualifies if its sales exceed the average line amount in every period. A single scan of
    the fact tables yields the cross-channel brands, the average line amount and per-period sales.
    """
    date_filters = {"base": matching(d_year=Between(*years)), **periods}
    flags = (
        f"{condition} AS in_{period}" for period, condition in date_filters.items()
    )
    measures = {
        "base_values": count().where(
            all_of("in_base", filled("quantity", "list_price"))
        )
    }
    for period in date_filters:
        measures[f"{period}_sales"] = worth("quantity", "list_price").where(
            f"in_{period}"
        )
        measures[f"{period}_lines"] = count().where(f"in_{period}")
    brands = checkpoint(
        summarize(
            lookup(
                mart.sales(*CHANNELS),
                mart.days(*flags, where=any_of(*date_filters.values())),
            ),
            mart.items(*_BRAND_IDS).optional(),
            by=["channel", *_BRAND_IDS],
            **measures,
        )
    )
    totals = summarize(
        brands, all_sales=total("base_sales"), all_values=total("base_values")
    )
    n_channels = f"count_if(base_lines > 0) OVER (PARTITION BY {', '.join(_BRAND_IDS)})"
    candidates = with_overall(
        extend(brands.dropna(subset=_BRAND_IDS), sold_in=n_channels), totals
    )
    above_average = (f"{period}_sales * all_values > all_sales" for period in periods)
    return candidates.where(
        all_of(matching(sold_in=len(CHANNELS), channel=channels), *above_average)
    )
