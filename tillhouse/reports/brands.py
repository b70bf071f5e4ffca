"""Brand and category reports: revenue rankings and year-over-year declines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse.functions import (
    all_of,
    as_money,
    compare,
    filled,
    line_amount,
    literal,
    matching,
    money,
    total,
)
from tillhouse.model import CHANNELS, STORE
from tillhouse.operators import (
    CHANNEL_LINE_KEY,
    lookup,
    narrow,
    near_orders,
    pair_with_returns,
    project,
    summarize,
    top,
)
from tillhouse.sources import HOME, Mart, Source

_BRAND = ("i_brand_id", "i_brand")
_CATEGORY = ("i_category_id", "i_category")


def manufacturer_brand_revenue(
    spark: SparkSession, source: Source, *, manufacturer: int = 436, month: int = 12
) -> DataFrame:
    """Return a manufacturer's store revenue by brand and year for one calendar month."""
    mart = Mart(spark, source)
    return summarize(
        mart.sales(STORE),
        mart.days("d_year", d_moy=month),
        mart.items(*_BRAND, i_manufact_id=manufacturer),
        by=["d_year", *_BRAND],
        revenue=money("ext_sales_price"),
    )


def manager_top_categories(
    spark: SparkSession,
    source: Source,
    *,
    manager: int = 1,
    year: int = 1998,
    month: int = 12,
    limit: int = 100,
) -> DataFrame:
    """Return the top categories by store revenue from a manager's items for one month."""
    ranked = _top_revenue_for_manager(
        Mart(spark, source), _CATEGORY, manager, year, month, limit
    )
    return project(ranked, *_CATEGORY, d_year=literal(year), revenue="revenue")


def manager_top_brands(
    spark: SparkSession,
    source: Source,
    *,
    manager: int = 1,
    year: int = 1998,
    month: int = 12,
    limit: int = 100,
) -> DataFrame:
    """Return a manager's top brands by store revenue for one month, with a year column."""
    ranked = _top_revenue_for_manager(
        Mart(spark, source), _BRAND, manager, year, month, limit
    )
    return project(ranked, *_BRAND, d_year=literal(year), revenue="revenue")


def manager_brand_ranking(
    spark: SparkSession,
    source: Source,
    *,
    manager: int = 36,
    year: int = 2001,
    month: int = 12,
    limit: int = 100,
) -> DataFrame:
    """Return a manager's top brands by store revenue for one month."""
    return _top_revenue_for_manager(
        Mart(spark, source), _BRAND, manager, year, month, limit
    )


def out_of_zip_top_brands(
    spark: SparkSession,
    source: Source,
    *,
    manager: int = 7,
    year: int = 1999,
    month: int = 11,
    limit: int = 100,
) -> DataFrame:
    """Return the top brands by revenue at stores outside the customer's home ZIP code."""
    mart = Mart(spark, source)
    manufacturer_cols = ("i_manufact_id", "i_manufact")
    revenues = summarize(
        mart.sales(STORE),
        mart.days(d_year=year, d_moy=month),
        mart.stores("left(s_zip, 5) AS store_zip"),
        mart.items(*_BRAND, *manufacturer_cols, i_manager_id=manager),
        mart.customers(HOME),
        mart.homes("left(ca_zip, 5) AS home_zip"),
        by=[*_BRAND, *manufacturer_cols],
        where="home_zip <> store_zip",
        carry=["store_zip"],
        revenue=money("ext_sales_price"),
    )
    return top(
        revenues, limit, desc("revenue"), "i_brand", "i_brand_id", *manufacturer_cols
    )


def declining_brands(
    spark: SparkSession,
    source: Source,
    *,
    category: str = "Sports",
    year: int = 2002,
    below: float = 0.9,
    limit: int = 100,
) -> DataFrame:
    """Return the brands with the largest year-over-year drop in quantity net of returns.

    A brand qualifies if its ratio of current to prior-year quantity is less than `below`. Lines are
    deduplicated across all channels on brand, year, net quantity and net amount.
    """
    mart = Mart(spark, source)
    brand_keys = ("i_brand_id", "i_class_id", "i_category_id", "i_manufact_id")
    items = mart.items(*brand_keys, i_category=category, where=filled(*brand_keys))
    sales = lookup(mart.sales(*CHANNELS), mart.days("d_year", d_year=[year - 1, year]))
    sales_with_returns = pair_with_returns(
        narrow(sales, items),
        narrow(near_orders(mart.returns(*CHANNELS), sales), items),
        on=CHANNEL_LINE_KEY,
        sold=["d_year", "quantity", "ext_sales_price"],
        returned=["return_quantity", "return_amt"],
        keep_unreturned=True,
    )
    net_sales = project(
        lookup(sales_with_returns, items),
        "d_year",
        *brand_keys,
        net_quantity="bigint(quantity) - coalesce(return_quantity, 0)",
        net_amount=line_amount("ext_sales_price - coalesce(return_amt, 0)"),
    )
    is_previous_year = matching(d_year=year - 1)
    is_current_year = matching(d_year=year)
    brand_totals = summarize(
        net_sales.distinct(),
        by=brand_keys,
        prev_quantity=total("net_quantity").where(is_previous_year),
        curr_quantity=total("net_quantity").where(is_current_year),
        prev_amount=total("net_amount").where(is_previous_year),
        curr_amount=total("net_amount").where(is_current_year),
    )
    signed_qty = "if(prev_quantity < 0, -curr_quantity, curr_quantity)"
    declined = all_of(
        "prev_quantity <> 0", compare(signed_qty, "<", below, "abs(prev_quantity)")
    )
    brand_declines = project(
        brand_totals.where(declined),
        *brand_keys,
        "prev_quantity",
        "curr_quantity",
        quantity_diff="curr_quantity - prev_quantity",
        amount_diff=as_money("curr_amount - prev_amount"),
    )
    return top(brand_declines, limit, "quantity_diff", "amount_diff", *brand_keys)


def _top_revenue_for_manager(
    mart: Mart,
    group_cols: Sequence[str],
    manager: int,
    year: int,
    month: int,
    limit: int,
) -> DataFrame:
    revenues = summarize(
        mart.sales(STORE),
        mart.days(d_year=year, d_moy=month),
        mart.items(*group_cols, i_manager_id=manager),
        by=group_cols,
        revenue=money("ext_sales_price"),
    )
    return top(revenues, limit, desc("revenue"), *group_cols)
