"""Sales reports by state, county and ZIP code."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    any_of,
    count,
    grew_faster,
    literal,
    matching,
    money,
    ratio,
    satisfies,
    total,
)
from tillhouse.model import CATALOG, STORE, WEB
from tillhouse.operators import (
    against_group_mean,
    broadcast_if_small,
    extend,
    lookup,
    project,
    summarize,
)
from tillhouse.sources import HOME, Mart, Source

# Default ZIP codes for `catalog_sales_by_zip` and `web_sales_by_zip`.
TARGET_ZIPS = (
    "85669",
    "86197",
    "88274",
    "83405",
    "86475",
    "85392",
    "85460",
    "80348",
    "81792",
)

_ZIP = "left(ca_zip, 5)"


def premium_item_states(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2000,
    month: int = 2,
    factor: float = 1.2,
    min_lines: int = 10,
) -> DataFrame:
    """Count store sales of items priced over `factor` times their category mean, by home state."""
    mart = Mart(spark, source)
    item_prices = mart.items(
        "i_category", "i_current_price", where="i_category IS NOT NULL"
    )

    def filter_premium_items(items: DataFrame) -> DataFrame:
        return against_group_mean(items, ["i_category"], "i_current_price", ">", factor)

    state_counts = summarize(
        mart.sales(STORE),
        mart.days(d_year=year, d_moy=month),
        item_prices.refine(filter_premium_items).keys(),
        mart.customers(HOME),
        mart.homes("ca_state"),
        by=["ca_state"],
        line_count=count(),
    )
    return state_counts.where(f"line_count >= {literal(min_lines)}")


def preferred_zip_store_profit(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2002,
    quarter: int = 1,
    preferred_above: int = 10,
    zips: Sequence[str] | None = None,
) -> DataFrame:
    """Sum a quarter's profit for stores near target ZIP codes with many preferred customers.

    Stores are joined on the two-digit ZIP prefix, so profit counts once per matching ZIP code.
    If `zips` is None, the reference list from `Mart.listed_zips` is used.
    """
    mart = Mart(spark, source)
    preferred_zips = summarize(
        mart.customers(HOME, c_preferred_cust_flag="Y").rows,
        mart.homes(f"{_ZIP} AS zip"),
        by=["zip"],
        customers=count(),
    ).where(f"customers > {literal(preferred_above)}")
    if zips is None:
        target_zips = preferred_zips.join(mart.listed_zips(), "zip", "left_semi")
    else:
        target_zips = preferred_zips.where(matching(zip=zips))
    prefix_counts = summarize(
        extend(target_zips, area="left(zip, 2)"), by=["area"], zips=count()
    )
    store_profit = summarize(
        mart.sales(STORE),
        mart.days(d_year=year, d_qoy=quarter),
        mart.stores("s_store_name", "left(s_zip, 2) AS area"),
        by=["s_store_name", "area"],
        profit=total("net_profit"),
    )
    matched_stores = store_profit.join(prefix_counts, "area")
    return summarize(
        matched_stores, by=["s_store_name"], weight="zips", net_profit=money("profit")
    )


def catalog_sales_by_zip(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2000,
    quarter: int = 2,
    zips: Sequence[str] = TARGET_ZIPS,
    states: Sequence[str] = ("CA", "WA", "GA"),
    price_above: float = 500,
) -> DataFrame:
    """Sum catalog sales in `zips`, in `states` or priced over `price_above`, by home ZIP code."""
    mart = Mart(spark, source)
    in_target_region = any_of(satisfies(_ZIP, zips), matching(ca_state=states))
    return summarize(
        extend(mart.sales(CATALOG), dear=f"sales_price > {literal(price_above)}"),
        mart.days(d_year=year, d_qoy=quarter),
        mart.customers(HOME),
        mart.homes("ca_zip", f"{in_target_region} AS watched"),
        by=["ca_zip"],
        where="watched OR dear",
        carry=["dear"],
        sales=money("sales_price"),
    )


def web_sales_by_zip(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2000,
    quarter: int = 2,
    zips: Sequence[str] = TARGET_ZIPS,
    item_keys: Sequence[int] = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29),
) -> DataFrame:
    """Sum web sales that match either `zips` or `item_keys`, by home ZIP code and county.

    Each key in `item_keys` selects every revision of its product.
    """
    mart = Mart(spark, source)
    products = mart.items("i_item_id", i_item_sk=item_keys).rows
    target_item_ids = broadcast_if_small(
        products.selectExpr("i_item_id", "TRUE AS listed").distinct()
    )
    return summarize(
        mart.sales(WEB),
        mart.days(d_year=year, d_qoy=quarter),
        mart.items("i_item_id").refine(
            lambda items: items.join(target_item_ids, "i_item_id", "left")
        ),
        mart.customers(HOME),
        mart.homes("ca_zip", "ca_county", f"{satisfies(_ZIP, zips)} AS watched"),
        by=["ca_zip", "ca_county"],
        where="watched OR listed",
        carry=["listed"],
        sales=money("sales_price"),
    )


def county_web_growth(
    spark: SparkSession, source: Source, *, year: int = 2000
) -> DataFrame:
    """Return counties where web sales grew faster than store sales in both Q2 and Q3."""
    mart = Mart(spark, source)
    channels, quarters = (WEB, STORE), (1, 2, 3)
    county_sales = summarize(
        lookup(mart.sales(*channels), mart.days("d_qoy", d_year=year, d_qoy=quarters)),
        mart.addresses("ca_county", where="ca_county IS NOT NULL"),
        by=["ca_county"],
        **{
            f"{channel}{n}": total("ext_sales_price").where(
                matching(channel=channel, d_qoy=n)
            )
            for channel in channels
            for n in quarters
        },
    )
    growth_ratios = {}
    for prev_quarter, quarter in pairwise(quarters):
        sales_cols = {
            channel: (f"{channel}{prev_quarter}", f"{channel}{quarter}")
            for channel in channels
        }
        county_sales = county_sales.where(
            grew_faster(sales_cols[WEB], sales_cols[STORE])
        )
        for channel, (prev_col, current_col) in sales_cols.items():
            growth_ratios[f"{channel}_q{prev_quarter}_q{quarter}"] = ratio(
                current_col, prev_col
            )
    return project(county_sales, "ca_county", d_year=literal(year), **growth_ratios)
