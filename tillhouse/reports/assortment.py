"""Item and product range reports: revenue shares, low sellers and profitability rankings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    Between,
    any_of,
    compare,
    count,
    days_from,
    matching,
    money,
    months_from,
    quotient_key,
    ratio,
    total,
)
from tillhouse.model import CATALOG, CHANNELS, STORE, WEB
from tillhouse.operators import (
    against_group_mean,
    extend,
    in_groups_of,
    lookup,
    match_within_groups,
    project,
    summarize,
    top,
    top_ranked,
    with_group_totals,
    with_overall,
)
from tillhouse.sources import Mart, Source
from tillhouse.storage import checkpoint


class ItemStyle(NamedTuple):
    """An item filter: a category and its allowed colors, units and sizes. All fields must match."""

    i_category: str
    i_color: Sequence[str]
    i_units: Sequence[str]
    i_size: Sequence[str]


# Default style filters for `styled_maker_products`.
STYLES = (
    ItemStyle("Women", ("orchid", "papaya"), ("Pound", "Lb"), ("petite", "medium")),
    ItemStyle(
        "Women", ("burlywood", "navy"), ("Bundle", "Each"), ("N/A", "extra large")
    ),
    ItemStyle("Women", ("salmon", "midnight"), ("Oz", "Box"), ("petite", "medium")),
    ItemStyle("Women", ("snow", "steel"), ("Carton", "Tbl"), ("N/A", "extra large")),
    ItemStyle("Men", ("bisque", "azure"), ("N/A", "Tsp"), ("small", "large")),
    ItemStyle(
        "Men", ("chocolate", "cornflower"), ("Bunch", "Gross"), ("petite", "medium")
    ),
    ItemStyle("Men", ("purple", "gainsboro"), ("Dram", "Unknown"), ("small", "large")),
    ItemStyle("Men", ("metallic", "forest"), ("Gram", "Ounce"), ("petite", "medium")),
)
SHARE_CATEGORIES = ("Jewelry", "Sports", "Books")


def store_class_revenue_share(
    spark: SparkSession,
    source: Source,
    *,
    categories: Sequence[str] = SHARE_CATEGORIES,
    start: str = "2001-01-12",
    days: int = 30,
) -> DataFrame:
    """Return each item's store revenue for a period and its percentage of class revenue."""
    return _class_revenue_share(Mart(spark, source), STORE, categories, start, days)


def catalog_class_revenue_share(
    spark: SparkSession,
    source: Source,
    *,
    categories: Sequence[str] = SHARE_CATEGORIES,
    start: str = "2001-01-12",
    days: int = 30,
) -> DataFrame:
    """Return each item's catalog revenue for a period and its percentage of class revenue."""
    return _class_revenue_share(Mart(spark, source), CATALOG, categories, start, days)


def web_class_revenue_share(
    spark: SparkSession,
    source: Source,
    *,
    categories: Sequence[str] = SHARE_CATEGORIES,
    start: str = "2001-01-12",
    days: int = 30,
) -> DataFrame:
    """Return each item's web revenue for a period and its percentage of class revenue."""
    return _class_revenue_share(Mart(spark, source), WEB, categories, start, days)


def weakest_book_makers(
    spark: SparkSession,
    source: Source,
    *,
    category: str = "Books",
    year: int = 1999,
    month: int = 3,
    gmt_offset: float = -5,
    limit: int = 100,
) -> DataFrame:
    """Return a category's bottom manufacturers by all-item revenue for a month and time zone."""
    mart = Mart(spark, source)
    predicate = matching(i_category=category)
    revenues = _revenue_by_item_attribute(
        mart, "i_manufact_id", predicate, year, month, gmt_offset
    )
    return top(revenues, limit, "total_sales", "i_manufact_id")


def weakest_color_items(
    spark: SparkSession,
    source: Source,
    *,
    colors: Sequence[str] = ("orchid", "chiffon", "lace"),
    year: int = 2000,
    month: int = 1,
    gmt_offset: float = -8,
    limit: int = 100,
) -> DataFrame:
    """Return the lowest-revenue products ever made in `colors`, for a month and time zone."""
    mart = Mart(spark, source)
    predicate = matching(i_color=colors)
    revenues = _revenue_by_item_attribute(
        mart, "i_item_id", predicate, year, month, gmt_offset
    )
    return top(revenues, limit, "total_sales", "i_item_id")


def category_item_revenue(
    spark: SparkSession,
    source: Source,
    *,
    category: str = "Children",
    year: int = 1999,
    month: int = 9,
    gmt_offset: float = -6,
) -> DataFrame:
    """Return the revenue of each product ever listed in `category`, for a month and time zone."""
    mart = Mart(spark, source)
    predicate = matching(i_category=category)
    return _revenue_by_item_attribute(
        mart, "i_item_id", predicate, year, month, gmt_offset
    )


def styled_maker_products(
    spark: SparkSession,
    source: Source,
    *,
    manufacturers: tuple[int, int] = (742, 782),
    styles: Sequence[ItemStyle] = STYLES,
) -> DataFrame:
    """Return product names in a manufacturer ID range whose manufacturer offers any of `styles`."""
    mart = Mart(spark, source)
    style_filter = any_of(
        *(matching(**ItemStyle(*style)._asdict()) for style in styles)
    )
    products = mart.items(
        "i_manufact", "i_product_name", i_manufact_id=Between(*manufacturers)
    )
    matched_manufacturers = mart.items("i_manufact", where=style_filter)
    matched_products = in_groups_of(
        products.rows, matched_manufacturers.rows, "i_manufact"
    )
    return matched_products.select("i_product_name").distinct()


def slow_store_items(
    spark: SparkSession, source: Source, *, month_seq: int = 1212, share: float = 0.1
) -> DataFrame:
    """Return items whose 12-month revenue at a store is at most `share` of that store's mean."""
    mart = Mart(spark, source)
    revenues = summarize(
        # The item lookup implies this filter; applying it here lets means and items share one scan.
        mart.sales(STORE).where("item_sk IS NOT NULL"),
        mart.days(where=months_from(month_seq)),
        by=["store_sk", "item_sk"],
        revenue=money("sales_price"),
    )
    detail_cols = ("i_current_price", "i_wholesale_cost", "i_brand")
    slow_items = lookup(
        against_group_mean(
            revenues.where("store_sk IS NOT NULL"), ["store_sk"], "revenue", "<=", share
        ),
        mart.stores("s_store_name"),
        mart.items("i_item_desc", *detail_cols),
    )
    key_exprs = ("store_sk AS ss_store_sk", "item_sk AS ss_item_sk")
    return slow_items.selectExpr(
        *key_exprs, "s_store_name", "i_item_desc", "revenue", *detail_cols
    )


def best_and_worst_items(
    spark: SparkSession,
    source: Source,
    *,
    store: int = 2,
    floor: float = 0.9,
    ranks: int = 10,
) -> DataFrame:
    """Return a store's least and most profitable items, joined on rank.

    An item qualifies if its mean profit exceeds `floor` times that of the lines with a null
    household key. Tied items share a rank, and each joins to every item of the same rank in the
    opposite ranking.
    """
    mart = Mart(spark, source)
    profit = total("net_profit")
    line_count = count("net_profit")
    item_totals = checkpoint(
        summarize(
            mart.sales(STORE).where(matching(store_sk=store)),
            by=["item_sk"],
            profit=profit,
            lines=line_count,
            anonymous_profit=profit.where("hdemo_sk IS NULL"),
            anonymous_lines=line_count.where("hdemo_sk IS NULL"),
        )
    )
    baseline = summarize(
        item_totals,
        base_profit=total("anonymous_profit"),
        base_lines=total("anonymous_lines"),
    )
    above_floor = compare("profit * base_lines", ">", floor, "base_profit * lines")
    exploded = extend(
        with_overall(item_totals, baseline).where(above_floor),
        direction="explode(array(1, -1))",
    )
    scored = project(
        exploded,
        "item_sk",
        "direction",
        standing=quotient_key("profit * direction", "lines"),
    )
    ranked_items = checkpoint(
        lookup(
            top_ranked(scored, ["direction"], "standing", ranks),
            mart.items("i_product_name"),
        )
    )
    worst_items, best_items = (
        ranked_items.where(matching(direction=direction)).selectExpr(
            "rank AS item_rank",
            f"item_sk AS {prefix}_item_sk",
            f"i_product_name AS {prefix}_product_name",
        )
        for prefix, direction in (("low", 1), ("high", -1))
    )
    return match_within_groups(worst_items, best_items, ["item_rank"]).select(
        "low_item_sk",
        "high_item_sk",
        "item_rank",
        "low_product_name",
        "high_product_name",
    )


def _class_revenue_share(
    mart: Mart, channel: str, categories: Sequence[str], start: str, days: int
) -> DataFrame:
    item_cols = ("i_item_id", "i_item_desc", "i_category", "i_class", "i_current_price")
    revenues = summarize(
        mart.sales(channel),
        mart.days(where=days_from(start, days)),
        mart.items(*item_cols, i_category=categories),
        by=item_cols,
        revenue=money("ext_sales_price"),
    )
    totals = with_group_totals(revenues, ["i_class"], class_revenue="revenue")
    return project(
        totals,
        *item_cols,
        "revenue",
        revenue_pct=ratio("revenue * 100", "class_revenue"),
    )


def _revenue_by_item_attribute(
    mart: Mart, group_key: str, predicate: str, year: int, month: int, gmt_offset: float
) -> DataFrame:
    """Sum revenue across channels by `group_key`, for groups with any item matching `predicate`."""
    matched_items = mart.items(group_key, where=predicate).rows
    items = mart.items(group_key).refine(
        lambda df: in_groups_of(df, matched_items, group_key)
    )
    addresses = mart.addresses(ca_gmt_offset=gmt_offset)
    return summarize(
        mart.sales(*CHANNELS),
        mart.days(d_year=year, d_moy=month),
        *((items, addresses) if items.small else (addresses, items)),
        by=[group_key],
        total_sales=money("ext_sales_price"),
    )
