"""Rollups over the product and store hierarchies, ranked within each parent group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    count,
    literal,
    lowest,
    money,
    months_from,
    quotient_key,
    ratio,
    total,
    worth,
)
from tillhouse.model import STORE, WEB
from tillhouse.operators import (
    Dimension,
    extend,
    in_groups_of,
    lookup,
    project,
    roll_up,
    stack,
    summarize,
    top_ranked,
)
from tillhouse.sources import Mart, Source
from tillhouse.storage import checkpoint

_CLASSES = ("i_category", "i_class")
_PRODUCT = (*_CLASSES, "i_brand", "i_product_name")
_MONTH = ("d_year", "d_qoy", "d_moy")


def gross_margin_hierarchy(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2000,
    states: Sequence[str] = ("TN",),
) -> DataFrame:
    """Roll up store gross margin by category and class, ranked lowest first."""
    mart = Mart(spark, source)
    rollup = roll_up(
        mart.sales(STORE),
        mart.days(d_year=year),
        mart.stores(s_state=states),
        mart.items(*_CLASSES),
        by=_CLASSES,
        profit=total("net_profit"),
        revenue=total("ext_sales_price"),
    )
    return project(
        rollup,
        "level",
        *_CLASSES,
        gross_margin=ratio("profit", "revenue"),
        rank_within_parent=_rank_within(
            "i_category", quotient_key("profit", "revenue")
        ),
    )


def web_payment_hierarchy(
    spark: SparkSession, source: Source, *, month_seq: int = 1212
) -> DataFrame:
    """Roll up twelve months of web payments by category and class, ranked highest first."""
    mart = Mart(spark, source)
    rollup = roll_up(
        mart.sales(WEB),
        mart.days(where=months_from(month_seq)),
        mart.items(*_CLASSES),
        by=_CLASSES,
        net_paid=money("net_paid"),
    )
    return extend(
        rollup, rank_within_parent=_rank_within("i_category", "net_paid DESC")
    )


def state_profit_hierarchy(
    spark: SparkSession, source: Source, *, month_seq: int = 1212
) -> DataFrame:
    """Roll up twelve months of store profit by state and county, ranked highest first."""
    mart = Mart(spark, source)
    rollup = roll_up(
        mart.sales(STORE),
        mart.days(where=months_from(month_seq)),
        mart.stores("s_state", "s_county", where="s_state IS NOT NULL"),
        by=["s_state", "s_county"],
        net_profit=money("net_profit"),
    )
    return extend(rollup, rank_within_parent=_rank_within("s_state", "net_profit DESC"))


def top_sales_per_category(
    spark: SparkSession, source: Source, *, month_seq: int = 1212, ranks: int = 100
) -> DataFrame:
    """Return each category's top store sales totals across a product, time and store rollup.

    Grouping by month and store barely reduces the row count, so sales are aggregated by product
    first. Only products that could still rank in their category's top N get the full rollup.
    """
    mart = Mart(spark, source)
    sales = lookup(
        mart.sales(STORE),
        mart.days(*_MONTH, where=months_from(month_seq)),
        mart.stores("s_store_id"),
    )
    items = mart.items(*_PRODUCT)
    detail_cols = (*_MONTH, "s_store_id")
    sales_measure = worth("quantity", "sales_price").or_zero()
    upper_bound = sales_measure.where("(quantity > 0) = (sales_price > 0)")
    product_rollup = checkpoint(
        roll_up(sales, items, by=_PRODUCT, sales=sales_measure, ceiling=upper_bound)
    )
    top_totals = checkpoint(
        top_ranked(product_rollup, ["i_category"], "sales DESC", ranks)
    )
    candidate_items = _top_rank_candidates(
        items.rows, product_rollup, top_totals, ranks
    )
    detail_rollup = roll_up(
        sales, candidate_items, by=[*_PRODUCT, *detail_cols], sales=sales_measure
    )
    candidates = stack(
        [
            detail_rollup.where(f"level < {len(detail_cols)}"),
            project(
                top_totals, *_PRODUCT, "sales", level=f"level + {len(detail_cols)}"
            ),
        ]
    )
    ranked = top_ranked(candidates, ["i_category"], "sales DESC", ranks)
    return ranked.withColumnRenamed("rank", "sales_rank")


def _top_rank_candidates(
    items: DataFrame, product_rollup: DataFrame, top_totals: DataFrame, ranks: int
) -> Dimension:
    """Return the items whose product could have a subtotal in its category's top `ranks`.

    A product's `ceiling`, the sum of its positive line items, is an upper bound on its subtotals.
    """
    cutoffs = summarize(
        top_totals, by=["i_category"], places=count(), last=lowest("sales")
    )
    category_key = "struct(i_category)"
    product_key = f"struct({', '.join(_PRODUCT)})"
    products = project(
        product_rollup.where("level = 0"),
        "ceiling",
        category=category_key,
        product=product_key,
    )
    with_cutoffs = products.join(
        project(cutoffs, "places", "last", category=category_key), "category"
    )
    candidate_products = with_cutoffs.where(
        f"places < {literal(ranks)} OR ceiling >= last"
    ).select("product")
    candidate_items = in_groups_of(
        extend(items, product=product_key), checkpoint(candidate_products), "product"
    )
    return Dimension.of(checkpoint(candidate_items.drop("product")), "item_sk")


def _rank_within(parent_col: str, order_by: str) -> str:
    """Build a rank expression over siblings in a two-level rollup; window partitions are small."""
    return f"rank() OVER (PARTITION BY level, if(level = 0, {parent_col}, NULL) ORDER BY {order_by})"
