"""Inventory reports: stock levels, volatility and shortages."""

from __future__ import annotations

import calendar
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse.functions import (
    Between,
    all_of,
    average,
    compare,
    count,
    days_around,
    days_before,
    days_from,
    literal,
    matching,
    mean,
    mean_key,
    moments,
    months_from,
    same_week_as,
    total,
    variation,
    variation_exceeds,
)
from tillhouse.model import CATALOG, STORE
from tillhouse.operators import (
    lookup,
    narrow,
    prefilter,
    project,
    roll_up,
    summarize,
    top,
)
from tillhouse.sources import Mart, Source
from tillhouse.storage import checkpoint

MODERATE_STOCK = Between(100, 500)


def stock_before_after(
    spark: SparkSession,
    source: Source,
    *,
    change_date: str = "1998-04-08",
    days: int = 30,
    prices: tuple[float, float] = (0.99, 1.49),
    factor: float = 1.5,
) -> DataFrame:
    """Find warehouse items whose stock rose or fell by at most `factor` around a price change."""
    mart = Mart(spark, source)
    dates = mart.days(
        f"{days_before(change_date)} AS early", where=days_around(change_date, days)
    )
    on_hand = total("quantity_on_hand").or_zero()
    stock_totals = summarize(
        lookup(mart.inventory(), dates),
        mart.warehouses("w_warehouse_name"),
        mart.items("i_item_id", i_current_price=Between(*prices)),
        by=["w_warehouse_name", "i_item_id"],
        stock_before=on_hand.where("early"),
        stock_after=on_hand.where("NOT early"),
    )
    return stock_totals.where(
        all_of(
            "stock_before > 0",
            compare("stock_after", "<=", factor, "stock_before"),
            compare("stock_before", "<=", factor, "stock_after"),
        )
    )


def lowest_stock_rollup(
    spark: SparkSession, source: Source, *, month_seq: int = 1212, limit: int = 100
) -> DataFrame:
    """Roll up twelve-month mean stock levels by product and return the lowest `limit` rows."""
    mart = Mart(spark, source)
    product_cols = ("i_product_name", "i_brand", "i_class", "i_category")
    stock_rollup = roll_up(
        mart.inventory(),
        mart.days(where=months_from(month_seq)),
        mart.items(*product_cols),
        by=product_cols,
        avg_on_hand=mean("quantity_on_hand"),
        exact_mean=mean_key("quantity_on_hand"),
    )
    return top(stock_rollup, limit, "exact_mean", *product_cols, "level").drop(
        "exact_mean"
    )


def volatile_stock(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 1998,
    months: tuple[int, int] = (4, 5),
    above: float = 1,
    very_above: float = 1.5,
) -> DataFrame:
    """Find warehouse items whose stock has a coefficient of variation over `above` in both months.

    `very_volatile` flags items that exceed `very_above` in the first month.
    """
    mart = Mart(spark, source)
    month_names = [calendar.Month(month).name.lower() for month in months]
    stock_stats = summarize(
        lookup(mart.inventory(), mart.days("d_moy", d_year=year, d_moy=months)),
        by=["warehouse_sk", "item_sk"],
        **{
            name: moments("quantity_on_hand").where(matching(d_moy=month))
            for name, month in zip(month_names, months, strict=True)
        },
    )
    volatile = stock_stats.where(
        all_of(*(variation_exceeds(name, above) for name in month_names))
    )
    stat_exprs = {}
    for name in month_names:
        stat_exprs |= {f"{name}_mean": average(name), f"{name}_cov": variation(name)}
    return project(
        lookup(volatile, mart.warehouses(), mart.items()),
        "warehouse_sk AS inv_warehouse_sk",
        "item_sk AS inv_item_sk",
        **stat_exprs,
        very_volatile=variation_exceeds(month_names[0], very_above),
    )


def stocked_catalog_items(
    spark: SparkSession,
    source: Source,
    *,
    manufacturers: Sequence[int] = (678, 964, 918, 849),
    prices: tuple[float, float] = (22, 52),
    start: str = "2001-06-02",
    days: int = 60,
) -> DataFrame:
    """Find items from `manufacturers` with moderate stock in a period and any catalog sales."""
    return _stocked_items(
        Mart(spark, source), CATALOG, manufacturers, prices, start, days
    )


def stocked_store_items(
    spark: SparkSession,
    source: Source,
    *,
    manufacturers: Sequence[int] = (437, 129, 727, 663),
    prices: tuple[float, float] = (30, 60),
    start: str = "2002-05-30",
    days: int = 60,
) -> DataFrame:
    """Find items from `manufacturers` with moderate stock in a period and any store sales."""
    return _stocked_items(
        Mart(spark, source), STORE, manufacturers, prices, start, days
    )


def short_stock_orders(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2001,
    marital_status: str = "M",
    buy_potential: str = "1001-5000",
    late_after_days: int = 5,
    limit: int = 100,
) -> DataFrame:
    """Find the items, warehouses and weeks with the most late catalog line items exceeding stock.

    Demand and stock are pre-aggregated by quantity to limit join fan-out for best-selling items.
    """
    mart = Mart(spark, source)
    lines = lookup(
        mart.sales(CATALOG),
        mart.households(hd_buy_potential=buy_potential),
        mart.demographics(cd_marital_status=marital_status),
        mart.days("d_week_seq", "d_date AS sold_on", d_year=year),
        mart.calendar("d_date AS shipped_on").via("ship_date_sk"),
        mart.promotions("TRUE AS promoted").optional(),
    )
    join_keys = ["item_sk", "d_week_seq"]
    demand = checkpoint(
        summarize(
            lines.where(f"datediff(shipped_on, sold_on) > {literal(late_after_days)}"),
            by=[*join_keys, "quantity"],
            lines=count(),
            promoted=count().where("promoted"),
        )
    )
    weeks = mart.days("d_week_seq", where=same_week_as(matching(d_year=year)))
    stock = summarize(
        prefilter(lookup(mart.inventory(), weeks), demand, join_keys),
        mart.warehouses("w_warehouse_name"),
        by=[*join_keys, "w_warehouse_name", "quantity_on_hand"],
        counts=count(),
    )
    group_keys = ["i_item_desc", "w_warehouse_name", "d_week_seq"]
    shortages = summarize(
        demand.join(stock, join_keys).where("quantity_on_hand < quantity"),
        mart.items("i_item_desc"),
        by=group_keys,
        weight="counts",
        no_promo=total("lines - promoted"),
        promo=total("promoted"),
        total_count=total("lines"),
    )
    return top(shortages, limit, desc("total_count"), *group_keys)


def _stocked_items(
    mart: Mart,
    channel: str,
    manufacturers: Sequence[int],
    prices: tuple[float, float],
    start: str,
    days: int,
) -> DataFrame:
    item_cols = ("i_item_id", "i_item_desc", "i_current_price")
    items = mart.items(
        *item_cols, i_manufact_id=manufacturers, i_current_price=Between(*prices)
    )
    stock = lookup(mart.inventory(), mart.days(where=days_from(start, days)))
    stocked_keys, sold_keys = (
        narrow(facts, items).select("item_sk").distinct()
        for facts in (
            stock.where(matching(quantity_on_hand=MODERATE_STOCK)),
            mart.sales(channel),
        )
    )
    return (
        lookup(stocked_keys.join(sold_keys, "item_sk"), items)
        .select(*item_cols)
        .distinct()
    )
