"""Shipping reports for catalog and web orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    Between,
    count,
    days_from,
    delay_buckets,
    highest,
    literal,
    lowest,
    matching,
    money,
    months_from,
    occurs,
    ratio,
    total,
    worth,
)
from tillhouse.model import CATALOG, WEB
from tillhouse.operators import (
    Dimension,
    extend,
    lookup,
    near_orders,
    prefilter,
    project,
    stack,
    summarize,
)
from tillhouse.sources import Mart, Source
from tillhouse.storage import checkpoint

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def web_shipping_delays(
    spark: SparkSession, source: Source, *, month_seq: int = 1212
) -> DataFrame:
    """Bucket twelve months of web shipping delays per warehouse, ship type and site."""
    mart = Mart(spark, source)
    return _shipping_delays(mart, WEB, mart.web_sites("web_name"), month_seq)


def catalog_shipping_delays(
    spark: SparkSession, source: Source, *, month_seq: int = 1212
) -> DataFrame:
    """Bucket twelve months of catalog shipping delays per warehouse, ship type and call center."""
    mart = Mart(spark, source)
    return _shipping_delays(mart, CATALOG, mart.call_centers("cc_name"), month_seq)


def catalog_split_orders_kept(
    spark: SparkSession,
    source: Source,
    *,
    start: str = "1999-02-01",
    days: int = 60,
    state: str = "IL",
    counties: Sequence[str] = ("Williamson County",),
) -> DataFrame:
    """Aggregate multi-warehouse catalog orders shipped to `state` that had no returns."""
    mart = Mart(spark, source)
    centers = mart.call_centers(cc_county=counties)
    lines = _shipped_sales(mart, CATALOG, centers, start, days).where(
        "warehouse_sk IS NOT NULL"
    )
    return _split_order_totals(mart, CATALOG, lines, state, returned=False)


def web_split_orders_kept(
    spark: SparkSession,
    source: Source,
    *,
    start: str = "1999-05-01",
    days: int = 60,
    state: str = "TX",
    company: str = "pri",
) -> DataFrame:
    """Aggregate multi-warehouse web orders shipped to `state` that had no returns."""
    mart = Mart(spark, source)
    sites = mart.web_sites(web_company_name=company)
    lines = _shipped_sales(mart, WEB, sites, start, days).where(
        "warehouse_sk IS NOT NULL"
    )
    return _split_order_totals(mart, WEB, lines, state, returned=False)


def web_split_orders_returned(
    spark: SparkSession,
    source: Source,
    *,
    start: str = "1999-05-01",
    days: int = 60,
    state: str = "TX",
    company: str = "pri",
) -> DataFrame:
    """Aggregate multi-warehouse web orders shipped to `state` that had at least one return."""
    mart = Mart(spark, source)
    lines = _shipped_sales(
        mart, WEB, mart.web_sites(web_company_name=company), start, days
    )
    return _split_order_totals(mart, WEB, lines, state, returned=True)


def warehouse_month_pivot(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2002,
    seconds_of_day: tuple[int, int] = (49530, 78330),
    carriers: Sequence[str] = ("DIAMOND", "AIRBORNE"),
) -> DataFrame:
    """Pivot each warehouse's web and catalog sales by month for the given carriers."""
    mart = Mart(spark, source)
    # Each channel uses different gross and net columns, which are multiplied by quantity below.
    lines = stack(
        [
            extend(mart.sales(WEB), gross="sales_price", net="net_paid_inc_tax"),
            extend(
                mart.sales(CATALOG),
                gross="ext_sales_price",
                net="net_paid_inc_ship_tax",
            ),
        ]
    )
    monthly = summarize(
        lines.where(matching(time_sk=Between(*seconds_of_day))),
        mart.ship_modes(sm_carrier=carriers),
        mart.days("d_moy", d_year=year),
        by=["warehouse_sk", "d_moy"],
        sales=worth("quantity", "gross"),
        net=worth("quantity", "net"),
    )
    sales, net = (
        {
            f"{month}_{amount_col}": money(amount_col)
            .where(matching(d_moy=month_num))
            .or_zero()
            for month_num, month in enumerate(_MONTHS, 1)
        }
        for amount_col in ("sales", "net")
    )
    warehouses = mart.warehouses(
        "w_warehouse_name",
        "w_warehouse_sq_ft",
        "w_city",
        "w_county",
        "w_state",
        "w_country",
    )
    return summarize(
        monthly, warehouses, by=warehouses.attributes, **sales, **net
    ).selectExpr(
        *warehouses.attributes,
        f"{literal(','.join(carriers))} AS ship_carriers",
        f"{literal(year)} AS d_year",
        *sales,
        *(
            f"{ratio(column, 'w_warehouse_sq_ft')} AS {column}_per_sq_ft"
            for column in sales
        ),
        *net,
    )


def _shipping_delays(
    mart: Mart, channel: str, outlets: Dimension, month_seq: int
) -> DataFrame:
    return summarize(
        mart.sales(channel),
        mart.days(where=months_from(month_seq)).via("ship_date_sk"),
        mart.warehouses("left(w_warehouse_name, 20) AS warehouse_name"),
        mart.ship_modes("sm_type"),
        outlets,
        by=["warehouse_name", "sm_type", *outlets.attributes],
        **delay_buckets("ship_date_sk - date_sk"),
    )


def _shipped_sales(
    mart: Mart, channel: str, outlets: Dimension, start: str, days: int
) -> DataFrame:
    ship_dates = mart.days(where=days_from(start, days)).via("ship_date_sk")
    return lookup(mart.sales(channel), ship_dates, outlets)


def _split_order_totals(
    mart: Mart, channel: str, lines: DataFrame, state: str, returned: bool
) -> DataFrame:
    """Aggregate the `lines` shipped to `state` whose full order spans multiple warehouses.

    Split orders are detected by comparing min and max warehouse keys, which avoids a self-join.
    """
    order_key = ["order_number"]
    candidates = checkpoint(
        summarize(
            lines,
            mart.addresses(ca_state=state).via("ship_addr_sk"),
            by=order_key,
            ship_cost=total("ext_ship_cost"),
            net_profit=total("net_profit"),
        )
    )
    returns = project(mart.returns(channel), *order_key, "channel", is_return="TRUE")
    events = stack([mart.sales(channel), returns])
    pruned_events = near_orders(events, extend(candidates, channel=literal(channel)))
    order_stats = summarize(
        prefilter(pruned_events, candidates, order_key),
        by=order_key,
        first_warehouse=lowest("warehouse_sk"),
        last_warehouse=highest("warehouse_sk"),
        returned=occurs("is_return"),
    )
    split = order_stats.where("first_warehouse < last_warehouse").where(
        matching(returned=returned)
    )
    return summarize(
        candidates.join(split, order_key),
        order_count=count(),
        ship_cost=money("ship_cost"),
        net_profit=money("net_profit"),
    )
