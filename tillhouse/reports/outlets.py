"""Sales, returns and profit of each outlet, with totals per channel and overall."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    count,
    days_from,
    literal,
    matching,
    money,
    occurs,
    total,
)
from tillhouse.model import CATALOG, CHANNELS, STORE, WEB
from tillhouse.operators import (
    CHANNEL_LINE_KEY,
    Dimension,
    extend,
    lookup,
    narrow,
    near_orders,
    pair_with_returns,
    project,
    roll_up,
    stack,
    summarize,
    with_overall,
)
from tillhouse.sources import Mart, Source
from tillhouse.storage import checkpoint

_OUTLET = ["channel", "outlet_sk"]


def outlet_profit_rollup(
    spark: SparkSession, source: Source, *, start: str = "1998-08-04", days: int = 14
) -> DataFrame:
    """Roll up a period's sales, returns and profit by store, catalog page and web site."""
    mart = Mart(spark, source)
    period = mart.days(where=days_from(start, days))
    outlets = _outlet_dimensions(mart)
    # Web returns have no site key, so get it from the original sale, regardless of sale date.
    web_returns = lookup(mart.returns(WEB), period)
    returns_with_site = pair_with_returns(
        near_orders(mart.sales(WEB), web_returns),
        web_returns,
        sold=[outlets[WEB].key],
        returned=["return_amt", "net_loss"],
    )
    facts_with_outlet = lookup(
        stack([mart.sales(*CHANNELS), mart.returns(STORE, CATALOG)]), period
    )
    transactions = stack(
        [
            extend(facts_with_outlet, pairs="1"),
            extend(returns_with_site, channel=literal(WEB)),
        ]
    )
    totals = summarize(
        _add_outlet_key(transactions, outlets),
        by=_OUTLET,
        weight="pairs",
        sales=total("ext_sales_price").or_zero(),
        returned=total("return_amt").or_zero(),
        profit=total("coalesce(net_profit, -net_loss)").or_zero(),
    )
    return _roll_up_outlets(totals.join(_union_outlets(outlets), _OUTLET))


def promoted_profit_rollup(
    spark: SparkSession,
    source: Source,
    *,
    start: str = "1998-08-04",
    days: int = 30,
    price_above: float = 50,
) -> DataFrame:
    """Roll up sales and later returns of high-priced items under non-TV promotions, by outlet."""
    mart = Mart(spark, source)
    period = mart.days(where=days_from(start, days))
    outlets = _outlet_dimensions(mart)
    items = mart.items(where=f"i_current_price > {literal(price_above)}")
    sales = lookup(mart.sales(*CHANNELS), period, mart.promotions(p_channel_tv="N"))
    sales_with_returns = pair_with_returns(
        _add_outlet_key(narrow(sales, items), outlets),
        narrow(near_orders(mart.returns(*CHANNELS), sales), items),
        on=CHANNEL_LINE_KEY,
        sold=["outlet_sk", "ext_sales_price", "net_profit"],
        returned=["return_amt", "net_loss"],
        keep_unreturned=True,
    )
    totals = summarize(
        sales_with_returns,
        items,
        by=_OUTLET,
        weight="pairs",
        sales=total("ext_sales_price"),
        returned=total("return_amt").or_zero(),
        profit=total("net_profit - coalesce(net_loss, 0)"),
    )
    return _roll_up_outlets(totals.join(_union_outlets(outlets), _OUTLET))


def outlet_key_profit_rollup(
    spark: SparkSession, source: Source, *, start: str = "1998-08-04", days: int = 30
) -> DataFrame:
    """Roll up a period's sales, returns and profit by store, call center and web page key.

    Stores and web pages are matched to their own returns. Each call center is paired with the
    returns of every call center and the results are summed; multiplying by the counts gives the
    same totals without materializing that cross join.
    """
    mart = Mart(spark, source)
    outlets = {
        STORE: mart.stores(),
        CATALOG: mart.call_centers(),
        WEB: mart.web_pages(),
    }
    transactions = stack(
        [
            extend(mart.sales(*CHANNELS), sold="TRUE"),
            extend(mart.returns(*CHANNELS), sold="FALSE"),
        ]
    )
    totals = checkpoint(
        summarize(
            _add_outlet_key(transactions, outlets),
            mart.days(where=days_from(start, days)),
            by=_OUTLET,
            has_sales=occurs("sold"),
            has_returns=occurs("NOT sold"),
            sales=total("ext_sales_price"),
            gain=total("net_profit"),
            returned=total("return_amt"),
            loss=total("net_loss"),
        )
    )
    valid_outlets = _union_outlets(
        {channel: outlets[channel] for channel in (STORE, WEB)}
    )
    stores_and_pages = project(
        totals.where("has_sales").join(valid_outlets, _OUTLET),
        *_OUTLET,
        "sales",
        returned="coalesce(returned, 0)",
        profit="gain - coalesce(loss, 0)",
    )
    call_centers = _cross_join_return_totals(totals.where(matching(channel=CATALOG)))
    return _roll_up_outlets(
        extend(stack([stores_and_pages, call_centers]), id="outlet_sk")
    )


def _cross_join_return_totals(call_centers: DataFrame) -> DataFrame:
    return_totals = summarize(
        call_centers.where("has_returns"),
        partners=count(),
        partners_with_loss=count("loss"),
        all_returned=total("returned"),
        all_loss=total("loss"),
    )
    return project(
        with_overall(call_centers, return_totals).where("has_sales AND partners > 0"),
        *_OUTLET,
        sales="sales * partners",
        returned="all_returned",
        profit="gain * partners_with_loss - all_loss",
    )


def _outlet_dimensions(mart: Mart) -> Mapping[str, Dimension]:
    return {
        STORE: mart.stores("concat('store', s_store_id) AS id"),
        CATALOG: mart.catalog_pages("concat('catalog_page', cp_catalog_page_id) AS id"),
        WEB: mart.web_sites("concat('web_site', web_site_id) AS id"),
    }


def _add_outlet_key(facts: DataFrame, outlets: Mapping[str, Dimension]) -> DataFrame:
    """Add `outlet_sk`, the foreign key to the outlet dimension for each row's channel."""
    when_clauses = " ".join(
        f"WHEN {literal(channel)} THEN {dim.key}" for channel, dim in outlets.items()
    )
    return extend(facts, outlet_sk=f"CASE channel {when_clauses} END")


def _union_outlets(outlets: Mapping[str, Dimension]) -> DataFrame:
    return stack(
        extend(dim.via("outlet_sk").rows, channel=literal(channel))
        for channel, dim in outlets.items()
    )


def _roll_up_outlets(outlet_totals: DataFrame) -> DataFrame:
    measures = {column: money(column) for column in ("sales", "returned", "profit")}
    labelled = project(
        outlet_totals, "id", *measures, channel="concat(channel, ' channel')"
    )
    return roll_up(labelled, by=["channel", "id"], **measures)
