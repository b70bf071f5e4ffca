"""Reports on items that are returned to a store and also sold by catalog.

A repurchase (rebuy) combines a store sale, its return by the buyer, and a catalog sale of the same
item billed to the same customer. Combinations are counted using weights and never materialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    Between,
    Measure,
    average,
    calendar_months,
    compare,
    count,
    line_amount,
    matching,
    moments,
    money,
    stddev,
    total,
    variation,
)
from tillhouse.model import CATALOG, STORE
from tillhouse.operators import (
    LINE_KEY,
    Dimension,
    lookup,
    match_within_groups,
    narrow,
    near_orders,
    pair_with_returns,
    prefilter,
    project,
    subtotal,
    summarize,
    weighted,
)
from tillhouse.sources import HOME, HOUSEHOLD, PROFILE, Mart, Source
from tillhouse.storage import checkpoint

_ITEM = ("i_item_id", "i_item_desc")
_STORE = ("s_store_id", "s_store_name")
_ADDRESS = ("street_number", "street_name", "city", "zip")


def rebuy_quantity_statistics(
    spark: SparkSession, source: Source, *, year: int = 1998
) -> DataFrame:
    """Compute quantity statistics by item and state for Q1 sales returned and repurchased by Q3."""
    mart = Mart(spark, source)
    quarters = [f"{year}Q{quarter}" for quarter in (1, 2, 3)]
    followup_period = mart.days(d_quarter_name=quarters)
    repurchases = _summarize_repurchases(
        mart,
        (mart.days(d_quarter_name=quarters[0]), followup_period, followup_period),
        ["s_state"],
        in_store={"sold": moments("quantity"), "returned": moments("return_quantity")},
        by_catalog={"rebought": moments("quantity")},
    )
    statistics = {}
    for event in ("sold", "returned", "rebought"):
        statistics[f"{event}_count"] = f"{event}.n"
        statistics[f"{event}_avg"] = average(event)
        statistics[f"{event}_stddev"] = stddev(event)
        statistics[f"{event}_cov"] = variation(event)
    return project(repurchases, *_ITEM, "s_state", **statistics)


def rebuy_profit(
    spark: SparkSession, source: Source, *, year: int = 2000, month: int = 4
) -> DataFrame:
    """Sum profit and loss on a month's store sales returned and repurchased within six months."""
    mart = Mart(spark, source)
    followup_period = mart.days(where=calendar_months(year, month, 7))
    return _summarize_repurchases(
        mart,
        (mart.days(d_year=year, d_moy=month), followup_period, followup_period),
        _STORE,
        in_store={
            "store_profit": money("net_profit"),
            "return_loss": money("net_loss"),
        },
        by_catalog={"catalog_profit": money("net_profit")},
    )


def rebuy_quantities(
    spark: SparkSession, source: Source, *, year: int = 1999, month: int = 4
) -> DataFrame:
    """Sum quantities of a month's store sales returned in 3 months and repurchased in 3 years."""
    mart = Mart(spark, source)
    periods = (
        mart.days(d_year=year, d_moy=month),
        mart.days(where=calendar_months(year, month, 4)),
        mart.days(d_year=Between(year, year + 2)),
    )
    in_store = {
        "sold_quantity": total("quantity"),
        "returned_quantity": total("return_quantity"),
    }
    by_catalog = {"rebought_quantity": total("quantity")}
    return _summarize_repurchases(mart, periods, _STORE, in_store, by_catalog)


def repeat_return_cross_sales(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2000,
    colors: Sequence[str] = (
        "maroon",
        "burnished",
        "dim",
        "steel",
        "navajo",
        "chocolate",
    ),
    prices: tuple[float, float] = (36, 45),
) -> DataFrame:
    """Compare returned store sales year over year for items with low catalog refunds.

    Sales are grouped by item, store, sale and home addresses, and the years of the customer's
    first sale and first shipment. Each group in `year` is joined to every group in the next year
    with the same item and store and an equal or lower sales count.
    """
    mart = Mart(spark, source)
    candidate_items = mart.items(
        "i_product_name", i_color=colors, i_current_price=Between(*prices)
    )
    items = _low_refund_catalog_items(mart, candidate_items)
    measures = {
        "cnt": count(),
        "wholesale": money("wholesale_cost"),
        "list": money("list_price"),
        "coupon": money("coupon_amt"),
    }
    join_keys = ["item_sk", "s_store_name", "s_zip"]
    address_cols = [f"{prefix}_{field}" for prefix in "bc" for field in _ADDRESS]
    totals = summarize(
        _returned_after_status_change(mart, items, [year, year + 1]),
        by=[
            *join_keys,
            *address_cols,
            "d_year",
            "first_sale_year",
            "first_shipment_year",
        ],
        weight="pairs",
        **measures,
    )
    enriched_totals = checkpoint(lookup(totals, items))

    def select_year(sale_year: int, *columns: str) -> DataFrame:
        aliases = {f"{name}_{sale_year}": name for name in measures}
        return project(
            enriched_totals.where(matching(d_year=sale_year)),
            *join_keys,
            *columns,
            **aliases,
        )

    base_year_totals = select_year(year, "i_product_name", *address_cols)
    next_year_totals = select_year(year + 1)
    joined = match_within_groups(base_year_totals, next_year_totals, join_keys).where(
        f"cnt_{year + 1} <= cnt_{year}"
    )
    measure_cols = (
        f"{name}_{sale_year}" for sale_year in (year, year + 1) for name in measures
    )
    return joined.selectExpr(
        "item_sk AS i_item_sk",
        "i_product_name",
        "s_store_name",
        "s_zip",
        *address_cols,
        *measure_cols,
    )


def _summarize_repurchases(
    mart: Mart,
    periods: tuple[Dimension, Dimension, Dimension],
    store_cols: Sequence[str],
    in_store: Mapping[str, Measure],
    by_catalog: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate repurchases by item and store within the sale, return and repurchase `periods`.

    Each join side is pre-aggregated by item and customer, then weighted by the other's row count.
    """
    sale_period, return_period, repurchase_period = periods
    join_keys = ["item_sk", "customer_sk"]
    returned_sales = pair_with_returns(
        lookup(mart.sales(STORE), sale_period),
        lookup(mart.returns(STORE), return_period),
        on=[*LINE_KEY, "customer_sk"],
        sold=["store_sk", "quantity", "net_profit"],
        returned=["return_quantity", "net_loss"],
    )
    return_totals, in_store = subtotal(
        lookup(returned_sales, mart.stores(*store_cols)),
        [*join_keys, *store_cols],
        weighted(in_store, "pairs"),
        returned_lines=total("pairs"),
    )
    return_totals = checkpoint(return_totals)
    catalog_sales = prefilter(
        lookup(mart.sales(CATALOG), repurchase_period), return_totals, join_keys
    )
    catalog_totals, by_catalog = subtotal(
        catalog_sales, join_keys, by_catalog, catalog_lines=count()
    )
    return summarize(
        return_totals.join(catalog_totals, join_keys),
        mart.items(*_ITEM),
        by=[*_ITEM, *store_cols],
        **weighted(in_store, "catalog_lines"),
        **weighted(by_catalog, "returned_lines"),
    )


def _low_refund_catalog_items(mart: Mart, items: Dimension) -> Dimension:
    """Keep items whose returned catalog sales have a total list price over twice their refunds."""
    refund_cols = ("refunded_cash", "reversed_charge", "store_credit")
    returned_sales = pair_with_returns(
        narrow(mart.sales(CATALOG), items),
        narrow(mart.returns(CATALOG), items),
        sold=["ext_list_price"],
        returned=refund_cols,
    )
    item_totals = summarize(
        returned_sales,
        by=["item_sk"],
        weight="pairs",
        listed=total("ext_list_price"),
        repaid=total(line_amount(" + ".join(refund_cols))),
    )
    low_refund_keys = item_totals.where(compare("listed", ">", 2, "repaid")).select(
        "item_sk"
    )
    return items.refine(lambda df: checkpoint(df.join(low_refund_keys, "item_sk")))


def _returned_after_status_change(
    mart: Mart, items: Dimension, years: Sequence[int]
) -> DataFrame:
    """Inner-join returned store sales to dimensions; keep buyers whose marital status changed."""
    sales = lookup(
        narrow(mart.sales(STORE), items),
        mart.days("d_year", d_year=years),
        mart.promotions(),
        mart.households(),
    )
    foreign_keys = ("customer_sk", "addr_sk", "cdemo_sk", "store_sk")
    returned_sales = pair_with_returns(
        sales,
        narrow(near_orders(mart.returns(STORE), sales), items),
        sold=[*foreign_keys, "d_year", "wholesale_cost", "list_price", "coupon_amt"],
    )
    first_sale_key = "c_first_sales_date_sk"
    first_shipment_key = "c_first_shipto_date_sk"
    enriched_sales = lookup(
        returned_sales,
        mart.stores("s_store_name", "s_zip"),
        mart.demographics("cd_marital_status AS status_then"),
        mart.customers(HOME, PROFILE, HOUSEHOLD, first_sale_key, first_shipment_key),
        mart.demographics("cd_marital_status AS status_now").via(PROFILE),
        mart.households().via(HOUSEHOLD),
        mart.calendar("d_year AS first_sale_year").via(first_sale_key),
        mart.calendar("d_year AS first_shipment_year").via(first_shipment_key),
        mart.addresses(*(f"ca_{field} AS b_{field}" for field in _ADDRESS)),
        mart.homes(*(f"ca_{field} AS c_{field}" for field in _ADDRESS)),
    )
    return enriched_sales.where("status_then <> status_now")
