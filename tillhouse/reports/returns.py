"""Return reports: customer outliers, item return rates, time to return and losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    all_of,
    any_of,
    as_date,
    compare,
    count,
    delay_buckets,
    highest,
    literal,
    matching,
    money,
    presence,
    quotient_key,
    ratio,
    same_week_as,
    total,
    worth,
)
from tillhouse.model import CATALOG, CHANNELS, STORE, WEB
from tillhouse.operators import (
    CHANNEL_LINE_KEY,
    LINE_KEY,
    Dimension,
    against_group_mean,
    extend,
    lookup,
    narrow,
    near_orders,
    pair_with_returns,
    project,
    rank_rows,
    sift,
    summarize,
    top,
    with_overall,
)
from tillhouse.sources import HOME, HOUSEHOLD, PROFILE, Mart, Source
from tillhouse.storage import checkpoint

_CUSTOMER_COLUMNS = ("c_customer_id", "c_salutation", "c_first_name", "c_last_name")
_STREET_ADDRESS = (
    "street_number",
    "street_name",
    "street_type",
    "suite_number",
    "city",
    "county",
    "state",
    "zip",
)


def store_return_fee_outliers(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2000,
    state: str = "TN",
    factor: float = 1.2,
) -> DataFrame:
    """Find customers whose return fees at a store exceed `factor` times its per-customer mean."""
    mart = Mart(spark, source)
    fees = summarize(
        mart.returns(STORE),
        mart.days(d_year=year),
        mart.stores(s_state=state),
        by=["customer_sk", "store_sk"],
        total_fee=money("fee"),
    )
    outliers = against_group_mean(
        checkpoint(fees), ["store_sk"], "total_fee", ">", factor
    )
    return lookup(outliers, mart.customers("c_customer_id")).selectExpr(
        "customer_sk AS c_customer_sk",
        "store_sk AS rt_store_sk",
        "c_customer_id",
        "total_fee",
    )


def web_return_outliers(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2002,
    state: str = "IL",
    factor: float = 1.2,
) -> DataFrame:
    """Find residents of `state` whose web returns are outliers for the return address state."""
    mart = Mart(spark, source)
    customer_cols = (
        *_CUSTOMER_COLUMNS,
        "c_preferred_cust_flag",
        *(f"c_birth_{part}" for part in ("day", "month", "year", "country")),
        "c_login",
        "c_email_address",
        "c_last_review_date_sk",
    )
    residents = lookup(
        _state_outliers(mart, WEB, "return_amt", year, factor),
        mart.customers(HOME, *customer_cols),
        mart.homes(ca_state=state),
    )
    keys = ("customer_sk AS c_customer_sk", "return_state")
    return residents.selectExpr(*keys, *customer_cols, "total_return")


def catalog_return_outliers(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 1998,
    state: str = "IL",
    factor: float = 1.2,
) -> DataFrame:
    """Find residents of `state` whose catalog returns are outliers for the return address state."""
    mart = Mart(spark, source)
    addr_cols = [
        f"ca_{c}" for c in (*_STREET_ADDRESS, "country", "gmt_offset", "location_type")
    ]
    residents = lookup(
        _state_outliers(mart, CATALOG, "return_amt_inc_tax", year, factor),
        mart.customers(HOME, *_CUSTOMER_COLUMNS),
        mart.homes(*addr_cols, ca_state=state),
    )
    keys = ("customer_sk AS c_customer_sk", "return_state")
    return residents.selectExpr(*keys, *_CUSTOMER_COLUMNS, *addr_cols, "total_return")


def local_returns_by_color(
    spark: SparkSession,
    source: Source,
    *,
    market: int = 7,
    colors: Sequence[str] = ("orchid", "chiffon"),
    share: float = 0.05,
) -> DataFrame:
    """Sum the prices paid for returned items by color, customer name and store in a market.

    Only foreign-born customers living in the store's ZIP code are included. A total is reported
    if it exceeds `share` of their mean spend per returned item type across all colors.
    """
    mart = Mart(spark, source)
    item_cols = ("i_current_price", "i_manager_id", "i_units", "i_size")
    keys = ("i_color", "c_last_name", "c_first_name", "s_store_name")
    stores = mart.stores("s_store_name", "s_state", "s_zip", s_market_id=market)
    # Collect the stores only if the dimension is small; the ZIP code match below always applies.
    zip_filter = (
        {"ca_zip": [row.s_zip for row in stores.rows.collect()]} if stores.small else {}
    )
    foreign_born = lookup(
        mart.customers(HOME, "c_last_name", "c_first_name", "c_birth_country").rows,
        mart.homes("ca_state", "ca_zip", "ca_country", **zip_filter),
    ).where("c_birth_country <> upper(ca_country)")
    customers = Dimension.of(checkpoint(foreign_born), "customer_sk")
    sales = narrow(mart.sales(STORE), stores, customers)
    if not customers.small:
        sales = sift(sales, customers.rows, ["customer_sk"])
    returned_sales = pair_with_returns(
        sales,
        mart.returns(STORE),
        sold=["store_sk", "customer_sk", "sales_price"],
        few_sales=True,
    )
    local_returns = lookup(returned_sales, stores, customers).where("ca_zip = s_zip")
    subtotals = summarize(
        local_returns,
        mart.items("i_color", *item_cols),
        by=[*keys, "ca_state", "s_state", *item_cols],
        weight="pairs",
        cell=total("sales_price"),
    )
    totals = checkpoint(
        summarize(subtotals, by=keys, paid=money("cell"), cells=count("cell"))
    )
    grand_totals = summarize(totals, all_paid=total("paid"), all_cells=total("cells"))
    above_threshold = compare("paid * all_cells", ">", share, "all_paid")
    color_totals = totals.where(matching(i_color=colors))
    return (
        with_overall(color_totals, grand_totals)
        .where(above_threshold)
        .select(*keys, "paid")
    )


def return_ratio_ranks(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2000,
    month: int = 12,
    amount_above: float = 10000,
    ranks: int = 10,
) -> DataFrame:
    """Rank each channel's items with high-value returns by return ratio, lowest first.

    An item is included if its rank by quantity or amount is within `ranks`. Both are reported.
    """
    mart = Mart(spark, source)
    sales = lookup(mart.sales(*CHANNELS), mart.days(d_year=year, d_moy=month))
    returned_sales = pair_with_returns(
        sales.where("net_profit > 1 AND net_paid > 0 AND quantity > 0"),
        near_orders(mart.returns(*CHANNELS), sales).where(
            f"return_amt > {literal(amount_above)}"
        ),
        on=CHANNEL_LINE_KEY,
        sold=["quantity", "net_paid"],
        returned=["return_quantity", "return_amt"],
    )
    item_totals = summarize(
        returned_sales,
        by=["channel", "item_sk"],
        weight="pairs",
        sold=total("quantity"),
        returned=total("return_quantity").or_zero(),
        paid=total("net_paid"),
        refunded=total("return_amt"),
    )
    ratios = extend(
        item_totals,
        return_ratio=ratio("returned", "sold"),
        return_rank=quotient_key("returned", "sold"),
        currency_rank=quotient_key("refunded", "paid"),
    )
    id_cols = ["channel", "item_sk", "return_ratio"]
    rank_cols = ["return_rank", "currency_rank"]
    unpivoted = ratios.unpivot(id_cols, rank_cols, "ranking", "share")
    item_ranks = summarize(
        rank_rows(unpivoted, ["channel", "ranking"], "share", "item_sk"),
        by=id_cols,
        **{
            name: highest("int(rank)").where(matching(ranking=name))
            for name in rank_cols
        },
    )
    return item_ranks.where(f"least(return_rank, currency_rank) <= {literal(ranks)}")


def days_to_return(
    spark: SparkSession, source: Source, *, year: int = 2000, month: int = 9
) -> DataFrame:
    """Count each store's returns for one month, bucketed by days since the sale."""
    mart = Mart(spark, source)
    store_cols = [
        "s_store_name",
        "s_company_id",
        *(f"s_{part}" for part in _STREET_ADDRESS),
    ]
    returns = lookup(mart.returns(STORE), mart.days(d_year=year, d_moy=month))
    joined = pair_with_returns(
        lookup(near_orders(mart.sales(STORE), returns), mart.calendar()),
        extend(returns, returned_date_sk="date_sk"),
        on=[*LINE_KEY, "customer_sk"],
        sold=["store_sk", "date_sk"],
        returned=["returned_date_sk"],
    )
    buckets = delay_buckets("returned_date_sk - date_sk")
    return summarize(
        joined, mart.stores(*store_cols), by=store_cols, weight="pairs", **buckets
    )


def returned_in_all_channels(
    spark: SparkSession,
    source: Source,
    *,
    days: Sequence[str] = ("1998-01-02", "1998-10-15", "1998-11-10"),
) -> DataFrame:
    """Find items returned through every channel in the weeks containing the given days.

    Each `_dev` column is the channel's percentage of the returned quantity, divided by three.
    """
    mart = Mart(spark, source)
    items = summarize(
        mart.returns(*CHANNELS),
        mart.days(where=same_week_as(matching(d_date=[as_date(day) for day in days]))),
        mart.items("i_item_id"),
        by=["i_item_id"],
        **presence(*CHANNELS),
        **{
            name: total("return_quantity").where(matching(channel=name))
            for name in CHANNELS
        },
    )
    in_all_channels = all_of(*presence(*CHANNELS))
    qty_sum = " + ".join(CHANNELS)
    exprs = {}
    for name in CHANNELS:
        exprs[f"{name}_quantity"] = name
        exprs[f"{name}_dev"] = ratio(f"{name} * 100", f"({qty_sum}) * 3")
    return project(
        items.where(in_all_channels), "i_item_id", **exprs, average=ratio(qty_sum, "3")
    )


def call_center_return_loss(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 1999,
    month: int = 11,
    profiles: Sequence[tuple[str, str]] = (("M", "Unknown"), ("W", "Advanced Degree")),
    buy_potential: str = "0-500",
    gmt_offset: float = -7,
) -> DataFrame:
    """Sum each call center's net loss on one month's returns for the given demographics.

    Each profile is a (marital status, education) pair; `buy_potential` is matched as a prefix.
    """
    mart = Mart(spark, source)
    call_center_cols = ("cc_call_center_id", "cc_name", "cc_manager")
    cdemo_cols = ("cd_marital_status", "cd_education_status")
    profile_filter = any_of(
        *(matching(**dict(zip(cdemo_cols, p, strict=True))) for p in profiles)
    )
    household_filter = f"startswith(hd_buy_potential, {literal(buy_potential)})"
    return summarize(
        mart.returns(CATALOG),
        mart.days(d_year=year, d_moy=month),
        mart.call_centers(*call_center_cols),
        mart.customers(HOME, PROFILE, HOUSEHOLD),
        mart.demographics(*cdemo_cols, where=profile_filter).via(PROFILE),
        mart.households(where=household_filter).via(HOUSEHOLD),
        mart.homes(ca_gmt_offset=gmt_offset),
        by=[*call_center_cols, *cdemo_cols],
        return_loss=money("net_loss"),
    )


def net_sales_after_reason(
    spark: SparkSession,
    source: Source,
    *,
    reason: str = "Did not like the warranty",
    limit: int = 100,
) -> DataFrame:
    """Find the customers with the lowest net sales on store line items returned for `reason`."""
    mart = Mart(spark, source)
    returned_sales = pair_with_returns(
        mart.sales(STORE),
        lookup(mart.returns(STORE), mart.reasons(r_reason_desc=reason)),
        sold=["customer_sk", "quantity", "sales_price"],
        returned=["return_quantity"],
    )
    net_sales = worth("bigint(quantity) - coalesce(return_quantity, 0)", "sales_price")
    customers = summarize(
        returned_sales, by=["customer_sk"], weight="pairs", net_sales=net_sales
    )
    bottom_customers = top(customers, limit, "net_sales", "customer_sk")
    return bottom_customers.withColumnRenamed("customer_sk", "ss_customer_sk")


def _state_outliers(
    mart: Mart, channel: str, column: str, year: int, factor: float
) -> DataFrame:
    """Find annual return totals by customer and state that exceed `factor` times the state mean."""
    totals = summarize(
        mart.returns(channel),
        mart.days(d_year=year),
        mart.addresses("ca_state AS return_state", where="ca_state IS NOT NULL"),
        by=["customer_sk", "return_state"],
        total_return=money(column),
    )
    return against_group_mean(
        checkpoint(totals), ["return_state"], "total_return", ">", factor
    )
