"""Customer counts and average purchase metrics by demographic attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    Between,
    count,
    highest,
    literal,
    matching,
    mean,
    occurs,
    total,
)
from tillhouse.model import CATALOG, STORE, WEB
from tillhouse.operators import Dimension, lookup, roll_up, stack, subtotal, summarize
from tillhouse.sources import HOME, PROFILE, Mart, Source

COUNTIES = (
    "Walker County",
    "Richland County",
    "Gaines County",
    "Douglas County",
    "Dona Ana County",
)

_DEMOGRAPHIC_COLUMNS = (
    "cd_gender",
    "cd_marital_status",
    "cd_education_status",
    "cd_purchase_estimate",
    "cd_credit_rating",
)
_DEPENDENTS = {
    "dep": "cd_dep_count",
    "employed": "cd_dep_employed_count",
    "college": "cd_dep_college_count",
}
# Activity is attributed to the ship-to customer for catalog sales, otherwise the bill-to customer.
_CUSTOMER_KEY_BY_CHANNEL = {
    STORE: "customer_sk",
    CATALOG: "ship_customer_sk",
    WEB: "customer_sk",
}


def multichannel_county_demographics(
    spark: SparkSession,
    source: Source,
    *,
    counties: Sequence[str] = COUNTIES,
    year: int = 2002,
    months: tuple[int, int] = (4, 7),
) -> DataFrame:
    """Count store customers in `counties` who also shop by web or catalog, by demographics."""
    mart = Mart(spark, source)
    group_cols = (*_DEMOGRAPHIC_COLUMNS, *_DEPENDENTS.values())
    shoppers = _store_shoppers(mart, mart.days(d_year=year, d_moy=Between(*months)))
    residents = _join_customer_attributes(
        mart, shoppers.where("remote"), mart.homes(ca_county=counties), group_cols
    )
    return summarize(residents, by=group_cols, customer_count=count())


def multichannel_dependents(
    spark: SparkSession, source: Source, *, year: int = 1999, before_quarter: int = 4
) -> DataFrame:
    """Summarize dependent counts of store customers who also shop by web or catalog, per state."""
    mart = Mart(spark, source)
    demographic_cols = ("cd_gender", "cd_marital_status", *_DEPENDENTS.values())
    period = mart.days(d_year=year, where=f"d_qoy < {literal(before_quarter)}")
    shoppers = _store_shoppers(mart, period).where("remote")
    return summarize(
        _join_customer_attributes(
            mart, shoppers, mart.homes("ca_state"), demographic_cols
        ),
        by=["ca_state", *demographic_cols],
        customer_count=count(),
        **{
            f"{prefix}_{suffix}": agg_func(column)
            for prefix, column in _DEPENDENTS.items()
            for suffix, agg_func in (("avg", mean), ("max", highest), ("sum", total))
        },
    )


def store_only_demographics(
    spark: SparkSession,
    source: Source,
    *,
    states: Sequence[str] = ("CO", "IL", "MN"),
    year: int = 1999,
    months: tuple[int, int] = (1, 3),
) -> DataFrame:
    """Count store customers in `states` with no web or catalog activity, by demographics."""
    mart = Mart(spark, source)
    shoppers = _store_shoppers(mart, mart.days(d_year=year, d_moy=Between(*months)))
    home_addresses = mart.homes(ca_state=states)
    residents = _join_customer_attributes(
        mart, shoppers.where("NOT remote"), home_addresses, _DEMOGRAPHIC_COLUMNS
    )
    return summarize(residents, by=_DEMOGRAPHIC_COLUMNS, customer_count=count())


def catalog_geography_rollup(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2001,
    gender: str = "M",
    education: str = "College",
    birth_months: Sequence[int] = (1, 4, 5, 9, 10, 12),
    states: Sequence[str] = ("ND", "WI", "AL", "NC", "OK", "MS", "TN"),
) -> DataFrame:
    """Roll up a demographic segment's catalog sales averages by item and home location."""
    mart = Mart(spark, source)
    sales = lookup(
        mart.sales(CATALOG),
        mart.days(d_year=year),
        mart.demographics(
            "cd_dep_count", cd_gender=gender, cd_education_status=education
        ),
    )
    measure_cols = ("quantity", "list_price", "coupon_amt", "sales_price", "net_profit")
    subtotals, avg_measures = subtotal(
        sales,
        ["item_sk", "customer_sk", "cd_dep_count"],
        {f"avg_{column}": mean(column) for column in measure_cols},
        lines=count(),
    )
    location_cols = ("ca_country", "ca_state", "ca_county")
    customers = mart.customers(
        HOME, PROFILE, "c_birth_year", c_birth_month=birth_months
    )
    return roll_up(
        lookup(subtotals, customers),
        mart.demographics().via(PROFILE),
        mart.homes(*location_cols, ca_state=states),
        mart.items("i_item_id"),
        by=["i_item_id", *location_cols],
        **avg_measures,
        avg_birth_year=mean("c_birth_year").weighted("lines"),
        avg_dep_count=mean("cd_dep_count").weighted("lines"),
    )


def _store_shoppers(mart: Mart, period: Dimension) -> DataFrame:
    """Return one row per store customer in the period; `remote` flags web or catalog activity."""
    sales = stack(
        mart.sales(channel).selectExpr(
            "channel", "date_sk", f"{customer_key} AS customer_sk"
        )
        for channel, customer_key in _CUSTOMER_KEY_BY_CHANNEL.items()
    )
    shoppers = summarize(
        sales,
        period,
        by=["customer_sk"],
        in_store=occurs(matching(channel=STORE)),
        remote=occurs(matching(channel=[CATALOG, WEB])),
    )
    return shoppers.where("in_store")


def _join_customer_attributes(
    mart: Mart,
    customers: DataFrame,
    home_addresses: Dimension,
    demographic_cols: Sequence[str],
) -> DataFrame:
    demographics = mart.demographics(*demographic_cols).via(PROFILE)
    return lookup(
        customers, mart.customers(HOME, PROFILE), home_addresses, demographics
    )
