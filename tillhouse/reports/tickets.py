"""Ticket-level store reports: basket size, coupons and profit, with customer details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    Between,
    Measure,
    all_of,
    any_of,
    compare,
    count,
    literal,
    matching,
    money,
)
from tillhouse.model import STORE
from tillhouse.operators import Dimension, lookup, summarize
from tillhouse.sources import HOME, Mart, Source

_TICKET = ("order_number AS ss_ticket_number", "customer_sk AS c_customer_sk")
_NAME = ("c_last_name", "c_first_name")
_SUNDAY, _MONDAY, _SATURDAY = 0, 1, 6
_COUPONS_AND_PROFIT = {
    "coupon_amt": money("coupon_amt"),
    "net_profit": money("net_profit"),
}


def large_basket_customers(
    spark: SparkSession,
    source: Source,
    *,
    years: tuple[int, int] = (1998, 2000),
    counties: Sequence[str] = ("Williamson County",),
    buy_potentials: Sequence[str] = (">10000", "Unknown"),
    dependents_per_vehicle: float = 1.2,
    lines: tuple[int, int] = (15, 20),
) -> DataFrame:
    """Find large early- or late-month tickets from households with many dependents per vehicle."""
    mart = Mart(spark, source)
    dates = mart.days(d_year=Between(*years), d_dom=[1, 2, 3, 25, 26, 27, 28])
    return _tickets_by_line_count(
        mart, dates, counties, buy_potentials, dependents_per_vehicle, lines
    )


def small_basket_customers(
    spark: SparkSession,
    source: Source,
    *,
    years: tuple[int, int] = (1998, 2000),
    counties: Sequence[str] = ("Williamson County",),
    buy_potentials: Sequence[str] = (">10000", "Unknown"),
    dependents_per_vehicle: float = 1,
    lines: tuple[int, int] = (1, 5),
) -> DataFrame:
    """Find small early-month tickets from households with many dependents per vehicle."""
    mart = Mart(spark, source)
    dates = mart.days(d_year=Between(*years), d_dom=[1, 2])
    return _tickets_by_line_count(
        mart, dates, counties, buy_potentials, dependents_per_vehicle, lines
    )


def weekend_away_tickets(
    spark: SparkSession,
    source: Source,
    *,
    years: tuple[int, int] = (1999, 2001),
    cities: Sequence[str] = ("Midway", "Fairview"),
    dependents: int = 5,
    vehicles: int = 3,
) -> DataFrame:
    """Sum coupons and profit per weekend ticket with an address outside the buyer's home city."""
    mart = Mart(spark, source)
    dates = mart.days(d_year=Between(*years), d_dow=[_SATURDAY, _SUNDAY])
    return _out_of_town_tickets(
        mart, dates, cities, dependents, vehicles, **_COUPONS_AND_PROFIT
    )


def month_start_away_tickets(
    spark: SparkSession,
    source: Source,
    *,
    years: tuple[int, int] = (1999, 2001),
    cities: Sequence[str] = ("Midway", "Fairview"),
    dependents: int = 5,
    vehicles: int = 3,
) -> DataFrame:
    """Sum prices and tax per early-month ticket with an address outside the buyer's home city."""
    mart = Mart(spark, source)
    dates = mart.days(d_year=Between(*years), d_dom=[1, 2])
    measures = {
        "extended_price": money("ext_sales_price"),
        "extended_tax": money("ext_tax"),
        "list_price": money("ext_list_price"),
    }
    return _out_of_town_tickets(mart, dates, cities, dependents, vehicles, **measures)


def monday_tickets(
    spark: SparkSession,
    source: Source,
    *,
    years: tuple[int, int] = (1998, 2000),
    employees: tuple[int, int] = (200, 295),
    dependents: int = 8,
    vehicles_above: int = 0,
) -> DataFrame:
    """Sum coupons and profit per Monday ticket at stores within an employee count range."""
    mart = Mart(spark, source)
    vehicle_filter = f"hd_vehicle_count > {literal(vehicles_above)}"
    tickets = summarize(
        mart.sales(STORE),
        mart.days(d_year=Between(*years), d_dow=_MONDAY),
        mart.households(
            where=any_of(matching(hd_dep_count=dependents), vehicle_filter)
        ),
        mart.stores("s_city", s_number_employees=Between(*employees)),
        by=["order_number", "customer_sk", "addr_sk", "s_city"],
        **_COUPONS_AND_PROFIT,
    )
    return lookup(tickets, mart.customers(*_NAME)).selectExpr(
        *_TICKET,
        "addr_sk AS ss_addr_sk",
        "s_city",
        *_NAME,
        "left(s_city, 30) AS city",
        *_COUPONS_AND_PROFIT,
    )


def _tickets_by_line_count(
    mart: Mart,
    dates: Dimension,
    counties: Sequence[str],
    buy_potentials: Sequence[str],
    dependents_per_vehicle: float,
    lines: tuple[int, int],
) -> DataFrame:
    household_filter = all_of(
        "hd_vehicle_count > 0",
        compare("hd_dep_count", ">", dependents_per_vehicle, "hd_vehicle_count"),
    )
    tickets = summarize(
        mart.sales(STORE),
        dates,
        mart.households(hd_buy_potential=buy_potentials, where=household_filter),
        mart.stores(s_county=counties),
        by=["order_number", "customer_sk"],
        line_count=count(),
    ).where(matching(line_count=Between(*lines)))
    columns = (*_NAME, "c_salutation", "c_preferred_cust_flag")
    return lookup(tickets, mart.customers(*columns)).selectExpr(
        *_TICKET, *columns, "line_count"
    )


def _out_of_town_tickets(
    mart: Mart,
    dates: Dimension,
    cities: Sequence[str],
    dependents: int,
    vehicles: int,
    **measures: Measure,
) -> DataFrame:
    hdemo_filter = any_of(
        matching(hd_dep_count=dependents), matching(hd_vehicle_count=vehicles)
    )
    tickets = summarize(
        mart.sales(STORE),
        dates,
        mart.households(where=hdemo_filter),
        mart.stores(s_city=cities),
        by=["order_number", "customer_sk", "addr_sk"],
        **measures,
    )
    tickets_with_cities = lookup(
        tickets,
        mart.addresses("ca_city AS bought_city"),
        mart.customers(HOME, *_NAME),
        mart.homes("ca_city AS home_city"),
    )
    return tickets_with_cities.where("home_city <> bought_city").selectExpr(
        *_TICKET, "addr_sk AS ss_addr_sk", *_NAME, "home_city", "bought_city", *measures
    )
