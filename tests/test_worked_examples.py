"""Tests for reports against hand-calculated results under each Spark configuration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from decimal import Decimal as D

import pytest

from tests.support import assert_same_rows, get_selected_param_values, write_tables
from tests.test_report_edges import day, prefix_columns
from tillhouse.reports import REPORTS

Example = tuple[dict[str, list[dict]], list[tuple]]


def make_sale(
    prefix: str, item: int, order: int, sold: int | None = None, **columns: object
) -> dict:
    order_key = {"ticket_number" if prefix == "ss" else "order_number": order}
    return prefix_columns(
        prefix, item_sk=item, sold_date_sk=sold, **order_key, **columns
    )


def make_return(channel: str, item: int, order: int, **columns: object) -> dict:
    return prefix_columns(
        "rt", channel=channel, item_sk=item, order_number=order, **columns
    )


def outlets() -> Example:
    """A web return joins to a duplicated, undated sale and counts twice for that sale's site."""
    tables = {
        "date_dim": [day(1, date=date(1998, 8, 18)), day(2, date=date(1998, 8, 19))],
        "small_dims": [
            {"dim_sk": 1, "s_store_id": "A"},
            {"dim_sk": 2, "web_site_id": "W"},
        ],
        "store_sales": [
            make_sale("ss", 1, 1, 1, store_sk=1, ext_sales_price=10, net_profit=4),
            make_sale("ss", 1, 2, 2, store_sk=1, ext_sales_price=99, net_profit=9),
        ],
        "web_sales": [make_sale("ws", 1, 1, web_site_sk=2, ext_sales_price=50)] * 2,
        "channel_returns": [
            make_return(
                "store", 1, 9, returned_date_sk=1, store_sk=1, return_amt=3, net_loss=1
            ),
            make_return("web", 1, 1, returned_date_sk=1, return_amt=5, net_loss=2),
        ],
    }
    store_totals = (D(10), D(3), D(3))
    web_totals = (D(0), D(10), D(-4))
    return tables, [
        (0, "store channel", "storeA", *store_totals),
        (1, "store channel", None, *store_totals),
        (0, "web channel", "web_siteW", *web_totals),
        (1, "web channel", None, *web_totals),
        (2, None, None, D(10), D(13), D(-1)),
    ]


def shared_brands() -> Example:
    """Only the shared brand's two store lines total more than the average line amount of 20."""
    ids = {"class_id": 2, "category_id": 3}
    tables = {
        "date_dim": [day(1, year=2000, moy=11)],
        "item": [prefix_columns("i", item_sk=n, brand_id=n, **ids) for n in (1, 2)],
        "store_sales": [
            make_sale("ss", 1, 1, 1, quantity=3, list_price=10),
            make_sale("ss", 1, 2, 1),
            make_sale("ss", 2, 3, 1, quantity=1, list_price=25),
        ],
        "catalog_sales": [make_sale("cs", 1, 1, 1, quantity=2, list_price=10)],
        "web_sales": [make_sale("ws", 1, 1, 1, quantity=1, list_price=5)],
    }
    group_key = ("store", 1, 2, 3)
    return tables, [(n, *group_key[: 4 - n], *[None] * n, D(30), 2) for n in range(5)]


def best_customers() -> Example:
    """Customer 2 is at exactly 95% of the top spend; customer 3 exceeds 95% via an undated sale."""
    purchases = [(1, 1, 1, 20)] * 5 + [(2, 2, 1, "23.75")] * 4 + [(2, 3, None, 96)]
    tables = {
        "date_dim": [day(1, date=date(1999, 1, 5), year=1999, moy=1)],
        "item": [{"i_item_sk": n} for n in (1, 2)],
        "customer_dim": [{"c_customer_sk": n} for n in (1, 2, 3)],
        "store_sales": [
            make_sale(
                "ss",
                item,
                n,
                date_sk,
                customer_sk=customer,
                quantity=1,
                sales_price=price,
            )
            for n, (item, customer, date_sk, price) in enumerate(purchases)
        ],
        "catalog_sales": [
            make_sale(
                "cs",
                item,
                price,
                1,
                bill_customer_sk=customer,
                quantity=1,
                list_price=price,
            )
            for item, customer, price in [(1, 1, 1), (1, 2, 10), (2, 1, 100)]
        ],
        "web_sales": [
            make_sale("ws", 1, 1, 1, bill_customer_sk=3, quantity=2, list_price=500)
        ],
    }
    return tables, [(D(1001),)]


def month_dips() -> Example:
    """The mean is 100. March deviates by exactly 10%, and December has no following month."""
    months = [(1999, 12, 7), (2000, 1, 50), (2000, 3, 110), (2000, 12, 140)]
    tables = {
        "date_dim": [
            day(n, year=year, moy=moy) for n, (year, moy, _) in enumerate(months)
        ],
        "item": [prefix_columns("i", item_sk=1, category="C", brand="B")],
        "small_dims": [{"dim_sk": 1, "s_store_name": "S", "s_company_name": "K"}],
        "store_sales": [
            make_sale("ss", 1, n, n, store_sk=1, sales_price=month[2])
            for n, month in enumerate(months)
        ],
    }
    return tables, [("C", "B", "S", "K", 1, 2000, 100.0, D(50), D(7), D(110))]


def return_ranks() -> Example:
    """Items 1 and 2 tie on quantity ratio; item 4's return amount does not exceed the threshold."""
    lines = [(1, 4, 1, 30000), (2, 8, 2, 20000), (3, 2, 1, 10001), (4, 9, 1, 10000)]
    tables = {
        "date_dim": [day(1, year=2000, moy=12)],
        "web_sales": [
            make_sale(
                "ws", item, 1, 1, quantity=sold_quantity, net_paid=40000, net_profit=2
            )
            for item, sold_quantity, *_ in lines
        ],
        "channel_returns": [
            make_return("web", item, 1, return_quantity=quantity, return_amt=amount)
            for item, _, quantity, amount in lines
        ],
    }
    return tables, [
        ("web", 1, 0.25, 1, 3),
        ("web", 2, 0.25, 1, 2),
        ("web", 3, 0.5, 3, 1),
    ]


def days_to_return() -> Example:
    """Two sales and two returns share a join key, giving lags of 10, 35, 100 and 125 days."""
    tables = {
        "date_dim": [day(0), day(90), *(day(n, year=2000, moy=9) for n in (100, 125))],
        "small_dims": [{"dim_sk": 1, "s_store_name": "S"}],
        "store_sales": [
            make_sale("ss", 1, 1, n, store_sk=1, customer_sk=1) for n in (0, 90)
        ],
        "channel_returns": [
            make_return("store", 1, 1, returned_date_sk=n, returning_customer_sk=1)
            for n in (100, 125)
        ],
    }
    return tables, [("S", *[None] * 9, 1, 1, 0, 1, 1)]


def cross_sales() -> Example:
    """Two returned sales in 2000 are compared with one in 2001; an unreturned sale is excluded."""
    keys = {
        f"{kind}_sk": 1
        for kind in ("store", "promo", "hdemo", "cdemo", "customer", "addr")
    }
    current_keys = {"current_addr_sk": 2, "current_cdemo_sk": 2, "current_hdemo_sk": 1}
    first_date_keys = {"first_sales_date_sk": 1, "first_shipto_date_sk": 1}
    refunds = dict.fromkeys(("refunded_cash", "reversed_charge", "store_credit"), 1)
    tables = {
        "date_dim": [day(1, year=2000), day(2, year=2001)],
        "item": [
            prefix_columns(
                "i", item_sk=1, product_name="P", color="dim", current_price=45
            )
        ],
        "small_dims": [{"dim_sk": 1, "s_store_name": "S", "s_zip": "Z"}],
        "customer_dim": [
            prefix_columns("c", customer_sk=1, **current_keys, **first_date_keys)
        ],
        "customer_address": [
            prefix_columns("ca", address_sk=n, city=f"T{n}") for n in (1, 2)
        ],
        "customer_demographics": [
            prefix_columns("cd", demo_sk=n, marital_status=f"{n}") for n in (1, 2)
        ],
        "catalog_sales": [make_sale("cs", 1, 1, ext_list_price="6.01")],
        "store_sales": [
            make_sale(
                "ss", 1, order, date_sk, wholesale_cost=order, list_price=10, **keys
            )
            for order, date_sk in [(1, 1), (2, 1), (3, 2), (4, 2)]
        ],
        "channel_returns": [
            make_return("catalog", 1, 1, **refunds),
            *(make_return("store", 1, order) for order in (1, 2, 3)),
        ],
    }
    addresses = (None, None, "T1", None, None, None, "T2", None)
    return tables, [
        (1, "P", "S", "Z", *addresses, 2, D(3), D(20), None, 1, D(3), D(10), None)
    ]


def short_stock() -> Example:
    """Order 1 exceeds two same-week stock levels and order 2 one; order 3 ships within 5 days."""
    buyer_keys = {"bill_cdemo_sk": 1, "bill_hdemo_sk": 1}
    date_rows = [
        day(n, date=date(2001, 1, n), year=2001, week_seq=n // 7) for n in range(1, 9)
    ]
    tables = {
        "date_dim": date_rows,
        "item": [prefix_columns("i", item_sk=1, item_desc="D")],
        "customer_demographics": [prefix_columns("cd", demo_sk=1, marital_status="M")],
        "small_dims": [
            {"dim_sk": 1, "hd_buy_potential": "1001-5000", "w_warehouse_name": "W"}
        ],
        "catalog_sales": [
            make_sale(
                "cs",
                1,
                order,
                1,
                ship_date_sk=date_sk,
                quantity=units,
                promo_sk=order,
                **buyer_keys,
            )
            for order, date_sk, units in [(1, 7, 9), (2, 7, 5), (3, 6, 9)]
        ],
        "inventory": [
            prefix_columns(
                "inv",
                date_sk=date_sk,
                item_sk=1,
                warehouse_sk=1,
                quantity_on_hand=stock,
            )
            for date_sk, stock in [(2, 4), (3, 5), (4, None), (8, 0)]
        ],
    }
    return tables, [("D", "W", 0, 1, 2, 3)]


def declining_brands() -> Example:
    """The identical 2001 lines are deduplicated, and the 2002 line is net of its return."""
    ids = prefix_columns("i", brand_id=1, class_id=2, category_id=3, manufact_id=4)
    measures = {"quantity": 10, "ext_sales_price": 100}
    tables = {
        "date_dim": [day(1, year=2001), day(2, year=2002)],
        "item": [prefix_columns("i", item_sk=1, category="Sports") | ids],
        "store_sales": [
            make_sale("ss", 1, 1, 1, **measures),
            make_sale("ss", 1, 2, 2, **measures),
        ],
        "web_sales": [make_sale("ws", 1, 2, 1, **measures)],
        "channel_returns": [
            make_return("store", 1, 2, return_quantity=2, return_amt=30)
        ],
    }
    return tables, [(1, 2, 3, 4, 10, 8, -2, D(-30))]


def loyalty() -> Example:
    """Two customers' sales share a key but aggregate separately; a returned line is excluded."""
    purchases = [(1, 1, 1), (1, 2, 8), (2, 1, 50)]
    tables = {
        "date_dim": [day(1, year=2000)],
        "store_sales": [
            make_sale(
                "ss",
                1,
                order,
                1,
                customer_sk=customer,
                quantity=quantity,
                sales_price=quantity,
            )
            for order, customer, quantity in purchases
        ],
        "web_sales": [
            make_sale("ws", 1, 2, 1, bill_customer_sk=n, quantity=8) for n in (1, 2)
        ],
        "channel_returns": [make_return("store", 1, 2)],
    }
    return tables, [
        (1, 1, 2000, D("0.13"), 1, None, D(1), 8, D(0), D(0)),
        (1, 2, 2000, D("1.00"), 8, None, D(8), 8, D(0), D(0)),
    ]


def net_after_reason() -> Example:
    """Two distinct sales with the same key each join to both distinct returns for that key."""
    tables = {
        "small_dims": [{"dim_sk": 1, "r_reason_desc": "Did not like the warranty"}],
        "store_sales": [
            make_sale("ss", 1, 1, customer_sk=1, quantity=10, sales_price=1),
            make_sale("ss", 1, 1, customer_sk=2, quantity=1, sales_price=10),
        ],
        "channel_returns": [
            make_return("store", 1, 1, reason_sk=1, return_quantity=units)
            for units in (None, 1)
        ],
    }
    return tables, [(1, D(19)), (2, D(10))]


EXAMPLES: dict[str, Callable[[], Example]] = {
    "q05": outlets,
    "q14a": shared_brands,
    "q23a": best_customers,
    "q47": month_dips,
    "q49": return_ranks,
    "q50": days_to_return,
    "q64": cross_sales,
    "q72": short_stock,
    "q75": declining_brands,
    "q78": loyalty,
    "q93": net_after_reason,
}


@pytest.fixture(scope="module", params=["spark", "frugal_spark", "shuffling_spark"])
def answers(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[dict[str, Future]]:
    """Run the selected reports concurrently, each on its own example tables."""
    spark = request.getfixturevalue(request.param)
    folder = tmp_path_factory.mktemp("examples")

    def run_report(code: str) -> list:
        return REPORTS[code](
            spark, write_tables(folder / code, **EXAMPLES[code]()[0])
        ).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            code: pool.submit(run_report, code)
            for code in get_selected_param_values(request, "code")
        }


@pytest.mark.parametrize("code", EXAMPLES)
def test_report_matches_expected_rows(answers: dict[str, Future], code: str) -> None:
    assert_same_rows(answers[code].result(), EXAMPLES[code]()[1])
