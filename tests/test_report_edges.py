"""Test reports on hand-built rows covering edge cases that are rare in the sample data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    reference_sql,
    run_sql,
    get_table_scan,
    write_tables,
)
from tillhouse.reports import (
    REPORTS,
    assortment,
    brands,
    hierarchies,
    outlets,
    rebuys,
    returns,
    shipping,
    stock,
)


def day(date_sk: int, **columns: object) -> dict:
    return {
        "d_date_sk": date_sk,
        **{f"d_{name}": value for name, value in columns.items()},
    }


def prefix_columns(prefix: str, **columns: object) -> dict:
    return {f"{prefix}_{name}": value for name, value in columns.items()}


def test_fee_at_threshold_is_not_an_outlier(
    spark: SparkSession, tmp_path: Path
) -> None:
    fees = {
        1: [(1, "0.12"), (None, "0.09"), (99, "0.09")],
        2: [(1, "0.13"), (2, "0.08")],
    }
    folder = write_tables(
        tmp_path,
        date_dim=[day(1, year=2000)],
        small_dims=[{"dim_sk": store, "s_state": "TN"} for store in fees],
        customer_dim=[
            prefix_columns("c", customer_sk=n, customer_id=f"C{n}") for n in (1, 2)
        ],
        channel_returns=[
            prefix_columns(
                "rt", channel="store", returned_date_sk=1, store_sk=store, fee=fee
            )
            | {"rt_returning_customer_sk": customer}
            for store, customer_fees in fees.items()
            for customer, fee in customer_fees
        ],
    )
    outliers = returns.store_return_fee_outliers(spark, folder).collect()
    assert_same_rows(outliers, [(1, 2, "C1", Decimal("0.13"))])


def test_tied_items_are_joined_by_rank_and_unknown_items_affect_ranking(
    spark: SparkSession, tmp_path: Path
) -> None:
    profits = {1: [10], 2: [5, 15], 3: [20], 4: [30], 5: [20, 30, 40], 6: [1]}
    folder = write_tables(
        tmp_path,
        item=[
            prefix_columns("i", item_sk=n, product_name=f"P{n}")
            for n in (1, 2, 3, 4, 6)
        ],
        store_sales=[
            *(
                prefix_columns(
                    "ss", store_sk=2, item_sk=item, hdemo_sk=1, net_profit=profit
                )
                for item, item_profits in profits.items()
                for profit in item_profits
            ),
            prefix_columns("ss", store_sk=2, item_sk=1, net_profit=10),
        ],
    )
    pairs_df = assortment.best_and_worst_items(spark, folder)
    assert_matches_sql(
        pairs_df, reference_sql("reports", "best_and_worst_items"), folder
    )
    actual = sorted(row[:3] for row in pairs_df.collect())
    assert actual == [(1, 4, 1), (2, 4, 1), (3, 3, 3), (4, 1, 4), (4, 2, 4)]


def test_call_center_sales_are_cross_joined_with_returns(
    spark: SparkSession, tmp_path: Path
) -> None:
    folder = write_tables(
        tmp_path,
        date_dim=[day(1, date=date(1998, 8, 4))],
        catalog_sales=[
            prefix_columns(
                "cs",
                sold_date_sk=1,
                call_center_sk=1,
                ext_sales_price=100,
                net_profit=10,
            ),
            prefix_columns("cs", sold_date_sk=1, ext_sales_price=7),
        ],
        channel_returns=[
            prefix_columns("rt", channel="catalog", returned_date_sk=1, **amounts)
            for amounts in (
                {"call_center_sk": 1, "return_amt": 5, "net_loss": 1},
                {"call_center_sk": 2, "return_amt": 6, "net_loss": 2},
                {"return_amt": 1},
            )
        ],
    )
    rollup_df = outlets.outlet_key_profit_rollup(spark, folder)
    rows = assert_matches_sql(
        rollup_df, reference_sql("reports", "outlet_key_profit_rollup"), folder
    )
    assert (0, "catalog channel", 1, 300, 12, 17) in rows
    assert (0, "catalog channel", None, 21, 12, None) in rows


def test_null_warehouse_lines_count_only_for_returned_orders(
    any_spark: SparkSession, tmp_path: Path
) -> None:
    orders = {1: [1, 2, 3, None], 2: [1, 2, None], 3: [1, 1, None]}
    shipment = prefix_columns(
        "ws", ship_date_sk=1, ship_addr_sk=1, web_site_sk=1, ext_ship_cost=1
    )
    folder = write_tables(
        tmp_path,
        date_dim=[day(1, date=date(1999, 6, 30))],
        customer_address=[prefix_columns("ca", address_sk=1, state="TX")],
        small_dims=[{"dim_sk": 1, "web_company_name": "pri"}],
        web_sales=[
            shipment
            | prefix_columns(
                "ws", order_number=order, item_sk=item, warehouse_sk=warehouse
            )
            for order, warehouses in orders.items()
            for item, warehouse in enumerate(warehouses)
        ],
        channel_returns=[
            prefix_columns("rt", channel=channel, order_number=order, item_sk=item)
            for channel, order, item in (("web", 1, 8), ("web", 1, 9), ("store", 2, 0))
        ],
    )
    assert shipping.web_split_orders_kept(any_spark, folder).collect() == [(1, 2, None)]
    assert shipping.web_split_orders_returned(any_spark, folder).collect() == [
        (1, 4, None)
    ]


def test_rebuy_quantities_use_weights_to_avoid_join_explosion(
    any_spark: SparkSession, tmp_path: Path
) -> None:
    num_rows = 2000
    sale = prefix_columns(
        "ss", sold_date_sk=1, item_sk=1, ticket_number=1, customer_sk=1, store_sk=1
    )
    store_return = prefix_columns(
        "rt", channel="store", returned_date_sk=1, item_sk=1, order_number=1
    )
    order = prefix_columns(
        "cs", sold_date_sk=1, item_sk=1, bill_customer_sk=1, quantity=5
    )
    folder = write_tables(
        tmp_path,
        date_dim=[day(1, year=1999, moy=4)],
        item=[prefix_columns("i", item_sk=1, item_id="I")],
        small_dims=[{"dim_sk": 1}],
        store_sales=[sale | {"ss_quantity": 3}] * num_rows,
        channel_returns=[store_return | {"rt_returning_customer_sk": 1}] * num_rows,
        catalog_sales=[order | {"cs_order_number": n} for n in range(num_rows)],
    )
    quantities = rebuys.rebuy_quantities(any_spark, folder).collect()
    assert quantities == [
        ("I", None, None, None, 3 * num_rows**3, None, 5 * num_rows**3)
    ]


def test_volatility_thresholds_are_exclusive(
    spark: SparkSession, tmp_path: Path
) -> None:
    # The coefficients of variation for items 1, 2 and 3 are exactly 1, 1.5 and 2.
    stock_levels = {
        1: [0, 7, 14],
        2: [0, 0, 0, 0, 0, 0, 9, 9, 9],
        3: [0, 0, 0, 8],
        4: [0, 0],
        5: [3],
    }
    folder = write_tables(
        tmp_path,
        date_dim=[
            day(month * 10 + n, year=1998, moy=month)
            for month in (4, 5)
            for n in range(9)
        ],
        item=[prefix_columns("i", item_sk=item) for item in stock_levels],
        small_dims=[{"dim_sk": 1}],
        inventory=[
            prefix_columns("inv", date_sk=month * 10 + n, item_sk=item, warehouse_sk=1)
            | {"inv_quantity_on_hand": quantity}
            for month in (4, 5)
            for item, quantities in stock_levels.items()
            for n, quantity in enumerate(quantities)
        ],
    )
    volatile_df = stock.volatile_stock(spark, folder).select(
        "inv_item_sk", "very_volatile"
    )
    assert_same_rows(volatile_df.collect(), [(2, False), (3, True)])


def test_top_month_is_ranked_when_product_total_is_zero(
    spark: SparkSession, tmp_path: Path
) -> None:
    quantities = {1: [30, 30], 2: [20, 20], 3: [500, -500]}
    folder = write_tables(
        tmp_path,
        date_dim=[
            day(month, month_seq=1211 + month, moy=month, qoy=month) for month in (1, 2)
        ],
        item=[
            prefix_columns("i", item_sk=n, category="Toys", product_name=f"P{n}")
            for n in quantities
        ],
        small_dims=[{"dim_sk": 1}],
        store_sales=[
            prefix_columns(
                "ss",
                sold_date_sk=month,
                item_sk=item,
                store_sk=1,
                sales_price=1,
                quantity=n,
            )
            for item, monthly_quantities in quantities.items()
            for month, n in enumerate(monthly_quantities, 1)
        ],
    )
    top_df = hierarchies.top_sales_per_category(spark, folder, ranks=2)
    sql = reference_sql("reports", "top_sales_per_category").replace("<= 100", "<= 2")
    assert_matches_sql(top_df, sql, folder)
    assert {row.sales for row in top_df.where("i_category = 'Toys'").collect()} == {500}


def test_zip_codes_can_be_passed_as_argument(
    spark: SparkSession, sample_tables: Path
) -> None:
    _, zip_rows = run_sql(
        "SELECT zl_zip FROM small_dims WHERE zl_zip IS NOT NULL", sample_tables
    )
    profits_df = REPORTS["q08"](
        spark, sample_tables, zips=[code for (code,) in zip_rows]
    )
    sql = reference_sql("reports", "preferred_zip_store_profit")
    assert assert_matches_sql(profits_df, sql, sample_tables)


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(
    spark: SparkSession, sample_tables: Path
) -> None:
    scan = get_table_scan(
        brands.manager_top_brands(spark, sample_tables), "store_sales"
    )
    assert "GreaterThanOrEqual(ss_sold_date_sk" in scan
    assert "LessThanOrEqual(ss_sold_date_sk" in scan
    assert "In(ss_sold_date_sk" in scan
    assert scan.partition("ReadSchema")[2].count("ss_") == 3


@pytest.mark.parametrize(
    "report", ["q04", "q09", "q28", "q38", "q47", "q65", "q88", "q98"]
)
def test_store_sales_is_scanned_once(
    shuffling_spark: SparkSession, sample_tables: Path, report: str
) -> None:
    result_df = REPORTS[report](shuffling_spark, sample_tables)
    result_df.collect()
    final_plan = physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet [ss_") == 1
