"""Reports on prices, discounts and promotions, and their effect on sales."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    Between,
    all_of,
    any_of,
    count,
    days_around,
    days_before,
    days_from,
    highest,
    literal,
    matching,
    mean,
    money,
    ratio,
    total,
)
from tillhouse.model import CATALOG, STORE, WEB
from tillhouse.operators import (
    Dimension,
    against_group_mean,
    extend,
    lookup,
    narrow,
    near_orders,
    pair_with_returns,
    roll_up,
    summarize,
)
from tillhouse.sources import HOME, Mart, Source


class PriceBucket(NamedTuple):
    """A filter matching line items in the quantity range and at least one amount range."""

    quantity: tuple[int, int]
    list_price: tuple[float, float]
    coupon_amt: tuple[float, float]
    wholesale_cost: tuple[float, float]

    def condition(self) -> str:
        quantity_filter, *amount_filters = (
            matching(**{column: Between(*bounds)})
            for column, bounds in self._asdict().items()
        )
        return all_of(quantity_filter, any_of(*amount_filters))


# Default buckets for `list_price_buckets`.
PRICE_BUCKETS = (
    PriceBucket((0, 5), (11, 21), (460, 1460), (14, 34)),
    PriceBucket((6, 10), (91, 101), (1430, 2430), (32, 52)),
    PriceBucket((11, 15), (66, 76), (920, 1920), (4, 24)),
    PriceBucket((16, 20), (142, 152), (3054, 4054), (80, 100)),
    PriceBucket((21, 25), (135, 145), (14180, 15180), (38, 58)),
    PriceBucket((26, 30), (28, 38), (2513, 3513), (42, 62)),
)

_LINE_MEANS = {
    f"avg_{column}": mean(column)
    for column in ("quantity", "list_price", "coupon_amt", "sales_price")
}


def store_promo_item_means(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 1998,
    gender: str = "F",
    marital_status: str = "W",
    education: str = "Primary",
) -> DataFrame:
    """Average a demographic's store sales per item under non-email or non-event promotions."""
    mart = Mart(spark, source)
    return _promo_item_means(
        mart, STORE, year, _buyer_demographics(mart, gender, marital_status, education)
    )


def catalog_promo_item_means(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 1998,
    gender: str = "F",
    marital_status: str = "W",
    education: str = "Primary",
) -> DataFrame:
    """Average a demographic's catalog sales per item under non-email or non-event promotions."""
    mart = Mart(spark, source)
    return _promo_item_means(
        mart,
        CATALOG,
        year,
        _buyer_demographics(mart, gender, marital_status, education),
    )


def store_item_state_rollup(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 1998,
    states: Sequence[str] = ("TN",),
    gender: str = "F",
    marital_status: str = "W",
    education: str = "Primary",
) -> DataFrame:
    """Roll up a demographic segment's mean quantity and prices by item and store state."""
    mart = Mart(spark, source)
    return roll_up(
        mart.sales(STORE),
        mart.days(d_year=year),
        _buyer_demographics(mart, gender, marital_status, education),
        mart.stores("s_state", s_state=states),
        mart.items("i_item_id"),
        by=["i_item_id", "s_state"],
        **_LINE_MEANS,
    )


def promotional_share(
    spark: SparkSession,
    source: Source,
    *,
    category: str = "Books",
    year: int = 1999,
    month: int = 11,
    gmt_offset: float = -7,
) -> DataFrame:
    """Compute the mail, email or TV promotion share of category store revenue in a time zone."""
    mart = Mart(spark, source)
    advertised_expr = (
        "'Y' IN (p_channel_dmail, p_channel_email, p_channel_tv) AS advertised"
    )
    sales = lookup(
        mart.sales(STORE),
        mart.days(d_year=year, d_moy=month),
        mart.stores(s_gmt_offset=gmt_offset),
        mart.promotions(advertised_expr).optional(),
    )
    revenue = summarize(
        sales,
        mart.items(i_category=category),
        mart.customers(HOME),
        mart.homes(ca_gmt_offset=gmt_offset),
        promotional=money("ext_sales_price").where("advertised"),
        total=money("ext_sales_price"),
    )
    return extend(revenue, promotional_pct=ratio("promotional * 100", "total"))


def catalog_excess_discount(
    spark: SparkSession,
    source: Source,
    *,
    manufacturer: int = 269,
    start: str = "1998-03-18",
    days: int = 90,
    factor: float = 1.3,
) -> DataFrame:
    """Sum the catalog discounts that exceed `factor` times their item's mean discount."""
    return _excess_discount(
        Mart(spark, source), CATALOG, manufacturer, start, days, factor
    )


def web_excess_discount(
    spark: SparkSession,
    source: Source,
    *,
    manufacturer: int = 269,
    start: str = "1998-03-18",
    days: int = 90,
    factor: float = 1.3,
) -> DataFrame:
    """Sum the web discounts that exceed `factor` times their item's mean discount."""
    return _excess_discount(Mart(spark, source), WEB, manufacturer, start, days, factor)


def quantity_bucket_means(
    spark: SparkSession,
    source: Source,
    *,
    width: int = 20,
    thresholds: Sequence[int] = (25437, 22746, 9387, 10098, 18213),
) -> DataFrame:
    """Return the mean discount or mean profit of store sales for each quantity bucket.

    Buckets start at 1 and span `width`; those with a row count above their threshold use discount.
    """
    quantity_filter = matching(quantity=Between(1, width * len(thresholds)))
    sales = Mart(spark, source).sales(STORE).where(quantity_filter)
    bucket_stats = summarize(
        extend(sales, band=f"(quantity - 1) DIV {literal(width)} + 1"),
        by=["band"],
        lines=count(),
        discount=mean("ext_discount_amt"),
        profit=mean("net_profit"),
    )
    measures = {}
    for bucket, threshold in enumerate(thresholds, 1):
        mean_expr = f"if(lines > {literal(threshold)}, discount, profit)"
        measures[f"bucket{bucket}"] = highest(mean_expr).where(matching(band=bucket))
    return summarize(bucket_stats, **measures)


def list_price_buckets(
    spark: SparkSession,
    source: Source,
    *,
    buckets: Sequence[PriceBucket] = PRICE_BUCKETS,
) -> DataFrame:
    """Return one row with the mean, count and distinct count of store list prices per bucket.

    Rows are pre-aggregated by price, so all exact distinct counts come from one small shuffle.
    """
    predicates = {
        f"b{n}": PriceBucket(*bucket).condition() for n, bucket in enumerate(buckets, 1)
    }
    sales_filter = all_of("list_price IS NOT NULL", any_of(*predicates.values()))
    price_counts = summarize(
        Mart(spark, source).sales(STORE).where(sales_filter),
        by=["list_price"],
        **{
            bucket: count().where(predicate) for bucket, predicate in predicates.items()
        },
    )
    measures = {}
    for bucket in predicates:
        measures[f"{bucket}_avg"] = mean("list_price").weighted(bucket)
        measures[f"{bucket}_count"] = total(bucket).or_zero()
        measures[f"{bucket}_distinct"] = count().where(f"{bucket} > 0")
    return summarize(price_counts, **measures)


def net_sales_before_after(
    spark: SparkSession,
    source: Source,
    *,
    change_date: str = "1998-04-08",
    days: int = 30,
    prices: tuple[float, float] = (0.99, 1.49),
) -> DataFrame:
    """Sum catalog sales net of cash refunds before and after a price change, by state and item."""
    mart = Mart(spark, source)
    items = mart.items("i_item_id", i_current_price=Between(*prices))
    period = mart.days(
        f"{days_before(change_date)} AS early", where=days_around(change_date, days)
    )
    sales = lookup(mart.sales(CATALOG), period)
    sales_with_returns = pair_with_returns(
        narrow(sales, items),
        narrow(near_orders(mart.returns(CATALOG), sales), items),
        sold=["warehouse_sk", "early", "sales_price"],
        returned=["refunded_cash"],
        keep_unreturned=True,
    )
    net_sales = money("sales_price - coalesce(refunded_cash, 0)").or_zero()
    return summarize(
        sales_with_returns,
        mart.warehouses("w_state"),
        items,
        by=["w_state", "i_item_id"],
        weight="pairs",
        sales_before=net_sales.where("early"),
        sales_after=net_sales.where("NOT early"),
    )


def _buyer_demographics(
    mart: Mart, gender: str, marital_status: str, education: str
) -> Dimension:
    return mart.demographics(
        cd_gender=gender,
        cd_marital_status=marital_status,
        cd_education_status=education,
    )


def _promo_item_means(
    mart: Mart, channel: str, year: int, demographics: Dimension
) -> DataFrame:
    return summarize(
        mart.sales(channel),
        mart.days(d_year=year),
        demographics,
        mart.promotions(where="p_channel_email = 'N' OR p_channel_event = 'N'"),
        mart.items("i_item_id"),
        by=["i_item_id"],
        **_LINE_MEANS,
    )


def _excess_discount(
    mart: Mart, channel: str, manufacturer: int, start: str, days: int, factor: float
) -> DataFrame:
    discounts = summarize(
        mart.sales(channel),
        mart.days(where=days_from(start, days)),
        mart.items(i_manufact_id=manufacturer),
        by=["item_sk", "ext_discount_amt"],
        lines=count(),
    )
    excess_discounts = against_group_mean(
        discounts, ["item_sk"], "ext_discount_amt", ">", factor, weight="lines"
    )
    return summarize(
        excess_discounts, weight="lines", excess_discount=money("ext_discount_amt")
    )
