"""Customer reports: high-value customers, segments and spending growth by channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    Between,
    Measure,
    all_of,
    calendar_months,
    compare,
    count,
    grew_faster,
    highest,
    line_amount,
    literal,
    matching,
    money,
    total,
    worth,
)
from tillhouse.model import CATALOG, STORE, WEB
from tillhouse.operators import (
    Dimension,
    broadcast_if_small,
    extend,
    lookup,
    narrow,
    prefilter,
    project,
    summarize,
    with_overall,
)
from tillhouse.sources import HOME, HOUSEHOLD, PROFILE, Mart, Source
from tillhouse.storage import checkpoint

_IDENTITY = ("c_customer_id", "c_first_name", "c_last_name")
_CONTACT = (*_IDENTITY, "c_email_address")


def catalog_growth_customers(
    spark: SparkSession, source: Source, *, year: int = 2001
) -> DataFrame:
    """Return customers whose catalog spending grew faster than their store and web spending.

    Growth is measured from `year` to the next. Spending is the mean of a line's discounted margin
    and its price; the sum is used instead because dividing by two does not affect growth ratios.
    """
    spending_expr = (
        "ext_list_price - ext_wholesale_cost - ext_discount_amt + ext_sales_price"
    )
    measure = total(line_amount(spending_expr))
    return _customers_with_faster_growth(
        Mart(spark, source), CATALOG, [STORE, WEB], measure, year, _CONTACT
    )


def web_growth_customers(
    spark: SparkSession, source: Source, *, year: int = 2001
) -> DataFrame:
    """Return customers whose web spending grew faster than their store spending after `year`."""
    measure = total(line_amount("ext_list_price - ext_discount_amt"))
    return _customers_with_faster_growth(
        Mart(spark, source), WEB, [STORE], measure, year, _CONTACT
    )


def web_peak_growth_customers(
    spark: SparkSession, source: Source, *, year: int = 2001
) -> DataFrame:
    """Return customers whose largest payment grew faster on the web than in stores after `year`."""
    return _customers_with_faster_growth(
        Mart(spark, source), WEB, [STORE], highest("net_paid"), year, _IDENTITY
    )


def best_customer_frequent_total(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 1999,
    month: int = 1,
    share: float = 0.95,
    daily_lines: int = 4,
) -> DataFrame:
    """Sum one month's catalog and web sales of frequent items to the top store customers.

    A frequent item has more than `daily_lines` store sales lines on at least one day in the four
    years starting at `year`. A top customer's lifetime store spend exceeds `share` of the highest
    customer spend in those years.
    """
    purchases = _frequent_item_purchases(
        Mart(spark, source), year, month, share, daily_lines
    )
    return summarize(purchases, sales=money("sales"))


def best_customer_frequent_names(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 1999,
    month: int = 1,
    share: float = 0.95,
    daily_lines: int = 4,
) -> DataFrame:
    """Return the sales from `best_customer_frequent_total` by channel and customer name."""
    mart = Mart(spark, source)
    name_cols = ("c_last_name", "c_first_name")
    return summarize(
        _frequent_item_purchases(mart, year, month, share, daily_lines),
        mart.customers(*name_cols),
        by=["channel", *name_cols],
        sales=money("sales"),
    )


def follow_up_revenue_segments(
    spark: SparkSession,
    source: Source,
    *,
    category: str = "Jewelry",
    item_class: str = "consignment",
    year: int = 1999,
    month: int = 3,
    step: int = 50,
) -> DataFrame:
    """Segment catalog and web buyers of an item class by store revenue in the next three months.

    A customer's revenue is counted once for each store in their home county.
    """
    mart = Mart(spark, source)
    buyers = summarize(
        mart.sales(CATALOG, WEB),
        mart.days(d_year=year, d_moy=month),
        mart.items(i_category=category, i_class=item_class),
        by=["customer_sk"],
        lines=count(),
    )
    revenues = summarize(
        mart.sales(STORE),
        mart.days(where=calendar_months(year, month + 1, 3)),
        Dimension.of(checkpoint(buyers.select("customer_sk")), "customer_sk"),
        by=["customer_sk"],
        revenue=total("ext_sales_price"),
    )
    keys = ["ca_county", "ca_state"]
    stores = mart.stores("s_county AS ca_county", "s_state AS ca_state").rows
    store_counts = broadcast_if_small(summarize(stores, by=keys, stores=count()))
    joined = lookup(revenues, mart.customers(HOME), mart.homes(*keys)).join(
        store_counts, keys
    )
    segments = summarize(
        extend(joined, segment=f"revenue * stores DIV {literal(step)}"),
        by=["segment"],
        customer_count=count(),
    )
    return extend(segments, segment_base=f"segment * {literal(step)}")


def income_band_customers(
    spark: SparkSession,
    source: Source,
    *,
    city: str = "Hopewell",
    income: tuple[int, int] = (32287, 82287),
) -> DataFrame:
    """List a city's customers in an income range, with their demographic's store return count."""
    mart = Mart(spark, source)
    return_counts = summarize(
        mart.returns(STORE), mart.demographics(), by=["cdemo_sk"], return_count=count()
    )
    min_income, max_income = map(literal, income)
    income_filter = f"ib_lower_bound >= {min_income} AND ib_upper_bound <= {max_income}"
    customers = lookup(
        mart.customers(*_IDENTITY, HOME, PROFILE, HOUSEHOLD).rows,
        mart.households(where=income_filter).via(HOUSEHOLD),
        mart.homes(ca_city=city),
        Dimension.of(checkpoint(return_counts), "cdemo_sk").via(PROFILE),
    )
    return project(
        customers,
        "customer_sk AS c_customer_sk",
        "c_customer_id",
        customer_name="concat(nvl(c_last_name, ''), ', ', nvl(c_first_name, ''))",
        return_count="return_count",
    )


def _customers_with_faster_growth(
    mart: Mart,
    target: str,
    others: Sequence[str],
    measure: Measure,
    year: int,
    customer_cols: Sequence[str],
) -> DataFrame:
    """Return customers whose `measure` grew faster in the `target` channel than in all `others`.

    Conditional aggregation covers all channels and both years in one shuffle, avoiding a self-join.
    """
    columns = {
        channel: (f"{channel}_before", f"{channel}_after")
        for channel in (target, *others)
    }
    yearly = summarize(
        lookup(mart.sales(*columns), mart.days("d_year", d_year=[year, year + 1])),
        by=["customer_sk"],
        **{
            name: measure.where(matching(channel=channel, d_year=sold_year))
            for channel, names in columns.items()
            for sold_year, name in enumerate(names, year)
        },
    )
    growth_filter = all_of(
        *(grew_faster(columns[target], columns[other]) for other in others)
    )
    customers = lookup(yearly.where(growth_filter), mart.customers(*customer_cols))
    return customers.selectExpr("customer_sk AS c_customer_sk", *customer_cols)


def _frequent_item_purchases(
    mart: Mart, year: int, month: int, share: float, daily_lines: int
) -> DataFrame:
    years = Between(year, year + 3)
    top_customers = _best_customers(mart, years, share)
    monthly_sales = summarize(
        narrow(mart.sales(CATALOG, WEB), top_customers),
        mart.days(d_year=year, d_moy=month),
        by=["channel", "customer_sk", "item_sk"],
        sales=worth("quantity", "list_price"),
    )
    purchases = checkpoint(lookup(monthly_sales, top_customers, mart.items()))
    # Counting lines per item and day is the expensive step, so prefilter to the purchased items.
    daily_counts = summarize(
        prefilter(mart.sales(STORE), purchases, ["item_sk"]),
        mart.days("d_date", d_year=years),
        by=["item_sk", "d_date"],
        lines=count(),
    )
    frequent_items = daily_counts.where(f"lines > {literal(daily_lines)}").select(
        "item_sk"
    )
    return purchases.join(frequent_items, "item_sk", "left_semi")


def _best_customers(mart: Mart, years: Between, share: float) -> Dimension:
    spend = worth("quantity", "sales_price")
    customer_spend = summarize(
        lookup(
            mart.sales(STORE),
            mart.calendar("TRUE AS in_years", d_year=years).optional(),
        ),
        by=["customer_sk"],
        lifetime=spend,
        recent=spend.where("in_years"),
    )
    matched_spend = checkpoint(lookup(customer_spend, mart.customers()))
    with_max_spend = with_overall(
        matched_spend, summarize(matched_spend, record=highest("recent"))
    )
    top_customers = with_max_spend.where(compare("lifetime", ">", share, "record"))
    return Dimension.of(top_customers.select("customer_sk"), "customer_sk")
