"""The star schema used by reports, independent of the source and its table layout."""

from __future__ import annotations

import re
from functools import partialmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import all_of, literal, matching
from tillhouse.operators import Dimension, Period, stack
from tillhouse.sources.tables import MONTH_NUMBER, Folder, Source, open_tables

# Foreign keys to a customer's current address, demographics and household.
HOME = "c_current_addr_sk"
PROFILE = "c_current_cdemo_sk"
HOUSEHOLD = "c_current_hdemo_sk"

# The date dimension and lookup tables do not grow with the facts, and their low-cardinality keys
# would skew a shuffle. Broadcast them up to this size, regardless of the session's threshold.
MAX_LOOKUP_TABLE_BYTES = 64 * 1024 * 1024

_FACT_PREFIX = re.compile(r"^(ss|cs|ws|rt|sr|cr|wr|inv)_(bill_|returning_)?")
# Canonical names for equivalent columns that are named differently across channels.
_CANONICAL_NAMES = {
    "sold_date_sk": "date_sk",
    "returned_date_sk": "date_sk",
    "sold_time_sk": "time_sk",
    "return_time_sk": "returned_time_sk",
    "ticket_number": "order_number",
    "return_amount": "return_amt",
    "account_credit": "store_credit",
}


class Mart:
    """Fact tables with channel-neutral column names, and dimensions ready to join to them.

    Table prefixes are stripped from fact columns. `date_sk` is the sale, return or inventory date,
    `order_number` is the ticket or order number, and `customer_sk`, `cdemo_sk`, `hdemo_sk` and
    `addr_sk` refer to the billed or returning customer.

    Each dimension method takes the columns to select (SQL expressions) and row filters:
    `mart.items("i_brand", i_manager_id=7, where="i_current_price > 50")`.

    Returns may be stored in `channel_returns` or in one table per channel, lookup tables in
    `small_dims` or separately, and customers in `customer_dim` or `customer`.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self._tables = open_tables(spark, source)

    def sales(self, *channels: str) -> DataFrame:
        """Read the sales line items for the given channels, with a `channel` column."""
        return stack(self._facts(f"{channel}_sales", channel) for channel in channels)

    def returns(self, *channels: str) -> DataFrame:
        """Read the returns for the given channels, with a `channel` column."""
        if self._tables.has("channel_returns"):
            return self._facts("channel_returns").where(matching(channel=channels))
        return stack(self._facts(f"{channel}_returns", channel) for channel in channels)

    def inventory(self) -> DataFrame:
        return self._facts("inventory")

    def listed_zips(self) -> DataFrame:
        """Return the stored list of ZIP codes in a `zip` column."""
        for name in ("small_dims", "zip_list"):
            if self._tables.has(name):
                return self._tables.table(name).selectExpr("zl_zip AS zip")
        raise LookupError(
            "this source stores no list of ZIP codes; give the report its `zips`"
        )

    def days(self, *columns: str, where: str = "TRUE", **filters: Any) -> Dimension:
        """Return a date period; `columns` and `where` may use window functions over all dates."""
        filter_flag = f"{all_of(where, matching(**filters))} AS chosen"
        keys = "d_date_sk AS date_sk", MONTH_NUMBER
        days = self._tables.table("date_dim").selectExpr(*keys, *columns, filter_flag)
        return Period.of(
            days.where("chosen").drop("chosen"), "date_sk", MAX_LOOKUP_TABLE_BYTES
        )

    def calendar(self, *columns: str, **filters: Any) -> Dimension:
        """Return dates as a regular dimension, for lookups that cannot prune the fact table."""
        df = self._choose("date_dim", "d_date_sk AS date_sk", *columns, **filters)
        return Dimension.of(df, "date_sk", MAX_LOOKUP_TABLE_BYTES)

    def items(self, *columns: str, **filters: Any) -> Dimension:
        df = self._choose("item", "i_item_sk AS item_sk", *columns, **filters)
        return Dimension.of(df, "item_sk")

    def customers(self, *columns: str, **filters: Any) -> Dimension:
        name = "customer_dim" if self._tables.has("customer_dim") else "customer"
        df = self._choose(name, "c_customer_sk AS customer_sk", *columns, **filters)
        return Dimension.of(df, "customer_sk")

    def addresses(self, *columns: str, **filters: Any) -> Dimension:
        df = self._choose(
            "customer_address", "ca_address_sk AS addr_sk", *columns, **filters
        )
        return Dimension.of(df, "addr_sk")

    def homes(self, *columns: str, **filters: Any) -> Dimension:
        """Return customers' current addresses; join `customers(HOME)` first."""
        return self.addresses(*columns, **filters).via(HOME)

    def demographics(self, *columns: str, **filters: Any) -> Dimension:
        key = "cd_demo_sk AS cdemo_sk"
        df = self._choose("customer_demographics", key, *columns, **filters)
        return Dimension.of(df, "cdemo_sk", MAX_LOOKUP_TABLE_BYTES)

    def _code_list(
        self, name: str, source_key: str, join_key: str, *columns: str, **filters: Any
    ) -> Dimension:
        if self._tables.has("small_dims"):
            name, source_key = "small_dims", "dim_sk"
        df = self._choose(name, f"{source_key} AS {join_key}", *columns, **filters)
        return Dimension.of(df, join_key, MAX_LOOKUP_TABLE_BYTES)

    stores = partialmethod(_code_list, "store", "s_store_sk", "store_sk")
    warehouses = partialmethod(
        _code_list, "warehouse", "w_warehouse_sk", "warehouse_sk"
    )
    call_centers = partialmethod(
        _code_list, "call_center", "cc_call_center_sk", "call_center_sk"
    )
    web_sites = partialmethod(_code_list, "web_site", "web_site_sk", "web_site_sk")
    web_pages = partialmethod(_code_list, "web_page", "wp_web_page_sk", "web_page_sk")
    catalog_pages = partialmethod(
        _code_list, "catalog_page", "cp_catalog_page_sk", "catalog_page_sk"
    )
    ship_modes = partialmethod(
        _code_list, "ship_mode", "sm_ship_mode_sk", "ship_mode_sk"
    )
    reasons = partialmethod(_code_list, "reason", "r_reason_sk", "reason_sk")
    promotions = partialmethod(_code_list, "promotion", "p_promo_sk", "promo_sk")
    households = partialmethod(
        _code_list, "household_demographics", "hd_demo_sk", "hdemo_sk"
    )

    def _facts(self, name: str, channel: str | None = None) -> DataFrame:
        read = (
            self._tables.with_month
            if isinstance(self._tables, Folder)
            else self._tables.table
        )
        return normalize_fact_columns(read(name), channel)

    def _choose(
        self, name: str, *columns: str, where: str = "", **filters: Any
    ) -> DataFrame:
        df = self._tables.table(name)
        if name == "household_demographics":
            bands = self._tables.table("income_band").selectExpr(
                "ib_income_band_sk AS hd_income_band_sk",
                "ib_lower_bound",
                "ib_upper_bound",
            )
            df = df.join(bands, "hd_income_band_sk", "left")
        if filters:
            df = df.where(matching(**filters))
        return (df.where(where) if where else df).selectExpr(*columns)


def neutral_name(column: str) -> str:
    """Return the name that `Mart` uses for a stored fact column such as `ws_bill_addr_sk`."""
    name = _FACT_PREFIX.sub("", column)
    return _CANONICAL_NAMES.get(name, name)


def normalize_fact_columns(df: DataFrame, channel: str | None = None) -> DataFrame:
    """Apply channel-neutral column names to batch or streaming facts and add `channel` if given."""
    renamed = df.toDF(*map(neutral_name, df.columns))
    return (
        renamed.selectExpr("*", f"{literal(channel)} AS channel")
        if channel
        else renamed
    )
