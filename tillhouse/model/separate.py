"""The retail schema as 25 tables, with a separate table per return channel and per lookup.

This is the usual layout in relational databases, where each foreign key references its own parent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

from tillhouse.model.definitions import ForeignKey, Schema, Table
from tillhouse.model.retail import (
    CATALOG,
    CHANNELS,
    DATE,
    INT,
    KEY,
    RETAIL,
    STORE,
    TEXT,
    WEB,
)


class LookupTableSpec(NamedTuple):
    """A lookup table stored in `small_dims` as rows of one `kind`, in columns with `prefix`."""

    kind: str
    prefix: str
    key: str


LOOKUP_TABLES = {
    "store": LookupTableSpec("store", "s_", "s_store_sk"),
    "warehouse": LookupTableSpec("warehouse", "w_", "w_warehouse_sk"),
    "call_center": LookupTableSpec("call_center", "cc_", "cc_call_center_sk"),
    "web_site": LookupTableSpec("web_site", "web_", "web_site_sk"),
    "web_page": LookupTableSpec("web_page", "wp_", "wp_web_page_sk"),
    "catalog_page": LookupTableSpec("catalog_page", "cp_", "cp_catalog_page_sk"),
    "ship_mode": LookupTableSpec("ship_mode", "sm_", "sm_ship_mode_sk"),
    "reason": LookupTableSpec("reason", "r_", "r_reason_sk"),
    "promotion": LookupTableSpec("promotion", "p_", "p_promo_sk"),
    "household_demographics": LookupTableSpec("household", "hd_", "hd_demo_sk"),
}

INCOME_BAND = Table(
    "income_band",
    {"ib_income_band_sk": KEY, "ib_lower_bound": INT, "ib_upper_bound": INT},
    primary_key=("ib_income_band_sk",),
)
TIME_DIM = Table(
    "time_dim",
    {f"t_{name}": INT for name in ("time_sk", "time", "hour", "minute", "second")},
    primary_key=("t_time_sk",),
)
VERSION = Table("dbgen_version", {"dv_version": TEXT, "dv_create_date": DATE})
# A report parameter, stored alongside the tables but not part of the schema.
ZIP_LIST = Table("zip_list", {"zl_zip": TEXT})

# Foreign keys in the returns table that apply only to some channels.
_CHANNELS_BY_COLUMN = {
    **{
        f"refunded_{dim}_sk": (CATALOG, WEB)
        for dim in ("customer", "cdemo", "hdemo", "addr")
    },
    "store_sk": (STORE,),
    "call_center_sk": (CATALOG,),
    "catalog_page_sk": (CATALOG,),
    "web_page_sk": (WEB,),
    "ship_mode_sk": (CATALOG,),
    "warehouse_sk": (CATALOG,),
}
# Channel-specific names for columns in the returns table.
_CHANNEL_COLUMN_NAMES = {
    STORE: {
        **{
            f"returning_{dim}_sk": f"{dim}_sk"
            for dim in ("customer", "cdemo", "hdemo", "addr")
        },
        "returned_time_sk": "return_time_sk",
        "order_number": "ticket_number",
    },
    CATALOG: {"return_amt": "return_amount"},
    WEB: {"store_credit": "account_credit"},
}
# A foreign key's parent table is inferred from the words before `_sk`.
_PARENTS = {
    **{name: name for name in (*LOOKUP_TABLES, "item", "customer")},
    "date": "date_dim",
    "time": "time_dim",
    "addr": "customer_address",
    "cdemo": "customer_demographics",
    "hdemo": "household_demographics",
    "promo": "promotion",
}
_UNCONSTRAINED = "c_customer_sk", "c_last_review_date_sk"


def get_returns_column_mapping(channel: str) -> dict[str, str]:
    """Map the `channel_returns` columns that apply to `channel` to their channel-specific names."""
    base_names = (
        name.removeprefix("rt_") for name in RETAIL["channel_returns"].columns
    )
    return {
        f"rt_{base_name}": f"{channel[0]}r_{_CHANNEL_COLUMN_NAMES[channel].get(base_name, base_name)}"
        for base_name in base_names
        if base_name != "channel"
        and channel in _CHANNELS_BY_COLUMN.get(base_name, CHANNELS)
    }


def _returns(channel: str) -> Table:
    column_mapping = get_returns_column_mapping(channel)
    types = RETAIL["channel_returns"].columns
    primary_key = column_mapping["rt_item_sk"], column_mapping["rt_order_number"]
    return Table(
        f"{channel}_returns",
        {alias: types[name] for name, alias in column_mapping.items()},
        primary_key,
    )


def _build_lookup_table(name: str) -> Table:
    _, prefix, key = LOOKUP_TABLES[name]
    shared_cols = RETAIL["small_dims"].columns.items()
    dim_cols = {
        column: sql_type
        for column, sql_type in shared_cols
        if column.startswith(prefix)
    }
    income_band_fk = (
        {"hd_income_band_sk": KEY} if name == "household_demographics" else {}
    )
    return Table(name, {key: KEY, **income_band_fk, **dim_cols}, (key,))


_CHILD_TABLES = (
    *RETAIL.select(f"{channel}_sales" for channel in CHANNELS),
    *map(_returns, CHANNELS),
    RETAIL["inventory"],
    replace(RETAIL["customer_dim"], name="customer"),
)
_TABLES = (
    *_CHILD_TABLES,
    *RETAIL.select(["item", "date_dim", "customer_address", "customer_demographics"]),
    *map(_build_lookup_table, LOOKUP_TABLES),
    INCOME_BAND,
    TIME_DIM,
    VERSION,
)


def _infer_foreign_keys() -> Iterator[ForeignKey]:
    for table in _CHILD_TABLES:
        for column in table.columns:
            for suffix, parent in _PARENTS.items():
                if column.endswith(f"_{suffix}_sk") and column not in _UNCONSTRAINED:
                    (parent_key,) = Schema(_TABLES)[parent].primary_key
                    yield ForeignKey(table.name, column, parent, parent_key)
    (band_key,) = INCOME_BAND.primary_key
    yield ForeignKey(
        "household_demographics", "hd_income_band_sk", INCOME_BAND.name, band_key
    )


SEPARATE = Schema(_TABLES, tuple(_infer_foreign_keys()))
