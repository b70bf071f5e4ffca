"""The retail star schema: three sales channels, their returns, inventory, and the dimensions.

Columns are listed in stored order, which is also the order of the fields in a delivered line.
"""

from __future__ import annotations

from collections.abc import Iterator

from tillhouse.model.definitions import ForeignKey, Schema, Table

STORE, CATALOG, WEB = CHANNELS = ("store", "catalog", "web")

KEY = "bigint"
INT = "int"
TEXT = "string"
DATE = "date"
MONEY, HOURS = "decimal(7,2)", "decimal(5,2)"


def _expand_columns(prefix: str, *column_groups: tuple[str, str]) -> dict[str, str]:
    """Expand (type, space-separated names) groups into prefixed columns."""
    return {
        prefix + name: sql_type
        for sql_type, names in column_groups
        for name in names.split()
    }


def _customer_keys(role: str) -> tuple[str, str]:
    """Return the four customer dimension keys for a role, such as the bill-to customer."""
    return KEY, " ".join(
        f"{role}{dim}_sk" for dim in ("customer", "cdemo", "hdemo", "addr")
    )


_SOLD_DATE_TIME_KEYS = (KEY, "sold_date_sk"), (INT, "sold_time_sk")
_PRICING = (
    (INT, "quantity"),
    (MONEY, "wholesale_cost list_price sales_price ext_discount_amt ext_sales_price"),
    (MONEY, "ext_wholesale_cost ext_list_price ext_tax coupon_amt"),
)
_SHIPPED_PAYMENT = (
    MONEY,
    "ext_ship_cost net_paid net_paid_inc_tax net_paid_inc_ship net_paid_inc_ship_tax net_profit",
)
_STREET_ADDRESS = (
    TEXT,
    "street_number street_name street_type suite_number city county state zip",
)

STORE_SALES = Table(
    "store_sales",
    _expand_columns(
        "ss_",
        *_SOLD_DATE_TIME_KEYS,
        (KEY, "item_sk"),
        _customer_keys(""),
        (KEY, "store_sk promo_sk ticket_number"),
        *_PRICING,
        (MONEY, "net_paid net_paid_inc_tax net_profit"),
    ),
    primary_key=("ss_item_sk", "ss_ticket_number"),
)
CATALOG_SALES = Table(
    "catalog_sales",
    _expand_columns(
        "cs_",
        *_SOLD_DATE_TIME_KEYS,
        (KEY, "ship_date_sk"),
        _customer_keys("bill_"),
        _customer_keys("ship_"),
        (KEY, "call_center_sk catalog_page_sk ship_mode_sk warehouse_sk"),
        (KEY, "item_sk promo_sk order_number"),
        *_PRICING,
        _SHIPPED_PAYMENT,
    ),
    primary_key=("cs_item_sk", "cs_order_number"),
)
WEB_SALES = Table(
    "web_sales",
    _expand_columns(
        "ws_",
        *_SOLD_DATE_TIME_KEYS,
        (KEY, "ship_date_sk item_sk"),
        _customer_keys("bill_"),
        _customer_keys("ship_"),
        (
            KEY,
            "web_page_sk web_site_sk ship_mode_sk warehouse_sk promo_sk order_number",
        ),
        *_PRICING,
        _SHIPPED_PAYMENT,
    ),
    primary_key=("ws_item_sk", "ws_order_number"),
)
CHANNEL_RETURNS = Table(
    "channel_returns",
    _expand_columns(
        "rt_",
        (TEXT, "channel"),
        (KEY, "returned_date_sk"),
        (INT, "returned_time_sk"),
        (KEY, "item_sk order_number"),
        _customer_keys("refunded_"),
        _customer_keys("returning_"),
        (KEY, "store_sk call_center_sk catalog_page_sk web_page_sk"),
        (KEY, "ship_mode_sk warehouse_sk reason_sk"),
        (INT, "return_quantity"),
        (MONEY, "return_amt return_tax return_amt_inc_tax fee return_ship_cost"),
        (MONEY, "refunded_cash reversed_charge store_credit net_loss"),
    ),
    primary_key=("rt_channel", "rt_item_sk", "rt_order_number"),
)
INVENTORY = Table(
    "inventory",
    _expand_columns(
        "inv_", (KEY, "date_sk item_sk warehouse_sk"), (INT, "quantity_on_hand")
    ),
    primary_key=("inv_date_sk", "inv_item_sk", "inv_warehouse_sk"),
)
ITEM = Table(
    "item",
    _expand_columns(
        "i_",
        (KEY, "item_sk"),
        (TEXT, "item_id"),
        (DATE, "rec_start_date rec_end_date"),
        (TEXT, "item_desc"),
        (MONEY, "current_price wholesale_cost"),
        (INT, "brand_id"),
        (TEXT, "brand"),
        (INT, "class_id"),
        (TEXT, "class"),
        (INT, "category_id"),
        (TEXT, "category"),
        (INT, "manufact_id"),
        (TEXT, "manufact"),
        (TEXT, "size formulation color units container"),
        (INT, "manager_id"),
        (TEXT, "product_name"),
    ),
    primary_key=("i_item_sk",),
    not_null=("i_item_id",),
)
DATE_DIM = Table(
    "date_dim",
    _expand_columns(
        "d_",
        (KEY, "date_sk"),
        (TEXT, "date_id"),
        (DATE, "date"),
        (INT, "month_seq week_seq quarter_seq year dow moy dom qoy"),
        (TEXT, "day_name quarter_name holiday weekend"),
    ),
    primary_key=("d_date_sk",),
    not_null=("d_date_id",),
)
CUSTOMER_DIM = Table(
    "customer_dim",
    _expand_columns(
        "c_",
        (KEY, "customer_sk"),
        (TEXT, "customer_id"),
        (KEY, "current_cdemo_sk current_hdemo_sk current_addr_sk"),
        (KEY, "first_shipto_date_sk first_sales_date_sk"),
        (TEXT, "salutation first_name last_name preferred_cust_flag"),
        (INT, "birth_day birth_month birth_year"),
        (TEXT, "birth_country login email_address"),
        (KEY, "last_review_date_sk"),
    ),
    primary_key=("c_customer_sk",),
    not_null=("c_customer_id",),
)
CUSTOMER_ADDRESS = Table(
    "customer_address",
    _expand_columns(
        "ca_",
        (KEY, "address_sk"),
        (TEXT, "address_id"),
        _STREET_ADDRESS,
        (TEXT, "country"),
        (HOURS, "gmt_offset"),
        (TEXT, "location_type"),
    ),
    primary_key=("ca_address_sk",),
    not_null=("ca_address_id",),
)
CUSTOMER_DEMOGRAPHICS = Table(
    "customer_demographics",
    _expand_columns(
        "cd_",
        (KEY, "demo_sk"),
        (TEXT, "gender marital_status education_status"),
        (INT, "purchase_estimate"),
        (TEXT, "credit_rating"),
        (INT, "dep_count dep_employed_count dep_college_count"),
    ),
    primary_key=("cd_demo_sk",),
)
# Stores, warehouses and other small dimensions share one table; a row populates its kind's columns.
SMALL_DIMS = Table(
    "small_dims",
    {
        **_expand_columns("dim_", (KEY, "sk"), (TEXT, "kind")),
        **_expand_columns(
            "s_",
            (TEXT, "store_id store_name"),
            (INT, "number_employees market_id company_id"),
            (TEXT, "company_name"),
            _STREET_ADDRESS,
            (HOURS, "gmt_offset"),
        ),
        **_expand_columns(
            "w_",
            (TEXT, "warehouse_name"),
            (INT, "warehouse_sq_ft"),
            (TEXT, "city county state country"),
        ),
        **_expand_columns("cc_", (TEXT, "call_center_id name manager county")),
        **_expand_columns("web_", (TEXT, "site_id name company_name")),
        **_expand_columns("wp_", (INT, "char_count")),
        **_expand_columns("cp_", (TEXT, "catalog_page_id")),
        **_expand_columns("sm_", (TEXT, "type carrier")),
        **_expand_columns("r_", (TEXT, "reason_desc")),
        **_expand_columns("p_channel_", (TEXT, "dmail email tv event")),
        **_expand_columns(
            "hd_", (TEXT, "buy_potential"), (INT, "dep_count vehicle_count")
        ),
        **_expand_columns("ib_", (INT, "lower_bound upper_bound")),
        **_expand_columns("zl_", (TEXT, "zip")),
    },
    primary_key=("dim_sk",),
    not_null=("dim_kind",),
)

# Landing table for delivered text files, one row per line. It is input, outside the star schema.
CHUNK_LINES = Table(
    "chunk_lines",
    {
        "batch_id": KEY,
        "file_path": TEXT,
        "line_no": KEY,
        "line": TEXT,
        "landed_at": "timestamp",
    },
    primary_key=("batch_id", "file_path", "line_no"),
    not_null=("line", "landed_at"),
)

_FACTS = STORE_SALES, CATALOG_SALES, WEB_SALES, CHANNEL_RETURNS, INVENTORY
_DIMENSIONS = (
    ITEM,
    DATE_DIM,
    CUSTOMER_DIM,
    CUSTOMER_ADDRESS,
    CUSTOMER_DEMOGRAPHICS,
    SMALL_DIMS,
)

# A foreign key's parent table is inferred from the word before `_sk`, defaulting to `small_dims`.
_PARENTS = {
    "date": DATE_DIM,
    "item": ITEM,
    "customer": CUSTOMER_DIM,
    "addr": CUSTOMER_ADDRESS,
    "cdemo": CUSTOMER_DEMOGRAPHICS,
}
# Not foreign keys despite the suffix: a second of the day, a primary key and an unconstrained date.
_UNCONSTRAINED = "_time_sk", "c_customer_sk", "c_last_review_date_sk"


def _infer_foreign_keys() -> Iterator[ForeignKey]:
    for table in (*_FACTS, CUSTOMER_DIM):
        for column in table.columns:
            if column.endswith("_sk") and not column.endswith(_UNCONSTRAINED):
                parent = _PARENTS.get(column.split("_")[-2], SMALL_DIMS)
                yield ForeignKey(table.name, column, parent.name, parent.primary_key[0])


RETAIL = Schema(_FACTS + _DIMENSIONS, tuple(_infer_foreign_keys()))
