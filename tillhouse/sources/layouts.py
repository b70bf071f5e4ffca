"""Expose a source in the compact layout as the 25 separate tables used in databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse import __version__
from tillhouse.functions import literal, matching
from tillhouse.model import SEPARATE, ZIP_LIST
from tillhouse.model.separate import (
    LOOKUP_TABLES,
    INCOME_BAND,
    TIME_DIM,
    VERSION,
    get_returns_column_mapping,
)
from tillhouse.operators import extend, project
from tillhouse.sources.tables import Source, open_tables

_SECONDS_PER_DAY = 86_400


class SeparateTables:
    """Provides each table as a view computed on read; nothing is materialized."""

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._compact = open_tables(spark, source)

    def has(self, name: str) -> bool:
        return name in (*SEPARATE.names, ZIP_LIST.name)

    def table(self, name: str) -> DataFrame:
        table_def = ZIP_LIST if name == ZIP_LIST.name else SEPARATE[name]
        return self._rows(name).select(*table_def.columns)

    def origin(self, name: str) -> str:
        backing_table = _get_backing_table(name)
        return (
            self._compact.origin(backing_table)
            if backing_table
            else f"made by tillhouse {__version__}"
        )

    def _rows(self, name: str) -> DataFrame:
        if name == TIME_DIM.name:
            return project(
                self._spark.range(_SECONDS_PER_DAY, numPartitions=1),
                t_time_sk="int(id)",
                t_time="int(id)",
                t_hour="int(id DIV 3600)",
                t_minute="int(id DIV 60 % 60)",
                t_second="int(id % 60)",
            )
        if name == VERSION.name:
            one_row = self._spark.range(1, numPartitions=1)
            return project(
                one_row,
                dv_version=literal(__version__),
                dv_create_date="current_date()",
            )
        df = self._compact.table(_get_backing_table(name))
        if name.endswith("_returns"):
            channel = name.removesuffix("_returns")
            channel_returns = df.where(matching(rt_channel=channel))
            return channel_returns.withColumnsRenamed(
                get_returns_column_mapping(channel)
            )
        if name == ZIP_LIST.name:
            return df.where("zl_zip IS NOT NULL")
        if name == INCOME_BAND.name:
            households = self._rows("household_demographics").where(
                "hd_income_band_sk IS NOT NULL"
            )
            bands = extend(households, ib_income_band_sk="hd_income_band_sk")
            return bands.select(*INCOME_BAND.columns).distinct()
        if name in LOOKUP_TABLES:
            kind, _, key = LOOKUP_TABLES[name]
            df = df.where(matching(dim_kind=kind)).withColumnRenamed("dim_sk", key)
        if name == "household_demographics":
            # Use the lowest household key in each income band as the band's surrogate key.
            min_key_expr = (
                "min(hd_demo_sk) OVER (PARTITION BY ib_lower_bound, ib_upper_bound)"
            )
            band_key_expr = (
                f"nvl2(coalesce(ib_lower_bound, ib_upper_bound), {min_key_expr}, NULL)"
            )
            return extend(df, hd_income_band_sk=band_key_expr)
        return df


def _get_backing_table(name: str) -> str | None:
    """Return the compact table backing a separate table, or None if its rows are generated."""
    if name in (TIME_DIM.name, VERSION.name):
        return None
    if name in (*LOOKUP_TABLES, INCOME_BAND.name, ZIP_LIST.name):
        return "small_dims"
    if name.endswith("_returns"):
        return "channel_returns"
    return "customer_dim" if name == "customer" else name
