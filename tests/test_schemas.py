"""Tests for DDL parsing and for reports over separate per-channel and per-dimension tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support import TABLES, assert_matches_sql, reference_sql
from tillhouse.model import RETAIL, ForeignKey, Table, schema_from_ddl
from tillhouse.reports import REPORTS

DDL = """
-- create table commented_out (a integer);
CREATE TABLE shop (
    shop_sk integer NOT NULL,
    code    char(16) NOT NULL,
    rate    numeric(5, 2),
    opened  date,
    PRIMARY KEY (shop_sk)
);
create table if not exists visit (shop_sk integer, arrived time);
alter table visit add constraint visit_shop foreign key (shop_sk) references shop (shop_sk);
"""
CODE_DIMENSIONS = {
    "store": ("store", "s_store_sk"),
    "catalog_page": ("catalog_page", "cp_catalog_page_sk"),
    "web_site": ("web_site", "web_site_sk"),
    "household": ("household_demographics", "hd_demo_sk"),
}


def test_parses_tables_and_keys_from_ddl() -> None:
    schema = schema_from_ddl(DDL)
    columns = {
        "shop_sk": "int",
        "code": "string",
        "rate": "decimal(5,2)",
        "opened": "date",
    }
    assert schema.tables == (
        Table("shop", columns, ("shop_sk",), ("shop_sk", "code")),
        Table("visit", {"shop_sk": "int", "arrived": "string"}),
    )
    assert schema.foreign_keys == (ForeignKey("visit", "shop_sk", "shop", "shop_sk"),)


@pytest.mark.parametrize(
    "ddl", ["", "create table t (a blob);", "create table t (check (a > 0));"]
)
def test_rejects_unsupported_ddl(ddl: str) -> None:
    with pytest.raises(ValueError):
        schema_from_ddl(ddl)


def test_builtin_schema_matches_sample_files(
    spark: SparkSession, tiny_tables: Path
) -> None:
    for table in RETAIL.tables:
        stored_df = spark.read.parquet(str(tiny_tables / f"{table.name}.parquet"))
        assert stored_df.dtypes == list(table.columns.items())


@pytest.fixture(scope="module")
def separate_tables(
    sample_tables: Path, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    tables = {name: pq.read_table(sample_tables / f"{name}.parquet") for name in TABLES}
    tables["customer"] = tables.pop("customer_dim")
    returns = tables.pop("channel_returns")
    small_dims = tables.pop("small_dims")
    for channel in ("store", "catalog", "web"):
        channel_returns = returns.filter(
            pc.field("rt_channel") == channel
        ).drop_columns("rt_channel")
        column_names = [
            f"{channel[0]}r_{name.removeprefix('rt_')}"
            for name in channel_returns.column_names
        ]
        tables[f"{channel}_returns"] = channel_returns.rename_columns(column_names)
    for kind, (name, key) in CODE_DIMENSIONS.items():
        tables[name] = small_dims.filter(pc.field("dim_kind") == kind).rename_columns(
            {"dim_sk": key}
        )
    households = tables["household_demographics"]
    bound_columns = ["ib_lower_bound", "ib_upper_bound"]
    band_keys = households["hd_demo_sk"]
    tables["income_band"] = households.select(bound_columns).append_column(
        "ib_income_band_sk", band_keys
    )
    without_bounds = households.drop_columns(bound_columns)
    tables["household_demographics"] = without_bounds.append_column(
        "hd_income_band_sk", band_keys
    )
    folder = tmp_path_factory.mktemp("separate")
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


@pytest.mark.parametrize("report", ["q01", "q05", "q83", "q84"])
def test_reports_match_reference_sql_on_separate_tables(
    spark: SparkSession, separate_tables: Path, sample_tables: Path, report: str
) -> None:
    sql = reference_sql("reports", REPORTS[report].__name__)
    assert assert_matches_sql(
        REPORTS[report](spark, separate_tables), sql, sample_tables
    )
