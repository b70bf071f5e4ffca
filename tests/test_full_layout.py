"""Test the full 25-table layout: export, load, validation, registration and reporting."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import assert_matches_sql, assert_same_rows, reference_sql
from tillhouse import audits, plans
from tillhouse.model import CHANNELS, SEPARATE, schema_from_ddl
from tillhouse.sources import Folder


@pytest.fixture(scope="module")
def folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tmp_path_factory.mktemp("layout")


@pytest.fixture(scope="module", autouse=True)
def imported(spark: SparkSession, sample_tables: Path, folder: Path) -> DataFrame:
    return plans.import_full_layout(
        spark, sample_tables, folder, chunks=2, name="separate"
    )


def test_import_matches_reference_sql(imported: DataFrame, sample_tables: Path) -> None:
    sql = reference_sql("plans", "import_full_layout")
    assert len(assert_matches_sql(imported, sql, sample_tables)) == 25


def test_returns_tables_have_channel_specific_columns(
    spark: SparkSession, folder: Path
) -> None:
    tables = Folder(spark, folder / "tables")
    store_cols, catalog_cols, web_cols = (
        tables.table(f"{channel}_returns").columns for channel in CHANNELS
    )
    assert {"sr_ticket_number", "sr_customer_sk", "sr_return_time_sk"} <= set(
        store_cols
    )
    assert "cr_return_amount" in catalog_cols and "wr_account_credit" in web_cols
    assert "wr_store_sk" not in web_cols


def test_generated_ddl_reproduces_foreign_key_violations(
    spark: SparkSession, folder: Path
) -> None:
    schema = schema_from_ddl((folder / "schema.sql").read_text())
    assert schema == SEPARATE
    audits.check_foreign_keys(
        spark, folder / "tables", folder / "orphans", schema=schema
    )
    audit_violations = spark.read.parquet(f"{folder}/orphans")
    import_violations = spark.read.parquet(f"{folder}/violations/foreign_keys")
    assert not audit_violations.isEmpty()
    assert_same_rows(audit_violations.collect(), import_violations.collect())


def test_tables_can_be_reregistered_from_saved_config(
    spark: SparkSession,
    imported: DataFrame,
    folder: Path,
    caplog: pytest.LogCaptureFixture,
) -> None:
    spark.sql("DROP NAMESPACE separate CASCADE")
    registered = plans.register_sources(spark, (folder / "sources.json").as_uri())
    columns = ["table_name", "row_count"]
    assert set(registered.select(columns).collect()) > set(
        imported.select(columns).collect()
    )
    assert "the names end with the process" in caplog.text


@pytest.fixture(scope="module")
def outcomes(spark: SparkSession, folder: Path) -> dict[str, Row]:
    results = plans.run_report_suite(spark, folder / "tables", folder / "results")
    return {row.report: row for row in results.collect()}
