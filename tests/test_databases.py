"""Test JDBC sources and sinks against an in-memory Derby database embedded in the Spark JVM."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tests.support import assert_matches_sql, reference_sql, get_table_scan
from tillhouse import audits, loading, plans
from tillhouse.cli import main
from tillhouse.reports.hierarchies import web_payment_hierarchy
from tillhouse.sources.registry import SourceConfig, register

JDBC_URL = "jdbc:derby:memory:mart;create=true"
TABLES = ("web_sales", "item", "date_dim")


@pytest.fixture(scope="module")
def database(spark: SparkSession, tiny_tables: Path) -> SourceConfig:
    config = SourceConfig("embedded", JDBC_URL, TABLES, {"numPartitions": "3"})
    loading.export_to_database(spark, tiny_tables, config)
    return config


def test_exported_tables_match_source_files(
    spark: SparkSession, tiny_tables: Path, database: SourceConfig
) -> None:
    file_source = SourceConfig("exported_from", str(tiny_tables), TABLES)
    results = plans.reconcile_sources(spark, [file_source, database]).collect()
    assert [row.agrees for row in results] == [True] * 6
    table_stats = audits.audit_table_counts(spark, register(spark, database)).collect()
    assert all(0 < stats.size_bytes < 10**7 for stats in table_stats)


def test_report_uses_partitioned_reads_and_date_filter_pushdown(
    spark: SparkSession, tiny_tables: Path, database: SourceConfig
) -> None:
    report = web_payment_hierarchy(spark, register(spark, database))
    scan = get_table_scan(report, "web_sales")
    assert "numPartitions=3" in scan
    assert "GreaterThanOrEqual(ws_sold_date_sk" in scan
    sql = reference_sql("reports", "web_payment_hierarchy")
    assert assert_matches_sql(report, sql, tiny_tables)


def test_repeated_export_does_not_duplicate_rows(
    spark: SparkSession, tiny_tables: Path, database: SourceConfig, tmp_path: Path
) -> None:
    initial_count = register(spark, database).table("item").count()
    config_path = tmp_path / "databases.json"
    config_path.write_text(
        json.dumps([{"name": "embedded", "url": JDBC_URL, "tables": ["item"]}])
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(["fill-databases", str(tiny_tables), str(config_path)])
    assert (
        main(["fill-databases", str(tiny_tables), str(config_path), "--replace"]) == 0
    )
    assert register(spark, database).table("item").count() == initial_count


def test_char_padding_is_trimmed(spark: SparkSession) -> None:
    writer = spark.sql("SELECT 'TN' AS STATE").write
    writer.option("createTableColumnTypes", "STATE CHAR(9)").jdbc(JDBC_URL, "padded")
    df = register(spark, SourceConfig("fixed_width", JDBC_URL, ["padded"])).table(
        "padded"
    )
    assert [row.asDict() for row in df.where("state = 'TN'").collect()] == [
        {"state": "TN"}
    ]


def test_register_rejects_name_used_by_another_source(
    spark: SparkSession, tiny_tables: Path, database: SourceConfig
) -> None:
    register(spark, database)
    register(spark, SourceConfig("first_files", str(tiny_tables), ["item"]))
    for name in ("embedded", "first_files"):
        with pytest.raises(
            ValueError, match=f"{name}.item is registered from elsewhere"
        ):
            register(spark, SourceConfig(name, "jdbc:derby:memory:other", ["item"]))
