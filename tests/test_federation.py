"""Test source registration, reconciliation and federated reports."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    reference_sql,
    write_tables,
)
from tillhouse import plans
from tillhouse.plans import Placement
from tillhouse.sources.registry import SourceConfig, read_sources, register


def test_simulated_sources_expose_all_tables_from_latest_location(
    spark: SparkSession, sample_tables: Path, empty_tables: Path
) -> None:
    for tables_dir in (empty_tables, sample_tables):
        registered = plans.register_sources(spark, tables_dir)
        assert_matches_sql(
            registered, reference_sql("plans", "register_sources"), tables_dir
        )
    assert spark.catalog.getTable("postgres2.item").tableType == "EXTERNAL"


def test_registration_is_idempotent(
    spark: SparkSession, tiny_tables: Path, tmp_path: Path
) -> None:
    config_path = tmp_path / "sources.json"
    source_config = {"name": "listed", "location": str(tiny_tables), "tables": ["item"]}
    config_path.write_text(json.dumps([source_config]))

    def register_and_get_state() -> tuple:
        counts = plans.register_sources(spark, config_path).collect()
        return counts, spark.sql("DESCRIBE EXTENDED listed.item").collect()

    assert register_and_get_state() == register_and_get_state()


def test_register_does_not_replace_managed_table(
    spark: SparkSession, tiny_tables: Path
) -> None:
    spark.sql("CREATE NAMESPACE occupied")
    spark.range(1).write.saveAsTable("occupied.item")
    with pytest.raises(ValueError, match="not an external"):
        register(spark, SourceConfig("occupied", str(tiny_tables), ["item"]))


def test_password_is_read_from_environment_and_excluded_from_repr(
    tmp_path: Path, monkeypatch: pytest.MonkeyPatch
) -> None:
    pytest.importorskip("yaml")
    # The JDBC URL and credentials are dummy values.
    monkeypatch.setenv("SALES_PASSWORD", "made-up")
    config_path = tmp_path / "sources.yaml"
    config_path.write_text(
        "- {name: a, url: 'jdbc:postgresql://db.invalid/x', tables: [item],"
        " username: reader, password_env: SALES_PASSWORD}"
    )
    (source,) = read_sources(config_path)
    assert source.options == {"user": "reader", "password": "made-up"}
    assert "made-up" not in repr(source)


def test_rejects_invalid_source_name() -> None:
    with pytest.raises(ValueError, match="plain"):
        SourceConfig("a; b", "folder", ["item"])


def test_reconcile_detects_mismatched_replicas(
    spark: SparkSession, tmp_path: Path
) -> None:
    row_a = {"inv_date_sk": 1}
    row_b = {"inv_date_sk": 2, "inv_quantity_on_hand": 5}
    replicas = {
        "original": [row_a, row_a, row_b],
        "reordered": [row_b, row_a, row_a],
        "recounted": [row_a, row_b, row_b],
        "shifted": [row_a, {"inv_item_sk": 1}, row_b],
        "emptied": [],
    }
    sources = [
        SourceConfig(
            name, str(write_tables(tmp_path / name, inventory=rows)), ["inventory"]
        )
        for name, rows in replicas.items()
    ]
    expected = [
        (name, "inventory", len(rows), name in ("original", "reordered"))
        for name, rows in replicas.items()
    ]
    assert_same_rows(plans.reconcile_sources(spark, sources).collect(), expected)


def test_reconcile_compares_replicas_in_same_directory(
    spark: SparkSession, sample_tables: Path, tmp_path: Path
) -> None:
    for name in ("date_dim", "item", "inventory", "inventory_copy"):
        shutil.copyfile(sample_tables / f"{name}.parquet", tmp_path / f"{name}.parquet")
    shutil.copyfile(tmp_path / "item.parquet", tmp_path / "item_copy.parquet")
    results = plans.reconcile_sources(spark, tmp_path).collect()
    replica_matches = {
        row.table_name: row.agrees
        for row in results
        if row.source_name == "stored_copies"
    }
    assert replica_matches == {"item": True, "inventory": False}
    assert [row.agrees for row in results if row.source_name != "stored_copies"] == [
        True
    ] * 9


def test_seed_determines_placement_without_affecting_results(
    spark: SparkSession, dirty_tables: Path, tmp_path: Path
) -> None:
    def run_and_get_bindings(run_name: str, seed: int) -> list:
        report = plans.federated_channel_report(
            spark, dirty_tables, tmp_path / run_name, seed=seed
        )
        sql = reference_sql("reports", "channel_category_revenue")
        assert_matches_sql(report, sql, dirty_tables)
        return sorted(spark.read.parquet(str(tmp_path / run_name)).collect())

    baseline = run_and_get_bindings("first", 1)
    same_seed = run_and_get_bindings("again", 1)
    other_seed = run_and_get_bindings("other", 2)
    assert baseline == same_seed != other_seed
    assert {binding.table_name for binding in baseline} >= {
        "store_sales",
        "date_dim",
        "item",
    }


@pytest.fixture
def placement(spark: SparkSession, tiny_tables: Path) -> Placement:
    register(spark, SourceConfig("north", str(tiny_tables), ["item", "date_dim"]))
    register(spark, SourceConfig("south", str(tiny_tables), ["item"]))
    return Placement(spark, {"spark_catalog": ["north", "south"]}, seed=4)


def test_each_reference_resolves_to_random_source_containing_table(
    placement: Placement,
) -> None:
    for name in ["item", "date_dim"] * 8:
        placement.table(name)
    resolved = {(binding.table_name, binding.schema) for binding in placement.bindings}
    assert resolved == {("item", "north"), ("item", "south"), ("date_dim", "north")}
    with pytest.raises(LookupError):
        placement.table("inventory")


def test_qualified_references_are_not_remapped(placement: Placement) -> None:
    assert "i_item_sk" in placement.table("south.item").columns
    assert placement.bindings == [("south.item", None, None)]


@pytest.mark.parametrize(
    "mapping", [{}, {"north": []}, {"north": "public"}, {"nowhere": ["a"]}]
)
def test_rejects_invalid_mappings(spark: SparkSession, mapping: dict) -> None:
    with pytest.raises((ValueError, LookupError)):
        Placement(spark, mapping)
