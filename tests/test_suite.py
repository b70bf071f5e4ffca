"""Tests for running selected reports and SQL files and writing their results."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_matches_sql, physical_plan, shuffle_files
from tillhouse import plans
from tillhouse.operators import Dimension, lookup
from tillhouse.plans.scripts import to_spark_dialect, split_statements
from tillhouse.plans.suite import resolve_report_codes
from tillhouse.reports import REPORTS
from tillhouse.sources.registry import SourceConfig


def test_resolves_reports_by_code_number_or_name() -> None:
    assert resolve_report_codes(
        ["3", "q14", "Q23b", "half_hour_count", "q03", "10"]
    ) == [*("q03", "q14a", "q14b", "q23b", "q96", "q10")]
    assert {int(code[1:3]) for code in resolve_report_codes()} == set(range(1, 100))
    with pytest.raises(LookupError):
        resolve_report_codes(["100"])


def test_report_failure_is_isolated_and_rerun_resumes(
    spark: SparkSession, sample_tables: Path, tmp_path: Path
) -> None:
    def run_suite(**q52_params: object) -> dict:
        outcomes_df = plans.run_report_suite(
            spark,
            sample_tables,
            tmp_path,
            reports=["q52", "q96"],
            parameters={"52": q52_params},
        )
        return {
            row.report: (row.status, row.row_count) for row in outcomes_df.collect()
        }

    assert run_suite(no_such_parameter=1) == {
        "q52": ("failed", None),
        "q96": ("delivered", 1),
    }
    assert [path.name for path in tmp_path.iterdir()] == ["q96.parquet"]
    assert run_suite(limit=2) == {"q52": ("delivered", 2), "q96": ("kept", 1)}


def test_result_is_not_reused_when_parameters_or_tables_change(
    spark: SparkSession, sample_tables: Path, tiny_tables: Path, tmp_path: Path
) -> None:
    def run_q52(source: object, target: str, **q52_params: object) -> str:
        options = {"reports": ["q52"], "parameters": {"q52": q52_params}}
        return (
            plans.run_report_suite(spark, source, tmp_path / target, **options)
            .first()
            .status
        )

    assert run_q52(sample_tables, "plain", limit=3) == "delivered"
    assert run_q52(sample_tables, "plain", limit=1) == "failed"
    assert run_q52(tiny_tables, "plain", limit=3) == "failed"
    assert run_q52(sample_tables, "plain", limit=3) == "kept"
    sources = [
        SourceConfig("seeded", str(tiny_tables), ["store_sales", "item", "date_dim"])
    ]
    statuses = [
        run_q52(plans.federate(spark, sources, seed=seed), "placed")
        for seed in (1, 1, 2)
    ]
    assert statuses == ["delivered", "kept", "failed"]


@pytest.mark.parametrize(
    ("threshold", "reports", "broadcast"),
    [("10MB", ["q03"], True), ("10MB", None, False), ("-1", ["q03"], False)],
)
def test_table_is_broadcast_for_single_report_but_not_full_suite(
    spark: SparkSession,
    tiny_tables: Path,
    tmp_path: Path,
    monkeypatch: pytest.MonkeyPatch,
    threshold: str,
    reports: list[str] | None,
    broadcast: bool,
) -> None:
    session, captured_plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

    def run_join_report(session: SparkSession, _: object) -> DataFrame:
        joined_df = lookup(
            session.range(2_000_000), Dimension.of(session.range(1_000_000), "id")
        )
        captured_plans.append(physical_plan(joined_df))
        return joined_df.selectExpr("count(*) AS matches")

    for code in REPORTS:
        monkeypatch.setitem(REPORTS, code, lambda session, _: session.range(0, 1, 1, 1))
    monkeypatch.setitem(REPORTS, "q03", run_join_report)
    plans.run_report_suite(session, tiny_tables, tmp_path, reports=reports)
    assert ("BroadcastExchange" in captured_plans[0]) == broadcast
    assert session.read.parquet(str(tmp_path / "q03.parquet")).collect() == [
        (1_000_000,)
    ]
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold


def test_completed_report_leaves_no_shuffle_files(
    shuffling_spark: SparkSession, sample_tables: Path, tmp_path: Path
) -> None:
    existing_files = shuffle_files(shuffling_spark)
    reports = ["q04", "q46", "q78"]
    outcomes_df = plans.run_report_suite(
        shuffling_spark, sample_tables, tmp_path, reports=reports
    )
    assert [row.status for row in outcomes_df.collect()] == ["delivered"] * len(reports)
    deadline = time.monotonic() + 10
    while (
        shuffle_files(shuffling_spark) - existing_files and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert not shuffle_files(shuffling_spark) - existing_files


def test_split_statements_ignores_semicolons_in_quotes_and_comments() -> None:
    script = (
        "-- a; note\nSELECT ';', \"a;b\" /* ; */ FROM t;\n;SELECT 'it''s';\n-- the end"
    )
    assert split_statements(script) == [
        "SELECT ';', \"a;b\" /* ; */ FROM t",
        "SELECT 'it''s'",
    ]


def test_rewrites_intervals_and_source_qualifiers_outside_quotes() -> None:
    statement = """SELECT d +  14 days AS "31-60 days", 'a.public.t' FROM a.public.t, ba.public.t"""
    assert to_spark_dialect(statement, {("a", "public"): "a"}) == (
        """SELECT d + INTERVAL '14' DAY AS "31-60 days", 'a.public.t' FROM a.t, ba.public.t"""
    )


def test_sql_files_support_source_qualified_table_names(
    spark: SparkSession, sample_tables: Path, tmp_path: Path
) -> None:
    (tmp_path / "fortnight.sql").write_text(
        "SELECT count(*) FROM postgres2.public.date_dim"
        " WHERE date_dim.d_date BETWEEN '1999-2-01' AND (CAST('1999-2-01' AS DATE) + 13 days)"
    )
    placement = plans.federate(spark, sample_tables)
    outcome = plans.run_sql_files(
        spark, placement, [tmp_path / "fortnight.sql"]
    ).first()
    assert spark.read.parquet(outcome.location).collect() == [(14,)]


def test_duplicate_column_names_are_disambiguated(
    spark: SparkSession, tiny_tables: Path, tmp_path: Path
) -> None:
    (tmp_path / "twice.sql").write_text(
        "SELECT i_item_sk AS a, i_item_id AS A, 1 AS b FROM item"
    )
    outcome = plans.run_sql_files(spark, tiny_tables, [tmp_path / "twice.sql"]).first()
    assert spark.read.parquet(outcome.location).columns == ["a_1", "A_2", "b"]


def test_sql_files_run_on_federated_sources(
    spark: SparkSession, sample_tables: Path, tmp_path: Path
) -> None:
    queries = [
        'SELECT d_year, count(*) AS "line count" FROM web_sales, date_dim'
        " WHERE ws_sold_date_sk = d_date_sk GROUP BY d_year",
        "WITH item AS (SELECT max(inv_item_sk) AS last FROM inventory) SELECT * FROM item",
    ]
    (tmp_path / "own.sql").write_text(";\n".join(queries))
    placement = plans.federate(spark, sample_tables)
    outcomes_df = plans.run_sql_files(
        spark, placement, [tmp_path / "own.sql"], tmp_path / "results"
    )
    for outcome, query in zip(sorted(outcomes_df.collect()), queries, strict=True):
        assert_matches_sql(spark.read.parquet(outcome.location), query, sample_tables)
    assert not spark.catalog.tableExists("web_sales")
