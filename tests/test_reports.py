"""Tests for report results against reference SQL and for report physical plans."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tests.support import (
    SCENARIOS,
    physical_plan,
    get_selected_param_values,
)
from tillhouse.reports import REPORTS
from tillhouse.sources import Folder


class ReportRun(NamedTuple):
    columns: list[str]
    rows: list[tuple]
    plans: str


class Scenario(NamedTuple):
    name: str
    folder: Path
    runs: dict[str, Future[ReportRun]]


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request: pytest.FixtureRequest) -> Iterator[Scenario]:
    """Run the selected reports concurrently, capturing their final and pre-checkpoint plans."""
    spark, folder = map(request.getfixturevalue, SCENARIOS[request.param])
    thread_state = threading.local()
    original_checkpoint = ClassicDataFrame.checkpoint

    def record_plan_and_checkpoint(df: DataFrame) -> DataFrame:
        thread_state.plans.append(physical_plan(df))
        return original_checkpoint(df)

    def run_report(session: SparkSession, tables: Folder, code: str) -> ReportRun:
        thread_state.plans = []
        result_df = REPORTS[code](session, tables)
        plans = "\n".join([*thread_state.plans, physical_plan(result_df)])
        return ReportRun(result_df.columns, result_df.collect(), plans)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(ClassicDataFrame, "checkpoint", record_plan_and_checkpoint)
        tables = Folder(spark, folder)
        runs = {
            code: pool.submit(run_report, spark, tables, code)
            for code in get_selected_param_values(request, "code")
        }
        yield Scenario(request.param, folder, runs)


@pytest.mark.parametrize("code", REPORTS)
def test_report_plan_scales(scenario: Scenario, code: str) -> None:
    plans = scenario.runs[code].result().plans
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plans)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plans)
    if scenario.name == "dirty-unbroadcast":
        for scan in broadcast_scans(plans):
            assert re.search(
                r"FileScan parquet \[(d_|dim_|cd_)", scan
            ), "this grows with the data"


def broadcast_scans(plans: str) -> Iterator[str]:
    """Yield the scan nodes under any BroadcastExchange in the plan text."""
    broadcast_depth = None
    for line in plans.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if broadcast_depth is None or depth <= broadcast_depth:
            broadcast_depth = depth if "BroadcastExchange" in line else None
        elif "Scan " in line:
            yield line
