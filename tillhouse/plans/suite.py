"""Run multiple reports and write each result as a Parquet table."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import RETAIL, SEPARATE, ZIP_LIST, Schema
from tillhouse.operators import literal_rows
from tillhouse.operators.broadcasting import share_broadcast_budget
from tillhouse.plans.placement import Placement
from tillhouse.reports import REPORTS
from tillhouse.session import run_concurrently
from tillhouse.sources import Source, Tables, open_tables
from tillhouse.storage import (
    Location,
    Storage,
    discarding_shuffles,
    escape_glob,
    output_folder,
    write_and_read_back,
)

log = logging.getLogger(__name__)

Report = Callable[[SparkSession, Tables], DataFrame]

DELIVERED = "delivered"
KEPT = "kept"
FAILED = "failed"

_REQUEST_FILE = "_request.json"
_OUTCOME_COLUMNS = {
    "report": "string",
    "status": "string",
    "row_count": "bigint",
    "seconds": "double",
    "location": "string",
    "error": "string",
}


def run_report_suite(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    reports: Iterable[str] | None = None,
    parameters: Mapping[str, Mapping[str, Any]] | None = None,
    schema: Schema = RETAIL,
    workers: int = 8,
) -> DataFrame:
    """Run all or selected reports and write each result to `<target>/<code>.parquet`.

    `source` is a single table source or a `Placement` over several. `parameters` overrides defaults
    per report, e.g. `{"q03": {"month": 11}}`. Returns one status row per report; see `run_reports`.
    """
    selected: dict[str, Report] = {
        code: REPORTS[code] for code in resolve_report_codes(reports)
    }
    for name, overrides in (parameters or {}).items():
        for code in selected.keys() & resolve_report_codes([name]):
            selected[code] = partial(selected[code], **overrides)
    output_dir = output_folder(spark, target, "reports")
    names = {*schema.names, *RETAIL.names, *SEPARATE.names, ZIP_LIST.name}
    return run_reports(
        spark, open_tables(spark, source, schema), names, selected, output_dir, workers
    )


def resolve_report_codes(requested: Iterable[str] | None = None) -> list[str]:
    """Resolve reports given by code (`q03`, `q14a`), number (`3`, `14`) or function name."""
    if requested is None:
        return list(REPORTS)
    codes = []
    for name in map(str, requested):
        matches = [code for code in REPORTS if _matches_report_name(code, name)]
        if not matches:
            raise LookupError(f"there is no report {name!r}")
        codes += matches
    return list(dict.fromkeys(codes))


def run_reports(
    spark: SparkSession,
    tables: Tables,
    names: Iterable[str],
    reports: Mapping[str, Report],
    output_dir: str,
    workers: int,
) -> DataFrame:
    """Run reports concurrently; return each one's status, row count, seconds, location and error.

    Each result is written atomically, with its parameters and the origins of the tables in `names`
    recorded in `_request.json`. An existing result is reused (status `kept`) if this metadata still
    matches, so an interrupted run can be resumed. Otherwise it is left untouched and the report is
    marked `failed`. A failure does not stop other reports. With a `Placement`, the sources selected
    for each report are recorded in `_placement`.

    The reports share one broadcast budget. Tables that exceed a report's share fall back to a
    shuffle join, and the shuffle files are cleaned up as soon as they have been read.
    """
    storage = Storage(spark)
    origins = {name: tables.origin(name) for name in sorted(names) if tables.has(name)}

    def run_report(name: str) -> tuple:
        path = f"{output_dir}/{name}.parquet"
        start_time = time.monotonic()
        request = {
            "parameters": getattr(reports[name], "keywords", {}),
            "tables": origins,
        }
        payload = json.dumps(request, indent=2, sort_keys=True, default=str).encode()
        try:
            if storage.exists(path):
                request_path = f"{path}/{_REQUEST_FILE}"
                if (
                    not storage.exists(request_path)
                    or storage.read_bytes(request_path) != payload
                ):
                    raise FileExistsError(f"{path} is of other parameters or tables")
                return (
                    name,
                    KEPT,
                    spark.read.parquet(escape_glob(path)).count(),
                    0,
                    path,
                    None,
                )
            inputs = (
                tables.for_report(name) if isinstance(tables, Placement) else tables
            )
            with storage.publishing(path) as staging_path:
                row_count = write_and_read_back(
                    reports[name](spark, inputs), staging_path
                ).count()
                storage.write_bytes(f"{staging_path}/{_REQUEST_FILE}", payload)
                if isinstance(inputs, Placement):
                    inputs.record().write.json(f"{staging_path}/_placement")
        except Exception as error:
            log.exception("report %s failed", name)
            return (
                name,
                FAILED,
                None,
                _elapsed_seconds(start_time),
                None,
                _format_error(error),
            )
        log.info(
            "report %s: %d rows in %.1f s",
            name,
            row_count,
            _elapsed_seconds(start_time),
        )
        return name, DELIVERED, row_count, _elapsed_seconds(start_time), path, None

    with share_broadcast_budget(spark, len(reports)), discarding_shuffles(spark):
        outcomes = run_concurrently(spark, run_report, reports, workers)
    return literal_rows(spark, _OUTCOME_COLUMNS, outcomes)


def _matches_report_name(code: str, name: str) -> bool:
    number = code.lstrip("q0")
    matches_number = name.lower().lstrip("q0") in (number, number.rstrip("ab"))
    return matches_number or name == REPORTS[code].__name__


def _elapsed_seconds(start_time: float) -> float:
    return round(time.monotonic() - start_time, 3)


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}".splitlines()[0]
