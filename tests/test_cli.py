"""Test the CLI end to end: file ingestion, table validation and report output."""

from __future__ import annotations

import inspect
import json
from pathlib import Path

import pytest

from tests.test_schemas import DDL
from tillhouse.cli import COMMANDS, build_parser, main

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


@pytest.mark.parametrize("name", COMMANDS)
def test_command_options_match_job_signature(name: str) -> None:
    command = COMMANDS[name]
    flags = ("--escaped", "--lenient", "--replace")
    argv = [name]
    for argument in (arg for arg in command.arguments if arg != "--combined"):
        takes_value = argument.startswith("--") and argument not in flags
        argv += [argument, "1"] if takes_value else [argument]
    parsed_names = set(vars(build_parser().parse_args(argv)))
    job_params = parsed_names - {"command", "master", "show", "mapping", "seed"}
    inspect.signature(command.job).bind("spark", **dict.fromkeys(job_params))


def test_list_prints_report_descriptions(capsys: pytest.CaptureFixture) -> None:
    assert run("list") == 0
    assert "q03   manufacturer_brand_revenue: Store revenue" in capsys.readouterr().out


def test_unknown_report_exits_with_usage_error(
    tmp_path: Path, capsys: pytest.CaptureFixture
) -> None:
    with pytest.raises(SystemExit, match="2"):
        run("report", tmp_path, tmp_path / "results", "--reports", "q100")
    assert "there is no report 'q100'" in capsys.readouterr().err


def test_loads_and_validates_files_with_custom_schema(
    tmp_path: Path, capsys: pytest.CaptureFixture
) -> None:
    source_dir = tmp_path / "files"
    tables_dir = tmp_path / "tables"
    schema_path = tmp_path / "schema.sql"
    source_dir.mkdir()
    schema_path.write_text(DDL)
    (source_dir / "shop.dat").write_text("1|A|0.5|2001-01-01\n2|B||\n")
    # The malformed line is synthetic test data.
    (source_dir / "visit.dat").write_text("1|10:00:00\nthree|11:00:00\n")
    assert (
        run("load", source_dir, tables_dir, "--combined", "--schema", schema_path) == 1
    )
    (source_dir / "visit.dat").write_text("1|10:00:00\n3|11:00:00\n")
    assert (
        run("load", source_dir, tables_dir, "--combined", "--schema", schema_path) == 0
    )
    assert (
        run(
            "check-primary-keys",
            tables_dir,
            tmp_path / "repeats",
            "--schema",
            schema_path,
        )
        == 0
    )
    assert (
        run(
            "check-foreign-keys",
            tables_dir,
            tmp_path / "orphans",
            "--schema",
            schema_path,
        )
        == 1
    )
    assert run("audit", tables_dir, "--schema", schema_path) == 0
    assert "|TOTAL     |4 " in capsys.readouterr().out


def test_reports_run_against_configured_sources(
    tiny_tables: Path, tmp_path: Path
) -> None:
    source_config = {
        "location": str(tiny_tables),
        "tables": ["store_sales", "item", "date_dim"],
    }
    configs = {
        "sources": [
            {"name": "east", **source_config},
            {"name": "west", **source_config},
        ],
        "mapping": {"west": ["public"]},
        "parameters": {"q03": {"month": 11}},
    }
    sources_path, mapping_path, params_path = (
        tmp_path / f"{name}.json" for name in configs
    )
    for name, content in configs.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(content))
    options = ("--reports", 3, "--mapping", mapping_path, "--parameters", params_path)
    assert run("report", sources_path, tmp_path / "results", *options) == 0
    placement_files = (tmp_path / "results" / "q03.parquet" / "_placement").glob(
        "*.json"
    )
    bindings = [
        json.loads(line)
        for file in placement_files
        for line in file.read_text().splitlines()
    ]
    assert {binding["catalog"] for binding in bindings} == {"west"}
