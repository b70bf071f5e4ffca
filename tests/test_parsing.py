"""Test delimited text parsing against a pure Python reference parser."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows
from tillhouse.loading import parsing
from tillhouse.model import Table
from tillhouse.operators import literal_rows
from tillhouse.sources.deliveries import get_invalid_lines

TABLE = Table(
    "sample",
    {
        "key": "bigint",
        "n": "int",
        "price": "decimal(5,2)",
        "day": "date",
        "code": "string",
    },
    primary_key=("key",),
    not_null=("code",),
)
IS_VALID_EXPR = f"({parsing.fault(TABLE)}) IS NULL"
# Synthetic valid and malformed fields. The first value for each column is a valid baseline.
_COMMON_FIELD_VALUES = ["", "  ", " 1", "1\t", "1\n", "x", "NULL", "\\N", '"1"']
FIELD_VALUES = {
    "key": [
        "7",
        "-0",
        "7  ",
        "0" * 30 + "1",
        str(2**63 - 1),
        str(-(2**63)),
        str(2**63),
        *_COMMON_FIELD_VALUES,
    ],
    "n": [
        "1",
        "2147483647",
        "2147483648",
        "-2147483648",
        "+1",
        "1.0",
        "1e3",
        "-",
        "٣",
        *_COMMON_FIELD_VALUES,
    ],
    "price": [
        "1.5",
        "-999.99",
        "12",
        "1000",
        "0001",
        "1.",
        ".5",
        "1.234",
        "1,50",
        "NaN",
        *_COMMON_FIELD_VALUES,
    ],
    "day": [
        *(
            "2001-01-31",
            "2000-02-29",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31",
            "1900-02-29",
        ),
        *(
            "0000-01-01",
            "2001-13-01",
            "2001-1-1",
            "2001-04-31",
            "2001-01-01T00",
            *_COMMON_FIELD_VALUES,
        ),
    ],
    "code": ["a", " Köln  ", "it's \\", "軽" * 3000, *_COMMON_FIELD_VALUES],
}


def sample_lines() -> list[str]:
    baseline = [choices[0] for choices in FIELD_VALUES.values()]
    single_field_cases = [
        [*baseline[:position], text, *baseline[position + 1 :]]
        for position, choices in enumerate(FIELD_VALUES.values())
        for text in choices
    ]
    rng = random.Random(5)
    random_cases = [
        [rng.choice(choices) for choices in FIELD_VALUES.values()] for _ in range(150)
    ]
    field_count_cases = [(baseline * 2)[:length] for length in range(11)]
    return [
        "|".join(fields)
        for fields in single_field_cases + random_cases + field_count_cases
    ]


LINES = sample_lines()


def parse_value(text: str, sql_type: str) -> object:
    if sql_type == "string":
        return text or None
    if sql_type == "date":
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None
    if sql_type == "decimal(5,2)":
        return (
            Decimal(text)
            if re.fullmatch(r"-?[0-9]{1,3}(\.[0-9][0-9]?)?", text)
            else None
        )
    bound = 2 ** {"int": 31, "bigint": 63}[sql_type]
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -bound <= int(text) < bound
        else None
    )


def parse_line(line: str) -> tuple[list, tuple | None]:
    """Return a line's parsed values and its first validation error, if any."""
    fields = [text.rstrip(" ") for text in line.split("|")]
    errors = [] if len(fields) == len(TABLE.columns) else [("field_count", None)]
    values = []
    for (name, sql_type), text in zip(
        TABLE.columns.items(), fields + [""] * 5, strict=False
    ):
        values.append(parse_value(text, sql_type))
        if text and values[-1] is None:
            errors.append(("bad_value", name))
        elif not text and name in TABLE.required:
            errors.append(("missing_required", name))
    return values, errors[0] if errors else None


PARSED_LINES = [
    (line_no, line, *parse_line(line)) for line_no, line in enumerate(LINES)
]


@pytest.fixture
def lines(spark: SparkSession) -> DataFrame:
    return literal_rows(
        spark, {"number": "int", "line": "string"}, enumerate(LINES)
    ).checkpoint()


def test_validation_reports_leftmost_error(lines: DataFrame) -> None:
    actual = get_invalid_lines(lines, parsing.fault(TABLE)).collect()
    assert_same_rows(
        actual,
        [(line_no, *error, line) for line_no, line, _, error in PARSED_LINES if error],
    )


def test_valid_lines_parse_to_typed_rows(lines: DataFrame) -> None:
    valid_df = lines.where(IS_VALID_EXPR)
    actual = parsing.typed_rows(valid_df, TABLE, ["number"]).collect()
    assert_same_rows(
        actual,
        [(line_no, *values) for line_no, _, values, error in PARSED_LINES if not error],
    )


def test_repair_sets_invalid_or_missing_fields_to_null(lines: DataFrame) -> None:
    actual = parsing.repaired_rows(lines, TABLE, ["number"]).collect()
    assert_same_rows(
        actual,
        [(line_no, *values, bool(error)) for line_no, _, values, error in PARSED_LINES],
    )


def test_only_missing_or_invalid_required_fields_are_fatal(lines: DataFrame) -> None:
    invalid_df = get_invalid_lines(lines, parsing.fatal_fault(TABLE)).select(
        "number", "column_name"
    )
    expected = [
        (line_no, "key" if key is None else "code")
        for line_no, _, (key, *_, code), _ in PARSED_LINES
        if None in (key, code)
    ]
    assert_same_rows(invalid_df.collect(), expected)


def test_formatted_rows_round_trip(lines: DataFrame) -> None:
    no_newlines_df = lines.where(~lines.line.contains("\n"))
    parsed_df = parsing.typed_rows(no_newlines_df.where(IS_VALID_EXPR), TABLE, [])
    formatted = parsed_df.selectExpr(parsing.format_line_expr(TABLE)).collect()
    assert_same_rows(
        [parse_line(line)[0] for (line,) in formatted], parsed_df.collect()
    )


def test_formatting_rejects_text_containing_separator(spark: SparkSession) -> None:
    df = literal_rows(spark, TABLE.columns, [(1, None, None, None, "a|b")])
    with pytest.raises(SparkRuntimeException, match="sample.code holds a separator"):
        df.selectExpr(parsing.format_line_expr(TABLE)).collect()
