"""Validate delimited text lines and parse them into typed rows.

A line is UTF-8 and holds a table's columns in order, delimited by `|`, without quoting or escapes.
Trailing spaces in a field are padding, and an empty field is null. Numbers are plain ASCII digits
and dates are YYYY-MM-DD; Spark's casts and CSV reader would also accept `1e3`, `+1` or `2001-1`.

Files for an escaped table can hold any text. Backslashes, delimiters, line breaks and a trailing
space are encoded as octal escapes, as in PostgreSQL's COPY, and an empty string as a single space.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions import literal
from tillhouse.model import Table
from tillhouse.operators import extend, fits_broadcast, project
from tillhouse.sources.deliveries import NO_ERROR, LINE_KEY

FIELD_COUNT = "field_count"
MISSING_REQUIRED = "missing_required"
BAD_VALUE = "bad_value"
BAD_ENCODING = "bad_encoding"

_SPLIT_FIELDS_EXPR = r"split(line, '\\|', -1)"
# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {"smallint": 4, "int": 9, "bigint": 18}
_ESCAPES = {character: f"\\{ord(character):03o}" for character in "\\|\r\n "}
_YEAR = r"(?!0000)\d{4}"


def fault(table: Table) -> str:
    """Build SQL for a line's first error as a (`reason`, `column_name`) struct; null if valid."""
    rules = ", ".join(
        f"named_struct('name', {literal(name)}, 'type', {literal(sql_type)}, "
        f"'required', {literal(name in table.required)})"
        for name, sql_type in table.columns.items()
    )
    invalid_cases = " ".join(
        f"WHEN rule.type = {literal(sql_type)} AND {_parse_value_expr('rtrim(text)', sql_type)} IS NULL "
        f"THEN {literal(BAD_VALUE)}"
        for sql_type in sorted(set(table.columns.values()))
    )
    empty_case = f"WHEN rtrim(text) = '' THEN if(rule.required, {literal(MISSING_REQUIRED)}, NULL)"
    string_case = (
        "WHEN rule.type = 'string' AND text <> '' THEN NULL" if table.escaped else ""
    )
    field_error = _validation_error_expr(
        f"CASE {string_case} {empty_case} {invalid_cases} END", "rule.name"
    )
    field_errors = (
        f"zip_with({_SPLIT_FIELDS_EXPR}, array({rules}), (text, rule) -> {field_error})"
    )
    return (
        f"CASE WHEN NOT is_valid_utf8(line) THEN {_validation_error_expr(literal(BAD_ENCODING))} "
        f"WHEN {_valid_line_pattern(table)} THEN NULL "
        f"WHEN size({_SPLIT_FIELDS_EXPR}) <> {len(table.columns)} THEN {_validation_error_expr(literal(FIELD_COUNT))} "
        f"ELSE get(filter({field_errors}, found -> found.reason IS NOT NULL), 0) END"
    )


def fatal_fault(table: Table) -> str:
    """Like `fault`, but only for unrecoverable errors: a required column with no valid value."""
    missing_cases = " ".join(
        f"WHEN {_parse_value_expr(_field_expr(table, _SPLIT_FIELDS_EXPR, position), sql_type)} IS NULL "
        f"THEN {_validation_error_expr(literal(MISSING_REQUIRED), literal(name))}"
        for position, (name, sql_type) in enumerate(table.columns.items())
        if name in table.required
    )
    return f"CASE WHEN {_valid_line_pattern(table)} THEN {NO_ERROR} {missing_cases} END"


def get_valid_lines(
    lines: DataFrame, error_expr: str, invalid_lines: DataFrame
) -> DataFrame:
    """Exclude `invalid_lines` by broadcast anti join, or re-evaluate `error_expr` if too large."""
    invalid_keys = invalid_lines.select(*LINE_KEY)
    if fits_broadcast(invalid_keys):
        return lines.join(broadcast(invalid_keys), LINE_KEY, "left_anti")
    return lines.where(f"({error_expr}) IS NULL")


def typed_rows(lines: DataFrame, table: Table, keep: Sequence[str]) -> DataFrame:
    """Parse already validated lines into the table's columns, retaining the `keep` columns."""
    column_exprs = {
        f"`{name}`": f"CAST({_field_expr(table, 'fields', position)} AS {sql_type})"
        for position, (name, sql_type) in enumerate(table.columns.items())
    }
    return project(extend(lines, fields=_SPLIT_FIELDS_EXPR), *keep, **column_exprs)


def repaired_rows(lines: DataFrame, table: Table, keep: Sequence[str]) -> DataFrame:
    """Like `typed_rows`, but also accept invalid lines and flag them as `repaired`.

    Invalid and missing values become null, and extra fields are ignored.
    """
    column_exprs = {
        f"`{name}`": _parse_value_expr(
            _field_expr(table, "fields", position), sql_type, checked="NOT repaired"
        )
        for position, (name, sql_type) in enumerate(table.columns.items())
    }
    split_df = extend(
        lines, fields=_SPLIT_FIELDS_EXPR, repaired=f"({fault(table)}) IS NOT NULL"
    )
    return project(split_df, *keep, **column_exprs, repaired="repaired")


def format_line_expr(table: Table) -> str:
    """Build SQL that serializes a row as a line. Text the format cannot represent fails the job."""

    def format_field(name: str, sql_type: str) -> str:
        text_expr = f"coalesce(string(`{name}`), '')"
        if sql_type != "string":
            return text_expr
        if table.escaped:
            return _escape_expr(f"make_valid_utf8(`{name}`)")
        error_message = literal(
            f"{table.name}.{name} holds a separator or a line break"
        )
        return rf"if({text_expr} RLIKE '[|\r\n]', raise_error({error_message}), {text_expr})"

    return f"concat_ws('|', {', '.join(format_field(*column) for column in table.columns.items())})"


def _field_expr(table: Table, fields_expr: str, position: int) -> str:
    field_expr = f"get({fields_expr}, {position})"
    if not table.escaped or list(table.columns.values())[position] != "string":
        return f"nullif(rtrim({field_expr}), '')"
    text_expr = f"rtrim(nullif({field_expr}, ''))"
    for character, escape in reversed(_ESCAPES.items()):
        text_expr = f"replace({text_expr}, {literal(escape)}, {literal(character)})"
    return text_expr


def _escape_expr(text_expr: str) -> str:
    escaped = text_expr
    for character in "\\|\r\n":
        escaped = (
            f"replace({escaped}, {literal(character)}, {literal(_ESCAPES[character])})"
        )
    trailing_space_args = literal(r" \z"), literal("\\" + _ESCAPES[" "])
    return f"if({text_expr} = '', ' ', nvl(regexp_replace({escaped}, {', '.join(trailing_space_args)}), ''))"


def _parse_value_expr(text_expr: str, sql_type: str, checked: str = "FALSE") -> str:
    """Build SQL that casts `text_expr`, or null if invalid; `checked` rows skip the regex check."""
    if sql_type == "string":
        return text_expr
    pattern = literal(rf"\A{_type_pattern(sql_type)}\z")
    return f"if({checked} OR {text_expr} RLIKE {pattern}, try_cast({text_expr} AS {sql_type}), NULL)"


def _type_pattern(sql_type: str) -> str:
    if sql_type in _SAFE_DIGITS:
        return r"-?\d+"
    if sql_type == "date":
        return rf"{_YEAR}-\d\d-\d\d"
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", sql_type):
        precision, scale = map(int, decimal_match.groups())
        integer_part = rf"\d{{1,{precision - scale}}}" if precision > scale else "0"
        return (
            rf"-?{integer_part}(?:\.\d{{1,{scale}}})?" if scale else f"-?{integer_part}"
        )
    raise ValueError(f"delimited files cannot hold the type {sql_type}")


def _valid_line_pattern(table: Table) -> str:
    """Build a regex predicate that matches most valid lines and no invalid ones.

    This is a fast path: matching lines skip per-field validation.
    """

    def build_field_pattern(name: str, sql_type: str) -> str:
        if sql_type == "string":
            return " *+[^|]++" if name in table.required else "[^|]*+"
        if sql_type in _SAFE_DIGITS:
            pattern = rf"-?\d{{1,{_SAFE_DIGITS[sql_type]}}}"
        elif sql_type == "date":
            pattern = rf"{_YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
        else:
            pattern = _type_pattern(sql_type)
        return f"{pattern} *+" if name in table.required else f"(?:{pattern})?+ *+"

    line_pattern = r"\|".join(
        build_field_pattern(*column) for column in table.columns.items()
    )
    return "line RLIKE " + literal(rf"\A{line_pattern}\z")


def _validation_error_expr(reason: str, column: str = "NULL") -> str:
    return f"named_struct('reason', {reason}, 'column_name', string({column}))"
