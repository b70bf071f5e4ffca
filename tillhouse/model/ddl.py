"""Parse table definitions from existing database DDL, and generate DDL from a schema."""

from __future__ import annotations

import re

from tillhouse.model.definitions import ForeignKey, Schema, Table

_CREATE_TABLE = re.compile(r"create table (?:if not exists )?(\w+) ?\((.*?)\) ?;")
_FOREIGN_KEY = re.compile(
    r"alter table (\w+) add (?:constraint \w+ )?foreign key ?\((\w+)\) references (\w+) ?\((\w+)\)"
)
_COLUMN = re.compile(r"(\w+) (\w+) ?(\([\d, ]+\))?( not null)?")
_COMMA_OUTSIDE_PARENTHESES = re.compile(r",(?![^(]*\))")

# Maps SQL type names to Spark types; lengths of text types are not enforced.
_SPARK_TYPES = {
    "smallint": "smallint",
    "int": "int",
    "integer": "int",
    "bigint": "bigint",
    "date": "date",
    "time": "string",
    "char": "string",
    "varchar": "string",
    "text": "string",
}


def schema_from_ddl(ddl: str) -> Schema:
    """Parse `CREATE TABLE` and `ALTER TABLE ... FOREIGN KEY` statements; others are ignored."""
    normalized = " ".join(re.sub(r"--.*", "", ddl).lower().split())
    tables = tuple(
        _parse_table(name, body) for name, body in _CREATE_TABLE.findall(normalized)
    )
    if not tables:
        raise ValueError("the DDL defines no table")
    return Schema(
        tables, tuple(ForeignKey(*match) for match in _FOREIGN_KEY.findall(normalized))
    )


def ddl_of(schema: Schema) -> str:
    """Generate DDL for a schema, in a form that `schema_from_ddl` can parse."""
    statements = []
    for table in schema.tables:
        clauses = [
            f"{name} {'text' if sql_type == 'string' else sql_type}{' NOT NULL' * (name in table.not_null)}"
            for name, sql_type in table.columns.items()
        ]
        if table.primary_key:
            clauses.append(f"PRIMARY KEY ({', '.join(table.primary_key)})")
        statements.append(
            f"CREATE TABLE {table.name} (\n    " + ",\n    ".join(clauses) + "\n);\n"
        )
    for key in schema.foreign_keys:
        statements.append(
            f"ALTER TABLE {key.table} ADD FOREIGN KEY ({key.column})"
            f" REFERENCES {key.parent_table} ({key.parent_column});\n"
        )
    return "".join(statements)


def _parse_table(name: str, body: str) -> Table:
    columns, primary_key, not_null = {}, [], []
    for clause in map(str.strip, _COMMA_OUTSIDE_PARENTHESES.split(body)):
        if clause.startswith("primary key"):
            primary_key = re.findall(r"\w+", clause.removeprefix("primary key"))
        elif match := _COLUMN.fullmatch(clause):
            column, type_name, size, required = match.groups()
            columns[column] = _to_spark_type(type_name, size)
            if required:
                not_null.append(column)
        else:
            raise ValueError(f"unsupported clause in table {name}: {clause!r}")
    return Table(name, columns, tuple(primary_key), tuple(not_null))


def _to_spark_type(type_name: str, size: str | None) -> str:
    if type_name in ("decimal", "numeric") and size:
        precision, scale, *_ = (*re.findall(r"\d+", size), "0")
        return f"decimal({precision},{scale})"
    if type_name not in _SPARK_TYPES:
        raise ValueError(f"unsupported column type {type_name!r}")
    return _SPARK_TYPES[type_name]
