"""Row hashes for comparing copies of a table."""

from __future__ import annotations

from collections.abc import Mapping


def row_hash(column_types: Mapping[str, str]) -> str:
    """Build a row hash that is sensitive to which columns are null but not to integer width."""
    hash_inputs = (
        f"isnull(`{name}`), "
        + (f"bigint(`{name}`)" if sql_type.endswith("int") else f"`{name}`")
        for name, sql_type in sorted(column_types.items())
    )
    return f"xxhash64({', '.join(hash_inputs)})"
