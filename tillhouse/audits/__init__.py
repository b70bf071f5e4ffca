"""Post-load data quality checks: table sizes, column profiles, key constraints and table diffs."""

from tillhouse.audits.copies import diff_table_copies
from tillhouse.audits.counts import approx_sales_key_cardinality, audit_table_counts
from tillhouse.audits.keys import (
    check_foreign_keys,
    check_primary_keys,
    count_orphan_rows,
)
from tillhouse.audits.statistics import collect_column_statistics

__all__ = [
    "approx_sales_key_cardinality",
    "audit_table_counts",
    "check_foreign_keys",
    "check_primary_keys",
    "collect_column_statistics",
    "count_orphan_rows",
    "diff_table_copies",
]
