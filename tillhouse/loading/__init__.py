"""Jobs that load delimited files into typed tables and export those tables."""

from tillhouse.loading.exporting import (
    export_chunk_files,
    export_escaped_files,
    export_to_database,
)
from tillhouse.loading.files import (
    create_tables,
    failed_files,
    load_chunked_tables,
    load_combined_addresses,
    load_items_lenient,
    load_sales_chunks,
    load_tables,
    rejected_lines,
)
from tillhouse.loading.merging import (
    VerificationError,
    append_new_sales,
    import_verify_report,
)
from tillhouse.loading.partitioning import partition_facts_by_month
from tillhouse.loading.quarantine import quarantine_bad_lines
from tillhouse.loading.repacking import combine_chunk_files, split_table_files
from tillhouse.loading.target import TargetTable

__all__ = [
    "TargetTable",
    "VerificationError",
    "append_new_sales",
    "combine_chunk_files",
    "create_tables",
    "export_chunk_files",
    "export_escaped_files",
    "export_to_database",
    "failed_files",
    "import_verify_report",
    "load_chunked_tables",
    "load_combined_addresses",
    "load_items_lenient",
    "load_sales_chunks",
    "load_tables",
    "partition_facts_by_month",
    "quarantine_bad_lines",
    "rejected_lines",
    "split_table_files",
]
