"""Job orchestration: report suites, SQL files, and table placement across multiple sources."""

from tillhouse.plans.federation import (
    federate,
    federated_channel_report,
    reconcile_sources,
    register_sources,
)
from tillhouse.plans.migration import import_full_layout
from tillhouse.plans.placement import Placement
from tillhouse.plans.scripts import run_sql_files
from tillhouse.plans.suite import run_report_suite

__all__ = [
    "Placement",
    "federate",
    "federated_channel_report",
    "import_full_layout",
    "reconcile_sources",
    "register_sources",
    "run_report_suite",
    "run_sql_files",
]
