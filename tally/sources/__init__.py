"""Table schemas, readers and the shared work location."""

from tally.sources.tables import (
    EVENT_COLUMNS,
    EVENT_TARGET,
    PARTITIONED_EVENTS,
    RAW_EVENTS,
    TARGET_EVENTS,
    BillingTables,
    read_table,
    table_path,
)
from tally.sources.workdir import new_work_dir, work_root

__all__ = [
    "EVENT_COLUMNS",
    "EVENT_TARGET",
    "PARTITIONED_EVENTS",
    "RAW_EVENTS",
    "TARGET_EVENTS",
    "BillingTables",
    "new_work_dir",
    "read_table",
    "table_path",
    "work_root",
]
