"""Reading raw tables and writing tables and reports."""

from liftmart.sources.sinks import UnreadableTimeError, read_report, read_saved, write_report, write_table
from liftmart.sources.tables import (
    REQUIRED_TABLES,
    MissingTablesError,
    check_raw_sources,
    read_table,
    read_tables,
    source_inventory,
)

__all__ = [
    "REQUIRED_TABLES",
    "MissingTablesError",
    "UnreadableTimeError",
    "check_raw_sources",
    "read_report",
    "read_saved",
    "read_table",
    "read_tables",
    "source_inventory",
    "write_report",
    "write_table",
]
