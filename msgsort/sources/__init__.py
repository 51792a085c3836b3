"""Reading the landed exports and word lists, and writing result tables."""

from msgsort.sources.tables import (
    MISSING_MARKERS,
    SCHEMAS,
    map_missing_markers,
    read_table,
    scan_raw_categories,
    scan_raw_messages,
    table_path,
)

__all__ = [
    "MISSING_MARKERS",
    "SCHEMAS",
    "map_missing_markers",
    "read_table",
    "scan_raw_categories",
    "scan_raw_messages",
    "table_path",
]
