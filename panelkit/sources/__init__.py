"""Readers for the data folder's tables and for CSV deliveries."""

from panelkit.sources.tables import (
    TABLE_SCHEMAS,
    case_feed,
    death_panel,
    location_aliases,
    read_table,
    table_path,
    vaccination_feed,
    vaccination_panel,
)

__all__ = [
    "TABLE_SCHEMAS",
    "case_feed",
    "death_panel",
    "location_aliases",
    "read_table",
    "table_path",
    "vaccination_feed",
    "vaccination_panel",
]
