"""Writers: model tables, append-only logs, incremental history, exports and extracts."""

from stockyard.sinks.tables import (
    append_load,
    append_newer,
    merge_by_key,
    read_loads,
    replace_table,
)
from stockyard.sinks.exports import append_holdings_lake, export_by_day, write_dated_csv

__all__ = [
    "append_load",
    "append_newer",
    "merge_by_key",
    "read_loads",
    "replace_table",
    "append_holdings_lake",
    "export_by_day",
    "write_dated_csv",
]
