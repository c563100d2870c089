"""Readers, declared schemas, snapshot normalisation and report sinks."""
from trendscope.sources.snapshots import (
    normalize_snapshots,
    quarantine_reason,
    usable_snapshots,
)
from trendscope.sources.tables import read_table, table_path

__all__ = [
    "normalize_snapshots",
    "quarantine_reason",
    "read_table",
    "table_path",
    "usable_snapshots",
]
