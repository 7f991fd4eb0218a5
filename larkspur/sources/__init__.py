"""Readers: input tables, the object store's listing and feature snapshots."""

from larkspur.sources.object_store import list_objects, marker_listing, read_snapshots
from larkspur.sources.tables import read_source_records, read_strict, read_table, table_path

__all__ = [
    "list_objects",
    "marker_listing",
    "read_snapshots",
    "read_source_records",
    "read_strict",
    "read_table",
    "table_path",
]
