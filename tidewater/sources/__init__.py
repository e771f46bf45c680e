"""Readers and writers with explicit schemas."""

from tidewater.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
