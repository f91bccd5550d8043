"""Readers for stored tables, landed feed files and message streams."""

from motorlot.sources.tables import read_table, stream_source_path, stream_table, table_path

__all__ = ["read_table", "stream_source_path", "stream_table", "table_path"]
