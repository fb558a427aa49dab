"""Readers and writers: table scans, workbooks, boundaries, fact store, results."""

from tidystats.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
