"""Readers for the tables and streams the jobs consume."""

from facetally.sources.tables import read_stream, read_table, table_path

__all__ = ["read_stream", "read_table", "table_path"]
