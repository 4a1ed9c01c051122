"""Readers for the raw tables, each under a declared schema."""

from bizlens.sources.tables import SCHEMAS, read_table, table_path, distinct_rows

__all__ = ["SCHEMAS", "read_table", "table_path", "distinct_rows"]
