"""Readers and writers with explicit schemas (nothing is inferred)."""

from shelfwise.sources.tables import SCHEMAS, TableSet, read_table

__all__ = ["SCHEMAS", "TableSet", "read_table"]
