"""Readers and writers: raw extracts, staging tables, weather payloads, JDBC and the table store."""

from starmart.sources.raw import SOURCE_SCHEMAS, read_csv_extract, read_source, source_path
from starmart.sources.store import TableStore

__all__ = ["SOURCE_SCHEMAS", "TableStore", "read_csv_extract", "read_source", "source_path"]
