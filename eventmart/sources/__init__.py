"""Reading and writing tables: Parquet layers, CSV exports and catalog tables."""

from eventmart.sources.files import (
    csv_to_parquet,
    path_exists,
    read_csv_text,
    read_table,
    write_table,
)
from eventmart.sources.catalog import publish_tables

__all__ = [
    "csv_to_parquet",
    "path_exists",
    "read_csv_text",
    "read_table",
    "write_table",
    "publish_tables",
]
