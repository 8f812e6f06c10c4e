"""Table schemas, loading and the current view of the order feed."""

from encore.sources.schemas import STORE_SCHEMAS, STORE_TABLES, FIRST_COLUMN, schema_of, SchemaMismatch
from encore.sources.store import StoreTables, latest_rows, read_table

__all__ = [
    "STORE_SCHEMAS", "STORE_TABLES", "FIRST_COLUMN", "schema_of", "SchemaMismatch",
    "StoreTables", "latest_rows", "read_table",
]
