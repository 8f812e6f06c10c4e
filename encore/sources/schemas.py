"""Declared schemas of the eight raw store tables.

Ids are 64-bit integers, timestamps are microsecond precision without time
zone and money is ``decimal(12,2)``.  The column order is the order of the
files; the first column is each table's key.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

BIGINT, INT, STRING, TS, MONEY = LongType(), IntegerType(), StringType(), TimestampNTZType(), DecimalType(12, 2)

# Column names and types of each raw table, in file order.
STORE_COLUMNS = {
    "store_customer": [("customer_id", BIGINT), ("first_name", STRING), ("last_name", STRING), ("company", STRING),
                       ("city", STRING), ("state", STRING), ("country", STRING), ("postal_code", STRING),
                       ("email", STRING)],
    "invoice": [("invoice_id", BIGINT), ("customer_id", BIGINT), ("invoice_date", TS), ("billing_city", STRING),
                ("billing_state", STRING), ("billing_country", STRING), ("total", MONEY), ("loaded_at", TS)],
    "invoice_line": [("invoice_line_id", BIGINT), ("invoice_id", BIGINT), ("track_id", BIGINT),
                     ("unit_price", MONEY), ("quantity", INT), ("loaded_at", TS)],
    "track": [("track_id", BIGINT), ("name", STRING), ("album_id", BIGINT), ("media_type_id", BIGINT),
              ("genre_id", BIGINT), ("composer", STRING), ("milliseconds", BIGINT), ("bytes", BIGINT),
              ("unit_price", MONEY)],
    "album": [("album_id", BIGINT), ("title", STRING), ("artist_id", BIGINT)],
    "artist": [("artist_id", BIGINT), ("name", STRING)],
    "genre": [("genre_id", BIGINT), ("name", STRING)],
    "media_type": [("media_type_id", BIGINT), ("name", STRING)],
}

STORE_TABLES = tuple(STORE_COLUMNS)
STORE_SCHEMAS = {name: StructType([StructField(c, t, True) for c, t in cols]) for name, cols in STORE_COLUMNS.items()}
FIRST_COLUMN = {name: cols[0][0] for name, cols in STORE_COLUMNS.items()}

# References between the tables: (source table, column, target table, target key).
REFERENCES = (
    ("invoice", "customer_id", "store_customer", "customer_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("track", "media_type_id", "media_type", "media_type_id"),
    ("album", "artist_id", "artist", "artist_id"),
)


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def schema_of(name: str) -> StructType:
    return STORE_SCHEMAS[name]


def check_schema(name: str, actual: StructType, expected: StructType | None = None) -> None:
    """Raise ``SchemaMismatch`` unless names, order and types match (nullability is ignored)."""
    expected = expected or STORE_SCHEMAS[name]
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"table {name}: expected columns {want}, found {got}")
