"""A small hand-built store with known answers: boundary dates, ties, NULLs and an invoice without lines.

Customer, invoice and catalog rows here are made up for the tests.  The
market is ``USA``, the reference date 2020-12-30 and the cohort cutoff
2017-12-31.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from encore.sources.schemas import STORE_SCHEMAS
from encore.sources.store import StoreTables

AS_OF = dt.datetime(2020, 12, 30)
CUTOFF = dt.datetime(2017, 12, 31)
LOADED = dt.datetime(2021, 1, 5)

CUSTOMERS = [
    (1, "Ann", "Lee", None, "Austin", "TX", "USA", "73301", "ann@example.test"),
    (2, "Bo", "Ray", None, "Boston", None, "USA", "02101", "bo@example.test"),
    (3, "Cy", "Fox", None, "Calgary", "AB", "Canada", "T2P", "cy@example.test"),
    (4, "Di", "Kim", None, "Calgary", "AB", "Canada", "T2P", "di@example.test"),
    (5, "Ed", "Orr", None, "Ottawa", "ON", "Canada", "K1A", "ed@example.test"),
]
TRACKS = [
    (100, "T100", 10, 1, 1, "Composer A", 200000, 3000000, D("1.00")),
    (101, "T101", 10, 1, 2, None, 200000, 3000000, D("1.00")),
    (102, "T102", 20, 1, 3, "Composer B", 200000, 3000000, D("2.00")),
    (103, "T103", 11, 1, 1, "Composer C", 200000, 3000000, D("1.00")),
    (104, "T104", 20, 1, 2, "Composer D", 200000, 3000000, D("2.00")),
    (105, "T105", None, 1, 1, "Composer E", 200000, 3000000, D("1.00")),
]
ALBUMS = [(10, "Album 10", 1), (11, "Album 11", 1), (20, "Album 20", 2)]
ARTISTS = [(1, "Artist 1"), (2, "Artist 2")]
GENRES = [(1, "Rock"), (2, "Jazz"), (3, "Pop")]
MEDIA = [(1, "Lossy audio file")]


def _inv(invoice_id, customer_id, date, country, total, loaded=LOADED):
    city = {"USA": "Austin", "Canada": "Calgary"}[country]
    return (invoice_id, customer_id, date, city, "XX", country, D(total), loaded)


INVOICES = [
    _inv(1, 1, dt.datetime(2017, 1, 10), "USA", "4.00"),
    _inv(2, 1, dt.datetime(2020, 6, 30), "USA", "2.00"),
    _inv(3, 2, dt.datetime(2017, 12, 31), "USA", "1.00"),
    _inv(4, 2, dt.datetime(2020, 6, 29), "USA", "3.00"),
    _inv(5, 3, dt.datetime(2020, 12, 30), "Canada", "4.00"),
    _inv(6, 5, dt.datetime(2019, 3, 1), "USA", "2.00"),
]
LINE_SPEC = [(1, 100, 1), (1, 101, 1), (1, 102, 1), (2, 100, 1), (2, 100, 1), (3, 105, 1), (5, 100, 2), (5, 102, 1),
             (6, 102, 1)]
PRICES = {t[0]: t[8] for t in TRACKS}
LINES = [(1000 + i, inv, track, PRICES[track], qty, LOADED) for i, (inv, track, qty) in enumerate(LINE_SPEC)]


def frames(spark, invoices=INVOICES, lines=LINES, customers=CUSTOMERS, tracks=TRACKS):
    data = {"store_customer": customers, "invoice": invoices, "invoice_line": lines, "track": tracks,
            "album": ALBUMS, "artist": ARTISTS, "genre": GENRES, "media_type": MEDIA}
    return {name: spark.createDataFrame(rows, STORE_SCHEMAS[name]) for name, rows in data.items()}


def store(spark, **overrides) -> StoreTables:
    return StoreTables.from_frames(spark, **frames(spark, **overrides))


def write_folder(spark, folder: str, **overrides) -> str:
    for name, df in frames(spark, **overrides).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
