"""The reports on the hand-built store, whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from encore.operators import  products
from fixture_store import  store


@pytest.fixture(scope="module")
def s(spark):
    return store(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def money(x):
    return None if x is None else float(x)


def test_genre_sales_share(s):
    got = rows(products.genre_sales_share(s, "USA"), "name", "total_sales", "percentage")
    assert [(n, money(a), money(p)) for n, a, p in got] == [("Pop", 4.0, 33.33), ("Rock", 3.0, 25.0),
                                                             ("Jazz", 1.0, 8.33)]


def test_genre_sales_rank_ties_share_a_rank(s):
    got = {r["name"]: (money(r["genre_sales"]), r["rnk"]) for r in products.genre_sales_rank(s, "USA").collect()}
    assert got == {"Rock": (4.0, 1), "Pop": (4.0, 1), "Jazz": (1.0, 2)}


def test_genre_leadership_counts_a_tie(s):
    assert rows(products.genre_leadership(s, "Rock", "USA"), "countries_with_genre_first", "total_countries") == [
        (1, 1)]
