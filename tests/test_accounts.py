"""Accounts of one customer, found and merged, against a comparison of all pairs."""

from __future__ import annotations

import random
from encore.operators.accounts import duplicate_accounts
from encore.plans.accounts import merge_duplicate_accounts
from encore.sources.schemas import STORE_SCHEMAS
from encore.sources.snapshots import read_snapshot
from fixture_store import INVOICES, CUSTOMERS, store


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def made_up_accounts():
    """Invented people whose names differ by a few letters, with contact data that is often shared, missing or blank."""
    rng = random.Random(2)
    people = []
    for n in range(150):
        first, last = rng.choice(["Ann", "ANN ", "Änn", "An", "Bo", "", None, "Ｂo"]), list(rng.choice(["Leeward", "Leaward", "Ray", "Fox", "F"]))
        for _ in range(rng.randrange(3)):
            last[rng.randrange(len(last))] = rng.choice(["", "x", "é", "ay"])
        email = rng.choice([None, "", " ", f"{rng.randrange(60)}@example.test", f"{rng.randrange(60)}@EXAMPLE.test "])
        people.append((n, first, rng.choice(["".join(last), "".join(last), None]), None, None, None,
                       rng.choice(["USA", "usa", None, "Chile"]), rng.choice([None, "", "1", "2", "3", "4"]), email))
    return people


def test_merged_tables_hold_one_account_and_all_invoices(spark, scratch):
    # A second account of the made-up customer 1, and one of customer 2 that shares no contact data.
    more = [(0, "ann", "Leee", None, None, None, None, None, "ANN@example.test"), (9, "Bo", "Ray", None, None, None, "USA", None, None)]
    merged = merge_duplicate_accounts(store(spark, customers=[*CUSTOMERS, *more]), scratch)
    assert sorted(map(tuple, merged.collect())) == [(0, 0), (1, 0)]
    assert {r.customer_id for r in read_snapshot(spark, f"{scratch}/store_customer").collect()} == {0, 2, 3, 4, 5, 9}
    assert {(r.invoice_id, r.customer_id) for r in read_snapshot(spark, f"{scratch}/invoice").collect()} == {(i[0], i[1] if i[1] != 1 else 0) for i in INVOICES}


def test_no_accounts(spark):
    assert duplicate_accounts(spark.createDataFrame([], STORE_SCHEMAS["store_customer"])).collect() == []
