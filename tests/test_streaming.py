"""Streaming jobs over a feed delivered as several files, stopped and restarted part-way."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from decimal import Decimal as D

from pyspark.sql import functions as F
from encore.sources.schemas import STORE_SCHEMAS
from encore.sources.snapshots import SnapshotTable
from encore.sources.store import StoreTables, latest_rows
from encore.streaming import feeds
from fixture_store import INVOICES, LINES, frames

DAY = dt.timedelta(days=1)


def _deliveries():
    """Three delivery files per feed: originals, copies, a correction moving an invoice, a late row.

    All rows are made up for the test.
    """
    inv1 = [r[:7] + (r[2] + dt.timedelta(hours=2),) for r in INVOICES[:3]]
    inv2 = [r[:7] + (r[2] + dt.timedelta(hours=2),) for r in INVOICES[3:]] + [inv1[0]]
    moved = INVOICES[1]
    inv3 = [(moved[0], 3, moved[2], "Calgary", "AB", "Canada", D("9.00"), dt.datetime(2021, 2, 1)),
            (7, 4, dt.datetime(2020, 1, 1), "Calgary", "AB", "Canada", D("5.00"), dt.datetime(2020, 3, 1))]
    line1 = [r[:5] + (dt.datetime(2021, 1, 1),) for r in LINES[:4]]
    line2 = [r[:5] + (dt.datetime(2021, 1, 2),) for r in LINES[4:]] + [line1[1]]
    line3 = [LINES[0][:4] + (9, dt.datetime(2021, 1, 3))]
    return [inv1, inv2, inv3], [line1, line2, line3]


def _deliver(spark, folder, table, rows):
    """Write one delivery file into the feed folder (files keep their delivery order by time)."""
    path = f"{folder}/{table}.parquet"
    n = len(os.listdir(path)) if os.path.exists(path) else 0
    part = spark.createDataFrame(rows, STORE_SCHEMAS[table]).coalesce(1)
    part.write.parquet(f"{folder}/_staging_{table}_{n}")
    os.makedirs(path, exist_ok=True)
    src = [f for f in os.listdir(f"{folder}/_staging_{table}_{n}") if f.endswith(".parquet")][0]
    os.replace(f"{folder}/_staging_{table}_{n}/{src}", f"{path}/delivery-{n:03d}.parquet")
    time.sleep(1.1)


def _catalog(spark, folder):
    for name, df in frames(spark).items():
        if name not in ("invoice", "invoice_line"):
            df.write.parquet(f"{folder}/{name}.parquet")


def _all_rows(batches):
    return [r for b in batches for r in b]


def test_line_ingest_survives_restart(spark, scratch):
    inv, lines = _deliveries()
    folder, state = f"{scratch}/feed", f"{scratch}/state"
    _deliver(spark, folder, "invoice_line", lines[0])
    feeds.stream_invoice_line_ingest(spark, folder, state, max_files_per_trigger=1)
    for batch in lines[1:]:
        _deliver(spark, folder, "invoice_line", batch)
    got = feeds.stream_invoice_line_ingest(spark, folder, state, max_files_per_trigger=1)
    want = latest_rows(spark.createDataFrame(_all_rows(lines), STORE_SCHEMAS["invoice_line"]), "invoice_line_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_customer_activity_follows_a_moved_invoice(spark, scratch):
    inv, _ = _deliveries()
    folder, state = f"{scratch}/feed", f"{scratch}/state"
    _deliver(spark, folder, "invoice", inv[0])
    _deliver(spark, folder, "invoice", inv[1])
    feeds.stream_customer_activity(spark, folder, state, max_files_per_trigger=1)
    _deliver(spark, folder, "invoice", inv[2])
    got = {r["customer_id"]: (r["invoices"], r["spent"]) for r in
           feeds.stream_customer_activity(spark, folder, state, max_files_per_trigger=1).collect()}
    current = latest_rows(spark.createDataFrame(_all_rows(inv), STORE_SCHEMAS["invoice"]), "invoice_id")
    want = {r["customer_id"]: (r["n"], r["s"]) for r in current.groupBy("customer_id").agg(
        F.count("*").alias("n"), F.sum("total").alias("s")).collect()}
    assert got == want
    assert got[1][0] == 1 and got[3][0] == 2


def test_market_genre_revenue_lets_totals_go_down(spark, scratch):
    inv, lines = _deliveries()
    folder, state = f"{scratch}/feed", f"{scratch}/state"
    _catalog(spark, folder)
    _deliver(spark, folder, "invoice", inv[0])
    _deliver(spark, folder, "invoice_line", lines[0])
    first = feeds.stream_market_genre_revenue(spark, folder, state)
    assert first.count() > 0
    for a, b in zip(inv[1:], lines[1:]):
        _deliver(spark, folder, "invoice", a)
        _deliver(spark, folder, "invoice_line", b)
    got = feeds.stream_market_genre_revenue(spark, folder, state, max_files_per_trigger=1)
    table = SnapshotTable(spark, f"{state}/market_genre_revenue")
    assert [c["batch_id"] for c in table.commits()] == [0, 1, 2], "each batch takes a file of both feeds"
    t = StoreTables.from_frames(
        spark, invoice=spark.createDataFrame(_all_rows(inv), STORE_SCHEMAS["invoice"]),
        invoice_line=spark.createDataFrame(_all_rows(lines), STORE_SCHEMAS["invoice_line"]),
        track=frames(spark)["track"], genre=frames(spark)["genre"])
    sold = t.current_lines().join(t.current_invoices().select("invoice_id", "billing_country"), "invoice_id")
    want = (sold.join(t.track.select("track_id", "genre_id"), "track_id")
            .groupBy("billing_country", "genre_id").agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("r")))
    assert sorted((r[0], r[1], float(r[2])) for r in got.select("billing_country", "genre_id", "revenue").collect()) \
        == sorted((r[0], r[1], float(r[2])) for r in want.collect())


def test_late_rows_are_quarantined_exactly_once(spark, scratch):
    inv, _ = _deliveries()
    folder, state = f"{scratch}/feed", f"{scratch}/state"
    _deliver(spark, folder, "invoice", inv[0] + inv[1])
    first = feeds.stream_late_row_quarantine(spark, folder, state, 7).count()
    feeds.stream_late_row_quarantine(spark, folder, state, 7)
    _deliver(spark, folder, "invoice", inv[2])
    got = feeds.stream_late_row_quarantine(spark, folder, state, 7)
    late = [r for r in _all_rows(inv) if (r[7] - r[2]) > dt.timedelta(days=7)]
    assert first == 0
    assert sorted(r["invoice_id"] for r in got.collect()) == sorted(r[0] for r in late)
    accepted = spark.read.parquet(f"{state}/accepted").count()
    assert accepted + got.count() == len(_all_rows(inv))


def _settled_by_hand(rows, lateness_days):
    """Each day's revenue from the newest timely version of each invoice when the day closes."""
    close = lambda day: dt.datetime.combine(day, dt.time()) + DAY * (lateness_days + 1)
    timely = [r for r in set(rows) if r[7] < close(r[2].date())]
    found = {}
    for day in {r[2].date() for r in timely}:
        newest = {}
        for r in sorted((r for r in timely if r[7] < close(day)), key=lambda r: r[7]):
            newest[r[0]] = r
        for r in newest.values():
            if r[2].date() == day:
                revenue, n = found.get((day, r[5]), (D(0), 0))
                found[day, r[5]] = (revenue + r[6], n + 1)
    return found


def test_daily_revenue_closes_days_however_the_feed_is_cut(spark, scratch):
    base = dt.datetime(2020, 5, 1)
    # Made-up invoices: id, purchase day, delivery day, total.
    spec = [(1, 0, 0.5, 1), (2, 0, 0.6, 2), (1, 0, 3, 5), (3, 1, 1.5, 4), (2, 4, 5, 7), (4, 0, 7.99, 8), (5, 0, 8, 16), (1, 0, 8.5, 32),
            (3, 1, 9.5, 64), (6, 9, 10, 3), (6, 9, 10, 3), (7, 2, 30, 9), (6, 9, 31, 1), (8, 31, 31.5, 6)]
    rows = [(i, 1, base + DAY * day, "Austin", "TX", "USA", D(total), base + DAY * at) for i, day, at, total in spec]
    want = _settled_by_hand(rows, 7)
    assert want[base.date(), "USA"] == (D(13), 2)
    for name, cuts in (("one", [len(rows)]), ("many", [3, 5, 8, 11, len(rows)])):
        folder, start = f"{scratch}/{name}", 0
        for cut in cuts:
            _deliver(spark, folder, "invoice", rows[start:cut])
            start = cut
            if cut == 8:  # a run that ends here is gone on with later
                feeds.stream_daily_revenue_watermark(spark, folder, f"{folder}-state", 7, max_files_per_trigger=1)
        got = feeds.stream_daily_revenue_watermark(spark, folder, f"{folder}-state", 7, max_files_per_trigger=1)
        assert {(r["day"], r["billing_country"]): (r["revenue"], r["invoices"]) for r in got.collect()} == want


def _lapses_by_hand(rows, inactive_days):
    """Alerts found by looking at every customer at each midnight and each delivery."""
    end = max(r[7] for r in rows)
    start = dt.datetime.combine(min(r[7] for r in rows).date(), dt.time())
    moments = sorted({r[7] for r in rows} | {start + DAY * n for n in range(1 + (end - start).days)})
    found = set()
    for customer in {r[1] for r in rows}:
        lapsed = False
        for now in moments:
            known = [r[2] for r in rows if r[1] == customer and r[7] <= now]
            before, lapsed = lapsed, bool(known) and (now.date() - max(known).date()).days > inactive_days
            if lapsed and not before:
                found.add((customer, max(known), now))
    return found


def test_each_lapse_is_alerted_once_however_the_feed_is_cut(spark, scratch):
    rng, base = random.Random(6), dt.datetime(2020, 5, 1)
    # Made-up purchases, delivered at midnights and noons up to 12 days late, some of them twice.
    rows = []
    for n in range(60):
        day = rng.randrange(120) / 2
        rows.append((n, rng.randrange(6), base + DAY * (day - rng.choice([0, 0, 0.5, 3, 12])), None, None, "USA", D(1), base + DAY * day))
    rows = sorted(rows + rows[:20], key=lambda r: r[7])
    want = _lapses_by_hand(rows, 5)
    assert len(want) > 12
    for name, cuts in (("one", [80]), ("many", [1, 9, 30, 31, 55, 80])):
        folder, start = f"{scratch}/{name}", 0
        for cut in cuts:
            _deliver(spark, folder, "invoice", rows[start:cut])
            start = cut
            got = feeds.stream_lapse_alerts(spark, folder, f"{folder}-state", 5).collect()
            assert len(got) == len(set(got)) and set(map(tuple, got)) == _lapses_by_hand(rows[:cut], 5)
