"""Table-writing jobs: resumable merges, quarantine, migration, archive and report refresh."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from encore import session
from encore.operators.history import state_on
from encore.plans import curate, reports, upsert
from encore.sources.schemas import SchemaMismatch
from encore.sources.snapshots import SnapshotTable
from encore.sources.store import StoreTables, latest_rows
from fixture_store import ALBUMS, INVOICES, LINES, TRACKS, frames, write_folder

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2021, 1, 1, 9)


def _feed():
    """Invoices and lines delivered over five days, with copies, corrections and a line before its invoice.

    All rows are made up for the test.
    """
    inv = [r[:7] + (T0 + DAY * (r[0] % 3),) for r in INVOICES]
    inv.append(inv[0])                                                   # repeated delivery
    moved = INVOICES[1]
    inv.append((moved[0], 3, moved[2], "Calgary", "AB", "Canada", D("9.00"), T0 + DAY * 3))  # moved to customer 3
    inv.append(INVOICES[5][:6] + (D("0.00"), T0 + DAY * 4))              # corrected to zero
    lines = [r[:5] + (T0 + DAY * (r[1] % 3),) for r in LINES]
    lines.append(LINES[0][:4] + (5, T0 + DAY * 4))                        # quantity corrected
    lines.append((5000, 6, 100, D("1.00"), 1, T0))                        # arrives before invoice 6
    return inv, lines


@pytest.fixture()
def feed_folder(spark, scratch):
    inv, lines = _feed()
    return write_folder(spark, f"{scratch}/feed", invoices=inv, lines=lines)


def _sorted(df):
    return sorted(map(tuple, df.collect()))


def _up_to(feed, day):
    return feed.filter(F.col("loaded_at") < F.lit(day + DAY))


def test_any_day_can_be_read_and_a_restart_goes_on_from_the_last(spark, feed_folder, scratch):
    for job, name, key in ((upsert.invoice_upsert, "invoice", "invoice_id"), (upsert.invoice_line_upsert, "invoice_line", "invoice_line_id")):
        target = f"{scratch}/current_{name}"
        feed = spark.read.parquet(f"{feed_folder}/{name}.parquet")
        days = [row[0] for row in feed.select(F.to_date("loaded_at")).distinct().orderBy(F.to_date("loaded_at")).collect()]
        done = 0
        for step in (1, 2, 10, 1):
            got = job(spark, feed_folder, target, max_days=step)
            done = min(done + step, len(days))
            assert _sorted(got) == _sorted(latest_rows(_up_to(feed, days[done - 1]), key))
        history = SnapshotTable(spark, target)
        assert history.label == days[-1].isoformat() and len(history.commits()) == 3
        for day in days:
            assert _sorted(state_on(history.read(), day)) == _sorted(latest_rows(_up_to(feed, day), key))


def test_stop_while_a_commit_is_written_leaves_the_last_version(spark, feed_folder, scratch, monkeypatch):
    """The stop is simulated after the file is created and before it gets its name."""
    from encore.sources import fs

    target = f"{scratch}/current_invoice"
    before = _sorted(upsert.invoice_upsert(spark, feed_folder, target, max_days=1))
    whole = fs._fs

    class Stopped:
        def __init__(self, inner):
            self.inner = inner

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def rename(self, source, name):
            raise RuntimeError("stopped")

    monkeypatch.setattr(fs, "_fs", lambda spark, path: (Stopped(whole(spark, path)[0]), whole(spark, path)[1]))
    with pytest.raises(RuntimeError):
        upsert.invoice_upsert(spark, feed_folder, target)
    monkeypatch.setattr(fs, "_fs", whole)
    assert _sorted(state_on(SnapshotTable(spark, target).read())) == before
    feed = spark.read.parquet(f"{feed_folder}/invoice.parquet")
    assert _sorted(upsert.invoice_upsert(spark, feed_folder, target)) == _sorted(latest_rows(feed, "invoice_id"))


def test_load_store_tables_quarantines_and_reruns(spark, scratch):
    tracks = TRACKS + [(106, "Orphan", 99, 1, 1, "X", 1, 1, D("1.00"))]
    folder = write_folder(spark, f"{scratch}/raw", tracks=tracks)
    out = f"{scratch}/store"
    first = {r["table_name"]: (r["rows_read"], r["rows_written"], r["rows_quarantined"])
             for r in curate.load_store_tables(spark, folder, out).collect()}
    assert first["track"] == (7, 6, 1)
    assert first["invoice"] == (6, 6, 0)
    bad = SnapshotTable(spark, f"{out}/quarantine/track").read().collect()
    assert [(r["track_id"], r["reason"]) for r in bad] == [(106, "unknown album_id")]
    second = {r["table_name"]: (r["rows_read"], r["rows_written"], r["rows_quarantined"])
              for r in curate.load_store_tables(spark, folder, out).collect()}
    assert second == first


def test_load_store_tables_checks_more_rows_in_more_partitions(spark, scratch, monkeypatch):
    folder, used, commit = write_folder(spark, f"{scratch}/raw"), set(), SnapshotTable.commit
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", len(LINES) / 20)
    monkeypatch.setattr(SnapshotTable, "commit", lambda *args: used.add(spark.conf.get("spark.sql.shuffle.partitions")) or commit(*args))
    curate.load_store_tables(spark, folder, f"{scratch}/out")
    assert used == {"20"} and spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_load_store_tables_rejects_a_changed_type(spark, scratch):
    folder = write_folder(spark, f"{scratch}/raw")
    base = frames(spark)["invoice"].withColumn("total", F.col("total").cast("double"))
    base.write.parquet(f"{scratch}/raw2/invoice.parquet")
    for name, df in frames(spark).items():
        if name != "invoice":
            df.write.parquet(f"{scratch}/raw2/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        curate.load_store_tables(spark, f"{scratch}/raw2", f"{scratch}/out")
    assert folder


def test_album_migration_adds_a_null_column_once(spark, scratch):
    folder = write_folder(spark, f"{scratch}/raw")
    store_root = f"{scratch}/store"
    migrated = curate.album_release_year_migration(spark, folder, store_root)
    assert migrated.columns == ["album_id", "title", "artist_id", "release_year"]
    assert dict(migrated.dtypes)["release_year"] == "int"
    assert migrated.filter(F.col("release_year").isNotNull()).count() == 0
    assert migrated.count() == len(ALBUMS)
    before = SnapshotTable(spark, f"{store_root}/album").latest()
    with pytest.raises(ValueError):
        curate.album_release_year_migration(spark, folder, store_root, column="Release_Year")
    assert SnapshotTable(spark, f"{store_root}/album").latest() == before


def test_migrated_column_shows_in_later_reports(spark, scratch):
    folder, store_root = write_folder(spark, f"{scratch}/raw"), f"{scratch}/out/curated"
    curate.load_store_tables(spark, folder, f"{scratch}/out")
    curate.album_release_year_migration(spark, folder, store_root)
    audit = reports.data_quality_audit(spark, StoreTables.managed(spark, store_root)).filter("table_name = 'album'").collect()
    assert {r["column_name"]: r["null_count"] for r in audit}["release_year"] == len(ALBUMS)
    with pytest.raises(ValueError):
        curate.album_release_year_migration(spark, folder, store_root)
    assert StoreTables.managed(spark, store_root, folder).album.columns == ["album_id", "title", "artist_id", "release_year"]


def test_sales_fact_keeps_every_line_and_one_spelling_per_market(spark, scratch):
    """Spellings and dangling ids are made up."""
    names = ["USA", "usa ", "usa ", "ＵＳＡ", " ", None]
    invoices = [row[:5] + (name,) + row[6:] for row, name in zip(INVOICES, names)]
    lines = [*LINES, (9000, 999, 100, D("1.00"), 2, LINES[0][5]), (9001, 1, 999, D("1.00"), None, LINES[0][5])]
    folder, out = write_folder(spark, f"{scratch}/raw", invoices=invoices, lines=lines), f"{scratch}/fact"
    for _ in range(2):
        got = {r["invoice_line_id"]: r for r in curate.sales_fact_build(spark, folder, out).collect()}
        assert len(got) == SnapshotTable(spark, out).read().count() == len(lines)
    assert {r["invoice_id"]: r["market"] for r in got.values()} == {1: "usa ", 2: "usa ", 3: "usa ", 5: None, 6: None, 999: None}
    assert (got[9000]["customer_id"], got[9000]["artist_name"], got[9000]["revenue"]) == (None, "Artist 1", D("2.00"))
    assert (got[9001]["customer_id"], got[9001]["album_id"], got[9001]["revenue"]) == (1, None, None)


def test_lost_rows_fail_the_load(spark, scratch, monkeypatch):
    folder = write_folder(spark, f"{scratch}/raw")
    whole = curate.flag_bad_rows
    monkeypatch.setattr(curate, "flag_bad_rows", lambda tables: {name: df.limit(2) for name, df in whole(tables).items()})
    with pytest.raises(RuntimeError):
        curate.load_store_tables(spark, folder, f"{scratch}/out")


def test_archive_rewrites_only_months_present(spark, scratch):
    archive = f"{scratch}/archive"
    folder = write_folder(spark, f"{scratch}/raw")
    curate.invoice_archive_by_month(spark, folder, archive)
    months_before = sorted(os.listdir(archive))
    one_month = [r for r in INVOICES if r[2].year == 2017 and r[2].month == 1]
    changed = [one_month[0][:6] + (D("99.00"), one_month[0][7])]
    folder2 = write_folder(spark, f"{scratch}/raw2", invoices=changed)
    result = curate.invoice_archive_by_month(spark, folder2, archive)
    assert sorted(os.listdir(archive)) == months_before
    assert result.count() == len(INVOICES)
    assert result.filter(F.col("invoice_id") == 1).first()["total"] == D("99.00")
    assert result.filter(F.col("invoice_id") == 2).first()["total"] == INVOICES[1][6]
