"""Merging the order feed, one delivery day at a time, into current tables.

The feed delivers rows in ``loaded_at`` order.  The target holds, for each key
and delivery day, the newest version delivered that day, with the day on which
the next one took over.  So the table as it stood after any day is a filter on
it, the current rows equal the newest row per key over the whole feed, and
replaying a merged day changes nothing.

A run merges all days since the last merged one, however many they are, with
one window over the new rows and the current ones, and commits them together
with the name of the last day.  A run that stops before leaves the table as it
was; the next one goes on from the recorded day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.history import extend_history, last_of_day, state_on
from encore.session import scratch_path
from encore.sources.snapshots import SnapshotTable
from encore.sources.store import read_table


def delivery_days(feed: DataFrame, after: str | None = None, version: str = "loaded_at") -> list[dt.date]:
    """The calendar days on which the feed delivered rows, in order (one value per day)."""
    rows = after_day(feed, after, version).select(F.to_date(version).alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows]


def after_day(feed: DataFrame, day: str | None, version: str = "loaded_at") -> DataFrame:
    """Rows delivered after the end of ``day``; all rows if it is ``None``."""
    if day is None:
        return feed
    return feed.filter(F.col(version) >= F.lit(dt.date.fromisoformat(day) + dt.timedelta(days=1)))


def up_to_day(feed: DataFrame, day: dt.date, version: str = "loaded_at") -> DataFrame:
    """Rows delivered up to the end of ``day``."""
    return feed.filter(F.col(version) < F.lit(day + dt.timedelta(days=1)))


def replay_feed(spark: SparkSession, feed: DataFrame, target_root: str, key: str, max_days: int | None = None) -> DataFrame:
    """Merge every delivery day after the target's last merged one, in order; return its current rows.

    ``max_days`` stops after that many days (a later call resumes).
    """
    table = SnapshotTable(spark, target_root)
    last = table.label
    days = delivery_days(feed, last)[:max_days]
    if days:
        versions = last_of_day(up_to_day(after_day(feed, last), days[-1]), key)
        table.commit(extend_history(table.read(), versions, key), label=days[-1].isoformat())
    history = table.read()
    return feed.limit(0) if history is None else state_on(history)


def invoice_upsert(spark: SparkSession, folder: str, target_root: str | None = None, max_days: int | None = None) -> DataFrame:
    """Current invoice table kept by merging the invoice feed of ``folder`` day by day."""
    feed = read_table(spark, folder, "invoice")
    return replay_feed(spark, feed, target_root or scratch_path(spark, "current-invoice"), "invoice_id", max_days)


def invoice_line_upsert(spark: SparkSession, folder: str, target_root: str | None = None, max_days: int | None = None) -> DataFrame:
    """Current line table kept by merging the line feed of ``folder`` day by day.

    Lines are merged whether or not their invoice has arrived.
    """
    feed = read_table(spark, folder, "invoice_line")
    return replay_feed(spark, feed, target_root or scratch_path(spark, "current-invoice-line"), "invoice_line_id", max_days)
