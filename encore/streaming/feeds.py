"""Structured Streaming jobs over the invoice and line feeds.

Every job reads its feed as a file stream with the declared schema, keeps
its progress in a checkpoint folder and writes to tables that are safe to
rebuild from that progress:

* ``foreachBatch`` jobs write their result and the rows behind it as one new
  version of a snapshot table, which records the batch id, so a batch that is
  re-run after a failure or restart changes nothing.  Each version is a plain
  whole table: choose triggers that gather enough deliveries to be worth it.
* file-sink jobs rely on the sink's own commit log for exactly-once output.

``trigger(availableNow=True)`` processes everything delivered so far and
stops, which is how a scheduled run catches up; a long-running deployment
uses a processing-time trigger on the same query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.dates import days_fraction
from encore.functions.money import to_decimal
from encore.operators.kernels import line_revenue
from encore.operators.repurchase import purchase_sprees
from encore.session import scratch_path
from encore.sources import fs
from encore.sources.schemas import STORE_SCHEMAS
from encore.sources.snapshots import SnapshotTable
from encore.sources.store import latest_rows, read_table


def feed_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ``table`` feed delivered under ``folder`` with its declared schema.

    ``folder/<table>.parquet`` may be a single file (streamed as one batch)
    or a folder of delivery files (streamed file by file, oldest first).
    """
    reader = spark.readStream.schema(STORE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = fs.join(folder, f"{table}.parquet")
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _is_applied(table: SnapshotTable, batch_id: int) -> bool:
    latest = table.latest()
    return latest is not None and latest["batch_id"] >= batch_id


def _with(known: DataFrame | None, rows: DataFrame) -> DataFrame:
    return rows if known is None else known.unionByName(rows)


def stream_invoice_line_ingest(spark: SparkSession, folder: str, state_root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a current line table from the streamed line feed; returns the table after the stream."""
    state_root = state_root or scratch_path(spark, "line-ingest")
    target = SnapshotTable(spark, fs.join(state_root, "current_invoice_line"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if not _is_applied(target, batch_id):
            target.commit(latest_rows(_with(target.read(), batch), "invoice_line_id"), extra={"batch_id": batch_id})

    _run(feed_stream(spark, folder, "invoice_line", max_files_per_trigger).writeStream.foreachBatch(on_batch),
         fs.join(state_root, "_checkpoint"))
    result = target.read()
    return read_table(spark, folder, "invoice_line").limit(0) if result is None else result


GROUP = ["billing_country", "genre_id", "genre_name"]


def _contributions(lines: DataFrame, invoices: DataFrame, track: DataFrame, genre: DataFrame,
                   sign: int = 1) -> DataFrame:
    """Per (billing country, genre): revenue, units and the counts needed to add and remove rows exactly."""
    sold = lines.join(invoices.select("invoice_id", "billing_country"), "invoice_id")
    per_track = sold.groupBy("billing_country", "track_id").agg(
        F.sum(line_revenue()).alias("revenue"), F.count(line_revenue()).alias("n_revenue"),
        F.sum("quantity").cast("bigint").alias("units"), F.count("quantity").alias("n_units"),
        F.count(F.lit(1)).alias("n_lines"))
    tagged = per_track.join(track.select("track_id", "genre_id"), "track_id").join(
        genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
    parts = ["revenue", "n_revenue", "units", "n_units", "n_lines"]
    return tagged.groupBy(*GROUP).agg(*[(F.sum(c) * F.lit(sign)).alias(c) for c in parts])


def _apply(results: DataFrame | None, changes: DataFrame) -> DataFrame:
    summed = _with(results, changes).groupBy(*GROUP).agg(
        to_decimal(F.sum("revenue")).alias("revenue"), F.sum("n_revenue").alias("n_revenue"),
        F.sum("units").cast("bigint").alias("units"), F.sum("n_units").alias("n_units"),
        F.sum("n_lines").alias("n_lines"))
    return summed.filter(F.col("n_lines") > 0)


def _present(results: DataFrame) -> DataFrame:
    return results.select(
        "billing_country", "genre_id", "genre_name",
        F.when(F.col("n_revenue") > 0, F.col("revenue")).cast("decimal(38,2)").alias("revenue"),
        F.when(F.col("n_units") > 0, F.col("units")).cast("bigint").alias("units"))


def stream_market_genre_revenue(spark: SparkSession, folder: str, state_root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running line revenue and units per billing country and genre over both streamed feeds.

    One stream reads both feeds, so each micro-batch takes the next deliveries of either and the results follow from the
    first files on.  A batch changes them by the new less the old contribution of the lines that it touches: those
    delivered, and those of the invoices delivered, whose country may have changed.  So corrections replace earlier
    versions (totals can go down), and a line may arrive before or after its invoice.
    """
    state_root = state_root or scratch_path(spark, "market-genre")
    results = SnapshotTable(spark, fs.join(state_root, "market_genre_revenue"))
    track, genre = read_table(spark, folder, "track"), read_table(spark, folder, "genre")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if _is_applied(results, batch_id):
            return
        new_invoices, new_lines = (batch.filter(F.col(feed).isNotNull()).select(f"{feed}.*") for feed in ("invoice", "invoice_line"))
        known_invoices, known_lines = results.state("invoice"), results.state("invoice_line")
        invoices = latest_rows(_with(known_invoices, new_invoices), "invoice_id")
        lines = latest_rows(_with(known_lines, new_lines), "invoice_line_id")
        if known_lines is None:
            changes = _contributions(lines, invoices, track, genre)
        else:
            delivered = new_lines.select("invoice_line_id").distinct()
            others = known_lines.join(delivered, "invoice_line_id", "left_anti").join(new_invoices.select("invoice_id"), "invoice_id", "left_semi")
            before = known_lines.join(delivered, "invoice_line_id", "left_semi").unionByName(others)
            after = latest_rows(before.unionByName(new_lines), "invoice_line_id")
            changes = _contributions(after, invoices, track, genre).unionByName(_contributions(before, known_invoices, track, genre, -1))
        results.commit(_apply(results.read(), changes), extra={"batch_id": batch_id}, states={"invoice": invoices, "invoice_line": lines})

    feeds = [feed_stream(spark, folder, feed, max_files_per_trigger).select(F.struct("*").alias(feed)) for feed in ("invoice", "invoice_line")]
    _run(feeds[0].unionByName(feeds[1], allowMissingColumns=True).writeStream.foreachBatch(on_batch), fs.join(state_root, "_checkpoint"))
    found = results.read()
    if found is None:
        found = _contributions(read_table(spark, folder, "invoice_line").limit(0), read_table(spark, folder, "invoice").limit(0), track, genre)
    return _present(found)


def _activity(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase_date"),
        F.max("invoice_date").alias("last_purchase_date"),
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
        to_decimal(F.sum("total")).alias("spent"),
    )


def _stream_by_customer(spark: SparkSession, folder: str, state_root: str, name: str, summarize: Callable[[DataFrame], DataFrame],
                        max_files_per_trigger: int | None) -> DataFrame:
    """Keep ``summarize`` of every customer's current invoices as invoices stream in; it must treat each customer alone.

    A batch works out anew only the customers it touches: the owners of its invoices before and after the batch, since
    a correction may move an invoice to another customer or date.  The current invoices are kept with the result.
    """
    results = SnapshotTable(spark, fs.join(state_root, name))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if _is_applied(results, batch_id):
            return
        known = results.state("invoice")
        invoices = latest_rows(_with(known, batch), "invoice_id")
        if known is None:
            result = summarize(invoices)
        else:
            owners = known.join(batch.select("invoice_id"), "invoice_id", "left_semi").select("customer_id")
            touched = owners.unionByName(batch.select("customer_id")).distinct()
            result = (results.read().join(touched, "customer_id", "left_anti")
                      .unionByName(summarize(invoices.join(touched, "customer_id", "left_semi"))))
        results.commit(result, extra={"batch_id": batch_id}, states={"invoice": invoices})

    _run(feed_stream(spark, folder, "invoice", max_files_per_trigger).writeStream.foreachBatch(on_batch),
         fs.join(state_root, "_checkpoint"))
    found = results.read()
    return summarize(read_table(spark, folder, "invoice").limit(0)) if found is None else found


def stream_customer_activity(spark: SparkSession, folder: str, state_root: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per customer: first and last purchase, invoices and header spend, kept as invoices stream in."""
    return _stream_by_customer(spark, folder, state_root or scratch_path(spark, "customer-activity"), "customer_activity",
                               _activity, max_files_per_trigger)


def stream_purchase_sprees(spark: SparkSession, folder: str, state_root: str | None = None, gap_days: int = 14,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each customer's buying sprees, kept as invoices stream in.

    A late invoice can join two sprees and a correction can split one; either way the table holds what
    ``purchase_sprees`` finds in the invoices delivered so far.
    """
    return _stream_by_customer(spark, folder, state_root or scratch_path(spark, "sprees"), "purchase_sprees",
                               lambda invoices: purchase_sprees(invoices, gap_days), max_files_per_trigger)


def _lapses(purchases: DataFrame, inactive_days: int) -> DataFrame:
    """When customers lapse, given the ``invoice_date`` of purchases and the ``loaded_at`` from which they are known.

    A customer lapses at the midnight after ``inactive_days`` full days without a purchase, or as soon as its first
    purchase is known if that is later.  A customer's last lapse may lie in the future; callers leave it out until then.
    """
    known = purchases.groupBy("customer_id", "loaded_at").agg(F.max("invoice_date").alias("invoice_date"))
    # Lapses wait for midnight, so of each day only the first news and the latest purchase can matter.
    latest = F.struct("latest.loaded_at", "latest.invoice_date")
    news = (known.groupBy("customer_id", F.to_date("loaded_at").alias("day"))
            .agg(F.min(F.struct("loaded_at", "invoice_date")).alias("first"), F.max(F.struct("invoice_date", "loaded_at")).alias("latest"))
            .select("customer_id", F.inline(F.array_distinct(F.array("first", latest)))))
    history = Window.partitionBy("customer_id").orderBy("loaded_at")
    ending = F.date_add(F.to_date("last_purchase_date"), inactive_days + 1).cast("timestamp_ntz")
    states = (news.withColumn("last_purchase_date", F.max("invoice_date").over(history)).withColumn("lapse", ending)
              .withColumn("earlier", F.lag("lapse").over(history)).withColumn("until", F.lead("loaded_at").over(history))
              .withColumn("alert_at", F.greatest("loaded_at", "lapse")))
    lapsed_already = F.coalesce(F.col("earlier") < F.col("loaded_at"), F.lit(False)) & (F.col("lapse") <= F.col("loaded_at"))
    return states.filter(~lapsed_already & (F.col("until").isNull() | (F.col("alert_at") < F.col("until")))).select(
        "customer_id", "last_purchase_date", "alert_at")


def stream_lapse_alerts(spark: SparkSession, folder: str, state_root: str | None = None, inactive_days: int = 180,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert for each time that a customer has made no purchase for more than ``inactive_days`` calendar days.

    The feed's delivery times are the clock, so a batch also alerts customers who are not in it.  It writes the alerts
    that fall before its newest delivery; those of that very moment wait for the next batch, which may bring more rows
    of the same time, and are added to the result here.  Of the past only each customer's last purchase is kept.  The
    feed must arrive in the order of ``loaded_at``; repeated rows change nothing.
    """
    state_root = state_root or scratch_path(spark, "lapse-alerts")
    alerts = SnapshotTable(spark, fs.join(state_root, "lapse_alerts"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max("loaded_at")).first()[0]
        if now is None or _is_applied(alerts, batch_id):
            return
        purchases = _with(alerts.state("purchases"), batch.select("customer_id", "loaded_at", "invoice_date"))
        due = F.lit(True)
        if alerts.label is not None:
            since = dt.datetime.fromisoformat(alerts.label)
            now, due = max(now, since), F.col("alert_at") >= F.lit(since)
        raised = _lapses(purchases, inactive_days).filter(due & (F.col("alert_at") < F.lit(now)))
        last = purchases.groupBy("customer_id", (F.col("loaded_at") < F.lit(now)).alias("past")).agg(
            F.max("loaded_at").alias("loaded_at"), F.max("invoice_date").alias("invoice_date")).drop("past")
        alerts.commit(_with(alerts.read(), raised), label=now.isoformat(), extra={"batch_id": batch_id}, states={"purchases": last})

    _run(feed_stream(spark, folder, "invoice", max_files_per_trigger).writeStream.foreachBatch(on_batch),
         fs.join(state_root, "_checkpoint"))
    if alerts.label is None:
        return _lapses(read_table(spark, folder, "invoice").limit(0), inactive_days)
    due_now = F.col("alert_at") == F.lit(dt.datetime.fromisoformat(alerts.label))
    return alerts.read().unionByName(_lapses(alerts.state("purchases"), inactive_days).filter(due_now))


def _closing(day: Column, lateness_days: int) -> Column:
    """When a day closes: some days after its end."""
    return (day + F.make_interval(days=F.lit(lateness_days + 1))).cast("timestamp_ntz")


def _settled_revenue(rows: DataFrame, lateness_days: int) -> DataFrame:
    """Revenue of each purchase day and country from the versions that stand when the day closes.

    A version counts unless the next one of its invoice was delivered before the close of its day.
    """
    following = F.lead("loaded_at").over(Window.partitionBy("invoice_id").orderBy("loaded_at"))
    standing = (rows.dropDuplicates(["invoice_id", "loaded_at"]).withColumn("_next", following)
                .filter(F.col("_next").isNull() | (F.col("_next") >= _closing(F.col("day"), lateness_days))))
    return standing.groupBy("day", "billing_country").agg(
        to_decimal(F.sum("total")).alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("invoices"))


def stream_daily_revenue_watermark(spark: SparkSession, folder: str, state_root: str | None = None,
                                   lateness_days: int = 7, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily header revenue per billing country; each day closes ``lateness_days`` days after its end.

    A row delivered at or after the close of its own purchase day is dropped.  At its close a day is settled with the
    newest version of each invoice delivered until then, written once and never changed.  Lateness is judged by each
    row's own delivery time, so it does not matter how the feed is cut into files or batches.

    The result also holds the days that are still open, as they would be if the feed ended here; they are not stored,
    so a later run with more deliveries settles them properly.
    """
    state_root = state_root or scratch_path(spark, "daily-revenue")
    settled = SnapshotTable(spark, fs.join(state_root, "daily_revenue"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max("loaded_at")).first()[0]
        if now is None or _is_applied(settled, batch_id):
            return
        dated = batch.withColumn("day", F.to_date("invoice_date"))
        rows = _with(settled.state("versions"), dated.filter(F.col("loaded_at") < _closing(F.col("day"), lateness_days)))
        last = max(filter(None, [settled.label, (now - dt.timedelta(days=lateness_days + 1)).date().isoformat()]))
        closed = F.col("day") <= F.lit(dt.date.fromisoformat(last))
        if settled.label is not None:
            closed &= F.col("day") > F.lit(dt.date.fromisoformat(settled.label))
        # Only rows delivered after a day began can belong to it or replace one of its versions.
        needed = rows.filter(F.col("loaded_at") > F.lit(dt.date.fromisoformat(last)))
        settled.commit(_with(settled.read(), _settled_revenue(rows, lateness_days).filter(closed)), label=last,
                       extra={"batch_id": batch_id}, states={"versions": needed})

    _run(feed_stream(spark, folder, "invoice", max_files_per_trigger).writeStream.foreachBatch(on_batch),
         fs.join(state_root, "_checkpoint"))
    if settled.label is None:
        return _settled_revenue(read_table(spark, folder, "invoice").limit(0).withColumn("day", F.to_date("invoice_date")), lateness_days)
    still_open = _settled_revenue(settled.state("versions"), lateness_days).filter(F.col("day") > F.lit(dt.date.fromisoformat(settled.label)))
    return settled.read().unionByName(still_open)


def stream_late_row_quarantine(spark: SparkSession, folder: str, state_root: str | None = None,
                               max_delay_days: float = 7, max_files_per_trigger: int | None = None) -> DataFrame:
    """Route invoice rows delivered more than ``max_delay_days`` after purchase to a quarantine table.

    Two streaming queries read the feed: one appends the late rows, with
    their delay in days, to the quarantine sink; the other appends the rest
    to the accepted sink.  File sinks commit each batch once, so every
    delivered row lands exactly once, repeats as often as delivered, and a
    restart writes nothing twice.  Returns the quarantine table.
    """
    state_root = state_root or scratch_path(spark, "late-rows")
    delay = days_fraction(F.col("loaded_at"), F.col("invoice_date"))
    limit_micros = int(round(float(max_delay_days) * 86_400_000_000))
    late = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("loaded_at")) > F.lit(limit_micros)
    stream = feed_stream(spark, folder, "invoice", max_files_per_trigger)
    quarantine = fs.join(state_root, "quarantine")
    accepted = fs.join(state_root, "accepted")
    _run(stream.filter(late).withColumn("delay_days", delay).writeStream.format("parquet")
         .option("path", quarantine), fs.join(state_root, "_checkpoint_quarantine"))
    _run(stream.filter(~late).writeStream.format("parquet").option("path", accepted),
         fs.join(state_root, "_checkpoint_accepted"))
    if fs.exists(spark, quarantine):
        return spark.read.parquet(quarantine)
    return read_table(spark, folder, "invoice").limit(0).withColumn("delay_days", delay)
