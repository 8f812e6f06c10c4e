"""How customers' purchase totals change from one delivery day to the next.

Corrections replace earlier versions of invoices and lines, so totals can go
down and a purchase can move to another customer.  All days are worked out in
one pass: what changes on a day is the new state of the invoices delivered then
less their state before, and a customer's totals are the running sums of that.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import scratch_table

SUMS = ("total_spent", "totals_known", "total_purchases", "lines", "invoices_with_lines")


@dataclass
class ProfileHistory:
    """Rows for each day on which something changed.

    ``customers``: a customer's sums and last purchase after the day, where ``total_spent`` is 0 if no total is known; ``invoices``: an invoice's header and number of
    lines; ``lines``: the invoice that a line is on.
    """

    customers: DataFrame
    invoices: DataFrame
    lines: DataFrame


def last_of_day(rows: DataFrame, key: str) -> DataFrame:
    """The newest version of each key on each day that delivered one, with that ``day``."""
    dated = rows.withColumn("day", F.to_date("loaded_at"))
    newest = Window.partitionBy(key, "day").orderBy(F.col("loaded_at").desc())
    return dated.withColumn("_rank", F.row_number().over(newest)).filter("_rank = 1").drop("_rank")


def extend_history(known: DataFrame | None, rows: DataFrame, key: str) -> DataFrame:
    """Add newer versions, one per key and ``day``, to a history where ``until`` is the day on which the next one took over.

    Only versions that are still current are compared with the new ones.
    """
    current = rows if known is None else known.filter("until is null").drop("until").unionByName(rows)
    dated = current.withColumn("until", F.lead("day").over(Window.partitionBy(key).orderBy("day")))
    return dated if known is None else known.filter("until is not null").unionByName(dated)


def state_on(history: DataFrame, day: dt.date | None = None) -> DataFrame:
    """The versions that were current at the end of a day, or are so now."""
    current = F.col("until").isNull()
    if day is not None:
        current = (F.col("day") <= F.lit(day)) & (current | (F.col("until") > F.lit(day)))
    return history.filter(current).drop("day", "until")


def _line_moves(new: DataFrame, known: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(invoice of each new line version, change in the number of lines of each invoice and day)."""
    states = last_of_day(new, "invoice_line_id").select("invoice_line_id", "day", "invoice_id", F.lit(True).alias("new"))
    every = states
    if known is not None:
        every = states.unionByName(known.join(states.select("invoice_line_id").distinct(), "invoice_line_id", "left_semi")
                                   .withColumn("new", F.lit(False)))
    before = F.lag("invoice_id").over(Window.partitionBy("invoice_line_id").orderBy("day"))
    moved = every.withColumn("before", before).filter("new and not invoice_id <=> before")
    changes = (moved.select("day", F.explode(F.array(F.struct(F.col("invoice_id"), F.lit(1).alias("n")),
                                                      F.struct(F.col("before").alias("invoice_id"), F.lit(-1).alias("n")))).alias("c"))
               .select("c.invoice_id", "day", "c.n").filter("invoice_id is not null").groupBy("invoice_id", "day").agg(F.sum("n").alias("n")))
    return states.drop("new"), changes


def _invoice_states(new: DataFrame, line_changes: DataFrame, known: DataFrame | None) -> DataFrame:
    """Header and number of lines of each touched invoice after each day, with the state before; known ones not ``new``."""
    header = F.struct("customer_id", "total", "invoice_date")
    versions = last_of_day(new, "invoice_id").select("invoice_id", "day", header.alias("header"), F.lit(0).cast("bigint").alias("n"))
    none = F.lit(None).cast(versions.schema["header"].dataType)
    events = (versions.unionByName(line_changes.withColumn("header", none)).groupBy("invoice_id", "day")
              .agg(F.max("header").alias("header"), F.sum("n").alias("n")).withColumn("new", F.lit(True)))
    if known is not None:
        touched = events.select("invoice_id").distinct()
        events = events.unionByName(known.join(touched, "invoice_id", "left_semi").withColumn("new", F.lit(False)))
    so_far = Window.partitionBy("invoice_id").orderBy("day")
    states = events.select("invoice_id", "day", "new", F.last("header", ignorenulls=True).over(so_far).alias("header"), F.sum("n").over(so_far).alias("n"))
    return states.withColumn("before", F.lag(F.struct("header", "n")).over(so_far))


def _sums(header: Column, n: Column, sign: int) -> list[Column]:
    return [value.alias(name) for name, value in zip(SUMS, (
        F.coalesce(header["total"], F.lit(0)) * sign, header["total"].isNotNull().cast("bigint") * sign, F.lit(sign).cast("bigint"),
        n * sign, (n > 0).cast("bigint") * sign))]


def _last_purchases(states: DataFrame, known_invoices: DataFrame | None, known_customers: DataFrame | None, days: DataFrame) -> DataFrame:
    """``last_purchase_date`` of each customer after each of its ``days``.

    A purchase lasts from the day that brought it until a correction gives it another customer or date.  Those that
    last for good need only a running maximum.  The few that end are compared with the days on which they stood.  A
    customer who loses a purchase cannot rely on the stored maximum, so all its stored purchases are looked at again.
    """
    who = lambda header: F.struct(header["customer_id"], header["invoice_date"])
    lost = (states.filter(F.col("new") & F.col("before.header").isNotNull() & (who(F.col("before.header")) != who(F.col("header"))))
            .select(F.col("before.header.customer_id").alias("customer_id")).distinct())
    spans = states.select("invoice_id", "day", "header")
    if known_invoices is not None:
        again = known_invoices.join(lost, known_invoices["header.customer_id"] == lost["customer_id"], "left_semi")
        spans = spans.unionByName(again.join(states.select("invoice_id").distinct(), "invoice_id", "left_anti").select("invoice_id", "day", "header"))
    in_order = Window.partitionBy("invoice_id").orderBy("day")
    spans = (spans.filter("header is not null").withColumn("before", F.lag(who(F.col("header"))).over(in_order))
             .filter(F.col("before").isNull() | (F.col("before") != who(F.col("header"))))
             .select("header.customer_id", F.col("header.invoice_date").alias("date"), "day", F.lead("day").over(in_order).alias("until")))
    lasting = spans.filter("until is null").groupBy("customer_id", "day").agg(F.max("date").alias("date"))
    if known_customers is not None:
        lasting = lasting.unionByName(known_customers.join(lost, "customer_id", "left_anti")
                                      .select("customer_id", "day", F.col("last_purchase_date").alias("date")))
    d, s = days.alias("d"), spans.filter("until is not null").alias("s")
    ended = (d.join(s, F.expr("d.customer_id = s.customer_id and s.day <= d.day and d.day < s.until"))
             .groupBy("d.customer_id", "d.day").agg(F.max("s.date").alias("ended")))
    by_day = days.withColumn("asked", F.lit(True)).join(lasting, ["customer_id", "day"], "full")
    latest = by_day.withColumn("date", F.max("date").over(Window.partitionBy("customer_id").orderBy("day"))).filter("asked")
    return latest.join(ended, ["customer_id", "day"], "left").select("customer_id", "day", F.greatest("date", "ended").alias("last_purchase_date"))


def profile_history(invoices: DataFrame, lines: DataFrame, known_invoices: DataFrame | None = None,
                    known_lines: DataFrame | None = None, known_customers: DataFrame | None = None) -> ProfileHistory:
    """What newly delivered invoices and lines change, day by day, given the stored state from before them."""
    line_states, line_changes = _line_moves(lines, known_lines)
    states = scratch_table(_invoice_states(invoices, line_changes, known_invoices))
    changed = states.filter("new")
    after = changed.filter("header is not null").select("header.customer_id", "day", *_sums(F.col("header"), F.col("n"), 1))
    before = (changed.filter("before.header is not null")
              .select("before.header.customer_id", "day", *_sums(F.col("before.header"), F.col("before.n"), -1)))
    # One row for each customer and day, so the window below stays small for the busiest customer.
    by_day = scratch_table(after.unionByName(before).groupBy("customer_id", "day").agg(*(F.sum(name).alias(name) for name in SUMS)))
    touched = by_day.select("customer_id").distinct()
    known = None if known_customers is None else known_customers.join(touched, "customer_id", "left_semi")
    steps = by_day.withColumn("new", F.lit(True))
    if known is not None:
        steps = steps.unionByName(known.select("customer_id", "day", *SUMS).withColumn("new", F.lit(False)))
    so_far = Window.partitionBy("customer_id").orderBy("day")
    totals = steps.select("customer_id", "day", "new", *(F.sum(name).over(so_far).alias(name) for name in SUMS)).filter("new").drop("new")
    last = _last_purchases(states, known_invoices, known, by_day.select("customer_id", "day"))
    customers = totals.withColumn("total_spent", F.col("total_spent").cast("decimal(38,2)")).join(last, ["customer_id", "day"])
    return ProfileHistory(customers,
                          changed.select("invoice_id", "day", "header", "n"), line_states)
