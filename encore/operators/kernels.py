"""Table-agnostic building blocks shared by the operators.

* ``line_revenue``: unit price times quantity, NULL if either is NULL.
* ``sold_lines`` / ``market_lines``: current lines joined to the columns of
  their current invoice that a report needs.
* ``top_n_per_group``: ranking window plus filter; Spark plans it with a
  partial ``WindowGroupLimit`` before the shuffle, so a hot group sends only
  its top rows across the network.
* ``global_position`` / ``global_tiles``: a position over the whole table
  without a single-partition window.  Rows are range-partitioned on the
  ordering (which includes unique tie-breakers, so a hot value still spreads
  over many partitions), numbered inside each partition, and shifted by the
  counts of the partitions before them.
* ``basket_pairs``: every pair of distinct items sharing a basket, counted
  once per basket.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import materialize

PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33
LOCAL_MASK = (1 << PARTITION_SHIFT) - 1


def line_revenue(price: str = "unit_price", quantity: str = "quantity") -> Column:
    return F.col(price) * F.col(quantity)


def sold_lines(s, invoice_cols: Sequence[str] = (), invoices: DataFrame | None = None) -> DataFrame:
    """Current lines that have a current invoice, with the named invoice columns."""
    inv = invoices if invoices is not None else s.current_invoices()
    inv = inv.select("invoice_id", *invoice_cols)
    if not invoice_cols:
        return s.current_lines().join(inv, "invoice_id", "left_semi")
    return s.current_lines().join(inv, "invoice_id")


def market_invoices(s, country: str | None = None, abroad: str | None = None) -> DataFrame:
    """Current invoices billed exactly in ``country``, or in any known country but ``abroad``."""
    inv = s.current_invoices()
    if country is not None:
        inv = inv.filter(F.col("billing_country") == F.lit(country))
    if abroad is not None:
        inv = inv.filter(F.col("billing_country").isNotNull() & (F.col("billing_country") != F.lit(abroad)))
    return inv


def market_lines(s, country: str | None = None, abroad: str | None = None,
                 invoice_cols: Sequence[str] = ()) -> DataFrame:
    """Current lines whose current invoice is in the chosen market."""
    return sold_lines(s, invoice_cols, market_invoices(s, country, abroad))


def header_revenue(s, country: str) -> Column:
    """Scalar subquery: the sum of ``total`` over current invoices billed exactly in ``country``."""
    return market_invoices(s, country).agg(F.sum("total")).scalar()


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_fn=F.rank, rank_col: str = "rnk") -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, rank_fn().over(w)).filter(F.col(rank_col) <= n)


def _sort_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_position(df: DataFrame, order: Sequence, position_col: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with unique columns); the result
    then equals ``row_number()`` over an unpartitioned window, which Spark
    would run in one task.  The range partitioning is materialised in the
    shared checkpoint folder so the counting job and the numbering job see
    the same partitions.
    """
    spark = df.sparkSession
    sort_cols = [_sort_column(c) for c in order]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n_parts, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn("_row_id", F.monotonically_increasing_id()))
    numbered = materialize(numbered)
    part = F.shiftright(F.col("_row_id"), PARTITION_SHIFT)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(F.lit(1))).alias("_total"),
    ).fillna(0, ["_offset"])
    # One row per range partition: a size bounded by the partition count.
    joined = numbered.join(F.broadcast(offsets), part == F.col("_part"))
    local = F.col("_row_id").bitwiseAND(F.lit(LOCAL_MASK))
    return joined.withColumn(position_col, F.col("_offset") + local + F.lit(1)).drop(
        "_row_id", "_part", "_rows", "_offset")


def tile_of(position: Column, total: Column, n: int) -> Column:
    """NTILE rule: of ``total`` rows, the first ``total % n`` tiles hold one extra row."""
    q = F.floor(total / F.lit(n))
    r = total - q * F.lit(n)
    big = r * (q + F.lit(1))
    return F.when(position <= big, F.floor((position - F.lit(1)) / (q + F.lit(1))) + F.lit(1)).otherwise(
        r + F.floor((position - F.lit(1) - big) / F.greatest(q, F.lit(1))) + F.lit(1)).cast("int")


def global_tiles(df: DataFrame, order: Sequence, n: int, tile_col: str) -> DataFrame:
    """Add ``tile_col``: the ``NTILE(n)`` of each row over the whole table in ``order``, a total order."""
    positioned = global_position(df, order, "_position")
    return positioned.withColumn(tile_col, tile_of(F.col("_position"), F.col("_total"), n)).drop(
        "_position", "_total")


def basket_pairs(df: DataFrame, basket: str, item: str, min_baskets: int = 1,
                 left: str = "item1", right: str = "item2", count_col: str = "baskets") -> DataFrame:
    """Count, for each pair of distinct items with ``left < right``, the baskets holding both.

    Items are first reduced to distinct values per basket; with a threshold
    above one, items held by fewer baskets than the threshold cannot be in a
    qualifying pair and are dropped before pairing (the Apriori property).
    Baskets are never truncated: every pair of every basket is counted, and
    the pair counts are combined map-side before the shuffle.
    """
    items = df.select(basket, item).filter(F.col(item).isNotNull())
    if min_baskets > 1:
        items = items.distinct()
        frequent = items.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_baskets)
        items = items.join(frequent.select(item), item, "left_semi")
    # Baskets are small but their pairs are not, so tasks are not joined into few by the baskets' size.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    baskets = items.repartition(parts, basket).groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("_items"))
    # One row for each item first, then one for each later partner, so no row holds a basket's pairs.
    firsts = baskets.select("_items", F.posexplode("_items").alias("_at", left))
    pairs = firsts.select(left, F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias(right))
    counted = pairs.groupBy(left, right).agg(F.count(F.lit(1)).alias(count_col))
    if min_baskets > 1:
        counted = counted.filter(F.col(count_col) >= min_baskets)
    return counted


def group_tiles(df: DataFrame, group: str, order: Sequence, n: int, tile_col: str) -> DataFrame:
    """Add ``tile_col``: the ``NTILE(n)`` of each row within its ``group``, which is never null, in a total order.

    A window over each group would sort it in one task.  Here all rows take one position in the order of groups and of
    rows within them, and each group's first position and size tell the rest, so a few large groups spread over many tasks.
    """
    positioned = global_position(df, [F.col(group), *order], "_position").drop("_total")
    groups = positioned.groupBy(group).agg(F.min("_position").alias("_first"), F.count(F.lit(1)).alias("_total"))
    place = F.col("_position") - F.col("_first") + 1
    return positioned.join(groups, group).withColumn(tile_col, tile_of(place, F.col("_total"), n)).drop("_position", "_first", "_total")


def group_ranks(df: DataFrame, group: str, order: Sequence[str], unique: str, rank_col: str = "rnk") -> DataFrame:
    """Add the ``RANK()`` of each row within its ``group`` by the columns ``order``, highest first.

    ``unique`` tells a group's rows apart; neither it nor the other columns named here are ever null.
    As with ``group_tiles``, no group is sorted in one task: a rank is the first position of the equal rows, counted
    from the first position of the group.
    """
    positioned = global_position(df, [F.col(group), *(F.desc(name) for name in order), unique], "_position").drop("_total")
    groups = positioned.groupBy(group).agg(F.min("_position").alias("_first"))
    equal = positioned.groupBy(group, *order).agg(F.min("_position").alias("_place"))
    return (positioned.join(equal, [group, *order]).join(groups, group)
            .withColumn(rank_col, (F.col("_place") - F.col("_first") + 1).cast("int")).drop("_position", "_first", "_place"))
