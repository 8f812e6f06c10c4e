"""Curation: declared-schema loading, quarantine of bad rows, schema migration and the monthly archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.money import to_decimal
from encore.functions.text import country_key
from encore.operators.kernels import line_revenue
from encore.operators.quality import add_nullable_column
from encore.session import partitions_for, scratch_path
from encore.sources import fs
from encore.sources.schemas import FIRST_COLUMN, REFERENCES, STORE_SCHEMAS, STORE_TABLES, check_schema
from encore.sources.snapshots import SnapshotTable
from encore.sources.store import StoreTables, latest_rows, table_path


def read_declared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` and fail unless its columns and types are exactly the declared ones.

    The file's own schema is checked before any row is read, so a file with
    other types is rejected, never coerced.
    """
    df = spark.read.parquet(table_path(folder, name))
    check_schema(name, df.schema, STORE_SCHEMAS[name])
    return df


def flag_bad_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add ``reason`` to every table: NULL for a good row, else the failed checks joined by '; '.

    A row is bad when its key is NULL or when a non-NULL reference names no
    row of the referenced table (for lines, no delivered invoice row).
    """
    flagged = {}
    for name, df in tables.items():
        key = FIRST_COLUMN[name]
        reasons = [F.when(F.col(key).isNull(), F.lit(f"missing {key}"))]
        checked = df
        for i, (source, column, target, target_key) in enumerate(REFERENCES):
            if source != name:
                continue
            known = tables[target].select(F.col(target_key).alias(f"_ref{i}")).filter(
                F.col(f"_ref{i}").isNotNull()).distinct().withColumn(f"_hit{i}", F.lit(True))
            checked = checked.join(known, F.col(column) == F.col(f"_ref{i}"), "left").drop(f"_ref{i}")
            reasons.append(F.when(F.col(column).isNotNull() & F.col(f"_hit{i}").isNull(),
                                  F.lit(f"unknown {column}")))
        reason = F.concat_ws("; ", *reasons)
        flagged[name] = checked.select(*df.columns, F.when(reason != "", reason).alias("reason"))
    return flagged


def load_store_tables(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Validate the eight raw tables and write curated and quarantine tables under ``out_root``.

    Curated tables hold every good row unchanged (copies and versions
    included); quarantine tables hold the bad rows unchanged plus ``reason``.
    Each output is a snapshot table, so a rerun commits a new complete
    version that replaces the previous one for readers.  Returns one row per
    table with the rows read, written and quarantined.
    """
    out_root = out_root or scratch_path(spark, "store")
    raw = {name: read_declared(spark, folder, name) for name in STORE_TABLES}
    rows = {name: df.count() for name, df in raw.items()}
    counts = []
    for name, marked in flag_bad_rows(raw).items():
        with partitions_for(spark, max(rows.values())):
            good = SnapshotTable(spark, fs.join(out_root, "curated", name)).commit(marked.filter(F.col("reason").isNull()).drop("reason"))
            bad = SnapshotTable(spark, fs.join(out_root, "quarantine", name)).commit(marked.filter(F.col("reason").isNotNull()))
        read, written, quarantined = rows[name], good.count(), bad.count()
        if read != written + quarantined:
            raise RuntimeError(f"table {name}: {read} rows read, but {written} written and {quarantined} quarantined")
        counts.append((name, read, written, quarantined))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint")


def album_release_year_migration(spark: SparkSession, folder: str, store_root: str | None = None,
                                 column: str = "release_year") -> DataFrame:
    """Add a nullable integer ``release_year`` to the album table and commit it as the table's new version.

    The album table of the managed store under ``store_root`` is used; on
    first use it is imported unchanged from ``folder``.  Other tables are not
    touched.  ``StoreTables.managed`` reads the store with the new column.  When a column of that name exists in any letter case the job
    raises and commits nothing.
    """
    store_root = store_root or scratch_path(spark, "store")
    table = SnapshotTable(spark, fs.join(store_root, "album"))
    current = table.read()
    if current is None:
        current = table.commit(read_declared(spark, folder, "album"), label="imported")
    migrated = add_nullable_column(current, column, "int")
    return table.commit(migrated, label=f"add column {column}")


def invoice_archive_by_month(spark: SparkSession, folder: str, archive_root: str | None = None) -> DataFrame:
    """Write the current invoices into ``archive_root``, one folder per year and month of purchase.

    Writing with dynamic partition overwrite replaces only the months present
    in this output; other months stay as they were.  Returns the archive as
    downstream readers see it, with ``invoice_year`` and ``invoice_month``
    read back from the folder names.
    """
    archive_root = archive_root or scratch_path(spark, "invoice-archive")
    current = latest_rows(read_declared(spark, folder, "invoice"), "invoice_id")
    dated = current.withColumn("invoice_year", F.year("invoice_date").cast("int")).withColumn(
        "invoice_month", F.month("invoice_date").cast("int"))
    # Spark sizes the writers: a busy month is split between tasks, quiet ones share a task.
    (dated.hint("rebalance", "invoice_year", "invoice_month").write
     .option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy("invoice_year", "invoice_month").parquet(archive_root))
    return spark.read.parquet(archive_root)


def market_spellings(current_invoices: DataFrame) -> DataFrame:
    """The spelling that stands for each ``billing_country``: of those that agree after normalisation, the most used.

    Ties go to the first spelling in code point order.  Names of white space only stand for nothing and are left out.
    Normalisation runs on the distinct spellings, which are few however large the feed is.
    """
    counts = current_invoices.filter("billing_country is not null").groupBy("billing_country").agg(F.count(F.lit(1)).alias("_n"))
    keyed = counts.withColumn("_key", country_key(F.col("billing_country"))).filter("_key <> ''")
    most = Window.partitionBy("_key").orderBy(F.col("_n").desc(), "billing_country")
    return keyed.select("billing_country", F.first("billing_country").over(most).alias("market"))


def sales_fact_build(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write the wide sales table: every current line with its invoice, artist and genre, and one spelling per market.

    A line whose invoice or catalog entry is unknown stays, with nulls where only the missing row could tell.  The
    table under ``out_root`` is replaced as a whole, so a rerun repeats no row.
    """
    s = StoreTables.load(spark, folder)
    invoices = s.current_invoices()
    headers = (invoices.select("invoice_id", "customer_id", "invoice_date", "billing_country")
               .join(market_spellings(invoices), "billing_country", "left"))
    tracks = (s.track.select("track_id", "album_id", "genre_id")
              .join(s.album.select("album_id", "artist_id"), "album_id", "left")
              .join(s.artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
              .join(s.genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id", "left"))
    facts = s.current_lines().join(headers, "invoice_id", "left").join(tracks, "track_id", "left").select(
        "invoice_line_id", "invoice_id", "customer_id", "invoice_date", "market", "track_id", "album_id", "artist_id", "artist_name",
        "genre_id", "genre_name", "quantity", to_decimal(line_revenue()).alias("revenue"))
    return SnapshotTable(spark, out_root or scratch_path(spark, "sales-fact")).commit(facts)
