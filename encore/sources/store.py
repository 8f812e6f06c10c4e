"""Loading the store tables and deriving the current view of the feed.

The invoice and invoice-line tables are delivered by an order feed: rows can
arrive twice, and a correction is a new row with the same key and a later
``loaded_at``.  Almost every report reads the *current* view: for each key,
the row with the newest ``loaded_at``.  Rows that share key and
``loaded_at`` are identical copies, so any one of them may be kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import scratch_table
from encore.sources.snapshots import read_snapshot
from encore.sources.schemas import STORE_SCHEMAS, STORE_TABLES, check_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw table from ``folder/<name>.parquet`` and check its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    if validate and name in STORE_SCHEMAS:
        check_schema(name, df.schema)
    return df


def latest_rows(df: DataFrame, key: str, version: str = "loaded_at") -> DataFrame:
    """Keep, per ``key``, one row with the newest ``version``.

    A ranking window with an ``= 1`` filter: Catalyst prunes the columns the
    caller does not use through it, and shuffles by the key only, which is
    close to unique, so no task receives a hot group.  For the same reason rows
    are shuffled before they are ranked: ranking each input split first would
    sort whole splits to drop next to nothing.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.repartition(key).withColumn("_version_rank", F.row_number().over(w)).filter(
        F.col("_version_rank") == 1).drop("_version_rank")


@dataclass
class StoreTables:
    """The eight store tables of one folder, loaded lazily.

    ``invoice`` and ``invoice_line`` are the raw feed; ``current_invoices``
    and ``current_lines`` are its current view.  The same DataFrame objects
    are handed out on every call, so a plan that reads a table twice lets
    Spark reuse the exchange.
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict = field(default_factory=dict)
    validate: bool = True

    @classmethod
    def load(cls, spark: SparkSession, folder: str, validate: bool = True) -> "StoreTables":
        return cls(spark, folder, {}, validate)

    @classmethod
    def managed(cls, spark: SparkSession, store_root: str, folder: str | None = None) -> "StoreTables":
        """The tables of a managed store, as last committed and with whatever columns they have by now.

        Tables that the store does not hold are read from ``folder``.
        """
        found = {name: read_snapshot(spark, f"{store_root.rstrip('/')}/{name}") for name in STORE_TABLES}
        return cls(spark, folder, {name: df for name, df in found.items() if df is not None})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "StoreTables":
        """Build a bundle from DataFrames already in hand (tests, curated tables)."""
        unknown = set(frames) - set(STORE_TABLES)
        if unknown:
            raise KeyError(f"unknown tables: {sorted(unknown)}")
        return cls(spark, None, dict(frames), False)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given")
            self.frames[name] = read_table(self.spark, self.folder, name, self.validate)
        return self.frames[name]

    @property
    def customer(self) -> DataFrame:
        return self.table("store_customer")

    @property
    def invoice(self) -> DataFrame:
        return self.table("invoice")

    @property
    def invoice_line(self) -> DataFrame:
        return self.table("invoice_line")

    @property
    def track(self) -> DataFrame:
        return self.table("track")

    @property
    def album(self) -> DataFrame:
        return self.table("album")

    @property
    def artist(self) -> DataFrame:
        return self.table("artist")

    @property
    def genre(self) -> DataFrame:
        return self.table("genre")

    @property
    def media_type(self) -> DataFrame:
        return self.table("media_type")

    def current_invoices(self) -> DataFrame:
        if "_current_invoice" not in self.frames:
            self.frames["_current_invoice"] = latest_rows(self.invoice, "invoice_id")
        return self.frames["_current_invoice"]

    def current_lines(self) -> DataFrame:
        if "_current_line" not in self.frames:
            self.frames["_current_line"] = latest_rows(self.invoice_line, "invoice_line_id")
        return self.frames["_current_line"]

    def pinned(self, invoice_columns: Sequence[str], line_columns: Sequence[str]) -> "StoreTables":
        """The same tables with these columns of the current view written once to the shared work folder.

        For a report that reads the view several times with different columns: Spark cannot reuse one exchange for
        these, so each of them would shuffle the whole feed by its key again.
        """
        return replace(self, frames={
            **self.frames,
            "_current_invoice": scratch_table(self.current_invoices().select(*invoice_columns)),
            "_current_line": scratch_table(self.current_lines().select(*line_columns)),
        })
