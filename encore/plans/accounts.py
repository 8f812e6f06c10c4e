"""Merge the accounts of customers who hold several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.accounts import duplicate_accounts
from encore.session import scratch_path
from encore.sources import fs
from encore.sources.snapshots import SnapshotTable
from encore.sources.store import StoreTables


def merge_duplicate_accounts(s: StoreTables, out_root: str | None = None) -> DataFrame:
    """Write the accounts with one left of each customer, and the current invoices under the accounts that stay.

    Under ``out_root`` the tables are ``store_customer``, ``invoice`` and ``merged_account``.  The last one, which is
    returned, names every account in a group of two or more with the account kept for it (``kept_id``).  An account that
    stays is left as it is.
    """
    out_root = out_root or scratch_path(s.spark, "accounts")
    table = lambda name: SnapshotTable(s.spark, fs.join(out_root, name))
    merged = table("merged_account").commit(duplicate_accounts(s.customer))
    gone = merged.filter("customer_id <> kept_id")
    table("store_customer").commit(s.customer.join(gone, "customer_id", "left_anti"))
    invoices = s.current_invoices()
    owner = F.coalesce("kept_id", "customer_id").alias("customer_id")
    table("invoice").commit(invoices.join(gone, "customer_id", "left").select(*(owner if name == "customer_id" else name for name in invoices.columns)))
    return merged
