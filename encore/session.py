"""Session settings and the shared work folder.

``build_session`` gives the settings the library is tuned for: adaptive
query execution (runtime partition coalescing, skew-join splitting and
broadcast conversion), UTC session time and no web UI.  Results never depend
on these settings; they only affect speed.

``work_dir`` returns the shared folder named by ``spark.checkpoint.dir``.
Jobs that must cut lineage or stage intermediate tables write there, so the
folder must be visible to every executor (HDFS, object store, NFS).  When the
setting is missing in a local session, a private folder is created under the
system temporary directory and recorded in the session; on a cluster that is an
error, since executors could not see such a folder.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
ROWS_PER_PARTITION = 250_000

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "encore",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.partition("[")[0] == "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="encore-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path inside the shared work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where a plan is read more than once and must see the same rows, for
    instance a sampled range partitioning, or where later steps rewrite the
    tables it was computed from.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    For intermediate results that many later queries read: unlike a
    checkpoint, the Parquet copy keeps column pruning, filter pushdown and
    size statistics for each reader.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query that runs inside the block as soon as it ends.

    For queries whose result is written to a table and whose shuffles are large: otherwise their files stay on
    the executors' disks until the driver happens to collect its garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Read and shuffle in enough partitions for a table of so many rows in the queries that run inside the block.

    With a fixed number of partitions each task needs more memory the larger the tables are.  The session's own number
    is the least that is used.  Adaptive execution joins partitions by their compressed size, and rows of a few numbers
    compress so well that 16 MB hold a million of them, so it joins none beyond that.
    """
    least = spark.conf.get("spark.sql.shuffle.partitions")
    parts = str(max(int(least), math.ceil(rows / ROWS_PER_PARTITION)))
    settings = {"spark.sql.shuffle.partitions": parts, "spark.sql.files.minPartitionNum": parts,
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
