"""Versioned tables: immutable data folders plus a commit file per version.

A snapshot table lives in one folder::

    <root>/data/<version>/            parquet files written by Spark
    <root>/states/<version>/<name>/   working tables that belong to the version
    <root>/_commits/<version>.json

Writing a new version first writes its data folder, then creates its commit
file; the commit file is the only thing readers trust, so a job stopped in
the middle of a write leaves the table exactly as it was, and earlier
versions stay readable.  Each commit records a ``label`` (for instance the
last merged delivery day, or the run a report belongs to), which is what
restartable jobs resume from.  A job that needs more than its result to go on,
such as the rows behind its totals, commits them as states of the version, so
that both always match.  Old versions are never removed by readers;
a writer only removes data folders it created itself in the same run.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.sources import fs

VERSION_DIGITS = 10


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made_here: set[str] = set()
        self._superseded: list[str] = []

    # Reading ------------------------------------------------------------------------------------------------
    def commits(self) -> list[dict]:
        names = [n for n in fs.list_names(self.spark, fs.join(self.root, "_commits")) if n.endswith(".json")]
        return [json.loads(fs.read_text(self.spark, fs.join(self.root, "_commits", n))) for n in sorted(names)]

    def latest(self) -> dict | None:
        names = [n for n in fs.list_names(self.spark, fs.join(self.root, "_commits")) if n.endswith(".json")]
        if not names:
            return None
        return json.loads(fs.read_text(self.spark, fs.join(self.root, "_commits", max(names))))

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self) -> DataFrame | None:
        commit = self.latest()
        if commit is None:
            return None
        return self.spark.read.schema(_schema_from_json(commit["schema"])).parquet(
            fs.join(self.root, "data", commit["data"]))

    def state(self, name: str) -> DataFrame | None:
        """A working table of the latest version, or ``None`` before the first one."""
        commit = self.latest()
        if commit is None:
            return None
        return self.spark.read.schema(_schema_from_json(commit["states"][name])).parquet(
            fs.join(self.root, "states", commit["data"], name))

    @property
    def label(self):
        commit = self.latest()
        return None if commit is None else commit.get("label")

    # Writing ------------------------------------------------------------------------------------------------
    def commit(self, df: DataFrame, label=None, extra: dict | None = None, states: dict[str, DataFrame] | None = None) -> DataFrame:
        """Write ``df`` and the version's ``states`` as the next version; return ``df`` read back from the new folder."""
        previous = self.latest()
        version = 1 if previous is None else previous["version"] + 1
        data = f"{version:0{VERSION_DIGITS}d}-{uuid.uuid4().hex[:8]}"
        path = fs.join(self.root, "data", data)
        df.write.mode("errorifexists").parquet(path)
        for name, state in (states or {}).items():
            state.write.mode("errorifexists").parquet(fs.join(self.root, "states", data, name))
        self._made_here.add(data)
        self._publish({"version": version, "data": data, "label": label, "schema": df.schema.json(),
                       "states": {name: state.schema.json() for name, state in (states or {}).items()}, **(extra or {})})
        self._retire([] if previous is None else [previous["data"]])
        return self.read()

    def _publish(self, record: dict) -> None:
        """Make a version visible; its commit file appears complete or not at all."""
        fs.write_text(self.spark, fs.join(self.root, "_commits", f"{record['version']:0{VERSION_DIGITS}d}.json"), json.dumps(record))

    def _retire(self, folders: list[str]) -> None:
        """Remove data that this run wrote and superseded, one version late so that its readers can finish."""
        for folder in self._superseded:
            fs.delete(self.spark, fs.join(self.root, "data", folder))
            fs.delete(self.spark, fs.join(self.root, "states", folder))
        self._superseded = [folder for folder in folders if folder in self._made_here]
        self._made_here.difference_update(self._superseded)


def _schema_from_json(text: str):
    from pyspark.sql.types import StructType

    return StructType.fromJson(json.loads(text))


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version of the snapshot table at ``root``, or ``None``."""
    return SnapshotTable(spark, root).read()
