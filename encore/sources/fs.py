"""File-system helpers over Hadoop's ``FileSystem`` API.

They work on any file system Spark can write to (HDFS, object stores,
local disk) because they go through the session's Hadoop configuration.
They are used for small control files and folder bookkeeping only; table
data is always read and written by Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small text file; without ``overwrite`` an existing file is an error.

    The file appears under its name only when it is complete: it is written and closed under another name first.
    One writer at a time is assumed for each name.
    """
    fs, target = _fs(spark, path)
    _, partial = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(partial, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(target):
        if not overwrite:
            fs.delete(partial, False)
            raise FileExistsError(path)
        fs.delete(target, False)
    if not fs.rename(partial, target):
        raise OSError(f"cannot name {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself (callers guarantee that)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [x.strip("/") for x in parts[1:]])
