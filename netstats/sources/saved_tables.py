"""Tables that jobs write and later runs replace or extend.

A table is a folder with one subfolder per version. Every write adds a version
and readers take the newest complete one. So nobody reads a half-written table,
a failed write leaves the last good state in place, and no file of an earlier
run is removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

VERSION = "version="


def numbered_folders(spark: SparkSession, folder: str, prefix: str) -> dict[int, bool]:
    """Number of each subfolder ``<prefix><number>`` of ``folder``, with whether Spark completed it."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    paths = [status.getPath() for status in fs.listStatus(root)]
    return {int(path.getName().removeprefix(prefix)):
            fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))
            for path in paths if path.getName().startswith(prefix)}


def newest_complete(spark: SparkSession, folder: str, prefix: str) -> int | None:
    """The highest number among the completed subfolders ``<prefix><number>``."""
    return max((n for n, done in numbered_folders(spark, folder, prefix).items() if done), default=None)


def read_saved(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete version of the table in ``folder``, or None before the first."""
    version = newest_complete(spark, folder, VERSION)
    return None if version is None else spark.read.parquet(os.path.join(folder, f"{VERSION}{version}"))


def next_version(spark: SparkSession, folder: str) -> str:
    """The path of a new version of what ``folder`` holds."""
    return os.path.join(folder, f"{VERSION}{max(numbered_folders(spark, folder, VERSION), default=0) + 1}")


def save_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the newest version of the table in ``folder`` and read it back."""
    path = next_version(df.sparkSession, folder)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extend_table(rows: DataFrame, folder: str, key: str) -> DataFrame:
    """Add the ``rows`` whose ``key`` the table in ``folder`` does not hold yet, each key once."""
    saved = read_saved(rows.sparkSession, folder)
    return save_table((rows if saved is None else saved.unionByName(rows)).dropDuplicates([key]), folder)
