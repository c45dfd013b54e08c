"""Lineage cuts for iterative graph operators.

Every round of a loop joins the previous round's result, so without a cut the
plan (and the recomputation after a lost executor) would grow with the number
of rounds. Each round's state is therefore written as Parquet into the shared
checkpoint folder (``spark.checkpoint.dir``) and read back, or into a state
folder the caller names, which also lets a stopped job resume from its last
completed round. The convergence count of a round is gathered while the
round is written (``DataFrame.observe``), so no extra job reads it back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from netstats.session import ensure_checkpoint_dir
from netstats.sources.saved_tables import newest_complete


def scratch_path(spark: SparkSession) -> str:
    """A new folder inside the shared one, removed when the driver process ends."""
    path = os.path.join(ensure_checkpoint_dir(spark), "netstats-state", uuid.uuid4().hex)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target)  # only an existing path can be marked for removal
    fs.deleteOnExit(target)
    return path


def write_counting(df: DataFrame, path: str, condition: Column | None = None,
                   keep: list[str] | None = None) -> tuple[DataFrame, int | None]:
    """Write ``df`` (its ``keep`` columns) as Parquet and read it back with its
    known schema (no footer scan); also return how many rows met ``condition``."""
    observation = None
    if condition is not None:
        observation = Observation()
        df = df.observe(observation, F.count(F.when(condition, 1)).alias("n"))
    if keep is not None:
        df = df.select(*keep)
    df.write.mode("overwrite").parquet(path)
    saved = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved, None if observation is None else int(observation.get["n"])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as Parquet into a new folder of the shared checkpoint
    folder and read back. Compared with ``DataFrame.checkpoint`` this runs the
    plan once instead of twice (count, then write), stores the state columnar
    and compressed, and gives the planner the true size of the state, so small
    states are broadcast instead of shuffled. The files live in the shared
    folder and survive the loss of any executor.
    """
    return write_counting(df, scratch_path(df.sparkSession))[0]


def materialize_counting(df: DataFrame, condition: Column,
                         keep: list[str] | None = None) -> tuple[DataFrame, int]:
    """``materialize`` that also returns how many rows met ``condition``."""
    return write_counting(df, scratch_path(df.sparkSession), condition, keep)


def _remove(spark, path: str) -> None:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class RoundStore:
    """Saves the state of each round of one loop, optionally in a named folder.

    Without a folder, each round goes to a new folder of the shared checkpoint
    folder. With a folder, round ``i`` is written to ``<folder>/round=<i>`` and
    marked complete by Spark's success file, so a later run of the same loop
    can resume from the newest complete round instead of starting over.

    A round's state is only read by the next round, so once round ``i`` is
    written the store deletes round ``i - 1`` if this store wrote it; storage
    stays at two rounds however long the loop runs. ``keep_history`` keeps
    every round, for callers that read earlier rounds afterwards.
    """

    def __init__(self, folder: str | None = None, keep_history: bool = False):
        self.folder = folder
        self.keep_history = keep_history
        self._written: str | None = None

    def _path(self, index: int) -> str:
        return os.path.join(self.folder, f"round={index:05d}")

    def save(self, df: DataFrame, index: int, condition: Column,
             keep: list[str]) -> tuple[DataFrame, int]:
        """Write round ``index``; return it and how many of its rows met ``condition``."""
        path = scratch_path(df.sparkSession) if self.folder is None else self._path(index)
        saved, n = write_counting(df, path, condition, keep)
        if self._written is not None and not self.keep_history:
            _remove(df.sparkSession, self._written)
        self._written = path
        return saved, n

    def resume(self, spark) -> tuple[int, DataFrame] | None:
        """Newest complete round as ``(index, state)``, or None to start afresh."""
        if self.folder is None:
            return None
        index = newest_complete(spark, self.folder, "round=")
        return None if index is None else (index, spark.read.parquet(self._path(index)))
