"""Reader for delimited text files as the electoral court delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netstats.operators.iterate import materialize


def read_lines(spark: SparkSession, folder: str, encoding: str = "UTF-8",
               header: bool = False) -> DataFrame:
    """``(line_id, source_file, line_no, line)`` of every text file in ``folder``.

    ``folder`` holds the files themselves, or a subfolder ``source_file=<name>``
    for each. ``line_id`` grows along each file and ``line_no`` is not known.
    With ``header`` the first line of each file is left out. Empty lines count.
    """
    raw = spark.read.option("lineSep", "\n").text(folder)
    name = F.col("source_file") if "source_file" in raw.columns else F.col("_metadata.file_name")
    # Spark keeps the file's bytes as they are; another encoding is decoded here.
    line = (F.col("value") if encoding.upper() in ("UTF-8", "UTF8")
            else F.decode(F.col("value").cast("binary"), encoding))
    lines = raw.select(F.monotonically_increasing_id().alias("line_id"),
                       name.cast("string").alias("source_file"),
                       F.lit(None).cast("bigint").alias("line_no"), line.alias("line"),
                       F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.file_block_start").alias("start"))
    if header:
        lines = materialize(lines)  # fixes the line ids, which both sides of the join use
        first = (lines.where("start = 0").groupBy("path").agg(F.min("line_id").alias("line_id"))
                 .select("line_id"))
        lines = lines.join(first, "line_id", "left_anti")
    return lines.select("line_id", "source_file", "line_no", "line")
