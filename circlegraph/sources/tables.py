"""Loading the input tables and raw text folders.

Input comes in two shapes:

* Parquet tables of raw lines (``line_id``, ``file_name``, ``line``), one
  folder per table under a base directory, as the ingest layer stores them;
* plain text folders, as the batch jobs receive them. Reading
  text gives every line a ``line_id`` that ascends in file order, so
  "first" and "last" line rules mean the same on both shapes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, file_name, line)`` with ``line_id`` in file order.

    Each input split is ranked by (file path, split start); a line's id is
    that rank in the high bits and its offset within the split in the low
    32 bits. Only the split table (one row per split) is ranked in a single
    task, so the cost does not grow with the number of lines.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # The scan is deterministic (same files, same splits), so both uses of
    # ``raw`` below see the same ids. The split table has one row per input
    # split (input size / spark.sql.files.maxPartitionBytes), which bounds
    # the broadcast.
    splits = raw.groupBy("_path", "_block").agg(F.min("_mono").alias("_first"))
    splits = splits.withColumn(
        "_rank", F.row_number().over(Window.orderBy("_path", "_block")) - 1
    )
    return (
        raw.join(F.broadcast(splits), ["_path", "_block"])
        .select(
            (F.col("_rank").cast("bigint") * F.lit(1 << 32) + (F.col("_mono") - F.col("_first"))).alias("line_id"),
            "file_name",
            "line",
        )
    )
