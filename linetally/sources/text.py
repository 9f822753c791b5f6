"""Raw text files read as lines, with each line's position in its file recovered.

``spark.read.text`` ends a line at LF, CR or CR LF and splits large files
across tasks, but it has no line number. The scan records each row's file,
the start of the file split that produced it and a per-task increasing id;
the first id of each split and the counts of rows in the splits before it turn
that id into a line number, so lines are neither moved nor sorted for it. Only
the list of splits is sent to all tasks. No file has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linetally.functions.text import TOKEN_SPLIT


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of every file under ``paths`` as ``path, line_no, line`` (line_no 1-based per file).

    Partition columns found in folder names (``key=value``) are kept as columns.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths))
    extra = [c for c in raw.columns if c != "value"]
    scanned = raw.select(
        *extra,
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    # A task reads each split in one go, so the rows of a split have successive ids from its first one on.
    sizes = scanned.groupBy("path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")
    offsets = sizes.select("path", "_split", base.alias("_base"))
    numbered = scanned.join(F.broadcast(offsets), ["path", "_split"]).withColumn("line_no", F.col("_base") + F.col("_row") + 1)
    return numbered.select(*extra, "path", "line_no", "line")


def read_bag_of_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of every file under ``paths`` as one bag, ``line`` only; repeated lines all stay."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths)).select(F.col("value").alias("line"))


def read_as_table(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Raw files in the layout of a table of lines: ``line`` and ``file_name`` are filled, all else is null.

    Every path is a file or a folder with all that lies below it, whatever the folders are called.
    """
    known = {"line": F.col("value"), "file_name": F.col("_metadata.file_path")}
    return spark.read.option("recursiveFileLookup", True).text(list(paths)).select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_key_values(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """A written key-and-count report read back as ``key, value``.

    The first two runs of non-whitespace characters of each line are the key
    and a 64-bit integer value; a malformed value fails the read.
    """
    if isinstance(paths, str):
        paths = [paths]
    toks = F.split(F.trim(F.col("value"), F.lit(" \t\n\r\f")), TOKEN_SPLIT)
    return (
        spark.read.text(list(paths))
        .select(toks.alias("t"))
        .select(F.get(F.col("t"), 0).alias("key"), F.get(F.col("t"), 1).cast("bigint").alias("value"))
    )
