"""Locations for intermediate and output tables.

Work that must survive the loss of an executor is written under the shared
checkpoint folder that the cluster names in ``spark.checkpoint.dir``. A fresh,
uniquely named folder is taken for every run; nothing here deletes files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run of ``label``."""
    return f"{checkpoint_root(spark)}/linetally/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's RDD checkpoint folder at ``spark.checkpoint.dir``.

    ``DataFrame.checkpoint`` writes to the SparkContext's folder, which a session
    started without the setting leaves unset.
    """
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored copy.

    Used where one result feeds several outputs (a report file and the returned
    table), so the plan is not run twice, and a lost executor does not send the
    job back to the input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as a table under the shared checkpoint folder and read it back.

    Unlike a checkpoint, the plan above runs once, and the copy stays columnar,
    so later steps read only the columns they need. Each value of the columns ``by``,
    which must be the last ones, has files of its own; a filter on them skips the other files.
    """
    path = fresh_path(df.sparkSession, label)
    (df.write.partitionBy(*by) if by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
