"""Small steps that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a stored table of a few numbers goes to every task: some 20 MB.
SMALL_TABLE = 500_000


def to_all_if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table for a broadcast join when it is small; a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= SMALL_TABLE else table
