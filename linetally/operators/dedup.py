"""Removal of re-delivered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("received_at", "line_id")
) -> DataFrame:
    """Keep, for each ``keys`` value, the row that is first in ``order``; columns unchanged.

    ``min_by`` is an ordinary aggregate, so it is combined map-side: each task
    ships one row per key it has seen, and a key delivered many times never
    gathers all its copies in one place.
    """
    cols = df.columns
    first = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_r")
    )
    return first.select(*[F.col("_r")[c].alias(c) for c in cols])
