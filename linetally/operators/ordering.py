"""Order-dependent operators that stay parallel under skew.

``add_position`` numbers rows 1..N in a total order without moving every row
into one task: rows are range-partitioned and sorted on the whole key, and the
sizes of the ranges before it give each range its starting offset.

``previous_in_order`` is ``lag`` over a group in order, on rows arranged the same
way: inside a range it is an ordinary lag, and the last row of each range is handed
to the next one. A group that holds a third of all rows, or a whole corpus read as
one text, is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.storage import store

# Order keys: (column name, ascending).
OrderKey = tuple[str, bool]


def _sort_expr(col: Column, ascending: bool) -> Column:
    return col.asc_nulls_first() if ascending else col.desc_nulls_last()


def in_order(
    df: DataFrame,
    order: Sequence[OrderKey],
    label: str,
    then: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """``df`` stored in ``order``: ``_part`` numbers its ranges, ``_row`` the rows within one, from 0.

    Ranges follow the whole key and are cut at sampled quantiles, so however many
    rows share their first keys, no range grows with them. ``then`` derives columns
    from the ordered rows before they are stored, which spreads its work evenly.
    """
    keys = [_sort_expr(F.col(name), ascending) for name, ascending in order]
    ranges = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = ranges.withColumns(
        {
            "_part": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
        }
    )
    return store(then(numbered), label)


def add_position(df: DataFrame, order: Sequence[OrderKey], pos_col: str = "pos") -> DataFrame:
    """Add ``pos``, the 1-based place of each row in ``order``, without a single-task sort.

    Strings compare by UTF-8 bytes, Spark's default. The order should be total
    (unique keys); rows equal in every key get distinct positions in an
    unspecified order. Only the sizes of the ranges, one row for each task of
    the sort, are added up in one place.
    """
    rows = in_order(df, order, "ordered")
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_size"))
        .select("_part", F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_offset"))
    )
    placed = rows.join(F.broadcast(offsets), "_part")
    return placed.select(*df.columns, (F.col("_offset") + F.col("_row") + 1).alias(pos_col))


def with_previous(rows: DataFrame, group_cols: Sequence[str], value: Column, prev_col: str) -> DataFrame:
    """Add ``prev_col``: ``value`` of the row before each row of its group, for rows stored by :func:`in_order`.

    Rows may have been filtered since. Only the last row of each range is handed on in one place.
    """
    own = F.struct(*group_cols, value.alias("_value"))
    ends = rows.groupBy("_part").agg(F.max_by(own, "_row").alias("_own"))
    handed = ends.select("_part", F.lag("_own").over(Window.orderBy("_part")).alias("_handed"))
    inside = F.lag(own).over(Window.partitionBy("_part").orderBy("_row"))
    placed = rows.withColumn("_before", inside).join(F.broadcast(handed), "_part")
    placed = placed.withColumn("_before", F.coalesce("_before", "_handed"))
    same = F.col("_before").isNotNull()
    for name in group_cols:
        same &= F.col("_before")[name].eqNullSafe(F.col(name))
    return placed.withColumn(prev_col, F.when(same, F.col("_before")["_value"])).drop("_before", "_handed")


def previous_in_order(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: Column, prev_col: str = "prev"
) -> DataFrame:
    """Add ``prev_col``: ``value`` of the row just before each row in ``order_cols`` within its group.

    The first row of a group gets null. Without ``group_cols`` all rows are one group.
    """
    rows = in_order(df, [(name, True) for name in [*group_cols, *order_cols]], "ordered")
    return with_previous(rows, group_cols, value, prev_col).drop("_part", "_row")
