"""Tab-separated text reports.

Reports are headerless, unquoted ``key<TAB>value`` lines. A target that exists
is refused and left unchanged (``errorifexists``). A ranked report written as
exactly one file is moved to one task only after aggregation and ranking, and
ordered there by its precomputed position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tab_line(*cols: Column | str) -> Column:
    """The columns as text joined by tabs, with no quoting or escaping."""
    return F.concat_ws("\t", *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols])


def write_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row as any number of part files; fail if ``path`` exists."""
    lines.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def write_single_file(lines: DataFrame, path: str, order: Sequence[str], line_col: str = "line") -> None:
    """Write the rows as exactly one part file in ``order``; fail if ``path`` exists."""
    one = lines.select(*order, line_col).repartition(1).sortWithinPartitions(*order)
    one.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Store a typed table as Parquet; fail if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
