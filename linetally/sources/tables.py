"""Declared schemas and readers of the input tables.

Every reader passes an explicit schema, so no file footer has to agree on types
and a column the plan does not use is pruned from the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOK_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
BOOKS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("file_count", T.IntegerType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)
POLL_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
TAX_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
STATES = T.StructType(
    [
        T.StructField("state_code", T.StringType()),
        T.StructField("fips", T.IntegerType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)
DISTRICTS = T.StructType(
    [
        T.StructField("district_code", T.StringType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "book_lines": BOOK_LINES,
    "books": BOOKS,
    "serial_lines": BOOK_LINES,
    "poll_lines": POLL_LINES,
    "tax_lines": TAX_LINES,
    "states": STATES,
    "districts": DISTRICTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return read_parquet(spark, [table_path(tables_dir, name)], SCHEMAS[name])


def read_parquet(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read one or several Parquet paths as one table (a bag: nothing is de-duplicated)."""
    return spark.read.schema(schema).parquet(*([paths] if isinstance(paths, str) else paths))


#: How a report reads its input paths, given the columns it expects: ``read_parquet`` or ``read_as_table``.
Reader = Callable[[SparkSession, Sequence[str], T.StructType], DataFrame]
