"""Streaming jobs run over an input table until everything available has arrived.

Each function streams one table of ``tables_dir`` through its job with an
``availableNow`` trigger, into a fresh store and checkpoint under the shared
checkpoint folder, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.plans.merges import PairCounts, district_totals_at, tax_totals_at
from linetally.sources.tables import SCHEMAS
from linetally.storage import fresh_path
from linetally.streaming import jobs
from linetally.sinks.stored import AppendLog


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream source.

    The file source watches a folder or a glob; the one-character class in the
    glob matches exactly the table's own file or folder.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    return jobs.read_stream(spark, path, SCHEMAS[name], max_files_per_trigger)


def _finish(query) -> None:
    query.awaitTermination()


def stream_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts over ``book_lines``."""
    store, ckpt = fresh_path(spark, "stream-words"), fresh_path(spark, "stream-words-ckpt")
    _finish(jobs.running_word_counts(table_stream(spark, tables_dir, "book_lines"), store, ckpt))
    return jobs.word_counts_at(spark, store).current()


def stream_hourly_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per hour of arrival over ``book_lines``."""
    store, ckpt = fresh_path(spark, "stream-hourly"), fresh_path(spark, "stream-hourly-ckpt")
    _finish(jobs.running_hourly_word_counts(table_stream(spark, tables_dir, "book_lines"), store, ckpt))
    return jobs.hourly_word_counts_at(spark, store).current()


def stream_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running pair counts over ``book_lines``."""
    store, ckpt = fresh_path(spark, "stream-pairs"), fresh_path(spark, "stream-pairs-ckpt")
    _finish(jobs.running_pair_counts(table_stream(spark, tables_dir, "book_lines"), store, ckpt))
    return PairCounts(spark, store).counts.current()


def stream_district_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running district totals over ``poll_lines``, bad lines quarantined."""
    store, ckpt = fresh_path(spark, "stream-districts"), fresh_path(spark, "stream-districts-ckpt")
    _finish(jobs.running_district_totals(table_stream(spark, tables_dir, "poll_lines"), store, ckpt))
    return district_totals_at(spark, store).current()


def stream_tax_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running state and level totals over ``tax_lines``, bad lines quarantined."""
    store, ckpt = fresh_path(spark, "stream-tax"), fresh_path(spark, "stream-tax-ckpt")
    _finish(jobs.running_tax_totals(table_stream(spark, tables_dir, "tax_lines"), store, ckpt))
    return tax_totals_at(spark, store).current()


def stream_poll_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad poll-station line, streamed once into a quarantine table."""
    store, ckpt = fresh_path(spark, "stream-quarantine"), fresh_path(spark, "stream-quarantine-ckpt")
    _finish(jobs.poll_quarantine(table_stream(spark, tables_dir, "poll_lines"), store, ckpt))
    return AppendLog(spark, store).current(jobs.QUARANTINE_SCHEMA)


def stream_district_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly district totals by reporting time, each hour closed two hours after its end."""
    store, ckpt = fresh_path(spark, "stream-windows"), fresh_path(spark, "stream-windows-ckpt")
    _finish(jobs.hourly_district_windows(table_stream(spark, tables_dir, "poll_lines"), store, ckpt))
    return jobs.DistrictWindows(spark, store).finish()
