"""A stored history of each polling station's voter count, corrected as late reports arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import records as r
from linetally.plans.merges import daily_batches, day_of, stored_by_day
from linetally.plans.records import poll_lines_dedup
from linetally.sinks.stored import AppendLog
from linetally.storage import fresh_path

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
STATION = ["district", "station"]
PERIOD = [*STATION, "valid_from"]


class StationHistory:
    """Reports under ``root/reports`` and what each batch changed in the periods under ``root/periods``.

    A late report can open a period inside another one or end it sooner, so the
    periods of the stations in a batch are worked out anew from all their reports.
    Only periods that come out differently are written; the latest word on a period counts.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.reports = AppendLog(spark, f"{root}/reports")
        self.changes = AppendLog(spark, f"{root}/periods")

    def merge(self, batch: str, lines: DataFrame) -> None:
        """Merge a batch of poll-station lines, once per batch id; a batch stopped halfway is completed."""
        if self.changes.committed(batch):
            return
        self.reports.append(batch, r.station_reports(lines))
        touched = self.reports.part(batch).select(*STATION).distinct()
        new = r.station_periods(self.reports.current().join(touched, STATION, "left_semi"))
        new = new.select(*PERIOD, F.struct("voters", "valid_to").alias("new"))
        old = self.current()
        if old is None:
            both = new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
        else:
            old = old.join(touched, STATION, "left_semi").select(*PERIOD, F.struct("voters", "valid_to").alias("old"))
            both = new.join(old, PERIOD, "full").where(~F.col("new").eqNullSafe(F.col("old")))
        version = F.lit(len(self.changes.markers())).alias("version")
        self.changes.append(batch, both.select(*PERIOD, F.col("new").alias("period"), version))

    def current(self) -> DataFrame | None:
        """``district, station, voters, valid_from, valid_to`` after the last batch, or None before the first."""
        changes = self.changes.current()
        if changes is None:
            return None
        # The struct keeps a null period, which says that there is none any more, from being skipped.
        latest = changes.groupBy(*PERIOD).agg(F.max_by(F.struct("period"), "version").alias("last")).where("last.period is not null")
        return latest.select(*STATION, "last.period.voters", "valid_from", "last.period.valid_to")


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after daily batches of ``poll_lines``; lines delivered again count once."""
    lines = stored_by_day(poll_lines_dedup(spark, tables_dir), "poll-lines-once")
    history = StationHistory(spark, fresh_path(spark, "station-history"))
    days = daily_batches(spark, lines, EPOCH)
    for day in days:
        history.merge(day, day_of(lines, day, EPOCH))
    if not days:
        history.merge("none", lines)
    return history.current()
