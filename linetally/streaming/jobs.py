"""Running totals over lines as they arrive, restartable without loss or double counting.

Each job reads its source with Structured Streaming and hands every
micro-batch to ``foreachBatch``, which merges the batch into a stored table
and commits it under the micro-batch id. The streaming checkpoint records
which input was read by which batch id; the stored table's commit markers
record which batch ids were applied. After a stop, Spark replays the last
uncommitted batch with the same id, and the marker check makes the replay a
no-op if the merge had already been committed. Bad lines go to an
append-only quarantine committed the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linetally.functions.fields import parse_long
from linetally.operators import records as r
from linetally.operators.words import count_words
from linetally.operators.tokens import whitespace_tokens
from linetally.plans.merges import PairCounts, district_totals_at, tax_totals_at
from linetally.sinks.stored import AppendLog, StoredTable, TotalsTable
from linetally.storage import materialize

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
WINDOW_SCHEMA = "window_start timestamp, district string, voters long, lines long"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder (or glob) as a stream of rows in file-arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    available_now: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batch(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def word_counts_at(spark: SparkSession, store: str) -> TotalsTable:
    """The stored ``word, n``."""
    return TotalsTable(spark, store, ["word"], ["n"])


def hourly_word_counts_at(spark: SparkSession, store: str) -> TotalsTable:
    """The stored ``window_start, word, n``."""
    return TotalsTable(spark, store, ["window_start", "word"], ["n"])


def running_word_counts(stream: DataFrame, store: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep ``word, n`` (word rule, empty word included) current in the stored table at ``store``."""
    table = word_counts_at(stream.sparkSession, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.add(_batch(batch_id), count_words(whitespace_tokens(batch, keys=()), "word"))

    return _run(stream, checkpoint, handle, **kw)


def running_hourly_word_counts(stream: DataFrame, store: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep ``window_start, word, n`` per UTC hour of arrival current at ``store``."""
    table = hourly_word_counts_at(stream.sparkSession, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.select(F.window("received_at", "1 hour").start.alias("window_start"), "line")
        tokens = whitespace_tokens(hourly, keys=("window_start",))
        table.add(_batch(batch_id), count_words(tokens, "word", by=("window_start",)))

    return _run(stream, checkpoint, handle, **kw)


def running_pair_counts(stream: DataFrame, store: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the :class:`PairCounts` at ``store`` current.

    Lines may arrive in any order; pairs always follow line numbers, and a late
    line revises the pair across the line end it lands in.
    """
    pairs = PairCounts(stream.sparkSession, store)
    return _run(stream, checkpoint, lambda batch, batch_id: pairs.merge(_batch(batch_id), batch), **kw)


def running_district_totals(stream: DataFrame, store: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep ``district, voters, lines`` current at ``store/totals``; bad lines go to ``store/quarantine``."""
    table = district_totals_at(stream.sparkSession, store)
    log = AppendLog(stream.sparkSession, f"{store}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = r.check_poll_lines(batch).persist()
        log.append(_batch(batch_id), r.quarantine(checked))
        table.add(_batch(batch_id), r.district_totals(r.voter_projection(checked)))
        checked.unpersist()

    return _run(stream, checkpoint, handle, **kw)


def running_tax_totals(stream: DataFrame, store: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep ``state, level, n_returns, lines`` current at ``store/totals``; bad lines quarantined."""
    table = tax_totals_at(stream.sparkSession, store)
    log = AppendLog(stream.sparkSession, f"{store}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = r.check_tax_lines(batch).persist()
        log.append(_batch(batch_id), r.quarantine(checked))
        table.add(_batch(batch_id), r.state_level_totals(r.tax_projection(checked)))
        checked.unpersist()

    return _run(stream, checkpoint, handle, **kw)


def poll_quarantine(stream: DataFrame, store: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append every bad poll-station line, once, to the quarantine log at ``store``."""
    log = AppendLog(stream.sparkSession, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(_batch(batch_id), r.quarantine(r.check_poll_lines(batch)))

    return _run(stream, checkpoint, handle, **kw)


class DistrictWindows:
    """Voters per district and UTC hour of ``reported_at``, each hour emitted once, after it closed.

    The stream comes in order of arrival. A line counts when it arrives before its
    hour's end plus ``grace``; by the time the stream has got there, the hour
    closes. Under ``store``, ``open`` holds the totals of open hours, ``closed`` gets
    those of closed ones, and ``position`` how far the stream has got. A batch
    touches only the hours still open, however long the stream has run.
    """

    KEYS = ("window_start", "district")

    def __init__(self, spark: SparkSession, store: str, grace: str = "2 hours") -> None:
        self.grace = F.expr(f"INTERVAL {grace}")
        self.open = StoredTable(spark, f"{store}/open")
        self.position = StoredTable(spark, f"{store}/position")
        self.closed = AppendLog(spark, f"{store}/closed")

    def _closes(self) -> Column:
        return F.col("window_start") + F.expr("INTERVAL 1 HOUR") + self.grace

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Add the lines of one batch, then emit the hours that closed with it.

        A batch stopped halfway is done again from the tables that it started from.
        """
        if self.position.committed(batch_id):
            return
        before = self.position.current()
        reached = before.first().reached if before is not None else None
        own = F.window("reported_at", "1 hour").start.alias("window_start")
        lines = r.check_poll_lines(batch).where(F.col("status") == r.OK).select(
            own, "received_at", F.get("fields", 0).alias("district"), parse_long(F.get("fields", 3)).alias("voters")
        )
        on_time = lines.where(F.col("received_at") < self._closes())
        if reached is not None:  # an hour that was emitted stays as it is
            on_time = on_time.where(self._closes() > F.lit(reached))
        counted = on_time.select(*self.KEYS, "voters", F.lit(1).cast("long").alias("lines"))
        known = self.open.before(batch_id)
        both = counted if known is None else counted.unionByName(known)
        totals = both.groupBy(*self.KEYS).agg(F.sum("voters").alias("voters"), F.sum("lines").alias("lines"))
        position = batch.agg(F.greatest(F.max("received_at"), F.lit(reached).cast("timestamp")).alias("reached"))
        self._emit(batch_id, materialize(totals), position.first().reached)
        self.position.commit(batch_id, lambda _: position)

    def _emit(self, batch_id: str, totals: DataFrame, reached) -> None:
        over = F.lit(True) if reached is None else self._closes() <= F.lit(reached)
        self.closed.append(batch_id, totals.where(over))
        self.open.commit(batch_id, lambda _: totals.where(~over))

    def finish(self) -> DataFrame:
        """Emit the hours still open at the end of the stream; return all of them."""
        if self.open.current() is not None:
            self._emit("end", self.open.before("end"), None)
        return self.closed.current(WINDOW_SCHEMA)


def hourly_district_windows(
    stream: DataFrame, store: str, checkpoint: str, grace: str = "2 hours", **kw
) -> StreamingQuery:
    """Feed a stream of poll-station lines to the :class:`DistrictWindows` at ``store``."""
    windows = DistrictWindows(stream.sparkSession, store, grace)
    return _run(stream, checkpoint, lambda batch, batch_id: windows.merge(batch, _batch(batch_id)), **kw)
