"""Stored totals kept current by merging daily batches of newly received lines.

A stored table first holds the totals of every row received before a cut-off;
the later rows then arrive as one batch per UTC date of ``received_at`` and
are merged in date order. Totals that are sums merge by adding the batch's
totals to the stored ones, so keys new in the batch are inserted, and a batch
writes no more than it brings. Pair counts also need the line ends of the stored lines:
a late line can fall between two lines already counted, breaking their pair
across the line end and forming two new ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import space_split_ends
from linetally.operators import pairs as p
from linetally.operators import records as r
from linetally.operators.ordering import in_order
from linetally.operators.words import corpus_word_counts
from linetally.sinks.stored import AppendLog, TotalsTable
from linetally.sources.tables import read_table
from linetally.storage import fresh_path, store

CUTOFF = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def daily_batches(spark: SparkSession, lines: DataFrame, cutoff: dt.datetime = CUTOFF) -> list[str]:
    """The UTC dates (``YYYY-MM-DD``) of rows received at or after ``cutoff``, in order.

    Only the distinct dates reach the driver.
    """
    days = (
        lines.where(F.col("received_at") >= F.lit(cutoff))
        .select(F.date_format(F.to_utc_timestamp("received_at", spark.conf.get("spark.sql.session.timeZone")), "yyyy-MM-dd").alias("d"))
        .distinct()
        .orderBy("d")
    )
    return [row.d for row in days.toLocalIterator()]


def received_on(day: str, cutoff: dt.datetime) -> F.Column:
    """Rows of one UTC date from ``cutoff`` on, as plain bounds that the scan can use to skip files."""
    begin = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    end = begin + dt.timedelta(days=1)
    return (F.col("received_at") >= F.lit(max(begin, cutoff))) & (F.col("received_at") < F.lit(end))


def stored_by_day(lines: DataFrame, label: str) -> DataFrame:
    """``lines`` stored once with ``day``, the UTC date of ``received_at``, for :func:`day_of`.

    Nothing is moved for it: each task writes a file for every date that it has rows of.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    return store(lines.withColumn("day", day), label, ["day"])


def day_of(by_day: DataFrame, day: str, cutoff: dt.datetime) -> DataFrame:
    """Rows of one UTC date from ``cutoff`` on; of lines :func:`stored_by_day`, only that date's files are read."""
    return by_day.where((F.col("day") == F.lit(dt.date.fromisoformat(day))) & received_on(day, cutoff))


def merge_daily(
    spark: SparkSession,
    lines: DataFrame,
    table: TotalsTable,
    totals_of: Callable[[DataFrame], DataFrame],
    cutoff: dt.datetime = CUTOFF,
) -> DataFrame:
    """Load the rows before ``cutoff``, then merge one batch per later UTC date; return the table."""
    table.add("initial", totals_of(lines.where(F.col("received_at") < F.lit(cutoff))))
    for d in daily_batches(spark, lines, cutoff):
        table.add(d, totals_of(lines.where(received_on(d, cutoff))))
    return table.current()


def word_counts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts kept current by daily merges; equals the word count of all rows."""
    table = TotalsTable(spark, fresh_path(spark, "word-counts-store"), ["word"], ["n"])
    return merge_daily(spark, read_table(spark, tables_dir, "book_lines"), table, corpus_word_counts)


def merge_checked(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    check: Callable[[DataFrame], DataFrame],
    totals_of: Callable[[DataFrame], DataFrame],
    table: TotalsTable,
    cutoff: dt.datetime = CUTOFF,
) -> DataFrame:
    """Daily merges of the good lines into ``table``; each batch's bad lines go to ``root/quarantine``.

    Both are committed once per batch, so a rerun over the same ``root`` adds nothing twice.
    """
    bad = AppendLog(spark, f"{root}/quarantine")
    bad.append("initial", r.quarantine(check(lines.where(F.col("received_at") < F.lit(cutoff)))))
    for d in daily_batches(spark, lines, cutoff):
        bad.append(d, r.quarantine(check(lines.where(received_on(d, cutoff)))))
    return merge_daily(spark, lines, table, lambda batch: totals_of(check(batch)), cutoff)


def district_totals_at(spark: SparkSession, root: str) -> TotalsTable:
    """The stored ``district, voters, lines`` under ``root/totals``."""
    return TotalsTable(spark, f"{root}/totals", ["district"], ["voters", "lines"])


def tax_totals_at(spark: SparkSession, root: str) -> TotalsTable:
    """The stored ``state, level, n_returns, lines`` under ``root/totals``."""
    return TotalsTable(spark, f"{root}/totals", ["state", "level"], ["n_returns", "lines"])


def upsert_district_totals(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """District totals of raw poll-station lines, kept under ``root`` with the bad lines beside them."""

    def totals(checked: DataFrame) -> DataFrame:
        return r.district_totals(r.voter_projection(checked))

    return merge_checked(spark, lines, root, r.check_poll_lines, totals, district_totals_at(spark, root))


def upsert_tax_totals(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """State and level totals of raw tax-return lines, kept under ``root`` with the bad lines beside them."""

    def totals(checked: DataFrame) -> DataFrame:
        return r.state_level_totals(r.tax_projection(checked))

    return merge_checked(spark, lines, root, r.check_tax_lines, totals, tax_totals_at(spark, root))


def district_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District totals kept current by daily merges; bad lines are quarantined."""
    return upsert_district_totals(
        spark, read_table(spark, tables_dir, "poll_lines"), fresh_path(spark, "district-totals-store")
    )


def tax_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State and level totals kept current by daily merges; bad lines are quarantined."""
    return upsert_tax_totals(spark, read_table(spark, tables_dir, "tax_lines"), fresh_path(spark, "tax-totals-store"))


# ---------------------------------------------------------------- pair counts


#: Lines of a book whose numbers, divided by this, are equal form a block.
BLOCK = 64


def line_ends(lines: DataFrame) -> DataFrame:
    """``doc_id, line_no, line_id, block, outer, first, last`` of each line with the ends of its raw tokens.

    ``outer`` marks the lines with the smallest and largest number of their block, among ``lines``.
    """
    block = F.coalesce(F.floor(F.col("line_no") / BLOCK), F.lit(-1)).alias("block")
    ends = lines.select("doc_id", "line_no", "line_id", block, *space_split_ends("line"))
    same = Window.partitionBy("doc_id", "block")
    outer = (F.col("line_no") == F.min("line_no").over(same)) | (F.col("line_no") == F.max("line_no").over(same))
    return ends.withColumn("outer", F.coalesce(outer, F.lit(True)))


def _raw_cross_pairs(sequence: DataFrame) -> DataFrame:
    return p.across_lines(sequence, ["doc_id"]).select(F.lit(False).alias("inline"), "prev", "word")


def _in_line_order(ends: DataFrame) -> DataFrame:
    return in_order(ends, [(name, True) for name in ("doc_id", *p.LINE_ORDER)], "line-ends")


def pair_changes(ends: DataFrame | None, new_ends: DataFrame, batch: DataFrame) -> DataFrame:
    """``word1, word2, n``: how the lines of ``batch``, with ``new_ends``, change the pair counts, given the ends before them.

    In-line pairs only add. Pairs across line ends are recounted with and without
    the new lines, so a line landing between two counted lines removes the pair it
    breaks. Of a block without new lines only the outer lines take part: what lies
    between them is the same both times.
    """
    inline = p.raw_inline_pairs(batch)
    if ends is None:
        return p.count_raw_pairs(inline.unionByName(_raw_cross_pairs(_in_line_order(new_ends))))
    touched = new_ends.select("doc_id", "block").distinct().withColumn("touched", F.lit(True))
    old = ends.join(new_ends.select("doc_id").distinct(), "doc_id", "left_semi")
    old = old.join(touched, ["doc_id", "block"], "left").where("outer or touched")
    columns = ["doc_id", *p.LINE_ORDER, "first", "last"]
    both = old.select(*columns, F.lit(False).alias("new")).unionByName(new_ends.select(*columns, F.lit(True).alias("new")))
    # Ordering reads its input twice, the first time for a sample; all stored ends are read once for both.
    sequence = _in_line_order(store(both, "near-ends"))
    added = inline.unionByName(_raw_cross_pairs(sequence)).withColumn("sign", F.lit(1))
    removed = _raw_cross_pairs(sequence.where("not new")).withColumn("sign", F.lit(-1))
    return p.count_raw_pairs(added.unionByName(removed), n=F.sum("sign")).where("n <> 0")


class PairCounts:
    """Pair counts under ``root/counts`` and the ends of the counted lines under ``root/ends``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.counts = TotalsTable(spark, f"{root}/counts", ["word1", "word2"], ["n"])
        self.ends = AppendLog(spark, f"{root}/ends")

    def merge(self, batch: str, lines: DataFrame) -> None:
        """Merge one batch of lines, once per batch id.

        The line ends are committed first and the counts second; a batch whose ends
        alone were committed is redone from the ends it started from.
        """
        if not self.counts.committed(batch):
            self.ends.append(batch, line_ends(lines))
            self.counts.add(batch, pair_changes(self.ends.before(batch), self.ends.part(batch), lines))


def pair_counts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts kept current by daily merges; equals the pair count of all rows."""
    pairs = PairCounts(spark, fresh_path(spark, "pair-counts-store"))
    lines = read_table(spark, tables_dir, "book_lines")
    pairs.merge("initial", lines.where(F.col("received_at") < F.lit(CUTOFF)))
    late = stored_by_day(lines.where(F.col("received_at") >= F.lit(CUTOFF)), "late-lines")
    for d in daily_batches(spark, late, CUTOFF):
        pairs.merge(d, day_of(late, d, CUTOFF))
    return pairs.counts.current()
