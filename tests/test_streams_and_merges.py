"""Streaming jobs and batch merges end with the same tables as one batch run, across restarts."""

import datetime as dt
import glob
import os
import re
import shutil
from collections import Counter

from pyspark.sql import functions as F

from linetally.operators import pairs as p
from linetally.operators import records as r
from linetally.operators.words import corpus_word_counts
from linetally.plans import merges
from linetally.sinks.stored import AppendLog, StoredTable, TotalsTable
from linetally.sources.tables import BOOK_LINES, POLL_LINES, read_table
from linetally.streaming import jobs
from tests.helpers import T0


def _bag(df, cols):
    return sorted(tuple(x[c] for c in cols) for x in df.collect())


def _write_in_arrival_files(df, folder, files=6):
    """Stage a table as several Parquet files, split by arrival time, for a file stream."""
    df.repartitionByRange(files, "received_at").write.parquet(folder)


def test_stored_table_commits_once(spark, scratch):
    t = StoredTable(spark, f"{scratch}/t")
    one = spark.createDataFrame([("a", 1)], "word string, n bigint")
    assert t.commit("b1", lambda cur: one)
    assert not t.commit("b1", lambda cur: one.unionByName(cur))
    assert t.commit("b2", lambda cur: one.unionByName(cur))
    assert t.current().count() == 2
    assert t.before("b2").count() == 1
    log = AppendLog(spark, f"{scratch}/log")
    assert log.append("x", one) and not log.append("x", one)
    assert log.current().count() == 1


def test_totals_are_added_up_and_rewritten_only_when_doubled(spark, scratch):
    table = TotalsTable(spark, f"{scratch}/t", ["word"], ["n", "lines"])
    want, written = Counter(), []
    for day in range(12):
        rows = {f"w{i}": i + 1 for i in (range(day, day + 30) if day else range(200))}
        totals = spark.createDataFrame([(w, n, 1) for w, n in rows.items()], "word string, n bigint, lines bigint")
        assert table.add(f"d{day}", totals) and not table.add(f"d{day}", totals)
        want.update(rows)
        written.append([batch for batch, _ in table.markers()].count("fold"))
        assert {r.word: r.n for r in table.current().collect()} == want
    assert written[1] == written[5] == 0 and 1 <= written[-1] <= 2
    gone = spark.createDataFrame([("w0", -want["w0"], -table.current().where("word = 'w0'").first().lines)], "word string, n bigint, lines bigint")
    table.add("last", gone)
    assert table.current().where("word = 'w0'").count() == 0


def test_each_part_is_counted_once(spark, scratch, monkeypatch):
    table = TotalsTable(spark, scratch, ["word"], ["n"])
    read, counted = table._read, Counter()
    monkeypatch.setattr(table, "_read", lambda folders: counted.update(folders) or read(folders))
    for day, size in enumerate([50, 1, 0, 2, 3]):
        table.add(f"d{day}", spark.range(size).selectExpr("cast(id as string) as word", "id + 1 as n"))
    assert counted == Counter(folder for _, folder in table.markers())
    assert table._rows([folder for _, folder in table.markers()]) == 56


def test_a_batch_reads_only_the_lines_of_its_day(spark, scratch, monkeypatch):
    # Made-up lines: some without a book, text or time of arrival, an id that comes twice, and a day's last moment.
    at = [dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (14, 15, 16, 17)]
    texts = [("a b", at[0]), ("c", at[2]), (None, at[2]), ("d a", at[1]), ("b", None), ("", at[3]), ("a b", at[3] - dt.timedelta(microseconds=1))]
    rows = [(min(i, 5), i % 2 or None, "f", i, text, arrived) for i, (text, arrived) in enumerate(texts * 3)]
    spark.createDataFrame(rows, BOOK_LINES).write.parquet(f"{scratch}/book_lines.parquet")
    merge, batches = merges.PairCounts.merge, {}

    def watched(self, batch, lines):
        plan = lines._jdf.queryExecution().executedPlan().toString()
        batches[batch] = "PartitionFilters: [isnotnull(day" in plan, sorted(x.line_no for x in lines.collect())
        merge(self, batch, lines)

    monkeypatch.setattr(merges.PairCounts, "merge", watched)
    got = merges.pair_counts_merge(spark, scratch)
    want = {"initial": 14, "2026-03-15": 15, "2026-03-16": 16, "2026-03-17": 17}
    assert batches == {
        b: (b != "initial", [i for i, x in enumerate(rows) if x[5] and x[5].day == day]) for b, day in want.items()
    }
    by_hand = merges.PairCounts(spark, f"{scratch}/by-hand")
    for batch, (_, found) in batches.items():
        merge(by_hand, batch, spark.createDataFrame([rows[i] for i in found], BOOK_LINES))
    assert _bag(got, ["word1", "word2", "n"]) == _bag(by_hand.counts.current(), ["word1", "word2", "n"])


def test_stream_word_counts_with_restart(spark, sf001, scratch):
    lines = read_table(spark, sf001, "book_lines")
    src = f"{scratch}/src"
    _write_in_arrival_files(lines, src)
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    stream = jobs.read_stream(spark, src, BOOK_LINES, max_files_per_trigger=1)
    q = jobs.running_word_counts(stream, store, ckpt, available_now=False)
    # stop after the first batches have been committed, then start again from the checkpoint
    import time

    deadline = time.time() + 60
    while not jobs.word_counts_at(spark, store).markers() and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    stream = jobs.read_stream(spark, src, BOOK_LINES, max_files_per_trigger=1)
    jobs.running_word_counts(stream, store, ckpt).awaitTermination()
    got = jobs.word_counts_at(spark, store).current()
    assert _bag(got, ["word", "n"]) == _bag(corpus_word_counts(lines), ["word", "n"])


def test_stream_pair_counts_out_of_order(spark, sf001, scratch):
    lines = read_table(spark, sf001, "book_lines")
    src = f"{scratch}/src"
    # lines of every book arrive shuffled across six files, not in line order
    lines.repartition(6, (F.col("line_id") * 7919) % 6).write.parquet(src)
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    stream = jobs.read_stream(spark, src, BOOK_LINES, max_files_per_trigger=1)
    jobs.running_pair_counts(stream, store, ckpt).awaitTermination()
    got = merges.PairCounts(spark, store).counts.current()
    assert len(merges.PairCounts(spark, store).counts.markers()) >= 3
    assert _bag(got, ["word1", "word2", "n"]) == _bag(p.count_line_rule_pairs(lines), ["word1", "word2", "n"])


def test_stream_district_totals(spark, sf001, scratch):
    poll = read_table(spark, sf001, "poll_lines")
    src = f"{scratch}/src"
    _write_in_arrival_files(poll, src)
    stream = jobs.read_stream(spark, src, POLL_LINES, max_files_per_trigger=2)
    jobs.running_district_totals(stream, f"{scratch}/s", f"{scratch}/c").awaitTermination()
    checked = r.check_poll_lines(poll)
    want = r.district_totals(r.voter_projection(checked))
    got = merges.district_totals_at(spark, f"{scratch}/s").current()
    assert _bag(got, ["district", "voters", "lines"]) == _bag(want, ["district", "voters", "lines"])
    assert AppendLog(spark, f"{scratch}/s/quarantine").current().count() == r.quarantine(checked).count()


def _hourly_totals(rows):
    """``{(hour, district): [voters, lines]}`` of the lines that arrive within two hours after their hour."""
    want = {}
    for reported, received, line in rows:
        hour = reported.replace(minute=0, second=0, microsecond=0)
        fields = line.split(",")
        if len(fields) >= 4 and re.fullmatch(" *-?[0-9]+ *", fields[3]) and received < hour + dt.timedelta(hours=3):
            total = want.setdefault((hour, fields[0]), [0, 0])
            total[0] += int(fields[3])
            total[1] += 1
    return want


def test_every_hour_is_emitted_once_after_it_closed(spark, sf001, scratch):
    poll = read_table(spark, sf001, "poll_lines").where("received_at < '2026-03-04'")
    want = _hourly_totals((x.reported_at, x.received_at, x.line) for x in poll.collect())
    for batches in (1, 7):
        poll.repartitionByRange(batches, "received_at").sortWithinPartitions("received_at").write.parquet(f"{scratch}/{batches}")
        windows = jobs.DistrictWindows(spark, f"{scratch}/w{batches}")
        parts = sorted(glob.glob(f"{scratch}/{batches}/part-*"))
        for i, part in enumerate(parts):
            before = windows.closed.current(jobs.WINDOW_SCHEMA).collect()
            batch = spark.read.parquet(part)
            for _ in range(2):  # the second time it is committed
                windows.merge(batch, f"b{i}")
            reached = batch.agg(F.max("received_at")).first()[0]
            closed = windows.closed.current().collect()
            assert Counter(before) <= Counter(closed)
            assert all(x.window_start + dt.timedelta(hours=3) <= reached for x in closed)
            assert all(x.window_start + dt.timedelta(hours=3) > reached for x in windows.open.current().collect())
        assert len(parts) == batches
        got = windows.finish().collect()
        assert len(got) == len(want) and {(x.window_start, x.district): [x.voters, x.lines] for x in got} == want


def test_window_stream_with_restart(spark, sf001, scratch):
    poll = read_table(spark, sf001, "poll_lines")
    _write_in_arrival_files(poll, f"{scratch}/src", 3)
    for part in sorted(glob.glob(f"{scratch}/src/part-*")):  # files arrive one by one, each in a run of its own
        shutil.copy(part, f"{scratch}/in-{os.path.basename(part)}")
        stream = jobs.read_stream(spark, f"{scratch}/in-*", POLL_LINES)
        jobs.hourly_district_windows(stream, f"{scratch}/w", f"{scratch}/c").awaitTermination()
    got = jobs.DistrictWindows(spark, f"{scratch}/w").finish().collect()
    want = _hourly_totals((x.reported_at, x.received_at, x.line) for x in poll.collect())
    assert len(got) == len(want) and {(x.window_start, x.district): [x.voters, x.lines] for x in got} == want


def test_pair_merge_with_line_between_counted_lines(spark, scratch):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    first = spark.createDataFrame(
        [(1, 1, "f", 1, "a b", t0), (2, 1, "f", 3, "e f", t0)], BOOK_LINES
    )
    late = spark.createDataFrame([(3, 1, "f", 2, "c d", t0)], BOOK_LINES)
    pairs = merges.PairCounts(spark, scratch)
    pairs.merge("first", first)
    assert ("b", "e") in {(x.word1, x.word2) for x in pairs.counts.current().collect()}
    pairs.ends.append("late", merges.line_ends(late))  # stopped before the counts were committed
    for _ in range(2):
        pairs.merge("late", late)
    got = {(x.word1, x.word2): x.n for x in pairs.counts.current().collect()}
    assert got == {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 1, ("d", "e"): 1, ("e", "f"): 1}


def test_late_lines_reorder_only_the_lines_near_them(spark, scratch, monkeypatch):
    rows = [(i, 1, "f", i, "" if i % 7 == 0 else f"w{i % 5} x v{i % 3}", T0) for i in range(1, 1001)]
    late = {1, 63, 64, 500, 501, 1000}
    pairs = merges.PairCounts(spark, scratch)
    pairs.merge("most", spark.createDataFrame([x for x in rows if x[0] not in late], BOOK_LINES))
    ordered, in_line_order = [], merges._in_line_order

    def watched(ends):
        ordered.append(ends.count())
        return in_line_order(ends)

    monkeypatch.setattr(merges, "_in_line_order", watched)
    for i in sorted(late):
        pairs.merge(f"late {i}", spark.createDataFrame([x for x in rows if x[0] == i], BOOK_LINES))
    assert len(ordered) == len(late) and max(ordered) < 150
    full = p.count_line_rule_pairs(spark.createDataFrame(rows, BOOK_LINES))
    assert _bag(pairs.counts.current(), ["word1", "word2", "n"]) == _bag(full, ["word1", "word2", "n"])


def test_daily_merges_equal_full_totals(spark, sf001):
    from linetally.plans.records import district_totals_of

    got = merges.district_totals_upsert(spark, sf001)
    assert _bag(got, ["district", "voters", "lines"]) == _bag(district_totals_of(spark, sf001), ["district", "voters", "lines"])
    pairs = merges.pair_counts_merge(spark, sf001)
    full = p.count_line_rule_pairs(read_table(spark, sf001, "book_lines"))
    assert _bag(pairs, ["word1", "word2", "n"]) == _bag(full, ["word1", "word2", "n"])


def test_upserts_quarantine_bad_lines_once(spark, sf001, scratch):
    cases = [
        ("poll_lines", merges.upsert_district_totals, r.check_poll_lines, lambda c: r.district_totals(r.voter_projection(c))),
        ("tax_lines", merges.upsert_tax_totals, r.check_tax_lines, lambda c: r.state_level_totals(r.tax_projection(c))),
    ]
    for name, upsert, check, totals in cases:
        lines, root = read_table(spark, sf001, name), f"{scratch}/{name}"
        for _ in range(2):  # the second run finds every batch committed
            got = upsert(spark, lines, root)
        want = totals(check(lines))
        assert _bag(got, want.columns) == _bag(want, want.columns)
        bad = _bag(r.quarantine(check(lines)), ["line_id"])
        assert bad and _bag(AppendLog(spark, f"{root}/quarantine").current(), ["line_id"]) == bad
