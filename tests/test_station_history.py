"""The history of polling stations, and the test of last digits, on hand-made lines."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from linetally.operators import records as r
from linetally.plans.history import StationHistory
from linetally.sources.tables import POLL_LINES
from tests.helpers import T0, poll_lines


def _at(hour):
    return T0 + dt.timedelta(hours=hour)


def _periods(lines):
    """The periods worked out one station at a time from ``(line_id, hour, station, voters)``."""
    moments = defaultdict(dict)
    for line_id, hour, station, voters in sorted(lines):
        moments[station][hour] = voters
    found = set()
    for station, counts in moments.items():
        hours = sorted(counts)
        opening = [h for k, h in enumerate(hours) if not k or counts[h] != counts[hours[k - 1]]]
        for hour, end in zip(opening, [*opening[1:], None]):
            found.add((station, counts[hour], hour, end))
    return found


def _found(history):
    hours = {None: None} | {_at(h).replace(tzinfo=None): h for h in range(50)}
    return Counter((x.station, x.voters, hours[x.valid_from], hours[x.valid_to]) for x in history.current().collect())


def test_late_reports_fit_in_whatever_the_batches(spark, scratch):
    # Station a: a late report splits a period, another joins two, and one moment is reported twice.
    lines = [(1, 1, "a", 5), (2, 9, "a", 5), (3, 3, "b", 7), (4, 5, "a", 6), (5, 5, "a", 5), (6, 4, "a", 8), (7, 2, "b", 7)]
    rng = random.Random(3)
    lines += [(i, rng.randrange(50), rng.choice("bcd"), rng.randrange(3)) for i in range(8, 60)]
    rows = [(i, "f", i, f'07,"x, y", {s} , {v} ', _at(h), _at(h)) for i, h, s, v in lines]
    for name, cuts in {"one": [0, 59], "many": [0, 2, 4, 5, 6, 30, 59]}.items():
        history = StationHistory(spark, f"{scratch}/{name}")
        for low, high in zip(cuts, cuts[1:]):
            batch = spark.createDataFrame(rows[low:high], POLL_LINES)
            for _ in range(2):  # the second time changes nothing
                history.merge(f"upto{high}", batch)
            assert _found(history) == Counter(_periods(lines[:high]))


def test_a_batch_stopped_halfway_is_completed(spark, scratch):
    first, second = (poll_lines(spark, [f"1,x,s,{n}"]) for n in (10, 20))
    history = StationHistory(spark, scratch)
    history.merge("first", first)
    later = second.selectExpr("line_id + 1 as line_id", "file_name", "line_no", "line", "reported_at + interval 1 hour as reported_at", "received_at")
    history.reports.append("second", r.station_reports(later))  # its periods were not written any more
    history.merge("second", later)
    assert sorted((x.voters, x.valid_to is None) for x in history.current().collect()) == [(10, False), (20, True)]


def test_lines_are_split_into_fields_once(spark, scratch, monkeypatch):
    history = StationHistory(spark, f"{scratch}/history")
    append, read = history.changes.append, []
    monkeypatch.setattr(history.changes, "append", lambda batch, df: read.extend(df.inputFiles()) or append(batch, df))
    # Made-up lines: one without a station, one without text and one whose count is no number.
    texts = ["1,x,s,5", "1,x,,6", None, "1,x,s,n/a"]
    for batch in range(2):
        at = _at(batch)
        rows = [(i, "f", i, text, at, at) for i, text in enumerate(texts)]
        spark.createDataFrame(rows, POLL_LINES).write.parquet(f"{scratch}/lines{batch}")
        history.merge(f"b{batch}", spark.read.parquet(f"{scratch}/lines{batch}"))
    assert read and all("/history/" in file for file in read)
    assert sorted((x.station, x.voters, x.valid_to) for x in history.current().collect()) == [("", 6, None), ("s", 5, None)]


def _tail(chi2):
    """The closed form for 9 degrees of freedom."""
    x = chi2 / 2
    return math.erfc(math.sqrt(x)) + math.exp(-x) * sum(x ** (k - 0.5) / math.gamma(k + 0.5) for k in range(1, 5))


def test_last_digits(spark):
    rng = random.Random(4)
    counts = {"1": [rng.randrange(100, 9999) for _ in range(300)], "2": [1230] * 40, "3": [100 + d for d in range(10)], "4": [107]}
    lines = [f"0{d},x,s,{n}" for d, own in counts.items() for n in own]
    lines += ["1,x,s,99", "1,x,s,n/a", "1,x,s", "5,x,s,12", "Code for district,Region,Station,Voters"]
    got = {x.district: x for x in r.digit_test(poll_lines(spark, lines)).collect()}
    assert set(got) == set(counts)
    for district, own in counts.items():
        seen, even = Counter(n % 10 for n in own), len(own) / 10
        chi2 = sum((seen[d] - even) ** 2 / even for d in range(10))
        assert got[district].lines == len(own) and math.isclose(got[district].chi2, chi2, abs_tol=1e-9)
        assert abs(got[district].p_value - _tail(chi2)) <= 1e-6
