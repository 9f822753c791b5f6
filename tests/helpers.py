"""Small builders of test input tables."""

from __future__ import annotations

import datetime as dt

from linetally.sources.tables import BOOK_LINES, POLL_LINES, TAX_LINES

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def book_lines(spark, texts: dict[int, str]):
    """One book per entry, its text split into lines at LF (CR kept in the line)."""
    rows, lid = [], 0
    for doc, text in texts.items():
        for no, line in enumerate(text.split("\n"), start=1):
            lid += 1
            rows.append((lid, doc, f"book{doc}.txt", no, line, T0 + dt.timedelta(seconds=lid)))
    return spark.createDataFrame(rows, BOOK_LINES)


def poll_lines(spark, lines: list[str]):
    rows = [
        (i, "f.csv", i, line, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=5))
        for i, line in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(rows, POLL_LINES)


def tax_lines(spark, lines: list[str]):
    rows = [(i, "t.csv", i, line, T0 + dt.timedelta(minutes=i)) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, TAX_LINES)
