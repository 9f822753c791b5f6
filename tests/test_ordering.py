"""Positions and previous rows computed without single-task windows equal the plain windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linetally.operators.ordering import add_position, previous_in_order


def test_add_position_matches_row_number(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(0, 6))) for _ in range(3000)}
    rows = [(w, rng.randint(1, 5)) for w in words]
    df = spark.createDataFrame(rows, "word string, n bigint").repartition(7)
    got = {r.word: r.pos for r in add_position(df, [("n", False), ("word", True)]).collect()}
    want_w = Window.orderBy(F.desc("n"), F.asc("word"))
    want = {r.word: r.pos for r in df.withColumn("pos", F.row_number().over(want_w)).collect()}
    assert got == want


@pytest.fixture()
def many_ranges(spark):
    """Small tables stay cut into ranges, so neighbours lie on both sides of a cut."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_previous_in_order_matches_lag(spark, many_ranges):
    rng = random.Random(9)
    rows = [(d, no, i) for i, (d, no) in enumerate((rng.randint(1, 3), rng.randint(0, 500)) for _ in range(2000))]
    df = spark.createDataFrame(rows, "doc long, no long, id long").repartition(5)
    got = previous_in_order(df, ["doc"], ["no", "id"], F.col("id"), "prev")
    w = Window.partitionBy("doc").orderBy("no", "id")
    want = df.withColumn("prev", F.lag("id").over(w))
    assert {tuple(r) for r in got.select("doc", "no", "id", "prev").collect()} == {
        tuple(r) for r in want.select("doc", "no", "id", "prev").collect()
    }
    linked = previous_in_order(df, [], ["doc", "no", "id"], F.col("id"), "prev")
    w2 = Window.orderBy("doc", "no", "id")
    want2 = df.withColumn("prev", F.lag("id").over(w2))
    assert {tuple(r) for r in linked.select("doc", "no", "id", "prev").collect()} == {
        tuple(r) for r in want2.select("doc", "no", "id", "prev").collect()
    }
