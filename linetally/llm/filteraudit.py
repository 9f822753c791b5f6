"""How text filters interact: what each removes in every order, and its fair share of the whole.

Each document gets one bit for each filter that it fails. All figures follow
from how many documents fail at least one filter of a coalition, for each of the
coalitions. In the game of removals the potential of a coalition is the number it
removes plus the potentials without each of its members, divided by its size; a
filter's Shapley value is the potential of all filters minus the one without it.
What a filter removes at a step of an order is a difference of two coalitions.

Failure conditions, words being runs without blanks:

    A   under 100 words
    B   fewer than 80 distinct words in a hundred
    C   more than 10 capital letters A-Z in a hundred characters
    D   any of # $ % & * |
    E   the same text as a document with a smaller id

A null text is empty and a null part is the empty string. A null id comes after all
others. Rows that repeat an id don't make each other copies, and each counts.
Several labels of one id count once. An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.storage import store

FILTERS = "ABCDE"
_ALL = (1 << len(FILTERS)) - 1
_ORDERS = ["".join(order) for order in permutations(FILTERS)]
_COPY = 1 << FILTERS.index("E")


def _bit(letter: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(v) for i, f in enumerate(FILTERS) for v in (f, 1 << i)]), letter)


def failed_filters(text: Column) -> Column:
    """The bits of the filters A to D that a text fails."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    conditions = [
        F.size(words) < 100,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        capitals * 100 > F.char_length(text) * 10,
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((c.cast("int") * (1 << i) for i, c in enumerate(conditions)), F.lit(0))


def failure_counts(documents: DataFrame, labels: DataFrame, part: str, text: str, doc_id: str) -> DataFrame:
    """``part, failed, docs, good, toxic``: documents for each set of failed filters, which is a small table."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        failed_filters(body).alias("failed"),
        F.unhex(F.sha2(body, 256)).alias("digest"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = store(
        rows.join(marks, "doc_id", "left").select(
            "doc_id", "part", "failed", "digest", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
        ),
        "failures",
    )
    # The first of equal texts is no copy. It is looked up by text and id, so that copies of a common text don't meet.
    firsts = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    same = marked["digest"].eqNullSafe(firsts["digest"]) & marked["doc_id"].eqNullSafe(firsts["doc_id"])

    def counted(frame: DataFrame, failed: Column, sign: int) -> DataFrame:
        return frame.select("part", failed.alias("failed"), F.lit(sign).alias("docs"), *[(F.col(c) * sign).alias(c) for c in ("good", "toxic")])

    passed = marked.join(firsts, same, "left_semi")
    return (
        counted(marked, F.col("failed") + _COPY, 1)
        .unionByName(counted(passed, F.col("failed") + _COPY, -1))
        .unionByName(counted(passed, F.col("failed"), 1))
        .groupBy("part", "failed")
        .agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])
    )


def potentials(removed: Column) -> Column:
    """For each coalition the potential of the removal game times 120, a whole number; ``removed`` is indexed alike.

    Coalitions are numbered by their bits, so those with a member less come first.
    """

    def following(known: Column, coalition: Column) -> Column:
        without = [
            F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, coalition - (1 << i))).otherwise(0)
            for i in range(len(FILTERS))
        ]
        total = F.get(removed, coalition) * len(_ORDERS) + sum(without, F.lit(0))
        return F.concat(known, F.array((total / F.bit_count(coalition)).cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ALL)), F.array(F.lit(0).cast("long")), following)


def audit(documents: DataFrame, labels: DataFrame, part: str = "lang", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row for each part, order of the filters and step: what the filter of that step removes.

    ``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley``; the last is the sum of ``removed`` over all orders.
    """
    counts = failure_counts(documents, labels, part, text, doc_id)
    # At most one entry for each set of filters.
    sets = counts.groupBy("part").agg(F.sum("docs").alias("total"), F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("sets"))

    def removed(column: str) -> Column:
        def by(coalition: Column) -> Column:
            hit = F.filter("sets", lambda s: s["failed"].bitwiseAND(coalition) != 0)
            return F.aggregate(hit, F.lit(0).cast("long"), lambda total, s: total + s[column])

        return F.transform(F.sequence(F.lit(0), F.lit(_ALL)), by)

    games = sets.select("part", "total", *[removed(c).alias(c) for c in ("docs", "good", "toxic")])
    games = store(games.withColumn("potential", potentials(F.col("docs"))), "coalitions")
    order = F.explode(F.lit(_ORDERS)).alias("filter_order")
    rows = games.select("*", order).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    bits = F.transform(F.split("filter_order", ""), _bit)
    rows = rows.withColumns(
        {
            "own": F.get(bits, F.col("step") - 1),
            "before": F.aggregate(F.slice(bits, F.lit(1), F.col("step") - 1), F.lit(0), lambda total, b: total + b),
        }
    )
    after = F.col("before") + F.col("own")

    def gained(column: str, more: Column, less: Column) -> Column:
        return F.get(column, more) - F.get(column, less)

    lost = gained("docs", after, F.col("before"))
    everything = F.lit(_ALL)
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.get("docs", after)).alias("kept"),
        lost.alias("removed"),
        (F.get("docs", F.col("own")) - lost).alias("redundant"),
        gained("docs", everything, everything - F.col("own")).alias("unique_fails"),
        gained("good", after, F.col("before")).alias("good_lost"),
        gained("toxic", after, F.col("before")).alias("toxic_lost"),
        gained("potential", everything, everything - F.col("own")).alias("shapley"),
    )
