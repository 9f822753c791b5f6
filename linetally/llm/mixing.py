"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed pseudo-random place on a line. A source takes whole
copies of all its documents as often as its target allows, and once more the
documents below a threshold on that line. Token sums by source and bucket of
the line find the bucket in which the threshold lies; only that bucket is then
split again, until the threshold falls on one document. A larger budget moves
the thresholds up, so a larger mix contains the smaller one, but for the last few
documents of small sources: where the document at the threshold is too large, the
line goes on past it with those that still fit, and from its start again if need be.

A null text has no words, a null source is a source of its own, the last in
order. Rows with equal id and text share a place and are taken together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.llm.tables import to_all_if_small
from linetally.operators.ordering import add_position
from linetally.storage import store

WORD = r"[^\x20\x09-\x0D]+"
#: The line has LEVELS * LEVEL_BITS bits; each refinement looks at LEVEL_BITS of them.
LEVEL_BITS = 12
LEVELS = 5
_END = 1 << (LEVELS * LEVEL_BITS)
#: A source is filled when what is missing is below this share of its target.
NEAR = 0.005
_OPEN = f"wanted >= 1 and wanted > {NEAR} * target and rounds > 0"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    Sources in order weigh ``weights``, over and over, and share the sum of all
    sizes. No target passes ``most`` times its source's size; what is left over
    goes to the others by weight, until none is above.
    """
    totals = store(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "totals")
    ranked = add_position(totals.withColumn("_null", F.col("source").isNull()), [("_null", True), ("source", True)])
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    shares = store(
        ranked.select(
            "source",
            "source_size",
            F.element_at(cycle, (F.pmod(F.col("pos") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"),
            (F.col("source_size") * most).alias("cap"),
        ),
        "shares",
    )
    budget = shares.agg(F.sum("source_size")).first()[0] or 0
    unit, before = 0.0, None
    while unit != before:
        full = F.col("cap") < F.col("weight") * F.lit(unit)
        used, open_weight = shares.agg(
            F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        before, unit = unit, (budget - (used or 0)) / open_weight if open_weight else unit
    return shares.select(
        "source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(unit)).alias("target")
    )


def _sized(documents: DataFrame, text: str, source: str, doc_id: str) -> DataFrame:
    """``row, source, size, place``: the whole row, its number of words, and its place on the line."""
    return documents.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text)), 64 - LEVELS * LEVEL_BITS).alias("place"),
    )


def _of_source(rows: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with ``columns`` of the small stored ``table`` for their source, null being one."""
    found = table.select(F.col("source").alias("_source"), *columns)
    return rows.join(to_all_if_small(found), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _thresholds(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """``source, cut, left, tokens``: where the documents of a source, in line, come to more than is ``wanted``.

    ``cut`` is the place of the document that goes beyond, ``tokens`` its size, and
    ``left`` what is missing before it. Sources that stay below have a null ``cut``.
    """
    line = Window.partitionBy("source").orderBy("bucket")
    found, rows, ended = wanted.select("source", "wanted"), sized, []
    for level in range(LEVELS - 1, -1, -1):
        bucket = F.shiftright("place", level * LEVEL_BITS)
        sums = rows.groupBy("source", bucket.alias("bucket")).agg(
            F.sum("size").alias("tokens"), F.min("place").alias("first"), F.max("place").alias("last")
        )
        upto = _of_source(sums, found, "wanted").withColumn("upto", F.sum("tokens").over(line))
        # The threshold lies in the first bucket that goes beyond what is wanted; only its rows are read again.
        bounds = F.struct("first", "last", "tokens", (F.col("upto") - F.col("tokens")).alias("before"))
        cuts = upto.groupBy("source").agg(
            F.min(F.when(F.col("upto") > F.col("wanted"), bounds)).alias("b"),
            F.first("wanted").alias("wanted"),
            F.sum("tokens").alias("all"),
        )
        left = F.col("wanted") - F.coalesce("b.before", "all")
        cuts = store(cuts.select("source", "b.first", "b.last", "b.tokens", left.alias("wanted")), "cuts")
        ended.append(cuts.where("first is null"))  # after the first level there are none
        found = cuts.where("first is not null")
        if found.where("first < last").isEmpty():
            break
        inside = F.col("place").between(F.col("first"), F.col("last"))
        rows = store(_of_source(rows, found, "first", "last").where(inside).drop("first", "last"), "boundary-bucket")
    columns = ["source", F.col("first").alias("cut"), F.col("wanted").alias("left"), "tokens"]
    return found.unionByName(ended[0]).select(*columns)


def mix_plan(sized: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``source, source_size, target, copies, stretches`` from ``source, size, place``.

    A document is taken ``copies`` times, and once more for each stretch (``low, end,
    fits``) of the line that it lies in with a size of at most ``fits``.
    """
    sized = sized.select("source", "size", "place")
    targets = store(
        source_targets(sized, weights, most).withColumns(
            {
                "copies": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
                "wanted": F.col("target") - F.col("copies") * F.col("source_size"),
            }
        ),
        "targets",
    )
    # One more copy of each document is left to take in each round of the line.
    state = targets.select(
        "source", "target", "wanted", F.lit(0).cast("long").alias("low"), F.lit(_END).alias("fits"), (most - F.col("copies")).alias("rounds")
    )
    stretches = state.select("source", "low", F.col("low").alias("end"), "fits").limit(0)
    state = store(state.where(_OPEN), "open-sources")
    while not state.isEmpty():
        rows = _of_source(sized, state, "low", "fits").where("size > 0 and size <= fits and place >= low")
        found = _of_source(state, store(_thresholds(rows, state), "thresholds"), "cut", "left", "tokens")
        # A document that goes only a little beyond is taken as well; larger ones are passed over.
        closes = F.coalesce(F.col("tokens") - F.col("left") <= NEAR * F.col("target"), F.lit(False))
        ended = F.col("cut").isNull()
        done = store(found.withColumns({"end": F.coalesce(F.col("cut") + closes.cast("long"), F.lit(_END)), "closes": closes}), "filled")
        stretches = store(stretches.unionByName(done.select("source", "low", "end", "fits")), "stretches")
        onward = done.where("not closes").select(
            "source",
            "target",
            F.col("left").alias("wanted"),
            F.when(ended, F.lit(0)).otherwise(F.col("end") + 1).cast("long").alias("low"),
            F.floor("left").alias("fits"),
            F.when(ended, F.col("rounds") - 1).otherwise(F.col("rounds")).alias("rounds"),
        )
        state = store(onward.where(_OPEN), "open-sources")
    own = stretches.groupBy("source").agg(F.collect_list(F.struct("low", "end", "fits")).alias("stretches"))
    plan = targets.alias("t").join(own.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")), "left")
    return store(plan.select("t.source", "source_size", "target", "copies", "stretches"), "mix-plan")


def _taken() -> Column:
    """How often a document is taken."""
    within = F.filter("stretches", lambda s: (s["low"] <= F.col("place")) & (F.col("place") < s["end"]) & (F.col("size") <= s["fits"]))
    return F.col("copies") + F.greatest(F.size(F.coalesce(within, F.array())), F.lit(0))


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: int = 3,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, taken``, ``taken`` counting repeats."""
    sized = store(
        _sized(documents, text, source, doc_id).select(F.col("row")[doc_id].alias("doc_id"), "source", "size", "place"), "sized"
    )
    planned = _of_source(sized, mix_plan(sized, weights, most), "source_size", "target", "copies", "stretches")
    return planned.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * _taken()).alias("taken"))


def mixed_documents(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: int = 3,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """The documents that the mix takes, with ``times_taken``. Only the plan, one row per source, is joined to them.

    All columns stay; one named ``times_taken`` is replaced.
    """
    rows = _sized(documents, text, source, doc_id)
    plan = mix_plan(store(rows.select("source", "size", "place"), "sized"), weights, most)
    taken = _of_source(rows, plan, "copies", "stretches").select("row", _taken().alias("times_taken")).where("times_taken > 0")
    return taken.select(*[F.col("row")[c].alias(c) for c in documents.columns if c != "times_taken"], "times_taken")
