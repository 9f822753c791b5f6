"""Exact de-duplication that removes copies of very frequent texts before the shuffle.

Two texts are equal when they are identical after deleting every space and every
control from tab to carriage return. Of equal texts the longest original stays,
then the one with the smallest id. A frequent-items sketch of the Misra-Gries
family finds the texts that repeat most; their exact winners are one small table
that every task gets, so the rows of these groups never meet in one task. All
other texts are grouped by an ordinary shuffle.

Null texts count as empty, and empty texts are equal to each other. A null id
comes after every other id. Rows that share an id and a text are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.storage import store

BLANKS = " \t\n\x0b\x0c\r"
#: Digests in the sketch, and the most it reports. Any text on more than about a
#: thousandth of all rows is among them; the rest is grouped by the shuffle.
TRACKED = 4096
REPORTED = 1024


def digest(text: Column) -> Column:
    """SHA-256 of the text without blanks, as 32 bytes."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), BLANKS, ""), 256))


def _place(doc_id: Column, size: Column) -> Column:
    """The larger, the better: long texts first, then small ids, then null ids."""
    return F.struct(size.alias("size"), F.bitwise_not(doc_id).alias("flipped"))


def frequent_winners(digests: DataFrame) -> DataFrame:
    """``digest, best, group_size`` of the most frequent digests, at most ``REPORTED`` rows.

    The sketch only proposes them; winners and sizes are counted exactly.
    """
    proposed = digests.agg(F.expr(f"approx_top_k(hex(digest), {REPORTED}, {TRACKED})").alias("top"))
    proposed = proposed.select(F.explode("top.item").alias("item")).select(F.unhex("item").alias("digest"))
    return (
        digests.join(F.broadcast(proposed), "digest")
        .groupBy("digest")
        .agg(F.max("place").alias("best"), F.count(F.lit(1)).alias("group_size"))
    )


def copy_groups(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    body = F.coalesce(F.col(text), F.lit(""))
    digests = store(
        documents.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            digest(F.col(text)).alias("digest"),
            _place(F.col(doc_id).cast("long"), F.char_length(body)).alias("place"),
        ),
        "digests",
    )
    winners = store(frequent_winners(digests), "winners")
    frequent = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = digests.join(F.broadcast(winners), "digest", "left_anti").withColumns(
        {"best": F.max("place").over(group), "group_size": F.count(F.lit(1)).over(group)}
    )
    return frequent.unionByName(others).select(
        "doc_id",
        F.bitwise_not("best.flipped").alias("keep_id"),
        "group_size",
        F.col("place").eqNullSafe(F.col("best")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns kept.

    Copies of the frequent texts go before the shuffle. Rows that repeat an id
    and a text leave one row.
    """
    size = F.char_length(F.coalesce(F.col(text), F.lit("")))
    tagged = documents.select(F.struct("*").alias("row"), digest(F.col(text)).alias("digest"), _place(F.col(doc_id), size).alias("place"))
    winners = store(frequent_winners(tagged.select("digest", "place")), "winners").select("digest", "best")
    left = tagged.join(F.broadcast(winners), "digest", "left").where("best is null or place <=> best")
    first = Window.partitionBy("digest").orderBy(F.col("place").desc())
    return left.withColumn("rank", F.row_number().over(first)).where("rank = 1").select("row.*")
