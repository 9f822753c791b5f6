r"""Web archives (WARC) written and read as Spark tables.

Writing makes one record per page. Of pages with equal payloads the one with the
smallest id is stored as a ``response``; the others are ``revisit`` records that
refer to it and carry no payload.

Reading splits files at the words that open a record, wherever they stand, also
inside a payload. Each place is a candidate that names its successor: its own
offset plus header, declared length and closing blank line. Only the chain that
starts at the beginning of a file is real. Candidates that follow one another
without a gap form a run; pointer jumping over runs, twice as far each round,
finds those that the chain enters. What is left are false openings, and their
text returns to the payload that holds them. Archives may be plain or compressed,
of version 1.0 or 1.1.

A null payload is written as an empty one. Pages of a null id are responses whose
id reads back as null. An empty folder gives no records. A record that its file
cuts short has the payload that is there. One without a usable length ends the chain
of its file: what follows counts as part of it, and its payload is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.tables import to_all_if_small
from linetally.storage import store

#: What opens a record of every known version, and how such a record goes on.
OPENING = "WARC/1."
VERSION = "^[01]\r\n"
CLOSING = "\r\n\r\n"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as archives write it: 20 bytes are four groups of eight digits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(digits.substr(1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), _HEX32, _BASE32)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page into compressed archives, one file per task."""
    rows = pages.select(
        F.col(page_id).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("body"),
    ).withColumn("digest", payload_digest(F.col("body").cast("binary")))
    repeated = store(
        rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    joined = rows.join(to_all_if_small(repeated), "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    stored = F.when(revisit, "").otherwise(F.col("body"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    record = F.concat(
        F.lit(f"{OPENING}1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "id", F.lit(">"))), F.lit("")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("X-Payload-Length", F.octet_length("body")),
        F.when(revisit, field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">")))).otherwise(""),
        field("Content-Length", F.octet_length(stored)),
        F.lit("\r\n"),
        stored,
    )
    # Every record ends with a blank line, which is what the writer puts between rows.
    joined.select(record).write.option("lineSep", CLOSING).option("compression", "gzip").text(folder)


def _header(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def _declared(head: Column) -> Column:
    """The payload's length by its header; null where there is none that could be true."""
    value = _header(head, "Content-Length")
    return F.when(value.rlike("^[0-9]{1,15}[ \\t]*$") & head.rlike(VERSION), F.trim(value, F.lit(" \t")).cast("long"))


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The text after each opening: ``file, offset, head, size, length, text``; ``size`` is what the header declares.

    Offsets are added up over lengths alone, so no task has to hold the payloads of a file.
    """
    lines = spark.read.option("lineSep", OPENING).text(folder)
    parts = store(
        lines.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("nth"),
            F.substring_index("value", CLOSING, 1).alias("head"),
            (F.octet_length("value") + len(OPENING)).cast("long").alias("length"),
            F.col("value").alias("text"),
        ),
        "pieces",
    )
    # Offsets add up inside each block of a file, and the blocks before it come on top.
    blocks = parts.groupBy("file", "block").agg(F.sum("length").alias("total"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = store(blocks.select("file", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")), "blocks")
    above = Window.partitionBy("file", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    inside = parts.select("file", "block", "nth", F.coalesce(F.sum("length").over(above), F.lit(0)).alias("inside"))
    offsets = store(
        inside.join(to_all_if_small(bases), ["file", "block"])
        .select("file", "nth", (F.col("base") + F.col("inside") - len(OPENING)).alias("offset"))
        .where("offset >= 0"),  # before the first opening there is nothing
        "offsets",
    )
    size = F.octet_length("head") + 2 * len(CLOSING) + len(OPENING) + _declared(F.col("head"))
    return parts.join(to_all_if_small(offsets), ["file", "nth"]).select(
        "file", "offset", "head", size.alias("size"), "length", "text"
    )


def false_openings(candidates: DataFrame) -> DataFrame:
    """``file, offset, owner`` of candidates (``file, offset, next``) off the chain from offset 0; ``owner`` holds them."""
    order = Window.partitionBy("file").orderBy("offset")
    gap = (~F.lag("next").over(order).eqNullSafe(F.col("offset"))).cast("long")
    runs = store(candidates.withColumn("gap", gap).withColumn("run", F.sum("gap").over(order)).drop("gap"), "runs")
    ends = runs.groupBy("file", "run").agg(F.max_by("next", "offset").alias("offset"))
    jumps = store(
        ends.join(runs.select("file", "offset", F.col("run").alias("to")), ["file", "offset"]).select(
            "file", "run", "to", F.col("offset").alias("entry")
        ),
        "jumps",
    )
    reached = runs.where("offset = 0").select("file", "run", F.col("offset").alias("entry"))
    while not jumps.isEmpty():
        onward = reached.join(jumps.withColumnRenamed("entry", "at"), ["file", "run"])
        reached = store(
            reached.unionByName(onward.select("file", F.col("to").alias("run"), F.col("at").alias("entry"))), "reached"
        )
        then = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("next_to"), F.col("entry").alias("next_entry"))
        jumps = store(
            jumps.join(then, ["file", "to"]).select(
                "file", "run", F.col("next_to").alias("to"), F.col("next_entry").alias("entry")
            ),
            "jumps",
        )
    real = F.coalesce(F.col("offset") >= F.col("entry"), F.lit(False))
    marked = runs.join(reached, ["file", "run"], "left").withColumn("real", real)
    owner = F.last(F.when(F.col("real"), F.col("offset")), ignorenulls=True).over(order)
    return marked.withColumn("owner", owner).where("not real").select("file", "offset", "owner")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``file, offset, head, payload`` (binary) of every real record under ``folder``."""
    pieces = _pieces(spark, folder)
    links = pieces.select("file", "offset", (F.col("offset") + F.col("size")).alias("next"))
    false = store(false_openings(links), "false-openings")
    placed = pieces.join(to_all_if_small(false), ["file", "offset"], "left")
    # A real record that ends where the next opening stands is complete as it is.
    whole = F.col("owner").isNull() & F.coalesce(F.col("size") == F.col("length"), F.lit(False))
    torn = (
        placed.where(~whole)
        .groupBy("file", F.coalesce("owner", "offset").alias("offset"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col("offset").alias("at"), "text", "head"))).alias("parts"))
        .select(
            "file",
            "offset",
            F.element_at("parts", 1)["head"].alias("head"),
            F.array_join(F.transform("parts", lambda p: p["text"]), OPENING).alias("text"),
        )
    )
    records = placed.where(whole).select("file", "offset", "head", "text").unionByName(torn)
    length = F.least(F.coalesce(_declared(F.col("head")), F.lit(0)), F.lit(2**31 - 1)).cast("int")
    return records.select(
        "file",
        "offset",
        "head",
        F.substring(F.col("text").cast("binary"), F.octet_length("head") + len(CLOSING) + 1, length).alias("payload"),
    )


def page_records(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of records read back.

    Length and digest of a response come from its payload, those of a revisit from its header.
    """

    def page(name: str) -> Column:
        return F.regexp_extract(_header(F.col("head"), name), "<urn:page:(-?[0-9]+)>", 1)

    kind = _header(F.col("head"), "WARC-Type")
    response = kind == "response"
    return records.select(
        page("WARC-Record-ID").try_cast("long").alias("page_id"),
        F.when(response, F.octet_length("payload").cast("long"))
        .otherwise(_header(F.col("head"), "X-Payload-Length").cast("long"))
        .alias("payload_bytes"),
        F.when(response, payload_digest(F.col("payload")))
        .otherwise(F.substring_index(_header(F.col("head"), "WARC-Payload-Digest"), ":", -1))
        .alias("payload_digest"),
        kind.alias("record_type"),
        page("WARC-Refers-To").try_cast("long").alias("refers_to"),
    )
