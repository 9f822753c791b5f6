r"""Secrets in texts: known key formats, and strings too random to be words.

Known formats, each found leftmost and non-overlapping over the whole text:
assignments (``password=...``), access key ids and long lower-case hex strings.
Besides them, every run of key-like characters is a candidate. A window slides
over it, and the counts of the characters inside change by one step in and one
step out, which keeps the Shannon entropy of the window up to date. A candidate
is reported when one of its windows is more random than its character class
allows, unless it matches the allow-list or a known format already covers it.

Null and empty texts have no spans. Positions count code points, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Order of the kinds where two spans start together.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"(AKIA[A-Z0-9]+)"
HEX = r"([0-9a-f]{32,})"
LEAST = {"assign": 8, "access": 16, "hex": 32}


@dataclass(frozen=True)
class EntropyRule:
    """Bits per character that a window must pass, by the smallest class that holds the candidate."""

    window: int = 20
    hex_bits: float = 3.0
    alphanumeric_bits: float = 3.8
    base64_bits: float = 3.9
    #: Not secrets, though they look random: alphabets and counters written out, placeholders, UUIDs.
    allowed: tuple[str, ...] = (
        r"(?i)abcdefghij|0123456789|example|placeholder|x{6}",
        r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    )
    #: Long words stay below 3.6; nineteen in twenty random keys of 20 letters in both cases lie above this.
    letter_bits: float = 3.7


_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def _found(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Start, end and value of every match: what stands between two matches gives the distance."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else matches
    steps = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value"))
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans")
    )

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.char_length(x["gap"])
        end = begin + F.char_length(F.coalesce(x["match"], F.lit("")))
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The last gap has no match after it.
    found = F.filter(F.aggregate(steps, start, step, lambda s: s["spans"]), lambda s: s["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(start["spans"])


def window_entropy(value: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row."""

    def weight(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    # Each step knows the character that comes in and the one that drops out, 0 at first.
    letters = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_ALPHABET), c))
    steps = F.arrays_zip(letters.alias("new"), F.concat(F.array_repeat(F.lit(0), window), letters).alias("old"))

    def step(state: Column, x: Column) -> Column:
        # state: how often each character is in the window, and the sum of count * log2(count).
        new, old = x["new"], x["old"]
        more, fewer = F.get(state["counts"], new), F.get(state["counts"], old)
        counts = F.transform(
            state["counts"], lambda c, i: F.when(i == new, c + 1).otherwise(c) - F.when(i == old, 1).otherwise(0)
        )
        change = weight(more + 1) - weight(more) + F.when(old > 0, weight(fewer - 1) - weight(fewer)).otherwise(0)
        total = state["sum"] + F.when(new == old, 0.0).otherwise(change)
        full = state["seen"] >= window - 1
        return F.struct(
            counts.alias("counts"),
            total.alias("sum"),
            F.when(full, F.least(total, state["least"])).otherwise(state["least"]).alias("least"),
            (state["seen"] + 1).alias("seen"),
        )

    begin = F.struct(
        F.array_repeat(F.lit(0), len(_ALPHABET) + 1).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(float("inf")).alias("least"),
        F.lit(0).alias("seen"),
    )
    full = F.log2(F.lit(float(window)))
    # The longer half of the steps has no character left to come in.
    return F.aggregate(F.slice(steps, F.lit(1), F.char_length(value)), begin, step, lambda s: full - s["least"] / window)


def find_secrets(documents: DataFrame, text: str = "text", rule: EntropyRule = EntropyRule()) -> DataFrame:
    """``documents`` with ``secrets``: an array of ``start, kind, end``, in order of start and kind.

    ``kind`` is a position in ``KINDS``. All columns stay; one named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = documents.select(
        F.struct("*").alias("_row"),
        _found(body, ASSIGN, 1).alias("_assign"),
        _found(body, ACCESS).alias("_access"),
        _found(body, HEX).alias("_hex"),
        # Rules made of signs alone are never random enough.
        _found(body, rf"((?<![A-Za-z0-9+/_=-])(?=[+/_=-]*[A-Za-z0-9])[A-Za-z0-9+/_=-]{{{rule.window},}})").alias("_entropy"),
    )

    def kept(kind: str) -> Column:
        long_enough = F.filter(f"_{kind}", lambda s: F.char_length(s["value"]) >= LEAST[kind])
        return F.transform(
            long_enough,
            lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")),
        )

    known = known.withColumn("_known", F.concat(*[kept(k) for k in KINDS[:3]]))

    def random_enough(s: Column) -> Column:
        value = s["value"]
        bits = (
            F.when(value.rlike("^[0-9a-fA-F]+$"), rule.hex_bits)
            .when(value.rlike("^[a-zA-Z]+$"), rule.letter_bits)
            .when(value.rlike("^[0-9a-zA-Z]+$"), rule.alphanumeric_bits)
            .otherwise(rule.base64_bits)
        )
        return window_entropy(value, rule.window) >= bits

    def news(s: Column) -> Column:
        covered = F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return ~covered & ~s["value"].rlike("|".join(f"(?:{x})" for x in rule.allowed))

    added = F.transform(
        F.filter(F.filter("_entropy", news), random_enough),
        lambda s: F.struct(s["start"].alias("start"), F.lit(3).alias("kind"), s["end"].alias("end")),
    )
    found = known.select("_row", F.array_sort(F.concat("_known", added)).alias("secrets"))
    return found.select(*[F.col("_row")[c].alias(c) for c in documents.columns if c != "secrets"], "secrets")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind"] + 1), s["start"], s["end"])), ","
    )


def secret_report(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: counts of the known formats, a digest of their spans, and all spans as text."""
    found = find_secrets(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))

    def number(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(span_text(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )
