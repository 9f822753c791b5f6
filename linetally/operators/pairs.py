"""Adjacent word pairs: in-line neighbours, pairs across line ends and file seams, counts.

Pairs come in two flavours.

*Line rule* (the pair report): tokens are split at runs of spaces, words use
the pair normalization, and the empty word stays in place. Inside a line a pair
counts when its earlier word is non-empty; across a line end it counts when
both lines have tokens and both words are non-empty, so blank, indented and
space-only lines break the chain.

*Written rule* (``spec``): tokens are split at ASCII whitespace, words use the
written normalization, empty words are dropped, and every two consecutive words
of a book form a pair, whatever lines or files lie between them.

A pair is unordered: the smaller word by UTF-8 bytes comes first. The pair
across a line end needs the previous line of the same book. Where all pairs are
listed, lines are put in order first, and split into words and normalized only then,
once. Where the line rule only counts them, the line ends alone are put in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.text import normalize_word, space_split, space_split_ends, whitespace_split
from linetally.operators.ordering import add_position, in_order, previous_in_order, with_previous
from linetally.storage import store

LINE_ORDER = ("line_no", "line_id")


def neighbours(rows: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """``keep, pos, prev, word``: neighbouring elements of the array ``words``, ``pos`` being the later one's index.

    Each element is looked up in its array, so no array of pairs is built. The outer
    generator keeps Spark from testing the array's size first, which would split a line twice.
    """
    found = rows.select(*keep, "words", F.posexplode_outer("words").alias("pos", "word")).where("pos > 0")
    kept = [name for name in found.columns if name not in ("words", "pos", "word")]
    return found.select(*kept, "pos", F.get(F.col("words"), F.col("pos") - 1).alias("prev"), "word")


def canonical(a: Column, b: Column) -> list[Column]:
    """``word1, word2``: the two words with the smaller first."""
    return [F.least(a, b).alias("word1"), F.greatest(a, b).alias("word2")]


def _normalize_all(arr: Column, mode: str) -> Column:
    return F.transform(arr, lambda t: normalize_word(t, mode))


def in_sequence(
    lines: DataFrame, words: Column, doc_cols: Sequence[str], order_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Lines in order with their ``words``, the ``first`` and ``last`` of them (null without any) and ``keep``."""
    keys = [*doc_cols, *order_cols]
    columns = list(dict.fromkeys([*doc_cols, *keep]))

    def split(rows: DataFrame) -> DataFrame:
        own = rows.select(*columns, "_part", "_row", words.alias("words"))
        last = F.try_element_at(F.col("words"), F.lit(-1))
        return own.select("*", F.get(F.col("words"), 0).alias("first"), last.alias("last"))

    rows = lines.select(*dict.fromkeys([*keys, *keep, "line"]))
    return in_order(rows, [(name, True) for name in keys], "sequence", split)


# ---------------------------------------------------------------- line rule


def line_words(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` plus ``words``: the pair-normalized space tokens of each line."""
    return lines.select(*keys, _normalize_all(space_split("line"), "pair").alias("words"))


def line_pairs(lines: DataFrame) -> DataFrame:
    """Every neighbouring word pair inside each line: ``line_id, pos, prev, word``, unfiltered."""
    return neighbours(line_words(lines, ["line_id"]), ["line_id"])


def across_lines(sequence: DataFrame, doc_cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep, prev, word``: the last word of each line with the first of the next, when both lines have words."""
    ends = sequence.select(*dict.fromkeys([*doc_cols, *keep]), "_part", "_row", "first", "last")
    chained = with_previous(ends, doc_cols, F.col("last"), "prev")
    return chained.where("prev is not null and first is not null").select(*keep, "prev", F.col("first").alias("word"))


def cross_line_pairs(
    lines: DataFrame, doc_cols: Sequence[str] = ("doc_id",), order_cols: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Last word of each line with the first word of the next line of the same document.

    Only lines that have tokens, and whose previous line has tokens, give a row:
    ``*doc_cols, *order_cols, prev, word``; either word may be empty.
    """
    keep = [*doc_cols, *order_cols]
    words = _normalize_all(space_split("line"), "pair")
    return across_lines(in_sequence(lines, words, doc_cols, order_cols, keep), doc_cols, keep)


def kept_pairs(lines: DataFrame) -> DataFrame:
    """Candidate pairs that the pair report counts: ``kind, doc_id, line_no, prev, word``.

    An in-line pair is kept when its earlier word is non-empty; a pair across a
    line end when both words are non-empty.
    """
    keep = ["doc_id", "line_no"]
    sequence = in_sequence(lines, _normalize_all(space_split("line"), "pair"), ["doc_id"], LINE_ORDER, keep)
    inline = neighbours(sequence, [F.lit("line").alias("kind"), *keep]).drop("pos").where(F.col("prev") != "")
    cross = across_lines(sequence, ["doc_id"], keep).where((F.col("prev") != "") & (F.col("word") != ""))
    return inline.unionByName(
        cross.select(F.lit("cross").alias("kind"), "doc_id", "line_no", "prev", "word")
    )


def canonical_pairs(kept: DataFrame) -> DataFrame:
    """``doc_id, line_no, word1, word2`` for each kept pair, smaller word first."""
    return kept.select("doc_id", "line_no", *canonical(F.col("prev"), F.col("word")))


def _as_text(prev: Column, word: Column) -> Column:
    """A raw pair as one text, with one space inside a line and two across a line end, as tokens hold none."""
    return F.concat(prev, F.when(F.col("inline"), " ").otherwise("  "), word)


def _is_possible(prev: Column, word: Column) -> Column:
    """Whether the tokens of a raw pair do not rule it out: an empty token stays an empty word."""
    return (prev != "") & (F.col("inline") | (word != ""))


def _normalized(found: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``*keep, word1, word2, n`` of counted raw pairs ``pair``; ``n`` is null where the pair does not count."""
    tokens = found.select(
        *keep,
        F.contains("pair", F.lit("  ")).alias("across"),
        F.substring_index("pair", " ", 1).alias("prev"),
        F.substring_index("pair", " ", -1).alias("word"),
        "n",
    )
    normal = tokens.select(*keep, "across", normalize_word("prev", "pair").alias("a"), normalize_word("word", "pair").alias("b"), "n")
    dropped = (F.col("a") == "") | (F.col("across") & (F.col("b") == ""))
    # A filter on the words alone would move below the first count and normalize every occurrence.
    return normal.select(*keep, *canonical(F.col("a"), F.col("b")), F.when(dropped, None).otherwise(F.col("n")).alias("n"))


def _summed(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return rows.groupBy(*by, "word1", "word2").agg(F.sum("n").cast("bigint").alias("n")).where("n is not null")


def count_raw_pairs(raw: DataFrame, by: Sequence[str] = (), n: Column | None = None) -> DataFrame:
    """``*by, word1, word2, n`` under the line rule from raw token pairs ``inline, *by, prev, word``.

    ``n`` is what a group of equal raw pairs counts, by default its rows.

    Raw pairs are counted first (map-side partial aggregation), so the normalization
    runs once per distinct raw pair, and the counts are summed again after the words
    are canonicalized.
    """
    prev, word = F.col("prev"), F.col("word")
    found = raw.where(_is_possible(prev, word)).groupBy(*by, _as_text(prev, word).alias("pair")).agg((F.count(F.lit(1)) if n is None else n).alias("n"))
    return _summed(_normalized(found, by), by)


#: At most so many tokens get a number; they are held by the driver, each executor and each of its Python workers.
NUMBERED_TOKENS = 200_000


def number_tokens(ends: DataFrame) -> DataFrame:
    """Stored ``token, word, code, named`` of the commonest tokens in ``first`` and ``last``; codes follow the order of the words.

    ``named`` holds for one token of each word. Tokens with an empty word are left out.
    """
    tokens = ends.select(F.explode(F.array("first", "last")).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    common = tokens.where("token is not null").orderBy(F.desc("n"), "token").limit(NUMBERED_TOKENS)
    words = common.select("token", normalize_word("token", "pair").alias("word")).where(F.col("word") != "")
    in_word_order = Window.orderBy("word")
    named = ~F.lag("word").over(in_word_order).eqNullSafe(F.col("word"))
    return store(words.select("*", F.dense_rank().over(in_word_order).alias("code"), named.alias("named")), "numbered-tokens")


def token_codes(numbered: DataFrame) -> Callable[[str], Column]:
    """A function of a column of token arrays that gives the code of each token, null for those not in ``numbered``."""
    known = numbered.select("token", "code").toArrow()
    shared = numbered.sparkSession.sparkContext.broadcast([column.combine_chunks() for column in known.columns])

    def look_up(tokens: pa.Array) -> pa.Array:
        names, codes = shared.value
        places = pc.index_in(tokens.values, value_set=names)
        return pa.ListArray.from_arrays(tokens.offsets, codes.take(places))

    return F.arrow_udf(look_up, "array<int>")


def count_numbered_pairs(runs: DataFrame, numbered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, word1, word2, n`` under the line rule from ``inline, *by, words``, arrays of raw tokens that follow one another.

    The same counts as :func:`count_raw_pairs` gives, faster for tokens in ``numbered``:
    each array is looked up once, and a pair of such tokens is counted as two numbers,
    which already stand for its canonical words. Any other pair is counted as a raw text.
    """
    coded = runs.select("inline", *by, "words", token_codes(numbered)("words").alias("known"))
    spread = coded.select("*", F.posexplode_outer("known").alias("pos", "a")).where("pos < size(known) - 1")
    pairs = spread.withColumn("b", F.get("known", F.col("pos") + 1))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    prev, word = F.get("words", F.col("pos")), F.get("words", F.col("pos") + 1)
    possible = pairs.where(both | _is_possible(prev, word))
    keys = [F.when(both, _as_number(F.least("a", "b"), F.greatest("a", "b"))).alias("codes"), F.when(~both, _as_text(prev, word)).alias("pair")]
    found = possible.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("n"))
    return _sum_numbered(_normalized(found, [*by, "codes"]), numbered, by)


def _as_number(code1: Column, code2: Column) -> Column:
    """Two codes as one number, the first in its upper half."""
    return F.shiftleft(code1.cast("bigint"), 32).bitwiseOR(code2.cast("bigint"))


def _sum_numbered(rows: DataFrame, numbered: DataFrame, by: Sequence[str]) -> DataFrame:
    """``*by, word1, word2, n`` summed from rows that name their words by the number ``codes`` or by ``word1, word2``.

    Two words that have codes are turned into their number first, so that few texts are moved.
    """
    words = numbered.where("named").select("code", "word")
    for side in ("1", "2"):
        own = words.select(F.col("word").alias(f"word{side}"), F.col("code").alias(f"code{side}"))
        rows = rows.join(F.broadcast(own), f"word{side}", "left")
    codes = F.coalesce("codes", _as_number(F.col("code1"), F.col("code2")))
    texts = [F.when(codes.isNull(), F.col(name)).alias(name) for name in ("word1", "word2")]
    sums = _summed(rows.select(*by, codes.alias("codes"), *texts, "n"), [*by, "codes"])
    halves = {"code1": F.shiftright("codes", 32), "code2": F.col("codes").bitwiseAND(F.lit((1 << 32) - 1))}
    sums = sums.withColumns({name: half.cast("int") for name, half in halves.items()})
    for side in ("1", "2"):
        own = words.select(F.col("code").alias(f"code{side}"), F.col("word").alias(f"known{side}"))
        sums = sums.join(F.broadcast(own), f"code{side}", "left")
    return sums.select(*by, *(F.coalesce(f"known{side}", f"word{side}").alias(f"word{side}") for side in ("1", "2")), "n")


def raw_inline_pairs(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``inline, *by, prev, word``: the raw token pairs inside each line, for :func:`count_raw_pairs`."""
    words = lines.select(*by, space_split("line").alias("words"))
    return neighbours(words, [F.lit(True).alias("inline"), *by]).drop("pos")


def count_line_rule_pairs(
    lines: DataFrame,
    doc_cols: Sequence[str] = ("doc_id",),
    order_cols: Sequence[str] = LINE_ORDER,
    by: Sequence[str] = (),
) -> DataFrame:
    """``*by, word1, word2, n`` under the line rule; ``by`` is among ``doc_cols``.

    Pairs inside lines need no order, so only the first and last token of each line are sorted.
    """
    keys = list(dict.fromkeys([*doc_cols, *order_cols]))
    ends = in_order(lines.select(*keys, *space_split_ends("line")), [(name, True) for name in keys], "line-ends")
    inline = lines.select(F.lit(True).alias("inline"), *by, space_split("line").alias("words"))
    cross = across_lines(ends, doc_cols, by).select(F.lit(False).alias("inline"), *by, F.array("prev", "word").alias("words"))
    return count_numbered_pairs(inline.unionByName(cross), number_tokens(ends), by)


# ---------------------------------------------------------------- written rule


def spec_line_words(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` plus ``words``: the non-empty spec words of each line, in order."""
    words = F.filter(_normalize_all(whitespace_split("line"), "spec"), lambda w: w != "")
    return lines.select(*keys, words.alias("words"))


def spec_ordered_pairs(
    lines: DataFrame,
    doc_cols: Sequence[str] = ("doc_id",),
    order_cols: Sequence[str] = LINE_ORDER,
    piece: str | None = None,
) -> DataFrame:
    """Ordered pairs ``prev, word, across`` of consecutive spec words of each document.

    Lines without words are skipped before pairing, so chains bridge them. With
    no ``doc_cols`` the whole table is one sequence in ``order_cols`` order.
    ``across`` tells whether the two words lie in lines with another value of
    ``piece``, such as the name of their file.
    """
    words = F.filter(_normalize_all(whitespace_split("line"), "spec"), lambda w: w != "")
    sequence = in_sequence(lines, words, doc_cols, order_cols, [piece] if piece else []).where("last is not null")
    inline = neighbours(sequence).select("prev", "word", F.lit(False).alias("across"))
    own = F.col(piece) if piece else F.lit(None)
    ends = sequence.select(*dict.fromkeys([*doc_cols, *([piece] if piece else [])]), "_part", "_row", "first", "last")
    chained = with_previous(ends, doc_cols, F.struct("last", own.alias("piece")), "before").where("before is not null")
    cross = chained.select(
        F.col("before.last").alias("prev"), F.col("first").alias("word"), (~own.eqNullSafe(F.col("before.piece"))).alias("across")
    )
    return inline.unionByName(cross)


def count_pairs(pairs: DataFrame) -> DataFrame:
    """``word1, word2, n`` from a table of ordered ``prev, word`` pairs."""
    return pairs.select(*canonical(F.col("prev"), F.col("word"))).groupBy("word1", "word2").agg(
        F.count(F.lit(1)).alias("n")
    )


def spec_seams(lines: DataFrame) -> DataFrame:
    """Pairs across file seams of each book: ``doc_id, file_name, word1, word2``.

    A chunk is one file of a book; chunks are ordered by their smallest line
    number. Each chunk with words pairs its first word with the last word of
    the nearest earlier chunk that has words.
    """
    words = spec_line_words(lines, ["doc_id", "file_name", "line_no", "line_id"])
    order = F.struct("line_no", "line_id")
    start = lines.groupBy("doc_id", "file_name").agg(F.min("line_no").alias("start"))
    with_words = words.where(F.size("words") > 0)
    ends = with_words.groupBy("doc_id", "file_name").agg(
        F.min_by(F.get(F.col("words"), 0), order).alias("head"),
        F.max_by(F.try_element_at(F.col("words"), F.lit(-1)), order).alias("tail"),
    )
    chunks = ends.join(start, ["doc_id", "file_name"])
    chained = previous_in_order(chunks, ["doc_id"], ["start", "file_name"], F.col("tail"), "before")
    return chained.where(F.col("before").isNotNull()).select(
        "doc_id", "file_name", *canonical(F.col("before"), F.col("head"))
    )


# ---------------------------------------------------------------- ranking


def in_rank_order(counts: DataFrame) -> DataFrame:
    """Add ``pos``: the place of each pair by n descending, then word1, word2 ascending."""
    return add_position(counts, [("n", False), ("word1", True), ("word2", True)])


def rank_pairs(counts: DataFrame) -> DataFrame:
    """``n, word1, word2, pos`` by n descending, then word1, word2 ascending."""
    return in_rank_order(counts.select("n", "word1", "word2"))


def top_pairs(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent pairs, ties broken by the words: ``word1, word2, n, pos``."""
    top = counts.orderBy(F.desc("n"), "word1", "word2").limit(k)
    return in_rank_order(top).select("word1", "word2", "n", "pos")
