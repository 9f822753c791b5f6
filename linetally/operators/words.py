"""Word counting and the tables derived from word counts.

Counting normalizes the vocabulary, not every occurrence: raw tokens are
counted first (aggregated map-side, so each task ships one row per distinct
token), the distinct tokens are normalized, and the counts are summed again by
word. The regular expressions then run once per distinct token instead of once
per token of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.text import normalize_word
from linetally.operators.ordering import add_position
from linetally.operators.tokens import whitespace_tokens


def count_words(
    tokens: DataFrame,
    mode: str = "word",
    by: tuple[str, ...] = (),
    token_col: str = "token",
) -> DataFrame:
    """Occurrences of each normalized word (per ``by`` group): ``*by, word, n``.

    The empty word is counted under the word and pair rules and dropped under ``spec``.
    """
    raw = tokens.groupBy(*by, token_col).agg(F.count(F.lit(1)).alias("n"))
    words = raw.select(*by, normalize_word(token_col, mode).alias("word"), "n")
    if mode == "spec":
        words = words.where(F.col("word") != "")
    return words.groupBy(*by, "word").agg(F.sum("n").cast("bigint").alias("n"))


def corpus_word_counts(lines: DataFrame, mode: str = "word") -> DataFrame:
    """Word counts of a table of lines: ``word, n``."""
    return count_words(whitespace_tokens(lines, keys=()), mode)


def rank_words(counts: DataFrame) -> DataFrame:
    """``n, word, pos`` with pos the 1-based place by n descending, then word ascending."""
    ranked = add_position(counts.select("n", "word"), [("n", False), ("word", True)])
    return ranked.select("n", "word", "pos")


def top_words(counts: DataFrame, k: int = 100, keep_empty: bool = False) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word: ``word, n, pos``.

    ``orderBy`` followed by ``limit`` plans a per-partition top-k and one small
    merge, so only k rows per task cross the network.
    """
    src = counts if keep_empty else counts.where(F.col("word") != "")
    top = src.orderBy(F.desc("n"), F.asc("word")).limit(k)
    return add_position(top, [("n", False), ("word", True)]).select("word", "n", "pos")


def word_document_frequency(tokens: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``word, books, n``: the number of documents containing each word and its occurrences."""
    per_doc = count_words(tokens, by=(doc_col,))
    return per_doc.groupBy("word").agg(
        F.count(F.lit(1)).alias("books"), F.sum("n").cast("bigint").alias("n")
    )


def word_index(lines: DataFrame) -> DataFrame:
    """``word, doc_id, file_name, line_nos, n``: where each word of the written rule occurs.

    ``line_nos`` is sorted and names each line once; ``n`` counts every occurrence.
    Lists are gathered by file, so a very common word is spread over as many
    tasks as there are files.
    """
    tokens = whitespace_tokens(lines, keys=("doc_id", "file_name", "line_no"))
    by_token = tokens.groupBy("doc_id", "file_name", "token").agg(
        F.collect_set("line_no").alias("line_nos"), F.count(F.lit(1)).alias("n")
    )
    words = by_token.withColumn("word", normalize_word("token", "spec")).where(F.col("word") != "")
    return words.groupBy("word", "doc_id", "file_name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("line_nos")))).alias("line_nos"),
        F.sum("n").cast("bigint").alias("n"),
    )


#: A misprint is at least so many times rarer than the word that was meant, and has so many characters or more.
RARER, LEAST_LETTERS = 100, 4


def likely_misprints(counts: DataFrame) -> DataFrame:
    """``word, n, suggestion, suggestion_n``: words one slip away from a far more common one, from stored ``word, n``.

    A slip inserts, drops or replaces one character or swaps two neighbours. Two
    such words are equal once each has lost at most one character, so only words
    that share a shortened form are compared.
    """

    def shortened(word: str) -> Column:
        length = F.char_length(word)
        drop = F.transform(
            F.sequence(F.lit(1), length),
            lambda i: F.concat(F.col(word).substr(F.lit(1), i - 1), F.col(word).substr(i + 1, length)),
        )
        return F.explode(F.array_distinct(F.concat(F.array(word), drop))).alias("form")

    common = counts.where((F.col("n") >= RARER) & (F.col("word") != ""))
    # Nothing is one slip away from a word that is longer than all common ones by two.
    longest = common.agg(F.max(F.char_length("word"))).first()[0] or 0
    rare = counts.where(F.char_length("word").between(LEAST_LETTERS, longest + 1))
    meant = common.select(F.col("word").alias("suggestion"), F.col("n").alias("suggestion_n"))
    pairs = rare.select("word", "n", shortened("word")).join(meant.select("*", shortened("suggestion")), "form")
    pairs = pairs.where(F.col("suggestion_n") >= F.col("n") * RARER).drop("form").distinct()
    a, b = F.split("word", ""), F.split("suggestion", "")
    unlike = F.filter(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x: ~x["a"].eqNullSafe(x["b"]))
    swapped = (
        (F.char_length("word") == F.char_length("suggestion"))
        & (F.size(unlike) == 2)
        & (F.get(unlike, 0)["a"] == F.get(unlike, 1)["b"])
        & (F.get(unlike, 0)["b"] == F.get(unlike, 1)["a"])
    )
    near = pairs.where((F.levenshtein("word", "suggestion") == 1) | swapped)
    best = near.groupBy("word", "n").agg(F.min(F.struct((-F.col("suggestion_n")).alias("n"), "suggestion")).alias("best"))
    return best.select("word", "n", "best.suggestion", (-F.col("best.n")).alias("suggestion_n"))


def characteristic_words(tokens: DataFrame, k: int = 10, doc_col: str = "doc_id") -> DataFrame:
    """``doc_id, word, n, score, pos``: the ``k`` words that set each document apart, best first.

    The score is the word's count in the document times the logarithm of all
    documents per document with the word, to 6 decimals; ties go by word. Words of
    every document score nothing and are left out.
    """
    counts = count_words(tokens, "spec", by=(doc_col,))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_with"))
    documents = counts.agg(F.count_distinct(doc_col).alias("_all"))
    rare = spread.join(F.broadcast(documents), F.col("_with") < F.col("_all"))
    scored = counts.join(rare, "word").withColumn("score", F.round(F.col("n") * F.log(F.col("_all") / F.col("_with")), 6))
    best = Window.partitionBy(doc_col).orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k)
    return ranked.select(doc_col, "word", "n", "score", F.col("pos").cast("bigint").alias("pos"))


def fixed_point_words(tokens: DataFrame, mode: str = "word", rounds_per_pass: int = 8) -> DataFrame:
    """Apply the normalization to each distinct token until it stops changing.

    Returns ``token, fixed, rounds, n``. Each application shortens the string or
    leaves it unchanged, so the loop ends. Rounds are unrolled ``rounds_per_pass``
    at a time; after each pass the vocabulary-sized state is checkpointed to the
    shared checkpoint folder and the loop stops once no token is still changing.
    """
    from linetally.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(tokens.sparkSession)
    state = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).select(
        "token", "n", F.col("token").alias("fixed"), F.lit(0).alias("rounds"),
        F.lit(False).alias("done"),
    )
    while True:
        for _ in range(rounds_per_pass):
            nxt = normalize_word("fixed", mode)
            same = F.col("done") | (nxt == F.col("fixed"))
            state = state.select(
                "token", "n",
                F.when(F.col("done"), F.col("fixed")).otherwise(nxt).alias("fixed"),
                F.when(same, F.col("rounds")).otherwise(F.col("rounds") + 1).alias("rounds"),
                same.alias("done"),
            )
        state = state.checkpoint(eager=True)
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("token", "fixed", F.col("rounds").cast("int").alias("rounds"), "n")
