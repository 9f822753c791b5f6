"""Word queries over the book corpus (``book_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import tokens as tok
from linetally.operators import words as w
from linetally.operators.dedup import first_delivery
from linetally.sinks.text import tab_line, write_single_file, write_table
from linetally.sources.tables import Reader, read_parquet, read_table
from linetally.sources.text import read_lines
from linetally.storage import fresh_path, materialize, store


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines")


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token table of the corpus: ``line_id, doc_id, line_no, pos, token``."""
    return tok.whitespace_tokens(_lines(spark, tables_dir))


def normalize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each whitespace token with its word under the word report's rule."""
    t = tok.whitespace_tokens(_lines(spark, tables_dir), keys=("line_id",))
    return tok.with_words(t, "word").select("line_id", "pos", "token", "word")


def normalize_words_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each whitespace token with a non-empty word under the written rule."""
    t = tok.whitespace_tokens(_lines(spark, tables_dir), keys=("line_id",))
    return tok.with_words(t, "spec").select("line_id", "pos", "token", "word")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n`` over the whole corpus, the empty word included."""
    return w.corpus_word_counts(_lines(spark, tables_dir), "word")


def words_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, word, pos`` ranked by n descending, then word."""
    return w.rank_words(word_count(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent non-empty words: ``word, n, pos``."""
    return w.top_words(word_count(spark, tables_dir), 100)


def word_count_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, word, n`` per book."""
    t = tok.whitespace_tokens(_lines(spark, tables_dir), keys=("doc_id",))
    return w.count_words(t, by=("doc_id",))


def word_count_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, word, n`` per catalogue language (trimmed, lower-cased; null is a group).

    Word counts are first taken per book, which is far smaller than the token
    table, and only then joined to the catalogue.
    """
    t = tok.whitespace_tokens(_lines(spark, tables_dir), keys=("doc_id",))
    per_book = w.count_words(t, by=("doc_id",))
    books = read_table(spark, tables_dir, "books").select(
        "doc_id", F.lower(F.trim("lang")).alias("lang")
    )
    joined = per_book.join(books, "doc_id", "left")
    return joined.groupBy("lang", "word").agg(F.sum("n").cast("bigint").alias("n"))


def book_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: lines, empty_lines, tokens, distinct words and the latest arrival."""
    lines = _lines(spark, tables_dir)
    per_line = lines.select(
        "doc_id",
        "line_id",
        "received_at",
        F.size(tok.whitespace_split("line")).alias("k"),
    )
    line_stats = per_line.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("k") == 0, 1).otherwise(0)).cast("bigint").alias("empty_lines"),
        F.sum("k").cast("bigint").alias("tokens"),
        F.max("received_at").alias("last_received_at"),
    )
    vocab = (
        w.count_words(tok.whitespace_tokens(lines, keys=("doc_id",)), by=("doc_id",))
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("words"))
    )
    return line_stats.join(vocab, "doc_id", "left").select(
        "doc_id",
        "lines",
        "empty_lines",
        "tokens",
        F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        "last_received_at",
    )


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, books, n``: the books containing each word, and its total occurrences."""
    t = tok.whitespace_tokens(_lines(spark, tables_dir), keys=("doc_id",))
    return w.word_document_frequency(t)


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, doc_id, file_name, line_nos, n``: every file and line in which each word occurs."""
    return w.word_index(_lines(spark, tables_dir))


def book_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, word, n, score, pos``: ten words for each book, frequent in it and rare in the others."""
    return w.characteristic_words(tok.whitespace_tokens(_lines(spark, tables_dir), keys=("doc_id",)), 10)


def misprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n, suggestion, suggestion_n``: likely misprints; lines delivered again count once."""
    lines = first_delivery(_lines(spark, tables_dir), ["doc_id", "line_no", "line"])
    return w.likely_misprints(store(w.corpus_word_counts(lines, "spec"), "word-counts"))


def normalize_fixed_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``token, fixed, rounds, n``: repeated normalization of each distinct token."""
    t = tok.whitespace_tokens(_lines(spark, tables_dir), keys=())
    return w.fixed_point_words(t, "word")


def count_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts stored as a typed Parquet table and read back for ranking."""
    path = fresh_path(spark, "word-counts")
    write_table(word_count(spark, tables_dir).select(F.col("word").cast("string"), F.col("n").cast("bigint")), path)
    return spark.read.parquet(path)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words (relative error about 1%)."""
    tokens = tok.whitespace_tokens(_lines(spark, tables_dir), keys=())
    words = tokens.select(tok.normalize_word("token", "word").alias("word"))
    return words.agg(F.approx_count_distinct("word", 0.01).cast("double").alias("distinct_words"))


def heavy_hitter_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens: ``word, n_est``.

    Counts come from the map-side-combined word count, so they are exact and
    within any error bound; only words at or above the share are kept.
    """
    counts = word_count(spark, tables_dir)
    total = counts.agg(F.sum("n").alias("t"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("n") >= F.col("t") * F.lit(share)).select(
        "word", F.col("n").alias("n_est")
    )


def sampled_word_frequencies(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """Word frequencies estimated from a Bernoulli sample of lines, scaled by 1/fraction.

    Returns ``word, n_sample, n_est``. The sample is drawn per line inside each
    task, so it costs one pass over the lines and no shuffle before counting.
    """
    sample = _lines(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = w.corpus_word_counts(sample, "word")
    return counts.select(
        "word",
        F.col("n").alias("n_sample"),
        F.round(F.col("n") / F.lit(fraction)).cast("bigint").alias("n_est"),
    )


# ---------------------------------------------------------------- reports


def write_word_report(ranked: DataFrame, out_path: str) -> None:
    """Write ``n<TAB>word`` lines in rank order as exactly one file."""
    write_single_file(ranked.select("pos", tab_line("n", "word").alias("line")), out_path, ["pos"])


def word_report_job(
    spark: SparkSession, in_paths: list[str], out_path: str, mode: str = "word", read: Reader = read_parquet
) -> DataFrame:
    """Rank the words of one or more ``book_lines`` inputs and write the one-file report.

    Returns the ranked table ``word, n, pos``.
    """
    from linetally.sources.tables import BOOK_LINES

    lines = read(spark, in_paths, BOOK_LINES)
    ranked = materialize(w.rank_words(w.corpus_word_counts(lines, mode)))
    write_word_report(ranked, out_path)
    return ranked.select("word", "n", "pos")


def word_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word report on ``book_lines``, written to a fresh folder; returns ``word, n, pos``."""
    from linetally.sources.tables import table_path

    out = fresh_path(spark, "word-report")
    return word_report_job(spark, [table_path(tables_dir, "book_lines")], out, "word")


def word_report_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word report under the written rule; returns ``word, n, pos``."""
    from linetally.sources.tables import table_path

    out = fresh_path(spark, "word-report-spec")
    return word_report_job(spark, [table_path(tables_dir, "book_lines")], out, "spec")


def single_file_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked word counts written as one file, read back as ``pos, line`` in file order."""
    out = fresh_path(spark, "ranked-words")
    write_word_report(words_by_frequency(spark, tables_dir), out)
    return read_lines(spark, out).select(F.col("line_no").alias("pos"), "line")
