"""Pair queries over the book corpus (``book_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import pairs as p
from linetally.operators import tokens as tok
from linetally.operators.graph import connected_components, weighted_pagerank
from linetally.operators.ordering import add_position
from linetally.operators.words import corpus_word_counts
from linetally.sinks.text import tab_line, write_lines
from linetally.sources.tables import BOOK_LINES, read_parquet, read_table, table_path
from linetally.sources.text import read_lines
from linetally.storage import fresh_path, materialize, store


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_lines")


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-separated tokens per line, empty tokens included."""
    return tok.line_tokens(_lines(spark, tables_dir))


def normalize_pair_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line token with its word under the pair report's rule."""
    t = tok.line_tokens(_lines(spark, tables_dir), keys=("line_id",))
    return tok.with_words(t, "pair").select("line_id", "pos", "token", "word")


def line_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words inside each line: ``line_id, pos, prev, word``."""
    return p.line_pairs(_lines(spark, tables_dir))


def cross_line_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last word of a line with the first word of the next line: ``doc_id, line_no, prev, word``."""
    return p.cross_line_pairs(_lines(spark, tables_dir)).select("doc_id", "line_no", "prev", "word")


def empty_pair_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate pairs that the pair report counts: ``kind, doc_id, line_no, prev, word``."""
    return p.kept_pairs(_lines(spark, tables_dir))


def canonical_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pairs with the smaller word first: ``doc_id, line_no, word1, word2``."""
    return p.canonical_pairs(p.kept_pairs(_lines(spark, tables_dir)))


def pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word1, word2, n`` under the pair report's rules."""
    return p.count_line_rule_pairs(_lines(spark, tables_dir))


def pair_counts_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, word1, word2, n``: the pair counts of each book by itself."""
    return p.count_line_rule_pairs(_lines(spark, tables_dir), by=("doc_id",))


def pairs_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, word1, word2, pos`` ranked by n descending, then the words."""
    return p.rank_pairs(pair_count(spark, tables_dir))


def top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent pairs: ``word1, word2, n, pos``."""
    return p.top_pairs(pair_count(spark, tables_dir), 100)


def spec_pair_counts(lines: DataFrame) -> DataFrame:
    """``word1, word2, n`` under the written rule, books not linked."""
    return p.count_pairs(p.spec_ordered_pairs(lines))


def linked_pair_counts(lines: DataFrame) -> DataFrame:
    """``word1, word2, n`` under the written rule with the whole corpus as one sequence."""
    return p.count_pairs(p.spec_ordered_pairs(lines, doc_cols=(), order_cols=("doc_id", "line_no", "line_id")))


def cross_split_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs across the file seams of each book: ``doc_id, file_name, word1, word2``."""
    return p.spec_seams(_lines(spark, tables_dir))


def next_word_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, next_word, n, prob``: how often each word follows each other word, per book.

    The per-word totals are a second aggregation joined back on the word, so a
    frequent word with many followers is spread by the join rather than held
    in one window partition.
    """
    ordered = p.spec_ordered_pairs(_lines(spark, tables_dir))
    counts = ordered.groupBy(F.col("prev").alias("word"), F.col("word").alias("next_word")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("word").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "word").select(
        "word", "next_word", "n", (F.col("n") / F.col("_total")).alias("prob")
    )


def pair_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word1, word2, n, pmi`` for pairs of different words under the written rule."""
    lines = _lines(spark, tables_dir)
    pairs = spec_pair_counts(lines).where(F.col("word1") != F.col("word2"))
    words = corpus_word_counts(lines, "spec")
    total = words.agg(F.sum("n").cast("double").alias("W"))
    c1 = words.select(F.col("word").alias("word1"), F.col("n").alias("c1"))
    c2 = words.select(F.col("word").alias("word2"), F.col("n").alias("c2"))
    scored = pairs.join(c1, "word1").join(c2, "word2").crossJoin(F.broadcast(total))
    return scored.select(
        "word1",
        "word2",
        "n",
        F.log(F.col("n") * F.col("W") / (F.col("c1").cast("double") * F.col("c2"))).alias("pmi"),
    )


def approx_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word1, word2, n_est`` for every pair: exact counts, as an estimate would need them first."""
    return pair_count(spark, tables_dir).select("word1", "word2", F.col("n").alias("n_est"))


# ---------------------------------------------------------------- reports


def write_pair_report(ranked: DataFrame, out_path: str) -> None:
    """Write ``n<TAB>(word1,word2)`` lines, range-partitioned by rank so part files follow pos order."""
    key = F.format_string("(%s,%s)", "word1", "word2")
    ordered = ranked.repartitionByRange("pos").sortWithinPartitions("pos")
    write_lines(ordered.select(tab_line("n", key).alias("line")), out_path)


def pair_report_job(
    spark: SparkSession, in_paths: list[str], out_path: str, rule: str = "line"
) -> DataFrame:
    """Count, rank and write the pairs of one or more ``book_lines`` inputs.

    ``rule`` is ``line`` (the pair report), ``spec`` (the written rule, books
    not linked) or ``linked`` (the written rule over the corpus as one text).
    Returns ``word1, word2, n, pos``.
    """
    lines = read_parquet(spark, in_paths, BOOK_LINES)
    counts = {
        "line": p.count_line_rule_pairs,
        "spec": spec_pair_counts,
        "linked": linked_pair_counts,
    }[rule](lines)
    ranked = materialize(p.rank_pairs(counts))
    write_pair_report(ranked, out_path)
    return ranked.select("word1", "word2", "n", "pos")


def _pair_report(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    out = fresh_path(spark, f"pair-report-{rule}")
    return pair_report_job(spark, [table_path(tables_dir, "book_lines")], out, rule)


def pair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair report on ``book_lines``, written to a fresh folder."""
    return _pair_report(spark, tables_dir, "line")


def pair_report_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair report under the written rule, written to a fresh folder."""
    return _pair_report(spark, tables_dir, "spec")


def pair_report_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair report over the corpus read as one text, written to a fresh folder."""
    return _pair_report(spark, tables_dir, "linked")


def serial_pairs_job(spark: SparkSession, in_paths: list[str], out_path: str) -> DataFrame:
    """Count, rank and write the pairs of serials whose text lies in many small files.

    Words follow one another by line number, whatever files hold the lines. Returns
    ``word1, word2, n, n_across, pos``; ``n_across`` counts the pairs whose words lie
    in different files, which a count file by file would miss.
    """
    pairs = p.spec_ordered_pairs(read_parquet(spark, in_paths, BOOK_LINES), piece="file_name")
    counts = pairs.groupBy(*p.canonical(F.col("prev"), F.col("word"))).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("across").alias("n_across")
    )
    ranked = materialize(p.in_rank_order(counts))
    write_pair_report(ranked, out_path)
    return ranked.select("word1", "word2", "n", "n_across", "pos")


def serial_pair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair report of ``serial_lines``, written to a fresh folder."""
    return serial_pairs_job(spark, [table_path(tables_dir, "serial_lines")], fresh_path(spark, "serial-pairs"))


def pair_report_from_files(spark: SparkSession, paths: list[str], out_path: str) -> DataFrame:
    """The pair report straight on raw text files, one document per file.

    Line order comes from the files themselves, so the counts do not depend on
    how the reader splits the files. Returns ``word1, word2, n, pos``.
    """
    lines = read_lines(spark, paths).withColumn("line_id", F.lit(0).cast("bigint"))
    counts = p.count_line_rule_pairs(lines, doc_cols=("path",), order_cols=("line_no", "line_id"))
    ranked = materialize(p.rank_pairs(counts))
    write_pair_report(ranked, out_path)
    return ranked.select("word1", "word2", "n", "pos")


def _pair_graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored ``word, node`` and ``src, dst, w`` of the written-rule pair graph.

    Nodes are the places of the words in order, so the steps of a graph algorithm
    move numbers only, and the smallest node is the smallest word.
    """
    names = corpus_word_counts(lines, "spec").select("word")
    nodes = store(add_position(names, [("word", True)], "node"), "graph-nodes")
    first = nodes.select(F.col("word").alias("word1"), F.col("node").alias("src"))
    second = nodes.select(F.col("word").alias("word2"), F.col("node").alias("dst"))
    edges = spec_pair_counts(lines).join(first, "word1").join(second, "word2")
    return nodes, store(edges.select("src", "dst", F.col("n").alias("w")), "graph-edges")


def pair_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, component, size``: connected components of the written-rule pair graph."""
    nodes, edges = _pair_graph(_lines(spark, tables_dir))
    found = connected_components(nodes, edges).join(nodes, "node")
    names = nodes.select(F.col("node").alias("component"), F.col("word").alias("smallest"))
    return found.join(names, "component").select("word", F.col("smallest").alias("component"), "size")


def pair_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, rank``: weighted PageRank (damping 0.85) on the written-rule pair graph."""
    nodes, edges = _pair_graph(_lines(spark, tables_dir))
    backward = edges.where("src <> dst").select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")
    return weighted_pagerank(edges.unionByName(backward)).join(nodes, "node").select("word", "rank")
