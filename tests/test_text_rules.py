"""Tokenizer and normalization rules, case by case."""

import pytest
from pyspark.sql import functions as F

from linetally.functions.text import normalize_word, space_split, whitespace_split
from linetally.operators.words import corpus_word_counts, rank_words
from tests.helpers import book_lines

# token, word rule, pair rule, written rule ("" is the empty word)
CASES = [
    ("Cat", "cat", "cat", "cat"),
    ("cat.", "cat.", "cat.", "cat."),
    ("quickly,", "quick", "quick", "quick"),
    ("note:", "note", "note", "note"),
    ("Tom's", "tom", "tom", "tom"),
    ("boys'", "boys", "boys", "boys"),
    ("king", "k", "k", "k"),
    ("red", "r", "r", "r"),
    ("witnessed", "wit", "wit", "wit"),
    ("exceedingly", "exceed", "exceed", "exceed"),
    ("willingness", "willing", "willing", "willing"),
    ("Running", "runn", "runn", "runn"),
    ("RUNNING", "running", "running", "runn"),
    ("ed", "", "", ""),
    ("--", "", "", ""),
    ("well-", "well-", "well-", "well"),
    ("what?!", "what", "what", "what"),
    ("what!?", "what!", "what!", "what!"),
    ("end;,", "end", "end;", "end"),
    ("end;;", "end", "end;", "end"),
    ("(hello)", "(hell", "(hell", "hello"),
    ("'tis", "'ti", "'ti", "tis"),
    ("_word_", "_wor", "_wor", "word"),
    ('"Yes,"', '"yes,', '"yes,', 'yes,"'),
    ("(", "", "", ""),
    ("Été,", "été", "été", "été"),
    ("(😀", "(", "(", "😀"),
    ("ΟΔΟΣ", "οδος", "οδος", "οδος"),
]


@pytest.fixture(scope="module")
def normalized(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    rows = df.select(
        "t",
        normalize_word("t", "word").alias("w"),
        normalize_word("t", "pair").alias("p"),
        normalize_word("t", "spec").alias("s"),
    ).collect()
    return {r.t: (r.w, r.p, r.s) for r in rows}


@pytest.mark.parametrize("token,word,pair,spec", CASES)
def test_normalization(normalized, token, word, pair, spec):
    assert normalized[token] == (word, pair, spec)


def test_unknown_mode_rejected():
    with pytest.raises(ValueError):
        normalize_word("t", "other")


def test_tokenizers(spark):
    lines = ["a b", "a b c\r", "  a\tb  ", "", "   ", "a\u00a0b c\r", "x\fy\nz", " lead", "trail  "]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select("line", whitespace_split("line").alias("w"), space_split("line").alias("s")).collect()
    res = {r.line: (r.w, r.s) for r in got}
    assert res["a b"] == (["a", "b"], ["a", "b"])
    assert res["  a\tb  "] == (["a", "b"], ["", "a\tb"])
    assert res[""] == ([], [""])
    assert res["   "] == ([], [])
    assert res["a\u00a0b c\r"] == (["a\u00a0b", "c"], ["a\u00a0b", "c"])
    assert res["a b c\r"] == (["a", "b", "c"], ["a", "b", "c"])
    assert res["x\fy\nz"] == (["x", "y", "z"], ["x\fy\nz"])
    assert res[" lead"] == (["lead"], ["", "lead"])
    assert res["trail  "] == (["trail"], ["trail"])


def test_word_report_order(spark):
    lines = book_lines(spark, {1: "The cat, the CAT;\nthe king -- ed"})
    ranked = rank_words(corpus_word_counts(lines, "word")).orderBy("pos").collect()
    assert [(r.n, r.word, r.pos) for r in ranked] == [(3, "the", 1), (2, "", 2), (2, "cat", 3), (1, "k", 4)]
    spec = corpus_word_counts(lines, "spec").where(F.col("word") == "").count()
    assert spec == 0


def test_word_counts_add_up_to_tokens(spark, sf001):
    from linetally.operators.tokens import whitespace_tokens
    from linetally.sources.tables import read_table

    lines = read_table(spark, sf001, "book_lines")
    total = corpus_word_counts(lines).agg(F.sum("n")).first()[0]
    assert total == whitespace_tokens(lines).count()
