"""Pair rules: in-line pairs, pairs across line ends and file seams, and their counts."""

import pytest
from pyspark.sql import functions as F

from linetally.operators import pairs as p
from linetally.plans.pairs import linked_pair_counts, spec_pair_counts
from linetally.sources.tables import BOOK_LINES
from tests.helpers import T0, book_lines

# text, counts under the pair report's rule, counts under the written rule (None: the same)
CASES = [
    ("a cat a rat a bat", {("a", "bat"): 1, ("a", "cat"): 2, ("a", "rat"): 2}, None),
    ("a cat\na rat", {("a", "cat"): 2, ("a", "rat"): 1}, None),
    ("a cat\r\na rat", {("a", "cat"): 2, ("a", "rat"): 1}, None),
    ("a cat\n\na rat", {("a", "cat"): 1, ("a", "rat"): 1}, {("a", "cat"): 2, ("a", "rat"): 1}),
    ("a cat\n a rat", {("a", "cat"): 1, ("a", "rat"): 1}, {("a", "cat"): 2, ("a", "rat"): 1}),
    ("a b\n  \nc d", {("a", "b"): 1, ("c", "d"): 1}, {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 1}),
    ("a cat \nrat", {("a", "cat"): 1, ("cat", "rat"): 1}, None),
    ("cat ed dog", {("", "cat"): 1}, {("cat", "dog"): 1}),
    ("cat ed\ndog", {("", "cat"): 1}, {("cat", "dog"): 1}),
    ("cat\ned dog", {}, {("cat", "dog"): 1}),
    ("a\tb c", {("a\tb", "c"): 1}, {("a", "b"): 1, ("b", "c"): 1}),
    ("go go go", {("go", "go"): 2}, None),
    ("a  cat \r\n rat", {("a", "cat"): 1}, {("a", "cat"): 1, ("cat", "rat"): 1}),
    (" a b\nc   d e", {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 1, ("d", "e"): 1}, None),
    ("solo", {}, None),
    ("", {}, None),
]


def _counts(df):
    return {(r.word1, r.word2): r.n for r in df.collect()}


@pytest.mark.parametrize("text,line_rule,spec_rule", CASES)
def test_pair_rules(spark, text, line_rule, spec_rule):
    lines = book_lines(spark, {1: text})
    assert _counts(p.count_line_rule_pairs(lines)) == line_rule
    kept = p.canonical_pairs(p.kept_pairs(lines))
    stepwise = kept.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("n"))
    assert _counts(stepwise) == line_rule
    assert _counts(spec_pair_counts(lines)) == (line_rule if spec_rule is None else spec_rule)


def test_only_distinct_pairs_are_normalized(spark, capsys):
    p.count_line_rule_pairs(book_lines(spark, {1: "a cat\na rat"})).explain()
    before_the_first_count = capsys.readouterr().out.split("partial_count(1)", 1)[1]
    assert "(?:ness)?" not in before_the_first_count  # the pattern of the endings


@pytest.mark.parametrize("most", [1, 2, 100])
def test_pairs_with_and_without_numbered_tokens_add_up(spark, monkeypatch, most):
    monkeypatch.setattr(p, "NUMBERED_TOKENS", most)
    # "cat," and "Cat" are the word "cat", whichever of the tokens have numbers
    lines = book_lines(spark, {1: "cat a cat\ncat, a Cat\nCat ed cat\ned a, cat,"})
    assert _counts(p.count_line_rule_pairs(lines)) == {("a", "cat"): 5, ("cat", "cat"): 2, ("", "cat"): 1}


def test_top_pair_sums_numbered_and_other_tokens(spark, monkeypatch):
    monkeypatch.setattr(p, "NUMBERED_TOKENS", 1)  # "b" alone, not "b,"
    lines = book_lines(spark, {1: "b a b\nb, a"})
    assert [tuple(r) for r in p.top_pairs(p.count_line_rule_pairs(lines), 1).collect()] == [("a", "b", 3, 1)]


def test_common_pairs_are_counted_as_numbers(spark, capsys):
    p.count_line_rule_pairs(book_lines(spark, {1: "a cat\na rat"})).explain()
    before_the_first_count = capsys.readouterr().out.split("partial_count(1)", 1)[1]
    assert "least(a#" in before_the_first_count  # the smaller of the two numbers


def test_token_codes_keep_the_place_of_every_token(spark):
    numbered = spark.createDataFrame([("a", 1), ("cat", 2), ("Cat", 2)], "token string, code int")
    rows = spark.createDataFrame([(0, ["Cat", "x", "", "a", "cat"]), (1, []), (2, ["a"])], "id int, words array<string>")
    found = rows.select("id", p.token_codes(numbered)("words").alias("codes")).orderBy("id")
    assert [r.codes for r in found.collect()] == [[2, None, None, 1, 2], [], [1]]


def test_tokens_are_looked_up_by_line_not_by_pair(spark, capsys):
    p.count_line_rule_pairs(book_lines(spark, {1: "a cat\na rat"})).explain()
    before_the_first_count = capsys.readouterr().out.split("partial_count(1)", 1)[1]
    assert "LeftOuter" not in before_the_first_count  # a join that adds the number of each pair's tokens


def test_linked_chunks(spark):
    lines = book_lines(spark, {1: "a cat", 2: "", 3: "a rat"})
    assert _counts(linked_pair_counts(lines)) == {("a", "cat"): 2, ("a", "rat"): 1}
    assert _counts(spec_pair_counts(lines)) == {("a", "cat"): 1, ("a", "rat"): 1}


def test_redelivered_line_pairs_with_its_copy(spark):
    rows = [(1, 1, "f", 1, "a b", T0), (2, 1, "f", 2, "c d", T0), (3, 1, "f", 2, "c d", T0)]
    lines = spark.createDataFrame(rows, BOOK_LINES)
    # b-c across lines 1 and 2, d-c across the two copies of line 2, c-d inside each copy
    assert _counts(p.count_line_rule_pairs(lines)) == {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 3}


def test_counts_do_not_depend_on_partitioning_or_ranges(spark, sf001):
    from linetally.sources.tables import read_table

    lines = read_table(spark, sf001, "book_lines")
    base = sorted(_counts(p.count_line_rule_pairs(lines)).items())
    spec_base = sorted(_counts(spec_pair_counts(lines)).items())
    linked_base = sorted(_counts(linked_pair_counts(lines)).items())
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "97"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():  # many small ranges: many neighbours lie in different ones
            spark.conf.set(name, value)
        shuffled = lines.repartition(13, "line_id")
        assert sorted(_counts(p.count_line_rule_pairs(shuffled)).items()) == base
        assert sorted(_counts(spec_pair_counts(shuffled)).items()) == spec_base
        assert sorted(_counts(linked_pair_counts(shuffled)).items()) == linked_base
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_spec_pair_laws(spark, sf001):
    from linetally.operators.words import corpus_word_counts
    from linetally.sources.tables import read_table

    lines = read_table(spark, sf001, "book_lines")
    pairs_total = spec_pair_counts(lines).agg(F.sum("n")).first()[0]
    words_total = corpus_word_counts(lines, "spec").agg(F.sum("n")).first()[0]
    books = p.spec_line_words(lines, ["doc_id"]).where(F.size("words") > 0).select("doc_id").distinct().count()
    assert pairs_total == words_total - books
    assert linked_pair_counts(lines).agg(F.sum("n")).first()[0] == words_total - 1


def test_seams_complete_the_pairs(spark):
    rows = [
        (1, 1, "f1", 1, "a b", T0),
        (2, 1, "f1", 2, "c", T0),
        (3, 1, "f2", 3, "", T0),
        (4, 1, "f3", 4, "d e", T0),
        (5, 2, "g1", 1, "x", T0),
    ]
    lines = spark.createDataFrame(rows, BOOK_LINES)
    seams = {(r.doc_id, r.file_name, r.word1, r.word2) for r in p.spec_seams(lines).collect()}
    assert seams == {(1, "f3", "c", "d")}
