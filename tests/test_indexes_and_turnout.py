"""Word index, keywords, misprints, serial pairs and turnout on hand-worked lines."""

import math

from linetally.operators import records as r
from linetally.operators import words as w
from linetally.operators.dedup import first_delivery
from linetally.operators.tokens import whitespace_tokens
from linetally.plans.pairs import serial_pairs_job
from linetally.sources.tables import BOOK_LINES, read_table
from tests.helpers import T0, book_lines, poll_lines


def test_index_names_each_line_once(spark):
    rows = [
        (1, 1, "a", 1, "The cat, the CAT", T0),
        (2, 1, "a", 3, "cats' cat", T0),
        (3, 1, "a", 3, "cats' cat", T0),  # delivered again
        (4, 1, "b", 9, "-- cat", T0),
        (5, 2, "a", 1, "the", T0),
    ]
    got = {tuple(x)[:3]: tuple(x)[3:] for x in w.word_index(spark.createDataFrame(rows, BOOK_LINES)).collect()}
    assert got == {
        ("the", 1, "a"): ([1], 2),
        ("cat", 1, "a"): ([1, 3], 4),
        ("cats", 1, "a"): ([3], 2),
        ("cat", 1, "b"): ([9], 1),
        ("the", 2, "a"): ([1], 1),
    }


def test_index_counts_add_up_to_word_counts(spark, sf001):
    lines = read_table(spark, sf001, "book_lines")
    totals = w.word_index(lines).groupBy("word").agg({"n": "sum"})
    assert {tuple(x) for x in totals.collect()} == {tuple(x) for x in w.corpus_word_counts(lines, "spec").collect()}


def test_keywords_and_ties_at_the_cut(spark):
    lines = book_lines(spark, {1: "all b b d c a", 2: "all a", 3: "all", 4: ""})
    tokens = whitespace_tokens(lines, keys=("doc_id",))
    got = [tuple(x) for x in w.characteristic_words(tokens, k=2).orderBy("doc_id", "pos").collect()]
    # Of three books with words one has b, c and d, and two have a; c goes before d.
    assert got == [
        (1, "b", 2, round(2 * math.log(3), 6), 1),
        (1, "c", 1, round(math.log(3), 6), 2),
        (2, "a", 1, round(math.log(1.5), 6), 1),
    ]


def test_cutting_serials_into_other_files_changes_only_pairs_across(spark, scratch):
    text = ["a b", "", "c", "-- ,", "b a", "c"]
    cuts = {"one": "xxxxxx", "many": "abcdef", "interleaved": "babaab"}
    found = {}
    for name, files in cuts.items():
        rows = [(i, 5, f, 10 * i, line, T0) for i, (f, line) in enumerate(zip(files, text))]
        rows += [(9, 6, "other", 1, "a", T0)]
        spark.createDataFrame(rows, BOOK_LINES).write.parquet(f"{scratch}/{name}")
        report = serial_pairs_job(spark, [f"{scratch}/{name}"], f"{scratch}/{name}-report").orderBy("pos")
        found[name] = [tuple(x) for x in report.collect()]
    # The words are a b, c, b a, c; of the interleaved files, c to b and a to c change the file.
    for name, across in {"one": [0, 0, 0], "many": [0, 2, 1], "interleaved": [0, 1, 1]}.items():
        pairs = [("a", "b", 2), ("b", "c", 2), ("a", "c", 1)]
        assert found[name] == [(*pair, n, pos) for pos, (pair, n) in enumerate(zip(pairs, across), start=1)]


def test_turnout_reads_quoted_names_whole(spark):
    lines = poll_lines(
        spark,
        [
            "Code for district,Region,Station,Voters,Ballots issued,Ballots cast",
            '07,"North, Upper",701,100,90,80',
            ' 7,"a ""b, c"" d",702, 50 ,40, 20 ,note',
            "7,South,703,10,5",
            "7,South,704,10,5,x",
            '7,"never closed,705,10,5,6',
            "000,East,1,0,0,0",
            "9,West,2,99999999999999999999,1,1",
        ],
    )
    again = lines.unionByName(lines.selectExpr("line_id + 100 as line_id", "file_name", "line_no", "line", "reported_at", "received_at"))
    for table in (lines, first_delivery(again, ["file_name", "line_no", "line"])):
        got = {x.district: tuple(x)[1:] for x in r.district_turnout(table).collect()}
        assert got == {"7": (2, 150, 100, 100 / 150), "0": (1, 0, 0, None)}


def _slip(a, b):
    """Whether one insertion, removal, replacement or swap of neighbours turns ``a`` into ``b``."""
    cuts = [(b[:i], b[i:]) for i in range(len(b) + 1)]
    letters = set(a)
    forms = {x + y[1:] for x, y in cuts if y} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}
    forms |= {x + c + y[k:] for x, y in cuts for c in letters for k in (0, 1)}
    return a != b and a in forms


def test_misprints_match_a_comparison_of_all_words(spark):
    common = {"friend": 900, "friends": 500, "form": 800, "from": 800, "the": 5000, "élan": 300, "trial": 100}
    rare = ["freind", "frend", "friendd", "frienb", "fiends", "frmo", "fromm", "teh", "thee", "elan", "élna", "trail", "dirfen", "x" * 500]
    counts = {**common, **{word: i % 5 + 1 for i, word in enumerate(rare)}}
    want = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m >= 100 * n and _slip(word, other)]
        if len(word) >= 4 and near:
            want[word] = (n, min(near)[1], -min(near)[0])
    got = w.likely_misprints(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert {tuple(x)[0]: tuple(x)[1:] for x in got} == want and {"freind", "frmo", "thee", "élna"} <= set(want)
