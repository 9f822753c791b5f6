"""Queries without reference SQL, run on small tables with hand-worked results."""

import math

import pytest

from linetally.plans import merges, pairs, records, words
from linetally.sources.tables import STATES
from linetally.streaming import queries as streams
from tests.helpers import book_lines, poll_lines, tax_lines

BOOKS = {1: "The cat's hat\n\nthe HAT, singinglys", 2: "a cat\n  \n the dog", 3: ""}
TAXES = [
    "FIPS,STATE,zipcode,AGI_STUB,N1,MARS1",
    "1,AL,35004,1,1610.0000,2",
    "1,al,35005,1,10,2",
    "1,AL,35005,2,12345678.5,2",
    "1,CA,90001,1,0.00012,2",
    "1,CA,90001,6,3,2",
    "1,CA,90002,2,NA,2",
]
POLLS = ["Code for district,Region,Station,Voters", "7,X,701,55", "7,X,702,5", "12,Y,1,10", "9,Z,1,200"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    book_lines(spark, BOOKS).write.parquet(f"{folder}/book_lines.parquet")
    tax_lines(spark, TAXES).write.parquet(f"{folder}/tax_lines.parquet")
    poll_lines(spark, POLLS).write.parquet(f"{folder}/poll_lines.parquet")
    names = [(code, i, code, "x") for i, code in enumerate(("AL", "CA"))]
    spark.createDataFrame(names, STATES).write.parquet(f"{folder}/states.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_word_counts_stored_merged_and_streamed(spark, tables):
    counts = rows(words.word_count(spark, tables))
    assert sum(n for _, n in counts) == 10 and ("the", 3) in counts and ("hat", 2) in counts
    for query in (words.count_table_roundtrip, merges.word_counts_merge, streams.stream_word_counts):
        assert rows(query(spark, tables)) == counts
    hourly = streams.stream_hourly_word_counts(spark, tables).collect()
    assert sorted((r.word, r.n) for r in hourly) == counts
    assert len({r.window_start for r in hourly}) == 1


def test_repeated_normalization(spark, tables):
    found = {r.token: (r.fixed, r.rounds, r.n) for r in words.normalize_fixed_point(spark, tables).collect()}
    assert found["the"] == ("the", 0, 2) and found["The"] == ("the", 1, 1)
    assert found["HAT,"] == ("hat", 1, 1)
    # An s without an apostrophe is no ending, and it hides those before it.
    assert found["singinglys"][0] == "singinglys"


def test_book_statistics(spark, tables):
    stats = {r.doc_id: (r.lines, r.empty_lines, r.tokens, r.words) for r in words.book_token_stats(spark, tables).collect()}
    assert stats == {1: (3, 1, 6, 4), 2: (3, 1, 4, 4), 3: (1, 1, 0, 0)}


def test_sampled_frequencies_scale_to_the_corpus(spark, sf001):
    sampled = words.sampled_word_frequencies(spark, sf001, fraction=0.5).collect()
    exact = dict(rows(words.word_count(spark, sf001)))
    assert all(r.n_est == 2 * r.n_sample and r.n_sample <= exact[r.word] for r in sampled)
    assert abs(sum(r.n_est for r in sampled) / sum(exact.values()) - 1) < 0.5


def test_pair_association(spark, tables):
    found = {(r.word1, r.word2): (r.n, r.pmi) for r in pairs.pair_association(spark, tables).collect()}
    counts = dict(rows(words.word_report_spec(spark, tables).select("word", "n")))
    total = sum(counts.values())
    assert found["a", "cat"] == (1, pytest.approx(math.log(total / (counts["a"] * counts["cat"]))))
    assert found["hat", "the"][0] == 2 and all(a < b for a, b in found)


def test_tax_keys_quartiles_and_spellings(spark, tables):
    keys = {r.key: (r.value, r.text) for r in records.format_report_keys(spark, tables).collect()}
    assert keys == {
        "(AL,1)": (1620.0, "(AL,1)\t1620.0"),
        "(AL,2)": (12345678.5, "(AL,2)\t1.23456785E7"),
        "(CA,1)": (0.00012, "(CA,1)\t1.2E-4"),
        "(CA,6)": (3.0, "(CA,6)\t3.0"),
    }
    assert rows(records.state_case_variants(spark, tables)) == [("AL", "AL", 2), ("AL", "al", 1)]
    quartiles = {r.level: (r.q25, r.q50, r.q75) for r in records.approx_tax_quantiles(spark, tables).collect()}
    assert quartiles[1] == (0.00012, 10.0, 1610.0) and quartiles[6] == (3.0, 3.0, 3.0)


def test_states_with_like_mixes_share_a_cluster(spark, sf001):
    found = records.state_mix_clusters(spark, sf001).collect()
    shares = {r.state: [r[f"share_{v}"] for v in range(1, 7)] for r in found}
    assert all(sum(s) == pytest.approx(1) for s in shares.values()) and len(shares) == len(found)
    groups = {}
    for r in found:
        groups.setdefault(r.cluster, []).append(shares[r.state])
    centres = {c: [sum(x) / len(x) for x in zip(*members)] for c, members in groups.items()}
    assert 1 < len(groups) <= 4
    for r in found:  # every state is in the cluster with the nearest centre
        assert min(centres, key=lambda c: math.dist(centres[c], shares[r.state])) == r.cluster
