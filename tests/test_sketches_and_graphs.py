"""Approximate estimates stay within their bounds; graph algorithms match brute force."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from linetally.operators.graph import connected_components, weighted_pagerank
from linetally.plans import pairs, records, words


def test_approximate_queries_on_corpus(spark, sf001):
    exact_words = words.word_count(spark, sf001)
    distinct = exact_words.count()
    estimate = words.approx_distinct_words(spark, sf001).first().distinct_words
    assert abs(estimate - distinct) <= 0.05 * distinct
    total = exact_words.agg(F.sum("n")).first()[0]
    exact = {r.word: r.n for r in exact_words.collect()}
    hitters = {r.word: r.n_est for r in words.heavy_hitter_words(spark, sf001).collect()}
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= set(hitters)
    assert all(exact[w] >= 0.0009 * total and exact[w] - 1e-4 * total <= e <= exact[w] for w, e in hitters.items())
    exact_pairs = {(r.word1, r.word2): r.n for r in pairs.pair_count(spark, sf001).collect()}
    est_pairs = {(r.word1, r.word2): r.n_est for r in pairs.approx_pair_counts(spark, sf001).collect()}
    p_total = sum(exact_pairs.values())
    assert set(est_pairs) == set(exact_pairs)
    assert all(est_pairs[k] >= n for k, n in exact_pairs.items())
    assert sum(est_pairs[k] <= n + 1e-4 * p_total for k, n in exact_pairs.items()) >= 0.99 * len(exact_pairs)


def test_approximate_district_median_rank(spark, sf001):
    totals = sorted(r.voters for r in records.district_totals_of(spark, sf001).collect())
    d = len(totals)
    value = records.approx_district_median(spark, sf001).first().value
    ranks = [i + 1 for i, v in enumerate(totals) if v == value]
    target = -(-d // 2)
    assert any(abs(rk - target) <= -(-d // 100) for rk in ranks)


def test_components_match_union_find(spark):
    rng = random.Random(1)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r.node: (r.component, r.size) for r in got.collect()} == want


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(2)
    nodes = [f"w{i}" for i in range(40)]
    weights = defaultdict(int)
    for i in range(len(nodes)):
        weights[(nodes[i], nodes[(i + 1) % len(nodes)])] += 1
    for _ in range(120):
        a, b = rng.choice(nodes), rng.choice(nodes)
        weights[(a, b)] += rng.randint(1, 4)
    sym = defaultdict(int)
    for (a, b), w in weights.items():
        sym[(a, b)] += w
        if a != b:
            sym[(b, a)] += w
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in sym.items():
        m[idx[a], idx[b]] += w
    p = m / m.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * r @ p
    edges = spark.createDataFrame([(a, b, float(w)) for (a, b), w in sym.items()], "src string, dst string, w double")
    got = {row.node: row.rank for row in weighted_pagerank(edges).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[n] - r[idx[n]]) < 1e-9 for n in nodes)
