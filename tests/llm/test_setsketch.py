"""Groups of similar shingle sets against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from linetally.llm import setsketch


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def all_pairs(docs):
    """``{doc_id: (set size, smallest linked id)}`` from comparing every set with every other."""
    sets = {i: shingles(text) for i, text in docs if i is not None}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: edited copies in large groups, chains of small edits, copies, short and wordless texts."""
    rng = random.Random(11)

    def edited(words, n):
        words = list(words)
        for at in rng.sample(range(len(words)), n):
            words[at] = f"new{rng.randrange(10**6)}"
        return words

    bases = [[f"W{rng.randrange(500)}é" for _ in range(150)] for _ in range(6)]
    texts = [edited(bases[0], rng.randrange(4)) for _ in range(120)]
    texts += [edited(b, n) for b in bases[1:] for n in (0, 1, 2, 4, 6)]
    link = bases[5]
    for _ in range(8):
        link = edited(link, 2)
        texts.append(link)
    texts = ["\n ".join(t) for t in texts]
    texts += [texts[0].upper().replace("É", "é"), *texts[:20], "", None, " \t", "one two", "ONE  two", "a b c d e", "a b c d e f g h i j k", "a b c d e f g h i j k l"]
    texts.append(" ".join(f"v{rng.randrange(3000)}" for _ in range(30_000)))
    order = rng.sample(range(len(texts)), len(texts))
    return list(zip(order, texts))


@pytest.mark.parametrize("most", [None, 12])
def test_groups_match_all_pairs(spark, docs, monkeypatch, most):
    if most:  # every larger bucket and cluster is dealt into parts
        monkeypatch.setattr(setsketch, "MOST_SETS", most)
        monkeypatch.setattr(setsketch, "MOST_ELEMENTS", 150 * most)
    rows = [(i, text, 1, "x") for i, text in [*docs, docs[3], (None, docs[5][1])]]
    table = spark.createDataFrame(rows, "doc_id long, text string, size int, key string")
    got = setsketch.similar_groups(table).collect()
    want = all_pairs(docs)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == want
    assert [r.component_id for r in got if r.doc_id is None] == [want[docs[5][0]][1]]


def test_empty_table(spark):
    assert setsketch.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_likelihood_tells_similar_sketches():
    rng = np.random.default_rng(5)
    for overlap, likely in ((0.9, True), (0.85, True), (0.4, False)):
        for _ in range(20):
            own = rng.integers(0, 2**63, 2000).astype(np.uint64)
            other = own.copy()
            new = round(2000 * (1 - overlap) / (1 + overlap))
            other[:new] = rng.integers(0, 2**63, new)
            sketch = setsketch.registers(np.concatenate([own, other]), np.array([0, 2000, 4000]))
            at = np.array([0]), np.array([1])
            assert setsketch.may_be_similar(sketch, np.array([2000, 2000]), *at, 0.69)[0] == likely


def test_sets_do_not_depend_on_the_batch():
    texts = pa.array(["a b c d e f", None, "b c d e f"])
    elements, first = setsketch.shingle_sets(texts)
    assert first.tolist() == [0, 2, 2, 3] and elements[2] in elements[:2]
