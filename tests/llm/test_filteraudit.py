"""Filter interactions against a replay of every order, document by document."""

import re
from itertools import permutations

from linetally.llm import filteraudit


def replay(docs, labels):
    """What each step removes when every order is applied one filter after the other."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    failed = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": first[text] < i,
        }
        failed.append((lang or "", {f for f, fail in fails.items() if fail}, i in good, i in toxic))
    rows, shares = {}, {}
    for part in {p for p, *_ in failed}:
        own = [d for d in failed if d[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, start=1):
                gone = [d for d in left if f in d[1]]
                earlier = sum(f in d[1] for d in own) - len(gone)
                left = [d for d in left if f not in d[1]]
                alone = sum(d[1] == {f} for d in own)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), earlier, alone, sum(d[2] for d in gone), sum(d[3] for d in gone)
                )
                shares[part, f] = shares.get((part, f), 0) + len(gone)
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_every_order_step_by_step(spark):
    long = " ".join(f"word{i}" for i in range(120))
    texts = [long, long, long + " #", "again " * 130, "again " * 130, "LOUD " * 120, "LOUD & CLEAR", "", None, " \t\n", "é" * 9]
    docs = [(i, t, ("en", None, "", "de")[i % 4]) for i, t in enumerate(texts * 3)]
    docs += [docs[2], (0, long, "fr")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 30, 2)] + [(3, None, 1), (3, 1, None), (900, 1, 1)]
    got = filteraudit.audit(
        spark.createDataFrame(docs, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == replay(docs, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, failed int, digest int")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filteraudit.audit(docs, labels).count() == 0
    one = spark.createDataFrame([(None, None, None, 1, 1)], docs.schema)
    assert filteraudit.audit(one, labels).where("filter_order = 'ABCDE' and step = 1").first()[3:] == (0, 1, 0, 1, 0, 0, 120)
