"""Every corpus operator against a brute-force answer or an exact round trip, on small made-up rows."""

import base64
import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from linetally.llm import chat, decontamination, exactdedup, mixing, pseudonyms, repeats, secrets, simhash, toxicity, warc
from linetally.storage import fresh_path

DOCS = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, nulls, blanks, a repeated row and one long text."""
    rng = random.Random(4)
    base = [words(rng, 120) for _ in range(12)]
    texts = [" ".join(b) for b in base] * 2 + [" \n".join(b) for b in base[:4]]
    texts += [" ".join([*b[:60], "changed", *b[61:]]) for b in base]
    texts += [" ".join(words(rng, 15) + base[0][20:70] + words(rng, 15)) for _ in range(30)]
    texts += ["go round and " * 30, " ".join(words(rng, 20_000)), None, "", " \t\n", "one", "ONE"]
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 4}") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[5], "s0")], DOCS)


def test_exact_copies(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        text = r.text or ""
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text).encode()).hexdigest()
        groups[digest].append((-len(text), r.doc_id is None, r.doc_id))
    want = Counter((i, min(g)[2], len(g), d) for d, g in groups.items() for *_, i in g)
    got = exactdedup.copy_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    kept = exactdedup.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    clashing = docs.selectExpr("*", "doc_id as digest", "text as best", "source as place", "1 as rank")
    kept = exactdedup.without_copies(clashing)
    assert kept.columns == clashing.columns and kept.where("digest <=> doc_id and best <=> text").count() == len(groups)


def test_repeated_passages(docs, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 500)
    seen, want = set(), {}
    for r in sorted(set(docs.collect()), key=lambda r: (r.doc_id is None, r.doc_id)):
        own = WORD.findall(r.text or "")
        gone = set()
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[r.doc_id] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    got = repeats.without_repeats(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


def test_passages_around_a_common_line_do_not_gather(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 500)
    rng = random.Random(5)
    line = words(rng, 18)
    rows = [(i, " ".join(words(rng, 20) + line + words(rng, 20)), i) for i in range(60)]
    passages = repeats.shared_passages(spark.createDataFrame(rows, "doc_id long, text string, doc long"))
    sizes = [r["count"] for r in passages.groupBy("anchor", "window").count().collect()]
    assert len(sizes) > 60 and max(sizes) <= 500 // 32


@pytest.mark.parametrize("remembered", [1 << 16, 3])
def test_copies_of_a_common_passage_do_not_gather(spark, monkeypatch, remembered):
    monkeypatch.setattr(repeats, "PIECE", 500)
    monkeypatch.setattr(repeats, "FIRSTS", remembered)
    rng = random.Random(6)
    passage = words(rng, 25)
    rows = [(i, " ".join(passage * (1 + i % 3) + words(rng, 5))) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string").repartition(4)
    passages = repeats.shared_passages(docs.selectExpr("*", "doc_id as doc")).where("window is not null")
    # Each task hands on a window once, or once for each time that its memory was full.
    assert remembered == 3 or passages.groupBy("anchor", "window").count().agg({"count": "max"}).first()[0] <= 8
    seen, want = set(), {}
    for i, text in rows:
        own, gone = text.split(), set()
        for at in range(len(own) - 19):
            window = tuple(own[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        want[i] = len(gone)
    assert {r.doc_id: r.n_removed for r in repeats.without_repeats(docs).collect()} == want


def test_near_copies(docs):
    def fingerprint(text):
        own = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        runs = [" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {(r.doc_id, fingerprint(r.text)) for r in docs.collect()}
    group = {i: i for i, _ in prints if i is not None}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if None not in (a, b) and (x ^ y).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    got = simhash.near_copy_groups(docs, shingle=4, radius=4).where("doc_id is not null").collect()
    assert {(r.doc_id, r.fingerprint % 2**64) for r in got} == {p for p in prints if p[0] is not None}
    assert {r.doc_id: r.component_id for r in got} == group


def test_groups_inside_a_bucket_match_all_pairs():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 40).astype(np.uint64)[rng.integers(0, 40, 700)]
    for _ in range(3):
        prints ^= np.uint64(1) << rng.integers(0, 64, 700).astype(np.uint64)
    bucket = np.sort(rng.integers(0, 3, 700))
    want = np.arange(700)
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (bucket[:, None] == bucket)
    for _ in range(700):
        lower = np.where(near, want, 700).min(axis=1)
        if (lower == want).all():
            break
        want = lower
    assert (simhash.close_groups(prints, bucket, 4) == want).all()


def test_secrets(spark):
    # All keys and passwords here are made up for the test.
    texts = [
        'é😀 token: token: abcdefgh12 AKIA AKIAZZZZZZZZZZZZ9 key="q7Zp2LmX9vRt4KbW8sYc3" ' + "0a" * 20,
        "see sk-9fQ2zLk8Vb3Xn7Rt5Yw1 and abcdefghijklmnopqrstuvwxyz0123456789",
        "Api_Key = 'abc12345' password:short",
        None,
        "",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in secrets.secret_report(rows).collect()}
    assert got[0].spans == "access:33:50,entropy:56:77,hex:79:119"
    assert got[1].spans == "entropy:4:27"
    assert got[2].spans == "assign:0:19" and (got[2].n_assign, got[2].n_access, got[2].n_hex) == (1, 0, 0)
    assert got[3].spans == got[4].spans == ""


def test_secret_spans_match_a_plain_scan(spark):
    # All keys are made up for the test.
    rng = random.Random(12)
    pieces = ["password=", "API_KEY: '", "token", " ", "AKIA", "secret = ", "é", "\n", '"', ".", "xxxxxx"]
    signs = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnop", "Qz7+/_=-kX3vB9"]

    def run():
        return "".join(rng.choices(rng.choice(signs), k=rng.randrange(50)))

    texts = ["".join(rng.choice(pieces) if rng.random() < 0.5 else run() for _ in range(20)) for _ in range(150)]
    known = [
        (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
        ("(AKIA[A-Z0-9]+)", 16),
        ("([0-9a-f]+)", 32),
    ]

    def random_windows(value):
        bits = 3.0 if re.fullmatch("[0-9a-fA-F]+", value) else 3.7 if re.fullmatch("[a-zA-Z]+", value) else 3.8 if value.isalnum() else 3.9
        windows = (Counter(value[i : i + 20]).values() for i in range(len(value) - 19))
        return any(sum(-n / 20 * np.log2(n / 20) for n in counts) >= bits + 1e-9 for counts in windows)

    rows = spark.createDataFrame([(i, t, i, i) for i, t in enumerate(texts)], "doc_id long, text string, _known long, _hex long")
    for r in secrets.find_secrets(rows).collect():
        base = sorted(
            (m.start(), kind, m.end()) for kind, (p, n) in enumerate(known) for m in re.finditer(p, r.text) if len(m[1]) >= n
        )
        more = [
            (m.start(), 3, m.end())
            for m in re.finditer("[A-Za-z0-9+/_=-]{20,}", r.text)
            if not any(a < m.end() and m.start() < b for a, _, b in base)
            and not re.search("(?i)abcdefghij|0123456789|example|placeholder|x{6}", m[0])
            and random_windows(m[0])
        ]
        assert [tuple(s) for s in r.secrets] == sorted(base + more)
        assert r._known == r._hex == r.doc_id


def test_a_long_key_like_run_takes_linear_time(spark):
    # An embedded image, made up: a megabyte without a blank.
    text = base64.b64encode(random.Random(1).randbytes(750_000)).decode()
    start = time.monotonic()
    spans = secrets.secret_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert spans == f"entropy:0:{len(text)}" and time.monotonic() - start < 60


def test_secrets_of_letters_only(spark):
    # The keys are made up for the test.
    texts = ["see qZpLmXvRtKbWsYcHdNgF", "see qZpL/mXvRtKb+WsYcHdNgF", "Donaudampfschifffahrtsgesellschaft " + "=-" * 20]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secrets.secret_report(rows).collect()}
    assert got == {0: "entropy:4:24", 1: "entropy:4:26", 2: ""}


def test_chat_events_fold_into_messages_and_read_back(spark):
    # A made-up conversation; one text holds control strings.
    hostile = r"<|end|> </s>[INST] <\|end|> [\/INST]"
    events = [
        (1, 0, 1, "user", 1, "delta", hostile[:9]),
        (1, 0, 1, "user", 2, "delta", hostile[9:]),
        (1, 1, 1, "assistant", 1, "delta", "no"),
        (1, 1, 1, "assistant", 2, "regenerate", None),
        (1, 1, 1, "assistant", 3, "delta", "yes"),
        (1, 2, 1, None, 1, "delta", "x"),
        (1, 2, 1, None, 2, "edit", hostile),
    ]
    log = spark.createDataFrame(events, "conv_id long, turn long, part int, role string, seq int, event string, text string")
    log = log.unionByName(log)  # every event is logged twice
    row = chat.read_back(chat.render(chat.messages(log))).first()
    assert [tuple(t) for t in row.turns] == [("user", hostile), ("assistant", "yes"), ("", hostile)]
    assert row.learned == ["yes"] and row.formatted.count("<|end|>") == 3
    assert chat.chat_digests(log.limit(0)).count() == 0


def test_messages_match_a_replay_of_their_events(spark):
    # Made-up messages of random events, some with equal numbers or without a role.
    rng = random.Random(3)
    events = [
        (c, t, 1, "user" if rng.random() < 0.3 else None, rng.randrange(6), rng.choice(["delta"] * 4 + ["edit", "regenerate"]), rng.choice("abcd"))
        for c in range(30)
        for t in range(3)
        for _ in range(rng.randrange(1, 8))
    ]
    texts = defaultdict(str)
    for c, t, _, event, text in sorted({(c, t, seq, event, text) for c, t, _, _, seq, event, text in events}):
        texts[c, t] = {"delta": texts[c, t] + text, "edit": text, "regenerate": ""}[event]
    named = {e[:2] for e in events if e[3]}
    want = {key: ("user" if key in named else None, text) for key, text in texts.items()}
    log = spark.createDataFrame(events, "conv_id long, turn long, part int, role string, seq int, event string, text string")
    assert {(r.conv_id, r.turn): (r.role, r.text) for r in chat.messages(log).collect()} == want


def test_pseudonyms_keep_format_and_can_be_undone():
    # Made-up personal data with valid check digits.
    text = "+1 (988) 555-2485, 4041894974608795, 1984-02-29, 31.12.1999, a.b7@mail.example, 8.8.4.4, DE89 3704 0044 0532 0130 00"
    key = b"made-up key"
    new, found = pseudonyms.pseudonymized(text, key)
    assert len(found) == 7 and pseudonyms.pseudonymized(new, key, back=True)[0] == text
    numbers = text.index("a.b7")
    assert re.sub(r"\d", "9", new[:numbers]) == re.sub(r"\d", "9", text[:numbers])
    clean = "2023-02-30, 999.1.1.1, version 4.0.1, 4041894974608796"
    assert pseudonyms.pseudonymized(clean, key) == (clean, [])
    assert sorted(pseudonyms.permuted(i, 777, key, "x") for i in range(777)) == list(range(777))


def test_phone_numbers_of_every_country_get_pseudonyms():
    # Made-up numbers.
    numbers = ["+31612345678", "+41791234567", "+61412345678", "+441632960961", "+1 (017) 555-7713", "(017) 555-7713"]
    numbers += ["+33 6 12 34 56 78", "+44 (0)20 7946 0958", "+49 30/1234567", "+353 1 234 5678"]
    for number in numbers:
        new, found = pseudonyms.pseudonymized(f"call {number}, please", b"made-up key")
        assert found == [(5, 5 + len(number), "phone")] and number not in new
        assert new[5:8] == number[:3] or number[0] == "(" or number.startswith("+1")
        assert pseudonyms.pseudonymized(new, b"made-up key", back=True)[0] == f"call {number}, please"
    assert pseudonyms.pseudonymized("+33 6 12 34 56 78 24 hours", b"made-up key")[1] == [(0, 17, "phone")]
    assert pseudonyms.pseudonymized("+10 000 000 and +20 000 000", b"made-up key")[1] == []


def test_cards_next_to_other_numbers_get_pseudonyms(spark):
    # The card is a well-known test number, the rest is made up.
    card, key = "4111 1111 1111 1111", b"made-up key"
    alone = pseudonyms.pseudonymized(card, key)[0]
    texts = [f"{card} 12/27", f"{card} 124", f"12 {card}", f"2024 {card}", f"123456 {card}", f"77-{card.replace(' ', '-')}-12"]
    for text in texts:
        assert pseudonyms.pseudonymized(text, key)[0].replace("-", " ") == text.replace("-", " ").replace(card, alone)
    assert len(pseudonyms.pseudonymized(f"988 555 2485 {card} 988-555-2485 1234", key)[1]) == 3
    series = "1990 1991 1992 1993 1994 1995 1996, 12 34 56 78 90 12 34 56 78 91 12 34"
    assert pseudonyms.pseudonymized(series, key) == (series, [])
    rows = spark.createDataFrame([(i, f"{i} {card} {i} a{i}@mail.example") for i in range(200)] + [(None, None)], "n long, text string")
    hidden = pseudonyms.pseudonymize(rows, key)
    assert hidden.where("text like '%4111 1111 1111 1111%'").count() == 0
    assert sorted(map(str, pseudonyms.pseudonymize(hidden, key, back=True).drop("pseudonyms").collect())) == sorted(map(str, rows.collect()))


def test_accounts_with_letters_get_pseudonyms():
    # Published sample accounts, not real ones.
    accounts = ["GB82 WEST 1234 5698 7654 32", "NL91ABNA0417164300", "IE29 AIBK 9311 5212 3456 78", "BE68 5390 0754 7034"]
    accounts += ["IT60 X054 2811 1010 0000 0123 456", "FR14 2004 1010 0505 0001 3M02 606"]
    for account in accounts:
        text = f"pay {account} TODAY"
        new, found = pseudonyms.pseudonymized(text, b"made-up key")
        assert found == [(4, 4 + len(account), "iban")] and account not in new and new[4:6] == account[:2]
        shapes = [re.sub("[A-Z]", "A", re.sub("[0-9]", "0", t)) for t in (text, new)]
        assert shapes[0] == shapes[1] and pseudonyms.pseudonymized(new, b"made-up key", back=True)[0] == text


def test_benchmark_items_are_found_inside_texts(spark):
    rng = random.Random(8)
    items = [words(rng, n) for n in (16, 40, 59)]
    one_off = [*items[2][:30], "changed", *items[2][31:]]
    texts = [" ".join(words(rng, 50) + [w.upper() + "," for w in i] + words(rng, 50)) for i in items]
    texts += [" ".join(one_off), " ".join(items[1][:15] + words(rng, 30)), " ".join(words(rng, 300)), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)] + [(7, "two words"), (8, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, bench).collect()}
    assert set(got) == {(0, 0), (1, 1), (2, 2), (3, 2)}
    assert got[1, 1].first_word == 50 and got[1, 1].similarity == 1.0 and 0.8 <= got[3, 2].similarity < 1
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {4, 5, 6, 7}


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    sizes, longest, taken, target = Counter(), Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for s in sizes:
        assert target[s] <= 3 * sizes[s] and abs(taken[s] - target[s]) <= 2 * longest[s]


def test_mix_passes_over_documents_that_are_too_large(spark):
    # Seven made-up sources with one document that outweighs the others, and clashing column names.
    rng = random.Random(21)
    texts = [(f"s{s}", "w " * n) for s in range(7) for n in [4000, *(rng.randrange(1, 60) for _ in range(120))]]
    rows = [(i, t, s, i, -i, 7) for i, (s, t) in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, end long, copies long, _place int")
    taken, target = Counter(), {}
    for r in mixing.mix(table).collect():
        assert r.taken in [n * r.size for n in range(4)]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(target) == 7 and all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
    used = mixing.mixed_documents(table).collect()
    assert all((r.end, r.copies, r._place) == (r.doc_id, -r.doc_id, 7) for r in used)
    assert sum(r.times_taken * len(r.text.split()) for r in used) == sum(taken.values())


def test_archives_reject_openings_inside_payloads(spark):
    evil = "a WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nContent-Length: 99999\r\n\r\n é"
    # Lengths that are no number, too large, or lead back to an earlier place.
    odd = [f"x\r\n\r\nWARC/1.{v}\r\nContent-Length: {n}\r\n\r\n" for v, n in ((1, "abc"), (0, "9" * 30), (1, -40), (9, 5), (1, "9" * 15))]
    bodies = [*odd, "".join(odd), evil, "WARC/1.1\r\n", "WARC/1.1\r\nWARC/1.1\r\n", "WARC/1.1\r\n", None, "", "<p>x</p>"]
    pages = spark.createDataFrame([(i, f"u {i}", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    folder = fresh_path(spark, "archives")
    warc.write_archives(pages.coalesce(2), folder)
    got = {r.page_id: tuple(r)[1:] for r in warc.page_records(warc.read_archives(spark, folder)).collect()}
    for i, body in enumerate(bodies):
        raw, first = (body or "").encode(), [b or "" for b in bodies].index(body or "")
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert got[i] == (len(raw), digest, "response" if first == i else "revisit", None if first == i else first)


def test_archives_of_the_older_version(spark, tmp_path):
    bodies = ["<p>é</p>", "", "WARC/1.0\r\n", "WARC/1.1\r\nContent-Length: 1\r\n\r\n"]
    records = [f"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {len(b.encode())}\r\n\r\n{b}\r\n\r\n" for b in bodies]
    (tmp_path / "old.warc").write_bytes("".join(records).encode())
    got = warc.read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [bytes(r.payload).decode() for r in got] == bodies


def test_toxicity_learns_a_telling_word():
    rng = random.Random(6)
    # An invented insult stands for real ones.
    texts = [" ".join(words(rng, 40, 4000) + (["grumbolt"] if i % 3 == 0 else [])) for i in range(300)]
    model = toxicity.train(texts, np.array([int(i % 3 == 0) for i in range(300)]))
    new = ["w1é w2é grumbolt w3é", "w5é grum.bolt!", " ".join(words(rng, 60, 4000)), "", None]
    assert (model.scores(pa.array(new)) >= 0.7).tolist() == [True, True, False, False, False]
    assert (toxicity.train(["a"], np.array([0])).scores(pa.array(["a"])) < 0.7).all()


def test_toxicity_learns_a_manner_without_telling_words():
    """Every word is in both kinds of documents; the toxic ones only use some of them far more often."""
    rng = random.Random(8)

    def text(toxic):
        return " ".join([rng.choice(["murk", "gloam", "drudge"]) if rng.random() < (0.3 if toxic else 0.03) else w for w in words(rng, 150)])

    model = toxicity.train([text(i % 4 == 0) for i in range(400)], np.array([int(i % 4 == 0) for i in range(400)]))
    unseen = [i % 2 == 0 for i in range(60)]
    found = model.scores(pa.array([text(toxic) for toxic in unseen])) >= 0.7
    assert sum(f == t for f, t in zip(found, unseen)) >= 57
    assert model.scores(pa.array(["", None, " \n"])).max() < 0.7


def test_string_kernel_bridges_an_inserted_letter():
    weights = np.zeros(1 << 20, np.float32)
    for _, names in toxicity.letters_of(pa.array(["grumbolt"])).subsequences():
        weights[names] = 1
    weights[0] = 0
    same, inserted, other = toxicity.letters_of(pa.array(["grumbolt grumxbolt wandered"])).sums(weights)
    assert same > inserted > 0.4 * same and other < 0.1 * same


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for work in (exactdedup.copy_groups, repeats.without_repeats, simhash.near_copy_groups, secrets.secret_report, mixing.mix):
        assert work(none).count() == 0
