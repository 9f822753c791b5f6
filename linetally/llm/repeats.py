"""Passages that already stand somewhere earlier, found with a compressed full-text index.

A window is ``WINDOW`` words in a row. Each window is known by an anchor, the
smallest hash among its eight-word runs, so equal windows share their anchor.
Anchors that occur once are dropped. The passages around the others go to the
shard of their anchor, in document order. Every shard indexes its passages as an
FM-index: the Burrows-Wheeler transform of their words in a wavelet tree, whose
levels are bit vectors with running counts. Passages are then streamed through it
backwards, one word a step for all at once; the range of entries that match is cut
back to the last ``WINDOW`` words, and the window is a repeat when the first entry
of its range stands before it.

A shard works in pieces of bounded size. Passages of one anchor that go on beyond
a piece are compared with those of it that brought something new. Anchors with more
passages than a piece holds, such as a line of a licence, are split: each of their
windows goes to the shard of a hash of all its words, where the first one is known
by its order alone.

Documents are in order of their ids, null ids last, and by a hash of their text
where ids repeat; rows of equal id and text are one document. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.wordarrays import mixed, slices, words_of

WINDOW = 20
ANCHOR_WORDS = 8
#: Words that one index holds, give or take the passages of a single anchor.
PIECE = 1 << 18
#: Anchors in the sketch that looks for the commonest ones, and the most it reports.
TRACKED = 1 << 16
REPORTED = 1 << 12
#: Windows of common anchors that a task remembers before it hands them on.
FIRSTS = 1 << 16
_LAST_ID = (1 << 63) - 1
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WaveletTree:
    """Counts of a symbol in any beginning of a sequence, from one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros(len(ones) // 64 * 64 + 64, np.uint8)
            padded[: len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view("<u8")
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, counts, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.origin = self._down(np.arange(size), np.zeros(size, np.int64))

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before place ``upto``."""
        return self._down(symbol, upto) - self.origin[symbol]

    def _down(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where ``place`` comes to lie among the entries sorted level by level."""
        for bit, words, counts, zeros in self.levels:
            before = self._ones(words, counts, place)
            place = np.where(symbol >> bit & 1, zeros + before, place - before)
        return place

    @staticmethod
    def _ones(words: np.ndarray, counts: np.ndarray, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return counts[word] + np.bitwise_count(words[word] & mask)


class PassageIndex:
    """An FM-index over passages given one after the other."""

    def __init__(self, words: np.ndarray, size: np.ndarray):
        _, symbols = np.unique(words, return_inverse=True)
        # A zero ends every passage.
        ends = np.cumsum(size + 1)
        text = np.zeros(ends[-1], np.int64)
        inside = np.ones(len(text), bool)
        inside[ends - 1] = False
        text[inside] = symbols + 1
        ranks, steps = {1: text}, 1
        while steps < WINDOW:
            # The order by twice as many words follows from the order by half of them, twice.
            ranks[2 * steps] = self._paired(ranks[steps], ranks[steps], steps)
            steps *= 2
        self.text, self.ends = text, ends
        order = np.argsort(ranks[steps], kind="stable")
        half = steps // 2
        rest = WINDOW - half
        window = self._paired(ranks[half], self._ranks(ranks, rest), half)[order]
        change = np.flatnonzero(np.concatenate([[True], window[1:] != window[:-1]]))
        group = np.cumsum(np.bincount(change, minlength=len(order))) - 1
        self.low, self.high = change[group], np.append(change[1:], len(order))[group]
        self.first = np.minimum.reduceat(order, change)[group]
        alphabet = int(text.max()) + 1
        self.tree = WaveletTree(text[order - 1], alphabet)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])

    @staticmethod
    def _paired(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
        """Ranks by ``a``, then by the ``b`` that stands ``shift`` words later."""
        later = np.zeros_like(b)
        later[: max(0, len(b) - shift)] = b[shift:]
        return np.unique(a * (int(b.max()) + 1) + later, return_inverse=True)[1]

    def _ranks(self, ranks: dict, length: int) -> np.ndarray:
        found, done = None, 0
        for steps in sorted(ranks, reverse=True):
            while length - done >= steps:
                found = ranks[steps] if found is None else self._paired(found, ranks[steps], done)
                done += steps
        return found

    def repeats(self) -> np.ndarray:
        """For every place of the text, whether the window that starts there also starts earlier."""
        found = np.zeros(len(self.text), bool)
        at = self.ends - 1  # place of the word read last
        begin = np.concatenate([[0], self.ends[:-1]])
        low, high, matched = np.zeros(len(at), np.int64), np.full(len(at), len(self.text)), 0
        while len(at):
            at = at - 1
            live = at >= begin
            at, begin, low, high = at[live], begin[live], low[live], high[live]
            symbol = self.text[at]
            low = self.before[symbol] + self.tree.rank(symbol, low)
            high = self.before[symbol] + self.tree.rank(symbol, high)
            matched += 1
            if matched >= WINDOW:
                found[at] = self.first[low] < at
                low, high = self.low[low], self.high[low]
        return found


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor: ``anchor, doc, start, windows``."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"))
            hashes = words.hashes()
            n = len(hashes) - ANCHOR_WORDS + 1
            if len(hashes) < WINDOW:
                continue
            least = np.zeros(n, np.uint64)
            for i in range(ANCHOR_WORDS):
                least = least * _MULTIPLIER + hashes[i : i + n]
            least, place, span, across = mixed(least), np.arange(n), 1, WINDOW - ANCHOR_WORDS + 1
            while span < across:
                step = min(span, across - span)
                left = least[:-step] <= least[step:]
                place = np.where(left, place[:-step], place[step:])
                least, span = np.where(left, least[:-step], least[step:]), span + step
            start = np.arange(len(least))
            text = np.searchsorted(words.first, start, "right") - 1
            inside = start + WINDOW <= words.first[text + 1]
            least, place, start, text = least[inside], place[inside], start[inside], text[inside]
            if not len(start):
                continue
            # In text that goes round in circles, one anchor stands at several places.
            cut = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            doc = part.column("doc").to_numpy()
            yield pa.record_batch(
                {
                    "anchor": pa.array(least[cut].view(np.int64)),
                    "doc": pa.array(doc[text[cut]]),
                    "start": pa.array((start[cut] - words.first[text[cut]]).astype(np.int32)),
                    "windows": pa.array(np.diff(np.append(cut, len(start))).astype(np.int32)),
                }
            )


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each run: ``anchor, window, id, doc, start, body`` from texts with their ``runs``.

    Runs of a common anchor become one row for each window, with its hash as ``window`` and no words.
    Of equal windows a task hands on the first it has seen; the others are repeats whatever other
    tasks hold, and come with neither ``window`` nor words, spread over all tasks.
    """
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string())

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["anchor", "window", "id", "doc", "start", "body"])

    firsts: dict[tuple[int, int], tuple[int, int, int]] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            for number, doc, text, runs in zip(*(part.column(c).to_pylist() for c in ("id", "doc", "text", "runs"))):
                words = text.encode().split()
                for r in runs:
                    if r["common"]:
                        for at in range(r["start"], r["start"] + r["windows"]):
                            key = r["anchor"], xxhash.xxh64_intdigest(b" ".join(words[at : at + WINDOW])) >> 1
                            own = number, doc, at
                            first = firsts.setdefault(key, own)
                            if own != first:
                                firsts[key], again = min(own, first), max(own, first)
                                rows.append((again[1] ^ again[2], None, *again, None))
                        continue
                    body = b" ".join(words[r["start"] : r["start"] + r["windows"] + WINDOW - 1])
                    rows.append((r["anchor"], None, number, doc, r["start"], body.decode()))
            if rows:
                yield table(rows)
            if len(firsts) > FIRSTS:
                yield table([(*key, *own, None) for key, own in firsts.items()])
                firsts.clear()
    if firsts:
        yield table([(*key, *own, None) for key, own in firsts.items()])


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches ``doc, from, to`` of passages that come in order of anchor and document."""
    held: pa.Table | None = None
    old = 0  # passages at the front of ``held`` that are reported already
    first = np.zeros((4, 0), np.int64)  # anchor, hash, document and place where the last window of a common anchor came first

    def search(rows: pa.Table, old: int) -> tuple[pa.RecordBatch, np.ndarray]:
        words = words_of(rows.column("body").combine_chunks())
        hashes, size = words.hashes(), np.diff(words.first)
        places = np.arange(len(hashes)) - np.repeat(words.first[:-1], size)
        content = np.add.reduceat(mixed(hashes + places.astype(np.uint64) * _MULTIPLIER), words.first[:-1])
        # Of equal passages only the first is indexed; the others are repeats throughout.
        _, first, same = np.unique(content, return_index=True, return_inverse=True)
        kept = np.sort(first)
        chosen = np.zeros(len(size), bool)
        chosen[kept] = True
        index = PassageIndex(hashes[np.repeat(chosen, size)], size[kept])
        found = index.repeats()
        new = np.add.reduceat(~found, np.concatenate([[0], index.ends[:-1]])) > WINDOW  # its last places start no window
        docs, starts = rows.column("doc").to_numpy(), rows.column("start").to_numpy()
        again = np.flatnonzero(~chosen)
        again = again[again >= old]
        hits = np.flatnonzero(found)
        passage = np.searchsorted(index.ends, hits, "right")
        begin = hits - np.concatenate([[0], index.ends[:-1]])[passage]
        # Windows in a row are one stretch.
        cut = np.concatenate([[True], (np.diff(hits) != 1) | (np.diff(passage) != 0)]) if len(hits) else np.zeros(0, bool)
        head = np.flatnonzero(cut)
        tail = np.append(head[1:], len(hits)) - 1 if len(head) else head
        owner = kept[passage[head]]
        fresh = owner >= old
        low = (starts[owner] + begin[head])[fresh]
        high = (starts[owner] + begin[tail] + WINDOW)[fresh]
        out = pa.record_batch(
            {
                "doc": pa.array(np.concatenate([docs[again], docs[owner[fresh]]])),
                "low": pa.array(np.concatenate([starts[again], low]).astype(np.int32)),
                "high": pa.array(np.concatenate([starts[again] + size[again], high]).astype(np.int32)),
            }
        )
        return out, kept[new]

    def later(rows: pa.RecordBatch) -> pa.RecordBatch:
        """Windows of common anchors that are not the first of their kind."""
        nonlocal first
        all_rows = np.concatenate([first, np.stack([rows.column(c).to_numpy() for c in ("anchor", "window", "doc", "start")])], axis=1)
        change = np.append(True, (all_rows[:2, 1:] != all_rows[:2, :-1]).any(axis=0))
        firsts = all_rows[:, np.flatnonzero(change)[np.cumsum(change) - 1]]
        # A row that came twice is one document.
        again = all_rows[2:, (all_rows[2:] != firsts[2:]).any(axis=0)]
        first = firsts[:, -1:]
        low = again[1].astype(np.int32)
        return pa.record_batch({"doc": pa.array(again[0]), "low": pa.array(low), "high": pa.array(low + np.int32(WINDOW))})

    for batch in batches:
        known = pa.compute.and_(batch.column("window").is_null(), batch.column("body").is_null())
        if known.true_count:
            low = batch.column("start").filter(known)
            yield pa.record_batch({"doc": batch.column("doc").filter(known), "low": low, "high": pa.compute.add(low, pa.scalar(WINDOW, pa.int32()))})
            batch = batch.filter(pa.compute.invert(known))
        single = batch.column("window").is_valid()
        if single.true_count:
            yield later(batch.filter(single))
            batch = batch.filter(pa.compute.invert(single))
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        # A row that came twice is one document.
        key = np.stack([held.column(c).to_numpy() for c in ("anchor", "doc", "start")])
        held = held.filter(pa.array(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))))
        if held.column("body").nbytes > PIECE * 7:
            out, new = search(held, old)
            yield out
            anchor = held.column("anchor").to_numpy()
            held = held.take(pa.array(new[anchor[new] == anchor[-1]]))
            old = len(held)
    if held is not None and len(held) > old:
        yield search(held, old)[0]


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            counts, removed, kept = [], [], []
            for text, stretches in zip(part.column("text").to_pylist(), part.column("stretches").to_pylist()):
                words = (text or "").encode().split()
                left, at = [], 0
                for s in sorted(stretches or (), key=lambda s: s["low"]):
                    left += words[at : max(at, s["low"])]
                    at = max(at, s["high"])
                left += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )


def shared_passages(docs: DataFrame) -> DataFrame:
    """``anchor, window, id, doc, start, body`` of the passages in ``doc_id, text, doc`` whose anchor occurs again."""
    runs = docs.select("doc", "text").mapInArrow(_anchors, "anchor long, doc long, start int, windows int")
    # An anchor is common when its passages would fill a piece by themselves.
    most = PIECE // (2 * WINDOW - ANCHOR_WORDS)
    # A sketch proposes the commonest anchors. Theirs need no exact count, so their rows are spread by document
    # instead of meeting in one task; all others are counted, and come out right whatever the sketch says.
    top = runs.agg(F.expr(f"approx_top_k(anchor, {REPORTED}, {TRACKED})").alias("top")).select(F.inline("top"))
    top = top.where(F.col("count") > most).select(F.col("item").alias("anchor"), F.lit(True).alias("known"))
    spread = runs.join(F.broadcast(top), "anchor", "left").withColumn("spread", F.when(F.col("known"), F.col("doc"))).drop("known")
    counted = spread.withColumn("seen", F.expr("count(1) over (partition by anchor, spread)"))
    seen = counted.where("seen > 1 or spread is not null")
    common = (F.col("spread").isNotNull() | (F.col("seen") > most)).alias("common")
    by_doc = seen.groupBy("doc").agg(F.collect_set(F.struct("anchor", "start", "windows", common)).alias("runs"))
    # Both joins use the same shuffle of the documents.
    return (
        docs.join(by_doc, "doc")
        .select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"), "doc", "text", "runs")
        .mapInArrow(_passages, "anchor long, window long, id long, doc long, start int, body string")
    )


def without_repeats(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each document's words outside repeated windows, joined by spaces."""
    docs = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.xxhash64(F.col(doc_id), F.col(text)).alias("doc"),
    )
    stretches = (
        shared_passages(docs)
        .repartition("anchor", "window")
        .sortWithinPartitions("anchor", "window", "id", "doc", "start")
        .mapInArrow(_covered, "doc long, low int, high int")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("low", "high")).alias("stretches"))
    )
    return docs.join(stretches, "doc", "left").mapInArrow(
        _without, "doc_id long, n_words long, n_removed long, kept string"
    )
