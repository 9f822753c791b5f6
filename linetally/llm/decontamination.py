"""Benchmark items inside documents, however the documents go on around them.

Case and ASCII punctuation don't count. A window as long as an item starts
wherever a document shares a five-word shingle with it, so that the shared words
stand where the item has them. Windows and items get a SimHash of their shingles,
weighted by length. The hashes of the items lie in an index of eight blocks: one
within the radius of a window differs from it in at most ``radius // 8`` bits of
some block, so looking up those neighbours finds every such item. The weighted
Jaccard similarity of the shingles then decides.

Items are a stated query set that each task gets in blocks of ``ITEMS_AT_ONCE``;
documents are never moved. An item of fewer than five words has no shingle and
matches nothing, and neither does a null or an empty one. Documents of null or
empty text hold no items. Equal items and documents are each reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.wordarrays import Words, mixed, plain, slices, words_of

SHINGLE = 5
LEAST_SIMILARITY = 0.8
#: Shingle sets that are 0.8 alike differ in about 10 of 64 bits, hardly ever in more than 20.
RADIUS = 20
BLOCKS = 8
ITEMS_AT_ONCE = 20_000
_FILTER_BITS = 22


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and weight (bytes of its words) of the shingle that starts at each word, text ends ignored."""
    hashes = words.hashes()
    n = max(0, len(hashes) - SHINGLE + 1)
    value, weight, size = np.zeros(n, np.uint64), np.zeros(n, np.int64), words.end - words.start
    for i in range(SHINGLE):
        value = value * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
        weight += size[i : i + n]
    return mixed(value), weight


def _simhash(shingles: np.ndarray, weights: np.ndarray) -> int:
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int.from_bytes(np.packbits(weights @ bits * 2 > weights.sum(), bitorder="little").tobytes(), "little")


def _similarity(a: dict, b: dict) -> float:
    """Weighted Jaccard similarity of two weighted sets."""
    shared = sum(min(w, b.get(k, 0)) for k, w in a.items())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def _weighted(shingles: np.ndarray, weights: np.ndarray) -> dict:
    total: Counter = Counter()
    for k, w in zip(shingles.tolist(), weights.tolist()):
        total[k] += w
    return total


class ItemIndex:
    """Items by shingle, and their fingerprints by block. Built where it is first used."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items

    def __getstate__(self) -> dict:
        return {"items": self.items}

    @cached_property
    def tables(self) -> tuple:
        words = words_of(plain(pa.array([text for _, text in self.items], pa.string())))
        shingles, weights = _shingles(words)
        places, sets, blocks = defaultdict(set), {}, [defaultdict(list) for _ in range(BLOCKS)]
        for n, (low, high) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            if high - low < SHINGLE:
                continue
            own = slice(low, high - SHINGLE + 1)
            sets[n] = (high - low, _simhash(shingles[own], weights[own]), _weighted(shingles[own], weights[own]))
            for at, value in enumerate(shingles[own].tolist()):
                places[value].add((at, high - low))
            for block in range(BLOCKS):
                blocks[block][sets[n][1] >> 8 * block & 255].append(n)
        known = np.array(sorted(places), np.uint64)
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[known >> np.uint64(64 - _FILTER_BITS)] = True
        flips = [sum(1 << b for b in c) for k in range(RADIUS // BLOCKS + 1) for c in combinations(range(8), k)]
        return places, sets, blocks, known, maybe, flips

    def near(self, fingerprint: int) -> set[int]:
        """Every item whose fingerprint is within the radius."""
        _, sets, blocks, _, _, flips = self.tables
        found = {n for b in range(BLOCKS) for f in flips for n in blocks[b].get(fingerprint >> 8 * b & 255 ^ f, ())}
        return {n for n in found if (sets[n][1] ^ fingerprint).bit_count() <= RADIUS}

    def leaks(self, texts: pa.Array) -> list[tuple[int, int, int, int, float]]:
        """Row, item, first word, words and similarity: the best window of each item in each text."""
        places, sets, _, known, maybe, _ = self.tables
        words = words_of(plain(texts))
        shingles, weights = _shingles(words)
        hits = np.flatnonzero(maybe[shingles >> np.uint64(64 - _FILTER_BITS)])
        hits = hits[np.isin(shingles[hits], known)]
        rows = np.searchsorted(words.first, hits, "right") - 1
        windows = set()
        for at, row, value in zip(hits.tolist(), rows.tolist(), shingles[hits].tolist()):
            low, high = int(words.first[row]), int(words.first[row + 1])
            if at + SHINGLE <= high:
                windows |= {(row, max(low, min(at - shift, high - size)), min(size, high - low)) for shift, size in places[value]}
        best: dict = {}
        for row, start, size in sorted(windows):
            own = slice(start, start + size - SHINGLE + 1)
            content = None
            for n in self.near(_simhash(shingles[own], weights[own])):
                content = content or _weighted(shingles[own], weights[own])
                alike = _similarity(sets[n][2], content)
                if alike >= LEAST_SIMILARITY and alike > best.get((row, n), (0, 0, 0.0))[2]:
                    best[row, n] = (start - int(words.first[row]), size, alike)
        return [(row, self.items[n][0], *found) for (row, n), found in sorted(best.items())]


def _indexes(benchmark: DataFrame, text: str, item_id: str) -> Iterator[ItemIndex]:
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).where("text is not null")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield ItemIndex([tuple(r) for r in own.collect()])


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id"
) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity``: the best place of each item in each document that holds it."""
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    names = ["item_id", "first_word", "n_words", "similarity"]
    result = None
    for index in _indexes(benchmark, text, item_id):

        def work(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    if found := index.leaks(part.column("text")):
                        row, *values = zip(*found)
                        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
                        columns = [pa.array(v, k) for v, k in zip(values, kinds)]
                        yield pa.record_batch([part.column("doc_id").take(pa.array(row)), *columns], ["doc_id", *names])

        found = rows.mapInArrow(work, "doc_id long, item_id long, first_word long, n_words long, similarity double")
        result = found if result is None else result.unionByName(found)
    return result


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """``documents`` without those that hold an item."""
    for index in _indexes(benchmark, text, item_id):

        def work(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row for row, *_ in index.leaks(part.column(text))]] = False
                    yield part.filter(pa.array(clean))

        documents = documents.mapInArrow(work, documents.schema)
    return documents
