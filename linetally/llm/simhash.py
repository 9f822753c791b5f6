"""Near copies by SimHash: fingerprints of word shingles that differ in few bits.

A fingerprint bit is set when more than half of the hashes of a text's word
shingles have it. Two documents are linked when their fingerprints differ in at
most ``radius`` bits, and documents linked over any number of steps form a group.

Documents with one fingerprint count as one. Fingerprints are cut into
``radius + 2`` blocks: two within the radius agree in at least two of them, so
each goes to one bucket for every pair of blocks, and only buckets are compared.
There the fingerprints lie as bit planes, 64 to a word. For each fingerprint,
bitwise counters add up the differing bits of 64 others at once, and a word is
left out as soon as all its distances are above the radius. Buckets that grow
large are compared in tiles, and a task reports one link for each fingerprint and
group it finds, not all pairs.

Null and empty texts have fingerprint zero, and so do texts of blanks; they are
linked like any other. Texts shorter than a shingle are one shingle. A row with a
null id joins the group of its fingerprint but links no others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import to_all_if_small
from linetally.llm.wordarrays import slices, words_of
from linetally.operators.graph import smallest_reachable
from linetally.storage import store

SEED = 42
#: Members of a bucket that one task compares with each other; larger buckets are cut into tiles.
TILE = 1 << 14
#: Words of 64 distances that are in memory at once.
_AT_ONCE = 1 << 20


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of every text of a column."""
    words = words_of(texts)
    upper = (words.data - np.uint8(65)) < 26
    blank = (words.data == 32) | ((words.data - np.uint8(9)) <= 4)
    # Shingles are joined by one space, so of the blanks after a word only the first stays.
    kept = ~blank
    after = words.end[words.end < len(blank)]
    kept[after[blank[after]]] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    body = np.where(blank, np.uint8(32), words.data + upper * np.uint8(32))[kept].tobytes()
    start, end, first = place[words.start], place[words.end], words.first
    size = np.diff(first)
    shingles = np.where(size > 0, np.maximum(size - shingle + 1, 1), 0)
    texts_with = np.flatnonzero(shingles)
    prints = np.zeros(len(size), np.uint64)
    if not len(texts_with):
        return prints
    ahead = np.concatenate([[0], np.cumsum(shingles[texts_with])])
    head = np.repeat(first[texts_with] - ahead[:-1], shingles[texts_with]) + np.arange(ahead[-1])
    tail = head + np.repeat(np.minimum(size[texts_with], shingle), shingles[texts_with]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(body[a:b], SEED) for a, b in zip(start[head].tolist(), end[tail].tolist())), np.uint64, ahead[-1]
    )
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), ahead[:-1])
        prints[texts_with] |= (ones * np.uint64(2) > shingles[texts_with].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return prints


def fingerprints(documents: DataFrame, shingle: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = text_fingerprints(part.column("text"), shingle).view(np.int64)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "fingerprint": pa.array(found)})

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(work, "doc_id long, fingerprint long")


def _block_keys(radius: int) -> Column:
    """One bucket for each pair of the ``radius + 2`` blocks: the pair's number, then its bits."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]

    def bits(i: int) -> Column:
        return F.shiftrightunsigned("fingerprint", cuts[i]).bitwiseAND(F.lit((1 << (cuts[i + 1] - cuts[i])) - 1))

    pairs = list(combinations(range(radius + 2), 2))
    return F.array(*[F.xxhash64(F.lit(n), bits(a), bits(b)) for n, (a, b) in enumerate(pairs)])


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after linking every ``a`` with its ``b``: the smallest member of each group."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def close_groups(prints: np.ndarray, bucket: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by bucket: the first row of each row's group among those of its bucket."""
    n = len(prints)
    words = -(-n // 64)
    padded = np.zeros(words * 64, np.uint64)
    padded[:n] = prints
    lanes = np.uint64(1) << np.arange(64, dtype=np.uint64)
    planes = [
        np.bitwise_or.reduce((((padded >> np.uint64(bit)) & np.uint64(1)) * np.tile(lanes, words)).reshape(words, 64), axis=1)
        for bit in range(64)
    ]
    begin = np.searchsorted(bucket, bucket, "left")
    root = np.arange(n)
    spans = np.where(begin < root, (root - 1) // 64 - begin // 64 + 1, 0)
    total = np.concatenate([[0], np.cumsum(spans)])
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(total, total[low] + _AT_ONCE, "right")) - 1)
        count = spans[low:high]
        row = np.repeat(np.arange(low, high), count)
        word = np.arange(total[low], total[high]) - np.repeat(total[low:high] - begin[low:high] // 64, count)
        # Only earlier rows of the same bucket take part; the other lanes count as too far from the start.
        head = np.clip(begin[row] - word * 64, 0, 63).astype(np.uint64)
        tail = np.clip(row - word * 64, 0, 64)
        upto = np.where(tail == 64, ~np.uint64(0), (np.uint64(1) << (tail % 64).astype(np.uint64)) - np.uint64(1))
        far = ~(upto & (~np.uint64(0) << head))
        counters = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length())]
        for bit in range(64):
            own = np.uint64(0) - ((prints[row] >> np.uint64(bit)) & np.uint64(1))
            carry = planes[bit][word] ^ own
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            far |= carry
            if bit % 8 == 7:
                live = (~(far | _above(counters, radius))) != 0
                row, word, far = row[live], word[live], far[live]
                counters = [c[live] for c in counters]
        near = ~(far | _above(counters, radius))
        for lane in range(64):
            hit = ((near >> np.uint64(lane)) & np.uint64(1)).astype(bool)
            root = _joined(root, row[hit], word[hit] * 64 + lane)
        low = high
    return root


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose count is over ``radius``: compared bit by bit from the top."""
    over, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for i in reversed(range(len(counters))):
        if radius >> i & 1:
            equal = equal & counters[i]
        else:
            over = over | (equal & counters[i])
            equal = equal & ~counters[i]
    return over


def _links(radius: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)

        def found(rows: np.ndarray) -> pa.RecordBatch:
            root = close_groups(rows[1].view(np.uint64), rows[0], radius)
            hit = np.flatnonzero(root != np.arange(len(root)))
            return pa.record_batch({"src": pa.array(rows[2][hit]), "dst": pa.array(rows[2][root[hit]])})

        for batch in batches:
            held = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
            # The last bucket may go on in the next batch.
            whole = int(np.searchsorted(held[0], held[0][-1], "left")) if held.shape[1] else 0
            if whole >= TILE:
                yield found(np.ascontiguousarray(held[:, :whole]))
                held = held[:, whole:]
        if held.shape[1]:
            yield found(np.ascontiguousarray(held))

    return work


def near_copy_groups(
    documents: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``, the last being the smallest id of its group."""
    prints = store(fingerprints(documents, shingle, text, doc_id), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-prints")
    members = distinct.where("id is not null").select(F.explode(_block_keys(radius)).alias("bucket"), "fingerprint", "id")
    large = store(members.groupBy("bucket").count().where(F.col("count") > TILE), "large-buckets")
    parts = F.ceil(F.coalesce("count", F.lit(1)) * 2 / TILE).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    # A large bucket is dealt into parts, and each two parts meet in a tile of their own.
    tiles = F.transform(
        F.sequence(F.lit(0), parts - 1), lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))
    )
    dealt = members.join(to_all_if_small(large), "bucket", "left").select(
        F.explode(F.when(F.col("count").isNull(), F.array("bucket")).otherwise(tiles)).alias("bucket"), "fingerprint", "id"
    )
    links = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links(radius), "src long, dst long")
    roots = smallest_reachable(links)
    groups = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(
    documents: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``documents`` with only the smallest id of each group; rows with a null id stay."""
    groups = near_copy_groups(documents, shingle, radius, text, doc_id)
    gone = store(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)).distinct(), "near-copies")
    return documents.join(to_all_if_small(gone), doc_id, "left_anti").select(*documents.columns)
