"""Near copies by SetSketch: documents whose sets of word shingles overlap by a given share.

A text's set holds its distinct shingles of ``SHINGLE`` words, A-Z in lower case. A
register of its sketch is the least of the set's hashes under one of many hash
functions, on an exponential scale and cut off to a byte, so sketches of parts of a
set can be merged and those of similar sets agree in most registers. Sets that
agree in a whole band of registers meet in a bucket. There the registers of two sets
tell, by maximum likelihood and with both sizes known, whether they may be similar
enough. Documents joined by such candidates form clusters, whose full sets are then
compared exactly.

Equal sets count as one, so copies of a text never meet. In a bucket or cluster only
sets that are not yet connected are compared, and a task reports one link for each
set. Large groups are dealt into parts, each of which also gets a few common members;
what these don't connect meets every part in a second step.

Documents with fewer words than a shingle have their whole text as the one element.
Those without words, or with a null text, are linked with nothing. A null id is
linked to the documents with the same set, and links no others. Rows that repeat an id
with another text each belong to the group of their own text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import to_all_if_small
from linetally.llm.wordarrays import Words, mixed, slices, words_of
from linetally.operators.graph import smallest_reachable
from linetally.storage import store

SHINGLE = 5
#: Two sets with a similarity of 0.85 share no band in about one of five million cases.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Ratio of successive values of the registers' scale.
BASE = 1.2
#: Candidates are those whose estimate is at most so much below the wanted similarity: five standard deviations.
MARGIN = 0.16
#: Sets of a bucket, and elements of all sets of a cluster, that one task compares; larger groups are dealt into parts.
MOST_SETS, MOST_ELEMENTS = 1 << 13, 1 << 21
#: Members of a large group that each of its parts gets.
GUESTS = 4
#: Pairs of sets that are in memory at once.
_AT_ONCE = 1 << 15

_FACTORS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_STEPS = mixed(np.arange(101, 101 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, sorted within it, and where each text's begin."""
    words = words_of(texts)
    upper = (words.data - np.uint8(65)) < 26
    hashes = Words(words.data + upper * np.uint8(32), words.start, words.end, words.first).hashes()
    count = np.diff(words.first)
    shingles = np.where(count > 0, np.maximum(count - SHINGLE + 1, 1), 0)
    owner = np.repeat(np.arange(len(count)), shingles)
    ahead = np.concatenate([[0], np.cumsum(shingles)])
    head = words.first[owner] + np.arange(ahead[-1]) - ahead[owner]
    found = np.zeros(len(owner), np.uint64)
    for i, step in enumerate(_STEPS):
        inside = head + i < words.first[owner + 1]
        found[inside] += (hashes[head[inside] + i] + np.uint64(i + 1)) * step
    found = mixed(found)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def registers(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``REGISTERS`` bytes for each set; ``first`` tells where its elements begin. Empty sets have zeros."""
    sketch = np.zeros((len(first) - 1, REGISTERS), np.uint8)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        for i, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(elements * factor, first[full]) >> np.uint64(11)
            # A uniform minimum becomes an exponential one, whose logarithm is the scale.
            sketch[full, i] = np.clip(20 - np.log(-np.log1p(-(least + 0.5) / 2**53)) / np.log(BASE), 0, 255)
    return sketch


def _set_keys(elements: np.ndarray, first: np.ndarray) -> list[bytes]:
    """16 bytes that tell sets apart, whatever the order of their elements."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(elements ^ np.uint64(salt)))]) for salt in (0x5851F42D, 0x14057B7E)]
    pairs = np.stack([s[first[1:]] - s[first[:-1]] for s in sums], axis=1)
    return [row.tobytes() for row in pairs]


def sketches(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, size, key, sketch`` of every document: the size of its set, what tells the set apart, its registers."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                elements, first = shingle_sets(part.column("text"))
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "size": pa.array(np.diff(first)),
                        "key": pa.array(_set_keys(elements, first), pa.binary()),
                        "sketch": pa.array([row.tobytes() for row in registers(elements, first)], pa.binary()),
                    }
                )

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(work, "doc_id long, size long, key binary, sketch binary")


def may_be_similar(sketch: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether the likeliest similarity of rows ``a`` and ``b`` is at least ``least``.

    The likelihood of two sketches has one maximum, so its slope at ``least`` decides.
    """
    higher, equal = (sketch[a] > sketch[b]).sum(axis=1), (sketch[a] == sketch[b]).sum(axis=1)
    lower = REGISTERS - higher - equal
    share_a = size[a] / (size[a] + size[b])
    share_b = 1 - share_a
    step = 1 - 1 / BASE
    # Shares of the union that only one of the sets holds, and the chances that its register is higher.
    only_a, only_b = np.maximum(share_a - share_b * least, 1e-9), np.maximum(share_b - share_a * least, 1e-9)
    chance_a, chance_b = (-np.log1p(-step * x) / np.log(BASE) for x in (only_a, only_b))
    slope_a, slope_b = (step / (1 - step * x) / np.log(BASE) for x in (only_a, only_b))
    rises = equal * (share_b * slope_a + share_a * slope_b) / (1 - chance_a - chance_b)
    return rises >= higher * share_b * slope_a / chance_a + lower * share_a * slope_b / chance_b


def connected(begin: np.ndarray, end: np.ndarray, seed: np.ndarray, root: np.ndarray, near: Callable) -> np.ndarray:
    """The first row that each row is connected with, inside the groups of rows from ``begin`` to ``end``.

    ``near`` compares pairs of rows. Each ``seed`` is compared with all rows that it
    is not connected with yet; ``root`` holds what is known before.
    """
    root = root.copy()
    seeds = np.flatnonzero(seed)
    own, last = np.searchsorted(seeds, begin), np.searchsorted(seeds, end)
    live = np.flatnonzero(own < last)
    while len(live):
        sizes = end[live] - begin[live]
        ahead = np.cumsum(sizes) - sizes
        group = np.repeat(np.arange(len(live)), sizes)
        rows = np.arange(len(group)) + (begin[live] - ahead)[group]
        lead = seeds[own[live]]
        open_ = (root[rows] != root[lead][group]) & (~seed[rows] | (rows > lead[group]))
        at, other = group[open_], rows[open_]
        hit = np.concatenate(
            [near(lead[at[i : i + _AT_ONCE]], other[i : i + _AT_ONCE]) for i in range(0, len(at), _AT_ONCE)] or [np.zeros(0, bool)]
        )
        at, other = at[hit], other[hit]
        least = root[lead]
        np.minimum.at(least, at, root[other])
        root[root[other]] = least[at]
        root[root[lead]] = least
        root[rows] = root[root[rows]]
        unlike = np.add.reduceat(root[rows] != root[lead][group], ahead) > 0
        own[live] += 1
        live = live[unlike & (own[live] < last[live])]
    return root


def _links(near_of: Callable, most: int) -> Callable:
    """A task that reports one link for each row that its group (``bucket, part``) connects with an earlier one.

    ``near_of`` turns the columns of a table into the function that compares its rows.
    """

    def found(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        keys = np.stack([table.column(c).to_numpy() for c in ("bucket", "part")])
        begin = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        end = np.append(begin[1:], len(table))
        seed = table.column("seed").to_numpy()
        root = np.arange(len(table))
        # Rows that are no seeds are connected already.
        settled = np.flatnonzero(~seed)
        if len(settled):
            group = np.searchsorted(begin, settled, "right")
            root[settled] = settled[np.searchsorted(group, group)]
        ids = table.column("id").to_numpy()
        root = connected(begin, end, seed, root, near_of(table))
        far = ids != ids[root]
        return pa.record_batch({"src": pa.array(ids[far]), "dst": pa.array(ids[root[far]])})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, weight = [], 0
        for batch in batches:
            while batch.num_rows:
                # Only whole groups are compared: cut where a group begins, once enough is held.
                keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "part")])
                last = np.array([held[-1].column(c)[-1].as_py() for c in ("bucket", "part")]) if held else keys[:, 0]
                starts = (keys != np.column_stack([last, keys[:, :-1]])).any(axis=0)
                filled = weight + np.cumsum(batch.column("weight").to_numpy())
                cut = np.flatnonzero(starts & (np.append(weight, filled[:-1]) >= most))
                if not len(cut):
                    held.append(batch)
                    weight = int(filled[-1])
                    break
                if cut[0]:
                    held.append(batch.slice(0, cut[0]))
                yield found(pa.Table.from_batches(held))
                held, weight, batch = [], 0, batch.slice(cut[0])
        if held:
            yield found(pa.Table.from_batches(held))

    return work


def group_links(members: DataFrame, near_of: Callable, most: int) -> DataFrame:
    """``src, dst``: links that connect the members (``bucket, id, weight`` and more) of each bucket as ``near_of`` says.

    A bucket whose weights add up to more than ``most`` is dealt into parts. A few of
    its members go to all of them, and mostly connect the rest. Members that stay apart
    from the first of these then meet all others, part by part.
    """
    guests = F.array(*[F.min(F.struct(F.xxhash64("id", F.lit(i)), "id"))["id"] for i in range(GUESTS)]).alias("guests")
    large = store(
        members.groupBy("bucket").agg(F.sum("weight").alias("total"), guests).where(F.col("total") > most), "large-buckets"
    )
    columns = [c for c in members.columns if c != "bucket"]

    def compared(dealt: DataFrame) -> DataFrame:
        rows = dealt.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
        return store(rows.mapInArrow(_links(near_of, most), "src long, dst long"), "near-links")

    parts = F.ceil(F.coalesce("total", F.lit(1)) / most).cast("int")
    home = F.pmod(F.xxhash64("id"), parts).cast("int")
    every = F.sequence(F.lit(0), parts - 1)
    placed = members.join(to_all_if_small(large), "bucket", "left")
    guest = F.coalesce(F.array_contains("guests", F.col("id")), F.lit(False))
    dealt = placed.select("bucket", *columns, F.lit(True).alias("seed"), F.explode(F.when(guest, every).otherwise(F.array(home))).alias("part"))
    links = compared(dealt)
    if large.isEmpty():
        return links
    roots = smallest_reachable(links)
    leaders = large.select("bucket", F.col("guests")[0].alias("id")).join(roots, F.col("id") == F.col("node"), "left")
    leaders = store(leaders.select("bucket", F.coalesce("root", "id").alias("leading")), "leaders")
    split = placed.join(to_all_if_small(leaders), "bucket").join(roots, F.col("id") == F.col("node"), "left")
    apart = F.coalesce("root", "id") != F.col("leading")
    again = split.select("bucket", *columns, apart.alias("seed"), F.explode(F.when(apart, every).otherwise(F.array(home))).alias("part"))
    return links.unionByName(compared(again))


def _size_fits(size: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])


def _near_sketches(percent: int) -> Callable:
    def near_of(table: pa.Table) -> Callable:
        size = table.column("size").to_numpy()
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, REGISTERS)

        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            fits = _size_fits(size, a, b, percent)
            fits[fits] = may_be_similar(sketch, size, a[fits], b[fits], percent / 100 - MARGIN)
            return fits

        return near

    return near_of


def _near_sets(percent: int) -> Callable:
    def near_of(table: pa.Table) -> Callable:
        elements, first = shingle_sets(table.column("text").combine_chunks())
        size = np.diff(first)
        # A repeated id may come with a text that is not the one looked for.
        wanted = np.array([k == w for k, w in zip(_set_keys(elements, first), table.column("key").to_pylist())])
        names = np.unique(elements, return_inverse=True)[1]
        owner = np.repeat(np.arange(len(size)), size)
        places = np.sort(owner * np.int64(len(names) + 1) + names)

        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            fits = _size_fits(size, a, b, percent) & wanted[a] & wanted[b]
            a, b = a[fits], b[fits]
            count = size[b]
            pair = np.repeat(np.arange(len(b)), count)
            own = np.arange(len(pair)) - (np.cumsum(count) - count)[pair] + first[b][pair]
            sought = a[pair] * np.int64(len(names) + 1) + names[own]
            place = np.minimum(np.searchsorted(places, sought), len(places) - 1)
            shared = np.bincount(pair[places[place] == sought], minlength=len(b))
            fits[fits] = 100 * shared >= percent * (size[a] + count - shared)
            return fits

        return near

    return near_of


def _band_keys(sketch: Column) -> Column:
    return F.array(*[F.xxhash64(F.lit(i), F.substring(sketch, 1 + i * ROWS, ROWS)) for i in range(BANDS)])


def similar_groups(documents: DataFrame, percent: int = 85, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the last being the smallest id of its group.

    Documents are linked whose sets have at least ``percent`` in a hundred elements of their union in common.
    """
    known = store(sketches(documents, text, doc_id), "sketches")
    sets = store(
        known.where("size > 0").groupBy("key").agg(
            F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("sketch").alias("sketch")
        ),
        "distinct-sets",
    )
    # A smaller set lacks too large a share of any other one.
    banded = sets.where((F.col("size") * (100 - percent) >= percent) & F.col("id").isNotNull())
    bands = banded.select("id", F.explode(_band_keys(F.col("sketch"))).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = store(bands.join(shared, "bucket").groupBy("id").agg(F.collect_list("bucket").alias("buckets")), "shared-bands")
    sketched = banded.join(members, "id").select(
        F.explode("buckets").alias("bucket"), "id", "size", "sketch", F.lit(1).cast("long").alias("weight")
    )
    clusters = smallest_reachable(group_links(sketched, _near_sketches(percent), MOST_SETS))
    clusters = store(
        clusters.select(F.col("node").alias("id"), F.col("root").alias("bucket"))
        .unionByName(clusters.select(F.col("root").alias("id"), F.col("root").alias("bucket")).distinct())
        .join(sets, "id")
        .select("id", "bucket", "key", F.col("size").alias("weight")),
        "clusters",
    )
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    roots = smallest_reachable(group_links(texts.join(to_all_if_small(clusters), "id"), _near_sets(percent), MOST_ELEMENTS))
    groups = sets.join(roots, F.col("id") == F.col("node"), "left").where("copies > 1 or root is not null")
    groups = store(groups.select("key", F.coalesce("root", "id").alias("component_id")), "set-groups")
    return known.join(to_all_if_small(groups), "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
