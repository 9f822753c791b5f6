"""Graph algorithms over the word-pair graph, as iterated joins and aggregations.

Both algorithms keep one row per node and one per edge, and every iteration
is a join of the edges with the current node values followed by an
aggregation by node. The result is written to the shared checkpoint
folder every one or few iterations, so the plan does not grow and a lost executor does not
restart the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.storage import store

#: Steps of the random walk between two stored tables; each adds one join to the plan.
STEPS_AT_ONCE = 8


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from each node of ``edges`` (``src, dst``), itself left out.

    Every round hangs the neighbours of each node on its smallest neighbour,
    first the larger ones, then the smaller ones (large-star and small-star).
    A round never adds edges, and long chains shorten by half. It ends when no
    edge changes: all that is left then are stars around the smallest nodes.
    A node with many neighbours is a skewed join key, which Spark splits, not a group.
    """

    def checked(links: DataFrame) -> tuple:
        return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()

    links = store(
        edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root"))
        .where("node > root")
        .distinct(),
        "links",
    )
    before, now = None, checked(links)
    while now != before:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = store(
            links.select(F.col("root").alias("node"), F.col("node").alias("larger"))
            .join(least, "node")
            .select(F.col("larger").alias("node"), F.col("least").alias("root"))
            .distinct(),
            "links",
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        links = store(
            large.join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .where("node > root")
            .unionByName(least.select("node", F.col("least").alias("root")))
            .distinct(),
            "links",
        )
        before, now = now, checked(links)
    return links


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component, size``: component = the smallest node reachable from each node."""
    roots = smallest_reachable(edges)
    labels = nodes.select("node").join(roots, "node", "left")
    labels = labels.select("node", F.coalesce("root", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11) -> DataFrame:
    """``node, rank`` of the random walk with restart over weighted directed edges ``src, dst, w``.

    Every node must have an out-edge. Ranks add up to 1 and solve
    rank(v) = (1 - d)/N + d * sum_u rank(u) * w(u, v) / sum_x w(u, x).
    The walk starts from the weighted-degree distribution, the answer without
    restarts on a symmetric graph, and ends when the ranks of two stored tables,
    ``STEPS_AT_ONCE`` steps apart, differ by less than ``tol`` in all. Edges are
    not tied to their source, so Spark can split those of a very common word.
    """
    out_w = store(edges.groupBy("src").agg(F.sum("w").alias("out")), "out-weights")
    n, total = out_w.agg(F.count(F.lit(1)), F.sum("out").cast("double")).first()
    # An edge of no weight to itself keeps a node that nothing leads to.
    probs = store(
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out")).cast("double").alias("p"))
        .unionByName(out_w.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("p"))),
        "steps",
    )
    ranks = out_w.select(F.col("src").alias("node"), (F.col("out") / F.lit(total)).alias("rank"))
    change = tol
    while n and change >= tol:
        before = ranks.select("node", F.col("rank").alias("old"))
        for _ in range(STEPS_AT_ONCE):
            flow = F.sum(F.col("rank") * F.col("p"))
            ranks = (
                probs.join(ranks, F.col("src") == F.col("node"))
                .groupBy(F.col("dst").alias("node"))
                .agg((F.lit((1.0 - damping) / n) + F.lit(damping) * flow).alias("rank"))
            )
        ranks = store(ranks, "ranks")
        change = ranks.join(before, "node").agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
    return ranks
