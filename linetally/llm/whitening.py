"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Entries become whole numbers, ``floor(1024 * entry) + 100000``, so sums are exact.
The strongest eigenvectors of their covariance come from subspace iteration. The
covariance itself is never built: a pass over the vectors multiplies a narrow block
of directions by it, each task adding up its share of centred products. A
Chebyshev polynomial of these passes damps all that lies below the block's own
spectrum; then the block is made orthogonal and rotated onto the covariance's
eigenvectors within it (Rayleigh-Ritz), until the residual of every wanted
component is down to rounding.

Vectors that are null, or hold null or non-finite entries, take no part; shorter
vectors than the longest lack entries and count as such. Directions without variance
have no component, so a single vector, or equal ones, give no rows. Repeated rows
count each time, and a null id stays null. An empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.storage import store

SCALE, SHIFT = 1024, 100_000
#: Directions carried for each component asked for; the spare ones speed up the others.
SPARE = 4
#: A component is certain when the residual of its eigenvector is below this share of the largest eigenvalue.
CERTAIN = 1e-14
#: Larger entries count as this one, so that sums of their squares are exact in 64 bits.
LARGEST = 65_536
COLUMNS = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


@dataclass
class Whitening:
    """``axes`` has a column for each component: its unit eigenvector. ``sums`` are the exact sums of the entries."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    total_variance: float


def whole_vectors(vectors: DataFrame, embedding: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id, x``: the usable vectors, ``x`` being their scaled entries as 64-bit integers."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            sound = np.isfinite(entries).all(axis=1)
            x = np.floor(np.clip(entries[sound], -LARGEST, LARGEST) * SCALE).astype(np.int64) + SHIFT
            ids = batch.column("vec_id").filter(pa.array(sound))
            yield pa.record_batch({"vec_id": ids, "x": pa.array([r.tobytes() for r in x], pa.binary())})

    # A null entry would arrive as NaN; both are left out.
    return rows.where((F.size("v") == width) & (F.size("v") > 0)).mapInArrow(work, "vec_id long, x binary")


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of a batch as rows of 64-bit integers."""
    if not len(column):
        return np.zeros((0, 0), np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.int64, (offsets[-1] - offsets[0]) // 8, offsets[0]).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``part``, which turns a matrix of them into one of fixed size."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("x")))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"cell": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

    cells = vectors.select("x").mapInArrow(work, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(cells.collect())])


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The strongest components of stored vectors from :func:`whole_vectors`; None where nothing varies.

    What comes to the driver is a block of ``SPARE * components`` directions, whatever the number of vectors.
    """
    counted = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(counted):
        return None
    sums, n = counted[:-1], int(counted[-1])
    mean, width = sums / n, len(sums)
    total = float(_summed(vectors, lambda x: np.array([np.square(x - mean).sum()]), "double")[0]) / n
    if not total:
        return None

    def times(block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``."""

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(vectors, part, "double").reshape(block.shape) / n

    block = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, SPARE * components))))[0]
    image = times(block)
    floor = _lower_bound(times, block, image)
    worst = np.inf
    while True:
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:components].max() / values[0]
        # At the level of rounding the residual stops falling, which is as certain as it gets.
        if residual < CERTAIN or (residual < 100 * CERTAIN and residual > worst / 2):
            break
        worst = residual
        block = np.linalg.qr(_damped(times, block, image, values, floor, components, residual))[0]
        image = times(block)
    strong = values[:components] > width * np.finfo(float).eps * values[0]
    return Whitening(n, sums, block[:, :components][:, strong], values[:components][strong], total)


def _lower_bound(times: Callable, block: np.ndarray, image: np.ndarray) -> float:
    """A value that hardly any eigenvalue is below, from one more step of the Krylov space of ``block``."""
    more = np.linalg.qr(np.hstack([block, image]))[0][:, block.shape[1] :]
    space, images = np.hstack([block, more]), np.hstack([image, times(more)]) if more.shape[1] else image
    inner = space.T @ images
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    return max(0.0, values[0] - np.linalg.norm(images @ turn[:, 0] - values[0] * (space @ turn[:, 0])))


def _damped(times: Callable, block, image, values, floor: float, components: int, residual: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``, small from ``floor`` to the block's least eigenvalue.

    It takes as many passes as the residual needs, but no more than keep the weaker
    components above the rounding errors of the strongest one.
    """
    high = max(values[-1], floor + 1e-9 * values[0])
    centre, half = (high + floor) / 2, (high - floor) / 2
    top, least = (max((v - centre) / half, 1.001) for v in (values[0], values[min(components, len(values)) - 1]))
    needed = np.log(4 * residual / CERTAIN) / np.arccosh(least)
    safe = np.log(1e6 / residual) / max(np.arccosh(top) - np.arccosh(least), 1e-9)
    # The polynomial is scaled to 1 at the largest eigenvalue, so that nothing overflows.
    scale = 1 / top
    before, now = block, (image - centre * block) * (scale / half)
    for _ in range(int(max(1, np.ceil(min(needed, safe)))) - 1):
        following = 1 / (2 * top - scale)
        before, now = now, (times(now) - centre * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of every vector and component.

    ``deviation`` is the squared distance from the mean times n squared, exact.
    ``identity_error`` is measured on the whitened values: the largest entry of
    their covariance minus the identity.
    """
    n, count = model.n, len(model.variance)
    mean, scaled = model.sums / n, model.axes / np.sqrt(model.variance)

    def moments(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled
        return np.vstack([w.T @ w, w.sum(axis=0)])

    found = _summed(vectors, moments, "double").reshape(count + 1, count) / n
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(count)).max())
    # n * x - sums is n * (x - middle) - rest, whose parts stay small.
    middle = model.sums // n
    rest = model.sums - n * middle

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                away = x - middle
                flat = pa.array(((x - mean) @ scaled).ravel())
                yield pa.record_batch(
                    {
                        "vec_id": batch.column("vec_id"),
                        "squares": pa.array((away * away).sum(axis=1)),
                        "mixed": pa.array((away * rest).sum(axis=1)),
                        "values": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * count, flat),
                    }
                )

    rows = vectors.mapInArrow(work, "vec_id long, squares long, mixed long, values array<double>")
    whole = "decimal(38,0)"
    size = F.lit(n).cast(whole)
    deviation = size * size * F.col("squares") - F.lit(2) * size * F.col("mixed") + F.lit(sum(int(r) ** 2 for r in rest)).cast(whole)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variance])
    return rows.select("vec_id", deviation.cast(whole).alias("deviation"), F.posexplode("values").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whiten(embeddings: DataFrame, components: int = 8, embedding: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """:func:`whitened` for a table of embeddings, fitted on all of it."""
    vectors = store(whole_vectors(embeddings, embedding, vec_id), "vectors")
    model = fit(vectors, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], COLUMNS)
    return whitened(vectors, model)
