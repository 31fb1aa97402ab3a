"""Whitening of embeddings: uncorrelated components of unit variance.

The components are the strongest eigenvectors of the covariance of all distinct
vectors. The covariance itself is never formed. A block of trial vectors Q, wider
than the components sought, passes through rounds of three steps:

1. a Chebyshev polynomial of the covariance, which grows on the wanted part of the
   spectrum and stays small on the rest. Each degree is one distributed pass that
   sums XᵀXQ over all vectors, centred before they are multiplied;
2. a QR decomposition, which keeps the block well conditioned;
3. Rayleigh-Ritz: the eigenvectors within the block, and how far the covariance
   moves each off its own direction. The rounds end once that distance is certified
   to be at rounding level for every component.

Embeddings are first turned into whole numbers, so sums, and each vector's distance
to the mean, are exact. Tasks return one small matrix each, and these are summed in
two steps, so the data that reach Spark's driver don't grow with the rows.

Defined results: vectors that are null or hold a null, a value that is not finite or
one of over 10 digits are left out; so are vectors of another length than most
(the longer one on a tie). Components without variance don't exist, so a table
with one distinct vector gives no rows, like an empty one. Repeated rows
count once in the fit and get equal results. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.batches import slices
from tripscope.llm.components import written
from tripscope.sources.tables import read_table

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
LARGEST = 10**10
# The block holds this many trial vectors for each component, and each round is a polynomial of this degree.
BLOCK_FACTOR, DEGREE, MOST_ROUNDS = 3, 10, 60
# Certified once the residual is at most this share of the largest eigenvalue.
TOLERANCE = 1e-13


@dataclass
class Whitening:
    """Sums of ``n`` distinct vectors, and the strongest components of their covariance in falling order."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums)

    def transform(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.eigenvalues)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean: whole parts are subtracted exactly, so large offsets cost no precision."""
    whole = sums // n
    return (x - whole) - (sums - whole * n) / n


def whole_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Ids with ``x``, the embedding as whole numbers; vectors that can't be used are left out."""
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("v").isNotNull() & F.forall("v", lambda c: F.coalesce(F.abs(c) < LARGEST / scale, F.lit(False)))
    )
    length = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kept = rows.where(F.size("v") == (length.size if length else 0))
    return kept.select("id", F.transform("v", lambda c: F.floor(c * scale) + offset).alias("x")).withColumnRenamed("id", id_col)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(fit: DataFrame, partial: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``partial(x)`` over all blocks of vectors ``x``."""

    def per_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for b in slices(batches, rows=4096, text_bytes=64 << 20):
            total += partial(_matrix(b.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for b in batches:
            for part in b.column(0).to_pylist():
                total += np.frombuffer(part).reshape(shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    parts = fit.select("x").mapInArrow(per_task, "total binary")
    tasks = fit.rdd.getNumPartitions()
    if tasks > 32:
        parts = parts.repartition(math.isqrt(tasks)).mapInArrow(add, "total binary")
    return np.sum([np.frombuffer(r.total).reshape(shape) for r in parts.collect()], axis=0)


def fit(vectors: DataFrame, components: int = COMPONENTS, vector_col: str = "x", seed: int = 1) -> Whitening | None:
    """Find the strongest components of the distinct vectors, or ``None`` if they have no variance."""
    distinct = written(vectors.select(F.col(vector_col).alias("x")).distinct(), "whitening_fit")
    by_place = distinct.select(F.posexplode("x").alias("place", "c")).groupBy("place").agg(F.sum(F.col("c").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n"))
    rows = by_place.orderBy("place").collect()
    if not rows:
        return None
    n, sums = rows[0].n, np.array([int(r.s) for r in rows])
    d = len(sums)

    def covariance_times(q: np.ndarray) -> np.ndarray:
        shared = distinct.sparkSession.sparkContext.broadcast(q)

        def partial(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, n, sums)
            return centred.T @ (centred @ shared.value)

        return _summed(distinct, partial, q.shape) / n

    trace = float(_summed(distinct, lambda x: np.sum(_centred(x, n, sums) ** 2, keepdims=True), (1, 1))[0, 0]) / n
    if trace <= 0:
        return None
    width = min(d, BLOCK_FACTOR * components)
    wanted = min(d, components)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, width)))[0]
    image, best = covariance_times(block), math.inf
    for _ in range(MOST_ROUNDS):
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / values[0]
        # Rounding may stop the descent just above the tolerance; then another round no longer helps.
        if residual <= TOLERANCE or (residual < 100 * TOLERANCE and residual > best / 2):
            break
        best = min(best, residual)
        # The unwanted spectrum lies between zero and the block's least value.
        centre = half = max(values[-1], 1e-12 * values[0]) / 2
        growth = half / (values[0] - centre)
        scale = growth
        before, now = block, (image - centre * block) * (growth / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / growth - scale)
            before, now = now, (covariance_times(now) - centre * now) * (2 * following / half) - before * (scale * following)
            scale = following
        block = np.linalg.qr(now)[0]
        image = covariance_times(block)
    else:
        raise RuntimeError(f"components are off by {residual:.1e} after {MOST_ROUNDS} rounds")
    real = values[:wanted] > d * np.finfo(float).eps * values[0]
    found = Whitening(n, sums, values[:wanted][real], block[:, :wanted][:, real], trace)
    k = int(real.sum())

    def products(x: np.ndarray) -> np.ndarray:
        z = found.transform(x)
        return np.vstack([z.T @ z, z.sum(axis=0)])

    moments = _summed(distinct, products, (k + 1, k)) / n
    found.identity_error = float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())
    return found


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of (n * x - sums)² per vector, exact; null beyond the range of 64 bits."""
    whole = sums // n
    parts, rest = x - whole, sums - whole * n
    if len(x) and (float(np.abs(parts).max()) + 1) * n < math.sqrt(2**62 / x.shape[1]):
        return ((parts * n - rest) ** 2).sum(axis=1).tolist()
    exact = ((parts.astype(object) * n - rest.astype(object)) ** 2).sum(axis=1)
    return [int(v) if v < 2**63 else None for v in exact]


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """Every vector projected on every component: ``component`` (from 1), ``deviation`` and ``whitened``."""
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, component int, deviation long, whitened double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, k = shared.value, len(shared.value.eigenvalues)
        for b in slices(batches, rows=4096, text_bytes=64 << 20):
            x = _matrix(b.column(1))
            row = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0).take(row),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(_deviations(x, model.n, model.sums), pa.int64()).take(row),
                    pa.array(model.transform(x).ravel()),
                ],
                names=["id", "component", "deviation", "whitened"],
            )

    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).mapInArrow(project, schema).withColumnRenamed("id", id_col)


def whitened_embeddings(embeddings: DataFrame) -> DataFrame:
    """Whitened components of all usable embeddings, with how well the whitening holds."""
    vectors = whole_vectors(embeddings)
    model = fit(vectors)
    found = whiten(vectors, model)
    shares = [] if model is None else [float(e) / model.trace for e in model.eigenvalues]
    explained = F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("component"))
    return found.select(
        "vec_id",
        "component",
        F.lit(model and model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(model and model.identity_error).cast("double").alias("identity_error"),
    )


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitening of the stored embeddings."""
    return whitened_embeddings(read_table(spark, data_dir, "embeddings"))
