"""Whitening of embeddings: every distinct quantised vector is weighted by its copies and whitened once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.llm.tables import join_counted, store

#: A vector that can be whitened: not null or empty, and without a null, non-finite or absurdly large component.
USABLE = "size(embedding) > 0 AND NOT exists(embedding, c -> c IS NULL OR isnan(c) OR abs(c) > 1e12)"
#: Components with less than this share of the largest one's variance have none but rounding errors.
LEAST_VARIANCE = 1e-12
RESULT = "key struct<a:long,b:long>, n long, deviation decimal(38,0), whitened array<double>, explained array<double>"


def exact(whole: np.ndarray, bound: int) -> np.ndarray:
    """``whole`` as it is if results up to ``bound`` fit 64 bits, else as Python's unlimited numbers."""
    return whole if bound < 1 << 62 else whole.astype(object)


@dataclass
class Whitening:
    """How vectors of one length are whitened: ``n`` of them sum up to ``sums``, and ``axes`` are the scaled components."""

    n: int
    sums: list[int]
    axes: np.ndarray | None = None
    explained: np.ndarray | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - sums / n``: whole numbers are subtracted first, so that nothing is rounded but the last step."""
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole) - rest

    def deviation(self, x: np.ndarray) -> list[int]:
        """The exact sum of ``(n * x - sums) ** 2`` over the components of each vector."""
        apart = x - np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums])
        bound = (self.n * (int(np.abs(apart).max()) + 1)) ** 2 * x.shape[1]
        return ((self.n * exact(apart, bound) - rest) ** 2).sum(axis=1).tolist()


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of the vectors ``x``: its rows and their matrix."""
    vectors = batch.column("x")
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        yield length, own, vectors.take(pa.array(own)).flatten().to_numpy().reshape(-1, length)


def _summed(classes: DataFrame, kind: str, value: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The sum of ``value(length, x, weights)`` over all classes, by length; a task sends one row for each number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, own, x in _by_length(batch):
                sums[length] = sums.get(length, 0) + value(length, x, batch.column("weight").to_numpy()[own])
        for length, total in sums.items():
            columns = [pa.array(np.full(total.size, length)), pa.array(np.arange(total.size))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(total.ravel().tolist(), pa.decimal128(38, 0) if kind != "double" else pa.float64())],
                ["length", "place", "value"],
            )

    rows = classes.select("x", "weight").mapInArrow(add, f"length long, place long, value {kind}")
    found = rows.groupBy("length", "place").agg(F.sum("value").cast(kind).alias("value")).orderBy("length", "place").toArrow()
    length, values = found["length"].to_numpy(), found["value"].to_pylist()
    return {n: np.array([values[i] for i in np.flatnonzero(length == n)]) for n in np.unique(length).tolist()}


def _covariance(classes: DataFrame, models: dict[int, Whitening], whitened: bool) -> dict[int, np.ndarray]:
    """The covariance of the centred vectors, or of the whitened ones, which have a mean of zero too."""

    def products(length: int, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = models[length].centred(x)
        if whitened:
            centred = centred @ models[length].axes
        return (centred * weights[:, None]).T @ centred

    found = _summed(classes, "double", products)
    return {length: sums.reshape(round(len(sums) ** 0.5), -1) / models[length].n for length, sums in found.items()}


def whiten(
    vectors: DataFrame, components: int = 32, weighted: bool = True, steps: int = 64, origin: int = 1_000_000
) -> DataFrame:
    """Project embeddings on their strongest principal components, each scaled to a variance of one.

    A component c of an ``embedding`` becomes the whole number ``floor(steps * c) + origin``.
    Vectors that are then equal form a class, which counts in mean and covariance as often as it
    has members, or once if not ``weighted``. Sums are exact, and the covariance is summed from centred
    vectors. Each class is whitened once and joined back to its members.

    Returns for every usable row of ``vectors`` its ``vec_id``, ``n`` (the vectors fitted), ``deviation``
    (the exact sum of (n * x - sum of x)^2 over the components), and in order of falling variance the
    ``whitened`` values and the share of the variance that each component has ``explained``; a component without variance is
    left out. ``identity_error`` is the largest absolute difference of the whitened vectors' covariance from the identity.
    Null and empty vectors, and those with a null, non-finite or absurdly large component (over 1e12) give no row.
    Vectors of different lengths are whitened each among their own. The driver holds one matrix of length times length for each.
    """
    quantised = vectors.where(USABLE).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long") + origin).alias("x")
    )
    keyed = quantised.withColumn("key", F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit(1), "x").alias("b")))
    counted = keyed.groupBy("key").agg(F.count("*").alias("copies"), F.first("x").alias("x"))
    classes = store(counted.withColumn("weight", F.col("copies") if weighted else F.lit(1).cast("long")), "vector-classes")

    def total(_: int, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        n = int(weights.sum())
        return np.append(weights @ exact(x, n * int(np.abs(x).max())), n)

    sums = _summed(classes, "decimal(38,0)", total)
    models = {length: Whitening(int(own[-1]), [int(s) for s in own[:-1]]) for length, own in sums.items()}
    for length, covariance in _covariance(classes, models, False).items():
        variance, axes = (a[..., ::-1] for a in np.linalg.eigh(covariance))
        kept = min(components, int((variance > variance[0] * LEAST_VARIANCE).sum()))
        axes = axes[:, :kept] / np.sqrt(variance[:kept])
        models[length] = replace(
            models[length], axes=axes, explained=variance[:kept] / max(np.trace(covariance), np.finfo(float).tiny)
        )
    errors = [np.abs(c - np.eye(len(c))).max(initial=0) for c in _covariance(classes, models, True).values()]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, own, x in _by_length(batch):
                model = models[length]
                whitened = model.centred(x) @ model.axes
                lists = [pa.array(list(rows), pa.list_(pa.float64())) for rows in (whitened, [model.explained] * len(own))]
                deviation = pa.array(model.deviation(x), pa.decimal128(38, 0))
                columns = [batch.column("key").take(pa.array(own)), pa.array(np.full(len(own), model.n)), deviation, *lists]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n", "deviation", "whitened", "explained"])

    results = classes.select("key", "x").mapInArrow(project, RESULT).join(classes.select("key", "copies"), "key")
    joined = join_counted(keyed.select("vec_id", "key"), store(results, "whitened"), "key", "copies")
    return joined.select(
        "vec_id", "n", "deviation", "whitened", "explained", F.lit(float(max(errors, default=0))).alias("identity_error")
    )
