"""A quality classifier: ridge scores on random Fourier features of text statistics, calibrated by isotonic regression."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perigee.llm.tables import store

#: Bytes counted together: what a text has of each, for every character that isn't white space, is a statistic.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"|<>{}[]=_/\\", b"#*$%&@+~^", b"'\"()-`"]
_KIND_OF_BYTE = np.full(256, len(KINDS))
for _i, _kind in enumerate(KINDS):
    _KIND_OF_BYTE[list(_kind)] = _i
_KIND_OF_BYTE[list(b" \t\n\x0b\x0c\r")] = len(KINDS) + 1

STATISTICS = len(KINDS) + 7


def text_statistics(data: bytes) -> list[float]:
    """What the classifier knows of a text in UTF-8: its make-up, length and repetition, in about equal ranges."""
    kinds = np.bincount(_KIND_OF_BYTE[np.frombuffer(data, np.uint8)], minlength=len(KINDS) + 2)
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    often = Counter(words)
    dense = max(int(kinds[:-1].sum()), 1)
    n = max(len(words), 1)
    return [
        *np.sqrt(kinds[: len(KINDS)] / dense).tolist(),
        float(np.log1p(len(words))),
        float(np.log(dense / n + 1)),
        float(np.log1p(len(often)) / np.log1p(n)),
        max(often.values(), default=0) / n,
        sum(times > 1 for times in often.values()) / max(len(often), 1),
        1 - len(set(lines)) / max(len(lines), 1),
        float(np.log1p(len(lines) / n)),
    ]


def with_statistics(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, and ``x``, the statistics of each whole text; a null text is an empty one."""

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(text or b"") for text in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))

    return docs.select(*columns, F.arrow_udf(measure, "array<double>")("text").alias("x"))


def pool_adjacent_violators(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never falling sequence with the least weighted squared distance to ``values``."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, size = blocks.pop()
            low = blocks[-1]
            low[:] = [(low[0] * low[1] + value * weight) / (low[1] + weight), low[1] + weight, low[2] + size]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


@dataclass
class QualityModel:
    """Random Fourier features of the statistics, their ridge weights, and the calibration of the scores."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: np.ndarray | None = None
    chances: np.ndarray | None = None

    def features(self, x: np.ndarray) -> np.ndarray:
        """A constant, and cosines whose products stand for a Gaussian kernel between the statistics."""
        waves = np.cos(np.clip((x - self.centre) / self.spread, -5, 5) @ self.directions + self.phases)
        return np.hstack([np.ones((len(x), 1)), waves * np.sqrt(2 / len(self.phases))])

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The calibrated chance of label 1."""
        return np.interp(self.features(x) @ self.weights, self.steps, self.chances)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def train(
    labelled: DataFrame, features: int = 200, width: float = 4.0, ridge: float = 1.0, folds: int = 5, bins: int = 1000, seed: int = 42
) -> QualityModel | None:
    """Learn from all rows of ``labelled``: ``x`` of ``with_statistics`` and ``label``, from 0 to 1; None without rows.

    Every task sums the normal equations of its rows, Spark sums these by fold, and
    the driver, which gets ``features`` squared numbers a fold, solves them with ``ridge`` as penalty.
    The calibration learns from scores by weights that haven't seen a row's own fold,
    counted in ``bins``, so its chances hold for new texts as well. ``width`` is
    that of the kernel, in standard deviations of a statistic.
    """
    of = lambda i: F.col("x")[i]
    moments = [f(of(i)) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]
    n, *found = labelled.agg(F.count("*"), *moments).first()
    if not n:
        return None
    found = np.array(found).reshape(-1, 2)
    random = np.random.default_rng(seed)
    directions = random.standard_normal((STATISTICS, features)) / width
    model = QualityModel(found[:, 0], np.maximum(found[:, 1], 0.02), directions, random.random(features) * 2 * np.pi)
    size = features + 1
    upper = np.triu_indices(size + 1)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((folds, size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                own = np.hstack([model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()[:, None]])
                fold = batch.column(2).to_numpy()
                for i in range(folds):
                    sums[i] += own[fold == i].T @ own[fold == i]
        for i in np.flatnonzero(sums[:, 0, 0]).tolist():
            columns = [pa.array(np.full(len(upper[0]), i)), pa.array(np.arange(len(upper[0]))), pa.array(sums[i][upper])]
            yield pa.RecordBatch.from_arrays(columns, ["fold", "place", "value"])

    rows = labelled.select("x", F.col("label").cast("double"), F.pmod(F.xxhash64("x"), F.lit(folds)).alias("fold"))
    summed = rows.mapInArrow(equations, "fold long, place long, value double").groupBy("fold", "place").agg(F.sum("value")).toArrow()
    fold, place, value = (column.to_numpy() for column in summed.columns)
    sums = np.zeros((folds, size + 1, size + 1))
    sums[fold, upper[0][place], upper[1][place]] = sums[fold, upper[1][place], upper[0][place]] = value
    penalty = np.diag([1e-6, *np.full(features, ridge)])

    def solve(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(equations[:-1, :-1] + penalty, equations[:-1, -1])

    model.weights = solve(sums.sum(axis=0))
    others = np.array([solve(sums.sum(axis=0) - own) for own in sums])

    def unseen(x: pa.Array, fold: pa.Array) -> pa.Array:
        scores = (model.features(_matrix(x)) * others[fold.to_numpy()]).sum(axis=1) if len(x) else np.zeros(0)
        return pa.array(np.rint(np.clip(scores, -0.5, 1.5) * bins).astype(np.int64))

    binned = rows.groupBy(F.arrow_udf(unseen, "long")("x", "fold").alias("bin")).agg(F.avg("label"), F.count("*"))
    at, label, count = (column.to_numpy() for column in binned.orderBy("bin").toArrow().columns)
    model.steps, model.chances = at / bins, np.clip(pool_adjacent_violators(label, count.astype(float)), 0, 1)
    return model


def score(model: QualityModel | None, x: Column) -> Column:
    """The chance, from 0 to 1, that texts with the statistics ``x`` have label 1; 0.5 if nothing was learned."""

    def predict(x: pa.Array) -> pa.Array:
        return pa.array(model.scores(_matrix(x)) if len(x) else np.zeros(0))

    return F.arrow_udf(predict, "double")(x) if model else F.lit(0.5)


def held_out() -> Column:
    """True for the third of the documents, by ``doc_id``, from which nothing is learned, and for those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score whole texts for quality, as ``labels`` (``doc_id``, ``quality`` 0 or 1) marks it.

    Only the text is an input of a score. The model learns from the labelled documents that aren't ``held_out``; one with
    several labels counts with their mean, and null labels count as none. Returns ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from 0.5), a row for every row of ``docs``. Empty and null texts are scored like any other.
    """
    measured = store(with_statistics(docs.withColumn("held_out", held_out()), "doc_id", "held_out"), "text-statistics")
    label = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.avg("quality").alias("label")).where("label IS NOT NULL")
    model = train(store(measured.where("NOT held_out").join(label, "doc_id").select("x", "label"), "labelled"))
    scored = measured.select("doc_id", "held_out", score(model, F.col("x")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
