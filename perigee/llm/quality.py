"""Quality rules: basic limits, and robust outliers among documents of one language and source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.llm.tables import store

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
WHITE_SPACE, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"

#: The transformed statistics whose outliers are rejected, each with the least spread
#: (standard deviation) that counts as ordinary: most texts have no symbol or repeat at all.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_dup_lines / n_words)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

#: The clusters of a document, each a part of the one before: all documents, its language, its source within that.
LEVELS = ("every", "lang", "both")


def text_statistics(data: bytes) -> tuple[int, ...]:
    """The STATISTICS of a text in UTF-8: words end at ASCII white space.

    These are its words, their characters, its symbols, the lines with a word that equal
    an earlier line, and the words in three-word windows that occur more than once.
    """
    words = data.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data.translate(None, WHITE_SPACE).decode()),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def chi_square_share(x: float, freedom: int) -> float:
    """The share of a chi-square distribution below ``x``."""
    if x <= 0:
        return 0.0
    term = total = exp(freedom / 2 * log(x / 2) - x / 2 - lgamma(freedom / 2 + 1))
    n = freedom / 2
    while term > total * 1e-16:
        n += 1
        term *= x / 2 / n
        total += term
    return total


def chi_square_limit(tail: float, freedom: int) -> float:
    """The value that a chi-square variable exceeds with probability ``tail``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - chi_square_share(middle, freedom) > tail else (low, middle)
    return high


def _estimates(moments: DataFrame, inflate: float) -> DataFrame:
    """Per cluster the centre, the mean products and the inverse covariance, from the first two."""
    size = len(FEATURES)
    floor = np.diag(np.square(list(FEATURES.values())))

    def invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            centres = np.array(frame["centre"].tolist()).reshape(-1, size)
            products = np.array(frame["products"].tolist()).reshape(-1, size, size)
            spread = (products - centres[:, :, None] * centres[:, None, :]) * inflate + floor
            yield frame.assign(inverse=list(np.linalg.inv(spread).reshape(-1, size**2)))

    columns = moments.select(F.col("cluster").alias("own"), "centre", "products")
    schema = "own string, centre array<double>, products array<double>, inverse array<double>"
    return store(columns.mapInPandas(invert, schema), "estimates")


def robust_distances(points: DataFrame, core: float = 0.5, steps: tuple[int, ...] = (2, 2, 4), weight: float = 100) -> DataFrame:
    """Squared Mahalanobis distances from minimum-covariance-determinant estimates.

    ``points`` has ``x``, an array of the FEATURES, and the cluster of each of the LEVELS among its columns. Starting at the
    medians, each concentration step takes the ``core`` share of a cluster's
    points with the smallest distances and computes mean and covariance from
    these anew. Every step is an aggregation over all points.

    Each cluster starts from the estimates of the larger one that it belongs to, whose core counts in
    its own as ``weight`` points more. So a small cluster leans on its language, a large one goes by its
    own points, and no size makes a difference in kind. Returns ``points`` with ``distance``, by their last cluster.
    """
    size, limit = len(FEATURES), chi_square_limit(1 - core, len(FEATURES))
    inflate = core / chi_square_share(limit, size + 2)
    pairs = [(i, j) for i in range(size) for j in range(size)]
    distance = " + ".join(f"(x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}]) * inverse[{i * size + j}]" for i, j in pairs)

    def measured(estimates: DataFrame, level: str) -> DataFrame:
        return points.join(estimates, F.expr(f"{level} = own")).withColumn("distance", F.expr(distance)).drop(*estimates.columns)

    middle = F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(size)))
    medians = points.groupBy(F.col(LEVELS[0]).alias("cluster")).agg(middle.alias("centre"))
    still = F.expr("transform(sequence(0, {0}), k -> centre[k div {1}] * centre[k % {1}])".format(size**2 - 1, size))
    estimates, larger = _estimates(medians.withColumn("products", still), inflate), None
    for level, above, rounds in zip(LEVELS, (LEVELS[0], *LEVELS), steps):
        if level != above:
            larger = estimates.select(F.col("own").alias("above"), *(F.col(c).alias(f"larger_{c}") for c in ("centre", "products")))
            parts = points.select(F.col(level).alias("part"), above).distinct().join(estimates, F.expr(f"{above} = own"))
            estimates = store(parts.drop("own", above).withColumnRenamed("part", "own"), "starts")
        for _ in range(rounds):
            near = measured(estimates, level)
            # Stored, the edges have a known size: a row per cluster, which spares the points a shuffle.
            edge = store(
                near.groupBy(F.col(level).alias("own")).agg(F.percentile_approx("distance", core, 1000).alias("edge")), "edges"
            )
            cores = (
                near.join(edge, F.expr(f"{level} = own"))
                .where("distance <= edge")
                .groupBy(F.col(level).alias("cluster"))
                .agg(
                    F.first(above).alias("above"),
                    F.count("*").alias("n"),
                    F.array(*(F.avg(F.col("x")[i]) for i in range(size))).alias("centre"),
                    F.array(*(F.avg(F.col("x")[i] * F.col("x")[j]) for i, j in pairs)).alias("products"),
                )
            )
            if larger:
                joined = cores.join(larger, "above")
                for name in ("centre", "products"):
                    mean = f"zip_with({name}, larger_{name}, (own, other) -> (n * own + {weight} * other) / (n + {weight}))"
                    joined = joined.withColumn(name, F.expr(mean))
                cores = joined
            estimates = _estimates(cores, inflate)
    return measured(estimates, LEVELS[-1])


def judge_quality(docs: DataFrame, tail: float = 1e-6) -> DataFrame:
    """Judge whole texts by basic limits and by how far they lie from others of their language and source.

    A document fails the base rules with under 50 words or with over half its words in
    repeated three-word windows. The others are held against robust estimates for
    their language and source, and rejected where a distance like theirs has a
    chance of less than ``tail``. The estimates of a source with few documents lean on those of its language, and these
    on all documents (see ``robust_distances``).

    Returns ``doc_id``, the STATISTICS, ``base_failed``, ``distance`` (null if
    ``base_failed``) and ``kept``. A null text is an empty one, and null is a language or
    source like any other. There is a row for every row of ``docs``, whatever its ``doc_id``.
    """

    def statistics(texts: pa.Array) -> pa.Array:
        columns = np.array([text_statistics(x or b"") for x in texts.cast(pa.binary()).to_pylist()], np.int64)
        return pa.StructArray.from_arrays([pa.array(x) for x in columns.reshape(-1, 5).T], list(STATISTICS))

    schema = ", ".join(f"{name} long" for name in STATISTICS)
    clusters = [F.lit("{}"), F.to_json(F.struct("lang")), F.to_json(F.struct("lang", "source"))]
    counted = store(
        docs.select("doc_id", "lang", "source", F.arrow_udf(statistics, schema)("text").alias("s"))
        .select("doc_id", *(cluster.alias(level) for cluster, level in zip(clusters, LEVELS)), "s.*")
        .withColumn("base_failed", F.expr(BASE_FAILED)),
        "text-statistics",
    )
    judged = robust_distances(counted.where("NOT base_failed").withColumn("x", F.array(*map(F.expr, FEATURES))))
    failed = counted.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    columns = ["doc_id", *STATISTICS, "base_failed", "distance"]
    kept = F.coalesce(F.col("distance") <= chi_square_limit(tail, len(FEATURES)), F.lit(False))
    return judged.select(*columns).union(failed.select(*columns)).withColumn("kept", kept)
