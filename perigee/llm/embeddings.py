"""Near-duplicate embeddings by Euclidean (p-stable) hashing and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perigee.llm.tables import components, join_counted, merge_labels, store, whole_groups

#: A vector that can have a cosine: no null or non-finite component, and one that isn't zero.
USABLE = """{0} IS NOT NULL AND NOT exists({0}, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))
    AND exists({0}, x -> x <> 0)"""


def meeting_chance(distance: float, width: float) -> float:
    """The chance that a random projection cut into cells of ``width`` puts two points ``distance`` apart in one cell."""
    x = width / distance
    return erf(x / sqrt(2)) - 2 / (sqrt(2 * pi) * x) * (1 - exp(-x * x / 2))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Projections:
    """``tables`` hashes of unit vectors, each from ``cells`` quantised random projections."""

    def __init__(self, dimension: int, tables: int, cells: int, width: float, seed: int):
        random = np.random.default_rng([seed, dimension])
        self.directions = random.standard_normal((dimension, tables * cells)) / width
        self.shifts = random.random(tables * cells)
        self.mixers = random.integers(1, 1 << 62, (tables, cells)) * 2 + 1

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """A row per vector with its bucket in each table: the table's number and 32 hashed bits."""
        cells = np.floor(units @ self.directions + self.shifts).astype(np.int64)
        hashes = (cells.reshape(len(units), *self.mixers.shape) * self.mixers).sum(axis=2).view(np.uint64) >> 32
        return hashes.astype(np.int64) + (np.arange(len(self.mixers)) << 32)


def _bucket_rows(batches: Iterator[pa.RecordBatch], tables: int, *projection) -> Iterator[pa.RecordBatch]:
    """(bucket, class_id) for every table, from rows (class_id, vector)."""
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), batch.column(1)
        lengths = vectors.value_lengths().to_numpy()
        for dimension in np.unique(lengths).tolist():
            own = lengths == dimension
            flat = vectors.filter(pa.array(own)).flatten().to_numpy().astype(np.float64)
            buckets = Projections(dimension, tables, *projection).buckets(unit_rows(flat.reshape(-1, dimension)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets.ravel()), pa.array(np.repeat(ids[own], tables))], ["bucket", "class_id"]
            )


def _cell_links(
    cells: pa.RecordBatch, threshold: float, tables: int, *projection
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each cell of vectors: those with links, the smallest that each reaches, and how many vectors each links with.

    A pair counts in the first table only in which it shares a bucket.
    """
    cell, bucket, first_side, ids, copies = (cells.column(i).to_numpy(zero_copy_only=False) for i in range(5))
    vectors = cells.column(5)
    lengths = vectors.value_lengths().to_numpy()
    # Vectors of several lengths can share a hash; each length is a cell of its own.
    order = np.lexsort((lengths, cell))
    cell, bucket, first_side, ids, copies, lengths = (x[order] for x in (cell, bucket, first_side, ids, copies, lengths))
    vectors = vectors.take(pa.array(order))
    starts = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (lengths[1:] != lengths[:-1])))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(cell)]):
        if end - start < 2:
            continue
        flat = vectors.slice(start, end - start).flatten().to_numpy().astype(np.float64)
        units = unit_rows(flat.reshape(end - start, -1))
        a, b = np.nonzero(np.triu(units @ units.T >= threshold, 1))
        side, own = first_side[start:end], bucket[start:end]
        wanted = (own[a] == own[b]) & (side.all() | (side[a] != side[b]))
        a, b = a[wanted], b[wanted]
        if not len(a):
            continue
        table = int(own[a[0]] >> 32)
        linked, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        earlier = Projections(units.shape[1], tables, *projection).buckets(units[linked])[:, :table]
        new = np.ones(len(a), bool)
        for column in earlier.T:
            new &= column[place[: len(a)]] != column[place[len(a) :]]
        a, b = a[new], b[new]
        labels, links = np.arange(end - start), np.zeros(end - start, np.int64)
        merge_labels(labels, a, b)
        np.add.at(links, a, copies[start:end][b])
        np.add.at(links, b, copies[start:end][a])
        own_ids, linked = ids[start:end], np.flatnonzero(links)
        yield own_ids[linked], own_ids[labels[linked]], links[linked]


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss: float = 0.001,
    width: float = 2.0,
    strangers: int = 64,
    cell_rows: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``threshold``.

    Equal vectors are one class. A class falls into a bucket in each of several
    tables, by random projections of its unit vector cut into cells of
    ``width``. So many projections make a bucket that an unrelated class meets
    about ``strangers`` others in it, and there are so many tables that a pair
    right at the threshold meets nowhere with a chance of ``miss``. What meets is
    compared exactly. Buckets of over ``cell_rows`` classes are cut into parts,
    each pair of which is a cell of its own, so no task has to hold a whole one.

    ``vectors`` has an integer ``vec_id`` and an array ``embedding`` of
    float or double. Returns ``vec_id``, ``n_links`` (other vectors linked
    directly, copies included) and ``component_id``, the smallest ``vec_id`` that
    links reach. Vectors that are null, zero, empty or hold a null or non-finite
    component link with nothing; nor do vectors of different lengths, or without a
    ``vec_id``. Rows that repeat a ``vec_id`` are vectors of their own, each with its own links.
    """
    key = F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
    keyed = vectors.select("vec_id", "embedding", F.when(F.expr("vec_id IS NOT NULL AND " + USABLE.format("embedding")), key).alias("key"))
    classes = store(
        keyed.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("vector"))
        .withColumn("class_id", F.monotonically_increasing_id()),
        "vector-classes",
    )
    far, near = sqrt(2), sqrt(2 - 2 * threshold)
    count = max(classes.count(), 1)
    cells = max(1, ceil(log(count / strangers) / -log(meeting_chance(far, width))))
    tables = ceil(log(miss) / log(1 - meeting_chance(near, width) ** cells))
    projection = (tables, cells, width, seed)

    def links(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(rows):
            if found := list(_cell_links(group, threshold, *projection)):
                columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["node", "low", "links"])

    buckets = store(
        classes.select("class_id", "vector").mapInArrow(
            lambda rows: _bucket_rows(rows, *projection), "bucket long, class_id long"
        ),
        "vector-buckets",
    )
    parts = buckets.groupBy("bucket").agg(F.ceil(F.count("*") / cell_rows).alias("parts"), F.count("*").alias("n")).where("n > 1")
    dealt = (
        buckets.join(parts.drop("n"), "bucket")
        .withColumn("own", F.pmod(F.xxhash64("class_id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
            "bucket",
            (F.col("own") <= F.col("other")).alias("first_side"),
            "class_id",
        )
    )
    found = store(
        dealt.join(classes.select("class_id", "copies", "vector"), "class_id")
        .select("cell", "bucket", "first_side", "class_id", "copies", "vector")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(links, "node long, low long, links long"),
        "vector-links",
    )
    degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = components(found.select("node", "low")).withColumnRenamed("node", "member")
    groups = (
        reached.join(classes.select("class_id", "first_id"), F.expr("member = class_id"))
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"), F.count("*").alias("members"))
    )
    reached = join_counted(reached, store(groups, "vector-groups"), "component", "members").select("member", "component_id")
    result = (
        classes.select("key", "class_id", "first_id", "copies")
        .join(degrees, F.expr("class_id = node"), "left")
        .join(reached, F.expr("class_id = member"), "left")
        .select(
            "key",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    return (
        keyed.select("vec_id", "key")
        .join(result, "key", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast(T.LongType()).alias("n_links"),
            F.coalesce("component_id", "vec_id").cast(T.LongType()).alias("component_id"),
        )
    )
