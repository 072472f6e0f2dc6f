"""Steps that several corpus operators share: stored tables, unions, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.fs import remove_own_folder
from perigee.session import work_folder


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    What follows starts from files that every executor can reach, so a lost
    executor costs no recomputation of the steps before.
    """
    path = f"{work_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def for_each_row(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)``, for a change that tells rows apart by their ``doc_id`` and returns that column.

    Where ids are null or repeat, every row is a document of its own: the change
    sees new ids in the order of the old ones (null first), which then come back.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return change(docs)
    given = "given_id"
    while given in docs.columns:
        given += "_"
    ordered = docs.withColumn(given, F.col("doc_id")).orderBy("doc_id", F.xxhash64("text"))
    numbered = store(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "numbered")
    changed = change(numbered)
    names = [c for c in changed.columns if c != given]
    return changed.select(*(F.col(given).alias(c) if c == "doc_id" else F.col(f"`{c}`") for c in names))


def join_counted(rows: DataFrame, table: DataFrame, key: str, copies: str, share: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``table`` for their ``key``, however many rows a key has.

    ``table`` has every key once and the number of its ``rows`` as ``copies``. Keys with
    over one in ``share`` of all rows, which can't be more than ``share`` keys, are broadcast; so no
    key brings more than that part of the rows into one task.
    """
    total = table.agg(F.sum(copies)).first()[0] or 0
    hot = F.col(copies) > total // share
    common = F.broadcast(table.where(hot))
    rest = rows.join(F.broadcast(table.where(hot).select(key)), key, "left_anti").join(table.where(~hot), key)
    return rows.join(common, key).unionByName(rest)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut rows sorted by their first column anew, so that all rows of a value are in one batch."""
    held = []
    for batch in batches:
        if batch.num_rows:
            values = batch.column(0).to_numpy()
            last = int(np.searchsorted(values, values[-1]))
            if last:
                yield pa.concat_batches([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of each pair (left[i], right[i]) in place.

    ``labels[x]`` is the smallest member of x's set, before and after.
    """
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (up := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = up


def components(links: DataFrame) -> DataFrame:
    """The connected component of every linked id: ``node``, ``component`` (its smallest id).

    ``links`` has two long columns, whose order and repeats don't matter; a
    link of an id with itself or with null is ignored. Alternates large-star
    and small-star steps, each of which replaces the links of an id by links
    to the smallest neighbour, until every link points to the smallest id. The
    links live in tables in the shared folder; no step gathers an id's
    neighbours in one place.
    """
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    links = store(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct(),
        "links",
    )
    before = None
    while True:
        size, mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if (size, mark) == before or not size:
            return links.select("node", F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        before = (size, mark)
        both = links.union(links.select("low", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
        wide = (
            both.join(least, "node")
            .where("low > node")
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
            .distinct()
        )
        least = wide.groupBy("node").agg(F.min("low").alias("least"))
        small = (
            wide.join(least, "node")
            .where("low > least")
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
            .union(least)
            .distinct()
        )
        old, links = links, store(small, "links")
        for path in {file.rpartition("/")[0] for file in old.inputFiles()}:
            remove_own_folder(spark, path)
