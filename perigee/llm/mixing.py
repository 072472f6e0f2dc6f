"""Mixing sources in chosen proportions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perigee.llm.tables import store

WORD = r"[^\x20\x09-\x0D]+"


def sainte_lague(weights: np.ndarray, seats: int) -> np.ndarray:
    """Seats for each weight: the highest quotients weight / 1, weight / 3, weight / 5 ... win one each.

    Equal quotients win in the order of ``weights``. The lowest winning
    quotient is found by bisection, so the time doesn't grow with the seats.
    """
    won = np.zeros(len(weights), np.int64)
    if seats <= 0 or not weights.sum() > 0:
        return won
    low, high = 0.0, 2.0 * weights.max()
    for _ in range(200):
        quotient = (low + high) / 2
        if np.floor((weights / quotient + 1) / 2).sum() > seats:
            low = quotient
        else:
            high = quotient
    won = np.floor((weights / high + 1) / 2).astype(np.int64)
    won[np.argsort(-weights / (2 * won + 1), kind="stable")[: seats - won.sum()]] += 1
    return won


def targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """``share`` of all sizes, split by weight; no target is over ``most`` times its size, the excess is split again."""
    target, free, left = most * sizes, np.ones(len(sizes), bool), share * sizes.sum()
    while free.any():
        given = left * weights / weights[free].sum()
        over = free & (given >= most * sizes)
        if not over.any():
            target[free] = given[free]
            break
        free &= ~over
        left -= most * sizes[over].sum()
    return target


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    block_words: int = 128,
    shard_words: int = 1_000_000,
    seed: int = 42,
) -> DataFrame:
    """Choose how much of each document a mix of the sources takes, in words.

    The sources, in code-point order with null last, have the ``weights`` in
    turn. The mix has ``share`` times as many words as ``docs``; a source's
    target is its part by weight, but at most ``most`` times its own size. Blocks
    of ``block_words`` words are apportioned to the sources by Sainte-Lague's
    highest quotients, and each source's blocks in the same way to its shards
    of about ``shard_words`` words. A shard lays its documents end to end in an
    order that the seed decides and takes its blocks one after another from a
    block that the seed decides, going round as often as needed.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``spans``, the runs of words taken as
    (first, end) with the end excluded; a whole copy is (0, size). A null text
    has size 0 and no spans. The same documents give the same mix again.
    Rows that repeat a ``doc_id``, or have none, are mixed like any others. Only a row
    per source, or per shard of one source, ever meets in one task.
    """
    sized = store(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes",
    )

    def plan(sources: pd.DataFrame) -> pd.DataFrame:
        key = sources["source"].map(lambda s: (s is None, (s or "").encode()))
        sources = sources.iloc[sorted(range(len(key)), key=key.tolist().__getitem__)]
        size = sources["source_size"].to_numpy(np.float64)
        target = targets(size, np.resize(np.array(weights, np.float64), len(size)), share, most)
        return sources.assign(target=target, blocks=sainte_lague(target, round(target.sum() / block_words)))

    def quotas(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        won = sainte_lague(shards["shard_size"].to_numpy(np.float64), int(shards["blocks"].iloc[0]))
        return shards.assign(quota=np.minimum(won * block_words, (most * shards["shard_size"]).astype(np.int64)))

    sources = store(
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
        .groupBy()
        .applyInPandas(plan, "source string, source_size long, docs long, target double, blocks long"),
        "targets",
    )
    # Each document counts as a word more, so that empty ones fill no shard without limit.
    shards = F.ceil((F.col("source_size") + F.col("docs")) / shard_words)
    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), shards)
    dealt = (
        sized.join(sources.withColumnRenamed("source", "own"), F.expr("source <=> own"))
        .drop("own")
        .withColumn("shard", shard)
    )
    cells = (
        dealt.groupBy("source", "shard")
        .agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks"))
        .groupBy("source")
        .applyInPandas(quotas, "source string, shard long, shard_size long, blocks long, quota long")
        .select(F.col("source").alias("own"), F.col("shard").alias("own_shard"), "shard_size", "quota")
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = (
        dealt.withColumn("begin", F.sum("size").over(before) - F.col("size"))
        .join(cells, F.expr("source <=> own AND shard = own_shard"))
        .withColumn("round", F.greatest("shard_size", F.lit(1)))
        .withColumn(
            "first", F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(F.col("round") / block_words)) * block_words
        )
        .withColumn("end", F.expr("first + quota % round"))
    )
    spans = F.expr(
        """filter(
            array_repeat(struct(0L AS first, size AS end), int(quota div round)) || array(
                struct(greatest(first - begin, 0L) AS first, least(end - begin, size) AS end),
                struct(0L AS first, least(end - round - begin, size) AS end)),
            span -> span.first < span.end)"""
    )
    return laid.withColumn("spans", spans).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.expr("aggregate(spans, 0L, (sum, span) -> sum + span.end - span.first)").alias("taken"),
        "spans",
    )


def cut_words(texts: pa.Array, firsts: pa.Array, ends: pa.Array) -> pa.Array:
    """Of each text the words from ``first`` to before ``end``, with what stands between them."""
    import re

    word, cut = re.compile(WORD), []
    for text, first, end in zip(texts.to_pylist(), firsts.to_pylist(), ends.to_pylist()):
        if text is not None:
            begin = stop = 0
            for at, found in enumerate(word.finditer(text)):
                if at == first:
                    begin = found.start()
                if at == end - 1:
                    stop = found.end()
                    break
            text = text[begin:stop]
        cut.append(text)
    return pa.array(cut, pa.string())


def mixed_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of a mix, with the columns of ``docs``: a row for every span taken.

    Whole copies keep their text as it is; elsewhere ``text`` is cut to the span.
    ``doc_id`` must be unique in ``docs``; ``tables.for_each_row`` sees to that.
    """
    spans = mixed.select(F.col("doc_id").alias("taken_id"), "size", F.inline("spans"))
    whole = F.expr("taken.first = 0 AND taken.end = taken.size")
    part = F.arrow_udf(cut_words, "string")(F.when(~whole, F.col("docs.text")), F.col("taken.first"), F.col("taken.end"))
    text = F.when(whole, F.col("docs.text")).otherwise(part)
    return (
        docs.alias("docs")
        .join(spans.alias("taken"), F.expr("docs.doc_id = taken.taken_id"))
        .select(*(text.alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns))
    )
