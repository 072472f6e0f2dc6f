"""Removing lines that many documents share."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.llm.tables import for_each_row, store


def _line_keys(texts: pa.Array, min_chars: int) -> pa.Array:
    """Per text its lines with a long enough key: position, 128-bit hash of the key, seen before in the text.

    ``bytes.strip`` and ``bytes.lower`` touch ASCII alone, as the keys ask for.
    """
    found = []
    for data in texts.cast(pa.binary()).to_pylist():
        seen, own = set(), []
        for at, line in enumerate((data or b"").split(b"\n")):
            key = line.strip().lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                digest = xxhash.xxh3_128_digest(key)
                own.append((at, digest, digest in seen))
                seen.add(digest)
        found.append(own)
    row = pa.struct([("line", pa.int32()), ("key", pa.binary()), ("again", pa.bool_())])
    return pa.array([[dict(zip(("line", "key", "again"), x)) for x in own] for own in found], pa.list_(row))


def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, gone in zip(texts.to_pylist(), dropped.to_pylist()):
        if gone is not None:
            gone = set(gone)
            text = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold, but for one document each.

    A line's key is the line without ASCII white space at its ends and with A-Z
    in lower case. Lines whose key has at least ``min_chars`` characters are
    hashed and their documents counted; of the lines that are shared, all go
    except in the document with the largest ``doc_id``. The others stay as
    they were, in their order, joined by newlines.

    Returns the columns of ``docs`` with the new ``text``, ``n_lines`` (before)
    and ``n_dropped``. A null or empty text is one empty line; a document that
    loses every line has an empty text. Rows whose ``doc_id`` is null or repeats are
    documents of their own.
    """
    return for_each_row(docs, lambda rows: _drop_shared_lines(rows, min_chars, min_docs))


def _drop_shared_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    keys = F.arrow_udf(
        lambda texts: _line_keys(texts, min_chars), "array<struct<line:int,key:binary,again:boolean>>"
    )
    lines = store(docs.select("doc_id", F.inline(keys("text"))), "lines")
    shared = (
        lines.groupBy("key")
        .agg(F.count_if(~F.col("again")).alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    dropped = (
        lines.join(shared, "key")
        .where("doc_id < keeper")
        .groupBy(F.col("doc_id").alias("dropped_from"))
        .agg(F.collect_list("line").alias("dropped"))
    )
    joined = docs.alias("docs").join(dropped.alias("lost"), F.expr("docs.doc_id = lost.dropped_from"), "left")
    text, gone = F.coalesce("docs.text", F.lit("")), F.col("lost.dropped")
    rest = F.arrow_udf(_without_lines, "string")(F.when(gone.isNotNull(), text), gone)
    results = {
        "text": F.when(gone.isNull(), text).otherwise(rest),
        "n_lines": F.size(F.split(text, "\n", -1)).cast("long"),
        "n_dropped": F.coalesce(F.size(gone), F.lit(0)).cast("long"),
    }
    return joined.select(
        *(results.pop(c).alias(c) if c in results else F.col(f"docs.`{c}`") for c in docs.columns),
        *(column.alias(c) for c, column in results.items()),
    )
