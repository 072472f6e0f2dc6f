"""Spelling variants: words that differ by one letter, found in neighbourhoods over a reduced alphabet."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.llm.tables import store

#: Every byte of Latin-1 text: ASCII capitals become small, all but letters (U+00C0 to U+00FF count as such) a blank.
RUN_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))

#: The base of the polynomial hashes, which are sums modulo 2^64, and its inverse there.
BASE = 0x9E3779B97F4A7C15
BACK = pow(BASE, -1, 1 << 64)
#: Words are cut into so many parts of equal length.
PARTS = 5
#: So many numbers at a time are kept for the neighbourhoods of a few words.
CELLS = 1 << 20


def letter_runs(text: str) -> list[bytes]:
    """The maximal runs of ``[A-Za-z\\u00C0-\\u00FF]`` in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(RUN_BYTES).split()


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word``, ``n``: the letter runs of all whole texts with ``shortest`` letters and ``least`` occurrences or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0).to_pylist():
                found.update(letter_runs(text))
            words = [word for word in found if len(word) >= shortest]
            texts = pa.array([word.decode("latin-1") for word in words], pa.string())
            yield pa.RecordBatch.from_arrays([texts, pa.array([found[word] for word in words], pa.int64())], ["word", "n"])

    runs = docs.where("text IS NOT NULL").select("text").mapInArrow(count, "word string, n long")
    return runs.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def neighbourhood_keys(codes: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of words of one length (a row of code points each): their own, and those of their neighbourhoods.

    Letters are hashed to a few ``symbols``. The neighbourhood holds every reduced
    word that one deletion, replacement or insertion makes of a word's reduced form.
    So that reduced words which thousands share meet fewer strangers, a key stands for a reduced
    word together with the letters outside one of its ``PARTS``, that of the edit: words one edit
    apart agree in them. A zero is no key. Keys are hashes, so what meets has still to be compared.
    """
    n, length = codes.shape
    codes = codes.astype(np.uint64)
    base, back = np.uint64(BASE), np.uint64(BACK)
    power = np.full(length + 1, base).cumprod()
    symbol = (codes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)
    start = np.zeros((n, 1), np.uint64)
    reduced = np.hstack([start, (symbol * power[:length]).cumsum(axis=1, dtype=np.uint64)])
    letters = np.hstack([start, (codes * power[:length]).cumsum(axis=1, dtype=np.uint64)])
    whole, after = reduced[:, -1:], symbol[:, 1:] == symbol[:, :-1]
    found = []

    def add(words: np.ndarray, fresh: np.ndarray, change: int, shift: np.uint64) -> None:
        """Keys of the ``words`` of ``length + change`` letters, whose edit in column i is at place i."""
        bounds = [(length + change) * part // PARTS for part in range(PARTS)] + [words.shape[1]]
        for part, (low, high) in enumerate(zip(bounds, bounds[1:])):
            rest = min(high, length + change) - change
            outside = letters[:, low : low + 1] + (letters[:, -1:] - letters[:, rest : rest + 1]) * shift
            mixed = (words[:, low:high] ^ outside * base + np.uint64(part)) * np.uint64(0xBF58476D1CE4E5B9)
            # Of equal symbols in a row, only the edit at the first in a part makes a new word.
            new = fresh[:, low:high].copy()
            new[:, :1] |= change != 0
            found.append(np.where(new, mixed ^ (mixed >> np.uint64(29)) | np.uint64(1), np.uint64(0)))

    first = np.zeros(length, bool)
    first[[length * part // PARTS for part in range(PARTS)]] = True
    add(np.repeat(whole, length, axis=1), np.repeat(first[None], n, axis=0), 0, np.uint64(1))
    own = np.hstack(found)
    add(reduced[:, :-1] + (whole - reduced[:, 1:]) * back, np.hstack([start == 0, ~after]), -1, back)
    for s in map(np.uint64, range(1, symbols + 1)):
        add(whole + (s - symbol) * power[:length], symbol != s, 0, np.uint64(1))
        add(reduced + s * power + (whole - reduced) * base, np.hstack([start == 0, symbol != s]), 1, base)
    return own, np.hstack(found)


def _key_rows(batches: Iterator[pa.RecordBatch], symbols: int, own: bool) -> Iterator[pa.RecordBatch]:
    """(key, id) from rows (id, word): the words' own keys, or those of their neighbourhoods."""
    for batch in batches:
        words = np.array(batch.column(1).to_pylist(), object)
        ids, lengths = batch.column(0).to_numpy(), np.array([len(word) for word in words], np.int64)
        for length in np.unique(lengths).tolist():
            places = np.flatnonzero(lengths == length)
            step = max(1, CELLS // (length * symbols))
            for at in range(0, len(places), step):
                some = places[at : at + step]
                codes = np.frombuffer("".join(words[some]).encode("utf-32-le"), np.uint32).reshape(-1, length)
                keys = neighbourhood_keys(codes, symbols)[not own]
                columns = [pa.array(keys[keys != 0].view(np.int64)), pa.array(ids[some][np.nonzero(keys)[0]])]
                yield pa.RecordBatch.from_arrays(columns, ["key", "id"])


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` of ``b``, another word; in time linear in their length."""
    if len(a) < len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[at + 1 :] == b[at + (len(a) == len(b)) :]


def near_words(words: DataFrame, symbols: int = 2) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced code point, in both orders.

    ``words`` is a stored table of distinct ``word`` and their ``n``, with a unique long ``id``. Returns
    ``id`` and the ``near_word`` and ``near_n`` of a neighbour. Every word emits the whole one-edit
    neighbourhood of its reduced form (see ``neighbourhood_keys``), which meets the reduced
    vocabulary; what meets is compared in its own letters.
    """

    def keys(own: bool) -> DataFrame:
        return words.select("id", "word").mapInArrow(lambda rows: _key_rows(rows, symbols, own), "key long, id long")

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(map(one_edit_apart, a.to_pylist(), b.to_pylist()), pa.bool_())

    # Both words of a pair emit the other's reduced form, so that either order alone has all pairs.
    met = keys(False).join(keys(True).withColumnRenamed("id", "other"), "key").where("id < other").select("id", "other")
    word = words.select("id", F.struct("word", "n").alias("one"))
    near = (
        met.distinct()
        .join(word, "id")
        .join(word.withColumnsRenamed({"id": "other", "one": "two"}), "other")
        .where(F.arrow_udf(compare, "boolean")("one.word", "two.word"))
    )
    both = F.array(F.struct("id", "two.word", "two.n"), F.struct(F.col("other").alias("id"), "one.word", "one.n"))
    return near.select(F.inline(both).alias("id", "near_word", "near_n"))


def group_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Lead rare spellings back to the frequent word that they differ from by one letter.

    Words are the letter runs (Latin letters up to U+00FF, A-Z in lower case) of all
    whole texts, with ``shortest`` letters and ``least`` occurrences or more; a null text
    has none. Returns a row per ``word`` with ``form``: of its near words the most frequent, in
    ties the first by code point, if it occurs ``ratio`` times as often or more (else null);
    ``root``: what following the forms to the last gives, the word itself if it has none; ``n``,
    ``n_near`` (its near words) and ``form_n``.
    """
    words = store(count_words(docs, shortest, least).withColumn("id", F.monotonically_increasing_id()), "words")
    best = near_words(words).groupBy("id").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near_word")).alias("best")
    )
    form_n = F.when(-F.col("best.less") >= ratio * F.col("n"), -F.col("best.less"))
    known = store(
        words.join(best, "id", "left").select(
            "word",
            F.when(form_n.isNotNull(), F.col("best.near_word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            form_n.alias("form_n"),
        ),
        "forms",
    )
    # Each step doubles the forms followed; forms grow by the ratio, so there are few.
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
