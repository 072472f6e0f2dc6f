"""Language identification by prediction by partial matching (PPM) over bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perigee.llm.tables import store

#: The longest context, in bytes: nearly three Cyrillic letters, or two of most other scripts.
DEPTH = 5
#: Stands before every text, so that its first bytes have a context too.
START = b"\n" * DEPTH
#: Texts are read in blocks of about this many bytes.
PART = 1 << 20
#: A task adds up this many counts in memory before it hands them on.
HELD = 1 << 21
#: Code lengths are whole numbers of this part of a bit, so that their sums are exact.
BIT = 1 << 12


def _tail(length: int) -> int:
    """The bits of the last ``length`` bytes of a number."""
    return (1 << 8 * length) - 1


def _has_letter(text: str) -> bool:
    return bool(re.search("[A-Za-z]", text)) or any(map(str.isalpha, text))


def _grams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every byte of the texts with the ``DEPTH`` bytes before it, as one number, in blocks.

    The byte itself stands first, then the nearest one before it: the order of the numbers holds for shorter contexts too.
    A block is (places of its texts, where each one's numbers begin, numbers).
    """

    def block(owners: list[int], pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(piece) for piece in pieces])
        grams = np.zeros(len(data) - DEPTH, np.int64)
        for at in reversed(range(DEPTH + 1)):
            grams = (grams << 8) | data[at : at + len(grams)]
        across = (ends[:-1, None] - np.arange(1, DEPTH + 1)).ravel()  # these reach into the next text
        begins = np.append(0, ends[:-1]) - DEPTH * np.arange(len(ends))
        return np.array(owners), begins, np.delete(grams, across)

    owners, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        text = START + text
        for at in range(0, len(text) - DEPTH, PART):
            owners.append(i)
            pieces.append(text[at : at + PART + DEPTH])
            size += len(pieces[-1])
            if size >= PART:
                yield block(owners, pieces)
                owners, pieces, size = [], [], 0
    if pieces:
        yield block(owners, pieces)


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in a sorted list, and whether it does."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


@dataclass
class ByteModel:
    """Frozen code lengths of one language; each list has an entry for every length of context from 0.

    ``costs`` belong to ``grams``, the bytes seen with their context, and ``escapes`` to
    ``contexts``: what it costs to leave one for the next shorter one.
    """

    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """What each byte costs after the ``DEPTH`` bytes before it, in parts of a bit."""
        total, left = np.zeros(len(grams), np.int64), np.argsort(grams)  # searching in order is faster
        for length in reversed(range(DEPTH + 1)):
            own = grams[left] >> 8 * (DEPTH - length)
            at, seen = _find(self.grams[length], own)
            total[left[seen]] += self.costs[length][at[seen]]
            left, own = left[~seen], own[~seen]
            at, known = _find(self.contexts[length], own & _tail(length))
            total[left[known]] += self.escapes[length][at[known]]
        total[left] += 8 * BIT
        return total


def _fit(counts: list[tuple[np.ndarray, np.ndarray]]) -> ByteModel:
    """Code lengths from the bytes seen after each context and how often, for every length of context from 0.

    Method C: as much weight as distinct bytes seen goes to the escape, which
    hands the bytes not seen in this context to the next shorter one. That one
    has seen every byte that this one has.
    """
    model = ByteModel([], [], [], [])
    shorter, chances = np.arange(256), np.full(256, 1 / 256)
    for length, (grams, times) in enumerate(counts):
        order = np.argsort(grams)
        grams, times = grams[order], times[order]
        contexts, place = np.unique(grams & _tail(length), return_inverse=True)
        kinds, total = np.bincount(place), np.bincount(place, times)
        below = chances[np.searchsorted(shorter, grams >> 8 if length else grams)]
        rest = np.maximum(1 - np.bincount(place, below), np.finfo(float).eps)
        weight = np.where(kinds < 256, total + kinds, total)  # after all 256 bytes nothing is left to escape to
        shorter, chances = grams, times / weight[place]
        model.grams.append(grams)
        model.costs.append(np.rint(-np.log2(chances) * BIT).astype(np.int32))
        model.contexts.append(contexts)
        model.escapes.append(np.rint(-np.log2(kinds / weight / rest) * BIT).astype(np.int32))
    return model


@dataclass
class LanguageModel:
    """The models of all languages, in the order of their names."""

    languages: list[str]
    models: list[ByteModel]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's model (column) needs for each text (row) in UTF-8."""
        total = np.zeros((len(texts), len(self.models)), np.int64)
        for owners, begins, grams in _grams(texts):
            place, distinct = pd.factorize(grams)
            for i, model in enumerate(self.models):
                np.add.at(total[:, i], owners, np.add.reduceat(model.code_lengths(distinct)[place], begins))
        return total / BIT


def _add_up(grams: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place, grams = pd.factorize(grams)
    return grams, np.bincount(place, times).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, how often each byte follows each ``DEPTH`` bytes, from rows (lang, text)."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def add_up() -> int:
        for lang, parts in held.items():
            held[lang] = [_add_up(*map(np.concatenate, zip(*parts)))]
        return sum(len(parts[0][0]) for parts in held.values())

    def hand_on() -> Iterator[pa.RecordBatch]:
        for lang, [(grams, times)] in held.items():
            columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])
        held.clear()

    size = 0
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            for _, _, grams in _grams(own):
                held.setdefault(lang, []).append(_add_up(grams, np.ones(len(grams))))
                size += len(held[lang][-1][0])
                if size > HELD:
                    size = add_up()
                    if size > HELD // 2:
                        yield from hand_on()
                        size = 0
    add_up()
    yield from hand_on()


def train(docs: DataFrame, share: float = 1 / 20_000) -> LanguageModel:
    """Learn every value of ``lang`` from the whole texts that bear it; rows with a null are left out.

    Spark counts over all rows which byte follows which context of up to
    ``DEPTH`` bytes. Contexts that stand before less than ``share`` of a language's
    bytes are left out, so that a model has at most 1 / ``share`` contexts of each length, with the
    bytes seen after them, however large the table is. Only these reach the driver.
    """
    grams = store(
        docs.where("lang IS NOT NULL AND text IS NOT NULL")
        .select(F.col("lang").cast("string"), "text")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n")),
        "byte-counts",
    )
    total = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    context = Window.partitionBy("lang", "length", F.expr("gram & (shiftleft(1L, 8 * length) - 1)"))
    kept = (
        grams.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(DEPTH))))
        .withColumn("gram", F.expr(f"shiftright(gram, 8 * ({DEPTH} - length))"))
        .groupBy("lang", "length", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("times", F.sum("n").over(context))
        .join(F.broadcast(total), "lang")  # a row per language
        .where(F.col("times") >= F.col("total") * share)
        .select("lang", "length", "gram", "n")
        .toPandas()
    )
    counts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    for (lang, _), own in kept.groupby(["lang", "length"]):
        counts.setdefault(lang, []).append((own["gram"].to_numpy(), own["n"].to_numpy()))
    return LanguageModel(sorted(counts), [_fit(counts[lang]) for lang in sorted(counts)])


def language(model: LanguageModel, docs: DataFrame, text: str = "text") -> Column:
    """A column (``lang``, ``score``) for the texts of ``docs``.

    The language is the one whose model has the shortest code for the whole
    text, the score its probability if all are as likely before. A text that is
    null or has no letter is ``und`` with score 0, and so is every text if the
    model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        model, texts = shared.value, texts.to_pylist()
        langs, scores = ["und"] * len(texts), np.zeros(len(texts))
        known = [i for i, text in enumerate(texts) if text and model.languages and _has_letter(text)]
        for i, bits in zip(known, model.code_lengths([texts[i].encode() for i in known])):
            langs[i], scores[i] = model.languages[bits.argmin()], 1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(F.col(text))


def held_out() -> Column:
    """True for the fifth of the documents, by ``doc_id``, from which nothing is learned, and for those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
