"""From raw documents to packed training sequences, in stages that each keep a table.

``STAGES`` lists them in order. A stage takes ``(spark, docs, data_dir)`` and returns
a DataFrame; all but the last return the columns of ``docs``. Any column may hold
nulls. Rows whose ``doc_id`` is null or repeats are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm import language, lines, mixing, packing, simhash
from perigee.llm.jobs import tokenizer_file
from perigee.llm.tables import for_each_row, store


def _with_columns_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the number of characters of the changed text if there is one."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*(f"`{c}`" for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language is no likelier than all others together.

    Where no document to learn from has a language, all documents with letters stay.
    """
    model = language.train(docs.where(~language.held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language(model, docs)["score"] >= 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that several documents share in one of them only."""
    return _with_columns_of(lines.drop_shared_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id."""

    def first_of_groups(rows: DataFrame) -> DataFrame:
        kept = simhash.simhash_groups(rows, shingle=3, distance=3).where("doc_id = component_id")
        return rows.join(kept.select("doc_id"), "doc_id", "left_semi")

    return for_each_row(docs, first_of_groups).select(*(f"`{c}`" for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source what its weight asks for: a row for every copy or part of a document."""
    mixed = for_each_row(docs, lambda rows: mixing.mixed_documents(rows, mixing.mix(rows)))
    return _with_columns_of(mixed, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of all rows into sequences of 2048."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns what the last one gives."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
