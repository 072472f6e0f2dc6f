"""Corpus jobs over the tables of a data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm import classifier, embeddings, language, licenses, lines, mixing, packing, quality, simhash, warc, whitening
from perigee.llm.tables import store
from perigee.session import work_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its text statistics and whether the quality rules keep it."""
    return quality.judge_quality(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice found in the documents."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the lines dropped as shared and a digest of the text that stays."""
    kept = lines.drop_shared_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write the pages to web archives, read these back and describe each capture."""
    path = f"{work_folder(spark, 'archives')}/pages"
    pages = _table(spark, data_dir, "pages")
    warc.write_captures(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), path, date)
    # The payloads of responses have been measured by then.
    payload = F.when(F.col("type").isin("request", "metadata"), F.col("payload"))
    captures = warc.assemble(store(warc.read_records(spark, path).withColumn("payload", payload), "records"))
    return captures.select(
        F.regexp_extract(F.col("metadata")[0]["text"], r"captureId: (-?\d+)", 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha256").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", warc.capture_id(F.col("headers")["warc-refers-to"])).cast("long").alias("refers_to"),
        F.size("requests").alias("n_requests"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding its links, its group and whether it stands for the group."""
    linked = embeddings.link_vectors(_table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(~language.held_out()))
    found = docs.select("doc_id", language.held_out().alias("held_out"), language.language(model, docs).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its SimHash fingerprint and its group of near-duplicates."""
    groups = simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle=3, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "spans")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding and principal component, numbered from 1, its whitened value; and how well the whitening went."""
    whitened = whitening.whiten(_table(spark, data_dir, "embeddings"))
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return whitened.select("vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error", values).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value.whitened").alias("whitened"),
        F.col("value.explained").alias("explained"),
        "identity_error",
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labelled ones."""
    return classifier.classify(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
