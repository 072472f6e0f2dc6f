"""Locating and reading the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every read uses the table's fixed schema, so nothing is inferred and a
partitioned dataset and a single file read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perigee.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """The path of ``table`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``data_dir`` with its fixed schema."""
    return read_path(spark, table_path(data_dir, table), table)


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a dataset holding ``table`` rows at ``path`` with the table's schema."""
    schema = TABLE_SCHEMAS[table]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def raw_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_approaches")


def approach_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "approach_versions")


def feed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_fetches")
