"""Small file-system helpers that work on any Hadoop path (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``, or leave the one that is there."""
    fs, hpath = _fs_and_path(spark, path)
    fs.createNewFile(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
