"""Session defaults and the shared work folder.

Jobs that land data for their own use (staging before a partition swap, the
progress ledger of a backfill, stream checkpoints) put it under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach. A
machine-local temporary folder is used only on a local master when that
setting is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "perigee", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A feed body that repeats an object key keeps the last value, as common JSON
        # readers do, instead of counting as unparsable.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Stream state (e.g. the distinct keys behind running counts) grows with the
        # data; RocksDB keeps it off the JVM heap and spills to local disk.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    When neither is set and the master is local, a fresh local folder is set
    as the checkpoint directory; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; jobs need a folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="perigee-checkpoint-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CHECKPOINT_KEY, local)
    return local


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/perigee-work/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
