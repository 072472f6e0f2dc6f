"""Runnable jobs over a data folder.

Each job takes a session and the folder holding ``feed_pages.parquet``,
``raw_approaches.parquet`` and ``approach_versions.parquet`` and returns a
DataFrame; its other parameters have the standard values of the daily
reports. Jobs that write (landing, loads, compaction, streams) write into a
new folder under the session's checkpoint directory unless given a target,
and return what they wrote, read back.
"""

from importlib import resources as _resources


def reference_sql(name: str) -> str:
    """The DuckDB statement in ``sql/<name>.sql`` that states what a job returns.

    The statements read views named after the tables and serve as
    independent checks of the Spark jobs.
    """
    return _resources.files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
