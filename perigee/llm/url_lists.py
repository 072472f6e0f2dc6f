"""Filtering captures by the URL lists that held when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into the intervals in which each entry was listed.

    ``changes`` has ``entry``, ``changed_at`` and ``listed`` (true: added or
    confirmed, false: removed). Returns ``entry``, ``valid_from`` and ``valid_to``
    (excluded; null: still listed). Intervals of an entry never overlap. Of
    changes at the same moment an addition wins; rows with a null are ignored.
    """
    history = Window.partitionBy("entry").orderBy("changed_at")
    return (
        changes.where("entry IS NOT NULL AND changed_at IS NOT NULL AND listed IS NOT NULL")
        .groupBy("entry", "changed_at")
        .agg(F.max("listed").alias("listed"))
        .withColumn("before", F.lag("listed", 1, False).over(history))
        .where("listed <> before")
        .select("entry", F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(history).alias("valid_to"), "listed")
        .where("listed")
        .drop("listed")
    )


def url_entries(url: Column) -> Column:
    """Every list entry that would cover a URL: its host, the domains above it, and host and path up to each slash.

    Hosts are in lower case, without user, port and closing dot. No domain stands above
    an IP address. A URL without ``//`` and a host is covered by nothing.
    """
    host = F.regexp_extract(url, r"(?i)^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#\s]+\]|[^/?#:\s]+)", 1)
    host = F.rtrim(F.lower(host), F.lit("."))
    path = F.regexp_extract(url, r"^\s*[^:/?#]+://[^/?#]*(/[^?#\s]*)", 1)
    path = F.when(path == "", "/").otherwise(path)
    address = host.rlike(r"^(\[.*\]|\d+(\.\d+){3})$")
    labels, folders = F.when(address, F.array(host)).otherwise(F.split(host, r"\.")), F.split(path, "/")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - 1)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(folders) - 1),
        lambda i: F.concat(host, F.array_join(F.slice(folders, 1, i), "/"), F.lit("/")),
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes, F.array(F.concat(host, path)))))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture by the list entries that were active when it was fetched.

    ``captures`` has ``url`` and ``fetched_at``; ``changes`` is as for
    ``validity_intervals``. An entry is a domain, which covers its subdomains, or
    host and path: with a closing slash all below it, else that page alone.
    Captures meet the entries that could cover them by equality, and an entry's
    interval by time, so none meets more rows than it has possible entries.

    Returns the columns of ``captures`` with ``blocked_by``, the longest active entry
    that covers the capture, ``listed_since``, and ``allowed`` (nothing covers it).
    A capture with a null URL or time is allowed.
    """
    visits = captures.select("url", "fetched_at").distinct()
    active = F.expr("listed = entry AND valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")
    judged = (
        visits.withColumn("listed", F.explode(url_entries(F.col("url"))))
        .join(validity_intervals(changes), active)
        .groupBy(F.col("url").alias("judged_url"), F.col("fetched_at").alias("judged_at"))
        .agg(F.max(F.struct(F.length("entry").alias("length"), "entry", "valid_from")).alias("verdict"))
    )
    own = [c for c in captures.columns if c not in ("blocked_by", "listed_since", "allowed")]
    return (
        captures.select(*(f"`{c}`" for c in own))
        .alias("captures")
        .join(judged.alias("judged"), F.expr("captures.url = judged.judged_url AND captures.fetched_at = judged.judged_at"), "left")
        .select(
            *(F.col(f"captures.`{c}`") for c in own),
            F.col("judged.verdict.entry").alias("blocked_by"),
            F.col("judged.verdict.valid_from").alias("listed_since"),
            F.col("judged.verdict").isNull().alias("allowed"),
        )
    )
