"""Near-duplicate documents by the bits of their SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perigee.llm.tables import components, merge_labels, store, whole_groups

#: Buckets of at most this many fingerprints are compared all at once.
SMALL_BUCKET = 8


def fingerprint(data: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text in UTF-8, from its word shingles.

    A-Z count as lower case and words end at ASCII white space. A bit is set if
    it is set in over half the shingles' hashes; a text without words has 0.
    """
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[len(words) - n :] - 1).tolist()
    hashed = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([hashed(joined[a:b], seed) for a, b in zip(starts, stops)]), np.uint8)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 65_536):
        ones += np.unpackbits(hashes[8 * part : 8 * (part + 65_536)].reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def variant_masks(distance: int) -> list[tuple[int, int]]:
    """What gives a fingerprint's variants: the bits to keep, and the one of them to flip (or none).

    Two fingerprints within two bits of each other share a variant with at
    most one flipped bit. Three bits have no whole half, so each third of the
    bits is left out in turn: one of the thirds holds a differing bit, and at
    most two are left.
    """
    parts = [range(third, 64, 3) for third in range(3)] if distance == 3 else [()]
    masks = []
    for left_out in parts:
        kept = [1 << bit for bit in range(64) if bit not in left_out]
        masks += [(sum(kept), flip) for flip in (0, *kept)]
    return masks


def _linked(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of a bucket's fingerprints within ``distance`` bits: (each, the smallest it reaches)."""
    labels = np.arange(len(fingerprints))
    left = labels
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count(fingerprints[left] ^ fingerprints[reached[0]]) <= distance
            found, left = left[near], left[~near]
            merge_labels(labels, np.full(len(found), reached[0]), found)
            reached = np.concatenate([reached[1:], found])
    other = labels != np.arange(len(labels))
    return fingerprints[other], fingerprints[labels[other]]


def _bucket_links(buckets: pa.RecordBatch, distance: int) -> pa.RecordBatch:
    """Links between the fingerprints of each bucket, from rows (bucket, fingerprint) in order of bucket."""
    bucket, prints = buckets.column(0).to_numpy(), buckets.column(1).to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    sizes = np.diff(np.append(starts, len(bucket)))
    found = []
    for apart in range(1, SMALL_BUCKET):
        first = np.concatenate([starts[sizes == n] + i for n in range(apart + 1, SMALL_BUCKET + 1) for i in range(n - apart)])
        a, b = prints[first], prints[first + apart]
        near = np.bitwise_count(a ^ b) <= distance
        found.append((a[near], b[near]))
    for start, size in zip(starts[sizes > SMALL_BUCKET].tolist(), sizes[sizes > SMALL_BUCKET].tolist()):
        found.append(_linked(prints[start : start + size], distance))
    a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
    pairs = np.unique(np.stack([a, b]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` (1 to 3) bits.

    Every distinct fingerprint emits its variants within half the distance;
    fingerprints that meet at a variant are compared and, if near enough,
    linked. Within a large bucket the links join what belongs together without
    listing every pair. Groups are the connected components of all links.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` of the group. Texts that are null, empty or without
    words have fingerprint 0 and are grouped like any other. ``doc_id`` is an
    integer; repeated rows have a row each, and a group without any id has a null one.
    """
    if distance not in (1, 2, 3):
        raise ValueError("distance must be 1, 2 or 3")

    def prints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(x or b"", shingle) for x in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    marked = store(docs.select("doc_id", F.arrow_udf(prints, "long")("text").alias("fingerprint")), "fingerprints")
    texts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    signed = [tuple(x - (x >> 63 << 64) for x in pair) for pair in variant_masks(distance)]
    masks = F.array(*(F.struct(F.lit(keep).alias("keep"), F.lit(flip).alias("flip")) for keep, flip in signed))
    variant = F.transform(masks, lambda m: F.col("fingerprint").bitwiseAND(m.keep).bitwiseXOR(m.flip))
    links = (
        texts.select(F.explode(variant).alias("bucket"), "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda rows: (_bucket_links(x, distance) for x in whole_groups(rows)), "a long, b long")
    )
    linked = texts.join(components(links), F.col("fingerprint") == F.col("node")).select("component", "node", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select(F.col("node").alias("fingerprint"), "component_id")
    groups = texts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
