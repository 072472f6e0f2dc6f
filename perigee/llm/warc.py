"""Web archives (WARC 1.1): writing captures, reading records, assembling transactions."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.tables import store

END = "\r\n\r\n"
#: Records are handed on in batches of about this many bytes.
BATCH_BYTES = 16_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = """record_id string, type string, headers map<string, string>, http string, payload binary,
    payload_bytes long, payload_sha256 string"""


def record_urn(capture_id: Column, number: Column, kind: str) -> Column:
    """The id of a capture's record; ``number`` is null unless other captures have the same ``capture_id``."""
    number = F.coalesce(F.concat(F.lit(":"), number.cast("string")), F.lit(""))
    return F.concat(F.lit("<urn:capture:"), capture_id.cast("string"), F.lit(f":{kind}"), number, F.lit(">"))


def capture_id(urn: Column) -> Column:
    """The id of the capture that a record written by ``write_captures`` belongs to."""
    return F.regexp_extract(urn, r"^<urn:capture:(.*):[a-z]+(?::\d+)?>$", 1)


def _record(kind: Column | str, urn: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record up to its closing line ends; headers that are null are left out."""
    own = [("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind), ("WARC-Record-ID", urn), *headers]
    own.append(("Content-Length", F.octet_length(block).cast("string")))
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in own]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), block)


def _numbered(captures: DataFrame) -> DataFrame:
    """``captures`` with a ``number``, which is null unless some ids are null or repeat."""
    captures = captures.select("id", "url", "payload")
    if captures.groupBy("id").count().where("id IS NULL OR count > 1").isEmpty():
        return captures.withColumn("number", F.lit(None).cast("long"))
    return store(captures.withColumn("number", F.monotonically_increasing_id()), "numbered-captures")


def write_captures(
    captures: DataFrame, path: str, date: str, min_bytes: int = 100, file_records: int = 15_000, large: int = 1 << 18
) -> None:
    """Write each capture to gzipped archives under ``path``: a response or revisit, a request and a metadata record.

    ``captures`` has ``id``, ``url`` and ``payload`` (text; null is empty). Of captures with equal payloads of at least ``min_bytes`` bytes, the
    one with the smallest id is the response and the others are revisits that
    refer to it. ``date`` is the records' date, as in 2026-01-31T12:00:00Z.
    Control characters and spaces are left out of URLs; where nothing is left
    the target is the capture's own URN. A null id is written as an empty one and
    never revisits. Captures that repeat an id each have records of their own. Each task
    writes files of at most ``file_records`` records, or 15 where payloads have over
    ``large`` bytes, since ``read_records`` holds a packed file in memory.
    """
    captures = _numbered(captures)
    payload = F.coalesce("payload", F.lit(""))
    digest = F.sha2(payload, 256)
    long_enough = F.octet_length(payload) >= min_bytes
    repeated = store(
        captures.where(long_enough)
        .groupBy(digest.alias("repeated"))
        .agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "number"))).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "repeated-payloads",
    )
    rows = (
        captures.select("id", "number", "url", payload.alias("payload"), digest.alias("digest"), long_enough.alias("long_enough"))
        .join(repeated, F.expr("digest = repeated AND long_enough"), "left")
        .withColumn("original", F.when(F.col("first.id") != F.col("id"), F.col("first")))
    )
    revisit = F.col("original").isNotNull()
    own_id = F.coalesce(F.col("id").cast("string"), F.lit(""))
    urn, response = F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), record_urn(own_id, F.col("number"), "response")
    target = F.when(F.length(urn) > 0, urn).otherwise(F.concat(F.lit("urn:capture:"), own_id))
    shared = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", target)]
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(END),
        F.when(revisit, F.lit("")).otherwise(F.col("payload")),
    )
    records = F.array(
        _record(
            F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
            response,
            [
                *shared,
                ("Content-Type", F.lit("application/http; msgtype=response")),
                ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
                ("WARC-Refers-To", record_urn(F.col("original.id"), F.col("original.number"), "response")),
                ("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
            ],
            http,
        ),
        _record(
            "request",
            record_urn(own_id, F.col("number"), "request"),
            [*shared, ("Content-Type", F.lit("application/http; msgtype=request")), ("WARC-Concurrent-To", response)],
            F.concat(F.lit("GET "), target, F.lit(f" HTTP/1.1{END}")),
        ),
        _record(
            "metadata",
            record_urn(own_id, F.col("number"), "metadata"),
            [*shared, ("Content-Type", F.lit("application/warc-fields")), ("WARC-Concurrent-To", response)],
            F.concat(F.lit("captureId: "), own_id, F.lit("\r\n")),
        ),
    )
    is_large = F.octet_length("payload") > large
    for some, most in ((~is_large, file_records), (is_large, min(file_records, 15))):
        (
            rows.where(some)
            .select(F.explode(records))
            .write.mode("append")
            .option("lineSep", END)  # what closes a record
            .option("maxRecordsPerFile", most)
            .text(path, compression="gzip")
        )


class _Archive:
    """Sequential reading of an archive held in memory, unpacked bit by bit if gzipped."""

    def __init__(self, content: bytes):
        self.left, self.buffer, self.packed = memoryview(content), b"", content[:2] == b"\x1f\x8b"
        self.member = None

    def _more(self) -> bool:
        if not len(self.left) and (self.member is None or self.member.eof):
            return False
        if not self.packed:
            self.buffer, self.left = self.buffer + bytes(self.left[: 1 << 20]), self.left[1 << 20 :]
            return True
        if self.member is None or self.member.eof:
            self.member = zlib.decompressobj(31)
        part = self.left[: 1 << 18]
        self.buffer += self.member.decompress(part)
        self.left = self.left[len(part) - len(self.member.unused_data) :]
        if not self.member.eof and not len(self.left):
            raise EOFError("the archive ends within a gzip member")
        return True

    def until(self, mark: bytes) -> bytes | None:
        """What comes before the next ``mark``, which is skipped; None at the end."""
        at = 0
        while (found := self.buffer.find(mark, at)) < 0:
            at = max(0, len(self.buffer) - len(mark))
            if not self._more():
                return None
        head, self.buffer = self.buffer[:found], self.buffer[found + len(mark) :]
        return head

    def take(self, size: int) -> bytes:
        parts, got = [self.buffer], len(self.buffer)
        while got < size:
            self.buffer = b""
            if not self._more():
                raise EOFError("the archive ends within a record")
            parts.append(self.buffer)
            got += len(self.buffer)
        data = b"".join(parts)
        self.buffer = data[size:]
        return data[:size]


def _fields(lines: str) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with white space goes on with the one before.

    The values of a repeated field are joined by a comma and a space.
    """
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines).split("\r\n"):
        name, _, value = line.partition(":")
        if name := name.strip().lower():
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return fields


def _records(content: bytes) -> Iterator[dict]:
    archive = _Archive(content)
    while (head := archive.until(b"\r\n\r\n")) is not None:
        version, _, lines = head.decode("utf-8", "replace").lstrip("\r\n").partition("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record starts with {version[:40]!r}")
        headers = _fields(lines)
        http, payload = "", archive.take(int(headers["content-length"]))
        archive.take(4)
        if headers.get("content-type", "").startswith("application/http"):
            start, _, payload = payload.partition(b"\r\n\r\n")
            http = start.decode("utf-8", "replace")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if headers["warc-type"] == "revisit":
            length = _fields(http).get("content-length", "")
            size = int(length) if length.isdigit() else None
            kind, _, declared = headers.get("warc-payload-digest", "").partition(":")
            digest = declared.lower() if kind == "sha256" else None
        yield {
            "record_id": headers["warc-record-id"],
            "type": headers["warc-type"],
            "headers": list(headers.items()),
            "http": http,
            "payload": payload,
            "payload_bytes": size,
            "payload_sha256": digest,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, plain or gzipped, as ``RECORD_SCHEMA``.

    ``http`` is the head of an HTTP message and ``payload`` what follows it, or the
    whole block of other records. Size and SHA-256 are those of the full payload;
    for revisits, which hold none, they are as declared (null if they aren't).
    An archive is read whole by one task, so archives must fit in its memory packed.
    """
    row = pa.schema(
        [
            ("record_id", pa.string()),
            ("type", pa.string()),
            ("headers", pa.map_(pa.string(), pa.string())),
            ("http", pa.string()),
            ("payload", pa.binary()),
            ("payload_bytes", pa.int64()),
            ("payload_sha256", pa.string()),
        ]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in _records(content.as_py()):
                    held.append(record)
                    size += len(record["payload"]) + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, row)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, row)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the requests and metadata records that name it.

    They belong together if either names the other in a WARC-Concurrent-To field, of
    which a record may have several. Returns the columns of ``records`` for each response
    and revisit, and ``requests`` and ``metadata``, arrays of (record_id, headers,
    text) in order of record id, empty where there are none. ``records`` is read more
    than once, so store it if it comes from archives.
    """
    names = F.split(F.col("headers")["warc-concurrent-to"], ", ")
    others = records.where("type IN ('request', 'metadata')").select(
        "type",
        names.alias("names"),
        F.struct("record_id", "headers", F.concat("http", F.col("payload").cast("string")).alias("text")).alias("record"),
    )
    named = records.where("type IN ('response', 'revisit')").select(
        F.col("record_id").alias("response_id"), F.explode(F.array_distinct(names)).alias("name")
    )
    attached = (
        others.select(F.explode(F.array_distinct("names")).alias("response_id"), "type", "record")
        .unionByName(
            others.join(named, F.expr("record.record_id = name AND NOT coalesce(array_contains(names, response_id), false)"))
            .select("response_id", "type", "record")
        )
        .groupBy("response_id")
        .agg(
            *(
                F.array_sort(
                    F.collect_list(F.when(F.col("type") == kind, F.col("record"))),
                    lambda a, b: F.when(a.record_id < b.record_id, -1).when(a.record_id > b.record_id, 1).otherwise(0),
                ).alias(name)
                for kind, name in (("request", "requests"), ("metadata", "metadata"))
            )
        )
    )
    empty = F.array().cast(attached.schema["requests"].dataType)
    return (
        records.where("type IN ('response', 'revisit')")
        .join(attached, F.expr("record_id = response_id"), "left")
        .select(*records.columns, *(F.coalesce(name, empty).alias(name) for name in ("requests", "metadata")))
    )
