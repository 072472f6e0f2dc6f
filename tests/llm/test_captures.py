"""Web archives, URL lists, vectors and components against plain versions, on made-up rows."""

import datetime as dt
import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from perigee.llm import embeddings, url_lists, warc
from perigee.llm.tables import components

LONG = "<p>" + "A made-up page. " * 20 + "</p>"
PAYLOADS = [None, "", "short", "short", LONG, LONG, "ü漢" * 60, f"WARC/1.1\r\n\r\n{LONG}\r\n\r\nWARC/1.1\r\n", LONG, "x" * 300_000]


def test_archives_are_an_exact_round_trip(spark, scratch):
    urls = ["http://a.example/x y", None, "", *[f"http://a.example/{i}" for i in range(7)]]
    rows = [(i + 10, urls[i], p) for i, p in enumerate(PAYLOADS)]
    captures = spark.createDataFrame(rows, "id long, url string, payload string").repartition(3)
    warc.write_captures(captures, f"{scratch}/warc", "2026-01-01T00:00:00Z", file_records=7)
    got = {int(r.i): r for r in warc.assemble(warc.read_records(spark, f"{scratch}/warc")).withColumn("i", warc.capture_id(F.col("record_id"))).collect()}
    assert len(got) == len(PAYLOADS)
    for i, _, payload in rows:
        data, row = (payload or "").encode(), got[i]
        assert (row.payload_bytes, row.payload_sha256) == (len(data), hashlib.sha256(data).hexdigest())
        assert len(row.requests) == len(row.metadata) == 1 and row.metadata[0].text == f"captureId: {i}\r\n"
        if i in (15, 18):
            assert row.type == "revisit" and row.headers["warc-refers-to"] == "<urn:capture:14:response>"
        else:
            assert row.type == "response" and row.payload == data


def test_archives_of_others_are_read(spark, scratch):
    record = lambda kind, i, more, block: (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <{i}>\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )
    parts = [
        record("warcinfo", "info", "", b"software: made up\r\n"),
        record("response", "r1", "Content-Type: application/http;\r\n msgtype=response\r\n", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n\xff\x00"),
        record("request", "q1", "WARC-Concurrent-To: <r1>\r\n", b"GET /"),
        record("request", "q2", "", b"GET /alone"),
        record("response", "r2", "WARC-Concurrent-To: <q3>\r\nWARC-Concurrent-To: <m1>\r\n", b""),
        record("request", "q3", "WARC-Concurrent-To: <r2>\r\nWARC-Concurrent-To: <r1>\r\n", b"GET /both"),
        record("metadata", "m1", "", b"made: up"),
        record("revisit", "v1", "WARC-Payload-Digest: sha1:ABC\r\n", b""),
    ]
    os.makedirs(f"{scratch}/w")
    for name, data in (("members.warc.gz", b"".join(map(gzip.compress, parts))), ("plain.warc", b"".join(parts))):
        with open(f"{scratch}/w/{name}", "wb") as file:
            file.write(data)
        rows = {r.record_id: r for r in warc.assemble(warc.read_records(spark, f"{scratch}/w/{name}")).collect()}
        assert set(rows) == {"<r1>", "<r2>", "<v1>"}
        assert [q.record_id for q in rows["<r2>"].requests] == ["<q3>"] and [m.text for m in rows["<r2>"].metadata] == ["made: up"]
        assert rows["<r1>"].payload == b"\xff\x00" and [q.record_id for q in rows["<r1>"].requests] == ["<q1>", "<q3>"]
        assert rows["<v1>"].payload_bytes is None and rows["<v1>"].payload_sha256 is None


def test_addresses_are_entries_of_their_own(spark):
    urls = ["http://1.2.3.4:80/a/b", "https://[2001:DB8::1]:8080/x", "http://4.example/"]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [set(r[0]) for r in table.select(url_lists.url_entries(F.col("url"))).collect()]
    assert got[0] == {"1.2.3.4", "1.2.3.4/", "1.2.3.4/a/", "1.2.3.4/a/b"}
    assert got[1] == {"[2001:db8::1]", "[2001:db8::1]/", "[2001:db8::1]/x"}
    assert got[2] == {"4.example", "4.example/"}


def test_url_lists_hold_for_the_time_of_the_fetch(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    changes = [("a.example", day(3), True), ("a.example", day(3), False), ("a.example", day(5), True), ("a.example", day(8), False),
               ("a.example", day(20), True), ("www.a.example/dir/", day(4), True), ("b.example/page", day(1), True), (None, day(1), True)]
    urls = ["https://www.A.example:80/dir/x?q#f", "http://u:p@a.example", "http://ba.example/", "http://b.example/page",
            "http://b.example/page/", "b.example/page", "http://x", None, ""]
    captures = [(u, day(n), "x", "x", "x") for u in urls for n in (1, 3, 7, 8, 25)]
    captures += [("http://a.example", t, "x", "x", "x") for t in (None, day(7))]
    listed = spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean")
    table = spark.createDataFrame(captures, "url string, fetched_at timestamp, allowed string, judged_url string, judged_at string")
    got = sorted((r.url or "", r.fetched_at.day if r.fetched_at else 0, r.blocked_by) for r in url_lists.filter_captures(table, listed).collect() if not r.allowed)
    www = [(urls[0], n, "a.example" if n == 3 else "www.a.example/dir/") for n in (3, 7, 8, 25)]
    bare = [("http://a.example", 7, "a.example")] + [(urls[1], n, "a.example") for n in (3, 7, 25)]
    assert got == sorted(www + bare + [(urls[3], n, "b.example/page") for n in (1, 3, 7, 8, 25)])
    assert url_lists.filter_captures(table, listed).count() == len(captures)


@pytest.mark.parametrize("cell_rows", [20, 1000])
def test_vector_links_equal_all_pairs(spark, cell_rows):
    random = np.random.default_rng(4)
    centres = random.standard_normal((30, 24))
    near = np.repeat(centres, 12, axis=0) + 0.2 * random.standard_normal((360, 24))
    rows = [[float(x) for x in v] for v in [*near, *near[:9], *(3 * near[:5])]]
    odd = [None, [], [0.0] * 24, [None, *[1.0] * 23], [float("nan"), *[1.0] * 23], [float("inf"), *[1.0] * 23], [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows + odd)], "vec_id long, embedding array<float>, key string")
    got = {r.vec_id: r for r in embeddings.link_vectors(table, cell_rows=cell_rows).collect()}
    units = embeddings.unit_rows(np.array(rows, np.float32).astype(float))
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    while True:
        low = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
        if (low == group).all():
            break
        group = low
    assert [got[i].n_links for i in range(len(rows))] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(len(rows), len(rows) + len(odd)))
    assert embeddings.link_vectors(table.where("false")).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    random.seed(6)
    path = list(range(100, 160))
    random.shuffle(path)
    links = [*zip(path, path[1:]), *((7, i) for i in range(200, 260)), (3, 3), (None, 4), (5, 6), (6, 5), (5, 6)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in path} | {i: 7 for i in (7, *range(200, 260))} | {5: 5, 6: 5}
