"""Null and repeated ids, on made-up rows: every operator and stage has a defined result for them."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from perigee.llm import embeddings, language, licenses, lines, mixing, packing, quality, simhash, warc
from perigee.llm.jobs import tokenizer_file
from tests.llm.rows import SHARED, repeated, words


@pytest.fixture(scope="module")
def docs(spark):
    return repeated(spark).persist()


def ids(rows):
    return Counter(r.doc_id for r in rows)


def test_a_row_of_documents_gives_a_row_of_results(spark, docs):
    expected = ids(docs.collect())
    assert expected[None] > 1 and expected[5] == 2
    for operator in (quality.judge_quality, lines.drop_shared_lines, simhash.simhash_groups, mixing.mix):
        assert ids(operator(docs).collect()) == expected, operator
    starts = packing.pack(docs, tokenizer_file()).where("start = 0").collect()
    assert ids(starts) == expected
    assert licenses.find_licenses(docs).count() == 0
    assert docs.where(language.held_out()).where("doc_id IS NULL").count() == expected[None]


def test_quality_keeps_none_that_fails_the_base_rules(docs):
    assert quality.judge_quality(docs).where("kept IS NULL OR base_failed AND kept").count() == 0


def test_a_shared_line_stays_in_one_row(docs):
    held = sum((r.text or "").lower().count(SHARED.lower()) > 0 for r in docs.collect())
    after = [r for r in lines.drop_shared_lines(docs).collect() if SHARED.lower() in r.text.lower()]
    assert held > 3 and [r.doc_id for r in after] == [8]


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    prints = {r.fingerprint for r in simhash.simhash_groups(docs).collect()}
    assert 1 < len(kept) <= len(prints)
    assert max(Counter(r.text or "" for r in kept).values()) == 1


def test_mixing_stage_takes_what_the_mix_says(spark, docs):
    size = sum(len(words(r.text)) for r in docs.collect())
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == pytest.approx(1.5 * size, rel=0.02)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_take_empty_and_odd_tables(spark, docs, stage):
    assert stage(spark, docs.where("false"), "").count() == 0
    assert stage(spark, docs, "").count() > 0


def test_vectors_without_an_id_link_with_nothing(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0]), (3, [2.0, 4.0]), (None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = Counter(tuple(r) for r in embeddings.link_vectors(table).collect())
    assert got == {(1, 2, 1): 2, (3, 2, 1): 1, (None, 0, None): 2}


def test_different_vectors_that_share_an_id_keep_their_own_links(spark):
    rows = [(7, [1.0, 0.0, 0.0]), (7, [0.0, 1.0, 0.0]), (1, [1.0, 0.1, 0.0]), (9, [0.0, 1.0, 0.1]), (8, [0.0, 0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = Counter(tuple(r) for r in embeddings.link_vectors(table).collect())
    assert got == {(7, 1, 1): 1, (7, 1, 7): 1, (1, 1, 1): 1, (9, 1, 7): 1, (8, 0, 8): 1}


def test_captures_without_an_id_are_archived(spark, scratch):
    page = "A made-up page. " * 20
    rows = [(None, None, page), (None, "http://a.example/", "x"), (4, "http://a.example/", page), (4, None, page), (5, None, page)]
    captures = spark.createDataFrame(rows, "id long, url string, payload string")
    warc.write_captures(captures, f"{scratch}/w", "2026-01-01T00:00:00Z")
    read = warc.assemble(warc.read_records(spark, f"{scratch}/w"))
    got = Counter((r.i, r.type) for r in read.select(warc.capture_id(F.col("record_id")).alias("i"), "type").collect())
    assert got == {("", "response"): 2, ("4", "response"): 2, ("5", "revisit"): 1}
    rows = read.collect()
    assert len({r.record_id for r in rows}) == 5 and all(len(r.requests) == len(r.metadata) == 1 for r in rows)
    [revisit] = [r for r in rows if r.type == "revisit"]
    assert revisit.headers["warc-refers-to"] in {r.record_id for r in rows}


def test_vectors_of_several_lengths_link_within_each(spark):
    random = np.random.default_rng(8)
    rows = []
    for size in (16, 24):
        for _ in range(30):
            vector = random.standard_normal(size)
            other = random.standard_normal(size)
            other -= other @ vector / (vector @ vector) * vector
            near = vector + 0.3 * np.linalg.norm(vector) / np.linalg.norm(other) * other  # a cosine of 0.958
            rows += [(len(rows), vector.tolist()), (len(rows) + 1, near.tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_vectors(table).collect()}
    assert got == {i: (1, i - i % 2) for i in range(len(rows))}
