"""Whitening, the quality classifier and spelling variants against plain versions, on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from perigee.llm import classifier, spelling, whitening
from perigee.llm.jobs import whitened_vectors
from tests.llm.rows import TEXTS, documents, repeated

VECTORS = "vec_id long, embedding array<double>, n string, whitened long"


def vectors(spark, rows):
    """A table of vectors with columns whose names clash with results."""
    return spark.createDataFrame([(i, v, "x", None) for i, v in rows], VECTORS)


@pytest.mark.parametrize("weighted", [True, False])
def test_whitening_equals_a_plain_version(spark, weighted):
    numbers = np.random.default_rng(7)
    own = numbers.standard_normal((300, 6)) @ numbers.standard_normal((6, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(own)] + [(1000 + i, own[0].tolist()) for i in range(900)]
    odd = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan")] * 6), (5, [float("-inf")] * 6), (6, [1e30] * 6)]
    got = whitening.whiten(vectors(spark, rows + odd), components=4, weighted=weighted).collect()
    x = np.array([np.floor(64 * np.array(v)) + 1_000_000 for _, v in rows])
    fitted = x if weighted else np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    covariance = np.cov((fitted - total / n).T, bias=True)
    variance, axes = np.linalg.eigh(covariance)
    plain = (x - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    found = {r.vec_id: r for r in got}
    assert len(got) == len(found) == len(rows)
    values = np.array([found[i].whitened for i, _ in rows])
    signs = np.sign((values * plain).sum(axis=0))
    assert np.abs(values * signs - plain).max() < 1e-8
    for (i, _), own in zip(rows, x):
        assert found[i].n == n and found[i].identity_error < 1e-9
        assert int(found[i].deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, total))
        assert found[i].explained == pytest.approx(variance[::-1][:4] / variance.sum())


def test_deviations_beyond_64_bits_are_exact():
    model = whitening.Whitening(10**9, [10**15 + 1, 7])
    x = np.array([[10**7, -3], [0, 5]])
    assert model.deviation(x) == [sum((10**9 * int(a) - s) ** 2 for a, s in zip(own, model.sums)) for own in x]


def test_whitening_of_flat_mixed_and_empty_tables(spark):
    rows = [(i, [1.0, float(i % 2)]) for i in range(10)] + [(None, [1.0, 2.0, 3.0]), (20, [3.0, 1.0, 3.0]), (20, [3.0, 1.0, 3.0])]
    got = whitening.whiten(vectors(spark, rows)).collect()
    assert Counter(len(r.whitened) for r in got) == {1: 13}
    assert Counter(r.n for r in got) == {10: 10, 3: 3}
    assert {round(abs(r.whitened[0]), 9) for r in got if r.n == 10} == {1.0}
    same = whitening.whiten(vectors(spark, [(1, [2.0, 2.0]), (2, [2.0, 2.0])])).collect()
    assert [(len(r.whitened), int(r.deviation)) for r in same] == [(0, 0)] * 2
    assert whitening.whiten(vectors(spark, rows).where("false")).count() == 0


def test_whitened_values_are_numbered_by_variance(spark, data_dir):
    got = whitened_vectors(spark, data_dir).where("vec_id = 0").orderBy("component").collect()
    assert [r.component for r in got] == list(range(1, 33))
    assert all(a.explained >= b.explained for a, b in zip(got, got[1:]))


def test_isotonic_regression_is_the_nearest_rising_sequence():
    random.seed(2)
    for _ in range(50):
        values = np.array([random.randint(0, 4) for _ in range(7)], float)
        weights = np.array([random.randint(1, 3) for _ in range(7)], float)
        got = classifier.pool_adjacent_violators(values, weights)
        # The min-max formula of isotonic regression.
        mean = lambda a, b: np.average(values[a : b + 1], weights=weights[a : b + 1])
        plain = [max(min(mean(a, b) for b in range(i, 7)) for a in range(i + 1)) for i in range(7)]
        assert got == pytest.approx(plain)


def test_classifier_tells_new_junk_from_prose(spark):
    random.seed(4)
    word = lambda: "".join(random.choice("abcdefghij") for _ in range(random.randint(2, 9)))
    prose = [" ".join(word() for _ in range(random.randint(20, 90))) + "." for _ in range(300)]
    junk = [" ".join(word().upper() + "!!" for _ in range(random.randint(20, 90))) for _ in range(100)]
    docs = documents(spark, prose + junk + TEXTS)
    marks = [(i, int(i < 300)) for i in range(400)] + [(0, None), (None, 1), (0, 1), (9999, 0)]
    got = classifier.classify(docs, spark.createDataFrame(marks, "doc_id long, quality int")).collect()
    unseen = [r for r in got if r.held_out and r.doc_id < 400]
    assert len(got) == docs.count() and len(unseen) > 80
    assert np.mean([r.predicted == (r.doc_id < 300) for r in unseen]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)


def test_classifier_of_odd_and_empty_tables(spark):
    docs, labels = repeated(spark), spark.createDataFrame([(1, 1), (2, 0), (2, 1)], "doc_id long, quality int")
    for marks in (labels, labels.where("false"), labels.where("quality = 1")):
        assert classifier.classify(docs, marks).where("score BETWEEN 0 AND 1").count() == docs.count()
    assert classifier.classify(docs.where("false"), labels).count() == 0


def one_edit(word, letters):
    """All strings that one inserted, deleted or replaced letter makes of a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def test_variants_equal_a_plain_version(spark):
    random.seed(6)
    letters = "abcdé÷"
    words = ["".join(random.choice(letters) for _ in range(random.randint(1, 11))) for _ in range(60)]
    for _ in range(3):
        words += [random.choice(sorted(one_edit(random.choice(words), letters))) or "a" for _ in range(150)]
    counts = {w: random.choice([1, 2, 3, 25, 30, 400]) for w in words}
    texts = [f"{w.upper() if w.isascii() else w}, " * n for w, n in counts.items()]
    long = "abcdefgh" * 20_000
    texts += [None, "", f"{long} {long}x {long} {long}x", "漢字abcdeff漢 Abcdeff-abcdeff " * 5]
    known = Counter()
    for text in texts:
        for run in "".join(c.lower() if "A" <= c <= "Z" else c if c in letters or "a" <= c <= "z" else " " for c in text or "").split():
            known[run] += 1
    known = {w: n for w, n in known.items() if n >= 2 and len(w) >= 4}
    near = {w: sorted((-known[x], x) for x in one_edit(w, letters + "fghx") if x in known) for w in known if len(w) < 99}
    near |= {long: [(-2, long + "x")], long + "x": [(-2, long)]}
    form = {w: x[0][1] if x and -x[0][0] >= 10 * known[w] else None for w, x in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = {r.word: r for r in spelling.group_variants(documents(spark, texts), shortest=4).collect()}
    assert set(got) == set(known) and sum(map(bool, form.values())) > 30
    assert any(form[f] for f in form.values() if f)  # some roots are two steps away
    for w, r in got.items():
        expected = (form[w], root(w), known[w], len(near[w]), known.get(form[w]))
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == expected, w


def test_variants_of_an_empty_table(spark):
    assert spelling.group_variants(documents(spark, TEXTS).where("false")).count() == 0
    assert spelling.group_variants(documents(spark, [None, "", "short words only"])).count() == 0


def test_letter_runs_follow_the_pattern():
    import re

    text = "".join(map(chr, range(0x250))) + "ABC déf ×÷ 漢x"
    plain = [re.sub("[A-Z]", lambda m: chr(ord(m[0]) + 32), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text)]
    assert [run.decode("latin-1") for run in spelling.letter_runs(text)] == plain


def test_every_frequent_key_comes_back(spark):
    from perigee.llm.tables import join_counted

    rows = spark.range(5000).select((F.when(F.col("id") < 3000, 0).otherwise(F.col("id") % 700)).alias("key"), "id")
    table = rows.groupBy("key").agg(F.count("*").alias("copies"), F.max("id").alias("last"))
    got = join_counted(rows, table, "key", "copies", share=10)
    assert got.select("id", "key", "last").exceptAll(rows.join(table, "key").select("id", "key", "last")).count() == 0
    assert got.count() == 5000
