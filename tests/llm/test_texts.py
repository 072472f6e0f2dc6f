"""Operators on texts against plain versions, on made-up rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from perigee.llm import language, licenses, lines, mixing, packing, quality, simhash
from perigee.llm.jobs import tokenizer_file
from tests.llm.rows import LOWER, TEXTS, documents, words


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [*TEXTS, "<|endoftext|> in a text", "two  <|endoftext|><|endoftext|>  more", *("word " * n for n in range(1, 90))]
    texts += ["a" + " " * 1_100_000 + "b \n", "a\n" + "\n" * 1_100_000, " \n" * 600_000 + "b"]
    pieces = packing.pack(documents(spark, texts).repartition(3), tokenizer_file(), window=64, block_tokens=3000).collect()
    ids, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        assert p.length == len(p.ids) // 4
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for _, part in sorted(ids[i].items()) for x in part] == expected
    for parts in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_best_fit_decreasing_takes_the_tightest_window():
    random.seed(5)
    lengths = np.array([random.randint(1, 63) for _ in range(500)])
    window, _ = packing.best_fit_decreasing(lengths, 64)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room[room.index(min(fits))] -= lengths[i]
        else:
            room.append(64 - lengths[i])
    filled = np.bincount(window, lengths).astype(int)
    assert sorted(64 - filled) == sorted(room)


def test_shared_lines_stay_in_the_largest_document_only(spark):
    got = by_id(lines.drop_shared_lines(documents(spark, TEXTS)))
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    dropped = 0
    for i, text in enumerate(TEXTS):
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        dropped += len(own) - len(kept)
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))
    assert dropped == 4


def plain_fingerprint(text):
    own = words((text or "").translate(LOWER))
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0


def test_simhash_groups_are_the_components_of_all_near_pairs(spark):
    random.seed(3)
    base = [f"w{random.randint(0, 999)}" for _ in range(400)]
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 4)]
    texts = [*TEXTS, *near, *(" ".join(random.sample(base, 60)) for _ in range(40))]
    got = by_id(simhash.simhash_groups(documents(spark, texts)))
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 20


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_fingerprints_share_a_variant(distance):
    random.seed(distance)
    masks = simhash.variant_masks(distance)
    for _ in range(300):
        a = random.getrandbits(64)
        b = a ^ sum(1 << bit for bit in random.sample(range(64), distance))
        assert {(a & keep) ^ flip for keep, flip in masks} & {(b & keep) ^ flip for keep, flip in masks}


def test_quality_statistics_and_verdicts(spark):
    random.seed(1)
    clean = [" ".join(f"{random.choice('abcdefgh')}{random.getrandbits(40):x}" for _ in range(random.randint(60, 300))) for _ in range(150)]
    noisy = [" ".join(w + "$$$" for w in words(t)) for t in clean[:5]]
    texts = [*TEXTS, *clean, *noisy]
    got = by_id(quality.judge_quality(documents(spark, texts)))
    for i, text in enumerate(texts):
        own, text = words(text), text or ""
        windows = list(zip(own, own[1:], own[2:]))
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        full = [x for x in text.split("\n") if words(x)]
        expected = (len(own), sum(map(len, own)), sum(map(text.count, "#*$%&|<>")), len(full) - len(set(full)), len(repeated))
        assert tuple(got[i][c] for c in quality.STATISTICS) == expected
        assert got[i].base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
    assert all(got[i].kept for i in range(len(TEXTS), len(TEXTS) + 150))
    assert not any(got[i].kept for i in range(len(TEXTS) + 150, len(texts)))


def test_quality_rejects_copies_that_are_a_third_of_a_cluster(spark):
    random.seed(7)
    clean = [" ".join(f"{random.choice('abcdefgh')}{random.getrandbits(40):x}" for _ in range(random.randint(60, 300))) for _ in range(201)]
    junk = " ".join(w + "$" for w in words(clean.pop()))  # made up for the test
    got = by_id(quality.judge_quality(documents(spark, [*clean, *[junk] * 100])))
    assert [got[i].kept for i in range(300)] == [True] * 200 + [False] * 100


def plain_distances(x, levels, core=0.5, weight=100):
    """Concentration steps as ``robust_distances`` describes them, one cluster at a time."""
    size = x.shape[1]
    inflate = core / quality.chi_square_share(quality.chi_square_limit(1 - core, size), size + 2)
    floor = np.diag(np.square(list(quality.FEATURES.values())))
    rank = lambda values: np.sort(values, axis=0)[int(np.ceil(core * len(values))) - 1]

    def distances(points, mean, products):
        apart = points - mean
        return np.einsum("ni,ij,nj->n", apart, np.linalg.inv((products - np.outer(mean, mean)) * inflate + floor), apart)

    mean = rank(x)
    above = {None: (mean, np.outer(mean, mean))}
    for level, (clusters, parents) in enumerate(zip(levels, [[None] * len(x), *levels])):
        found = {}
        for cluster in set(clusters):
            own = np.array([c == cluster for c in clusters])
            points, larger = x[own], above[parents[int(np.argmax(own))]]
            now = larger
            for _ in range((2, 2, 4)[level]):
                near = distances(points, *now)
                chosen = points[near <= rank(near)]
                n, extra = len(chosen), weight if level else 0
                now = tuple((n * a + extra * b) / (n + extra) for a, b in zip((chosen.mean(axis=0), chosen.T @ chosen / n), larger))
            found[cluster] = now
        above = found
    return np.array([distances(x[i : i + 1], *above[c])[0] for i, c in enumerate(levels[-1])])


def test_distances_of_small_and_large_clusters_equal_a_plain_version(spark):
    numbers = np.random.default_rng(5)
    x, rows = [], []
    for lang, source, n in (("a", "1", 99), ("a", "2", 101), ("a", "3", 2), ("b", "1", 40), ("c", "9", 1), ("a", "4", 7)):
        own = numbers.standard_normal((n, 5)) * numbers.random(5) + len(source) * 3 + ord(lang) - 97
        own[: n // 4] += 9
        x += own.tolist()
        rows += [("", lang, lang + source)] * n
    points = spark.createDataFrame([(i, *r, v) for i, (r, v) in enumerate(zip(rows, x))], "i int, every string, lang string, both string, x array<double>")
    got = {r.i: r.distance for r in quality.robust_distances(points).collect()}
    plain = plain_distances(np.array(x), list(zip(*rows)))
    assert np.allclose([got[i] for i in range(len(x))], plain, rtol=1e-6)
    limit = quality.chi_square_limit(1e-6, 5)
    assert 20 < sum(plain > limit) < len(x) / 2


def test_chi_square_limits():
    assert quality.chi_square_limit(0.05, 5) == pytest.approx(11.0705, abs=1e-4)
    assert quality.chi_square_share(4.3515, 5) == pytest.approx(0.5, abs=1e-4)


def plain_chances(counts, context):
    """The chances of all bytes after a context; ``counts`` has the bytes seen after each one."""
    shorter = plain_chances(counts, context[1:]) if context else [1 / 256] * 256
    own = counts[context]
    if not own:
        return shorter
    total, rest = sum(own.values()) + len(own), sum(shorter[x] for x in range(256) if x not in own)
    return [own[x] / total if x in own else len(own) / total * shorter[x] / rest for x in range(256)]


def test_code_lengths_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(language, "PART", 50)
    texts = ["one two three, two three", "Œuvre ünd 漢字漢字", "", "one one one one"] * 2
    model = language.train(documents(spark, texts, langs=("a", "b")), share=0.02)
    unseen = ["one three", "漢漢", "x" * 120, "two\nthree"]
    got = model.code_lengths([text.encode() for text in unseen])
    for i, lang in enumerate(model.languages):
        counts, total = defaultdict(Counter), 0
        for text in texts[i::2]:
            data = language.START + text.encode()
            for at in range(language.DEPTH, len(data)):
                total += 1
                for length in range(language.DEPTH + 1):
                    counts[data[at - length : at]][data[at]] += 1
        kept = defaultdict(Counter, {c: own for c, own in counts.items() if sum(own.values()) >= 0.02 * total})
        for j, text in enumerate(unseen):
            data = language.START + text.encode()
            chances = [plain_chances(kept, data[at - language.DEPTH : at])[data[at]] for at in range(language.DEPTH, len(data))]
            assert got[j, i] == pytest.approx(-np.log2(chances).sum(), abs=0.01)


def test_languages_that_differ_in_the_order_of_letters_only(spark):
    """Made-up languages in a script of three bytes a letter, with the same letters as often."""
    random.seed(9)
    letters = "कखगघचछजझ"

    def text(step):
        at, own = random.randrange(8), []
        for _ in range(60):
            at = random.randrange(8) if random.random() < 0.3 else (at + step) % 8
            own.append(letters[at])
        return "".join(own)

    docs = documents(spark, [text((1, 3)[i % 2]) for i in range(400)], langs=("x", "y"))
    model = language.train(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", language.language(model, docs).alias("found")).collect()
    assert all(r.lang == r.found.lang for r in found)


def test_language_model_predicts_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = language.train(docs.where(~language.held_out()))
    found = docs.where(language.held_out()).select("lang", language.language(model, docs).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.99
    odd = documents(spark, [None, "", "12 345 ½ ²", "the", "漢字"])
    langs = [r.f.lang for r in odd.select(language.language(model, odd).alias("f")).collect()]
    assert langs[:3] == ["und"] * 3 and "und" not in langs[3:]


def test_language_model_of_nothing(spark):
    docs = documents(spark, TEXTS)
    model = language.train(docs.where("false"))
    assert {r.f.lang for r in docs.select(language.language(model, docs).alias("f")).collect()} == {"und"}


def test_sainte_lague_gives_seats_to_the_highest_quotients():
    weights = np.array([5.0, 3, 3, 1, 0, 7.5])
    for seats in (0, 1, 7, 100, 1001):
        quotients = sorted((-w / (2 * k + 1), i) for i, w in enumerate(weights) for k in range(1100))[:seats]
        assert np.bincount([i for _, i in quotients], minlength=6).tolist() == mixing.sainte_lague(weights, seats).tolist()


def test_mix_meets_its_targets_and_repeats(spark):
    random.seed(2)
    texts = [None, "", *(" ".join(str(k) for k in range(random.randint(1, 900))) for _ in range(300))]
    docs = documents(spark, texts, sources=("b", None, "a", "Z", "é"))
    rows = mixing.mix(docs, shard_words=10_000).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(words(texts[r.doc_id])) and r.taken <= 2 * r.size
        assert r.taken == sum(s.end - s.first for s in r.spans)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) < 0.02 * target[s] for s in sizes)
    again = mixing.mix(docs.repartition(5), shard_words=10_000).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    mixed = mixing.mixed_documents(docs, mixing.mix(docs, shard_words=10_000))
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_license_notices_and_their_differences(spark):
    texts = [
        None,
        "",
        "Some text.\nReleased under the MIT License.\nMore text.",
        "This work is licensed under a GNU General Public License, version 3.",
        "This work is licensed under the GNU General Public License, version 7.",
        "The driver lost the license to drive under the bridge.",
    ]
    found = {(r.doc_id, r.line, r.license, tuple(r.missing), tuple(r.added)) for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert found == {(2, 1, "MIT", (), ()), (3, 0, "GPL-3.0-only", ("the",), ("a",))}


def test_every_license_template_finds_itself():
    for name, texts in licenses.TEMPLATES.items():
        for text in texts:
            assert licenses.HINT.search(text) and [notice[2] for notice in licenses.scan_text(text)] == [name]


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("LicenseRef-All-Rights-Reserved", "(c) 2020 Some Body. ALL RIGHTS RESERVED."),
        ("GPL-2.0-or-later", "Licensed under the GNU General Public License v2 or later."),
        ("GPL-2.0-or-later", "either version 2 of the License, or (at your option) any later version."),
        ("AGPL-3.0-only", "Released under the GNU Affero General Public License, version 3."),
        ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
        ("ISC", "Licensed under the ISC License."),
        ("CC0-1.0", "Released under CC0 1.0."),
        ("MIT", "SPDX-License-Identifier: MIT"),
        ("GPL-3.0-or-later", "# SPDX-License-Identifier: GPL-3.0-or-later"),
        ("MIT", "Distributed under the terms of the MIT License."),
        ("Apache-2.0", "It is available under the Apache License 2.0"),
        ("CC-BY-SA-4.0", "Published under the CC BY-SA 4.0 license."),
        ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"),
    ],
)
def test_common_license_notices(name, text):
    if text.startswith("either"):
        text = (
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
            f"Public License as published by the Free Software Foundation; {text}"
        )
    assert licenses.HINT.search(text) and [notice[2] for notice in licenses.scan_text(text)] == [name]


def test_license_notices_over_several_lines_and_several_in_a_line(spark):
    wrapped = [
        "/*",
        " * This program is free software: you can redistribute it and/or modify",
        " * it under the terms of the GNU General Public License as published by",
        " * the Free Software Foundation, either version 3 of the License, or",
        " * (at your option) any later version.",
        " */",
    ]
    texts = [
        "\n".join(wrapped),
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 or the MIT license, at your option.",
    ]
    found = licenses.find_licenses(documents(spark, texts)).collect()
    assert all(texts[r.doc_id][r.start : r.end] == r.notice for r in found)
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [
        (0, 1, "GPL-3.0-or-later"),
        *((i, 0, name) for i in (1, 2) for name in ("Apache-2.0", "MIT")),
    ]


def test_license_notices_equal_those_of_every_block_and_template(monkeypatch):
    """Without the telling pairs and the quick look at the words, every stretch is tried with every template."""
    random.seed(8)
    notices = [text for texts in licenses.TEMPLATES.values() for text in texts]
    filler = ("the", "work", "of", "license", "general", "under", "version", "rights", "permission", "software")
    texts = []
    for _ in range(12):
        parts = [random.choice((random.choice(notices), " ".join(random.choices(filler, k=20)))) for _ in range(5)]
        texts.append("\n".join(parts))
    found = [licenses.scan_text(text) for text in texts]

    def confirmed(words, known):
        own = licenses.wording_differences(words, known.words)
        changed = own[2] + own[3]
        return None if len(changed) > known.changes or any(map(licenses.TELLING.fullmatch, changed)) else own

    monkeypatch.setattr(licenses, "confirmed", confirmed)
    monkeypatch.setattr(licenses, "candidate_blocks", lambda words: [(0, len(words), 0, len(words))])
    assert sum(map(len, found)) > 15
    assert [[n[:3] for n in own] for own in found] == [[n[:3] for n in licenses.scan_text(text)] for text in texts]


def test_license_notices_inside_long_lines(spark):
    random.seed(4)
    notices = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    plain = [random.choice(("the", "work", "of", "version", "general", "under", f"w{i}")) for i in range(4000)]
    texts = [" ".join([*plain[: 40 * i], text, *plain[40 * i :]]) for i, (_, text) in enumerate(notices)]
    found = licenses.find_licenses(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(notices)]


def test_license_notices_with_as_many_changed_words_as_allowed():
    random.seed(6)
    for known in licenses.KNOWN * 20:
        words = list(known.words)
        for _ in range(known.changes):
            at = random.randrange(len(words) + 1)
            if random.random() < 0.5 and at < len(words) and not licenses.TELLING.fullmatch(words[at]) and words[at] != "x":
                del words[at]
            else:
                words.insert(at, "x")
        text = " ".join(["before", *words, "after"])
        assert licenses.HINT.search(text) and [notice[2] for notice in licenses.scan_text(text)] == [known.license], text


@pytest.mark.parametrize(
    "operator",
    [
        lambda d: packing.pack(d, tokenizer_file()),
        lines.drop_shared_lines,
        simhash.simhash_groups,
        quality.judge_quality,
        mixing.mix,
        licenses.find_licenses,
    ],
)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, TEXTS).where("false")).count() == 0


def test_pipeline_keeps_documents_with_letters_if_none_has_a_language(spark):
    import corpus_pipeline

    docs = documents(spark, [None, "", "12 345 ½", "some words", "漢字"], langs=(None,))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {3, 4}


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, data_dir).persist()
        assert after.columns == docs.columns and after.count() > 0.9 * docs.count(), name
        docs = after
    assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
