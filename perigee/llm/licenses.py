"""Finding license notices by their wording, measured by conditional compression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licenses that a notice names by title, by SPDX identifier.
TITLES = {
    "0BSD": ("the Zero-Clause BSD License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License", "the Apache License 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "the Creative Commons Zero 1.0 License"),
    "EPL-2.0": ("the Eclipse Public License 2.0", "the Eclipse Public License, Version 2.0"),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License 2.0", "the Mozilla Public License, Version 2.0"),
    "Unlicense": ("the Unlicense",),
}
for _kind, _long in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _port in {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        TITLES[f"CC-{_kind}-{_version}"] = (
            f"CC {_kind} {_version}",
            f"the CC {_kind} {_version} License",
            f"a Creative Commons {_long} {_version} License",
            f"a Creative Commons {_long} {_version} {_port} License",
        )
GNU = [
    (short, version, long)
    for short, long, versions in (
        ("GPL", "GNU General Public License", ("2.0", "3.0")),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
        ("AGPL", "GNU Affero General Public License", ("3.0",)),
    )
    for version in versions
]
for _short, _version, _long in GNU:
    _title = f"the {_long}, version {_version}"
    TITLES[f"{_short}-{_version}-only"] = (_title, f"{_title} only")
    TITLES[f"{_short}-{_version}-or-later"] = tuple(
        f"{_title} {end}" for end in ("or later", "or any later version", "or (at your option) any later version")
    )

#: The dates in the title lines of the GNU licenses.
DATES = {"GPL-2.0": "June 1991", "GPL-3.0": "29 June 2007", "LGPL-2.1": "February 1999", "LGPL-3.0": "29 June 2007", "AGPL-3.0": "19 November 2007"}

#: Public wording of common license notices, by SPDX identifier (LicenseRef- where SPDX has none).
TEMPLATES = {
    name: [
        f"SPDX-License-Identifier: {name}",
        *(
            f"{start} {title}."
            for title in titles
            for start in ("Licensed under", "Licensed under the terms of", "This work is licensed under")
        ),
    ]
    for name, titles in TITLES.items()
}
for _short, _version, _long in GNU:
    _header = (
        "you can redistribute it and/or modify it under the terms of the "
        f"{_long} as published by the Free Software Foundation"
    )
    TEMPLATES[f"{_short}-{_version}-only"] += [
        f"{_long} Version {_version}, {DATES[f'{_short}-{_version}']}",
        f"{_header}, version {_version} of the License.",
        f"{_header}; version {_version}.",
    ]
    TEMPLATES[f"{_short}-{_version}-or-later"] += [
        f"{_header}, either version {_version} of the License, or (at your option) any later version.",
        f"{_header}; either version {_version} of the License, or any later version.",
    ]
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:"
)
_BSD_BOTH = (
    "{} Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. {} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
for _name, _texts in {
    "0BSD": [f"{_ISC}."],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ],
    "BSD-2-Clause": [
        f"{_BSD} {_BSD_BOTH.format(*marks)} This software is provided by the" for marks in (("", ""), ("1.", "2."))
    ],
    "BSD-3-Clause": [
        _BSD,
        *(
            f"{_BSD} {_BSD_BOTH.format(*marks)} {third} Neither the name of the copyright holder nor the names of its "
            "contributors may be used to endorse or promote products derived from this software without specific prior "
            "written permission."
            for *marks, third in (("", "", ""), ("1.", "2.", "3."))
        ),
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
    ],
    "ISC": [f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}.items():
    TEMPLATES.setdefault(_name, []).extend(_texts)

#: Words that tell one license from another; they must agree exactly.
TELLING = re.compile(
    r"[0-9].*|version|any|later|apache|bsd|mit|mozilla|gnu|lesser|affero|general|public|cc|by|nc|sa|nd|"
    r"creative|commons|attribution|noncommercial|sharealike|noderivatives|clause|zero|simplified|new|"
    r"isc|boost|eclipse|unlicense|unencumbered|only|waived|gpl|lgpl|agpl|mpl|epl|bsl|identifier"
)
WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
#: The part of a template's words that may be missing or added in a notice.
MOST_CHANGED = 0.2
#: Compression tells templates apart to about so many bytes, as a match costs a few itself.
MARGIN = 8
FOUND = (
    "array<struct<line:int,start:int,end:int,license:string,saved:double,missing:array<string>,added:array<string>,"
    "notice:string>>"
)


#: Other words for licensed.
GRANTED = ("licensed", "released", "distributed", "published", "available", "provided", "offered")


def plain_word(word: str) -> str:
    """A word as it is compared: licence is license, released is licensed, v and versions are version, and 2.0 is 2."""
    word = word.lower().replace("licenc", "licens")
    if word in GRANTED:
        return GRANTED[0]
    return "version" if word in ("v", "versions") else re.sub(r"(?:\.0+)+$", "", word)


@dataclass(frozen=True)
class Template:
    """A notice's usual wording. Up to ``changes`` of its words may be missing or added."""

    license: str
    words: tuple[str, ...]
    changes: int

    @property
    def telling(self) -> int:
        return sum(bool(TELLING.fullmatch(word)) for word in self.words)

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return list(zip(self.words, self.words[1:]))


def _template(name: str, text: str) -> Template:
    words = tuple(map(plain_word, WORD.findall(text)))
    return Template(name, words, int(MOST_CHANGED * len(words)))


KNOWN = [_template(name, text) for name, texts in TEMPLATES.items() for text in texts]
#: The words of each title, without its article.
NAMES = {
    tuple(word for word in _template(name, title).words if word not in ("the", "a")): name
    for name, titles in TITLES.items()
    for title in titles
}


def _telling_pairs() -> set[tuple[str, str]]:
    """Pairs of neighbouring words of which every notice has one.

    A changed word breaks two pairs at most, so of any ``2 * changes + 1`` pairs
    of a template one is whole. The longest are the rarest.
    """
    pairs = set()
    for known in KNOWN:
        longest = sorted(set(known.pairs), key=lambda pair: (-len("".join(pair)), pair))
        pairs.update(longest[: 2 * known.changes + 1])
    return pairs


PAIRS = _telling_pairs()


def _hint() -> re.Pattern:
    """Matches every text with a notice, as it finds all PAIRS."""

    def spelled(word: str) -> str:
        if word[0].isdigit():
            return re.escape(word) + r"(?:\.0+)*"
        if word == GRANTED[0]:
            return "(?:licen[sc]ed|" + "|".join(GRANTED[1:]) + ")"
        return "v(?:ersions?)?" if word == "version" else word.replace("licens", "licen[sc]")

    return re.compile("|".join(rf"{spelled(a)}[\W\d_]*{spelled(b)}" for a, b in sorted(PAIRS)), re.IGNORECASE)


#: Only texts that match can hold a notice.
HINT = _hint()
#: No notice has more words.
REACH = max(len(known.words) + known.changes for known in KNOWN)


def candidate_blocks(words: list[str]) -> Iterator[tuple[int, int, int, int]]:
    """Stretches of at most ``3 * REACH`` words around PAIRS: (start, end, first and last pair that it is for).

    A notice with one of these pairs lies whole in the block; others may be cut off and are in another.
    """
    hits = [at for at, pair in enumerate(zip(words, words[1:])) if pair in PAIRS]
    first = 0
    while first < len(hits):
        last = first
        while last + 1 < len(hits) and hits[last + 1] <= hits[first] + REACH:
            last += 1
        yield max(0, hits[first] - REACH), min(len(words), hits[last] + REACH), hits[first], hits[last]
        first = last + 1


def wording_differences(words: list[str], template: tuple[str, ...]) -> tuple[int, int, list[str], list[str]]:
    """Where the words come closest to the template, and how they differ from it there.

    Returns the first word of the notice, the one after its last, the template's words that it lacks and those
    that it has besides. Of all alignments this has the fewest changes, and telling words change last.
    """
    price = {w: 1000 if TELLING.fullmatch(w) else 1 for w in {*words, *template}}
    rows = [[0] * (len(words) + 1)]
    for word in template:
        before, lacking = rows[-1], price[word]
        row = [before[0] + lacking]
        for i, own in enumerate(words):
            best = min(before[i + 1] + lacking, row[i] + price[own])
            row.append(min(best, before[i]) if own == word else best)
        rows.append(row)
    i, j = rows[-1].index(min(rows[-1])), len(template)
    end, missing, added = i, [], []
    while j:
        if i and words[i - 1] == template[j - 1] and rows[j][i] == rows[j - 1][i - 1]:
            i, j = i - 1, j - 1
        elif rows[j][i] == rows[j - 1][i] + price[template[j - 1]]:
            j -= 1
            missing.append(template[j])
        else:
            i -= 1
            added.append(words[i])
    return i, end, missing[::-1], added[::-1]


@cache
def _compressors(level: int = 3) -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    """A compressor without a dictionary, and one for each template with its words as raw dictionary."""
    primed = []
    for known in KNOWN:
        words = " ".join(known.words).encode()
        dictionary = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        primed.append(zstandard.ZstdCompressor(dict_data=dictionary))
    return zstandard.ZstdCompressor(level=level), primed


@lru_cache(4096)  # texts and notices often repeat
def saved_bytes(words: tuple[str, ...]) -> list[int]:
    """For each template the bytes that it saves as dictionary when the words are compressed."""
    alone, primed = _compressors()
    data = " ".join(words).encode()
    size = len(alone.compress(data))
    return [size - len(compressor.compress(data)) for compressor in primed]


def confirmed(words: list[str], known: Template) -> tuple[int, int, list[str], list[str]] | None:
    """``wording_differences`` if they are few enough and in no telling word, else None."""
    own = set(words)
    lacking = [word for word in known.words if word not in own]
    if len(lacking) > known.changes or any(map(TELLING.fullmatch, lacking)):
        return None
    found = wording_differences(words, known.words)
    changed = found[2] + found[3]
    return None if len(changed) > known.changes or any(map(TELLING.fullmatch, changed)) else found


def scan_block(words: list[str]) -> Iterator[tuple[int, int, str, float, list[str], list[str]]]:
    """The notices in a block of words: (first word, end, license, saved, missing words, added words).

    The block is compressed with each template as dictionary, and the exact differences in wording are to
    confirm the templates in order of the bytes saved. The first that passes has found a notice. If others pass for the same
    words, these alone are compressed anew; of those within MARGIN of the most bytes saved, the one
    with the most telling words wins, so that "or later" counts. What is left on either side is a block of its own.
    """
    if len(words) < 2:
        return
    saved = saved_bytes(tuple(words))
    ranked = sorted(range(len(KNOWN)), key=lambda i: (-saved[i], i))
    passed = [(i, found) for i in ranked if (found := confirmed(words, KNOWN[i]))]
    if not passed:
        return
    first, end = passed[0][1][:2]
    rivals = [(i, found) for i, found in passed if found[0] < end and found[1] > first]
    saved = saved_bytes(tuple(words[min(found[0] for _, found in rivals) : max(found[1] for _, found in rivals)]))
    most = max(saved[i] for i, _ in rivals)
    best = (rival for rival in rivals if saved[rival[0]] >= most - MARGIN)
    number, (first, end, missing, added) = max(
        best, key=lambda rival: (KNOWN[rival[0]].telling, -len(rival[1][2] + rival[1][3]), saved[rival[0]])
    )
    yield first, end, KNOWN[number].license, saved[number] / len(" ".join(KNOWN[number].words)), missing, added
    yield from scan_block(words[:first])
    for start, stop, *notice in scan_block(words[end:]):
        yield start + end, stop + end, *notice


def _named_next(words: list[str], at: int) -> tuple[int, int, str] | None:
    """The license that a notice ending before word ``at`` names besides, after "or" or "and": (first, last, license)."""
    first = at
    while first < len(words) and words[first] in ("or", "and", "under", "the", "a"):
        first += 1
    if {"or", "and"}.isdisjoint(words[at:first]):
        return None
    fitting = [name for name in NAMES if tuple(words[first : first + len(name)]) == name]
    longest = max(fitting, key=len, default=None)
    return longest and (first, first + len(longest), NAMES[longest])


def scan_text(text: str) -> list[tuple[int, int, str, float, list[str], list[str]]]:
    """Every license notice in a text: (start, end, license, saved, missing words, added words).

    ``scan_block`` finds them in the text's ``candidate_blocks``. A notice's wording differs from its template's in at most
    MOST_CHANGED of the words, and in no word that tells licenses apart. ``saved`` is what the template saves of the
    notice alone, as a part of the template's length.

    Notices may run over several lines, with comment marks between them. Licenses that a notice
    joins to its own with "or" or "and" are notices too.
    """
    spans = [(m.start(), m.end()) for m in WORD.finditer(text)]
    words = [plain_word(text[a:b]) for a, b in spans]
    notices, taken = [], set()
    for start, stop, *pairs in candidate_blocks(words):
        for first, last, *rest in sorted(scan_block(words[start:stop]), key=lambda notice: notice[:2]):
            first, last = start + first, start + last
            if last <= pairs[0] or first > pairs[1] or not taken.isdisjoint(range(first, last)):
                continue
            taken.update(range(first, last))
            notices.append((spans[first][0], spans[last - 1][1], *rest))
            while (joined := _named_next(words, last)) and taken.isdisjoint(range(*joined[:2])):
                first, last, name = joined
                taken.update(range(first, last))
                saved = zip(saved_bytes(tuple(words[first:last])), KNOWN)
                share = max(n / len(" ".join(known.words)) for n, known in saved if known.license == name)
                notices.append((spans[first][0], spans[last - 1][1], name, share, [], []))
    return sorted(notices)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Every license notice in the documents' whole texts.

    Blocks of words around telling pairs are compressed with the wording of each known notice as
    dictionary; the templates that save most are confirmed by the exact differences (see ``scan_text``).
    Returns a row per notice: ``doc_id``, ``line`` (that it starts in, from 0), ``start``
    and ``end`` (its characters in the text), ``license`` (SPDX identifier), ``saved``, ``missing`` and ``added`` (differing words) and
    ``notice``, its text. Documents without a notice, null and empty texts have no row;
    repeated rows repeat their notices.
    """

    def scan(texts: pa.Array) -> pa.Array:
        found, names = [], ("line", "start", "end", "license", "saved", "missing", "added", "notice")
        hinted = pc.match_substring_regex(texts, HINT.pattern, ignore_case=True)
        for text, likely in zip(texts, hinted.to_pylist()):
            own = []
            text = text.as_py() if likely else ""
            for start, end, *notice in scan_text(text):
                values = (text.count("\n", 0, start), start, end, *notice, text[start:end])
                own.append(dict(zip(names, values)))
            found.append(own)
        words = pa.list_(pa.string())
        types = (pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.float64(), words, words, pa.string())
        return pa.array(found, pa.list_(pa.struct(list(zip(names, types)))))

    return docs.select("doc_id", F.inline(F.arrow_udf(scan, FOUND)("text")))
