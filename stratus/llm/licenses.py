"""License notices in texts, found by patience alignment with templates.

Words that occur once in both the text and a template are anchors.  Their longest
increasing subsequence fixes the alignment, and the gaps between them are aligned
in the same way.  Coverage is the part of the template's words that found their
place.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import read_table

_WORD = re.compile(r"[^\W_]+")
#: Templates of fewer words must be there in full: one other word may name another license.
_SHORT = 20

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

#: Notices and usual references of common licenses, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
        "Apache License 2.0", "Apache-2.0"],
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.""",
        "MIT License"],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
        "ISC License"],
    "BSD-2-Clause": [_BSD_2, "BSD 2-Clause", "BSD-2-Clause License"],
    "BSD-3-Clause": [f"{_BSD_2} {_BSD_3}", "BSD 3-Clause", "BSD-3-Clause License"],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
        "Mozilla Public License 2.0", "MPL-2.0"],
    "GPL-2.0": [_GNU.format("General Public License", 2), "GNU General Public License version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": [_GNU.format("General Public License", 3), "GNU General Public License version 3", "GPL-3.0", "GPLv3"],
    "LGPL-2.1": [_GNU.format("Lesser General Public License", 2.1),
                 "GNU Lesser General Public License version 2.1", "LGPL-2.1"],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", 3),
                 "GNU Lesser General Public License version 3", "LGPL-3.0", "LGPLv3"],
    "AGPL-3.0": [_GNU.format("Affero General Public License", 3),
                 "GNU Affero General Public License version 3", "AGPL-3.0", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0"],
} | {
    f"CC-{code}-{version}": [f"CC {code} {version}", f"Creative Commons {name} {version}"]
    for version in ("3.0", "4.0") for code, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
}


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places, rising in both lists, that hold the same word."""
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    pairs = [(i, i) for i in range(start)]
    tail = [(len(a) - i, len(b) - i) for i in range(end, 0, -1)]
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    seen_a, seen_b = Counter(a), Counter(b)
    place = {word: j for j, word in enumerate(b) if seen_b[word] == 1}
    anchors = [(i, place[word]) for i, word in enumerate(a) if seen_a[word] == 1 and word in place]
    done = (0, 0)
    for i, j in [*_longest_rising(anchors), (len(a), len(b))] if anchors else []:
        pairs += [(start + done[0] + x, start + done[1] + y) for x, y in align(a[done[0]:i], b[done[1]:j])]
        if i < len(a):
            pairs.append((start + i, start + j))
        done = i + 1, j + 1
    return pairs + tail


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for at, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [j], [at]
    chain, at = [], piles[-1] if piles else -1
    while at >= 0:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def _in_common(words: list[str], template: list[str], longest: int) -> list[int]:
    """For each place, how many of the template's words the next ``longest`` words
    have, in any order: an alignment there cannot have more."""
    missing, common, counts = Counter(template), 0, []
    for at in range(len(words) + longest):
        if at >= longest:
            counts.append(common)
            if (word := words[at - longest]) in missing:
                missing[word] += 1
                common -= missing[word] > 0
        if at < len(words) and (word := words[at]) in missing:
            common += missing[word] > 0
            missing[word] -= 1
    return counts


def stretches(words: list[str], template: list[str], least: float) -> list[tuple[float, int, int]]:
    """``(coverage, first word, last word)`` of stretches that cover ``least`` of a
    template or more, without overlap.  A stretch may begin with any of the
    template's words, as openings are cut off or changed.  It is at most a quarter
    longer than the template, so that a second copy adds few words to it, or twice
    as long as a short template."""
    size, vocabulary = len(template), set(template)
    longest = 2 * size if size < _SHORT else size * 5 // 4
    needed = size if size < _SHORT else least * size

    def aligned(first: int) -> list[tuple[int, int]]:
        # The empty word keeps the template's end from being tied to the stretch's end.
        return [(first + i, j) for i, j in align([*words[first:first + longest], ""], template)]

    found, free = [], 0
    for first, common in enumerate(_in_common(words, template, longest)):
        if first < free or common < needed or words[first] not in vocabulary:
            continue
        pairs = best = aligned(first)
        if len(pairs) < needed:
            continue
        # Words before the notice may have been taken for its own, and its end be out of
        # reach for them.  Leaving out more words than are missing cannot pay.
        for left_out, (place, _) in enumerate(pairs):
            if left_out > size - len(best):
                break
            again = aligned(place)
            if len(again) >= needed:
                best = max(best, again, key=lambda p: 2 * len(p) - (p[-1][0] - p[0][0]))
        free = best[-1][0] + 1
        found.append((len(best) / size, best[0][0], free - 1))
    return found


def notices(text: str, templates: list[tuple[str, list[str]]], least: float) -> list[dict]:
    """Notices in a text by place.  Where several templates fit, the best covered
    one counts, and of those the longest."""
    known = set(_WORD.findall(text.lower()))
    fitting = [(name, words) for name, words in templates
               if len(set(words) - known) <= (0 if len(words) < _SHORT else (1 - least) * len(words))]
    if not fitting:
        return []
    places = list(_WORD.finditer(text))
    words = [place[0].lower() for place in places]
    found = [(-part, -len(template), first, last, name) for name, template in fitting
             for part, first, last in stretches(words, template, least)]
    kept: list[tuple] = []
    taken = bytearray(len(words))
    for part, _, first, last, name in sorted(found):
        if not any(taken[first:last + 1]):
            taken[first:last + 1] = b"\1" * (last + 1 - first)
            kept.append((places[first].start(), places[last].end(), name, -part))
    return [dict(zip(("start", "end", "license", "coverage"), notice)) for notice in sorted(kept)]


def license_notices(text: Column, least: float = 0.8) -> Column:
    """Notices in a text column, as ``array<struct<license, coverage, start, end>>``.

    The whole text is read; places count code points, the end exclusive.  A notice
    covers its template to ``least`` or more, a short reference in full.  NULL, empty
    texts and texts without a notice give an empty array.
    """
    templates = [(name, _WORD.findall(t.lower())) for name, texts in TEMPLATES.items() for t in texts]
    kind = pa.list_(pa.struct({"license": pa.string(), "coverage": pa.float64(),
                               "start": pa.int64(), "end": pa.int64()}))

    @F.arrow_udf("array<struct<license string, coverage double, start long, end long>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([notices(text.as_py() or "", templates, least) for text in texts], kind)

    return find(text)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every whole text of ``documents``, and the licenses named."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", license_notices(F.col("text")).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
