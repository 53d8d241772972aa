"""License scans by patience alignment.

Words that occur once in both a text and a license template anchor the
alignment. The longest increasing subsequence of anchors is kept, the gaps
between them are aligned the same way, and the share of template words aligned is the coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import Vocabulary, alnum, map_batches, utf8, word_hashes

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
# License texts and usual notices, as (license, text).
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software."
    )),
    ("ISC", (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    )),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + _BSD_THIRD + _BSD_END),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    )),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
)
COMMON = (
    "a above all and any are as at be by can do either express file for form forms free in is it its may must name names not "
    "obtain of or other public sell that the this to under use used with without work you your 0 1 2 3 4"
).split()


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Patience alignment of two word sequences, as increasing pairs of positions."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1 and here[w] == 1}
        anchors = _longest_increasing([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place])
        if anchors:
            pairs += anchors
            for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)], strict=True):
                gaps.append((i + 1, k, j + 1, m))
    return sorted(pairs)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs whose second members increase, by patience sorting."""
    tops, piles, below = [], [], {}
    for pair in pairs:
        k = bisect_left(tops, pair[1])
        tops[k : k + 1], piles[k : k + 1] = [pair[1]], [pair]
        below[pair] = piles[k - 1] if k else None
    out = [piles[-1]] if piles else []
    while out and below[out[-1]]:
        out.append(below[out[-1]])
    return out[::-1]


class Templates:
    """License templates as word numbers, with the places of their telling words."""

    def __init__(self, templates=TEMPLATES):
        words = [word_hashes(alnum(t.encode())) for _, t in templates]
        self.known = Vocabulary(np.concatenate(words))
        common = set(self.known.numbers(word_hashes(" ".join(COMMON).encode())).tolist())
        self.names = [name for name, _ in templates]
        self.texts = [self.known.numbers(w).tolist() for w in words]
        self.telling: dict[int, list[tuple[int, int]]] = {}
        for k, text in enumerate(self.texts):
            for at, word in enumerate(text):
                if word not in common and text.count(word) == 1:
                    self.telling.setdefault(word, []).append((k, at))

    def scan(self, text: bytes, least: float) -> list[dict]:
        """Licenses in a text; of overlapping finds, the one with the most words aligned stays."""
        numbers = self.known.numbers(word_hashes(alnum(text)))
        windows: dict[tuple[int, int], int] = {}
        for at in np.flatnonzero(numbers).tolist():
            for k, offset in self.telling.get(int(numbers[at]), ()):
                slack = len(self.texts[k]) // 4 + 2
                start = at - offset
                windows.setdefault((k, start // slack), start)
        found = []
        for (k, _), start in windows.items():
            template = self.texts[k]
            slack = len(template) // 4 + 2
            first = max(0, start - slack)
            pairs = align(numbers[first : max(0, start + len(template) + slack)].tolist(), template)
            if len(pairs) < least * len(template):
                # Parts of neighbouring copies can leave no word unique: look at the place of this copy alone.
                first = max(0, start)
                pairs = align(numbers[first : max(0, start + len(template))].tolist(), template)
            if len(pairs) >= least * len(template):
                found.append((len(pairs), len(pairs) / len(template), -k, first + pairs[0][0], first + pairs[-1][0] + 1))
        chosen: list[dict] = []
        for _, coverage, k, first, end in sorted(found, reverse=True):
            if all(end <= c["first"] or first >= c["end"] for c in chosen):
                chosen.append({"license": self.names[-k], "coverage": coverage, "first": first, "end": end})
        return sorted(chosen, key=lambda c: c["first"])


def _scan(columns: list[list], templates, least: float) -> Iterator[dict]:
    ids, texts = columns
    yield {"doc_id": ids, "licenses": [templates.value.scan(t, least) for t in texts]}


def scan_licenses(documents: DataFrame, templates: Templates | None = None, least: float = 0.8) -> DataFrame:
    """Find license texts and notices of which at least the share ``least`` of words aligns.

    Returns per row ``doc_id`` and ``licenses``, an array of ``license, coverage`` and the word range ``first``
    to ``end``, in text order. Null and empty texts have none; repeated rows stay; other columns are ignored.
    An empty table gives no rows, and texts of any length are read whole. The default templates are short notices
    and the opening terms; whole license texts can be given as ``Templates`` too.
    """
    sent = documents.sparkSession.sparkContext.broadcast(templates or Templates())
    rows = utf8(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), "doc_id", "text")
    found = "doc_id bigint, licenses array<struct<license:string,coverage:double,first:int,end:int>>"
    return map_batches(rows, partial(_scan, templates=sent, least=least), found)
