"""Find license notices in documents, edited or re-wrapped ones too, by patience alignment.

A notice and a text are aligned on the words that occur once in both: the longest run of such words
in the same order anchors the alignment, and the gaps between anchors are aligned the same way.
Coverage is the share of the notice's words that found their place.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict

from pyspark.sql import DataFrame

from strata.llm.text import map_texts

_GNU = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction"
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
)
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu(name: str, version: str, work: str = "program") -> str:
    return _GNU.format(work=work, name=name) + f", either version {version} of the License, or (at your option) any later version."


#: Standard notices, file headers, titles and short texts of public licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "Apache-2.0 title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0 header": _gnu("General Public License", "2"),
    "GPL-3.0 header": _gnu("General Public License", "3"),
    "GPL-2.0-only header": _GNU.format(work="program", name="General Public License version 2"),
    "GPL-3.0-only header": _GNU.format(work="program", name="General Public License version 3"),
    "LGPL-2.0 header": _gnu("Library General Public License", "2", "library"),
    "LGPL-2.1 header": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0 header": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0 header": _gnu("Affero General Public License", "3"),
    "GPL-2.0 title": "GNU General Public License Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc.",
    "GPL-3.0 title": "GNU General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
    "LGPL-2.0 title": "GNU Library General Public License Version 2, June 1991 Copyright (C) 1991 Free Software Foundation, Inc.",
    "LGPL-2.1 title": "GNU Lesser General Public License Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc.",
    "LGPL-3.0 title": "GNU Lesser General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
    "AGPL-3.0 title": "GNU Affero General Public License Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc.",
    "MIT": "Released under the MIT License.",
    "MIT permission": _MIT,
    "MIT text": _MIT + (
        ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
        "sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "BSD-2-Clause text": _BSD,
    "BSD-3-Clause text": _BSD + _BSD_NAMES,
    "BSD-4-Clause text": _BSD + (
        " All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by the organization."
    ) + _BSD_NAMES,
    "BSD header": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "0BSD text": _ISC + ".",
    "ISC text": _ISC + ", provided that the above copyright notice and this permission notice appear in all copies.",
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "MPL-2.0 title": "Mozilla Public License Version 2.0",
    "EPL-2.0 header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0"
    ),
    "BSL-1.0 header": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)"
    ),
    "Zlib text": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
        "software for any purpose, including commercial applications, and to alter it and redistribute it freely"
    ),
    "Unlicense text": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."
    ),
    **{f"CC-{short}-4.0": f"Licensed under CC {short} 4.0." for short in _CREATIVE_COMMONS},
    **{
        f"CC-{short}-4.0 header": f"This work is licensed under a Creative Commons {name} 4.0 International License."
        for short, name in _CREATIVE_COMMONS.items()
    },
    "All rights reserved": "All rights reserved.",
}

#: Letters in lower case; ASCII characters other than letters and digits separate words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def align(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """Positions of words of ``a`` and ``b`` that patience alignment puts together, in order."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        both = [(i, at[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in at]
        anchors = _longest_increasing(both)
        if anchors:
            for (i, j), (k, m) in zip([(a0 - 1, b0 - 1), *anchors], [*anchors, (a1, b1)]):
                todo.append((i + 1, k, j + 1, m))
            pairs += anchors
    return sorted(pairs)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs whose second parts increase; the first parts already do."""
    tops: list[int] = []
    piles: list[int] = []
    before = [-1] * len(pairs)
    for n, (_, j) in enumerate(pairs):
        k = bisect_left(tops, j)
        before[n] = piles[k - 1] if k else -1
        tops[k : k + 1], piles[k : k + 1] = [j], [n]
    out, n = [], piles[-1] if piles else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


class NoticeScanner:
    """Looks for every notice around the places where one of its rarer words occurs.

    A hit covers at least ``min_coverage`` of the notice, so of any more than ``1 - min_coverage`` of
    its words at least one is in the text; the longest words serve, as they are seldom common ones.
    """

    def __init__(self, notices: dict[str, str], min_coverage: float = 0.8) -> None:
        self.min_coverage = min_coverage
        self.notices = {name: words_of(text.encode()) for name, text in notices.items()}
        self.keys: dict[bytes, list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.notices.items():
            missing = len(words) - self._least(len(words))
            for i in sorted(range(len(words)), key=lambda i: (-len(words[i]), i))[: missing + 1]:
                self.keys[words[i]].append((name, i))

    def _least(self, n: int) -> int:
        return max(1, -int(-n * self.min_coverage // 1))

    def scan(self, text: bytes) -> list[dict[str, object]]:
        """Hits in order: notice, first and last word of the place, and coverage.

        Places don't overlap: the notice with most words found there counts, of equal ones the best covered.
        """
        words = words_of(text)
        if self.keys.keys().isdisjoint(words):
            return []
        hits: dict[tuple[str, int], tuple[float, int]] = {}
        for at, word in enumerate(words):
            for name, i in self.keys.get(word, ()):
                notice = self.notices[name]
                slack = max(1, len(notice) // 4)
                start = max(0, at - i - slack)
                place = words[start : at + len(notice) - i + slack]
                if sum(map(set(place).__contains__, notice)) < self._least(len(notice)):
                    continue
                pairs = align(notice, place)
                if len(pairs) >= self._least(len(notice)):
                    first, last = start + pairs[0][1], start + pairs[-1][1]
                    hits[name, first] = max(hits.get((name, first), (0.0, 0)), (len(pairs) / len(notice), last))
        out, taken = [], []

        def rank(hit: tuple[tuple[str, int], tuple[float, int]]) -> tuple[int, float, int]:
            (name, first), (coverage, _) = hit
            return round(coverage * len(self.notices[name])), coverage, -first

        for (name, first), (coverage, last) in sorted(hits.items(), key=rank, reverse=True):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                out.append({"notice": name, "first_word": first, "last_word": last, "coverage": coverage})
        return sorted(out, key=lambda h: h["first_word"])


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, min_coverage: float = 0.8) -> DataFrame:
    """All notices in every document; documents without any, empty and null texts have an empty list."""
    scanner = NoticeScanner(notices, min_coverage)
    return map_texts(
        docs, lambda texts: {"licenses": [scanner.scan(t) for t in texts]},
        "licenses array<struct<notice: string, first_word: int, last_word: int, coverage: double>>",
    )


def license_notices(spark, folder: str) -> DataFrame:
    """License notices of every document in ``folder``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
