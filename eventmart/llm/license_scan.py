"""License scanning by patience alignment with license texts.

A text and a template are anchored on words that occur once in both. The
longest run of anchors in the same order in both is kept, and the gaps between
them are aligned in the same way; a gap without such words is split at its
longest common run. The share of the template's words that align
is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from math import ceil
from pkgutil import get_data

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices that licensed works carry, by SPDX identifier.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:"
    ),
}

#: Full texts that lie beside this module, by SPDX identifier.
TEXTS = (
    "Apache-2.0", "Artistic-1.0-Perl", "BSD-3-Clause", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0",
    "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0",
)

#: The header of source files under a GNU license: what the work is, the license and its version.
GNU_HEADER = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by"
    " the Free Software Foundation, either version {2} of the License, or (at your option) any later version. This {0} is"
    " distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details."
)

DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL'
    " IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,"
    " INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN"
    " AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR"
    " PERFORMANCE OF THIS SOFTWARE."
)

#: Headers and short full texts.
HEADERS = [
    ("GPL-2.0", GNU_HEADER.format("program", "General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", "Affero General Public License", "3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with'
        " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by"
        " applicable law or agreed to in writing, software distributed under the License is distributed on an"
        ' "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the'
        " specific language governing permissions and limitations under the License.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright"
        " notice and this permission notice shall be included in all copies or substantial portions of the Software. THE"
        ' SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE'
        " WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS"
        " OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR"
        " OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    ("ISC", f"{TEMPLATES['ISC']} {DISCLAIMER}"),
]

#: What the Affero license says in place of the thirteenth section of the GPL.
NETWORK_USE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this"
    " License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely"
    " through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding"
    " Source of your version by providing access to the Corresponding Source from a network server at no charge, through some"
    " standard or customary means of facilitating copying of software. "
)

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` (in order of their first numbers) whose second numbers rise."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        before[i] = last[pile - 1] if pile else -1
        tops[pile : pile + 1] = [b]
        last[pile : pile + 1] = [i]
    found, i = [], last[-1] if last else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Aligned places of equal words in text and template, in order."""
    found, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        own, other = Counter(text[a:b]), Counter(template[c:d])
        places = {template[j]: j for j in range(c, d) if other[template[j]] == 1}
        anchors = rising([(i, places[text[i]]) for i in range(a, b) if own[text[i]] == 1 and text[i] in places])
        if not anchors:
            run = SequenceMatcher(None, text[a:b], template[c:d], autojunk=False).find_longest_match()
            anchors = [(a + run.a + i, c + run.b + i) for i in range(run.size)]
        if anchors:
            found += anchors
            ends = [*anchors, (b, d)]
            open_gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], ends, strict=True)]
    return sorted(found)


def known_forms() -> list[tuple[str, str]]:
    """Every notice, header and full text with its license's SPDX identifier."""
    texts = {name: get_data(__package__, f"license_texts/{name}.txt").decode() for name in TEXTS}
    # Terms that the Affero license shares with the GPL, and its own section.
    terms = texts["GPL-3.0"][texts["GPL-3.0"].index("TERMS AND CONDITIONS") :]
    before, after = terms.split("  13. Use with the GNU Affero General Public License.")
    affero = before.replace("GNU General", "GNU Affero General") + NETWORK_USE + after[after.index("  14. ") :].replace("GNU General", "GNU Affero General")
    # The two-clause license is the three-clause one without its third condition.
    three = texts["BSD-3-Clause"]
    two = three[: three.index("3. Neither")] + three[three.index("THIS SOFTWARE IS") :]
    return [*TEMPLATES.items(), *HEADERS, *texts.items(), ("AGPL-3.0", affero), ("BSD-2-Clause", two)]


def passages(words: list[str], uses: Counter, template: list[str], held: Counter, needed: int) -> Iterator[tuple[int, int, int]]:
    """Passages with at least ``needed`` of the template's words, counted in ``held``: how many align, first and last aligned place.

    A passage lacks few of the template's words, so it has one of any larger
    number of them. Each use of the rarest ones says where a passage may begin.
    """
    size = len(template)
    # Coverage cannot exceed the share of the template's words that the text has at all.
    if len(words) < needed or sum(n for w, n in held.items() if w in uses) < needed:
        return
    rare, lacking = set(), size - needed
    for word in sorted(held, key=lambda w: (uses[w], w)):
        rare.add(word)
        lacking -= held[word]
        if lacking < 0:
            break
    places: dict[str, list[int]] = {}
    for j, word in enumerate(template):
        if word in rare:
            places.setdefault(word, []).append(j)
    step = max(1, size // 4)
    begins = {(i - j) // step * step for i, word in enumerate(words) if word in rare for j in places[word]}
    for begin in sorted(begins):
        best = (0, 0, 0)
        # The close window holds no second copy; the wide one has room for words put in between.
        for reach in (0, size // 2 + 1):
            low, high = max(0, begin - reach), begin + size + step - 1 + reach
            if best[0] == size or (Counter(words[low:high]) & held).total() < needed:
                continue
            pairs = aligned(words[low:high], template)
            if len(pairs) > best[0]:
                best = (len(pairs), low + pairs[0][0], low + pairs[-1][0])
        if best[0] >= needed:
            yield best


def licenses(docs: DataFrame, forms: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Licenses that texts carry: doc_id, license, coverage and the matched span.

    ``forms`` are pairs of a license and one of its notices, headers or full
    texts; by default all known ones. A passage carries a form if at least
    ``least`` of the form aligns with it. Where forms overlap, as those of
    sister licenses do, the one with most words aligned and fewest missing
    counts. There is one row for each license; begin and end are its best
    passage's code points, the first of equals. Upper and lower case and
    punctuation count as equal. Null and empty texts have none; rows that
    repeat a doc_id are reported each.
    """
    split = [(name, [m[0].lower() for m in WORD.finditer(text)]) for name, text in forms or known_forms()]
    templates = [(name, words, Counter(words), ceil(least * len(words) - 1e-9)) for name, words in split]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                places = [m.span() for m in WORD.finditer(text)]
                words = [text[a:b].lower() for a, b in places]
                uses = Counter(words)
                found = [
                    (len(template) - 2 * count, first, last, name, count / len(template))
                    for name, template, held, needed in templates
                    for count, first, last in passages(words, uses, template, held, needed)
                ]
                taken: list[tuple[int, int]] = []
                best: dict[str, tuple[float, int, int]] = {}
                for _, first, last, name, coverage in sorted(found):
                    at = bisect_left(taken, (first, last))
                    if (at and taken[at - 1][1] >= first) or (at < len(taken) and taken[at][0] <= last):
                        continue
                    taken.insert(at, (first, last))
                    best[name] = max(best.get(name, (0.0, 0, 0)), (coverage, -first, -last))
                out += [(doc_id, name, share, places[-first][0], places[-last][1]) for name, (share, first, last) in best.items()]
            yield pd.DataFrame(out, columns=["doc_id", "license", "coverage", "begin", "end"]).astype({"doc_id": "Int64"})

    held = docs.select(F.col("doc_id").cast("long"), "text").filter("length(text) > 0")
    return held.mapInPandas(rows, "doc_id long, license string, coverage double, begin long, end long")
