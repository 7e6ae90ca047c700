"""Licence notices in documents, found by their word pairs.

A passage and a template are compared by the Dice coefficient of their sets of
word pairs: twice the shared pairs over the sum of both sizes.  A passage that
is similar enough holds at least one of a template's rarest pairs, so a text is
only searched for the templates of which it has such a pair.  Passages may start
and end anywhere, also within a line.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from importlib.resources import files
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

SIMILARITY = 0.8
WORDS = re.compile(r"[^\W_]+(?:\.\d+)*")
NAMED = re.compile(r"\{(.*?)\}")

# Words that name a licence, by SPDX identifier; the braces are explained at ``licences``.
NAMES = {
    "0BSD": ["the {Zero-Clause BSD} License", "the {0BSD} License"],
    "Apache-1.1": ["the {Apache License, Version 1.1}", "the {Apache Software License, Version 1.1}"],
    "Apache-2.0": ["the {Apache License, Version 2.0}", "the {Apache License 2.0}", "the {Apache 2.0} License"],
    "Artistic-2.0": ["the {Artistic License 2.0}"],
    "BSD-2-Clause": ["the {BSD 2-Clause} License", "the {2-Clause BSD} License", "the {Simplified BSD} License"],
    "BSD-3-Clause": ["the {BSD 3-Clause} License", "the {3-Clause BSD} License", "the {New BSD} License"],
    "BSL-1.0": ["the {Boost Software License, Version 1.0}"],
    "CC0-1.0": ["{CC0 1.0}", "the {CC0 1.0 Universal} Public Domain Dedication"],
    "EPL-1.0": ["the {Eclipse Public License v1.0}", "the {Eclipse Public License 1.0}"],
    "EPL-2.0": ["the {Eclipse Public License v2.0}", "the {Eclipse Public License 2.0}"],
    "ISC": ["the {ISC License}"],
    "MIT": ["the {MIT License}"],
    "MPL-1.1": ["the {Mozilla Public License, version 1.1}", "the {Mozilla Public License 1.1}"],
    "MPL-2.0": ["the {Mozilla Public License, version 2.0}", "the {Mozilla Public License 2.0}"],
    "OFL-1.1": ["the {SIL Open Font License, Version 1.1}"],
    "Zlib": ["the {zlib License}"],
}
GNU = [("GPL", "General Public License", ["1", "2", "3"]), ("LGPL", "Library General Public License", ["2"]),
       ("LGPL", "Lesser General Public License", ["2.1", "3"]), ("AGPL", "Affero General Public License", ["3"])]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
SENTENCES = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}."]

# Sentences of a licence's own.
HEADERS = {
    "Apache-2.0": ["Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except "
                   "in compliance with the License."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "LicenseRef-All-rights-reserved": ["{All rights reserved}."],
    "MPL-1.1": ["The contents of this file are subject to the {Mozilla Public License Version 1.1} (the \"License\"); you "
                "may not use this file except in compliance with the License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."],
}
GNU_HEADERS = [
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name}}} as "
    "published by the Free Software Foundation, either {{version {version}}} of the License, or (at your option) any later "
    "version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {{GNU {name}}} as "
    "published by the Free Software Foundation; {{version {version}}} of the License.",
]
# Each of these licences' texts opens with its name.
CREATIVE_COMMONS_TEXT = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
    "{{Creative Commons {name} 4.0 International Public License}} (\"Public License\"). To the extent this Public License may "
    "be interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and "
    "conditions, and the Licensor grants You such rights in consideration of benefits the Licensor receives from making the "
    "Licensed Material available under these terms and conditions.")
# Titles of texts that differ little from versions of which there is no text here.
TITLES = {"GFDL-1.2": "{Version 1.2, November 2002}", "GFDL-1.3": "{Version 1.3, 3 November 2008}",
          "MPL-1.1": "{Mozilla Public License Version 1.1}"}


@cache
def known_notices() -> dict[str, list[str]]:
    """Whole texts, standard headers and short notices by SPDX identifier."""
    notices = defaultdict(list, {name: list(texts) for name, texts in HEADERS.items()})
    names = defaultdict(list, {name: list(found) for name, found in NAMES.items()})
    for short, name, versions in GNU:
        for version in versions:
            licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            names[licence] += [f"the {{GNU {name}, version {version}}}", f"the {{GNU {name} v{version}}}",
                               f"the {{GNU {name} v{licence.split('-')[1]}}}", f"the {{GNU {short} v{version}}}"]
            notices[licence] += [header.format(name=name, version=version) for header in GNU_HEADERS]
    for short, name in CREATIVE_COMMONS.items():
        notices[f"CC-{short}-4.0"].append(CREATIVE_COMMONS_TEXT.format(name=name))
        for version, region in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"),
                                ("4.0", "International")):
            full = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            names[f"CC-{short}-{version}"] += [f"{{CC {short} {version}}}", f"a {{Creative Commons {full} {version}}} License",
                                               f"a {{Creative Commons {full} {version} {region}}} License"]
    for licence, found in names.items():
        notices[licence] += [sentence.replace("{}", name) for name in found for sentence in SENTENCES]
    for file in files("nimbus.llm").joinpath("licence_texts").iterdir():
        licence = file.name.removesuffix(".txt")
        notices[licence].append(f"{TITLES.get(licence, '')} {file.read_text('utf-8')}")
    return dict(notices)


class Template(NamedTuple):
    licence: str
    pairs: frozenset[tuple[str, str]]
    least: int  # pairs that a similar passage shares at least
    names: tuple[str, ...]  # words that a passage holds in this order


class Match(NamedTuple):
    """A passage from word ``start`` to before word ``end``."""

    start: int
    end: int
    licence: str
    similarity: float
    margin: float  # by how many pairs the passage is more similar than it must be


def words_of(text: str) -> list[str]:
    return WORDS.findall(text.lower())


class Templates:
    """Licence templates, found by their rarest word pairs."""

    def __init__(self, notices: Mapping[str, Sequence[str]], similarity: float):
        self.similarity = similarity
        texts = [(name, words_of(text), tuple(" ".join(["", *words_of(n), ""]) for n in NAMED.findall(text)))
                 for name, every in notices.items() for text in every]
        if any(len(words) < 2 for _, words, _ in texts):
            raise ValueError("a notice needs two words at least")
        often = Counter(pair for _, words, _ in texts for pair in zip(words, words[1:]))
        self.rare: dict[tuple[str, str], list[Template]] = defaultdict(list)
        for name, words, named in texts:
            found = frozenset(zip(words, words[1:]))
            least = math.ceil(similarity * len(found) / (2 - similarity) - 1e-9)
            template = Template(name, found, least, named)
            for pair in sorted(found, key=lambda p: (often[p], p))[:len(found) - least + 1]:
                self.rare[pair].append(template)

    def matches(self, words: list[str]) -> list[Match]:
        """The notices in a text in order; of passages that overlap, the one with the largest margin."""
        pairs = list(zip(words, words[1:]))
        distinct = set(pairs)
        near = {t for pair in self.rare.keys() & distinct for t in self.rare[pair] if t.least <= len(distinct)}
        found = [m for t in near if len(t.pairs & distinct) >= t.least for m in self.passages(pairs, t)
                 if not t.names or all(name in f" {' '.join(words[m.start:m.end])} " for name in t.names)]
        taken, kept = bytearray(len(words)), []
        for match in sorted(found, key=lambda m: (-m.margin, m.start, m.end, m.licence)):
            if not any(taken[match.start:match.end]):
                taken[match.start:match.end] = b"\1" * (match.end - match.start)
                kept.append(match)
        return sorted(kept)

    def passages(self, pairs: list[tuple[str, str]], template: Template, begin: int = 0) -> Iterator[Match]:
        """The passages from pair ``begin`` on that are similar to one template.

        Each pair that a passage shares brings it nearer to the least similarity
        and each other pair takes it away, so the best passage has the largest sum.
        """
        gain, loss, size = 2 - self.similarity, self.similarity, len(template.pairs)
        places = [n for n in range(begin, len(pairs)) if pairs[n] in template.pairs]
        at = begin
        for first in places:
            if first < at:
                continue
            seen, shared, total, best, end = set(), 0, 0.0, 0.0, first + 1
            for n in range(first, len(pairs)):
                pair = pairs[n]
                known = pair in template.pairs
                if pair not in seen:
                    seen.add(pair)
                    shared += known
                    total += gain if known else -loss
                if known and total >= best:
                    best, end = total, n + 1
                # Even all pairs still missing would not make up for the others.
                elif total <= 0 or total + gain * (size - shared) < best:
                    break
            at = end
            seen, shared, total, best = set(), 0, 0.0, (0.0, 0, 0, 0)
            for n in range(end - 1, first - 1, -1):
                if pairs[n] not in seen:
                    seen.add(pairs[n])
                    shared += pairs[n] in template.pairs
                    total += gain if pairs[n] in template.pairs else -loss
                    if total > best[0]:
                        best = total, n, shared, len(seen)
            _, start, shared, length = best
            dice = 2 * shared / (length + size)
            if dice >= self.similarity - 1e-9:
                yield Match(start, end + 1, template.licence, dice, 2 * shared - self.similarity * (length + size))
                if start - first >= template.least:
                    yield from self.passages(pairs[:start], template, first)


def licences(docs: DataFrame, notices: Mapping[str, Sequence[str]] | None = None,
             similarity: float = SIMILARITY) -> DataFrame:
    """Licence notices in the texts: ``doc_id, line, licence, similarity``.

    ``docs`` needs ``doc_id`` and ``text``.  A notice may be a part of a line or
    go over several; ``line`` is the one in which it starts.  Several notices of
    a licence that start in one line are reported once, by the closest match.
    Null and empty texts have none.  Repeated rows give repeated results.

    ``notices`` has templates by licence, ``known_notices()`` if not given.
    Words in braces must occur just so, as ``{CC BY 4.0}``: versions and variants
    of a licence differ in few words.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must lie above 0 and at most at 1")
    notices = known_notices() if notices is None else notices

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates(notices, similarity)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                matches = templates.matches(words_of(text or ""))
                best: dict[tuple[int, str], float] = {}
                for match, line in zip(matches, lines(text, [m.start for m in matches]) if matches else ()):
                    best[line, match.licence] = max(match.similarity, best.get((line, match.licence), 0.0))
                rows += [(doc_id, *key, found) for key, found in sorted(best.items())]
            yield pd.DataFrame(rows, columns=["doc_id", "line", "licence", "similarity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {kind}, line int, licence string, similarity double")


def lines(text: str, places: list[int]) -> list[int]:
    """The line of each of the text's words at ``places``, counted from 1."""
    ends = list(accumulate(len(words_of(line)) for line in text.split("\n")))
    return [bisect_right(ends, place) + 1 for place in places]
