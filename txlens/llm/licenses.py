"""Finding license notices in documents by patience alignment.

Words that occur once in a text and once in a notice are anchors. The longest
run of anchors in the same order on both sides is kept, and the gaps between
them are aligned in the same way, where words may be unique again. The share of
a notice's words that align is its coverage.

Many licenses differ in a few words only. Notices mark such words by braces; a
marked phrase must stand unbroken in the text, whatever the coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame

from txlens.llm.tables import by_size

#: Notices of one line as authors put them into files and pages, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the {Apache License}, Version {2.0}",
    "AGPL-3.0-only": "This work is licensed under the {GNU Affero General Public License}, {version 3}",
    "AGPL-3.0-or-later": "This work is licensed under the {GNU Affero General Public License}, {version 3} or {later}",
    "BSD-2-Clause": "Released under the {BSD 2-Clause} License",
    "BSD-3-Clause": "Released under the {BSD 3-Clause} License",
    "GPL-2.0-only": "This work is licensed under the {GNU General Public License}, {version 2}",
    "GPL-2.0-or-later": "This work is licensed under the {GNU General Public License}, {version 2} or {later}",
    "GPL-3.0-only": "This work is licensed under the {GNU General Public License}, {version 3}",
    "GPL-3.0-or-later": "This work is licensed under the {GNU General Public License}, {version 3} or {later}",
    "ISC": "Released under the {ISC} License",
    "LGPL-2.1-only": "This work is licensed under the {GNU Lesser General Public License}, {version 2.1}",
    "LGPL-2.1-or-later": "This work is licensed under the {GNU Lesser General Public License}, {version 2.1} or {later}",
    "LGPL-3.0-only": "This work is licensed under the {GNU Lesser General Public License}, {version 3}",
    "LGPL-3.0-or-later": "This work is licensed under the {GNU Lesser General Public License}, {version 3} or {later}",
    "MIT": "Released under the {MIT} License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    # the first words of all BSD licenses, and their name alone, leave the number of clauses open
    "LicenseRef-BSD": "{Redistribution and use in source and binary forms}, with or without modification, are permitted",
}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_WORD = re.compile(r"\w+(?:[.\-]\w+)*")
_WORD_OR_MARK = re.compile(r"[{}]|" + _WORD.pattern)
#: Words of a run that shows where a long notice may lie, and from how many words one is long.
RUN, LONG = 4, 40
FOUND = "doc_id long, license string, coverage double, first_char long, last_char long"


def known_notices() -> list[tuple[str, str]]:
    """(SPDX identifier, notice): single lines, the usual file headers and full license texts.

    The text of a GNU license doesn't say whether later versions may be used; it counts as ``-only``.
    """
    out = [*NOTICES.items(), ("LicenseRef-BSD", "Released under the {BSD License}")]
    for code, name in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            out += [(f"CC-{code}-{version}", f"Licensed under {{CC {code} {version}}}"),
                    (f"CC-{code}-{version}", f"Licensed under a {{Creative Commons {name} {version}}} License")]
    for file in sorted((resources.files("txlens.llm") / "notices").iterdir(), key=lambda f: f.name):
        out += [(file.name.removesuffix(".txt"), text) for text in file.read_text("utf-8").split("%%\n")]
    return out


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence."""
    tops: list[int] = []
    at: list[int] = []
    back = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        if pile:
            back[i] = at[pile - 1]
        tops[pile:pile + 1] = [value]
        at[pile:pile + 1] = [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, increasing on both sides."""
    done, open_ = [], [(0, len(text), 0, len(notice))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and text[a] == notice[c]:
            done.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            done.append((b, d))
        if a == b or c == d:
            continue
        wanted = set(notice[c:d])
        here, there = Counter(w for w in text[a:b] if w in wanted), Counter(notice[c:d])
        place = {w: i for i, w in enumerate(notice[c:d], c)}
        anchors = [(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 == there[w]]
        anchors = [anchors[i] for i in longest_increasing([j for _, j in anchors])]
        done += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_ += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(done)


class Notice:
    """A notice's words, and the ranges of those that must stand unbroken."""

    def __init__(self, license: str, text: str):
        self.license, self.words, self.phrases = license, [], []
        for part in _WORD_OR_MARK.findall(text):
            if part == "{":
                start = len(self.words)
            elif part == "}":
                self.phrases.append((start, len(self.words)))
            else:
                self.words.append(part.lower())
        self.counts = Counter(self.words)
        self.long = len(self.words) >= LONG
        #: Where alignment may start: short runs of a long notice, else the longest marked phrase or any word.
        self.runs: dict[tuple[str, ...], list[int]] = {}
        self.run = RUN if self.long else 1
        places = range(len(self.words) - self.run + 1)
        if self.phrases and not self.long:
            first, end = max(self.phrases, key=lambda p: p[1] - p[0])
            self.run, places = end - first, range(first, first + 1)
        for i in places:
            self.runs.setdefault(tuple(self.words[i:i + self.run]), []).append(i)
        if self.long:
            self.runs = {words: at for words, at in self.runs.items() if len(at) == 1}

    def pairs(self, words: list[str], low: int, high: int, at: int, own: int) -> list[tuple[int, int]]:
        """Align with ``words[low:high]``, where the run at ``at`` is the notice's at ``own``."""
        after, rest = at + self.run, own + self.run
        out = [(low + i, j) for i, j in align(words[low:at], self.words[:own])]
        out += [(at + k, own + k) for k in range(self.run)]
        out += [(after + i, rest + j) for i, j in align(words[after:high], self.words[rest:])]
        place = {j: i for i, j in out}
        whole = all(place.get(j, -1) == place.get(a, -2) + j - a for a, b in self.phrases for j in range(a, b))
        return out if whole else []


class NoticeScanner:
    """Finds every occurrence of notices that align by the share ``least`` or more."""

    def __init__(self, notices: list[tuple[str, str]], least: float):
        self._least = least
        self._notices = [n for n in (Notice(*x) for x in notices) if n.words]
        total = sum((n.counts for n in self._notices), Counter())
        #: A text without any of a notice's rarest words can't reach the share.
        self._rare: dict[str, list[int]] = {}
        for k, notice in enumerate(self._notices):
            rare = [notice.words[notice.phrases[0][0]]] if notice.phrases else []
            if not rare:
                common = 0
                for word in sorted(notice.counts, key=lambda w: (-total[w], w)):
                    common += notice.counts[word]
                    if common >= least * len(notice.words):
                        rare.append(word)
            for word in rare:
                self._rare.setdefault(word, []).append(k)

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(license, coverage, first and end character) of every occurrence in the whole text."""
        words = " ".join(_WORD.findall(text)).lower().split(" ")
        present = set(words)
        found = []
        for k in sorted({k for word in self._rare.keys() & present for k in self._rare[word]}):
            notice = self._notices[k]
            least = self._least * len(notice.words)
            if len(words) >= least and sum(n for w, n in notice.counts.items() if w in present) >= least:
                found += [(-n, -n / len(notice.words), a, b, notice.license)
                          for n, a, b in self._places(words, notice, least)]
        if not found:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        out, taken = [], []
        for _, share, a, b, license in sorted(found):
            if all(b < c or d < a for c, d in taken):
                taken.append((a, b))
                out.append((license, -share, spans[a][0], spans[b][1]))
        return out

    def _places(self, words: list[str], notice: Notice, least: float) -> list[tuple[int, int, int]]:
        """(aligned words, first and last word) of each occurrence of one notice."""
        length, run = len(notice.words), notice.run
        starts = [(i, j) for i in range(len(words) - run + 1) if words[i] in notice.counts
                  for j in notice.runs.get(tuple(words[i:i + run]), ())]
        # starts of a long notice that lie close together lead to the same alignment
        near = length // 8 if notice.long else 1
        votes = Counter(i - j for i, j in starts)
        known = [0]
        for word in words:
            known.append(known[-1] + (word in notice.counts))
        out: list[tuple[int, int, int]] = []
        tried = set()
        # where most runs agree on the notice's first word, least was changed
        for i, j in sorted(starts, key=lambda x: (-votes[x[0] - x[1]], x)):
            if (i - j) // near in tried or any(a <= i <= b for _, a, b in out):
                continue
            tried.add((i - j) // near)
            left = max((b + 1 for _, _, b in out if b < i), default=0)
            right = min((a for _, a, _ in out if a > i), default=len(words))
            best: list[tuple[int, int]] = []
            for spare in (0, length // 4 + 1, length):
                low, high = max(left, min(i, i - j - spare)), min(right, i - j + length + spare)
                if high >= i + run and known[high] - known[low] >= least:
                    best = max(best, notice.pairs(words, low, high, i, j), key=len)
                if len(best) == length:
                    break
            if len(best) >= least:
                out.append((len(best), best[0][0], best[-1][0]))
        return out


def scan_licenses(documents: DataFrame, notices: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """One row per notice found in a document with a coverage of ``least`` or more.

    ``coverage`` is the share of the notice's words that align, in order; ``first_char`` and
    ``last_char`` bound it in the text (from 0, end exclusive). Phrases in braces must stand
    unbroken. A document may hold several notices and several copies of one. Where notices
    are alike and overlap, the one with most aligned words stays. Null and empty texts hold
    none; repeated rows each give theirs. Without ``notices``, all of ``known_notices`` count.
    """
    wanted = known_notices() if notices is None else list(notices.items())

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = NoticeScanner(wanted, least)
        for frame in by_size(frames, "text", 4_000_000):
            rows = [(doc, *found) for doc, text in zip(frame["doc_id"], frame["text"])
                    for found in scanner.scan(text or "")]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "first_char", "last_char"])

    return documents.select("doc_id", "text").mapInPandas(scan, FOUND)
