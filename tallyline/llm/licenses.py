"""Licence notices in whole texts, by patience alignment with templates.

Words that occur once in a stretch of text and once in a template are anchors.
The longest run of anchors in the same order in both splits the stretch, and
the gaps between them are aligned in the same way. A notice is reported with
the share of the template's words that were matched. Words that tell one licence
from another, such as its version, must be among them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = "GNU {}General Public License"
_GNU_NOTICES = (
    "licensed under the " + _GNU + ", version {}",
    _GNU + " as published by the Free Software Foundation, version {}",
    "under the terms of the " + _GNU + " as published by the Free Software Foundation, either "
    "version {} of the License, or (at your option) any later version",
    _GNU + " Version {} Copyright Free Software Foundation, Inc. Everyone is permitted to copy "
    "and distribute verbatim copies of this license document, but changing it is not allowed",
)


def _gnu(kind: str, version: str, *short: str) -> tuple[str, ...]:
    return *(n.format(kind, version) for n in _GNU_NOTICES), *short


def _creative_commons(short: str, long: str) -> tuple[str, ...]:
    return (f"Licensed under CC =BY{short} =4.0",
            f"Licensed under a Creative Commons =Attribution{long} =4.0 International License",
            f"Creative Commons =Attribution{long} =4.0 International Public License")


# Notices by which works name their licence, and beginnings of licences' own
# texts. A word after "=" must be matched.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the =Apache License, Version =2.0",
        "=Apache License Version =2.0, January 2004 TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
        "AND DISTRIBUTION"),
    "CC-BY-4.0": _creative_commons("", ""),
    "CC-BY-SA-4.0": _creative_commons("-=SA", "-=ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("-=ND", "-=NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("-=NC", "-=NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("-=NC-=SA", "-=NonCommercial-=ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("-=NC-=ND", "-=NonCommercial-=NoDerivatives"),
    "GPL-2.0": _gnu("", "=2", "licensed under =GPLv2"),
    "GPL-3.0": _gnu("", "=3", "licensed under =GPLv3"),
    "LGPL-2.1": _gnu("=Lesser ", "=2.=1", "licensed under =LGPLv2.=1"),
    "LGPL-3.0": _gnu("=Lesser ", "=3", "licensed under =LGPLv3"),
    "AGPL-3.0": _gnu("=Affero ", "=3", "licensed under =AGPLv3"),
    "ISC": (
        "Licensed under the =ISC License", "Released under the =ISC License",
        "Permission to use, copy, modify, and distribute this software for any purpose with or "
        "without =fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies"),
    "MIT": ("Released under the =MIT License", "Licensed under the =MIT License"),
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy "
                 "of this software and associated documentation files",
    "BSD-grant": "Redistribution and use in source and binary forms, with or without "
                 "modification, are permitted provided that the following conditions are met",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the =Mozilla Public License, v. =2.0",
        "Licensed under the =Mozilla Public License, version =2.0"),
}
# These make another licence of the one whose name they stand in.
_VARIANTS = {"nc", "sa", "nd", "noncommercial", "sharealike", "noderivatives", "noderivs",
             "lesser", "library", "affero"}
LEAST_COVERAGE = 0.8
_WORD = re.compile(r"[^\W_]+")
_MARKED = re.compile(r"(=?)([^\W_]+)")


def _anchors(a: list[str], b: list[str], a0: int, a1: int, b0: int, b1: int) -> list[tuple]:
    """Positions of words unique to both ranges, in the longest common order."""
    in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
    place = {w: k for k, w in enumerate(b[b0:b1], b0)}
    both = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == in_b[w] == 1]
    ends, piles, before = [], [], [-1] * len(both)  # least last position by length
    for n, (_, j) in enumerate(both):
        k = bisect_left(ends, j)
        if k == len(ends):
            ends.append(j)
            piles.append(n)
        else:
            ends[k], piles[k] = j, n
        before[n] = piles[k - 1] if k else -1
    out, n = [], piles[-1] if piles else -1
    while n >= 0:
        out.append(both[n])
        n = before[n]
    return out[::-1]


def patience_alignment(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, increasing in both."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        at = _anchors(a, b, a0, a1, b0, b1) if a0 < a1 and b0 < b1 else []
        if at:
            pairs += at
            edges = [(a0 - 1, b0 - 1), *at, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


class Template:
    """A notice's words, and those of which every good match has one."""

    def __init__(self, name: str, notice: str):
        marked = _MARKED.findall(notice.lower())
        self.name, self.words = name, [w for _, w in marked]
        self.required = {k for k, (mark, _) in enumerate(marked) if mark}
        self.foreign = _VARIANTS - set(self.words)
        spare = len(self.words) - -(-len(self.words) * LEAST_COVERAGE // 1)
        # So many positions can't all be missing; the longest words are rarest.
        order = sorted(range(len(self.words)), key=lambda k: (-len(self.words[k]), k))
        self.telling = [(self.words[k], k) for k in order[:int(spare) + 1]]

    def _fits(self, words: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether enough is matched, and nothing tells of another licence."""
        if len(pairs) < LEAST_COVERAGE * len(self.words) or not self.required <= {
                j for _, j in pairs}:
            return False
        # A version is the next number, not one further on.
        skipped = any(w.isdigit() for (i, _), (k, j) in zip(pairs, pairs[1:])
                      if j in self.required and self.words[j].isdigit() for w in words[i + 1:k])
        return not skipped and self.foreign.isdisjoint(words[pairs[0][0]:pairs[-1][0] + 1])

    def matches(self, words: list[str], places: dict[str, list[int]]) -> Iterator[tuple]:
        """(coverage, first word, last word) of each place that fits."""
        n = len(self.words)
        for w, k in self.telling:
            for p in places.get(w, ()):
                room, before = n // 4 + 2, 0
                while True:
                    lo = max(0, p - k - room)
                    part = words[lo:p - k + n + room]
                    pairs = patience_alignment(part, self.words)
                    if self._fits(part, pairs):
                        yield len(pairs) / n, lo + pairs[0][0], lo + pairs[-1][0]
                    # Words put into the notice may have pushed its end out.
                    elif len(pairs) > before:
                        room, before = 2 * room, len(pairs)
                        continue
                    break


def _apart(found: set[tuple]) -> Iterator[tuple]:
    """The best of the places that overlap: by coverage, then by length."""
    taken: list[tuple[int, int]] = []
    for share, first, last in sorted(found, key=lambda f: (-f[0], f[1] - f[2], f[1])):
        if all(last < a or first > b for a, b in taken):
            taken.append((first, last))
            yield share, first, last


def find_licenses(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None) -> DataFrame:
    """``doc_id, license, coverage, start, end`` for each notice in each row.

    ``start`` and ``end`` are code points, end exclusive. Case and signs make
    no difference. A null or empty text has no notices; repeated rows each
    give theirs, and other columns of ``docs`` are ignored.
    """
    notices = NOTICES if notices is None else notices

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = [Template(name, n) for name, known in sorted(notices.items())
                     for n in ([known] if isinstance(known, str) else known)]
        telling = {w for t in templates for w, _ in t.telling}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lower = (text or "").lower()
                if not any(w in lower for w in telling):
                    continue
                at = [m.span() for m in _WORD.finditer(text)]
                words = [text[a:b].lower() for a, b in at]
                places: dict[str, list[int]] = {}
                for k, w in enumerate(words):
                    if w in telling:
                        places.setdefault(w, []).append(k)
                found: dict[str, set[tuple]] = {}
                for t in templates:
                    found.setdefault(t.name, set()).update(t.matches(words, places))
                rows += [(doc_id, name, share, at[a][0], at[b][1])
                         for name, of in found.items() for share, a, b in _apart(of)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, r)) for r in rows], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()),
                        ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id bigint, license string, coverage double, start int, end int")
