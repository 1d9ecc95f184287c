"""Find license notices in texts by patience alignment with known wordings.

Words that occur once in both the text and the wording are anchors. The longest run of
anchors in the same order is kept, and the gaps between them are aligned in the same way.
The share of the wording's words that this aligns is the coverage, so a notice is found
with words changed, added or missing. Only the words that name the license and its version
must all be there, since licenses often differ by nothing else.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_VERSION = re.compile(r"^v?(\d+(?:\.\d+)*?)(?:\.0)?$")

# Usual wordings of common licenses, whole or as the short notice that files carry.
WORDINGS = {
    "MIT notice": "Released under the MIT License",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0 notice": "licensed under the GNU General Public License, version 3",
    "GPL": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    "CC BY-NC 4.0": "Licensed under CC BY-NC 4.0",
    "CC BY-SA 4.0": "Licensed under CC BY-SA 4.0",
    "CC BY 4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "all rights reserved": "All rights reserved",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    "LGPL": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation""",
    "CC0-1.0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
        this work""",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

# Words of the wordings that tell the license: each phrase must be found whole, with no other word in it.
NAMES = {
    "MIT notice": ("MIT",), "Apache-2.0 notice": ("Apache", "2.0"), "GPL-3.0 notice": ("GNU General Public License", "3"),
    "GPL": ("GNU General Public License",), "CC BY-NC 4.0": ("CC BY-NC 4.0",), "CC BY-SA 4.0": ("CC BY-SA 4.0",),
    "CC BY 4.0": ("Creative Commons Attribution 4.0",), "MPL-2.0": ("Mozilla Public License", "2.0"),
    "LGPL": ("GNU Lesser General Public License",),
}

# Licenses by their short identifier, with the names and versions that notices call them by beside the wordings above.
SPOKEN = {
    "MIT": [], "ISC": [("ISC License",)], "BSD": [("BSD License",)], "BSD-2-Clause": [("BSD 2-Clause License",)],
    "BSD-3-Clause": [("BSD 3-Clause License",)], "Apache-2.0": [("Apache License", "2.0"), ("Apache 2.0 License",)],
    "GPL-2.0": [("GNU General Public License", "2"), ("GPL", "2")], "GPL-3.0": [("GNU General Public License", "3"), ("GPL", "3")],
    "LGPL-2.1": [("GNU Lesser General Public License", "2.1"), ("LGPL", "2.1")],
    "LGPL-3.0": [("GNU Lesser General Public License", "3"), ("LGPL", "3")],
    "AGPL-3.0": [("GNU Affero General Public License", "3"), ("AGPL", "3")], "MPL-2.0": [("Mozilla Public License", "2.0"), ("MPL", "2.0")],
    "EPL-2.0": [("Eclipse Public License", "2.0")], "BSL-1.0": [("Boost Software License", "1.0")], "Unlicense": [("The Unlicense",)],
    "CC0-1.0": [("CC0",), ("Creative Commons Zero",)], "CC BY 4.0": [("CC BY 4.0",)], "CC BY-SA 4.0": [("Creative Commons Attribution-ShareAlike 4.0",)],
}
# Words that may stand between a name and its version.
_BEFORE_VERSION = {"version", "v", "license"}


def with_short_notices(wordings: Mapping[str, str], names: Mapping[str, Iterable[str]]) -> tuple[dict, dict]:
    """Add the short notices and labels of the licenses in ``SPOKEN`` to wordings and their names.

    A wording is known by its license and, behind a ``#``, which of its notices it is; results name the license.
    """
    wordings, names = dict(wordings), dict(names)
    for license, spoken in SPOKEN.items():
        label = license.replace(" ", "-")
        forms = [(f"under {name}", (name,)) for name in map(" ".join, spoken)]
        forms += [(f"License: {label}", (f"License {label}",)), (f"SPDX-License-Identifier: {label}", ("SPDX-License-Identifier", label))]
        for i, (wording, name) in enumerate(forms):
            wordings[f"{license} notice#{i}"], names[f"{license} notice#{i}"] = wording, name
    return wordings, names


def words_of(text: str) -> list[str]:
    """Runs of letters and digits in lower case; versions 3.0 and v3 are the same as 3."""
    return [w if w.isalpha() else _VERSION.sub(r"\1", w) for w in _WORD.findall(text.lower())]


def named(wording: list[str], phrases: Iterable[str]) -> list[range]:
    """Where a wording holds the phrases."""
    out = []
    for phrase in map(words_of, phrases):
        at = next((i for i in range(len(wording)) if wording[i:i + len(phrase)] == phrase), None)
        if at is not None:
            out.append(range(at, at + len(phrase)))
    return out


def aligned(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions with equal words, rising in both lists, found by patience alignment."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = rising([(i, at[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in at])
        for i, j in anchors:
            todo.append((a0, i, b0, j))
            out.append((i, j))
            a0, b0 = i + 1, j + 1
        if anchors:
            todo.append((a0, a1, b0, b1))
    return sorted(out)


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first number, whose second number rises too."""
    ends: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(ends, j)
        before[k] = last[at - 1] if at else -1
        ends[at:at + 1], last[at:at + 1] = [j], [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def name_words(words: list[str], pairs: list[tuple[int, int]], names: list[range]) -> frozenset[int] | None:
    """Positions of the words that tell the license, all aligned ones without ``names``; None if a name is not whole."""
    at = {j: i for i, j in pairs}
    for name in names:
        if any(j not in at for j in name):
            return None
        if any(w not in _BEFORE_VERSION for j in name[1:] for w in words[at[j - 1] + 1:at[j]]):
            return None
    return frozenset(at[j] for name in names for j in name) or frozenset(at.values())


def notices(words: list[str], wording: list[str], least: float,
            names: list[range]) -> Iterator[tuple[float, int, int, frozenset[int]]]:
    """Coverage, first, last and telling words of each place where at least ``least`` of the wording is found.

    The wording's rarest words in this text show where to look: if ``least`` of its different
    words must be there, one of the few rarest must be too. Of overlapping places the best stays.
    """
    counts = Counter(words)
    different = sorted(set(wording), key=lambda w: (counts[w], w))
    missing = sum(not counts[w] for w in different)
    can_miss = len(wording) - math.ceil(least * len(wording) - 1e-9)
    if not wording or missing > can_miss:
        return
    marks = {w: wording.index(w) for w in different[missing:can_miss + 1]}
    slack = len(wording) // 4 + 2
    found = set()
    tried = set()
    for i, word in enumerate(words):
        if word in marks:
            start = i - marks[word]
            if start in tried:
                continue
            tried.add(start)
            first = max(0, start - slack)
            part = words[first:start + len(wording) + slack]
            pairs = [(first + i, j) for i, j in aligned(part, wording)]
            if pairs and len(pairs) >= len(wording) - can_miss:
                telling = name_words(words, pairs, names)
                if telling is not None:
                    found.add((-len(pairs), pairs[0][0], pairs[-1][0], telling))
    taken: list[tuple[int, int]] = []
    for n, first, last, telling in sorted(found, key=lambda f: (*f[:3], sorted(f[3]))):
        if all(last < f or first > z for f, z in taken):
            taken.append((first, last))
            yield -n / len(wording), first, last, telling


def best_of(found: list[tuple[str, float, int, int, frozenset[int]]]) -> list[tuple[str, float, int, int]]:
    """Of notices that are told by the same words, the one with the best coverage, then the longest."""
    taken: set[int] = set()
    out = []
    for *notice, telling in sorted(found, key=lambda f: (-f[1], f[2] - f[3], f[0], f[2])):
        if taken.isdisjoint(telling):
            taken |= telling
            out.append(tuple(notice))
    return out


def license_notices(docs: DataFrame, wordings: Mapping[str, str] | None = None, least: float = 0.8,
                    key: str = "doc_id", text: str = "text", names: Mapping[str, Iterable[str]] = NAMES) -> DataFrame:
    """A row for each notice: ``key, license, coverage, first_word, last_word`` (positions from 0).

    Without ``wordings``, those of common licenses are looked for, with their short notices and labels.
    Words are runs of letters and digits, compared in lower case. Texts that are null, empty
    or without a notice give no row; repeated rows give theirs again.
    """
    if wordings is None:
        wordings, names = with_short_notices(WORDINGS, names)
    known = {name: words_of(w) for name, w in wordings.items()}
    different = {name: set(w) for name, w in known.items()}
    telling = {name: named(w, names.get(name, ())) for name, w in known.items()}

    def scan(frames: Iterable[pd.DataFrame]):
        for frame in frames:
            out = []
            for k, value in zip(frame["key"], frame["text"]):
                words = words_of(value) if isinstance(value, str) else []
                there = set(words)
                found = []
                for name, wording in known.items():
                    if len(different[name] - there) <= (1 - least) * len(wording) + 1e-9:
                        found += [(name, *place) for place in notices(words, wording, least, telling[name])]
                out += [(k, license.split("#")[0], *place) for license, *place in best_of(found)]
            if out:
                yield pd.DataFrame(out, columns=["key", "license", "coverage", "first_word", "last_word"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        scan, f"key {kind}, license string, coverage double, first_word long, last_word long").withColumnRenamed("key", key)
