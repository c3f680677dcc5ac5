"""License notices in texts, aligned word by word with templates."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.words import plain_words

COVERAGE = 0.9
# Notices as their licenses ask for them, and the short forms in common use.
GNU_NOTICE = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version")
GNU_SHORT = "This work is licensed under the GNU {}, version {}"
CC_NOTICE = "This work is licensed under a Creative Commons {} 4.0 International License"
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")
GNU_LICENSES = {
    "GPL-2.0": ("program", "General Public License", "2"), "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"), "LGPL-3.0": ("library", "Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "Affero General Public License", "3")}
CC_LICENSES = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License", BSD_CONDITIONS],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License",
        BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.",
    ],
    **{f"CC-{short}-4.0": [f"Licensed under CC {short} 4.0", CC_NOTICE.format(name)] for short, name in CC_LICENSES.items()},
    **{name: [GNU_SHORT.format(*words[1:]), GNU_NOTICE.format(*words)] for name, words in GNU_LICENSES.items()},
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
# Words that tell licenses and their versions apart. Where a notice has one, the text must have it too.
TELLING = frozenset(plain_words(" ".join([
    "Apache BSD ISC MIT Mozilla 2-Clause 3-Clause Lesser Affero neither endorse 2 2.0 2.1 3 4.0",
    *CC_LICENSES, *CC_LICENSES.values()])))
# Each notice holds a word with one of these stems; around them texts are aligned.
STEMS = (b"licens", b"permission", b"redistribut")


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Patience alignment: pairs of positions of equal words, rising in both lists.

    Words that occur once in each list are anchors. Their longest increasing
    run is kept, and the gaps between are aligned in the same way. Where a
    gap has no such word, equal words at its two ends are matched.
    """
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        places = {w: i for i, w in enumerate(text[a:b], a) if in_text[w] == 1}
        anchors = longest_rise([(places[w], j) for j, w in enumerate(template[c:d], c)
                                if in_template[w] == 1 and w in places])
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the second number, in which the first one rises too."""
    ends, last, before = [], [], [-1] * len(pairs)
    for k, (i, _) in enumerate(pairs):
        at = bisect_left(ends, i)
        before[k] = last[at - 1] if at else -1
        ends[at:at + 1], last[at:at + 1] = [i], [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def regions(places: list[int], reach: int, end: int) -> list[tuple[int, int]]:
    """Stretches of ``reach`` words around the given places; each is a region of its own, so notices do not mix."""
    return [(max(0, p - reach), min(end, p + reach)) for p in places]


def find_notices(text: str | None, templates: dict[str, list[list[bytes]]], least: float) -> list[tuple]:
    """(license, coverage, first word, words) of the best match of each license.

    A match covers enough of a notice and all its telling words. Where
    matches of several licenses share most of their words, the longest counts.
    """
    words = plain_words(text)
    places = [i for i, w in enumerate(words) if w.startswith(STEMS)]
    matches = []
    for name, notices in templates.items():
        for notice in notices:
            known = Counter(notice)
            telling = {j for j, w in enumerate(notice) if w in TELLING}
            for start, end in regions(places, len(notice) + len(notice) // 4, len(words)):
                part = words[start:end]
                if sum((known & Counter(part)).values()) < least * len(notice):
                    continue
                pairs = align(part, notice)
                if len(pairs) >= least * len(notice) and telling <= {j for _, j in pairs}:
                    matches.append((len(pairs), len(pairs) / len(notice), name, [start + i for i, _ in pairs]))
    found, taken = {}, {}
    for count, coverage, name, at in sorted(matches, key=lambda m: (-m[0], -m[1], m[3][-1] - m[3][0], m[3][0])):
        if 2 * sum(taken.get(i, name) != name for i in at) < count:
            taken |= {i: name for i in at if i not in taken}
            found.setdefault(name, (name, coverage, at[0], at[-1] - at[0] + 1))
    return list(found.values())


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, coverage: float = COVERAGE,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and license found: ``doc_id``, ``license``, ``coverage``, ``first_word``, ``n_words``.

    A license is found where at least 90% of the words of one of its notices
    align with the text, whatever the case and punctuation, and all those that
    tell licenses and versions apart. Of notices that share most of their
    words, only the longest counts. Each notice has to hold a word that begins with
    "licens", "permission" or "redistribut".
    ``first_word`` counts the words left after punctuation is taken out. Of
    several places the best and first one counts. Null and empty texts and an
    empty table give no rows; repeated rows give repeated results. Extra
    columns are ignored.
    """
    templates = {name: [plain_words(n) for n in texts] for name, texts in (notices or NOTICES).items()}

    @F.pandas_udf("array<struct<license: string, coverage: double, first_word: int, n_words: int>>")
    def found(texts: pd.Series) -> pd.Series:
        names = ("license", "coverage", "first_word", "n_words")
        return pd.Series([[dict(zip(names, row)) for row in find_notices(t, templates, coverage)] for t in texts], dtype=object)

    likely = F.lower(text_column)
    mentions = likely.contains("licens") | likely.contains("permission") | likely.contains("redistribut")
    return (
        docs.where(mentions).select(F.col(id_column).alias("doc_id"), F.explode(found(text_column)).alias("notice"))
        .select("doc_id", "notice.*")
    )
