"""License statements in texts, found by conditional compression.

A text that repeats the wording of a license gets much smaller once the compressor has read that
license.  Stretches of lines that speak of rights are cut into overlapping blocks.  Each is compressed with each
template as a raw zstandard dictionary, and the templates are ranked by the bytes they save.  The first one whose
wording the block really has, word by word, is the finding.  Its words are taken out and the rest is looked at
again, so a block can hold several licenses.  SPDX tags name their licenses themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the"
_GNU_TEMPLATES = tuple(
    row
    for license, name, version in _GNU
    for row in (
        (license, f"{name}, version {version}."),
        (license, f"{name} v{version}."),
        (f"{license}-or-later", f"{name}, version {version} or later."),
        (f"{license}-or-later", f"{name}, version {version} or any later version."),
        (license, f"{_FREE} {name} version {version} as published by the Free Software Foundation."),
        (
            f"{license}-or-later",
            f"{_FREE} {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        ),
    )
)
_CC_TEMPLATES = tuple(
    row
    for short, name in (
        ("BY", "Attribution"),
        ("BY-SA", "Attribution-ShareAlike"),
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    )
    for version in ("4.0", "3.0")
    for row in (
        (f"CC-{short}-{version}", f"CC {short} {version}"),
        (f"CC-{short}-{version}", f"Creative Commons {name} {version}"),
        *([(f"CC-{short}-{version}", f"Creative Commons {name.replace('NoDerivatives', 'NoDerivs')} {version}")] if "ND" in short else []),
    )
)

#: License and wording, of short statements and of the notices that the licenses ask for.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *_GNU_TEMPLATES,
    ("GPL-2.0", "Licensed under the GPLv2."),
    ("GPL-3.0", "Licensed under the GPLv3."),
    *_CC_TEMPLATES,
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "Licensed under CC0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work."),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0."),
    ("MPL-2.0", "Mozilla Public License, Version 2.0."),
    ("MPL-2.0", "Mozilla Public License 2.0."),
)

CUES = r"(?i)licen[sc]|copyright|\brights\b|permission|warrant|redistribut|public domain|free software"
#: Lines without a cue that a stretch may run across.
GAP = 4
#: Most words, for each in the template, that may be missing, and that may stand between its own.
MISSING, ADDED = 0.05, 0.1
#: Words of a block, for each in the longest template; half of them overlap with the next block.
BLOCK = 3

_CUE = re.compile(CUES)
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
#: Words that make it another license, besides versions.
_TELLING = set(
    "lesser affero noderivatives noderivs derivatives derivs nd sharealike share alike sa noncommercial non commercial nc not".split()
)
_VERSION = re.compile(r"v?[0-9]+\.[0-9.]+|v[0-9]+")
_ID = r"[A-Za-z0-9](?:[\w.+-]*[\w+])?"
_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*((?:\([ \t]*)*{_ID}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_ID})*)")
_TAGGED = re.compile(rf"(?<![\w.+-])(WITH[ \t]+)?({_ID})")


def _stretches(text: str) -> Iterator[tuple[int, str]]:
    """Number of the first line, from 1 on, and text of the stretches of lines with cues.

    The lines that finish the last sentence belong to a stretch too, up to ``GAP`` of them.
    """
    lines = text.split("\n")
    first = last = None

    def finished(last: int) -> str:
        stop = last
        while stop + 1 < len(lines) and stop < last + GAP and lines[stop].strip() and not lines[stop].rstrip().endswith("."):
            stop += 1
        return "\n".join(lines[first : stop + 1])

    for number, line in enumerate(lines):
        if _CUE.search(line):
            if last is not None and number - last > GAP + 1:
                yield first + 1, finished(last)
                first = None
            first, last = number if first is None else first, number
    if last is not None:
        yield first + 1, finished(last)


def wording(template: list[str], words: list[str]) -> tuple[int, int, list[str], list[str]] | None:
    """Where ``words`` have the template: start, stop, missing and added words; None if they don't.

    A missing or added version makes it another license, and so does a word like "lesser".
    """
    same = [x for x in SequenceMatcher(None, template, words, autojunk=False).get_matching_blocks() if x.size]
    if not same:
        return None
    start, stop = same[0].b, same[-1].b + same[-1].size
    matched = {x.a + i for x in same for i in range(x.size)}, {x.b + i for x in same for i in range(x.size)}
    missing = [word for i, word in enumerate(template) if i not in matched[0]]
    added = [words[i] for i in range(start, stop) if i not in matched[1]]
    versions = [words[i] for i in range(start + 1, stop) if i not in matched[1] and words[i].isdigit() and words[i - 1] in ("version", "v")]
    other = any(char.isdigit() for word in missing for char in word) or versions or any(_VERSION.fullmatch(word) for word in added)
    other = other or not _TELLING.isdisjoint(missing + added)
    if other or len(missing) > MISSING * len(template) or len(added) > ADDED * len(template):
        return None
    return start, stop, missing, added


def located(template: list[str], words: list[str], before: int) -> tuple[int, int, list[str], list[str]] | None:
    """As ``wording``, for the first place that begins before word ``before``.

    The words are looked at in windows of little more than twice the template, so that a statement is not paired
    with words of another one further on.
    """
    size = len(template)
    for at in range(0, min(before, len(words)), size):
        window = words[at : at + 2 * size + int(ADDED * size) + 1]
        there = set(window)
        if sum(word not in there for word in template) <= MISSING * size:
            match = wording(template, window)
            if match and at + match[0] < before:
                return at + match[0], at + match[1], match[2], match[3]
    return None


def _tags(stretch: str) -> tuple[list[str], str]:
    """Licenses that SPDX tags name, exceptions left out, and the text without the tags."""
    names = [name for tag in _TAG.findall(stretch) for exception, name in _TAGGED.findall(tag) if not exception and name not in ("AND", "OR")]
    return names, _TAG.sub(" ", stretch)


def statements(words: list[str], plain, known: list[tuple]) -> Iterator[tuple[str, int, list[str], list[str]]]:
    """License, bytes saved, missing and added words of all statements, block by block.

    ``known`` has name, words and compressor of the templates; ``plain`` compresses without any.  A statement is found in
    the block where it begins before the overlap, which is long enough to hold its end.
    """
    longest = max(len(template) for _, template, _ in known)
    size, at = BLOCK * longest, 0
    block: list[str] = []
    while at < len(words):
        at, block = at + size - len(block), block + words[at : at + size - len(block)]
        before = len(block) - size // 2 if at < len(words) else len(block)
        while before > 0:
            there = set(block)
            likely = [i for i, (_, x, _) in enumerate(known) if sum(word not in there for word in x) <= MISSING * len(x)]
            if not likely:
                break
            text = " ".join(block).encode()
            bare = len(plain.compress(text))
            for saved, place in sorted(((bare - len(known[i][2].compress(text)), -i) for i in likely), reverse=True):
                name, template, _ = known[-place]
                if match := located(template, block, before):
                    yield name, max(saved, 0), match[2], match[3]
                    before -= min(match[1], before) - match[0]
                    del block[match[0] : match[1]]
                    break
            else:
                break
        block = block[before:]


def find_licenses(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """License statements: doc_id, license, line, bytes_saved, missing and added (words).

    Takes doc_id and text.  Gives a row for each statement, so none for texts without one, NULL texts
    included.  ``line`` is the first line, from 1 on, of the stretch that holds it; ``bytes_saved`` is by
    how much the template shrinks the block around it, which can be nothing in a block full of licenses, for a license in an SPDX tag the length of its name.  Equal findings of repeated rows are all returned.
    """
    names = ["doc_id", "license", "line", "bytes_saved", "missing", "added"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        plain = zstandard.ZstdCompressor(level=3)
        known = []
        for name, text in templates:
            words = _WORD.findall(text.lower())
            dictionary = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.append((name, words, zstandard.ZstdCompressor(level=3, dict_data=dictionary)))
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for line, stretch in _stretches(text):
                    tagged, stretch = _tags(stretch)
                    found += [(row, name, line, len(name), [], []) for name in tagged]
                    found += [(row, name, line, *rest) for name, *rest in statements(_WORD.findall(stretch.lower()), plain, known)]
            columns = list(zip(*found, strict=True)) or [[]] * len(names)
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()))
            ids = batch.column(0).take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, k) for x, k in zip(columns[1:], kinds, strict=True))], names)

    speaking = documents.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(CUES))
    return speaking.mapInArrow(run, "doc_id long, license string, line long, bytes_saved long, missing array<string>, added array<string>")
