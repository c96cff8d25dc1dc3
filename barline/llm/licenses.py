"""Find licence notices in texts by how well they compress.

The words around cue words form blocks. Each known notice, from one sentence to a whole licence,
serves as a raw zstandard dictionary for a block, and the notices are ranked by the bytes that they
save. The first of them whose words stand in the block, but for a few, is taken; what is left of the
block goes through the same again. Each place found is then ranked once more on its own, since a
block can hold several notices. Line feeds, case and punctuation don't count. Differences from the
known wording are reported.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterable
from importlib import resources

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUES = r"(?i)licen[sc]|copyright|all rights reserved|public domain|permission is hereby|warrant"

_GNU = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} "
        "as published by the Free Software Foundation; either version {3} of the License, or (at your option) "
        "any later version. This {0} is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
        "See the GNU {2} for more details.")

#: Licence and wording of common notices and file headers.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("BSD", "Licensed under the BSD License."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
     "except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
     'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
     "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
     "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
     "of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", _GNU.format("program", ";", "General Public License", "2")),
    ("GPL-3.0", _GNU.format("program", ":", "General Public License", "3")),
    ("LGPL-2.1", _GNU.format("library", ";", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("library", ":", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("program", ":", "Affero General Public License", "3")),
)

LEVEL = 9  # lower ones index only a part of a dictionary

_WORDS = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_ENDS = re.compile(r"\n+|(?<=[.!?])\s+")
_CUES = re.compile(CUES)
_FOUND = "array<struct<sentence string, license string, saved double, differences array<string>>>"
_KIND = pa.list_(pa.struct([("sentence", pa.string()), ("license", pa.string()), ("saved", pa.float64()),
                            ("differences", pa.list_(pa.string()))]))


def known_notices() -> tuple[tuple[str, str], ...]:
    """``NOTICES`` and the whole licences of the folder ``license_texts``, without their appendices."""
    files = sorted((resources.files("barline.llm") / "license_texts").iterdir(), key=lambda f: f.name)
    return NOTICES + tuple((f.name.removesuffix(".txt"), f.read_text("utf-8").partition("END OF TERMS AND CONDITIONS")[0])
                           for f in files if f.name.endswith(".txt"))


def _places(ours: np.ndarray, theirs: np.ndarray, most: int) -> list[tuple[int, int, int]]:
    """(changed words, start, end) of the separate stretches of ``theirs`` that differ from ``ours`` in few words."""
    at = np.arange(len(theirs) + 1)
    one = len(at)                       # a cell holds changed words * one + start of the stretch
    cost = at.copy()
    for word in ours:
        new = cost + one
        np.minimum(new[1:], cost[:-1] + one * (theirs != word), out=new[1:])
        cost = np.minimum.accumulate(new - one * at) + one * at
        if cost.min() >= (most + 1) * one:
            return []
    changed, start = np.divmod(cost, one)
    left, found = (changed <= most) & (start < at), []
    while left.any():
        ends = np.flatnonzero(left)
        end = ends[np.lexsort((-ends, changed[ends]))[0]]
        found.append((int(changed[end]), int(start[end]), int(end)))
        left &= (at <= start[end]) | (start >= end)
    return found


class NoticeMatcher:
    """Word codes and compressors for a set of notices."""

    def __init__(self, notices: Iterable[tuple[str, str]], most_changed: float):
        notices = list(notices)
        self.names = [name for name, _ in notices]
        self.words = [_WORDS.findall(text.lower()) for _, text in notices]
        # as many words around a cue belong to its block as any notice has in a row without one
        self.near = max((len(_WORDS.findall(part)) for _, text in notices for part in _CUES.split(text)), default=0) + 2
        self.code = {w: k for k, w in enumerate(sorted({w for words in self.words for w in words}), 1)}
        self.codes = [np.array([self.code[w] for w in words], np.int64) for words in self.words]
        self.times = [np.unique(c, return_counts=True) for c in self.codes]
        self.most = [int(most_changed * len(c)) for c in self.codes]
        self.alone = zstandard.ZstdCompressor(level=LEVEL)
        self.given = []
        for words in self.words:
            known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.given.append(zstandard.ZstdCompressor(dict_data=known))

    def ranked(self, words: list[str]) -> list[tuple[float, int]]:
        """(part of the compressed size saved, notice) for every notice, the most helpful first."""
        data = " ".join(words).encode()
        size = len(self.alone.compress(data))
        return sorted(((1 - len(c.compress(data)) / size, k) for k, c in enumerate(self.given)),
                      key=lambda r: (-r[0], r[1]))

    def _places(self, k: int, codes: np.ndarray) -> list[tuple[int, int, int]]:
        words, times = self.times[k]
        there = np.bincount(codes, minlength=len(self.code) + 1)[words]
        if np.minimum(there, times).sum() < len(self.codes[k]) - self.most[k]:
            return []
        return _places(self.codes[k], codes, self.most[k])

    def _confirmed(self, words: list[str], codes: np.ndarray) -> tuple[float, int, list[tuple[int, int, int]]] | None:
        """(saved, notice, places) of the most helpful notice whose wording is there."""
        for saved, k in self.ranked(words):
            places = self._places(k, codes)
            if places:
                return saved, k, places
        return None

    def match(self, text: str) -> list[dict]:
        """The notices of a text, in their order."""
        spans = [(m.start(), m.end()) for m in _WORDS.finditer(text)]
        if not spans:
            return []
        theirs = [text[a:b].lower() for a, b in spans]
        codes = np.array([self.code.get(w, 0) for w in theirs], np.int64)
        cues = np.searchsorted([b for _, b in spans], [m.start() for m in _CUES.finditer(text)], "right")
        cues = np.unique(np.minimum(cues, len(spans) - 1))
        if not len(cues):
            return []
        cuts = [(m.start(), m.end()) for m in _ENDS.finditer(text)]
        starts, ends = [0] + [b for _, b in cuts], [a for a, _ in cuts] + [len(text)]
        blocks = [(max(0, near[0] - self.near), min(len(spans), near[-1] + self.near + 1))
                  for near in np.split(cues, np.flatnonzero(np.diff(cues) > 2 * self.near) + 1)]
        found = []
        while blocks:
            low, high = blocks.pop()
            if np.searchsorted(cues, low) == np.searchsorted(cues, high):
                continue
            best = self._confirmed(theirs[low:high], codes[low:high])
            if not best:
                continue
            left = low
            for _, start, end in sorted(best[2], key=lambda p: p[1]):
                start, end = low + start, low + end
                saved, k, places = self._confirmed(theirs[start:end], codes[start:end])
                changed, first, last = min(places)
                start, end = start + first, start + last
                blocks.append((left, start))
                left = end
                ours, now = self.words[k], theirs[start:end]
                steps = difflib.SequenceMatcher(None, ours, now).get_opcodes() if changed else []
                sentence = text[starts[np.searchsorted(starts, spans[start][0], "right") - 1]:
                                ends[np.searchsorted(ends, spans[end - 1][1], "left")]]
                found.append((start, {"sentence": sentence, "license": self.names[k], "saved": saved, "differences": [
                    f"{' '.join(ours[a:b])} -> {' '.join(now[c:d])}" for kind, a, b, c, d in steps if kind != "equal"]}))
            blocks.append((left, high))
        return [f for _, f in sorted(found, key=lambda f: f[0])]


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  notices: Iterable[tuple[str, str]] | None = None, most_changed: float = 0.25) -> DataFrame:
    """``id, sentence, license, saved, differences``, one row for each notice in a text.

    A notice may run over many lines and stand within a longer sentence; at most ``most_changed``
    of its words may differ. sentence is the text from the start of its first sentence or line to
    the end of its last. saved is the part of the notice's compressed size that the known wording saves;
    differences lists ``ours -> theirs`` and is empty for the exact wording. ``notices`` are pairs
    of licence and wording, ``known_notices()`` if not given. Texts without a notice, null texts
    and empty tables give no rows; repeated rows and repeated notices repeat.
    """
    notices = known_notices() if notices is None else tuple(notices)

    @F.arrow_udf(_FOUND)
    def match(column: pa.Array) -> pa.Array:
        matcher = NoticeMatcher(notices, most_changed)
        return pa.array([matcher.match(text) for text in column.to_pylist()], _KIND)
    return (docs.where(F.col(text_column).rlike(CUES))
            .select(F.col(id_column), match(text_column).alias("found"))
            .select(id_column, F.explode("found").alias("found")).select(id_column, "found.*"))
