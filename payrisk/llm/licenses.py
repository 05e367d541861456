"""Find licence notices by the Dice coefficient of word bigrams with known texts.

Known are full licence texts (one file each in ``notices``), the headers they ask
authors to use, and usual one-line notices. Each is compared with every run of
neighbouring sentences or lines of about its size, so a notice is found wherever it
starts and however its lines are broken.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect
from collections import Counter, defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payrisk.llm.staging import read
from payrisk.session import ship_by_value

#: Licence notices as authors put them into their works, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
                   "either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
                "file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
                "https://www.eclipse.org/legal/epl-2.0/"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]

#: Creative Commons licences by SPDX identifier, as their notices name them.
COMMONS = {"CC-BY": "Attribution", "CC-BY-SA": "Attribution-ShareAlike", "CC-BY-NC": "Attribution-NonCommercial", "CC-BY-ND": "Attribution-NoDerivatives",
           "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
NOTICES += [(f"{name}-4.0", f"This work is licensed under a Creative Commons {title} 4.0 International License.") for name, title in COMMONS.items()]

#: GNU licences by SPDX identifier, with the words and the version in their headers.
GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
NOTICES += [(name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by "
                   f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.{rest}")
            for name, kind, version in GNU for rest in ("", (
                " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY "
                f"or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details. You should have received a copy of the GNU {kind} "
                "Public License along with this program. If not, see <https://www.gnu.org/licenses/>."))]
NOTICES += [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(Path(__file__).with_name("notices").glob("*.txt"))]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _sentences(text: str):
    """The words of a text and, for each sentence or line, its first word's index, its line and its paragraph."""
    words, starts, line, paragraph, fresh = [], [], 0, 0, True
    for token in re.findall(r"[^\W_]+|\n\s*\n|\n|[.!?:;](?=\s)", text.lower()):
        if token[0].isalnum():
            if fresh:
                starts.append((len(words), line, paragraph))
            words.append(token)
            fresh = False
        else:
            fresh = True
            line += token.count("\n")
            paragraph += token.count("\n") > 1
    return words, starts


def _apart(runs):
    """The runs (..., first word, word after), best first, without those that overlap a better one."""
    taken = []
    for run in sorted(runs):
        first, after = run[-2:]
        i = bisect(taken, (first, after))
        if (i == 0 or taken[i - 1][1] <= first) and (i == len(taken) or taken[i][0] >= after):
            taken.insert(i, (first, after))
            yield run


def _runs(words, bounds, grams: Counter, least: float):
    """(-dice, -common bigrams, first word, word after) of the runs of sentences that match a notice.

    A bigram counts as often as the notice has it, so an occurrence counts in a run only
    if the run starts after the one that many places earlier.
    """
    total, seen, at, before = grams.total(), defaultdict(list), [], []
    for k, gram in enumerate(zip(words, words[1:])):
        if gram in grams:
            places = seen[gram]
            before.append(places[-grams[gram]] if len(places) >= grams[gram] else -1)
            places.append(k)
            at.append(k)
    at, before = np.array(at), np.array(before)
    hits = np.searchsorted(at, bounds)
    last = np.searchsorted(bounds, bounds + 1 + total * (2 - least) / least, "right") - 1
    within = np.searchsorted(at, bounds[last] - 1) - hits
    # The best run starts with a sentence that has a bigram of the notice.
    for s in np.flatnonzero((within[:-1] >= total * least / (2 - least) - 1e-9) & (hits[1:] > hits[:-1]) & (last[:-1] > np.arange(len(bounds) - 1))):
        first, ends = bounds[s], bounds[s + 1:last[s] + 1]
        counted = np.append(0, np.cumsum(before[hits[s]:hits[last[s]]] < first))
        common = counted[np.searchsorted(at[hits[s]:hits[last[s]]], ends - 1)]
        dice = 2 * common / (ends - first - 1 + total)
        best = int(dice.argmax())
        if dice[best] >= least:
            yield -float(dice[best]), -int(common[best]), int(first), int(ends[best])


def _matches(text: str, names, known, index, least: float):
    """(unit, place, license, dice) of the notices in a text, in their order."""
    words = _words(text)
    shared = Counter(chain.from_iterable(map(index.__getitem__, index.keys() & set(zip(words, words[1:])))))
    likely = [n for n, count in shared.items() if count >= known[n].total() * least / (2 - least) - 1e-9]
    if not likely:
        return
    words, starts = _sentences(text)
    bounds = np.array([first for first, _, _ in starts] + [len(words)])
    # Of notices that overlap, the one that explains most of the text wins.
    found = _apart((common, dice, names[n], first, after) for n in likely for dice, common, first, after in _apart(_runs(words, bounds, known[n], least)))
    for _, dice, name, first, after in sorted(found, key=lambda run: run[-2]):
        (_, line, paragraph), (_, last_line, last_paragraph) = (starts[np.searchsorted(bounds, k, "right") - 1] for k in (first, after - 1))
        if line == last_line:
            yield "line", line, name, -dice
        else:
            yield "paragraph" if paragraph == last_paragraph else "paragraphs", paragraph, name, -dice


def _scan(notices, least: float):
    def run(batches):
        names = [name for name, _ in notices]
        known = [Counter(zip(words, words[1:])) for words in (_words(text) for _, text in notices)]
        index = defaultdict(list)
        for n, grams in enumerate(known):
            for gram in grams.elements():
                index[gram].append(n)
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for match in _matches(text.as_py() or "", names, known, index, least)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                batch.schema.field("doc_id").type, pa.string(), pa.int32(), pa.string(), pa.float64()))], ["doc_id", "unit", "place", "license", "dice"])
    return run


def find_notices(docs: DataFrame, notices=tuple(NOTICES), least: float = 0.8) -> DataFrame:
    """One row per licence notice in ``docs`` (doc_id, text): doc_id, unit, place, license, dice.

    A notice is a run of whole sentences or lines. ``unit`` tells whether it lies in one
    line, one paragraph or several paragraphs; ``place`` is the line or the first
    paragraph, counted from 0. A run and a notice with x and y bigrams reach a Dice
    coefficient of d only if they share y d / (2 - d), so most texts are never searched.
    Of notices that overlap, such as a licence and the header it quotes, the one with most
    common bigrams is reported. Null and empty texts have none.
    """
    ship_by_value(sys.modules[__name__])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scan(notices, least), f"doc_id {kind}, unit string, place int, license string, dice double")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents carry a licence notice, and where."""
    return find_notices(read(spark, data_dir, "documents", "doc_id", "text"))
