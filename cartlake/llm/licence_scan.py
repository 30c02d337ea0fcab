"""Licence notices and texts in documents, by Dice coefficient over word bigrams.

Text is lower-cased and ASCII punctuation parts words, so line breaks, quotes
and comment marks do not matter. A template can only reach the asked score
against a passage of similar length that holds enough of its bigrams; these
bounds discard almost every template before any passage is scored.

Null and empty texts match nothing. Rows that repeat an id are reported on
their own. A document can carry several licences; each passage counts for the
one that fits it best. Of a licence's passages the best is reported, and of
equally good ones the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartlake.llm.packing import sliced
from cartlake.llm.tables import read
from cartlake.llm.words import ngram_hashes, words

#: Least Dice coefficient of a passage and a template.
SCORE = 0.85

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_GNU = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {licence} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_GNU_ONLY = """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {licence}
version {version} as published by the Free Software Foundation."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
_EPL = """This program and the accompanying materials are made available under the terms of the Eclipse Public License
{version} which is available at https://www.eclipse.org/legal/epl-{version}/"""
_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is
not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution."""
_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is
furnished to do so, all subject to the following: The copyright notices in the Software and this entire statement, including
the above license grant, this restriction and the following disclaimer, must be included in all copies of the Software, in
whole or in part, and all derivative works of the Software, unless such copies or derivative works are solely in the form of
machine-executable object code generated by a source language processor. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE
FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Without the names of author and work, which differ.
_CC0 = "waived all copyright and related or neighboring rights to"
_CC0_SOFTWARE = """dedicated all copyright and related and neighboring rights to this software to the public domain
worldwide."""

#: Short name, full name, version and date of the GNU licences.
_GNU_LICENCES = (
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}


def _gnu() -> Iterator[tuple[str, str]]:
    for name, licence, version, date in _GNU_LICENCES:
        yield name, f"GNU {licence} Version {version}, {date}"
        short = name.split("-")[0]
        for form in (f"{short}v{version}", f"{short} v{version}", f"{short} version {version}"):
            yield name, f"Licensed under the {form}"
            yield name, f"License: {form}"
        for later in ("only", "or-later"):
            yield name, f"SPDX-License-Identifier: {name}-{later}"
        yield name, f"This work is licensed under the GNU {licence}, version {version}."
        for work in ("program", "library"):
            yield name, _GNU.format(work=work, licence=licence, version=version)
            yield name, _GNU_ONLY.format(work=work, licence=licence, version=version)


def _creative_commons() -> Iterator[tuple[str, str]]:
    for short, terms in _CC_TERMS.items():
        yield f"CC-{short}", f"This work is licensed under a Creative Commons {terms} License."
        yield f"CC-{short}", f"Licensed under CC {short}."
    for version, region in _CC_VERSIONS.items():
        for short, terms in _CC_TERMS.items():
            if version != "4.0":
                terms = terms.replace("NoDerivatives", "NoDerivs")
            yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}."
            # Many countries have a version of their own, named after the number.
            yield f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {terms} {version}"
            yield f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {terms} {version} {region} License."


_WORDINGS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", _APACHE),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", _BOOST),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", _BSD_START + _BSD_NAMES + _BSD_END),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is licensed under a Creative Commons CC0 1.0 Universal License."),
    ("CC0-1.0", _CC0),
    ("CC0-1.0", _CC0_SOFTWARE),
    *_creative_commons(),
    *((f"EPL-{version}", _EPL.format(version=version)) for version in ("1.0", "2.0")),
    *((f"EPL-{version}", f"Licensed under the Eclipse Public License {version}") for version in ("1.0", "2.0")),
    *_gnu(),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", _ISC),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", _MPL),
    ("Unlicense", _UNLICENSE),
    ("Zlib", "Licensed under the zlib License."),
    ("Zlib", _ZLIB),
)


def _identifiers() -> Iterator[tuple[str, str]]:
    """The short lines by which source files and package descriptions name a licence."""
    for name in dict.fromkeys(name for name, _ in _WORDINGS):
        yield name, f"SPDX-License-Identifier: {name}"
        yield name, f"License: {name}"


#: Licence and wording: notices that pages and files carry, identifiers, and licence texts.
TEMPLATES = (*_WORDINGS, *_identifiers())


def _bigrams(text: str) -> np.ndarray:
    w = words(pa.array([text]), punctuation=False)
    return ngram_hashes(w.hashes, w.offsets, 2)[0]


def passages(at: np.ndarray, grams: np.ndarray, size: int) -> Iterator[tuple[float, int, int]]:
    """Passages that reach ``SCORE`` with a template of ``size`` bigrams: score, first bigram and length.

    ``at`` and ``grams`` are the places and values of the document's bigrams
    that the template has. A passage starts and ends with such a bigram.
    """
    need = SCORE / (2 - SCORE)
    least = int(np.ceil(need * size))
    dense = np.flatnonzero(at[least - 1 :] - at[: len(at) - least + 1] <= size / need)
    ends = np.searchsorted(at, at[dense] + size / need, "right")
    for i, end in zip(dense.tolist(), ends.tolist(), strict=True):
        seen: set[int] = set()
        for place, gram in zip(at[i:end].tolist(), grams[i:end].tolist(), strict=True):
            if gram not in seen:
                seen.add(gram)
                length = place - int(at[i]) + 1
                score = 2 * len(seen) / (length + size)
                if score >= SCORE:
                    yield score, int(at[i]), length


def _scan(templates: tuple[tuple[str, str], ...]):
    sets = [np.unique(_bigrams(text)) for _, text in templates]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    known = np.concatenate(sets)
    order = np.argsort(known, kind="stable")
    known, owner = known[order], owner[order]
    need = np.array([int(np.ceil(SCORE / (2 - SCORE) * len(s))) for s in sets])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            w = words(batch.column("text"), punctuation=False)
            grams, at = ngram_hashes(w.hashes, w.offsets, 2)
            low = np.searchsorted(known, grams)
            hits = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == grams)
            low = low[hits]
            many = np.searchsorted(known, grams[hits], "right") - low
            template = owner[np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)]
            hits = np.repeat(hits, many)
            pair = (np.searchsorted(w.offsets, at[hits], "right") - 1) * len(sets) + template
            order = np.argsort(pair, kind="stable")
            pair, hits = pair[order], hits[order]
            cuts = np.append(np.flatnonzero(np.diff(pair, prepend=-1)), len(pair))
            enough = np.flatnonzero(np.diff(cuts) >= need[pair[cuts[:-1]] % len(sets)])
            found: dict[int, list[tuple[float, str, int, int]]] = {}
            for a, b in zip(cuts[enough].tolist(), cuts[enough + 1].tolist(), strict=True):
                doc, k = divmod(int(pair[a]), len(sets))
                mine = hits[a:b]
                for score, first, length in passages(at[mine], grams[mine], len(sets[k])):
                    found.setdefault(doc, []).append((-score, templates[k][0], first - int(w.offsets[doc]), length + 1))
            rows = []
            for doc, candidates in found.items():
                taken = np.zeros(int(w.offsets[doc + 1] - w.offsets[doc]), bool)
                reported = set()
                for score, name, first, size in sorted(candidates):
                    if not taken[first : first + size].any():  # else another passage fits these words better
                        taken[first : first + size] = True
                        if name not in reported:
                            reported.add(name)
                            rows.append((doc, name, -score, first, size))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                    pa.array([r[1] for r in rows], pa.string()),
                    pa.array([r[2] for r in rows], pa.float64()),
                    pa.array([r[3] for r in rows], pa.int64()),
                    pa.array([r[4] for r in rows], pa.int64()),
                ],
                ["doc_id", "licence", "score", "first_word", "n_words"],
            )

    return scan


def licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """Licences that documents carry: ``doc_id``, ``licence``, ``score``, and the passage as ``first_word`` and ``n_words``."""
    return docs.select("doc_id", "text").mapInArrow(
        _scan(templates), "doc_id long, licence string, score double, first_word long, n_words long"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in the whole ``documents`` table."""
    return licences(read(spark, folder, "documents"))
