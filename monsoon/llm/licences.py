"""Licence texts and notices, found by the digest of their canonical form.

Case, punctuation, copyright lines and equivalent spellings do not matter. Whole
texts, and each line as a text of its own, are joined to the digests of known texts:
the full licences in ``licence_texts``, named by identifier, and the usual notices.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm.common import table

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

# What notices call each licence.
NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPLv3", "AGPL-3.0 License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPLv2", "GPLv2", "GPL-2.0 License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPLv3", "GPLv3", "GPL-3.0 License"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
} | {
    f"CC-{code}-{version}": [f"CC {code} {version}", f"CC-{code}-{version}"]
    + [f"Creative Commons {title} {version} {kind}" for kind in ("International License", "License", "Unported License")]
    for version in ("3.0", "4.0")
    for code, title in {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}
SUBJECTS = ["", *[f"{what} is " for what in (
    "This work", "This project", "This software", "This program", "This code", "This package", "This library",
    "This file", "This article", "This document", "This content", "The code", "The project",
)]]
VERBS = ["licensed", "released", "distributed", "published", "available"]
ENDINGS = ["", " See the LICENSE file for details.", " See LICENSE for details."]
MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."


def _notices() -> list[tuple[str, str]]:
    """The usual sentences that put something under a licence."""
    found = [
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
        ("MPL-2.0", MPL_HEADER),
        ("MPL-2.0", f"{MPL_HEADER} If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ]
    for licence, names in NAMES.items():
        found += [(licence, f"SPDX-License-Identifier: {licence}{more}") for more in ("", "-only", "-or-later")]
        found += [
            (licence, f"{subject}{verb} under {article}{name}.{ending}")
            for subject in SUBJECTS for verb in VERBS for article in ("", "the ") for name in names for ending in ENDINGS
        ]
    return found


def _full_texts() -> list[tuple[str, str]]:
    """Each licence text with and without its title, its appendix and the numbers of its clauses."""
    found = [("MIT", MIT), ("MIT", "MIT License\n" + MIT), ("MIT", "The MIT License (MIT)\n" + MIT)]
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8").strip()
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        for part in dict.fromkeys([text, terms + end, terms]):
            for form in (part, part.partition("\n\n")[2]):
                plain = re.sub(r"(?m)^\s*\d\. ", "", form) if file.name.startswith("BSD") else form
                for t in dict.fromkeys([form, plain]):
                    # As it is, one paragraph a line, and all in one line: copyright lines end elsewhere in each.
                    layouts = [t, re.sub(r"(?<!\n)\n(?!\n)", " ", t), " ".join(t.split())]
                    found += [(file.name.removesuffix(".txt").removesuffix(".regents"), x) for x in dict.fromkeys(layouts)]
    return found


# Licence identifiers with texts and common notices of each.
KNOWN = _full_texts() + _notices()

# Spellings that mean the same in a licence. Parts of words are enough, as both sides are changed alike.
EQUIVALENT = [
    ("licence", "license"), ("practise", "practice"), ("analyse", "analyze"), ("isation", "ization"), ("ise", "ize"),
    ("our", "or"), ("ll", "l"), ("dgement", "dgment"), ("offence", "offense"), ("centre", "center"), ("calibre", "caliber"),
    ("logue", "log"), ("programme", "program"), ("artefact", "artifact"), ("whilst", "while"), ("https:", "http:"),
    ("copyright owner", "copyright holder"),
]

# A line that only names a copyright holder, or reserves rights.
NOTICE = r"^\s*(copyright\b.*(\d{4}|yyyy|<year>)|copyright \(c\)|\(c\).*\d{4}|©|al rights reserved\.?\s*$)"
# The holder named in the last clause of the BSD licence, in canonical form.
HOLDER = r"neitherthename(?:of)?.{1,150}?northenamesofits"


def _canonical_lines(text):
    """The letters and digits of each line, in lower case; copyright lines are empty.

    Without spaces and punctuation, "sub-license" and "sublicense" are the same
    word; of ``EQUIVALENT`` spellings the second is used.
    """

    def canonical(line):
        return F.when(line.rlike(NOTICE), "").otherwise(F.regexp_replace(line, r"[^\p{L}\p{N}]+", ""))

    text = F.lower(text)
    for other, used in EQUIVALENT:
        text = F.replace(text, F.lit(other), F.lit(used))
    return F.transform(F.split(text, "\n"), canonical)


def licensed(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``licence``, ``whole_text`` for every known text that a document is or holds as a line.

    ``known`` has ``licence`` and ``text``. Null and empty texts match nothing.
    Rows that are equal in ``docs`` give equal rows here, once.
    """

    def part(whole: bool, text):
        return F.struct(F.lit(whole).alias("whole_text"), text.alias("part"))

    def digest(text):
        # Never null, so that the join needs no check that would compute it twice.
        return F.coalesce(F.sha2(text, 256), F.lit(""))

    whole = F.regexp_replace(F.array_join("lines", ""), HOLDER, "neitherthenamenorthenamesofits")
    digests = known.select("licence", _canonical_lines("text").alias("lines")).select("licence", digest(whole).alias("digest"))
    parts = F.concat(F.array(part(True, whole)), F.transform("lines", lambda x: part(False, x)))
    found = docs.select("doc_id", _canonical_lines("text").alias("lines")).select("doc_id", F.explode(parts).alias("p"))
    found = found.where("p.part != ''").select("doc_id", "p.whole_text", digest(F.col("p.part")).alias("digest"))
    found = found.join(digests.distinct(), "digest")
    return found.groupBy("doc_id", "licence").agg(F.max("whole_text").alias("whole_text"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are, or carry a line of, a known licence."""
    known = spark.createDataFrame(KNOWN, "licence string, text string")
    return licensed(table(spark, folder, "documents").select("doc_id", "text"), known)
