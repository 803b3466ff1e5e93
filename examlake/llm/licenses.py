"""Recognise texts that are known licences, by digest.

Texts are brought to a canonical form in which copies of one licence agree:
lower case, no copyright lines, one spelling for equivalent words, no
punctuation, single spaces. Whole texts and their single lines are then looked
up by the digest of that form, in one hash join.

A NULL text, and one with nothing left in canonical form, matches nothing.
Repeated rows and repeated lines each give their own match.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence notices as projects print them on one line: SPDX identifier, notice.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT'
    " LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO"
    " EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER"
    " IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR"
    " THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted"
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE'
    " INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE"
    " FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS"
    " OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING"
    " OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)

#: Full licence texts without their copyright lines: SPDX identifier, text.
TEXTS = [
    (
        "MIT",
        "MIT License\nPermission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software without'
        " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
        " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
        " Software is furnished to do so, subject to the following conditions:\nThe above copyright notice and"
        " this permission notice shall be included in all copies or substantial portions of the Software.\n"
        + _DISCLAIMER,
    ),
    (
        "ISC",
        f"ISC License\n{_ISC_GRANT}, provided that the above copyright notice and this permission notice"
        f" appear in all copies.\n{_ISC_DISCLAIMER}",
    ),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}"),
]

#: Titles that copies carry above the text, or leave out.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "The BSD License", "BSD License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        'BSD 3-Clause "New" or "Revised" License',
        "The BSD 3-Clause License",
        "New BSD License",
        "The BSD License",
        "BSD License",
    ],
    "Zlib": ["zlib License", "The zlib License", "zlib/libpng License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}

_TERMS_END = "END OF TERMS AND CONDITIONS"

#: Spellings that licence copies use for each other: pattern over canonical text, common form.
EQUIVALENT = [
    (r"licence|licens(?=ed|ing)|license", "license"),
    (r"noninfringement|non infringement", "noninfringement"),
    (r"merchantibility", "merchantability"),
    (r"organisation", "organization"),
    (r"version (?=[0-9])|\bv(?=[0-9])", "version "),
    (r"sub license", "sublicense"),
    (r"\band or\b", "or"),
]

# "Copyright (c) 2020 Name", "© 2020 Name" and "All rights reserved" lines.
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\n©]*(?:copyright[ \t]*(?:©|\(c\)|[0-9])|\(c\)[ \t]*[0-9]|©|all rights reserved)[^\n]*$"


def canonical_text(text: Column) -> Column:
    """Canonical form, in which each line of the text still has its own line."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, common in EQUIVALENT:
        text = F.regexp_replace(text, pattern, common)
    return text


def _digest(text: Column) -> Column:
    """Digest of canonical words; NULL if there are none."""
    words = F.trim(F.regexp_replace(text, r"\s+", " "))
    return F.when(words != "", F.sha2(words, 256))


def full_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of whole licences, in each form that copies have.

    Copies differ in wording, in the title above the text and in whether the
    advice on how to apply the licence follows its terms.
    """
    stored = json.loads(Path(__file__).with_name("license_texts.json").read_text(encoding="utf-8"))
    texts = TEXTS + [(row["license_id"], row["text"]) for row in stored]
    titled = [(name, f"{title}\n{text}") for name, text in texts for title in TITLES.get(name, [])]
    terms = [(name, text.partition(_TERMS_END)[0]) for name, text in texts if _TERMS_END in text]
    return texts + titled + terms + [(name, text + _TERMS_END) for name, text in terms]


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in licences and notices as (license_id, text)."""
    return spark.createDataFrame(NOTICES + full_texts(), "license_id string, text string")


def find_licenses(
    docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Match whole texts and single lines with known licences.

    Returns (id, line, license_id, digest): ``line`` counts from 1 and is 0 where
    the whole text is the licence. A one-line text matches as a whole only.
    Licences that share a canonical text come back under their smallest id.
    """
    known = (
        licenses.select("license_id", _digest(canonical_text(F.col("text"))).alias("digest"))
        .dropna()
        .groupBy("digest")
        .agg(F.min("license_id").alias("license_id"))
    )
    forms = docs.select(
        F.col(f"`{id_col}`").alias(id_col), canonical_text(F.col(f"`{text_col}`")).alias("form")
    )
    lines = F.split("form", "\n")
    units = forms.select(
        id_col,
        F.posexplode(F.when(F.size(lines) > 1, F.concat(F.array("form"), lines)).otherwise(lines)).alias(
            "line", "unit"
        ),
    )
    return units.select(id_col, "line", _digest(F.col("unit")).alias("digest")).join(known, "digest").select(
        id_col, "line", "license_id", "digest"
    )
