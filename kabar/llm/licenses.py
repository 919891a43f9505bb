"""Recognise licence texts and notices by the digest of their canonical form."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known texts: the full text of the shortest licences, and the usual one-line notices.
KNOWN = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "GPL-2.0": ["SPDX-License-Identifier: GPL-2.0-only"],
    "LGPL-2.1": ["SPDX-License-Identifier: LGPL-2.1-only"],
    "LGPL-3.0": ["SPDX-License-Identifier: LGPL-3.0-only"],
    "AGPL-3.0": ["SPDX-License-Identifier: AGPL-3.0-only"],
    "CC0-1.0": ["SPDX-License-Identifier: CC0-1.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
}

#: Where the terms of a licence end; what follows tells how to apply it and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Spellings that mean the same, as they stand once punctuation is gone.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non commercial": "noncommercial", "non infringement": "noninfringement", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders", "acknowledgement": "acknowledgment", "v": "version", "http": "https",
}

COPYRIGHT_LINE = r"(?m)^[ \t*#/]*(?:copyright[ \t]*(?:\(c\)|©|<year>|[0-9]{4}).*|©.*|\(c\)[ \t]*[0-9]{4}.*|all rights reserved[. \t]*)$"


def known_texts() -> dict[str, list[str]]:
    """``KNOWN`` and the full texts in ``license_texts.json``, with and without their appendix."""
    full = json.loads(Path(__file__).with_name("license_texts.json").read_text(encoding="utf-8"))
    short = {name: [t.split(END_OF_TERMS)[0] + end for t in same if END_OF_TERMS in t for end in ("", END_OF_TERMS)] for name, same in full.items()}
    return {name: [*KNOWN.get(name, []), *full.get(name, []), *short.get(name, [])] for name in {**KNOWN, **full}}


def plain_lines(text: Column) -> Column:
    """``text`` in lower case without copyright lines, punctuation and repeated spaces; line breaks stay."""
    kept = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    return F.regexp_replace(kept, r"[^\p{L}\p{N}\n]+", " ")


def canonical_digest(plain: Column) -> Column:
    """SHA-256 of one text or line of :func:`plain_lines` with equivalent spellings made equal."""
    spelt = F.concat(F.lit(" "), F.trim(plain), F.lit(" "))
    for word, same in SPELLINGS.items():
        spelt = F.replace(spelt, F.lit(f" {word} "), F.lit(f" {same} "))
    return F.sha2(F.trim(spelt), 256)


def _units(docs: DataFrame, *ids: str) -> DataFrame:
    """Each whole text and, where it has several lines, each line, with its digest."""
    plain = docs.select(*ids, plain_lines(F.col("text")).alias("plain"))
    whole = F.regexp_replace("plain", r"[ \n]+", " ")
    lines = F.when(F.contains("plain", F.lit("\n")), F.split("plain", "\n")).otherwise(F.array().cast("array<string>"))
    units = plain.select(*ids, F.posexplode_outer(F.concat(F.array(whole), lines)).alias("at", "unit"))
    return units.filter(F.trim("unit") != "").select(*ids, (F.col("at") == 0).alias("whole"), canonical_digest(F.col("unit")).alias("digest"))


def find_licenses(docs: DataFrame, known: dict[str, list[str]] | None = None) -> DataFrame:
    """Documents whose whole text, or one of whose lines, is a known licence text or notice.

    Returns ``doc_id``, ``license``, ``whole_text`` (the document is nothing but
    that text) and ``n_lines`` (lines that are such a text), one row for each
    document and licence found. Texts are compared by the digest of their
    canonical form: lower case, no punctuation, no copyright lines, one spelling.

    Null and blank texts match nothing; rows that share a ``doc_id``, null
    included, are counted together. Other columns are ignored.
    """
    texts = [(name, text) for name, same in (known_texts() if known is None else known).items() for text in same]
    licenses = docs.sparkSession.createDataFrame(texts, "license string, text string")
    digests = _units(licenses, "license").filter("whole").select("license", "digest").distinct()
    return (_units(docs, "doc_id").join(F.broadcast(digests), "digest").groupBy("doc_id", "license")
            .agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines")))
