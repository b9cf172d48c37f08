"""Find licences in texts by their sentences."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.common import table

#: Rewrites that bring a sentence to its normal form, in this order; Java and Python read them alike.
NORMAL = (
    (r"([^a-z0-9.+]|\.(?![0-9]))+", " "),
    (r"\b(version |v)(?=[0-9])", ""),
    (r"^ ?(this|the) [a-z]+ is ", ""),
    (r"^ ?(made available|released|distributed|published|available|provided) (?=under)", "licensed "),
    (r"\bunder (the terms of )?(the )?", "under "),
    (r" (please )?see (the )?((license|licence|copying|notice|file|md|txt) ?)+(for (the )?(full |more )?(details|information|terms|text|license text))? ?$", ""),
    (r"^ | $", ""),
)
#: A sentence ends at a full stop before white space, unless it is that of "v." before a number (as in "v. 2.0"); after
#: the colon that opens a list of conditions; after the address of the Apache licence; and at a line without letters or
#: digits, which is how an empty line looks behind comment marks.
SENTENCE_END = (
    r"(?=\s)(?:(?<=[.!?])(?!(?<=\b[vV]\.)\W+[0-9])|(?<=conditions:)|(?<=are met:)|(?<=/LICENSE-2\.0))\s+"
    r"|\n[^A-Za-z0-9\n]*\n"
)

#: Names by which one-sentence notices refer to each licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MIT": ("MIT License", "MIT license terms", "Expat License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPL v2", "GPL v2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU GPL v3", "GPL v3"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL v3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL v3"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
}

#: Licence texts and headers, sentence by sentence.
TEXTS = {
    "MIT": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    "BSD-2-Clause": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.',
    ),
    "BSD-3-Clause": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.',
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.',
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}


#: The usual header of each GNU licence: its name, and the version it starts from.
GNU = {
    "GPL-2.0-or-later": ("General", "2"), "GPL-3.0-or-later": ("General", "3"), "LGPL-2.1-or-later": ("Lesser General", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General", "3"), "AGPL-3.0-or-later": ("Affero General", "3"),
}
TEXTS |= {
    name: (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    )
    for name, (kind, version) in GNU.items()
}
#: SPDX identifiers of GNU licences before "-only" and "-or-later" were told apart.
OLDER = {
    f"{family}-{version}{mark}": f"{family}-{version}-{now}"
    for family, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
    for mark, now in (("", "only"), ("+", "or-later"))
}
#: An SPDX line that names several licences, what stands between them, and exceptions to them.
TAG = "SPDX-License-Identifier: "
SEVERAL, BETWEEN = r"SPDX-License-Identifier:.*\s(?:OR|AND|WITH)\s", r"SPDX-License-Identifier:\s*|\s+(?:OR|AND)\s+|\s+WITH\s+[\w.-]+|[()]+"


def normal(sentence: str) -> str:
    sentence = sentence.lower()
    for pattern, replacement in NORMAL:
        sentence = re.sub(pattern, replacement, sentence)
    return sentence


def known() -> tuple[dict[str, int], dict[str, str]]:
    """Identifiers of all known sentences, and the licence of each sequence of identifiers."""
    rules = [(name, sentences) for name, sentences in TEXTS.items()]
    for name, aliases in NAMES.items():
        rules += [(name, (f"Licensed under {alias}.",)) for alias in aliases]
    identifiers = {name: name for name in (*NAMES, *TEXTS, *OLDER.values())} | OLDER
    for identifier, name in identifiers.items():
        rules += [(name, (f"{TAG}{identifier}",)), (name, (f"Licensed under {identifier}.",))]
    ids: dict[str, int] = {}
    sequences: dict[str, str] = {}
    for name, sentences in rules:
        own = [ids.setdefault(normal(s), len(ids)) for s in sentences]
        sequences.setdefault(" ".join(map(str, own)), name)
    return ids, sequences


def scan_text(text: Column) -> Column:
    """A struct of the licences in a text: ``licenses`` in order of appearance, and
    ``sentence_ids``, all known sentences in order.

    Sentences may run over several lines, behind comment marks. The lines of an unknown one
    are looked up each, as notices often follow a heading without a full stop; an SPDX line may
    name several licences. A rule
    matches where its sentences follow each other with no other known sentence between;
    longer rules win.
    """
    ids, sequences = known()
    lookup = F.create_map(*(F.lit(x) for pair in ids.items() for x in pair))
    names = F.create_map(*(F.lit(x) for pair in sequences.items() for x in pair))
    # Every known sentence has one of these words, so that others need no normal form.
    hint = "(?i)" + "|".join(("licen", "copyright", "permission", "warrant", "public domain", "MPL"))
    if missing := [s for s in ids if not re.search(hint, s)]:
        raise ValueError(f"no hint in {missing}")

    def identify(sentence: Column) -> Column:
        sentence = F.lower(sentence)
        for pattern, replacement in NORMAL:
            sentence = F.regexp_replace(sentence, pattern, replacement)
        return F.try_element_at(lookup, sentence)

    sentences = F.filter(F.split(F.coalesce(text, F.lit("")), SENTENCE_END), lambda s: s.rlike(hint))
    whole = F.transform(sentences, lambda s: F.struct(s.alias("text"), identify(s).alias("id")))
    in_line = lambda line: F.when(
        line.rlike(SEVERAL), F.transform(F.split(F.regexp_extract(line, TAG.rstrip() + ".*", 0), BETWEEN), lambda name: identify(F.concat(F.lit(TAG), name)))
    ).otherwise(F.array(identify(line)))
    parts = F.flatten(F.transform(whole, lambda s: F.when(
        s.id.isNull() & (s.text.contains("\n") | s.text.contains(TAG.rstrip())),
        F.flatten(F.transform(F.filter(F.split(s.text, "\n"), lambda line: line.rlike(hint)), in_line)),
    ).otherwise(F.array(s.id))))
    found = F.filter(parts, lambda i: i.isNotNull())
    rules = "|".join(sorted(sequences, key=lambda s: (-s.count(" "), s)))
    matches = F.regexp_extract_all(F.array_join(found.cast("array<string>"), " "), F.lit(rf"(?<!\S)({rules})(?!\S)"))
    return F.struct(F.transform(matches, lambda m: names[m]).alias("licenses"), found.alias("sentence_ids"))


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Licences of every document, found within its row: nothing is exploded or shuffled.

    Returns a row for each row of ``docs``: ``doc_id``, ``licenses`` (SPDX identifiers,
    each once, by first appearance), ``n_matches`` and ``sentence_ids``. A text without
    licences, or a null one, has empty lists. Other columns are not read.
    """
    found = docs.select(F.col(key).alias("doc_id"), scan_text(F.col(text)).alias("found"))
    return found.select(
        "doc_id", F.array_distinct("found.licenses").alias("licenses"),
        F.size("found.licenses").alias("n_matches"), "found.sentence_ids",
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences that each document names or quotes, for filtering by permitted use."""
    return scan(table(spark, base, "documents"))
