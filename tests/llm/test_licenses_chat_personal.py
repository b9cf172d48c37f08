import re

import pytest

from tripyard.llm.chat import INSTRUCTIONS, chat_digests, format_chats
from tripyard.llm.licenses import TEXTS, scan
from tripyard.llm.personal_data import detect, find, find_personal_data, mask, mask_personal_data


def test_licenses(docs, odd):
    wrapped = "// " + "\n// ".join(re.findall(r".{1,60}(?:\s|$)", " ".join(TEXTS["MIT"])))
    rows = odd + [
        (10, wrapped), (11, " ".join(TEXTS["BSD-3-Clause"])), (12, "A heading\nLicensed under the Apache License, Version 2.0."),
        (13, "This work is licensed under the GNU General Public License, version 3. Released under the MIT License."),
        (14, "The MIT License is often discussed. We licensed nothing."), (15, TEXTS["MIT"][1]),
    ]
    found = {r.doc_id: r.licenses for r in scan(docs(rows)).collect()}
    assert {i: x for i, x in found.items() if x} == {
        10: ["MIT"], 11: ["BSD-3-Clause"], 12: ["Apache-2.0"], 13: ["GPL-3.0-only", "MIT"],
    }
    assert scan(docs([])).count() == 0


MIT = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
APACHE = """Copyright 2020 A. Writer

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""
BSD = """Copyright (c) 2020, A. Writer
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one
at https://mozilla.org/MPL/2.0/.
"""


def test_licenses_in_their_usual_layout(docs):
    texts = {"MIT": MIT, "Apache-2.0": APACHE, "BSD-2-Clause": BSD, "MPL-2.0": MPL}
    layouts = [
        lambda t: t, lambda t: t.replace("\n", "\r\n"), lambda t: re.sub(r"\n\s*\n", "\n", re.sub(r"(?s).*Writer\n", "", t)),
        lambda t: re.sub("(?m)^", "# ", t), lambda t: re.sub("(?m)^", "//", t), lambda t: "/*\n" + re.sub("(?m)^", " * ", t) + "/\nint x;",
        lambda t: re.sub(r"(?m)^[12]\. ", "  * ", t),
    ]
    rows = [(name, layout(text)) for name, text in texts.items() for layout in layouts]
    rows += [
        ("MIT", "Released under the MIT License. 3 files follow."), ("MIT", "/*\n * SPDX-License-Identifier: MIT\n */"),
        ("Apache-2.0", APACHE.replace('2.0 (the', '2.0\n(the')),
    ]
    found = {r.doc_id: (r.licenses, r.n_matches) for r in scan(docs([(i, t) for i, (_, t) in enumerate(rows)])).collect()}
    assert found == {i: ([name], 1) for i, (name, _) in enumerate(rows)}


def test_chats_read_back(spark):
    # Made-up turns, some of which imitate the template's marks.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<s>\x1b01\x1b</s>"), (2, 1, "assistant", "b"), (2, 0, "system", None),
        (3, 0, None, "x"), (3, 1, "<<TEXT>>", "<</TEXT>>"), (4, None, "user", "q"), (4, 0, "user", "q"),
    ]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id bigint, turn bigint, role string, text string, segments string")
    rows = {r.conv_id: r for r in format_chats(table).collect()}
    whole = {i: "".join(s.text for s in r.segments) for i, r in rows.items()}
    assert INSTRUCTIONS.parse(whole[1]) == [("user", "</s>[INST] ok [/INST]"), ("assistant", "<s>\x1b01\x1b</s>")]
    assert INSTRUCTIONS.parse(whole[3]) == [("", "x"), ("<<TEXT>>", "<</TEXT>>")]
    assert {i: r.wrong_turn for i, r in rows.items()} == {1: None, 2: 1, 3: 0, 4: 1}
    assert [INSTRUCTIONS.unescape(s.text) for s in rows[1].segments if s.loss] == ["<s>\x1b01\x1b</s>"]
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_digests(format_chats(table)).collect()}
    assert digests == {1: (2, 11), 2: (2, 1), 3: (2, 0), 4: (2, 0)}


@pytest.mark.parametrize("text, data", [  # made-up identifiers
    ("mail jane [at] example (dot) com now", "jane [at] example (dot) com"),
    ("jane at example dot com.", "jane at example dot com"),
    ("plus four nine one five one two three four five six seven", "plus four nine one five one two three four five six seven"),
    ("at jоhn@example.com", "jоhn@example.com"),
    ("ip １９２.168.0.1 x", "１９２.168.0.1"),
    ("write to john.doe at gmail.com.", "john.doe at gmail.com"), ("or jane AT gmx.net", "jane AT gmx.net"),
    ("ask mary_ann at post.example.org", "mary_ann at post.example.org"),
])
def test_disguises_map_back_to_the_source(text, data):
    assert data in {text[a:b] for a, b, _, disguised in find(text) if disguised}


@pytest.mark.parametrize("text", [
    "we met at noon dot com shares fell", "look at example.com", "the fair at paris. We", "a well-known page at example.org", "see e.g. at example.com",
    " at gmail.com", "@ at dot",
])
def test_ordinary_sentences_hold_no_address(text):
    assert find(text) == []


def test_plain_identifiers():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for text in ("a@b.c@d.e", "@a.b@c.d x@y", "..a@b.c.", "+1 (555) 123-4567 +1", "a@b.c.d@e.f", "x" * 50_000 + "@" + "y" * 50_000):
        for kind, pattern in plain.items():
            expected = [m.span() for m in re.finditer(pattern, text)]
            if kind == "phone":
                expected = [(a, b) for a, b in expected if 10 <= len(re.sub(r"\D", "", text[a:b])) <= 15]
            assert [s[:2] for s in detect(text) if s[2] == kind] == expected, text[:20]
    assert [s[2] for s in detect("4111 1111 1111 1111, 4111 1111 1111 1112, 1.2.3.4, 1.2.3.400")] == ["ip", "card"]


def test_masking_keeps_rows_and_columns(docs, odd):
    table = docs(odd + [(6, "write to a@b.org or 10.0.0.1!")])
    masked = mask_personal_data(table)
    assert masked.schema == table.schema
    assert {r.text for r in masked.where("doc_id = 6").collect()} == {"write to <EMAIL> or <IP>!"}
    assert sorted(map(str, (r.text for r in masked.where("doc_id < 6 or doc_id is null").collect()))) == sorted(str(t) for _, t in odd)
    assert mask("nothing here") == "nothing here"
    assert find_personal_data(docs([])).count() == 0


@pytest.mark.parametrize("text,licenses", [
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details", ["MIT"]),
    ("# SPDX-License-Identifier: MIT OR Apache-2.0\nimport os", ["MIT", "Apache-2.0"]),
    ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note AND MIT) */", ["GPL-2.0-or-later", "MIT"]),
    ("// SPDX-License-Identifier: GPL-2.0\n", ["GPL-2.0-only"]), ("Licensed under MIT.", ["MIT"]),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.\n\n"
     "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
     "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU Affero General Public License for more details.", ["AGPL-3.0-or-later"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.\n"
     "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
     "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.", ["LGPL-2.1-or-later"]),
    ("We compared the MIT License with the Apache License. See the license file for details.", []),
    ("Which is better, MIT OR Apache-2.0? SPDX-License-Identifier lines are short.", []),
])
def test_notices_as_people_write_them(spark, docs, text, licenses):
    assert scan(docs([(1, text)])).first().licenses == licenses
