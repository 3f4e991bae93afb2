"""Licence recognition: names, full texts, order of rules, odd rows."""

import re

import pytest

from rivulet.llm.licences import apply_rules, document_licences, find_licences, identify, sentence_ids

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files, to deal in the Software
without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
"""
ENDORSE = "3. Neither the name of the author nor the names of others may be used to endorse or promote products derived from it."

MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GPL = """Shared under the terms of the GNU General Public License as published by
its authors, either version {} of the License, or (at your option) any later version"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("Some prose\nReleased under the MIT License.", ["MIT"]),
        ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.', ["Apache-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
        ("Prose. Licensed under CC BY-NC 4.0. More prose.", ["CC-BY-NC-4.0"]),
        (MIT, ["MIT"]),
        (BSD, ["BSD-2-Clause"]),
        (BSD + ENDORSE, ["BSD-3-Clause"]),
        (f"{MIT}\n{BSD}", ["MIT", "BSD-2-Clause"]),
        ("Parser under the MIT License\nLexer under the BSD License", ["MIT", "BSD"]),
        ("Lexer under the BSD License, parser under the MIT License", ["BSD", "MIT"]),
        ("Released under the MIT License (see LICENSE).", ["MIT"]),
        ("Released under the MIT License and may be shared.", ["MIT"]),
        ("Released under the GNU General Public License, version 2 or later.", ["GPL-2.0-or-later"]),
        ("Released under the GNU General Public License, version 3.0 or (at your option) any later version.", ["GPL-3.0-or-later"]),
        (f"{GPL.format(3)}\n{GPL.format(2)}", ["GPL-3.0-or-later", "GPL-2.0-or-later"]),
        (MPL, ["MPL-2.0"]),
        ("Shared\nunder\nCC BY 4.0", ["CC-BY-4.0"]),
        ("SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause", ["GPL-2.0-or-later", "BSD-3-Clause"]),
        ('name = "x"\nlicense = "Apache-2.0"', ["Apache-2.0"]),
        ("The MIT License (MIT)", ["MIT"]),
        (f"MIT License\n\nCopyright (c) 2020 Somebody\n\n{MIT}", ["MIT"]),
        ("Apache License\nVersion 2.0, January 2004", ["Apache-2.0"]),
        ("Released under the BSD 2-Clause License.", ["BSD-2-Clause"]),
        ("Licensed under the GPLv3.", ["GPL-3.0-only"]),
        ("Licensed under the GPLv3+.", ["GPL-3.0-or-later"]),
        ("This library is under the GNU Lesser General Public License, version 2.1 or later.", ["LGPL-2.1-or-later"]),
        ("Offered under version 3 of the GNU Affero General Public License.", ["AGPL-3.0-only"]),
        (GPL.format(3).replace("General", "Affero General"), ["AGPL-3.0-or-later"]),
        ("The tool is distributed under the ISC license.", ["ISC"]),
        (ISC, ["ISC"]),
        ("Released under the Unlicense.", ["Unlicense"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("Shared under the zlib License.", ["Zlib"]),
        ("Made available under the terms of the Eclipse Public License 2.0 which comes with it.", ["EPL-2.0"]),
        ("Licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Shared under Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported.", ["CC-BY-NC-SA-3.0"]),
        ("Licensed under the MIT license or the Apache License, Version 2.0, at your option.", ["MIT", "Apache-2.0"]),
        ("MIT license or the Apache License, Version 2.0", ["MIT", "Apache-2.0"]),
        ("The parser is MIT licensed.", ["MIT"]),
        ("It was never under the MIT License.", []),
        ("It is no longer available under the MIT License but under the BSD License.", ["BSD"]),
        ("It isn't released under the MIT License or the BSD License.", []),
        ("They studied under MIT professors and liked the MIT License.", []),
        ("The lawyers compared the GNU General Public License, version 2 with others.", []),
        ("A driving license was under review. Permission denied.", []),
        ("", []),
    ],
)
def test_licences(text, licences):
    assert apply_rules(sentence_ids(text)) == licences


def test_sentences_and_rules():
    assert identify("RELEASED  under the\nMIT license") == "mit-name"
    assert identify("not under the MIT License agreement") is None
    assert apply_rules(["mit-warranty", "mit-name", "mit-name", "cc0"]) == ["MIT", "CC0-1.0"]


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (2, "word " * 100_000 + ". Released under the MIT License.", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, licences string")
    out = find_licences(df)
    assert out.columns == ["doc_id", "sentences", "licences"]
    assert sorted(r["licences"] for r in out.collect()) == [[], [], ["MIT"]]
    assert find_licences(df.limit(0)).count() == 0


def test_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    got = {r["doc_id"]: r["licences"] for r in document_licences(spark, root).collect()}
    assert set(got) == set(texts)
    stated = {i for i, t in texts.items() if re.search(r"under (the MIT|the Apache|the GNU|CC BY)", t or "")}
    assert {i for i, found in got.items() if found} == stated != set()
