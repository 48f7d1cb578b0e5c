"""Token counts, licence scans and chat logs on small invented rows."""

from __future__ import annotations

import os
import random
import tracemalloc

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from attrition.llm.chat import rendered_conversations
from attrition.llm.licences import RULES, document_licences
from attrition.llm.token_counts import PieceCounter, count_tokens, vocabulary


def unigram(pieces):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    return tokenizer


def test_best_path_and_ties_equal_the_tokenizers_library():
    rng = random.Random(6)
    for _ in range(60):
        pieces = {"".join(rng.choice("ab▁") for _ in range(rng.randint(1, 4))): -float(rng.randint(1, 3)) for _ in range(8)}
        reference = Tokenizer(models.Unigram([("<unk>", -3.0), *pieces.items()], 0))
        counter = PieceCounter(list(pieces.items()) + [("never-there", -3.0)])
        for _ in range(40):
            word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 9)))
            assert counter.count(word) == len(reference.encode(word, add_special_tokens=False).ids), (pieces, word)


def test_long_words_take_little_more_memory_than_their_text():
    rng = random.Random(7)
    pieces = [("ab", -1.0), ("c", -2.0), ("abca", -2.5), ("▁a", -1.0), ("bb", -3.0)]
    word = "".join(rng.choices("abcd", k=300_000))
    counter = PieceCounter(pieces)
    tracemalloc.start()
    found = counter.count(word)
    assert tracemalloc.get_traced_memory()[1] < 5 * len(word)
    tracemalloc.stop()
    reference = Tokenizer(models.Unigram([("<unk>", -3.0), *pieces], 0))
    assert found == len(reference.encode(word, add_special_tokens=False).ids)


def test_document_counts(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "piece_bpe_32k.model")
    pieces = vocabulary(path)
    reference = Tokenizer(models.Unigram([("<unk>", min(s for _, s in pieces)), *pieces], 0))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    texts = [None, "", " ", "  two  spaces ", "Hello world\nand lines", "naïve 漢字 🙂🙂 text", "word " * 50, "\t", "x" * 200]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    assert got == {i: len(reference.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"
           " (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify,"
           " merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\n"
           "furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included"
           " in all\ncopies or substantial portions of the Software.\n")
    rows = [(1, "Some text.\nLicensed under the Apache License, Version 2.0."), (2, mit), (3, mit[:mit.index("The above")]), (4, None), (5, ""),
            (6, "All rights reserved. More. Licensed under CC BY-NC 4.0"), (7, "We discuss the MIT license here.")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, licences int")
    got = {r.doc_id: r.licences for r in document_licences(docs).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["CC-BY-NC-4.0", "LicenseRef-all-rights-reserved"], 7: []}


def test_licence_lines_between_lines_without_end_punctuation(spark):
    rows = [(1, "A heading\nLicensed under the MIT License\nmore text"), (2, "Copyright 2020 X\nAll rights reserved."),
            (3, "# A heading\n# Licensed under the\n# MIT License\n# more text"), (4, "Menu\r\nReleased under the MIT License.\r\nHome"),
            (5, "Licensed under CC BY 4.0\nAll rights reserved"), (6, "It is not licensed under the MIT License\nbut sold")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.sentences for r in document_licences(docs).collect()}
    assert got == {1: ["mit-notice"], 2: ["all-rights-reserved"], 3: ["mit-notice"], 4: ["mit-notice"],
                   5: ["cc-by-notice", "all-rights-reserved"], 6: []}


BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_LAST = """
{}. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement:
     This product includes software developed by the organization.
"""
DISCLAIMER = '\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"\n'
GPL = """    This program is free software{} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{}

    This program is distributed in the hope that it will be useful,
"""
LATER = """ either version {} of the License, or
    (at your option) any later version."""
OFFICIAL = [
    ("Apache-2.0", """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0
"""),
    ("Apache-2.0", """# Licensed to the Apache Software Foundation (ASF) under one
# or more contributor license agreements.  See the NOTICE file
# distributed with this work for additional information
# regarding copyright ownership.  The ASF licenses this file
# to you under the Apache License, Version 2.0 (the
# "License"); you may not use this file except in compliance
# with the License.  You may obtain a copy of the License at
"""),
    ("MIT", "This project is licensed under the MIT License."),
    ("BSD-2-Clause", BSD_2 + DISCLAIMER),
    ("BSD-3-Clause", BSD_2 + BSD_LAST.format(3, "the copyright holder") + DISCLAIMER),
    ("BSD-3-Clause", BSD_2 + BSD_LAST.format(3, "Example Inc.") + DISCLAIMER),
    ("BSD-4-Clause", BSD_2 + BSD_ADVERTISING + BSD_LAST.format(4, "the copyright holder") + DISCLAIMER),
    ("GPL-3.0-only", GPL.format(":", ", version 3.")),
    ("GPL-3.0-or-later", GPL.format(":", "," + LATER.format(3))),
    ("GPL-2.0-or-later", GPL.format(";", ";" + LATER.format(2))),
    ("CC-BY-4.0", "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of this license, visit"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0"),
    ("LicenseRef-all-rights-reserved", "Copyright (c) 2020 X. All rights reserved."),
]


def test_official_notices(spark):
    assert {name for name, _ in OFFICIAL} == {name for name, _ in RULES}
    both = BSD_2 + DISCLAIMER + BSD_2 + BSD_LAST.format(3, "the copyright holder")
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(OFFICIAL)] + [(-1, both)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in document_licences(docs).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(OFFICIAL)} | {-1: ["BSD-2-Clause", "BSD-3-Clause"]}


def test_one_line_statements(spark):
    rows = [("This software is licensed under the MIT License.", ["MIT"]), ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"]),
            ("This code is released under the Apache License 2.0.", ["Apache-2.0"]), ("Distributed under the MIT license.", ["MIT"]),
            ("# SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]), ("/* SPDX-License-Identifier: GPL-3.0-or-later */", ["GPL-3.0-or-later"]),
            ("This software is not licensed under the MIT License.", []), ("SPDX-License-Identifier: MIT-0", [])]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in document_licences(docs).collect()} == {i: names for i, (_, names) in enumerate(rows)}


def test_conversations(spark):
    # Made-up chat turns.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", None)]
    logs = {1: talk[:2], 2: talk, 3: talk[:3], 4: talk, 5: [("user", "hi")], 6: [("user", "hi"), ("assistant", "no")], 7: [("user", None)], 8: [("user", "")]}
    rows = [(c, i, role, text, "x") for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    rows += rows[:3] + [(None, 0, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, hashes string").repartition(3)
    got = {r.conv_id: r for r in rendered_conversations(turns).collect()}
    assert {c: (r.turns, r.snapshots) for c, r in got.items()} == {2: (4, 2), 6: (2, 1), 7: (1, 1), 8: (1, 1)}
    assert got[6].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert rendered_conversations(turns.where(F.lit(False))).count() == 0
