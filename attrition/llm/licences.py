"""Licence scan: known licence sentences, matched in order against licence rules.

A text is normalised to lower-case words with marks where sentences and lines end,
and known licence sentences are looked up between these marks.  The identifiers
found, in their order, are compared with the rules: a rule names the sentences
that state a licence.
Everything is a DataFrame expression over one row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licences and notices, normalised, with their identifiers.  ``*`` stands for a name.
SENTENCES = {
    "licensed under the apache license version 2 0": "apache-notice",
    "licensed under the apache license version 2 0 the license": "apache-notice",
    "the asf licenses this file to you under the apache license version 2 0 the license": "apache-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the"
    " software to deal in the software without restriction including without limitation the rights to use copy modify merge publish"
    " distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject"
    " to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software":
        "mit-condition",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions"
    " are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer":
        "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the"
    " documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    "neither the * nor the names of * contributors may be used to endorse or promote products derived from this software without specific"
    " prior written permission": "bsd-endorsement",
    "this work is licensed under the gnu general public license version 3": "gpl-3-notice",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software"
    " foundation version 3": "gpl-3-notice",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software"
    " foundation either version 3 of the license or at your option any later version": "gpl-3-grant",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as"
    " published by the free software foundation either version 3 of the license or at your option any later version": "gpl-3-grant",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software"
    " foundation either version 2 of the license or at your option any later version": "gpl-2-grant",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as"
    " published by the free software foundation either version 2 of the license or at your option any later version": "gpl-2-grant",
    "licensed under cc by 4 0": "cc-by-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-notice",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-notice",
    "this work is licensed under the creative commons attribution 4 0 international license": "cc-by-notice",
    "this work is licensed under cc by 4 0": "cc-by-notice",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-notice",
    "this work is licensed under the creative commons attribution sharealike 4 0 international license": "cc-by-sa-notice",
    "this work is licensed under cc by sa 4 0": "cc-by-sa-notice",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-notice",
    "this work is licensed under the creative commons attribution noncommercial 4 0 international license": "cc-by-nc-notice",
    "this work is licensed under cc by nc 4 0": "cc-by-nc-notice",
    "all rights reserved": "all-rights-reserved",
    "this software is licensed under the mit license": "mit-notice",
    "this software is released under the mit license": "mit-notice",
    "this project is released under the mit license": "mit-notice",
    "this code is released under the mit license": "mit-notice",
    "distributed under the mit license": "mit-notice",
    "this software is licensed under the apache license version 2 0": "apache-notice",
    "this project is licensed under the apache license version 2 0": "apache-notice",
    "this project is licensed under the apache license 2 0": "apache-notice",
    "this code is released under the apache license 2 0": "apache-notice",
    "licensed under the apache license 2 0": "apache-notice",
    "distributed under the apache license 2 0": "apache-notice",
    "spdx license identifier apache 2 0": "apache-notice",
    "spdx license identifier mit": "mit-notice",
    "spdx license identifier bsd 2 clause": "bsd-2-identifier",
    "spdx license identifier bsd 3 clause": "bsd-3-identifier",
    "spdx license identifier gpl 2 0 or later": "gpl-2-grant",
    "spdx license identifier gpl 3 0 only": "gpl-3-notice",
    "spdx license identifier gpl 3 0 or later": "gpl-3-grant",
    "spdx license identifier cc by 4 0": "cc-by-notice",
    "spdx license identifier cc by sa 4 0": "cc-by-sa-notice",
    "spdx license identifier cc by nc 4 0": "cc-by-nc-notice",
}

#: Licences by the sentences that state them, in this order and next to each other among the licence sentences of a text.
#: Where the sentences of a longer rule begin with those of a shorter one, the longer rule alone holds.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-2-identifier"]),
    ("BSD-3-Clause", ["bsd-3-identifier"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("GPL-3.0-or-later", ["gpl-3-grant"]),
    ("GPL-2.0-or-later", ["gpl-2-grant"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("LicenseRef-all-rights-reserved", ["all-rights-reserved"]),
]

#: A sentence ends at punctuation before white space or the end, and at an empty line.
SENTENCE_END = r"[.!?:;]+(?=\s|$)|\n\s*\n"
#: What ``*`` matches; names such as "Example Inc." may have a full stop.
NAME = "[a-z0-9 \n\u0001]{1,200}?"


def licence_sentences(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences in ``text``, in order.

    A known sentence starts where a sentence or a line starts and ends where
    one ends, and may be wrapped over lines.  So lines without end
    punctuation before or after it don't hide it.  Punctuation inside it
    doesn't matter: the notices of GPL 2 and 3 differ in theirs.
    """
    cut = F.regexp_replace(F.lower(text), SENTENCE_END, "\u0001")
    words = F.regexp_replace(cut, "[^a-z0-9\n\u0001]+", " ")
    lines = F.trim(F.regexp_replace(F.regexp_replace(words, " ?\u0001[ \n\u0001]*+", "\u0001"), " ?\n[ \n]*+", "\n"))
    # Longer sentences first: they may start with a shorter one.
    any_known = "|".join(s.replace(" ", "[ \n\u0001]").replace("*", NAME) for s in sorted(sentences, key=len, reverse=True))
    found = F.regexp_extract_all(lines, F.lit(f"(?<![^\n\u0001])(?:{any_known})(?![^\n\u0001])"), F.lit(0))
    known = F.create_map(*[F.lit(x) for pair in sentences.items() for x in pair])
    named = [(f"^{s.replace('*', '.+')}$", i) for s, i in sentences.items() if "*" in s]
    return F.transform(F.transform(found, lambda s: F.translate(s, "\n\u0001", "  ")), lambda s: F.coalesce(
        F.try_element_at(known, s), *[F.when(s.rlike(pattern), F.lit(i)) for pattern, i in named]))


def rule_pattern(ids: list[str], rules: list[tuple[str, list[str]]]) -> str:
    """A pattern for ``ids`` in a trail ``|id|id|``, unless they begin a match of a longer rule."""
    longer = ["|".join(more[len(ids):]) for _, more in rules if len(more) > len(ids) and more[:len(ids)] == ids]
    return re.escape("|" + "|".join(ids) + "|") + "".join(f"(?!{re.escape(rest + '|')})" for rest in longer)


def document_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: dict[str, str] | None = None,
                      rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """(id, licences, sentences) per row of ``docs``.

    ``licences`` are those whose rule matches, in the order of the rules;
    ``sentences`` are the identifiers found.  Both are empty for null texts
    and texts without a known sentence.  Other columns are not read.
    """
    found = docs.select(F.col(id_col), F.coalesce(licence_sentences(F.col(text_col), sentences or SENTENCES),
                                                  F.array().cast("array<string>")).alias("sentences"))
    trail = F.concat(F.lit("|"), F.array_join("sentences", "|"), F.lit("|"))
    named = [F.when(trail.rlike(rule_pattern(ids, rules or RULES)), F.lit(name)) for name, ids in rules or RULES]
    return found.select(id_col, F.array_distinct(F.array_compact(F.array(*named))).alias("licences"), "sentences")
