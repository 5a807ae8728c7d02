"""Licence notices recognised by their sentences.

The known sentences of licence texts are looked for wherever a sentence or a
line begins, and compared word by word up to the end of a sentence or a line. A
licence is reported where its sentences follow each other in the order of one
of its rules, whatever unknown sentences stand between them. All of it is
DataFrame functions within one row per document, so a scan needs no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _freedom(licence: str, version: str = "") -> str:
    return (
        f"you can redistribute it and/or modify it under the terms of the GNU {licence} as published by the Free Software "
        f"Foundation; {version}"
    )


#: Stands for the owner's name, of up to 30 words, in a known sentence.
OWNER = "<owner>"
#: How a notice may begin; a choice between words stands in brackets, with bars.
_IS = "(this project is|this software is|this work is|this program is|this code is|this library is|) (licensed|released|distributed) under (the|)"
#: Known sentences by identifier, as the public licence texts and notices have them.
SENTENCES = {
    "mit-notice": f"{_IS} MIT License.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software."
    ),
    "mit-warranty": (
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, (and/or|and) distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-names": (
        f"Neither the name of {OWNER} nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    ),
    "bsd-names-2": (
        f"Neither the names of {OWNER} nor the names of their contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    ),
    "bsd-names-3": (
        f"The name of {OWNER} may not be used to endorse or promote products derived from this software without "
        "specific prior written permission."
    ),
    "apache-notice": f"{_IS} (Apache License, Version 2.0|Apache License 2.0|Apache 2.0 License).",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-condition": "you may not use this file except in compliance with the License.",
    "gpl3-notice": f"{_IS} GNU General Public License, (version 3|v3|v3.0).",
    "gpl2-notice": f"{_IS} GNU General Public License, (version 2|v2|v2.0).",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    # What stands before the first stop of these notices names the program, so they are known from there on.
    "gpl3-freedom": _freedom("General Public License", "either version 3 of the License, or (at your option) any later version."),
    "gpl2-freedom": _freedom("General Public License", "either version 2 of the License, or (at your option) any later version."),
    "gpl2-only-freedom": _freedom("General Public License", "version 2 of the License."),
    "gpl2-only-freedom-2": _freedom("General Public License version 2"),
    "lgpl3-freedom": _freedom("Lesser General Public License", "either version 3 of the License, or (at your option) any later version."),
    "lgpl21-freedom": _freedom("Lesser General Public License", "either version 2.1 of the License, or (at your option) any later version."),
    "agpl3-freedom": _freedom("Affero General Public License", "either version 3 of the License, or (at your option) any later version."),
    "gnu-warranty": "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl2-title": "Mozilla Public License (Version|) 2.0",
    "bsd3-notice": f"{_IS} BSD (3-Clause|3-Clause \"New\" or \"Revised\") License.",
    "bsd2-notice": f"{_IS} BSD (2-Clause|2-Clause \"Simplified\") License.",
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty.",
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:"
    ),
    "boost-notice": f"{_IS} Boost Software License, Version 1.0.",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "by-nc-notice": f"{_IS} CC BY-NC 4.0.",
    "by-notice": f"{_IS} CC BY 4.0.",
    "by-sa-notice": f"{_IS} CC BY-SA 4.0.",
}

#: Licences (SPDX identifiers) and the sentences that state them, in order. The first rule that holds names a licence.
RULES = [
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names-2"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names-3"]),
    ("BSD-3-Clause", ["bsd3-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd2-notice"]),
    ("Apache-2.0", ["apache-grant", "apache-condition"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-title"]),
    ("GPL-3.0-or-later", ["gpl3-freedom", "gnu-warranty"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-2.0-or-later", ["gpl2-freedom", "gnu-warranty"]),
    ("GPL-2.0-only", ["gpl2-only-freedom", "gnu-warranty"]),
    ("GPL-2.0-only", ["gpl2-only-freedom-2", "gnu-warranty"]),
    ("GPL-2.0-only", ["gpl2-notice"]),
    ("LGPL-3.0-or-later", ["lgpl3-freedom", "gnu-warranty"]),
    ("LGPL-2.1-or-later", ["lgpl21-freedom", "gnu-warranty"]),
    ("AGPL-3.0-or-later", ["agpl3-freedom", "gnu-warranty"]),
    ("MPL-2.0", ["mpl2-notice"]),
    # The full texts, without a notice that allows later versions.
    ("GPL-3.0-only", ["gpl3-title"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("LGPL-2.1-only", ["lgpl21-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("Unlicense", ["unlicense-domain"]),
    ("Zlib", ["zlib-warranty", "zlib-grant"]),
    ("BSL-1.0", ["boost-notice"]),
    ("BSL-1.0", ["boost-title"]),
    ("CC-BY-NC-4.0", ["by-nc-notice"]),
    ("CC-BY-4.0", ["by-notice"]),
    ("CC-BY-SA-4.0", ["by-sa-notice"]),
]

# Source files name a licence in a line of its own.
for _licence in dict.fromkeys(licence for licence, _ in RULES):
    SENTENCES[f"spdx-{_licence}"] = f"SPDX-License-Identifier: {_licence}"
    RULES.append((_licence, [f"spdx-{_licence}"]))
    if _licence.endswith("-only"):  # older lines leave this word out
        _older = _licence.removesuffix("-only")
        SENTENCES[f"spdx-{_older}"] = f"SPDX-License-Identifier: {_older}"
        RULES.append((_licence, [f"spdx-{_older}"]))

#: Where a known sentence may begin and end in a text in lower case: at a line's or sentence's first and last word.
_BEGINS = r"(?:\A|\n|[.:;!?]\s)[^a-z0-9\n]{0,200}+"
_ENDS = r"(?![a-z0-9])(?=[^a-z0-9\n]{0,200}?(?:[.:;!?]\s|\n|\z))"


_GAP = "[^a-z0-9]++"


def _pattern(sentence: str) -> str:
    """Matches the words of a sentence, whatever stops, line ends and comment signs stand between them."""

    def words(text: str) -> str:
        return "".join(word + _GAP for word in re.findall("[a-z0-9]+", text.lower()))

    def part(text: str) -> str:
        if text == OWNER:
            return f"(?:[a-z0-9]++{_GAP}){{0,30}}?"
        return f"(?:{'|'.join(map(words, text[1:-1].split('|')))})" if "|" in text else words(text)

    parts = re.split(rf"({re.escape(OWNER)}|\([^()]*\|[^()]*\))", sentence.rstrip(" .:;"))
    made = "".join(map(part, parts))
    # Nothing has to follow the last word.
    return made.removesuffix(_GAP) if made.endswith(_GAP) else re.sub(re.escape(_GAP) + r"(?=[|)][^(]*$)", "", made)


_TAG = "spdx-license-identifier:"


def _one_licence_a_line(text: F.Column) -> F.Column:
    """Lower-case text in which each licence of an SPDX expression has a line of its own.

    Exceptions (``with``) are left out, and a plus sign is written as ``-or-later``.
    """
    single = F.regexp_replace(text, rf"({_TAG}|(?!\A)\G)([^\n]*?)[ \t)]+(?:and|or)[ \t(]+", f"$1$2\n{_TAG} ")
    plain = F.regexp_replace(single, rf"({_TAG}[^\n]*?) with [a-z0-9.-]+", "$1")
    later = F.regexp_replace(plain, rf"({_TAG}[ \t(]*[a-z0-9.-]+)\+", "$1-or-later")
    return F.when(text.contains(_TAG), later).otherwise(text)


def _in_order(sentences: list[str]) -> str:
    """Matches a list of identifiers that has these in this order, with others between them."""
    return " " + " (?:.* )?".join(map(re.escape, sentences)) + " "


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: dict[str, str] | None = None,
    rules: list[tuple[str, list[str]]] | None = None,
) -> DataFrame:
    """(doc_id, licenses, sentences), one row per row of ``docs``.

    ``licenses`` lists the licences found, each once; ``sentences`` the known
    sentences in order of the text. A sentence may be wrapped over lines, and a
    line may hold a sentence after a line without a stop. Other than letters
    a-z and digits, characters are ignored, up to 200 in a row at either end of
    a sentence. An SPDX line states every licence of its expression. NULL and
    empty texts have neither.
    """
    known, rules = sentences or SENTENCES, rules or RULES
    patterns = {name: _pattern(text) for name, text in known.items()}
    anywhere = F.lit(f"{_BEGINS}((?:{'|'.join(patterns.values())}){_ENDS})")

    def name(found: F.Column) -> F.Column:
        return F.coalesce(*[F.when(found.rlike(f"\\A{p}\\z"), F.lit(name)) for name, p in patterns.items()])

    text = _one_licence_a_line(F.lower(F.coalesce(F.col(text_col), F.lit(""))))
    matches = F.regexp_extract_all(text, anywhere, F.lit(1))
    found = docs.select(F.col(id_col).alias("doc_id"), F.transform(matches, name).alias("sentences"))
    line = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    # Sentences that a longer rule has used up, from the same first one on, state no shorter licence.
    held = []
    for licence, order in rules:
        left = line
        for other, longer in rules:
            if other != licence and len(longer) > len(order) and longer[: len(order)] == order:
                between = f"(?:(?!{re.escape(longer[0])} )\\S+ )*?"
                left = F.regexp_replace(left, " " + f" {between}".join(map(re.escape, longer)) + "(?= )", " ")
        held.append(F.when(left.rlike(_in_order(order)), F.lit(licence)))
    return found.select("doc_id", F.array_distinct(F.array_compact(F.array(*held))).alias("licenses"), "sentences")
