"""Find licence notices in texts by ordered signature rules.

A text is reduced to its lower-case words.  Rules are regular expressions over
those words, tried only where their keyword occurs.  Where detections overlap,
the rule of higher priority wins, and a detection inside another one is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that are always reported, with their labels.
BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: What may stand between a name and its version: "version 2", "v2", "v 2" or just "2".
VERSION = "(?: version)? v? ?"

#: Licences: label, the name in words (regular expression), the identifier in words.
#: The keyword by which a rule is tried is the longest word that its expression can't do without.
LICENSES = [
    ("afl-3.0", f"academic free license{VERSION}3(?: 0)?", "afl 3 0"),
    ("agpl-3.0", f"gnu affero general public license{VERSION}3(?: 0)?", "agpl 3 0"),
    ("apache-1.1", f"apache(?: software)? license{VERSION}1 1", "apache 1 1"),
    ("apache-2.0", f"apache license{VERSION}2(?: 0)?", "apache 2 0"),
    ("apsl-2.0", f"apple public source license{VERSION}2(?: 0)?", "apsl 2 0"),
    ("artistic-1.0", f"artistic license{VERSION}1 0", "artistic 1 0"),
    ("artistic-2.0", f"artistic license{VERSION}2(?: 0)?", "artistic 2 0"),
    ("blueoak-1.0.0", f"blue oak model license{VERSION}1 0 0", "blueoak 1 0 0"),
    ("bsd-2-clause", "(?:2|two) clause bsd(?: license)?", "bsd 2 clause"),
    ("bsd-3-clause", "(?:3|three) clause bsd(?: license)?", "bsd 3 clause"),
    ("bsd-4-clause", "(?:4|four) clause bsd(?: license)?", "bsd 4 clause"),
    ("bsl-1.0", f"boost software license(?:{VERSION}1 0)?", "bsl 1 0"),
    ("busl-1.1", f"business source license(?:{VERSION}1 1)?", "busl 1 1"),
    ("cc-by-2.0", f"creative commons attribution{VERSION}2 0(?: generic)?", "cc by 2 0"),
    ("cc-by-3.0", f"creative commons attribution{VERSION}3 0(?: unported)?", "cc by 3 0"),
    ("cc-by-4.0", f"creative commons attribution{VERSION}4 0(?: international)?", "cc by 4 0"),
    ("cc-by-nc-4.0", f"creative commons attribution non ?commercial{VERSION}4 0(?: international)?", "cc by nc 4 0"),
    ("cc-by-nc-nd-4.0", f"creative commons attribution non ?commercial no ?derivatives{VERSION}4 0", "cc by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", f"creative commons attribution non ?commercial share ?alike{VERSION}4 0", "cc by nc sa 4 0"),
    ("cc-by-nd-4.0", f"creative commons attribution no ?derivatives{VERSION}4 0(?: international)?", "cc by nd 4 0"),
    ("cc-by-sa-3.0", f"creative commons attribution share ?alike{VERSION}3 0(?: unported)?", "cc by sa 3 0"),
    ("cc-by-sa-4.0", f"creative commons attribution share ?alike{VERSION}4 0(?: international)?", "cc by sa 4 0"),
    ("cc0-1.0", "(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cddl-1.0", f"common development and distribution license(?:{VERSION}1 0)?", "cddl 1 0"),
    ("cecill-2.1", f"cecill free software license agreement(?:{VERSION}2 1)?", "cecill 2 1"),
    ("cpl-1.0", f"common public license(?:{VERSION}1 0)?", "cpl 1 0"),
    ("ecl-2.0", f"educational community license(?:{VERSION}2 0)?", "ecl 2 0"),
    ("epl-1.0", f"eclipse public license{VERSION}1(?: 0)?", "epl 1 0"),
    ("epl-2.0", f"eclipse public license{VERSION}2(?: 0)?", "epl 2 0"),
    ("eupl-1.2", f"european union public licen[cs]e(?:{VERSION}1 2)?", "eupl 1 2"),
    ("gfdl-1.3", f"gnu free documentation license(?:{VERSION}1 3)?", "gfdl 1 3"),
    ("gpl-2.0", f"gnu general public license{VERSION}2(?: 0)?", "gpl 2 0"),
    ("gpl-3.0", f"gnu general public license{VERSION}3(?: 0)?", "gpl 3 0"),
    ("isc", "isc license", "isc"),
    ("lgpl-2.1", f"gnu (?:lesser|library) general public license{VERSION}2(?: 1)?", "lgpl 2 1"),
    ("lgpl-3.0", f"gnu lesser general public license{VERSION}3(?: 0)?", "lgpl 3 0"),
    ("lppl-1.3c", f"latex project public license(?:{VERSION}1 3c?)?", "lppl 1 3c"),
    ("mit-0", "mit no attribution(?: license)?", "mit 0"),
    ("mpl-1.1", f"mozilla public license{VERSION}1 1", "mpl 1 1"),
    ("mpl-2.0", f"mozilla public license{VERSION}2(?: 0)?", "mpl 2 0"),
    ("ms-pl", "microsoft public license", "ms pl"),
    ("ms-rl", "microsoft reciprocal license", "ms rl"),
    ("ncsa", "university of illinois ncsa open source license", "ncsa"),
    ("odbl-1.0", f"open (?:data commons open )?database license(?:{VERSION}1 0)?", "odbl 1 0"),
    ("ofl-1.1", f"sil open font license(?:{VERSION}1 1)?", "ofl 1 1"),
    ("osl-3.0", f"open software license(?:{VERSION}3 0)?", "osl 3 0"),
    ("postgresql", "postgresql license", "postgresql"),
    ("psf-2.0", f"python software foundation license(?:{VERSION}2)?", "psf 2 0"),
    ("unlicense", "the unlicense", "unlicense"),
    ("upl-1.0", f"universal permissive license(?:{VERSION}1 0)?", "upl 1 0"),
    ("wtfpl", "do what the fu?c?k?(?: u?c?k)? you want to public license", "wtfpl"),
    ("zlib", "zlib(?: libpng)? license", "zlib"),
    ("zpl-2.1", f"zope public license(?:{VERSION}2 1)?", "zpl 2 1"),
]

#: What comes before the name or identifier of a licence that a text is under.
GRANT = "(?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?"
#: Identifiers that name software too: only "licensed under" makes them a licence.
SOFTWARE = {"postgresql", "zlib"}

#: Licences known by their wording: label and expression.
WORDINGS = [
    ("agpl", "free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("artistic", "the intent of this document is to state the conditions under which a package may be copied"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsl-1.0", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("cc0-1.0", "waived all copyright and related or neighboring rights"),
    ("epl", "accompanying materials are made available under the terms of the eclipse public license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("json", "the software shall be used for good not evil"),
    ("lgpl", "free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    ("ofl-1.1", "this font software is licensed under the sil open font license"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications"),
]

#: Notices that name no licence: label and expression.
NOTICES = [
    ("all-rights-reserved", "all rights reserved"),
    ("public-domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("bsd-text", "redistribution and use in source and binary forms"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("warranty", "provided as is without warranty of any kind"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    confidence: float
    keyword: bytes
    pattern: re.Pattern[bytes]


def spoken(identifier: str) -> str:
    """An identifier as sentences have it: "gpl 3 0" also as "GPLv3", but not as a part of "GPL 3.1"."""
    if not (parts := re.fullmatch(r"(\D+) (\d) (\w+)", identifier)):
        return identifier
    name, major, minor = parts.groups()
    return f"{name}(?: version)? ?v? ?{major}" + (r"(?: 0|(?! \d ))" if minor == "0" else f" {minor}")


@cache
def rules() -> list[Rule]:
    """All rules, the most specific first: a grant, a tagged identifier, a link, a bare name, a notice."""
    forms = []
    for label, name, identifier in LICENSES:
        forms += [
            (label, 1.0, "spdx license identifier ", identifier),
            (label, 1.0, GRANT, name),
            (label, 1.0, "licensed under (?:the )?" if identifier in SOFTWARE else GRANT, spoken(identifier)),
            (label, 0.9, "(?:opensource org licenses?|spdx org licenses) ", identifier),
            (label, 0.8, "", name),
        ]
        if identifier.startswith("cc by "):  # stands for nothing else, so it needs no words before it
            forms.append((label, 0.8, "", re.sub(r" (\d 0)", rf"{VERSION}\1", identifier)))
    forms += [(label, 0.9, "", text) for label, text in WORDINGS]
    forms += [(label, 0.5, "", text) for label, text in NOTICES]
    forms.sort(key=lambda form: -form[1])
    found = []
    for n, (label, confidence, lead, text) in enumerate(forms):
        plain = re.sub(r"\(([^()]|\([^()]*\))*\)\??", " ", text).replace(" ?", " ")  # words count joined or apart
        plain = re.sub(r"\S*\[[^]]*\]\S*|\S*\w\?\S*", " ", plain)
        keyword = max(plain.split(), key=len, default="")
        found.append(Rule(label, -n, confidence, keyword.encode(), re.compile(f" {lead}{text}(?= )".encode())))
    return found


#: Bytes of a word, lower-cased, and a space for all others; bytes beyond ASCII belong to words.
TABLE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words(text: str | None) -> bytes:
    """The words of a text, each with a space before, and one space at the end."""
    found = (text or "").encode("utf-8", "surrogatepass").translate(TABLE).split()
    return b" " + b"".join(word + b" " for word in found)


@dataclass
class Detection:
    label: str
    confidence: float
    start: int
    end: int


def places(line: bytes, phrase: bytes) -> Iterator[int]:
    at = line.find(phrase)
    while at >= 0:
        yield at
        at = line.find(phrase, at + 1)


def detect(line: bytes) -> list[Detection]:
    """Detections in a line of words, by start; none overlaps one of higher priority."""
    kept: list[Detection] = []
    taken, present = bytearray(len(line)), {}
    for rule in rules():
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in line
        if present[rule.keyword]:
            for match in rule.pattern.finditer(line):
                start, end = match.span()
                if not any(taken[start:end]):
                    taken[start:end] = b"x" * (end - start)
                    kept.append(Detection(rule.label, rule.confidence, start, end))
    return sorted(kept, key=lambda d: d.start)


#: One of these stands in every rule's matches; texts without them are done.
ANCHORS = (b"licen", b"spdx", b"rights", b"domain", b"redistribution", b"permission", b"warranty", b"creative",
           b"cc0", b"clause", b"software", b"document", b"attribution", b"cecill", b" cc by ", b"released under", b"distributed under",
           b"available under")


def scan(text: str | None) -> tuple:
    line = words(text)
    found = [(at, label) for phrase, label in BASE.items() for at in places(line, f" {phrase} ".encode())]
    detections = detect(line) if any(anchor in line for anchor in ANCHORS) else []
    index = [line.count(b" ", 0, at) for at in (min(found)[0], max(found)[0])] if found else []
    base = sorted({label for _, label in found})
    return (line.count(b" ") - 1, len(found), index[0] if index else None, index[-1] if index else None,
            base, sorted({*base, *(d.label for d in detections)}),
            max([0.8 * bool(base), *(d.confidence for d in detections)]))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its words, base phrases and licence labels.

    ``n_base`` counts the places of base phrases, ``first_word`` and ``last_word``
    are the smallest and largest word they start at (null without any), and
    ``score`` is the confidence of the surest detection, 0 without any.  A null text
    counts as empty; repeated rows and ids each get a row; other columns are left behind.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    fields = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
                  "labels array<string>, score double")
    def notices(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(text) for text in texts], columns=fields)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(id_col).cast(kind), notices(F.col(text_col)).alias("found")).select(id_col, "found.*")
