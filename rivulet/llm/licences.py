"""Recognise licences in texts by their sentences.

A text is cut into sentences, which are normalised: lower case, one spelling for versions and
for words that people write in several ways.  Known sentences of licences, and names of licences
that a sentence says something is under, are looked up by their words and have identifiers, so
a text becomes a sequence of identifiers.  Rules name the licences that certain sequences stand
for; longer rules are tried first, so a full licence text is not reported once more for each
of its sentences.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

#: Known sentences of licence texts and notices by identifier, or as much of them as is always the same.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND',
    "apache-2-use": "you may not use this file except in compliance with the License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display",
    "bsd-endorse": "may be used to endorse or promote products",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "isc-grant-old": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    "isc-notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "The origin of this software must not be misrepresented",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "cc0-waiver": "has waived all copyright and related or neighboring rights",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy",
}

#: Licences and their names.  Names of the GNU and Creative Commons licences are made by ``licence_names``.
NAMES = {
    "mit-name": ("MIT", ["MIT License", "Expat License"]),
    "apache-name": ("Apache", ["Apache License", "Apache Software License"]),
    "apache-2-name": ("Apache-2.0", ["Apache License 2.0", "Apache 2.0 License", "Apache Software License 2.0"]),
    "bsd-name": ("BSD", ["BSD License"]),
    "bsd-0-name": ("0BSD", ["0BSD License", "BSD Zero Clause License", "Zero-Clause BSD License"]),
    "bsd-2-name": ("BSD-2-Clause", ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"]),
    "bsd-3-name": ("BSD-3-Clause", ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"]),
    "isc-name": ("ISC", ["ISC License"]),
    "unlicense-name": ("Unlicense", ["Unlicense"]),
    "zlib-name": ("Zlib", ["zlib License", "zlib/libpng License"]),
    "boost-name": ("BSL-1.0", ["Boost Software License", "Boost Software License 1.0", "BSL 1.0"]),
    "artistic-2-name": ("Artistic-2.0", ["Artistic License 2.0"]),
    "epl-1-name": ("EPL-1.0", ["Eclipse Public License 1.0", "EPL 1.0"]),
    "epl-2-name": ("EPL-2.0", ["Eclipse Public License 2.0", "EPL 2.0"]),
    "mpl-1.1-name": ("MPL-1.1", ["Mozilla Public License 1.1", "MPL 1.1"]),
    "mpl-2-name": ("MPL-2.0", ["Mozilla Public License 2.0", "MPL 2.0"]),
    "cddl-name": ("CDDL-1.0", ["Common Development and Distribution License", "Common Development and Distribution License 1.0", "CDDL 1.0"]),
    "eupl-name": ("EUPL-1.2", ["European Union Public License 1.2", "EUPL 1.2"]),
    "cc0": ("CC0-1.0", ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons Zero 1.0"]),
}
GNU = {
    "GPL": ("", ["1.0", "2.0", "3.0"]),
    "LGPL": ("Lesser ", ["2.0", "2.1", "3.0"]),
    "AGPL": ("Affero ", ["1.0", "3.0"]),
}
LATER = ["or later", "or newer", "or any later", "or at your option any later"]
CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
CREATIVE_COMMONS_KINDS = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

#: The licence that a sequence of sentence identifiers stands for.  A name alone stands for its licence.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-name", "mit-grant", "mit-notice", "mit-warranty")),
    ("Apache-2.0", ("apache-2-name", "apache-2-use")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant", "isc-notice")),
    ("ISC", ("isc-grant-old", "isc-notice")),
    ("0BSD", ("isc-grant",)),
    ("Zlib", ("zlib-grant", "zlib-origin")),
    ("Unlicense", ("unlicense-grant",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("BSL-1.0", ("boost-grant",)),
)

#: A sentence ends at a mark before white space, at an empty line, or where a list item starts, but not within "v. 2".
SENTENCE_END = re.compile(r"(?!(?<=\b[vV])\.\s+\d)[.!?;]+(?=\s|$)|\n\s*\n|\n\s*(?=[-*•]\s|\d+[.)]\s)")
#: Every sentence with something to find has one of these; others are passed over quickly.
HINT = re.compile(r"licen[cs]|under|permission|redistribution|advertising|promote|copyright|unencumbered|misrepresented|as\s+is", re.IGNORECASE)
#: "License: X" and "SPDX-License-Identifier: X" say the same as "licensed under X".
LABEL = re.compile(r"\blicen[cs]e(?:[- ]identifier)?[\"']?\s*[:=]")
ADDRESS = re.compile(r"https?://\S+")
WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*|(?<=\d)\+")
#: Other spellings of words; those with none are left out.
SPELLINGS = {
    **dict.fromkeys(["the", "a", "an", "v", "ver", "version"], ""),
    **dict.fromkeys(["licence", "licences", "licenses"], "license"),
    "+": "or later",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "agplv": "agpl",
    "zero": "0",
    "two": "2",
    "three": "3",
    "sharealike": "share alike",
    "noncommercial": "non commercial",
    "noderivatives": "no derivatives",
    "noderivs": "no derivatives",
}
#: Words before the name of the licence that something is under, and words that may stand between.
LEADS = {"under", "subject", "governed", "covered"}
JOINTS = {"or", "and", "either", "both"}
LINKS = JOINTS | {"terms", "conditions", "of", "to", "by", "license", "permissive", "free", "open", "source", "international", "unported"}
#: One of these within three words before "under" turns the statement round.
NEGATIONS = {"not", "never", "nor", "neither", "cannot", "t", "longer"}
#: "Under MIT" alone says little; after these words it is about a licence.
RELEASED = {"licensed", "released", "distributed", "available", "shared", "published", "offered", "provided", "is", "are"}
#: What follows a licence name that is a title.
AFTER_TITLE = re.compile(r"copyright|january|\d+")


def normalised(sentence: str) -> list[str]:
    text = LABEL.sub(" licensed under ", ADDRESS.sub(" ", sentence.lower()))
    words = " ".join(SPELLINGS.get(w, w) for w in WORD.findall(text)).split()
    return [w.removesuffix(".0") for w in words]


@functools.cache
def licence_names() -> dict[str, tuple[str, list[str]]]:
    """``NAMES`` with those of the GNU and Creative Commons licences, in all versions."""
    names = dict(NAMES)
    for short, (kind, versions) in GNU.items():
        long = f"{kind}General Public License"
        plain = [f"GNU {long} ({short})", f"GNU {long}", long, f"GNU {short}", short]
        names[f"{short.lower()}-name"] = (short, plain)
        for v in versions:
            exact = [x for name in plain for x in (f"{name} {v}", f"{v} of {name}")]
            key = f"{short.lower()}-{v.removesuffix('.0')}-name"
            names[key] = (f"{short}-{v}-only", exact + [f"{x} only" for x in exact])
            names[f"{key}-later"] = (f"{short}-{v}-or-later", [f"{x} {later}" for x in exact for later in LATER])
    for kind in CREATIVE_COMMONS_KINDS:
        words = " ".join(CREATIVE_COMMONS[part] for part in kind.split("-"))
        plain = [f"CC {kind}", f"Creative Commons {kind}", f"Creative Commons {words}", f"Creative Commons {words} License"]
        names[f"cc-{kind.lower()}"] = (f"CC-{kind}", plain)
        for v in CREATIVE_COMMONS_VERSIONS:
            names[f"cc-{kind.lower()}-{v.removesuffix('.0')}"] = (f"CC-{kind}-{v}", [f"{name} {v}" for name in plain])
    return names


def gnu_notices() -> tuple[dict[str, str], list[tuple[str, tuple[str, ...]]]]:
    """Sentences that give the version apart from the name, as GNU notices do, and rules for both together."""
    sentences, rules = {}, []
    for short, (_, versions) in GNU.items():
        for v in versions:
            for end, text in (("only", ""), ("or-later", " or at your option any later")):
                sentences[f"version-{v}-{end}"] = f"{v} of the License{text}"
                rules.append((f"{short}-{v}-{end}", (f"{short.lower()}-name", f"version-{v}-{end}")))
    return sentences, rules


@functools.cache
def known_phrases() -> dict[str, list[tuple[list[str], str]]]:
    """Known sentences and names as words, with their identifiers, by first word, the longest first."""
    phrases = {tuple(normalised(text)): name for name, text in (SENTENCES | gnu_notices()[0]).items()}
    for name, (_, spellings) in licence_names().items():
        for words in map(normalised, spellings):
            phrases[tuple(words)] = name
            phrases.setdefault(tuple(w for w in words if w != "license"), name)
    found: dict[str, list[tuple[list[str], str]]] = {}
    for words in sorted(phrases, key=len, reverse=True):
        found.setdefault(words[0], []).append((list(words), phrases[words]))
    return found


@functools.cache
def all_rules() -> dict[tuple[str, ...], str]:
    named = [(licence, (name,)) for name, (licence, _) in licence_names().items()]
    return {ids: licence for licence, ids in (*named, *gnu_notices()[1], *RULES)}


def known_at(words: list[str], at: int) -> tuple[str | None, int]:
    """The longest known phrase that starts at a word, and its number of words."""
    for phrase, name in known_phrases().get(words[at], ()):
        if words[at : at + len(phrase)] == phrase:
            return name, len(phrase)
    return None, 1


def is_title(words: list[str]) -> bool:
    """Whether the words are names of licences and nothing else, up to a date or copyright line."""
    at = 0
    while at < len(words) and not (at and AFTER_TITLE.fullmatch(words[at])):
        name, used = known_at(words, at)
        if name not in licence_names() and (at == 0 or words[at] not in LINKS):
            return False
        at += used
    return bool({"license", "unlicense"} & set(words[:at]))


def identify_all(sentence: str) -> list[str]:
    """Identifiers of all known sentences within a piece of text, in order of position.

    A licence's name counts if something is said to be under it, or if it is a title.
    """
    words = normalised(sentence)
    found: list[str] = []
    stated = joined = released = is_title(words)
    at = 0
    while at < len(words):
        word, (name, used) = words[at], known_at(words, at)
        if word in LEADS:
            stated = joined = not NEGATIONS & set(words[max(0, at - 3) : at])
            released = at > 0 and words[at - 1] in RELEASED
        elif name in licence_names():
            phrase = words[at : at + used + 1]
            clear = released or "license" in phrase or any(w[0].isdigit() for w in phrase[:used])
            labelled = phrase[used:] == ["licensed"] and not NEGATIONS & set(words[max(0, at - 3) : at])
            if labelled or (stated and joined and clear):
                found.append(name)
                joined = False
        elif name:
            found.append(name)
        elif word in JOINTS:
            joined = True
        elif word not in LINKS:
            stated = False
        at += used
    return found


def identify(sentence: str) -> str | None:
    """The identifier of the first known sentence."""
    return next(iter(identify_all(sentence)), None)


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known sentences of a text, in order."""
    if not HINT.search(text):
        return []
    return [name for sentence in SENTENCE_END.split(text) if HINT.search(sentence) for name in identify_all(sentence)]


def apply_rules(ids: list[str]) -> list[str]:
    """Licences that the sequence stands for, in order; sentences no rule needs are passed over.

    A licence without a version is left out where the text names a version of it as well.
    """
    rules = all_rules()
    longest = max(map(len, rules))
    found, at = [], 0
    while at < len(ids):
        used = next((n for n in range(longest, 0, -1) if tuple(ids[at : at + n]) in rules), 0)
        found += [rules[tuple(ids[at : at + used])]] if used else []
        at += used or 1
    return [x for x in dict.fromkeys(found) if not any(other.startswith(f"{x}-") for other in found)]


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``sentences`` (identifiers in order) and ``licences`` (distinct, in order).

    Both are empty for null texts and texts without known sentences.  Input columns with these names are replaced.
    """
    names = ["sentences", "licences"]
    kept = [c for c in docs.columns if c not in (text, *names)]
    schema = docs.select(*kept, *(F.array(F.lit("")).alias(n) for n in names)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [sentence_ids(t.as_py() or "") for t in batch.column("_text")]
            found = [pa.array(x, pa.list_(pa.string())) for x in (ids, [apply_rules(i) for i in ids])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], names=[*kept, *names])

    return docs.select(*kept, F.col(text).alias("_text")).mapInArrow(run, schema)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document states."""
    return find_licences(read_table(spark, root, "documents").select("doc_id", "text"))
