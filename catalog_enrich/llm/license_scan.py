"""Licences of texts, recognised sentence by sentence.

A text is split into sentences, which are normalised and mapped to identifiers of
known licence sentences.  Ordered rules then match the sequence of identifiers:
a licence is found where all its sentences follow each other.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from catalog_enrich.llm.text_tasks import map_texts


_VERSION = r"(?:,? (?:version |v\.? ?)|[ -]?v?|(?: licen[sc]e)?,?[ -](?:version |v\.? ?)?)(\d+(?:\.\d+)?)"


def _gnu(name: str, short: str) -> str:
    """Pattern of the name of a GNU licence; its version comes before the name, after it or not at all."""
    return (r"(?:version (\d+(?:\.\d+)?) of the )?\bgnu " + name + r" public licen[sc]e"
            r"(?(1)|(?:(?: \([al]?gpl\))?(?:,? as published by the free software foundation)?[.,:;]? "
            r"(?:either )?(?:version |v)(\d+(?:\.\d+)?))?)|\b" + short + r"[ -]?(?:version |v)?(\d+(?:\.\d+)?)(?![\d.]*\d)")


#: Identifier and pattern of the sentences that make up licence texts, over normalised text.
SENTENCES = (
    ("mit_grant", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mit_notice", r"above copyright notice and this permission notice shall be included in all copies"),
    ("mit_warranty", r"the software is provided \"?as is\"?, without warranty of any kind"),
    ("apache_limits", r"you may not use this file except in compliance with the license"),
    ("bsd_grant", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd_source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd_binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd_names", r"neither the names? of .+? may be used to endorse or promote products"),
    ("bsd_warranty", r"this software is provided by .+? \"?as is\"? and any express or implied warranties"),
    ("isc_grant", r"permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  r"is hereby granted"),
)
#: Identifier and pattern of licence names.  They count in a sentence that puts something under a licence, or alone
#: as a title.  Groups hold the variant and version.
NAMES = (
    ("mit_name", r"\bmit licen[sc]e|\bunder (?:the )?(?:terms of (?:the )?)?mit\b"),
    ("apache_name", r"\bapache(?: software)?(?: licen[sc]e)?" + _VERSION),
    ("bsd_name", r"\bbsd[ -](\d)[ -]clause|\b(\d)[ -]clause bsd"),
    ("gpl_name", _gnu("general", "gpl")),
    ("lgpl_name", _gnu("(?:lesser|library) general", "lgpl")),
    ("agpl_name", _gnu("affero general", "agpl")),
    ("mpl_name", r"\b(?:mozilla public licen[sc]e|mpl)" + _VERSION),
    ("epl_name", r"\b(?:eclipse public licen[sc]e|epl)(?: -)?" + _VERSION),
    ("bsl_name", r"\bboost software licen[sc]e(?: -)?" + _VERSION),
    ("isc_name", r"\bisc licen[sc]e"),
    ("cc_name", r"\b(?:creative commons|cc)[ -]?((?:by|attribution)(?:[ -]+(?:nc|non-?commercial))?"
                r"(?:[ -]+(?:sa|share-? ?alike|nd|no-? ?deriv(?:ative)?s?(?: works)?))?)\b"
                r"(?:(?: licen[sc]e)?,?[ -](?:version |v)?(\d\.\d)\b)?"),
    ("cc_zero", r"\bcc0(?: 1\.0)?\b"),
)
#: What puts something under a licence.
UNDER = re.compile(r"\b(?:licen[sc]ed|released|distributed|available|modify it|covered|governed) (?:[\w-]+ ){0,3}?(?:under|by)\b"
                   r"|\bsubject to the terms\b|\blicen[sc]e: |\bcc0\b")
#: What may stand beside a name in a title, such as the date of the version.
TITLE_REST = re.compile(r"(?:the|licen[sc]e|international|\(.{0,40}\)|,? ?(?:version )?[\w ,]{0,20}\d{4}|[\s.,:#=-])*")
SPDX_LINE = re.compile(r"SPDX-License-Identifier:([^\n]*)", re.I)
#: Licences by their SPDX names.  Those of the GNU licences go by family and version here, as in notices.
SPDX_NAMES = {name.lower(): name for name in (
    "Apache-1.1 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 EPL-1.0 EPL-2.0 ISC MIT MPL-1.1 "
    "MPL-2.0 Unlicense Zlib").split()} | {"cc0-1.0": "CC0"}
#: Licence and the sentences that make it up, longest first; the first rule that matches at a place wins.
RULES = (
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names", "bsd_warranty")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_warranty")),
    ("MIT", ("mit_grant", "mit_notice", "mit_warranty")),
    ("Apache-{}", ("apache_name", "apache_limits")),
    ("{}", ("spdx_name",)),
    ("Apache-{}", ("apache_name",)),
    ("MIT", ("mit_name",)),
    ("BSD-{}-Clause", ("bsd_name",)),
    ("GPL-{}", ("gpl_name",)),
    ("LGPL-{}", ("lgpl_name",)),
    ("AGPL-{}", ("agpl_name",)),
    ("MPL-{}", ("mpl_name",)),
    ("EPL-{}", ("epl_name",)),
    ("BSL-{}", ("bsl_name",)),
    ("ISC", ("isc_name",)),
    ("CC-{}", ("cc_name",)),
    ("CC0", ("cc_zero",)),
    ("ISC", ("isc_grant",)),
)
#: Every known sentence holds one of these.
MENTION = re.compile(r"licen[sc]e|permission|redistribution|this software|the software|cc0|under .{0,20}(?:commons|cc[ -]?by)|"
                     r"\b(?:[al]?gpl|mpl|epl)[ -]?v?\d|\b(?:apache|bsd|under (?:the )?mit)\b", re.I | re.S)
#: A version belongs to the name before it, also behind a semicolon, as in the usual GNU notice.
SENTENCE_END = re.compile(r"(?<=[.;:!?])(?<!\bv\.)(?<!licen[sc]e:)(?<!identifier:)\s++(?!(?:either\s+)?(?:version\s+|v)\d)|\n\s*\n", re.I)
#: Short forms of the written-out parts of Creative Commons names.
SHORT = ((re.compile("attribution"), "by"), (re.compile("non-?commercial"), "nc"), (re.compile("share-? ?alike"), "sa"),
         (re.compile("no-? ?deriv(?:ative)?s?(?: works)?"), "nd"), (re.compile("[ -]+"), "-"))
MARKUP = re.compile(r"^[\s/*#;%>|-]+|[“”]", re.M)
_SENTENCES, _NAMES = (tuple((name, re.compile(pattern)) for name, pattern in known) for known in (SENTENCES, NAMES))

FOUND = StructType([StructField("licenses", ArrayType(StringType())), StructField("sentences", ArrayType(StringType())),
                    StructField("n_unmatched", LongType())])


def _version(match: re.Match) -> str:
    """Variant and version that a licence sentence names, such as ``by-nc-4.0``; may be empty."""
    version = "-".join(filter(None, match.groups()))
    for pattern, short in SHORT:
        version = pattern.sub(short, version)
    return version.upper()


def _spdx(line: str) -> list[tuple[str, str]]:
    """The licences of an SPDX expression, each as a sentence of its own; exceptions are left out."""
    found = []
    for name in re.findall(r"[\w.+-]*\w\+?", re.sub(r"\bwith\s+\S+", "", line, flags=re.I)):
        gnu = re.fullmatch(r"([al]?gpl-\d(?:\.\d)?)(?:-only|-or-later|\+)?", name, re.I)
        if name.lower() not in ("or", "and"):
            found.append(("spdx_name", gnu[1].upper().removesuffix(".0") if gnu else SPDX_NAMES.get(name.lower(), name)))
    return found


def _names(plain: str) -> list[tuple[int, str, str]]:
    """Place, identifier and version of the licence names in a sentence that counts as a notice or title."""
    found = [(m.start(), name, _version(m)) for name, pattern in _NAMES for m in pattern.finditer(plain)]
    if found and not UNDER.search(plain):
        for _, pattern in _NAMES:
            plain = pattern.sub(" ", plain)
        if not TITLE_REST.fullmatch(plain):
            return []
    return found


def sentence_ids(text: str) -> list[tuple[str, str]]:
    """Identifier and version of every known licence sentence, in the order of the text."""
    found = []
    text = MARKUP.sub(lambda m: '"' if m[0] in "“”" else " ", text)
    for sentence in SENTENCE_END.split(text):
        if MENTION.search(sentence):
            for line in SPDX_LINE.findall(sentence):
                found += _spdx(line)
            plain = " ".join(SPDX_LINE.sub(" ", sentence).lower().split())
            hits = [(m.start(), name, "") for name, pattern in _SENTENCES for m in pattern.finditer(plain)]
            found += [(name, version) for _, name, version in sorted(hits + _names(plain))]
    return found


def match_rules(found: list[tuple[str, str]]) -> tuple[list[str], int]:
    """Licences in the order of the text, each once, and the number of sentences that no rule used."""
    licenses, unmatched, at = [], 0, 0
    while at < len(found):
        for name, sentences in RULES:
            if tuple(s for s, _ in found[at:at + len(sentences)]) == sentences:
                licenses.append(name.format(found[at][1]).rstrip("-"))
                at += len(sentences)
                break
        else:
            unmatched += 1
            at += 1
    return list(dict.fromkeys(licenses)), unmatched


def scan_licenses(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (struct of the ``keep`` columns) and ``found`` for every text.

    ``licenses`` and the identifiers of known ``sentences`` come in the order of
    the text; ``n_unmatched`` counts known sentences without their whole licence.
    Null and empty texts have none; repeated rows give repeated results, an empty table an empty one.
    """
    def scan(text: str) -> tuple[list[str], list[str], int]:
        if not MENTION.search(text):
            return [], [], 0
        found = sentence_ids(text)
        licenses, unmatched = match_rules(found)
        return licenses, [name for name, _ in found], unmatched

    return map_texts(docs, text_col, keep, FOUND, lambda: scan)
