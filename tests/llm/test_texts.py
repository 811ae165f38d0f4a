"""Token counts, encoding, licences, secrets, contamination and web pages.

Texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
import re

import pytest

from catalog_enrich.llm import automaton, decontamination, html_text, license_scan, secret_scan, sentence_pieces
from catalog_enrich.llm import token_counts

ODD = ["", "   ", "a  b", "\n\n a\tb", "日本語 テスト", "😀😀 ok", "a" * 400, "Don't stop-me_now, 3.14€"]


def _mixed(seed, alphabet="theanrios ▁é\n1,", size=3000):
    rnd = random.Random(seed)
    return "".join(rnd.choice(alphabet) for _ in range(size))


def test_encoding_equals_library(piece_model):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor()
    library.LoadFromSerializedProto(piece_model)
    codec = sentence_pieces.Codec(sentence_pieces.read_model(piece_model))
    for text in [*ODD, _mixed(1), _mixed(2, "thein ")]:
        assert codec.encode(text) == library.encode(text)
        assert codec.decode(codec.encode(text)) == text.replace("▁", " ")


def test_new_words_use_what_earlier_words_showed(piece_model, monkeypatch):
    codec = sentence_pieces.Codec(sentence_pieces.read_model(piece_model))
    ends = ["ing", "tion", "ness", "able", "er", "ly"]
    words = [a + b + c + d for a in ends for b in ends for c in ends for d in ends]
    expected = [codec.encode(word) for word in words]
    steps = sum(len(place) for place in [codec.start, *codec.places.values()])
    assert steps < sum(map(len, words)) / 5
    monkeypatch.setattr(sentence_pieces, "MEMO_PLACES", 10)
    codec.memo.clear()
    assert [codec.encode(word) for word in words] == expected


def test_best_scores_of_a_unigram_model():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "ba": -4.0, "▁a": -4.2, "bab": -5.0}
    model = sentence_pieces.Model([("<unk>", 0.0), *scores.items()], frozenset(range(1, 8)), {}, 0, False, True, False)
    codec = sentence_pieces.Codec(model)

    def best(text):
        if not text:
            return 0.0
        return max([scores[p] + best(text[len(p):]) for p in scores if text.startswith(p)], default=float("-inf"))

    for text in ("ab", "abab ba", "bbaab a"):
        ids = codec.encode(text)
        assert codec.decode(ids) == text
        assert sum(model.pieces[i][1] for i in ids) == pytest.approx(best("▁" + text.replace(" ", "▁")))
    assert codec.encode("xyz") == [1, 0]


def test_encode_and_decode_tables(texts, piece_model):
    found = sentence_pieces.encode_texts(texts, piece_model, texts.columns).select("row.*", "found.ids")
    back = sentence_pieces.decode_texts(found.drop("text"), piece_model, ["doc_id"])
    pairs = zip(found.collect(), back.select("row.doc_id", "found.text").collect(), strict=True)
    assert all(a.doc_id == b.doc_id and (a.text or "") == b.text for a, b in pairs)


def test_token_counts_equal_word_pieces():
    from tokenizers import Tokenizer, models, pre_tokenizers
    first, later = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = dict.fromkeys(["[UNK]", *first, *("##" + p for p in later)])
    library = Tokenizer(models.WordPiece({p: i for i, p in enumerate(pieces)}, unk_token="[UNK]",
                                         max_input_chars_per_word=10_000))
    library.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    counter = token_counts.LongestMatch(first, later)
    for text in [*ODD, _mixed(3), _mixed(4, "thein ")]:
        assert sum(counter.count(w) or 1 for w in token_counts.WORD.findall(text)) == len(library.encode(text).ids)


def test_licences():
    text = ("# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in "
            "compliance with the License.\n\nSome words. Released under the MIT License.\nLicensed under CC BY-NC 4.0")
    assert license_scan.match_rules(license_scan.sentence_ids(text)) == (["Apache-2.0", "MIT", "CC-BY-NC-4.0"], 0)
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."
    assert license_scan.match_rules(license_scan.sentence_ids(grant)) == ([], 1)


@pytest.mark.parametrize("text, licence", [
    ("""/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */""", "GPL-2"),
    ("""This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""", "LGPL-2.1"),
    ("""modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation,
either version 3 of the License""", "AGPL-3"),
    ("You may modify it under the terms of version 2 of the GNU General Public License.", "GPL-2"),
    ("Released under the GNU General Public License. Version numbers are dates.", "GPL"),
    ("Distributed under the terms of the GNU Lesser General Public License.", "LGPL"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike License, version 3.0.", "CC-BY-NC-SA-3.0"),
    ("Licensed under Creative Commons Attribution-No Derivative Works.", "CC-BY-ND"),
    ("Available under CC-BY-4.0.", "CC-BY-4.0"),
])
def test_usual_notices(text, licence):
    assert license_scan.MENTION.search(text)
    assert license_scan.match_rules(license_scan.sentence_ids(text)) == ([licence], 0)


def test_automaton_misses_nothing():
    occurs = automaton.scanner(automaton.compile_rules([r.sign.encode() for r in secret_scan.RULES]))
    rnd = random.Random(0)
    parts = ["token", "Password", '"', "'", " ", "=", ":", "AKIA", "abc123", "0123456789abcdef", "ABCDEFGH", "ghp_",
             "x" * 36, "api_key", "é", "\n", "-----BEGIN ", "PRIVATE KEY-----", "eyJ", ".", "_"]
    for _ in range(3000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 10)))
        assert occurs(text.encode()) == any(re.search(r.sign, text, re.ASCII) for r in secret_scan.RULES)
        assert occurs(text.encode()) or not secret_scan.spans(text)


def test_secret_spans(spark):
    text = "é token = 'abcdef' AKIA" + "Q" * 16 + " password: abc"
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text), (2, None)], "id long, text string"), ["id"])
    secrets = {r.id: [tuple(s) for s in r.secrets] for r in found.select("row.id", "found.secrets").collect()}
    assert secrets == {1: [("assign", 2, 17), ("access", 19, 39)], 2: []}


def test_contamination(spark, texts, monkeypatch):
    words = [f"w{i}" for i in range(14)]
    bench = spark.createDataFrame([(1, " ".join(words[:12])), (2, "Short item!"), (3, None), (4, "...")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "x " + " ".join(words).upper() + " y, short-ITEM"), (2, " ".join(words[:9])), (3, None)],
                                 "doc_id long, text string")
    for size in (decontamination.BLOCK_CHARS, 1):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", size)
        found = decontamination.find_contamination(docs, bench, ["doc_id"])
        got = {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found.select(
            "row.doc_id", "found.n_words", decontamination.hit_words("found.spans").alias("hit"), "found.items").collect()}
        assert got == {1: (18, 14, ["1", "2"]), 2: (9, 0, []), 3: (0, 0, [])}
    assert decontamination.remove_spans("A b, c d", [(1, 3)]) == "A  d"
    assert decontamination.find_contamination(texts, bench.limit(0), texts.columns).filter("size(found.items) > 0").isEmpty()


def test_main_text():
    story = "<p>" + "Long text &amp; more. " * 9 + "</p><p>Short<br>one.</p><p>" + "More text. " * 12 + "</p>"
    want = "\n".join([" ".join(["Long text & more."] * 9), "Short one.", " ".join(["More text."] * 12)])
    menu = '<div class="menu"><a href="x">Home</a></div><form>Name</form><script>var t="</p>";</script>'
    comments = '<div id="comments"><p>' + "I do not agree. " * 20 + "</p></div><footer>Us</footer>"
    assert html_text.main_text(f"<body>{menu}<div>{story}</div>{comments}</body>") == want
    assert html_text.main_text(f"<body>{menu}<p>{'Not this. ' * 20}</p><article><h1>T</h1>{story}</article>") == "T\n" + want
    assert html_text.main_text("") == html_text.main_text(menu) == ""
    assert html_text.main_text("<p>unclosed <b") == "unclosed <b"


def test_main_text_keeps_short_lines_and_links():
    long = " ".join(["Long text."] * 12)
    links = "".join(f'<div><a href="{i}">Place {i}</a></div>' for i in range(4))
    page = (f'{links}<h1><a href="t">Title</a></h1><p>By A. Writer</p><p><a href="d">3 May</a></p><p>{long}</p>'
            f'<p><a href="s">The whole study</a></p><div class="ad">Buy</div><p>{long}</p><p><a href="n">Part two</a></p>'
            f"<footer>Us</footer>")
    want = ["Title", "By A. Writer", "3 May", long, "The whole study", long, "Part two"]
    assert html_text.main_text(page).split("\n") == want
    assert html_text.main_text(f"<p>{long}</p>{links}<p>{long}</p>{links}").split("\n") == [
        long, *(f"Place {i}" for i in range(4)), long]
    assert html_text.main_text(f"{links}<h1>Title</h1><p>Short.</p>") == "Title\nShort."


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "header-fixed", "no-ads layout"])
def test_wrapped_articles_are_kept(name):
    page = f'<div class="{name}"><article><div class="article-header"><h1>Title</h1></div><p>Text.</p></article></div>'
    assert html_text.main_text(page) == "Title\nText."


def test_furniture_is_named_as_a_whole():
    text = "Long text. " * 12
    for name in ("ad", "sidebar", "left-sidebar", "box comments", "comment-list", "cookie-banner", "site-footer"):
        assert html_text.main_text(f"<p>{text}</p><div class='{name}'>{text}</div>") == text.strip()


def test_quotes_in_tags():
    assert html_text.main_text("<p title=it's>One</p><p>Two's</p>") == "One\nTwo's"
    assert html_text.main_text("<p title='a > b' x=\"c>\">One</p>") == "One"
    assert html_text.main_text('<p>One</p><p title="never closed>Two</p><p>Three</p>') == "One\nTwo\nThree"


@pytest.mark.parametrize("part, end", [("<a ", ""), ("<a ", '=">"'), ("<p x=\"", ">"), ("<!-- ", ""), ("<script>", ""), ("</a ", "")])
def test_time_grows_with_the_page(part, end):
    start = time.monotonic()
    html_text.main_text(part * (1_000_000 // len(part)) + end)
    assert time.monotonic() - start < 20


def test_text_of_a_table_of_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (2, None, ""), (3, "u", "<nav>Menu</nav>"), (4, "u", "<p>" + "word " * 200_000),
             (None, "u", "plain &amp; simple")]
    df = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, html string, text string, row int")
    found = html_text.extract_text(df, ["page_id", "url", "text"])
    rows = sorted(((r.row.page_id, r.row.text, r.found.text, r.found.n_chars) for r in found.collect()), key=repr)
    long = ("word " * 200_000).strip()
    assert rows == sorted([(1, "x", "", 0), (2, "x", "", 0), (2, "x", "", 0), (3, "x", "", 0), (4, "x", long, len(long)),
                           (None, "x", "plain & simple", 14)], key=repr)
    assert html_text.extract_text(df.limit(0), ["page_id"]).collect() == []


MIT_TEXT = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it. The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""


@pytest.mark.parametrize("text, licences", [
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0", ["MIT", "Apache-2.0", "GPL-2"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
    ("Licensed under the Apache-2.0 license", ["Apache-2.0"]),
    ("BSD 3-Clause License", ["BSD-3-Clause"]),
    ("GPLv3", ["GPL-3"]),
    ("License: MIT License", ["MIT"]),
    ("Apache License\n   Version 2.0, January 2004", ["Apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", ["GPL-3"]),
    ("Boost Software License - Version 1.0 - August 17th, 2003", ["BSL-1.0"]),
    ("Eclipse Public License - v 2.0", ["EPL-2.0"]),
    ("Licensed under the MIT license or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    (MIT_TEXT, ["MIT"]),
    ("We compared the Apache License, Version 2.0 with the MIT License last year.", []),
    ("Sie kam mit 3 Hunden. The apache 2 helicopter.", []),
])
def test_more_notices(text, licences):
    assert license_scan.MENTION.search(text) or not licences
    assert license_scan.match_rules(license_scan.sentence_ids(text))[0] == licences


def test_long_list_of_bsd_holders():
    text = """Redistribution and use in source and binary forms, with or without modification, are permitted.
    Redistributions of source code must retain the above copyright notice. Redistributions in binary form must reproduce
    the above copyright notice. Neither the name of %s may be used to endorse or promote products derived from this software.
    THIS SOFTWARE IS PROVIDED BY %s "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES are disclaimed.""" % (("A Holder and " * 90,) * 2)
    assert license_scan.match_rules(license_scan.sentence_ids(text)) == (["BSD-3-Clause"], 0)


def test_licences_of_a_table_of_odd_texts(texts):
    docs = texts.union(texts.selectExpr("doc_id", "'Released under the MIT License. ' || repeat('Long text. ', 50000) AS text", "found", "score").limit(2))
    found = [(r.found.licenses, r.found.n_unmatched) for r in license_scan.scan_licenses(docs, docs.columns).collect()]
    assert sorted(found) == [([], 0)] * texts.count() + [(["MIT"], 0)] * 2
    assert license_scan.scan_licenses(docs.limit(0), ["doc_id"]).collect() == []
