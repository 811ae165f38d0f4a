"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from catalog_enrich.llm import spelling
from catalog_enrich.llm.spelling import Tree, group_variants, letter_codes, letter_counts, words_of


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted([a, b], key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, letters=5, least=3, times=2):
    count = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= letters and n >= least}
    form, out = {}, []
    others = {w: [v for v in count if near(w, v)] for w in count}
    for w in count:
        if others[w]:
            best = min(others[w], key=lambda v: (-count[v], v))
            if count[best] >= times * count[w]:
                form[w] = best
    for w in count:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, count[w], len(others[w]), count.get(form.get(w))))
    return sorted(out, key=repr)


def found(df):
    assert df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted(map(tuple, df.collect()), key=repr)


def occurrences(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string").repartition(3)


@pytest.mark.parametrize("letters, count, sample", [("ab", 400, 100_000), ("abcdeé", 500, 100_000), ("abÀ", 300, 40)])
def test_variants_equal_brute_force(spark, monkeypatch, letters, count, sample):
    monkeypatch.setattr(spelling, "CELL_WORDS", 20)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", sample)
    chance = random.Random(count)
    words = []
    for _ in range(count):
        words += ["".join(chance.choices(letters, k=chance.randint(4, 8)))] * int(2 ** (chance.random() * 6))
    assert found(group_variants(occurrences(spark, words))) == expected(words)


def test_odd_words(spark):
    long = "x" * 70_000
    words = ["", None, "abcd", "\U0001d4d0bcde", "abcde", "abcdé"] * 3 + [long] * 3 + [long + "y"] * 7 + ["lonely"] * 2
    assert found(group_variants(occurrences(spark, words))) == expected(words)
    assert found(group_variants(occurrences(spark, []))) == []


def test_words_of_texts(spark):
    texts = ["The cat's HAT, ÉCOLE × straße\nŒuvre 3rd", None, "", "A" * 100_000, "The cat"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    want = Counter((i, w) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(
        c.lower() if c < "\x80" else c for c in t or "")))
    assert Counter(tuple(r) for r in words_of(docs, keep=("doc_id",)).select("row.doc_id", "word").collect()) == want


def test_tree_reaches_every_leaf_within_an_edit():
    chance = random.Random(0)
    words = ["".join(chance.choices("abcd", k=6)) for _ in range(300)]
    counts = letter_counts(letter_codes(words, 6))
    tree, leaves = Tree.grow(counts, 5)
    reached = {(leaf, int(row)) for leaf, rows in tree.reach(counts, 1, 1) for row in rows}
    for leaf, rows in enumerate(leaves):
        distance = np.abs(counts[:, None] - counts[rows][None]).sum(axis=2).min(axis=1)
        assert {(leaf, int(r)) for r in np.flatnonzero(distance <= 2)} <= reached
