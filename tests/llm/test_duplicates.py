"""Exact and near duplicates against brute force, on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import xxhash

from catalog_enrich.llm.components import connected_components
from catalog_enrich.llm.exact_dedup import deduplicate_exact
from catalog_enrich.llm.simhash import fingerprint, near_duplicates, near_links


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_groups(texts):
    groups = defaultdict(list)
    for row in texts.collect():
        groups[_plain(row.text)].append((-len(row.text or ""), row.doc_id is None, row.doc_id or 0, row.doc_id))
    got = deduplicate_exact(texts, keep=texts.columns).collect()
    assert len(got) == texts.count()
    for row in got:
        group = groups[_plain(row.row.text)]
        assert row.keep_id == min(group)[3]
        assert row.group_size == len(group)
        assert row.text_sha256 == hashlib.sha256(_plain(row.row.text).encode()).hexdigest()
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.row.doc_id == r.keep_id for r in got if r.kept)


def _same_hash(seed=42):
    """Two made-up texts with the same opening and the same 64-bit xxHash.

    The hash adds every fourth block of eight bytes to one sum, so that a later block can undo a change.
    """
    one, two, size = 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 1 << 64
    rnd = random.Random(1)

    def add(total, block):
        total = (total + int.from_bytes(block, "little") * two) % size
        return (total << 31 | total >> 33) % size * one % size

    total = add(add((seed + one + two) % size, b"a" * 8), b"a" * 8)
    while True:
        first, other, later = (bytes(rnd.choices(range(33, 127), k=8)) for _ in range(3))
        change = (add(total, first) - add(total, other)) * pow(two, -1, size)
        undo = ((int.from_bytes(later, "little") + change) % size).to_bytes(8, "little")
        if all(33 <= b < 127 for b in undo):
            return tuple(("a" * 64 + (x + b"b" * 24 + y + b"b" * 24).decode()) for x, y in ((first, later), (other, undo)))


def test_frequent_texts_with_the_same_hash(spark):
    one, two = _same_hash()
    assert one != two and xxhash.xxh64_intdigest(one, 42) == xxhash.xxh64_intdigest(two, 42)
    docs = spark.createDataFrame([(i, one if i < 40 else two) for i in range(70)], "doc_id long, text string")
    got = {(r.keep_id, r.group_size) for r in deduplicate_exact(docs).collect()}
    assert got == {(0, 40), (40, 30)}


def test_exact_on_empty_table(texts):
    assert deduplicate_exact(texts.limit(0)).count() == 0


def _simple_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    for text in ("", " \n", "One", "one TWO", "a b c", "a b c d e f a b c", "Ünï 日本 x\x0by z w", "w " * 300):
        assert fingerprint(text) % (1 << 64) == _simple_fingerprint(text)


def _components(values, linked):
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    values = sorted(values)
    for i, a in enumerate(values):
        for b in values[:i]:
            if linked(a, b):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    return {v: top(v) for v in values}


def test_all_links_are_found(spark):
    rnd = random.Random(5)
    prints = {rnd.getrandbits(64) for _ in range(150)}
    for value in sorted(prints)[:50]:
        for _ in range(rnd.randint(1, 20)):
            for _ in range(rnd.randint(1, 3)):
                value ^= 1 << rnd.randrange(64)
            prints.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in prints]
    want = _components(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == want


def test_near_duplicates_of_odd_rows(texts):
    got = near_duplicates(texts).collect()
    assert len(got) == texts.count()
    by_id = {r.id: r for r in got}
    # Without words, all fingerprints are zero; equal texts are linked.
    assert {by_id[i].fingerprint for i in (3, 4, 5)} == {0}
    assert {by_id[i].component_id for i in (3, 4, 5)} == {3}
    assert {r.component_id for r in got if (r.id or 0) >= 100} == {100}
    assert by_id[9].component_id == 8
    assert near_duplicates(texts.limit(0)).count() == 0
