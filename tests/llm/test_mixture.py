"""The source mix against targets shared out step by step and slots sorted one by one."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from catalog_enrich.llm.mixture import mix_sources

SCHEMA = "doc_id long, source string, text string"


def shared_out(sizes, weights, most=3):
    """Give out all words by weight; take back what a source can't give, and share that again."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), {s for s in sizes if weights.get(s)}
    while left > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        over = {s for s in sizes if target[s] > most * sizes[s]}
        left = sum(target[s] - most * sizes[s] for s in over)
        for s in over:
            target[s] = float(most * sizes[s])
        open_ -= over
    return target


def check(spark, rows, weights):
    df = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(3),
                     spark.createDataFrame(list(weights.items()), "source string, weight double"))
    found = df.collect()
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, _, text in rows]
    source, sizes = {i: s for i, s, _ in rows}, defaultdict(int)
    for (_, s, _), n in zip(rows, size, strict=True):
        sizes[s] += n
    target, taken, of_doc, slots = shared_out(sizes, weights), defaultdict(int), defaultdict(int), defaultdict(set)
    for r in found:
        assert r.source_size == sizes[source[r.id]]
        assert r.target == pytest.approx(target[source[r.id]], abs=1e-3)
        assert (r.slot is None) == (r.words == 0) and (r.slot is None or 0 <= r.start < r.start + r.words <= r.size)
        taken[source[r.id]] += r.words
        of_doc[r.id] += r.words
        if r.slot is not None:
            slots[source[r.id]].add(r.slot)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 0.501
    assert set(of_doc) == set(source)
    for (i, _, _), n in zip(rows, size, strict=True):
        # Never more than three times, and no document is read once more before all others are.
        reads = taken[source[i]] / max(1, sizes[source[i]])
        assert n * int(reads) <= of_doc[i] <= min(3 * n, n * (int(reads) + 1))
    assert sum(map(len, slots.values())) == len(set().union(*slots.values()))
    return found, slots


def test_mix(spark):
    chance = random.Random(1)
    rows = [(i, chance.choice(["a", "b", "b", "b", "c", None, "é"]), " ".join("w" * chance.randrange(40))) for i in range(300)]
    rows += [(1000 + i, "tiny", "one two") for i in range(3)]
    found, slots = check(spark, rows, {"a": 1.0, "b": 2.0, "c": 3.0, None: 1.0, "é": 2.0, "tiny": 3.0})
    # Every stretch of the mix holds each source in its share.
    order = sorted((slot, s) for s, many in slots.items() for slot in many)
    for at in range(0, len(order) - 1000, 1000):
        for s, many in slots.items():
            share = sum(x == s for _, x in order[at:at + 1000]) / 1000
            assert share == pytest.approx(len(many) / len(order), abs=0.03)
    again, _ = check(spark, rows, {"a": 1.0, "b": 2.0, "c": 3.0, None: 1.0, "é": 2.0, "tiny": 3.0})
    assert sorted(found, key=repr) == sorted(again, key=repr)


def test_slots_take_a_sources_blocks_in_turn(spark):
    """In slot order, a source's text is read from end to end before it starts again."""
    rows = [(i, "ab"[i % 3 == 0], "x " * (i % 7)) for i in range(200)]
    found, _ = check(spark, rows, {"a": 1.0, "b": 9.0})
    for s in "ab":
        read = [(r.slot, r.id, r.start, r.words) for r in found if r.slot is not None and rows[r.id][1] == s]
        words = defaultdict(list)
        for slot, i, start, n in read:
            words[slot] += [(i, w) for w in range(start, start + n)]
        stream = [w for slot in sorted(words) for w in sorted(words[slot])]
        once = sum(i % 7 for i in range(200) if rows[i][1] == s)
        for at in range(0, len(stream) - once + 1, once):
            assert len(set(stream[at:at + once])) == once


@pytest.mark.parametrize("rows, weights", [
    ([(1, "a", None), (2, None, ""), (3, "b", " \t\n")], {"a": 1.0}),
    ([(1, "a", "long text " * 100_000), (2, "b", "x"), (3, "c", "not wanted")], {"a": 1.0, "b": 5.0}),
    ([(1, "a", "x y z"), (2, "b", "no weight at all " * 9)], {"a": 1.0}),
])
def test_odd_tables(spark, rows, weights):
    check(spark, rows, weights)


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "a", "x y")] * 5 + [(None, "a", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS size", "2 AS key", "3 AS part", "4 AS words", "5 AS id")
    found = mix_sources(docs, spark.createDataFrame([("a", 1.0)], "source string, weight double")).collect()
    assert sum(r.words for r in found) == 11 and {r["size"] for r in found} == {1, 2}


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty, spark.createDataFrame([("a", 1.0)], "source string, weight double")).collect() == []
