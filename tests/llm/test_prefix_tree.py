"""The prefix tree of conversations against one built turn by turn in a dictionary."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from catalog_enrich.llm.prefix_tree import Parentheses, prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(turns, ids=()):
    conversations = {i: [] for i in ids}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        path = tuple(t[2:] for t in sorted(conversations[conv_id], key=lambda t: t[:2]))
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
        ends[path].append(conv_id)
    children, out = defaultdict(int), {}
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        inside = [p for p in members if p[:len(path)] == path]
        out[path] = (convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children[path],
                     sum(not children[p] for p in inside),
                     sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in inside if p),
                     hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest())
    return sorted(out.values(), key=repr)


def found(df):
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()), key=repr)


def made_up(seed, conversations, most_turns):
    """Made-up chats of few different turns, so that many openings are shared."""
    chance, rows = random.Random(seed), []
    for conv_id in range(conversations):
        for turn in range(chance.randint(1, most_turns)):
            rows.append((conv_id * 40_000, turn, chance.choice(["user", None]), chance.choice(["a", "b c", "d\ne\xa0f"])))
    chance.shuffle(rows)
    return rows


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("shard_turns", [1, 5, 1 << 18])
def test_tree_equals_brute_force(spark, shard_turns):
    rows = made_up(shard_turns, 150, 6) + [(1, i, "user", "a") for i in range(90)]
    df = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), shard_turns=shard_turns)
    assert found(df) == expected(rows)


def test_odd_conversations(spark):
    """Null values and ids, equal conversations, one without turns, clashing columns."""
    rows = [(1, None, "user", None), (1, 0, None, " \n"), (2, 5, "user", ""), (2, 6, "", " \n"), (None, 0, "user", "x"),
            (3, 0, "user", "word " * 50_000), (70_000, 0, "user", "word " * 50_000), (3, 1, "user", "x")]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS depth", "'x' AS path", "2 AS id", "3 AS words")
    ids = spark.createDataFrame([(3,), (9,), (None,), (9,)], "conv_id long")
    assert found(prefix_tree(df, ids)) == expected(rows, [9])


def test_equal_conversations_over_many_id_ranges(spark):
    rows = [(i * 30_000, 0, "user", "hello there") for i in range(300)]
    assert found(prefix_tree(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_no_conversations(spark):
    assert found(prefix_tree(spark.createDataFrame([], SCHEMA))) == []


def test_findclose():
    chance = random.Random(3)
    for size in range(1, 60):
        bits, depth = [True], 1
        while len(bits) < 2 * size - depth:
            step = chance.random() < 0.5 or depth == 1
            bits.append(step)
            depth += 1 if step else -1
        opens = np.array(bits + [False] * depth)
        at, stack, close = np.flatnonzero(opens), [], {}
        for i, is_open in enumerate(opens):
            stack.append(i) if is_open else close.setdefault(stack.pop(), i)
        assert Parentheses(opens).findclose(at).tolist() == [close[i] for i in at]
