"""A prefix tree of conversations: which openings are shared, and what caching them saves.

A node stands for a sequence of turns that at least one conversation starts with.
Conversations become paths of turn digests; equal paths are collapsed, sorted and
range-partitioned, so that nearly every subtree lies in one place.  Each stretch of
sorted paths is a shard.  Its tree is written as balanced parentheses, one bit to open
and one to close a node:

* the tree of excess minima finds the closing parenthesis, which delimits a subtree,
* the rank of ``()`` pairs counts the leaves in between,
* cumulative arrays in order of opening give the subtree's conversations and savings.

Only the first and the last path of a shard can go on in its neighbours.  The nodes on
these two spines are merged at the end by one pass over the shards in order, which holds
a single path at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_enrich.llm.text_tasks import quoted
from catalog_enrich.session import shared_dir

#: Turns of a shard, unless a single conversation has more.
SHARD_TURNS = 1 << 18
#: The ids of equal conversations are joined to one text per this many consecutive numbers (as a power of two).
ID_BITS = 16
#: Bytes of a turn's digest.
DIGEST = 16
NO_END = hashlib.sha256(b"").hexdigest()

NODE = pa.schema([("spine", pa.int64()), ("parent_spine", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                  ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                  ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
                  ("turn", pa.binary()), ("words", pa.int64())])
NODE_DDL = ("spine long, parent_spine long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
            "n_leaves long, saved_tokens long, ends_sha256 string, turn binary, words long")


class Parentheses:
    """Balanced parentheses with a tree of range minima over their excess."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1), dtype=np.int64)
        pairs = np.zeros(len(opens) + 1, dtype=np.int64)
        pairs[1:-1] = opens[:-1] & ~opens[1:]
        self.pairs = np.cumsum(pairs)
        self.minima, top = [], self.excess
        while True:
            self.minima.append(top)
            if len(top) == 1:
                break
            if len(top) % 2:
                top = self.minima[-1] = np.append(top, np.iinfo(np.int64).max)
            top = np.minimum(top[::2], top[1::2])

    def findclose(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses opened at ``at`` close: the next place whose excess is smaller."""
        below, level = self.excess[at] - 1, np.zeros(len(at), dtype=np.int64)
        place = at.copy()
        searching = np.arange(len(at))
        for height, minima in enumerate(self.minima):  # up, until a block to the right goes deep enough
            right = (place[searching] % 2 == 0) & (place[searching] + 1 < len(minima))
            right[right] = minima[place[searching[right]] + 1] <= below[searching[right]]
            hit = searching[right]
            place[hit] += 1
            level[hit] = height
            searching = searching[~right]
            place[searching] //= 2
        for height in range(len(self.minima) - 1, 0, -1):  # down, to the first such place in the block
            inside = np.flatnonzero(level == height)
            left = place[inside] * 2
            place[inside] = np.where(self.minima[height - 1][left] <= below[inside], left, left + 1)
            level[inside] = height - 1
        return place

    def leaves(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Leaf pairs ``()`` from ``start`` to ``end``."""
        return self.pairs[end] - self.pairs[start]


def _range_minima(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Smallest value of each range, from a table of minima of all powers of two."""
    rows = [values]
    while 2 ** len(rows) <= len(values):
        half = 2 ** (len(rows) - 1)
        rows.append(np.minimum(rows[-1][:-half], rows[-1][half:]))
    power = np.frexp(end - start)[1] - 1
    out = np.empty(len(start), dtype=np.int64)
    for p in np.unique(power):
        of = power == p
        out[of] = np.minimum(rows[p][start[of]], rows[p][end[of] - 2 ** int(p)])
    return out


def shard_nodes(paths: list[bytes], words: list[np.ndarray], members: np.ndarray, least: np.ndarray,
                ends: list[str], first_spine: int) -> pa.RecordBatch:
    """All nodes of a shard of distinct, sorted paths.

    Nodes on the first and the last path get a number in ``spine`` (in order of opening)
    and hold only what comes from their subtrees off the spines; all others are final.
    """
    depths = np.fromiter((len(p) // DIGEST for p in paths), np.int64, len(paths))
    shared = np.zeros(len(paths), dtype=np.int64)
    for i in range(1, len(paths)):
        a, b, d = paths[i - 1], paths[i], 0
        while a[d:d + DIGEST] == b[d:d + DIGEST] and d < len(a):
            d += DIGEST
        shared[i] = d // DIGEST
    new = depths - shared
    runs = np.stack([np.append(0, depths[:-1] - shared[1:]), new], axis=1).ravel()
    bits = np.repeat(np.tile([False, True], len(paths)), runs)
    code = Parentheses(np.concatenate([[True], bits, np.zeros(depths[-1] + 1, dtype=bool)]))

    at = np.flatnonzero(code.opens)
    close = code.findclose(at)
    count, order = len(at), np.arange(len(at))
    after = order + (close - at + 1) // 2
    depth = code.excess[at] - 1
    by_depth = np.sort(depth * count + order)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * count + order) - 1] % count
    parent[0] = -1

    last = np.cumsum(new)
    own = np.zeros(count, dtype=np.int64)
    own[last] = members
    cumulated = np.append(0, np.cumsum(own))
    n_convs = cumulated[after] - cumulated[order]
    tokens = np.concatenate([[0], *[w[s:] for w, s in zip(words, shared, strict=True)]]).astype(np.int64)
    saved = np.append(0, np.cumsum((n_convs - 1) * tokens))
    saved = saved[after] - saved[order]
    leaves = code.leaves(at, close)
    conv_id = _range_minima(least, np.searchsorted(last, order), np.searchsorted(last, after))
    end = np.full(count, None, dtype=object)
    end[last] = ends

    spine = (order <= depths[0]) | (after == count)
    inner = np.flatnonzero(~spine)
    children = np.bincount(parent[inner], minlength=count)
    all_children = np.bincount(parent[1:], minlength=count)
    hung = inner[spine[parent[inner]]]
    for values, base in ((n_convs, own), (leaves, 0), (saved, 0)):
        off = np.zeros(count, dtype=np.int64) + base
        np.add.at(off, parent[hung], values[hung])
        values[spine] = off[spine]
    number = first_spine + np.cumsum(spine) - 1
    turns = np.full(count, None, dtype=object)
    for node in np.flatnonzero(spine)[1:]:
        path = paths[0] if node <= depths[0] else paths[-1]
        turns[node] = path[(depth[node] - 1) * DIGEST:depth[node] * DIGEST]

    on_spine = spine[parent] & (order > 0)
    return pa.RecordBatch.from_arrays([
        pa.array(number, mask=~spine), pa.array(number[parent], mask=spine | ~on_spine), pa.array(conv_id),
        pa.array(depth), pa.array(conv_id[parent], mask=spine | on_spine), pa.array(n_convs),
        pa.array(np.where(spine, children, all_children)), pa.array(leaves), pa.array(saved),
        pa.array(end, pa.string()), pa.array(turns, pa.binary()), pa.array(tokens)], schema=NODE)


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of a partition of sorted paths, in shards of about so many turns."""
    from pyspark import TaskContext

    spine = TaskContext.get().partitionId() << 40
    paths, words, members, least, ends = [], [], [], [], []
    digest, turns = hashlib.sha256(), 0

    def shard() -> pa.RecordBatch:
        return shard_nodes(paths, words, np.array(members, np.int64), np.array(least, np.int64),
                           [*ends, digest.hexdigest()], spine)

    for batch in batches:
        counts = batch.column(1)
        for i, (path, ids, n, low) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 2, 3, 4)), strict=True)):
            if paths and paths[-1] == path:  # more ids of equal conversations
                digest.update(b"," + ids.encode())
                members[-1] += n
                least[-1] = min(least[-1], low)
                continue
            if turns > shard_turns:
                nodes = shard()
                yield nodes
                spine += nodes.num_rows
                paths, words, members, least, ends, turns = [], [], [], [], [], 0
            elif paths:
                ends.append(digest.hexdigest())
            digest = hashlib.sha256(ids.encode())
            paths.append(path)
            words.append(counts[i].values.to_numpy())
            members.append(n)
            least.append(low)
            turns += len(path) // DIGEST
    if paths:
        yield shard()


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final values of the nodes on all shards' spines, given in order.

    Holds the nodes of one path.  A node is done when a shard starts past it.  Besides
    its final row, each of its numbers is returned with its smallest member.
    """
    path: list[dict] = []
    done: list[dict] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            node["n_leaves"] += node["n_children"] == 0
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            if path:
                for name in ("n_convs", "n_leaves", "saved_tokens"):
                    path[-1][name] += node[name]
                path[-1]["n_children"] += 1
                path[-1]["conv_id"] = min(path[-1]["conv_id"], node["conv_id"])
                node["parent_spine"] = path[-1]["numbers"][0]
            done.extend({"spine": n, "conv_id": node["conv_id"]} for n in node.pop("numbers"))
            done.append(node)

    for batch in batches:
        for row in batch.to_pylist():
            number, depth = row.pop("spine"), row["depth"]
            if depth < len(path) and path[depth]["turn"] == row["turn"]:
                node = path[depth]
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += row[name]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                node["ends_sha256"] = node["ends_sha256"] or row["ends_sha256"]
                node["numbers"].append(number)
            else:
                close(depth)
                path.append(row | {"numbers": [number]})
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=NODE)
            done.clear()
    close(0)
    if done:
        yield pa.RecordBatch.from_pylist(done, schema=NODE)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct opening of the conversations, the empty one included.

    ``turns`` has one row per turn.  A conversation is ordered by ``turn_col``, null first; rows
    with the same place, repeated ones too, follow each other in a fixed order of their contents.
    Null roles and texts count as empty.  Rows without a conversation id belong to no conversation
    and are left out.  Ids that only ``conversations`` has are conversations without turns.

    Returns per node ``conv_id`` (its smallest member: a conversation that starts with it), ``depth``,
    ``parent_conv_id`` (the smallest member of the node one turn shorter), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (words that need no second reading
    when every node of the subtree is read once, not once per member) and ``ends_sha256``, a digest of
    the ids of the conversations that end there.  Without conversations there are no nodes.

    A conversation's digests, about 20 bytes a turn, are held together in one task; its texts never are.
    """
    shared_dir(turns.sparkSession)
    role, text = (F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")) for c in (role_col, text_col))
    place = F.col(quoted(turn_col))
    turn = F.struct(place.isNotNull().alias("placed"), place.alias("place"),
                    F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256),
                                1, 2 * DIGEST).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col(quoted(id_col)).cast("long").alias("id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(quoted(id_col)).cast("long").alias("id")),
                                allowMissingColumns=True)
    whole = (rows.filter("id IS NOT NULL").groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
             .select("id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words")))
    equal = (whole.groupBy("path", F.shiftright("id", ID_BITS).alias("part"))
             .agg(F.first("words").alias("words"), F.array_join(F.array_sort(F.collect_list("id")), ",").alias("ids"),
                  F.count(F.lit(1)).alias("n"), F.min("id").alias("least")))
    nodes = (equal.repartitionByRange("path").sortWithinPartitions("path", "part")
             .select("path", "words", "ids", "n", "least").mapInArrow(lambda rows: _shards(rows, shard_turns), NODE_DDL).checkpoint())

    spines = nodes.filter("spine IS NOT NULL").repartition(1).sortWithinPartitions("spine")
    merged = spines.mapInArrow(_merge_spines, NODE_DDL).checkpoint()
    final = nodes.filter("spine IS NULL").unionByName(merged.filter("spine IS NULL"))
    parents = merged.filter("spine IS NOT NULL").select(F.col("spine").alias("parent_spine"),
                                                        F.col("conv_id").alias("parent_conv_id"))
    named = final.filter("parent_spine IS NOT NULL").drop("parent_conv_id").join(parents, "parent_spine")
    return final.filter("parent_spine IS NULL").unionByName(named).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_END)).alias("ends_sha256"))
