"""Near duplicates by SimHash fingerprints and pivot distance tables.

A text's fingerprint has 64 bits; texts that share most of their word shingles
get fingerprints that differ in few bits.  Texts are linked when at most
``max_bits`` bits differ, and linked texts form a component.

Equal fingerprints are collapsed first, so groups of copies cost one row.  Two
fingerprints that differ in at most k bits agree on at least one of k+1 blocks
of bits, and their distances to any third fingerprint differ by at most k.  So
candidates are looked for among fingerprints that agree on a block and lie
equally far from the first pivot, within k.  Their rows in a table of distances
to many pivots then rule out pairs by the largest difference, and only survivors
are compared bit by bit.  A task hands on a tree of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from catalog_enrich.llm.components import connected_components
from catalog_enrich.llm.text_tasks import map_texts, quoted
from catalog_enrich.session import shared_dir

#: Shingles whose bits are counted at a time.
SHINGLES_AT_ONCE = 1 << 16
#: Pairs that a task holds before it reduces them to trees.
PAIRS_AT_ONCE = 1 << 20
#: Reference fingerprints; fixed pseudo-random values, so that results can be repeated.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number.

    A-Z count as lower case and words end at ASCII white space.  A bit is 1 when
    it is set in more than half of the XXH64 hashes (seed 42) of all shingles,
    repeats included.  A text of fewer words is one shingle; without words the
    fingerprint is zero.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
                if len(words) > shingle_words else iter([b" ".join(words)]))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = hashes[at:at + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """One row per document: the id and its ``fingerprint``."""
    def start():
        return lambda text: (fingerprint(text, shingle_words),)

    found = map_texts(docs, text_col, [id_col], StructType([StructField("fingerprint", LongType())]), start)
    return found.select(F.col(f"row.{quoted(id_col)}").alias("id"), "found.fingerprint")


def _tree(size: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same rows, from each row to the first row of its component."""
    first = np.arange(size)
    while True:
        low = np.minimum(first[left], first[right])
        before = first.copy()
        np.minimum.at(first, before[left], low)
        np.minimum.at(first, before[right], low)
        first = first[first]
        if np.array_equal(first, before):
            linked = np.flatnonzero(first != np.arange(size))
            return first[linked], linked


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows that are sorted by key and by distance to the first pivot."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    left, step, held = np.arange(len(keys) - 1), 1, 0
    while left.size:
        left = left[left + step < len(keys)]
        right = left + step
        close = (keys[left] == keys[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[close], right[close]
        a, b = left, right
        for pivot in range(1, table.shape[1]):
            near = np.abs(table[a, pivot] - table[b, pivot]) <= max_bits
            a, b = a[near], b[near]
        same = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        found.append((a[same], b[same]))
        held += int(same.sum())
        if held > PAIRS_AT_ONCE:
            found = [_tree(len(keys), *map(np.concatenate, zip(*found, strict=True)))]
            held = 0
        step += 1
    return _tree(len(keys), *map(np.concatenate, zip(*found, strict=True))) if found else (left, left)


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits."""
    blocks = max_bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    value, width = F.col("fingerprint"), max_bits + 1
    keys = [F.struct(F.lit(i).alias("block"), value.bitwiseAND(F.lit(_signed(((1 << hi) - 1) ^ ((1 << lo) - 1))))
                     .alias("bits")) for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))]
    distance = F.bit_count(value.bitwiseXOR(F.lit(_signed(int(PIVOTS[0])))))
    # Rows up to max_bits further on can be in the next cell: a row is also put there.
    cell = F.floor(F.col("distance") / width)
    placed = (prints.select("fingerprint", distance.alias("distance"), F.explode(F.array(*keys)).alias("key"))
              .select("fingerprint", "distance", "key",
                      F.explode(F.array_distinct(F.array(cell, F.floor((F.col("distance") + max_bits) / width))))
                      .alias("cell"))
              .select("fingerprint", "distance", F.xxhash64("key.block", "key.bits", "cell").alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if not keys.size:
                continue
            a, b = _links(keys, prints, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(prints[a].view(np.int64)), pa.array(prints[b].view(np.int64))],
                                             ["a", "b"])
            distance = np.bitwise_count(prints ^ PIVOTS[0]).astype(np.int16)
            last = (keys == keys[-1]) & (distance >= distance[-1] - max_bits)
            keys, prints = keys[last], prints[last]

    return (placed.repartition("key").sortWithinPartitions("key", "distance")
            .select("key", "fingerprint").mapInArrow(run, "a long, b long"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Fingerprint and component of every document.

    Returns one row per input row: ``id``, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest id that can be reached over links.  Texts
    without words (null and empty ones too) have fingerprint zero and are linked
    like any other.  Null ids do not name a component unless it has no other.
    An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    # Two steps need the fingerprints; the texts are read and hashed once.
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    nodes = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    merged = distinct.join(nodes, distinct["fingerprint"] == nodes["node"], "left")
    merged = merged.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = merged.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")
