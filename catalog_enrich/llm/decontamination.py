"""Benchmark decontamination by word n-grams.

The n-grams of all benchmark items form a hash set that every task holds.  A scan
over the words of each document looks up its windows there and verifies the words
of a hit.  Documents can then be removed, or only the spans that were hit.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from catalog_enrich.llm.text_tasks import map_texts, quoted

#: A-Z count as lower case; words are runs of ASCII letters and digits and of all other characters above ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Text of benchmark items that a task holds at a time, as windows of some 300 MB; a larger benchmark takes several scans.
BLOCK_CHARS = 4_000_000

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
HITS = StructType([StructField("n_words", LongType()), StructField("spans", ArrayType(SPAN)),
                   StructField("items", ArrayType(StringType()))])


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def index_items(items: list[tuple[str, str | None]], window: int) -> dict[int, dict[bytes, set[str]]]:
    """Item ids of every window, by number of words.  An item of fewer words is one window; one without is none."""
    index: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = _words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            index[size][b" ".join(words[i:i + size])].add(item)
    return {size: dict(found) for size, found in index.items()}


def scan(text: str, index: dict[int, dict[bytes, set[str]]], known: dict[bytes, bool]) -> tuple[int, list, list]:
    """Number of words, merged spans of hit words (end exclusive) and ids of the items that were hit."""
    words = _words(text)
    # Only windows made of benchmark words alone can be hits.
    gaps = np.concatenate([[-1], np.flatnonzero(~np.fromiter(map(known.__contains__, words), bool, len(words))),
                           [len(words)]])
    items: set[str] = set()
    hits: list[tuple[int, int]] = []
    for size, windows in index.items():
        for gap in np.flatnonzero(np.diff(gaps) > size):
            for i in range(gaps[gap] + 1, gaps[gap + 1] - size + 1):
                if (found := windows.get(b" ".join(words[i:i + size]))) is not None:
                    items |= found
                    hits.append((i, i + size))
    spans: list[list[int]] = []
    for start, end in sorted(hits):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([int(start), int(end)])
    return len(words), [{"start": s, "end": e} for s, e in spans], sorted(items)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str):
    """The benchmark in blocks of bounded size."""
    block, chars = [], 0
    rows = benchmark.select(F.col(quoted(item_col)).cast("string"), F.col(quoted(text_col)).cast("string"))
    for item, text in rows.filter(rows[0].isNotNull() & rows[1].isNotNull()).toLocalIterator():
        block.append((item, text))
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = 10,
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark text in every document.

    Returns ``row`` (struct of the ``keep`` columns) and ``found``: ``n_words``,
    ``spans`` of hit words and the sorted ``items`` that were hit.  A null text has
    no words.  Items without id or text are left out; rows that repeat an id count
    as one item.  An empty benchmark hits nothing.
    """
    session = docs.sparkSession
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in keep]).alias("row"),
                       F.col(quoted(text_col)).alias("text"))
    passes = []
    for number, block in enumerate(_blocks(benchmark, item_col, item_text_col)):
        index = index_items(block, window)
        known = {word: True for windows in index.values() for key in windows for word in key.split(b" ")}
        shared = session.sparkContext.broadcast((index, known))

        def start(shared=shared):
            index, known = shared.value
            return lambda text: scan(text, index, known)

        passes.append(f"found_{number}")
        kept = ["row", "text", *passes[:-1]] if number else ["row", "text"]
        rows = map_texts(rows, "text", kept, HITS, start).select("row.*", F.col("found").alias(passes[-1]))
    if len(passes) == 1:
        return rows.select("row", F.col(passes[0]).alias("found"))
    every = F.flatten(F.array(*[f"{p}.spans" for p in passes]))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{p}.items" for p in passes]))))
    return rows.select("row", F.struct(F.col("found_0.n_words"), every.alias("spans"), items.alias("items"))
                       .alias("found"))


def hit_words(spans: str) -> F.Column:
    """Number of different words in a column of spans, which may overlap."""
    words = F.flatten(F.transform(F.col(spans), lambda s: F.sequence(s["start"], s["end"] - 1)))
    return F.when(F.size(F.col(spans)) == 0, 0).otherwise(F.size(F.array_distinct(words))).cast("long")


def remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of ``spans`` and what stands between them."""
    data, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    places = [m.span() for m in WORD.finditer(data.lower())]
    for start, end in spans:
        kept.append(data[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
