"""Grouping spelling variants: words one edit apart, found by k-d trees over letter counts.

Replacing a letter changes two letter counts by one, inserting or deleting a letter one
count.  So words one edit apart have the same length or differ by one, and their count
vectors lie at most 2 apart.  For every length there is a k-d tree over the vectors of its
words.  Its upper part is cut from a sample and splits the words into cells, which go to
different tasks.  A word visits each cell whose box an edit can reach, in the tree of its
own length for replaced letters and in that of the next length for inserted ones.  Inside
a cell a deeper tree is searched the same way, and what is left is compared letter by letter.

A cell returns one row per word with the number of its near words and the best of them,
never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_enrich.llm.text_tasks import quoted
from catalog_enrich.session import shared_dir

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Counters of a vector: one for each of a-z, the rest shared by all other letters.
COUNTERS = 64
#: Words that the upper trees are cut from, at most.
SAMPLE_WORDS = 100_000
#: Words that a cell should hold.
CELL_WORDS = 2_000
#: Words in a leaf inside a cell.
LEAF_WORDS = 24
#: Letters that are compared at a time.
LETTERS_AT_ONCE = 1 << 22


def letter_codes(words: list[str], length: int) -> np.ndarray:
    """Code points of words of the same length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Count vectors of words given by their code points."""
    of = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % (COUNTERS - 26)).astype(np.int64)
    of += np.arange(len(codes))[:, None] * COUNTERS
    return np.bincount(of.ravel(), minlength=len(codes) * COUNTERS).reshape(len(codes), COUNTERS).astype(np.int32)


@dataclass
class Tree:
    """A k-d tree: inner nodes are split at ``counts[axis] <= cut``, leaves are numbered."""

    leaf: int = -1
    axis: int = 0
    cut: int = 0
    low: Tree | None = None
    high: Tree | None = None

    @classmethod
    def grow(cls, counts: np.ndarray, leaf_size: int) -> tuple[Tree, list[np.ndarray]]:
        """Split at the most even place until leaves are small; also the rows of each leaf.

        Equal vectors stay together.
        """
        leaves: list[np.ndarray] = []

        def split(rows: np.ndarray) -> Tree:
            part = counts[rows]
            if len(rows) > leaf_size:
                middle = np.sort(part, axis=0)[(len(rows) - 1) // 2]
                below = np.stack([(part <= middle - 1).sum(axis=0), (part <= middle).sum(axis=0)])
                lower, axis = np.unravel_index(np.argmin(np.abs(below - len(rows) / 2)), below.shape)
                if 0 < below[lower, axis] < len(rows):
                    cut = int(middle[axis]) - 1 + int(lower)
                    left = part[:, axis] <= cut
                    return cls(axis=int(axis), cut=cut, low=split(rows[left]), high=split(rows[~left]))
            leaves.append(rows)
            return cls(leaf=len(leaves) - 1)

        return split(np.arange(len(counts))), leaves

    def home(self, counts: np.ndarray) -> np.ndarray:
        """The leaf that each vector lies in."""
        out = np.empty(len(counts), dtype=np.int64)
        for leaf, rows in self.reach(counts, 0, 0):
            out[rows] = leaf
        return out

    def reach(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves and the rows whose vectors can get there.

        ``more`` and ``fewer`` (0 or 1) say whether one count may rise and another fall by one.
        """
        def visit(node: Tree, rows: np.ndarray, up: np.ndarray, down: np.ndarray):
            # up, down: the axis whose count was changed to get here, -1 for none yet, -2 for not allowed.
            if not len(rows):
                return
            if node.leaf >= 0:
                yield node.leaf, rows
                return
            value = counts[rows, node.axis] + (up == node.axis) - (down == node.axis)
            inside, across = value <= node.cut, value == node.cut + 1
            across &= (down == -1) & (up != node.axis)
            for child, stay, cross, changed in ((node.low, inside, across, "down"), (
                    node.high, ~inside, (value == node.cut) & (up == -1) & (down != node.axis), "up")):
                to = stay | cross
                crossed = cross[to]
                yield from visit(child, rows[to], np.where(crossed & (changed == "up"), node.axis, up[to]),
                                 np.where(crossed & (changed == "down"), node.axis, down[to]))

        every = np.arange(len(counts))
        yield from visit(self, every, np.full(len(every), more - 2), np.full(len(every), fewer - 2))


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows of code points are exactly one replaced or inserted letter apart."""
    length = shorter.shape[1]
    if longer.shape[1] == length:
        return (shorter != longer).sum(axis=1) == 1
    start = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate(shorter[:, ::-1] == longer[:, :0:-1], axis=1).sum(axis=1)
    return start + end >= length


def near_pairs(codes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``codes`` and of ``others`` (as long, or one letter longer) that are one edit apart."""
    tree, leaves = Tree.grow(letter_counts(others), LEAF_WORDS)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    same = codes.shape[1] == others.shape[1]
    for leaf, rows in tree.reach(letter_counts(codes), 1, int(same)):
        inside = leaves[leaf]
        step = max(1, LETTERS_AT_ONCE // (len(inside) * others.shape[1]))
        for at in range(0, len(rows), step):
            a, b = np.repeat(rows[at:at + step], len(inside)), np.tile(inside, len(rows[at:at + step]))
            near = one_edit(codes[a], others[b])
            found.append((a[near], b[near]))
    left, right = zip(*found, strict=True)
    return np.concatenate(left), np.concatenate(right)


def _best(names: np.ndarray, n: np.ndarray, of: np.ndarray, near: np.ndarray) -> pa.Table:
    """For every word with near words: their number, and the most frequent, the first in order of ties."""
    order = np.lexsort([names[near], -n[near], of])
    words, first, count = np.unique(of[order], return_index=True, return_counts=True)
    best = near[order][first]
    return pa.table({"word": pa.array(names[words], pa.string()), "n_near": count, "near_n": n[best],
                     "near": pa.array(names[best], pa.string())})


def _search_cell(cell: pa.Table) -> pa.Table:
    """Near words among the words of a cell and its visitors."""
    words, home = np.array(cell["word"].to_pylist(), dtype=object), cell["home"].to_numpy()
    n, length = cell["n"].to_numpy(), cell["length"][0].as_py()
    size = np.fromiter(map(len, words), np.int64, len(words))
    inside, tables = np.flatnonzero(home), []
    if len(inside):
        codes = letter_codes(words[inside], length)
        alike = np.flatnonzero(size == length)
        a, b = near_pairs(letter_codes(words[alike], length), codes)
        tables.append(_best(words, n, alike[a], inside[b]))
        shorter = np.flatnonzero(size == length - 1)
        if len(shorter):
            a, b = near_pairs(letter_codes(words[shorter], length - 1), codes)
            tables += [_best(words, n, shorter[a], inside[b]), _best(words, n, inside[b], shorter[a])]
    return pa.concat_tables(tables) if tables else _best(words, n, inside, inside)


def words_of(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every ``word`` of every text, a row each, with the ``keep`` columns in the struct ``row``.

    Words are runs of ASCII and Latin-1 letters; only A-Z are lower-cased.  Null texts have none.
    """
    text = F.translate(F.col(quoted(text_col)).cast("string"), UPPER, LOWER)
    return docs.select(*([F.struct(*[F.col(quoted(c)) for c in keep]).alias("row")] if keep else []),
                       F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for all words with a ``form``; every step doubles the way covered.

    A form is more frequent than its word, so there are no circles, and few steps.
    """
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = ahead.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        ahead = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return ahead


def group_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, times: float = 2) -> DataFrame:
    """Near words, form and root of every frequent word.

    ``words`` has a row per occurrence of a ``word``.  Words of fewer than ``least_letters`` code points
    or ``least_count`` occurrences are left out, null ones too.  Two words are near when exactly one
    inserted, deleted or replaced letter tells them apart.  A word's form is its most frequent near word
    (of ties the first in code-point order), if that has at least ``times`` (more than 1) as many
    occurrences.  Its root is the last word that forms lead to.

    Returns ``word``, ``form`` (null if none), ``root``, ``n``, ``n_near`` and ``form_n`` (null if none).
    Without frequent words the result is empty.
    """
    spark = words.sparkSession
    shared_dir(spark)
    counted = (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .filter((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)).checkpoint())
    total = counted.count()
    share = min(1.0, SAMPLE_WORDS / max(1, total))
    by_length: dict[int, list[str]] = {}
    for (word,) in counted.select("word").filter(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).collect():
        by_length.setdefault(len(word), []).append(word)
    trees = {length: Tree.grow(letter_counts(letter_codes(sample, length)), max(8, int(CELL_WORDS * share)))[0]
             for length, sample in by_length.items()}
    whole = Tree(leaf=0)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.array(batch.column(0).to_pylist(), dtype=object), batch.column(1).to_numpy()
            size = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(size):
                rows = np.flatnonzero(size == length)
                counts = letter_counts(letter_codes(words[rows], int(length)))
                own = trees.get(int(length), whole)
                home = own.home(counts)
                visits = [(length, leaf, to, home[to] == leaf) for leaf, to in own.reach(counts, 1, 1)]
                visits += [(length + 1, leaf, to, np.zeros(len(to), bool))
                           for leaf, to in trees.get(int(length) + 1, whole).reach(counts, 1, 0)]
                for target, leaf, to, at_home in visits:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(to), target)), pa.array(np.full(len(to), leaf)), pa.array(at_home),
                         pa.array(words[rows[to]], pa.string()), pa.array(n[rows[to]])],
                        ["length", "cell", "home", "word", "n"])

    cells = counted.mapInArrow(route, "length long, cell long, home boolean, word string, n long")
    near = (cells.groupBy("length", "cell").applyInArrow(_search_cell, "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")))
    is_form = F.col("best.near_n") >= times * F.col("n")
    found = counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, F.col("best.near_n")).alias("form_n")).checkpoint()
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")
