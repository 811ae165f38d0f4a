"""Word-piece token counts in linear time.

A word is split greedily into the longest pieces of a vocabulary.  Instead of
building pieces, an automaton walks the word once: its states are the nodes of a
trie of all pieces; where the trie ends, a failure link leads to the node of the
rest, and the number of pieces that are complete by then is stored with the link.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from catalog_enrich.llm.memo import Memo
from catalog_enrich.llm.text_tasks import map_texts

#: Words are split at white space, and each punctuation mark is a word.
WORD = regex.compile(r"[\p{P}$+<=>^`|~]|[^\s\p{P}$+<=>^`|~]+")
COUNTS = StructType([StructField("n_words", LongType()), StructField("n_tokens", LongType()),
                     StructField("n_unknown", LongType())])


class LongestMatch:
    """Counts greedy longest-match pieces of a word.

    ``first`` are the pieces that can start a word, ``later`` those that go on.
    """

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        whole = {self._insert(0, piece) for piece in first if piece} | {self._insert(1, p) for p in later if p}
        self.link: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0, 1]
        while level:
            below = [(parent, char, node) for parent in level for char, node in self.next[parent].items()]
            for parent, char, node in below:
                if node in whole:
                    self.link[node], self.popped[node] = 1, 1
                    continue
                rest, popped = self.link[parent], self.popped[parent]
                while rest is not None and char not in self.next[rest]:
                    popped += self.popped[rest]
                    rest = self.link[rest]
                if rest is not None:
                    self.link[node], self.popped[node] = self.next[rest][char], popped
            level = [node for _, _, node in below]

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self.next[node]:
                self.next[node][char] = len(self.next)
                self.next.append({})
            node = self.next[node][char]
        return node

    def count(self, word: str) -> int:
        """Number of pieces; 0 when the word cannot be split into pieces."""
        node, pieces = 0, 0
        for char in word:
            while (after := self.next[node].get(char)) is None:
                pieces += self.popped[node]
                if (node := self.link[node]) is None:
                    return 0
            node = after
        while node != 1:
            pieces += self.popped[node]
            if (node := self.link[node]) is None:
                return 0
        return pieces


def read_vocabulary(model_file: str) -> tuple[list[str], list[str]]:
    """Pieces of a SentencePiece model file that start a word, without the mark, and those that go on."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.fspath(model_file))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    mark = "▁"
    return ([p[1:] for p in pieces if p[0] == mark and mark not in p[1:]], [p for p in pieces if mark not in p])


def count_tokens(docs: DataFrame, vocabulary: tuple[list[str], list[str]], keep: list[str],
                 text_col: str = "text") -> DataFrame:
    """``row`` (struct of the ``keep`` columns) and ``found``: ``n_words``, ``n_tokens`` and ``n_unknown`` words.

    A word that cannot be split into pieces counts as one token.  Null and empty
    texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        memo = Memo(LongestMatch(*shared.value).count)

        def count(text: str) -> tuple[int, int, int]:
            pieces = list(map(memo.__getitem__, WORD.findall(text)))
            unknown = pieces.count(0)
            return len(pieces), sum(pieces) + unknown, unknown

        return count

    return map_texts(docs, text_col, keep, COUNTS, start)
