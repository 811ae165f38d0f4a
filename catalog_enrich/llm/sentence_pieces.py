"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over all pieces reads a text once.  At each position it
follows the links to all pieces that end there and keeps the best way to arrive:
by the sum of scores for unigram models.  For models trained by merging pairs, the
way that merging itself takes is the one whose neighbouring pieces all stay apart
when they are merged alone; so a piece may follow another only if they do, and the
ids equal those that merging gives.
"""

from __future__ import annotations

import re
from itertools import accumulate, chain, repeat
from math import inf
from operator import add, getitem
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from catalog_enrich.llm.memo import Memo
from catalog_enrich.llm.text_tasks import map_texts

SPACE = "▁"
#: How much worse than the worst piece an unknown character scores in a unigram model.
UNKNOWN_PENALTY = 10.0
#: Words whose ids a worker remembers.
MEMO_WORDS = 1 << 19
#: Places in words that a worker remembers for merging.
MEMO_PLACES = 1 << 17


class Model(NamedTuple):
    """What a model file says: pieces with scores by id, and how texts are prepared."""

    pieces: list[tuple[str, float]]
    normal: frozenset[int]
    bytes_: dict[int, int]
    unknown: int
    merges: bool
    dummy_prefix: bool
    trim_spaces: bool


def read_model(data: bytes) -> Model:
    """Read a serialised model.  Only models without character normalisation are supported."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto.FromString(data)
    kinds = {model.trainer_spec.UNIGRAM: False, model.trainer_spec.BPE: True}
    if model.trainer_spec.model_type not in kinds or model.normalizer_spec.precompiled_charsmap:
        raise ValueError("only unigram and pair-merging models without character normalisation are supported")
    kind = proto.ModelProto.SentencePiece
    return Model([(p.piece, p.score) for p in model.pieces],
                 frozenset(i for i, p in enumerate(model.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)),
                 {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kind.BYTE},
                 next(i for i, p in enumerate(model.pieces) if p.type == kind.UNKNOWN),
                 kinds[model.trainer_spec.model_type],
                 model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces)


class Step(NamedTuple):
    """The last piece on the way to a character, -1 for an unknown one, and its length."""

    piece: int
    size: int


class Place(dict):
    """Where merging stands after the beginning of a word, with the places that each next character leads to.

    ``piece`` is the last piece of the beginning, -1 for an unknown character, and ``size`` its length.
    ``lasts`` has the last pieces of the shorter beginnings that a longer piece may still follow, and of
    this one; all that comes later depends on them and on the automaton's ``node`` alone.
    """

    __slots__ = ("codec", "lasts", "node", "piece", "size")

    def __init__(self, codec: Codec, node: int, lasts: tuple[int, ...], size: int):
        self.codec, self.node, self.lasts, self.piece, self.size = codec, node, lasts, lasts[-1], size

    def __missing__(self, char: str) -> Place:
        after = self[char] = self.codec.next_place(self, char)
        return after


class Codec:
    """Encodes texts to ids and back."""

    def __init__(self, model: Model):
        self.model = model
        self.ids = {model.pieces[i][0]: i for i in sorted(model.normal, reverse=True)}
        self.ranks = {text: -model.pieces[i][1] for text, i in self.ids.items()}
        self.written = [piece.replace(SPACE, " ").encode() for piece, _ in model.pieces]
        for byte, number in model.bytes_.items():
            self.written[number] = bytes([byte])
        self.lowest = min((model.pieces[i][1] for i in model.normal), default=0.0) - UNKNOWN_PENALTY
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        alone = "" if any("\n" in piece for piece in self.ids) else r"\n"
        # No piece reaches over these borders, so words can be encoded one by one.
        self.words = re.compile(r"(?s:.+)" if inner else rf"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+|\n")
        self.memo = Memo(self._encode_word, MEMO_WORDS)
        self.apart = Memo(self._stay_apart)
        self._build()
        self._forget_places()

    def _build(self) -> None:
        """Trie of all pieces with failure links; ``ends`` lists the pieces that end at a node, longest first."""
        self.next: list[dict[str, int]] = [{}]
        self.piece: list[int] = [-1]
        self.depth: list[int] = [0]
        for text, number in self.ids.items():
            node = 0
            for char in text:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    self.piece.append(-1)
                    self.depth.append(self.depth[node] + 1)
                node = self.next[node][char]
            self.piece[node] = number
        self.fail: list[int] = [0] * len(self.next)
        self.begins: list[frozenset[int]] = [frozenset()] * len(self.next)
        self.ends: list[tuple[tuple[int, int], ...]] = [()] * len(self.next)
        todo = [0]
        for node in todo:
            for char, after in self.next[node].items():
                back = self.fail[node]
                while node and back and char not in self.next[back]:
                    back = self.fail[back]
                self.fail[after] = self.next[back].get(char, 0) if node else 0
                self.ends[after] = self.ends[self.fail[after]]
                self.begins[after] = self.begins[self.fail[after]]
                if self.next[after]:
                    self.begins[after] |= {self.depth[after]}
                if (number := self.piece[after]) >= 0:
                    text = self.model.pieces[number][0]
                    # Merging can only give pieces that it also gives when it starts from their characters.
                    if not self.model.merges or self._merged(text) == [text]:
                        self.ends[after] = ((number, len(text)), *self.ends[after])
                todo.append(after)

    def _merged(self, text: str) -> list[str]:
        """Merge the best pair of neighbours, the leftmost of equals, until none forms a piece."""
        parts = list(text)
        while len(parts) > 1:
            ranks = list(map(self.ranks.get, map(add, parts, parts[1:]), repeat(inf)))
            if (best := min(ranks)) == inf:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, pair: int) -> bool:
        left, right = (self.model.pieces[i][0] for i in divmod(pair, 1 << 32))
        return self._merged(left + right) == [left, right]

    def _forget_places(self) -> None:
        self.places: dict[tuple[int, tuple[int, ...], int], Place] = {}
        self.start = Place(self, 0, (-1,), 0)

    def next_place(self, place: Place, char: str) -> Place:
        """Follow the automaton by one character and take the longest piece that stays apart from the one before it."""
        node, lasts = place.node, place.lasts
        while node and char not in self.next[node]:
            node = self.fail[node]
        node = self.next[node].get(char, 0)
        piece, size = -1, 1
        for number, length in self.ends[node]:
            before = lasts[-length]
            if before < 0 or self.apart[before << 32 | number]:
                piece, size = number, length
                break
        while node and not self.next[node]:
            node = self.fail[node]
        # Only where a longer piece may still begin does the piece before it matter.
        kept = self.begins[node]
        lasts = (*[last if back in kept else -1 for back, last in
                   zip(range(self.depth[node], 0, -1), (*lasts, piece)[-1 - self.depth[node]:])], piece)
        key = node, lasts, size
        if key not in self.places:
            self.places[key] = Place(self, node, lasts, size)
        return self.places[key]

    def _merge_path(self, word: str) -> list[Place]:
        """What merging makes of each beginning."""
        if len(self.places) > MEMO_PLACES:
            self._forget_places()
        return list(accumulate(word, getitem, initial=self.start))

    def _score_path(self, word: str) -> list[Step]:
        """The same for the way with the best sum of scores."""
        scores = [0.0] + [float("-inf")] * len(word)
        last, size = [-1] * (len(word) + 1), [1] * (len(word) + 1)
        node = 0
        for end, char in enumerate(word, 1):
            while node and char not in self.next[node]:
                node = self.fail[node]
            node = self.next[node].get(char, 0)
            for number, length in self.ends[node]:
                if (score := scores[end - length] + self.model.pieces[number][1]) > scores[end]:
                    scores[end], last[end], size[end] = score, number, length
            # A character counts as unknown only if it is no piece itself.
            if char not in self.ids and (score := scores[end - 1] + self.lowest) > scores[end]:
                scores[end], last[end], size[end] = score, -1, 1
        return list(map(Step, last, size))

    def _encode_word(self, word: str) -> tuple[int, ...]:
        path = self._merge_path(word) if self.model.merges else self._score_path(word)
        found: list[int] = []
        end = len(word)
        while end:
            step = path[end]
            if step.piece >= 0:
                found.append(step.piece)
            elif self.model.bytes_:
                found += [self.model.bytes_[b] for b in reversed(word[end - 1].encode("utf-8", "replace"))]
            elif not found or found[-1] != self.model.unknown:
                found.append(self.model.unknown)
            end -= step.size
        return tuple(reversed(found))

    def encode(self, text: str) -> list[int]:
        if self.model.trim_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return []
        text = (SPACE if self.model.dummy_prefix else "") + text.replace(" ", SPACE)
        return list(chain.from_iterable(map(self.memo.__getitem__, self.words.findall(text))))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are not UTF-8 become replacement characters."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


ENCODED = StructType([StructField("ids", ArrayType(IntegerType())), StructField("n_ids", LongType()),
                      StructField("round_trip", BooleanType())])


def encode_texts(docs: DataFrame, model: bytes, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (struct of the ``keep`` columns) and ``found``: the ``ids`` of every text and their number.

    ``round_trip`` tells whether decoding them gives the text again.  Null and
    empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Codec(read_model(model)))

    def start():
        codec = shared.value  # a worker's tasks share it, with all it remembers

        def encode(text: str) -> tuple[list[int], int, bool]:
            ids = codec.encode(text)
            return ids, len(ids), codec.decode(ids) == text

        return encode

    return map_texts(docs, text_col, keep, ENCODED, start)


def decode_texts(rows: DataFrame, model: bytes, keep: list[str], ids_col: str = "ids") -> DataFrame:
    """``row`` (struct of the ``keep`` columns) and ``found.text``; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(Codec(read_model(model)))

    def start():
        codec = shared.value
        return lambda ids: (codec.decode([int(i) for i in ids.split()]),)

    texts = rows.withColumn(ids_col, F.array_join(F.col(ids_col).cast("array<string>"), " "))
    return map_texts(texts, ids_col, keep, StructType([StructField("text", StringType())]), start)
