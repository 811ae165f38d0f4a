"""Lookups in vocabularies of any size from inside column expressions.

A chain of conditions or a literal map is searched entry by entry for every row.  Here
the entries are dealt into buckets by a hash of their key, and the buckets are a literal
array, so that a row reads one bucket, without a join or a shuffle.  The array travels
with each task, which suits vocabularies that people maintain, not tables that grow with
the data.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalog_enrich.functions.text import WORD_CHAR, whole_word_regex


def literal(value: object, ddl: str) -> Column:
    """A constant of lists and dictionaries.  Spark evaluates it once, when it plans the query."""
    return F.from_json(F.lit(json.dumps({"value": value})), f"value {ddl}")["value"]


class HashedLookup:
    """Entries found by their key.

    ``fields`` declares the fields of an entry besides ``key`` (``"name string, place int"``).
    """

    def __init__(self, entries: Iterable[tuple[str, dict]], fields: str):
        entries = list(entries)
        self.size = 1 << len(entries).bit_length()
        buckets: list[list[dict]] = [[] for _ in range(self.size)]
        for key, entry in entries:
            buckets[zlib.crc32(key.encode()) % self.size].append({"key": key, **entry})
        self.buckets = literal(buckets, f"array<array<struct<key string, {fields}>>>")

    def all(self, keys: Column) -> Column:
        """The entries with any of these keys, in the order given; null for a null array."""
        def of_one(key: Column) -> Column:
            bucket = F.get(self.buckets, (F.crc32(key.cast("binary")) % self.size).cast("int"))
            return F.coalesce(F.filter(bucket, lambda entry: entry["key"] == key), F.array())

        return F.flatten(F.transform(keys, of_one))

    def first(self, key: Column) -> Column:
        """The first entry with this key, or null."""
        return F.get(self.all(F.array(key)), F.lit(0))


def _words(text: str) -> list[str]:
    """Maximal runs of word characters, as :data:`WORD_CHAR` has them."""
    marked = "".join(c if c == "_" or unicodedata.category(c)[0] in "LN" else " " for c in text)
    return re.findall(r"[^ ]+", marked)


class TermIndex:
    """Finds the terms of a vocabulary that occur in a text as whole words, ignoring case.

    A term can only occur where each of its words is a word of the text.  So it is filed
    under one of them, the one that the fewest terms have, and a text looks up its own words.
    The terms found that way, few at any size of the vocabulary, are then searched for.
    """

    def __init__(self, terms: Iterable[tuple[str, dict]], fields: str):
        terms = [(term.lower(), term, entry) for term, entry in terms]
        common = Counter(word for low, _, _ in terms for word in set(_words(low)))
        # A term without a word character is looked for in every text.
        filed = [(min(_words(low), key=common.__getitem__, default=""),
                  {"low": low, "pattern": whole_word_regex([term]), **entry}) for low, term, entry in terms]
        self.everywhere = any(word == "" for word, _ in filed)
        self.lookup = HashedLookup(filed, f"low string, pattern string, {fields}")

    def found(self, text: Column, wanted=lambda entry: F.lit(True)) -> Column:
        """Entries of the ``wanted`` terms in the text, in no particular order; null for a null text."""
        low = F.lower(text)
        words = F.regexp_extract_all(low, F.lit(f"{WORD_CHAR}+"), F.lit(0))
        if self.everywhere:
            words = F.array_append(words, "")
        return F.filter(self.lookup.all(F.array_distinct(words)),
                        lambda entry: wanted(entry) & F.contains(low, entry["low"]) & F.rlike(text, entry["pattern"]))
