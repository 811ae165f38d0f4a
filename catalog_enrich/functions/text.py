"""Column expressions for text: trimming, literal matching and whole-word regexes.

All helpers return JVM-side ``Column`` expressions so they stay inside
whole-stage code generation.  Regexes follow Java syntax; ``(?u)`` makes case
folding Unicode-aware and word characters are spelled out explicitly so that
accented letters count as letters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word character: any Unicode letter, any Unicode number, or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
NOT_AFTER_WORD = rf"(?<!{WORD_CHAR})"
NOT_BEFORE_WORD = rf"(?!{WORD_CHAR})"

#: Leading or trailing Unicode white space (tabs, no-break spaces, line breaks...).
_OUTER_WS = r"(?U)^\s+|\s+$"


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; null stays null.

    ``F.trim`` only removes ASCII spaces, which leaves tabs and no-break spaces
    that supplier exports are full of.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_WS, "")


def java_quote(text: str) -> str:
    r"""Quote ``text`` as a literal inside a Java regex (``\Q...\E``)."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def literal_alternation(terms: Iterable[str], flexible_space: bool = False) -> str:
    """A regex alternation of literal terms.

    With ``flexible_space`` a space inside a term matches one or more white-space
    characters.
    """
    parts = []
    for term in terms:
        if flexible_space:
            pieces = [java_quote(p) for p in term.split(" ") if p != ""]
            parts.append(r"(?U:\s+)".join(pieces) if pieces else java_quote(term))
        else:
            parts.append(java_quote(term))
    return "(?:" + "|".join(parts) + ")"


def whole_word_regex(terms: Iterable[str], ignore_case: bool = True,
                     flexible_space: bool = False) -> str:
    """Regex matching any of ``terms`` not preceded or followed by a word character."""
    flags = "(?iu)" if ignore_case else ""
    return flags + NOT_AFTER_WORD + literal_alternation(terms, flexible_space) + NOT_BEFORE_WORD


def whole_word_match(col: Column, terms: list[str], ignore_case: bool = True,
                     flexible_space: bool = False) -> Column:
    """True when any term occurs in ``col`` as a whole word (null for null input).

    A plain substring test on the lower-cased text runs first and the regex only
    when some term can occur at all; most rows fail the cheap test, which keeps
    long rule chains fast.
    """
    low = F.lower(col) if ignore_case else col
    checks = []
    for term in terms:
        t = term.lower() if ignore_case else term
        pieces = [p for p in t.split(" ") if p] if flexible_space else [t]
        if not pieces:
            pieces = [t]
        cond = None
        for p in pieces:
            c = F.contains(low, F.lit(p))
            cond = c if cond is None else cond & c
        checks.append(cond)
    maybe = checks[0]
    for c in checks[1:]:
        maybe = maybe | c
    return maybe & col.rlike(whole_word_regex(terms, ignore_case, flexible_space))


def contains_ci(col: Column, needle: Column | str) -> Column:
    """Literal, case-insensitive containment (no regex semantics); null-safe false."""
    n = F.lit(needle) if isinstance(needle, str) else needle
    return F.coalesce(F.contains(F.lower(col), F.lower(n)), F.lit(False))


def contains_ci_whole_word(col: Column, needle: str) -> Column:
    """Case-insensitive literal occurrence bounded by non-word characters or the ends.

    The needle may start or end with a non-word character, so the boundary test
    is on the neighbouring characters, not on the needle's own edges.
    """
    pattern = "(?iu)" + NOT_AFTER_WORD + java_quote(needle) + NOT_BEFORE_WORD
    return F.coalesce(col.rlike(pattern), F.lit(False))


def slug(col: Column) -> Column:
    """Folder-safe category slug: lower case, each space replaced by ``_``."""
    return F.replace(F.lower(col), F.lit(" "), F.lit("_"))


def slug_text(name: str) -> str:
    """:func:`slug` of a known name, computed on the driver."""
    return name.lower().replace(" ", "_")
