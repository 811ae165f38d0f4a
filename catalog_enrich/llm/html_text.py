"""Main text of web pages by the distribution of text over line blocks.

A page is stripped of markup and becomes a list of lines, one per block element.
Lines of menus, adverts and other page furniture are left out.  The amount of text
is summed over a sliding window of lines; links carry no weight in it.  A stretch
of lines in which the sum surges is an article, up to where it dives to nothing on
either side.  All lines from the first such stretch to the last are kept, short
ones and links too.  Where a page marks its article, that is taken as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from catalog_enrich.llm.text_tasks import map_texts

#: Comments and elements whose content is not text, up to the end of the page if never closed.
_NO_TEXT = (r"<!--.*?(?:-->|\Z)"
            r"|<(script|style|noscript|template|iframe|object|svg|textarea|select|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)")
#: The same and tags.  A quote only counts at the start of an attribute's value.  A tag that never ends runs to the
#: end of the page, so that no character is read again from every ``<`` before it.
MARKUP = re.compile(
    _NO_TEXT + r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?:>|(\Z))"""
    r"|<[!?][^>]*+>", re.S | re.I)
#: Tags without regard to quotes, for the rest of a page with a quote that never ends.
PLAIN_MARKUP = re.compile(_NO_TEXT + r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S | re.I)
#: Elements that do not break a line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that never have content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav header footer aside form button menu dialog".split())
#: Whole names in class, id and role that mean page furniture.  ``has-sidebar`` or ``article-header`` are none.
FURNITURE_NAME = re.compile(
    r"(?:(?:site|main|top|bottom|left|right|primary|secondary)[-_])?"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|newsletter|subscribe|popup|"
    r"modal|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|comments?|disqus|related|share|"
    r"sharing|social|toolbar|pagination|complementary|contentinfo|search)"
    r"(?:[-_](?:left|right|top|bottom|list|area|section|box|block|container|banner|bar|notice|form|links|menu|thread|\d+))?",
    re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Lines that a window spans, and the text in it that marks a surge.
WINDOW_LINES = 3
SURGE_CHARS = 80


class Line(NamedTuple):
    text: str
    weight: int
    marked: bool


def _markup(html: str) -> Iterator[re.Match]:
    """All markup of a page, in order."""
    for tag in MARKUP.finditer(html):
        if tag[5] is not None:
            yield from PLAIN_MARKUP.finditer(html[:html.rfind(">") + 1], tag.start())
            return
        yield tag


def _is_furniture(attributes: str) -> bool:
    names = (name for value in NAMES.findall(attributes) for name in value.strip("\"'").split())
    return any(map(FURNITURE_NAME.fullmatch, names))


def page_lines(html: str) -> list[Line]:
    """Lines of a page without its furniture; ``marked`` ones are in an element that holds the article."""
    lines: list[Line] = []
    stack: list[tuple[str, bool, bool]] = []
    words: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(words)).split())
        off, marked = stack[-1][1:] if stack else (False, False)
        if text and not off:
            lines.append(Line(text, max(0, len(text) - linked), marked))
        words.clear()
        linked = 0

    def put(text: str) -> None:
        nonlocal linked
        words.append(text)
        near = [name for name, _, _ in stack[-3:]]
        # The page's title is text, also where it links to the page.
        if "a" in near and "h1" not in near:
            linked += len(text)

    for tag in _markup(html):
        put(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        elif name == "br":
            words.append(" ")
        if name in EMPTY:
            continue
        if tag[2]:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            # A stray end tag closes nothing; inline tags close no blocks.
            if place is not None and (name not in INLINE or all(s[0] in INLINE for s in stack[place:])):
                del stack[place:]
            continue
        if name in ("p", "li") and stack:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), None)
            if place is not None and stack[place][0] == name:
                del stack[place:]
        off, marked = stack[-1][1:] if stack else (False, False)
        off = (off or (name in FURNITURE and not (name == "header" and marked)) or bool(HIDDEN.search(tag[4]))
               or (name not in ("html", "body", "article", "main") and _is_furniture(tag[4])))
        stack.append((name, off, marked or name == "article" or "articlebody" in tag[4].lower()))
    put(html[at:])
    flush()
    return lines


def main_text(html: str) -> str:
    """The article's lines, joined by line breaks; empty if the page has none."""
    lines = page_lines(html)
    if any(line.marked for line in lines):
        return "\n".join(line.text for line in lines if line.marked)
    return "\n".join(line.text for line in article_lines(lines))


def article_lines(lines: list[Line]) -> list[Line]:
    """The lines from the first surge of text to the last, or all stretches with text if it never surges."""
    sums = [sum(line.weight for line in lines[i:i + WINDOW_LINES]) for i in range(len(lines))]
    dives = {i + k for i in range(len(lines) - WINDOW_LINES + 1) if not sums[i] for k in range(WINDOW_LINES)}
    stretches = [list(places) for dive, places in groupby(range(len(lines)), dives.__contains__) if not dive]
    surges = [places for places in stretches if max(sums[i] for i in places) >= SURGE_CHARS]
    if surges:
        return lines[surges[0][0]:surges[-1][-1] + 1]
    return [lines[i] for places in stretches if any(sums[i] for i in places) for i in places]


def extract_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """``row`` (struct of the ``keep`` columns) and ``found``: the main ``text`` of every page and its ``n_chars``.

    Null and empty pages, and pages of nothing but furniture, have an empty text.  Every row is read on its own, so
    repeated rows give repeated results, and an empty table gives an empty one.
    """
    def extract(html: str) -> tuple[str, int]:
        text = main_text(html)
        return text, len(text)

    result = StructType([StructField("text", StringType()), StructField("n_chars", LongType())])
    return map_texts(pages, html_col, keep, result, lambda: extract)
