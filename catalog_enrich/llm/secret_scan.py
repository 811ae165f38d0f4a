"""Secrets in texts: keys, tokens and passwords.

All rules are compiled into one automaton that reads each text once.  Most texts
hold no secret and need nothing more; in the others the rules' own expressions
find the exact spans.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from catalog_enrich.llm.automaton import compile_rules, scanner
from catalog_enrich.llm.text_tasks import map_texts


class Rule(NamedTuple):
    """``pattern`` finds candidates, leftmost first; those whose group ``part`` has ``least`` characters count.

    ``sign`` is what the automaton looks for: it occurs in every text with such a
    candidate, and leaves out long repeats, which would multiply the states.
    """

    kind: str
    pattern: str
    part: int
    least: int
    sign: str


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: The formats are those that the issuers of the credentials document.
RULES = (
    Rule("assign", _ASSIGNED + "([A-Za-z0-9+/_.=-]+)", 1, 6, _ASSIGNED + "[A-Za-z0-9+/_.=-]"),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20, "AKIA[A-Z0-9]"),
    Rule("hex", "[0-9a-f]+", 0, 24, "[0-9a-f]{24}"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]+", 0, 40, "gh[pousr]_[A-Za-z0-9]"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", 0, 15, "xox[abprs]-[A-Za-z0-9-]"),
    Rule("cloud", "AIza[A-Za-z0-9_-]+", 0, 39, "AIza[A-Za-z0-9_-]"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30, r"eyJ[A-Za-z0-9_-]+\.eyJ"),
)

SECRET = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                     StructField("end", LongType())])


def spans(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """Spans of all secrets in code points, end exclusive, by start and then in the order of the rules."""
    found = [(m.start(), i, m.end()) for i, rule in enumerate(rules)
             for m in re.finditer(rule.pattern, text, re.ASCII) if len(m[rule.part]) >= rule.least]
    return [{"kind": rules[i].kind, "start": start, "end": end} for start, i, end in sorted(found)]


def find_secrets(docs: DataFrame, keep: list[str], text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``row`` (struct of the ``keep`` columns) and ``found.secrets``: kind, start and end of every secret.

    Null and empty texts hold none.
    """
    table = compile_rules([rule.sign.encode("ascii") for rule in rules])

    def start():
        occurs = scanner(table)
        return lambda text: (spans(text, rules) if occurs(text.encode("utf-8", "surrogatepass")) else [],)

    return map_texts(docs, text_col, keep, StructType([StructField("secrets", ArrayType(SECRET))]), start)
