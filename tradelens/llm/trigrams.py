"""Boolean trigram queries that every match of a regular expression must satisfy.

A query is a list of clauses that must all hold; a clause is a list of alternatives, each
a set of trigrams that must all occur in the lower-cased text. An expression without
mandatory trigrams gives no clause, so every text is a candidate.
"""

from __future__ import annotations

import re
from itertools import product

MOST_STRINGS = 64


def _strings(part: tuple) -> set[str] | None:
    """All lower-case strings that a part of an expression can match, if they are few."""
    kind, value = str(part[0]), part[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "SUBPATTERN":
        return _joined(value[3])
    if kind == "BRANCH":
        options = [_joined(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if kind == "MAX_REPEAT" and value[1] <= 2:
        once = _joined(value[2])
        if once is not None:
            return {"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)}
    return None


def _joined(parts) -> set[str] | None:
    found = {""}
    for part in parts:
        options = _strings(part)
        if options is None or len(found) * len(options) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def _clause(strings: set[str]) -> list[frozenset[str]] | None:
    alternatives = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    weakest = [a for a in alternatives if not any(b < a for b in alternatives)]
    return None if frozenset() in weakest else sorted(weakest, key=sorted)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    clauses, run = [], {""}
    parts = list(re._parser.parse(pattern))
    while len(parts) == 1 and str(parts[0][0]) == "SUBPATTERN":
        parts = list(parts[0][1][3])
    for part in [*parts, None]:
        options = _strings(part) if part else None
        if options is not None and len(run) * len(options) <= MOST_STRINGS:
            run = {a + b for a in run for b in options}
            continue
        clauses.append(_clause(run))
        run = options if options is not None and len(options) <= MOST_STRINGS else {""}
    return [c for c in clauses if c]
