"""Find personal data by expanding anchors.

An Aho-Corasick automaton finds the characters and words that every kind of personal data
contains: at-signs, plus signs, digits, web schemes and cues such as "account". Around an
anchor, a small deterministic parser finds the exact boundaries and checks the value. Each
parser reads a character a bounded number of times, so very long texts take linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "web", "account")
BASE_KINDS = KINDS[:4]
SCHEMES = ("http://", "https://", "ftp://", "mailto:")
CUES = ("account", "acct", "iban", "passport", "customer id", "user id", "ssn", "login")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WEB = re.compile(r"[^\s<>\"']+")
_ACCOUNT = re.compile(r"(?: ?(?:(?i:number|nr\.?|no\.)|[Nn]o|NO(?![0-9])))?[ ]?[:#=]?[ ]?(?=[A-Z-]*[0-9])([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")

Span = tuple[str, int, int, str]
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for sign in "@+0123456789":
        anchors.add_word(sign, (1, "0" if sign.isdigit() else sign))
    for kind, words in (("web", SCHEMES), ("account", CUES)):
        for word in words:
            anchors.add_word(word, (len(word), kind))
    anchors.make_automaton()
    return anchors


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[Span]:
    """All spans (kind, start, end, value) of a text by kind as in KINDS, then start."""
    found: list[Span] = []
    done = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            found.append((kind, start, end, text[start:end]))

    # Anchors count in any case. The dotted capital I is the one letter whose small form is longer.
    for last, (length, anchor) in anchors.iter(text.replace("\u0130", "i").lower()):
        at = last - length + 1
        if anchor == "0":
            if at >= done["card"] and (m := _CARD.match(text, at)):
                number = _digits(m[0]) if m.end() - at < 40 else ""
                add("card", at, m.end(), 13 <= len(number) <= 19 and luhn(number))
            new_number = at == 0 or not "0" <= text[at - 1] <= "9"
            if at >= done["ip"] and new_number and (m := _ADDRESS.match(text, at)):
                parts = [p.lstrip("0") for p in m[0].split(".")]
                add("ip", at, m.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                add("email", start, m.end())
        elif anchor == "+":
            if m := _PHONE.match(text, at):
                add("phone", at, m.end(), 9 <= len(_digits(m[0])) <= 15)
        elif anchor == "web":
            if at >= done["web"] and (m := _WEB.match(text, last + 1)):
                add("web", at, m.end())
        elif at >= done["account"] and (m := _ACCOUNT.match(text, last + 1)):
            add("account", m.start(1), m.end(1))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def _search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    anchors = _automaton()
    names = ("kind", "start", "end", "value")
    for texts in batches:
        yield pa.array([[dict(zip(names, s, strict=True)) for s in find_spans(text.as_py() or "", anchors)] for text in texts], _SPAN_TYPE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id`` and ``found``: an array of (kind, start, end, value) by kind as in KINDS,
    then start; places count code points, the end is exclusive. E-mail addresses, IP
    addresses with parts up to 255, card numbers with a right check digit and phone numbers
    of 9 to 15 digits are found wherever they stand, web addresses by their scheme and
    account numbers after a cue. NULL and empty texts have an empty array; repeated rows
    each give a row.
    """
    search = F.arrow_udf(_search, "array<struct<kind:string,start:int,end:int,value:string>>")
    return docs.select("doc_id", search(F.col("text").cast("string")).alias("found"))


def _joined(spans: str | Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in each document, with a checksum of the base
    kinds' spans for comparing runs."""
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined("found").alias("spans"))
