"""The audit of filter orders against a version that runs the filters one after another."""

import random
import re
from collections import Counter
from itertools import permutations

from tradelens.llm.filter_audit import filter_audit, filter_orders


def fails(text, copied):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             bool(re.search(r"[#$%&*|]", text)), copied)
    return "".join(letter for letter, failed in zip("ABCDE", tests) if failed)


def audit_by_hand(docs, labels):
    """``docs``: id, text, language; ``labels``: id to quality and toxic."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    rows = [(lang or "", fails(text or "", i is not None and i > first[text or ""]), labels.get(i, (None, None))) for i, text, lang in docs]
    out = []
    for part in {r[0] for r in rows}:
        own = [r[1:] for r in rows if r[0] == part]
        found, by_filter = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for k, letter in enumerate(order):
                gone = [r for r in left if letter in r[0]]
                redundant = sum(letter in r[0] for r in own) - sum(letter in r[0] for r in left)
                left = [r for r in left if letter not in r[0]]
                by_filter[letter] += len(gone)
                found.append((part, order, k + 1, len(left), len(gone), redundant, sum(r[0] == letter for r in own),
                              sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone)))
        out += [(*r, by_filter[r[1][r[2] - 1]]) for r in found]
    return sorted(out)


def test_audit_matches_filters_run_in_turn(spark):
    """Invented texts around each limit, with copies, and odd rows."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choices(words[: rng.choice((40, 300))], k=rng.choice((5, 199, 200, 400)))) + rng.choice(("", " #", "A" * 9, "\n\t", " É" * 50)) for _ in range(60)]
    docs = [(k, rng.choice(texts), rng.choice(("en", "de", None))) for k in range(150)]
    docs += [(900, None, "en"), (901, "", ""), (902, " \n", "xx"), (None, texts[0], "en"), (5, docs[5][1], docs[5][2]), (903, "a " * 100_000, "en")]
    labels = {k: (rng.choice((0, 1, None)), rng.choice((0, 1, None))) for k in range(0, 150, 2)}
    table = spark.createDataFrame([(i, t, g, "x", 3) for i, t, g in docs], "doc_id long, text string, lang string, part string, n int")
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1), (4, 0, 0)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_audit(table, marks).collect())) == audit_by_hand(docs, labels)
    assert filter_audit(table.limit(0), marks).count() == 0
    assert {(r.good_lost, r.toxic_lost) for r in filter_audit(table, marks.limit(0)).collect()} == {(0, 0)}


def test_orders_of_two_filters(spark):
    cells = spark.createDataFrame([("p", "", 5, 2, 0), ("p", "X", 3, 1, 1), ("p", "XY", 4, 0, 2)], "part string, fails string, n long, good long, toxic long")
    found = {(r.filter_order, r.step): tuple(r)[3:] for r in filter_orders(cells, "XY").collect()}
    assert found == {
        ("XY", 1): (5, 7, 0, 3, 1, 3, 10), ("XY", 2): (5, 0, 4, 0, 0, 0, 4), ("YX", 1): (8, 4, 0, 0, 0, 2, 4), ("YX", 2): (5, 3, 4, 3, 1, 1, 10),
    }
