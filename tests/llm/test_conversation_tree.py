"""The tree of conversation beginnings against a version that lists every beginning."""

import hashlib
import random
from collections import defaultdict

from tradelens.llm.conversation_tree import prefix_tree, turn_lists

TURNS = "conv_id long, turns array<struct<role:string,text:string>>, depth string, path int, n_convs string"


def tree_by_hand(conversations):
    """Nodes of ``conversations`` (id, list of role and text), as the operator returns them."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].encode().split()) if node else 0
        leaves[node] = sum(leaves[n] for n in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[n] for n in children[node])
    rows = []
    for node, own in members.items():
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.append((min(own), len(node), parent, len(own), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def test_tree_matches_all_beginnings(spark):
    """Invented chat turns: few different ones, so that beginnings repeat; many copies of one."""
    rng = random.Random(2)
    told = [("user", "hello there"), ("user", "hello  there"), ("assistant", "yes"), ("", ""), ("user:", "x"), ("user", ":x"), ("user", "word " * 5000)]
    rows = [(c, rng.choices(told, k=rng.randint(0, 6))) for c in range(0, 60_000, 300)]
    rows += [(c, told[:3]) for c in range(100_000, 109_000, 7)] + [(-5, told[:1]), (-4097, told[:3]), (7, []), (300, told[:2])]
    long = rng.choices(told, k=90)  # long ones: copies, one that branches off late, and one that ends earlier
    rows += [(200_000, long), (200_001, long), (200_002, [*long[:9], *long[20:]]), (200_003, long[:5])]
    table = spark.createDataFrame([(c, t, "x", 1, "y") for c, t in rows], TURNS)
    assert sorted(map(tuple, prefix_tree(table.repartition(5)).collect()), key=str) == tree_by_hand(rows)


def test_odd_conversations(spark):
    table = spark.createDataFrame([(1, None, "", 0, ""), (None, [("user", "a")], "", 0, ""), (2, [(None, None)], "", 0, ""), (3, [("", "")], "", 0, "")], TURNS)
    assert sorted(map(tuple, prefix_tree(table).collect()), key=str) == tree_by_hand([(1, []), (2, [("", "")]), (3, [("", "")])])
    assert prefix_tree(table.limit(0)).count() == 0


def test_turns_are_put_in_order(spark):
    turns = [(1, 2, "b", "late"), (1, None, None, "first"), (1, 2, "a", None), (None, 1, "x", "x"), (2, 0, "a", "t"), (2, 0, "a", "t")]
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in turn_lists(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {1: [("", "first"), ("a", ""), ("b", "late")], 2: [("a", "t"), ("a", "t")]}
