"""The tree of conversation beginnings: which conversations start alike, and for how long.

A node is a sequence of turns that some conversation starts with. The tree is peeled from its
deepest level: the nodes of a level are grouped and finished, their last turn is stripped, and what
is left meets the conversations that end one level higher. Every level's counts are sums over the
level below, so each node is found and aggregated at once.

The end of a conversation that no other one shares is a chain of nodes with the same members. It
needs no grouping and is stripped in one go, so the loop has as many turns as the longest beginning
that different conversations share, however long a single conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.mixing import word_count
from tradelens.llm.tables import own_stages, stage

# Ids listed together in one row; ids of a node further apart go to other rows.
ID_BLOCK = 4096
# Levels read together as separate tables before they are written as one.
OPEN_LEVELS = 32
NODE_COLUMNS = ("path", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with
    its ``turns`` in order as structs of role and text.

    NULL turn numbers come first; turns with equal numbers are ordered by role, then text. NULL
    roles and texts become empty. Turns without a conversation are left out."""
    told = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    lists = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *told))).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids joined by commas; the lists of a node follow each other."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.string()), pa.array([digest.hexdigest()], pa.string())], ["node", "ends_sha256"])

    for batch in batches:
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if name == node:
                digest.update(f",{ids}".encode())
                continue
            if digest:
                yield row()
            node, digest = name, hashlib.sha256(ids.encode())
    if digest:
        yield row()


def _ended(paths: DataFrame) -> DataFrame:
    """The distinct conversations of ``paths`` (``conv_id``, ``path``) with how many share each
    and a digest of their ids. The ids of one conversation with very many copies pass through
    the digest in blocks and are never held together."""
    named = paths.withColumn("node", F.sha2(F.array_join(F.transform("path", lambda t: t["turn"]), ","), 256))
    ids = F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")))
    blocks = named.groupBy("node", F.expr(f"conv_id div {ID_BLOCK}").alias("block")).agg(
        ids.alias("ids"), F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    blocks = stage(blocks, "blocks")
    in_turn = blocks.select("node", "block", "ids").repartition("node").sortWithinPartitions("node", "block")
    digests = in_turn.select("node", "ids").mapInArrow(_digests, "node string, ends_sha256 string")
    groups = blocks.groupBy("node").agg(F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return groups.join(digests, "node").withColumn("length", F.size("path"))


def _own_beginnings(ended: DataFrame) -> DataFrame:
    """Every beginning that only one conversation of ``ended`` has: its ``node``, ``depth``, the
    words from there to the end (``words_left``), and the least such depth of the node (``top``)."""
    turns = ended.select("node", F.posexplode("path").alias("place", "turn")).select(
        "node", (F.col("place") + 1).alias("depth"), F.xxhash64("place", "turn.turn").alias("hash"), "turn.words"
    )
    until = Window.partitionBy("node").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = Window.partitionBy("node").orderBy("depth").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turns = turns.select("node", "depth", F.bit_xor("hash").over(until).alias("beginning"), F.sum("words").over(since).alias("words_left"))
    # Two beginnings with one hash only put off the stripping of their ends.
    alone = turns.groupBy("depth", "beginning").agg(F.count("*").alias("n"), F.min("node").alias("node"), F.min("words_left").alias("words_left"))
    alone = stage(alone.where("n = 1").select("node", "depth", "words_left"), "alone")
    return alone.join(stage(alone.groupBy("node").agg(F.min("depth").alias("top")), "tops"), "node")


def _long(value: int | Column) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast("long")


@own_stages
def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The nodes of the tree over ``conversations`` (``conv_id`` and ``turns``, an array of structs
    of role and text; see ``turn_lists``). Other columns are ignored.

    A conversation is a member of each node it starts with; the root (depth 0) is empty and holds
    all of them. Returns for each node ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children below it, itself included), ``saved_tokens`` (words that need not be
    repeated if every node below and including this one is stored once) and ``ends_sha256`` (of the
    ids of the conversations that end here, ascending, joined by commas).

    A NULL ``turns`` counts as no turns, and NULL roles and texts as empty. Rows without a
    ``conv_id`` are left out; rows that repeat one are members of their own. No conversations
    give no nodes, not even the root."""
    told = lambda t, name: F.coalesce(t[name].cast("string"), F.lit(""))
    turn = lambda t: F.struct(
        F.sha2(F.concat(F.length(told(t, "role")).cast("string"), F.lit(":"), told(t, "role"), told(t, "text")), 256).alias("turn"),
        word_count(told(t, "text")).alias("words"),
    )
    none = F.array().cast("array<struct<turn:string,words:bigint>>")
    path = F.coalesce(F.transform("turns", turn), none).alias("path")
    no_ids = F.sha2(F.lit(""), 256)
    ended = stage(_ended(conversations.where("conv_id IS NOT NULL").select(_long(F.col("conv_id")).alias("conv_id"), path)), "ended")

    own = stage(_own_beginnings(ended), "own")
    last = F.col("depth") == F.col("length")
    chains = own.where("depth > top").join(ended.drop("path"), "node").select(
        "conv_id", _long(F.col("depth")).alias("depth"), F.col("conv_id").alias("parent_conv_id"), "n_convs", _long(~last).alias("n_children"),
        _long(1).alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words_left")).alias("saved_tokens"), F.when(last, F.col("ends_sha256")).otherwise(no_ids).alias("ends_sha256"),
    )
    # A conversation enters where its own chain begins or, without one, at its end.
    tops = own.where("depth = top").select("node", "top", "words_left")
    entry, chained = F.coalesce("top", "length"), F.coalesce(F.col("top") < F.col("length"), F.lit(False))
    words_below = F.when(chained, F.col("words_left") - F.try_element_at("path", F.col("top"))["words"]).otherwise(0)
    entering = ended.join(tops, "node", "left").select(
        F.slice("path", F.lit(1), entry).alias("path"), "conv_id", "n_convs", _long(chained).alias("n_children"), _long(chained).alias("n_leaves"),
        ((F.col("n_convs") - 1) * words_below).alias("saved_tokens"), F.when(~chained, F.col("ends_sha256")).alias("ends_sha256"), entry.alias("depth"),
    )
    entering = stage(entering, "entering")

    below = entering.limit(0).select(*NODE_COLUMNS, "depth")
    levels = [below]
    for depth in range(entering.agg(F.coalesce(F.max("depth"), F.lit(-1))).first()[0], -1, -1):
        stripped = below.select(
            F.slice("path", 1, depth).alias("path"), "conv_id", "n_convs", _long(1).alias("n_children"), "n_leaves", "saved_tokens",
            F.lit(None).cast("string").alias("ends_sha256"),
        )
        grouped = entering.where(F.col("depth") == depth).select(*NODE_COLUMNS).unionByName(stripped).groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in NODE_COLUMNS[2:6]], F.max("ends_sha256").alias("ends_sha256")
        )
        last_words = F.coalesce(F.try_element_at("path", F.lit(-1))["words"], F.lit(0))
        level = grouped.withColumns({
            "n_leaves": F.greatest("n_leaves", F.lit(1)),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * last_words,
            "depth": F.lit(depth),
        })
        below = stage(level.select(*NODE_COLUMNS, "depth"), "level")
        levels.append(below)
        if len(levels) > OPEN_LEVELS:
            levels = [stage(reduce(DataFrame.unionByName, levels), "levels")]
    nodes = reduce(DataFrame.unionByName, levels)

    parents = stage(nodes.where("n_children > 0").select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parents")
    parent = F.when(F.col("depth") > 0, F.slice("path", F.lit(1), F.greatest(F.col("depth") - 1, F.lit(0))))
    placed = nodes.withColumn("parent", parent).join(parents, "parent", "left")
    ends = F.coalesce("ends_sha256", no_ids).alias("ends_sha256")
    return placed.select("conv_id", _long(F.col("depth")).alias("depth"), *RESULT[2:-1], ends).unionByName(chains.select(*RESULT))
