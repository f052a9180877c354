"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles; two documents are linked when the
Jaccard similarity of their sets reaches a threshold. Candidates come from a forest: a
tree places each set at the node named by one of its minwise values, so similar sets
mostly share nodes. Small nodes are compared exhaustively; larger ones branch on further
minwise values (one, and at times a second, per node) until they are small. Independent
trees are repeated: a pair at the threshold shares the first node of a tree with a chance
of 3/4, so it almost never shares none of sixteen. Sets with a node that has to branch,
such as texts around one very common passage, can part further down and get as many trees
again: at least 99.9 % of their pairs at the threshold meet, even where the passage is 85 %
of each text. Every link is confirmed on the full sets.

Groups of copies never turn into all their pairs. Equal sets are one vertex. Each set is
first linked to the most similar of its nodes' first members; nodes whose members are then
all connected are finished, and elsewhere only pairs from different components are
compared. Nodes still large at the last level are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.shingles import mix, shingle_set
from tradelens.llm.tables import clear_worker, own_stages, row_key, stage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TREES = 16
# Further trees for sets in nodes that have to branch.
MORE_TREES = 16
COORDINATES = 64
LEAF_SIZE = 256
LAST_LEVEL = 6
SKETCH_BITS = 1024
# Two sets at the threshold differ in an eighth of their sketch bits. By number of leading bits,
# five standard deviations more.
SKETCH_DISTANCES = {128: 35, SKETCH_BITS: 181}
# Bins that an empty bin of a sketch tries in turn.
PROBES = 24

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_BINS = np.arange(SKETCH_BITS, dtype=np.uint64)
_PROBED = (mix(_BINS + np.arange(1, PROBES + 1, dtype=np.uint64)[:, None] * np.uint64(SKETCH_BITS)) % np.uint64(SKETCH_BITS)).astype(np.int64)
_SKETCH_TYPE = "row_hash long, doc_id long, n_shingles long, set_id binary, coordinates array<int>, bits array<long>"


def _minwise(items: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(items), 4096):
        np.minimum(least, (_FACTORS[:, None] * items[None, at : at + 4096]).min(axis=1), out=least)
    return least


def _sketch_bits(items: np.ndarray) -> np.ndarray:
    """One bit for each of SKETCH_BITS bins of the sorted set ``items``.

    A bin stands for the smallest value that falls into it, an empty one for that of another bin:
    the first filled one it tries, or else the one it ranks first. All sets follow the same rules, so two sets share a bin's
    value with a chance of about their similarity, and its bit half the time otherwise."""
    place = (items >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    filled, source = place[first], np.arange(SKETCH_BITS)
    has = np.zeros(SKETCH_BITS, dtype=bool)
    has[filled] = True
    empty = np.flatnonzero(~has)
    for tried in _PROBED:
        other = tried[empty]
        hit = has[other]
        source[empty[hit]] = other[hit]
        empty = empty[~hit]
        if not len(empty):
            break
    if len(empty):
        source[empty] = filled[mix(_BINS[empty][:, None] * np.uint64(SKETCH_BITS) + _BINS[filled]).argmin(axis=1)]
    values = np.zeros(SKETCH_BITS, dtype=np.uint64)
    values[filled] = items[first]
    return np.packbits((mix(values[source] + _BINS) & np.uint64(1)).astype(np.uint8)).view(np.int64)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clear_worker()
        for batch in batches:
            counts, ids, coordinates, bits = [], [], [], []
            for text in batch.column("text"):
                items = shingle_set(text.as_py(), width)
                counts.append(len(items))
                if not len(items):
                    ids.append(None), coordinates.append(None), bits.append(None)
                    continue
                sums = np.array([items.sum(), mix(items ^ np.uint64(len(items))).sum()], dtype=np.uint64)
                least = mix(_minwise(items))
                ids.append(sums.tobytes())
                # Half of each value tells sets apart well enough to place them.
                coordinates.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
                bits.append(_sketch_bits(items))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_hash"), batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(coordinates, pa.list_(pa.int32())), pa.array(bits, pa.list_(pa.int64()))],
                ["row_hash", "doc_id", "n_shingles", "set_id", "coordinates", "bits"],
            )

    return run


def _items(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("v"), pa.array(sets, pa.list_(pa.int64()))], ["v", "items"])

    return run


def _distance(a: str, b: str, bits: int = SKETCH_BITS) -> Column:
    """In how many of their leading bits two sketches differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k])) for k in range(bits // 64)])


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes allow the similarity and the sketches are near enough."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    sizes = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent
    return reduce(Column.__and__, [_distance(a, b, bits) <= most for bits, most in SKETCH_DISTANCES.items()], sizes)


def _confirmed(likely: DataFrame, rows: DataFrame, vertices: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity. Only texts in a pair are read."""
    likely = stage(likely, "likely")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("v")).distinct()
    wanted = wanted.join(vertices.select("v", "row_hash"), "v")
    texts = rows.join(wanted, "row_hash").dropDuplicates(["row_hash"]).select("v", "text")
    sets = stage(texts.mapInArrow(_items(width), "v long, items array<long>"), "sets")
    common = F.size(F.array_intersect("items_a", "items_b"))
    return stage(
        likely.join(sets.toDF("a", "items_a"), "a")
        .join(sets.toDF("b", "items_b"), "b")
        .where(common * 100 >= (F.size("items_a") + F.size("items_b") - common) * percent)
        .select("a", "b"),
        "links",
    )


def _roots(points: DataFrame, trees: int, before: int = 0) -> DataFrame:
    """One row for each set and tree, at the node that the tree's minwise value names.
    The values of the ``before`` first trees are passed over."""
    placed = points.select("*", F.posexplode(F.slice("coordinates", before + 1, trees)).alias("tree", "value"))
    return placed.withColumn("node", F.xxhash64(F.col("tree") + before, "value")).drop("coordinates", "tree", "value")


def _nearest_centres(nodes: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """For each set the pair with the most similar of its nodes' first members."""
    centres = nodes.groupBy("node").agg(F.min("v").alias("first"), F.count("*").alias("size"))
    near = nodes.join(centres.where("size > 1"), "node").where("v <> first").select("v", "first").distinct()
    near = near.join(sketches, "v").join(sketches.toDF("first", "its"), "first").where(_may_link("me", "its", percent))
    best = near.groupBy("v").agg(F.min(F.struct(_distance("me", "its").alias("d"), "first")).alias("best"))
    return best.select(F.col("best.first").alias("a"), F.col("v").alias("b"))


def _unfinished(members: DataFrame) -> DataFrame:
    """Members of the nodes that hold more than one component, with the node's size."""
    mixed = members.groupBy("node").agg(F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high"))
    return stage(members.join(mixed.where("low <> high").select("node", "size"), "node"), "unfinished")


def _cross_pairs(leaves: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs from different components within each node, compared in blocks of
    about LEAF_SIZE members. Similar sets share many nodes; they are a pair only in the first
    of them, in the order of a hash."""
    of_set = leaves.groupBy("v").agg(F.collect_list(F.hash("node")).alias("nodes"))
    earlier = F.filter("nodes", lambda name: name < F.hash("node"))
    leaves = leaves.join(sketches, "v").join(of_set, "v").withColumn("earlier", earlier).drop("nodes")
    blocks = F.ceil(F.col("size") / LEAF_SIZE)
    own = F.pmod(F.xxhash64("v", "node"), blocks)
    spread = leaves.select(
        "node", "v", "me", "label", "earlier", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    )
    spread = spread.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    x, y = spread.where("own = low").alias("x"), spread.where("own = high").alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("node", "low", "high")]
    apart = (F.col("x.label") != F.col("y.label")) & ((F.col("x.low") != F.col("x.high")) | (F.col("x.v") < F.col("y.v")))
    first = ~F.arrays_overlap("x.earlier", "y.earlier")
    pairs = x.join(y, [*same, apart, _may_link("x.me", "y.me", percent), first])
    return pairs.select(F.least("x.v", "y.v").alias("a"), F.greatest("x.v", "y.v").alias("b"))


def _branch(members: DataFrame, points: DataFrame, level: int) -> DataFrame:
    """Children of the given nodes: each takes one more minwise value, and every third
    node also a second one."""
    one = F.pmod(F.xxhash64("node", F.lit(level)), F.lit(COORDINATES))
    two = F.pmod(one + 1 + F.pmod(F.xxhash64("node", F.lit(-level)), F.lit(COORDINATES - 1)), F.lit(COORDINATES))
    chosen = F.when(F.pmod("node", F.lit(3)) == 0, F.array(one, two)).otherwise(F.array(one))
    return (
        members.select("node", "v", "label", F.explode(chosen).alias("k"))
        .join(points.select("v", "coordinates"), "v")
        .select("v", "label", F.xxhash64("node", "k", F.col("coordinates")[F.col("k").cast("int")]).alias("node"))
    )


@own_stages
def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, trees: int = TREES
) -> DataFrame:
    """Group the rows of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    Returns for each row ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (the smallest doc_id among all rows that links connect it with, its own included),
    ``kept`` (whether that is its own doc_id), ``row_hash`` (a hash of id and text) and
    ``group_hash``, which tells groups apart even where ids are missing or repeated.

    Texts that are NULL, empty or only white space have an empty set and link with
    nothing. Equal texts are always linked; repeated rows each give a row. A row without
    doc_id takes part and has ``kept`` false unless no linked row has an id either.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("row_hash", row_key("doc_id", "text"))
    sketches = stage(rows.mapInArrow(_sketch(width), _SKETCH_TYPE), "sketches")
    one_row = F.first(F.struct("row_hash", "n_shingles", "coordinates", "bits")).alias("any")
    vertices = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), one_row)
    vertices = stage(
        vertices.select(
            F.monotonically_increasing_id().alias("v"), "set_id", "first_id", "any.row_hash", "any.coordinates",
            F.struct(F.col("any.n_shingles").alias("n"), "any.bits").alias("me"),
        ),
        "vertices",
    )
    texts = rows.select("row_hash", "text")
    sketched = vertices.select("v", "me")
    stars = _nearest_centres(_roots(vertices.select("v", "coordinates"), trees), sketched, percent)
    labels = connected_components(_confirmed(stars, texts, vertices, width, percent))
    points = vertices.join(labels.withColumnRenamed("vertex", "v"), "v", "left")
    points = stage(points.select("v", "set_id", "first_id", "coordinates", F.coalesce("label", "v").alias("label")), "points")

    placed = points.select("v", "label", "coordinates")
    members = _unfinished(_roots(placed, trees))
    crowded = members.where(F.col("size") > LEAF_SIZE).select("v").distinct()
    members = members.unionByName(_unfinished(_roots(placed.join(crowded, "v", "left_semi"), MORE_TREES, trees)))
    leaves = members.where(F.col("size") <= LEAF_SIZE)
    for level in range(1, LAST_LEVEL + 1):
        large = members.where(F.col("size") > LEAF_SIZE)
        if large.isEmpty():
            break
        members = _unfinished(_branch(large, points, level))
        leaves = leaves.unionByName(members if level == LAST_LEVEL else members.where(F.col("size") <= LEAF_SIZE))
    links = _confirmed(_cross_pairs(leaves, sketched, percent), texts, vertices, width, percent)
    label_of = points.select("v", "label")
    joined = links.join(label_of.toDF("a", "label_a"), "a").join(label_of.toDF("b", "label_b"), "b")
    merged = connected_components(joined.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))

    grouped = points.join(merged.toDF("label", "into"), "label", "left")
    grouped = grouped.select("set_id", "first_id", F.coalesce("into", "label").alias("label"))
    least = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"), F.min(F.xxhash64("set_id")).alias("group_hash"))
    component = grouped.join(least, "label").select("set_id", "component_id", "group_hash")
    found = sketches.select("row_hash", "doc_id", "n_shingles", "set_id").join(component, "set_id", "left")
    own = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"), "row_hash",
        F.coalesce("group_hash", "row_hash").alias("group_hash"),
    )


@own_stages
def _survivors(docs: DataFrame) -> DataFrame:
    kept = near_duplicates(docs).where("kept").groupBy("group_hash")
    return kept.agg(F.min("row_hash").alias("_row_hash")).select("_row_hash")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates, all columns unchanged.

    The row with the group's smallest doc_id stays (of several rows with that id, the one
    whose text hashes lowest). Rows with empty texts are no duplicates and stay, each
    distinct (doc_id, text) once.
    """
    hashed = docs.withColumn("_row_hash", F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    return hashed.join(_survivors(docs), "_row_hash", "left_semi").dropDuplicates(["_row_hash"]).drop("_row_hash")
