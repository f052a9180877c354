"""Exact top-k search by inner product with a Voronoi partition.

Rows and queries are grouped by the nearest of a set of pivots. Summaries of two groups
bound every inner product between them: with pivots p and c, queries at most s from p and
at most l long, and rows at most r from c, it is at most p.c + s|c| + l r. Each group of
queries first searches the cells with the best pivots, enough of them to hold k rows. The
lowest k-th score of its queries is the group's floor, and the group is sent on only to the
cells whose bound reaches it. Within those, a query takes only rows that reach its own floor.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import own_stages, stage
from tradelens.llm.vectors import best, clean_vectors, matrix, nearest, search_cells

MOST_PIVOTS = 2000
SCALE = 1024


def _place(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vec"))
            cells = nearest(points, pivots) if len(points) else np.empty(0, dtype=np.int64)
            far = np.linalg.norm(points - pivots[cells], axis=1) if len(points) else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype("i8")), pa.array(far)], [*batch.schema.names, "cell", "far"])

    return run


def _group_routes(pivots: np.ndarray, radius: np.ndarray, sizes: np.ndarray, k: int, first: bool):
    """The cells each group of queries must see: first those with the best pivots that hold
    more than ``k`` rows together, then the others whose bound reaches the group's floor."""
    lengths = np.linalg.norm(pivots, axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, far, longest, floors = (batch.column(c).to_numpy() for c in ("group", "far", "longest", "floor"))
            routes = []
            for group, spread, length, floor in zip(groups, far, longest, floors, strict=True):
                centre = pivots @ pivots[group]
                order = np.argsort(-centre, kind="stable")
                home = np.searchsorted(np.cumsum(sizes[order]), k + 1) + 1
                chosen = order[:home]
                if not first:
                    bound = centre + spread * lengths + length * radius
                    chosen = order[home:][(bound + 1e-9 * np.abs(bound) + 1e-3 >= floor)[order[home:]]]
                routes.append(chosen[sizes[chosen] > 0])
            yield pa.RecordBatch.from_arrays([batch.column("group"), pa.array(routes, pa.list_(pa.int64()))], ["group", "cells"])

    return run


@own_stages
def exact_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` highest integer inner products for each row of ``vectors`` (``vec_id``,
    ``embedding``; other columns are ignored) whose vec_id is divisible by ``every``.

    Components x count as floor(scale * x). Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``. A query never finds its own row but may find copies of it; ties go to the
    smaller vec_id. Vectors that are NULL, of another length or not finite take no part.
    With fewer candidates, fewer rows come back.
    """
    rows = clean_vectors(vectors)
    rows = stage(rows.withColumn("vec", F.transform("vec", lambda x: F.floor(x * scale).cast("double"))), "scaled")
    total = rows.count()
    wanted = min(MOST_PIVOTS, max(1, ceil(sqrt(total) / 4)))
    chosen = rows.select("vec").distinct().orderBy(F.xxhash64("vec")).limit(wanted).toArrow()
    pivots = matrix(chosen["vec"]) if total else np.zeros((1, 1))

    data = stage(rows.mapInArrow(_place(pivots), "row long, vec_id long, vec array<double>, cell long, far double"), "cells")
    radius, sizes = np.zeros(len(pivots)), np.zeros(len(pivots), dtype=np.int64)
    for r in data.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect():  # a row per pivot
        radius[r["cell"]], sizes[r["cell"]] = r["far"], r["n"]

    queries = data.where(F.col("vec_id") % every == 0).select(
        F.col("row").alias("query"), F.col("vec_id").alias("query_id"), "vec", F.col("cell").alias("group"), "far",
        F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x)).alias("length"), F.lit(float("-inf")).alias("floor"),
    )

    def routes(asked: DataFrame, first: bool) -> DataFrame:
        groups = asked.groupBy("group").agg(F.max("far").alias("far"), F.max("length").alias("longest"), F.min("floor").alias("floor"))
        cells = groups.mapInArrow(_group_routes(pivots, radius, sizes, k, first), "group long, cells array<long>")
        # At most MOST_PIVOTS groups with as many cells each: 32 MB.
        return stage(asked.join(F.broadcast(cells), "group").select("query", F.explode("cells").alias("cell")), "routes")

    found = stage(best(search_cells(routes(queries, True), queries, data, k), k), "found")
    floors = found.where(F.col("rank") == k).select("query", F.col("score").alias("reached"))
    asked = queries.join(floors, "query", "left").withColumn("floor", F.coalesce("reached", "floor")).drop("reached")
    both = found.drop("rank").unionByName(search_cells(routes(asked, False), asked, data, k))
    return best(both, k).join(queries.select("query", "query_id"), "query").select(
        "query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")
    )
