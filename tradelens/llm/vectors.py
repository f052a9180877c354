"""Pieces shared by the vector searches: clean vectors, and top-k search within cells.

Searches give every data row a cell and send every query to the cells it must see. The
pairs of a cell are then scored in blocks of bounded size, so neither a cell that holds a
large part of the rows (copies of one vector, say) nor one that all queries visit ends up
in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.tables import stage

DATA_BLOCK = 500
QUERY_BLOCK = 250


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` (``vec_id``, ``embedding``) that can be searched, as ``row`` (a
    number of its own for each row), ``vec_id`` and ``vec`` (doubles).

    Vectors that are NULL, empty or hold NULL or non-finite components are left out, and so
    are those whose length isn't the most common one.
    """
    vec = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), vec.alias("vec"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stage(rows.where((F.size("vec") > 0) & finite), "vectors")
    usual = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vec") == (usual["n"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the centre nearest to each point."""
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _solve(k: int):
    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(data):
            ids, rows = data["vec_id"].to_numpy(), data["row"].to_numpy()
            by_id = np.argsort(ids, kind="stable")  # so that ties go to smaller ids
            scores = matrix(queries["point"]) @ matrix(data["vec"])[by_id].T
            for query, floor, own in zip(queries["query"].to_numpy(), queries["floor"].to_numpy(), scores, strict=True):
                own[(rows[by_id] == query) | (own < floor)] = -np.inf
                order = np.argsort(-own, kind="stable")[:k]
                order = order[own[order] > -np.inf]
                found.append((np.full(len(order), query), ids[by_id][order], rows[by_id][order], own[order]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0)] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c.astype("f8" if t == pa.float64() else "i8"), t) for c, t in zip(columns, types, strict=True)],
                        ["query", "vec_id", "row", "score"])

    return run


def in_blocks(routes: DataFrame, queries: DataFrame, data: DataFrame, solve: Callable[[pa.Table, pa.Table], pa.Table],
              query_block: int = QUERY_BLOCK, data_block: int = DATA_BLOCK) -> DataFrame:
    """Run ``solve(queries, rows)`` on each block of the queries and rows of a cell.

    ``routes`` has ``query`` and ``cell``, ``queries`` has ``query`` and ``vec`` (``point`` in
    the blocks), ``data`` has ``row``, ``vec_id``, ``vec`` and ``cell``; further columns go
    along. ``solve`` returns ``query``, ``vec_id``, ``row`` and ``score``.
    """
    blocks = data.groupBy("cell").agg(F.ceil(F.count("*") / data_block).alias("data_blocks")).join(
        routes.groupBy("cell").agg(F.ceil(F.count("*") / query_block).alias("query_blocks")), "cell"
    )
    blocks = stage(blocks, "blocks")

    def upto(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    held = data.join(blocks, "cell").select(F.pmod(F.xxhash64("row"), "data_blocks").alias("d"), upto("query_blocks").alias("q"), *data.columns)
    asked = routes.join(blocks, "cell").select(F.pmod(F.xxhash64("query"), "query_blocks").alias("q"), upto("data_blocks").alias("d"), *routes.columns)
    asked = asked.join(queries.withColumnRenamed("vec", "point"), "query")
    return asked.groupBy("cell", "d", "q").cogroup(held.groupBy("cell", "d", "q")).applyInArrow(
        solve, "query long, vec_id long, row long, score double"
    )


def search_cells(routes: DataFrame, queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query within each block it visits (see
    ``in_blocks``), without those below the query's ``floor``."""
    return in_blocks(routes, queries.select("query", "vec", "floor"), data.select("cell", "row", "vec_id", "vec"), _solve(k))


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their ``rank``; ties go to smaller vec_id."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last(), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
