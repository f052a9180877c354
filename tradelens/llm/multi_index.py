"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, each quantised with its own codebook; the pair of centroids
names a cell. A query sorts both codebooks by nearness and walks the pairs in order of
summed nearness with a heap, until the cells it has seen hold a set share of all rows. That
share is the one that reaches the wanted recall on a sample.

The rows of one left centroid form a list, and a query asks each list for the cells it wants
there. It first searches the nearest cells; its k-th best score in them is a floor, and the
other cells return only rows that reach it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import own_stages, stage
from tradelens.llm.vectors import best, clean_vectors, in_blocks, matrix, nearest

TRAINING_ROWS = 10_000
SAMPLE_QUERIES = 200
CELL_ROWS = 1000
LEAST_CENTROIDS, MOST_CENTROIDS = 32, 256
RECALL = 0.95
NEAR_PART = 0.1
TURNS = 12
QUERY_BLOCK, DATA_BLOCK = 1000, 2000
SLICE = 50


def codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centroids by k-means, started from the first distinct points."""
    distinct, first = np.unique(points, axis=0, return_index=True)
    centres = points[np.sort(first)[:size]].copy()
    for _ in range(TURNS):
        own = nearest(points, centres)
        for c in range(len(centres)):
            if (own == c).any():
                centres[c] = points[own == c].mean(axis=0)
    return centres


def walk(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells by descending summed score until they hold ``wanted`` rows."""
    a, b = np.argsort(-left), np.argsort(-right)
    heap, queued, seen, cells = [(-left[a[0]] - right[b[0]], 0, 0)], {(0, 0)}, 0, []
    while heap and seen < wanted:
        _, i, j = heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if sizes[cell]:
            cells.append(cell)
            seen += sizes[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in queued:
                queued.add((x, y))
                heappush(heap, (-left[a[x]] - right[b[y]], x, y))
    return cells


def share_needed(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int, recall: float) -> float:
    """The share of rows that queries must see to find ``recall`` of their ``k`` neighbours,
    measured by brute force with the first points as queries. In a sample the ``k`` nearest
    lie further out than in the whole table, so the share is rather too large than too small."""
    half, asked = books[0].shape[1], points[:SAMPLE_QUERIES]
    k = min(k, len(points) - 1)
    if k < 1:
        return 1.0
    scores = asked @ points.T
    np.fill_diagonal(scores, -np.inf)
    found = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    left, right = nearest(points[:, :half], books[0]), nearest(points[:, half:], books[1])
    order = (asked[:, :half] @ books[0].T)[:, left] + (asked[:, half:] @ books[1].T)[:, right]
    shares = [(own >= own[rows].reshape(-1, 1)).mean(axis=1) for own, rows in zip(order, found, strict=True)]
    return float(np.quantile(np.concatenate(shares), recall))


def _place(books: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = books[0].shape[1]
        for batch in batches:
            points = matrix(batch.column("vec"))
            halves = (points[:, :half], points[:, half:])
            cells = [nearest(p, b) if len(points) else np.empty(0) for p, b in zip(halves, books, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c.astype("i8")) for c in cells)], [*batch.schema.names, "cell", "part"])

    return run


def _route(books: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, near: float, wanted: float):
    """The right centroids (``parts``) each query wants from each left one (``cell``), apart
    for the nearest cells and the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half, width = books[0].shape[1], len(books[1])
        for batch in batches:
            routes: dict[tuple[int, bool, int], list[int]] = {}
            for query, point in zip(batch.column("query").to_pylist(), matrix(batch.column("vec")), strict=True):
                seen = 0
                for cell in walk(books[0] @ point[:half], books[1] @ point[half:], sizes, wanted):
                    routes.setdefault((query, seen < near, cell // width), []).append(cell % width)
                    seen += sizes[cell]
            keys = [pa.array([key[i] for key in routes], t) for i, t in enumerate((pa.int64(), pa.bool_(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(list(routes.values()), pa.list_(pa.int64()))], ["query", "near", "cell", "parts"])

    return run


def _scores(queries: pa.Table, data: pa.Table) -> np.ndarray:
    """Inner products of each query with the rows of the parts it wants; -inf elsewhere."""
    points, vectors, part = matrix(queries["point"]), matrix(data["vec"]), data["part"].to_numpy()
    parts = queries["parts"].combine_chunks()
    asks = np.zeros((len(points), max(part.max(), parts.flatten().to_numpy().max()) + 1), dtype=bool)
    asks[np.repeat(np.arange(len(points)), parts.value_lengths().to_numpy()), parts.flatten().to_numpy()] = True
    scores = np.full((len(points), len(vectors)), -np.inf)
    for p in np.unique(part):
        who, rows = np.flatnonzero(asks[:, p]), np.flatnonzero(part == p)
        scores[np.ix_(who, rows)] = points[who] @ vectors[rows].T
    scores[queries["query"].to_numpy()[:, None] == data["row"].to_numpy()] = -np.inf
    return scores


def _solve(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best rows of each query that reach its floor. Candidates are chosen with some
    slack and then scored one by one, so that equal vectors have equal scores in every block."""

    def run(queries: pa.Table, data: pa.Table) -> pa.Table:
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))]
        if len(queries) and len(data):
            points, vectors, ids = matrix(queries["point"]), matrix(data["vec"]), data["vec_id"].to_numpy()
            scores, floor = _scores(queries, data), queries["floor"].to_numpy()
            slack = 1e-12 * np.linalg.norm(points, axis=1) * np.linalg.norm(vectors, axis=1).max()
            if len(ids) > k:
                floor = np.maximum(floor, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
            for start in range(0, len(points), SLICE):
                own = scores[start : start + SLICE]
                q, d = np.nonzero((own >= (floor - slack)[start : start + SLICE, None]) & (own > -np.inf))
                q += start
                exact = (points[q] * vectors[d]).sum(axis=1)
                order = np.lexsort((ids[d], -exact, q))
                q, d, exact = q[order], d[order], exact[order]
                first = np.arange(len(q)) - np.searchsorted(q, q) < k
                found.append((q[first], d[first], exact[first]))
        q, d, exact = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.table({"query": queries["query"].take(q), "vec_id": data["vec_id"].take(d), "row": data["row"].take(d), "score": exact})

    return run


@own_stages
def approximate_neighbours(vectors: DataFrame, every: int = 20, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``; other columns are ignored) with
    the largest inner product, for each row whose vec_id is divisible by ``every``.

    Codebooks are learned from at most TRAINING_ROWS rows, chosen by a hash, and so is the
    share of rows that reaches ``recall``; every row is indexed. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``. A query never finds its own row but may find copies of
    it; ties go to the smaller vec_id. Vectors that are NULL, zero, of another length or not
    finite take no part. With fewer candidates, fewer rows come back.
    """
    rows = clean_vectors(vectors).where(F.exists("vec", lambda x: x != 0))
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("row"), "row").limit(TRAINING_ROWS).select("vec").toArrow()
    points = matrix(sample["vec"]) if total else np.zeros((1, 2))
    half, size = max(1, points.shape[1] // 2), min(MOST_CENTROIDS, max(LEAST_CENTROIDS, ceil(sqrt(total / CELL_ROWS))))
    books = (codebook(points[:, :half], size), codebook(points[:, half:], size))

    data = stage(rows.mapInArrow(_place(books), "row long, vec_id long, vec array<double>, cell long, part long"), "indexed")
    sizes = np.zeros(len(books[0]) * len(books[1]), dtype=np.int64)  # at most MOST_CENTROIDS squared
    for r in data.groupBy("cell", "part").count().collect():
        sizes[r["cell"] * len(books[1]) + r["part"]] = r["count"]
    least = min(total, k + 1)  # the query's own row is no neighbour
    wanted = max(share_needed(points, books, k, recall) * total, least)
    near = max(NEAR_PART * wanted, least)

    queries = data.where(F.col("vec_id") % every == 0).select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), "vec")
    routes = queries.select("query", "vec").mapInArrow(_route(books, sizes, near, wanted), "query long, near boolean, cell long, parts array<long>")
    routes = stage(routes, "routes")

    def search(part: DataFrame, asked: DataFrame) -> DataFrame:
        return in_blocks(part.drop("near"), asked.select("query", "vec", "floor"), data, _solve(k), QUERY_BLOCK, DATA_BLOCK)

    lowest = F.lit(float("-inf"))
    found = stage(best(search(routes.where("near"), queries.withColumn("floor", lowest)), k), "found")
    floors = found.where(F.col("rank") == k).select("query", F.col("score").alias("floor"))
    asked = queries.join(floors, "query", "left").withColumn("floor", F.coalesce("floor", lowest))
    both = found.drop("rank").unionByName(search(routes.where(~F.col("near")), asked))
    return best(both, k).join(queries.select("query", "query_id"), "query").select("query_id", "rank", "vec_id", "score")
