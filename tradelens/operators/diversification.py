"""Products that a country could start to export, by what it exports already.

Two products are close when many countries are strong exporters of both. Closeness is a
product of matrices (exporters by products), computed in blocks of products: a task holds
two blocks, whose size depends on neither the trade records nor the number of products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_PRODUCTS = 1000
STRONG = 1 - 1e-9  # a share as large as the world's, apart from rounding


def revealed_advantage(v_ik: DataFrame) -> DataFrame:
    """``rca``: a product's share of its exporter's exports over its share of world exports, from
    the rows with exports above 0, and ``world_exports`` of the product."""
    rows = v_ik.where("v_ik > 0")
    world = rows.agg(F.sum("v_ik").alias("world"))  # one row
    totals = rows.select(
        "exporter", "hs_code", "v_ik", F.sum("v_ik").over(Window.partitionBy("exporter")).alias("exports"),
        F.sum("v_ik").over(Window.partitionBy("hs_code")).alias("world_exports"),
    )
    rca = (F.col("v_ik") / F.col("exports")) / (F.col("world_exports") / F.col("world"))
    return totals.crossJoin(F.broadcast(world)).select("exporter", "hs_code", rca.alias("rca"), "world_exports")


def _closeness(rows: pd.DataFrame) -> pd.DataFrame:
    """Closeness of the left block's products to those of the right block: summed over the
    products each exporter is strong in, and over all of them (exporter None)."""
    exporters, names = pd.factorize(rows["exporter"])

    def matrix(side: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns, products = pd.factorize(rows.loc[side, "hs_code"])
        strong, counts = np.zeros((len(names), len(products))), np.zeros(len(products))
        strong[exporters[side], columns] = 1
        counts[columns] = rows.loc[side, "n_strong"]
        return strong, counts, np.asarray(products, dtype=object)

    a, n_a, products = matrix(rows["is_left"])
    b, n_b, others = matrix(~rows["is_left"])
    close = (a.T @ b) / np.maximum.outer(n_a, n_b)
    close[products[:, None] == others[None, :]] = 0
    near = b @ close.T
    at, of = np.nonzero(near)
    return pd.DataFrame({
        "exporter": [*np.asarray(names, dtype=object)[at], *[None] * len(products)],
        "hs_code": [*products[of], *products],
        "closeness": [*near[at, of], *close.sum(axis=1)],
    })


def diversification_products(v_ik: DataFrame) -> DataFrame:
    """Each exporter and product in which it isn't strong yet (``rca`` below 1).

    ``density`` is the closeness of the product to the others the exporter is strong in, as a part
    of its closeness to all others: 1 if the exporter is strong in all that are close, 0 if in none.
    The result has at most one row for each country and product."""
    rows = revealed_advantage(v_ik)
    products = rows.groupBy("hs_code").agg(F.first("world_exports").alias("world_exports"))
    blocks = -(-products.count() // BLOCK_PRODUCTS) or 1
    strong = rows.where(F.col("rca") >= STRONG).select(
        "exporter", "hs_code", F.count(F.lit(1)).over(Window.partitionBy("hs_code")).alias("n_strong"),
        F.pmod(F.xxhash64("hs_code"), F.lit(blocks)).alias("block"),
    )
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = strong.select("*", F.col("block").alias("a"), every.alias("b"), F.lit(True).alias("is_left"))
    right = strong.select("*", every.alias("a"), F.col("block").alias("b"), F.lit(False).alias("is_left"))
    close = left.unionByName(right).groupBy("a", "b").applyInPandas(_closeness, "exporter string, hs_code string, closeness double")
    close = close.groupBy("exporter", "hs_code").agg(F.sum("closeness").alias("closeness"))
    total = close.where("exporter IS NULL").select("hs_code", F.col("closeness").alias("total"))
    near = close.where("exporter IS NOT NULL")
    # Every country with every product, whether or not it exports it.
    cells = products.crossJoin(rows.select("exporter").distinct()).join(rows.drop("world_exports"), ["exporter", "hs_code"], "left")
    cells = cells.withColumn("rca", F.coalesce("rca", F.lit(0.0))).where(F.col("rca") < STRONG)
    density = F.least(F.lit(1.0), F.coalesce(F.try_divide("closeness", "total"), F.lit(0.0)))
    return cells.join(near, ["exporter", "hs_code"], "left").join(total, "hs_code", "left").select(
        "exporter", "hs_code", "rca", density.alias("density"), "world_exports"
    )
