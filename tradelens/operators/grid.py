"""The candidate grid of (exporter, importer, product) and the bilateral estimates.

A triple (i, j, k) is a candidate when i exports anything to j, i exports k and j imports
k. The grid is expanded by joining the (i, k) side and the (j, k) side on the product
and keeping pairs present in ``v_ij``:

* Both sides are explicitly hash-partitioned by product into a number of partitions
  sized from the expansion's exact row count (``expansion_rows``). Rows per product are
  bounded by exporters x importers of that product, so no product key can grow with
  the data, and the explicit partitioning keeps adaptive execution from coalescing the
  small sides into a handful of tasks.
* The pair table is broadcast only when its row count is under the configured limit.
* Every statistic over (importer, product) or (exporter, product) is aggregated from this
  product-partitioned grid without another shuffle and joined to the small side of the
  same grain before the next expansion; statistics over (exporter, importer) are
  aggregated (map-side combined) and joined to the small pair table. So grid rows are
  only ever streamed, never sorted, shuffled or written on the way.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import ModelConfig
from tradelens.functions.expressions import div0

PAIR = ("exporter", "importer")


def expansion_rows(ik: DataFrame, jk: DataFrame, cfg: ModelConfig) -> int:
    """Rows produced by the product join before the pair filter:
    ``sum_k exporters(k) * importers(k)``. Computed from the two small sides only."""
    key = [*cfg.scope, "hs_code"]
    ne = ik.groupBy(*key).agg(F.count(F.lit(1)).alias("ne"))
    ni = jk.groupBy(*key).agg(F.count(F.lit(1)).alias("ni"))
    total = ne.join(ni, key).agg(F.sum(F.col("ne") * F.col("ni")).alias("rows")).first()["rows"]
    return int(total or 0)


def grid_partitions(rows: int, cfg: ModelConfig, minimum: int) -> int:
    return max(minimum, math.ceil(rows / cfg.grid_rows_per_partition))


def expand_grid(ik: DataFrame, jk: DataFrame, pairs: DataFrame, cfg: ModelConfig, partitions: int, broadcast_pairs: bool) -> DataFrame:
    """Join the (i, k) side and the (j, k) side on the product, then keep pairs in
    ``pairs`` (which carries ``v_ij`` and any other pair-level columns)."""
    key = [*cfg.scope, "hs_code"]
    left = ik.repartition(partitions, *key)
    right = jk.repartition(partitions, *key)
    side = F.broadcast(pairs) if broadcast_pairs else pairs
    return left.join(right, key).join(side, [*cfg.scope, *PAIR])


def global_share(grid: DataFrame) -> DataFrame:
    """What i would sell j of k at its world share: ``global_share = div0(v_ik, v_k)``,
    ``export_amount = div0(v_ik * v_jk, v_k)``."""
    return grid.withColumns(
        {
            "global_share": div0("v_ik", "v_k"),
            "export_amount": div0(F.col("v_ik") * F.col("v_jk"), "v_k"),
        }
    )


def pair_sums(grid: DataFrame, cfg: ModelConfig) -> DataFrame:
    """``s_ij``: the sum of ``export_amount`` over the grid rows of each pair."""
    return grid.groupBy(*cfg.scope, *PAIR).agg(F.sum("export_amount").alias("s_ij"))


def bilateral_estimate(grid: DataFrame) -> DataFrame:
    """Equation 2: ``v_eq2 = global_share * div0(v_ij, s_ij) * v_jk``; ``norm_term`` is the
    share that Equation 3 sums per market."""
    spread = div0("v_ij", "s_ij")
    return grid.withColumns(
        {"norm_term": F.col("global_share") * spread, "v_eq2": F.col("global_share") * spread * F.col("v_jk")}
    )


def market_statistics(grid: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Per (importer, product) over its grid exporters: ``norm_jk`` (Equation 3), ``n_jk``,
    the pooled tariff mean ``t_jk`` and the mean log distance of its suppliers."""
    tcnt = F.sum("tariff_count")
    return grid.groupBy(*cfg.scope, "importer", "hs_code").agg(
        F.sum("norm_term").alias("norm_jk"),
        F.count(F.lit(1)).alias("n_jk"),
        F.when(tcnt > 0, F.sum("tariff_sum") / tcnt).alias("t_jk"),
        F.avg("log_distance").alias("mean_log_distance"),
    )


def normalized_estimate(grid: DataFrame) -> DataFrame:
    """Equation 3, one pass: ``norm_factor = div0(1, norm_jk)``, ``v_ijk = v_eq2 * norm_factor``."""
    return grid.withColumn("norm_factor", div0(F.lit(1.0), "norm_jk")).withColumn(
        "v_ijk", F.col("v_eq2") * F.col("norm_factor")
    )


def exporter_product_counts(grid: DataFrame, cfg: ModelConfig) -> DataFrame:
    """``n_ik``: the number of grid importers of each (exporter, product)."""
    return grid.groupBy(*cfg.scope, "exporter", "hs_code").agg(F.count(F.lit(1)).alias("n_ik"))


WORD_BITS = 64


def grid_size_estimate(v_ik: DataFrame, v_ij: DataFrame, v_jk: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Grid rows per exporter, without expanding the grid.

    ``rows(i) = sum over k exported by i of |importers of i  AND  importers of k|``,
    evaluated with bit sets over an importer index: one 64-bit word per 64 importers,
    ``bit_or`` to build the sets and ``bit_count`` of the word-wise AND to intersect them.
    The work is proportional to ``|v_ik|`` times the number of words, not to the grid.
    """
    s = cfg.scope
    importers = v_jk.select("importer").union(v_ij.select("importer")).distinct()
    index = importers.withColumn("idx", F.row_number().over(Window.orderBy("importer")) - 1)
    index = index.select(
        "importer",
        F.floor(F.col("idx") / WORD_BITS).cast("int").alias("word"),
        F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(idx % {WORD_BITS} AS INT))").alias("bit"),
    )
    market_sets = (
        v_jk.join(index, "importer").groupBy(*s, "hs_code", "word").agg(F.bit_or("bit").alias("m_bits"))
    )
    pair_sets = (
        v_ij.join(index, "importer").groupBy(*s, "exporter", "word").agg(F.bit_or("bit").alias("j_bits"))
    )
    hits = (
        v_ik.select(*s, "exporter", "hs_code")
        .join(market_sets, [*s, "hs_code"])
        .join(pair_sets, [*s, "exporter", "word"])
        .select(*s, "exporter", F.bit_count(F.col("m_bits").bitwiseAND(F.col("j_bits"))).alias("n"))
    )
    exporters = v_ij.select(*s, "exporter").distinct()
    counts = hits.groupBy(*s, "exporter").agg(F.sum("n").cast("double").alias("rows_estimate"))
    return exporters.join(counts, [*s, "exporter"], "left").fillna(0.0, ["rows_estimate"])
