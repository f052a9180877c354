"""Demand indicators: projected market imports, tariff advantage and distance.

Projected imports are computed per (importer, product) and distances per trading pair,
their natural grains; only the market tariff advantage and the distance factor need the
candidate grid, and both come from its (importer, product) statistics (see
``operators.grid.market_statistics``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import ModelConfig
from tradelens.functions.expressions import elastic_response, exp_decay, finite, great_circle_km, log_distance
from tradelens.operators.supply import lookup_join


def importer_demand_base(
    v_jk: DataFrame,
    gdp_g: DataFrame,
    pop_g: DataFrame,
    elasticity: DataFrame,
    cfg: ModelConfig,
    counts: dict[str, int] | None = None,
) -> DataFrame:
    """``v_jk`` rows with the importer's ``g_j``, ``p_j``, ``elasticity`` and the growth
    multiplier ``growth_j = (g_j / p_j) ^ elasticity * p_j`` (0 when ``p_j`` is NULL or 0,
    NULL when ``g_j`` or the elasticity is missing or the power is not finite)."""
    counts = counts or {}
    mx = cfg.broadcast_max_rows
    g = gdp_g.select(F.col("country").alias("importer"), F.col("g").alias("g_j"))
    p = pop_g.select(F.col("country").alias("importer"), F.col("p").alias("p_j"))
    e = elasticity.select(F.col("country").alias("importer"), "elasticity")
    out = lookup_join(v_jk, g, "importer", "left", counts.get("gdp_series"), mx)
    out = lookup_join(out, p, "importer", "left", counts.get("population_series"), mx)
    out = lookup_join(out, e, "importer", "left", counts.get("revenue_elasticity"), mx)
    per_head = elastic_response(F.try_divide("g_j", "p_j"), "elasticity")
    growth = (
        F.when(F.col("p_j").isNull() | (F.col("p_j") == 0), F.lit(0.0))
        .when(F.col("g_j").isNull() | F.col("elasticity").isNull(), F.lit(None).cast("double"))
        .otherwise(finite(per_head * F.col("p_j")))
    )
    return out.withColumn("growth_j", growth)


def projected_imports(df: DataFrame, base: str = "v_jk") -> DataFrame:
    """``m_jk = base * growth_j``; the base is ``v_jk`` (standard) or ``n_jk * v_jk``."""
    return df.withColumn("m_jk", finite(F.col(base) * F.col("growth_j")))


def pair_distances(pairs: DataFrame, geo: DataFrame, cfg: ModelConfig, geo_rows: int | None = None) -> DataFrame:
    """Great-circle distance and its logarithm for each (exporter, importer) row."""
    mx = cfg.broadcast_max_rows
    a = geo.select(F.col("country").alias("exporter"), F.col("lat").alias("lat_i"), F.col("lon").alias("lon_i"))
    b = geo.select(F.col("country").alias("importer"), F.col("lat").alias("lat_j"), F.col("lon").alias("lon_j"))
    out = lookup_join(pairs, a, "exporter", "left", geo_rows, mx)
    out = lookup_join(out, b, "importer", "left", geo_rows, mx)
    km = great_circle_km("lat_i", "lon_i", "lat_j", "lon_j")
    return (
        out.withColumn("distance_km", km)
        .withColumn("log_distance", log_distance("distance_km"))
        .drop("lat_i", "lon_i", "lat_j", "lon_j")
    )


def market_tariff_advantage(grid: DataFrame) -> DataFrame:
    """``mta = ((1 + t_jk) / (1 + t_ijk)) ^ sigma``; an exporter alone in a market gets 1."""
    ratio = F.try_divide(F.lit(1.0) + F.col("t_jk"), F.lit(1.0) + F.col("t_ijk"))
    return grid.withColumn("mta", elastic_response(ratio, "sigma"))


def distance_factor(grid: DataFrame) -> DataFrame:
    """``exp(-|mean_log_distance - log_distance|)``; NULL when either is NULL."""
    return grid.withColumn("dist_factor", exp_decay("mean_log_distance", "log_distance"))


def demand(grid: DataFrame) -> DataFrame:
    return grid.withColumn("demand", F.col("m_jk") * F.col("mta") * F.col("dist_factor"))
