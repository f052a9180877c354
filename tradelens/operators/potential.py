"""Ease of trade, export potential and unrealized potential."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import ModelConfig
from tradelens.functions.expressions import capped, div0
from tradelens.operators.grid import PAIR


def ease_terms(rows: DataFrame, cfg: ModelConfig) -> DataFrame:
    """The per-row term the ease denominator sums over a pair.

    Standard: ``supply0 * demand0`` with the no-growth values ``supply0 = tb * share0``
    and ``demand0 = v_jk * mta * dist_factor``. Literal: ``row_weight * ms * demand``."""
    if cfg.row_level_ease:
        term = F.col("row_weight") * F.col("ms") * F.col("demand")
    else:
        supply0 = F.col("tb") * F.col("share0")
        demand0 = F.col("v_jk") * F.col("mta") * F.col("dist_factor")
        term = supply0 * demand0
    return rows.withColumn("ease_term", term)


def ease_denominator(rows: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Sum of ``ease_term`` over each pair's rows (NULL terms skipped)."""
    return rows.groupBy(*cfg.scope, *PAIR).agg(F.sum("ease_term").alias("ease_denominator"))


def ease_of_trade(rows: DataFrame, cfg: ModelConfig) -> DataFrame:
    """``ease = div0(v_ij, denominator)`` (standard, one value per pair) or
    ``div0(v_ijk, denominator)`` (literal, varies by product)."""
    numerator = "v_ijk" if cfg.row_level_ease else "v_ij"
    return rows.withColumn("ease", div0(numerator, "ease_denominator"))


def export_potential(rows: DataFrame, cfg: ModelConfig) -> DataFrame:
    """``potential = supply * demand * ease`` with ``supply = tb * ms`` (standard) or
    ``ms`` (literal); NULL when any factor is NULL."""
    supply = F.col("ms") if cfg.supply_without_balance else F.col("tb") * F.col("ms")
    return rows.withColumn("supply", supply).withColumn(
        "potential", F.col("supply") * F.col("demand") * F.col("ease")
    )


def unrealized_potential(rows: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Standard: ``potential - t`` when ``t < potential`` else 0, with ``t`` the recorded
    trade (0 when none). Literal: ``potential - capped(v_ijk, potential)``. NULL when
    the potential is NULL."""
    p = F.col("potential")
    if cfg.unrealized_against_model:
        value = p - capped("v_ijk", p)
    else:
        t = F.coalesce(F.col("trade_value"), F.lit(0.0))
        value = F.when(t < p, p - t).otherwise(F.lit(0.0))
    return rows.withColumn("unrealized", F.when(p.isNotNull(), value))


def pair_ease(pairs: DataFrame) -> DataFrame:
    """Pair-level ease for the standard profile: ``div0(v_ij, ease_denominator)``."""
    return pairs.withColumn("ease", div0("v_ij", "ease_denominator"))
