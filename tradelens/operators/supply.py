"""Supply indicators at the (exporter, product) grain.

Market share, trade balance and the global tariff advantage are all computed on the
``v_ik`` table (one row per exporter and product), which is small next to the candidate
grid; they are attached to grid rows only when the grid is expanded. Country lookups
are joined through ``lookup_join``, which broadcasts only lookups of a checked size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import ModelConfig
from tradelens.functions.expressions import (
    capped,
    div0,
    elastic_response,
    growth_ratio,
    percent_change,
    ratio_or_numerator,
)


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str, rows: int | None, max_rows: int) -> DataFrame:
    """Join a lookup, broadcasting it only when its validated row count is known and at
    most ``max_rows``; otherwise the planner (and adaptive execution) picks the join."""
    side = F.broadcast(lookup) if rows is not None and rows <= max_rows else lookup
    return df.join(side, on, how)


def gdp_growth(gdp: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Per country: ``g = div0(gdp_target, gdp_base)`` and the base year's percent change."""
    base, target, prev = (f"gdp_{y}" for y in (cfg.lookup_year, cfg.target_year, cfg.lookup_year - 1))
    change = percent_change(prev, base) if prev in gdp.columns else F.lit(None).cast("double")
    return gdp.select("country", growth_ratio(base, target).alias("g"), change.alias("gdp_change"))


def population_growth(population: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Per country: ``p = div0(pop_target, pop_base)``."""
    base, target = f"pop_{cfg.lookup_year}", f"pop_{cfg.target_year}"
    return population.select("country", growth_ratio(base, target).alias("p"))


def tariff_sums(tariffs: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Tariff rows pre-aggregated to one row per (country, hs_code): sum and count of
    non-null rates, and the number of rows (NULL rates included). Means built from these
    count each repeated row, as a mean over the raw rows would."""
    rate = F.col("tariff_pct") * F.lit(cfg.tariff_scale)
    return tariffs.groupBy("country", "hs_code").agg(
        F.sum(rate).alias("tariff_sum"),
        F.count(rate).alias("tariff_count"),
        F.count(F.lit(1)).alias("tariff_rows"),
    )


def exporter_supply_base(
    v_ik: DataFrame,
    gdp_g: DataFrame,
    balance_imports: DataFrame,
    tariff_agg: DataFrame,
    substitution: DataFrame,
    cfg: ModelConfig,
    gdp_rows: int | None = None,
    substitution_rows: int | None = None,
) -> DataFrame:
    """``v_ik`` rows with everything supply needs that does not depend on the grid.

    ``balance_imports`` is ``(scope, country, hs_code, m_ik)``: the exporter's own
    imports (standard) or what partners report importing from it (literal).
    Columns added: ``has_gdp``, ``g_i``, ``m_ik``, ``tb``, tariff sums, ``t_ik``, ``sigma``.
    """
    s = cfg.scope
    g = gdp_g.select(F.col("country").alias("exporter"), F.col("g").alias("g_i"), F.lit(True).alias("has_gdp"))
    out = lookup_join(v_ik, g, "exporter", "left", gdp_rows, cfg.broadcast_max_rows)
    out = out.withColumn("has_gdp", F.coalesce("has_gdp", F.lit(False)))
    m = balance_imports.withColumnRenamed("country", "exporter")
    out = out.join(m, [*s, "exporter", "hs_code"], "left")
    ratio = ratio_or_numerator("v_ik", F.when(F.col("m_ik") != 0, F.col("m_ik")))
    out = out.withColumn("tb", capped(ratio, F.lit(1.0)))
    t = tariff_agg.withColumnRenamed("country", "exporter")
    out = out.join(t, ["exporter", "hs_code"], "left").withColumn(
        "t_ik", F.try_divide("tariff_sum", F.col("tariff_count").cast("double"))
    )
    sig = substitution.select("hs_code", "sigma")
    return lookup_join(out, sig, "hs_code", "left", substitution_rows, cfg.broadcast_max_rows)


def market_share(supply: DataFrame, cfg: ModelConfig, copies: Column | None = None) -> DataFrame:
    """Projected world supply ``w_k`` and market share ``ms`` (exporters with a GDP row).

    ``w_k = sum(v_ik * g_i)`` over the rows of the product whose exporter has a GDP row;
    ``ms = div0(v_ik * g_i, w_k)``. Each exporter counts once (standard) or ``copies``
    times; the literal profile counts it once per grid importer."""
    wk = Window.partitionBy(*cfg.scope, "hs_code")
    term = F.col("v_ik") * F.col("g_i")
    w_k = F.sum(F.when(F.col("has_gdp"), term if copies is None else term * copies)).over(wk)
    return supply.withColumn("w_k", w_k).withColumn("ms", F.when(F.col("has_gdp"), div0(term, "w_k")))


def supply_tariff_means(supply: DataFrame, cfg: ModelConfig, copies: Column | None = None) -> DataFrame:
    """``t_k``: one mean over the tariff rows of every exporter of k that has a GDP row.
    Each tariff row counts once (standard) or ``copies`` times; in the literal profile once
    per grid importer of its exporter."""
    wk = Window.partitionBy(*cfg.scope, "hs_code")
    times = F.lit(1) if copies is None else copies
    tsum = F.sum(F.when(F.col("has_gdp"), F.col("tariff_sum") * times)).over(wk)
    tcnt = F.sum(F.when(F.col("has_gdp"), F.col("tariff_count") * times)).over(wk)
    return supply.withColumn("t_k", F.when(tcnt > 0, tsum / tcnt))


def global_tariff_advantage(supply: DataFrame) -> DataFrame:
    """``gta = ((1 + t_ik) / (1 + t_k)) ^ sigma``; NULL without tariffs or sigma."""
    ratio = F.try_divide(F.lit(1.0) + F.col("t_ik"), F.lit(1.0) + F.col("t_k"))
    return supply.withColumn("gta", elastic_response(ratio, "sigma"))


def supply_index(supply: DataFrame) -> DataFrame:
    return supply.withColumn("supply", F.col("tb") * F.col("ms"))


def base_share(supply: DataFrame, cfg: ModelConfig) -> DataFrame:
    """No-growth share ``share0 = div0(v_ik, sum of v_ik over exporters of k with a GDP
    row)`` used by the standard ease of trade."""
    wk = Window.partitionBy(*cfg.scope, "hs_code")
    total = F.sum(F.when(F.col("has_gdp"), F.col("v_ik"))).over(wk)
    return supply.withColumn("share0", div0("v_ik", total))

