"""Base-year slices of the trade facts and the four marginals of the model.

The facts are scanned once per model run: the base-year slice is aggregated to
``(flow, reporter, partner, hs_code)`` with partial (map-side) aggregation, and every
marginal is a roll-up of that aggregate. Exchange reuse lets all of them share the single
scan and shuffle; the year filter is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import ModelConfig
from tradelens.functions.expressions import canonical_flow

EXPORT, IMPORT = "Export", "Import"


def canonical_flows(facts: DataFrame) -> DataFrame:
    """Facts with ``flow`` in one canonical spelling; repeats and other columns kept."""
    return facts.withColumn("flow", canonical_flow("flow"))


def slice_flow(facts: DataFrame, year: int | None = 2021, flow: str = EXPORT) -> DataFrame:
    """Rows of one year (all years when ``year`` is None) and one canonical flow, without
    'total' product rows. Repeats stay."""
    out = facts if year is None else facts.where(F.col("ref_year") == F.lit(year))
    return canonical_flows(out).where(
        (F.col("flow") == F.lit(canonical_flow_text(flow))) & (F.lower("hs_code") != "total")
    )


def canonical_flow_text(flow: str) -> str:
    return " ".join(w[:1].upper() + w[1:].lower() for w in flow.split(" "))


def _scoped_slice(facts: DataFrame, cfg: ModelConfig) -> DataFrame:
    """The base-year rows of both flows, with ``base_year`` when all years are modelled."""
    out = facts if cfg.all_base_years else facts.where(F.col("ref_year") == F.lit(cfg.base_year))
    out = canonical_flows(out).where(F.col("flow").isin(EXPORT, IMPORT) & (F.lower("hs_code") != "total"))
    if cfg.all_base_years:
        out = out.withColumn("base_year", F.col("ref_year"))
    return out


def base_flows(facts: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Base-year facts summed to ``(scope, flow, reporter, partner, hs_code)``."""
    keys = [*cfg.scope, "flow", "reporter", "partner", "hs_code"]
    return _scoped_slice(facts, cfg).groupBy(*keys).agg(F.sum("value").alias("value"))


def observed_exports(base: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Recorded base-year exports per (exporter, importer, hs_code): ``trade_value``."""
    return base.where(F.col("flow") == EXPORT).select(
        *cfg.scope,
        F.col("reporter").alias("exporter"),
        F.col("partner").alias("importer"),
        "hs_code",
        F.col("value").alias("trade_value"),
    )


def _exports(base: DataFrame, cfg: ModelConfig) -> DataFrame:
    return observed_exports(base, cfg).withColumnRenamed("trade_value", "value")


def exporter_product_totals(base: DataFrame, cfg: ModelConfig) -> DataFrame:
    """``v_ik``: base-year exports of each product by each exporter."""
    keys = [*cfg.scope, "exporter", "hs_code"]
    return _exports(base, cfg).groupBy(*keys).agg(F.sum("value").alias("v_ik"))


def world_product_totals(base: DataFrame, cfg: ModelConfig) -> DataFrame:
    """``v_k``: base-year world exports of each product."""
    keys = [*cfg.scope, "hs_code"]
    return _exports(base, cfg).groupBy(*keys).agg(F.sum("value").alias("v_k"))


def bilateral_totals(base: DataFrame, cfg: ModelConfig) -> DataFrame:
    """``v_ij``: base-year exports from each exporter to each importer."""
    keys = [*cfg.scope, "exporter", "importer"]
    return _exports(base, cfg).groupBy(*keys).agg(F.sum("value").alias("v_ij"))


def _imports(base: DataFrame) -> DataFrame:
    return base.where(F.col("flow") == IMPORT)


def market_product_totals(base: DataFrame, cfg: ModelConfig) -> DataFrame:
    """``v_jk``: base-year imports of each product as the importing market reports them."""
    keys = [*cfg.scope, "importer", "hs_code"]
    return (
        _imports(base)
        .withColumnRenamed("reporter", "importer")
        .groupBy(*keys)
        .agg(F.sum("value").alias("v_jk"))
    )


def partner_import_totals(base: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Base-year imports of each product grouped by the partner on import records: what
    all reporters say they imported of the product from that country."""
    return (
        _imports(base)
        .withColumnRenamed("partner", "country")
        .groupBy(*cfg.scope, "country", "hs_code")
        .agg(F.sum("value").alias("m_partner"))
    )


def observed_records(facts: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Every recorded export row of any year, one row each (literal report's recorded
    trade, which joins records without a year filter or aggregation)."""
    return canonical_flows(facts).where(F.col("flow") == EXPORT).select(
        F.col("reporter").alias("exporter"),
        F.col("partner").alias("importer"),
        "hs_code",
        F.col("value").alias("trade_value"),
    )
