"""The export-potential model as one composed plan.

``PotentialModel`` builds every stage lazily, in dependency order:

1. Lookup validation (one small job); its row counts decide which lookups are broadcast.
2. ``base``: the base-year facts aggregated to (flow, reporter, partner, product) -- the
   only scan of the facts. Every marginal and the recorded trade are roll-ups of it.
3. Exporter-product side (``v_ik`` with GDP growth, trade balance, tariffs, sigma, and in
   the standard profile market share and global tariff advantage) and importer-product
   side (``v_jk`` with projected-import growth and recorded trade by exporter).
4. Pair side (``v_ij`` with distances, then ``s_ij`` from a first grid pass).
5. Market side (importer-product side with the statistics of a second grid pass), then
   ``grid``: the expansion partitioned by product with all row-level indicators.
6. Ease (a pair-level aggregate joined back), potential and unrealized potential.

With ``materialize=True`` the base aggregate and the sides are written as Parquet stages
under the session's shared checkpoint folder and read back, which cuts the lineage. The
grid is many times larger than its sides, so each consumer streams it from them anew
instead of reading a written copy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.config import ModelConfig, standard
from tradelens.operators import demand as dm
from tradelens.operators import grid as gr
from tradelens.operators import marginals as mg
from tradelens.operators import potential as pt
from tradelens.operators import supply as sp
from tradelens.operators.coverage import validate_lookups
from tradelens.session import new_work_dir, remove_work_dir
from tradelens.sources.tables import ModelInputs

REPORT_COLUMNS = (
    "exporter", "importer", "hs_code", "ms", "tb", "gta", "v_ijk", "sigma", "t_jk", "t_ijk", "mta",
    "g_j", "p_j", "elasticity", "m_jk", "log_distance", "mean_log_distance", "dist_factor", "demand",
    "ease_denominator", "ease", "potential", "unrealized", "trade_value",
)

# Grid columns besides the scope.
GRID_COLUMNS = (
    "exporter", "importer", "hs_code", "v_ik", "v_ij", "v_jk", "v_k", "has_gdp", "g_i", "m_ik", "tb",
    "t_ik", "t_k", "sigma", "w_k", "ms", "gta", "share0", "tariff_rows", "global_share",
    "export_amount", "s_ij", "v_eq2", "norm_jk", "norm_factor", "v_ijk", "n_jk", "t_jk", "t_ijk",
    "mta", "distance_km", "log_distance", "mean_log_distance", "dist_factor", "g_j", "p_j",
    "elasticity", "m_jk", "demand", "n_ik", "row_weight", "trade_value", "recorded",
)


class PotentialModel:
    def __init__(
        self,
        spark: SparkSession,
        inputs: ModelInputs,
        cfg: ModelConfig | None = None,
        materialize: bool = False,
        validate: bool = True,
    ):
        self.spark = spark
        self.inputs = inputs
        self.cfg = cfg or standard()
        self.materialize = materialize
        self.validate = validate
        self._work: str | None = None

    # -- plumbing -------------------------------------------------------------------
    @property
    def scope(self) -> list[str]:
        return self.cfg.scope

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        if not self.materialize:
            return df
        if self._work is None:
            self._work = new_work_dir(self.spark, "model")
        path = f"{self._work}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def remove_stages(self) -> None:
        """Remove the tables this model wrote on the way. Call it once its results are
        written elsewhere; the model's own tables cannot be read afterwards."""
        if self._work is not None:
            remove_work_dir(self.spark, self._work)

    @cached_property
    def counts(self) -> dict[str, int]:
        """Validated row counts of the lookups (the model refuses rejected lookups)."""
        if not self.validate:
            return dict(self.inputs.row_counts)
        counts = validate_lookups(self.inputs.lookups())
        self.inputs.row_counts.update(counts)
        return counts

    # -- marginals ------------------------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        return self._stage(mg.base_flows(self.inputs.facts, self.cfg), "base")

    @cached_property
    def v_ik(self) -> DataFrame:
        return mg.exporter_product_totals(self.base, self.cfg)

    @cached_property
    def v_k(self) -> DataFrame:
        return mg.world_product_totals(self.base, self.cfg)

    @cached_property
    def v_ij(self) -> DataFrame:
        return mg.bilateral_totals(self.base, self.cfg)

    @cached_property
    def v_jk(self) -> DataFrame:
        return mg.market_product_totals(self.base, self.cfg)

    @cached_property
    def m_partner(self) -> DataFrame:
        return mg.partner_import_totals(self.base, self.cfg)

    @cached_property
    def observed(self) -> DataFrame:
        return mg.observed_exports(self.base, self.cfg)

    # -- lookups --------------------------------------------------------------------
    @cached_property
    def gdp_growth(self) -> DataFrame:
        return sp.gdp_growth(self.inputs.gdp, self.cfg)

    @cached_property
    def population_growth(self) -> DataFrame:
        return sp.population_growth(self.inputs.population, self.cfg)

    @cached_property
    def tariff_agg(self) -> DataFrame:
        return sp.tariff_sums(self.inputs.tariffs, self.cfg)

    # -- exporter-product side ------------------------------------------------------
    @cached_property
    def balance_imports(self) -> DataFrame:
        """Imports the trade balance compares exports with, as (scope, country, hs_code, m_ik)."""
        if self.cfg.mirror_trade_balance:
            return self.m_partner.withColumnRenamed("m_partner", "m_ik")
        return self.v_jk.select(*self.scope, F.col("importer").alias("country"), "hs_code", F.col("v_jk").alias("m_ik"))

    @cached_property
    def supply_base(self) -> DataFrame:
        c = self.counts
        out = sp.exporter_supply_base(
            self.v_ik, self.gdp_growth, self.balance_imports, self.tariff_agg, self.inputs.substitution,
            self.cfg, c.get("gdp_series"), c.get("substitution_elasticity"),
        )
        if not self.cfg.share_over_grid_rows:
            out = sp.market_share(out, self.cfg)
        if not self.cfg.tariff_mean_over_grid_rows:
            out = sp.global_tariff_advantage(sp.supply_tariff_means(out, self.cfg))
        return sp.base_share(out, self.cfg)

    @cached_property
    def supply_table(self) -> DataFrame:
        """Supply indicators per (exporter, product) for exporters with a GDP row."""
        return sp.supply_index(self.supply_base.where(F.col("has_gdp")))

    # -- importer-product side ------------------------------------------------------
    @cached_property
    def importer_base(self) -> DataFrame:
        return dm.importer_demand_base(
            self.v_jk, self.gdp_growth, self.population_growth, self.inputs.elasticity, self.cfg, self.counts
        )

    @cached_property
    def trade_by_exporter(self) -> DataFrame:
        """Recorded trade per (importer, product) as a map exporter -> value. A map holds
        at most one entry per exporting country, so it stays small; it lets the grid carry
        recorded trade without a join that would reshuffle the grid."""
        return self._by_exporter(self.observed, "trade_value", self.scope)

    @cached_property
    def records_by_exporter(self) -> DataFrame:
        """Every recorded export of any year per (importer, product), as a map exporter -> values
        (the literal report has a row for each), so that the grid needs no join for them either."""
        cell = mg.observed_records(self.inputs.facts, self.cfg).groupBy("exporter", "importer", "hs_code")
        return self._by_exporter(cell.agg(F.collect_list(F.struct("trade_value")).alias("records")), "records", [])

    @staticmethod
    def _by_exporter(trade: DataFrame, value: str, scope: list[str]) -> DataFrame:
        return trade.where(F.col("exporter").isNotNull()).groupBy(*scope, "importer", "hs_code").agg(
            F.map_from_entries(F.collect_list(F.struct("exporter", value))).alias("trade_by_exporter")
        )

    # -- pair side ------------------------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        """``v_ij`` with distances, one row per trading pair; staged since its count, the grid and
        the ease of trade all read it."""
        return self._stage(dm.pair_distances(self.v_ij, self.inputs.geo, self.cfg, self.counts.get("country_geo")), "pairs")

    @cached_property
    def pair_count(self) -> int:
        return self.pairs.count()

    @property
    def broadcast_pairs(self) -> bool:
        return self.pair_count <= self.cfg.broadcast_max_rows

    def _pair_join(self, rows: DataFrame, pairs: DataFrame) -> DataFrame:
        side = F.broadcast(pairs) if self.broadcast_pairs else pairs
        return rows.join(side, [*self.scope, *gr.PAIR], "left")

    # -- grid -----------------------------------------------------------------------
    @cached_property
    def ik_side(self) -> DataFrame:
        """Exporter-product rows with every (i, k) indicator; written once as a stage since
        both grid passes read it (it has one row per exporter and product)."""
        return self._stage(self.supply_base.join(self.v_k, [*self.scope, "hs_code"]), "exporter_side")

    @cached_property
    def jk_side(self) -> DataFrame:
        """Importer-product rows with every (j, k) indicator; staged like ``ik_side``."""
        if self.cfg.observed_all_records:
            side = self.importer_base.join(self.records_by_exporter, ["importer", "hs_code"], "left")
        else:
            side = self.importer_base.join(self.trade_by_exporter, [*self.scope, "importer", "hs_code"], "left")
        return self._stage(side, "importer_side")

    @cached_property
    def partitions(self) -> int:
        # The staged sides have the same keys as the totals, without summing the trade again.
        ik, jk = (self.ik_side, self.jk_side) if self.materialize else (self.v_ik, self.v_jk)
        rows = gr.expansion_rows(ik, jk, self.cfg)
        return gr.grid_partitions(rows, self.cfg, self.spark.sparkContext.defaultParallelism)

    def _expand(self, pairs: DataFrame, ik: DataFrame | None = None, jk: DataFrame | None = None) -> DataFrame:
        ik, jk = self.ik_side if ik is None else ik, self.jk_side if jk is None else jk
        grid = gr.expand_grid(ik, jk, pairs, self.cfg, self.partitions, self.broadcast_pairs)
        # Read each row's trade at once, so that nothing further on carries the map.
        trade = F.try_element_at("trade_by_exporter", F.col("exporter"))
        recorded = F.coalesce(F.expr("map_contains_key(trade_by_exporter, exporter)"), F.lit(False))
        grid = grid.withColumns({"trade_value": trade, "recorded": recorded}).drop("trade_by_exporter")
        return gr.global_share(grid)

    @cached_property
    def s_ij(self) -> DataFrame:
        return gr.pair_sums(self._expand(self.pairs), self.cfg)

    @cached_property
    def pair_side(self) -> DataFrame:
        return self._stage(self.pairs.join(self.s_ij, [*self.scope, *gr.PAIR], "left"), "pair_side")

    @cached_property
    def market_side(self) -> DataFrame:
        """``jk_side`` with each market's statistics over its grid exporters."""
        rows = gr.bilateral_estimate(self._expand(self.pair_side))
        return self._stage(self.jk_side.join(gr.market_statistics(rows, self.cfg), [*self.scope, "importer", "hs_code"]), "market_side")

    @cached_property
    def supply_side(self) -> DataFrame:
        """``ik_side`` with the indicators that depend on how often the grid repeats an exporter."""
        cfg = self.cfg
        if not (cfg.repeated_supply_rows or cfg.share_over_grid_rows or cfg.tariff_mean_over_grid_rows):
            return self.ik_side.withColumn("n_ik", F.lit(None).cast("bigint"))
        counts = gr.exporter_product_counts(self._expand(self.pairs), cfg)
        side = self.ik_side.join(counts, [*self.scope, "exporter", "hs_code"])
        if cfg.share_over_grid_rows:
            side = sp.market_share(side, cfg, F.col("n_ik"))
        if cfg.tariff_mean_over_grid_rows:
            side = sp.global_tariff_advantage(sp.supply_tariff_means(side, cfg, F.col("n_ik")))
        return self._stage(side, "supply_side")

    @cached_property
    def grid(self) -> DataFrame:
        cfg = self.cfg
        g = gr.bilateral_estimate(self._expand(self.pair_side, self.supply_side, self.market_side)).withColumn("t_ijk", F.col("t_ik"))
        g = gr.normalized_estimate(g)
        weight = F.col("n_ik") * F.greatest(F.lit(1), F.coalesce("tariff_rows", F.lit(0))) if cfg.repeated_supply_rows else F.lit(1)
        base = F.col("n_jk") * F.col("v_jk") if cfg.market_base_over_grid_rows else F.col("v_jk")
        g = dm.projected_imports(g.withColumn("m_base", base), "m_base")
        g = dm.demand(dm.distance_factor(dm.market_tariff_advantage(g)))
        g = g.withColumn("row_weight", weight.cast("bigint"))
        return g.select(*self.scope, *GRID_COLUMNS)

    @cached_property
    def supply_rows(self) -> DataFrame:
        """Grid rows whose exporter has a GDP row: the rows of the report."""
        return self.grid.where(F.col("has_gdp"))

    # -- ease and potential ---------------------------------------------------------
    @cached_property
    def ease_pairs(self) -> DataFrame:
        den = pt.ease_denominator(pt.ease_terms(self.supply_rows, self.cfg), self.cfg)
        if self.cfg.row_level_ease:
            return den
        return pt.pair_ease(den.join(self.pairs.select(*self.scope, *gr.PAIR, "v_ij"), [*self.scope, *gr.PAIR]))

    @cached_property
    def report(self) -> DataFrame:
        cfg = self.cfg
        ease = self.ease_pairs if cfg.row_level_ease else self.ease_pairs.drop("v_ij")
        rows = self._pair_join(self.supply_rows, ease)
        if cfg.row_level_ease:
            rows = pt.ease_of_trade(rows, cfg)
        rows = pt.unrealized_potential(pt.export_potential(rows, cfg), cfg)
        extra = ["row_weight"] if cfg.repeated_supply_rows else ["recorded"]
        if cfg.observed_all_records:
            rows = rows.withColumn("record", F.explode_outer("trade_value")).withColumn("trade_value", F.col("record.trade_value"))
        return rows.select(*self.scope, *REPORT_COLUMNS, *extra, "supply")
