"""Runnable jobs: one function per report, each taking a session and the folder that holds
the input tables (``trade_lines``, ``trade_flows`` and the six lookups, as Parquet).

Model jobs build a ``PotentialModel`` and select the stage they report; loading jobs
write staged tables under the session's shared checkpoint folder and return what was
written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.config import ModelConfig, literal, standard
from tradelens.operators import cleaning as cl
from tradelens.operators import coverage as cv
from tradelens.operators import grid as gr
from tradelens.operators import marginals as mg
from tradelens.operators import reports as rp
from tradelens.operators.balance import balanced_bilateral_estimate as fit_balanced
from tradelens.operators.balance import fit_diagnostics
from tradelens.operators.completion import complete_exports
from tradelens.operators.diversification import diversification_products as find_diversification
from tradelens.operators.gravity import gravity_benchmark as fit_gravity
from tradelens.operators.market_share import constant_market_share as split_export_changes
from tradelens.operators.names import country_name_matches as match_names
from tradelens.plans import chain
from tradelens.plans import loading as ld
from tradelens.plans.model import REPORT_COLUMNS, PotentialModel
from tradelens.session import new_work_dir
from tradelens.sources import mixed_layouts, sinks
from tradelens.sources.tables import LOOKUP_KEYS, load_inputs, load_table, raw_lines

RAW_TEXT = ("source_file", "line_no", *cl.RAW_NAMES)


def model(spark: SparkSession, root: str, cfg: ModelConfig | None = None, materialize: bool = True) -> PotentialModel:
    """The model over a table folder. Materialized by default: the facts are scanned once
    into a staged base aggregate that every marginal reads."""
    return PotentialModel(spark, load_inputs(spark, root), cfg or standard(), materialize=materialize)


def facts(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "trade_flows")


# -- raw report lines ----------------------------------------------------------------
def select_trade_columns(spark: SparkSession, root: str) -> DataFrame:
    return cl.select_trade_columns(raw_lines(spark, root))


def drop_repeated_headers(spark: SparkSession, root: str) -> DataFrame:
    return cl.drop_repeated_headers(raw_lines(spark, root).select(*RAW_TEXT))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return cl.drop_incomplete(raw_lines(spark, root).select(*RAW_TEXT), cl.RAW_NAMES)


def cast_trade_types(spark: SparkSession, root: str) -> DataFrame:
    lines = cl.drop_incomplete(cl.drop_repeated_headers(raw_lines(spark, root)), cl.RAW_NAMES)
    typed = cl.cast_trade_types(lines, "drop", year="ref_year", value="primary_value")
    return typed.select("source_file", "line_no", "ref_year", F.col("primary_value").alias("value"), F.col("cmd_code").alias("hs_code"))


def keep_hs6(spark: SparkSession, root: str) -> DataFrame:
    return cl.keep_hs6(raw_lines(spark, root).select("source_file", "line_no", "cmd_code"), "cmd_code")


def drop_world_partner(spark: SparkSession, root: str) -> DataFrame:
    return cl.drop_world_partner(raw_lines(spark, root).select("source_file", "line_no", "partner_desc"), "partner_desc")


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = raw_lines(spark, root)
    loaded = ld.side_lines(lines, ld.EXPORTS).unionByName(ld.side_lines(lines, ld.IMPORTS))
    return cl.rejected_lines(loaded)


def _load_both(spark: SparkSession, root: str) -> tuple[str, str, DataFrame, DataFrame]:
    work = new_work_dir(spark, "load")
    lines = raw_lines(spark, root)
    exports = ld.export_load(spark, lines, f"{work}/staged/exports", f"{work}/quarantine")
    imports = ld.import_load(spark, lines, f"{work}/staged/imports", f"{work}/quarantine")
    return f"{work}/staged/exports", f"{work}/staged/imports", exports, imports


def export_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load export lines into ``<target>/staged/exports`` (by default in a new folder);
    a second load into the same target replaces the partitions it holds."""
    work = target or new_work_dir(spark, "export-load")
    return ld.export_load(spark, raw_lines(spark, root), f"{work}/staged/exports", f"{work}/quarantine")


def import_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append import lines to ``<target>/staged/imports`` (by default in a new folder)."""
    work = target or new_work_dir(spark, "import-load")
    return ld.import_load(spark, raw_lines(spark, root), f"{work}/staged/imports", f"{work}/quarantine")


def _report_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/report_files.parquet")


def load_mixed_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Staged facts from delivered files whose columns differ in order and number."""
    return ld.load_mixed_layouts(spark, _report_files(spark, root), new_work_dir(spark, "mixed-layouts"))


def report_file_check(spark: SparkSession, root: str) -> DataFrame:
    """What each delivered file lacks, and how many of its lines the loader would keep."""
    return mixed_layouts.report_file_check(_report_files(spark, root))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """What each later delivery replaced."""
    return ld.revision_history(raw_lines(spark, root))


def reports_to_potential(spark: SparkSession, root: str, target: str | None = None, staging: str | None = None) -> DataFrame:
    """The potential report from delivered report lines, through all steps between. Fails if
    ``target`` or ``staging`` is given and exists."""
    work = new_work_dir(spark, "reports-to-potential")
    return chain.reports_to_potential(
        spark, raw_lines(spark, root), load_inputs(spark, root), staging or f"{work}/staging", target or f"{work}/report"
    )


CUTOFF = "2024-01-01T00:00:00+00:00"


def report_changes(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """How the deliveries received from ``cutoff`` on change the potential report."""
    work, lines, inputs = new_work_dir(spark, "report-changes"), raw_lines(spark, root), load_inputs(spark, root)
    after = chain.reports_to_potential(spark, lines, inputs, f"{work}/staging", f"{work}/after", earlier={f"{work}/before": cutoff})
    return chain.report_changes(spark.read.parquet(f"{work}/before"), after)


def load_manifest(spark: SparkSession, root: str) -> DataFrame:
    _, _, exports, imports = _load_both(spark, root)
    return ld.load_manifest(exports.unionByName(imports))


def merge_fact_tables(spark: SparkSession, root: str) -> DataFrame:
    exp_path, imp_path, _, _ = _load_both(spark, root)
    target = new_work_dir(spark, "facts")
    return ld.merge_fact_tables(spark, {"exports": exp_path, "imports": imp_path}, f"{target}/tables")


def database_export(spark: SparkSession, root: str) -> DataFrame:
    """Clean export lines and write them to a relational table in batches. The database
    is an embedded Derby database in the shared folder (in-process, no server)."""
    work = new_work_dir(spark, "database")
    url = f"jdbc:derby:{work.removeprefix('file:')}/db;create=true"
    rows = cl.clean_trade(ld.side_lines(raw_lines(spark, root), ld.EXPORTS), passthrough=())
    sinks.replace_jdbc_groups(spark, rows, url, "EXPORTS", ("reporter", "ref_year"))
    table = sinks.read_jdbc(spark, url, "EXPORTS", split_by="ref_year")
    return table.select(
        F.col("ref_year").cast("int"), "reporter", "flow", "partner", "hs_code", F.col("value").cast("double")
    )


# -- facts ---------------------------------------------------------------------------
def canonical_flows(spark: SparkSession, root: str) -> DataFrame:
    return mg.canonical_flows(facts(spark, root))


def slice_flow(spark: SparkSession, root: str, year: int = 2021, flow: str = "Export") -> DataFrame:
    return mg.slice_flow(facts(spark, root), year, flow)


def fact_preview(spark: SparkSession, root: str) -> DataFrame:
    return sinks.preview(facts(spark, root), 1000)


def observed_exports(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).observed


def mirror_discrepancy(spark: SparkSession, root: str) -> DataFrame:
    return cv.mirror_discrepancy(facts(spark, root))


def completed_exports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Exports of all years, with those only partners reported filled in. They are written as a table of
    trade facts that the model can read. Fails if ``target`` is given and exists."""
    table = complete_exports(spark, facts(spark, root), target or f"{new_work_dir(spark, 'completed')}/trade_flows.parquet")
    return table.where("origin IS NOT NULL").select(
        "ref_year", F.col("reporter").alias("exporter"), F.col("partner").alias("importer"), "hs_code", "value", "origin"
    )


def repeated_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reporter-years that a rerun appended twice."""
    return cv.repeated_load_audit(facts(spark, root))


def exporter_product_totals(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).v_ik


def world_product_totals(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).v_k


def bilateral_totals(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).v_ij


def market_product_totals(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).v_jk


def partner_import_totals(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).m_partner


def diversification_products(spark: SparkSession, root: str) -> DataFrame:
    """Products each exporter is well placed to start exporting."""
    return find_diversification(model(spark, root).v_ik)


def constant_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Why each exporter's exports changed from year to year."""
    return split_export_changes(load_table(spark, root, "trade_flows"))


# -- grid ----------------------------------------------------------------------------
GRID_KEY = ("exporter", "importer", "hs_code")


def candidate_grid(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).grid.select(*GRID_KEY, "v_ik", "v_ij", "v_jk", "v_k")


def literal_candidate_grid(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root, literal()).grid.select(*GRID_KEY, "v_ik", "v_ij", "v_jk", "v_k")


def global_share(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).grid.select(*GRID_KEY, "global_share", "export_amount")


def bilateral_estimate(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).grid.select(*GRID_KEY, "s_ij", "v_eq2")


def normalized_estimate(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).grid.select(*GRID_KEY, "norm_factor", "v_ijk")


def market_demand_totals(spark: SparkSession, root: str) -> DataFrame:
    g = model(spark, root).grid
    return g.dropDuplicates(["importer", "hs_code"]).select(
        "importer", "hs_code", "n_jk", F.col("v_jk").alias("base_jk"), (F.col("n_jk") * F.col("v_jk")).alias("base_literal")
    )


def grid_size_estimate(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return gr.grid_size_estimate(m.v_ik, m.v_ij, m.v_jk, m.cfg)


def balanced_bilateral_estimate(spark: SparkSession, root: str) -> DataFrame:
    m = model(spark, root)
    return fit_balanced(spark, m.grid.select(*GRID_KEY, "v_eq2", "v_ij", "v_jk"))


def balanced_fit_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """The groups the balanced estimate fits, the scale between exporters' and importers' reports
    in each, and which groups have no fit."""
    return fit_diagnostics(spark, model(spark, root).grid.select(*GRID_KEY, "v_eq2", "v_ij", "v_jk"))


# -- lookups -------------------------------------------------------------------------
def lookup_validation(spark: SparkSession, root: str) -> DataFrame:
    return cv.lookup_validation(load_inputs(spark, root).lookups())


def tariff_key_repeats(spark: SparkSession, root: str) -> DataFrame:
    return cv.tariff_key_repeats(load_table(spark, root, "tariff_rates"))


def country_lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    i = load_inputs(spark, root)
    return cv.country_lookup_coverage(i.facts, i.gdp, i.population, i.elasticity, i.geo, standard())


def country_name_matches(spark: SparkSession, root: str) -> DataFrame:
    """The spelling each lookup uses for each trading country."""
    i = load_inputs(spark, root)
    return match_names(i.facts, {t: df for t, df in i.lookups().items() if LOOKUP_KEYS[t] == ("country",)})


def product_lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    i = load_inputs(spark, root)
    return cv.product_lookup_coverage(i.facts, i.tariffs, i.substitution)


def gdp_growth(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).gdp_growth


def population_growth(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).population_growth


# -- supply --------------------------------------------------------------------------
def projected_world_totals(spark: SparkSession, root: str) -> DataFrame:
    rows = model(spark, root).supply_base.where(F.col("has_gdp"))
    return rows.groupBy("hs_code").agg(F.sum(F.col("v_ik") * F.col("g_i")).alias("w_k"))


def projected_market_share(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).supply_table.select("exporter", "hs_code", "g_i", "ms")


def trade_balance(spark: SparkSession, root: str) -> DataFrame:
    s = model(spark, root).supply_base
    return s.select("exporter", "hs_code", F.col("v_ik").alias("x_ik"), "m_ik", "tb")


def trade_balance_mirror(spark: SparkSession, root: str) -> DataFrame:
    s = model(spark, root, standard(mirror_trade_balance=True)).supply_base
    return s.select("exporter", "hs_code", F.col("v_ik").alias("x_ik"), "m_ik", "tb")


def trade_balance_by_year(spark: SparkSession, root: str) -> DataFrame:
    s = model(spark, root, standard(all_base_years=True)).supply_base
    return s.select(F.col("base_year").alias("ref_year"), "exporter", "hs_code", F.col("v_ik").alias("x_ik"), "m_ik", "tb")


def supply_tariff_means(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).supply_table.select("exporter", "hs_code", "t_ik", "t_k")


def global_tariff_advantage(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).supply_table.select("exporter", "hs_code", "sigma", "gta")


def supply_index(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).supply_table.select("exporter", "hs_code", "ms", "tb", "supply")


def supply_components(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).supply_rows.select(*GRID_KEY, "ms", "tb", "gta", "v_ijk", "row_weight")


def literal_row_weights(spark: SparkSession, root: str) -> DataFrame:
    rows = model(spark, root, literal()).supply_rows
    return rows.select(
        *GRID_KEY, "n_ik", F.coalesce("tariff_rows", F.lit(0)).cast("bigint").alias("n_tariff"), "row_weight"
    )


def supply_potential_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each exporter's supply position, also written as CSV with a header beside the table
    (``<target>_csv``). Fails if ``target`` is given and exists."""
    summary = rp.supply_potential_summary(model(spark, root).supply_table).coalesce(1)  # one row for each country
    return write_report(spark, summary, "supply-summary", csv=True, target=target)


# -- demand --------------------------------------------------------------------------
def projected_imports(spark: SparkSession, root: str) -> DataFrame:
    g = model(spark, root).grid
    return g.dropDuplicates(["importer", "hs_code"]).select("importer", "hs_code", "g_j", "p_j", "elasticity", "m_jk")


def market_growth_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Importing markets by projected growth of their imports."""
    m = model(spark, root)
    markets = m.grid.dropDuplicates(["importer", "hs_code"]).select("importer", "hs_code", "v_jk", "m_jk", "elasticity")
    return rp.market_growth_outlook(rp.with_importer_figures(markets, m.inputs.gdp, m.gdp_growth, m.inputs.population))


def market_tariff_means(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).grid.select(*GRID_KEY, "t_ijk", "t_jk")


def market_tariff_advantage(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).grid.select(*GRID_KEY, "sigma", "mta")


def pair_distances(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).pairs.select("exporter", "importer", "distance_km", "log_distance")


def mean_log_distance(spark: SparkSession, root: str) -> DataFrame:
    g = model(spark, root).grid
    return g.dropDuplicates(["importer", "hs_code"]).select("importer", "hs_code", "mean_log_distance")


def distance_factor(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).grid.select(*GRID_KEY, "log_distance", "mean_log_distance", "dist_factor")


def demand(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).grid.select(*GRID_KEY, "m_jk", "mta", "dist_factor", "demand")


# -- ease and potential --------------------------------------------------------------
def ease_denominator(spark: SparkSession, root: str) -> DataFrame:
    e = model(spark, root).ease_pairs
    return e.select("exporter", "importer", F.col("ease_denominator").alias("denominator"))


def ease_of_trade(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).ease_pairs.select("exporter", "importer", "v_ij", "ease")


def gravity_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Trade and ease of trade of each pair beside what GDP and distance suggest."""
    m = model(spark, root)
    return fit_gravity(m.pairs, m.inputs.gdp, m.ease_pairs)


def export_potential(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).report.select(*GRID_KEY, "supply", "demand", "ease", "potential")


def unrealized_potential(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root).report.select(*GRID_KEY, "potential", "trade_value", "unrealized")


def write_report(
    spark: SparkSession, report: DataFrame, label: str, csv: bool = False, target: str | None = None
) -> DataFrame:
    """Write a report as a Parquet table (failing if it exists), optionally also as CSV
    files, and return the table read back. Without a ``target`` it goes to a new folder."""
    target = target or f"{new_work_dir(spark, label)}/report"
    sinks.materialize(report, target)
    if csv:
        sinks.materialize(spark.read.parquet(target), f"{target}_csv", fmt="csv")
    return spark.read.parquet(target)


def potential_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Flagship: the full standard report for base year 2021 and target year 2026. Fails if
    ``target`` is given and exists."""
    m = model(spark, root, standard())
    report = write_report(spark, m.report.select(*REPORT_COLUMNS), "potential-report", target=target)
    m.remove_stages()
    return report


def potential_report_literal(spark: SparkSession, root: str) -> DataFrame:
    """The report with the original SQL's formulas; ``row_weight`` says how many copies of
    each row that SQL produces (use ``expand_rows`` to materialize them)."""
    m = model(spark, root, literal(), materialize=True)
    figures = rp.with_importer_figures(m.report, m.inputs.gdp, m.gdp_growth, m.inputs.population)
    report = write_report(spark, figures, "potential-report-literal")
    m.remove_stages()
    return report


# Columns of the original SQL's final table.
EXPANDED_COLUMNS = (
    "exporter", "importer", "hs_code", "ms", "gta", "v_ijk", "mta", "m_jk", "demand",
    "ease_denominator", "ease", "potential", "unrealized", "trade_value",
)


def literal_unrealized_check(spark: SparkSession, root: str) -> DataFrame:
    return rp.unrealized_check(model(spark, root, literal()).report)


def _report(spark: SparkSession, root: str) -> DataFrame:
    return model(spark, root, standard(), materialize=True).report


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_products(_report(spark, root), 10)


def top_markets(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_markets(_report(spark, root), 10)


def top_exporters(spark: SparkSession, root: str) -> DataFrame:
    return rp.top_exporters(_report(spark, root), 5)


def exporter_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.exporter_summary(_report(spark, root))


def new_market_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return rp.new_market_opportunities(_report(spark, root))


def opportunity_backtest(spark: SparkSession, root: str, later_years: tuple[int, ...] = (2022, 2023)) -> DataFrame:
    """How many new-market opportunities became recorded exports in ``later_years``."""
    later = mg.slice_flow(facts(spark, root).where(F.col("ref_year").isin(*later_years)), None)
    later = later.select(F.col("reporter").alias("exporter"), F.col("partner").alias("importer"), "hs_code", "value")
    return rp.opportunity_backtest(new_market_opportunities(spark, root), later)


def trade_outside_model(spark: SparkSession, root: str) -> DataFrame:
    """Recorded exports the report can't assess, by exporter and what is missing."""
    m = model(spark, root)
    return rp.trade_outside_model(m.observed, m.grid.where("recorded"), m.report.where("recorded"))


def growth_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Growth at home and in the markets behind each exporter's potential."""
    m = model(spark, root)
    return rp.growth_contributions(m.report, m.supply_table, m.v_jk)


def potential_by_chapter(spark: SparkSession, root: str) -> DataFrame:
    return rp.potential_by_chapter(_report(spark, root))


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.market_summary(_report(spark, root))


def potential_by_base_year(spark: SparkSession, root: str) -> DataFrame:
    cfg = standard(all_base_years=True, lookup_base_year=2021)
    return rp.potential_by_base_year(model(spark, root, cfg, materialize=True).report)


def potential_shift_by_base_year(spark: SparkSession, root: str) -> DataFrame:
    """How each exporter's total potential moves from one base year to the next."""
    return rp.potential_shift(potential_by_base_year(spark, root))


def expand_rows(report: DataFrame) -> DataFrame:
    """Repeat each literal report row ``row_weight`` times, as the original SQL emits it."""
    return report.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("row_weight").cast("int")))).drop("_copy")
