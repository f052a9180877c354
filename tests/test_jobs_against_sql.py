"""Every job with a SQL statement of its result gives the same rows as that statement."""

import pytest

from tests.frames import assert_same_rows, run_sql, spark_rows
from tradelens.plans import duckdb_sql as q
from tradelens.plans import jobs

CASES = {
    "select_trade_columns": q.SELECT_TRADE_COLUMNS,
    "drop_repeated_headers": q.DROP_REPEATED_HEADERS,
    "drop_incomplete": q.DROP_INCOMPLETE,
    "cast_trade_types": q.CAST_TRADE_TYPES,
    "keep_hs6": q.KEEP_HS6,
    "drop_world_partner": q.DROP_WORLD_PARTNER,
    "quarantine_bad_lines": q.QUARANTINE_BAD_LINES,
    "export_load": q.EXPORT_LOAD,
    "import_load": q.IMPORT_LOAD,
    "merge_fact_tables": q.MERGE_FACT_TABLES,
    "load_manifest": q.LOAD_MANIFEST,
    "database_export": q.DATABASE_EXPORT,
    "revision_history": q.REVISION_HISTORY,
    "repeated_load_audit": q.REPEATED_LOAD_AUDIT,
    "country_name_matches": q.COUNTRY_NAME_MATCHES,
    "opportunity_backtest": q.OPPORTUNITY_BACKTEST,
    "supply_potential_summary": q.SUPPLY_POTENTIAL_SUMMARY,
    "market_growth_outlook": q.MARKET_GROWTH_OUTLOOK,
    "trade_outside_model": q.TRADE_OUTSIDE_MODEL,
    "growth_contributions": q.GROWTH_CONTRIBUTIONS,
    "completed_exports": q.COMPLETED_EXPORTS,
    "diversification_products": q.DIVERSIFICATION_PRODUCTS,
    "constant_market_share": q.CONSTANT_MARKET_SHARE,
    "gravity_benchmark": q.GRAVITY_BENCHMARK,
    "reports_to_potential": q.REPORTS_TO_POTENTIAL,
    "canonical_flows": q.CANONICAL_FLOWS,
    "slice_flow": q.SLICE_FLOW,
    "fact_preview": q.FACT_PREVIEW,
    "observed_exports": q.OBSERVED_EXPORTS,
    "exporter_product_totals": q.EXPORTER_PRODUCT_TOTALS,
    "world_product_totals": q.WORLD_PRODUCT_TOTALS,
    "bilateral_totals": q.BILATERAL_TOTALS,
    "market_product_totals": q.MARKET_PRODUCT_TOTALS,
    "partner_import_totals": q.PARTNER_IMPORT_TOTALS,
    "mirror_discrepancy": q.MIRROR_DISCREPANCY,
    "trade_balance_by_year": q.TRADE_BALANCE_BY_YEAR,
    "tariff_key_repeats": q.TARIFF_KEY_REPEATS,
    "lookup_validation": q.LOOKUP_VALIDATION,
    "country_lookup_coverage": q.COUNTRY_LOOKUP_COVERAGE,
    "product_lookup_coverage": q.PRODUCT_LOOKUP_COVERAGE,
    "gdp_growth": q.GDP_GROWTH,
    "population_growth": q.POPULATION_GROWTH,
    "candidate_grid": q.CANDIDATE_GRID,
    "global_share": q.GLOBAL_SHARE,
    "bilateral_estimate": q.BILATERAL_ESTIMATE,
    "normalized_estimate": q.NORMALIZED_ESTIMATE,
    "market_demand_totals": q.MARKET_DEMAND_TOTALS,
    "grid_size_estimate": q.GRID_SIZE_ESTIMATE,
    "projected_world_totals": q.PROJECTED_WORLD_TOTALS,
    "projected_market_share": q.PROJECTED_MARKET_SHARE,
    "trade_balance": q.TRADE_BALANCE,
    "trade_balance_mirror": q.TRADE_BALANCE_MIRROR,
    "supply_tariff_means": q.SUPPLY_TARIFF_MEANS,
    "global_tariff_advantage": q.GLOBAL_TARIFF_ADVANTAGE,
    "supply_index": q.SUPPLY_INDEX,
    "supply_components": q.SUPPLY_COMPONENTS,
    "projected_imports": q.PROJECTED_IMPORTS,
    "market_tariff_means": q.MARKET_TARIFF_MEANS,
    "market_tariff_advantage": q.MARKET_TARIFF_ADVANTAGE,
    "pair_distances": q.PAIR_DISTANCES,
    "mean_log_distance": q.MEAN_LOG_DISTANCE,
    "distance_factor": q.DISTANCE_FACTOR,
    "demand": q.DEMAND,
    "ease_denominator": q.EASE_DENOMINATOR,
    "ease_of_trade": q.EASE_OF_TRADE,
    "export_potential": q.EXPORT_POTENTIAL,
    "unrealized_potential": q.UNREALIZED_POTENTIAL,
    "potential_report": q.POTENTIAL_REPORT,
    "top_products": q.TOP_PRODUCTS,
    "top_markets": q.TOP_MARKETS,
    "top_exporters": q.TOP_EXPORTERS,
    "exporter_summary": q.EXPORTER_SUMMARY,
    "new_market_opportunities": q.NEW_MARKET_OPPORTUNITIES,
    "potential_by_chapter": q.POTENTIAL_BY_CHAPTER,
    "market_summary": q.MARKET_SUMMARY,
    "potential_by_base_year": q.POTENTIAL_BY_BASE_YEAR,
    "potential_shift_by_base_year": q.POTENTIAL_SHIFT_BY_BASE_YEAR,
    "literal_candidate_grid": q.LITERAL_CANDIDATE_GRID,
    "literal_row_weights": q.LITERAL_ROW_WEIGHTS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf_small, name):
    actual = spark_rows(getattr(jobs, name)(spark, sf_small))
    expected = run_sql(sf_small, CASES[name])
    assert_same_rows(actual, expected)
