"""The job from delivered lines to the report, and summaries built on its results."""

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, spark_rows
from tests.model_inputs import worked_example
from tradelens.operators.cleaning import rejected_lines
from tradelens.operators.coverage import LookupRejected, repeated_load_audit
from tradelens.operators.reports import growth_contributions, opportunity_backtest, power_of_ten, supply_potential_summary
from tradelens.plans import chain, jobs
from tradelens.plans.model import PotentialModel
from tradelens.sources.tables import FACT_SCHEMA, load_inputs


def test_chain_ignores_order_and_refuses_repeated_lookup_keys(spark, sf_small, tmp_path):
    lines, inputs = jobs.raw_lines(spark, sf_small), load_inputs(spark, sf_small)
    shuffled = lines.withColumn("received_at", F.expr("timestamp_micros(xxhash64(source_file) % 1000000)")).orderBy(F.hash("line_no"))
    run = lambda rows, name: chain.reports_to_potential(spark, rows, inputs, str(tmp_path / f"{name}-staging"), str(tmp_path / name))
    assert_same_rows(spark_rows(run(lines, "a")), spark_rows(run(shuffled, "b")), rtol=1e-6)
    inputs.gdp = inputs.gdp.unionByName(inputs.gdp)
    with pytest.raises(LookupRejected):
        run(lines, "c")
    assert not (tmp_path / "c-staging").exists()


def test_changes_between_reports(spark, sf_small):
    found = jobs.report_changes(spark, sf_small).toPandas()
    assert found.is_new.any() and not found.is_new.all()
    assert found[found.is_new].potential_before.isna().all()


def test_changes_load_the_lines_once(spark, sf_small, monkeypatch):
    loads = []
    for side in ("export_load", "import_load"):
        load = getattr(chain.ld, side)
        monkeypatch.setattr(chain.ld, side, lambda *a, load=load, side=side, **k: loads.append(side) or load(*a, **k))
    jobs.report_changes(spark, sf_small)
    assert sorted(loads) == ["export_load", "import_load"]


def test_earlier_report_equals_one_from_the_earlier_lines(spark, sf_small, tmp_path):
    lines, inputs = jobs.raw_lines(spark, sf_small).where("ref_year = '2021'"), load_inputs(spark, sf_small)
    # Some arrival times are missing, also within a file, and some lines come twice.
    lines = lines.withColumn("received_at", F.when(F.col("line_no") % 7 != 0, F.col("received_at")))
    lines = lines.unionByName(lines.where("line_no % 5 = 0"))
    alone = chain.reports_to_potential(
        spark, lines.where(F.col("received_at") < F.lit(jobs.CUTOFF).cast("timestamp")), inputs, str(tmp_path / "a-staging"), str(tmp_path / "a")
    )
    earlier = {str(tmp_path / "b-earlier"): jobs.CUTOFF, str(tmp_path / "b-none"): "1900-01-01T00:00:00+00:00"}
    whole = chain.reports_to_potential(spark, lines, inputs, str(tmp_path / "b-staging"), str(tmp_path / "b"), earlier)
    found = spark.read.parquet(str(tmp_path / "b-earlier"))
    assert 0 < found.count() < whole.count()
    assert_same_rows(spark_rows(found), spark_rows(alone), rtol=1e-6)
    assert spark.read.parquet(str(tmp_path / "b-none")).count() == 0


def test_triple_copies_are_audited(spark):
    row = lambda partner, value, flow="Export": (2021, "A", flow, partner, "010121", value)
    rows = [row("B", 2.0)] * 3 + [row("C", 5.0)] * 2 + [row("D", 7.0), row("B", 3.0), row("B", 1.0, "export"), row("B", 1.0, "Import")]
    found = repeated_load_audit(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("A", "Export", 2021, 7, 3, 26.0, 9.0)]


def test_powers_of_ten(spark):
    values = [float(f"1e{b}") for b in range(-12, 16)] + [999.9999999999999, 1000.0000000000001, 0.5, 9.999999999999998]
    found = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(power_of_ten(F.col("v"))).collect()]
    assert found == [*range(-12, 16), 2, 3, -1, 0]


def test_backtest_counts_later_exports(spark):
    open_markets = spark.createDataFrame([("A", "B", "p", 150.0), ("A", "C", "p", 999.0), ("A", "D", "p", 0.02)], "exporter string, importer string, hs_code string, potential double")
    later = spark.createDataFrame([("A", "B", "p", 4.0), ("A", "B", "p", 6.0), ("A", "C", "p", 0.0), ("Z", "D", "p", 9.0)], "exporter string, importer string, hs_code string, value double")
    found = {r.band: tuple(r)[1:] for r in opportunity_backtest(open_markets, later).collect()}
    assert found == {2: (2, 1, 0.5, 1149.0, 10.0), -2: (1, 0, 0.0, 0.02, 0.0)}


def test_supply_summary_by_hand_and_as_csv(spark, sf_small, tmp_path):
    rows = [("A", "q", 5.0, 1.0, 0.2), ("A", "p", 3.0, 0.5, 0.2 + 1e-12), ("A", "r", 1.0, 1.0, None), ("B", "p", 2.0, 1.0, None)]
    supply = spark.createDataFrame(rows, "exporter string, hs_code string, v_ik double, tb double, supply double")
    found = {r.exporter: tuple(r)[1:] for r in supply_potential_summary(supply).collect()}
    assert found == {"A": (3, 2, 9.0, "p", 0.2 + 1e-12), "B": (1, 1, 2.0, None, None)}
    target = str(tmp_path / "summary")
    table = jobs.supply_potential_summary(spark, sf_small, target)
    written = spark.read.option("header", True).schema(table.schema).csv(f"{target}_csv")
    assert_same_rows(spark_rows(written), spark_rows(table))


def test_nothing_grows_in_a_still_world(spark):
    inputs = worked_example(spark)
    inputs.gdp = inputs.gdp.withColumn("gdp_2026", F.col("gdp_2021"))
    inputs.population = inputs.population.withColumn("pop_2026", F.col("pop_2021"))
    model = PotentialModel(spark, inputs)
    found = growth_contributions(model.report, model.supply_table, model.v_jk).collect()
    assert {r.exporter for r in found} == {"A", "B"}
    for r in found:
        assert (r.supply_growth, r.market_growth, r.base_potential) == pytest.approx((1.0, 1.0, r.potential_2026))
