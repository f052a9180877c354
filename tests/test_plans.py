"""Plan properties: no Python in the model, no cartesian product, filters reach the scan."""

import contextlib
import io

import pytest

from tests.frames import assert_same_rows, spark_rows
from tests.model_inputs import worked_example
from tradelens.config import literal, standard
from tradelens.operators.cleaning import clean_trade
from tradelens.operators.coverage import LookupRejected
from tradelens.operators.grid import expansion_rows
from tradelens.plans import jobs
from tradelens.plans.model import PotentialModel
from tradelens.session import DISCOVERY_KEY, DISCOVERY_TASKS_PER_CORE


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("cfg", [standard(), literal()], ids=["standard", "literal"])
def test_report_plan_is_jvm_only_and_pushes_filters(spark, sf_small, cfg):
    text = plan_text(jobs.model(spark, sf_small, cfg, materialize=False).report)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    scans = [line for line in text.splitlines() if line.startswith("PushedFilters") and "ref_year" in line]
    assert scans and all("EqualTo(ref_year,2021)" in line for line in scans)
    # The fact scan reads only the six fact columns it needs, never the whole file blindly.
    assert "ReadSchema: struct<ref_year:int,reporter:string,flow:string,partner:string,hs_code:string,value:double>" in text


def test_materialized_model_scans_the_facts_once(spark, sf_small):
    model = jobs.model(spark, sf_small, materialize=True)
    text = plan_text(model.base)
    assert "trade_flows" not in text  # the report reads the staged base aggregate
    lazy = plan_text(jobs.model(spark, sf_small, materialize=False).base)
    assert lazy.count("trade_flows.parquet") == 1


def test_grid_windows_reuse_the_product_partitioning(spark, sf_small):
    text = plan_text(jobs.model(spark, sf_small, materialize=False).grid)
    # The (importer, product) statistics come from the product-partitioned expansion: the only
    # exchanges by hs_code are the two explicit repartitions of the small sides.
    assert text.count("hashpartitioning(hs_code#") >= 2


def test_no_sort_or_window_of_the_grid_carries_a_map(spark, sf_small):
    grid = jobs.model(spark, sf_small, materialize=False).grid
    plan = grid._jdf.queryExecution().optimizedPlan()
    stack, windows = [plan], 0
    while stack:
        node = stack.pop()
        children = node.children()
        stack += [children.apply(k) for k in range(children.size())]
        if node.nodeName() == "Window":
            windows += 1
            assert "trade_by_exporter" not in node.output().mkString(" ")
    assert windows


@pytest.mark.parametrize("cfg", [standard(), literal()], ids=["standard", "literal"])
def test_report_streams_grid_rows_without_sorting_or_writing_them(spark, sf_small, cfg):
    model = jobs.model(spark, sf_small, cfg)
    report = plan_text(model.report)
    assert "Window" not in report and "/grid" not in report  # no sorted and no written copy of the grid
    assert report.count("hashpartitioning(exporter#") <= 1  # only the sums for the ease of each pair


@pytest.mark.parametrize("cfg", [standard(), standard(all_base_years=True, lookup_base_year=2021)], ids=["one year", "all years"])
def test_report_sums_the_trade_of_pairs_once(spark, cfg):
    data = worked_example(spark)
    # Names may be missing, rows may come twice, and a year may lack imports.
    odd = [(2021, None, "Export", "C", "010121", 5.0), (2021, "A", "Export", None, "010121", 5.0), (2021, None, "Import", "A", "010121", 5.0), (2020, "A", "Export", "C", "010121", 5.0)]
    data.facts = data.facts.unionByName(data.facts.limit(3)).unionByName(spark.createDataFrame(odd, data.facts.schema))
    staged, lazy = (PotentialModel(spark, data, cfg, materialize=m) for m in (True, False))
    assert "/base" not in plan_text(staged.report)  # reads the staged sides and pairs only
    assert expansion_rows(staged.ik_side, staged.jk_side, cfg) == expansion_rows(staged.v_ik, staged.v_jk, cfg) > 0
    assert_same_rows(spark_rows(staged.report), spark_rows(lazy.report))


def test_trade_totals_do_not_need_sound_lookups(spark):
    data = worked_example(spark)
    data.gdp = data.gdp.unionByName(data.gdp.limit(1))
    assert PotentialModel(spark, data).v_ij.count() > 0


def test_model_refuses_repeated_lookup_keys(spark):
    data = worked_example(spark)
    data.gdp = data.gdp.unionByName(data.gdp.limit(1))
    with pytest.raises(LookupRejected):
        PotentialModel(spark, data).report


def test_results_do_not_depend_on_partitioning(spark):
    data = worked_example(spark)
    a = sorted(tuple(r) for r in PotentialModel(spark, data).report.collect())
    data.facts = data.facts.repartition(5)
    b = sorted(tuple(r) for r in PotentialModel(spark, data, standard(grid_rows_per_partition=1)).report.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        assert all(u == pytest.approx(v, rel=1e-9) for u, v in zip(x[3:], y[3:]) if u is not None)


def test_session_batches_partition_discovery(spark):
    # Folder listing runs in at most a few tasks per core, not one task per partition folder.
    expected = DISCOVERY_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert spark.conf.get(DISCOVERY_KEY) == str(expected)


def test_cleaning_matches_each_number_once(spark, sf_small):
    assert plan_text(clean_trade(jobs.raw_lines(spark, sf_small))).count("RLIKE") == 2  # the year and the value
