"""Completed exports, diversification products and the gravity benchmark on small invented tables."""

import math
import random

import numpy as np
import pytest

from tests.model_inputs import inputs
from tradelens.config import standard
from tradelens.operators import diversification
from tradelens.operators.completion import complete_exports, exact_medians
from tradelens.operators.gravity import gravity_benchmark
from tradelens.plans.model import PotentialModel
from tradelens.sources.tables import FACT_SCHEMA

P, Q = "010121", "520100"


def test_medians_match_sorting(spark, tmp_path):
    rng = random.Random(3)
    groups = {k: [rng.choice([1.0, 1.0, rng.random()]) for _ in range(n)] for k, n in ((1, 501), (2, 500), (3, 1), (4, 2), (None, 7))}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k int, v double").repartition(5)
    found = {r.k: r["median"] for r in exact_medians(rows, "k", "v", f"file:{tmp_path}/values").collect()}
    assert {k: found.get(k) for k in groups if k} == pytest.approx({k: float(np.median(v)) for k, v in groups.items() if k})


def test_exports_are_completed_and_feed_the_model(spark, tmp_path):
    facts = [
        (2021, "A", "Export", "C", P, 100.0), (2021, "C", "import", "A", P, 110.0),  # freight 1.1
        (2021, "A", "Export", "C", Q, 100.0), (2021, "C", "Import", "A", Q, 130.0),  # freight 1.3
        (2021, "A", "Export", "D", P, 0.0), (2021, "D", "Import", "A", P, 50.0),  # reported as 0
        (2021, "D", "Import", "B", P, 240.0),  # B reports nothing
        (2020, "D", "Import", "B", P, 7.0),  # no freight known
    ]
    table = complete_exports(spark, spark.createDataFrame(facts, FACT_SCHEMA), f"file:{tmp_path}/facts")
    found = {(r.ref_year, r.reporter, r.partner, r.hs_code): (round(r.value, 9), r.origin) for r in table.where("origin IS NOT NULL").collect()}
    assert found == {
        (2021, "A", "C", P): (100.0, "exporter"), (2021, "A", "C", Q): (100.0, "exporter"), (2021, "A", "D", P): (0.0, "exporter"),
        (2021, "B", "D", P): (200.0, "partner"), (2020, "B", "D", P): (7.0, "partner"),
    }
    given = inputs(spark, [])
    given.facts = table.select(*FACT_SCHEMA.fieldNames())
    model = PotentialModel(spark, given, standard())
    assert {r.exporter: r.v_ik for r in model.v_ik.where("hs_code = '010121'").collect()} == pytest.approx({"A": 100.0, "B": 200.0})
    assert {r.importer: r.v_jk for r in model.v_jk.where("hs_code = '010121'").collect()} == {"C": 110.0, "D": 290.0}


def test_density_by_hand(spark):
    # A and B are strong in x and y, C in z only, D in y and z.
    rows = [("A", "x", 10.0), ("A", "y", 10.0), ("B", "x", 10.0), ("B", "y", 10.0), ("C", "z", 30.0), ("D", "y", 10.0), ("D", "z", 10.0), ("D", "x", 0.0)]
    found = {(r.exporter, r.hs_code): r for r in diversification.diversification_products(spark.createDataFrame(rows, "exporter string, hs_code string, v_ik double")).collect()}
    # Closeness: x-y 2/3 (A, B of y's three), y-z 1/3 (D), x-z 0.
    assert {k: r.density for k, r in found.items()} == pytest.approx({
        ("A", "z"): 1.0, ("B", "z"): 1.0, ("C", "x"): 0.0, ("C", "y"): 1 / 3, ("D", "x"): 1.0,
    })
    assert all(r.rca == 0 for r in found.values()) and found["D", "x"].world_exports == 20


def test_density_does_not_depend_on_blocks(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(f"c{i}", f"p{k}", rng.random() ** 4) for i in range(12) for k in range(40) if rng.random() < 0.4]
    v_ik = spark.createDataFrame(rows, "exporter string, hs_code string, v_ik double")

    def densities():
        return {(r.exporter, r.hs_code): r.density for r in diversification.diversification_products(v_ik).collect()}

    whole = densities()
    monkeypatch.setattr(diversification, "BLOCK_PRODUCTS", 7)
    assert densities() == pytest.approx(whole) and all(0 <= d <= 1 for d in whole.values())


@pytest.mark.parametrize("same_distance", [False, True])
def test_gravity_fit_matches_least_squares(spark, same_distance):
    rng = random.Random(5)
    gdp = {f"c{i}": rng.uniform(1, 1e6) for i in range(9)} | {"none": 0.0}
    pairs = [(a, b, rng.uniform(1, 1e5), 7.0 if same_distance else rng.uniform(4, 9)) for a in gdp for b in gdp if a != b]
    used = [p for p in pairs if "none" not in p]
    x = np.array([[1, math.log(gdp[a]), math.log(gdp[b]), d] for a, b, _, d in used])
    y = np.log([v for _, _, v, _ in used])
    expected = dict(zip([p[:2] for p in used], np.exp(x @ np.linalg.lstsq(x, y, rcond=None)[0]), strict=True))
    odd = [("c1", "zz", 5.0, 5.0), ("c1", "c1", -5.0, 5.0), ("c2", "c2", 5.0, None)]
    frame = spark.createDataFrame(pairs + odd, "exporter string, importer string, v_ij double, log_distance double")
    ease = spark.createDataFrame([("c0", "c1", 2.5)], "exporter string, importer string, ease double")

    def fit(scale):
        return gravity_benchmark(frame, spark.createDataFrame([(c, g * scale) for c, g in gdp.items()], "country string, gdp_2021 double"), ease).collect()

    found = fit(1.0)
    assert {(r.exporter, r.importer): r.expected for r in found} == pytest.approx(expected, rel=1e-7)
    assert abs(sum(math.log(r.ratio) for r in found)) < 1e-6
    assert {(r.exporter, r.importer): r.expected for r in fit(0.01)} == pytest.approx(expected, rel=1e-7)
    assert {(r.exporter, r.importer): r.ease for r in found if r.ease is not None} == {("c0", "c1"): 2.5}


def test_empty_tables(spark, tmp_path):
    assert diversification.diversification_products(spark.createDataFrame([], "exporter string, hs_code string, v_ik double")).count() == 0
    assert complete_exports(spark, spark.createDataFrame([], FACT_SCHEMA), f"file:{tmp_path}/none").count() == 0
    pairs = spark.createDataFrame([], "exporter string, importer string, v_ij double, log_distance double")
    gdp = spark.createDataFrame([], "country string, gdp_2021 double")
    assert gravity_benchmark(pairs, gdp, spark.createDataFrame([], "exporter string, importer string, ease double")).count() == 0
