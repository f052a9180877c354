"""Conservation laws and bounds on random positive, complete inputs."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.model_inputs import inputs
from tradelens.config import literal, standard
from tradelens.plans.model import PotentialModel

COUNTRIES = ["A", "B", "C", "D"]
PRODUCTS = ["010101", "020202", "030303"]
COORDS = {"A": (0.0, 0.0), "B": (10.0, 40.0), "C": (-20.0, 100.0), "D": (45.0, -60.0)}

shipments = st.dictionaries(
    keys=st.tuples(st.sampled_from(COUNTRIES), st.sampled_from(COUNTRIES), st.sampled_from(PRODUCTS)).filter(lambda t: t[0] != t[1]),
    values=st.integers(min_value=1, max_value=400).map(lambda v: v / 16),
    min_size=3,
    max_size=14,
)
tariff = st.integers(min_value=0, max_value=30).map(lambda v: v / 100)


def build(spark, ships, rates):
    facts = [(2021, i, "Export", j, k, v) for (i, j, k), v in ships.items()]
    facts += [(2021, j, "Import", i, k, v) for (i, j, k), v in ships.items()]
    return inputs(
        spark,
        facts,
        gdp=[(c, 100.0, 100.0, 100.0) for c in COUNTRIES],  # no growth anywhere
        population=[(c, 10.0, 10.0) for c in COUNTRIES],
        elasticity=[(c, 1.0) for c in COUNTRIES],
        geo=[(c, *COORDS[c]) for c in COUNTRIES],
        tariffs=[(c, k, rates[(n * 7 + m) % len(rates)]) for n, c in enumerate(COUNTRIES) for m, k in enumerate(PRODUCTS)],
        substitution=[(k, 1.5 + m) for m, k in enumerate(PRODUCTS)],
    )


SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(ships=shipments, rates=st.lists(tariff, min_size=3, max_size=3))
def test_standard_laws(spark, ships, rates):
    model = PotentialModel(spark, build(spark, ships, rates), standard())
    grid = model.grid.collect()
    v_ij = defaultdict(float)
    for (i, j, _), v in ships.items():
        v_ij[(i, j)] += v
    eq2, ijk, v_jk = defaultdict(float), defaultdict(float), {}
    for r in grid:
        eq2[(r.exporter, r.importer)] += r.v_eq2
        ijk[(r.importer, r.hs_code)] += r.v_ijk
        v_jk[(r.importer, r.hs_code)] = r.v_jk
        assert 0 <= r.tb <= 1
        assert r.dist_factor is None or 0 < r.dist_factor <= 1
    for pair, total in eq2.items():
        assert total == pytest.approx(v_ij[pair], rel=1e-9)
    for market, total in ijk.items():
        assert total == pytest.approx(v_jk[market], rel=1e-9)
    shares = defaultdict(float)
    for r in model.supply_table.collect():
        shares[r.hs_code] += r.ms
    assert all(s == pytest.approx(1.0, rel=1e-9) for s in shares.values())
    report = model.report.collect()
    assert len({(r.exporter, r.importer, r.hs_code) for r in report}) == len(report)
    potential = defaultdict(float)
    for r in report:
        assert r.potential is not None
        potential[(r.exporter, r.importer)] += r.potential
        assert 0 <= r.unrealized <= r.potential + 1e-9
    for pair, total in potential.items():
        assert total == pytest.approx(v_ij[pair], rel=1e-9)


@SETTINGS
@given(ships=shipments, rates=st.lists(tariff, min_size=3, max_size=3))
def test_literal_laws(spark, ships, rates):
    model = PotentialModel(spark, build(spark, ships, rates), literal())
    weighted = defaultdict(float)
    for r in model.report.collect():
        assert r.unrealized == pytest.approx(0.0, abs=1e-9)
        assert r.potential <= r.v_ijk * (1 + 1e-9)
    for r in model.grid.where("has_gdp").collect():
        weighted[r.hs_code] += r.ms
    assert all(s == pytest.approx(1.0, rel=1e-9) for s in weighted.values())
