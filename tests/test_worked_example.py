"""The four-country, two-product example worked by hand for both profiles."""

import pytest

from tests.model_inputs import P, Q, worked_example
from tradelens.config import literal, standard
from tradelens.plans.model import PotentialModel

COMMON = {  # i j k: v_ijk, mta, dist_factor, trade_value
    ("A", "C", P): (56.470588, 0.911157, 0.5, 60.0),
    ("A", "C", Q): (10.434783, 1.1, 0.5, None),
    ("A", "D", P): (20.0, 1.0, 1.0, 20.0),
    ("A", "D", Q): (20.0, 1.0, 1.0, 20.0),
    ("B", "C", P): (23.529412, 1.1025, 0.5, 20.0),
    ("B", "C", Q): (69.565217, 0.916667, 0.5, 80.0),
}

STANDARD = {  # ms, gta, m_jk, demand, ease, potential, unrealized
    ("A", "C", P): (0.666667, 1.097506, 88, 40.090909, 1.580735, 42.248737, 0),
    ("A", "C", Q): (0.111111, 0.909091, 88, 48.4, 1.580735, 8.500842, 8.500842),
    ("A", "D", P): (0.666667, 1.097506, 30, 30, 2, 40, 20),
    ("A", "D", Q): (0.111111, 0.909091, 30, 30, 2, 6.666667, 0),
    ("B", "C", P): (0.333333, 0.907029, 88, 48.51, 2.621003, 42.381618, 22.381618),
    ("B", "C", Q): (0.888889, 1.090909, 88, 40.333333, 2.621003, 93.967810, 13.967810),
}

LITERAL = {  # row_weight, ms, gta, m_jk, demand, ease, potential, unrealized
    ("A", "C", P): (2, 0.4, 1.063477, 176, 80.181818, 0.676250, 21.689191, 0),
    ("A", "C", Q): (2, 0.1, 0.9375, 176, 96.8, 0.124959, 1.209606, 0),
    ("A", "D", P): (2, 0.4, 1.063477, 30, 30, 0.666667, 8, 0),
    ("A", "D", Q): (2, 0.1, 0.9375, 30, 30, 0.666667, 2, 0),
    ("B", "C", P): (1, 0.2, 0.878906, 176, 97.02, 0.280321, 5.439352, 0),
    ("B", "C", Q): (1, 0.8, 1.125, 176, 80.666667, 0.828776, 53.483655, 0),
}


def _report(spark, cfg):
    rows = PotentialModel(spark, worked_example(spark), cfg).report.collect()
    return {(r["exporter"], r["importer"], r["hs_code"]): r for r in rows}


def _close(actual, expected):
    if expected is None:
        return actual is None
    return actual == pytest.approx(expected, abs=2e-6)


@pytest.mark.parametrize("profile", ["standard", "literal"])
def test_common_columns(spark, profile):
    report = _report(spark, standard() if profile == "standard" else literal())
    assert set(report) == set(COMMON)
    for key, (v_ijk, mta, dist, trade) in COMMON.items():
        r = report[key]
        assert _close(r["v_ijk"], v_ijk) and _close(r["mta"], mta) and _close(r["dist_factor"], dist), key
        assert _close(r["trade_value"], trade), key
        assert r["tb"] == 1.0


def test_standard_profile(spark):
    report = _report(spark, standard())
    for key, expected in STANDARD.items():
        r = report[key]
        got = (r["ms"], r["gta"], r["m_jk"], r["demand"], r["ease"], r["potential"], r["unrealized"])
        assert all(_close(a, e) for a, e in zip(got, expected)), (key, got)


def test_literal_profile(spark):
    report = _report(spark, literal())
    for key, expected in LITERAL.items():
        r = report[key]
        got = (r["row_weight"], r["ms"], r["gta"], r["m_jk"], r["demand"], r["ease"], r["potential"], r["unrealized"])
        assert all(_close(a, e) for a, e in zip(got, expected)), (key, got)
