"""Changes of exports against results worked by hand."""

import pytest

from tradelens.operators.market_share import constant_market_share
from tradelens.sources.tables import FACT_SCHEMA

P, Q = "010121", "520100"
PARTS = ("world_growth", "product_mix", "market_mix", "new_markets", "competitiveness")


def split(spark, facts):
    rows = constant_market_share(spark.createDataFrame(facts, FACT_SCHEMA)).collect()
    assert all(sum(r[p] for p in PARTS) == pytest.approx(r.exports - r.exports_before) for r in rows)
    return {(r.exporter, r.ref_year): tuple(round(r[p], 9) for p in PARTS) for r in rows}


def test_parts_of_a_change(spark):
    facts = [
        (2020, "A", "Export", "C", P, 60.0), (2020, "A", "export", "C", P, 40.0), (2020, "B", "Export", "C", P, 100.0),
        (2020, "B", "Export", "D", P, 100.0), (2020, "A", "Export", "C", Q, 100.0),
        # All trade grows from 400 to 600: P from 300 to 450, of it C from 200 to 400, and Q from 100 to 150.
        (2021, "A", "Export", "C", P, 300.0), (2021, "B", "Export", "C", P, 100.0), (2021, "B", "Export", "D", P, 50.0),
        (2021, "A", "Export", "D", Q, 30.0), (2021, "E", "Export", "C", Q, 120.0),
        (2021, "E", "Import", "C", Q, 999.0), (2021, "B", "Export", "C", Q, -5.0), (2021, "B", "Export", "C", "TOTAL", 500.0),
        (2023, "A", "Export", "C", P, 10.0),  # no trade the year before
    ]
    assert split(spark, facts) == {
        ("A", 2021): (100.0, 0.0, 20.0, 30.0, -20.0),  # at constant shares 200 of P and 120 of Q
        ("B", 2021): (100.0, 0.0, -50.0, 0.0, -100.0),
        ("E", 2021): (0.0, 0.0, 0.0, 0.0, 120.0),
    }


def test_product_that_is_no_longer_traded(spark):
    facts = [(2020, "A", "Export", "C", P, 10.0), (2020, "B", "Export", "C", Q, 10.0), (2021, "B", "Export", "C", Q, 40.0)]
    assert split(spark, facts) == {("A", 2021): (10.0, -20.0, 0.0, 0.0, 0.0), ("B", 2021): (10.0, 20.0, 0.0, 0.0, 0.0)}


def test_no_facts(spark):
    assert split(spark, []) == {}
