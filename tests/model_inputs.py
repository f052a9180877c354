"""Builders of small model inputs for tests."""

from __future__ import annotations

from tradelens.sources.tables import LOOKUP_SCHEMAS, FACT_SCHEMA, ModelInputs


def inputs(spark, facts, gdp=(), population=(), elasticity=(), geo=(), tariffs=(), substitution=()) -> ModelInputs:
    def df(rows, schema):
        return spark.createDataFrame(list(rows), schema)

    return ModelInputs(
        facts=df(facts, FACT_SCHEMA),
        gdp=df(gdp, LOOKUP_SCHEMAS["gdp_series"]),
        population=df(population, LOOKUP_SCHEMAS["population_series"]),
        elasticity=df(elasticity, LOOKUP_SCHEMAS["revenue_elasticity"]),
        geo=df(geo, LOOKUP_SCHEMAS["country_geo"]),
        tariffs=df(tariffs, LOOKUP_SCHEMAS["tariff_rates"]),
        substitution=df(substitution, LOOKUP_SCHEMAS["substitution_elasticity"]),
    )


P, Q = "010121", "520100"


def worked_example(spark) -> ModelInputs:
    """Four countries (A, B export; C, D import) and two products, one base year."""
    shipments = [("A", "C", P, 60.0), ("A", "D", P, 20.0), ("A", "D", Q, 20.0), ("B", "C", P, 20.0), ("B", "C", Q, 80.0)]
    facts = [(2021, i, "Export", j, k, v) for i, j, k, v in shipments]
    facts += [(2021, j, "Import", i, k, v) for i, j, k, v in shipments]
    return inputs(
        spark,
        facts,
        gdp=[("A", 100.0, 100.0, 100.0), ("B", 100.0, 100.0, 200.0), ("C", 80.0, 100.0, 121.0), ("D", 100.0, 100.0, 150.0)],
        population=[("A", 10.0, 10.0), ("B", 10.0, 10.0), ("C", 10.0, 10.0), ("D", 10.0, 15.0)],
        elasticity=[("A", 1.0), ("B", 1.0), ("C", 0.5), ("D", 1.0)],
        geo=[("A", 0.0, 0.0), ("B", 0.0, 50.0), ("C", 0.0, 10.0), ("D", 0.0, 20.0)],
        tariffs=[("A", P, 0.1), ("A", Q, 0.0), ("B", P, 0.0), ("B", Q, 0.2)],
        substitution=[(P, 2.0), (Q, 1.0)],
    )
