"""Matching of country names that differ in case or accents only."""

import unicodedata

from tradelens.operators.names import country_name_matches


def matches(spark, countries, names):
    facts = spark.createDataFrame([(c, countries[0]) for c in countries], "reporter string, partner string")
    lookup = spark.createDataFrame([(n, 1.0) for n in names], "country string, lat double")
    return {r.country: tuple(r)[1:] for r in country_name_matches(facts, {"geo": lookup}).collect()}


def test_matches_worked_by_hand(spark):
    decomposed = unicodedata.normalize("NFD", "Côte")
    names = ["COTE", "Cote", "Norland", "NORLAND", "Sundø", "Bay-East", "Strasse", None, "Norland"]
    found = matches(spark, ["Côte", decomposed, "Norland", "Sundo", "Bay East", "Straße", "sundØ"], names)
    assert found == {
        "Côte": ("geo", "COTE", "folded", 2),
        decomposed: ("geo", "COTE", "folded", 2),
        "Norland": ("geo", "Norland", "exact", 2),
        "Sundo": ("geo", None, "none", 0),
        "Bay East": ("geo", None, "none", 0),
        "Straße": ("geo", "Strasse", "folded", 1),
        "sundØ": ("geo", "Sundø", "folded", 1),
    }


def test_case_and_accents_of_lookups_never_lose_a_country(spark):
    countries = ["Côte d'Ivoire", "Åland", "İzmir", "Straße", "Señora", "São", "Øster", "Unknown"]
    spellings = [str, str.upper, str.lower, str.title, lambda n: unicodedata.normalize("NFD", n), lambda n: n.replace("ô", "o").replace("ñ", "n")]
    lost = {frozenset(c for c, m in matches(spark, countries, [f(c) for c in countries[:-1]]).items() if m[2] == "none") for f in spellings}
    assert lost == {frozenset({"Unknown"})}
