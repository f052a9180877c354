"""Checks on the lookups and the facts: key validation, coverage and data-quality views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.marginals import EXPORT, IMPORT, canonical_flows
from tradelens.sources.tables import LOOKUP_KEYS, REPEATS_ALLOWED


def key_check(df: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """One row: ``rows``, ``null_keys`` and ``repeated_keys`` (distinct non-null keys
    seen on more than one row), from one aggregation by key."""
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("null_key", null_key)
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("null_key"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(~F.col("null_key") & (F.col("n") > 1), True)).cast("bigint").alias("repeated_keys"),
    ).withColumn(
        "accepted",
        (F.col("null_keys") == 0) & ((F.col("repeated_keys") == 0) | F.lit(name in REPEATS_ALLOWED)),
    )


def lookup_validation(lookups: dict[str, DataFrame]) -> DataFrame:
    """One row per lookup table with its key check; all tables in one job."""
    checks = [key_check(df, name, LOOKUP_KEYS[name]) for name, df in lookups.items()]
    return reduce(DataFrame.unionByName, checks)


class LookupRejected(ValueError):
    """A lookup has NULL keys or (outside tariffs) repeated keys."""


def validate_lookups(lookups: dict[str, DataFrame]) -> dict[str, int]:
    """Run the key checks and return each table's row count; raise ``LookupRejected``
    when any table is not accepted, so the model never runs on ambiguous lookups."""
    rows = lookup_validation(lookups).collect()  # one row per lookup table
    bad = [r["table_name"] for r in rows if not r["accepted"]]
    if bad:
        raise LookupRejected(f"lookups with NULL or repeated keys: {sorted(bad)}")
    return {r["table_name"]: int(r["rows"]) for r in rows}


def tariff_key_repeats(tariffs: DataFrame) -> DataFrame:
    """Tariff keys given on more than one row, with what their rates pool."""
    return (
        tariffs.groupBy("country", "hs_code")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("tariff_pct").alias("n_rates"),
            F.min("tariff_pct").alias("min_rate"),
            F.max("tariff_pct").alias("max_rate"),
            F.avg("tariff_pct").alias("mean_rate"),
        )
        .where(F.col("n_rows") >= 2)
    )


def country_lookup_coverage(
    facts: DataFrame, gdp: DataFrame, population: DataFrame, elasticity: DataFrame, geo: DataFrame, cfg
) -> DataFrame:
    """Per trading country (reporter or partner): which lookups have a row for it and
    whether the values the model needs are present."""
    countries = facts.select(F.col("reporter").alias("country")).union(
        facts.select(F.col("partner").alias("country"))
    ).distinct()

    def flag(df: DataFrame, name: str, needed: list[str]) -> DataFrame:
        ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in needed])
        return df.select("country", F.lit(True).alias(f"has_{name}"), ok.alias(f"ok_{name}"))

    out = countries
    for df, name, needed in (
        (gdp, "gdp", [f"gdp_{cfg.lookup_year}"]),
        (population, "population", [f"pop_{cfg.lookup_year}"]),
        (elasticity, "elasticity", ["elasticity"]),
        (geo, "geo", ["lat", "lon"]),
    ):
        out = out.join(flag(df, name, needed), "country", "left")
    names = ("gdp", "population", "elasticity", "geo")
    usable = reduce(lambda a, b: a & b, [F.coalesce(F.col(f"ok_{n}"), F.lit(False)) for n in names])
    return out.select(
        "country",
        *[F.coalesce(F.col(f"has_{n}"), F.lit(False)).alias(f"has_{n}") for n in names],
        usable.alias("usable"),
    )


def product_lookup_coverage(facts: DataFrame, tariffs: DataFrame, substitution: DataFrame) -> DataFrame:
    """Per traded product: whether it has a sigma and how many countries give a rate."""
    products = facts.select("hs_code").distinct()
    sigma = substitution.where(F.col("sigma").isNotNull()).select("hs_code", F.lit(True).alias("has_sigma"))
    rates = (
        tariffs.where(F.col("tariff_pct").isNotNull())
        .groupBy("hs_code")
        .agg(F.countDistinct("country").alias("n_tariff_countries"))
    )
    return (
        products.join(sigma, "hs_code", "left")
        .join(rates, "hs_code", "left")
        .select(
            "hs_code",
            F.coalesce("has_sigma", F.lit(False)).alias("has_sigma"),
            F.coalesce("n_tariff_countries", F.lit(0)).cast("bigint").alias("n_tariff_countries"),
        )
    )


def mirror_discrepancy(facts: DataFrame) -> DataFrame:
    """Exports as reported by the exporter beside imports as reported by the importer,
    per (year, exporter, importer, product), all years."""
    flows = canonical_flows(facts)
    key = ["ref_year", "exporter", "importer", "hs_code"]
    exp = (
        flows.where(F.col("flow") == EXPORT)
        .select("ref_year", F.col("reporter").alias("exporter"), F.col("partner").alias("importer"), "hs_code", "value")
        .groupBy(*key)
        .agg(F.sum("value").alias("export_value"))
    )
    imp = (
        flows.where(F.col("flow") == IMPORT)
        .select("ref_year", F.col("partner").alias("exporter"), F.col("reporter").alias("importer"), "hs_code", "value")
        .groupBy(*key)
        .agg(F.sum("value").alias("import_value"))
    )
    ratio = F.when(F.col("export_value") != 0, F.try_divide("import_value", "export_value"))
    return exp.join(imp, key, "full").withColumn("ratio", ratio)


def repeated_load_audit(facts: DataFrame) -> DataFrame:
    """Reporter-years with whole rows that occur more than once, as a rerun of an appending load
    leaves them: their rows, the repeats beyond the first copy, and the value of both."""
    copies = facts.groupBy("reporter", "flow", "ref_year", "partner", "hs_code", "value").agg(F.count(F.lit(1)).alias("n"))
    more = F.col("n") - 1
    return (
        copies.groupBy("reporter", "flow", "ref_year")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(more).alias("n_repeats"),
            F.sum(F.col("n") * F.col("value")).alias("total_value"),
            F.sum(F.when(more > 0, more * F.col("value"))).alias("repeated_value"),
        )
        .where("n_repeats > 0")
    )
