"""Table schemas and loaders.

Every table is read with an explicit schema (never inferred), so codes keep their leading
zeros and a changed file layout fails loudly instead of shifting columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw report lines, all text as delivered, with the file and line they came from.
RAW_LINE_SCHEMA = _schema(
    ("source_file", S), ("line_no", I), ("received_at", TS),
    ("ref_year", S), ("reporter_desc", S), ("flow_desc", S), ("partner_desc", S),
    ("cmd_code", S), ("cmd_desc", S), ("primary_value", S), ("qty", S), ("qty_unit", S),
    ("note", S),
)
RAW_TRADE_COLUMNS = ("ref_year", "reporter_desc", "flow_desc", "partner_desc", "cmd_code", "primary_value")

# Cleaned trade facts (staged table and the fact tables the model reads).
FACT_SCHEMA = _schema(
    ("ref_year", I), ("reporter", S), ("flow", S), ("partner", S), ("hs_code", S), ("value", D),
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "gdp_series": _schema(("country", S), ("gdp_2020", D), ("gdp_2021", D), ("gdp_2026", D)),
    "population_series": _schema(("country", S), ("pop_2021", D), ("pop_2026", D)),
    "revenue_elasticity": _schema(("country", S), ("elasticity", D)),
    "country_geo": _schema(("country", S), ("lat", D), ("lon", D)),
    "tariff_rates": _schema(("country", S), ("hs_code", S), ("tariff_pct", D)),
    "substitution_elasticity": _schema(("hs_code", S), ("sigma", D)),
}

# Key columns of each lookup; only tariff_rates may repeat a key.
LOOKUP_KEYS: dict[str, tuple[str, ...]] = {
    "gdp_series": ("country",),
    "population_series": ("country",),
    "revenue_elasticity": ("country",),
    "country_geo": ("country",),
    "tariff_rates": ("country", "hs_code"),
    "substitution_elasticity": ("hs_code",),
}
REPEATS_ALLOWED = frozenset({"tariff_rates"})

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "trade_lines": RAW_LINE_SCHEMA,
    "trade_flows": FACT_SCHEMA,
    **LOOKUP_SCHEMAS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a table folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class ModelInputs:
    """The facts and the six lookups the model reads.

    ``row_counts`` holds the validated row count of each lookup (see
    ``operators.coverage.validate_lookups``); joins broadcast a lookup only when its
    count is known and under the configured limit.
    """

    facts: DataFrame
    gdp: DataFrame
    population: DataFrame
    elasticity: DataFrame
    geo: DataFrame
    tariffs: DataFrame
    substitution: DataFrame
    row_counts: dict[str, int] = field(default_factory=dict)

    def lookups(self) -> dict[str, DataFrame]:
        return {
            "gdp_series": self.gdp,
            "population_series": self.population,
            "revenue_elasticity": self.elasticity,
            "country_geo": self.geo,
            "tariff_rates": self.tariffs,
            "substitution_elasticity": self.substitution,
        }


def load_inputs(spark: SparkSession, root: str, facts: DataFrame | None = None) -> ModelInputs:
    """Model inputs from a table folder; ``facts`` replaces ``trade_flows`` if given."""
    return ModelInputs(
        facts=facts if facts is not None else load_table(spark, root, "trade_flows"),
        gdp=load_table(spark, root, "gdp_series"),
        population=load_table(spark, root, "population_series"),
        elasticity=load_table(spark, root, "revenue_elasticity"),
        geo=load_table(spark, root, "country_geo"),
        tariffs=load_table(spark, root, "tariff_rates"),
        substitution=load_table(spark, root, "substitution_elasticity"),
    )


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "trade_lines")


def union_tables(spark: SparkSession, tables: list[str] | None = None, database: str | None = None, pattern: str | None = None) -> DataFrame:
    """Concatenate catalog tables by column name, keeping duplicates.

    ``tables`` names them; otherwise every table of ``database`` whose name matches the
    regular expression ``pattern`` is taken, in name order (for per-reporter staging
    tables kept in one database). All tables must have the same columns."""
    if tables is None:
        found = spark.catalog.listTables(database) if database else spark.catalog.listTables()
        names = sorted(t.name for t in found if pattern is None or re.fullmatch(pattern, t.name))
        tables = [f"{database}.{n}" if database else n for n in names]
    if not tables:
        raise ValueError("no tables to union")
    frames = [spark.table(t) for t in tables]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
