"""Country names that differ only in case or accents.

Facts and lookups come from different publishers, and a country spelled differently in a lookup
drops out of the model. Names are compared in a folded form: without case, and without the marks
that Unicode decomposition splits off. Folding runs on distinct names only, of which there are as
many as countries.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _without_marks(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))


def folded_name(name: str) -> str:
    """'Côte' and 'COTE' give 'cote'; 'ø' stays 'ø', since it doesn't decompose into 'o' and a mark."""
    return _without_marks(_without_marks(name).upper().casefold())


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(folded_name, na_action="ignore")


def country_name_matches(facts: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """One row for each trading country and lookup table (with a ``country`` column): the name to
    look the country up by.

    ``lookup_name`` is the equal name if the table has it, else the first (by code point) that
    differs in case or accents only, else NULL; ``match`` is 'exact', 'folded' or 'none', and
    ``n_names`` counts all names that match."""
    tables = F.explode(F.array(*[F.lit(t) for t in lookups])).alias("table_name")
    countries = facts.select(F.explode(F.array("reporter", "partner")).alias("country")).where("country IS NOT NULL").distinct()
    countries = countries.select("country", _folded("country").alias("folded")).select("country", "folded", tables)
    names = reduce(DataFrame.unionByName, [t.select(F.lit(name).alias("table_name"), F.col("country").alias("name")) for name, t in lookups.items()])
    names = names.where("name IS NOT NULL").distinct().withColumn("folded", _folded("name"))
    exact = F.col("name") == F.col("country")
    found = countries.join(names, ["table_name", "folded"], "left").groupBy("country", "table_name").agg(
        F.max(F.when(exact, F.col("name"))).alias("exact"), F.min("name").alias("first"), F.count("name").alias("n_names")
    )
    match = F.when(F.col("exact").isNotNull(), "exact").when(F.col("first").isNotNull(), "folded").otherwise("none")
    return found.select("country", "table_name", F.coalesce("exact", "first").alias("lookup_name"), match.alias("match"), "n_names")
