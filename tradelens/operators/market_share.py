"""Why exports changed: constant market share analysis of recorded trade.

Had an exporter kept its share of every market and product, its exports would have grown
with them. The rest of the change is won or lost against competitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators.marginals import slice_flow


def constant_market_share(facts: DataFrame) -> DataFrame:
    """The change of each exporter's exports from one year to the next, in five parts.

    ``world_growth`` is what its exports would have gained at the growth of all trade,
    ``product_mix`` and ``market_mix`` what its products and its markets grew more than that,
    ``new_markets`` its exports of products to markets that nobody supplied the year before, and
    ``competitiveness`` the rest. They add up to ``exports`` less ``exports_before``. Flows that
    sum to 0 or less count as none; a year without trade the year before has no rows.

    Rows are dealt by product, which holds at most a row for each year and pair of countries."""
    flows = slice_flow(facts, year=None).groupBy("ref_year", "reporter", "partner", "hs_code").agg(F.sum("value").alias("value"))
    years = F.explode(F.array(F.struct("ref_year", F.lit(0.0).alias("v0"), F.col("value").alias("v1")),
                              F.struct((F.col("ref_year") + 1).alias("ref_year"), F.col("value").alias("v0"), F.lit(0.0).alias("v1"))))
    cells = flows.where("value > 0").repartition("hs_code").select(F.col("reporter").alias("exporter"), "partner", "hs_code", years.alias("y"))
    cells = cells.groupBy("y.ref_year", "exporter", "partner", "hs_code").agg(F.sum("y.v0").alias("v0"), F.sum("y.v1").alias("v1"))

    def growth(*group: str):
        w = Window.partitionBy("ref_year", *group)
        return F.try_divide(F.sum("v1").over(w), F.sum("v0").over(w))  # NULL where nothing was traded before

    cells = cells.withColumn("product", growth("hs_code")).withColumn("market", growth("hs_code", "partner"))
    totals = cells.groupBy("exporter", "ref_year").agg(
        F.sum("v0").alias("exports_before"), F.sum("v1").alias("exports"),
        F.coalesce(F.sum(F.col("v0") * F.col("product")), F.lit(0.0)).alias("with_products"),
        F.coalesce(F.sum(F.col("v0") * F.col("market")), F.lit(0.0)).alias("with_markets"),
        F.coalesce(F.sum(F.when(F.col("market").isNull(), F.col("v1"))), F.lit(0.0)).alias("new_markets"),
    )
    year = Window.partitionBy("ref_year")  # a row for each exporter
    totals = totals.withColumn("world", F.sum("exports").over(year)).withColumn("world_before", F.sum("exports_before").over(year))
    with_world = F.col("exports_before") * F.col("world") / F.col("world_before")
    return totals.where("world > 0 AND world_before > 0").select(
        "exporter", "ref_year", "exports_before", "exports",
        (with_world - F.col("exports_before")).alias("world_growth"),
        (F.col("with_products") - with_world).alias("product_mix"),
        (F.col("with_markets") - F.col("with_products")).alias("market_mix"),
        "new_markets",
        (F.col("exports") - F.col("new_markets") - F.col("with_markets")).alias("competitiveness"),
    )
