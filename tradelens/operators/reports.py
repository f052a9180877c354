"""Rankings and summaries over the potential report.

Rankings aggregate first (map-side combined) and rank the small aggregate with
``row_number`` over a window; Spark pushes the ``rank <= n`` limit into a per-partition
group limit before the shuffle, so no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["exporter", "importer", "hs_code"]


def ranked(df: DataFrame, group: list[str], metric: str, tie: str, n: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col(metric).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_products(report: DataFrame, n: int = 10, scope: list[str] | None = None) -> DataFrame:
    """Per exporter, the products with the largest total potential over all markets."""
    s = scope or []
    totals = report.groupBy(*s, "exporter", "hs_code").agg(
        F.sum("potential").alias("total_potential"), F.sum("unrealized").alias("total_unrealized")
    )
    out = ranked(totals.where(F.col("total_potential").isNotNull()), [*s, "exporter"], "total_potential", "hs_code", n)
    return out.select(*s, "exporter", "rank", "hs_code", "total_potential", "total_unrealized")


def top_markets(report: DataFrame, n: int = 10, scope: list[str] | None = None) -> DataFrame:
    """Per exporter, the markets with the most unrealized potential over products."""
    s = scope or []
    totals = report.groupBy(*s, "exporter", "importer").agg(
        F.sum("unrealized").alias("total_unrealized"), F.sum("potential").alias("total_potential")
    )
    out = ranked(totals.where(F.col("total_unrealized").isNotNull()), [*s, "exporter"], "total_unrealized", "importer", n)
    return out.select(*s, "exporter", "rank", "importer", "total_unrealized", "total_potential")


def top_exporters(report: DataFrame, n: int = 5, scope: list[str] | None = None) -> DataFrame:
    """Per product, the exporters with the largest total potential worldwide."""
    s = scope or []
    totals = report.groupBy(*s, "hs_code", "exporter").agg(F.sum("potential").alias("total_potential"))
    out = ranked(totals.where(F.col("total_potential").isNotNull()), [*s, "hs_code"], "total_potential", "exporter", n)
    return out.select(*s, "hs_code", "rank", "exporter", "total_potential")


def exporter_summary(report: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """One line per exporter: rows, rows without potential, and the three totals."""
    s = scope or []
    return report.groupBy(*s, "exporter").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("potential").isNull(), True)).alias("n_null_potential"),
        F.sum("trade_value").alias("total_trade"),
        F.sum("potential").alias("total_potential"),
        F.sum("unrealized").alias("total_unrealized"),
    )


def new_market_opportunities(report: DataFrame) -> DataFrame:
    """Candidates with positive potential and no recorded base-year trade."""
    return report.where(F.col("trade_value").isNull() & (F.col("potential") > 0)).select(
        "exporter", "importer", "hs_code", "potential"
    )


def potential_by_base_year(report: DataFrame) -> DataFrame:
    """Totals per (base_year, exporter) of a report modelled over every base year."""
    return report.groupBy("base_year", "exporter").agg(
        F.sum("potential").alias("total_potential"), F.sum("unrealized").alias("total_unrealized")
    )


def potential_shift(by_year: DataFrame) -> DataFrame:
    """Per exporter and base year, its total potential beside that of its previous modelled
    base year and the change between them (NULL in its first year). The window holds one
    exporter's base years only."""
    w = Window.partitionBy("exporter").orderBy("base_year")
    previous = F.lag("total_potential").over(w)
    return by_year.select(
        "exporter",
        "base_year",
        "total_potential",
        F.lag("base_year").over(w).alias("previous_base_year"),
        previous.alias("previous_potential"),
        (F.col("total_potential") - previous).alias("potential_change"),
    )


def unrealized_check(report: DataFrame) -> DataFrame:
    """One row that tests whether unrealized potential is zero or NULL on every row, with
    the counts behind the answer and the largest value seen."""
    u = F.col("unrealized")
    return report.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(u.isNull(), True)).alias("n_null"),
        F.count(F.when(u == 0, True)).alias("n_zero"),
        F.count(F.when(u > 0, True)).alias("n_positive"),
        F.count(F.when(u < 0, True)).alias("n_negative"),
        F.max("unrealized").alias("max_unrealized"),
        F.max(F.when(F.col("potential") > 0, u / F.col("potential"))).alias("max_unrealized_share"),
    ).withColumn(
        # Holds up to rounding: the literal formula subtracts min(v_ijk, potential) from the
        # potential, so any positive remainder is floating-point noise.
        "holds",
        (F.col("n_positive") == 0) | (F.coalesce(F.col("max_unrealized_share"), F.lit(0.0)) < 1e-9),
    )


def potential_by_chapter(report: DataFrame) -> DataFrame:
    """Per exporter and HS chapter (the first two digits of the product code): products,
    recorded trade, potential and unrealized potential."""
    return report.groupBy("exporter", F.substring("hs_code", 1, 2).alias("chapter")).agg(
        F.countDistinct("hs_code").alias("n_products"),
        F.sum("trade_value").alias("total_trade"),
        F.sum("potential").alias("total_potential"),
        F.sum("unrealized").alias("total_unrealized"),
    )


def market_summary(report: DataFrame) -> DataFrame:
    """Per importing market: how many exporters and products the model sees for it, the
    recorded trade, the potential offered and the part still unrealized."""
    return report.groupBy("importer").agg(
        F.countDistinct("exporter").alias("n_exporters"),
        F.countDistinct("hs_code").alias("n_products"),
        F.sum("trade_value").alias("total_trade"),
        F.sum("potential").alias("total_potential"),
        F.sum("unrealized").alias("total_unrealized"),
    )


def power_of_ten(value: Column) -> Column:
    """The whole number b with 10^b <= value < 10^(b + 1), for values above 0."""
    guess = F.floor(F.log10(value))  # one off at most, where rounding crosses a power of ten
    low, high = (F.concat(F.lit("1E"), exponent.cast("string")).cast("double") for exponent in (guess, guess + 1))
    return (guess - (value < low).cast("int") + (value >= high).cast("int")).cast("int")


def opportunity_backtest(opportunities: DataFrame, later_exports: DataFrame) -> DataFrame:
    """Whether opportunities of higher potential became trade more often.

    ``opportunities`` is the result of ``new_market_opportunities`` and ``later_exports`` has
    ``exporter``, ``importer``, ``hs_code`` and ``value``, in any number of rows. One row for each power of ten
    of potential: the opportunities there, those with later exports above 0 (``n_realized``), their
    share, the potential of all and the later trade of the realized ones."""
    later = later_exports.groupBy(*CELL).agg(F.sum("value").alias("later_value")).where("later_value > 0")
    bands = opportunities.join(later, CELL, "left").groupBy(power_of_ten(F.col("potential")).alias("band")).agg(
        F.count(F.lit(1)).alias("n_opportunities"), F.count("later_value").alias("n_realized"),
        F.sum("potential").alias("total_potential"), F.coalesce(F.sum("later_value"), F.lit(0.0)).alias("later_trade"),
    )
    return bands.select("band", "n_opportunities", "n_realized", (F.col("n_realized") / F.col("n_opportunities")).alias("hit_rate"), "total_potential", "later_trade")


def supply_potential_summary(supply: DataFrame) -> DataFrame:
    """Each exporter's position over its products (``hs_code``, ``v_ik``, ``tb``, ``supply``): how
    many it exports, how many it exports at least as much of as it imports, its total exports and
    the product it is best placed to supply (ties within nine decimals go to the first code)."""
    best = F.min(F.when(F.col("supply").isNotNull(), F.struct(-F.round("supply", 9), "hs_code", "supply")))
    return supply.groupBy("exporter").agg(
        F.count(F.lit(1)).alias("n_products"), F.count(F.when(F.col("tb") == 1, True)).alias("n_net_export"),
        F.sum("v_ik").alias("total_exports"), best.alias("best"),
    ).select("exporter", "n_products", "n_net_export", "total_exports", F.col("best.hs_code").alias("best_hs_code"), F.col("best.supply").alias("best_supply"))


IMPORTER_FIGURES = ("gdp_2020", "gdp_2021", "gdp_2026", "gdp_change", "pop_2021", "pop_2026")


def with_importer_figures(df: DataFrame, gdp: DataFrame, gdp_growth: DataFrame, population: DataFrame) -> DataFrame:
    """``df`` with the GDP and population figures of its ``importer``, NULL where a lookup lacks it."""
    figures = gdp.join(gdp_growth.select("country", "gdp_change"), "country").join(population, "country", "full")
    figures = F.broadcast(figures.select(F.col("country").alias("importer"), *IMPORTER_FIGURES))  # one row for each country
    joined = df.join(figures, "importer", "left")
    return joined.select(*df.columns, *IMPORTER_FIGURES)


def market_growth_outlook(markets: DataFrame) -> DataFrame:
    """Importers ranked by how much more they are projected to import.

    ``markets`` has one row for each importer and product with ``v_jk`` and ``m_jk`` (imports of
    the base and the target year), ``elasticity`` and the importer's figures."""
    figures = [*IMPORTER_FIGURES, "elasticity"]
    totals = markets.groupBy("importer").agg(*[F.first(c).alias(c) for c in figures], F.sum("v_jk").alias("imports_2021"), F.sum("m_jk").alias("imports_2026"))
    totals = totals.withColumn("increase", F.col("imports_2026") - F.col("imports_2021"))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("increase"), "importer"))  # one row for each country
    return totals.select("importer", rank.alias("rank"), *figures, "imports_2021", "imports_2026", "increase")


def trade_outside_model(observed: DataFrame, grid: DataFrame, report: DataFrame) -> DataFrame:
    """Recorded exports per exporter and the first reason the report can't assess them for, so that
    the lookups that matter most can be completed first ('assessed' where it can).

    ``observed`` has ``trade_value`` for each cell, ``grid`` the model's indicators and ``report``
    the potentials."""
    unusable = lambda c: F.coalesce(F.col(c) == 0, F.lit(True))
    cells = grid.select(*CELL, "g_i", "g_j", "p_j", "elasticity", "mta", "dist_factor", F.lit(True).alias("in_grid"))
    reason = (
        F.when(F.col("in_grid").isNull(), "import_record")
        .when(unusable("g_i"), "exporter_gdp")
        .when(unusable("g_j") | unusable("p_j") | F.col("elasticity").isNull(), "importer_outlook")
        .when(F.col("mta").isNull(), "tariff")
        .when(F.col("dist_factor").isNull(), "distance")
        .when(F.col("potential").isNull(), "other")
        .otherwise("assessed")
    )
    rows = observed.join(cells, CELL, "left").join(report.select(*CELL, "potential"), CELL, "left")
    return rows.groupBy("exporter", reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_flows"), F.sum("trade_value").alias("trade_value"))


def growth_contributions(report: DataFrame, supply: DataFrame, v_jk: DataFrame) -> DataFrame:
    """How far each exporter's potential comes from growth at home and in its markets.

    ``supply`` has ``g_i`` and the share without growth (``share0``) of each exporter and product,
    ``v_jk`` the base-year imports of each market. ``base_potential`` is the potential if nothing grew;
    times ``supply_growth`` (home) and ``market_growth`` it gives ``potential_2026``. Rows without a potential
    or a growth factor are left out."""
    rows = report.join(supply.select("exporter", "hs_code", "g_i", "share0"), ["exporter", "hs_code"]).join(v_jk, ["importer", "hs_code"])
    rows = rows.where("potential IS NOT NULL AND g_i <> 0 AND g_j <> 0 AND p_j <> 0")
    still = F.col("tb") * F.col("v_jk") * F.col("mta") * F.col("dist_factor") * F.col("ease")
    totals = rows.groupBy("exporter").agg(
        F.sum(still * F.col("share0")).alias("base_potential"), F.sum(still * F.col("ms")).alias("at_home"), F.sum("potential").alias("potential_2026")
    )
    return totals.select(
        "exporter", "base_potential", F.try_divide("at_home", "base_potential").alias("supply_growth"),
        F.try_divide("potential_2026", "at_home").alias("market_growth"), "potential_2026",
    )
