"""Equation 3 iterated to convergence (iterative proportional fitting).

Find ``v_fit = v_eq2 * a_ij * b_jk`` with positive factors so that every pair total and every
market-product total is matched. Each grid row links an exporter and a product of one importer, so
the problem splits into groups of exporters and products that rows connect, always within one
importer. Importers' reports include freight and exporters' don't, so the two sides of a group
rarely add up: its pair totals are first scaled to its market totals (``u_ij``).

1. An importer's grid rows are its distinct (exporter, product) cells, so there are never more than
   countries times products (about a million), however many records there are. Importers of up to
   ``TASK_ROWS`` rows are handled side by side: one task finds, scales and fits all groups of one
   importer, after a single shuffle and without intermediate tables.
2. For larger importers, groups are found from the distinct (importer, exporter, first exporter of
   the same market) rows, which connect the same exporters as the grid's rows. Groups of up to
   ``TASK_ROWS`` rows are again fitted in one task each, still larger ones by a Spark loop with the
   same rounds, in which no task holds a group: each round aggregates the rows by pair and by market
   and checkpoints the small factor tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.session import checkpoint_root

CELL = ["exporter", "importer", "hs_code"]
PAIR = ["exporter", "importer"]
MARKET = ["importer", "hs_code"]
GROUP = ["importer", "group"]
TASK_ROWS = 2_000_000  # about 100 bytes each in a task
TOLERANCE = 1e-6
ROUNDS = 200


def component_ids(exporter_idx: np.ndarray, product_idx: np.ndarray, n_exporters: int, n_products: int) -> np.ndarray:
    """Component of each edge of a bipartite graph, as the smallest node id it reaches.

    Exporters are nodes ``0 .. n_exporters - 1`` and products follow them. Each pass
    pulls both ends of every edge down to their smaller label and then shortcuts labels
    to their own labels (pointer jumping), until nothing changes."""
    u = exporter_idx.astype(np.int64)
    v = product_idx.astype(np.int64) + n_exporters
    label = np.arange(n_exporters + n_products, dtype=np.int64)
    while True:
        low = np.minimum(label[u], label[v])
        before = label.copy()
        np.minimum.at(label, u, low)
        np.minimum.at(label, v, low)
        while True:
            jumped = label[label]
            if np.array_equal(jumped, label):
                break
            label = jumped
        if np.array_equal(label, before):
            return label[u]


def _exporter_groups(links: pd.DataFrame) -> pd.DataFrame:
    """The group of each exporter of one importer, named after its first exporter."""
    exporters, names = pd.factorize(links["exporter"], sort=True)
    first, markets = pd.factorize(links["first_exporter"])
    group = component_ids(exporters, first, len(names), len(markets))
    found = pd.DataFrame({"exporter": links["exporter"], "importer": links["importer"], "group": names.to_numpy()[group]})
    return found.drop_duplicates()


def grouped_rows(grid: DataFrame) -> DataFrame:
    """The rows of ``grid`` that a fit covers (``v_eq2`` and both margins above 0) with their
    ``group``, its number of rows (``n_rows``), its ``scale`` (market totals over pair totals) and the scaled pair total ``u_ij``."""
    rows = grid.where("v_eq2 > 0 AND v_ij > 0 AND v_jk > 0").select(*CELL, "v_eq2", "v_ij", "v_jk")
    linked = rows.withColumn("first_exporter", F.min("exporter").over(Window.partitionBy(*MARKET)))
    links = linked.select(*PAIR, "first_exporter").distinct()
    groups = links.groupBy("importer").applyInPandas(_exporter_groups, "exporter string, importer string, group string").checkpoint()
    rows = rows.join(groups, PAIR)
    pairs = rows.groupBy(*GROUP, "exporter").agg(F.first("v_ij").alias("v_ij"), F.count("*").alias("n"))
    markets = rows.groupBy(*GROUP, "hs_code").agg(F.first("v_jk").alias("v_jk")).groupBy(*GROUP).agg(F.sum("v_jk").alias("market_total"))
    totals = pairs.groupBy(*GROUP).agg(F.sum("v_ij").alias("pair_total"), F.sum("n").alias("n_rows")).join(markets, GROUP)
    scaled = rows.join(totals.select(*GROUP, "n_rows", (F.col("market_total") / F.col("pair_total")).alias("scale")), GROUP)
    return scaled.withColumn("u_ij", F.col("v_ij") * F.col("scale"))


def fit_group(
    exporter: np.ndarray, product: np.ndarray, start: np.ndarray, u_ij: np.ndarray, v_jk: np.ndarray, rounds: int = ROUNDS, tolerance: float = TOLERANCE
) -> np.ndarray:
    """``v_fit`` of each row of one group, given the numbers of its exporter and product; NaN on all
    of them if ``rounds`` do not suffice."""
    pair_totals, market_totals = np.zeros(exporter.max() + 1), np.zeros(product.max() + 1)
    pair_totals[exporter], market_totals[product] = u_ij, v_jk
    b = np.ones(len(market_totals))
    with np.errstate(all="ignore"):  # factors of groups without a fit grow without bound
        sums = np.bincount(exporter, start * b[product])
        for _ in range(rounds):
            a = pair_totals / sums
            b = market_totals / np.bincount(product, start * a[exporter])
            sums = np.bincount(exporter, start * b[product])
            if np.all(np.abs(a * sums - pair_totals) <= tolerance * pair_totals):
                return start * a[exporter] * b[product]
    return np.full(len(start), np.nan)


FITTED = "exporter string, importer string, hs_code string, v_jk double, group string, scale double, u_ij double, v_fit double"


def _fit_importer(rows: pa.Table, rounds: int) -> pa.Table:
    """The ``FITTED`` columns of rows of one importer that hold whole groups."""
    takes_part = np.logical_and.reduce([rows[c].to_numpy() > 0 for c in ("v_eq2", "v_ij", "v_jk")])
    count, names = rows.num_rows, np.full(rows.num_rows, None, dtype=object)
    scale, u_ij, v_fit = np.full(count, np.nan), np.full(count, np.nan), np.full(count, np.nan)
    at = np.flatnonzero(takes_part)
    if len(at):
        exporter, exporters = pd.factorize(rows["exporter"].to_pandas().to_numpy(dtype=object)[at], sort=True)
        product, products = pd.factorize(rows["hs_code"].to_pandas().to_numpy(dtype=object)[at])
        v_eq2, v_ij, v_jk = (rows[c].to_numpy()[at] for c in ("v_eq2", "v_ij", "v_jk"))
        group = component_ids(exporter, product, len(exporters), len(products))
        order = np.argsort(group, kind="stable")
        for one in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            i, first_i = np.unique(exporter[one], return_index=True)
            k, first_k = np.unique(product[one], return_index=True)
            ratio = v_jk[one][first_k].sum() / v_ij[one][first_i].sum()
            scaled = v_ij[one] * ratio
            here = at[one]
            names[here], scale[here], u_ij[here] = exporters[group[one[0]]], ratio, scaled
            v_fit[here] = fit_group(np.searchsorted(i, exporter[one]), np.searchsorted(k, product[one]), v_eq2[one], scaled, v_jk[one], rounds)
    numbers = [pa.array(v, pa.float64(), mask=np.isnan(v)) for v in (scale, u_ij, v_fit)]
    columns = [*(rows[c] for c in (*CELL, "v_jk")), pa.array(names, pa.string()), *numbers]
    return pa.table(columns, [*CELL, "v_jk", "group", "scale", "u_ij", "v_fit"])


def _fit_in_tasks(rows: DataFrame, together: list[str], rounds: int) -> DataFrame:
    """Fit rows whose groups lie whole within the ``together`` columns, one task for each value of these."""
    return rows.select(*together[1:], *CELL, "v_eq2", "v_ij", "v_jk").groupBy(*together).applyInArrow(lambda table: _fit_importer(table, rounds), FITTED)


def _fit_across_tasks(rows: DataFrame, rounds: int) -> DataFrame:
    """The same rounds as ``fit_group`` for groups of any size. A group's factors stop changing
    once it is fitted; the driver receives one number for each round."""
    b = rows.select(*GROUP, "hs_code", "v_jk").distinct().withColumn("b", F.lit(1.0)).checkpoint()
    a = rows.select(*GROUP, "exporter", "u_ij").distinct().withColumn("a", F.lit(None).cast("double")).checkpoint()
    done = a.select(*GROUP).distinct().withColumn("done", F.lit(False)).checkpoint()
    for turn in range(rounds + 1):
        sums = rows.join(b.select(*MARKET, "b"), MARKET).groupBy(*PAIR).agg(F.sum(F.col("v_eq2") * F.col("b")).alias("s"))
        a = a.join(sums, PAIR).checkpoint()
        # The markets hold after every round, so a group is fitted when its pairs hold too.
        holds = F.coalesce(F.abs(F.col("a") * F.col("s") - F.col("u_ij")) <= TOLERANCE * F.col("u_ij"), F.lit(False))
        done = a.groupBy(*GROUP).agg(F.bool_and(holds).alias("now")).join(done, GROUP).select(*GROUP, (F.col("now") | F.col("done")).alias("done")).checkpoint()
        if turn == rounds or done.where("NOT done").isEmpty():
            break
        a = a.join(done, GROUP).select(*PAIR, "group", "u_ij", F.when(F.col("done"), F.col("a")).otherwise(F.col("u_ij") / F.col("s")).alias("a")).checkpoint()
        sums = rows.join(a.select(*PAIR, "a"), PAIR).groupBy(*MARKET).agg(F.sum(F.col("v_eq2") * F.col("a")).alias("s"))
        b = b.join(sums, MARKET).join(done, GROUP).select(
            *MARKET, "group", "v_jk", F.when(F.col("done"), F.col("b")).otherwise(F.col("v_jk") / F.col("s")).alias("b")
        ).checkpoint()
    fitted = rows.join(a.select(*PAIR, "a"), PAIR).join(b.select(*MARKET, "b"), MARKET).join(done, GROUP)
    return fitted.select(*CELL, F.when(F.col("done"), F.col("v_eq2") * F.col("a") * F.col("b")).alias("v_fit"))


def _fit_large_importers(rows: DataFrame, rounds: int, task_rows: int) -> DataFrame:
    rows = grouped_rows(rows).checkpoint()
    small, large = rows.where(F.col("n_rows") <= task_rows), rows.where(F.col("n_rows") > task_rows)
    fit = _fit_in_tasks(small, GROUP, rounds)
    if large.isEmpty():
        return fit
    across = large.select(*CELL, "v_jk", "group", "scale", "u_ij").join(_fit_across_tasks(large, rounds), CELL)
    return fit.unionByName(across)


def _fit_all(spark: SparkSession, grid: DataFrame, rounds: int, task_rows: int) -> DataFrame:
    """The ``FITTED`` columns of the rows of ``grid`` with ``v_eq2 > 0``; ``group`` and all that follows from
    it are NULL on rows that take no part in a fit."""
    rows = grid.where("v_eq2 > 0").select(*CELL, "v_eq2", "v_ij", "v_jk")
    large = rows.groupBy("importer").count().where(F.col("count") > task_rows).select("importer")
    names = [r.importer for r in large.collect()]  # countries
    if not names:
        return _fit_in_tasks(rows, ["importer"], rounds)
    checkpoint_root(spark)
    is_large = F.coalesce(F.col("importer").isin(names), F.lit(False))
    rows = rows.checkpoint()
    fit = _fit_large_importers(rows.where(is_large), rounds, task_rows)
    idle = rows.where(is_large & ~F.coalesce(F.expr("v_ij > 0 AND v_jk > 0"), F.lit(False))).select(*CELL, "v_jk")
    return _fit_in_tasks(rows.where(~is_large), ["importer"], rounds).unionByName(fit).unionByName(idle, allowMissingColumns=True)


def fitted_rows(spark: SparkSession, grid: DataFrame, rounds: int = ROUNDS, task_rows: int = TASK_ROWS) -> DataFrame:
    """The rows of ``grid`` that a fit covers with their ``group``, its ``scale``, the scaled pair total
    ``u_ij`` and ``v_fit``, which is NULL on all rows of a group that has no fit or none after ``rounds``
    of scaling to ``u_ij`` and then to ``v_jk``."""
    return _fit_all(spark, grid, rounds, task_rows).where(F.col("group").isNotNull())


def balanced_bilateral_estimate(spark: SparkSession, grid: DataFrame, rounds: int = ROUNDS, task_rows: int = TASK_ROWS) -> DataFrame:
    """``grid`` has ``exporter, importer, hs_code, v_eq2, v_ij, v_jk``; returns
    ``exporter, importer, hs_code, v_fit, converged`` for the rows with ``v_eq2 > 0``. Rows whose
    ``v_ij`` or ``v_jk`` isn't above 0 take no part in the fit and have none."""
    return _fit_all(spark, grid, rounds, task_rows).select(*CELL, "v_fit", F.col("v_fit").isNotNull().alias("converged"))


def fit_diagnostics(spark: SparkSession, grid: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """One row for each group of each importer, named after its first exporter: how many
    exporters, products and grid rows it links, its pair totals (as exporters report them) and
    market totals (as the importer does), the scale between them, and whether it could be fitted."""
    return fitted_rows(spark, grid, rounds).groupBy(*GROUP).agg(
        F.countDistinct("exporter").alias("exporters"), F.countDistinct("hs_code").alias("products"), F.count("*").alias("fit_rows"),
        F.first("scale").alias("scale"), F.bool_and(F.col("v_fit").isNotNull()).alias("fitted"), F.sum("v_fit").alias("fitted_total"),
    ).withColumnRenamed("group", "first_exporter")
