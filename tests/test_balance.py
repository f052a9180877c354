"""The iterative fit matches a direct NumPy fit and leaves unfittable groups empty."""

import numpy as np
import pytest

from tradelens.operators.balance import balanced_bilateral_estimate, component_ids, fit_diagnostics, fitted_rows
from tradelens.plans import jobs

SCHEMA = "exporter string, importer string, hs_code string, v_eq2 double, v_ij double, v_jk double"


def numpy_fit(seed, pair_tot, mkt_tot, rounds=2000):
    x = seed.copy()
    for _ in range(rounds):
        x *= (mkt_tot / x.sum(axis=0))[None, :]
        x *= (pair_tot / x.sum(axis=1))[:, None]
    return x


@pytest.mark.parametrize("task_rows", [1000, 5, 0])  # in tasks, both ways, and across tasks
def test_fit_matches_numpy(spark, task_rows):
    rng = np.random.default_rng(7)
    exporters, products = ["A", "B", "C"], ["p", "q", "r", "s"]
    seed = rng.uniform(1, 10, (3, 4))
    pair_tot = np.array([30.0, 50.0, 20.0])
    mkt_tot = np.array([12.0, 48.0, 30.0, 30.0])  # a fifth above the pairs: freight
    rows = [
        (e, "J", k, float(seed[a, b]), float(pair_tot[a]), float(mkt_tot[b]))
        for a, e in enumerate(exporters) for b, k in enumerate(products)
    ]
    # A second importer; only rows with a positive estimate and positive totals take part.
    rows += [("A", "K", "p", 1.0, 5.0, 7.0), ("B", "K", "p", 2.0, 4.0, 7.0), ("A", "K", "q", 0.0, 5.0, 1.0), ("A", "K", "r", 1.0, 5.0, 0.0), ("C", "K", "p", 1.0, None, 7.0)]
    found = balanced_bilateral_estimate(spark, spark.createDataFrame(rows, SCHEMA), task_rows=task_rows).collect()
    out = {(r.exporter, r.importer, r.hs_code): r for r in found}
    assert len(out) == len(found) == len(rows) - 1
    expected = numpy_fit(seed, 1.2 * pair_tot, mkt_tot)
    for a, e in enumerate(exporters):
        for b, k in enumerate(products):
            r = out[(e, "J", k)]
            assert r.converged and r.v_fit == pytest.approx(expected[a, b], rel=1e-5)
    assert out["A", "K", "p"].v_fit == pytest.approx(7 * 5 / 9) and out["B", "K", "p"].v_fit == pytest.approx(7 * 4 / 9)
    for key in [("A", "K", "r"), ("C", "K", "p")]:
        assert out[key].v_fit is None and out[key].converged is False


def bfs_components(edges, n_exporters, n_products):
    adjacent = {n: set() for n in range(n_exporters + n_products)}
    for e, p in edges:
        adjacent[e].add(n_exporters + p)
        adjacent[n_exporters + p].add(e)
    smallest = {}
    for start in sorted(adjacent):
        if start in smallest:
            continue
        todo, seen = [start], {start}
        while todo:
            node = todo.pop()
            for nxt in adjacent[node] - seen:
                seen.add(nxt)
                todo.append(nxt)
        for node in seen:
            smallest[node] = start
    return [smallest[e] for e, _ in edges]


@pytest.mark.parametrize("seed", range(20))
def test_component_ids_match_search(seed):
    rng = np.random.default_rng(seed)
    n_e, n_p = int(rng.integers(1, 12)), int(rng.integers(1, 30))
    n_edges = int(rng.integers(1, 40))
    edges = list({(int(rng.integers(n_e)), int(rng.integers(n_p))) for _ in range(n_edges)})
    got = component_ids(np.array([e for e, _ in edges]), np.array([p for _, p in edges]), n_e, n_p)
    assert list(got) == bfs_components(edges, n_e, n_p)


def test_long_chain_is_one_component():
    # exporter t links product t and t + 1: one component whose diameter grows with n
    n = 500
    e = np.repeat(np.arange(n), 2)
    p = np.stack([np.arange(n), np.arange(n) + 1], axis=1).ravel()
    assert set(component_ids(e[::-1], p[::-1], n, n + 1)) == {0}


def test_groups_within_one_importer_are_scaled_and_fitted_separately(spark):
    # Importer J splits into {A, B} x {p} (scale 8 / 4) and {C} x {q, r} (scale 9 / 10).
    rows = [("A", "J", "p", 1.0, 1.0, 8.0), ("B", "J", "p", 1.0, 3.0, 8.0), ("C", "J", "q", 2.0, 10.0, 4.0), ("C", "J", "r", 1.0, 10.0, 5.0)]
    grid = spark.createDataFrame(rows, SCHEMA)
    out = {(r.exporter, r.hs_code): r.v_fit for r in balanced_bilateral_estimate(spark, grid).collect()}
    assert out == {("A", "p"): pytest.approx(2.0), ("B", "p"): pytest.approx(6.0), ("C", "q"): pytest.approx(4.0), ("C", "r"): pytest.approx(5.0)}
    found = {r.first_exporter: r for r in fit_diagnostics(spark, grid).collect()}
    assert found["A"].scale == pytest.approx(2.0) and found["C"].scale == pytest.approx(0.9)
    assert (found["A"].exporters, found["A"].products, found["A"].fit_rows, found["A"].fitted) == (2, 1, 2, True)


@pytest.mark.parametrize("task_rows", [1000, 2, 0])
def test_group_without_a_fit_is_null(spark, task_rows):
    # b sells only product 1, whose market is smaller than b's scaled total, so no values can match.
    rows = [("a", "m", "1", 1.0, 2.0, 3.0), ("a", "m", "2", 1.0, 2.0, 4.0), ("b", "m", "1", 1.0, 5.0, 3.0), ("b", "n", "1", 1.0, 5.0, 3.0)]
    grid = spark.createDataFrame(rows, SCHEMA)
    found = {(r.importer, r.v_fit and round(r.v_fit, 5), r.converged) for r in balanced_bilateral_estimate(spark, grid, rounds=8, task_rows=task_rows).collect()}
    assert found == {("m", None, False), ("n", 3.0, True)}


def test_margins_hold_on_given_trade(spark, sf_small):
    """Every fitted value of the given tables keeps both margins; groups without one are NULL throughout."""
    grid = jobs.model(spark, sf_small).grid.select("exporter", "importer", "hs_code", "v_eq2", "v_ij", "v_jk")
    rows = fitted_rows(spark, grid).toPandas()
    fitted = rows[rows.v_fit.notna()]
    assert len(fitted) > 20 and rows.groupby(["importer", "group"]).v_fit.apply(lambda v: v.notna().nunique()).eq(1).all()
    for keys, margin in ((["importer", "exporter"], "u_ij"), (["importer", "hs_code"], "v_jk")):
        totals = fitted.groupby(keys).agg(fit=("v_fit", "sum"), margin=(margin, "first"))
        assert np.allclose(totals.fit, totals.margin, rtol=1.01e-6, atol=0)
    for _, group in rows.groupby(["importer", "group"]):
        pairs, markets = group.drop_duplicates("exporter").u_ij.sum(), group.drop_duplicates("hs_code").v_jk.sum()
        assert pairs == pytest.approx(markets)


def test_a_large_market_is_fitted_without_a_job_for_each_round(spark):
    # 500 exporters and 500 products of one importer, every cell in use.
    cells = spark.range(250_000).selectExpr("cast(id % 500 as string) exporter", "'J' importer", "cast(id div 500 as string) hs_code", "1.0D + pmod(hash(id), 97) v_eq2", "500.0D v_ij", "500.0D v_jk")
    spark.sparkContext.setJobGroup("fit", "balanced fit")
    try:
        (found,) = fit_diagnostics(spark, cells).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found.fitted and found.fit_rows == 250_000 and found.fitted_total == pytest.approx(250_000)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("fit")) <= 10
