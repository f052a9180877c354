"""Vector searches, components and URL filters against brute-force versions."""

import numpy as np
import pytest

from tradelens.llm.components import connected_components
from tradelens.llm.multi_index import approximate_neighbours
from tradelens.llm.url_filters import judge_pages
from tradelens.llm.voronoi import exact_neighbours


def vectors(spark, n=900):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(n, 8)) + 2 * rng.normal(size=(6, 8))[rng.integers(0, 6, n)]
    points[n // 2 : n // 2 + 200] = points[0]  # many copies of one vector
    rows = [(k, p.tolist(), "x") for k, p in enumerate(points)]
    odd = [(-20, None, "x"), (-40, [float("nan")] * 8, "x"), (-60, [1.0], "x"), (-80, [None] * 8, "x"), (-100, [], "x")]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, row string")


def test_exact_neighbours_match_brute_force(spark):
    points, table = vectors(spark)
    scaled = np.floor(1024 * points)
    expected = []
    for q in range(0, len(points), 100):
        scores = scaled @ scaled[q]
        order = [k for k in np.lexsort((np.arange(len(points)), -scores)) if k != q][:10]
        expected += [(q, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(order)]
    assert sorted(map(tuple, exact_neighbours(table).collect())) == expected
    assert exact_neighbours(table.limit(0)).count() == 0


@pytest.mark.parametrize("n", [900, 6000])
def test_approximate_neighbours_recall(spark, n):
    points, table = vectors(spark, n)
    found = {}
    for r in approximate_neighbours(table).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0.0
    for q, own in found.items():
        scores = np.delete(points @ points[q], q)
        hits += np.mean([s >= np.sort(scores)[-20] - 1e-9 for s in own.values()])
        assert len(own) == 20 and q not in own
    assert len(found) == len(points) // 20 and hits / len(found) >= 0.9
    assert approximate_neighbours(table.limit(0)).count() == 0


def test_copies_of_a_vector_come_in_the_order_of_their_ids(spark):
    points = np.random.default_rng(5).normal(size=(5000, 8)) / 9
    points[::2] = 3.0 + points[0]  # more copies than a block holds
    table = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = approximate_neighbours(table, every=1000, k=5).where("query_id = 2000").orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 2, 4, 6, 8] and len({r.score for r in found}) == 1


def test_approximate_neighbours_of_few_vectors(spark):
    """Two far rows in a cell of their own are found where a query needs them."""
    rng = np.random.default_rng(4)
    points = rng.normal(size=(22, 8)) / 10 + 5 * np.where(np.arange(22) < 20, 1, -1)[:, None]
    table = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = approximate_neighbours(table, every=5).collect()
    assert {q: sum(r.query_id == q for r in found) for q in range(0, 22, 5)} == dict.fromkeys(range(0, 22, 5), 20)


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(60)]
    star = [(100, k) for k in range(101, 300)]
    edges = spark.createDataFrame([*chain, *star, (500, 500), (None, 3)], "a long, b long")
    groups = {}
    for r in connected_components(edges).collect():
        groups.setdefault(r.label, set()).add(r.vertex)
    assert sorted(map(len, groups.values())) == [1, 61, 200]


def test_pages_follow_rules_then_aliases(spark):
    canonical = '<link rel="canonical" href="http://news.example.com/de/1">'
    rows = [
        (1, "http://news.example.com/de/1", None), (2, "http://mirror.example.net/x", canonical), (3, "https://www.mirror.example.net/x?utm=1", ""),
        (4, "http://a.example.org/es/1", ""), (5, "http://a.example.org/en/2", ""), (6, "http://Other.NET/", ""), (7, None, None), (8, "no address", ""),
        (9, "http://example.org", ""), (10, "http://both.net/x", canonical + '<meta http-equiv="refresh" content="0;url=http://b.com/fr/1">'),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == ("news.example.com", "/de/1", "com/de/", "block")
    assert found[4][2:] == ("example.org/es/", "block") and found[5][2:] == ("org/", "allow")
    assert found[6] == ("other.net", "/", None, "allow") and found[9] == ("example.org", "", None, "allow")
    assert found[7] == found[8] == ("", "", None, "allow")
    # An explicitly allowed alias (b.com/fr/1) frees the whole group.
    assert found[2][3] == found[3][3] == found[10][3] == "allow"
    without = spark.createDataFrame(rows[:3], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in judge_pages(without).collect()} == {1: "block", 2: "block", 3: "block"}


def test_pages_follow_links_relative_to_their_folder(spark):
    links = {
        "http://site.com/list": "de/7", "http://site.com/x/y/alias": "../../de/7", "http://site.com": "./de/./7.html?page=1",
        "http://site.com/x/up": "../../../de/", "http://site.com/x/own": "?page=2", "http://site.com/x/mail": "mailto:de/7",
    }
    rows = [(url, url, f'<link rel="canonical" href="{target}">') for url, target in links.items()]
    found = {r.page_id: r.verdict for r in judge_pages(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    assert [found[url] for url in links] == ["block"] * 4 + ["allow"] * 2
