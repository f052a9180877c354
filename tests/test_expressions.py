"""Formula edge cases: division guards, growth, distance and parsing."""

import pytest
from pyspark.sql import functions as F

from tradelens.functions import expressions as ex


def one(spark, col, *rows, schema="a double, b double"):
    df = spark.createDataFrame(list(rows) or [(None, None)], schema)
    return [r[0] for r in df.select(col.alias("x")).collect()]


def test_div0(spark):
    got = one(spark, ex.div0("a", "b"), (1.0, 2.0), (1.0, 0.0), (1.0, None), (None, 2.0))
    assert got == [0.5, 0.0, 0.0, None]


def test_trade_balance_cases(spark):
    ratio = ex.ratio_or_numerator("a", F.when(F.col("b") != 0, F.col("b")))
    tb = ex.capped(ratio, F.lit(1.0))
    got = one(spark, tb, (50.0, 200.0), (50.0, None), (0.4, None), (50.0, 0.0))
    assert got == [0.25, 1.0, 0.4, 1.0]


def test_capped_gives_second_when_null(spark):
    assert one(spark, ex.capped("a", "b"), (None, 3.0), (2.0, 3.0), (4.0, 3.0)) == [3.0, 2.0, 3.0]


def test_elastic_response_non_finite_is_null(spark):
    got = one(spark, ex.elastic_response("a", "b"), (-1.0, 0.5), (0.0, -1.0), (4.0, 0.5))
    assert got == [None, None, 2.0]


def test_great_circle(spark):
    schema = "lat1 double, lon1 double, lat2 double, lon2 double"
    rows = [(0.0, 0.0, 0.0, 90.0), (8.0, 0.0, 8.0, 0.0), (None, 0.0, 1.0, 1.0), (1.2241, 122.5152, 1.2241, 122.5152)]
    df = spark.createDataFrame(rows, schema)
    km = ex.great_circle_km("lat1", "lon1", "lat2", "lon2")
    got = [(r.d, r.l) for r in df.select(km.alias("d"), ex.log_distance(km).alias("l")).collect()]
    assert got[0][0] == pytest.approx(10007.543398, abs=1e-6)
    assert got[1] == (0.0, None) and got[3] == (0.0, None)
    assert got[2] == (None, None)


def test_parse_number_and_year(spark):
    texts = ["2021", "2021.0", "2021.5", "-1.5", "1.234560E+05", "n.a.", " 7", "1e400", ".5", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(ex.parse_number("t").alias("n"), ex.parse_year("t").alias("y")).collect()
    assert [r.n for r in rows] == [2021.0, 2021.0, 2021.5, -1.5, 123456.0, None, None, None, 0.5, 5.0]
    assert [r.y for r in rows] == [2021, 2021, None, None, 123456, None, None, None, None, 5]


def test_canonical_flow(spark):
    df = spark.createDataFrame([("IMPORT",), ("re-export",), ("export",), ("Re-import",)], "f string")
    assert [r[0] for r in df.select(ex.canonical_flow("f")).collect()] == ["Import", "Re-export", "Export", "Re-import"]


def test_missing_tokens_are_exact(spark):
    df = spark.createDataFrame([(t,) for t in ["NA", "na", " NA", "", None, "n.a.", "#N/A"]], "t string")
    assert [r[0] for r in df.select(ex.is_missing("t")).collect()] == [True, False, False, True, True, False, True]
