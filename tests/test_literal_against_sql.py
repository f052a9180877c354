"""The literal report, expanded by its row weights, equals the original SQL's repeated rows."""

from tests.frames import assert_same_rows, run_sql, spark_rows
from tradelens.config import literal
from tradelens.plans import duckdb_sql as q
from tradelens.plans import jobs


def test_literal_report_expands_to_sql_rows(spark, sf_small):
    report = jobs.model(spark, sf_small, literal()).report
    actual = spark_rows(jobs.expand_rows(report).select(*jobs.EXPANDED_COLUMNS))
    expected = run_sql(sf_small, q.POTENTIAL_REPORT_LITERAL_EXPANDED)
    assert_same_rows(actual, expected)
