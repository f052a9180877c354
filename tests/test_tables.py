"""Table union, literal row expansion and the preview page."""

from tests.model_inputs import worked_example
from tradelens.config import literal
from tradelens.plans import jobs
from tradelens.plans.model import PotentialModel
from tradelens.sources import sinks
from tradelens.sources.tables import union_tables


def test_union_tables_keeps_duplicates(spark):
    a = spark.createDataFrame([(2021, "A", 1.0), (2021, "A", 1.0)], "ref_year int, reporter string, value double")
    b = spark.createDataFrame([(2022.0, 2022, "B")], "value double, ref_year int, reporter string")
    a.createOrReplaceTempView("staged_a_export_2021")
    b.createOrReplaceTempView("staged_b_export_2022")
    out = union_tables(spark, pattern=r"staged_.*_export_\d+")
    assert sorted(tuple(r) for r in out.collect()) == [(2021, "A", 1.0), (2021, "A", 1.0), (2022, "B", 2022.0)]


def test_literal_rows_expand_to_the_original_copies(spark):
    report = PotentialModel(spark, worked_example(spark), literal()).report
    assert jobs.expand_rows(report).count() == 10  # 2 + 2 + 2 + 2 + 1 + 1 copies


def test_preview_is_ordered_and_capped(spark):
    df = spark.createDataFrame([(3, "c"), (1, "b"), (1, "a"), (2, "z")], "n int, s string")
    assert [tuple(r) for r in sinks.preview(df, 3).collect()] == [(1, "a"), (1, "b"), (2, "z")]
