"""Replacing groups of rows in a relational table (an embedded database in this process)."""

import pytest

from tradelens.sources import sinks

SCHEMA = "ref_year int, reporter string, value double"


def contents(spark, url):
    return sorted(tuple(r) for r in sinks.read_jdbc(spark, url, "FACTS", split_by="ref_year").collect())


@pytest.fixture
def url(tmp_path):
    return f"jdbc:derby:{tmp_path}/db;create=true"


def load(spark, url, rows):
    sinks.replace_jdbc_groups(spark, spark.createDataFrame(rows, SCHEMA), url, "FACTS", ("reporter", "ref_year"))


def test_rerun_replaces_only_its_groups(spark, url):
    load(spark, url, [(2020, "Côte d'Ivoire", 1.0), (2021, "Côte d'Ivoire", 2.0), (2021, "B", 3.0), (2021, "B", 3.0)])
    load(spark, url, [(2021, "B", 4.0), (2022, "B", 5.0)])
    expected = [(2020, "Côte d'Ivoire", 1.0), (2021, "B", 4.0), (2021, "Côte d'Ivoire", 2.0), (2022, "B", 5.0)]
    assert contents(spark, url) == expected
    load(spark, url, [])
    assert contents(spark, url) == expected


def test_failure_between_the_steps_loses_nothing(spark, url, monkeypatch):
    load(spark, url, [(2020, "A", 1.0), (2021, "B", 2.0)])
    whole = sinks.run_in_transaction

    def break_off(spark, url, statements):
        whole(spark, url, [*statements[:1], "INSERT INTO no_such_table VALUES (1)"] if len(statements) > 1 else statements)

    monkeypatch.setattr(sinks, "run_in_transaction", break_off)
    with pytest.raises(Exception, match="(?i)no_such_table"):
        load(spark, url, [(2021, "B", 9.0)])
    assert contents(spark, url) == [(2020, "A", 1.0), (2021, "B", 2.0)]
    monkeypatch.undo()
    load(spark, url, [(2021, "B", 9.0)])
    assert contents(spark, url) == [(2020, "A", 1.0), (2021, "B", 9.0)]
