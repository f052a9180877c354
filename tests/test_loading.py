"""Staged writes, arrival-order replacement and restartable file ingestion."""

import os
import time

import pytest
from pyspark.errors import AnalysisException
from tradelens.operators.cleaning import clean_trade
from tradelens.plans import jobs
from tradelens.sources import sinks
from tradelens.sources.report_files import read_trade_csv
from tradelens.streaming import ingest

HEADER = "RefYear,ReporterDesc,FlowDesc,PartnerDesc,CmdCode,CmdDesc,PrimaryValue,Qty,QtyUnit,Note"


def deliver(landing, name, lines, at):
    """Write an invented report file with the given arrival (modification) time."""
    path = os.path.join(landing, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")
    os.utime(path, (at, at))


def staged_rows(spark, path):
    return sorted(tuple(r) for r in sinks.read_staged(spark, path).collect())


def test_replace_and_append(spark, tmp_path):
    folder = str(tmp_path / "in" / "exports")
    deliver(str(tmp_path / "in"), "exports/a.csv", ["2021,Côte d'Ivoire ,Export,B,010121,x,1,,,", "2021,A,Export,B,520100,x,2,,,"], time.time())
    rows = clean_trade(read_trade_csv(spark, folder, encoding="UTF-8"))
    target = str(tmp_path / "staged")
    sinks.write_replace(rows, target)
    sinks.write_replace(rows, target)
    first = staged_rows(spark, target)
    assert len(first) == 2 and ("2021" not in [r[0] for r in first])
    assert {r[1] for r in first} == {"Côte d'Ivoire ", "A"}  # trailing space and accent survive the folder names
    sinks.write_append(rows, target)
    assert len(staged_rows(spark, target)) == 4


def test_equal_arrival_times_go_by_file_name_across_batches(spark, tmp_path):
    landing, at = str(tmp_path / "landing"), 1_700_000_000
    target, checkpoint = str(tmp_path / "staged"), str(tmp_path / "ck")
    deliver(landing, "exports/b.csv", ["2021,A,Export,B,520100,x,2,,,"], at)
    ingest.load_by_arrival(ingest.report_file_stream(spark, landing), target, checkpoint)
    deliver(landing, "exports/a.csv", ["2021,A,Export,B,520100,x,1,,,", "2020,A,Export,B,520100,x,1,,,"], at)
    ingest.load_by_arrival(ingest.report_file_stream(spark, landing), target, checkpoint)
    assert [(r[0], r[6]) for r in staged_rows(spark, target)] == [(2020, "exports/a.csv"), (2021, "exports/b.csv")]
    deliver(landing, "exports/c.csv", ["2021,A,Export,B,520100,x,3,,,"], at)
    ingest.load_by_arrival(ingest.report_file_stream(spark, landing), target, checkpoint)
    assert [(r[0], r[6]) for r in staged_rows(spark, target)] == [(2020, "exports/a.csv"), (2021, "exports/c.csv")]


def test_files_older_than_the_last_one_are_ingested(spark, tmp_path):
    landing, at = str(tmp_path / "landing"), 1_700_000_000
    target, checkpoint = str(tmp_path / "staged"), str(tmp_path / "ck")
    for name, days in [("exports/a.csv", 0), ("exports/b.csv", 30)]:
        deliver(landing, name, ["2021,A,Export,B,520100,x,1,,,"], at - days * 86_400)
        ingest.ingest_new_files(ingest.report_file_stream(spark, landing), target, checkpoint)
    assert len(staged_rows(spark, target)) == 2


def test_a_batch_adds_one_file_to_a_partition(spark, tmp_path):
    landing, target = str(tmp_path / "landing"), tmp_path / "staged"
    for name in "abc":
        deliver(landing, f"exports/{name}.csv", ["2021,A,Export,B,520100,x,1,,,"], 1_700_000_000)
    ingest.ingest_new_files(ingest.report_file_stream(spark, landing), str(target), str(tmp_path / "ck"))
    assert len(staged_rows(spark, str(target))) == 3
    assert len(list(target.rglob("*.parquet"))) == 1


def test_report_refuses_an_existing_target(spark, sf_small, tmp_path):
    target = str(tmp_path / "report")
    assert jobs.potential_report(spark, sf_small, target).count() > 0
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.potential_report(spark, sf_small, target)


def test_ingest_restart_loads_each_file_once(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), 1_700_000_000
    target, checkpoint = str(tmp_path / "staged"), str(tmp_path / "ck")
    deliver(landing, "exports/a_2021_1.csv", ["2021,A,Export,B,520100,x,1,,,", "2021,A,Export,B,520100,x,1,,,"], base)
    ingest.ingest_new_files(ingest.report_file_stream(spark, landing), target, checkpoint)
    ingest.ingest_new_files(ingest.report_file_stream(spark, landing), target, checkpoint)
    assert len(staged_rows(spark, target)) == 2
    deliver(landing, "imports/b_2021_1.csv", ["2021,B,Import,A,520100,x,3,,,"], base + 5)
    ingest.ingest_new_files(ingest.report_file_stream(spark, landing), target, checkpoint)
    rows = staged_rows(spark, target)
    assert len(rows) == 3 and {r[6] for r in rows} == {"exports/a_2021_1.csv", "imports/b_2021_1.csv"}


def test_running_totals_survive_restart(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), 1_700_000_000
    totals, checkpoint = str(tmp_path / "totals"), str(tmp_path / "ck")
    deliver(landing, "exports/a_2021_1.csv", ["2021,A,Export,B,520100,x,1,,,"], base)
    ingest.stream_reporter_totals(ingest.report_file_stream(spark, landing), totals, checkpoint)
    deliver(landing, "exports/a_2018_1.csv", ["2021,A,Export,C,520100,x,2,,,"], base + 100)
    ingest.stream_reporter_totals(ingest.report_file_stream(spark, landing), totals, checkpoint)
    rows = [tuple(r) for r in spark.read.parquet(totals).collect()]
    assert rows == [("A", "Export", 2021, 2, 3.0)]


def test_staged_write_splits_only_the_hot_group(spark, tmp_path):
    # A hot reporter-year of many rows and many small groups of a few rows each.
    hot = [(2021, "Hot", "Export", f"P{n % 50}", f"{n % 900000:06d}", float(n), f"exports/hot_{n % 40}.csv")
           for n in range(60000)]
    small = [(2017 + n % 7, f"R{n}", "Export", "P", "010121", 1.0, f"exports/r{n}.csv") for n in range(30)]
    rows = spark.createDataFrame(hot + small, "ref_year int, reporter string, flow string, partner string, "
                                 "hs_code string, value double, source_file string")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        target = str(tmp_path / "staged")
        sinks.write_append(rows, target)
    finally:
        spark.conf.set(key, before)

    def files(folder):
        return [f for f in os.listdir(folder) if f.endswith(".parquet")]

    assert len(files(os.path.join(target, "flow=Export", "ref_year=2021", "reporter=Hot"))) > 1
    for n in range(30):
        assert len(files(os.path.join(target, "flow=Export", f"ref_year={2017 + n % 7}", f"reporter=R{n}"))) == 1
    assert sinks.read_staged(spark, target).count() == len(hot) + len(small)
