"""Delivered report files: dirty lines, layouts and the per-file label."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tradelens.operators.cleaning import clean_trade, classify_lines
from tradelens.sources.report_files import read_trade_csv

HEADER = "RefYear,ReporterDesc,FlowDesc,PartnerDesc,CmdCode,CmdDesc,PrimaryValue,Qty,QtyUnit,Note"

# Invented report lines for the test, some deliberately malformed.
DIRTY = [
    "2021,Côte d'Ivoire,Export,France,010121,live horses,100,,,",
    "2021,Côte d'Ivoire,Export,France,010121,live horses,100,,,",
    '2021,A,Export,"China, Hong Kong SAR",520100,cotton,5.5,,,x',
    "2021,A,Export,world,9999AA,other,-1,,,x",
    HEADER,
    "2021,A,Export,B,520100,cotton,,,,x",
    "2021,A,Export,NA,520100,cotton,7,,,x",
    "2021,A,Export,B,5201,cotton,7,,,x",
    "2021,A,Export,B,TOTAL,all,7,,,x",
    "2021,A,Export,World,520100,cotton,7,,,x",
    "2021.0,A ,Export,B,520100,cotton,1.5E+01,,,x",
    "2021,A,Export,B,520100,cotton,abc,,,x",
]


def write(folder, name, lines, header=HEADER, encoding="latin-1"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="\n") as f:
        f.write("\n".join([header, *lines]) + "\n")
    return path


def test_dirty_lines(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    write(str(folder), "a_2021_1.csv", DIRTY)
    lines = read_trade_csv(spark, str(folder), encoding="ISO-8859-1")
    kept = clean_trade(lines).orderBy("partner", "value").collect()
    got = [(r.reporter, r.partner, r.hs_code, r.value, r.ref_year) for r in kept]
    assert got == [
        ("A ", "B", "520100", 15.0, 2021),
        ("A", "China, Hong Kong SAR", "520100", 5.5, 2021),
        ("Côte d'Ivoire", "France", "010121", 100.0, 2021),
        ("Côte d'Ivoire", "France", "010121", 100.0, 2021),
        ("A", "world", "9999AA", -1.0, 2021),
    ]
    reasons = sorted(r.reason for r in classify_lines(lines).where("reason IS NOT NULL").collect())
    assert reasons == ["header", "missing", "missing", "not_hs6", "not_hs6", "unparseable", "world"]
    assert all(r.source_file == "exports/a_2021_1.csv" for r in lines.collect())


def test_reordered_columns_fail(spark, tmp_path):
    cols = HEADER.split(",")
    header = ",".join([cols[1], cols[0], *cols[2:]])
    write(str(tmp_path), "b.csv", ["A,2021,Export,B,520100,x,1,,,"], header=header)
    with pytest.raises(Py4JJavaError, match="CSV header does not conform to the schema"):
        read_trade_csv(spark, str(tmp_path)).collect()


def test_missing_required_column_is_an_error(spark):
    df = spark.createDataFrame([("2021",)], "ref_year string")
    from tradelens.operators.cleaning import select_trade_columns

    with pytest.raises(ValueError):
        select_trade_columns(df)


def test_header_only_file_gives_no_rows(spark, tmp_path):
    write(str(tmp_path), "c.csv", [])
    assert read_trade_csv(spark, str(tmp_path)).count() == 0


def test_raise_mode_fails_on_bad_number(spark, tmp_path):
    from tradelens.operators.cleaning import cast_trade_types, select_trade_columns

    write(str(tmp_path), "d.csv", ["2021,A,Export,B,520100,cotton,abc,,,x"])
    lines = select_trade_columns(read_trade_csv(spark, str(tmp_path)))
    with pytest.raises(PySparkException, match="unparseable year or value"):
        cast_trade_types(lines, on_error="raise").collect()
    assert cast_trade_types(lines, on_error="drop").count() == 0
    assert lines.where(F.col("value") == "abc").count() == 1
