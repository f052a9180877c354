"""Report files whose columns differ in order and number, read by column name.

A file is one row: ``source_file``, ``received_at`` and its whole text in ``content``. The
text is split into records next to the data, file by file; files are independent, so the
work spreads over as many tasks as there are files to fill them.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.cleaning import clean_trade
from tradelens.sources.report_files import ANY_AGE, relative_source, snake_case

# The columns every report file must name in its first line.
NEEDED = ("RefYear", "ReporterDesc", "FlowDesc", "PartnerDesc", "CmdCode", "PrimaryValue")
BATCH_LINES = 10_000

_LINE_TYPE = pa.schema(
    [("source_file", pa.string()), ("received_at", pa.timestamp("us", "UTC")), ("line_no", pa.int64())]
    + [(snake_case(c), pa.string()) for c in NEEDED]
)


def read_report_files(spark: SparkSession, paths: str | list[str], encoding: str = "ISO-8859-1") -> DataFrame:
    """Whole report files (``source_file``, ``received_at``, ``content``) from storage.
    Spark leaves out files of zero bytes."""
    return _named_files(spark.read.format("binaryFile").load(paths), encoding)


def read_report_files_stream(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", max_files_per_trigger: int = 1000) -> DataFrame:
    """The same rows as a stream of new files, oldest first, whatever their age."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    return _named_files(reader.option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", max_files_per_trigger).load(path), encoding)


def _named_files(files: DataFrame, encoding: str) -> DataFrame:
    return files.select(
        relative_source(F.col("path")).alias("source_file"),
        F.col("modificationTime").alias("received_at"),
        F.decode("content", encoding).alias("content"),
    )


def _records(content: str | None) -> Iterator[tuple[int, list[str]]]:
    """The records of a file that are not blank, each with the number of its first line."""
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(io.StringIO(content or "", newline=""))
    line_no = 1
    for fields in reader:
        if fields:
            yield line_no, fields
        line_no = reader.line_num + 1


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), _LINE_TYPE)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, schema=_LINE_TYPE)

    for files in batches:
        for name, received_at, content in zip(*(files.column(c) for c in ("source_file", "received_at", "content"))):
            records = _records(content.as_py())
            _, header = next(records, (0, []))
            if not set(NEEDED) <= set(header):
                continue
            places = [header.index(c) for c in NEEDED]
            file = (name.as_py(), received_at.as_py())
            for line_no, fields in records:
                rows.append((*file, line_no, *(fields[k] or None if k < len(fields) else None for k in places)))
                if len(rows) == BATCH_LINES:
                    yield batch()
    if rows:
        yield batch()


def _absent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files in batches:
        found: tuple[list, list] = ([], [])
        for name, content in zip(files.column("source_file"), files.column("content")):
            _, header = next(_records(content.as_py()), (0, []))
            for column in NEEDED:
                if column not in header:
                    found[0].append(name.as_py())
                    found[1].append(column)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in found], ["source_file", "absent_column"])


def _file_check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files in batches:
        rows = []
        for name, content in zip(files.column("source_file"), files.column("content")):
            records = _records(content.as_py())
            _, header = next(records, (0, []))
            rows.append((name.as_py(), ",".join(c for c in NEEDED if c not in header), sum(1 for _ in records)))
        types = {"source_file": pa.string(), "missing_columns": pa.string(), "n_lines": pa.int64()}
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types.values())], list(types))


def distinct_files(files: DataFrame) -> DataFrame:
    """Each file name once: of repeated names the earliest delivery counts."""
    first = files.groupBy("source_file").agg(F.min(F.struct("received_at", "content")).alias("first"))
    return first.select("source_file", "first.received_at", "first.content")


def lines_by_name(files: DataFrame) -> DataFrame:
    """The needed columns of every data line, as text, wherever they stand in their file.

    Of repeated column names the first counts; empty fields and fields missing at a line's
    end are NULL. Files that are NULL, empty or lack a needed column give no lines
    (``absent_columns`` names them)."""
    columns = ", ".join(f"{snake_case(c)} string" for c in NEEDED)
    files = files.select("source_file", "received_at", "content")
    return files.mapInArrow(_lines, f"source_file string, received_at timestamp, line_no long, {columns}")


def absent_columns(files: DataFrame) -> DataFrame:
    """Each file that lacks needed columns (all of them, if it is empty), with the column."""
    return files.select("source_file", "content").mapInArrow(_absent, "source_file string, absent_column string")


def report_file_check(files: DataFrame) -> DataFrame:
    """Each file before it is loaded: the needed columns its first line doesn't name (in order,
    joined by ','), whether it is ``loadable``, its lines after the first (without blank ones) and
    how many of them the loader keeps. Line breaks within quotes don't begin a line."""
    files = distinct_files(files)
    checked = files.select("source_file", "content").mapInArrow(_file_check, "source_file string, missing_columns string, n_lines long")
    kept = clean_trade(lines_by_name(files)).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_kept"))
    return checked.join(kept, "source_file", "left").select(
        "source_file", "missing_columns", (F.col("missing_columns") == "").alias("loadable"), "n_lines", F.coalesce("n_kept", F.lit(0)).alias("n_kept")
    )
