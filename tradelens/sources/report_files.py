"""Reader for delivered trade report CSV files.

Files carry a header such as ``RefYear,ReporterDesc,FlowDesc,PartnerDesc,CmdCode,
CmdDesc,PrimaryValue,Qty,QtyUnit,Note``. Every column is read as text with an explicit
schema (no inference, so codes keep their leading zeros), each file's header is checked
against the schema (a file whose columns are in another order fails instead of shifting
values), and every line carries the file it came from and the file's arrival time.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The columns of a delivered report file, in file order, as the header names them.
REPORT_HEADER = (
    "RefYear", "ReporterDesc", "FlowDesc", "PartnerDesc", "CmdCode", "CmdDesc", "PrimaryValue", "Qty", "QtyUnit", "Note",
)

ANY_AGE = "36500d"
ENCODING = "ISO-8859-1"


def snake_case(name: str) -> str:
    """'RefYear' -> 'ref_year', 'QtyUnit' -> 'qty_unit'."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def header_schema(header: tuple[str, ...] = REPORT_HEADER) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in header])


def csv_options(encoding: str) -> dict[str, str]:
    return {
        "header": "true",
        "enforceSchema": "false",  # check each file's header against the schema
        "encoding": encoding,
        "quote": '"',
        "escape": '"',  # quotes inside values are doubled
        "multiLine": "true",  # descriptions may hold line breaks
        "mode": "FAILFAST",
    }


def relative_source(path: Column) -> Column:
    """The last two segments of a file URI (``exports/<file>.csv``), URL-decoded."""
    return F.url_decode(F.regexp_extract(path, r"([^/]+/[^/]+)$", 1))


def with_file_columns(df: DataFrame, header: tuple[str, ...] = REPORT_HEADER) -> DataFrame:
    """Rename to snake_case and add ``source_file`` and ``received_at`` (the file's
    modification time) from the file metadata."""
    renamed = [F.col(c).alias(snake_case(c)) for c in header]
    return df.select(
        relative_source(F.col("_metadata.file_path")).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        *renamed,
    )


def read_trade_csv(spark: SparkSession, paths: str | list[str], encoding: str = ENCODING, header: tuple[str, ...] = REPORT_HEADER) -> DataFrame:
    """All lines of the report files at ``paths`` (folders or globs) as text columns.

    ``header`` is the expected column order; files laid out differently fail the read.
    Read each layout with its own ``header`` and combine them with ``unionByName``."""
    reader = spark.read.schema(header_schema(header)).options(**csv_options(encoding))
    return with_file_columns(reader.csv(paths), header)


def read_trade_csv_stream(spark: SparkSession, path: str, encoding: str = ENCODING, max_files_per_trigger: int | None = None, header: tuple[str, ...] = REPORT_HEADER) -> DataFrame:
    """The same lines as a file stream: new files are picked up oldest first. Files count
    as new whatever their age; copied files often keep their original times."""
    reader = spark.readStream.schema(header_schema(header)).options(**csv_options(encoding)).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_file_columns(reader.csv(path), header)
