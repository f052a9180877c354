"""Writers for staged and result tables, and the relational-database connector.

Staged trade facts are Parquet partitioned by flow, year and reporter:

* ``write_replace`` overwrites only the partitions present in the data it writes
  (dynamic partition overwrite), so reloading a reporter-year replaces it and leaves the
  rest alone;
* ``write_append`` appends and keeps duplicates.

Both first rebalance rows on the partition columns: with adaptive execution each small
(flow, year, reporter) group goes to one task and so becomes one file, while a group larger
than the advisory partition size (a hot reporter-year) is split over several tasks and
files. Without adaptive execution rows are hash-partitioned by the partition columns and
the source file instead, so a hot reporter's many files still spread over many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelens.sources.tables import FACT_SCHEMA

STAGED_PARTITIONS = ("flow", "ref_year", "reporter")

# Staged files hold these columns; the three partition columns come from folder names.
STAGED_SCHEMA = T.StructType(
    [f for f in FACT_SCHEMA.fields if f.name not in STAGED_PARTITIONS]
    + [T.StructField("source_file", T.StringType(), True)]
    + [f for f in FACT_SCHEMA.fields if f.name in STAGED_PARTITIONS]
)
STAGED_COLUMNS = ("ref_year", "reporter", "flow", "partner", "hs_code", "value", "source_file")


def _partitioned(df: DataFrame, mode: str, partitions: tuple[str, ...] = STAGED_PARTITIONS):
    conf = df.sparkSession.conf
    if conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        spread = df.hint("rebalance", *partitions)
    else:
        keys = [*partitions, *(["source_file"] if "source_file" in df.columns else [])]
        spread = df.repartition(int(conf.get("spark.sql.shuffle.partitions")), *keys)
    return spread.write.mode(mode).partitionBy(*partitions)


def write_replace(df: DataFrame, target: str, partitions: tuple[str, ...] = STAGED_PARTITIONS) -> None:
    """Replace the partitions (by default flow, year and reporter) that ``df`` holds; keep the others."""
    _partitioned(df, "overwrite", partitions).option("partitionOverwriteMode", "dynamic").parquet(target)


def write_append(df: DataFrame, target: str) -> None:
    """Append to the staged table, keeping duplicates."""
    _partitioned(df, "append").parquet(target)


def read_staged(spark: SparkSession, target: str, arrival: bool = False) -> DataFrame:
    """Read a staged table with its declared schema (partition values are not inferred,
    so reporter names and years come back exactly as written), with ``arrival`` also the
    ``received_at`` of tables that keep it."""
    more = [T.StructField("received_at", T.TimestampType(), True)] if arrival else []
    schema = T.StructType([*more, *STAGED_SCHEMA.fields])
    return spark.read.schema(schema).parquet(target).select(*STAGED_COLUMNS, *[f.name for f in more])


def materialize(df: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Write a result, failing if the target already exists. ``fmt`` is ``parquet``,
    ``csv`` (with a header) or ``table`` (a catalog table named ``target``)."""
    writer = df.write.mode("errorifexists").options(**options)
    if fmt == "table":
        writer.saveAsTable(target)
    elif fmt == "csv":
        writer.option("header", True).csv(target)
    else:
        writer.format(fmt).save(target)


def require_absent(spark: SparkSession, target: str) -> None:
    """Raise ``FileExistsError`` if something is stored at ``target``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise FileExistsError(f"{target} already exists")


def preview(df: DataFrame, n: int = 1000) -> DataFrame:
    """A repeatable first page: the first ``n`` rows in ascending order of all columns."""
    return df.orderBy(*df.columns).limit(n)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batchsize: int = 10_000, **options: str) -> None:
    """Batched insert into a relational table."""
    (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batchsize)
        .options(**options)
        .save()
    )


def read_jdbc(spark: SparkSession, url: str, table: str, split_by: str | None = None, parts: int = 16, **options: str) -> DataFrame:
    """A relational table; with ``split_by`` (a whole-number column) read in ``parts``
    ranges of that column at a time."""
    reader = spark.read.format("jdbc").option("url", url).options(**options)
    if split_by:
        name = _dialect(spark, url).quoteIdentifier(split_by)
        ends = reader.option("dbtable", f"(SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}) ends").load().first()
        if ends[0] is not None:
            reader = reader.options(partitionColumn=split_by, lowerBound=ends[0], upperBound=ends[1] + 1, numPartitions=parts)
    return reader.option("dbtable", table).load()


def _dialect(spark: SparkSession, url: str):
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)


def run_in_transaction(spark: SparkSession, url: str, statements: list[str]) -> None:
    """Run SQL statements on the database; either all of them take effect or none."""
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    try:
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
    finally:
        connection.close()


def replace_jdbc_groups(
    spark: SparkSession,
    df: DataFrame,
    url: str,
    table: str,
    keys: tuple[str, ...],
    batchsize: int = 10_000,
    text_type: str = "VARCHAR(1000)",
) -> None:
    """Make ``table`` hold ``df``'s rows in place of every existing row that shares a
    ``keys`` group with them (for example reporter-year), keeping all other groups.

    The rows and their groups first go to two new tables beside it, in batches. One
    transaction then deletes the groups and inserts the rows, so a run that fails at any
    point leaves the table as it was and can simply be repeated. A missing table is
    created, with ``text_type`` for text columns. Keys must not be NULL."""
    def text_types(names: list[str]) -> dict[str, str]:
        texts = [f.name for f in df.schema if f.name in names and isinstance(f.dataType, T.StringType)]
        return {"createTableColumnTypes": ", ".join(f"{c} {text_type}" for c in texts)} if texts else {}

    quote = _dialect(spark, url).quoteIdentifier
    columns = ", ".join(quote(c) for c in df.columns)
    same_group = " AND ".join(f"g.{quote(k)} = {table}.{quote(k)}" for k in keys)
    suffix = uuid.uuid4().hex[:12]
    rows, groups = f"{table}_rows_{suffix}", f"{table}_groups_{suffix}"
    made = []
    write_jdbc(df.limit(0), url, table, **text_types(df.columns))
    try:
        made.append(rows)
        write_jdbc(df, url, rows, "errorifexists", batchsize, **text_types(df.columns))
        made.append(groups)
        written = read_jdbc(spark, url, rows).select(*keys).distinct()
        write_jdbc(written, url, groups, "errorifexists", batchsize, **text_types(list(keys)))
        run_in_transaction(spark, url, [
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {groups} g WHERE {same_group})",
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {rows}",
        ])
    finally:
        for name in made:
            if jdbc_table_exists(spark, url, name):
                run_in_transaction(spark, url, [f"DROP TABLE {name}"])


def jdbc_table_exists(spark: SparkSession, url: str, table: str) -> bool:
    try:
        read_jdbc(spark, url, f"(SELECT * FROM {table} WHERE 1 = 0) probe").schema
        return True
    except Exception as exc:  # the JDBC source reports a missing table as a generic error
        if "does not exist" in str(exc) or "not found" in str(exc).lower():
            return False
        raise
