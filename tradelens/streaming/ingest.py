"""Restartable ingestion of report lines as their files arrive.

All three jobs take a stream of report lines with ``source_file`` and ``received_at``:
``report_file_stream`` reads them from a landing folder of CSV files
(``<side>/<file>.csv``); any other stream with these columns will do, as long as all lines
of one source file arrive in one micro-batch. The stream's checkpoint records what was
taken, so a stopped and restarted job neither skips nor repeats a file. Each run processes
what has arrived and stops (``availableNow``).

* ``ingest_new_files`` appends cleaned rows to a staged table through the file sink,
  whose commit log makes the output exactly-once: a batch interrupted half-way is
  rewritten, never doubled.
* ``stream_reporter_totals`` keeps running totals per (reporter, flow, year) in the
  state store and rewrites the small totals table after every batch.
* ``load_by_arrival`` replaces every (flow, year, reporter) partition a file holds, which
  leaves what loading the files one at a time would. The staged files keep their rows'
  arrival time, so a file never replaces the rows of a later one, in whatever batches the
  two arrive; rewriting a replayed batch gives the same partitions again.

``ingest_report_files`` takes a stream of whole files instead and picks their columns by name,
whatever their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators.cleaning import clean_trade
from tradelens.plans.loading import last_file_per_group, write_quarantine
from tradelens.session import new_work_dir, remove_work_dir
from tradelens.sources import sinks
from tradelens.sources.mixed_layouts import absent_columns, distinct_files, lines_by_name
from tradelens.sources.report_files import ENCODING, read_trade_csv_stream

_ARRIVAL_SCHEMA = T.StructType([T.StructField("received_at", T.TimestampType()), *sinks.STAGED_SCHEMA.fields])


def report_file_stream(spark: SparkSession, landing: str, encoding: str = ENCODING, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_trade_csv_stream(spark, f"{landing.rstrip('/')}/*/*.csv", encoding, max_files_per_trigger)


def ingest_new_files(lines: DataFrame, target: str, checkpoint: str) -> None:
    """Clean the lines of every file not yet ingested and append the rows to ``target``.

    The rows of a partition meet in one task, so that a batch adds one file to each partition it
    holds, however its lines are spread over the files that arrived."""
    query = (
        clean_trade(lines, passthrough=("source_file",))
        .repartition(*sinks.STAGED_PARTITIONS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*sinks.STAGED_PARTITIONS)
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table; only files committed by the stream are read."""
    return spark.read.schema(sinks.STAGED_SCHEMA).parquet(target).select(*sinks.STAGED_COLUMNS)


def stream_reporter_totals(lines: DataFrame, totals: str, checkpoint: str) -> None:
    """Running row counts and value totals per (reporter, flow, year) over all files."""
    agg = (
        clean_trade(lines, passthrough=())
        .groupBy("reporter", "flow", "ref_year")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("value").alias("total_value"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals)

    query = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _not_older(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` without the groups for which ``stored`` holds a later file."""
    group = list(sinks.STAGED_PARTITIONS)
    arrival = F.struct("received_at", "source_file")
    touched = stored.join(rows.select(*group).distinct(), group, "left_semi")
    last = touched.groupBy(*group).agg(F.max(arrival).alias("stored_arrival"))
    joined = rows.join(last, group, "left")
    return joined.where(F.col("stored_arrival").isNull() | (arrival >= F.col("stored_arrival"))).drop("stored_arrival")


def load_by_arrival(lines: DataFrame, target: str, checkpoint: str) -> None:
    """Replace each (flow, year, reporter) partition with the rows of the last file
    (in arrival order: ``received_at``, then name) that holds it."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.createDataFrame([], _ARRIVAL_SCHEMA).write.mode("append").partitionBy(*sinks.STAGED_PARTITIONS).parquet(target)
        stored = spark.read.schema(_ARRIVAL_SCHEMA).parquet(target)
        newest = last_file_per_group(clean_trade(batch, passthrough=("source_file", "received_at")))
        sinks.write_replace(_not_older(newest, stored), target)

    query = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


BATCH = "batch"


def ingest_report_files(files: DataFrame, target: str, checkpoint: str) -> None:
    """Load whole report files (``source_file``, ``received_at``, ``content``) of any column order
    as they arrive, each name once.

    Cleaned rows are added to ``<target>/staged``, rejected lines go to ``<target>/quarantine``,
    files without a needed column to ``<target>/absent_columns``, and the names taken to
    ``<target>/files``. All rows carry the number of their batch, and a batch that is repeated
    after a failure replaces what it had written, so nothing is lost or doubled. ``target`` and
    ``checkpoint`` belong together: neither can be used with another."""

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        names = spark.createDataFrame([], f"source_file string, {BATCH} long")
        names.write.mode("append").partitionBy(BATCH).parquet(f"{target}/files")
        taken = spark.read.schema(names.schema).parquet(f"{target}/files").where(F.col(BATCH) < batch_id)
        work = new_work_dir(spark, "report-files")
        distinct_files(batch).join(taken.select("source_file"), "source_file", "left_anti").write.parquet(f"{work}/files")
        new = spark.read.parquet(f"{work}/files")
        lines_by_name(new).write.parquet(f"{work}/lines")
        lines = spark.read.parquet(f"{work}/lines")

        numbered = lambda rows: rows.withColumn(BATCH, F.lit(batch_id))
        sinks.write_replace(numbered(clean_trade(lines)), f"{target}/staged", (*sinks.STAGED_PARTITIONS, BATCH))
        write_quarantine(lines, f"{target}/quarantine", batch_id)
        for rows, name in ((absent_columns(new), "absent_columns"), (new.select("source_file"), "files")):
            sinks.write_replace(numbered(rows), f"{target}/{name}", (BATCH,))
        remove_work_dir(spark, work)

    query = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load).trigger(availableNow=True).start()
    query.awaitTermination()
