"""From delivered report lines to the export-potential report, in one job."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.config import standard
from tradelens.operators.coverage import validate_lookups
from tradelens.plans import loading as ld
from tradelens.plans.model import REPORT_COLUMNS, PotentialModel
from tradelens.sources import sinks
from tradelens.sources.tables import FACT_COLUMNS, ModelInputs

CELL = ["exporter", "importer", "hs_code"]


def reports_to_potential(
    spark: SparkSession, lines: DataFrame, inputs: ModelInputs, staging: str, target: str, earlier: dict[str, str] | None = None
) -> DataFrame:
    """Load ``lines``, run the standard model on them in place of the facts of ``inputs``, write the
    report as a Parquet table at ``target`` and return it. ``earlier`` maps further targets to times:
    each gets the report of the lines received before its time, from the same load.

    Nothing is written if a target exists or a lookup has NULL or repeated keys. The staged rows
    go to ``exports`` and ``imports`` in the folder ``staging``, rejected lines with their reason to
    ``quarantine`` there. Imports are appended, so each run needs a new ``staging`` folder."""
    earlier = earlier or {}
    for path in (target, staging, *earlier):
        sinks.require_absent(spark, path)
    counts = validate_lookups(inputs.lookups())
    exports = ld.export_load(spark, lines, f"{staging}/exports", arrival=bool(earlier))
    imports = ld.import_load(spark, lines, f"{staging}/imports", arrival=bool(earlier))
    ld.write_quarantine(ld.loaded_lines(lines), f"{staging}/quarantine")  # both sides in one pass
    staged = exports.unionByName(imports)
    received_before = {path: staged.where(F.col("received_at") < F.lit(time).cast("timestamp")) for path, time in earlier.items()}
    for path, rows in {target: staged, **received_before}.items():
        facts = rows.select(*FACT_COLUMNS)
        model = PotentialModel(spark, replace(inputs, facts=facts, row_counts=counts), standard(), materialize=True, validate=False)
        sinks.materialize(model.report.select(*REPORT_COLUMNS), path)
        model.remove_stages()
    return spark.read.parquet(target)


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each row of the report ``after`` with its potential and recorded trade, beside those of the
    report ``before`` (NULL, and ``is_new``, where that one lacks the row)."""
    earlier = before.select(*CELL, F.lit(True).alias("known"), F.col("potential").alias("potential_before"), F.col("trade_value").alias("trade_before"))
    return after.join(earlier, CELL, "left").select(
        *CELL, F.col("known").isNull().alias("is_new"), "potential_before", F.col("potential").alias("potential_after"),
        "trade_before", F.col("trade_value").alias("trade_after"),
    )
