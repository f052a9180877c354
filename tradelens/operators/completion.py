"""Exports that nobody recorded at home, filled in from what partners report importing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.operators.coverage import mirror_discrepancy
from tradelens.operators.marginals import EXPORT, canonical_flows
from tradelens.session import new_work_dir, remove_work_dir


def exact_medians(rows: DataFrame, key: str, value: str, folder: str) -> DataFrame:
    """The median of ``value`` for each ``key``, as column ``median``.

    Equal values are counted first. The distinct ones are then spread over sorted partitions,
    written to ``folder``, and only the partitions that hold a middle rank are ranked, so no
    task holds all values of a key."""
    counted = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    counted.repartitionByRange(key, value).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    counted = rows.sparkSession.read.parquet(folder)
    parts = counted.groupBy(key, "part").agg(F.sum("n").alias("inside"))
    parts = parts.select(
        key, "part",
        (F.sum("inside").over(Window.partitionBy(key).orderBy("part")) - F.col("inside")).alias("before"),
        "inside", F.sum("inside").over(Window.partitionBy(key)).alias("total"),
    )
    # Ranks count from 0; an even number of values has two middle ones.
    middle = parts.selectExpr(key, "part", "before", "inside", "(total - 1) DIV 2 AS low", "total DIV 2 AS high")
    middle = middle.where("before <= high AND before + inside > low").drop("inside")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "part").orderBy(value))
    ranked = counted.join(middle, [key, "part"]).withColumn("upto", upto).where("upto > low AND upto - n <= high")
    return ranked.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def complete_exports(spark: SparkSession, facts: DataFrame, target: str) -> DataFrame:
    """Write a table of trade facts whose exports are completed, and read it back.

    An export that its exporter reported keeps that value, with ``origin`` 'exporter'. One that only
    the partner reported takes the partner's import value without freight, with ``origin`` 'partner'.
    Freight is the year's median of imports over exports where both sides report more than 0, and 1 in
    a year without such a pair. All other flows follow unchanged, with a NULL ``origin``, so that the
    model can read the table in place of ``facts``. Fails if ``target`` exists."""
    work = new_work_dir(spark, "completed-exports")
    mirror_discrepancy(facts).write.parquet(f"{work}/mirror")
    mirror = spark.read.parquet(f"{work}/mirror")
    both = mirror.where("export_value > 0 AND import_value > 0").select("ref_year", "ratio")
    freight = exact_medians(both, "ref_year", "ratio", f"{work}/ratios").withColumnRenamed("median", "freight")
    reported = F.col("export_value").isNotNull()
    exports = mirror.join(freight, "ref_year", "left").select(
        "ref_year", F.col("exporter").alias("reporter"), F.lit(EXPORT).alias("flow"), F.col("importer").alias("partner"), "hs_code",
        F.when(reported, F.col("export_value")).otherwise(F.col("import_value") / F.coalesce("freight", F.lit(1.0))).alias("value"),
        F.when(reported, "exporter").otherwise("partner").alias("origin"),
    )
    others = canonical_flows(facts).where(F.col("flow") != EXPORT).withColumn("origin", F.lit(None).cast("string"))
    exports.unionByName(others).write.mode("errorifexists").parquet(target)
    remove_work_dir(spark, work)
    return spark.read.parquet(target)
