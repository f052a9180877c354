"""The gravity model of trade: what two countries trade by their GDP and distance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = ("exporter_gdp", "importer_gdp", "log_distance")


def gravity_benchmark(pairs: DataFrame, gdp: DataFrame, ease: DataFrame) -> DataFrame:
    """Trade of each pair beside what a fitted gravity model expects, and its ease of trade.

    ``pairs`` has ``v_ij`` and ``log_distance`` for each exporter and importer, ``gdp`` has ``country`` and
    ``gdp_2021``, ``ease`` has ``ease`` for each pair. The logarithm of trade is fitted by least squares on
    those of both GDPs and the distance; pairs that lack one of them are left out. Means and covariances
    are aggregated in Spark, and only these few numbers are solved for. Where factors depend on each
    other, the smallest solution is taken, which expects the same trade as any other."""
    sizes = gdp.where("gdp_2021 > 0").select("country", F.log("gdp_2021").alias("size"))
    rows = pairs.where("v_ij > 0 AND log_distance IS NOT NULL")
    for side in ("exporter", "importer"):
        rows = rows.join(sizes.select(F.col("country").alias(side), F.col("size").alias(f"{side}_gdp")), side)
    rows = rows.withColumn("log_trade", F.log("v_ij"))
    names = [*FACTORS, "log_trade"]
    fit = rows.agg(
        *[F.avg(c).alias(c) for c in names],
        *[F.covar_pop(a, b).alias(f"{a} {b}") for a in FACTORS for b in names],
    ).first()
    expected = F.lit(None).cast("double")
    if fit["log_trade"] is not None:
        covariance = np.array([[fit[f"{a} {b}"] for b in FACTORS] for a in FACTORS])
        slopes = np.linalg.pinv(covariance, rcond=1e-12, hermitian=True) @ [fit[f"{a} log_trade"] for a in FACTORS]
        fitted = sum((F.lit(float(s)) * (F.col(c) - F.lit(fit[c])) for s, c in zip(slopes, FACTORS, strict=True)), F.lit(fit["log_trade"]))
        expected = F.exp(fitted)
    rows = rows.withColumn("expected", expected).join(ease.select("exporter", "importer", "ease"), ["exporter", "importer"], "left")
    return rows.select("exporter", "importer", "v_ij", "expected", (F.col("v_ij") / F.col("expected")).alias("ratio"), "ease")
