"""Cleaning of raw report lines into typed trade facts.

The keep rule, in order: drop repeated header lines, drop lines with a missing trade
field, type year and value (lines that do not parse are set apart), keep six-character
product codes, drop the all-partner ``World`` total. Nothing is trimmed, re-cased or
de-duplicated, and the flow is not filtered. Every step is a row-local filter or
projection, so cleaning never shuffles.

The predicates take column names so that each step can be applied to raw lines (names
as delivered: ``ref_year``, ``reporter_desc`` ...) or to projected lines (``reporter``,
``flow`` ...).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.expressions import (
    HEADER_YEAR,
    WORLD_PARTNER,
    is_hs6,
    is_missing,
    is_number,
    is_year,
    parse_number,
    parse_year,
)

# Raw column -> projected name, in the order of the six trade columns.
TRADE_COLUMN_NAMES = {
    "ref_year": "ref_year",
    "reporter_desc": "reporter",
    "flow_desc": "flow",
    "partner_desc": "partner",
    "cmd_code": "hs_code",
    "primary_value": "value",
}
RAW_NAMES = tuple(TRADE_COLUMN_NAMES)
PROJECTED_NAMES = tuple(TRADE_COLUMN_NAMES.values())

# Reasons a line is rejected, in the order the checks apply.
REASONS = ("header", "missing", "unparseable", "not_hs6", "world")


def select_trade_columns(df: DataFrame, passthrough: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Keep the six trade columns under their projected names, plus ``passthrough``.

    A missing trade column is an error; values stay text."""
    absent = [c for c in RAW_NAMES if c not in df.columns]
    if absent:
        raise ValueError(f"trade lines lack required columns: {absent}")
    cols = [F.col(raw).alias(new) for raw, new in TRADE_COLUMN_NAMES.items()]
    return df.select(*cols, *[c for c in passthrough if c in df.columns])


def is_repeated_header(year: str = "ref_year") -> Column:
    """True only for the exact header text; NULL years are not headers."""
    return F.coalesce(F.col(year) == HEADER_YEAR, F.lit(False))


def any_missing(columns: tuple[str, ...] = PROJECTED_NAMES) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | is_missing(c)
    return out


def is_world(partner: str = "partner") -> Column:
    return F.coalesce(F.col(partner) == WORLD_PARTNER, F.lit(False))


def drop_repeated_headers(df: DataFrame, year: str = "ref_year") -> DataFrame:
    return df.where(~is_repeated_header(year))


def drop_incomplete(df: DataFrame, columns: tuple[str, ...] = PROJECTED_NAMES) -> DataFrame:
    return df.where(~any_missing(columns))


def unparseable(year: str = "ref_year", value: str = "value") -> Column:
    return ~is_year(year) | ~is_number(value)


def cast_trade_types(df: DataFrame, on_error: str = "drop", year: str = "ref_year", value: str = "value") -> DataFrame:
    """Year to int, value to double; codes stay text.

    ``on_error="drop"`` excludes lines that do not parse (they belong to the quarantine);
    ``on_error="raise"`` fails the job on the first one."""
    if on_error not in ("drop", "raise"):
        raise ValueError("on_error must be 'drop' or 'raise'")
    if on_error == "raise":
        # A filter keeps the check in the plan; it fails the task on the first bad line.
        failed = F.when(unparseable(year, value), F.raise_error(F.lit("unparseable year or value")))
        df = df.where(failed.isNull())
    else:
        df = df.where(~unparseable(year, value))
    return df.withColumn(year, parse_year(year)).withColumn(value, parse_number(value))


def keep_hs6(df: DataFrame, code: str = "hs_code") -> DataFrame:
    return df.where(F.coalesce(is_hs6(code), F.lit(False)))


def drop_world_partner(df: DataFrame, partner: str = "partner") -> DataFrame:
    return df.where(~is_world(partner))


def rejection_reason(
    year: str = "ref_year",
    reporter: str = "reporter",
    flow: str = "flow",
    partner: str = "partner",
    code: str = "hs_code",
    value: str = "value",
) -> Column:
    """The first check a line fails, or NULL for a kept line."""
    return (
        F.when(is_repeated_header(year), "header")
        .when(any_missing((year, reporter, flow, partner, code, value)), "missing")
        .when(unparseable(year, value), "unparseable")
        .when(~is_hs6(code), "not_hs6")
        .when(is_world(partner), "world")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Projected lines with a ``reason`` column (NULL when kept) and typed columns
    ``ref_year`` (int) and ``value`` (double, NULL unless kept)."""
    projected = select_trade_columns(lines, passthrough=("source_file", "line_no", "received_at"))
    return projected.withColumn("reason", rejection_reason()).withColumns(
        {
            "ref_year": F.when(F.col("reason").isNull(), parse_year("ref_year")),
            "value": F.when(F.col("reason").isNull(), parse_number("value")),
        }
    )


def clean_trade(lines: DataFrame, passthrough: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """The whole keep rule: kept lines as typed facts plus ``passthrough`` columns."""
    projected = select_trade_columns(lines, passthrough)
    kept = projected.where(rejection_reason().isNull())
    # The filter has checked both texts, so they only need their type.
    number = {c: F.col(c).try_cast("double") for c in ("ref_year", "value")}
    return kept.withColumns(number | {"ref_year": number["ref_year"].try_cast("int")})


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the keep rule drops, with the first reason each fails."""
    reason = rejection_reason(*RAW_NAMES)
    return lines.select("source_file", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
