"""Deal documents to shards so that every shard has the same mix of sources.

Rows are shuffled by a seeded hash and ranked within their source. A row's fractional rank is its
rank over the size of its source, so in the order of fractional ranks every source is spread
evenly from start to end; cutting that order into equal runs gives each shard the mix of the whole.

No source and no shard is ever sorted in one task. A group of n rows falls into about sqrt(n)
ranges of the value it is ordered by; rows are numbered inside their range, and running sums over
the ranges' sizes give what comes before each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.tables import own_stages, stage

SHARDS = 8
SEED = 2021
_DRAWS = 1 << 52


def _ranges(rows: Column) -> Column:
    return F.ceil(F.sqrt(rows))


def _numbered(rows: DataFrame, keys: list[str], order: list[str], number: str) -> DataFrame:
    """Number ``rows`` from 0 within ``keys``, given their ``range`` there: ranges in turn, and
    by ``order`` inside a range."""
    group = Window.partitionBy(*keys) if keys else Window
    earlier = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys, "range").agg(F.count("*").alias("n_range"))
    before = stage(sizes.select(*keys, "range", F.coalesce(F.sum("n_range").over(earlier), F.lit(0)).alias("before")), "ranges")
    inside = F.row_number().over(Window.partitionBy(*keys, "range").orderBy(*order)) - 1
    return rows.withColumn("inside", inside).join(before, [*keys, "range"]).withColumn(number, F.col("before") + F.col("inside")).drop("before", "inside", "range")


@own_stages
def deal_to_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, identity: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """The rows of ``docs`` with their ``shard`` (from 0) and ``slot`` there (from 0, no gaps).

    Shards differ by at most one row, and a source's share of a shard differs from its share of
    all rows by about one row for each source. ``source`` may be NULL, which is a source of its own. ``identity`` names the
    columns that tell rows apart: the shuffle depends on them, the seed and nothing else, so
    reruns agree. Rows equal in them are dealt one by one and may trade places. Columns named
    ``shard`` or ``slot`` are replaced; all others are kept. An empty table gives no rows.

    All columns of ``docs`` move through two shuffles, so leave out texts that aren't needed."""
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    stratum = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in identity]), F.lit(_DRAWS))
    rows = docs.select(stratum.alias("stratum"), draw.alias("draw"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))

    strata = stage(rows.groupBy("stratum").agg(F.count("*").alias("n")), "strata")
    total = strata.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    drawn = rows.join(strata, "stratum").withColumn("range", F.floor(F.col("draw") / _DRAWS * _ranges(F.col("n"))))
    ranked = _numbered(drawn, ["stratum"], ["draw"], "rank")
    fraction = (F.col("rank") + 0.5) / F.col("n")
    ranked = stage(ranked.select("stratum", fraction.alias("fraction"), "row"), "ranked")

    spread = ranked.withColumn("range", F.floor(F.col("fraction") * _ranges(F.lit(total))))
    placed = _numbered(spread, [], ["fraction", "stratum"], "place")
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def write_shards(docs: DataFrame, target: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write ``docs`` as Parquet with one folder for each shard, rows in the order of their
    slots. Fails if ``target`` exists."""
    dealt = deal_to_shards(docs, shards, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    dealt.write.partitionBy("shard").parquet(target)


def shard_report(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where each document goes: ``doc_id``, ``size`` (bytes of its text and one more),
    ``text_crc32``, ``law`` (what the shards keep: equal counts of rows), ``shard``, ``slot``, and
    ``grown_shard``, which is NULL since one more shard moves all rows."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = deal_to_shards(slim, shards, identity=("doc_id", "text_crc32", "size"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
