"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight (Efraimidis and
Spirakis); taking documents by ascending key until a budget of words is full is a
weighted sample. A source whose target exceeds its size is repeated: complete passes
first, then a sample for the remaining fraction.

The running sums inside a source never need its rows in one task. Keys fall into ranges
of about ``RANGE_ROWS`` rows; the sums of the ranges tell which range the budget ends in,
and only that range is sorted. Keys are hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.tables import WORD_PATTERN, own_stages, row_key, stage

SOURCE_WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
RANGE_ROWS = 1000
# Mean letters per word of ordinary prose; documents outside count half.
WORD_LENGTHS = (3.0, 12.0)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets for ``sizes`` (one row per ``source`` with its ``source_size``).

    Sources in code point order (NULL last) weigh SOURCE_WEIGHTS in turn and share the sum
    of all sizes. No target exceeds MOST_PASSES times its source's size; what is above is
    shared again by weight among the others. With the sources in order of limit per
    weight, those up to some point are at their limit, and the rest get the same amount
    per weight, so running sums give the result without repetition.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS])
    limits = sizes.withColumn("weight", F.get(weights, place % len(SOURCE_WEIGHTS))).withColumn("limit", F.col("source_size") * float(MOST_PASSES))
    order = [F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = limits.withColumn("level", level).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("rank", "level"))
    shared = levels.withColumn("shared", F.min(free).over(Window.partitionBy())["level"])
    target = F.when(F.col("shared").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("shared") * F.col("weight")))
    return shared.select("source", "source_size", target.alias("target"))


@own_stages
def mix_sources(docs: DataFrame) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``;
    other columns are ignored).

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words wanted from
    the row's source), ``copies`` (times the row is taken whole), ``taken`` (size times
    copies) and ``row_hash`` (a hash of id, text and source).

    A source's taken words differ from its target by at most half of its document at the
    boundary. NULL, empty and white-space texts have size 0 and are taken once per
    complete pass. NULL is a source of its own. Repeated rows are sampled as one row each.
    """
    rows = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"), F.col("source").cast("string").alias("source"))
    size = word_count(F.col("text"))
    drawn = rows.select("doc_id", "source", row_key("doc_id", "text", "source").alias("row_hash"), size.alias("size"), F.length("text").alias("n"))
    uniform = (F.pmod(F.xxhash64("row_hash", F.lit("draw")), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    weight = F.when((F.col("n") / F.greatest("size", F.lit(1))).between(*WORD_LENGTHS), 1.0).otherwise(0.5)
    # exp(-key) of the exponential key lies between 0 and 1; the largest are taken first.
    drawn = stage(drawn.select("doc_id", "source", "row_hash", "size", F.pow(uniform, 1 / weight).alias("draw")), "drawn")

    per_source = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    per_source = stage(per_source, "sources")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    targets = source_targets(per_source.select("source", "source_size")).withColumnRenamed("source", "name")
    plan = per_source.select("source", "n_rows").join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "source_size", "target", passes.cast("long").alias("passes"), F.ceil(F.col("n_rows") / RANGE_ROWS).alias("ranges")
    )
    plan = stage(plan.withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size")), "plan")

    same = lambda left, right: left["source"].eqNullSafe(right["source"])  # NULL names a source too
    placed = drawn.join(plan, same(drawn, plan)).drop(plan["source"])
    placed = stage(placed.withColumn("range", F.floor((1 - F.col("draw")) * F.col("ranges"))), "placed")
    sums = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = stage(sums.select("source", "range", "range_size", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before")), "sums")
    sums = sums.toDF("in_source", "in_range", "range_size", "before")
    ranged = placed.join(sums, placed["source"].eqNullSafe(sums["in_source"]) & (placed["range"] == sums["in_range"]))

    columns = ["doc_id", "size", "source_size", "target", "passes", "row_hash"]
    full = F.col("before") + F.col("range_size") <= F.col("budget")
    split = ~full & (F.col("before") < F.col("budget"))
    order = Window.partitionBy("source", "range").orderBy(F.desc("draw"), "row_hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.col("before") + F.sum("size").over(order)
    whole = ranged.where(~split).select(*columns, full.cast("long").alias("more"))
    partly = ranged.where(split).select(*columns, (until - F.col("size") / 2 <= F.col("budget")).cast("long").alias("more"))
    copies = F.least(F.col("passes") + F.col("more"), F.lit(MOST_PASSES)).alias("copies")
    mixed = whole.unionByName(partly).select("doc_id", "size", "source_size", "target", copies, "row_hash")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "row_hash")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    taken = mix_sources(docs).groupBy(F.col("row_hash").alias("_row_hash")).agg(F.max("copies").alias("_copies"))
    taken = stage(taken.where("_copies > 0"), "taken")
    hashed = docs.withColumn("_row_hash", F.xxhash64("doc_id", F.col("text").cast("string"), F.col("source").cast("string")))
    repeated = hashed.join(taken, "_row_hash").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
