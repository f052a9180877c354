"""What each quality filter removes, for every order the filters could run in.

Documents first become cells: a part of the corpus, the set of filters its documents fail, and how
many they are. There are at most 2^n cells to a part for n filters, whatever the number of
documents. Each cell is then folded over the array of all orders with higher-order functions, which
gives one struct of counts for every order and step, and the arrays of a part's cells are added up
element by element.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import WORD_PATTERN, own_stages, stage

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP = r"[#$%&*|]"
COPIES = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """Filters on one text by letter, each true where the text fails: A few words, B repeated
    words, C many capitals, D markup."""
    words = F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"), F.lit(1))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(MARKUP),
    }


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language, '' if NULL) and ``fails``, the letters of the filters
    each document fails in order: those of ``text_filters``, and E for a text that a document
    with a smaller id has too. NULL texts count as empty; documents without an id are no copies."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    letters = [F.when(failed, F.lit(letter)).otherwise("") for letter, failed in text_filters(F.col("text")).items()]
    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    rows = docs.select("doc_id", part, text.alias("text")).select("doc_id", "part", F.sha2("text", 256).alias("digest"), F.concat(*letters).alias("fails"))
    rows = stage(rows, "failed")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    copied = F.when(F.col("doc_id") > F.col("first_id"), F.lit(COPIES)).otherwise("")
    return rows.join(stage(first, "first"), "digest", "left").select("doc_id", "part", F.concat("fails", copied).alias("fails"))


def _steps(order: Column, n_filters: int) -> Column:
    """The counts of one cell (columns ``fails``, ``n``, ``good`` and ``toxic``) at each step of
    one order, as an array of structs."""
    shared = factorial(n_filters) / F.length("fails")  # orders in which a failed filter comes first of them

    def step(state: Column, letter: Column) -> Column:
        gone, fails = state["gone"], F.col("fails").contains(letter)
        removed = fails & ~gone
        amount = {
            "kept": (~gone & ~fails, F.col("n")), "removed": (removed, F.col("n")), "redundant": (fails & gone, F.col("n")),
            "unique_fails": (F.col("fails") == letter, F.col("n")), "good_lost": (removed, F.col("good")),
            "toxic_lost": (removed, F.col("toxic")), "shapley": (fails, F.col("n") * shared),
        }
        counts = F.struct(*[F.when(holds, value).otherwise(0).cast("long").alias(name) for name, (holds, value) in amount.items()])
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    none = F.array().cast("array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")
    return F.aggregate(F.split(order, ""), F.struct(F.lit(False).alias("gone"), none.alias("steps")), step, lambda state: state["steps"])


def filter_orders(cells: DataFrame, filters: str) -> DataFrame:
    """Counts for every part, order of ``filters`` (a letter each) and step.

    ``cells`` has ``part``, ``fails`` (letters of the failed filters), ``n`` (documents), ``good``
    and ``toxic`` (how many of them are). See ``filter_audit`` for the result."""
    names = ["".join(p) for p in permutations(filters)]
    orders = F.array(*[F.lit(name) for name in names])
    folded = cells.select("part", F.flatten(F.transform(orders, lambda order: _steps(order, len(filters)))).alias("counts"))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: F.struct(*[(x[c] + y[c]).alias(c) for c in COUNTS]))
    arrays = folded.groupBy("part").agg(F.collect_list("counts").alias("cells"))  # one for each set of failed filters
    merged = arrays.select("part", F.aggregate(F.slice("cells", 2, 1 << len(filters)), F.col("cells")[0], add).alias("counts"))
    rows = merged.select("part", F.posexplode("counts").alias("place", "count"))
    step = F.col("place") % len(filters)
    order = F.get(orders, F.floor(F.col("place") / len(filters)).cast("int"))
    return rows.select("part", order.alias("filter_order"), (step + 1).cast("int").alias("step"), "count.*")


@own_stages
def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How the five filters overlap in ``docs`` (``doc_id``, ``text``, ``lang``), with ``labels``
    (``doc_id``, ``quality``, ``toxic``) to tell what is lost.

    One row for each ``part``, ``filter_order`` and ``step``, with the documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (they fail it but were gone before), ``unique_fails``
    (they fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here, of that label) and
    ``shapley`` (removed by this filter, summed over all orders). Repeated rows count each; a
    document with several labels has a label if any of them says so. No documents give no rows."""
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    failed = failed_filters(docs).join(marks, "doc_id", "left")
    cells = failed.groupBy("part", "fails").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]
    )
    return filter_orders(stage(cells, "cells"), "".join([*text_filters(F.lit("")), COPIES]))
