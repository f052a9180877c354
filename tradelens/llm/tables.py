"""Reading input tables and keeping intermediate results.

Intermediate results are Parquet tables in the shared folder named by
``spark.checkpoint.dir``: they cut long lineages and survive the loss of executors.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import wraps
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import new_work_dir, remove_work_dir

# The white space that separates words: space and the control characters tab to return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class _Open(threading.local):
    """Folders of the operators that run now, innermost last; each thread has its own."""

    def __init__(self):
        self.folders: list[list[str]] = []


_OPEN = _Open()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of its own and read it back. Inside an operator marked
    with ``own_stages``, the folder goes when the operator returns."""
    folder = new_work_dir(df.sparkSession, label)
    if _OPEN.folders:
        _OPEN.folders[-1].append(folder)
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def own_stages(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Write the operator's result and then remove all folders it made on the way, so that
    disks hold no more than one operator needs at a time."""

    @wraps(operator)
    def run(*args, **options) -> DataFrame:
        made: list[str] = []
        _OPEN.folders.append(made)
        try:
            result = operator(*args, **options)
            _OPEN.folders.pop()
            return stage(result, operator.__name__)
        finally:
            if _OPEN.folders and _OPEN.folders[-1] is made:
                _OPEN.folders.pop()
            for folder in made:
                remove_work_dir(SparkSession.active(), folder)

    return run


Kept = TypeVar("Kept")
_KEPT: dict[object, object] = {}


def keep_in_worker(key: object, make: Callable[[], Kept]) -> Kept:
    """The result of ``make``, which this Python worker keeps for its next tasks. Only the
    latest ``key`` has one."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def clear_worker() -> None:
    """Free what earlier tasks left in this Python worker. Spark uses its workers for one
    operator after another, so what one of them keeps would take memory from all later ones."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()


def row_key(*columns: str) -> Column:
    """A hash of the named columns that tells rows apart where ids repeat or are missing."""
    return F.xxhash64(*[F.col(c) for c in columns])
