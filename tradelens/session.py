"""Session construction and the shared working folder.

Jobs that write intermediate or staged tables put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must be present; a
local session without one gets a fresh folder of its own, which is also registered as the
checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Partition folders are read back with their declared types, never inferred.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


# Partition discovery lists folders in at most this many tasks per core; Spark's default
# of one task per folder turns a staged table's thousands of small folders into as many tasks.
DISCOVERY_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DISCOVERY_TASKS_PER_CORE = 2


def build_session(master: str | None = None, app_name: str = "tradelens", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if DISCOVERY_KEY not in conf and not session.sparkContext.getConf().contains(DISCOVERY_KEY):
        session.conf.set(DISCOVERY_KEY, str(DISCOVERY_TASKS_PER_CORE * session.sparkContext.defaultParallelism))
    return session


_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). When
    neither is set and the session runs in local mode, a new folder is created and set;
    on a cluster a missing setting is an error, since a machine-local folder would not
    survive the loss of an executor. The answer is kept per application.
    """
    sc = spark.sparkContext
    if sc.applicationId in _ROOTS:
        return _ROOTS[sc.applicationId]
    root = sc.getConf().get(CHECKPOINT_KEY) or spark.conf.get(CHECKPOINT_KEY, None)
    current = sc.getCheckpointDir()
    if not root and current:
        root = current.rstrip("/").rsplit("/", 1)[0]  # the context keeps its files one level down
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tradelens-checkpoint-")
    if not current:
        sc.setCheckpointDir(root)
    _ROOTS[sc.applicationId] = root.rstrip("/")
    return _ROOTS[sc.applicationId]


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the shared checkpoint folder, unique to this call. Spark's
    writers create the folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def remove_work_dir(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``new_work_dir`` named in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
