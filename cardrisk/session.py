"""Spark session settings and the shared working folder.

Jobs that write tables (feature stores, prediction stores, staged results,
stream checkpoints, saved models) put them under the folder named by the
session's checkpoint directory, which on a cluster must be a shared file
system or object store. A local session without one gets a fresh temporary
folder; a cluster session without one is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

#: Settings every cardrisk job expects; all are standard Spark options.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

#: Rows from which a table is dealt to all cores, and the most that one task then gets.
SPREAD_FROM, ROWS_A_TASK = 200_000, 1_000_000

#: Setting by which Spark removes the shuffle files of a query when it ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: str = "*", shuffle_partitions: int = 8,
                  app_name: str = "cardrisk", driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A local-mode session with the settings cardrisk jobs are tuned for."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configured_session(app_name: str = "cardrisk") -> SparkSession:
    """The active session, or one on whatever master and settings Spark is configured with."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, taken from the session.

    This is the folder named by ``spark.checkpoint.dir`` (or the one passed
    to ``setCheckpointDir``); Spark keeps its own checkpoints in a per-context
    subfolder of it. Only a local-mode session without one gets a new
    temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-context folder; its parent is the named folder.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is unset; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="cardrisk-")
    sc.setCheckpointDir(folder)
    return folder


_own_folders: set[str] = set()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    folder = f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(folder)
    return folder


def require_own(path: str) -> None:
    """Refuse a ``path`` outside the folders that ``run_dir`` gave this process, before files there are replaced."""
    if ".." in path.split("/") or not any(path == own or path.startswith(f"{own}/") for own in _own_folders):
        raise ValueError(f"{path} was not made by this run, so none of its files are removed")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that ``run_dir`` gives out inside the block when it ends, and no others.

    For steps whose tables nobody reads once the last one is written. Make the
    folder of what stays before the block begins.
    """
    before = set(_own_folders)
    try:
        yield
    finally:
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        for folder in _own_folders - before:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(hadoop).delete(path, True)
            _own_folders.discard(folder)


def models_dir(spark: SparkSession) -> str:
    """Where training jobs save fitted models for scoring jobs to load."""
    return spark.conf.get("cardrisk.models.dir", None) or f"{shared_dir(spark)}/models"


def spread(table: DataFrame) -> DataFrame:
    """A stored ``table`` with its rows dealt evenly to all cores, if it is large.

    Spark reads a file of up to 128 MB in one task. Millions of compact rows fit
    in there, and work on them can take far longer than reading them.
    """
    n_rows = table.count()
    if n_rows < SPREAD_FROM:
        return table
    return table.repartition(max(table.sparkSession.sparkContext.defaultParallelism, ceil(n_rows / ROWS_A_TASK)))


def staged(df: DataFrame, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, with Parquet ``options``, to the new folder ``path`` and return it read back.

    Cuts the lineage: later readers start from the written table instead of
    recomputing (or, through predicate pushdown, re-deriving) its columns.
    An existing ``path`` is an error, never replaced. The shuffle files of the
    write go with it, as nothing reads them again.
    """
    spark = df.sparkSession
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.options(**(options or {})).parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.parquet(path)
