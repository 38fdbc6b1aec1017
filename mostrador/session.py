"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from mostrador.storage import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep sketch aggregation hash-based for up to a few years of daily keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Each task writes only a few year or bucket partitions; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One refresh or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs add no custom classes, and a per-session class loader slows down compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_staged_folders: ContextVar[list[TemporaryFolder]] = ContextVar("staged")


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults, extended or overridden by `conf`."""
    options = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` folder, which must be accessible to every executor.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="mostrador-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path inside the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, preserving partitioning and order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared folder and read it back.

    This truncates the lineage and gives the planner accurate size statistics, so later joins
    broadcast the table if it is under the threshold and shuffle it otherwise. Each table gets a
    new folder, which is removed when the enclosing `temporary_staging` block exits or, without
    one, when the application ends. It is read with `spark`, which defaults to `rows.sparkSession`.
    """
    spark = spark or rows.sparkSession
    folder = TemporaryFolder(spark, shared_folder(spark), "stage")
    _staged_folders.get([]).append(folder)
    rows.write.parquet(folder.path, mode="append")
    return spark.read.schema(rows.schema).parquet(folder.path)


def stage_measured(rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """Stage `rows` and collect the named aggregates as observed metrics in the same pass."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return stage(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def temporary_staging() -> Iterator[list[TemporaryFolder]]:
    """Track the tables staged inside the block and remove them on exit."""
    folders: list[TemporaryFolder] = []
    token = _staged_folders.set(folders)
    try:
        yield folders
    finally:
        _staged_folders.reset(token)
        for folder in folders:
            folder.remove()


def stage_final_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of a multi-step computation and clean up its intermediate files.

    Each step's shuffle files are removed once it is staged, and intermediate tables at the end.
    """
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with temporary_staging() as folders:
            result = stage(compute())
            result_folder = folders.pop()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_cleanup)
    _staged_folders.get([]).append(result_folder)
    return result


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool, so that small Spark jobs do not leave cores idle.

    Waits for all calls to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
