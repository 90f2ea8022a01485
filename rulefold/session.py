"""Spark session setup, shared scratch storage and concurrent execution of independent jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rulefold.folder import Folder, TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)
_scratch_tables: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def build_session(
    app_name: str = "rulefold", config: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster sizing come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Optimize skewed joins even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # The data is highly compressible: estimates based on file size alone would broadcast large
        # tables, and even small shuffles benefit from parallelism.
        "spark.sql.sources.fileCompressionFactor": "5",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # A job overflows the default codegen cache, which would force every batch to recompile.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording a Python call site for every column expression slows plan building.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (config or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session whose executors all run in this one process may leave the setting out.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    scope = _scratch_scope.get()
    return TemporaryFolder(
        spark, scope.path if scope else get_shared_folder(spark), nested=bool(scope)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in this context. For long-running applications."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss, and gives downstream steps column pruning
    and accurate size statistics for join planning. A streaming micro-batch has its own session;
    pass the application's ``spark`` to read the result with the batch configuration. ``options``
    are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").options(**options).parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _scratch_tables[materialized_df] = folder
    return materialized_df


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Like ``materialize``, but partition by ``partition_column`` to enable partition pruning."""
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.mode("append").partitionBy(partition_column).parquet(folder.path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _scratch_tables[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _scratch_tables.pop(df, None):
            folder.remove()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job(item)`` for each item in a thread pool so the Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
