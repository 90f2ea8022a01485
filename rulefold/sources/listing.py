"""List all files matching a glob, including those that Spark's readers silently skip."""

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.session import create_scratch_folder

# Rejection reason for files that Spark's readers skip because the name starts with "_" or ".".
HIDDEN_NAME = "hidden_name"

_FILES_PER_WRITE = 200_000


def list_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Return a materialized listing of matching files and files directly inside matching folders.

    Columns: ``path``, ``length``, ``modified_at``, ``file_name``, ``hidden`` and ``folder``.
    ``folder`` is the parent path starting at the first wildcard segment, falling back to the
    parent folder's name. Raises ``FileNotFoundError`` if no files match.
    """
    files = _iter_matching_files(spark, path_glob)
    scratch = None
    while rows := list(islice(files, _FILES_PER_WRITE)):
        scratch = scratch or create_scratch_folder(spark)
        table = pa.table(list(zip(*rows)), ["path", "length", "millis"])
        spark.createDataFrame(table).write.mode("append").parquet(scratch.path)
    if scratch is None:
        raise FileNotFoundError(f"no file matches {path_glob}")

    base_folder = re.split(r"[*?\[{]", path_glob)[0].rpartition("/")[0]
    base_path, fs = _hadoop_path(spark, base_folder or ".")
    base_depth = fs.makeQualified(base_path).toString().count("/") + 1
    start_index = f"least({base_depth + 1}, size(steps) - 1)"
    listing = spark.read.schema("path string, length bigint, millis bigint").parquet(
        scratch.path
    )
    return listing.withColumn("steps", F.split("path", "/")).selectExpr(
        "path",
        "length",
        "timestamp_millis(millis) AS modified_at",
        "element_at(steps, -1) AS file_name",
        "element_at(steps, -1) RLIKE '^[.]|^_[^=]*$|[.]_COPYING_$' AS hidden",
        f"array_join(slice(steps, {start_index}, size(steps) - {start_index}), '/') AS folder",
    )


def read_files(spark: SparkSession, path_glob: str, listing: DataFrame) -> DataFrame:
    """Read each file's ``path``, ``modified_at``, ``length`` and ``content`` (null if hidden)."""
    loaded = spark.read.format("binaryFile").load(path_glob).where("length > 0")
    skipped = listing.where("hidden OR length = 0").selectExpr(
        "path", "modified_at", "length", "if(hidden, NULL, X'') AS content"
    )
    return loaded.withColumnRenamed("modificationTime", "modified_at").unionByName(
        skipped
    )


def _iter_matching_files(
    spark: SparkSession, path_glob: str
) -> Iterator[tuple[str, int, int]]:
    pattern, fs = _hadoop_path(spark, path_glob)
    for match in fs.globStatus(pattern) or []:
        for entry in fs.listStatus(match.getPath()) if match.isDirectory() else [match]:
            if entry.isFile():
                yield entry.getPath().toString(), entry.getLen(), entry.getModificationTime()


def _hadoop_path(spark: SparkSession, path_str: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path_str)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
