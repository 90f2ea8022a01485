"""Write a table as Parquet, CSV or text files, optionally partitioned and sorted."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.functions.text import quoted

# RFC 4180 with whitespace preserved. Empty strings are written as "" and nulls as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"parquet": {}, "text": {}, "csv": _CSV_OPTIONS}
READ_OPTIONS = WRITE_OPTIONS | {
    "csv": _CSV_OPTIONS | {"multiLine": True, "nullValue": "\0"}
}

# Escaping can triple a name's length, and file systems limit names to 255 bytes.
_MAX_FOLDER_NAME_BYTES = 75
# Spark reads this partition value as null, even if the original value was this literal string.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@dataclass(frozen=True)
class FileLayout:
    """The file format, partitioning and sort order of a table.

    Attributes:
        format: ``parquet``, ``csv`` or ``text``.
        folders: Partition columns. Each adds a directory level named ``by_<column>=<value>``.
        order: Sort order within a partition, across its part files in file name order.
        headers: Maps the columns to write to their output names. Defaults to all, unchanged.
        one_file: Write exactly one file per partition. Use only for partitions of bounded size.
        buckets: Number of hash buckets in a compacted table.
    """

    format: str = "parquet"
    folders: Sequence[str] = ()
    order: Sequence[str | Column] = ()
    headers: dict[str, str] | None = None
    one_file: bool = False
    buckets: int = 1

    @property
    def folder_columns(self) -> list[str]:
        return [f"by_{column}" for column in self.folders]


def prepare_for_write(df: DataFrame, layout: FileLayout) -> DataFrame:
    """Repartition, sort and project ``df`` according to ``layout``.

    Unlike hash partitioning, range partitioning lets a large output partition span many tasks
    while keeping its part files in order.
    """
    headers = layout.headers or {c: c for c in df.columns}
    output_columns = [F.col(quoted(c)).alias(header) for c, header in headers.items()]
    sort_columns = [*layout.folder_columns, *layout.order]
    if layout.folders:
        # Opening files dominates the cost, so pin the partition count to prevent AQE coalescing.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partition_values = [
            partition_folder_name(F.col(column)) for column in layout.folders
        ]
        df = df.withColumns(dict(zip(layout.folder_columns, partition_values)))
        if layout.one_file:
            df = df.repartition(num_partitions, *layout.folder_columns)
        else:
            df = df.repartitionByRange(num_partitions, *sort_columns)
        df = df.sortWithinPartitions(*sort_columns)
    elif sort_columns:
        df = df.orderBy(*sort_columns)
    return df.select(*output_columns, *layout.folder_columns)


def write_prepared(df: DataFrame, layout: FileLayout, path: str) -> None:
    """Write the result of ``prepare_for_write`` to ``path``, which must not exist yet."""
    writer = df.write.format(layout.format).options(**WRITE_OPTIONS[layout.format])
    writer.partitionBy(*layout.folder_columns).save(path)


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Discover partitions with one task per core, not per directory, unless already configured."""
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_SETTING)


def partition_folder_name(value: Column) -> Column:
    """Return the value as a string, or its MD5 hash if empty or too long for a directory name."""
    name = value.cast("string")
    has_valid_length = F.octet_length(name).between(1, _MAX_FOLDER_NAME_BYTES)
    return F.when(has_valid_length, name).otherwise(F.md5(name))


def in_partitions(column: str, values: Sequence[str | int]) -> Column:
    """Build a partition filter matching any of the given ``values`` of ``column``."""
    partition_value = F.coalesce(f"by_{column}", F.lit(_NULL_PARTITION_NAME))
    return partition_value.isin(
        [partition_folder_name(F.lit(value)) for value in values]
    )


def build_partition_lookup(df: DataFrame, layout: FileLayout) -> DataFrame | None:
    """Map partition directory names to their original values.

    Return None if the data files already include every string partition column.
    """
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    if layout.headers is None or not string_columns & {*layout.folders} - {
        *layout.headers
    }:
        return None
    partition_values = dict(
        zip(
            layout.folder_columns,
            (partition_folder_name(F.col(c)) for c in layout.folders),
        )
    )
    return df.select(*layout.folders).distinct().withColumns(partition_values)
