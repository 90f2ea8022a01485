"""Compact a stream's history into a few hash-bucketed runs to limit the data each batch scans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.folder import Folder

BUCKET_BYTES_SETTING = "spark.rulefold.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 << 20

_BUCKET_COLUMN = "hash_bucket"
_MAX_BUCKETS = 1 << 20


def compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the bucket count for ``size_bytes``: a power of two, so counts divide evenly."""
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
    return min(1 << (size_bytes // bucket_bytes).bit_length(), _MAX_BUCKETS)


def write_buckets(
    df: DataFrame, columns: Sequence[str], num_buckets: int, path: str
) -> None:
    """Rebalance to avoid small files and write to ``path``, partitioning if there are 2+ buckets."""
    if num_buckets == 1:
        df.hint("rebalance").write.parquet(path)
    else:
        bucketed_df = df.withColumn(
            _BUCKET_COLUMN, _bucket_id(columns, num_buckets)
        ).hint("rebalance", _BUCKET_COLUMN)
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(path)


def find_affected_buckets(
    df: DataFrame | None, columns: Sequence[str], num_buckets: int
) -> Sequence[int]:
    """Return the bucket IDs for ``df``, or all if it is None. Collects at most one row per bucket."""
    if df is None or num_buckets == 1:
        return range(num_buckets)
    return [
        bucket_id
        for (bucket_id,) in df.select(_bucket_id(columns, num_buckets))
        .distinct()
        .collect()
    ]


def get_bucket_paths(
    spark: SparkSession, path: str, num_buckets: int, bucket_ids: Sequence[int]
) -> list[str]:
    """Return a run's directories for ``bucket_ids``, which may come from a larger bucket count."""
    if num_buckets == 1:
        return [path]
    bucket_dirs = {
        f"{_BUCKET_COLUMN}={bucket_id % num_buckets}" for bucket_id in bucket_ids
    }
    return [f"{path}/{name}" for name in filter(Folder(spark, path).has, bucket_dirs)]


def count_runs_to_compact(run_sizes: Sequence[int]) -> int:
    """Count the newest runs to compact, stopping before one over twice their combined size.

    Rows then only move to much larger runs, which keeps write amplification logarithmic.
    """
    return next(
        (n for n in range(1, len(run_sizes)) if run_sizes[n] > 2 * sum(run_sizes[:n])),
        len(run_sizes),
    )


def _bucket_id(columns: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))
