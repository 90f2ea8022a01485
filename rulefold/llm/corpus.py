"""Shared Spark helpers for corpus columns, sampling and materializing intermediate results."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.session import materialize

_WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small, since several copies are held in memory during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_SAMPLING_BUCKETS = 1 << 53

# Per-session stack of settings to restore; contexts in different threads may exit in any order.
_saved_settings: dict[SparkSession, list[dict]] = defaultdict(list)
_settings_lock = Lock()


def clean_text_column(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def text_key() -> Column:
    """Return the SHA-256 hash of the cleaned text, which identifies exact duplicates."""
    return F.unhex(F.sha2(clean_text_column(), 256)).alias("text_key")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("bigint"), clean_text_column().alias("text")
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def assign_fold(num_folds: int = 5) -> Column:
    """Assign each row a deterministic fold from the CRC-32 of its ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply session settings that reduce the disk and memory usage of writes."""

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    with _settings_lock:
        _saved_settings[spark].append(
            {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
        )
        apply_settings(_WRITE_SETTINGS)
    try:
        yield
    finally:
        with _settings_lock:
            apply_settings(_saved_settings[spark].pop())


def materialize_step(df: DataFrame, **options) -> DataFrame:
    """Materialize an intermediate result in the shared directory and clean up its shuffle files."""
    with lean_writes(df.sparkSession):
        return materialize(df, **options)


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a uniform, deterministic sample of at most ``max_rows`` rows with their labels.

    Null labels are ignored. If a ``doc_id`` has multiple labels or rows, the maximum of each is
    kept.
    """
    doc_labels = (
        labels.where(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(label_col).cast("int") > 0).cast("int").alias("label"))
        .join(df.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    )
    if (num_labelled := doc_labels.count()) > max_rows:
        # Downsample first so the sort doesn't collect max_rows ids from every partition.
        doc_labels = (
            doc_labels.where(sample_key < 2 * max_rows / num_labelled)
            .orderBy(sample_key, "doc_id")
            .limit(max_rows)
        )
    sampled = df.join(F.broadcast(doc_labels), "doc_id")
    return (
        sampled.groupBy("doc_id").agg(F.max(F.struct("*")).alias("row")).select("row.*")
    )
