"""Transcode CSV deliveries from their source encoding to UTF-8.

The ``files`` table stores each decoded file as ``file_text`` with its source metadata, and can be
loaded with ``CsvFiles.from_table``. A leading byte order mark is stripped; the text is otherwise
unchanged. Files with invalid bytes for their encoding are listed in ``rejected``, not repaired.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefold.functions.encodings import decoded, strip_bom
from rulefold.operators.relational import broadcast_if_small, union_all
from rulefold.session import materialize, release
from rulefold.sinks.target import Table, Target
from rulefold.sources.csv_files import INVALID_BYTES, with_file_ids
from rulefold.sources.listing import HIDDEN_NAME, list_files, read_files

DECODED = "decoded"


def transcode_files(
    spark: SparkSession, path_glob: str, encoding: str, target_path: str
) -> DataFrame:
    """Transcode the files matching ``path_glob``. Each file is decoded in full by a single task."""
    listing = with_file_ids(list_files(spark, path_glob))
    contents = read_files(spark, path_glob, listing).select("path", "content")
    files = contents.join(broadcast_if_small(listing), "path").select(
        "file_id",
        "folder",
        "file_name",
        "modified_at",
        F.lit(encoding).alias("declared_encoding"),
        F.col("content").alias("file_bytes"),
    )
    return transcode(files, [encoding], Target(spark, target_path))


def transcode(files: DataFrame, encodings: Sequence[str], target: Target) -> DataFrame:
    """Decode each row's ``file_bytes`` using its ``declared_encoding``, one of ``encodings``.

    Returns each file's remaining columns with its ``byte_count``, its ``status`` and the
    ``text_md5`` checksum of the written text.
    """
    content = F.col("file_bytes")
    declared_encoding = F.col("declared_encoding")
    text = F.coalesce(
        *[
            F.when(declared_encoding == name, decoded(content, name))
            for name in encodings
        ]
    )
    files_with_size = files.withColumn("byte_count", F.length(content).cast("bigint"))
    decoded_files = materialize(
        files_with_size.withColumn("file_text", strip_bom(text)).drop("file_bytes")
    )
    reason = (
        F.when(F.col("byte_count").isNull(), HIDDEN_NAME)
        .when(declared_encoding.isin(*encodings), INVALID_BYTES)
        .otherwise("unknown_encoding")
    )
    rejected = (
        decoded_files.where("file_text IS NULL")
        .drop("file_text")
        .withColumn("reason", reason)
    )
    tables = {
        "files": decoded_files.where("file_text IS NOT NULL"),
        "rejected": rejected,
    }
    target.commit({name: Table(df, replace=True) for name, df in tables.items()})
    release(decoded_files)

    result_columns = {"status": F.lit(DECODED), "text_md5": F.md5("file_text")}
    written_files = target.read("files").withColumns(result_columns).drop("file_text")
    return union_all(
        [written_files, target.read("rejected").withColumnRenamed("reason", "status")]
    )
