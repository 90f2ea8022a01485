"""Watch the delivery folders and squash (deduplicate) the rules in each new workbook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rulefold.jobs.workbooks import build_new_workbook_tables, squash_new_workbooks
from rulefold.session import materialize, create_scratch_folder, scratch_scope
from rulefold.sinks.target import Table, Target
from rulefold.sources.workbooks import find_deliveries
from rulefold.streaming.runner import commit_batches


def squash_delivery_stream(
    deliveries: DataFrame, target: Target, lineage_rows: bool = False
) -> DataStreamWriter:
    """Squash the first usable delivery of each file name into the same tables as the batch job."""

    def build_tables(batch: DataFrame) -> dict[str, Table]:
        batch = materialize(batch, target.spark)
        return build_new_workbook_tables(batch, target, lineage_rows=lineage_rows)

    return commit_batches(deliveries, target, build_tables)


def watch_workbook_files(
    spark: SparkSession, path_glob: str, target_path: str, lineage_rows: bool = False
) -> DataStreamWriter:
    """Poll ``path_glob`` once a minute and squash new workbooks in folders named AIR or CSER.

    Spark's file source skips files with old timestamps and never rereads a path, so a truncated or
    partially copied file would be lost. A rate stream therefore serves only as a timer. Each
    trigger lists the folders and squashes files that the target has neither processed nor rejected
    in their current version, so no durable checkpoint is needed.
    """
    target = Target(spark, target_path)

    def poll_deliveries(*_) -> None:
        with scratch_scope(spark):
            try:
                deliveries = find_deliveries(spark, path_glob)
            except FileNotFoundError:
                return
            squash_new_workbooks(deliveries, target, lineage_rows=lineage_rows)
        target.compact()

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_stream.writeStream.foreachBatch(poll_deliveries).trigger(
        processingTime="1 minute"
    )
    return writer.option("checkpointLocation", create_scratch_folder(spark).path)
