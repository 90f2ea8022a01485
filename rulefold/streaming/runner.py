"""Commit a stream's micro-batches to a target, and replay stored tables as streams."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rulefold.session import map_concurrently, create_scratch_folder, scratch_scope
from rulefold.sinks.target import Table, Target

COMPACT_RUNS = 4
REPLAY_BATCHES = 3


def commit_batches(
    stream: DataFrame,
    target: Target,
    build_tables: Callable[[DataFrame], dict[str, Table]],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that commits ``build_tables(batch)`` exactly once per micro-batch.

    The caller sets the trigger and starts the query. The checkpoint is stored in the target, and
    each target run records its batch ID, so a batch that Spark retries after a restart is written
    only if it was never committed.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = target.last_batch_id()
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"{target.folder.path} has batches that its checkpoint has lost"
            )
        if batch_id == last_committed_id:
            # Streaming state only advances if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(target.spark):
            target.commit(build_tables(batch), batch_id)
        target.compact(COMPACT_RUNS)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit)
    return writer.option("checkpointLocation", f"{target.folder.path}/_checkpoint")


def replay(
    tables: Sequence[DataFrame],
    job: Callable[..., DataStreamWriter],
    batch: Column | None = None,
) -> None:
    """Backfill by replaying stored tables through ``job``, which takes one stream per table.

    Rows are moved into the source folders in ``batch`` number order. By default that is unrelated
    to input order, so a rule's rows arrive late and out of order. Like a scheduled run, the job
    processes each batch and stops, then resumes from its checkpoint for the next one.
    """
    spark = tables[0].sparkSession
    if batch is None:
        batch = F.pmod(F.xxhash64("row_ord"), F.lit(REPLAY_BATCHES))
    scratch = create_scratch_folder(spark)
    staging_dirs = [scratch / f"waiting-{i}" for i in range(len(tables))]
    source_dirs = [(scratch / f"watched-{i}").make() for i in range(len(tables))]

    def stage_table(i: int) -> None:
        tables[i].withColumn("batch", batch).write.partitionBy("batch").parquet(
            staging_dirs[i].path
        )

    map_concurrently(spark, stage_table, range(len(tables)))
    staged_batches = [
        {
            int(name.removeprefix("batch="))
            for name in folder.names()
            if name.startswith("batch=")
        }
        for folder in staging_dirs
    ]
    streams = [
        spark.readStream.schema(df.schema).parquet(
            folder.path, recursiveFileLookup=True
        )
        for df, folder in zip(tables, source_dirs)
    ]
    writer = job(*streams).trigger(availableNow=True)
    for batch_number in sorted(set().union(*staged_batches)) or [0]:
        for i, df in enumerate(tables):
            batch_dir = source_dirs[i] / str(batch_number)
            if batch_number in staged_batches[i]:
                (staging_dirs[i] / f"batch={batch_number}").move_to(batch_dir)
            else:
                df.limit(0).write.parquet(batch_dir.path)
        writer.start().awaitTermination()
