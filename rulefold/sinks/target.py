"""A target directory to which jobs commit their tables atomically, one run at a time.

    <target>/<table>/run=<n>/...     data files for one table from one run
    <target>/_runs/<n>.json          commit log entry, written last; run n is ignored without it

Files are never modified or deleted. Later runs supersede rows by writing newer versions, so a job
that fails midway leaves the target unchanged and is safe to retry. Only one job may write at a time.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulefold.folder import Folder
from rulefold.functions.text import quoted
from rulefold.operators.relational import (
    get_latest_per_key,
    repartition_by_row_count,
    get_max_task_rows,
)
from rulefold.session import map_concurrently, create_scratch_folder
from rulefold.sinks import buckets
from rulefold.sinks.files import (
    READ_OPTIONS,
    FileLayout,
    prepare_for_write,
    build_partition_lookup,
    in_partitions,
    listing_in_bulk,
    write_prepared,
)

RUN_NO = "run_no"
DELETED = "_deleted"

# Defaults for table metadata missing from older commit log entries.
_LEGACY_ENTRY_DEFAULTS = {"bucket_by": [], "buckets": 1, "folds": [], "bytes": 0}
# Approximate minimum size of a uniquely keyed row, used to skip counting small tables.
_KEYED_ROW_BYTES = 8


@dataclass(frozen=True)
class Table:
    """The data and write settings for one target table. Rows are appended by default.

    Attributes:
        rows: The data to write.
        layout: The output file layout.
        replace: Overwrite the table, superseding all earlier rows.
        key: Upsert key. Each row supersedes the earlier row with the same key. A row whose
            optional ``_deleted`` column is true is a tombstone that only deletes the earlier one.
        follows: Name of a keyed parent table. When a run writes a key there, its rows here, if any,
            supersede all earlier rows with that key, e.g. a family's lines follow the family list.
        bucket_by: Lookup columns, whose values must match across rows with the same key.
            ``Target.compact`` hash-buckets large tables by these columns.
        folds: The earlier runs that were compacted into these rows.
    """

    rows: DataFrame
    layout: FileLayout = FileLayout()
    replace: bool = False
    key: Sequence[str] = ()
    follows: str | None = None
    bucket_by: Sequence[str] = ()
    folds: Sequence[int] = ()


class Target:
    """A set of tables under one directory. Uses a scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = (
            create_scratch_folder(spark) if path is None else Folder(spark, path)
        )
        self._log = self.folder / "_runs"
        self._entries: dict[int, dict] = {}
        self._started = 0

    def __truediv__(self, name: str) -> "Target":
        """Return an independent target in a subdirectory."""
        return Target(self.spark, f"{self.folder.path}/{name}")

    def commit(self, tables: dict[str, Table], batch_id: int | None = None) -> int:
        """Write ``tables`` concurrently as one run and return its 1-based run number.

        Directory names cannot represent every partition value, so a table whose files omit a
        string partition column also gets a CSV lookup table, ``<name>_folders``.
        """
        for name, table in list(tables.items()):
            if (
                lookup_df := build_partition_lookup(table.rows, table.layout)
            ) is not None:
                tables = tables | {
                    f"{name}_folders": Table(
                        lookup_df, FileLayout("csv"), table.replace
                    )
                }
        run_no = self._last_started() + 1
        self._log.create_text(f"{run_no:09}.started")
        table_metadata = map_concurrently(
            self.spark, lambda name: self._write(name, tables[name], run_no), tables
        )
        entry = {
            "number": run_no,
            "batch_id": batch_id,
            "tables": dict(zip(tables, table_metadata)),
        }
        self._log.publish_text(f"{run_no:09}.json", json.dumps(entry))
        return run_no

    def has(self, name: str) -> bool:
        return any(name in run["tables"] for run in self._runs())

    def last_batch_id(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return next(
            (run["batch_id"] for run in self._runs() if run["batch_id"] is not None), -1
        )

    def read(
        self,
        name: str,
        only: dict[str, str | int | list] | None = None,
        like: DataFrame | None = None,
        run_no: bool = False,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot of a table.

        Args:
            name: The table name.
            only: Partition filters, such as ``{"family": "0450"}``. Values may also be lists.
            like: Provides the schema of the empty result if the table was never written.
            run_no: Include the column identifying the run that wrote each row of a keyed table.
            near: Prunes the scan to the buckets that these rows hash to.
        """
        runs = self._live_runs(name)
        if not runs:
            if like is None:
                raise FileNotFoundError(
                    f"{self.folder.path} has no finished table {name}"
                )
            return like.limit(0)

        metadata = runs[0]["tables"][name]
        df = self._scan(name, runs, only or {}, near)
        columns = [
            quoted(c) for c in df.columns if c != DELETED and (run_no or c != RUN_NO)
        ]
        if metadata["key"]:
            df = df.where(~F.col(DELETED).eqNullSafe(True))
        if parent_table := metadata["follows"]:
            parent_runs = self._live_runs(parent_table)
            if len(runs) > 1 or parent_runs != runs:
                join_keys = [*parent_runs[0]["tables"][parent_table]["key"], RUN_NO]
                df = df.join(
                    self.read(parent_table, run_no=True), join_keys, "left_semi"
                )
        return df.select(*columns)

    def compact(self, min_runs: int = 4) -> None:
        """Compact the newest runs of each keyed or bucketed table so readers open fewer files.

        Triggered when ``min_runs`` similarly sized runs accumulate or one outgrows a single bucket.
        """
        compacted_tables = {}
        for name in {name for run in self._runs() for name in run["tables"]}:
            runs = self._live_runs(name)
            metadata = runs[0]["tables"][name]
            run_sizes = [run["tables"][name]["bytes"] for run in runs]
            runs = runs[: buckets.count_runs_to_compact(run_sizes)]
            num_buckets = buckets.compute_bucket_count(
                self.spark, sum(run_sizes[: len(runs)])
            )
            needs_bucketing = (
                metadata["bucket_by"]
                and num_buckets > 1
                and len(runs) == metadata["buckets"] == 1
            )
            if needs_bucketing or (
                len(runs) >= min_runs and (metadata["key"] or metadata["bucket_by"])
            ):
                compacted_tables[name] = Table(
                    self._scan(name, runs, {}),
                    FileLayout(buckets=num_buckets if metadata["bucket_by"] else 1),
                    key=metadata["key"],
                    bucket_by=metadata["bucket_by"],
                    folds=[run["number"] for run in runs],
                )
        if compacted_tables:
            self.commit(compacted_tables)

    def path_of(self, name: str, run_no: int) -> str:
        return f"{self.folder.path}/{name}/run={run_no}"

    def _scan(
        self, name: str, runs: list[dict], only: dict, near: DataFrame | None = None
    ) -> DataFrame:
        """Read ``runs``. For keyed tables, keep the latest row per key, including tombstones."""
        metadata = runs[0]["tables"][name]
        layout = FileLayout(metadata["format"], metadata["folders"])
        paths = []
        max_buckets = max(run["tables"][name]["buckets"] for run in runs)
        bucket_ids = buckets.find_affected_buckets(
            near, metadata["bucket_by"], max_buckets
        )
        for run in runs:
            run_path = self.path_of(name, run["number"])
            paths += buckets.get_bucket_paths(
                self.spark, run_path, run["tables"][name]["buckets"], bucket_ids
            )
        base_path_option = (
            {"basePath": f"{self.folder.path}/{name}"} if layout.folders else {}
        )
        reader = self.spark.read.format(layout.format).schema(
            StructType.fromJson(metadata["schema"])
        )
        with listing_in_bulk(self.spark):
            df = reader.options(**base_path_option, **READ_OPTIONS[layout.format]).load(
                paths
            )
        for column, value in only.items():
            df = df.where(
                in_partitions(column, value if isinstance(value, list) else [value])
            )
        if layout.folders:
            df = df.drop("run", *layout.folder_columns)
        if not metadata["key"] or len(runs) == 1:
            return df
        # Keys are unique within a run, so sorting whole files before the shuffle removes no rows.
        if sum(
            run["tables"][name]["bytes"] for run in runs
        ) > _KEYED_ROW_BYTES * get_max_task_rows(df):
            df = repartition_by_row_count(df, metadata["key"], df.count())
        return get_latest_per_key(df, metadata["key"], RUN_NO)

    def _write(self, name: str, table: Table, run_no: int) -> dict:
        df, path = table.rows, self.path_of(name, run_no)
        if (table.key or table.follows) and RUN_NO not in df.columns:
            df = df.withColumn(RUN_NO, F.lit(run_no).cast("bigint"))
        if table.key and DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        df = prepare_for_write(df, table.layout)
        if table.folds:
            buckets.write_buckets(df, table.bucket_by, table.layout.buckets, path)
        else:
            write_prepared(df, table.layout, path)
        return {
            "format": table.layout.format,
            "folders": list(table.layout.folders),
            "schema": df.schema.jsonValue(),
            "replace": table.replace,
            "key": list(table.key),
            "follows": table.follows,
            "bucket_by": list(table.bucket_by),
            "buckets": table.layout.buckets,
            "folds": list(table.folds),
            "bytes": (
                Folder(self.spark, path).size() if table.key or table.bucket_by else 0
            ),
        }

    def _last_started(self) -> int:
        while self._log.has(f"{self._started + 1:09}.started"):
            self._started += 1
        return self._started

    def _runs(self) -> Iterator[dict]:
        """Yield the log entries of committed runs, newest first."""
        for run_no in range(self._last_started(), 0, -1):
            file_name = f"{run_no:09}.json"
            if run_no not in self._entries and self._log.has(file_name):
                entry = json.loads(self._log.read_text(file_name))
                tables = {
                    table: _LEGACY_ENTRY_DEFAULTS | metadata
                    for table, metadata in entry["tables"].items()
                }
                self._entries[run_no] = entry | {"tables": tables}
            if run_no in self._entries:
                yield self._entries[run_no]

    def _live_runs(self, name: str) -> list[dict]:
        """Return a table's runs not superseded by an overwrite or compaction, newest first."""
        live_runs, compacted_run_nos = [], set()
        for run in self._runs():
            if metadata := run["tables"].get(name):
                compacted_run_nos.update(metadata["folds"])
                if run["number"] not in compacted_run_nos:
                    live_runs.append(run)
                if metadata["replace"]:
                    break
        return live_runs
