"""Streaming jobs over rule and value rows that may arrive out of order.

Late rows are never dropped, so there are no watermarks. Unbounded state is stored in the target's
tables, where it can be joined like any other table and skewed keys can be spread across tasks.
Those tables are hash-bucketed, and each micro-batch reads only the buckets its rows map to.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rulefold.jobs.families import FAMILY_SHEET_LAYOUT
from rulefold.model import RULES_SHEET, VALUES_SHEET, RuleKind
from rulefold.operators.families import assign_families
from rulefold.operators.relational import (
    broadcast_if_small,
    fits_broadcast,
    join_null_safe,
    never_broadcast,
    union_all,
    union_tagged,
)
from rulefold.operators.rule_lines import RuleTables, rule_instances
from rulefold.operators.squash import first_instance_columns
from rulefold.session import materialize
from rulefold.sinks.target import DELETED, Table, Target
from rulefold.streaming.runner import commit_batches

_MICROS_PER_DAY = 86_400_000_000


def route_to_families(
    streams: RuleTables, members: DataFrame, target: Target
) -> DataStreamWriter:
    """Append each row to the ``Rules`` or ``Values`` table once per family its item belongs to."""
    members = materialize(members)

    def build_tables(batch: RuleTables) -> dict[str, Table]:
        return {
            RULES_SHEET: Table(
                assign_families(batch.rules, members), FAMILY_SHEET_LAYOUT
            ),
            VALUES_SHEET: Table(
                assign_families(batch.values, members), FAMILY_SHEET_LAYOUT
            ),
        }

    return _commit_rule_batches(streams, target, build_tables)


def count_rules(streams: RuleTables, target: Target) -> DataStreamWriter:
    """Maintain ``rule_counts``: each distinct rule's first instance, and instance and item counts.

    Each micro-batch reads the history of its own items, fingerprints the instances that received
    new rows, and adjusts the counts of their old and new rule bodies. A body's other instances are
    looked up only when its first instance changes to a different body.
    """
    kind = streams.kind
    key = list(kind.key)
    item_key = ["item_number"]
    body_key = ["body_id"]

    def build_tables(batch: RuleTables) -> dict[str, Table]:
        key_counts = materialize(batch.all_rows(*key).groupBy(*key).count())
        items = broadcast_if_small(materialize(key_counts.select(*item_key).distinct()))
        existing, instances = _load_and_update_instances(
            batch, key_counts, items, target
        )
        updated = instances.withColumn("now", F.lit(True))
        new_ids = instances.selectExpr(*key, "body_id AS new_id")
        previous = existing.join(new_ids, key, "left").selectExpr(
            *instances.columns,
            "new_id IS NULL AS now",
            "true AS before",
            "new_id != body_id AS has_left",
        )
        changes = union_all([materialize(previous), updated])
        stale = changes.where("has_left")
        body_index = union_all([stale, updated]).select(
            *body_key, *key, F.expr(f"NOT now AS {DELETED}")
        )
        counts = _compute_updated_rule_counts(changes, items, kind, target)
        return {
            **{
                name: Table(df, bucket_by=item_key)
                for name, df in batch.by_name.items()
            },
            "instances": Table(instances, key=key, bucket_by=item_key),
            "holders": Table(body_index, key=[*body_key, *key], bucket_by=body_key),
            "rule_counts": Table(counts, key=body_key, bucket_by=body_key),
        }

    projected = RuleTables(
        kind,
        streams.rules.select("row_ord", *kind.rule_columns),
        streams.values.select("row_ord", *kind.value_columns),
    )
    return _commit_rule_batches(projected, target, build_tables)


def track_unmatched_values(streams: RuleTables, target: Target) -> DataStreamWriter:
    """Maintain the ``unmatched`` table: values with no matching rule line yet in the same pull."""
    line_key = ["pulled_at", *streams.kind.line_key]
    value_columns = ["row_ord", *line_key, "segment_value"]

    def build_tables(batch: DataFrame) -> dict[str, Table]:
        batch = materialize(batch, target.spark)
        lines = batch.where("side = 'line'").select(*line_key).distinct()
        values = batch.where("side = 'value'").select(*value_columns)
        seen_lines = never_broadcast(
            target.read("lines", like=lines, near=values).unionByName(lines)
        )

        unmatched = join_null_safe(values, seen_lines, line_key, "left_anti")
        pending = target.read("unmatched", like=values, near=lines)
        resolved = join_null_safe(pending, lines, line_key, "left_semi")
        changes = union_all([unmatched, resolved.withColumn(DELETED, F.lit(True))])
        return {
            "lines": Table(lines, bucket_by=line_key),
            "unmatched": Table(changes, key=["row_ord"], bucket_by=line_key),
        }

    combined = union_tagged("side", {"value": streams.values, "line": streams.rules})
    return commit_batches(combined.select("side", *value_columns), target, build_tables)


def track_pull_progress(
    values: DataFrame, kind: RuleKind, target: Target
) -> DataStreamWriter:
    """Maintain the ``progress`` table: row, pull and item counts per UTC day and branch plant.

    Distinct counts are exact. Pulls and items go through streaming deduplication, so the state
    holds one small entry for each instead of an unbounded set under a single key.
    """
    micros = F.unix_micros("pulled_at")
    day_start = F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_DAY)))
    df = values.withColumn("day_start", day_start)
    group_key = ["day_start", "branch_plant"]
    null_key = F.expr(" OR ".join(f"{c} IS NULL" for c in kind.key)).alias("null_key")
    unpivot = "stack(2, pulled_at, NULL, NULL, item_number) AS (new_pull, new_item)"
    progress = (
        union_all(
            [
                df.select(*group_key, null_key),
                df.selectExpr(*group_key, unpivot).distinct(),
            ]
        )
        .groupBy(*group_key)
        .agg(
            F.count("null_key").alias("row_count"),
            F.count("new_pull").alias("pull_count"),
            F.count("new_item").alias("item_count"),
            F.count_if("null_key").alias("null_key_rows"),
        )
    )
    return commit_batches(
        progress,
        target,
        lambda batch: {"progress": Table(batch, key=group_key)},
        "update",
    )


def _load_and_update_instances(
    batch: RuleTables, key_counts: DataFrame, items: DataFrame, target: Target
) -> tuple[DataFrame, DataFrame]:
    """Return the stored instances of the batch's ``items`` and the new state of affected instances.

    ``key_counts`` has each affected key and its row ``count`` in the batch. Affected instances are
    fingerprinted from their stored rows plus the batch's rows. If there are too many keys to
    broadcast, filtering the history would need an extra shuffle, so all instances in their buckets
    are fingerprinted and the result is filtered afterwards.
    """
    key = list(batch.kind.key)
    batch_keys = key_counts.select(*key)
    can_broadcast = fits_broadcast(batch_keys)

    def with_history(name: str, df: DataFrame) -> DataFrame:
        history = target.read(name, like=df, near=batch_keys)
        if can_broadcast:
            history = history.join(F.broadcast(batch_keys), key, "left_semi")
        return history.unionByName(df)

    def filter_to_items(df: DataFrame) -> DataFrame:
        return df.join(items, "item_number", "left_semi")

    # The row bounds must hold for every instance whose history is read, even unaffected ones.
    template = batch_keys.selectExpr("*", "'' AS body_id", "0L AS line_count")
    existing = target.read(
        "instances", like=template, near=batch_keys if can_broadcast else None
    )
    existing = materialize(filter_to_items(existing) if can_broadcast else existing)
    combined = RuleTables(
        batch.kind, *[with_history(*table) for table in batch.by_name.items()]
    )
    instances = rule_instances(
        combined.at_most(*_estimate_row_bounds(existing, key_counts.dropna())).counted
    )
    if can_broadcast:
        return existing, materialize(instances)
    return filter_to_items(existing), materialize(
        instances.join(never_broadcast(batch_keys), key, "left_semi")
    )


def _estimate_row_bounds(existing: DataFrame, key_counts: DataFrame) -> tuple[int, int]:
    """Return upper bounds on total and per-instance row counts, for existing plus incoming rows.

    Every row belongs to a line, so an instance's line count bounds its row count in each table.
    """
    old = existing.selectExpr("2 * line_count AS old")
    new = key_counts.selectExpr("count AS new")
    bounds = (
        union_all([old, new])
        .fillna(0)
        .selectExpr("sum(old + new)", "max(old) + max(new)")
    )
    return tuple(bounds.fillna(0).first())


def _compute_updated_rule_counts(
    changes: DataFrame, items: DataFrame, kind: RuleKind, target: Target
) -> DataFrame:
    """Compute ``rule_counts`` for the rule bodies used by ``items`` before or after the batch."""
    instance = F.struct(*kind.key)
    deltas = materialize(
        changes.groupBy("body_id", "line_count", "item_number")
        .agg(
            F.count_if("before").alias("had"),
            F.count_if("now").alias("has"),
            F.min(F.when(F.col("now"), instance)).alias("lowest"),
        )
        .groupBy("body_id", "line_count")
        .agg(
            F.expr("sum(has - had) AS number_of_appearances"),
            F.expr("count_if(has > 0) - count_if(had > 0) AS item_count"),
            F.min("lowest").alias("lowest"),
            F.sum("had").alias("had"),
        )
    )
    count_columns = ["line_count", "number_of_appearances", "item_count"]

    def to_target_schema(df: DataFrame) -> DataFrame:
        return df.select("*", "lowest.*").select(
            "body_id", *first_instance_columns(kind), *count_columns
        )

    # Keep the stored first instance unless its item is in the batch, which recomputes it.
    items = items.withColumn("in_batch", F.lit(True))
    stored = materialize(
        target.read("rule_counts", like=to_target_schema(deltas), near=deltas)
        .toDF("body_id", *kind.key, *count_columns)
        .join(deltas.select("body_id", "lowest", "had"), "body_id")
        .join(items, "item_number", "left")
        .select(
            "body_id",
            *count_columns,
            F.when(F.isnull("in_batch"), instance).alias("lowest"),
            (F.col("in_batch") & ~(F.col("lowest") <= instance).eqNullSafe(True)).alias(
                "orphaned"
            ),
            F.expr("number_of_appearances > had AS has_other_holders"),
        )
    )
    stale_body_ids = stored.where("orphaned AND has_other_holders").select("body_id")
    first_instance_candidates = (
        target.read("holders", like=changes, near=stale_body_ids)
        .join(broadcast_if_small(stale_body_ids), "body_id", "left_semi")
        .join(items, "item_number", "left_anti")
        .select("body_id", instance.alias("lowest"))
    )
    totals = (
        union_all([deltas, stored, first_instance_candidates])
        .groupBy("body_id")
        .agg(
            F.min("lowest").alias("lowest"),
            F.max("line_count").alias("line_count"),
            *[F.sum(name).alias(name) for name in count_columns[1:]],
        )
    )
    return to_target_schema(totals).withColumn(
        DELETED, F.col("number_of_appearances") == 0
    )


def _commit_rule_batches(
    streams: RuleTables,
    target: Target,
    build_tables: Callable[[RuleTables], dict[str, Table]],
) -> DataStreamWriter:
    """Union the rule and value streams, then split each micro-batch again for ``build_tables``."""

    def process_batch(batch: DataFrame) -> dict[str, Table]:
        batch = materialize(batch, target.spark)
        rules, values = (
            batch.where(F.col("table") == name).select(*df.columns)
            for name, df in streams.by_name.items()
        )
        return build_tables(RuleTables(streams.kind, rules, values))

    return commit_batches(union_tagged("table", streams.by_name), target, process_batch)
