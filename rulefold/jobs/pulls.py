"""Incrementally merge item pulls into the stored rule tables and prepare further pulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rulefold.model import RuleKind
from rulefold.operators.families import KEY_BATCH_SIZE, key_batches
from rulefold.operators.pulls import PULL_KEY, get_latest_pulls
from rulefold.operators.relational import union_tagged
from rulefold.operators.rule_lines import RuleTables
from rulefold.operators.rule_quality import find_invalid_rows
from rulefold.session import materialize
from rulefold.sinks.files import FileLayout
from rulefold.sinks.target import Table, Target


def merge_pulls(batch: RuleTables, target: Target) -> None:
    """Merge a batch of pulled rows into the stored tables for its rule kind.

    An item's latest pull supersedes all its earlier rows in both tables. The merge is idempotent,
    batches may arrive out of order, and a pull may span several batches. Only rows from the batch
    are written; those without an item number go to ``unnumbered``.
    """
    kind_target = target / batch.kind.name
    incoming_pulls = get_latest_pulls(batch)
    stored_pulls = kind_target.read("pulls", like=incoming_pulls).withColumnRenamed(
        "pulled_at", "known_at"
    )
    is_current = "known_at IS NULL OR pulled_at >= known_at"
    current_pulls = materialize(
        incoming_pulls.join(stored_pulls, "item_number", "left").where(is_current)
    )
    continued_pulls = current_pulls.where("pulled_at = known_at")

    tables = {"pulls": Table(current_pulls.select(*PULL_KEY), key=["item_number"])}
    for name, df in batch.matching(current_pulls, PULL_KEY).by_name.items():
        existing_df = kind_target.read(name, like=df).join(
            continued_pulls, PULL_KEY, "left_semi"
        )
        new_df = df.join(existing_df, [*PULL_KEY, "row_ord"], "left_anti")
        tables[name] = Table(new_df.select(*batch.by_name[name].columns))
    null_key_df = union_tagged("source_table", batch.by_name).where(
        "item_number IS NULL"
    )
    tables["unnumbered"] = Table(
        null_key_df, key=["source_table", "pulled_at", "row_ord"]
    )
    kind_target.commit(tables)


def read_merged_tables(target: Target, kind: RuleKind) -> RuleTables:
    """Read each item's latest pull from the stored tables for ``kind``, with all input columns."""
    kind_target = target / kind.name
    tables = RuleTables(
        kind, kind_target.read(kind.rules_table), kind_target.read(kind.values_table)
    )
    return tables.matching(kind_target.read("pulls"), PULL_KEY)


def write_key_batches(
    items: DataFrame, target: Target, size: int = KEY_BATCH_SIZE
) -> DataFrame:
    """Write the item numbers as text, one batch per line, and return the batches."""
    batches = materialize(key_batches(items, size))
    layout = FileLayout("text", order=["batch_no"], headers={"item_numbers": "value"})
    target.commit({"key_batches": Table(batches, layout, replace=True)})
    return batches


def quarantine_rows(extracts: Sequence[RuleTables], target: Target) -> DataFrame:
    """Write and return the ``quarantine`` table: invalid rows with all columns and ``problems``."""
    invalid_dfs = {
        name: df
        for tables in extracts
        for name, df in find_invalid_rows(tables).items()
    }
    target.commit(
        {"quarantine": Table(union_tagged("source_table", invalid_dfs), replace=True)}
    )
    return target.read("quarantine")
