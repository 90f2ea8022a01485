"""Field-level comparison of item sources, as a full side-by-side view or a difference report."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.functions.text import empty_to_null
from rulefold.model import MASTER, SAR100
from rulefold.operators.items import ItemSources
from rulefold.operators.ordering import with_ordinal
from rulefold.operators.relational import never_broadcast
from rulefold.operators.skew import find_skewed_keys_from_counts, salted_join
from rulefold.session import materialize

# Difference report settings: placeholders for a missing cell and for a field with no Master code,
# and the number of Master items per chunk.
ABSENT_MARKER = "<<DNE>>"
NO_CODE = "No Match"
CHUNK_ITEMS = 5000

# Deliberately high estimate; it only affects how many salt buckets a skewed item gets.
_FIELDS_PER_RECORD = 50


def join_source_records(sources: ItemSources) -> DataFrame:
    """Full outer join all records that have an item number; duplicate items fan out.

    For each source, the result has its cells and a ``<source>_repeat`` flag, which is true for
    every record after the item's first in that source.
    """
    join_key = sources.item_key
    source_names = list(sources.records)
    has_item_no = F.col("item_number") != ""
    aggs = [
        F.expr(f"{agg_sql} FILTER (WHERE source_name = '{name}') AS {name}_{suffix}")
        for name in source_names
        for agg_sql, suffix in (("min(row_ord)", "first"), ("count(*)", "rows"))
    ]
    item_stats = materialize(
        sources.all_records().where(has_item_no).groupBy(*join_key).agg(*aggs)
    )
    source_dfs = [
        df.where(has_item_no).selectExpr(
            *join_key, f"cells AS {name}", f"row_ord AS {name}_ord"
        )
        for name, df in sources.records.items()
    ]
    counts = [F.lit(1), *[F.col(f"{name}_rows") for name in source_names]]
    skewed = find_skewed_keys_from_counts(
        item_stats, join_key, counts, fan_out=_FIELDS_PER_RECORD
    )
    joined = salted_join(
        [item_stats, *map(never_broadcast, source_dfs)], join_key, skewed, "left"
    )
    repeat_flags = [
        f"coalesce({n}_ord != {n}_first, false) AS {n}_repeat" for n in source_names
    ]
    return joined.selectExpr(*join_key, *source_names, *repeat_flags)


def build_full_comparison(
    sources: ItemSources, joined: DataFrame | None = None
) -> DataFrame:
    """Return source values side by side per item and field; blank and missing values are null.

    Obsolete records are included, and duplicate items fan out across sources that have the field.
    ``joined`` is a materialized ``join_source_records`` result, for callers that read the
    comparison twice.
    """
    names = list(sources.records)
    cells = sources.per_field(
        join_source_records(sources) if joined is None else joined
    )
    has_cell = reduce(or_, [F.col(name).isNotNull() for name in names])
    no_null_repeat = reduce(
        and_, [F.col(n).isNotNull() | ~F.col(f"{n}_repeat") for n in names]
    )
    return cells.where(
        has_cell & no_null_repeat & (F.col("field") != sources.key_field)
    ).select(
        *sources.item_key,
        "code",
        F.col("field").alias("description"),
        *[empty_to_null(F.col(name)).alias(name) for name in names],
    )


def align_cells(sources: ItemSources, how: str = "left") -> DataFrame:
    """Return one row per item and field with each source's active value, or null if missing.

    ``how`` is the join type: keep items in the first source (left), in all (inner) or any (full).
    """
    key = sources.item_key
    active_dfs = [
        sources.active(n).select(*key, F.col("cells").alias(n)) for n in sources.records
    ]
    joined = reduce(lambda acc, df: acc.join(never_broadcast(df), key, how), active_dfs)
    return sources.per_field(joined).select(*key, "field", "code", *sources.records)


def build_difference_report(
    sources: ItemSources, chunk_size: int = CHUNK_ITEMS
) -> DataFrame:
    """Return the fields of active Master items where Master (the first source) and SAR100 differ.

    Values are compared exactly; other sources are included for reference only. ``chunk`` splits
    the sorted list of all active Master items into groups of ``chunk_size``.
    """
    key = sources.item_key
    master_items = (
        sources.records[MASTER].where(~F.col("obsolete")).select(*key).distinct()
    )
    chunks = with_ordinal(
        master_items, "position", ["item_number"], sources.scope
    ).select(*key, F.expr(f"position div {chunk_size:d}").alias("chunk"))
    differences = align_cells(sources).where(~F.col(MASTER).eqNullSafe(F.col(SAR100)))
    return (
        differences.join(chunks, key)
        .fillna({"code": NO_CODE} | dict.fromkeys(sources.records, ABSENT_MARKER))
        .select(
            *sources.scope, "chunk", "item_number", "field", "code", *sources.records
        )
    )


def build_chunk_manifest(report: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Return each report chunk's label, item range and counts, based on its differing items."""
    first_item = F.min("item_number")
    last_item = F.max("item_number")
    return (
        report.groupBy(*scope, "chunk", "item_number")
        .count()
        .groupBy(*scope, "chunk")
        .agg(
            F.format_string("chunk_%s_to_%s", first_item, last_item).alias("label"),
            first_item.alias("first_item"),
            last_item.alias("last_item"),
            F.count("*").alias("item_count"),
            F.sum("count").alias("row_count"),
        )
    )
