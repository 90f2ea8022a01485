"""Classify and summarize differences between item sources so they can be fixed in bulk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefold.functions.text import (
    ascii_upper,
    canonical_decimal,
    empty_to_null,
    quoted,
)
from rulefold.operators.compare import align_cells
from rulefold.operators.items import ItemSources, ItemTable
from rulefold.operators.ordering import concat_in_order, with_ordinal
from rulefold.operators.relational import never_broadcast
from rulefold.session import materialize


def get_shared_cells(sources: ItemSources) -> DataFrame:
    """Return the non-key fields common to all sources, for items that are active in all of them."""
    cells = align_cells(sources, "inner").dropna(subset=list(sources.records))
    return cells.where(F.col("field") != sources.key_field)


def count_difference_kinds(sources: ItemSources) -> DataFrame:
    """Count matches, formatting differences and value differences per field for two sources."""
    a, b = map(F.col, sources.records)
    kind = (
        F.when(a == b, "equal")
        .when((a == "") | (b == ""), "blank")
        .when(F.trim(a) == F.trim(b), "spacing")
        .when(ascii_upper(F.trim(a)) == ascii_upper(F.trim(b)), "case")
        .when(
            canonical_decimal(F.trim(a)) == canonical_decimal(F.trim(b)),
            "number_format",
        )
        .otherwise("value")
    )
    field_total = F.sum("item_count").over(Window.partitionBy("field"))
    return (
        get_shared_cells(sources)
        .groupBy("field", kind.alias("kind"))
        .agg(F.count("*").alias("item_count"))
        .withColumn("item_share", F.col("item_count") / field_total)
    )


def find_top_substitutions(sources: ItemSources, per_field: int = 10) -> DataFrame:
    """Return each field's most frequent mismatched value pairs, to reveal systematic recoding."""
    a, b = sources.records
    rank = F.row_number().over(
        Window.partitionBy("field").orderBy(F.desc("item_count"), a, b)
    )
    return (
        get_shared_cells(sources)
        .where(F.col(a) != F.col(b))
        .groupBy("field", a, b)
        .agg(F.count("*").alias("item_count"), F.min("item_number").alias("first_item"))
        .withColumn("pair_rank", rank)
        # Spark applies this limit in every task before it shuffles by field.
        .where(F.col("pair_rank") <= per_field)
        .select(
            "field", F.col("pair_rank").cast("bigint"), a, b, "item_count", "first_item"
        )
    )


def sample_differences(
    sources: ItemSources, per_field: int = 25, seed: int = 0
) -> DataFrame:
    """Sample differences uniformly per field by lowest hash, independent of partitioning."""
    a, b = sources.records
    differences = materialize(get_shared_cells(sources).where(F.col(a) != F.col(b)))
    sample_hash = F.xxhash64(F.lit(seed), "field", "item_number")
    rank = F.row_number().over(
        Window.partitionBy("field").orderBy(sample_hash, "item_number")
    )
    totals = differences.groupBy("field").agg(F.count("*").alias("field_differences"))
    return (
        differences.withColumn("draw", rank)
        .where(F.col("draw") <= per_field)
        .join(totals, "field")
        .select("field", "item_number", a, b, "field_differences")
    )


def count_source_disagreements(sources: ItemSources) -> DataFrame:
    """Count per field how often all three sources agree, one is the outlier, or all differ."""
    names = list(sources.records)
    a, b, c = map(F.col, names)
    outliers = []
    for name in names:
        peer_a, peer_b = (F.col(n) for n in names if n != name)
        outliers.append(
            F.count_if((peer_a == peer_b) & (F.col(name) != peer_a)).alias(
                f"{name}_odd"
            )
        )
    return (
        get_shared_cells(sources)
        .groupBy("field")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if((a == b) & (b == c)).alias("all_equal"),
            *outliers,
            F.count_if((a != b) & (b != c) & (a != c)).alias("all_differ"),
        )
    )


def compute_consensus(sources: ItemSources) -> DataFrame:
    """Pick the most common non-blank value per item and field, breaking ties by source order."""
    names = list(sources.records)

    def count_true(conditions: list[Column]) -> Column:
        return sum(
            condition.eqNullSafe(True).cast("bigint") for condition in conditions
        )

    def sources_agree(a: str, b: str) -> Column:
        return F.col(a).isNotNull() if a == b else F.col(a) == F.col(b)

    votes = {
        name: count_true([sources_agree(name, other) for other in names])
        for name in names
    }
    has_max_votes = {name: votes[name] == F.col("votes") for name in names}
    return (
        align_cells(sources, "full")
        .where(F.col("field") != sources.key_field)
        .withColumns({name: empty_to_null(F.col(name)) for name in names})
        .dropna(how="all", subset=names)
        .withColumn("votes", F.greatest(*votes.values()))
        .select(
            *sources.item_key,
            "field",
            F.coalesce(*[F.when(has_max_votes[n], F.col(n)) for n in names]).alias(
                "chosen_value"
            ),
            F.coalesce(*[F.when(has_max_votes[n], n) for n in names]).alias(
                "source_name"
            ),
            "votes",
            count_true([F.col(n).isNotNull() for n in names]).alias("voters"),
        )
    )


def build_comparison_struct(fields: list[str]) -> Column:
    """Build a struct of ``row_ord`` and a ``cells`` array holding the given fields."""
    return F.struct("row_ord", F.array(*map(quoted, fields)).alias("cells"))


def differing_fields(a: str, b: str, fields: list[str]) -> Column:
    """Return the names of the fields that differ between two ``build_comparison_struct`` columns.

    The result is null where column ``b`` is null.
    """
    names = [
        F.when(F.expr(f"{a}.cells[{i}] != {b}.cells[{i}]"), f)
        for i, f in enumerate(fields)
    ]
    return F.when(F.col(b).isNotNull(), F.array_compact(F.array(*names)))


def find_item_differences(baseline: ItemTable, other: ItemTable) -> DataFrame:
    """Return the differing ``fields`` per active ``baseline`` item; null if ``other`` lacks it."""
    fields = baseline.shared_fields(other)
    baseline_df, other_df = (
        table.active().select(
            "item_number", build_comparison_struct(fields).alias(table.name)
        )
        for table in (baseline, other)
    )
    diff_fields = differing_fields(baseline.name, other.name, fields)
    joined = baseline_df.join(never_broadcast(other_df), "item_number", "left")
    return joined.select("item_number", diff_fields.alias("fields"))


def group_difference_patterns(baseline: ItemTable, other: ItemTable) -> DataFrame:
    """Group items by their set of differing fields and list the items in each group."""
    items = find_item_differences(baseline, other).where(F.size("fields") > 0)
    items = items.select(
        F.array_join("fields", ",").alias("pattern"),
        F.size("fields").cast("bigint").alias("field_count"),
        F.col("item_number").alias("part_numbers"),
    )
    group_cols = ["pattern", "field_count"]
    ordered = with_ordinal(items, "position", ["pattern", "part_numbers"])
    first_parts = ordered.groupBy(*group_cols).agg(
        F.min("part_numbers").alias("first_part")
    )
    return (
        concat_in_order(ordered, group_cols, "position", "part_numbers", ",")
        .join(first_parts, group_cols)
        .selectExpr(
            *group_cols,
            "entries AS number_of_appearances",
            "first_part",
            "part_numbers",
        )
    )


def score_family_agreement(
    baseline: ItemTable, other: ItemTable, members: DataFrame
) -> DataFrame:
    """Score how well ``other`` matches ``baseline`` per family (null for unassigned items)."""
    diff_count = F.col("differing")
    return (
        find_item_differences(baseline, other)
        .select("item_number", F.array_size("fields").alias("differing"))
        .join(members, "item_number", "left")
        .groupBy("family")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(diff_count.isNull()).alias("missing_items"),
            F.count_if(diff_count > 0).alias("differing_items"),
            F.sum(F.coalesce(diff_count, F.lit(0))).alias("differing_cells"),
            (F.count_if(diff_count == 0) / F.count("*")).alias("clean_share"),
        )
    )
