"""Link records across two item sources by field values alone, to identify renumbered items.

Uses the Fellegi-Sunter model ("A Theory for Record Linkage", 1969). Each field's m-probability
(agreement for a true match) is estimated from items in both sources, and its u-probability
(agreement by chance) from value frequencies. The links are identical to those from scoring all
pairs, for any number of fields.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.functions.text import quoted, normalize_text
from rulefold.learning.evaluation import TEST_SPLIT, held_out
from rulefold.operators.items import ItemTable
from rulefold.operators.relational import (
    broadcast_if_small,
    join_totals,
    never_broadcast,
    union_all,
)
from rulefold.session import materialize, release

# Blocks with more records than this on both sides are split instead of compared pairwise.
CROWDED = 32

_ROUNDING = 1e-9


@dataclass(frozen=True)
class LinkModel:
    """Model of the log odds that two records match: ``prior`` plus a weight per agreeing field.

    ``gains`` maps the index of each informative field to its weight, in descending weight order.
    ``chances`` maps each field index to its u-probability (agreement between different items).
    """

    prior: float
    gains: dict[int, float]
    chances: dict[int, float]

    def telling_cells(self, cells: str) -> Column:
        return F.array([F.col(cells)[i] for i in self.gains]).cast("array<bigint>")

    def log_odds(self, a: str, b: str) -> Column:
        """Compute the match log odds for two array columns produced by ``telling_cells``."""
        weights = enumerate(self.gains.values())
        terms = [f"if({a}[{i}] = {b}[{i}], {weight!r}D, 0D)" for i, weight in weights]
        return F.expr(" + ".join([f"{self.prior!r}D", *terms]))

    def gains_from(self, position: str) -> Column:
        """Sum the informative field weights from the index in column ``position`` onward."""
        weights = list(self.gains.values())
        return F.lit([float(sum(weights[i:])) for i in range(len(weights) + 1)])[
            F.col(position)
        ]


class _BlockingPattern(NamedTuple):
    """Informative ``fields`` that must agree; ``reach`` is the max log odds if skipped ones differ."""

    fields: tuple[int, ...]
    reach: float

    @property
    def passed(self) -> int:
        return max(self.fields, default=-1) + 1


def link_items(
    reference: ItemTable, other: ItemTable, fields: list[str] | None = None
) -> DataFrame:
    """Link items in ``other`` to their best active match in ``reference``; null if none is likely.

    Returns the items missing from ``reference`` (``unpaired``) and a 1/16 holdout of the items in
    both sources (``test``). Only ``fields`` are compared, defaulting to all shared fields. Ties are
    broken by the lowest item number.
    """
    fields = fields or reference.shared_fields(other)
    field_hashes = F.transform(
        F.array(*map(quoted, fields)), lambda c: F.xxhash64(normalize_text(c))
    )
    known = materialize(
        reference.active().select("item_number", field_hashes.alias("known"))
    )
    role = (
        F.when(F.col("known").isNull(), "unpaired")
        .when(held_out(1), TEST_SPLIT)
        .otherwise("train")
    )
    other_items = materialize(
        other.active()
        .select("item_number", field_hashes.alias("sought"))
        .join(never_broadcast(known), "item_number", "left")
        .withColumn("item_role", role)
    )
    model = _fit_link_model(
        other_items.where("item_role = 'train'"), known, len(fields)
    )
    queries = other_items.where("item_role != 'train'")
    return queries.join(
        _best_matches(queries, known, model), "item_number", "left"
    ).selectExpr(
        f"item_number AS {other.name}_item",
        "item_role",
        f"match AS {reference.name}_item",
        "1 / (1 + exp(-odds)) AS score",
    )


def _fit_link_model(
    matched_pairs: DataFrame, known: DataFrame, field_count: int
) -> LinkModel:
    """Estimate the model parameters, collecting only two counts per field to the driver."""
    agreement_exprs = [
        f"count_if(sought[{i}] = known[{i}])" for i in range(field_count)
    ]
    pair_count, *agreement_counts = matched_pairs.selectExpr(
        "count(*)", *agreement_exprs
    ).first()
    collisions = dict(
        known.select(F.posexplode("known"))
        .groupBy("pos", "col")
        .count()
        .groupBy("pos")
        .agg(F.expr("sum(double(count) * (count - 1))"))
        .collect()
    )
    record_count = known.count()
    prior = -math.log(max(record_count, 1))
    weights = {}
    u_probs = {}
    for i in range(field_count):
        m_prob = (agreement_counts[i] + 0.9) / (pair_count + 1)
        u_prob = u_probs[i] = (collisions.get(i, 0) + 0.5) / (
            record_count * (record_count - 1) + 1
        )
        if m_prob > u_prob:
            disagreement_weight = math.log((1 - m_prob) / (1 - u_prob))
            prior, weights[i] = (
                prior + disagreement_weight,
                math.log(m_prob / u_prob) - disagreement_weight,
            )
    return LinkModel(
        prior, dict(sorted(weights.items(), key=lambda entry: -entry[1])), u_probs
    )


def _best_matches(sought: DataFrame, known: DataFrame, model: LinkModel) -> DataFrame:
    """Return the best ``match`` for each ``item_number`` that has one with log ``odds`` >= 0.

    Records are blocked on the first fields they agree on. Skewed blocks are repeatedly split by
    the next agreeing field while the remaining fields could still beat the current best match.
    Fields that become required for a match are added to the blocking key immediately. Within a
    block, records that are equal in all remaining fields are deduplicated to the one with the
    lowest item number, which is at least as good a match.
    """
    best_matches = sought.selectExpr(
        "item_number", "item_number AS match", "0D AS odds"
    ).limit(0)
    patterns = _build_initial_patterns(model, min(sought.count(), known.count()))
    if not patterns:
        return best_matches
    queries = sought.select(
        "item_number", model.telling_cells("sought").alias("sought")
    )
    references = known.select("item_number", model.telling_cells("known")).toDF(
        "match", "known"
    )
    queries = _add_blocking_keys(queries, "sought", patterns)
    references = _add_blocking_keys(references, "known", patterns)
    min_record = F.min(F.struct("match", "known")).alias("lowest")
    stale_dfs = []
    while True:
        queries = materialize(queries)
        query_counts = queries.groupBy("key").count().hint("shuffle_hash")
        references = materialize(
            join_totals(references, query_counts, ["key"], "left_semi")
            .groupBy(
                "key",
                "passed",
                "reach",
                F.expr("slice(known, passed + 1, size(known))"),
            )
            .agg(min_record)
            .select("key", "passed", "reach", "lowest.*")
        )
        skewed_keys = materialize(
            _find_skewed_keys(references).join(_find_skewed_keys(queries), "key")
        )
        skew_lookup = broadcast_if_small(skewed_keys)
        # If the blocking key alone is enough for a match, no further field needs to agree.
        representatives = (
            references.where(F.col("reach") - model.gains_from("passed") >= -_ROUNDING)
            .join(skew_lookup, "key", "left_semi")
            .groupBy("key")
            .agg(min_record)
            .select("key", "lowest.*")
        )
        candidates = union_all(
            [references.join(skew_lookup, "key", "left_anti"), representatives]
        )
        pairs = queries.join(
            never_broadcast(candidates.select("key", "match", "known")), "key"
        )
        pairs = pairs.withColumn("odds", model.log_odds("sought", "known")).where(
            "odds >= 0"
        )
        best_matches = materialize(
            best_matches.union(pairs.select(*best_matches.columns))
            .groupBy("item_number")
            .agg(
                F.expr("min(struct(-odds, match)).match AS match"),
                F.max("odds").alias("odds"),
            )
        )
        release(*stale_dfs)
        if skewed_keys.isEmpty():
            release(queries, references, skewed_keys)
            return best_matches
        stale_dfs = [queries, references, skewed_keys, best_matches]
        queries = queries.join(skew_lookup, "key", "left_semi").join(
            best_matches.drop("match"), "item_number", "left"
        )
        queries = _extend_blocking_keys(queries, "sought", model)
        queries = queries.where(
            F.col("reach") >= F.coalesce("odds", F.lit(0)) - _ROUNDING
        ).drop("odds")
        references = _extend_blocking_keys(
            references.join(skew_lookup, "key", "left_semi"), "known", model
        )


def _build_initial_patterns(model: LinkModel, records: int) -> list[_BlockingPattern]:
    """Build blocking patterns covering every match, pre-splitting those expected to be skewed."""
    weights = list(model.gains.values())
    u_probs = [model.chances[i] for i in model.gains]

    def split_pattern(pattern: _BlockingPattern) -> Iterator[_BlockingPattern]:
        for field in range(pattern.passed, len(weights)):
            max_log_odds = pattern.reach - sum(weights[pattern.passed : field])
            required_count = sum(
                weight > max_log_odds + _ROUNDING for weight in weights
            )
            if max_log_odds >= -_ROUNDING:
                yield _BlockingPattern(
                    (*pattern.fields, field, *range(field + 1, required_count)),
                    max_log_odds,
                )

    def estimate_block_size(pattern: _BlockingPattern) -> float:
        guarantees_match = pattern.reach - sum(weights[pattern.passed :]) >= -_ROUNDING
        return (
            0
            if guarantees_match
            else records * math.prod(u_probs[i] for i in pattern.fields)
        )

    patterns = list(split_pattern(_BlockingPattern((), model.prior + sum(weights))))
    while (
        0 < len(patterns) < len(weights)
        and estimate_block_size(broadest := max(patterns, key=estimate_block_size))
        > CROWDED
    ):
        patterns.remove(broadest)
        patterns += split_pattern(broadest)
    return patterns


def _add_blocking_keys(
    rows: DataFrame, cells: str, patterns: list[_BlockingPattern]
) -> DataFrame:
    """Explode each row by pattern, hashing the pattern's field values into a blocking ``key``."""
    blocking_keys = [
        F.struct(
            F.xxhash64(
                F.lit(pattern_index), *[F.col(cells)[i] for i in pattern.fields]
            ).alias("key"),
            F.lit(pattern.passed).alias("passed"),
            F.lit(pattern.reach).alias("reach"),
        )
        for pattern_index, pattern in enumerate(patterns)
    ]
    return rows.select("*", F.inline(F.array(blocking_keys)))


def _extend_blocking_keys(rows: DataFrame, cells: str, model: LinkModel) -> DataFrame:
    """Explode each row by the fields a match could agree on next, extending its blocking key.

    Any other fields the match requires have the highest remaining weights, so they directly follow
    that field and are added with it.
    """
    skipped_weight = model.gains_from("passed") - model.gains_from("field")
    required_count_expr = " + ".join(
        f"int({weight - _ROUNDING!r}D > reach)" for weight in model.gains.values()
    )
    return (
        rows.select("*", F.posexplode(cells).alias("field", "cell"))
        .where("field >= passed")
        .withColumn("reach", F.col("reach") - skipped_weight)
        .where(F.col("reach") >= -_ROUNDING)
        .withColumn("passed", F.expr(f"greatest(field + 1, {required_count_expr})"))
        .withColumn("cell", F.expr(f"slice({cells}, field + 1, passed - field)"))
        .withColumn("key", F.xxhash64("key", "field", "cell"))
        .drop("field", "cell")
    )


def _find_skewed_keys(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").count().where(F.col("count") > CROWDED).select("key")
