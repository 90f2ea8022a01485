"""Compare items' rule sets and rules' item sets for equality, similarity and containment.

The similarity and containment searches are exact prefix-filter joins (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Candidates are joined only on their rarest
elements, so neither a rule used by most items nor an item with most rules causes an all-pairs join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefold.functions.fingerprint import digest_to_hex, digest, aggregate_set_digest
from rulefold.operators.ordering import with_ordinal
from rulefold.operators.relational import with_group_aggregates
from rulefold.operators.rule_lines import RuleTables, rule_instances
from rulefold.session import materialize


def group_identical_items(tables: RuleTables) -> DataFrame:
    """Group items with identical rule sets, ignoring rule numbers."""
    return with_group_aggregates(
        materialize(_compute_rule_set_digests(_get_item_rule_pairs(tables))),
        ["set_id"],
        F.min("item_number").alias("representative"),
        F.count("*").alias("group_size"),
    ).select("item_number", "representative", "group_size", "rule_count")


def find_similar_items(
    tables: RuleTables, min_jaccard: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all pairs of distinct rule sets with Jaccard similarity of at least ``min_jaccard``.

    Each rule set is identified by its lowest item number.
    """
    item_rules = materialize(_get_item_rule_pairs(tables))
    distinct_sets = (
        _compute_rule_set_digests(item_rules)
        .groupBy("set_id", "rule_count")
        .agg(F.min("item_number").alias("item_number"))
    )
    elements = _order_by_rarity(
        item_rules.join(distinct_sets, "item_number").selectExpr(
            "item_number AS owner", "rule_count AS size", "body_id AS element"
        )
    )
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    pairs = _find_overlapping_pairs(
        elements,
        a_needs=_min_count_for_share(2 * overlap_ratio, F.col("a_size")),
        b_needs=_min_count_for_share(min_jaccard, F.col("b_size")),
        pair_needs=_min_count_for_share(
            overlap_ratio, F.col("a_size") + F.col("b_size")
        ),
        condition=F.expr("a_size < b_size OR (a_size = b_size AND a < b)"),
    )
    return pairs.selectExpr(
        "least(a, b) AS item_a",
        "greatest(a, b) AS item_b",
        "shared AS shared_rules",
        "shared / (a_size + b_size - shared) AS jaccard",
    )


def mine_rule_associations(
    tables: RuleTables, min_items: int = 5, min_confidence: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Return ordered rule pairs with at least ``min_items`` shared items and ``min_confidence``.

    Confidence is the fraction of items with the first rule that also have the second. Rules with
    identical item sets are deduplicated for the search and expanded again in the result.
    """
    item_rules = materialize(
        rule_instances(tables)
        .groupBy("item_number", "body_id")
        .agg(F.min("rule_no").alias("no"))
    )
    rules = materialize(
        item_rules.withColumn("holder", digest("item_number"))
        .groupBy("body_id")
        .agg(
            F.min(F.struct("item_number", "no")).alias("first"),
            F.count("*").alias("size"),
            digest_to_hex(aggregate_set_digest("holder")).alias("owner"),
        )
        .where(F.col("size") >= min_items)
    )
    distinct_sets = rules.groupBy("owner", "size").agg(
        F.min("body_id").alias("body_id")
    )
    elements = _order_by_rarity(
        item_rules.join(distinct_sets, "body_id").selectExpr(
            "owner", "size", "item_number AS element"
        )
    )
    min_overlap = F.greatest(
        _min_count_for_share(min_confidence, F.col("a_size")), F.lit(min_items)
    )
    pairs = _find_overlapping_pairs(
        elements, min_overlap, F.lit(min_items), min_overlap, F.col("a") != F.col("b")
    )
    pairs = pairs.union(distinct_sets.select("owner", "owner", "size", "size", "size"))

    def alias_rules(side: str, role: str) -> DataFrame:
        key_exprs = [f"first.item_number AS {role}_part", f"first.no AS {role}_rule_no"]
        return rules.selectExpr(
            f"owner AS {side}", f"body_id AS {role}_body", *key_exprs
        )

    return (
        pairs.join(alias_rules("a", "if"), "a")
        .join(alias_rules("b", "then"), "b")
        .where("if_body != then_body")
        .selectExpr(
            "if_part",
            "if_rule_no",
            "then_part",
            "then_rule_no",
            "a_size AS if_items",
            "b_size AS then_items",
            "shared AS both_items",
            "shared / a_size AS confidence",
        )
    )


def _get_item_rule_pairs(tables: RuleTables) -> DataFrame:
    return rule_instances(tables).select("item_number", "body_id").distinct()


def _compute_rule_set_digests(item_rules: DataFrame) -> DataFrame:
    return (
        item_rules.withColumn("rule", digest("body_id"))
        .groupBy("item_number")
        .agg(
            aggregate_set_digest("rule").alias("set_id"),
            F.count("*").alias("rule_count"),
        )
    )


def _min_count_for_share(share: Fraction, size: Column) -> Column:
    """Return ``share * size``, rounded up to an integer."""
    return F.ceil(size * share.numerator / share.denominator)


def _order_by_rarity(elements: DataFrame) -> DataFrame:
    """Rank each ``owner``'s elements by ascending frequency.

    ``rest`` is the suffix length: the element itself plus all elements after it.
    """
    with_frequency = with_group_aggregates(
        materialize(elements), ["element"], F.count("*").alias("owners")
    )
    # An element unique to one set cannot add to an overlap, and would sort first anyway.
    shared_elements = with_frequency.where("owners > 1")
    ranked = with_ordinal(
        shared_elements, "later", [F.desc("owners"), F.desc("element")], ["owner"]
    )
    return materialize(
        ranked.selectExpr("owner", "size", "element", "later + 1 AS rest")
    )


def _find_overlapping_pairs(
    elements: DataFrame,
    a_needs: Column,
    b_needs: Column,
    pair_needs: Column,
    condition: Column,
) -> DataFrame:
    """Return set pairs ``(a, b)`` that meet ``condition`` and overlap by at least ``pair_needs``.

    Both sets must have at least that many elements starting from their rarest shared element.
    ``a_needs`` and ``b_needs`` are lower bounds on ``pair_needs``, used to filter each side before
    the join.
    """

    def alias_elements(side: str) -> DataFrame:
        return elements.toDF(side, f"{side}_size", "element", f"{side}_rest")

    pair_columns = ["a", "b", "a_size", "b_size"]
    candidates = (
        alias_elements("a")
        .where(F.col("a_rest") >= a_needs)
        .join(alias_elements("b").where(F.col("b_rest") >= b_needs), "element")
        .where(condition & (F.least("a_rest", "b_rest") >= pair_needs))
        .select(*pair_columns)
        .distinct()
    )
    return (
        candidates.join(alias_elements("a").select("a", "element"), "a")
        .join(alias_elements("b"), ["b", "element"], "left_semi")
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= pair_needs)
    )
