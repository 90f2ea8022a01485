"""Parse rule lines as Boolean logic and convert each rule to a normal form.

Rules are parsed in ``seq`` order. ``I`` starts the condition and ``T`` the consequence; ``A`` (and)
takes precedence over ``O`` (or). A line with a relation is a *test*, a predicate on one option. A
line without one is an *action*, such as adding a component or calculating a value.

The condition and consequence each become a disjunction of *alternatives*, each a conjunction of
*terms*. Normalization ignores numbering, order and duplicates, treats ``EQ`` as a single-value
list, intersects tests of the same option, unions alternative lists of one option and drops
unsatisfiable alternatives. Rules with equal normal forms accept the same choices, but the converse
does not always hold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefold.functions.fingerprint import digest_to_hex, digest, aggregate_set_digest
from rulefold.functions.text import canonical_decimal, decimal_value
from rulefold.model import AIR
from rulefold.operators.options import resolve_tests_to_values
from rulefold.operators.relational import join_totals, with_group_aggregates
from rulefold.session import materialize

_ALLOWING = ("EQ", "IN")
_EXCLUDING = ("NE", "NOT IN")
_BOUNDS = ("GT", "GE", "LT", "LE")
_CONNECTIVES = ("I", "A", "O", "T")
_ACTION_COLUMNS = (
    "second_item_number",
    "table_name",
    "derived_calculation",
    "ext_program_id",
)

_ALTERNATIVE = ["body_id", "consequence", "alternative"]
_CONSTRAINT = [*_ALTERNATIVE, "parent_segment"]


@dataclass(frozen=True)
class ParsedLogic:
    """Parsed rules, before normalization.

    Attributes:
        lines: The lines of each ``body_id``.
        steps: Each body's distinct lines without their listed values, assigned to an
            ``alternative`` of the condition or ``consequence``. A ``readable`` rule has one step
            per ``seq``.
    """

    lines: DataFrame
    steps: DataFrame


def parse_logic(lines: DataFrame) -> ParsedLogic:
    """Parse and validate the lines of each ``body_id``.

    A rule is not ``readable`` if different lines share a ``seq``, a value has no line, a test has
    no value, or a connective or relation is unknown or misplaced.
    """
    missing_columns = {
        c: F.lit(None).cast("string") for c in AIR.content if c not in lines.columns
    }
    clause_columns = [c for c in AIR.content if c != "segment_value"]
    lines = materialize(
        lines.withColumns(missing_columns).select("body_id", *AIR.content)
    )

    connective = F.coalesce("and_or", F.lit("T"))
    rule_window = Window.partitionBy("body_id")
    seq_window = rule_window.orderBy("seq")
    has_unique_seq = F.count("*").over(seq_window.rangeBetween(0, 0)) == 1
    has_valid_position = (connective != "I") | (F.count("*").over(seq_window) == 1)
    steps = (
        lines.groupBy("body_id", *clause_columns)
        .agg(F.bool_and(_is_test_or_action()).alias("fits"))
        .withColumn(
            "fits",
            F.col("fits")
            & has_unique_seq
            & has_valid_position
            & F.col("seq").isNotNull(),
        )
        .select(
            "body_id",
            *clause_columns,
            F.bool_and("fits").over(rule_window).alias("readable"),
            F.bool_or(connective == "T").over(seq_window).alias("consequence"),
            F.count_if(connective == "O").over(seq_window).alias("alternative"),
        )
    )
    return ParsedLogic(lines, materialize(steps))


def normalize_terms(logic: ParsedLogic, options: DataFrame | None = None) -> DataFrame:
    """Return the terms (``relation`` and ``value``) of every satisfiable alternative.

    ``one_list`` flags alternatives that only list allowed values of a single option. With
    ``options`` (see ``resolve_tests_to_values``), a term's value is a block index and ``members``
    is its bitmask. Without them, each term has a single member, its literal value; an option can
    take any value, and only numbers are ordered.
    """
    tests = logic.steps.where("readable AND def_rel IS NOT NULL")
    if options is not None:
        return _intersect_value_lists(
            resolve_tests_to_values(tests, logic.lines, options, _ALTERNATIVE)
        )
    test_keys = tests.select(*_ALTERNATIVE, "seq")
    return _build_literal_terms(logic.lines.join(test_keys, ["body_id", "seq"]))


def normalize_alternatives(terms: DataFrame) -> DataFrame:
    """Deduplicate the alternatives of each rule's condition and consequence.

    Alternatives are encoded as the ``members`` of a ``choice`` digest. A plain value list becomes
    one alternative per value, so ``IN (a, b)`` equals ``EQ a or EQ b``. Any other alternative is
    the only member of its choice.
    """
    return materialize(
        terms.withColumn("bundled", F.expr("if(one_list, NULL, members)"))
        .withColumn("term", digest("parent_segment", "relation", "value", "bundled"))
        .groupBy(*_ALTERNATIVE, F.when(F.col("one_list"), F.col("value")))
        .agg(
            aggregate_set_digest("term").alias("choice"),
            F.expr("max(if(one_list, members, 1)) AS members"),
        )
        .groupBy("body_id", "consequence", "choice")
        .agg(F.bit_or("members").alias("members"))
    )


def compute_normal_forms(steps: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Compute each body's ``logic`` status and normal ``form``. Only sound bodies can share a form."""
    is_consequence = F.col("consequence")
    is_test = F.col("def_rel").isNotNull()
    step_summary = steps.groupBy("body_id", "line_type", "readable").agg(
        F.bool_or(is_test & ~is_consequence).alias("has_condition"),
        F.bool_or(is_test & is_consequence).alias("has_requirement"),
    )
    alternative_summary = (
        alternatives.withColumn("member", digest("consequence", "choice", "members"))
        .groupBy("body_id")
        .agg(
            aggregate_set_digest("member").alias("choices"),
            F.bool_or(~is_consequence).alias("can_apply"),
            F.bool_or(is_consequence).alias("can_be_met"),
        )
    )
    logic_status = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("has_condition") & ~F.col("can_apply"), "never_applies")
        .when(F.col("has_requirement") & ~F.col("can_be_met"), "cannot_be_met")
        .otherwise("sound")
    )
    form_digest = F.when(
        F.col("logic") == "sound",
        digest_to_hex(digest("line_type", "choices", "actions")),
    )
    return (
        step_summary.join(alternative_summary, "body_id", "left")
        .join(compute_action_digests(steps), "body_id", "left")
        .fillna(False)
        .withColumn("logic", logic_status)
        .withColumn("form", F.coalesce(form_digest, F.col("body_id").cast("string")))
        .select("body_id", "line_type", "logic", "form")
    )


def compute_action_digests(steps: DataFrame, *group_keys: str) -> DataFrame:
    """Compute an order-sensitive ``actions`` digest per readable body and ``group_keys``."""
    action_columns = ["parent_segment", *_ACTION_COLUMNS]
    step_rank = F.rank().over(Window.partitionBy("body_id", *group_keys).orderBy("seq"))
    return (
        steps.where("readable AND def_rel IS NULL")
        .withColumn("step", step_rank)
        .withColumn("action", digest("step", *action_columns))
        .groupBy("body_id", *group_keys)
        .agg(aggregate_set_digest("action").alias("actions"))
    )


def _is_test_or_action() -> Column:
    relation = F.col("def_rel")
    connective = F.col("and_or")
    has_scalar = F.col("select_value").isNotNull()
    has_list = F.col("segment_value").isNotNull()
    has_action = F.coalesce(*_ACTION_COLUMNS).isNotNull()
    is_comparison = relation.isin(*_ALLOWING, *_EXCLUDING) | (
        relation.isin(*_BOUNDS) & has_scalar
    )
    is_test = (
        is_comparison
        & (has_scalar != has_list)
        & ~has_action
        & connective.isin(*_CONNECTIVES)
    )
    is_consequence = connective.isNull() | (connective == "T")
    is_action = (
        relation.isNull() & ~has_scalar & ~has_list & has_action & is_consequence
    )
    return (is_test | is_action).eqNullSafe(True)


def _intersect_value_lists(value_lists: DataFrame) -> DataFrame:
    """Intersect each option's value lists. As in parsing, each rule is processed in one task."""
    has_members = F.col("members") != 0
    option = F.col("parent_segment")
    alternative_window = Window.partitionBy(*_ALTERNATIVE)
    return materialize(
        value_lists.repartition("body_id")
        .groupBy(*_CONSTRAINT, "block")
        .agg(F.bit_and("members").alias("members"))
        .withColumn(
            "possible", F.bool_or(has_members).over(Window.partitionBy(*_CONSTRAINT))
        )
        .withColumn("satisfiable", F.bool_and("possible").over(alternative_window))
        .withColumn(
            "one_list",
            F.min(option).over(alternative_window)
            == F.max(option).over(alternative_window),
        )
        .where(F.col("satisfiable") & has_members)
        .selectExpr(
            *_CONSTRAINT, "'IN' AS relation", "block AS value", "members", "one_list"
        )
    )


def _build_literal_terms(tests: DataFrame) -> DataFrame:
    relation, point, low, high = map(F.col, ("relation", "point", "low", "high"))
    operands = materialize(_evaluate_mentioned_values(tests))

    is_feasible = F.when(F.col("lists") == 0, ~(low > high).eqNullSafe(True))
    is_feasible = is_feasible.otherwise(F.col("kept") & (relation == "IN"))
    excludes_only_value = (
        (relation == "NOT IN") & (point == low) & (point == high)
    ).eqNullSafe(True)
    unsatisfiable = (
        operands.groupBy(*_CONSTRAINT)
        .agg(
            (F.bool_or(is_feasible) & ~F.bool_or(excludes_only_value)).alias("possible")
        )
        .where("NOT possible")
    )
    terms = operands.where("kept").selectExpr(
        *_CONSTRAINT, "relation", "value", "1L AS members"
    )
    terms = terms.join(unsatisfiable, _ALTERNATIVE, "left_anti")

    option = F.struct("parent_segment")
    is_single_list = F.bool_and(relation == "IN") & (F.min(option) == F.max(option))
    return materialize(
        with_group_aggregates(terms, _ALTERNATIVE, is_single_list.alias("one_list"))
    )


def _evaluate_mentioned_values(tests: DataFrame) -> DataFrame:
    """Return the values referenced by tests, per alternative and option, with a ``kept`` flag.

    If any test lists allowed values, keep those that pass all tests. Otherwise, keep the in-range
    excluded values and the tightest bounds. Bounds are only evaluated for numbers; a bound that is
    non-numeric, or applies to non-numeric values, is kept as is.
    """
    raw_relation = F.col("def_rel")
    relation = F.col("relation")
    point = F.col("point")
    is_bound = raw_relation.isin(*_BOUNDS)
    bound_value = F.when(is_bound, canonical_decimal(F.col("select_value")))
    list_relation = F.when(raw_relation.isin(*_ALLOWING), "IN").otherwise("NOT IN")
    # Pair each number with an offset so that strict bounds sort just above or below it.
    number = decimal_value(F.col("value")).alias("number")
    offset = (
        F.when(raw_relation == "GT", 1)
        .when(raw_relation == "LT", -1)
        .otherwise(0)
        .alias("nudge")
    )
    tests = (
        tests.withColumn(
            "value", F.coalesce(bound_value, "select_value", "segment_value")
        )
        .withColumn("bound", F.when(is_bound, raw_relation))
        .withColumn("relation", F.coalesce("bound", list_relation))
        .withColumn("point", F.when(number.isNotNull(), F.struct(number, offset)))
    )

    allowlist_count = F.countDistinct(F.when(relation == "IN", F.col("seq")))
    constraint_summary = tests.groupBy(*_CONSTRAINT).agg(
        allowlist_count.alias("lists"),
        F.bool_or((relation == "IN") & point.isNull()).alias("lists_text"),
        F.max(F.when(relation.isin("GT", "GE"), point)).alias("low"),
        F.min(F.when(relation.isin("LT", "LE"), point)).alias("high"),
    )
    # A value that is both allowed and excluded counts as excluded: NOT IN sorts after IN.
    operands = tests.groupBy(*_CONSTRAINT, "value", "point", "bound").agg(
        F.max(relation).alias("relation"), allowlist_count.alias("listed_in")
    )

    low = F.col("low")
    high = F.col("high")
    no_allowlist = F.col("lists") == 0
    in_range = ~((point < low) | (point > high)).eqNullSafe(True)
    is_tightest_bound = F.when(relation.isin("GT", "GE"), point == low).otherwise(
        point == high
    )
    should_keep = (
        F.when(relation == "IN", in_range & (F.col("listed_in") == F.col("lists")))
        .when(relation == "NOT IN", in_range & no_allowlist)
        .otherwise(
            point.isNull() | (is_tightest_bound & (no_allowlist | F.col("lists_text")))
        )
    )
    return join_totals(operands, constraint_summary, _CONSTRAINT).withColumn(
        "kept", should_keep
    )
