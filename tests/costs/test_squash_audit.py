"""The audit keeps adjacent lines co-located while still comparing them individually."""

from rulefold import CSER
from rulefold.operators.rule_lines import build_rule_lines
from rulefold.operators.squash import audit_squash
from rulefold.session import materialize
from tests.support import make_rule_tables, collect_row_counts


def test_long_rule_is_audited_without_shuffling_by_line(spark, shuffles_of):
    rule = {"item_number": "x", "rule_no": 1, "seq": 1.0}
    tables = make_rule_tables(
        spark, CSER, [rule], [rule | {"segment_value": str(n)} for n in range(99)]
    )
    lines_df = materialize(build_rule_lines(tables).selectExpr("*", "0 AS rule_id"))
    rules_df = (
        lines_df.where("line_no != 32")
        .replace("70", "other")
        .replace(98, 99, "line_no")
    )
    audit_df = audit_squash(
        tables, rules_df, lines_df.where("line_no = 0").select(*CSER.key, "rule_id")
    )
    assert not any("line_no" in keys or "seq" in keys for keys in shuffles_of(audit_df))
    assert collect_row_counts(audit_df) == {("x", 99, 2, 1, 1): 1}
