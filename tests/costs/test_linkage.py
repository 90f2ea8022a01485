"""Record linkage shuffles a record only on blocking keys that can produce a match."""

from unittest.mock import Mock

from rulefold.learning import linkage
from rulefold.operators.items import ItemTable


def test_records_are_not_replicated_per_low_cardinality_field(spark, monkeypatch):
    cardinalities = [5000] * 3 + [4] * 9
    fields = [
        f"pmod(xxhash64(id, {i}), {cardinality}) AS f{i}"
        for i, cardinality in enumerate(cardinalities)
    ]
    base_columns = ["id AS row_ord", "id AS item_number", "'S' AS stocking_type_code"]
    df = spark.range(1000).selectExpr(*base_columns, *fields)
    join_totals_spy = Mock(wraps=linkage.join_totals)
    monkeypatch.setattr(linkage, "join_totals", join_totals_spy)
    links = linkage.link_items(
        ItemTable.of("master", df), ItemTable.of("other", df)
    ).collect()
    assert links and all(link.master_item == link.other_item for link in links)
    assert (
        sum(call.args[0].count() for call in join_totals_spy.call_args_list) <= 4 * 1000
    )
