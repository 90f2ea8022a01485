"""Tests for ML suggestions: accuracy on held-out items and behaviour on synthetic data."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rulefold.learning import linkage
from rulefold.learning.clustering import cluster_items
from rulefold.learning.evaluation import held_out, publish_predictions
from rulefold.learning.fields import infer_numeric_and_categorical_fields
from rulefold.learning.labels import suggest_classes, suggest_labels
from rulefold.learning.outliers import rank_outlier_items
from rulefold.operators.items import ItemSources, ItemTable
from rulefold.plans import suggestions
from rulefold.plans.reconciliation_sql import ITEM_CELL_STORE
from tests.support import make_df, run_sql, read_stored_rows, collect_row_counts

with_nonempty_datasets = pytest.mark.parametrize("dataset", ["sample", "odd"])


def first_hash_digit(item):
    return hashlib.md5(item.encode()).hexdigest()[0]


def active_cells(data_dir, source, field):
    sql = (
        f"FROM ({ITEM_CELL_STORE}) WHERE source_name = '{source}' AND field = '{field}'"
    )
    return {row["item_number"]: row["cell_value"] for row in run_sql(data_dir, sql)}


def check_predictions(result, labels, label_name, accuracy):
    """Validate predictions against ``labels``, which maps each item to its label or None.

    The minimum ``accuracy`` is only enforced when there are at least 100 test items.
    """
    expected = {
        i: label
        for i, label in labels.items()
        if label is None or first_hash_digit(i) in "0123"
    }
    assert sorted(
        (r["item_number"], r["item_role"], r[f"known_{label_name}"]) for r in result
    ) == sorted(
        (item, "unlabelled" if label is None else "test", label)
        for item, label in expected.items()
    )
    train_labels = {label for item, label in labels.items() if item not in expected}
    assert all(
        r[f"predicted_{label_name}"] in train_labels and 0 <= r["confidence"] <= 1
        for r in result
    )
    test_rows = [row for row in result if row["item_role"] == "test"]
    hits = [
        row[f"known_{label_name}"] == row[f"predicted_{label_name}"]
        for row in test_rows
    ]
    assert len(hits) < 100 or sum(hits) / len(hits) >= accuracy


@with_nonempty_datasets
@pytest.mark.parametrize("query", [suggestions.predict_item_family])
def test_predicts_families_for_held_out_items(result, data_dir):
    families = {
        row["item_number"]: set() for row in read_stored_rows(data_dir, "air_rules")
    }
    for entry in read_stored_rows(data_dir, "family_catalog"):
        if entry["configured_family"] and entry["item_number"] in families:
            families[entry["item_number"]].add(entry["configured_family"])
    families.pop(None, None)
    labels = {
        item: min(names, default=None)
        for item, names in families.items()
        if len(names) < 2
    }
    check_predictions(result, labels, "family", accuracy=0.9)


@with_nonempty_datasets
@pytest.mark.parametrize("query", [suggestions.suggest_commodity_class])
def test_predicts_classes_for_held_out_records(result, data_dir):
    classes = active_cells(data_dir, "master", "commodity_class")
    check_predictions(
        result, {item: c or None for item, c in classes.items()}, "class", 0.85
    )


@pytest.mark.parametrize("rows", [200, 20_000])
def test_field_type_inference_is_independent_of_row_count(spark, rows):
    cells = spark.range(rows).selectExpr("""stack(5,
            'price', if(id % 10 = 0, 'tbd', concat(id, '.50 ')),
            'planner', lpad(id % 20, 4, '0'),
            'colour', concat('C', id % 7),
            'note', concat('note ', id % 500),
            'blank', ''
        ) AS (field, cell)""")
    assert infer_numeric_and_categorical_fields(cells, "cell") == (
        ["price"],
        ["colour", "planner"],
    )


def test_arbitrary_field_is_used_for_classification_and_outlier_detection(spark):
    records = [
        (n, f"item {n}", "S", f"C{n % 3}", str(10 ** (n % 3 * 2))) for n in range(300)
    ]
    records.append((300, "odd", "S", "C0", "10000"))
    columns = "row_ord item_number stocking_type_code commodity_class voltage"
    tables = [
        ItemTable.of(name, make_df(spark, columns, *records))
        for name in ("master", "sar100")
    ]
    predictions = suggest_classes(tables[0]).where("item_number != 'odd'").collect()
    assert predictions and all(
        row.predicted_class == row.known_class for row in predictions
    )
    top_outlier = (
        rank_outlier_items(ItemSources.of(tables)).where("unusual_rank = 1").first()
    )
    assert (top_outlier.item_number, top_outlier.field) == ("odd", "voltage")


def test_held_out_labels_affect_accuracy_but_not_predictions(spark, target):
    examples = spark.range(200).selectExpr(
        "string(id) AS item_number", "string(id % 3) AS known", "array(id % 3) AS signs"
    )
    mislabelled = examples.withColumn(
        "known", F.when(held_out(4), "x").otherwise(F.col("known"))
    )
    baseline_preds, mislabelled_preds = (
        suggest_labels(df, "tag") for df in (examples, mislabelled)
    )
    columns = ["item_number", "predicted_tag", "confidence"]
    assert collect_row_counts(baseline_preds, *columns) == collect_row_counts(
        mislabelled_preds, *columns
    )
    for predictions, accuracy in [(baseline_preds, 1), (mislabelled_preds, 0)]:
        publish_predictions(predictions, F.expr("known_tag = predicted_tag"), target)
        assert target.read("accuracy").first().accuracy == accuracy


@with_nonempty_datasets
@pytest.mark.parametrize("query", [suggestions.match_renumbered_items])
def test_held_out_items_link_to_their_master_records(result, data_dir):
    master, sar100 = (
        active_cells(data_dir, name, "item_number") for name in ("master", "sar100")
    )
    assert sorted((row["sar100_item"], row["item_role"]) for row in result) == sorted(
        (item, "test" if item in master else "unpaired")
        for item in sar100
        if item not in master or first_hash_digit(item) == "0"
    )
    for row in result:
        is_linked = row["master_item"] in master and 0 <= row["score"] <= 1
        assert is_linked or (row["master_item"], row["score"]) == (None, None)
    hits = [
        r["master_item"] == r["sar100_item"] for r in result if r["item_role"] == "test"
    ]
    assert len(hits) < 100 or sum(hits) / len(hits) >= 0.97


def test_refining_large_blocks_does_not_change_links(spark, monkeypatch):
    rng = random.Random(6)
    records = [
        [str(rng.randrange(cardinality)) for cardinality in (9, 9, 9, 9, 9, 3)]
        for _ in range(300)
    ]
    records += [[*records[0][:3], *record[3:]] for record in records[:150]]

    def make_item_table(name, rows):
        columns = "row_ord item_number stocking_type_code a b c d e f"
        return ItemTable.of(name, make_df(spark, columns, *rows))

    master = make_item_table(
        "master", [(n, f"m{n}", "S", *cells) for n, cells in enumerate(records)]
    )
    noisy_records = [
        [c if rng.random() < 0.95 else "?" for c in cells] for cells in records
    ]
    other = make_item_table(
        "other",
        [(n, f"{'ms'[n % 2]}{n}", "S", *c) for n, c in enumerate(noisy_records)],
    )

    def collect_links(block_threshold):
        monkeypatch.setattr(linkage, "CROWDED", block_threshold)
        return collect_row_counts(linkage.link_items(master, other).dropna())

    refined_links = collect_links(block_threshold=1)
    assert len(refined_links) > 150 and refined_links == collect_links(
        block_threshold=len(records)
    )


@pytest.mark.parametrize("values, error_rate", [([9] * 5 + [3], 0.1), ([40] * 30, 0.7)])
def test_links_match_brute_force_scoring(spark, monkeypatch, values, error_rate):
    rng = random.Random(5)
    fields = [f"f{i}" for i in range(len(values))]
    records = [
        [str(rng.randrange(cardinality)) for cardinality in values] for _ in range(300)
    ]
    records += [records[0]] * 40
    noisy_records = [
        [c if rng.random() > error_rate else "?" for c in cells] for cells in records
    ]
    master = {f"m{n}": cells for n, cells in enumerate(records)}
    other = {f"{'ms'[n % 2]}{n}": cells for n, cells in enumerate(noisy_records)}

    def make_item_table(name, items):
        rows = [(0, item, "S", *cells) for item, cells in items.items()]
        columns = f"row_ord item_number stocking_type_code {' '.join(fields)}"
        return ItemTable.of(name, make_df(spark, columns, *rows))

    best_matches_spy = Mock(wraps=linkage._best_matches)
    monkeypatch.setattr(linkage, "_best_matches", best_matches_spy)
    monkeypatch.setattr(linkage, "CROWDED", 2)
    links = linkage.link_items(
        make_item_table("master", master), make_item_table("other", other), fields
    ).collect()
    model = best_matches_spy.call_args.args[-1]

    def log_odds(a, b):
        return model.prior + sum(
            gain for i, gain in model.gains.items() if a[i] == b[i]
        )

    for link in links:
        neg_log_odds, best_match = min(
            (-log_odds(other[link.other_item], c), m) for m, c in master.items()
        )
        assert link.master_item == (best_match if neg_log_odds <= 0 else None)
    assert 100 < sum(link.master_item is not None for link in links) < len(links)


def test_high_cardinality_labels_retain_all_features(spark):
    examples = spark.range(60_000).selectExpr(
        "string(id) AS item_number",
        "string(id % 5000) AS known",
        "array(id % 5000) AS signs",
    )
    assert suggest_labels(examples, "tag").where("known_tag != predicted_tag").isEmpty()


def test_items_with_different_options_get_separate_clusters(spark):
    options = spark.range(400).selectExpr(
        "string(id) AS item_number", "id % 40 AS parent_segment"
    )
    assert set(collect_row_counts(cluster_items(options, clusters=40), "distance")) == {
        (0,)
    }


@with_nonempty_datasets
@pytest.mark.parametrize("query", [suggestions.propose_item_families])
def test_clusters_are_compact_and_centroid_distances_are_exact(result, data_dir):
    counts = defaultdict(Counter)
    for row in read_stored_rows(data_dir, "air_rules"):
        if None not in (row["item_number"], row["parent_segment"]):
            counts[row["item_number"]][row["parent_segment"]] += 1
    options = sorted(set().union(*counts.values()))
    profiles = {
        item: tuple(c[o] / c.total() for o in options) for item, c in counts.items()
    }

    def compute_centroid_distances(items):
        centroid = [
            sum(shares) / len(items) for shares in zip(*map(profiles.get, items))
        ]
        return {item: math.dist(profiles[item], centroid) for item in items}

    assert {r["item_number"]: r["line_count"] for r in result} == {
        item: c.total() for item, c in counts.items()
    }
    expected = {}
    for cluster_no in range(20):
        expected |= compute_centroid_distances(
            [r["item_number"] for r in result if r["cluster_no"] == cluster_no]
        )
    assert {r["item_number"]: r["distance"] for r in result} == pytest.approx(
        expected, abs=1e-9
    )
    assert len({(profiles[r["item_number"]], r["cluster_no"]) for r in result}) == len(
        set(profiles.values())
    )
    single_cluster_sse = sum(
        distance**2 for distance in compute_centroid_distances(list(profiles)).values()
    )
    assert (
        sum(distance**2 for distance in expected.values()) <= 0.55 * single_cluster_sse
    )


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    rules = make_df(
        spark, "item_number parent_segment", *map(tuple, ["ax", "bx", "bx", "cy"])
    )
    rows = {row.item_number: row for row in cluster_items(rules).collect()}
    assert rows["a"].cluster_no == rows["b"].cluster_no != rows["c"].cluster_no
    assert {row.distance for row in rows.values()} == {0}


@pytest.mark.parametrize("screws", [100, 1500])
def test_injected_outliers_rank_first_regardless_of_class_size(spark, screws):
    rng = random.Random(8)
    items = {
        f"screw {n}": ["SCREW", f"{rng.uniform(0.2, 0.9):.2f}", "G1"]
        for n in range(screws)
    }
    items |= {
        f"motor {n}": ["MOTOR", f"{rng.uniform(200, 900):.2f}", "G2"]
        for n in range(200)
    }
    items |= {
        "dear screw": ["screw ", "500.00", "G1"],
        "cheap motor": ["MOTOR", "5", "G2"],
        "misbooked screw": ["SCREW", "0.50", "G2"],
        "one of a kind": ["PUMP", "300", "G2"],
        "priceless": ["", "tbd", ""],
    }
    columns = (
        "row_ord item_number stocking_type_code commodity_class unit_cost gl_class"
    )
    df = make_df(
        spark, columns, *[(n, item, "S", *items[item]) for n, item in enumerate(items)]
    )
    sources = ItemSources.of([ItemTable.of(name, df) for name in ("master", "sar100")])
    ranked = rank_outlier_items(sources).orderBy("unusual_rank").collect()
    assert {(row.item_number, row.field, row.votes) for row in ranked[:3]} == {
        ("dear screw", "unit_cost", 2),
        ("cheap motor", "unit_cost", 2),
        ("misbooked screw", "gl_class", 2),
    }
    assert ranked[2].surprise > 2 * ranked[3].surprise
    assert {row.item_number for row in ranked} == items.keys() - {"priceless"}


@with_nonempty_datasets
@pytest.mark.parametrize("query", [suggestions.unusual_item_records])
def test_every_item_with_a_value_is_ranked_once(result, data_dir):
    ranked = sorted(result, key=lambda row: (-row["surprise"], row["item_number"]))
    assert [row["unusual_rank"] for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(-1e-9 <= row["surprise"] < math.inf for row in ranked)
    items = {row["item_number"] for row in ranked}
    items_with_gl_class = {
        item
        for item, c in active_cells(data_dir, "master", "gl_class").items()
        if c.strip()
    }
    assert items_with_gl_class <= items and len(items) == len(ranked)
