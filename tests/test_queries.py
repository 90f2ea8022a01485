"""Check every deterministic query against its reference SQL or brute-force implementation."""

import inspect
from importlib import import_module

import pytest

from rulefold.plans import (
    components,
    csv_files,
    families,
    pulls,
    pulls_sql,
    reconciliation,
    rule_analysis,
    squashing,
    streams,
    suggestions,
    workbooks,
)
from tests import brute_force
from tests.support import assert_same_rows, run_sql


def discover_queries(*modules):
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def statement_of(query):
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


TABLE_QUERIES = discover_queries(
    squashing, families, pulls, rule_analysis, components, reconciliation, streams
)
FILE_QUERIES = discover_queries(workbooks, csv_files)

with_nonempty_datasets = pytest.mark.parametrize("dataset", ["sample", "odd"])


@with_nonempty_datasets
@pytest.mark.parametrize("query", list(filter(statement_of, TABLE_QUERIES)))
def test_result_matches_sql(query, result, data_dir):
    assert_same_rows(result, run_sql(data_dir, statement_of(query)))


@with_nonempty_datasets
@pytest.mark.parametrize("query", [*FILE_QUERIES, streams.stream_squash_workbooks])
def test_result_matches_brute_force(query, result, data_dir):
    assert_same_rows(result, list(getattr(brute_force, query.__name__)(data_dir)))


@with_nonempty_datasets
@pytest.mark.parametrize("query", [pulls.rule_library_upsert])
def test_library_matches_sql_and_has_one_id_per_rule(result, data_dir):
    ids = {row.pop("library_id") for row in result}
    assert len(ids - {None}) == len(result)
    assert_same_rows(result, run_sql(data_dir, pulls_sql.RULE_LIBRARY_WITHOUT_IDS))


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize(
    "query", [*TABLE_QUERIES, *FILE_QUERIES, *discover_queries(suggestions)]
)
def test_empty_input_returns_empty_result(query, result):
    if query is reconciliation.item_field_profile:
        assert {(row["row_count"], row["top_value"]) for row in result} == {(0, None)}
    else:
        assert result == []
