import re

import pytest

from rulefold.session import materialize


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def shuffles_of(plan_of):
    """Return a function that lists the keys of each hash shuffle in the given DataFrames' plans."""
    return lambda *dfs: re.findall(r"hashpartitioning\(.*", "".join(map(plan_of, dfs)))


@pytest.fixture
def stored_by(monkeypatch):
    """Return a function that starts recording the DataFrames the given modules materialize."""

    def spy_on_modules(*modules):
        materialized_dfs = []

        def materialize_spy(df, *args):
            materialized_dfs.append(df)
            return materialize(df, *args)

        for module in modules:
            monkeypatch.setattr(module, "materialize", materialize_spy, raising=False)
        return materialized_dfs

    return spy_on_modules
