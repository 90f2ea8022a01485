import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from rulefold.operators.relational import MAX_BROADCAST_BYTES_SETTING
from rulefold.operators.skew import HEAVY_KEY_ROWS_SETTING
from rulefold.session import build_session
from rulefold.sinks.target import Target
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import collect_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("rulefold-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a non-UTC session that forces small tables through the large-table code paths."""
    session = spark.newSession()
    session.conf.set(HEAVY_KEY_ROWS_SETTING, "20")
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture(scope="session")
def datasets(spark, strained_spark, sample_dir, odd_dir, empty_dir):
    """Map each value of the ``dataset`` test parameter to its session and data directory."""
    return {
        "sample": (spark, sample_dir),
        "odd": (strained_spark, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture
def data_dir(datasets, dataset):
    return datasets[dataset][1]


@pytest.fixture(scope="module")
def running_queries(request, datasets):
    """Run the module's selected queries concurrently, since planning dominates on small data."""
    cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(lambda q, d: collect_rows(q(*datasets[d])), *case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, dataset):
    """Return the rows produced by the parametrized ``query`` on ``dataset``."""
    return running_queries[query, dataset].result()
