"""Shared fixtures: a local Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from dataproof.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # A large, half-hour UTC offset with DST: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_dir):
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(tables_dir):
    return f"{tables_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def side_by_side():
    """Run `test_fn(**params)` in a thread pool for all selected cases of a parametrized test.

    Jobs on small tables leave most cores idle. Each test still reports only its own case.
    """
    pool, futures = ThreadPoolExecutor(4), {}

    def run(request, test_fn):
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                futures[item] = pool.submit(test_fn, **item.callspec.params)
        futures[request.node].result()

    yield run
    pool.shutdown(cancel_futures=True)
