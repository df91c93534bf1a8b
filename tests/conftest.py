"""Shared fixtures: a small local Spark session, sample data and synthetic datasets."""

from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from scoremill import reports
from scoremill.session import build_session, materialize
from scoremill.warehouse.store import Warehouse
from tests.books import generate_edge_case_tables, write_dataset
from tests.building import get_physical_plan

# Tests run thousands of tiny plans once each, so these settings reduce Spark's per-job overhead.
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    env_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a fractional-hour UTC offset to expose any dependence on the time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", TEST_SPARK_CONF | env_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(f"set TEST_DATA_DIR to the folder that holds {name}", returncode=4)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_book() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_book() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


def pytest_collection_modifyitems(items):
    """Order end-to-end job tests last, so their jobs can run concurrently with the other tests."""
    items.sort(key=lambda item: "job_result" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def running_jobs(request):
    """Run the selected tests' jobs in a thread pool, since a single job leaves most cores idle."""
    cases = [
        i.callspec.params
        for i in request.session.items
        if "job_result" in i.fixturenames
    ]
    session = request.getfixturevalue("spark").newSession() if cases else None

    def run_job(name: str, data_dir: str) -> DataFrame:
        df = getattr(reports, name)(session, data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(df)
        )
        return materialize(df)

    pool = ThreadPoolExecutor(max_workers=6)
    jobs = dict.fromkeys((case["name"], case["book"]) for case in cases)
    yield {
        (n, book): pool.submit(run_job, n, request.getfixturevalue(book))
        for n, book in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_result(running_jobs, name, book) -> DataFrame:
    """Return the result of job ``name`` on fixture ``book``, checked for cross joins and row UDFs."""
    return running_jobs[name, book].result()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))
