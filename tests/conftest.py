import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from spokeflow.session import build_session, preferring
from tests import awkward_tables

# Force small inputs through the large-scale code paths: slicing, salting, blocking and many tasks.
LARGE_SCALE_CONF = {
    "spark.spokeflow.busyKeyRows": "400",
    "spark.spokeflow.broadcastBytes": "0",
    "spark.spokeflow.blockRows": "10",
    "spark.spokeflow.crowdRows": "3",
    "spark.spokeflow.indexedFiles": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # This zone has a half-hour offset and a DST change in March; neither should affect results.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        # The suite's thousands of tiny jobs run faster with the optimising JIT compiler disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def at_scale(spark):
    with preferring(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["sample", "awkward_at_scale"])
def data_dir(request) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("at_scale")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def result(request, spark, data_dir, query, finished_queries) -> pa.Table:
    """Return the result of running the test's ``query`` on ``data_dir``.

    Small jobs spend most of their time waiting, so a test's first case runs the queries for all
    its selected cases on that dataset concurrently. Each case still reports its own failure.
    """
    if (query, data_dir) not in finished_queries:
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is request.function
            and item.callspec.params["data_dir"]
            == request.node.callspec.params["data_dir"]
        ]
        with ThreadPoolExecutor(4) as pool:
            for case in cases:
                future = pool.submit(
                    lambda query_fn: query_fn(spark, data_dir).toArrow(), case["query"]
                )
                finished_queries[case["query"], data_dir] = future
    return finished_queries.pop((query, data_dir)).result()


@pytest.fixture(scope="session")
def finished_queries() -> dict:
    return {}
