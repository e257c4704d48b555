"""Shared fixtures for the Spark session, test datasets and task metrics."""

import json
import os
from pathlib import Path

import pytest

from tests.shops import EdgeCaseShop, Tables, worked_example, write_shop
from trug.session import build_session

pytest.register_assert_rewrite("tests.sql", "tests.vectors")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "trug-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Fail any plan that contains an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample shops sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_shop(data_root, pytestconfig) -> str:
    return str(data_root / pytestconfig.getoption("shop"))


def pytest_addoption(parser):
    parser.addoption(
        "--shop", default="sf0.01", help="the sample shop that jobs are checked on"
    )


@pytest.fixture(scope="session")
def example_shop(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("example"), worked_example())


@pytest.fixture(scope="session")
def odd_tables() -> Tables:
    return EdgeCaseShop(seed=1).tables()


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory, odd_tables) -> str:
    return write_shop(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def task_metrics(spark, tmp_path_factory):
    """Collect per-task metrics for a Spark action from a dedicated event log."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def collect_metrics(action) -> list[dict]:
        log_dir = tmp_path_factory.mktemp("events")
        conf = spark_context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "action",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
            spark_context.hadoopConfiguration(),
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            action()
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "action").read_bytes().splitlines())
        tasks = [event for event in events if "Task Metrics" in event]
        return [task["Task Info"] | task["Task Metrics"] for task in tasks]

    return collect_metrics


@pytest.fixture
def rows_read(task_metrics):
    """Count the rows that an action reads from files."""

    def count_input_rows(action) -> int:
        return sum(
            task["Input Metrics"]["Records Read"] for task in task_metrics(action)
        )

    return count_input_rows


@pytest.fixture
def shuffled(task_metrics):
    """Measure an action's total shuffle write in ``Records`` or ``Bytes``."""

    def measure_shuffle_write(action, unit: str = "Records") -> int:
        writes = [task["Shuffle Write Metrics"] for task in task_metrics(action)]
        return sum(write[f"Shuffle {unit} Written"] for write in writes)

    return measure_shuffle_write


@pytest.fixture
def configure(spark):
    """Override a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
