"""Shared pytest fixtures: a small local Spark session and the test data directories."""

import os
import threading
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.shop import write_shop_tables
from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        # Allow many retries because one test injects repeated stage failures.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Dates and hours must be computed in UTC regardless of the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    # Use four threads and allow one retry per task.
    session = build_session("tillwise-tests", "local[4, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config default for the duration of the test."""
    overridden_keys = []

    def override(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield override
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def losing_executors(
    spark: SparkSession, set_conf: Callable[[str, str], None]
) -> Iterator[None]:
    """Simulate executor loss by discarding all shuffle output at increasing intervals until the test ends."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_loss() -> None:
        interval = 0.1
        while not stop_event.wait(interval):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval *= 1.1

    threading.Thread(target=simulate_executor_loss).start()
    yield
    stop_event.set()


def data_folder(name: str) -> str:
    """Return the path of a shared dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of a dataset with about 1,000 transactions."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a dataset with about 10,000 transactions, enough for model evaluation."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a tiny shop dataset covering the edge cases and return its path."""
    return write_shop_tables(tmp_path_factory.mktemp("shop"))
