"""Shared fixtures: a local Spark session and the input feed directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tests import made_up_feeds
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable partition coalescing and auto-broadcast so small tables behave like large ones."""
    cluster_like_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, cluster_like_conf):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the sample feeds at the smallest scale factor."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def training_dir() -> str:
    """Directory of sample feeds large enough to evaluate a model."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def by_hand_dir(tmp_path_factory) -> str:
    return made_up_feeds.write(
        tmp_path_factory.mktemp("by_hand"), made_up_feeds.by_hand()
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up_feeds.write(
        tmp_path_factory.mktemp("odd"), made_up_feeds.make_edge_case_feeds()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up_feeds.write(tmp_path_factory.mktemp("empty"), {})


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
