import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from swipewatch.model.scoring import TreeScorer
from swipewatch.session import build_session
from tests.made_up import make_random_model, write_data_folder
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from UTC that observes DST, since results must not depend on the zone."""
    spark_conf = {
        "spark.master": "local[4, 2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.streaming.noDataProgressEventInterval": "100ms",
        "spark.log.level": "OFF",
    }
    return build_session("tests", spark_conf)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets a Spark config value for the duration of one test."""
    overridden_keys = set()

    def set_conf(key: str, value: object) -> None:
        overridden_keys.add(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        spark, tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def scorer(spark: SparkSession) -> TreeScorer:
    return TreeScorer(spark, make_random_model(seed=1, trees=8))
