import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from tendermill.scoring.competition import CompetitionModel
from tendermill.scoring.queries import train_competition_model
from tendermill.session import get_spark_session
from tests.odd_rows import edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = get_spark_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory) -> str:
    """The small sample plus edge cases: nulls, duplicates, conflicting versions and boundary values."""
    return write_dataset(tmp_path_factory.mktemp("odd"), **edge_case_tables(small))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def trained(spark, odd, tmp_path_factory):
    """A competition model saved at ``location``, and its ``predictions`` on the dataset used to build it."""
    location = str(tmp_path_factory.mktemp("model"))
    return SimpleNamespace(
        location=location, predictions=train_competition_model(spark, odd, location)
    )


@pytest.fixture
def no_training(trained, monkeypatch):
    monkeypatch.setattr(
        CompetitionModel,
        "train",
        lambda *_: pytest.fail("the saved model should have been used"),
    )
