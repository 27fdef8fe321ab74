import os
from pathlib import Path

import pytest

from basisbook.session import MAX_GROUP_ROWS_CONF, build_session
from basisbook.sources.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    """A local session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "basisbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """A function that overrides a Spark config value for the duration of the test."""
    originals = {}

    def set_conf(key: str, value: object) -> None:
        originals.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, original in originals.items():
        if original is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original)


@pytest.fixture(params=["whole keys", "split keys"])
def any_group_limit(request, configure):
    """Run a test with the default group size limit, and with one that forces hot-key splitting."""
    if request.param == "split keys":
        configure(MAX_GROUP_ROWS_CONF, 12)
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
