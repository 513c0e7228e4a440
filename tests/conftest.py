import os

import pytest

from evenkeel import settings
from evenkeel.session import build_session
from evenkeel.sources.parquet_store import ParquetStore
from tests import awkward_data

# The tests run many tiny queries, which do not benefit from full JIT optimization or parallel GC.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseSerialGC",
)


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(TEST_JVM_OPTIONS),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that tests can inject a failure into the first.
    session = build_session("evenkeel tests", "local[*,2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session with low thresholds, so small inputs exercise the hot-key and large-input paths.

    Its time zone observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(settings.HOT_KEY_ROWS.key, 4)
    session.conf.set(settings.BROADCAST_ROWS.key, 4)
    session.conf.set(settings.JSON_SAMPLE_BYTES.key, 1000)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, sample_folder):
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), sample_folder, seed=1)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, sample_folder):
    return awkward_data.write(tmp_path_factory.mktemp("empty"), sample_folder, rows=0)


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "target"))
