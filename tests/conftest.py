import os

import pytest

from rollcall.operators.slices import MAX_UNSLICED_ROWS
from rollcall.session import build_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark():
    """Create a session that slices even tiny inputs, in a non-UTC zone to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            MAX_UNSLICED_ROWS: "0",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session configs for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so small shuffles run in separate tasks, like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def few_tasks(configure):
    """Use fewer shuffle partitions to reduce state store overhead on tiny inputs."""
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward_data.make_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory):
    return awkward_data.write(awkward_tables, tmp_path_factory.mktemp("awkward"))
