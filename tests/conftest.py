from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_dirty_tables
from tests.helpers import get_data_dir
from tsrisk.operators.skew import BLOCK_ROWS_SETTING
from tsrisk.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST to verify that results do not depend on the session time zone."""
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole", "in_blocks"])
def either_way(
    request: pytest.FixtureRequest, configure: Callable[[str, object], None]
) -> None:
    """Run a test twice: once with plain windows and once with every series over 40 rows split into blocks."""
    if request.param == "in_blocks":
        configure(BLOCK_ROWS_SETTING, 40)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory, small_data: str) -> str:
    return write_dirty_tables(small_data, tmp_path_factory.mktemp("awkward"))
