import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ebbwatch.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, settings_of


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the code paths for skewed users and non-broadcast joins."""
    with settings_of(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test on both the default and the large-scale code paths."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
