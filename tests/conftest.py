import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landfall import Warehouse
from landfall.session import build_session
from tests.awkward import write_datasets
from tests.helpers import LocalLandingArea, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "OFF",
    }
    return build_session("landfall-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case datasets with ties, nulls, cycles and malformed text."""
    return write_datasets(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty datasets."""
    return write_datasets(tmp_path_factory.mktemp("empty"), seed=None)


@pytest.fixture(
    params=[("UTC", "true"), ("America/St_Johns", "false")], ids=["utc", "elsewhere"]
)
def any_session(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[SparkSession]:
    """Yield the session in UTC with ANSI mode on, then at a half-hour offset with ANSI mode off."""
    time_zone, ansi_enabled = request.param
    settings = {
        "spark.sql.session.timeZone": time_zone,
        "spark.sql.ansi.enabled": ansi_enabled,
    }
    with session_settings(spark, settings):
        yield spark


@pytest.fixture
def landing(tmp_path: Path) -> LocalLandingArea:
    return LocalLandingArea(tmp_path / "landing")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
