import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_rows import EDGE_CASE_TABLES
from tests.tables import read_rows, write_rows
from topicloom.cluster import build_session
from topicloom.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.log.level": "ERROR",
    }
    session = build_session("topicloom-tests", "local[*]", config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root: Path) -> str:
    """Return a data directory with 300 reviews."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root: Path) -> str:
    """Return a data directory with 3,000 reviews."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def data_with(
    spark: SparkSession, tiny: str, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory for data directories that override the given tables and symlink the rest from ``tiny``."""

    def make_data_dir(**table_overrides: list) -> str:
        data_path = tmp_path_factory.mktemp("data")
        for name in SCHEMAS:
            if name in table_overrides:
                write_rows(data_path, name, table_overrides[name])
            else:
                (data_path / f"{name}.parquet").symlink_to(
                    Path(tiny, f"{name}.parquet").resolve()
                )
        return str(data_path)

    return make_data_dir


@pytest.fixture(scope="session")
def awkward(data_with: Callable[..., str]) -> str:
    """Return a data directory with handwritten edge-case rows."""
    return data_with(**EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def large_lexicon(data_with: Callable[..., str], tiny: str) -> str:
    """Return a variant of ``tiny`` whose lexicon is padded with 200,000 synthetic verbs."""
    return data_with(
        word_tags=[
            *read_rows(tiny, "word_tags"),
            *((f"verb{index}", "VB") for index in range(200_000)),
        ]
    )


@pytest.fixture(params=["small", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
