"""Shared pytest fixtures for the Spark session, data directories and row builders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cabflow.plans.workspace import Workspace
from tests import builders, edge_cases

# Tests run many tiny queries, which don't benefit from the optimizing JIT or large memory pages.
FAST_QUERY_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On local disk, the default checkpoint file manager forks processes for every file, and Hadoop
# already writes checksums.
LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(map=FAST_QUERY_CONF | LOCAL_CHECKPOINT_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Far from the city's time zone, with a DST transition within the two weeks of test data.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("edge_cases")
    edge_cases.write_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_dir", "edge_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over realistic data and small edge-case tables (ties, nulls, boundary values)."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def rides_of(spark: SparkSession) -> Callable[[list[dict]], DataFrame]:
    return lambda rides: builders.make_dataframe(
        spark, "rides", builders.with_record_ids(rides)
    )


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a session setting for the duration of the test."""
    original_settings = {}

    def override_setting(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_setting
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def work(
    spark: SparkSession, tmp_path: Path, set_conf: Callable[[str, str], None]
) -> Workspace:
    """Create a workspace in ``tmp_path`` with a schema registry. Tests add the other tables."""
    set_conf("spark.sql.shuffle.partitions", "2")
    builders.add_parquet_file(tmp_path, "schema_versions", builders.REGISTRY_ROWS)
    return Workspace(spark, str(tmp_path), "test")
