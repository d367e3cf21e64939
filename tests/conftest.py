import os
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from notifact.session import build_session
from tests.awkward_data import write_edge_case_data, write_empty_data


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            # Use all cores and retry a failed task once.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, which the optimizing JIT compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset so that time-zone-dependent results fail their tests.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


class CapturedWrite(NamedTuple):
    plan: str
    partition_column: str | None
    settings: dict[str, str]


@pytest.fixture
def writes(monkeypatch) -> list[CapturedWrite]:
    """Capture the physical plan, partition column and session settings of each Parquet write in a test."""
    captured_writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str, **options) -> None:
        df = writer._df
        plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
        captured_writes.append(
            CapturedWrite(plan, options.get("partitionBy"), df.sparkSession.conf.getAll)
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_writes


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_empty_data(tmp_path_factory.mktemp("empty"))
