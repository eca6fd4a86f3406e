"""Shared pytest fixtures, including the Spark session and the test data directory."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.samples import CONTRACT
from tidegate.session import build_session
from tidegate.sources.store import Store
from tidegate.sources.warehouse import Warehouse

# Keep the example count low: each example is a list of values and triggers a Spark job.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": f"{scratch_dir}/checkpoints",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def export_folder(data_folder: str) -> str:
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast joins and partition coalescing to test large-scale execution paths."""
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.fixture
def count_jobs(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Return a function that counts the Spark jobs an action triggers across all threads."""
    sc = spark.sparkContext

    def run_marker_job() -> int:
        group_id = uuid.uuid4().hex
        sc.setJobGroup(group_id, "marker")
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        while not (job_ids := sc.statusTracker().getJobIdsForGroup(group_id)):
            time.sleep(0.05)
        return job_ids[0]

    def count(action: Callable[[], object]) -> int:
        start_job_id = run_marker_job()
        action()
        return run_marker_job() - start_job_id - 1

    return count


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"), CONTRACT.record_type())


@pytest.fixture
def text_store(spark: SparkSession, tmp_path) -> Store:
    return Store(
        spark, str(tmp_path / "text-store"), CONTRACT.record_type(as_text=True)
    )
