"""Spark session setup and execution helpers shared by the operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tidegate.sources.files import Folder, get_file_size

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MIN_TASK_BYTES = 128 * 1024
MAX_REPARTITION_TASK_BYTES = 32 * 1024 * 1024
# A record takes about 2 KB in memory, over ten times its size on disk.
RECORDS_PER_TASK = 100_000
RECORD_SCAN_BYTES = 32 * 1024 * 1024

SESSION_DEFAULTS = {
    "spark.app.name": "tidegate",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default timestamp type (INT96) has no statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of each column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session tuned for these jobs. Master and resources come from ``spark-submit``."""
    options = SESSION_DEFAULTS | dict(overrides or {})
    return tune_session(SparkSession.builder.config(map=options).getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Set the codegen method size limit for wide records, unless it is already configured.

    A whole-stage codegen method over dozens of columns exceeds the JVM's JIT compilation limit
    (8000 bytes) and runs interpreted. With the limit set, Spark falls back to smaller methods.
    """
    config_key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "8000")
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting the checkpoint directory if needed.

    Only a local session may leave it unconfigured, in which case a temporary folder is used.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tidegate-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/tidegate/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint that survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_scratch(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that the optimizer has accurate size statistics."""
    return _written(frame, make_scratch_path(frame.sparkSession, "table"))


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Collect a small result (e.g. a row per run) into a local DataFrame readable without a job."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``write_scratch``, but delete the files on exit. Intended for large intermediates."""
    spark = frame.sparkSession
    with Folder(spark, f"{get_shared_folder(spark)}/tidegate").temporary() as path:
        yield _written(frame, path)


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(spark: SparkSession, record_count: int) -> int:
    """Return the partition count for sorting full records: one, or a multiple of the core count."""
    if record_count <= RECORDS_PER_TASK:
        return 1
    cores = spark.sparkContext.defaultParallelism
    return cores * -(-record_count // (cores * RECORDS_PER_TASK))


@contextmanager
def record_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the scan partition size so that each task can sort its records in memory."""
    config_key = "spark.sql.files.maxPartitionBytes"
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    original_value = spark.conf.get(config_key, None)
    if original_value is not None and to_bytes(original_value) <= RECORD_SCAN_BYTES:
        yield
        return
    spark.conf.set(config_key, RECORD_SCAN_BYTES)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(config_key)
        else:
            spark.conf.set(config_key, original_value)


def repartition_if_small(frame: DataFrame, *partition_columns: Column) -> DataFrame:
    """Repartition an input that is too small for file splits to use the available cores.

    The shuffle only pays off before expensive per-row work. Large inputs are returned unchanged.
    """
    if frame.isStreaming:
        return frame
    spark = frame.sparkSession
    files = frame.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < 2 * len(files) <= cores:
        return frame
    total_bytes = sum(get_file_size(spark, file) for file in files)
    num_partitions = min(cores, total_bytes // MIN_TASK_BYTES)
    if (
        2 * len(files) <= num_partitions
        and total_bytes <= cores * MAX_REPARTITION_TASK_BYTES
    ):
        return frame.repartition(num_partitions, *partition_columns)
    return frame


def cached_expression(build: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize a column expression builder per SparkContext, as each subexpression is a JVM call."""

    @lru_cache(maxsize=32)
    def cached(_context: SparkContext, *args: Hashable) -> Result:
        return build(*args)

    return wraps(build)(lambda *args: cached(SparkContext.getOrCreate(), *args))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all, and return results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
