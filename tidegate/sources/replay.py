"""Replay stored rows as a stream to run streaming jobs on historical data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_seconds, zeroifnull

from tidegate.session import repartition_if_small
from tidegate.sources.files import Folder

DEFAULT_MICRO_BATCH_COUNT = 3


def replay(
    df: DataFrame,
    arrival_column: str,
    folder: str,
    num_batches: int = DEFAULT_MICRO_BATCH_COUNT,
) -> Iterator[DataFrame]:
    """Write rows to a new folder in arrival order, in micro-batches of roughly equal size.

    After each micro-batch, yield a stream over the folder so that a job can process the new files.
    """
    arrival_time = unix_seconds(arrival_column)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    cutoffs = df.select(arrival_time.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    batch_index = sum(
        ((arrival_time > cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )
    batched_df = repartition_if_small(df).withColumn(
        "_increment", zeroifnull(batch_index)
    )
    landing_folder = Folder(df.sparkSession, folder)
    for _ in landing_folder.write_in_steps(
        batched_df, "_increment", range(num_batches)
    ):
        yield df.sparkSession.readStream.schema(df.schema).parquet(
            landing_folder / "step-*"
        )
