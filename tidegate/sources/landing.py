"""Read and write JSON Lines landing files, one delivery per line with its payload as a string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnotnull, isnull, when

DELIVERY_SCHEMA = (
    "delivery_id bigint, source_name string, received_at timestamp, payload string"
)

_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_READ_OPTIONS = {"timeZone": "UTC", "columnNameOfCorruptRecord": "corrupt"}


def write_deliveries(deliveries_df: DataFrame, folder: str) -> None:
    """Append deliveries to a landing folder, preserving their payloads exactly."""
    deliveries_df.write.mode("append").options(**_WRITE_OPTIONS).json(folder)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder, returning one delivery per line."""
    return _parse_lines(spark.read.text(folder))


def stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream deliveries from a landing folder as new files arrive."""
    return _parse_lines(spark.readStream.text(folder))


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse JSON lines into deliveries.

    An invalid line keeps its raw text as the payload, so it is quarantined rather than dropped.
    """
    parsed = from_json("value", f"{DELIVERY_SCHEMA}, corrupt string", _READ_OPTIONS)
    is_delivery = isnull("line.corrupt") & isnotnull("line.delivery_id")
    return lines_df.withColumn("line", parsed).select(
        "line.delivery_id",
        "line.source_name",
        "line.received_at",
        when(is_delivery, col("line.payload")).otherwise(col("value")).alias("payload"),
    )
