"""Alert on deliveries with a new content hash for a previously seen masked identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from tidegate.contract import Contract
from tidegate.functions.text import nfc
from tidegate.operators.arrivals import ARRIVAL_ORDER, get_first_arrivals
from tidegate.operators.duplicates import IDENTIFIER
from tidegate.operators.joins import salted_join
from tidegate.operators.ordering import assign_row_numbers
from tidegate.operators.payloads import filter_valid_payloads
from tidegate.operators.records import RECORD
from tidegate.operators.staging import HASH
from tidegate.session import materialize, write_scratch
from tidegate.sources.warehouse import Load, Table, Warehouse
from tidegate.streaming.runtime import publish_exactly_once

_DELIVERY_METADATA_SCHEMA = (
    "delivery_id bigint, source_name string, received_at timestamp"
)
IDENTIFIER_CONTENTS_TABLE = Table(
    "identifier_contents",
    f"{IDENTIFIER} string, {HASH} string, {_DELIVERY_METADATA_SCHEMA}",
)
COLLISION_ALERTS_TABLE = Table(
    "collision_alerts", f"{_DELIVERY_METADATA_SCHEMA}, content_count bigint"
)


def monitor_collisions(
    deliveries_df: DataFrame, warehouse: Warehouse, contract: Contract
) -> DataStreamWriter:
    """Append to ``COLLISION_ALERTS_TABLE`` for each new content hash after an identifier's first.

    Micro-batches must be in arrival order. Identifiers never expire and each can have a very large
    number of hashes, so state is stored as table rows keyed by a digest of the identifier, rather
    than as a single entry in Spark's state store.
    """

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        identifier_digest = sha2(nfc(col(RECORD)[contract.identifier_column]), 256)
        valid_df = filter_valid_payloads(batch_df, contract).withColumn(
            IDENTIFIER, identifier_digest
        )
        first_arrivals_df = materialize(
            get_first_arrivals(
                valid_df.dropna(subset=IDENTIFIER), IDENTIFIER, "source_name"
            )
        )
        identifiers_df = write_scratch(first_arrivals_df.select(IDENTIFIER).distinct())
        state_df = warehouse.rows(IDENTIFIER_CONTENTS_TABLE).select(IDENTIFIER, HASH)
        existing_df = materialize(
            state_df.join(identifiers_df, IDENTIFIER, "left_semi")
        )
        load.write(
            IDENTIFIER_CONTENTS_TABLE,
            first_arrivals_df.join(existing_df, [IDENTIFIER, HASH], "left_anti"),
        )

        delivery_columns = [*ARRIVAL_ORDER, "source_name"]
        numbered_df = assign_row_numbers(
            load.read(IDENTIFIER_CONTENTS_TABLE),
            [IDENTIFIER],
            ARRIVAL_ORDER,
            "nth",
            delivery_columns,
        )
        with_counts_df = salted_join(
            numbered_df, existing_df.groupBy(IDENTIFIER).count(), [IDENTIFIER], "left"
        )
        alerts_df = with_counts_df.withColumn(
            "content_count", zeroifnull("count") + col("nth")
        )
        load.write(COLLISION_ALERTS_TABLE, alerts_df.filter(col("content_count") > 1))

    return publish_exactly_once(
        deliveries_df, warehouse, COLLISION_ALERTS_TABLE.name, write_batch
    )
