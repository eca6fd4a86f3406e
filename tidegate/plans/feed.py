"""Ingest JSON records from feed deliveries and replay rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, length, lit, when

from tidegate.contract import Contract
from tidegate.operators import payloads
from tidegate.operators.joins import salted_join
from tidegate.operators.staging import HASH
from tidegate.plans.ingest import ingest_validated
from tidegate.plans.loader import LoadSummary
from tidegate.session import write_scratch
from tidegate.settings import Clock, utc_now
from tidegate.sources.store import Store

RELEASED = "released"


def ingest_deliveries(
    store: Store,
    deliveries: DataFrame,
    contract: Contract,
    source_name: str,
    *,
    batch_id: str | None = None,
    clock: Clock = utc_now,
) -> LoadSummary:
    """Load deliveries as one batch, storing invalid payloads as rejects.

    Valid payloads are loaded even if late or duplicated. The batch is published only if every
    delivery is stored. Rerunning a ``batch_id`` that has already succeeded is a no-op.
    """
    validated_df = payloads.screen_payloads(deliveries, contract)
    return _load_batch(
        store, validated_df, col("delivery_id"), contract, source_name, batch_id, clock
    )


def get_delivery_outcomes(store: Store) -> DataFrame:
    """Return the outcome of each delivery in a store: ``loaded``, or its defect if rejected."""
    delivery_id = col("origin_id").try_cast("bigint").alias("delivery_id")
    loaded = store.raw().select(
        delivery_id, lit("loaded").alias("outcome"), HASH, "synced_at"
    )
    rejected = store.rejects().select(delivery_id, col("defect").alias("outcome"))
    return loaded.unionByName(rejected, allowMissingColumns=True)


def replay_rejects(
    store: Store,
    rejects: DataFrame,
    staged: DataFrame,
    contract: Contract,
    *,
    source_name: str = "reject_replay",
    clock: Clock = utc_now,
) -> DataFrame:
    """Revalidate rejected records and load those that pass and are not yet staged as a new batch.

    The quarantine table is not modified. A released row keeps its rejection ID as ``origin_id``.

    Returns:
        Each reject's ``outcome``: unreadable, still_invalid, already_staged or released.
    """
    payloads_df = rejects.select(
        "rejection_id", col("source_record").alias(payloads.PAYLOAD)
    )
    staged_hashes = staged.select(HASH, lit(True).alias("is_staged"))
    outcome = (
        when(col("defect") == payloads.UNREADABLE, payloads.UNREADABLE)
        .when(isnotnull("defect"), "still_invalid")
        .when(col("is_staged"), "already_staged")
        .otherwise(RELEASED)
    )
    validated_df = write_scratch(payloads.screen_payloads(payloads_df, contract))
    joined_df = salted_join(
        validated_df.select("rejection_id", HASH, "defect"),
        staged_hashes,
        [HASH],
        "left",
    )
    outcomes_df = write_scratch(
        joined_df.select("rejection_id", outcome.alias("outcome"), HASH)
    )
    released_df = outcomes_df.filter(col("outcome") == RELEASED)
    if not released_df.isEmpty():
        records = validated_df.join(released_df, "rejection_id", "left_semi")
        _load_batch(
            store, records, col("rejection_id"), contract, source_name, None, clock
        )
    return outcomes_df


def _load_batch(
    store: Store,
    validated_df: DataFrame,
    origin_id: Column,
    contract: Contract,
    source_name: str,
    batch_id: str | None,
    clock: Clock,
) -> LoadSummary:
    if not store.holds_text:
        raise ValueError(
            "JSON records need a store that holds text; a typed one would round them"
        )
    # IDs are stored as strings, so sort them by length first to preserve numeric order.
    sort_keys = [col("received_at"), length("origin_id"), col("origin_id")]
    conformed_df = store.extract_table.conform(
        validated_df.withColumn("origin_id", origin_id)
    )
    return ingest_validated(
        store,
        conformed_df,
        sort_keys,
        contract,
        source_name,
        batch_id=batch_id,
        clock=clock,
    )
